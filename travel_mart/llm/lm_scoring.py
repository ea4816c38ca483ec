"""Score whole documents with a recurrent language model trained on the corpus itself.

Text is split on ASCII whitespace, A-Z is lowercased, and an end-of-sequence (EOS) token is added.
The network predicts a frequent word, EOS or a rare-word token. Rare words share that token's
probability according to their exact counts, with add-one smoothing and one count reserved for
unseen words, so every text has a non-zero probability.

Counting and training use every training document. The counts table grows with the corpus and stays
distributed: a bounded set of top words is sent to the tasks, and only the other words need a join.
"""

from collections.abc import Iterator
from copy import deepcopy
from dataclasses import dataclass
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    length,
    lit,
    log10,
    monotonically_increasing_id,
    when,
)

from travel_mart.llm.arrays import (
    to_list_array,
    rows_to_matrix,
    lengths_to_offsets,
    split_batches,
    slice_by_bytes,
    matrix_to_batch,
)
from travel_mart.llm.frames import stored, sum_vectors, deterministic_uniform
from travel_mart.llm.gru import END, RARE, Gru
from travel_mart.llm.words import split_words
from travel_mart.operators.skew import join_salted
from travel_mart.session import preferring

EOS_TOKEN = b""
# Limits on the common-word table sent to the tasks: number of words and bytes per word.
COMMON_WORDS, COMMON_WORD_BYTES = 1 << 18, 64
# Look words up in small batches to limit buffer sizes in both Python and the JVM.
# The network then runs on the token IDs of several lookups at once to keep its batches full.
LOOKUP_BYTES, LOOKUPS_PER_RUN = 4 << 20, 12
SMALL_BATCH_SETTINGS = {"spark.sql.execution.arrow.maxBytesPerBatch": str(LOOKUP_BYTES)}
# Tasks train independently and their models are averaged at these fractions of the corpus. Early
# rounds are short because models that drift far from their initial weights do not average well.
AVERAGING_SCHEDULE = (0.0, 0.05, 0.2, 0.5, 1.0)
WEIGHTS_PER_ROW = 64


@dataclass(frozen=True)
class LanguageModel:
    """A network with its training word ``counts``, their ``common`` subset and corpus totals."""

    network: Gru
    counts: DataFrame
    common: pa.Table
    tokens: int
    types: int


def train_language_model(
    docs: DataFrame,
    vocabulary: int = 4096,
    hidden_size: int = 16,
    n_classes: int = 40,
    common_words: int = COMMON_WORDS,
) -> LanguageModel:
    """Count words and train on every row's ``text``, keeping duplicates and treating null as empty.

    The network uses the ``vocabulary`` most frequent words, with ties broken by byte order. It is
    trained in one pass by averaging per-task models, so weights depend slightly on partitioning.
    """
    partial_counts = docs.select("text").mapInArrow(
        _count_words, "word binary, count long"
    )
    with preferring(docs.sparkSession, SMALL_BATCH_SETTINGS):
        counts = stored(
            partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
        )
    word_length = length("word")
    count = col("count")
    totals = counts.agg(
        F.sum(count), F.count("*"), F.sum(when(word_length == 0, count))
    ).first()
    n_tokens, n_types, n_docs = (total or 0 for total in totals)

    # Only a bounded number of words can reach this threshold, which keeps the sort input small.
    frequent = counts.filter(count >= n_tokens / (32 * common_words))
    eligible = frequent.filter(word_length.between(1, COMMON_WORD_BYTES))
    top = eligible.orderBy(count.desc(), "word").limit(common_words).toArrow()
    common = pa.concat_tables(
        [pa.table([[EOS_TOKEN], [n_docs]], top.schema), top]
    ).combine_chunks()

    vocab_table = common.slice(0, vocabulary + 1)
    vocab_counts = vocab_table["count"].to_numpy()
    network = Gru.untrained(
        np.r_[n_tokens - vocab_counts.sum(), vocab_counts], hidden_size, n_classes
    )
    vocab = pa.array(vocab_table["word"].to_pylist())
    uniform = deterministic_uniform(0, "doc_id")
    for start, end in pairwise(AVERAGING_SCHEDULE):
        network = _train_and_average(
            docs.filter((uniform >= start) & (uniform < end)), network, vocab
        )
    return LanguageModel(network, counts, common, n_tokens, n_types)


def score_texts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Compute each text's log10 probability under the full model and under a unigram baseline.

    The result has ``doc_id``, ``n_tokens``, ``n_known`` (seen in training), ``unigram_score`` (with
    add-one smoothing) and ``score``. Null text is treated as empty, so its only token is EOS.
    Duplicate rows and rows with a null ID are scored normally; other columns are ignored.
    """
    network, common = model.network, model.common
    vocab_size = len(network.classes)
    log_total = np.log10(model.tokens + model.types + 1)
    vocab_counts = common["count"].to_numpy()[: vocab_size - 1]
    log_rare_total = np.log10(
        model.tokens + model.types + 1 - (vocab_counts + (vocab_counts > 0)).sum()
    )

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.r_[0, common["count"].to_numpy()]
        ids = np.arange(len(counts))
        log_counts = np.log10(counts + 1)
        input_ids = np.where(ids < vocab_size, ids, RARE).astype(
            np.min_scalar_type(vocab_size)
        )
        rare_log_probs = np.where(input_ids == RARE, log_counts - log_rare_total, 0)

        def score_unigrams(batch: pa.RecordBatch) -> tuple[pa.RecordBatch, np.ndarray]:
            tokens, lengths, uncommon = _encode_texts(batch["text"], common["word"])
            starts = lengths_to_offsets(lengths)[:-1]
            columns = {
                "doc_id": batch["doc_id"],
                "n_tokens": lengths,
                "n_known": np.add.reduceat(
                    (counts > 0)[tokens], starts, dtype=np.int64
                ),
                "unigram_score": np.add.reduceat(log_counts[tokens], starts)
                - lengths * log_total,
                "rare_score": np.add.reduceat(rare_log_probs[tokens], starts),
                "uncommon": to_list_array(
                    uncommon, np.add.reduceat(tokens == 0, starts, dtype=int)
                ),
            }
            return pa.record_batch(columns), input_ids[tokens]

        lookup_results = map(
            score_unigrams, split_batches(batches, budget=LOOKUP_BYTES)
        )
        while chunk := list(islice(lookup_results, LOOKUPS_PER_RUN)):
            scored_batches, tokens = zip(*chunk, strict=True)
            scores = pa.concat_batches(scored_batches)
            log_probs = network.log_likelihoods(
                np.concatenate(tokens), scores["n_tokens"].to_numpy()
            )
            yield scores.append_column(
                "network_score", pa.array(log_probs / np.log(10))
            )

    scores = docs.select(col("doc_id").cast("long"), "text").mapInArrow(
        score_batches,
        "doc_id long, n_tokens long, n_known long, unigram_score double, rare_score double, "
        "uncommon array<binary>, network_score double",
    )
    with preferring(docs.sparkSession, SMALL_BATCH_SETTINGS):
        partial_scores = stored(scores.withColumn("row", monotonically_increasing_id()))
    # Uncommon words were scored as unseen above. Join their actual counts to correct the scores.
    uncommon = partial_scores.select("row", explode("uncommon").alias("word"))
    corrections = (
        join_salted(uncommon, model.counts, "word", "inner", uncommon)
        .groupBy("row")
        .agg(F.count("*").alias("found"), F.sum(log10(col("count") + 1)).alias("gain"))
    )
    correction = coalesce("gain", lit(0.0))
    return partial_scores.join(corrections, "row", "left").select(
        "doc_id",
        "n_tokens",
        (col("n_known") + coalesce("found", lit(0))).alias("n_known"),
        (col("unigram_score") + correction).alias("unigram_score"),
        (col("network_score") + col("rare_score") + correction).alias("score"),
    )


def _tokenize(texts: pa.Array) -> tuple[pa.ChunkedArray, np.ndarray]:
    """Return a flat array of lowercased words and the word count of each text."""
    chunks = (
        split_words(pc.ascii_lower(texts[row_slice]))
        for row_slice in slice_by_bytes(texts)
    )
    values, counts = zip(
        *[(chunk.values(), chunk.counts) for chunk in chunks], strict=True
    )
    return pa.chunked_array(values), np.concatenate(counts)


def _encode_texts(
    texts: pa.Array, vocab: pa.Array
) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Return 1-based token IDs (0 if unknown), each text's token count and the unknown words."""
    words, counts = _tokenize(texts)
    indices = pc.index_in(words, vocab)
    tokens = np.insert(indices.fill_null(-1).to_numpy() + 1, np.cumsum(counts), END)
    return tokens, counts + 1, words.filter(indices.is_null()).combine_chunks()


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, budget=LOOKUP_BYTES):
        words, _ = _tokenize(batch["text"])
        yield pa.record_batch(pc.value_counts(words).flatten(), ["word", "count"])
        yield pa.record_batch({"word": [EOS_TOKEN], "count": [len(batch)]})


def _train_and_average(docs: DataFrame, network: Gru, vocab: pa.Array) -> Gru:
    """Train a copy of the network per partition and average the updates, weighted by token count."""
    n_rows = -(-(len(network.weights) + 1) // WEIGHTS_PER_ROW)

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        replica = deepcopy(network)
        streams = (
            _encode_texts(b["text"], vocab)[0]
            for b in split_batches(batches, budget=LOOKUP_BYTES)
        )
        if n_tokens := replica.train(streams):
            weighted_update = n_tokens * np.r_[1, replica.weights - network.weights]
            yield matrix_to_batch(np.resize(weighted_update, (n_rows, WEIGHTS_PER_ROW)))

    updates = docs.select("text").mapInArrow(
        train_partition, "position long, vector array<float>"
    )
    with preferring(docs.sparkSession, SMALL_BATCH_SETTINGS):
        sums = sum_vectors(updates, WEIGHTS_PER_ROW).toArrow()
    total = rows_to_matrix(sums, n_rows, WEIGHTS_PER_ROW).ravel()
    averaged = deepcopy(network)
    averaged.weights += total[1 : len(network.weights) + 1] / max(total[0], 1)
    return averaged
