"""Detect verbatim and paraphrased benchmark items in a corpus.

Documents are split into passages with 50% overlap and compared with benchmark passages in a latent
semantic space. Similarity only generates candidates. A candidate is a match if the word-level
longest common subsequence (LCS) covers most of the item, with a lower threshold when the item's
answer appears nearby.

Short items are also compared with half-length windows, where unrelated words dilute them less.
Similarity search can miss matches, so verbatim excerpts and whole short items are also looked up
by hash.

The benchmark is sent to the executors in blocks of bounded size, which avoids shuffling text. The
vocabulary is limited to the block's words, since other words contribute nothing to a dot product
with an item.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import chain
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    concat_ws,
    lit,
    make_valid_utf8,
    pmod,
    size,
    struct,
    xxhash64,
)

from travel_mart.llm.arrays import (
    GOLDEN_GAMMA,
    slice_by_size,
    lookup_ids,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    split_batches,
)
from travel_mart.llm.frames import stored
from travel_mart.llm.latent_space import (
    PASSAGE_WORDS,
    decode,
    encode,
    fit_term_vectors,
    chunk_and_pad,
    project,
)
from travel_mart.llm.words import split_normalized_words

STRIDE = PASSAGE_WORDS // 2
# Number of trailing words used as the answer when an item has no explicit answer.
SUFFIX_WORDS = 4
# Maximum length of a paraphrase relative to the original item.
MAX_SPAN_RATIO = 1.5
SIMILARITY_BATCH_SIZE = 1 << 18
NGRAM_BATCH_SIZE = 1 << 15
MATCH_SCHEMA = (
    "doc_id long, item_id long, cosine double, coverage double, has_answer boolean"
)


@dataclass(frozen=True)
class MatchThresholds:
    """Thresholds for candidate generation and match verification.

    A candidate needs a cosine similarity of at least ``cosine`` with a benchmark passage, and its
    projection onto that passage must be at least ``weight`` times the passage's norm.

    A match needs an LCS covering at least ``coverage`` of the item, or ``coverage_with_answer`` if
    the answer is also present. The LCS must have at least ``words`` words, or cover the whole item
    if it is shorter. A verbatim run of ``excerpt`` words matches regardless of the item's length.
    """

    cosine: float = 0.5
    weight: float = 0.4
    coverage: float = 0.6
    coverage_with_answer: float = 0.4
    words: int = 10
    excerpt: int = 20


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    thresholds: MatchThresholds = MatchThresholds(),
    rank: int = 128,
    block_chars: int = 250_000,
) -> DataFrame:
    """Return ``doc_id``, ``item_id`` and match metrics for each benchmark item found in a document.

    ``benchmark`` has ``item_id``, ``text`` and an optional ``answer``. Matching ignores case and
    punctuation. The metrics are the latent ``cosine`` similarity of the best passage, the LCS
    ``coverage`` of the item at that location, and ``has_answer``. Null texts and texts without
    words never match on either side, duplicate rows match separately, and other columns are ignored.
    """
    answer = col("answer") if "answer" in benchmark.columns else lit(None)
    items = benchmark.filter(col("text") != "").select(
        col("item_id").cast("long"), "text", answer.cast("string").alias("answer")
    )
    ((total_chars,),) = items.agg(
        F.sum(F.length(concat_ws(" ", "text", "answer")))
    ).collect()
    n_blocks = ceil((total_chars or 0) / block_chars)
    matches = []
    for block_idx in range(n_blocks):
        block_items = items.filter(
            pmod(xxhash64(*items.columns), n_blocks) == block_idx
        )
        block = BenchmarkBlock(block_items.toArrow().sort_by("item_id"))
        if block.lengths.any():
            matches.append(_search_block(docs, block, thresholds, rank))
    return reduce(
        DataFrame.union,
        matches or [docs.sparkSession.createDataFrame([], MATCH_SCHEMA)],
    )


def build_contamination_report(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Return each row's ``contaminated`` flag, matched item count and highest-coverage item.

    Ties are broken by ``has_answer``, then by the highest ``item_id``. Rows with a null ``doc_id``
    are never flagged.
    """
    best = F.max(struct("coverage", "has_answer", "item_id", "cosine"))
    n_items = size(collect_set("item_id")).alias("n_items")
    summary = (
        find_contamination(docs, benchmark)
        .groupBy("doc_id")
        .agg(n_items, best.alias("best"))
    )
    return (
        docs.select("doc_id")
        .join(summary, "doc_id", "left")
        .select(
            "doc_id",
            col("best").isNotNull().alias("contaminated"),
            coalesce("n_items", lit(0)).cast("long").alias("n_items"),
            *["best.item_id", "best.cosine", "best.coverage", "best.has_answer"],
        )
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Drop all rows whose ``doc_id`` has a benchmark match, preserving the input schema."""
    contaminated_ids = stored(find_contamination(docs, benchmark).select("doc_id"))
    return docs.join(
        contaminated_ids, docs["doc_id"] == contaminated_ids["doc_id"], "anti"
    )


class BenchmarkBlock:
    """Benchmark items encoded with a block-local vocabulary and split evenly into passages."""

    def __init__(self, items: pa.Table):
        texts, answers = (
            split_normalized_words(items[name].combine_chunks())
            for name in ("text", "answer")
        )
        self.item_ids = items["item_id"].to_pylist()
        self.lengths = texts.counts
        self.vocabulary = np.union1d(texts.hashes(), answers.hashes())
        terms, answer_terms = (
            lookup_ids(self.vocabulary, w.hashes()) for w in (texts, answers)
        )
        self.texts = [
            text.tolist() for text in np.split(terms, np.cumsum(texts.counts)[:-1])
        ]
        explicit_answers = np.split(answer_terms, np.cumsum(answers.counts)[:-1])
        self.answers = [
            a.tolist() or t[-SUFFIX_WORDS:]
            for a, t in zip(explicit_answers, self.texts)
        ]

        n_passages = -(-self.lengths // PASSAGE_WORDS)
        self.owners = parent_indices(n_passages)
        idx_in_item = concat_ranges(0, n_passages)
        self.starts = idx_in_item * self.lengths[self.owners] // n_passages[self.owners]
        self.ends = (
            (idx_in_item + 1) * self.lengths[self.owners] // n_passages[self.owners]
        )
        self.passages, _ = chunk_and_pad(terms, self.ends - self.starts, PASSAGE_WORDS)

    def surroundings(self, passage: int, text: np.ndarray, start: int) -> list[int]:
        """Return the span of ``text`` that could hold the whole item, given a hit at ``start``."""
        before = self.starts[passage] * MAX_SPAN_RATIO + STRIDE
        after = (
            self.lengths[self.owners[passage]] - self.ends[passage]
        ) * MAX_SPAN_RATIO + STRIDE
        return text[
            max(start - int(before), 0) : start + PASSAGE_WORDS + int(after)
        ].tolist()


class NgramIndex:
    """A hash index of a block's n-grams of ``length`` words. Shorter items are indexed whole."""

    def __init__(self, block: BenchmarkBlock, length: int):
        terms = block.passages[block.passages != 0]
        term_passages = parent_indices(block.ends - block.starts)
        widths = np.clip(block.lengths, 1, length)
        counts = block.lengths - widths + 1
        starts = concat_ranges(lengths_to_offsets(block.lengths)[:-1], counts)
        widths = np.repeat(widths, counts)
        self.by_width = []
        for width in np.unique(widths).tolist():
            starts = starts[widths >= width]
            widths = widths[widths >= width]
            prefixes = _hash_ngrams(terms, starts, width)
            hashes = prefixes[widths == width]
            passages = term_passages[starts[widths == width]]
            # Sort by hash and deduplicate on (hash, item).
            _, unique_idx = np.unique(
                np.c_[hashes, block.owners[passages]], axis=0, return_index=True
            )
            self.by_width.append(
                (width, np.unique(prefixes), hashes[unique_idx], passages[unique_idx])
            )

    def find(self, terms: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield bounded batches of n-gram hits: offsets and the benchmark passages they start in."""
        starts = np.flatnonzero(terms)
        for width, prefixes, indexed_hashes, passages in self.by_width:
            starts = starts[starts + width <= len(terms)]
            hashes = _hash_ngrams(terms, starts, width)
            is_prefix = lookup_ids(prefixes, hashes) > 0
            starts = starts[is_prefix]
            hashes = hashes[is_prefix]
            lower_bounds = indexed_hashes.searchsorted(hashes)
            counts = indexed_hashes.searchsorted(hashes, "right") - lower_bounds
            for batch_slice in slice_by_size(counts, NGRAM_BATCH_SIZE):
                entries = concat_ranges(lower_bounds[batch_slice], counts[batch_slice])
                yield np.repeat(starts[batch_slice], counts[batch_slice]), passages[
                    entries
                ]


class BenchmarkMatcher:
    """Match a block's items against documents given as concatenated term IDs and offsets."""

    def __init__(
        self, block: BenchmarkBlock, vectors: np.ndarray, thresholds: MatchThresholds
    ):
        self.block = block
        self.vectors = vectors
        self.strictness = thresholds
        queries = project(block.passages, vectors)
        norms = np.maximum(np.linalg.norm(queries, axis=1), 1e-9)
        self.directions = queries / norms[:, None]
        self.excerpts = NgramIndex(block, thresholds.excerpt)
        self.searches = []
        for width in (PASSAGE_WORDS // 2, PASSAGE_WORDS):
            passages = np.flatnonzero(block.ends - block.starts <= width)
            min_scores = thresholds.weight * norms[passages]
            self.searches.append(
                (width, passages, self.directions[passages].T.copy(), min_scores)
            )

    def candidates(self, terms: np.ndarray, offsets: np.ndarray) -> Iterator[tuple]:
        """Yield candidates as (window start, benchmark passage index, cosine similarity)."""
        return chain(self.close(terms, offsets), self.verbatim(terms, offsets))

    def close(self, terms: np.ndarray, offsets: np.ndarray) -> Iterator[tuple]:
        """Yield similarity candidates from half- and full-length windows with 50% overlap."""
        batch_size = (
            max(SIMILARITY_BATCH_SIZE // max(self.directions.shape), 1) * STRIDE
        )
        for batch_start in range(0, len(terms), batch_size):
            chunks = terms[batch_start : batch_start + batch_size + STRIDE].reshape(
                -1, STRIDE // 2
            )
            half_windows = project(chunks, self.vectors)
            for width, passages, directions, min_scores in self.searches:
                windows = half_windows[:-1] + half_windows[1:]
                half_windows = windows[::2]
                scores = windows @ directions
                rows, cols = np.divmod(
                    np.flatnonzero(scores >= min_scores), scores.shape[1]
                )
                cosines = scores[rows, cols] / np.linalg.norm(windows[rows], axis=1)
                starts = batch_start + rows * (width // 2)
                within_doc = (
                    starts + width <= offsets[offsets.searchsorted(starts, "right")]
                )
                mask = (cosines >= self.strictness.cosine) & within_doc
                yield from zip(
                    *(c[mask].tolist() for c in (starts, passages[cols], cosines))
                )

    def verbatim(self, terms: np.ndarray, offsets: np.ndarray) -> Iterator[tuple]:
        """Yield windows in which an exact n-gram match starts, regardless of cosine similarity."""
        for starts, passages in self.excerpts.find(terms):
            max_starts = offsets[offsets.searchsorted(starts, "right")] - PASSAGE_WORDS
            starts = np.minimum(starts - starts % STRIDE, max_starts)
            starts, passages = np.unique([starts, passages], axis=1)
            windows = project(
                terms[starts[:, None] + np.arange(PASSAGE_WORDS)], self.vectors
            )
            norms = np.maximum(np.linalg.norm(windows, axis=1), 1e-9)
            cosines = (windows * self.directions[passages]).sum(axis=1) / norms
            yield from zip(starts.tolist(), passages.tolist(), cosines.tolist())

    def confirmed(self, terms: np.ndarray, offsets: np.ndarray) -> dict[tuple, tuple]:
        """Verify candidates and return the best (coverage, has_answer, cosine) per (row, item)."""
        block = self.block
        thresholds = self.strictness
        best_matches = {}
        for start, passage, cosine in self.candidates(terms, offsets):
            row = int(offsets.searchsorted(start, "right")) - 1
            item = int(block.owners[passage])
            text = terms[offsets[row] : offsets[row + 1]]
            span = block.surroundings(passage, text, start - offsets[row])
            words = block.texts[item]
            answer = block.answers[item]
            lcs_len = lcs_length(words, span)
            if lcs_len < min(thresholds.words, len(words)):
                continue
            coverage = lcs_len / len(words)
            has_answer = _has_common_ngram(answer, span, len(answer))
            min_coverage = (
                thresholds.coverage_with_answer if has_answer else thresholds.coverage
            )
            if coverage >= min_coverage or _has_common_ngram(
                words, span, thresholds.excerpt
            ):
                metrics = coverage, has_answer, cosine
                best_matches[row, item] = max(
                    metrics, best_matches.get((row, item), metrics)
                )
        return best_matches


def lcs_length(item: list[int], text: list[int]) -> int:
    """Return the longest common subsequence length, storing the DP row as a bit vector.

    See Hyyrö, "Bit-parallel LCS-length computation revisited", 2004.
    """
    position_masks: dict[int, int] = {}
    for position, term in enumerate(item):
        position_masks[term] = position_masks.get(term, 0) | 1 << position
    unmatched = full_mask = (1 << len(item)) - 1
    for mask in filter(None, map(position_masks.get, text)):
        hits = unmatched & mask
        unmatched = ((unmatched + hits) | (unmatched - hits)) & full_mask
    return len(item) - unmatched.bit_count()


def _search_block(
    docs: DataFrame, block: BenchmarkBlock, thresholds: MatchThresholds, rank: int
) -> DataFrame:
    vocabulary = block.vocabulary
    n_terms = len(block.vocabulary)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            words = split_normalized_words(batch["text"])
            terms = encode(
                lookup_ids(vocabulary, words.hashes()), words.counts, n_terms
            )
            yield pa.record_batch({"doc_id": batch["doc_id"], "terms": terms})

    texts = docs.select(
        col("doc_id").cast("long"), make_valid_utf8("text").alias("text")
    )
    corpus = stored(texts.mapInArrow(encode_batches, "doc_id long, terms binary"))
    matcher = BenchmarkMatcher(
        block, fit_term_vectors(corpus, block.passages, n_terms, rank), thresholds
    )

    def match_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "terms"):
            if matches := matcher.confirmed(*decode(batch["terms"], n_terms)):
                rows, items = zip(*matches, strict=True)
                coverage, has_answer, cosine = map(
                    list, zip(*matches.values(), strict=True)
                )
                item_ids = pa.array(
                    [block.item_ids[item] for item in items], pa.int64()
                )
                yield pa.record_batch(
                    [
                        batch["doc_id"].take(list(rows)),
                        item_ids,
                        cosine,
                        coverage,
                        has_answer,
                    ],
                    ["doc_id", "item_id", "cosine", "coverage", "has_answer"],
                )

    return corpus.mapInArrow(match_batches, MATCH_SCHEMA)


def _hash_ngrams(terms: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    hashes = np.zeros(len(starts), np.uint64)
    for offset in range(width):
        hashes = hashes * GOLDEN_GAMMA + terms[offset:].take(starts).astype(np.uint64)
    return hashes.view(np.int64)


def _has_common_ngram(item: list[int], text: list[int], length: int) -> bool:
    def iter_ngrams(terms: list[int]) -> Iterator[tuple]:
        return zip(*[terms[offset:] for offset in range(length)])

    return not set(iter_ngrams(item)).isdisjoint(iter_ngrams(text))
