"""An interpretable quality classifier: a small rule ensemble over text statistics.

It is fitted on a bounded sample of labelled documents and compiled into column expressions, so
scoring a corpus is one scan with no shuffle and no Python on the executors.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    broadcast,
    col,
    get,
    length,
    log1p,
    size,
    struct,
)

from travel_mart.llm import measures
from travel_mart.llm.frames import (
    bounded_sample,
    let,
    text_or_empty,
    unique_column_name,
    with_column_no_inline,
)
from travel_mart.llm.measures import count_chars, count_duplicates, safe_ratio
from travel_mart.llm.rule_ensemble import (
    RuleEnsemble,
    fit_rule_ensemble,
    augment_with_jitter,
)

QUALITY_THRESHOLD = 0.5


def extract_text_features(text: Column) -> Column:
    """Return a struct of text statistics used as model features. All are zero for empty text."""

    def build_features(parsed: Column) -> Column:
        words = parsed["words"]
        lines = parsed["lines"]
        non_letters = parsed["signs"]
        n_words = size(words)
        n_lines = size(lines)
        n_chars = parsed["length"]
        adjacent_repeats = F.filter(
            words, lambda word, index: word == get(words, index - 1)
        )
        features = {
            "words": n_words,
            "characters_per_word": safe_ratio(n_chars, n_words),
            "words_per_line": safe_ratio(n_words, n_lines),
            # Unlike the type-token ratio, Herdan's C barely decreases with text length.
            "word_variety": safe_ratio(
                log1p(size(array_distinct(words))), log1p(n_words)
            ),
            "echoed_word_share": safe_ratio(size(adjacent_repeats), n_words),
            "repeated_line_share": safe_ratio(count_duplicates(lines), n_lines),
            "capital_share": safe_ratio(
                count_chars(measures.UPPERCASE_LETTERS, text), n_chars
            ),
            "non_letter_share": safe_ratio(length(non_letters), n_chars),
            "digit_share": safe_ratio(count_chars("0-9", non_letters), n_chars),
            "symbols_per_word": safe_ratio(
                count_chars(measures.SYMBOLS, non_letters), n_words
            ),
            "stops_per_word": safe_ratio(count_chars(".", non_letters), n_words),
            "exclamations_per_word": safe_ratio(
                count_chars("!?", non_letters), n_words
            ),
        }
        return struct(
            *[value.cast("double").alias(name) for name, value in features.items()]
        )

    parsed = struct(
        measures.split_into_words(text).alias("words"),
        measures.split_into_lines(text).alias("lines"),
        measures.extract_non_letters(text).alias("signs"),
        length(text).alias("length"),
    )
    return let(parsed, build_features)


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, max_rows: int = 20_000
) -> RuleEnsemble:
    """Fit a model that predicts ``labels.quality`` from at most ``max_rows`` labelled documents.

    Sampling uses a hash of ``doc_id``. Labels other than 0 and 1 (including null) and labels with
    no matching document are ignored. Rows are deduplicated, and only one text is used per id.
    With no labels at all, every text scores 0.5.
    """
    valid_labels = (
        labels.filter(col("quality").isin(0, 1)).select("doc_id", "quality").distinct()
    )
    matched_labels = valid_labels.join(docs.select("doc_id"), "doc_id", "semi")
    sampled_labels = bounded_sample(matched_labels, max_rows, "doc_id")
    labelled_docs = docs.select("doc_id", "text").join(
        broadcast(sampled_labels), "doc_id"
    )
    examples = (
        with_column_no_inline(
            labelled_docs, "features", extract_text_features(text_or_empty())
        )
        .groupBy("doc_id", "quality")
        .agg(F.min("features").alias("features"))
        .select("doc_id", "quality", "features.*")
        .toArrow()
        .sort_by([("doc_id", "ascending"), ("quality", "ascending")])
    )
    features = {name: examples[name].to_numpy() for name in examples.column_names[2:]}
    return fit_rule_ensemble(
        *augment_with_jitter(features, examples["quality"].to_numpy())
    )


def score_quality(
    docs: DataFrame, model: RuleEnsemble, output_col: str = "score"
) -> DataFrame:
    """Add or replace ``output_col`` with the probability that each document is high quality.

    Each row is scored independently, using only its full text. Null text is treated as empty.
    """
    features_col = unique_column_name(docs, f"{output_col}_features")
    with_features = with_column_no_inline(
        docs, features_col, extract_text_features(text_or_empty())
    )
    return with_features.withColumn(
        output_col, model.probability(col(features_col))
    ).drop(features_col)


def drop_low_quality(docs: DataFrame, model: RuleEnsemble) -> DataFrame:
    """Return the rows that score at least 0.5, with their columns unchanged."""
    score_col = unique_column_name(docs, "score")
    return (
        score_quality(docs, model, score_col)
        .filter(col(score_col) >= QUALITY_THRESHOLD)
        .drop(score_col)
    )
