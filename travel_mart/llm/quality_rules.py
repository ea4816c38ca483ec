"""Quality rules with adaptive thresholds per language and source, in native Spark expressions.

A fixed cutoff that suits English news rejects German compounds and source code. Instead, a group's
thresholds lie a few interquartile ranges (IQRs) outside its own quartiles, estimated with KLL
sketches, so a group without outliers loses no rows. Sketches are mergeable: tasks build them before
the shuffle, small groups fall back to their language's, and batches can be stored and combined.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    greatest,
    inline,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_n_double,
    kll_sketch_get_quantile_double,
    length,
    lit,
    size,
    sqrt,
    struct,
    to_json,
    when,
)

from travel_mart.llm import measures
from travel_mart.llm.frames import join_lookup, let, stored, text_or_empty

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
REPEAT_WINDOW = 5
# KLL sketches are exact up to this many documents, and have a rank error of 0.15% beyond that.
SKETCH_SIZE = 2048


class Rule(NamedTuple):
    """An outlier check on the ratio of two counts. ``least_spread`` is a floor on a group's IQR."""

    name: str
    part: str
    whole: str
    least_spread: float
    two_sided: bool = False

    def ratio(self) -> Column:
        return measures.safe_ratio(col(self.part), col(self.whole))


RULES = (
    Rule("word_length", "word_chars", "n_words", 0.4, two_sided=True),
    Rule("symbols", "n_symbols", "n_words", 0.02),
    Rule("capitals", "n_capitals", "word_chars", 0.03),
    Rule("non_letters", "n_non_letters", "word_chars", 0.04),
    Rule("duplicate_lines", "n_dup_lines", "n_lines", 0.12),
    Rule("repeated_words", "n_repeat_words", "n_words", 0.05),
)


def apply_quality_rules(
    docs: DataFrame, iqr_multiplier: float = 4.0, min_group_size: int = 50
) -> DataFrame:
    """Compute text statistics, fit per-group thresholds, and evaluate each document against them.

    ``docs`` needs ``doc_id``, ``text``, ``lang`` and ``source``; other columns are ignored. Returns
    the output of :func:`evaluate_rules`, one row per input row, including duplicates and null ids.
    Null text has no words, and a null language or source forms its own group.
    """
    stats = stored(compute_text_stats(docs))
    return evaluate_rules(
        stats, fit_thresholds(build_sketches(stats), min_group_size), iqr_multiplier
    )


def compute_text_stats(docs: DataFrame) -> DataFrame:
    """Compute counts over each full text, flagging short or repetitive ones as ``base_failed``."""
    text = text_or_empty()

    def build_stats(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": measures.count_chars(measures.SYMBOLS, text),
            "n_dup_lines": measures.count_duplicates(lines),
            "n_repeat_words": measures.count_words_in_repeated_ngrams(
                words, REPEAT_WINDOW
            ),
            "n_lines": size(lines),
            "n_capitals": measures.count_chars(measures.UPPERCASE_LETTERS, text),
            "n_non_letters": length(measures.extract_non_letters(text)),
        }
        return struct(
            *[count.cast("long").alias(name) for name, count in counts.items()]
        )

    stats = let(
        measures.split_into_words(text),
        lambda words: let(
            measures.split_into_lines(text), lambda lines: build_stats(words, lines)
        ),
    )
    n_words = col("n_words")
    n_repeated = col("n_repeat_words")
    return docs.select("doc_id", "lang", "source", inline(array(stats))).withColumn(
        "base_failed",
        (n_words < MIN_WORDS) | (100 * n_repeated > MAX_REPEATED_PERCENT * n_words),
    )


def build_sketches(stats: DataFrame) -> DataFrame:
    """Build KLL sketches of ``length`` and each rule's ratio, per ``lang`` and ``source``."""
    metrics = {"length": col("n_words").cast("double")} | {
        r.name: r.ratio() for r in RULES
    }
    sketches = [
        kll_sketch_agg_double(v, SKETCH_SIZE).alias(name) for name, v in metrics.items()
    ]
    return stats.filter(~col("base_failed")).groupBy("lang", "source").agg(*sketches)


def fit_thresholds(sketches: DataFrame, min_group_size: int = 50) -> DataFrame:
    """Return the ``quartiles`` that define the thresholds for each ``lang`` and ``source``.

    ``sketches`` may hold several rows per group, such as one per batch. Groups with fewer than
    ``min_group_size`` documents fall back to language-level quartiles. Sketches of large groups are
    non-deterministic, so the result is materialised to give every task the same thresholds.
    """
    names = ["length", *[rule.name for rule in RULES]]
    merge_aggs = [kll_merge_agg_double(name, SKETCH_SIZE).alias(name) for name in names]
    ranks = lit([0.25, 0.5, 0.75])
    quartiles = struct(
        *[kll_sketch_get_quantile_double(n, ranks).alias(n) for n in names]
    )
    lang_key = _null_safe_key("lang").alias("language")

    group_sketches = stored(sketches.groupBy("lang", "source").agg(*merge_aggs))
    lang_quartiles = (
        group_sketches.groupBy("lang")
        .agg(*merge_aggs)
        .select(lang_key, quartiles.alias("borrowed"))
    )
    group_quartiles = when(
        kll_sketch_get_n_double("length") >= min_group_size, quartiles
    ).alias("own")
    joined = join_lookup(
        group_sketches.select("lang", "source", lang_key, group_quartiles),
        stored(lang_quartiles),
        "language",
    )
    return stored(
        joined.select("lang", "source", coalesce("own", "borrowed").alias("quartiles"))
    )


def evaluate_rules(
    stats: DataFrame, thresholds: DataFrame, iqr_multiplier: float = 4.0
) -> DataFrame:
    """Add ``broken_rules`` (comma-separated names of violated rules) and ``kept`` to ``stats``.

    A ratio more than ``iqr_multiplier`` IQRs outside the quartiles violates its rule; one exactly
    at the threshold passes. Short texts have noisier ratios, so below the group's median length the
    multiplier is scaled by sqrt(median length / length). Groups without thresholds pass all rules.
    A document is kept if it has no violations and ``base_failed`` is false.
    """
    group_key = _null_safe_key("lang", "source").alias("group")
    joined = join_lookup(
        stats.select("*", group_key), thresholds.select(group_key, "quartiles"), "group"
    )
    median_to_length = measures.safe_ratio(col("quartiles.length")[1], col("n_words"))
    scaled_multiplier = iqr_multiplier * sqrt(greatest(median_to_length, lit(1.0)))

    def flag_violation(rule: Rule) -> Column:
        q1, q3 = (col("quartiles")[rule.name][index] for index in (0, 2))
        margin = scaled_multiplier * greatest(q3 - q1, lit(rule.least_spread))
        is_violated = rule.ratio() > q3 + margin
        if rule.two_sided:
            is_violated |= rule.ratio() < q1 - margin
        return when(is_violated, rule.name)

    violations = concat_ws(",", *map(flag_violation, RULES))
    return joined.select(*stats.columns, violations.alias("broken_rules")).withColumn(
        "kept", ~col("base_failed") & (col("broken_rules") == "")
    )


def _null_safe_key(*columns: str) -> Column:
    """Build a non-null join key that distinguishes null from every string value."""
    return to_json(struct(*columns))
