"""Queries that run each corpus operator with production parameters on a folder of Parquet tables.

The folder holds ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality),
``benchmark`` (item_id, text) and ``pages`` (page_id, url, html), each as ``<table>.parquet``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    col,
    concat_ws,
    length,
    lit,
    sha2,
    size,
    transform,
)

from travel_mart.llm import mixing
from travel_mart.llm.decontamination import build_contamination_report
from travel_mart.llm.frames import in_fold, read_texts
from travel_mart.llm.html_extraction import extract_main_text
from travel_mart.llm.jaccard_join import cluster_near_duplicates
from travel_mart.llm.license_texts import load_known_licenses
from travel_mart.llm.licenses import scan_licenses
from travel_mart.llm.lm_scoring import score_texts, train_language_model
from travel_mart.llm.pii import detect_pii, train_tagger
from travel_mart.llm.pii_examples import create_seed_examples
from travel_mart.llm.pii_patterns import PATTERN_KINDS
from travel_mart.llm.quality_classifier import (
    QUALITY_THRESHOLD,
    fit_quality_model,
    score_quality,
)
from travel_mart.llm.quality_rules import apply_quality_rules
from travel_mart.llm.substring_dedup import remove_duplicate_substrings


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether each document leaks a benchmark item, with the matched item and evidence."""
    benchmark = spark.read.parquet(f"{folder}/benchmark.parquet")
    return build_contamination_report(read_texts(spark, folder, "documents"), benchmark)


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's counts and whether it passes its language and source's thresholds."""
    return apply_quality_rules(read_texts(spark, folder, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "broken_rules",
    )


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's canonical digest, full-text licence match and declared licences."""
    scanned = scan_licenses(
        read_texts(spark, folder, "documents"), load_known_licenses(spark)
    )
    return scanned.withColumn("licenses", array_join("licenses", ","))


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Return probabilities and selections for a 50% sample balanced by source, language and topic."""
    rebalanced = mixing.rebalance_corpus(
        mixing.with_token_count_and_topic(read_texts(spark, folder, "documents"))
    )
    return rebalanced.select(
        "doc_id", *mixing.DIMENSIONS, "n_tokens", "probability", "selected"
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract each page's main content as a single line of text."""
    text = array_join("blocks", " ")
    return extract_main_text(read_texts(spark, folder, "pages")).select(
        "page_id", "url", text.alias("text"), length(text).cast("long").alias("n_chars")
    )


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's PII spans, plus counts and a digest of the pattern-matched spans."""

    def format_spans(spans: Column) -> Column:
        labels = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(labels, ",")

    def count_matches(kind: str) -> Column:
        return size(F.filter(pattern_spans, lambda span: span["kind"] == kind)).cast(
            "long"
        )

    pattern_spans = F.filter("spans", lambda span: span["by_pattern"])
    tagger = train_tagger(create_seed_examples(spark))
    return detect_pii(read_texts(spark, folder, "documents"), tagger).select(
        "doc_id",
        *[count_matches(kind).alias(f"n_{kind}") for kind in PATTERN_KINDS],
        sha2(format_spans(pattern_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's log10 probability from a model trained with 1 of 7 folds held out."""
    docs = read_texts(spark, folder, "documents")
    held_out = in_fold(7, 2)
    model = train_language_model(docs.filter(~held_out))
    return score_texts(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.tokens).cast("long").alias("train_tokens"),
        col("unigram_score").alias("base_score"),
        "score",
    )


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near-duplicate documents at a Jaccard threshold of 0.85 on four-word shingles."""
    return cluster_near_duplicates(
        read_texts(spark, folder, "documents"), width=4, percent=85
    )


def repeated_substrings(spark: SparkSession, folder: str) -> DataFrame:
    """Report per-document removals from deduplicating 50-byte substrings (first document wins)."""
    span_lengths = transform("spans", lambda span: span["end"] - span["start"])
    return remove_duplicate_substrings(
        read_texts(spark, folder, "documents"), length=50
    ).select(
        "doc_id",
        "n_bytes",
        aggregate(span_lengths, lit(0).cast("long"), lambda total, n: total + n).alias(
            "n_removed"
        ),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality score from a model fitted with a third of labels held out."""
    docs = read_texts(spark, folder, "documents")
    held_out = in_fold(3, 1)
    model = fit_quality_model(
        docs, spark.read.parquet(f"{folder}/labels.parquet").filter(~held_out)
    )
    predicted = (col("score") >= QUALITY_THRESHOLD).cast("int")
    return score_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )
