"""Detect licences by hashing their canonical form, using only native Spark expressions.

Canonicalisation removes differences that the SPDX matching guidelines treat as insignificant: case,
punctuation, whitespace, list markers, copyright lines and equivalent spellings. Any other change,
such as an added clause, changes the digest, so a match means the terms are identical.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_remove,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    lit,
    lower,
    ltrim,
    regexp_replace,
    replace,
    sha2,
    sort_array,
    split,
    transform,
    trim,
    when,
)

from travel_mart.llm.frames import (
    join_lookup,
    let,
    stored,
    text_or_empty,
    with_column_no_inline,
)

# Maps each spelling variant to its canonical equivalent.
SPELLING_VARIANTS = {
    "acknowledgement": "acknowledgment",
    "analyse": "analyze",
    "authorisation": "authorization",
    "authorised": "authorized",
    "behaviour": "behavior",
    "centre": "center",
    "copyright owner": "copyright holder",
    "favour": "favor",
    "fulfilment": "fulfillment",
    "https": "http",
    "judgement": "judgment",
    "licence": "license",
    "licencing": "licensing",
    "non commercial": "noncommercial",
    "non infringement": "noninfringement",
    "offence": "offense",
    "organisation": "organization",
    "per cent": "percent",
    "programme": "program",
    "recognise": "recognize",
    "share alike": "sharealike",
    "sub license": "sublicense",
    "utilise": "utilize",
    "whilst": "while",
    "wilful": "willful",
}

_LINE_START = r"(?md)^[^\p{L}\p{N}\n(©]*+"
# Require a symbol, year or placeholder, since wrapped terms can also start a line with "copyright".
_COPYRIGHT_PREFIX = r"(?:copyright:? *+(?:©|\(c\)|\d{4}|[<\[{])|©|\(c\) *+\d{4})"
COPYRIGHT_LINE = (
    _LINE_START
    + _COPYRIGHT_PREFIX
    + r".*(?:\n[^\p{L}\n]*+all rights reserved[^\p{L}\n]*$)?"
)
LIST_MARKER = _LINE_START + r"\(?(?:\d{1,2}|[a-h]|i{1,3})[.)](?= +\S)"


def scan_licenses(docs: DataFrame, known_licenses: DataFrame) -> DataFrame:
    """Match each document's full text, paragraphs and lines against ``known_licenses``.

    ``known_licenses`` has ``license`` and ``text``, with one row per accepted variant. The result
    is deduplicated to one row per ``doc_id`` and canonical text:

    - ``digest``: SHA-256 of the full canonical text, with null text treated as empty;
    - ``license``: the licence matching the full text, or null; ties go to the first by name;
    - ``licenses``: sorted names of the licences matching the full text, a paragraph or a line.

    A reference row may supply a ``digest`` instead of a text. Reference rows with no name, or with
    neither words nor a digest, never match. Other columns are ignored.
    """
    known_digest = col("digest") if "digest" in known_licenses.columns else lit(None)
    canonical_text = _join_lines(canonicalise_lines(col("text"))).alias("text")
    variants = known_licenses.select(
        "license", canonical_text, known_digest.alias("digest")
    )
    digest_lookup = (
        variants.filter((col("text") != "") | col("digest").isNotNull())
        .groupBy(coalesce("digest", sha2("text", 256)).alias("part"))
        .agg(F.min("license").alias("license"))
    )

    def hash_parts(lines: Column) -> Column:
        blocks = concat(array(lines), split(lines, "\n\n"))
        parts = concat(
            transform(array_distinct(blocks), _join_lines), split(lines, "\n")
        )
        return array_distinct(transform(parts, lambda part: sha2(part, 256)))

    part_digests = let(canonicalise_lines(text_or_empty()), hash_parts)
    parts = with_column_no_inline(
        docs.select("doc_id", "text"), "parts", part_digests
    ).select("doc_id", col("parts")[0].alias("digest"), "parts")
    parts = parts.select("doc_id", "digest", explode("parts").alias("part"))
    is_full_text = col("part") == col("digest")
    return (
        join_lookup(parts, stored(digest_lookup), "part")
        .filter(is_full_text | col("license").isNotNull())
        .groupBy("doc_id", "digest")
        .agg(
            F.min(when(is_full_text, col("license"))).alias("license"),
            sort_array(collect_set("license")).alias("licenses"),
        )
    )


def canonicalise_lines(text: Column) -> Column:
    """Return the canonical text, with single spaces between words and line breaks preserved."""
    lowercased = regexp_replace(lower(text), r"\r\n?", "\n")
    terms = regexp_replace(
        regexp_replace(lowercased, COPYRIGHT_LINE, ""), LIST_MARKER, ""
    )
    expanded = replace(terms, lit("&"), lit(" and "))
    lines = split(regexp_replace(expanded, r"[^\p{L}\p{N}\n]+", " "), "\n")
    return array_join(
        transform(lines, lambda line: _normalise_spelling(trim(line))), "\n"
    )


def _normalise_spelling(line: Column) -> Column:
    """Replace spelling variants by word prefix, so plurals and other suffixes are covered too."""
    padded = normalised = concat(lit(" "), line)
    for variant, canonical in SPELLING_VARIANTS.items():
        normalised = replace(normalised, lit(f" {variant}"), lit(f" {canonical}"))
    return when(
        padded.rlike(f" (?:{'|'.join(SPELLING_VARIANTS)})"), ltrim(normalised)
    ).otherwise(line)


def _join_lines(lines: Column) -> Column:
    """Join lines with spaces and normalise two-word variants that spanned a line break."""
    joined = array_join(array_remove(split(lines, "\n"), ""), " ")
    for variant, canonical in SPELLING_VARIANTS.items():
        if " " in variant:
            joined = replace(joined, lit(f" {variant}"), lit(f" {canonical}"))
    return joined
