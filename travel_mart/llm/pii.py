"""Detect and mask personal data (PII) by combining strict patterns with a sequence tagger.

A conditional random field (CRF) tags each line using word-shape features. It catches what the
patterns miss: mistyped card numbers, local phone numbers, national IDs, secrets and names after a
title. The tagger is small enough to ship in the task closure, so tagging a corpus takes one scan
and no shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, make_valid_utf8

from travel_mart.llm.arrays import (
    mark_run_starts,
    lookup_ids,
    lengths_to_offsets,
    concat_ranges,
    find_runs,
    slice_by_bytes,
)
from travel_mart.llm.crf import Crf, fit_crf
from travel_mart.llm.frames import bounded_sample
from travel_mart.llm.pii_patterns import PATTERN_KINDS, find_pattern_spans
from travel_mart.llm.word_shapes import Tokens, tokenize

# Token features: each attribute is read from the tokens at these relative offsets in the same line.
FEATURE_TEMPLATES = {
    "word": (-2, -1, 0),
    "shape": (0,),
    "outline": (-1, 0, 1),
    "make": (0,),
    "gap": (-1, 0),
}
# Values seen less often in training are treated as unknown, as arbitrary words are at inference.
MIN_OCCURRENCES = 5
SPANS_SCHEMA = "array<struct<kind:string,start:long,end:long,by_pattern:boolean>>"


class Span(NamedTuple):
    kind: str
    start: int
    end: int
    by_pattern: bool


@dataclass(frozen=True)
class Tagger:
    """A CRF tagger with BIO labels: 2k + 1 begins a ``kinds[k]`` span and 2k + 2 continues it."""

    kinds: tuple[str, ...]
    known: dict[str, np.ndarray]
    crf: Crf

    def tag(self, texts: pa.Array) -> Iterator[tuple[int, Span]]:
        """Yield (text index, span) for each CRF prediction, with offsets in code points."""
        tokens = tokenize(texts)
        labels = self.crf.decode(
            _extract_features(tokens, self.known), tokens.line_lengths
        )
        kinds = (labels + 1) // 2
        is_start = mark_run_starts(kinds) | (labels % 2 == 1)
        is_start[lengths_to_offsets(tokens.line_lengths)[:-1]] = True
        first_idx, lengths = find_runs(is_start)
        first_idx, last_idx = (
            first_idx[kinds[first_idx] > 0],
            (first_idx + lengths - 1)[kinds[first_idx] > 0],
        )
        bounds = np.array([tokens.starts[first_idx], tokens.ends[last_idx]])
        (rows, _), (starts, ends) = tokens.locate(bounds)
        for row, kind, start, end in np.transpose(
            [rows, kinds[first_idx], starts, ends]
        ).tolist():
            yield row, Span(self.kinds[kind - 1], start, end, False)

    def spans(self, texts: pa.Array) -> list[list[Span]]:
        """Return each text's pattern spans, plus any CRF spans not contained in a pattern span."""
        spans_by_row: list[list[Span]] = [[] for _ in range(len(texts))]
        for row in pc.indices_nonzero(
            pc.match_substring_regex(texts, "[0-9@]")
        ).to_pylist():
            spans_by_row[row] = [
                Span(*span, True) for span in find_pattern_spans(texts[row].as_py())
            ]
        for row_slice in slice_by_bytes(texts):
            for row, span in self.tag(texts[row_slice]):
                spans_by_row[row_slice.start + row].append(span)
        return [spans and self._without_echoes(spans) for spans in spans_by_row]

    def _without_echoes(self, spans: list[Span]) -> list[Span]:
        deduped, pattern_end = [], 0
        for span in sorted(spans, key=lambda span: (span.start, not span.by_pattern)):
            if span.by_pattern or span.end > pattern_end:
                deduped.append(span)
            pattern_end = max(pattern_end, span.end * span.by_pattern)
        return sorted(
            deduped,
            key=lambda span: (span.start, self.kinds.index(span.kind), span.end),
        )


def train_tagger(labelled: DataFrame, max_rows: int = 5000) -> Tagger:
    """Train the tagger on a hash-based sample of at most ``max_rows`` short labelled texts.

    ``labelled`` has ``text`` and ``spans`` of ``kind``, ``start`` and ``end`` in code points. Null
    lists and spans with a null field are ignored. With no training rows, the CRF predicts no spans.
    """
    sample = bounded_sample(
        labelled.select("text", "spans"), max_rows, "text"
    ).toArrow()
    return fit_tagger(sample["text"].combine_chunks(), sample["spans"].to_pylist())


def fit_tagger(texts: pa.Array, spans: list[list[dict] | None]) -> Tagger:
    annotations = [
        (row, span["kind"], span["start"], span["end"])
        for row, row_spans in enumerate(spans)
        for span in row_spans or ()
        if span and None not in span.values()
    ]
    kinds = (
        *PATTERN_KINDS,
        *sorted({kind for _, kind, _, _ in annotations} - {*PATTERN_KINDS}),
    )
    tokens = tokenize(texts)
    (rows, _), offsets = tokens.locate(np.array([tokens.starts, tokens.ends]))
    starts, ends = (rows << 32) + offsets
    labels = np.zeros(len(starts), np.int64)
    for row, kind, start, end in annotations:
        first_idx = np.searchsorted(ends, (row << 32) + start, "right")
        span_labels = labels[first_idx : np.searchsorted(starts, (row << 32) + end)]
        span_labels[:1], span_labels[1:] = (
            2 * kinds.index(kind) + 1,
            2 * kinds.index(kind) + 2,
        )

    freqs = {
        name: np.unique_counts(values) for name, values in tokens.attributes.items()
    }
    vocabs = {
        name: freq.values[freq.counts >= MIN_OCCURRENCES]
        for name, freq in freqs.items()
    }
    n_features = 2 + sum(
        len(vocabs[name]) * len(window) for name, window in FEATURE_TEMPLATES.items()
    )
    features = _extract_features(tokens, vocabs)
    n_labels = 2 * len(kinds) + 1
    crf = fit_crf(features, tokens.line_lengths, labels, n_features, n_labels)
    return Tagger(kinds, vocabs, crf)


def detect_pii(docs: DataFrame, tagger: Tagger, output_col: str = "spans") -> DataFrame:
    """Add the PII spans found in each full text as ``output_col``, overwriting it if it exists.

    Each span has ``kind``, ``start`` and exclusive ``end`` in code points, and ``by_pattern``.
    Spans are sorted by start, then kind, and may overlap. Null or empty texts have no spans.
    """

    def detect_batch(texts: pa.Array) -> pa.Array:
        fields = zip(
            Span._fields, [pa.string(), pa.int64(), pa.int64(), pa.bool_()], strict=True
        )
        return pa.array(tagger.spans(texts), pa.list_(pa.struct(fields)))

    return docs.withColumn(
        output_col, arrow_udf(detect_batch, SPANS_SCHEMA)(make_valid_utf8("text"))
    )


def mask_personal_data(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """Replace each PII span in ``text`` with its kind, e.g. ``[EMAIL]``, merging overlapping spans.

    No rows are dropped. Null texts, texts without PII and all other columns are unchanged.
    """

    def mask_batch(texts: pa.Array) -> pa.Array:
        spans_by_row = tagger.spans(texts)
        masked = [
            _mask_spans(texts[row].as_py(), spans)
            for row, spans in enumerate(spans_by_row)
            if spans
        ]
        has_spans = pa.array(map(bool, spans_by_row), pa.bool_())
        return pc.replace_with_mask(texts, has_spans, pa.array(masked, texts.type))

    return docs.withColumn(
        "text", arrow_udf(mask_batch, "string")(make_valid_utf8("text"))
    )


def _extract_features(tokens: Tokens, vocabs: dict[str, np.ndarray]) -> np.ndarray:
    """Return a matrix of feature IDs: a bias row followed by one row per template.

    Offsets outside the line and unknown values produce no feature. Otherwise an unusual shape
    alone would count as evidence of PII.
    """
    lengths = tokens.line_lengths
    n_before = concat_ranges(0, lengths)
    n_after = np.repeat(lengths, lengths) - 1 - n_before
    feature_rows = [np.ones_like(n_before)]
    base_id = 1
    for name, offsets in FEATURE_TEMPLATES.items():
        value_ids = lookup_ids(vocabs[name], tokens.attributes[name])
        for offset in offsets:
            in_line = n_before >= -offset if offset < 0 else n_after >= offset
            shifted_ids = np.roll(value_ids, -offset)
            feature_rows.append((shifted_ids + base_id) * (in_line & (shifted_ids > 0)))
            base_id += len(vocabs[name])
    return np.array(feature_rows)


def _mask_spans(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for span in spans:
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"[{span.kind.upper()}]"]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])
