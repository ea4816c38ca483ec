"""Remove substrings from each document that also appear in an earlier document.

Equal substrings are adjacent in a suffix array. The suffix array of a corpus does not fit on one
machine, so it is built in buckets. Each window of ``length`` bytes selects an anchor, a substring
determined only by the window's content, so equal windows land in the same bucket. Consecutive
windows usually share an anchor and are shuffled together as one segment.

1. Count anchors by hash. Segments with a unique anchor cannot contain duplicates and are filtered
   out before the shuffle.
2. Shuffle the remaining segments to their buckets, where deep-shallow sorting orders their suffixes
   by the actual bytes. Hashes are only used for partitioning, so collisions cannot affect results.
3. Salt skewed buckets and sort each sub-bucket separately. Then repartition the windows not yet
   marked as duplicates by their full content and sort them again.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    expr,
    lit,
    pmod,
    sqrt,
    struct,
    substring,
    xxhash64,
)

from travel_mart.llm.arrays import (
    GOLDEN_GAMMA,
    to_binary_array,
    get_binary_buffers,
    mark_run_starts,
    uint64_windows,
    to_list_array,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    find_runs,
    split_batches,
    rebatch_by_key,
)
from travel_mart.llm.frames import (
    join_lookup,
    select_keyed_texts,
    filter_unique_keys,
    stored,
    deterministic_uniform,
)
from travel_mart.llm.suffix_sort import deep_shallow_sort
from travel_mart.llm.words import hash_spans

ROW_KEY = ["doc_id", "variant"]
SEGMENT_SCHEMA = "doc_id long, variant int, start int, lead int, piece binary"
MATCH_SCHEMA = "doc_id long, variant int, start int, end int, piece binary"
SEED_BYTES, MAX_LENGTH = 7, 4096
# Anchors are selected in blocks so that a position plus the window length fits in 16 bits.
BLOCK_BYTES = (1 << 16) - MAX_LENGTH
SAMPLED_SEGMENTS_PER_BUCKET = 64


def remove_duplicate_substrings(
    docs: DataFrame, length: int = 50, max_bucket_size: int = 8192
) -> DataFrame:
    """Remove every ``length``-byte window that also appears in a document with a lower ``doc_id``.

    Texts are compared as UTF-8 bytes. Matches are computed on the original input and never cross
    document boundaries. Returns one row per input row with ``doc_id``, ``n_bytes``, ``spans`` (the
    maximal removed ranges, with ``start`` and exclusive ``end``) and ``kept`` (the remaining
    bytes). ``kept`` is binary because a range may split a multi-byte character.

    Null texts are treated as empty. Duplicates within a document or between rows with the same id
    are preserved. Rows with a null id are left intact and do not affect other rows. Other columns
    are ignored. Buckets with more than ``max_bucket_size`` segments are salted, which does not
    change the result.
    """
    if not SEED_BYTES < length <= MAX_LENGTH:
        raise ValueError(f"length must be over {SEED_BYTES} and at most {MAX_LENGTH}")
    texts = select_keyed_texts(docs)
    segments = stored(
        _find_candidate_segments(texts.filter(col("doc_id").isNotNull()), length)
    )
    duplicate_ranges = _find_duplicate_ranges(segments, length, max_bucket_size)
    ranges_per_row = (
        duplicate_ranges.repartition(*ROW_KEY)
        .groupBy(*ROW_KEY)
        .agg(collect_list("start").alias("starts"), collect_list("end").alias("ends"))
    )
    return texts.join(ranges_per_row, ROW_KEY, "left").mapInArrow(
        _remove_byte_ranges,
        "doc_id long, n_bytes long, spans array<struct<start:long,end:long>>, kept binary",
    )


class Segments(NamedTuple):
    """Segments of a batch of texts.

    Segment ``i`` is ``data[starts[i]:ends[i]]`` and belongs to text ``owners[i]``. Its anchor is at
    byte offset ``leads[i]`` within the segment.
    """

    data: np.ndarray
    text_starts: np.ndarray
    owners: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    leads: np.ndarray


def split_into_segments(texts: pa.Array, length: int) -> Segments:
    """Split texts into maximal runs of windows sharing an anchor. Each window is in exactly one."""
    data, offsets = get_binary_buffers(texts)
    anchor_offsets = _compute_anchor_offsets(data, length)
    window_ends = np.maximum(offsets[1:] - length + 1, offsets[:-1])
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = anchor_offsets[1:] != anchor_offsets[:-1] - 1
    is_boundary[offsets] = is_boundary[window_ends] = True
    bounds = np.flatnonzero(is_boundary)
    first = np.searchsorted(bounds, offsets[:-1])
    last = np.searchsorted(bounds, window_ends)
    bound_indices = concat_ranges(first, last - first)
    starts = bounds[bound_indices]
    ends = bounds[bound_indices + 1] + length - 1
    return Segments(
        data,
        offsets[:-1],
        parent_indices(last - first),
        starts,
        ends,
        anchor_offsets[starts],
    )


def _num_anchor_candidates(length: int) -> int:
    return (length - SEED_BYTES + 1) // 2


def _anchor_length(length: int) -> int:
    return length - _num_anchor_candidates(length) + 1


def _compute_anchor_offsets(data: np.ndarray, length: int) -> np.ndarray:
    """Return the anchor's offset within the window starting at each byte.

    The offset is the position of the window's minimum-hash seed, modulo the number of candidates
    (Groot Koerkamp and Pibiri, "The mod-minimizer", 2024). This selects 25% fewer anchors than a
    standard minimizer.
    """
    num_candidates = _num_anchor_candidates(length)
    seeds = uint64_windows(np.concatenate([data, np.zeros(length, np.uint8)]))
    # Shifting the multiplier makes the bytes after the seed overflow out of the product.
    multiplier = GOLDEN_GAMMA << np.uint64(8 * (8 - SEED_BYTES))
    positions = np.arange(1 << 16, dtype=np.uint32)
    anchor_offsets = np.empty(len(data), np.int16)
    for start in range(0, len(data), BLOCK_BYTES):
        count = min(BLOCK_BYTES, len(data) - start)
        hashes = (
            seeds[start : start + count + 2 * num_candidates - 1] * multiplier
        ) >> np.uint64(48)
        minima = hashes.astype(np.uint32) << 16 | positions[: len(hashes)]
        width = 1
        while step := min(width, 2 * num_candidates - width):
            minima = np.minimum(minima[:-step], minima[step:])
            width = width + step
        distance = (minima - positions[:count]).astype(np.int16)
        anchor_offsets[start : start + count] = distance - np.int16(num_candidates) * (
            distance >= num_candidates
        )
    return anchor_offsets


def _find_candidate_segments(texts: DataFrame, length: int) -> DataFrame:
    """Return the segments whose anchor occurs more than once in the corpus."""

    def hash_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            segments = split_into_segments(batch["text"], length)
            anchor_starts = segments.starts + segments.leads
            hashes = hash_spans(
                segments.data, anchor_starts, anchor_starts + _anchor_length(length)
            ).view(np.int64)
            rows = batch.select(ROW_KEY).take(segments.owners)
            rows = rows.append_column(
                "number", pa.array(concat_ranges(0, np.bincount(segments.owners)))
            )
            yield rows.append_column("anchor", pa.array(hashes))

    def extract_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            segments, bitmaps = (
                split_into_segments(batch["text"], length),
                batch["unique"].flatten(),
            )
            first_segments = np.searchsorted(
                segments.owners, pc.list_parent_indices(batch["unique"])
            )
            bits = np.unpackbits(
                bitmaps.field("bits").to_numpy().view(np.uint8), bitorder="little"
            )
            word_indices, bit_indices = np.divmod(np.flatnonzero(bits), 64)
            is_candidate = np.ones(len(segments.starts), bool)
            is_candidate[
                (first_segments + 64 * bitmaps.field("word").to_numpy())[word_indices]
                + bit_indices
            ] = False
            row_indices, starts, ends, anchor_offsets = (
                column[is_candidate] for column in segments[2:]
            )
            columns = {
                "start": (starts - segments.text_starts[row_indices]).astype(np.int32),
                "lead": anchor_offsets.astype(np.int32),
                "piece": _extract_byte_slices(segments.data, starts, ends - starts),
            }
            yield pa.record_batch(
                {name: batch[name].take(row_indices) for name in ROW_KEY} | columns
            )

    anchors = texts.mapInArrow(
        hash_anchors, "doc_id long, variant int, number long, anchor long"
    )
    # Build a bitmap per text, with one bit set for each segment whose anchor is unique.
    unique_bitmaps = (
        filter_unique_keys(anchors, "anchor")
        .repartition(*ROW_KEY)
        .groupBy(*ROW_KEY, expr("number div 64").alias("word"))
        .agg(expr("bit_or(shiftleft(1L, int(number % 64)))").alias("bits"))
        .groupBy(*ROW_KEY)
        .agg(collect_list(struct("word", "bits")).alias("unique"))
    )
    return texts.join(stored(unique_bitmaps), ROW_KEY, "left").mapInArrow(
        extract_candidates, SEGMENT_SCHEMA
    )


def _find_duplicate_ranges(
    segments: DataFrame, length: int, max_bucket_size: int
) -> DataFrame:
    """Return ``start``/``end`` ranges covering all windows that appear in earlier documents."""
    anchor = xxhash64(substring("piece", col("lead") + 1, _anchor_length(length)))
    # Sampling is only used to detect skew; a skewed bucket that it misses is sorted unsalted.
    fraction = min(1.0, SAMPLED_SEGMENTS_PER_BUCKET / max_bucket_size)
    estimated_size = col("count") / fraction
    skewed_buckets = (
        segments.filter(deterministic_uniform(0, "doc_id", "start") < fraction)
        .groupBy(anchor.alias("anchor"))
        .count()
        .filter(estimated_size > max_bucket_size)
        # Use sqrt(n) salts so that buckets in both sort passes hold at most about sqrt(n) segments.
        .select("anchor", ceil(sqrt(estimated_size)).alias("parts"))
    )
    salted = join_lookup(
        segments.withColumn("anchor", anchor), stored(skewed_buckets), "anchor"
    ).select(
        *segments.columns, pmod(xxhash64("doc_id", "start"), "parts").alias("part")
    )
    first_pass = stored(
        _find_duplicates_by_bucket(salted, xxhash64(anchor, "part"), length)
    )
    unresolved = first_pass.filter(col("piece").isNotNull()).select(
        *ROW_KEY,
        "start",
        lit(0).alias("lead"),
        "piece",
        lit(None).cast("long").alias("part"),
    )
    duplicates = first_pass.filter(col("piece").isNull())
    return duplicates.union(
        _find_duplicates_by_bucket(unresolved, xxhash64("piece"), length)
    )


def _find_duplicates_by_bucket(
    segments: DataFrame, bucket: Column, length: int
) -> DataFrame:
    partitioned = (
        segments.repartition(bucket)
        .withColumn("bucket", bucket)
        .sortWithinPartitions("bucket")
    )
    return partitioned.mapInArrow(
        partial(_find_duplicates_in_partition, length=length), MATCH_SCHEMA
    )


def _find_duplicates_in_partition(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    """Yield duplicate ranges, plus the windows from salted buckets that need a second pass.

    ``piece`` is null for a duplicate range and holds the bytes of an unresolved window.
    """
    for batch in rebatch_by_key(batches, "bucket"):
        # Identical segments have identical suffixes, so only sort those from the earliest document.
        doc_ids = batch["doc_id"].to_numpy()
        segment_codes = pc.dictionary_encode(batch["piece"]).indices
        min_doc_ids = np.full(len(batch), np.iinfo(np.int64).max)
        np.minimum.at(min_doc_ids, segment_codes.to_numpy(), doc_ids)
        is_copy = doc_ids > min_doc_ids[segment_codes]
        copies = batch.filter(is_copy)
        batch = batch.filter(~is_copy)
        yield _build_match_batch(
            copies, 0, pc.binary_length(copies["piece"]).to_numpy()
        )

        data, offsets = get_binary_buffers(batch["piece"])
        window_counts = np.diff(offsets) - length + 1
        row_indices = parent_indices(window_counts)
        window_offsets = concat_ranges(0, window_counts)
        # Equal windows have the same anchor offset, so use it to subdivide each bucket.
        base_keys = (
            np.cumsum(mark_run_starts(batch["bucket"].to_numpy())) * length
            + batch["lead"].to_numpy()
        )
        starts = offsets[row_indices] + window_offsets
        order, is_first = deep_shallow_sort(
            data, starts, base_keys[row_indices] - window_offsets, length
        )

        doc_ids, (run_starts, run_lengths) = batch["doc_id"].to_numpy()[
            row_indices[order]
        ], find_runs(is_first)
        is_duplicate = np.empty(len(order), bool)
        is_duplicate[order] = doc_ids > np.repeat(
            np.minimum.reduceat(doc_ids, run_starts), run_lengths
        )
        source_rows = batch.select([*ROW_KEY, "start"])
        run_starts, run_lengths = find_runs(mark_run_starts(row_indices, is_duplicate))
        run_starts, run_lengths = (
            run_starts[is_duplicate[run_starts]],
            run_lengths[is_duplicate[run_starts]],
        )
        yield _build_match_batch(
            source_rows.take(row_indices[run_starts]),
            window_offsets[run_starts],
            run_lengths + length - 1,
        )

        is_salted = batch["part"].is_valid().to_numpy(zero_copy_only=False)
        if len(unresolved := np.flatnonzero(~is_duplicate & is_salted[row_indices])):
            windows = _extract_byte_slices(
                data, starts[unresolved], np.full(len(unresolved), length)
            )
            yield _build_match_batch(
                source_rows.take(row_indices[unresolved]),
                window_offsets[unresolved],
                length,
                windows,
            )


def _build_match_batch(
    source_rows: pa.RecordBatch,
    offsets: np.ndarray | int,
    lengths: np.ndarray | int,
    windows: pa.Array | None = None,
) -> pa.RecordBatch:
    starts = source_rows["start"].to_numpy() + offsets
    columns = {
        "start": starts.astype(np.int32),
        "end": (starts + lengths).astype(np.int32),
        "piece": (
            pa.nulls(len(source_rows), pa.binary()) if windows is None else windows
        ),
    }
    return pa.record_batch({name: source_rows[name] for name in ROW_KEY} | columns)


def _extract_byte_slices(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> pa.Array:
    """Extract short, possibly overlapping slices of ``data`` as a binary array."""
    width = lengths.max(initial=1)
    padded = np.concatenate([data, np.zeros(width, np.uint8)])
    windows = np.lib.stride_tricks.sliding_window_view(padded, width)[starts]
    return to_binary_array(
        windows[np.arange(width) < lengths[:, None]], lengths_to_offsets(lengths)
    )


def _remove_byte_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        data, offsets = get_binary_buffers(batch["text"])
        row_indices = pc.list_parent_indices(batch["starts"]).to_numpy()
        # Sorting starts and ends independently does not change the union of the ranges.
        starts, ends = (
            np.sort(batch[name].flatten().to_numpy() + offsets[row_indices])
            for name in ("starts", "ends")
        )
        run_starts, run_lengths = find_runs(
            mark_run_starts(row_indices) | (starts > np.roll(ends, 1))
        )
        row_indices, starts, ends = (
            row_indices[run_starts],
            starts[run_starts],
            ends[run_starts + run_lengths - 1],
        )

        slice_lengths = np.diff(
            np.column_stack([starts, ends]).ravel(), prepend=0, append=len(data)
        )
        kept_bytes = data[
            np.repeat(np.arange(len(slice_lengths)) % 2 == 0, slice_lengths)
        ]
        counts = np.bincount(row_indices, minlength=len(batch))
        spans = pa.StructArray.from_arrays(
            [starts - offsets[row_indices], ends - offsets[row_indices]],
            ["start", "end"],
        )
        columns = {
            "doc_id": batch["doc_id"],
            "n_bytes": np.diff(offsets),
            "spans": to_list_array(spans, counts),
            "kept": to_binary_array(
                kept_bytes,
                offsets - lengths_to_offsets(ends - starts)[lengths_to_offsets(counts)],
            ),
        }
        yield pa.record_batch(columns)
