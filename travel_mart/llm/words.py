"""Vectorized word tokenization of Arrow columns, without creating a Python object per word."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from travel_mart.llm.arrays import (
    GOLDEN_GAMMA,
    to_binary_array,
    get_binary_buffers,
    uint64_windows,
    mix64,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
)

LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True)
class Words:
    """Word spans of a batch of texts, in order.

    Word ``i`` is ``data[starts[i]:ends[i]]``, and text ``t`` contains ``counts[t]`` words.
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    counts: np.ndarray

    def owners(self) -> np.ndarray:
        return parent_indices(self.counts)

    def hashes(self) -> np.ndarray:
        return hash_spans(self.data, self.starts, self.ends)

    def values(self) -> pa.Array:
        """Return the words as a binary array."""
        bounds = np.append(np.column_stack([self.starts, self.ends]), len(self.data))
        return to_binary_array(self.data, bounds).take(np.arange(0, len(bounds) - 1, 2))


def split_words(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace. Null texts produce no words."""
    data, offsets = to_newline_terminated_bytes(texts)
    return words_from_mask(
        (data != ord(" ")) & (data - np.uint8(ord("\t")) > 4), data, offsets
    )


def split_normalized_words(texts: pa.Array) -> Words:
    """Split texts into lowercase alphanumeric words. Null texts produce no words."""
    data, offsets = to_newline_terminated_bytes(pc.utf8_lower(texts))
    word_mask = (
        (data - np.uint8(ord("a")) < 26)
        | (data - np.uint8(ord("0")) < 10)
        | (data > 127)
    )
    # These UTF-8 lead bytes identify Latin-1 symbols and the punctuation and symbols from U+2000.
    for lead_byte, length in ((0xC2, 2), (0xE2, 3)):
        symbol_starts = np.flatnonzero(data == lead_byte)
        word_mask.put(symbol_starts[:, None] + np.arange(length), False, mode="clip")
    return words_from_mask(word_mask, data, offsets)


def to_newline_terminated_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return bytes and offsets, with a newline appended to each text so no word spans two texts."""
    return get_binary_buffers(
        pc.binary_join_element_wise(texts.cast(pa.string()).fill_null(""), "", "\n")
    )


def words_from_mask(
    word_mask: np.ndarray, data: np.ndarray, offsets: np.ndarray
) -> Words:
    bounds = np.flatnonzero(np.diff(word_mask, prepend=False))
    starts = bounds[::2].copy()
    ends = bounds[1::2].copy()
    return Words(data, starts, ends, np.diff(np.searchsorted(starts, offsets)))


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of all bytes in each span. Hashes are stable across processes."""
    limbs = uint64_windows(data)
    lengths = ends - starts
    hashes = mix64(limbs[starts] & LOW_BYTE_MASKS[np.minimum(lengths, 8)])
    long_spans = np.flatnonzero(lengths > 8)
    if len(long_spans):
        tail_counts = (lengths[long_spans] - 1) // 8
        span_indices = np.repeat(long_spans, tail_counts)
        offsets = 8 * concat_ranges(1, tail_counts)
        tail_limbs = (
            limbs[starts[span_indices] + offsets]
            & LOW_BYTE_MASKS[np.minimum(lengths[span_indices] - offsets, 8)]
        )
        tail_hashes = mix64(tail_limbs + offsets.astype(np.uint64) * GOLDEN_GAMMA)
        hashes[long_spans] += np.add.reduceat(
            tail_hashes, lengths_to_offsets(tail_counts)[:-1]
        )
    return mix64(hashes + lengths.astype(np.uint64))
