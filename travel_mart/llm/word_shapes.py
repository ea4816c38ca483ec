"""Batch tokenization and word-shape feature extraction for sequence tagging."""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from travel_mart.llm.arrays import mark_run_starts, uint64_windows
from travel_mart.llm.words import (
    LOW_BYTE_MASKS,
    hash_spans,
    to_newline_terminated_bytes,
    words_from_mask,
)

_CONNECTOR_CHARS = ".@-_+/()"
GAP_BYTES = 3


def _build_lookup_table(groups: dict[str, int], default: int = 0) -> np.ndarray:
    table = np.full(256, default, np.uint8)
    for characters, value in groups.items():
        table[list(characters.encode("latin-1"))] = value
    return table


# "Dr-42" has the shape "Xx-dd", and 0 marks a token delimiter. All non-ASCII characters other than
# uppercase letters are treated as lowercase.
_LOWERCASE_CHARS = string.ascii_lowercase + "".join(map(chr, range(128, 256)))
SHAPES = _build_lookup_table(
    {
        string.ascii_uppercase: ord("X"),
        _LOWERCASE_CHARS: ord("x"),
        string.digits: ord("d"),
    }
    | {char: ord(char) for char in _CONNECTOR_CHARS}
)
# Latin, Greek and Cyrillic uppercase letters fit in two UTF-8 bytes.
IS_CAPITAL = np.array([chr(code).isupper() for code in range(0x800)])
CHAR_CLASS_FLAGS = _build_lookup_table(
    {"X": 1, "x": 2, "d": 4, ".": 8, "@": 16, "-_/": 32, "+()": 64}
)
# Lengths up to 4 get their own bucket; longer ones are rounded down to one of these boundaries.
LENGTH_BUCKETS = np.searchsorted(
    [1, 2, 3, 4, 5, 7, 10, 14, 20, 28], np.arange(29), "right"
)


@dataclass(frozen=True)
class Tokens:
    """Byte offsets and hashed features of tokens. Each line forms one sequence."""

    data: np.ndarray
    text_starts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    line_lengths: np.ndarray
    attributes: dict[str, np.ndarray]

    def locate(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Map each byte position to a text index and a code point offset within that text."""
        text_indices = np.searchsorted(self.text_starts, positions, "right") - 1
        starts = self.text_starts[text_indices]
        continuations = np.flatnonzero(self.data & 0xC0 == 0x80)
        num_continuations = np.searchsorted(continuations, positions) - np.searchsorted(
            continuations, starts
        )
        return text_indices, positions - starts - num_continuations


def tokenize(texts: pa.Array) -> Tokens:
    """Split texts into runs of letters, digits and connectors, excluding a trailing period."""
    data, offsets = to_newline_terminated_bytes(texts)
    shapes = np.frombuffer(bytearray(data).translate(SHAPES), np.uint8)
    two_byte_starts = np.flatnonzero(data[:-1] >> 5 == 0b110)
    capitals = two_byte_starts[
        IS_CAPITAL[
            (data[two_byte_starts] & 0x1F).astype(int) << 6
            | data[two_byte_starts + 1] & 0x3F
        ]
    ]
    shapes[capitals] = shapes[capitals + (data[capitals + 1] > 127)] = ord("X")
    shapes[:-1] *= (shapes[:-1] != ord(".")) | (shapes[1:] != 0)
    words = words_from_mask(shapes != 0, data, offsets)
    starts, ends = words.starts, words.ends
    # The short shape (the "outline" feature) collapses repeated symbols: "Xx-dd" becomes "Xx-d".
    short_shape_data = shapes.take(np.flatnonzero(mark_run_starts(shapes)))
    short_shapes = words_from_mask(short_shape_data != 0, short_shape_data, offsets[:1])

    def bucketize(lengths: np.ndarray) -> np.ndarray:
        return LENGTH_BUCKETS.take(lengths, mode="clip")

    char_flags = np.bitwise_or.reduceat(
        CHAR_CLASS_FLAGS.take(short_shape_data), short_shapes.starts
    )
    length_bits = (
        bucketize(ends - starts) << 12
        | bucketize(short_shapes.ends - short_shapes.starts) << 8
    )
    gap_sizes = np.minimum(np.append(starts, len(data))[1:] - ends, GAP_BYTES)
    gaps = uint64_windows(data)[ends] & LOW_BYTE_MASKS[gap_sizes]
    line_ends = np.unique(np.searchsorted(starts, np.flatnonzero(data == ord("\n"))))
    line_ends = line_ends[line_ends > 0]
    gaps[line_ends - 1] = ord("\n")
    attributes = {
        # Include the trailing delimiter in the word feature: "Dr. " is a signal, but "dr " is not.
        "word": hash_spans(data | (shapes == ord("X")) * np.uint8(32), starts, ends)
        + gaps,
        "shape": hash_spans(shapes, starts, ends),
        "outline": short_shapes.hashes(),
        "make": (length_bits | char_flags).astype(np.uint64),
        "gap": gaps,
    }
    return Tokens(
        data, offsets[:-1], starts, ends, np.diff(line_ends, prepend=0), attributes
    )
