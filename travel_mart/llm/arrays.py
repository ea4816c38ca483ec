"""NumPy and Arrow utilities for variable-length sequences stored in one flat array."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
# Bytes of text per slice, sized so that intermediate arrays fit in the CPU cache.
SLICE_BYTES = 1 << 20


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each sequence, followed by the end offset of the last."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the index of the sequence that each element belongs to."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def mark_run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return a mask that is true at the first element and wherever any key changes."""
    is_run_start = np.zeros(len(keys[0]), bool)
    is_run_start[:1] = True
    for key in keys:
        is_run_start[1:] |= key[1:] != key[:-1]
    return is_run_start


def find_runs(is_run_start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run, given a mask of run starts."""
    starts = np.flatnonzero(is_run_start)
    return starts, np.diff(starts, append=len(is_run_start))


def lookup_ids(
    vocabulary: np.ndarray | pa.Array, values: np.ndarray | pa.Array
) -> np.ndarray:
    """Return each value's 1-based index in ``vocabulary``, or 0 if it is not found."""
    return (
        pc.index_in(pa.array(values), pa.array(vocabulary)).fill_null(-1).to_numpy() + 1
    )


def uint64_windows(data: np.ndarray, byte_order: str = "<") -> np.ndarray:
    """Return the 8-byte sliding window at each offset as a uint64, zero-padding the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), f"{byte_order}u8", padded, strides=1)


def get_binary_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data and offset buffers of a string or binary column, treating nulls as empty."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        column.offset : column.offset + len(column) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the slices of ``data`` between consecutive offsets."""
    byte_offsets = (offsets * data.itemsize).astype(np.int64)
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def matrix_to_batch(matrix: np.ndarray) -> pa.RecordBatch:
    """Convert a matrix to a record batch with schema ``position long, vector array<float>``."""
    n_rows, n_cols = matrix.shape
    vectors = to_list_array(matrix.astype(np.float32).ravel(), np.full(n_rows, n_cols))
    return pa.record_batch({"position": np.arange(n_rows), "vector": vectors})


def rows_to_matrix(table: pa.Table, n_rows: int, n_cols: int) -> np.ndarray:
    """Rebuild a matrix from :func:`matrix_to_batch` rows, filling missing positions with zeros."""
    matrix = np.zeros((n_rows, n_cols))
    values = pc.list_flatten(table["vector"]).to_numpy()
    matrix[table["position"].to_numpy()] = values.reshape(-1, n_cols)
    return matrix


def slice_by_size(sizes: np.ndarray, budget: int) -> Iterator[slice]:
    """Split a sequence into slices whose total size exceeds ``budget`` by at most one element."""
    starts, lengths = find_runs(
        mark_run_starts(lengths_to_offsets(sizes)[:-1] // budget)
    )
    return map(slice, starts.tolist(), (starts + lengths).tolist())


def slice_by_bytes(column: pa.Array, budget: int = SLICE_BYTES) -> Iterator[slice]:
    """Split a string or binary column into row slices of roughly ``budget`` bytes."""
    return slice_by_size(pc.binary_length(column).fill_null(0).to_numpy(), budget)


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text", budget: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches so that each holds roughly ``budget`` bytes of ``column``."""
    for batch in batches:
        for row_slice in slice_by_bytes(batch[column], budget):
            yield batch[row_slice]


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Regroup batches sorted by an integer key so that all rows for a key are in one batch."""
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        keys = batch[key].to_numpy()
        last_group_start = int(np.searchsorted(keys, keys[-1]))
        if last_group_start or (pending and pending[-1][key][-1].as_py() != keys[0]):
            yield pa.concat_batches([*pending, batch[:last_group_start]])
            pending = []
        pending.append(batch[last_group_start:])
    if pending:
        yield pa.concat_batches(pending)
