"""Latent semantic analysis (LSA) using the top right singular vectors of a passage TF-IDF matrix.

The matrix has one row per corpus passage and is never collected. Tasks multiply their rows by a
shared random matrix, Spark sums the products, and only that sketch, whose size is fixed by the
vocabulary, is factorized. This is the single-pass Nyström variant of randomized SVD (Halko,
Martinsson and Tropp, "Finding structure with randomness", 2011).

Each text is stored as term ids in the binary column ``terms``, zero-padded to a whole number of
passages. Zero is also the id of all out-of-vocabulary words.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from travel_mart.llm.arrays import (
    to_binary_array,
    get_binary_buffers,
    mark_run_starts,
    rows_to_matrix,
    lengths_to_offsets,
    concat_ranges,
    find_runs,
    split_batches,
    matrix_to_batch,
)
from travel_mart.llm.frames import sum_vectors

PASSAGE_WORDS = 32
OVERSAMPLING = 8
# Sum vectors in row batches small enough to fit in the CPU cache.
ROW_BATCH_SIZE = 256


def term_dtype(n_terms: int) -> np.dtype:
    return np.promote_types(np.min_scalar_type(n_terms), np.uint16)


def chunk_and_pad(
    values: np.ndarray, lengths: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Split sequences into zero-padded, fixed-width rows; return the rows and per-sequence offsets."""
    offsets = lengths_to_offsets(-(-lengths // width))
    rows = np.zeros((offsets[-1], width), values.dtype)
    rows.put(concat_ranges(offsets[:-1] * width, lengths), values)
    return rows, offsets


def encode(terms: np.ndarray, lengths: np.ndarray, n_terms: int) -> pa.Array:
    passages, offsets = chunk_and_pad(
        terms.astype(term_dtype(n_terms)), lengths, PASSAGE_WORDS
    )
    return to_binary_array(passages.ravel(), offsets * PASSAGE_WORDS)


def decode(column: pa.Array, n_terms: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated term ids of all texts and the offset of each text."""
    data, offsets = get_binary_buffers(column)
    return data.view(term_dtype(n_terms)), offsets // term_dtype(n_terms).itemsize


def project(passages: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Sum the ``vectors`` indexed by each row of ``passages``."""
    sums = np.zeros((len(passages), vectors.shape[1]), np.float32)
    for start in range(0, len(passages), ROW_BATCH_SIZE):
        batch_sums = sums[start : start + ROW_BATCH_SIZE]
        for column in passages[start : start + ROW_BATCH_SIZE].T:
            batch_sums += vectors.take(column, axis=0)
    return sums


def fit_term_vectors(
    corpus: DataFrame, queries: np.ndarray, n_terms: int, rank: int
) -> np.ndarray:
    """Fit one vector per term, such that a passage's latent vector is the sum of its term vectors.

    The matrix contains the passages of both ``corpus`` and ``queries``. The two get equal total
    weight; otherwise the latent space would not distinguish the relatively few queries.
    """

    def count_doc_freqs(passages: np.ndarray) -> np.ndarray:
        sorted_terms = np.sort(passages, axis=1)
        counts = np.bincount(
            sorted_terms[np.diff(sorted_terms, prepend=0) != 0], minlength=n_terms + 1
        )
        counts[0] = len(passages)
        return counts[:, None]

    doc_freqs = _sum_over_passages(
        corpus, count_doc_freqs, n_terms, 1
    ) + count_doc_freqs(queries)
    idf = np.log1p(doc_freqs[0] / np.maximum(doc_freqs, 1))
    idf[0] = 0
    random_matrix = np.random.default_rng(0).standard_normal(
        (n_terms + 1, rank + OVERSAMPLING)
    )
    projection = (idf * random_matrix).astype(np.float32)

    def compute_gram_product(passages: np.ndarray) -> np.ndarray:
        return _project_transpose(passages, project(passages, projection), n_terms)

    corpus_product = _sum_over_passages(
        corpus, compute_gram_product, n_terms, random_matrix.shape[1]
    )
    products = corpus_product, compute_gram_product(queries)
    sketch = sum(
        idf * product / max((projection * product).sum(), 1e-9) for product in products
    )
    eigenvalues, eigenvectors = np.linalg.eigh(random_matrix.T @ sketch)
    above_tolerance = eigenvalues > 1e-6 * eigenvalues[-1]
    factor = (
        sketch
        @ eigenvectors[:, above_tolerance]
        / np.sqrt(eigenvalues[above_tolerance])
    )
    return (idf * np.linalg.svd(factor, full_matrices=False).U[:, :rank]).astype(
        np.float32
    )


def _project_transpose(
    passages: np.ndarray, vectors: np.ndarray, n_terms: int
) -> np.ndarray:
    """Apply the transpose of :func:`project`, summing passage vectors over each term's occurrences."""
    positions = np.flatnonzero(passages)
    positions = positions[np.argsort(passages.take(positions), kind="stable")]
    terms = passages.take(positions)
    run_starts, counts = find_runs(mark_run_starts(terms))
    postings, offsets = chunk_and_pad(
        positions // passages.shape[1] + 1, counts, PASSAGE_WORDS // 2
    )
    partial_sums = project(postings, np.pad(vectors, ((1, 0), (0, 0))))
    sums = np.zeros((n_terms + 1, vectors.shape[1]), np.float32)
    sums[terms[run_starts]] = np.add.reduceat(partial_sums, offsets[:-1])
    return sums


def _sum_over_passages(
    corpus: DataFrame,
    map_fn: Callable[[np.ndarray], np.ndarray],
    n_terms: int,
    width: int,
) -> np.ndarray:
    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((n_terms + 1, width))
        for batch in split_batches(batches, "terms"):
            total += map_fn(
                decode(batch["terms"], n_terms)[0].reshape(-1, PASSAGE_WORDS)
            )
        yield matrix_to_batch(total).filter(total.any(axis=1))

    partial_sums = corpus.select("terms").mapInArrow(
        sum_partition, "position long, vector array<float>"
    )
    return rows_to_matrix(
        sum_vectors(partial_sums, width).toArrow(), n_terms + 1, width
    )
