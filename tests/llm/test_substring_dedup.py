from itertools import groupby
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    sorted_tuples,
    make_documents,
    replace_random_words,
    prose,
    with_conflicting_columns,
    with_edge_case_rows,
)
from travel_mart.llm.arrays import rebatch_by_key
from travel_mart.llm.substring_dedup import remove_duplicate_substrings
from travel_mart.llm.suffix_sort import deep_shallow_sort


def brute_force_deduplicate(rows, length):
    encoded_docs = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    first_doc_by_window = {}
    for doc_id, data in sorted(row for row in encoded_docs if row[0] is not None):
        for offset in range(len(data) - length + 1):
            first_doc_by_window.setdefault(data[offset : offset + length], doc_id)
    for doc_id, data in encoded_docs:
        duplicate_mask = [False] * len(data)
        for offset in range(len(data) - length + 1):
            if (
                doc_id is not None
                and first_doc_by_window[data[offset : offset + length]] < doc_id
            ):
                duplicate_mask[offset : offset + length] = [True] * length
        runs = groupby(range(len(data)), duplicate_mask.__getitem__)
        duplicate_runs = [list(run) for is_duplicate, run in runs if is_duplicate]
        retained = bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
        yield doc_id, len(data), [
            (run[0], run[-1] + 1) for run in duplicate_runs
        ], retained


def make_repetitive_texts():
    shared_line, rng = prose(1, 14), Random(0)
    texts = [
        f"{prose(10 + n, n % 7)} {shared_line} {prose(50 + n % 5, 9)}"
        for n in range(30)
    ]
    texts += [replace_random_words(prose(2, 200), seed, seed % 5) for seed in range(8)]
    texts += ["".join(rng.choices("ab", [30, 1], k=300)) for _ in range(6)]
    digits = "".join(rng.choices("0123456789", k=99))
    texts += [
        digits,
        f"<{digits[:49]}>",
        f"<{digits[49:]}>",
        digits[:25],
        digits[25:50],
        "z" * 60,
    ]
    rng.shuffle(texts)
    return [*texts, prose(3, 12_000), prose(3, 12_000)[60_000:62_000]]


@pytest.mark.parametrize(("length", "bucket_pieces"), [(50, 8192), (50, 3), (13, 20)])
def test_substring_deduplication_matches_brute_force(spark, length, bucket_pieces):
    rows = with_edge_case_rows(make_repetitive_texts())
    actual = remove_duplicate_substrings(
        with_conflicting_columns(make_documents(spark, rows)), length, bucket_pieces
    )
    actual = [
        (i, n, list(map(tuple, spans)), bytes(retained))
        for i, n, spans, retained in actual.collect()
    ]
    assert sorted_tuples(actual) == sorted_tuples(brute_force_deduplicate(rows, length))


def test_empty_input_returns_no_rows(spark):
    assert remove_duplicate_substrings(make_documents(spark, [])).collect() == []


@pytest.mark.parametrize(
    ("depth", "shallow"), [(50, 16), (21, 0), (16, 16), (5, 16), (50, 48)]
)
def test_deep_shallow_sort_matches_builtin_sort(depth, shallow):
    rng = Random(depth)
    data = bytes(rng.choices([0, 97, 255], [1, 40, 1], k=3000))
    starts = np.arange(len(data) - depth + 1)
    values = np.frombuffer(data, np.uint8)
    buckets = starts % 2
    order, is_first = deep_shallow_sort(values, starts, buckets, depth, shallow)
    keys = [(buckets[offset], data[offset : offset + depth]) for offset in order]
    assert sorted(order) == starts.tolist() and keys == sorted(keys)
    assert is_first.tolist() == [a != b for a, b in zip([None, *keys], keys)]


def test_rebatch_never_splits_a_key_across_batches():
    batches = [
        pa.record_batch({"key": keys}) for keys in ([1, 2], [2, 2], [2, 3], [4], [4, 5])
    ]
    regrouped = [batch["key"].to_pylist() for batch in rebatch_by_key(batches, "key")]
    assert regrouped == [[1], [2, 2, 2, 2], [3], [4, 4], [5]]
