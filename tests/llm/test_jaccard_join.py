from itertools import combinations
from random import Random

import numpy as np
import pytest

from tests.llm.corpus import (
    sorted_tuples,
    make_documents,
    replace_random_words,
    prose,
    with_conflicting_columns,
    with_edge_case_rows,
    tokenize,
)
from travel_mart.llm import jaccard_join, set_trie
from travel_mart.llm.jaccard_join import cluster_near_duplicates


def brute_force_components(rows, width, percent):
    def build_shingles(text):
        words = tokenize(text, lower=True)
        starts = range(max(len(words) - width + 1, bool(words)))
        return {tuple(words[start : start + width]) for start in starts}

    sets = [build_shingles(text) for _, text in rows]
    degrees = [0] * len(rows)
    labels = [doc_id for doc_id, _ in rows]
    for a, b in combinations(
        [i for i, row in enumerate(rows) if row[0] is not None], 2
    ):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            degrees[a], degrees[b], to_merge = (
                degrees[a] + 1,
                degrees[b] + 1,
                (labels[a], labels[b]),
            )
            labels = [min(to_merge) if label in to_merge else label for label in labels]
    return [
        (row[0], len(s), label, degree)
        for row, s, label, degree in zip(rows, sets, labels, degrees)
    ]


def make_overlapping_texts():
    chain = [prose(1, 150)]
    for step in range(12):
        chain.append(replace_random_words(chain[-1], step, 2))
    variants = [
        replace_random_words(prose(2, 120), seed, seed % 4) for seed in range(40)
    ]
    boilerplate = [f"{prose(3, 60)} {prose(100 + n, n)}" for n in range(1, 15)]
    words = [f"w{n}" for n in range(23)]
    near_threshold = [" ".join(words), " ".join(words[:20]), " ".join(words[4:])]
    short_texts = ["A b", "a  B", "a b c", "É b", "é b"]
    texts = [
        *chain,
        *variants,
        *boilerplate,
        *near_threshold,
        *short_texts,
        prose(4, 9000),
        prose(4, 8900),
    ]
    Random(0).shuffle(texts)
    return texts


def test_clusters_and_degrees_match_brute_force(spark):
    rows = with_edge_case_rows(make_overlapping_texts())
    actual = cluster_near_duplicates(
        with_conflicting_columns(make_documents(spark, rows)), 4, 85
    )
    assert sorted_tuples(actual.collect()) == sorted_tuples(
        brute_force_components(rows, 4, 85)
    )


def test_splitting_skewed_buckets_and_salting_preserves_all_edges(
    spark, large_table_plans
):
    rows = with_edge_case_rows(
        text for text in make_overlapping_texts() if len(text) < 5000
    )
    actual = cluster_near_duplicates(
        make_documents(spark, rows), 5, 80, block_shingles=1500
    )
    assert sorted_tuples(actual.collect()) == sorted_tuples(
        brute_force_components(rows, 5, 80)
    )


def test_dense_cluster_avoids_all_pairs_comparison(spark, monkeypatch):
    near_duplicates = [
        replace_random_words(prose(6, 300), seed, 2) for seed in range(200)
    ]
    outliers = [
        replace_random_words(prose(6, 300), seed, n_edits)
        for seed, n_edits in enumerate((5, 6, 7))
    ]
    rows = with_edge_case_rows([*near_duplicates, *outliers])
    original_fn = jaccard_join._meetings
    row_counts = []

    def record_row_count(*tables):
        row_counts.append((result := original_fn(*tables)).count())
        return result

    monkeypatch.setattr(jaccard_join, "_meetings", record_row_count)
    actual = cluster_near_duplicates(
        make_documents(spark, rows), 5, 80, block_shingles=2500
    )
    assert sorted_tuples(actual.collect()) == sorted_tuples(
        brute_force_components(rows, 5, 80)
    )
    assert 0 < sum(row_counts) < 4 * len(rows)


def test_rejects_zero_similarity_threshold(spark):
    with pytest.raises(ValueError):
        cluster_near_duplicates(make_documents(spark, []), percent=0)


@pytest.mark.parametrize("percent", [30, 60, 100])
def test_trie_join_matches_brute_force(percent, monkeypatch):
    monkeypatch.setattr(set_trie, "MEMBERSHIP_CELLS", 70)
    rng = Random(percent)
    sets = [set(rng.sample(range(8), rng.randint(1, 8))) for _ in range(80)]
    sizes = np.array([len(elements) + rng.randint(0, 1) for elements in sets])
    sorted_sets = [np.array(sorted(elements)) for elements in sets]
    actual = set_trie.SetTrie(sorted_sets[:50], sizes[:50]).join(
        sorted_sets[50:], sizes[50:], 8, percent
    )
    assert sorted((a, 50 + b) for a, matches in actual for b in matches) == [
        (a, b)
        for a in range(50)
        for b in range(50, 80)
        if 100 * (overlap := len(sets[a] & sets[b]))
        >= percent * (sizes[a] + sizes[b] - overlap)
    ]
