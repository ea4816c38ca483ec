from random import Random

import numpy as np
import pyarrow as pa

from tests.llm.corpus import (
    make_documents,
    replace_random_words,
    prose,
    with_conflicting_columns,
    with_edge_case_rows,
)
from travel_mart.llm.decontamination import (
    lcs_length,
    build_contamination_report,
    find_contamination,
)
from travel_mart.llm.latent_space import PASSAGE_WORDS, encode, fit_term_vectors

BENCHMARK_ITEMS = [
    prose(1000 + n, 14 + 7 * n % 90).replace("\n", " ") for n in range(150)
]


def make_benchmark(spark, texts, answers=None):
    ids = pa.array(range(len(texts)), pa.int64())
    columns = {"item_id": ids, "text": pa.array(texts, pa.string())}
    return spark.createDataFrame(
        pa.table(columns | ({"answer": answers} if answers else {}))
    )


def hidden(text, seed):
    return f"{prose(seed, seed % 70)} {text} {prose(-seed, 40)}"


def test_flags_copies_and_paraphrases_but_not_clean_documents(spark):
    copies = [hidden(item, 2000 + n) for n, item in enumerate(BENCHMARK_ITEMS)]
    edited = [
        replace_random_words(item.upper(), n, item.count(" ") // 4)
        for n, item in enumerate(BENCHMARK_ITEMS)
    ]
    paraphrases = [hidden(item, 3000 + n) for n, item in enumerate(edited)]
    long_items = [item.split() for item in BENCHMARK_ITEMS if len(item) > 300]
    shuffled = [" ".join(Random(0).sample(words, len(words))) for words in long_items]
    clean = [prose(n, 300) for n in range(200)] + shuffled
    rows = with_edge_case_rows(
        [*copies, *paraphrases, f"{prose(5, 20_000)} {BENCHMARK_ITEMS[0]}", *clean]
    )
    docs = with_conflicting_columns(make_documents(spark, rows))
    items = [*BENCHMARK_ITEMS, None, "", "?!"]
    report = build_contamination_report(docs, make_benchmark(spark, items)).collect()
    assert len(report) == len(rows)
    flagged = {row.doc_id: row for row in report if row.contaminated}
    assert {n: row.item_id for n, row in flagged.items()} == {
        n: n % 150 for n in range(301)
    }
    assert all(flagged[n].coverage == 1 and flagged[n].n_items == 1 for n in range(150))


def test_flags_excerpts_but_requires_answer_for_loose_paraphrases(spark):
    paraphrase = replace_random_words(BENCHMARK_ITEMS[5], 1, 24)
    essay = prose(77, 300)
    rows = [
        (1, f"{paraphrase} It is forty-two."),
        (2, f"{paraphrase} It is seven."),
        (3, BENCHMARK_ITEMS[9]),
    ]
    rows += [
        (4, hidden(essay[500:750], 4)),
        *[(10 + n, prose(n, 300)) for n in range(40)],
    ]
    answers = ["Forty two" if n == 5 else None for n in range(13)]
    items = make_benchmark(spark, [*BENCHMARK_ITEMS[:12], essay], answers)
    leaks = find_contamination(make_documents(spark, rows), items, block_chars=4000)
    actual = leaks.select("doc_id", "item_id", "has_answer").collect()
    assert sorted(actual) == [(1, 5, True), (3, 9, True), (4, 12, False)]


def surround_with_benchmark_words(words, seed):
    """Pad ``words`` with random benchmark words, which have comparable latent-space weight."""
    padding = Random(seed).sample(" ".join(BENCHMARK_ITEMS).split(), 80)
    return " ".join([*padding[: seed % 41], *words, *padding[40 + seed % 3 * 20 :]])


def test_detects_excerpts_at_every_offset_unless_below_minimum_length(spark):
    essay = prose(77, 300).split()
    rows = [
        (offset, surround_with_benchmark_words(essay[offset : offset + 20], offset))
        for offset in range(281)
    ]
    rows += [
        (1000 + offset, " ".join(essay[offset : offset + 19])) for offset in range(282)
    ]
    leaks = find_contamination(
        make_documents(spark, rows),
        make_benchmark(spark, [*BENCHMARK_ITEMS, " ".join(essay)]),
    )
    actual = sorted(leaks.select("doc_id", "item_id").collect())
    assert len(actual) == 281 and actual == [(offset, 150) for offset in range(281)]


def test_detects_short_items_verbatim_and_with_inserted_word(spark):
    short_items = [[f"w{n}x{i}" for i in range(1 + n % 12)] for n in range(120)]
    rows = [
        (n, surround_with_benchmark_words(words, n))
        for n, words in enumerate(short_items)
    ]
    with_insertion = {
        n: [*w[:4], "indeed", *w[4:]] for n, w in enumerate(short_items) if len(w) >= 10
    }
    rows += [
        (120 + n, surround_with_benchmark_words(words, n))
        for n, words in with_insertion.items()
    ]
    items = make_benchmark(spark, [*map(" ".join, short_items), *BENCHMARK_ITEMS])
    actual = sorted(
        find_contamination(make_documents(spark, rows), items)
        .select("doc_id", "item_id")
        .collect()
    )
    assert len(actual) == len(rows) and actual == [(n, n % 120) for n, _ in rows]


def test_empty_benchmark_flags_no_documents(spark):
    report = build_contamination_report(
        make_documents(spark, [(1, BENCHMARK_ITEMS[0])]), make_benchmark(spark, [])
    )
    assert [(row.contaminated, row.n_items) for row in report.collect()] == [(False, 0)]


def test_latent_space_preserves_dot_products_of_low_rank_matrix(spark):
    topics = np.random.default_rng(0).integers(1, 61, (6, PASSAGE_WORDS))
    passages = topics[np.arange(40) % 5]
    corpus = pa.table(
        {"terms": encode(passages.ravel(), np.full(20, 2 * PASSAGE_WORDS), 60)}
    )
    vectors = fit_term_vectors(spark.createDataFrame(corpus), topics[5:], 60, rank=6)
    counts = np.array(
        [np.bincount(row, minlength=61) for row in [*passages, topics[5]]]
    )
    tf_idf = counts * np.log1p(len(counts) / np.maximum((counts > 0).sum(axis=0), 1))
    latent = counts @ vectors
    np.testing.assert_allclose(latent @ latent.T, tf_idf @ tf_idf.T, rtol=1e-3)


def test_lcs_length_matches_dynamic_programming_reference():
    rng = Random(0)
    for _ in range(200):
        item, text = (rng.choices(range(1, 5), k=rng.randint(0, 70)) for _ in range(2))
        row = [0] * (len(item) + 1)
        for term in text:
            prev_row, row = row, [0]
            for i, item_term in enumerate(item):
                row.append(
                    prev_row[i] + 1
                    if term == item_term
                    else max(prev_row[i + 1], row[i])
                )
        assert lcs_length(item, text) == row[-1]
