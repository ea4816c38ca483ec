from random import Random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    make_documents,
    with_conflicting_columns,
    with_edge_case_rows,
    tokenize,
)
from travel_mart.llm.mixing import (
    DIMENSIONS,
    count_tokens_by_cell,
    sample_mixture,
    rebalance_corpus,
    rake,
    compute_temperature_targets,
    with_token_count_and_topic,
)


def test_correlated_dimensions_meet_target_shares(spark):
    rng, rows = Random(0), []
    for doc_id in range(6000):
        source = rng.choices(["crawl", "books", "spam", "a", None], [10, 4, 1, 1, 1])[0]
        lang = "de" if rng.random() < (0.7 if source == "books" else 0.2) else "en"
        values = doc_id, source, lang, rng.randrange(3), rng.randint(50, 150)
        rows.append(dict(zip(["doc_id", *DIMENSIONS, "n_tokens"], values)))
    docs = spark.createDataFrame(pa.Table.from_pylist(rows))
    targets = {
        "source": {"crawl": 5, "books": 4, "spam": 0, None: 1},
        "lang": {"en": 0.5, "de": 0.5},
        "topic": {"0": 0.6, "1": 0.4},
    }
    mixture = sample_mixture(
        docs, count_tokens_by_cell(docs, DIMENSIONS), targets, share=0.25
    ).toPandas()
    mixture["source"] = mixture.source.where(
        mixture.source.isin(["crawl", "books", "spam"]), "rest"
    )
    token_budget = 0.25 * mixture.n_tokens.sum()
    shares = {"source": [0.4, 0.5, 0.1, 0], "lang": [0.5, 0.5], "topic": [0.6, 0.4, 0]}
    for dimension, target_shares in shares.items():
        expected = (mixture.probability * mixture.n_tokens).groupby(
            mixture[dimension]
        ).sum() / token_budget
        sampled = (mixture.selected * mixture.n_tokens).groupby(
            mixture[dimension]
        ).sum() / token_budget
        assert expected.tolist() == pytest.approx(target_shares, abs=1e-5)
        assert sampled.tolist() == pytest.approx(target_shares, abs=0.05)


def test_high_cardinality_sources_get_individual_targets(spark):
    docs = spark.range(1000).selectExpr(
        "id doc_id",
        "string(id) source",
        "'en' lang",
        "0 topic",
        "if(id < 500, 400, 100) n_tokens",
    )
    mixture = rebalance_corpus(docs).orderBy("doc_id").toPandas()
    assert mixture.probability.tolist() == pytest.approx([5 / 12] * 500 + [5 / 6] * 500)


def test_distributed_raking_matches_in_memory_raking(spark):
    sources = {"crawl": 900, "books": 400, "scarce": 1, None: 100, "blank": 0}
    rows = [
        (s, lang, n * k)
        for s, n in sources.items()
        for lang, k in (("en", 3), ("de", 2))
    ]
    rows = [
        (doc_id, *row) for doc_id, row in enumerate(rows) if row[:2] != ("scarce", "en")
    ]
    records = [dict(zip(["doc_id", "source", "lang", "n_tokens"], row)) for row in rows]
    docs = spark.createDataFrame(pa.Table.from_pylist(records))
    cells = count_tokens_by_cell(docs, ["source", "lang"])

    def compute_probabilities(local_cells):
        mixture = sample_mixture(
            docs, cells, compute_temperature_targets(cells), local_cells=local_cells
        )
        return {(row.source, row.lang): row.probability for row in mixture.collect()}

    distributed = compute_probabilities(0)
    assert (
        distributed == pytest.approx(compute_probabilities(100), abs=1e-9)
        and distributed["scarce", "de"] == 1
    )


def test_rake_caps_probability_at_one_and_redistributes_shortfall():
    probabilities = rake(
        np.array([10.0, 390.0, 600.0]), [np.arange(3)], [np.ones(3)], share=0.5
    )
    assert probabilities == pytest.approx([1, 245 / 390, 245 / 600])


def test_conflicting_targets_are_logged(caplog):
    group_ids = np.arange(2)
    probabilities = rake(
        np.full(2, 100.0),
        [group_ids, group_ids],
        [np.array([9, 1]), np.array([1, 9])],
        share=0.1,
    )
    assert probabilities == pytest.approx([0.02, 0.18]) and "conflict" in caplog.text


def test_edge_case_rows_get_valid_probabilities(spark):
    rows = with_edge_case_rows(
        ["Harbour, harbour and a vessel", "the HARBOUR", "tied1x tied2x"]
    )
    docs = make_documents(spark, [(*row, None, None) for row in rows[:2]] + rows[2:])
    mixture = rebalance_corpus(
        with_token_count_and_topic(with_conflicting_columns(docs))
    ).collect()
    assert [row.n_tokens for row in mixture] == [
        len(tokenize(text)) for _, text in rows
    ]
    assert mixture[0].topic == mixture[1].topic is not None and mixture[3].topic is None
    assert all(0 <= row.probability <= 1 and row.cell == "theirs" for row in mixture)
