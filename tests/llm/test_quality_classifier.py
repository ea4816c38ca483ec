import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import struct

from tests.llm.corpus import (
    make_documents,
    prose,
    with_conflicting_columns,
    with_edge_case_rows,
)
from travel_mart.llm.quality_classifier import (
    fit_quality_model,
    drop_low_quality,
    score_quality,
)
from travel_mart.llm.rule_ensemble import fit_rule_ensemble, fit_lasso_logistic


def make_labels(spark, labels):
    ids = pa.array(range(len(labels)), pa.int64())
    table = pa.table({"doc_id": ids, "quality": pa.array(labels, pa.int32())})
    return spark.createDataFrame(table)


def test_model_generalizes_to_unseen_documents(spark):
    # Corrupt every other text to create low-quality examples.
    transforms = [str, str.upper, str, lambda text: text.replace(" ", " | ")]
    rows = with_edge_case_rows(transforms[n % 4](prose(n, 40 + n)) for n in range(300))
    docs = with_conflicting_columns(make_documents(spark, rows))
    labels_df = make_labels(spark, [1 - n % 2 for n in range(150)] + [None, 7])
    model = fit_quality_model(docs, labels_df, max_rows=120)
    assert 0 < len(model.weights) < 30 and " if " in str(model)

    filtered_df = drop_low_quality(docs, model)
    assert filtered_df.columns == docs.columns
    assert sorted(
        row.doc_id for row in filtered_df.filter("doc_id BETWEEN 150 AND 299").collect()
    ) == [*range(150, 300, 2)]
    scores = {row.text: row.score for row in score_quality(docs, model).collect()}
    assert (
        all(0 < score < 1 for score in scores.values()) and scores[None] == scores[""]
    )


def test_score_defaults_to_half_without_labels(spark):
    docs = make_documents(spark, [(1, "some text")])
    assert (
        score_quality(docs, fit_quality_model(docs, make_labels(spark, [])))
        .first()
        .score
        == 0.5
    )


def test_compiled_rules_match_model_probabilities(spark):
    features = dict(zip("abc", np.random.default_rng(0).random((3, 1500))))
    labels = (features["a"] > 0.5) & (features["b"] < 0.4)
    model = fit_rule_ensemble(
        {name: f[:1000] for name, f in features.items()}, labels[:1000] * 1
    )
    log_odds = model.intercept + sum(
        weight * np.all([condition.holds(features) for condition in rule], axis=0)
        for rule, weight in model.weights.items()
    )
    features_df = spark.createDataFrame(pa.table(features))
    probabilities = np.ravel(
        features_df.select(model.probability(struct("*"))).collect()
    )
    assert probabilities == pytest.approx(1 / (1 + np.exp(-log_odds)))
    assert ((probabilities > 0.5) == labels)[1000:].mean() > 0.98


def test_lasso_converges_to_optimum():
    rng = np.random.default_rng(0)
    design = np.vstack([np.ones(800), rng.random((12, 800)) < 0.4])
    labels = rng.random(800) < 1 / (1 + np.exp(1 - 3 * design[1] + 2 * design[2]))
    weights = fit_lasso_logistic(design, labels, penalty=0.02)
    gradient = design @ (1 / (1 + np.exp(-weights @ design)) - labels) / 800
    assert (
        np.flatnonzero(weights).tolist() == [0, 1, 2]
        and np.abs(gradient).max() < 0.0201
    )
    assert gradient[:3] == pytest.approx([0, -0.02, 0.02], abs=1e-4)
