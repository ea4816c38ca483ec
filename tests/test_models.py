"""Evaluate the models against simple baselines on held-out data and check for data leakage."""

from collections import Counter, defaultdict
from datetime import date
from itertools import product

import numpy as np
import pandas as pd
import pytest

from tests.awkward import build_edge_case_tables
from tests.builders import at, make_booking, make_flight, write_export
from tests.support import assert_same_rows, create_df, query
from travel_mart.operators.clustering import k_means
from travel_mart.plans import models
from travel_mart.plans.trips_sql import HOME_MARKET_FILTER, confirmed, latest

DATED_TRIPS = f"""
SELECT uci, destination_country, departure_ts FROM {confirmed()}
WHERE {HOME_MARKET_FILTER} AND destination_country IS NOT NULL AND departure_ts IS NOT NULL
"""

HELD_OUT_BOOKINGS = f"""
SELECT uci, flight_id, (epoch_us(departure_ts) - epoch_us(confirmed_ts)) / 86400e6,
    booking_status IS NOT DISTINCT FROM 'CANCELLED'
FROM {latest()} JOIN flights USING (flight_id) JOIN (
    SELECT uci, flight_id, min(event_ts) AS confirmed_ts FROM flight_bookings
    WHERE booking_status = 'CONFIRMED' AND event_ts IS NOT NULL GROUP BY ALL
) USING (uci, flight_id)
WHERE departure_ts >= '2024-07-01' AND departure_ts < '2025-01-01'
"""


def area_under_curve(scores: pd.Series, labels: pd.Series) -> float:
    return (scores.rank()[labels].mean() - (labels.sum() + 1) / 2) / (~labels).sum()


def within_cluster_sum_of_squares(points: np.ndarray, labels: np.ndarray) -> float:
    clusters = [points[labels == label] for label in set(labels)]
    return sum(((cluster - cluster.mean(axis=0)) ** 2).sum() for cluster in clusters)


def write_export_cancelled_from(cutoff_date: str, output_dir) -> str:
    """Export the edge-case tables, cancelling all bookings departing on or after `cutoff_date`."""
    tables = build_edge_case_tables()
    departures = {row["flight_id"]: row["departure_ts"] for row in tables["flights"]}
    tables["flight_bookings"] += [
        make_booking(row["uci"], row["flight_id"], "CANCELLED", "2030-01-01")
        for row in tables["flight_bookings"]
        if (departures.get(row["flight_id"]) or at("2000-01-01")) >= at(cutoff_date)
    ]
    return write_export(output_dir, **tables)


@pytest.mark.parametrize(
    ("model", "first_unseen_day"),
    [
        (models.predict_cancellation, "2024-07-01"),
        (models.forecast_country_demand, "2024-10-01"),
        (models.recommend_destinations, "2024-07-01"),
    ],
)
def test_model_does_not_leak_future_data(
    spark, awkward, tmp_path, model, first_unseen_day
):
    original_rows, modified_rows = [
        model(spark, export).drop("cancelled", "actual_passengers").collect()
        for export in (awkward, write_export_cancelled_from(first_unseen_day, tmp_path))
    ]
    assert original_rows and all(None not in row for row in original_rows)
    assert_same_rows(original_rows, modified_rows)


def test_cancellation_model_meets_auc_and_calibration_thresholds(spark, large_sample):
    result = models.predict_cancellation(spark, large_sample)
    assert_same_rows(
        result.drop("probability").collect(), query(HELD_OUT_BOOKINGS, large_sample)
    )

    predictions = result.toArrow().to_pandas()
    baseline_auc = area_under_curve(predictions.lead_days, predictions.cancelled)
    assert predictions.probability.between(0, 1).all()
    assert (
        area_under_curve(predictions.probability, predictions.cancelled)
        >= baseline_auc - 0.03
    )
    assert predictions.probability.mean() == pytest.approx(
        predictions.cancelled.mean(), abs=0.07
    )


def test_cancellation_probability_defaults_to_half_without_training_data(
    spark, tmp_path
):
    flights = [make_flight("f", departure_ts=at("2024-08-01"))]
    export = write_export(
        tmp_path,
        flights=flights,
        flight_bookings=[make_booking("A", "f")],
        passengers=[],
    )
    assert models.predict_cancellation(
        spark, export
    ).first().probability == pytest.approx(0.5)


def test_forecast_beats_country_mean_baseline(spark, large_sample):
    trips = query(DATED_TRIPS, large_sample)
    monthly_counts = Counter(
        (country, time.date().replace(day=1)) for _, country, time in trips
    )
    train_counts = Counter(
        country
        for _, country, time in trips
        if at("2023-01-01") <= time < at("2024-10-01")
    )
    expected_keys = list(
        product(train_counts, [date(2024, month, 1) for month in (10, 11, 12)])
    )
    result = models.forecast_country_demand(spark, large_sample).collect()

    assert_same_rows(
        [row[:3] for row in result],
        [(*key, monthly_counts[key]) for key in expected_keys],
    )
    assert all(row.forecast_passengers >= 0 for row in result)
    error = sum(abs(row.forecast_passengers - row.actual_passengers) for row in result)
    assert error < sum(
        abs(train_counts[key[0]] / 21 - monthly_counts[key]) for key in expected_keys
    )


def test_forecast_is_robust_to_single_outlier_flight(spark, tmp_path):
    months = [f"{year}-{month:02}" for year in (2023, 2024) for month in range(1, 13)]
    booking_counts = {**dict.fromkeys(months, 10), "2023-11": 2000}
    export = write_export(
        tmp_path,
        flights=[
            make_flight(month, departure_ts=at(f"{month}-15")) for month in months
        ],
        flight_bookings=[
            make_booking(str(n), month)
            for month in months
            for n in range(booking_counts[month])
        ],
    )
    result = models.forecast_country_demand(spark, export).collect()
    assert [row.forecast_passengers for row in result] == pytest.approx([10] * 3, abs=2)


def test_recommendations_are_unvisited_personalised_and_near_baseline_hit_rate(
    spark, large_sample
):
    visited = defaultdict(set)
    held_out = defaultdict(set)
    for uci, country, time in query(DATED_TRIPS, large_sample):
        (visited if time < at("2024-07-01") else held_out)[uci].add(country)
    visitor_counts = Counter(
        country for countries in visited.values() for country in countries
    )
    ranking = sorted(
        visitor_counts, key=lambda country: (-visitor_counts[country], country)
    )
    popular = {
        uci: [c for c in ranking if c not in countries][:3]
        for uci, countries in visited.items()
    }

    recommended = defaultdict(list)
    for uci, rank, country in sorted(
        models.recommend_destinations(spark, large_sample).collect()
    ):
        assert (
            country in visitor_counts
            and country not in visited[uci]
            and country not in recommended[uci]
        )
        recommended[uci].append(country)
        assert rank == len(recommended[uci])

    def count_hits(recommendations):
        return sum(
            bool(held_out[uci] & set(countries))
            for uci, countries in recommendations.items()
        )

    assert all(len(recommended[uci]) == len(popular[uci]) for uci in visited)
    assert any(set(recommended[uci]) != set(popular[uci]) for uci in visited)
    assert count_hits(recommended) >= 0.85 * count_hits(popular)


def test_destination_cluster_inertia_is_near_best_of_random_restarts(
    spark, large_sample
):
    counts = defaultdict(lambda: np.zeros(11))
    for _, country, time in query(DATED_TRIPS, large_sample):
        counts[country][[(time.month - 3) % 12 // 3, 4 + time.isoweekday() % 7]] += 1
    result = models.cluster_destinations(spark, large_sample).collect()
    assert len(result) == len(counts)
    for country, trips, profile, _ in result:
        assert trips == counts[country][:4].sum()
        assert profile == pytest.approx(counts[country] / trips)

    points = np.array([row.profile for row in result])
    rng = np.random.default_rng(0)

    def compute_restart_inertia() -> float:
        centroids = rng.choice(points, 4, replace=False)
        for _ in range(15):
            labels = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
            centroids = np.array(
                [points[labels == label].mean(axis=0) for label in set(labels)]
            )
        return within_cluster_sum_of_squares(points, labels)

    cluster_ids = np.array([row.cluster_id for row in result])
    assert set(cluster_ids) == {0, 1, 2, 3}
    assert within_cluster_sum_of_squares(points, cluster_ids) <= 1.1 * min(
        compute_restart_inertia() for _ in range(500)
    )


def test_k_means_finds_optimal_clustering_for_small_input(spark):
    points = np.random.default_rng(1).exponential(size=(8, 2)) ** 2
    df = create_df(spark, "number int, point array<double>", enumerate(points.tolist()))
    cluster_ids = np.array(
        [row.cluster_id for row in sorted(k_means(df, "point", 3).collect())]
    )

    min_inertia = min(
        within_cluster_sum_of_squares(points, np.array(labels))
        for labels in product(range(3), repeat=8)
    )
    assert within_cluster_sum_of_squares(points, cluster_ids) == pytest.approx(
        min_inertia
    )


def test_k_means_caps_cluster_count_at_distinct_point_count(spark):
    df = create_df(
        spark, "point array<double>", [([0.0, 1.0],), ([1.0, 0.0],), ([0.0, 1.0],)]
    )
    assert [row.cluster_id for row in sorted(k_means(df, "point", 4).collect())] == [
        0,
        0,
        1,
    ]
