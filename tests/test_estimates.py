"""Check approximate aggregations against exact results, within their stated error bounds."""

import math
from collections import defaultdict
from datetime import date, timedelta

import pytest

from tests.support import query
from travel_mart import Warehouse
from travel_mart.plans import estimates
from travel_mart.plans.records_sql import FEED_ENTRIES
from travel_mart.plans.trips_sql import HOME_MARKET_FILTER, confirmed


@pytest.fixture(params=["large_sample", "awkward"])
def export(request) -> str:
    return request.getfixturevalue(request.param)


def approx_count(count: int):
    return pytest.approx(count, rel=0.05, abs=2)


def test_travellers_by_country(spark, export):
    exact = query(
        f"""SELECT destination_country, count(*), count(DISTINCT uci) FROM {confirmed()}
        WHERE {HOME_MARKET_FILTER} GROUP BY ALL""",
        export,
    )
    result = estimates.approx_travellers_by_country(spark, export).collect()

    assert {row[0]: row[1:] for row in result} == {
        country: (trips, approx_count(travellers))
        for country, trips, travellers in exact
    }
    assert all(1 <= row.travellers <= row.trips for row in result)


def test_rolling_and_date_range_bookers_from_stored_sketches(spark, export):
    bookers_by_day = defaultdict(set)
    for day, uci in query(
        "SELECT DISTINCT event_ts::DATE, uci FROM flight_bookings", export
    ):
        if day is not None and uci is not None:
            bookers_by_day[day].add(uci)

    def expected_bookers(end: date, days: int):
        return approx_count(
            len(
                set().union(
                    *[bookers_by_day.get(end - timedelta(n), ()) for n in range(days)]
                )
            )
        )

    warehouse = Warehouse.at(spark, export)
    result = estimates.approx_rolling_bookers(spark, warehouse).collect()
    assert {row[0]: row[1:] for row in result} == {
        day: (expected_bookers(day, 1), expected_bookers(day, 30))
        for day in bookers_by_day
    }
    year_df = estimates.approx_bookers_between(
        spark, warehouse, "2024-01-01", "2024-12-31"
    )
    assert year_df.first().bookers == expected_bookers(date(2024, 12, 31), 366)


def test_lead_time_quantiles(spark, export):
    lead_days_sql = f"""
    SELECT destination_country, list(days ORDER BY days) FROM (
        SELECT destination_country, uci, flight_id,
            max(epoch_us(departure_ts) - epoch_us(event_ts)) / 86400e6 AS days
        FROM flight_bookings JOIN flights USING (flight_id)
        WHERE booking_status = 'CONFIRMED' AND uci IS NOT NULL AND {HOME_MARKET_FILTER} GROUP BY ALL
    ) WHERE days IS NOT NULL GROUP BY ALL"""
    exact = dict(query(lead_days_sql, export))
    result = estimates.approx_lead_time_quantiles(spark, export).collect()

    assert {row[0]: row[1] for row in result} == {
        name: len(days) for name, days in exact.items()
    }
    for country, count, *quantiles in result:
        assert quantiles == sorted(quantiles)
        for probability, estimate in zip((0.1, 0.5, 0.9), quantiles):
            min_rank = max(1, math.floor((probability - 0.01) * count))
            max_rank = min(count, math.ceil((probability + 0.01) * count) + 1)
            assert (
                exact[country][min_rank - 1] <= estimate <= exact[country][max_rank - 1]
            )


def test_busiest_routes(spark, export):
    counts = query(
        f"""WITH {FEED_ENTRIES} SELECT originAirport, destinationAirport, count(*)
        FROM product_entries GROUP BY ALL""",
        export,
    )
    exact = {row[:2]: row[2] for row in counts if None not in row}
    total = sum(exact.values())
    estimated = {
        row[:2]: row[2]
        for row in estimates.approx_busiest_routes(spark, export).collect()
    }

    assert {route for route, count in exact.items() if count >= 0.01 * total} <= set(
        estimated
    )
    for route, estimate in estimated.items():
        assert exact[route] >= 0.005 * total >= abs(estimate - exact[route])
