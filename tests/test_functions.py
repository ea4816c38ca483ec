import hashlib
import math
from itertools import combinations_with_replacement, product

import pytest
from pyspark.sql.functions import col

from tests.builders import at
from tests.support import create_df
from travel_mart.functions import times
from travel_mart.functions.flights import (
    EARTH_RADIUS_KM,
    KEY_FIELDS,
    flight_key,
    great_circle_km,
)
from travel_mart.functions.statuses import (
    CANCELLED,
    CONFIRMED,
    has_latest_status,
    latest_first,
)
from travel_mart.operators.picking import least_per_key


def evaluate(spark, function, schema, rows):
    df = create_df(
        spark, schema, [row if isinstance(row, tuple) else (row,) for row in rows]
    )
    return [value for (value,) in df.select(function(*map(col, df.columns))).collect()]


def test_event_time_parses_as_utc_during_session_dst_gap(spark):
    inputs = ["2025-01-08T07:50:05.545Z", "2024-03-10T02:30:00.000Z"]
    assert evaluate(spark, times.event_time, "text string", inputs) == [
        at("2025-01-08 07:50:05.545"),
        at("2024-03-10 02:30"),
    ]


def test_event_time_returns_null_for_invalid_input(spark):
    inputs = [
        "2025-01-08T07:50:05Z",
        "2025-01-08T07:50:05.5450Z",
        "2025-01-08T07:50:05.545+00:00",
        "2025-01-08T07:50:05.545Z\n",
        " 2025-01-08T07:50:05.545Z",
        "2025-02-29T07:50:05.545Z",
        "2025-01-08T24:00:00.000Z",
        "2025-01-08T23:59:60.000Z",
        "0000-01-01T00:00:00.000Z",
        "",
        None,
    ]
    assert set(evaluate(spark, times.event_time, "text string", inputs)) == {None}


def test_flight_time_rejects_fractional_seconds(spark):
    inputs = ["2025-04-25T09:30:00Z", "2025-04-25T09:30:00.000Z"]
    parsed = evaluate(spark, times.flight_time, "text string", inputs)
    assert parsed == [at("2025-04-25 09:30"), None]


@pytest.mark.parametrize(
    ("shift", "expected"),
    [
        (
            times.plus_whole_hours,
            ["2024-07-02 03:30", "2024-07-01 19:30", None, None, None],
        ),
        (times.plus_offset, ["2024-07-02 04:00", "2024-07-01 19:00", None, None, None]),
    ],
)
def test_local_time_by_offset(spark, shift, expected):
    rows = [
        (at("2024-07-01 22:30"), offset) for offset in (5.5, -3.5, None, math.nan, 1e30)
    ]
    shifted = evaluate(spark, shift, "time timestamp_ntz, offset double", rows)
    assert shifted == list(map(at, expected))


def test_local_time_by_zone_handles_dst_and_invalid_zones(spark):
    rows = [(at("2024-01-01 22:30"), "Europe/Amsterdam")]
    rows += [
        (at("2024-07-01 22:30"), zone)
        for zone in ("Europe/Amsterdam", "No/Where", "", None)
    ]

    def convert_to_local(time, zone):
        return times.to_local_time(time, times.time_zone_or_null(zone))

    assert evaluate(
        spark, convert_to_local, "time timestamp_ntz, zone string", rows
    ) == [
        at("2024-01-01 23:30"),
        at("2024-07-02 00:30"),
        *[None] * 3,
    ]


def test_seasons(spark):
    days = [at(f"2024-{month:02}-01") for month in range(1, 13)] + [None]
    expected = (
        ["Winter"] * 2
        + ["Spring"] * 3
        + ["Summer"] * 3
        + ["Autumn"] * 3
        + ["Winter"] * 2
    )
    assert evaluate(spark, times.season, "time timestamp_ntz", days) == expected


def test_week_starts_on_sunday(spark):
    days = [at("2024-01-06 23:59"), at("2024-01-07"), None]
    assert evaluate(spark, times.day_of_week, "time timestamp_ntz", days) == [
        7,
        1,
        None,
    ]


def test_elapsed_time_ignores_session_dst_transition(spark):
    rows = [(at("2024-03-10"), at("2024-03-11 00:00:00.5"))]
    assert evaluate(spark, times.elapsed, "a timestamp_ntz, b timestamp_ntz", rows) == [
        86_400.5
    ]


def test_flight_key_skips_nulls_unless_placeholder_is_given(spark):
    schema = ", ".join(f"{name} string" for name in KEY_FIELDS)
    rows = [("a", None, "ç", "d", "KL"), ("a", "ç", None, "d", "KL"), (None,) * 5]

    default_keys = evaluate(spark, lambda *_: flight_key(), schema, rows)
    assert default_keys == [
        hashlib.md5(text.encode()).hexdigest() for text in ["a|ç|d|KL"] * 2 + [""]
    ]
    assert len(set(evaluate(spark, lambda *_: flight_key("?"), schema, rows))) == 3


def test_great_circle_distances(spark):
    rows = [(52.0, 4.0, 52.0, 4.0), (0.0, 0.0, 0.0, 90.0), (52.3, 4.8, -52.3, -175.2)]
    distances = evaluate(
        spark, great_circle_km, "a double, b double, c double, d double", rows
    )
    assert distances == pytest.approx(
        [0, math.pi * EARTH_RADIUS_KM / 2, math.pi * EARTH_RADIUS_KM]
    )


def test_latest_status_implementations_match_reference_for_all_short_histories(spark):
    statuses = [CANCELLED, CONFIRMED, "WAITINGLIST", "", None]
    timestamps = [at("2024-01-02"), at("1960-01-01"), None]
    histories = list(combinations_with_replacement(product(statuses, timestamps), 3))
    expected = {
        booking_id: min(
            rows,
            key=lambda row: (timestamps.index(row[1]), row[0] is None, row[0] or ""),
        )[0]
        for booking_id, rows in enumerate(histories)
    }
    df = create_df(
        spark,
        "booking int, booking_status string, event_ts timestamp_ntz",
        [
            (booking_id, *row)
            for booking_id, rows in enumerate(histories)
            for row in rows
        ],
    )

    latest_df = least_per_key(df, ["booking"], latest_first()).drop("event_ts")
    assert dict(latest_df.collect()) == expected
    confirmed = dict(df.groupBy("booking").agg(has_latest_status(CONFIRMED)).collect())
    assert confirmed == {
        booking_id: status == CONFIRMED for booking_id, status in expected.items()
    }
