from collections import Counter
from itertools import accumulate, groupby
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    nullif,
    repeat,
    spark_partition_id,
    when,
)

from tests.builders import at
from tests.support import (
    create_df,
    sort_rows,
    get_query_plan,
    collect_sorted,
    stopped_at,
)
from travel_mart.operators.json_fields import count_fields
from travel_mart.operators.merge import find_new_rows
from travel_mart.operators.skew import (
    BROADCAST_BYTES,
    HotKeys,
    hot_key_predicate,
    join_lookup,
    join_unique,
    prefilter_by_keys,
    small_side,
)
from travel_mart.operators.tally import IncrementalAggregate
from travel_mart.operators.timelines import analyse_timelines, build_validity_periods
from travel_mart.session import preferring

STATUS_SCHEMA = (
    "uci string, flight_id string, booking_status string, event_ts timestamp_ntz"
)


def skewed_df(spark):
    """Return 900 rows, of which two thirds have key -1 and the rest have unique keys."""
    key = when(col("id") % 3 > 0, -1).otherwise(col("id"))
    return spark.range(900, numPartitions=3).select(
        key.alias("key"), col("id").alias("time")
    )


def max_partition_size(df):
    return max(size for _, size in df.groupBy(spark_partition_id()).count().collect())


def test_find_new_rows_deduplicates_with_null_safe_equality(spark):
    existing_df = create_df(
        spark, "a string, b int", [("x", None), ("x", None), ("y", 1)]
    )
    batch_df = create_df(
        spark, "a string, b int", [("x", None), (None, None), (None, None), ("y", 2)]
    )
    assert collect_sorted(find_new_rows(batch_df, existing_df)) == [
        ("y", 2),
        (None, None),
    ]


def test_broadcast_depends_on_measured_bytes_not_row_count(spark):
    def make_text_df(length):
        return (
            spark.range(1000)
            .filter("id < 10")
            .select(repeat(lit("x"), length).alias("text"))
        )

    with preferring(spark, {BROADCAST_BYTES: "1000"}):
        assert small_side(make_text_df(10)) is not None
        assert small_side(make_text_df(100)) is None


def test_prefilter_is_null_safe_and_skipped_for_large_key_sets(spark):
    df = spark.range(1000).select(nullif("id", lit(7)).alias("key"))
    keys_df = create_df(spark, "key long", [(3,), (3,), (None,)])

    with preferring(spark, {BROADCAST_BYTES: "1000"}):
        assert collect_sorted(prefilter_by_keys(df, keys_df, ["key"])) == [
            (3,),
            (None,),
        ]
        assert prefilter_by_keys(df, df, ["key"]) is df


@pytest.mark.usefixtures("large_table_plans")
def test_hot_key_predicate_matches_only_hot_keys(spark):
    df = skewed_df(spark)
    assert collect_sorted(
        df.filter(hot_key_predicate(df, ["key"])).select("key").distinct()
    ) == [(-1,)]
    assert hot_key_predicate(df, ["time"]) is None


@pytest.mark.usefixtures("large_table_plans")
def test_hot_keys_are_detected_separately_for_each_key_set(spark):
    df = skewed_df(spark).withColumn("other", col("time") - 1)
    hot_keys = HotKeys(df, ["other"], ["key"])
    assert (
        hot_keys.test(["other"]) is None
        and df.filter(hot_keys.test(["key"])).count() == 600
    )


def test_default_hot_key_threshold_is_per_task_row_share(spark):
    key = (
        when(col("id") < 500_000, -1).when(col("id") < 600_000, -2).otherwise(col("id"))
    )
    df = spark.range(1_000_000).select(key.alias("key"))
    assert collect_sorted(df.filter(hot_key_predicate(df, ["key"])).distinct()) == [
        (-1,)
    ]


@pytest.mark.usefixtures("large_table_plans")
def test_join_unique_keeps_hot_key_distributed_across_partitions(spark):
    lookup_df = spark.range(-1, 450).select(
        col("id").alias("key"), (col("id") * 2).alias("twice")
    )
    joined_df = join_unique(skewed_df(spark), lookup_df, "key")

    assert "SortMergeJoin" in get_query_plan(joined_df)
    assert collect_sorted(joined_df) == collect_sorted(
        skewed_df(spark).join(lookup_df, "key")
    )
    assert max_partition_size(joined_df) <= 200


@pytest.mark.parametrize(
    ("how", "first_key"), [("inner", -1), ("left", -1), ("left", 0)]
)
@pytest.mark.usefixtures("large_table_plans")
def test_salted_join_distributes_matched_and_unmatched_hot_keys(spark, how, first_key):
    df = skewed_df(spark)
    lookup_df = spark.range(first_key, 450).selectExpr("id AS key", "id * 2")
    joined_df = join_lookup(df, lookup_df, "key", how, sized_by=df)

    assert collect_sorted(joined_df) == collect_sorted(df.join(lookup_df, "key", how))
    assert max_partition_size(joined_df) < 400


@pytest.mark.usefixtures("large_table_plans")
def test_hot_key_validity_periods_are_merged_across_partitions(spark):
    df = skewed_df(spark).withColumn("value", when(col("time") % 400 < 350, "on"))

    def build_periods(timeline_df, add_neighbours):
        periods_df = build_validity_periods(
            timeline_df, add_neighbours, "time", ["value"]
        )
        return periods_df.select("key", "position", "value", "valid_from", "valid_to")

    expected = []
    for key, timeline in groupby(sorted(df.collect()), lambda row: row.key):
        starts = [next(run) for _, run in groupby(timeline, lambda row: row.value)]
        ends = [start.time for start in starts[1:]] + [None]
        expected += [
            (key, position, start.value, start.time, end)
            for position, (start, end) in enumerate(zip(starts, ends), 1)
        ]
    assert collect_sorted(
        analyse_timelines(df, ["key"], ["time"], build_periods)
    ) == sort_rows(expected)


@pytest.mark.usefixtures("large_table_plans")
def test_hot_key_running_max_carries_across_partitions(spark):
    df = skewed_df(spark).withColumn("value", expr("if(time = 2, 800, time)"))
    result = analyse_timelines(
        df,
        ["key"],
        ["time"],
        lambda timeline_df, add_neighbours: add_neighbours(timeline_df, peak="value"),
    )
    values, peaks = zip(
        *result.filter("key = -1").orderBy("time").select("value", "peak").collect()
    )
    assert peaks == (None, *accumulate(values[:-1], max))


@pytest.mark.usefixtures("large_table_plans")
def test_hot_key_timeline_is_split_across_partitions(spark):
    result = analyse_timelines(
        skewed_df(spark),
        ["key"],
        ["time"],
        lambda df, add_neighbours: add_neighbours(df),
    )
    assert max_partition_size(result.filter("previous IS NOT NULL")) < 500


def open_incremental_aggregate(warehouse):
    return IncrementalAggregate(
        latest=warehouse.table("latest_statuses"),
        totals=warehouse.table("confirmed_per_flight"),
        groups=["flight_id"],
        measures={"passengers": lit(1)},
    )


def test_incremental_aggregate_matches_recount_after_late_replayed_and_interrupted_batches(
    spark, warehouse
):
    rng, all_rows = Random(3), []
    timestamps = [at("2024-01-03"), at("2024-01-02"), at("2024-01-01"), None]
    choices = (
        "ABCDE",
        "xyz",
        ["CONFIRMED", "CONFIRMED", "CANCELLED", None],
        timestamps,
    )

    for batch_index in range(3):
        rows = [tuple(map(rng.choice, choices)) for _ in range(15)]
        batch_df = create_df(spark, STATUS_SCHEMA, rows).withColumn(
            "flight_month", F.ascii("flight_id")
        )
        if batch_index < 2:
            with stopped_at("confirmed_per_flight/versions"):
                open_incremental_aggregate(warehouse).apply(batch_df)
        else:
            open_incremental_aggregate(warehouse).apply(batch_df)
        open_incremental_aggregate(warehouse).apply(batch_df)

        all_rows += rows
        oldest_first = sorted(
            all_rows, key=lambda row: (timestamps.index(row[3]), row[2] or "~")
        )[::-1]
        latest = {row[:2]: row[2] for row in oldest_first}
        expected = Counter(
            flight for (_, flight), status in latest.items() if status == "CONFIRMED"
        )
        assert dict(warehouse.read("confirmed_per_flight").collect()) == expected
    assert len((warehouse.table("confirmed_per_flight").folder / "data").names()) == 2


def test_count_fields_includes_only_valid_json_objects(spark):
    # All lines are synthetic, and the invalid ones are deliberately corrupted.
    deeply_nested = (
        '{"top": 1, "deep": ' + "[" * 20_000 + '{"x": true}' + "]" * 20_000 + "}"
    )
    valid_lines = [
        *['{"A": [{"b": 1.5, "n": null}, {"c": [[{"d": "<>"}]]}], "e": {}}'] * 2,
        '{"A": [{"b": 1}, {"b": "one"}, 3]}',
        '{"e": 1, "e": false, "odd: `name`": []}',
        deeply_nested,
    ]
    invalid_lines = [
        '{"z": 1} x',
        '{"z": 1}]',
        '{"z": 1},',
        '[{"z": 1}]',
        '{"z": 1,}',
        '{"z": NaN}',
    ]
    invalid_lines.append(deeply_nested[:-1])
    lines_df = create_df(
        spark,
        "file_name string, body string",
        [("f", body) for body in valid_lines + invalid_lines],
    )
    assert {row[:2]: row.line_count for row in count_fields(lines_df).collect()} == {
        ("A", "array"): 3,
        ("A.b", "number"): 3,
        ("A.b", "string"): 1,
        ("A.c", "array"): 2,
        ("A.c.d", "string"): 2,
        ("e", "object"): 2,
        ("e", "number"): 1,
        ("e", "boolean"): 1,
        ("odd: `name`", "array"): 1,
        ("top", "number"): 1,
        ("deep", "array"): 1,
        ("deep.x", "boolean"): 1,
    }
