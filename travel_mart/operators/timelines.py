"""Skew-aware window operations for accessing the previous and next rows within a key.

A window sends all rows of a key to one task. That is the cheapest plan, so it is used for non-hot
keys. Hot keys are range-partitioned instead: each range gets its own window, and the results are
combined at the range boundaries. Either way, a large table gets more tasks, not larger ones.
"""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    lag,
    lead,
    lit,
    row_number,
    spark_partition_id,
    struct,
)

from travel_mart.operators.skew import hot_key_predicate, task_count
from travel_mart.scratch import materialize

NeighboursFn = Callable[..., DataFrame]

# Ranges are hash-partitioned across tasks, which only balances with several ranges per task.
RANGES_PER_TASK = 4


def analyse_timelines(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    analyse: Callable[[DataFrame, NeighboursFn], DataFrame],
) -> DataFrame:
    """Run ``analyse(rows, add_neighbours)`` on non-hot and hot keys, and union the results.

    ``add_neighbours(rows)`` requires rows that are unique and non-null on ``keys`` and ``order``.
    It adds ``position``, the 1-based row number within the key, and the structs ``previous`` and
    ``next`` with the adjacent rows (null at either end). ``add_neighbours(rows, peak=name)`` also
    adds ``peak``, the maximum of that column over all preceding rows of the key. For non-hot keys,
    all calls and all aggregations on ``keys`` share one shuffle.

    ``rows`` is read more than once, so it should be a scan of a stored table.
    """
    is_hot = hot_key_predicate(rows, keys)
    tasks = task_count(rows)
    non_hot_rows = rows if is_hot is None else rows.filter(~is_hot)
    repartitioned = (
        non_hot_rows.repartition(tasks, *keys)
        if tasks
        else non_hot_rows.repartition(*keys)
    )
    non_hot_result = analyse(
        repartitioned, partial(_add_window_columns, keys=keys, order=order)
    )
    if is_hot is None:
        return non_hot_result
    hot_rows = rows.filter(is_hot)
    add_neighbours = partial(
        _add_window_columns_by_range,
        keys=keys,
        order=order,
        tasks=tasks and task_count(hot_rows),
    )
    return non_hot_result.unionByName(analyse(hot_rows, add_neighbours))


def build_validity_periods(
    rows: DataFrame,
    add_neighbours: NeighboursFn,
    time_col: str,
    value_cols: Sequence[str],
) -> DataFrame:
    """Return one row per run of equal ``value_cols``, with ``position``, ``valid_from`` and ``valid_to``."""
    is_unchanged = col("previous").isNotNull()
    for name in value_cols:
        is_unchanged &= col(name).eqNullSafe(col("previous")[name])
    period_starts = add_neighbours(rows).filter(~is_unchanged).select(*rows.columns)
    return add_neighbours(period_starts).withColumns(
        {"valid_from": col(time_col), "valid_to": col("next")[time_col]}
    )


def _add_window_columns(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], peak: str | None = None
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(*order)
    row_struct = _as_struct(rows, keys, order)
    window_cols = {
        "position": row_number().over(window).cast("long"),
        "previous": lag(row_struct).over(window),
        "next": lead(row_struct).over(window),
    }
    return rows.withColumns(
        window_cols | ({"peak": _preceding_max(peak, window)} if peak else {})
    )


def _add_window_columns_by_range(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    tasks: int | None,
    peak: str | None = None,
) -> DataFrame:
    repartitioned = rows.repartitionByRange(
        *([tasks * RANGES_PER_TASK] if tasks else []), *keys, *order
    )
    # Materialize the ranges so both passes below see the same boundaries, even after a retry.
    ranges = materialize(repartitioned.withColumn("_range", spark_partition_id()))
    range_keys = [*keys, "_range"]
    if tasks:
        ranges = ranges.repartition(tasks, *range_keys)
    row_struct = _as_struct(rows, keys, order)

    range_stats = ranges.groupBy(*range_keys).agg(
        F.min(row_struct).alias("first"),
        F.max(row_struct).alias("last"),
        count("*").alias("size"),
        F.max(peak or lit(0)).alias("greatest"),
    )
    cross_range_window = Window.partitionBy(*keys).orderBy("_range")
    boundaries = range_stats.select(
        *range_keys,
        (F.sum("size").over(cross_range_window) - col("size")).alias("_rows_before"),
        lag("last").over(cross_range_window).alias("_before"),
        lead("first").over(cross_range_window).alias("_after"),
        _preceding_max("greatest", cross_range_window).alias("_peak"),
    )
    return (
        _add_window_columns(ranges, range_keys, order, peak)
        .join(boundaries, range_keys)
        .select(
            *rows.columns,
            (col("position") + col("_rows_before")).alias("position"),
            coalesce("previous", "_before").alias("previous"),
            coalesce("next", "_after").alias("next"),
            *([greatest("peak", "_peak").alias("peak")] if peak else []),
        )
    )


def _preceding_max(col_name: str, window: WindowSpec) -> Column:
    return F.max(col_name).over(window.rowsBetween(Window.unboundedPreceding, -1))


def _as_struct(rows: DataFrame, keys: Sequence[str], order: Sequence[str]) -> Column:
    value_cols = [
        name for name in rows.columns if name not in keys and name not in order
    ]
    return struct(*order, *value_cols)
