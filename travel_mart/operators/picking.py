"""Deduplicate to one row per key, using a total order so that the result is deterministic.

These operators use aggregations instead of window functions: with partial aggregation, even a
skewed key shuffles only one row per task. They also support streaming DataFrames.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct


def greatest_per_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep the greatest row per key, comparing non-key columns left to right. Nulls sort lowest."""
    return _select_row_per_key(df, keys, F.max, ())


def least_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column] = ()
) -> DataFrame:
    """Keep the smallest row per key by ``order``, then by non-key columns. Nulls sort lowest."""
    return _select_row_per_key(df, keys, F.min, order)


def nulls_last(*columns: str) -> list[Column]:
    """Build ``order`` expressions that sort by the given columns with nulls last."""
    return [key for name in columns for key in (col(name).isNull(), col(name))]


def _select_row_per_key(
    df: DataFrame,
    keys: Sequence[str],
    agg_func: Callable[[Column], Column],
    order: Sequence[Column],
) -> DataFrame:
    value_cols = [name for name in df.columns if name not in keys]
    sort_cols = [key.alias(f"_rank{position}") for position, key in enumerate(order)]
    deduplicated = df.groupBy(*keys).agg(
        agg_func(struct(*sort_cols, *value_cols)).alias("_row")
    )
    return deduplicated.select(
        *[name if name in keys else f"_row.{name}" for name in df.columns]
    )
