"""Merge and diff tables. All comparisons are null-safe, so no row is inserted twice."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_compact, col, lit, when


def null_safe_join_condition(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> list[Column]:
    return [left[key].eqNullSafe(right[key]) for key in keys]


def upsert(existing: DataFrame, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return all rows of ``batch`` plus the existing rows whose key is not in ``batch``."""
    batch_keys = batch.select(*[col(key).alias(key) for key in keys])
    unmatched = existing.join(
        batch_keys, null_safe_join_condition(existing, batch_keys, keys), "left_anti"
    )
    return unmatched.unionByName(batch, allowMissingColumns=True)


def filter_by_keys(df: DataFrame, lookup: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of ``df`` whose key appears in ``lookup``."""
    lookup_keys = lookup.select(*[col(key).alias(key) for key in keys])
    return df.join(
        lookup_keys, null_safe_join_condition(df, lookup_keys, keys), "left_semi"
    )


def find_new_rows(batch: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the distinct rows of ``batch`` that are not in ``existing``."""
    return (
        diff_rows(existing.select(*batch.columns), batch).filter("added").drop("added")
    )


def diff_rows(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the distinct rows found in only one input; ``added`` is true for rows from ``after``.

    A single aggregation replaces a join and a deduplication, and combines any number of duplicate
    rows map-side before the shuffle.
    """
    tagged = before.withColumn("added", lit(False)).unionByName(
        after.withColumn("added", lit(True))
    )
    grouped = tagged.groupBy(*after.columns).agg(
        F.min("added").alias("_only_after"), F.max("added").alias("added")
    )
    return grouped.filter(col("_only_after") == col("added")).drop("_only_after")


def changed_column_names(column_pairs: Mapping[str, tuple[Column, Column]]) -> Column:
    """Return an array of the names whose old and new values differ, sorted in byte order."""
    names = [
        when(~old.eqNullSafe(new), name)
        for name, (old, new) in sorted(column_pairs.items())
    ]
    return array_compact(array(*names))
