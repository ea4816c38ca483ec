"""Skew-aware joins for tables where one key holds a large share of the rows.

Every broadcast is guarded by a size check, and every join has a fallback for larger inputs. Three
session settings control the thresholds; they affect the query plan but never the result:

``spark.travel_mart.broadcastBytes``
    Maximum broadcast size in bytes for tables that grow with booking volume. These tables are
    never broadcast if Spark's automatic broadcast joins are disabled for the session.
``spark.travel_mart.hotKeyRows``
    Minimum row count for a key to be considered hot. If unset, a key is hot when its row count
    reaches the average rows per shuffle partition or the target rows per task.
``spark.travel_mart.taskRows``
    Target number of rows per task when sorting or grouping a large table. Spark sizes tasks by
    compressed bytes, but narrow rows take many times that size in memory.
"""

from collections.abc import Callable, Sequence
from functools import cached_property
from itertools import chain
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    expr,
    lit,
    octet_length,
    pmod,
    posexplode,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, StringType, StructType

BROADCAST_BYTES = "spark.travel_mart.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024
HOT_KEY_ROWS = "spark.travel_mart.hotKeyRows"
MIN_HOT_KEY_ROWS = 50_000
TASK_ROWS = "spark.travel_mart.taskRows"
DEFAULT_TASK_ROWS = 500_000

MAX_HOT_KEYS = 10_000
SALTS_PER_HOT_KEY = 1_024
SAMPLED_ROWS_PER_HOT_KEY = 100
ROW_OVERHEAD_BYTES, FIELD_BYTES = 24, 8
# Skip measuring a lookup table whose files exceed this multiple of the broadcast limit.
MAX_FILE_TO_BROADCAST_RATIO = 32
# Well below Spark's default auto-broadcast threshold.
TINY_TABLE_BYTES = 2 * 1024 * 1024
# Tables up to this size are assumed to fit in one task, which avoids a row count.
ONE_TASK_BYTES = 4 * 1024 * 1024
# A Parquet table with less than this per core is unlikely to have a row group for every core.
REPARTITION_BELOW_BYTES_PER_CORE = 16 * 1024 * 1024


def fits_broadcast(rows: DataFrame) -> bool:
    """Scan the rows and return whether their total size is within the broadcast limit."""
    limit = _broadcast_limit(rows.sparkSession)
    if limit <= 0:
        return False
    row_bytes = lit(ROW_OVERHEAD_BYTES + FIELD_BYTES * len(rows.columns))
    for field in rows.schema:
        if isinstance(field.dataType, (StringType, ArrayType, StructType)):
            row_bytes += coalesce(octet_length(col(field.name).cast("string")), lit(0))
    ((total_bytes,),) = rows.agg(F.sum(row_bytes)).collect()
    return (total_bytes or 0) <= limit


def small_side(rows: DataFrame) -> DataFrame | None:
    """Return the DataFrame prepared for a broadcast join, or None if it is too large."""
    if _is_tiny(rows):
        return rows
    if _file_bytes(rows) > MAX_FILE_TO_BROADCAST_RATIO * _broadcast_limit(
        rows.sparkSession
    ):
        return None
    return broadcast(rows) if fits_broadcast(rows) else None


def broadcast_if_tiny(rows: DataFrame) -> DataFrame:
    """Add a broadcast hint if the table is tiny. Use for tables that do not grow with bookings."""
    return broadcast(rows) if estimate_size_bytes(rows) <= TINY_TABLE_BYTES else rows


class HotKeys:
    """Lazily detects hot values of a table's single-column or composite keys in one pass.

    Keys are counted on a sample and identified by hash. Misclassifying a key only changes its
    execution path, and both paths give exact results. Any key outside the top :data:`MAX_HOT_KEYS`
    holds less than 0.01% of the rows.
    """

    def __init__(self, rows: DataFrame, *keys: Sequence[str]):
        self.rows = rows
        self.keys = [list(key) for key in keys]

    def test(self, key: Sequence[str]) -> Column | None:
        """Return a predicate matching the hot values of ``key``, or None if there are none."""
        hashes = ", ".join(self._hashes[self.keys.index(list(key))])
        return expr(f"xxhash64({', '.join(key)}) IN ({hashes})") if hashes else None

    @cached_property
    def tasks(self) -> int | None:
        """The number of tasks to use for the table, or None if it fits in a single task."""
        spark = self.rows.sparkSession
        if (
            not spark.conf.get(TASK_ROWS, None)
            and estimate_size_bytes(self.rows) <= ONE_TASK_BYTES
        ):
            return None
        min_tasks = ceil(self.rows.count() / _rows_per_task(spark))
        return (
            max(min_tasks, spark.sparkContext.defaultParallelism)
            if min_tasks > 1
            else None
        )

    @cached_property
    def _hashes(self) -> list[list[str]]:
        conf = self.rows.sparkSession.conf
        hot_hashes = [[] for _ in self.keys]
        configured_threshold = conf.get(HOT_KEY_ROWS, None)
        if (
            not configured_threshold
            and estimate_size_bytes(self.rows) <= TINY_TABLE_BYTES
        ):
            return hot_hashes
        min_rows = int(configured_threshold or MIN_HOT_KEY_ROWS)
        fraction = min(1.0, SAMPLED_ROWS_PER_HOT_KEY / min_rows)
        sample = self.rows.select(*dict.fromkeys(chain(*self.keys))).sample(
            fraction, seed=0
        )
        hashed = sample.select(
            posexplode(array(*[xxhash64(*key) for key in self.keys]))
        )
        counts = (
            hashed.rollup("pos", "col")
            .count()
            .filter(col("count") >= min_rows * fraction)
        )
        top_counts = (
            counts.orderBy(desc("count"))
            .limit((MAX_HOT_KEYS + 2) * len(hot_hashes))
            .collect()
        )

        sample_size = top_counts[0]["count"] / len(hot_hashes) if top_counts else 0
        partition_threshold = sample_size / int(
            conf.get("spark.sql.shuffle.partitions")
        )
        task_threshold = _rows_per_task(self.rows.sparkSession) * fraction
        for key_index, key_hash, count in top_counts:
            if key_hash is not None and (
                configured_threshold
                or count >= min(partition_threshold, task_threshold)
            ):
                hot_hashes[key_index].append(f"{key_hash}L")
        return [hashes[:MAX_HOT_KEYS] for hashes in hot_hashes]


def hot_key_predicate(rows: DataFrame | HotKeys, keys: Sequence[str]) -> Column | None:
    """Return :meth:`HotKeys.test` for a DataFrame or an existing :class:`HotKeys` instance."""
    return (rows if isinstance(rows, HotKeys) else HotKeys(rows, keys)).test(keys)


def task_count(rows: DataFrame | HotKeys) -> int | None:
    """Return :attr:`HotKeys.tasks` for a DataFrame or an existing :class:`HotKeys` instance."""
    return (rows if isinstance(rows, HotKeys) else HotKeys(rows)).tasks


def repartition_by_keys(
    rows: DataFrame, keys: Sequence[str], sized_by: DataFrame | HotKeys
) -> DataFrame:
    """Repartition into partitions of bounded size before aggregating on ``keys``.

    The partition count and hot keys are derived from ``sized_by``, the source table of ``rows``.
    The aggregation needs no further shuffle unless a key is hot: hot keys are salted, so the
    aggregation has to merge their partial results.
    """
    num_partitions = task_count(sized_by)
    if num_partitions is None:
        return rows
    is_hot = hot_key_predicate(sized_by, keys)
    if is_hot is None:
        return rows.repartition(num_partitions, *keys)
    # Hashing the source partition ID also spreads exact duplicates, and is stable across retries.
    salt = when(is_hot, F.hash(spark_partition_id(), *rows.columns))
    return (
        rows.withColumn("_salt", salt)
        .repartition(num_partitions, *keys, "_salt")
        .drop("_salt")
    )


def join_repartitioned(
    rows: DataFrame,
    lookup: DataFrame,
    keys: list[str],
    how: str,
    sized_by: DataFrame | HotKeys,
) -> DataFrame:
    """Join on non-skewed keys, bounding the partition size if ``sized_by`` is a large table."""
    num_partitions = task_count(sized_by)
    if num_partitions is None:
        return rows.join(lookup, keys, how)
    # Spark underestimates narrow projections of wide tables and would otherwise broadcast them.
    repartitioned_lookup = lookup.repartition(num_partitions, *keys).hint("merge")
    return rows.repartition(num_partitions, *keys).join(repartitioned_lookup, keys, how)


def join_unique(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    then: Callable[[DataFrame], DataFrame] = lambda df: df,
    hot_keys: HotKeys | None = None,
    grouped_by: Sequence[str] = (),
) -> DataFrame:
    """Inner join to a ``lookup`` with one row per key and apply ``then`` to the result.

    A small lookup is broadcast in full. Otherwise only its hot-key rows (at most
    :data:`MAX_HOT_KEYS`) are broadcast to avoid skew, and the remaining rows are shuffled by key.
    ``then`` must process each key independently; an aggregation in it reuses that shuffle. Pass its
    grouping keys as ``grouped_by`` so that broadcast-joined rows are repartitioned by them.
    """
    sized_by = hot_keys or rows

    def transform_broadcast_result(joined: DataFrame) -> DataFrame:
        return then(
            repartition_by_keys(joined, grouped_by, sized_by) if grouped_by else joined
        )

    broadcast_lookup = small_side(lookup)
    if broadcast_lookup is not None:
        return transform_broadcast_result(rows.join(broadcast_lookup, key))
    is_hot = hot_key_predicate(sized_by, [key])
    non_hot_rows = rows if is_hot is None else rows.filter(~is_hot)
    non_hot_result = then(
        join_repartitioned(non_hot_rows, lookup, [key], "inner", sized_by)
    )
    if is_hot is None:
        return non_hot_result
    hot_joined = rows.filter(is_hot).join(broadcast(lookup.filter(is_hot)), key)
    return non_hot_result.unionByName(transform_broadcast_result(hot_joined))


def join_salted(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str,
    sized_by: DataFrame | HotKeys,
) -> DataFrame:
    """Run an inner or left join, salting hot keys and replicating their lookup rows per salt.

    Unlike :func:`join_unique`, this evaluates ``rows`` only once and requires them to be distinct.
    Hot keys are detected in ``sized_by``, the source table of ``rows``.
    """
    is_hot = hot_key_predicate(sized_by, [key])
    if is_hot is None:
        return join_repartitioned(rows, lookup, [key], how, sized_by)
    num_salts = when(is_hot, SALTS_PER_HOT_KEY).otherwise(1)
    salted_rows = rows.withColumn("_salt", pmod(F.hash(*rows.columns), num_salts))
    salted_lookup = lookup.withColumn("_salt", explode(sequence(lit(0), num_salts - 1)))
    return join_repartitioned(
        salted_rows, salted_lookup, [key, "_salt"], how, sized_by
    ).drop("_salt")


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str,
    sized_by: DataFrame | HotKeys,
) -> DataFrame:
    """Use a broadcast join if the lookup is small, otherwise fall back to :func:`join_salted`."""
    broadcast_lookup = small_side(lookup)
    if broadcast_lookup is None:
        return join_salted(rows, lookup, key, how, sized_by)
    return rows.join(broadcast_lookup, key, how)


def prefilter_by_keys(
    rows: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Filter to the keys in ``batch`` with a broadcast semi join, if they are few enough.

    Unmatched rows may remain, so an exact join or aggregation must follow. That step then shuffles
    data roughly the size of the batch instead of the whole table.
    """
    hashes = batch.select(xxhash64(*keys).alias("_wanted")).distinct()
    if _is_tiny(rows) or not fits_broadcast(hashes):
        return rows
    return rows.join(broadcast(hashes), xxhash64(*keys) == col("_wanted"), "left_semi")


def repartition_if_small(rows: DataFrame, unique_key: str) -> DataFrame:
    """Repartition a small table across all cores before expensive per-row processing."""
    cores = rows.sparkSession.sparkContext.defaultParallelism
    is_small = estimate_size_bytes(rows) < cores * REPARTITION_BELOW_BYTES_PER_CORE
    return rows.repartition(cores, unique_key) if is_small else rows


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate, derived from the source files without reading them."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def _file_bytes(rows: DataFrame) -> int:
    """Return the total size of the source files, ignoring non-file sources."""
    leaves = rows._jdf.queryExecution().optimizedPlan().collectLeaves()
    sources = [leaves.apply(index) for index in range(leaves.size())]
    scans = [source for source in sources if source.nodeName() == "LogicalRelation"]
    return sum(int(str(scan.stats().sizeInBytes())) for scan in scans)


def _is_tiny(rows: DataFrame) -> bool:
    return estimate_size_bytes(rows) <= min(
        _broadcast_limit(rows.sparkSession), TINY_TABLE_BYTES
    )


def _rows_per_task(spark: SparkSession) -> int:
    return int(spark.conf.get(TASK_ROWS, str(DEFAULT_TASK_ROWS)))


def _broadcast_limit(spark: SparkSession) -> int:
    if spark.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-"):
        return 0
    return int(spark.conf.get(BROADCAST_BYTES, str(DEFAULT_BROADCAST_BYTES)))
