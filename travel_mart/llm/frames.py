"""DataFrame utilities shared by the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    crc32,
    explode,
    expr,
    lit,
    shiftrightunsigned,
    transform,
    xxhash64,
)

from travel_mart.operators.skew import fits_broadcast, join_salted, estimate_size_bytes
from travel_mart.scratch import materialize
from travel_mart.session import preferring

# Shuffle files can be cleaned up as soon as a step's result is materialized.
STEP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}
# Below this size per core, Spark reads a table into fewer partitions than there are cores.
REPARTITION_THRESHOLD_BYTES_PER_CORE = 4 * 1024 * 1024


def read_texts(spark: SparkSession, input_dir: str, table: str) -> DataFrame:
    """Read ``<input_dir>/<table>.parquet``, repartitioning small tables to use every core."""
    df = spark.read.parquet(f"{input_dir}/{table}.parquet")
    parallelism = spark.sparkContext.defaultParallelism
    is_small = (
        estimate_size_bytes(df) < parallelism * REPARTITION_THRESHOLD_BYTES_PER_CORE
    )
    return df.repartition(parallelism) if is_small else df


def stored(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared checkpoint directory and clean up its shuffle files."""
    with preferring(df.sparkSession, STEP_SETTINGS):
        return materialize(df)


def text_or_empty(name: str = "text") -> Column:
    return coalesce(col(name), lit(""))


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id``, ``variant`` and ``text``, replacing null text with an empty string.

    ``variant`` is a hash of the text that distinguishes different texts with the same ID.
    """
    text = text_or_empty()
    return docs.select(
        col("doc_id").cast("long"), F.hash(text).alias("variant"), text.alias("text")
    )


def in_fold(n_folds: int, fold: int) -> Column:
    """Test whether the ``doc_id`` string's CRC-32 modulo ``n_folds`` is ``fold``. False if null."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % n_folds).eqNullSafe(
        fold
    )


def deterministic_uniform(seed: int, *keys: str | Column) -> Column:
    """Hash the seed and keys to a uniform value in [0, 1) that is stable across task retries."""
    return shiftrightunsigned(xxhash64(lit(seed), *keys), 11) / float(2**53)


def bounded_sample(df: DataFrame, max_rows: int, *keys: str) -> DataFrame:
    """Sample at most ``max_rows`` rows by key hash, independently of partitioning."""
    sample_key = deterministic_uniform(0, *keys)
    # Prefilter so that each task does not send ``max_rows`` rows to the global limit.
    candidates = df.filter(sample_key < (2 * max_rows + 100) / max(df.count(), 1))
    return candidates.orderBy(sample_key, *df.columns).limit(max_rows)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name += "_"
    return name


def with_column_no_inline(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column, preventing Spark from inlining and recomputing it in filters."""
    return df.withColumn(name, explode(array(value)))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if a lambda uses it per element."""
    return transform(array(value), lambda x: body(x))[0]


def join_lookup(df: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Left join a materialized lookup table: broadcast it if small, otherwise salt hot keys."""
    if fits_broadcast(lookup):
        return df.join(broadcast(lookup), key, "left")
    return join_salted(df, lookup, key, "left", df)


def sum_vectors(df: DataFrame, dim: int) -> DataFrame:
    """Sum the ``vector`` arrays element-wise, grouped by ``position``."""
    sum_exprs = ", ".join(f"sum(vector[{index}])" for index in range(dim))
    return df.groupBy("position").agg(expr(f"array({sum_exprs})").alias("vector"))


def filter_unique_keys(df: DataFrame, key: str) -> DataFrame:
    """Return the rows whose key occurs exactly once, without the key column.

    Using an aggregation instead of a join means each task shuffles a key only once, however often
    it occurs.
    """
    value_cols = [name for name in df.columns if name != key]
    value_aggs = [F.min(name).alias(name) for name in value_cols]
    key_counts = df.groupBy(key).agg(count("*").alias("rows"), *value_aggs)
    return key_counts.filter(col("rows") == 1).select(*value_cols)
