"""Materialize and cache intermediate results in ways that tolerate executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count_if, lit

from travel_mart.sources.files import Location

_application_folders: dict[str, str] = {}


def new_scratch_folder(spark: SparkSession) -> Location:
    """Name a fresh folder inside the shared folder that ``spark.checkpoint.dir`` points to.

    It lies in a folder that this application makes for itself and drops when it ends.
    """
    app_id = spark.sparkContext.applicationId
    if app_id not in _application_folders:
        app_dir = (
            Location(spark, _get_checkpoint_dir(spark))
            / f"travel_mart-{uuid.uuid4().hex}"
        )
        app_dir.make_temporary_folder()
        _application_folders[app_id] = app_dir.uri
    return Location(spark, _application_folders[app_id]) / uuid.uuid4().hex


def materialize(rows: DataFrame) -> DataFrame:
    """Write the DataFrame to Parquet and read it back, computing it once and truncating its lineage.

    Unlike ``checkpoint()``, this also gives the optimizer accurate size statistics.
    """
    scratch_dir = new_scratch_folder(rows.sparkSession)
    rows.write.parquet(scratch_dir.uri)
    return rows.sparkSession.read.schema(rows.schema).parquet(scratch_dir.pattern)


def materialize_and_count(
    rows: DataFrame, condition: Column | None = None
) -> tuple[DataFrame, int]:
    """Materialize the DataFrame and count the rows matching ``condition`` in a single pass."""
    observation = Observation()
    predicate = lit(True) if condition is None else condition
    materialized_df = materialize(
        rows.observe(observation, count_if(predicate).alias("rows"))
    )
    return materialized_df, observation.get["rows"]


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache the DataFrame within the context. Lineage is kept, so lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="travel_mart-"))
    return sc.getCheckpointDir()
