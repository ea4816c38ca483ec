"""Manual warehouse inspection and maintenance operations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from travel_mart.warehouse import WarehouseLike, Warehouse


def sql(spark: SparkSession, location: WarehouseLike, statement: str) -> DataFrame:
    """Run a Spark SQL query with every warehouse table registered as a view."""
    Warehouse.at(spark, location).register_views()
    return spark.sql(statement)


def import_table(
    spark: SparkSession, location: WarehouseLike, table: str, statement: str
) -> None:
    """Overwrite a stored table with the result of a Spark SQL query, as a new version.

    Use this to import a table from any catalog available to the session. The query must return the
    target table's columns, which are matched by name and cast to the target types.
    """
    target_table = Warehouse.at(spark, location).table(table)
    if target_table.layout.schema is None:
        raise ValueError(f"{table} is made by the jobs and cannot be imported")
    columns = [
        col(field.name).cast(field.dataType).alias(field.name)
        for field in target_table.layout.schema
    ]
    target_table.replace(spark.sql(statement).select(*columns))


def list_versions(
    spark: SparkSession, location: WarehouseLike, table: str
) -> DataFrame:
    """Return a stored table's versions, newest first, with the action that created each."""
    versions = Warehouse.at(spark, location).table(table).versions()
    rows = [(version.number, version.action, version.made_at) for version in versions]
    return spark.createDataFrame(rows, "version int, action string, made_at string")


def compact_table(spark: SparkSession, location: WarehouseLike, table: str) -> None:
    """Compact the small files from incremental loads without rewriting large, older files."""
    Warehouse.at(spark, location).table(table).tidy()


def list_unused_folders(
    spark: SparkSession, location: WarehouseLike, table: str, keep_versions: int = 10
) -> DataFrame:
    """List the directories not referenced by a table's latest versions. Nothing is deleted.

    To reclaim space, delete them while no job is running; older versions then cannot be restored.
    For a staging table, retain at least the versions that have not been merged yet.
    """
    if keep_versions < 1:
        raise ValueError("keep at least the current version")
    folders = Warehouse.at(spark, location).table(table).unused_folders(keep_versions)
    return spark.createDataFrame([(folder.uri,) for folder in folders], "folder string")


def restore_version(
    spark: SparkSession, location: WarehouseLike, table: str, version: int
) -> None:
    """Roll a stored table back to an earlier version without rewriting any data."""
    target_table = Warehouse.at(spark, location).table(table)
    if not 1 <= version <= target_table.number:
        raise ValueError(f"{table} has no version {version}")
    target_table.restore(version)
