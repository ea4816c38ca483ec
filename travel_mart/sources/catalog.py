"""Read externally managed tables from the session's catalogs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, unix_micros
from pyspark.sql.types import StructField, TimestampType

from travel_mart.sources.table import TableLayout, with_event_day


def read_catalog_table(
    spark: SparkSession, qualified_name: str, layout: TableLayout
) -> DataFrame:
    """Refresh a catalog table and read it in place, selecting the layout columns it contains.

    Columns are matched by name, regardless of case and order; extra columns are ignored.
    """
    spark.catalog.refreshTable(qualified_name)
    df = spark.table(qualified_name)
    source_types = {field.name.lower(): field.dataType for field in df.schema}

    def cast_field(field: StructField) -> Column:
        column = col(field.name)
        if source_types[field.name] == TimestampType():
            # A plain cast would give local time in the session time zone instead of UTC.
            since_epoch = unix_micros(column) * expr("INTERVAL '0.000001' SECOND")
            column = expr("TIMESTAMP_NTZ '1970-01-01'") + since_epoch
        return column.cast(field.dataType).alias(field.name)

    df = df.select(
        *[cast_field(field) for field in layout.schema if field.name in source_types]
    )
    return with_event_day(df) if layout.by_day else df
