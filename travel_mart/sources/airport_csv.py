"""Read airport data from headerless UTF-8 CSV."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, from_csv, inline, trim, when
from pyspark.sql.types import StructField

from travel_mart import schemas

# Nulls are written as \N or left empty; quotes inside quoted fields are escaped by doubling.
CSV_OPTIONS = {
    "mode": "PERMISSIVE",
    "escape": '"',
    "nullValue": "\\N",
    "emptyValue": "\\N",
}
RAW_AIRPORT_SCHEMA = schemas.struct(
    **dict.fromkeys(schemas.AIRPORT.names, schemas.STRING)
)
# Without this check, Java would also parse 52d, 0x1p3, NaN and Inf as numbers.
DECIMAL_PATTERN = r"^ *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *\z"


def read_airports(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read airport CSV files, one row per non-blank line. Invalid numeric values become null."""
    reader = spark.read.schema(RAW_AIRPORT_SCHEMA).options(
        recursiveFileLookup=True, **CSV_OPTIONS
    )
    return reader.csv(list(paths)).select(*map(_cast_field, schemas.AIRPORT))


def parse_airports(lines_df: DataFrame) -> DataFrame:
    """Parse the CSV lines in the ``body`` column with the same rules as :func:`read_airports`."""
    airport = from_csv("body", RAW_AIRPORT_SCHEMA.simpleString(), CSV_OPTIONS)
    raw_df = lines_df.filter(trim("body") != "").select(inline(array(airport)))
    return raw_df.select(*map(_cast_field, schemas.AIRPORT))


def _cast_field(field: StructField) -> Column:
    raw_value = col(field.name)
    if field.dataType == schemas.STRING:
        return raw_value
    numeric_value = raw_value.try_cast(field.dataType)
    is_valid = raw_value.rlike(DECIMAL_PATTERN) & (
        F.abs(numeric_value.cast("double")) < float("inf")
    )
    return when(is_valid, numeric_value).alias(field.name)
