"""Test helpers for comparing results against DuckDB or Python values and injecting failures."""

import csv
import io
import math
from collections.abc import Iterable, Iterator
from contextlib import contextmanager, redirect_stdout
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from travel_mart.operators.skew import HOT_KEY_ROWS
from travel_mart.sources.files import Location

# Force small test inputs to use the query plans intended for large, heavily skewed tables.
LARGE_TABLE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    HOT_KEY_ROWS: "8",
}


def create_df(spark: SparkSession, schema_ddl: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from literal rows via Arrow, so no Python worker is needed."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def read_csv(path: object) -> list[list[str]]:
    with open(str(path), newline="", encoding="utf-8") as file:
        return list(csv.reader(file))


def list_visible_files(directory: Path) -> list[str]:
    return sorted(path.name for path in directory.rglob("[!._]*") if path.is_file())


@contextmanager
def stopped_at(path_part: str) -> Iterator[None]:
    """Inject a failure on moves to a path containing ``path_part`` and assert the block raises.

    Table commits and file archiving both use a move, so this can interrupt a job between any two
    of its persistent side effects.
    """
    original_move = Location.move_to

    def failing_move(source: Location, target: Location) -> None:
        if path_part in target.uri:
            raise OSError("stopped on purpose")
        original_move(source, target)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Location, "move_to", failing_move)
        with pytest.raises(Exception, match="stopped on purpose"):
            yield


def connect_duckdb(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each ``<table>.parquet`` in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.sql(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
        )
    return connection


def query(sql: str, data_dir: str | Path) -> list[tuple]:
    with connect_duckdb(data_dir) as connection:
        return connection.sql(sql).fetchall()


def collect_sorted(df: DataFrame) -> list[tuple]:
    return sort_rows(df.collect())


def sort_rows(rows: Iterable[Iterable]) -> list[tuple]:
    """Sort rows using a null-safe key that tolerates floating-point rounding errors."""

    def sort_key(row: tuple) -> tuple:
        exact_values = [repr(value) for value in row if not isinstance(value, float)]
        return exact_values, [
            round(value, 6) for value in row if isinstance(value, float)
        ]

    return sorted(map(tuple, rows), key=sort_key)


def assert_same_rows(actual: Iterable[Iterable], expected: Iterable[Iterable]) -> None:
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str | Path) -> int:
    """Assert column names and rows (including duplicates) match DuckDB. Return the row count."""
    with connect_duckdb(data_dir) as connection:
        relation = connection.sql(sql)
        assert df.columns == relation.columns, f"{df.columns} != {relation.columns}"
        expected = relation.fetchall()
    assert_same_rows(df.collect(), expected)
    return len(expected)


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted
