from pathlib import Path
from random import Random

import pytest
from pyspark.sql.functions import col, lit, raise_error, when

from tests.builders import passenger, write_export
from tests.support import create_df, collect_sorted, stopped_at, list_visible_files
from travel_mart import Warehouse
from travel_mart.scratch import materialize
from travel_mart.sources.files import Location
from travel_mart.sources.table import MAX_PARTS, TableLayout, Table

SCHEMA = "id string, amount int"


@pytest.fixture
def open_table(spark, tmp_path):
    return lambda: Table(
        Location(spark, tmp_path / "table"), TableLayout("derived", key=("id",))
    )


def test_upserts_match_reference_dict_across_compactions(spark, open_table):
    rng, expected = Random(1), {}
    for _ in range(MAX_PARTS + 3):
        ids = rng.sample(["a", "A", "a ", "b", "c", "", None], 3)
        batch = {key: rng.choice([1, 2, None]) for key in ids}
        expected |= batch
        table = open_table()
        table.append(create_df(spark, SCHEMA, batch.items()))
        table.tidy()

    assert len(open_table().current.parts) <= MAX_PARTS
    assert collect_sorted(open_table().read()) == collect_sorted(
        create_df(spark, SCHEMA, expected.items())
    )


def test_failed_write_leaves_table_unchanged(spark, open_table):
    open_table().append(create_df(spark, SCHEMA, [("a", 1)]))
    amount = when(col("id") < 3, 1).otherwise(raise_error("disk full"))
    failing_df = spark.range(4).select(col("id").cast("string"), amount.alias("amount"))

    with pytest.raises(Exception, match="disk full"):
        open_table().replace(failing_df)
    with stopped_at("versions"):
        open_table().append(create_df(spark, SCHEMA, [("a", 2)]))

    assert collect_sorted(open_table().read()) == [("a", 1)]


def test_conflicting_write_fails_and_preserves_first_commit(spark, open_table):
    first_writer = open_table()
    second_writer = open_table()
    first_writer.append(create_df(spark, SCHEMA, [("a", 1)]))
    with pytest.raises(FileExistsError):
        second_writer.append(create_df(spark, SCHEMA, [("b", 2)]))
    assert collect_sorted(open_table().read()) == [("a", 1)]


def test_schema_evolution_adds_columns_but_rejects_type_changes(spark, open_table):
    table = open_table()
    table.append(create_df(spark, SCHEMA, [("a", 1)]))
    table.append(
        create_df(spark, "tier string, id string, amount int", [("gold", "b", 2)])
    )
    table.append(create_df(spark, SCHEMA, [("c", 3)]))
    with pytest.raises(TypeError, match="amount"):
        table.append(create_df(spark, "id string, amount string", [("d", "four")]))

    assert collect_sorted(table.read()) == [
        ("a", 1, None),
        ("b", 2, "gold"),
        ("c", 3, None),
    ]


def test_earlier_versions_stay_readable_and_can_be_restored(spark, open_table):
    table = open_table()
    for amount in (1, 2):
        table.append(create_df(spark, SCHEMA, [("a", amount)]))
    table.restore(1)

    assert collect_sorted(open_table().read()) == [("a", 1)]
    assert collect_sorted(open_table().read(2)) == [("a", 2)]


def test_unused_folders_are_unreferenced_by_retained_versions(spark, open_table):
    table = open_table()
    df = create_df(spark, SCHEMA, [("a", 1)])
    table.replace(df)
    table.replace(df)
    table.append(df)

    (unused,) = table.unused_folders(keep_versions=1)
    assert all(unused.uri in path for path in table.read(1).inputFiles())
    assert table.unused_folders(keep_versions=3) == []


def test_missing_table_error_includes_path(warehouse):
    with pytest.raises(FileNotFoundError, match="normalized/flights"):
        warehouse.read("flights")


def test_writes_do_not_modify_export(spark, tmp_path):
    export = write_export(tmp_path, passengers=[passenger("A")])
    table = Warehouse.at(spark, export).table("passengers")
    table.append(table.read().withColumn("uci", lit("B")))

    assert table.read().count() == 2
    assert list_visible_files(tmp_path) == ["passengers.parquet"]
    assert Warehouse.at(spark, export).read("passengers").count() == 1


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    checkpoint_uri = Path(spark.conf.get("spark.checkpoint.dir")).as_uri()
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(path.startswith(checkpoint_uri) for path in files)
