"""End-to-end tests from input files to reports, including reruns and failure recovery."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.builders import (
    at,
    write_inbox_file,
    make_booking_line,
    make_product,
    overwrite_tables,
    write_export,
)
from tests.support import read_csv, collect_sorted, stopped_at, list_visible_files
from travel_mart import cli
from travel_mart.plans import airports, quality, reports, runs, staging

# All input data in this module is synthetic, including the truncated line.
AIRPORTS = [
    '1,"Home","Home","Netherlands","AMS",\\N,52.3,4.8,0,1,"E","Europe/Amsterdam","airport","User"',
    '2,"Sun","Sun","Spain","MAD",\\N,40.5,-3.6,0,1,"E","Europe/Madrid","airport","User"',
]
ADULT = {"uci": "A", "age": 40, "passengerType": "ADT"}
CHILD = {"uci": "C", "age": 5, "passengerType": "CHD"}
BOOKED_LINE = make_booking_line(
    "2025-01-08T10:00:00.000Z", [ADULT, CHILD], [make_product(), make_product(to="ZZZ")]
)
CANCELLED = make_booking_line(
    "2025-01-09T10:00:00.000Z", [{**CHILD, "age": 6}], [make_product("CANCELLED")]
)
TRUNCATED_LINE = BOOKED_LINE[:60]

FIRST_RUN_DEMOGRAPHICS = [("Spain", 2, 1, 1, 22.5), (None, 2, 1, 1, 22.5)]
SECOND_RUN_DEMOGRAPHICS = [("Spain", 1, 1, 0, 40.0), (None, 2, 1, 1, 23.0)]


@pytest.fixture
def folders(tmp_path) -> dict[str, Path]:
    """Return the inbox and archive paths, with an initial batch in each inbox."""
    folders = {
        name: tmp_path / name
        for name in ("airports_inbox", "bookings_inbox", "archive")
    }
    write_inbox_file(folders["airports_inbox"], "airports.dat", *AIRPORTS)
    write_inbox_file(
        folders["bookings_inbox"],
        "day-1.json",
        BOOKED_LINE,
        TRUNCATED_LINE,
        "",
        BOOKED_LINE,
    )
    return folders


def test_initial_incremental_and_noop_runs(spark, warehouse, folders):
    first_run = runs.run_warehouse(spark, warehouse, **folders)
    assert collect_sorted(first_run.demography) == FIRST_RUN_DEMOGRAPHICS
    assert collect_sorted(warehouse.read("quarantine")) == [
        ("day-1.json", "malformed", TRUNCATED_LINE)
    ]

    write_inbox_file(folders["bookings_inbox"], "day-1.json", CANCELLED, BOOKED_LINE)
    second_run = runs.run_warehouse(spark, warehouse, **folders)
    assert collect_sorted(second_run.demography) == SECOND_RUN_DEMOGRAPHICS
    assert warehouse.read("flight_bookings").count() == 5

    versions = runs.table_versions(warehouse)
    runs.run_warehouse(spark, warehouse, **folders)
    assert runs.table_versions(warehouse) == versions
    assert read_csv(warehouse.report_file(reports.SEASON_REPORT))[1:] == [
        ["", "6", "Spring", "2", "1", "1", "23.0"],
        ["Spain", "6", "Spring", "1", "1", "0", "40.0"],
    ]
    assert list_visible_files(folders["archive"]) == [
        "airports.dat",
        "day-1.json",
        "day-1.json",
    ]


def test_merged_batches_and_empty_writes_leave_no_orphan_files(
    spark, warehouse, folders
):
    runs.run_warehouse(spark, warehouse, **folders)
    write_inbox_file(folders["bookings_inbox"], "again.json", BOOKED_LINE)
    runs.load_bookings(spark, warehouse, folders["bookings_inbox"], folders["archive"])

    assert not list(Path(warehouse.base.uri).glob("staging/staged_*/data/*"))
    assert warehouse.read("staged_bookings").isEmpty()
    assert warehouse.table("flight_bookings").unused_folders(keep_versions=1) == []


def test_warehouse_with_extra_parquet_output_is_not_treated_as_export(
    spark, warehouse, folders
):
    overwrite_tables(warehouse, airports=[])
    spark.range(1).write.parquet(f"{warehouse.base}/confirmed_trips.parquet")
    staging.stage_bookings(
        spark, warehouse.base.uri, folders["bookings_inbox"], folders["archive"]
    )
    assert warehouse.read("staged_bookings").count() == 4


@pytest.mark.parametrize(
    "job", [staging.stage_bookings, staging.ingest_new_files, airports.load_airports]
)
def test_jobs_that_archive_input_reject_exports(spark, folders, tmp_path, job):
    export = write_export(tmp_path / "export", passengers=[])
    with pytest.raises(ValueError, match="export"):
        job(spark, export, folders["bookings_inbox"], folders["archive"])
    assert [path.name for path in folders["bookings_inbox"].iterdir()] == ["day-1.json"]


def test_run_without_input_is_a_noop(spark, warehouse, tmp_path):
    missing_dirs = [tmp_path / name for name in ("airports", "bookings", "archive")]
    assert runs.run_warehouse(spark, warehouse, *missing_dirs) is None
    assert list_visible_files(tmp_path) == []


def test_run_recovers_from_failure_at_each_step(spark, warehouse, folders):
    for step in (
        "staged_flights/versions",
        "quarantine/versions",
        "archive/bookings",
        "normalized/passengers/versions",
    ):
        with stopped_at(step):
            runs.run_warehouse(spark, warehouse.base.uri, **folders)
        assert not warehouse.report_file(reports.SEASON_REPORT).exists()
        was_staged = step.startswith("normalized")
        assert list_visible_files(folders["bookings_inbox"]) == (
            [] if was_staged else ["day-1.json"]
        )

    result = runs.run_warehouse(spark, warehouse.base.uri, **folders)
    assert collect_sorted(result.demography) == FIRST_RUN_DEMOGRAPHICS
    assert collect_sorted(
        runs.table_growth(warehouse, dict.fromkeys(runs.MERGED_TABLES, 0))
    ) == [
        ("flight_bookings", 0, 4),
        ("flights", 0, 2),
        ("passengers", 0, 2),
    ]
    assert warehouse.read("quarantine").count() == 1
    assert list_visible_files(folders["archive"]) == ["airports.dat", "day-1.json"]


def test_staging_new_batch_preserves_archived_unmerged_batch(spark, warehouse, folders):
    staging.stage_bookings(
        spark, warehouse, folders["bookings_inbox"], folders["archive"]
    )
    write_inbox_file(folders["bookings_inbox"], "day-2.json", CANCELLED)
    assert (
        collect_sorted(runs.run_warehouse(spark, warehouse, **folders).demography)
        == SECOND_RUN_DEMOGRAPHICS
    )


def test_airports_are_overwritten_unless_input_is_empty(spark, warehouse, folders):
    inbox = folders["airports_inbox"]
    archive = folders["archive"]
    assert airports.load_airports(spark, warehouse, inbox, archive)
    write_inbox_file(inbox, "blank.dat", "", "  ")
    assert not airports.load_airports(spark, warehouse, inbox, archive)
    assert warehouse.read("airports").count() == 2

    write_inbox_file(inbox, "airports.dat", AIRPORTS[1])
    assert airports.load_airports(spark, warehouse, inbox, archive)
    assert collect_sorted(warehouse.read("airports").select("iata")) == [("MAD",)]


def test_only_new_files_are_ingested(spark, warehouse, folders):
    inbox = folders["bookings_inbox"]
    archive = folders["archive"]
    overwrite_tables(
        warehouse,
        archived_files=[{"file_name": "old.json", "archived_at": at("2025-01-01")}],
    )
    write_inbox_file(inbox, "old.json", CANCELLED)
    write_inbox_file(inbox, "empty.json")

    assert collect_sorted(
        staging.ingest_new_files(spark, warehouse, inbox, archive)
    ) == [
        ("day-1.json", 2, 1, at("2025-01-08 10:00"), at("2025-01-08 10:00")),
        ("empty.json", 0, 0, None, None),
    ]
    write_inbox_file(inbox, "day-1.json", BOOKED_LINE)
    assert staging.ingest_new_files(spark, warehouse, inbox, archive).isEmpty()
    assert warehouse.read("ingested_records").count() == 2
    assert list_visible_files(inbox) == []


def test_ingest_is_idempotent_after_failure_between_write_and_archive(
    spark, warehouse, folders
):
    inbox = folders["bookings_inbox"]
    archive = folders["archive"]
    for step in (
        "ingested_records/versions",
        "archived_files/versions",
        "archive/bookings",
    ):
        with stopped_at(step):
            staging.ingest_new_files(spark, warehouse, inbox, archive)
    staging.ingest_new_files(spark, warehouse, inbox, archive)

    assert warehouse.read("ingested_records").count() == 2
    assert warehouse.read("archived_files").count() == 1
    assert list_visible_files(archive) == ["day-1.json"]


def test_quarantining_raw_lines_does_not_move_inbox_files(spark, warehouse, folders):
    rejected_df = staging.quarantine_booking_lines(
        spark, warehouse, folders["bookings_inbox"]
    )
    assert collect_sorted(rejected_df.drop("line_id")) == [
        ("day-1.json", "malformed", TRUNCATED_LINE)
    ]
    assert warehouse.read("booking_records").count() == 2
    assert list_visible_files(folders["bookings_inbox"]) == ["day-1.json"]


def test_jobs_tolerate_invalid_utf8(spark, warehouse, tmp_path):
    # Synthetic input: a Latin-1 byte inside a JSON string, and a line of binary data.
    (tmp_path / "inbox").mkdir()
    (tmp_path / "inbox" / "day.json").write_bytes(
        b'{"remarks": "caf\xe9"}\n\xff\xfe\x00\n'
    )

    drift_df = quality.booking_schema_drift(spark, warehouse, tmp_path / "inbox")
    assert collect_sorted(drift_df) == [("remarks", "string", 1, "day.json")]
    assert (
        staging.quarantine_booking_lines(spark, warehouse, tmp_path / "inbox").count()
        == 1
    )


def test_cli_runs_jobs_with_options(warehouse, folders, tmp_path, capsys):
    base_uri = Path(warehouse.base.uri).as_uri()
    options = [
        f"--{name.replace('_', '-')}={path.as_uri()}" for name, path in folders.items()
    ]
    cli.main(
        [
            "run-warehouse",
            base_uri,
            *options,
            "--start",
            "2025-02-01",
            "--end",
            "2025-02-28",
        ]
    )
    assert len(read_csv(warehouse.report_file(reports.DEMOGRAPHY_REPORT))) == 1

    output = tmp_path / "curve"
    cli.main(
        [
            "booking-curve",
            base_uri,
            "--airline=KL",
            f"--output={output}",
            "--days-before",
            "7",
        ]
    )
    assert pq.read_table(output)["number_of_passengers"].to_pylist() == [2, 2]

    cli.main(
        ["sql", base_uri, "--statement", "SELECT max(destination_country) FROM flights"]
    )
    assert "Spain" in capsys.readouterr().out


def test_every_job_has_help(capsys):
    parser = cli.build_parser()
    for name in cli.discover_jobs():
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([name, "--help"])
        assert name in capsys.readouterr().out
