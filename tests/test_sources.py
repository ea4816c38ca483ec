import gzip

import pytest
from pyspark.sql.functions import desc, raise_error

from tests.builders import write_inbox_file, make_booking_line, make_product
from tests.support import create_df, read_csv, collect_sorted, list_visible_files
from travel_mart.sources import inbox
from travel_mart.sources.airport_csv import parse_airports, read_airports
from travel_mart.sources.booking_json import (
    ACCEPTED,
    BLANK,
    MALFORMED,
    WRONG_TYPE,
    parse_lines,
)
from travel_mart.sources.files import Location
from travel_mart.sources.report_csv import write_report

VALID_LINE = make_booking_line(
    "2025-01-08T07:50:05.545Z", [{"uci": "A", "age": 30}], [make_product()]
)

# Synthetic lines, most of them intentionally corrupted.
LINES_BY_PARSE_STATUS = {
    ACCEPTED: [
        VALID_LINE,
        f"  {VALID_LINE} ",
        "{}",
        '{"event": null, "channel": [1, {"x": 2}]}',
        make_booking_line("yesterday", [None], [None, {"flight": None}]),
        make_booking_line(
            None, [{"uci": 7, "crid": {"any": "value"}, "age": -(2**31)}], []
        ),
    ],
    BLANK: ["", "    "],
    MALFORMED: [
        *[VALID_LINE[:length] for length in range(1, len(VALID_LINE))],
        VALID_LINE + "}",
        VALID_LINE + VALID_LINE,
        f"{VALID_LINE},{VALID_LINE}",
        f"[{VALID_LINE}]",
        '{"a":1}],"x":[1',
        '{"uci":"A"}],"productsList":[{"bookingStatus":"X"}',
        '{},{"timestamp":"seal"}]}',
        "{'timestamp': 'single quotes'}",
        '{"weight": NaN}',
        "null",
        "42",
        '"text"',
        "\t",
    ],
    WRONG_TYPE: [
        *[
            make_booking_line(None, [{"age": age}], [])
            for age in ("30", "", 30.5, 2**31, True, [30])
        ],
        make_booking_line(None, {"uci": "A"}, []),
        make_booking_line(None, ["A"], []),
        make_booking_line(None, [[]], []),
        make_booking_line(None, [], ""),
        make_booking_line(None, [], [{"flight": "KL1"}]),
        make_booking_line(None, [], [{"flight": []}]),
        '{"event": []}',
    ],
}

# Synthetic lines covering quoting, missing values, text in numeric fields and wrong field counts.
AIRPORT_LINES = [
    '1,"Main, ""North""", São Tomé ,"Land","AAA",\\N,1.5,-2,10,5.75,"N","UTC","airport","User"',
    'one,"","Town",,"BBB","XBBB",north,2,10.5,\\N',
    '3,"C","C","C","CCC","C",0,0,0,0,"N","UTC","airport","User","extra",1',
    "4L,D,D,D,DDD,D,52d,0x1p3,4f,NaN",
    "5,E,E,E,EEE,E,Inf,1e999,2147483648,-.5e1",
    "",
    "   ",
]
AIRPORT_ROWS = [
    (
        1,
        'Main, "North"',
        " São Tomé ",
        "Land",
        "AAA",
        None,
        1.5,
        -2.0,
        10,
        5.75,
        "N",
        "UTC",
    ),
    (3, "C", "C", "C", "CCC", "C", 0.0, 0.0, 0, 0.0, "N", "UTC"),
    (5, "E", "E", "E", "EEE", "E", None, None, None, -5.0, None, None),
    (None, "D", "D", "D", "DDD", "D", None, None, None, None, None, None),
    (None, None, "Town", None, "BBB", "XBBB", None, 2.0, None, None, None, None),
]


@pytest.mark.parametrize("verdict", LINES_BY_PARSE_STATUS)
def test_parse_lines_assigns_expected_status(spark, verdict):
    lines = LINES_BY_PARSE_STATUS[verdict]
    parsed = parse_lines(
        create_df(spark, "sent string, body string", zip(lines, lines))
    ).collect()

    assert {row.sent: row.verdict for row in parsed} == dict.fromkeys(lines, verdict)
    assert all(
        row.body == (None if verdict == ACCEPTED else row.sent) for row in parsed
    )


def test_read_airports_matches_parse_airports(spark, tmp_path):
    write_inbox_file(tmp_path, "airports.dat", *AIRPORT_LINES)
    from_files = read_airports(spark, [str(tmp_path)])
    from_lines = parse_airports(create_df(spark, "body string", zip(AIRPORT_LINES)))

    assert (
        collect_sorted(from_files.drop("airport_type", "data_source")) == AIRPORT_ROWS
    )
    assert collect_sorted(from_lines) == collect_sorted(from_files)


def test_read_lines_includes_source_name(spark, tmp_path):
    folder = tmp_path / "in box"
    for name in (
        "a+b 100%.json",
        "[x]{y}*.json",
        "folder/part-0",
        "_unfinished",
        "b._COPYING_",
    ):
        write_inbox_file(folder, name, "text")
    (folder / "packed.json.gz").write_bytes(gzip.compress(b"text\n"))
    inbox_dir = Location(spark, folder)

    assert collect_sorted(inbox.read_lines(inbox.claim_batch(inbox_dir))) == [
        (name, "text")
        for name in ("[x]{y}*.json", "a+b 100%.json", "folder", "packed.json.gz")
    ]


def test_only_claimed_files_are_archived(spark, tmp_path):
    inbox_dir = Location(spark, tmp_path / "inbox")
    archive_dir = Location(spark, tmp_path / "archive")
    for name in ("read.json", "replaced.json"):
        write_inbox_file(tmp_path / "inbox", name, "first")
    commit_metadata = inbox.batch_commit_metadata(inbox.claim_batch(inbox_dir))
    for name in ("replaced.json", "later.json"):
        write_inbox_file(tmp_path / "inbox", name, "something else")

    for _ in range(2):
        inbox.archive_batch(inbox_dir, commit_metadata, archive_dir)

    assert "json" not in str(commit_metadata)
    assert [file.read_text() for file in (tmp_path / "archive").glob("*/*")] == [
        "first\n"
    ] * 2
    assert list_visible_files(tmp_path / "inbox") == ["later.json", "replaced.json"]


def test_report_is_written_atomically_as_single_sorted_file(spark, tmp_path):
    target = Location(spark, tmp_path / "reporting" / "report.csv")
    report_df = create_df(
        spark, "name string, n int", [("a", 1), ('b, "B" ', 3), (None, 2)]
    )
    write_report(report_df.limit(1), ["n"], target)
    write_report(report_df.repartition(3), [desc("n")], target)

    failing_df = spark.range(1).select(raise_error("disk full").cast("int").alias("n"))
    with pytest.raises(Exception, match="disk full"):
        write_report(failing_df, ["n"], target)

    assert list_visible_files(tmp_path / "reporting") == ["report.csv"]
    assert read_csv(target) == [["name", "n"], ['b, "B" ', "3"], ["", "2"], ["a", "1"]]


def test_empty_report_includes_header(spark, tmp_path):
    target = Location(spark, tmp_path / "report.csv")
    write_report(create_df(spark, "name string, n int", []), ["n"], target)
    assert read_csv(target) == [["name", "n"]]
