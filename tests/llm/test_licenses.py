import textwrap
from hashlib import sha256
from pathlib import Path

import pytest

from tests.llm.corpus import (
    make_documents,
    prose,
    with_conflicting_columns,
    with_edge_case_rows,
)
from travel_mart.llm.license_texts import (
    LICENSE_TEXTS,
    load_known_licenses,
    read_licenses,
)
from travel_mart.llm.licenses import scan_licenses

SYSTEM_LICENSES = Path("/usr/share/common-licenses")


def wrap_as_comment(text, width):
    paragraphs = text.replace("\n1.", "\n\n-").replace("\n2.", "\n\n(b)").split("\n\n")
    wrapped = [
        textwrap.wrap(part, width, break_long_words=False) for part in paragraphs
    ]
    return "\r\n".join(f" * {line}" for lines in wrapped for line in lines)


def test_license_matching_ignores_only_insignificant_differences(spark):
    # The copyright holders are fictional.
    mit_text = LICENSE_TEXTS["MIT"]
    bsd_id = "BSD-2-Clause"
    long_text = prose(1, 9000)
    cases = {
        f"The MIT Licence\n\nCopyright (c) 2021 A. Quill\n\n{mit_text.upper()}": (
            "MIT",
            ["MIT"],
        ),
        wrap_as_comment(mit_text.replace("sublicense", "sub-licence"), 11): (
            "MIT",
            ["MIT"],
        ),
        f"© Quill Ltd\nAll rights reserved.\n{wrap_as_comment(LICENSE_TEXTS[bsd_id], 60)}": (
            bsd_id,
            [bsd_id],
        ),
        f"{mit_text} Not for commercial use.": (None, []),
        f"{long_text}\n\n{mit_text}\n\nLicensed under CC BY-NC 4.0.": (
            None,
            ["CC-BY-NC-4.0", "MIT"],
        ),
        "x\nReleased under the GNU General Public Licence, version 3": (
            None,
            ["GPL-3.0"],
        ),
        "It is not released under the MIT License.": (None, []),
    }
    rows = with_edge_case_rows(cases)
    scanned = scan_licenses(
        with_conflicting_columns(make_documents(spark, rows)),
        load_known_licenses(spark),
    )
    assert "Python" not in scanned._jdf.queryExecution().executedPlan().toString()
    actual = scanned.collect()
    assert len(actual) == len(set(rows))
    for row in actual:
        assert (row.license, row.licenses) == cases.get(
            dict(rows)[row.doc_id], (None, [])
        )


@pytest.mark.skipif(
    not SYSTEM_LICENSES.is_dir(), reason="needs the system's licence texts"
)
def test_identifies_full_text_of_long_licenses(spark):
    files = {"Apache-2.0": "Apache-2.0", "GPL-3.0": "GPL-3", "MPL-2.0": "MPL-2.0"}
    texts = {name: (SYSTEM_LICENSES / file).read_text() for name, file in files.items()}
    terms = "".join(texts["Apache-2.0"].partition("END OF TERMS AND CONDITIONS")[:2])
    # The appended clause is fictional.
    cases = [
        *texts.items(),
        ("Apache-2.0", terms.upper()),
        (None, f"{terms} Not on Sundays."),
    ]
    docs = make_documents(spark, [(n, text) for n, (_, text) in enumerate(cases)])
    actual = sorted(scan_licenses(docs, load_known_licenses(spark)).collect())
    assert [row.license for row in actual] == [name for name, _ in cases]


def test_matches_catalog_from_directory_without_broadcast(
    spark, large_table_plans, tmp_path
):
    for index, text in enumerate(["...", "use it\nand SMILE!", "Use it & smile"]):
        (tmp_path / f"L{index}.txt").write_text(text)
    catalog = read_licenses(spark, str(tmp_path)).union(
        spark.sql("VALUES ('L3', NULL), (NULL, 'x')")
    )
    actual = scan_licenses(
        make_documents(spark, [(1, "Use it\nand smile."), (2, None)]), catalog
    ).collect()
    assert sorted(map(tuple, actual)) == [
        (1, sha256(b"use it and smile").hexdigest(), "L1", ["L1"]),
        (2, sha256(b"").hexdigest(), None, []),
    ]
    assert scan_licenses(make_documents(spark, []), catalog.limit(0)).collect() == []
