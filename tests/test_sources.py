"""Test the export and daily sheet readers on synthetic files, some deliberately malformed."""

from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from py4j.protocol import Py4JJavaError

from studytrail.sources import csv_cells
from studytrail.sources.daily_sheets import read_daily_sheet
from studytrail.sources.exports import format_extra_cells, read_exports
from studytrail.sources.file_rules import (
    FILTERED_EXPORTS,
    SUMMARY_FILES,
    TOP_LEVEL_FILES,
    ALL_CSV_FILES,
    files_matching,
)
from studytrail.sources.folders import list_file_tree, read_file_tree
from tests import brute_force
from tests.support import HEADER, export_files, collect_sorted

RECORD = "P00001,学生 甲,2026/2/9,09:00,algebra,10,9"
SINGLE_RECORD_CSV = f"{HEADER}\n{RECORD}\n"


@settings(max_examples=3000, database=None, derandomize=True)
@given(st.text('a,"\r\n\\ \x00', max_size=14))
def test_csv_parser_matches_reference_implementation(text):
    expected = brute_force.ParsedExport("a.csv", None, text.encode())
    metadata, blocks = csv_cells.parse_file(text.encode())
    assert (metadata.get("defect"), metadata.get("header")) == (
        expected.defect,
        expected.header,
    )
    if not expected.defect:
        assert [
            row for block in blocks for row in block.to_pylist()
        ] == brute_force.parse_csv(text)[1:]


def test_columns_are_mapped_by_header_in_utf8_and_cp932(spark):
    files = {
        "a.csv": "\N{BYTE ORDER MARK}氏名,端末,学籍番号,氏名\r\n髙①,tab,007,again\r\n",
        "b.csv": '学籍番号,氏名,備考\n"NA",髙①\n'.encode("cp932"),
    }
    records_df = read_exports(export_files(spark, files)).records()
    assert collect_sorted(
        records_df,
        "file_path",
        "student_id",
        "student_name",
        "note",
        format_extra_cells(),
    ) == [
        ("a.csv", "007", "髙①", None, "氏名=again|端末=tab"),
        ("b.csv", None, "髙①", None, None),
    ]


@pytest.mark.parametrize(
    "data", [b"a,b\n\xff", b"a,b\n\xa0", b"a\x80", "a,b".encode("utf-16")]
)
def test_invalid_bytes_are_not_decoded_as_windows_31j(data):
    assert csv_cells.parse_file(data) == ({"defect": "undecodable"}, [])


def test_manifest_only_read_counts_records_without_returning_cells(spark):
    files_df = export_files(
        spark, {"a.csv": "x,y\n" + "1,2\n" * 5000, "b.csv": "x\n1,2\n"}
    )
    exports = read_exports(files_df, with_cells=False)
    assert collect_sorted(exports.blocks, "header", "records", "defect", "block") == [
        (["x", "y"], 5000, None, []),
        (None, None, "malformed", []),
    ]


def test_only_requested_folders_are_listed(spark, tmp_path):
    for path in ("top.csv", "w1/a.csv", "w2/b.csv", "w2/deep/er/c.csv"):
        (tmp_path / path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / path).write_text("abc")
    listing_df = list_file_tree(spark, str(tmp_path), only=["w2", "absent"])
    assert collect_sorted(listing_df, "file_path", "size_bytes") == [
        ("w2/b.csv", 3),
        ("w2/deep/er/c.csv", 3),
    ]


def test_large_files_and_cells_are_not_truncated(spark):
    record_count = 2 * csv_cells.RECORDS_PER_BLOCK + 1
    note = "長\n" * 5_000_000
    lines = [f'{i},"{note if i == 2 else i}"' for i in range(1, record_count + 1)]
    files = {"long.csv": "\n".join(["問題数,備考", *lines]), "short.csv": "問題数\n1"}
    exports = read_exports(export_files(spark, files).coalesce(1)).materialized()
    assert collect_sorted(exports.manifest(), "records") == [(1,), (record_count,)]
    assert exports.records().filter("record_no = questions").count() == record_count + 1
    assert exports.records().filter("record_no = 2").first().note == note


def test_invalid_files_are_skipped_entirely_with_a_reason(spark):
    files = {
        "w/good.csv": SINGLE_RECORD_CSV,
        "w/short_record.csv": f"{HEADER}\nP2,name",
        "w/empty.csv": b"",
        "w/undecodable.csv": SINGLE_RECORD_CSV.encode() + b"\x81",
        "w/malformed.csv": f"{SINGLE_RECORD_CSV}{RECORD},surplus\n",
        "w/not_utf8.csv": SINGLE_RECORD_CSV.encode("cp932"),
        "w/missing_columns.csv": "氏名\nname\n",
    }
    exports = read_exports(export_files(spark, files), SUMMARY_FILES)
    assert collect_sorted(exports.records(), "file_path") == [
        ("w/good.csv",),
        ("w/short_record.csv",),
    ]
    assert collect_sorted(exports.skipped()) == [
        (path, path[2:-4]) for path in sorted(list(files)[2:])
    ]


@pytest.mark.parametrize(
    ("rule", "picked"),
    [
        (ALL_CSV_FILES, [0, 1, 2, 3, 4, 5]),
        (TOP_LEVEL_FILES, [1, 2, 3]),
        (FILTERED_EXPORTS, [1]),
        (SUMMARY_FILES, [1, 2, 4]),
        (files_matching("週 ?/*記録*"), [1, 2]),
        (files_matching("週 1/**/*.csv"), [1, 2, 3, 4, 5]),
    ],
)
def test_file_rules_select_expected_files_from_directory_tree(
    spark, tmp_path, rule, picked
):
    paths = [
        "root.csv",
        "週 1/x学習記録_フィルター済み_1+%20.csv",
        "週 1/_学習記録_統合.csv",
        "週 1/a のコピー.csv",
        "週 1/student_data/コピー.csv",
        "週 1/deeper/student_data/c.csv",
        "週 1/note.txt",
        "週 1/upper.CSV",
    ]
    root = tmp_path / "輸出 100%"
    for path in paths:
        (root / path).parent.mkdir(parents=True, exist_ok=True)
        (root / path).write_text(SINGLE_RECORD_CSV, "utf-8")
    (root / "週 1/学習記録_フィルター済み_empty.csv").touch()
    exports = read_exports(read_file_tree(spark, str(root)), rule)
    assert collect_sorted(exports.records(), "file_path") == sorted(
        (paths[index],) for index in picked
    )
    assert collect_sorted(exports.skipped(), "reason") == [("empty",)]


def test_daily_sheets_map_columns_by_header_and_reject_mismatched_headers(
    spark, tmp_path
):
    edited_csv = '氏名,学籍番号,メモ,日付,分野,正答数,問題数\r\n"a,""b""",007,x,2026/02/09,NA,,10.0\r\n'
    (tmp_path / "1.csv").write_text(edited_csv, "utf-8-sig")
    records_df = read_daily_sheet(spark, str(tmp_path))
    assert collect_sorted(records_df) == [
        ("007", 'a,"b"', date(2026, 2, 9), None, 10, 0)
    ]

    (tmp_path / "2.csv").write_text(SINGLE_RECORD_CSV, "utf-8")
    with pytest.raises(Py4JJavaError, match="header does not conform"):
        read_daily_sheet(spark, str(tmp_path)).collect()
