"""CLI tests for the batch jobs, using a small synthetic week with hand-computed results."""

import os
import shutil
from datetime import date, datetime
from pathlib import Path

import pytest

from studytrail.cli import main
from studytrail.operators.cleaning import InvalidInputError
from studytrail.plans import screening
from studytrail.queries.streams import stream_export_ingest
from studytrail.sources.tables import Tables
from studytrail.storage.versions import current_version
from tests.odd_tables import write_tables
from tests.support import (
    HEADER,
    export_files,
    make_df,
    local,
    read_csv,
    read_sheet,
    collect_sorted,
    make_session_rows,
    sessions,
)

# The second row duplicates the first, the third has U+3000 in its name, and the fourth a suffixed ID.
WEEK_CSV = f"""{HEADER}
P00001,学生 甲,2026/2/9,09:00,algebra,10,9
P00001,学生 甲,2026/2/9,09:00,algebra,10,9
P00001,学生　甲,2026/2/10,10:00,biology,16,1
P0000116,学生 甲,2026/2/9,11:00,algebra,10,7
P00002,Beta Two,2026/2/9,09:00,algebra,10,3
P00002,Beta Two,2026/2/10,09:00,biology,16,12
P00002,学生 乙,2026/2/10,12:00,biology,8,1
P00003,学生 丙,2026/2/10,13:00,algebra,0,0
"""
EXPORT_PATH = "w1/学習記録_フィルター済み_1.csv"


@pytest.fixture
def exports(tmp_path):
    root = tmp_path / "exports"
    (root / "w1").mkdir(parents=True)
    (root / EXPORT_PATH).write_text(WEEK_CSV, "utf-8")
    (root / "w1/学習記録_フィルター済み_2.csv").touch()
    return root


@pytest.fixture
def run(spark, exports, output):
    def run_command(command, *options, root=output):
        main([command, "--exports", str(exports), "--output", output, *options])
        return current_version(spark, root)

    return run_command


def lines(rows):
    return [",".join(row) for row in rows]


def list_relative_paths(folder):
    root = local(folder)
    return sorted(
        str(path.relative_to(root)) for path in root.rglob("*") if path.is_file()
    )


def test_organize(run):
    version = run("organize")
    assert lines(read_csv(local(version.path("matrices/w1/by_field.csv")))) == [
        "学籍番号,氏名,algebra_問題数,biology_問題数,algebra_正答数,biology_正答数",
        "P00001,学生 甲,20,,16,",
        "P00001,学生　甲,,16,,1",
        "P00002,Beta Two,10,16,3,12",
        "P00002,学生 乙,,8,,1",
        "P00003,学生 丙,0,,0,",
    ]
    folder = version.path("periods/w1/student_data")
    assert list_relative_paths(folder) == [
        "Beta_Two_P00002.csv",
        "学生_丙_P00003.csv",
        "学生_甲_P00001.csv",
    ]
    assert (local(folder) / "学生_甲_P00001.csv").read_text("utf-8").splitlines() == [
        f"{HEADER},備考",
        "P00001,学生 甲,2026/2/9,09:00,algebra,10,9,",
        "P00001,学生　甲,2026/2/10,10:00,biology,16,1,",
        "P00001,学生 甲,2026/2/9,11:00,algebra,10,7,",
    ]
    assert collect_sorted(version.table("copies")) == [("w1", 8, 1, 7)]


def test_summarize(run):
    options = [
        "--exclude",
        "学生 乙",
        "--label",
        "w1",
        "第1週",
        "--report-time",
        "2026-02-14T08:05",
    ]
    version = run("summarize", *options)
    assert lines(read_sheet(version.path("sheets/summary/period_folder=w1"))) == [
        "Beta Two,P00002,26,15,57.7,2,algebra,30.0,biology,75.0,02/09〜02/10,2",
        "学生 丙,P00003,0,0,0.0,1,N/A,0.0,N/A,0.0,02/10〜02/10,1",
        "学生 甲,P00001,36,17,47.2,2,biology,6.2,algebra,80.0,02/09〜02/10,3",
    ]
    detail = lines(read_sheet(version.path("sheets/field_detail/period_folder=w1")))
    assert detail[2:4] == [
        "学生 丙,P00003,algebra,0,0,,1",
        "学生 甲,P00001,algebra,20,16,80.0,2",
    ]
    records = [
        row[1:4] for row in read_sheet(version.path("sheets/records/period_folder=w1"))
    ]
    assert len(records) == 6 and records == sorted(records)
    assert collect_sorted(version.table("record_counts")) == [("w1", 8, 7, 6)]

    report = local(version.path("reports/w1/cohort_report.md")).read_text("utf-8")
    expected_snippets = [
        "# 演習レポート 第1週\n\n- 学生: 3名\n- 記録: 6件\n- 作成: 2026-02-14 08:05",
        "| 35.0 | 47.2 | 57.7（Beta Two） | 0.0（学生 丙） |",
        "|\n| Beta Two | P00002 | 26 | 15 | 57.7 | 2 | algebra | 30.0 | biology | 75.0 |",
        "|\n| 1 | Beta Two | 57.7 | 26 |\n| 2 | 学生 甲 | 47.2 | 36 |\n| 3 | 学生 丙 | 0.0 | 0 |\n\n##",
        "|\n| 1 | 学生 丙 | 0.0 | 0 |",
        "|\n| biology | 32 | 13 | 40.6 | 2 |\n| algebra | 30 | 19 | 63.3 | 3 |\n",
    ]
    positions = [report.index(snippet) for snippet in expected_snippets]
    assert positions == sorted(positions)


def test_split_then_summarize_double_counts_rewritten_session_on_every_run(run):
    for _ in range(2):
        summary = run("split-then-summarize").table("summary")
        assert collect_sorted(summary, "student_name", "sessions", "split_only") == [
            ("Beta Two", 2, 0),
            ("学生 丙", 1, 0),
            ("学生 乙", 1, 0),
            ("学生 甲", 4, 1),
        ]


def test_strict_validation_reports_invalid_value_and_writes_nothing(spark, output):
    sessions_df = sessions(spark, {"correct": None}, {"correct": "7d"})
    uploads_df = make_df(spark, "uploads", [])
    with pytest.raises(
        InvalidInputError, match="line_no=2, column_name='correct', value='7d'"
    ):
        screening.filter_valid_uploads(sessions_df, uploads_df, output, strict=True)
    assert not Path(output).exists()
    version = screening.filter_valid_uploads(
        sessions_df.filter("line_no = 1"), uploads_df, output, strict=True
    )
    assert collect_sorted(version.table("sessions"), "line_no") == [(1,)]


def test_summarize_reports_invalid_counts_or_fails_in_strict_mode(
    spark, run, exports, output
):
    (exports / EXPORT_PATH).write_text(WEEK_CSV.replace("8,1", "8問,1"), "utf-8")
    with pytest.raises(SystemExit, match="8問"):
        run("summarize", "--strict")
    assert not Path(output).exists()
    assert collect_sorted(run("summarize").table("junk_counts")) == [
        (EXPORT_PATH, 7, "questions", "8問")
    ]


def test_only_option_filters_periods(run, exports):
    shutil.copytree(exports / "w1", exports / "w2")
    statistics = run("integrate-by-name", "--only", "w2").table("statistics")
    assert collect_sorted(statistics, "period_folder") == [("w2",)]


def test_packed_exports_are_ingested_exactly_once(spark, exports, tmp_path, output):
    def pack_and_ingest():
        main(
            [
                "pack-exports",
                "--exports",
                str(exports),
                "--tables",
                str(tmp_path / "tables"),
            ]
        )
        report = stream_export_ingest(spark, str(tmp_path / "tables"), output)
        return collect_sorted(report, "outcome", "records")

    assert pack_and_ingest() == pack_and_ingest() == [("empty", 0), ("loaded", 8)]
    (exports / "w1/_late.csv").write_text(WEEK_CSV, "cp932")
    assert pack_and_ingest() == [("empty", 0), ("loaded", 8), ("loaded", 8)]


def test_corrected_export_replaces_packed_version(spark, exports, tmp_path, output):
    tables = Tables(spark, str(tmp_path / "tables"))

    def pack_and_ingest():
        main(["pack-exports", "--exports", str(exports), "--tables", tables.folder])
        return collect_sorted(
            stream_export_ingest(spark, tables.folder, output), "outcome", "records"
        )

    assert pack_and_ingest() == [("empty", 0), ("loaded", 8)]
    corrected = "".join(WEEK_CSV.splitlines(keepends=True)[:2])
    (exports / EXPORT_PATH).write_text(corrected, "utf-8")
    os.utime(exports / EXPORT_PATH, (1, 1))
    assert pack_and_ingest() == pack_and_ingest() == [("empty", 0), ("loaded", 1)]
    assert collect_sorted(tables.files, "file_bytes") == [(b"",), (corrected.encode(),)]


def test_close_week_accepts_single_week_folder(spark, exports, output):
    main(
        [
            "close-week",
            "--exports",
            str(exports / "w1"),
            "--output",
            output,
            "--exclude",
            "学生乙",
        ]
    )
    version = current_version(spark, output)
    assert collect_sorted(version.table("comparison")) == [
        ("w1", "BetaTwo", 26, 15, 26, 15, 1, True),
        ("w1", "学生丙", 0, 0, 0, 0, 1, True),
        ("w1", "学生乙", None, None, 8, 1, 1, False),
        ("w1", "学生甲", 46, 26, 36, 17, 1, False),
    ]
    assert set(collect_sorted(version.table("runs"), "files", "status")) == {
        (1, "done")
    }
    assert collect_sorted(version.table("skipped_files"), "reason") == [("empty",)] * 3
    assert {
        "html/w1/P00001_学生甲.html",
        "integrated/v00000001/matrices/w1/questions.csv",
        "organized/v00000001/periods/w1/student_data/学生_甲_P00001.csv",
        "summarized/v00000001/reports/w1/cohort_report.md",
    } <= set(list_relative_paths(version.folder))


def test_term_deduplicates_sessions_and_reconciles_row_counts(spark, tmp_path, output):
    timestamp = datetime(2026, 2, 9)
    later_upload = {"upload_id": 2}
    session_rows = make_session_rows(
        {}, {**later_upload, "correct": "9.0"}, {**later_upload, "field": None}
    )
    daily_rows = [
        ("P00009", "学生_甲", date(2026, 1, day), "algebra", 4, 4) for day in (4, 5, 5)
    ]
    file_rows = [
        (path, timestamp, WEEK_CSV.encode())
        for path in (EXPORT_PATH, "w1/student_data/a.csv")
    ]
    tables = {
        "practice_sessions": session_rows,
        "uploads": [(1, "a.csv", timestamp), (2, "a.csv", timestamp)],
        "daily_records": daily_rows,
        "export_files": file_rows,
    }
    term_args = [
        "--period-label",
        "3学期",
        "--starts-on",
        "2026-01-05",
        "--ends-on",
        "2026-02-09",
    ]
    path_args = ["--tables", write_tables(tmp_path, tables), "--output", output]
    main(["term", *path_args, *term_args, "--exclude", "BetaTwo"])

    version = current_version(spark, output)
    assert collect_sorted(version.table("history")) == [
        ("P00009", "学生甲", date(2026, 1, 5), "algebra", 8, 8),
        ("P00009", "学生甲", date(2026, 2, 9), "algebra", 20, 16),
    ]
    assert collect_sorted(version.table("accounts")) == [
        ("daily_records", "kept", 2),
        ("daily_records", "outside_term", 1),
        ("daily_records", "read", 3),
        ("export_files", "copy", 2),
        ("export_files", "excluded", 2),
        ("export_files", "kept", 1),
        ("export_files", "outside_term", 3),
        ("export_files", "read", 8),
        ("practice_sessions", "kept", 1),
        ("practice_sessions", "no_field", 1),
        ("practice_sessions", "read", 3),
        ("practice_sessions", "superseded", 1),
    ]
    assert "3学期" in local(version.path("html/P00009_学生甲.html")).read_text("utf-8")


def test_empty_export_directory_produces_empty_tables(spark, tmp_path, output):
    main(["integrate-by-id", "--exports", str(tmp_path), "--output", output])
    assert current_version(spark, output).table("daily").collect() == []
