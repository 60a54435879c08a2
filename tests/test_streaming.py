"""Test that streams match batch results regardless of micro-batch boundaries and restarts."""

import random
import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from studytrail.queries import catalogue, streams
from studytrail.schema import TABLE_SCHEMAS
from studytrail.storage import tables
from tests.odd_tables import write_tables
from tests.support import (
    arrow_table,
    assert_same_rows,
    expected_rows,
    collect_sorted,
    make_session_rows,
    touching_only_the_last_week,
)

STREAM_QUERIES = {
    name: query for name, query in catalogue().items() if name.startswith("stream_")
}


class StreamInputFolder:
    """A data directory that simulates a streaming source by adding files to one table."""

    def __init__(self, folder: Path, static_tables_dir: str, table: str):
        shutil.copytree(
            static_tables_dir, folder, ignore=shutil.ignore_patterns(f"{table}.parquet")
        )
        self.folder, self.table = str(folder), table
        self.arrivals = folder / f"{table}.parquet"
        self.arrivals.mkdir()

    def deliver(self, rows) -> None:
        file_name = f"{len(list(self.arrivals.iterdir()))}.parquet"
        pq.write_table(
            arrow_table(TABLE_SCHEMAS[self.table], rows), self.arrivals / file_name
        )


@pytest.fixture
def inbox(tmp_path):
    (tmp_path / "fixed").mkdir()
    static_tables_dir = write_tables(
        tmp_path / "fixed", {"daily_records": [(None, None, None, "algebra", 10, 6)]}
    )
    return StreamInputFolder(
        tmp_path / "tables", static_tables_dir, "practice_sessions"
    )


def test_late_session_merges_two_stored_sittings(spark, inbox, output):
    def ingest_and_get_sittings(*event_times):
        inbox.deliver(
            make_session_rows(
                *[{"date_raw": day, "time_raw": time} for day, time in event_times]
            )
        )
        sittings_df = streams.stream_study_sittings(spark, inbox.folder, output)
        return [
            (f"{row[1]:%H:%M}", f"{row[2]:%H:%M}", row[3])
            for row in collect_sorted(sittings_df)
        ]

    initial_sittings = ingest_and_get_sittings(
        ("2026/2/9", "23:40"), ("2026/2/10", "0:40"), ("2026/2/10", "1:10:01")
    )
    assert initial_sittings == [
        ("23:40", "23:40", 1),
        ("00:40", "00:40", 1),
        ("01:10", "01:10", 1),
    ]
    assert ingest_and_get_sittings(("2026/2/10", "0:10")) == [
        ("23:40", "00:40", 3),
        ("01:10", "01:10", 1),
    ]
    assert ingest_and_get_sittings(("2026/2/9", "23:10")) == [
        ("23:10", "00:40", 4),
        ("01:10", "01:10", 1),
    ]


def test_alert_fires_at_min_question_count_and_clears_on_recovery(spark, inbox, output):
    def ingest_and_get_alert_gaps(questions, correct):
        inbox.deliver(make_session_rows({"questions": questions, "correct": correct}))
        return collect_sorted(
            streams.stream_weak_field_alerts(spark, inbox.folder, output), "gap"
        )

    assert ingest_and_get_alert_gaps("9", "4") == []
    assert ingest_and_get_alert_gaps("1", "1") == [(-10.0,)]
    assert ingest_and_get_alert_gaps("1", "1") == []
    assert ingest_and_get_alert_gaps("9", "0") == [(-30.0,)]


@pytest.mark.parametrize("name", ["stream_dedupe_sessions", "stream_hourly_activity"])
def test_deduplication_reads_only_affected_week_partitions(spark, inbox, output, name):
    rows = make_session_rows(*({"date_raw": f"2026/2/{day}"} for day in (9, 16, 17)))
    inbox.deliver(rows[:2])
    STREAM_QUERIES[name](spark, inbox.folder, output)
    inbox.deliver(rows[1:])
    with touching_only_the_last_week(output):
        STREAM_QUERIES[name](spark, inbox.folder, output)
    result_df = STREAM_QUERIES[name](spark, inbox.folder, output)
    assert_same_rows(
        result_df.collect(), expected_rows(STREAM_QUERIES[name], inbox.folder)
    )


def test_tables_restored_without_their_checkpoint_are_rejected(
    spark, inbox, output, tmp_path
):
    inbox.deliver(make_session_rows({}))
    streams.stream_daily_rollup(spark, inbox.folder, output)
    shutil.copytree(
        output, tmp_path / "restored", ignore=shutil.ignore_patterns("checkpoint")
    )
    inbox.deliver(make_session_rows({"field": "biology"}))
    with pytest.raises(Exception, match="written with another checkpoint"):
        streams.stream_daily_rollup(spark, inbox.folder, str(tmp_path / "restored"))


def test_stream_without_input_returns_empty_table_and_preserves_spark_conf(
    spark, inbox
):
    original_conf = spark.conf.getAll
    assert streams.stream_daily_rollup(spark, inbox.folder).collect() == []
    assert spark.conf.getAll == original_conf
