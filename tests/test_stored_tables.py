"""Test atomic publishing and job idempotency across interruptions and reruns."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from studytrail.plans import backfill, daily_store, session_store
from studytrail.queries import jobs
from studytrail.storage import tables as stored_tables
from studytrail.storage.tables import KeyedTable, StoredTable, bucket_partition
from studytrail.storage.versions import (
    POINTER_FILE,
    current_version,
    publish,
    publish_table,
)
from tests.support import (
    HEADER,
    daily,
    export_files,
    make_df,
    local,
    collect_sorted,
    sessions,
    stopping_before_publishing,
    touching_only_the_last_week,
)

KEY_VALUE_SCHEMA = "key string, value bigint"


def test_rerun_replaces_output_and_interrupted_run_is_not_visible(spark, output):
    def read_via_pointer_file():
        version_name = (local(output) / POINTER_FILE).read_text().strip()
        return collect_sorted(spark.read.parquet(f"{output}/{version_name}/pairs"))

    assert current_version(spark, output) is None
    publish_table(make_df(spark, KEY_VALUE_SCHEMA, [("old", 1)]), output, "pairs")
    with stopping_before_publishing():
        publish_table(make_df(spark, KEY_VALUE_SCHEMA, [("half", 2)]), output, "pairs")
    assert collect_sorted(current_version(spark, output).table("pairs")) == [("old", 1)]
    assert read_via_pointer_file() == [("old", 1)]
    publish_table(make_df(spark, KEY_VALUE_SCHEMA, [("new", 3)]), output, "pairs")
    assert collect_sorted(current_version(spark, output).table("pairs")) == [("new", 3)]
    assert read_via_pointer_file() == [("new", 3)]


def test_appends_are_visible_only_after_publish(spark, output):
    table = StoredTable(spark, output, "pairs", KEY_VALUE_SCHEMA, split_by="key")
    for value in (1, 2):
        with stopping_before_publishing(), publish(spark, output) as version:
            table.append(version, make_df(spark, KEY_VALUE_SCHEMA, [("lost", value)]))
        with publish(spark, output) as version:
            table.append(
                version, make_df(spark, KEY_VALUE_SCHEMA, [("007", value), ("", value)])
            )
    assert collect_sorted(table.read()) == [("", 1), ("", 2), ("007", 1), ("007", 2)]


def test_snapshot_compaction_preserves_upserts_and_deletes(spark, output, monkeypatch):
    monkeypatch.setattr(stored_tables, "MAX_PENDING_CHANGES", 2)
    table = KeyedTable(
        spark, output, "pairs", KEY_VALUE_SCHEMA, ["key"], bucket_partition("key", 2)
    )
    expected = {}
    for step in range(8):
        upsert_key = str(step % 5)
        delete_key = str((step + 2) % 5)
        changes_df = make_df(
            spark, KEY_VALUE_SCHEMA, [(upsert_key, step), (delete_key, None)]
        )
        with publish(spark, output) as version:
            table.upsert(
                version, changes_df.selectExpr("*", "value IS NULL AS removed")
            )
        expected[upsert_key] = step
        expected.pop(delete_key, None)
        assert collect_sorted(table.read()) == sorted(expected.items())
    assert not any("v00000001" in path for path in table.read().inputFiles())


def test_appends_are_compacted_into_few_folders(spark, output, monkeypatch):
    monkeypatch.setattr(stored_tables, "MAX_PENDING_CHANGES", 1)
    table = StoredTable(spark, output, "pairs", KEY_VALUE_SCHEMA)
    for value in range(6):
        with publish(spark, output) as version:
            table.append(version, make_df(spark, KEY_VALUE_SCHEMA, [("a", value)]))
    assert collect_sorted(table.read(), "value") == [(value,) for value in range(6)]
    folders = {local(path).parent.name for path in table.read().inputFiles()}
    assert folders == {"snapshot", "merged2", "changes"}


def test_merge_does_not_read_or_rewrite_other_week_partitions(
    spark, output, monkeypatch
):
    monkeypatch.setattr(stored_tables, "MAX_PENDING_CHANGES", 0)
    initial_df = sessions(
        spark, *({"date_raw": f"2026/2/{day}"} for day in (2, 9, 16, 23))
    )
    first_run = daily_store.merge_sessions(initial_df, output)
    *other_week_files, last_week_file = sorted(
        local(first_run.path("daily")).rglob("*.parquet")
    )
    original_contents = {path: path.read_bytes() for path in other_week_files}
    for path in other_week_files:
        path.write_bytes(b"unreadable on purpose")

    incoming_df = sessions(spark, {"upload_id": 2, "date_raw": "2026/2/24"})
    second_run = daily_store.merge_sessions(incoming_df, output)
    written_partitions = {
        path.parent.name for path in local(second_run.path("daily")).rglob("*.parquet")
    }
    assert len(other_week_files) == 3 and written_partitions == {
        last_week_file.parent.name
    }

    for path, content in original_contents.items():
        path.write_bytes(content)
    stored_df = daily_store.daily_table(spark, output).read()
    assert collect_sorted(stored_df, F.day("study_date")) == [
        (2,),
        (9,),
        (16,),
        (23,),
        (24,),
    ]


def test_partition_filter_applies_to_snapshots_appends_and_compacted_files(
    spark, output, monkeypatch
):
    monkeypatch.setattr(stored_tables, "MAX_PENDING_CHANGES", 1)
    table = StoredTable(
        spark, output, "pairs", KEY_VALUE_SCHEMA, "key", col("value") % 2
    )
    for rows in ([("a", 0), ("", 1)], [("a", 2), ("a", 3)], [], [("b", 4), ("b", 5)]):
        with publish(spark, output) as version:
            table.append(version, make_df(spark, KEY_VALUE_SCHEMA, rows))
    assert collect_sorted(table.read(["1"])) == [("", 1), ("a", 3), ("b", 5)]
    assert (table.read().count(), table.read([]).count()) == (6, 0)


def test_session_append_reads_only_affected_week_partitions(spark, output):
    stored_df = sessions(
        spark, *({"date_raw": day} for day in ("2026/2/9", "2026/2/16", "junk"))
    )
    session_store.append_new_sessions(export_files(spark, {}), output, stored_df)

    def append_and_get_inserted_dates(*days):
        records = [f"P00001,学生 甲,{day},09:00,algebra,10,5" for day in days]
        files_df = export_files(spark, {"late/a.csv": "\n".join([HEADER, *records])})
        run = session_store.append_new_sessions(files_df, output)
        return collect_sorted(run.table("inserted"), "date_raw")

    with touching_only_the_last_week(output):
        assert append_and_get_inserted_dates("2026/2/16", "2026/2/22") == [
            ("2026/2/22",)
        ]
    assert append_and_get_inserted_dates("2026/2/9", "2026/2/22", "junk", "") == [
        (None,)
    ]


def test_merge_rewrites_other_days_only_when_student_id_changes(spark, output):
    existing_df = daily(spark, ("甲", "algebra", 10, 5), ("乙", "algebra", 10, 5))
    daily_store.merge_sessions(sessions(spark), output, existing_df)
    next_day = {"date_raw": "2026/2/10", "student_id": "P00002"}
    incoming_df = sessions(
        spark, *({**next_day, "student_name": name} for name in "甲甲乙")
    )
    changes_df = daily_store.merge_sessions(incoming_df, output).table("daily/changes")
    assert collect_sorted(
        changes_df, "student_name", F.day("study_date"), "student_id", "origin"
    ) == [
        ("乙", 10, "P00001", "inserted"),
        ("甲", 9, "P00002", "existing"),
        ("甲", 10, "P00002", "inserted"),
    ]
