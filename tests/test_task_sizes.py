"""Test shuffle volume and per-task data size on synthetic sessions."""

import pyarrow.parquet as pq
import pytest

from studytrail.operators import copies, joins
from studytrail.operators.quality import cleaning_audit
from studytrail.plans import session_store
from studytrail.queries.quality import clean_sessions
from studytrail.sources import exports
from studytrail.storage import layout
from tests.support import excluded, export_files, local, collect_sorted

LARGE_ROW_COUNT = 20_000


def generate_sessions(spark, start_id: int = 0, partitions: int = 1, **overrides: str):
    """Generate one day of sessions for 50 students. Every 100th row duplicates the next row."""
    column_exprs = {
        "upload_id": "1L",
        "line_no": "id",
        "period_folder": "'week'",
        "student_id": "concat('P', n % 50)",
        "student_name": "concat('name ', n % 50)",
        "date_raw": "'2026/2/9'",
        "time_raw": "format_string('%d:%02d:%02d', n DIV 3600, n DIV 60 % 60, n % 60)",
        "field": "'algebra'",
        "questions": "IF(id = n, '10', '10.0')",
        "correct": "'5'",
        "note": "string(NULL)",
    }
    ids_df = spark.range(start_id, start_id + LARGE_ROW_COUNT, 1, partitions)
    base_df = ids_df.selectExpr("id", "id + int(id % 100 = 0) AS n")
    return base_df.selectExpr(
        *[f"{sql} AS {name}" for name, sql in (column_exprs | overrides).items()]
    )


def measure_shuffle_bytes(df) -> int:
    """Execute the DataFrame and return the total shuffle bytes written."""

    def sum_shuffle_bytes(node) -> int:
        if node.nodeName().endswith("QueryStage"):
            return sum_shuffle_bytes(node.plan())
        metric = node.metrics().get("shuffleBytesWritten")
        children = node.children()
        child_bytes = sum(
            sum_shuffle_bytes(children.apply(n)) for n in range(children.size())
        )
        return child_bytes + (metric.get().value() if metric.isDefined() else 0)

    df.collect()
    return sum_shuffle_bytes(df._jdf.queryExecution().executedPlan().executedPlan())


def spy_on_first_args(monkeypatch, module, func_name: str) -> list:
    """Patch a module function and return a list that records the first argument of each call."""
    captured_args = []
    original_func = getattr(module, func_name)

    def spy(first_arg, *args, **kwargs):
        captured_args.append(first_arg)
        return original_func(first_arg, *args, **kwargs)

    monkeypatch.setattr(module, func_name, spy)
    return captured_args


def rows_per_file(folder: str, pattern: str) -> list[int]:
    return [pq.read_metadata(path).num_rows for path in local(folder).rglob(pattern)]


def test_large_batch_is_compared_only_with_candidate_duplicates(spark, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    stored_df = generate_sessions(spark)
    incoming_df = generate_sessions(spark, LARGE_ROW_COUNT - 100)
    assert (
        100 <= copies._prefilter_stored_sessions(stored_df, incoming_df).count() < 200
    )
    new_df = copies.drop_already_stored(incoming_df, stored_df)
    assert collect_sorted(new_df, "line_no") == [
        (n,) for n in range(LARGE_ROW_COUNT, 2 * LARGE_ROW_COUNT - 100)
    ]


def test_snapshot_write_limits_rows_per_task(spark, output, monkeypatch):
    monkeypatch.setattr(layout, "ROWS_PER_TASK", 1000)
    session_store.append_new_sessions(
        export_files(spark, {}), output, generate_sessions(spark)
    )
    row_counts = rows_per_file(output, "snapshot/*/*/*.parquet")
    assert sum(row_counts) == LARGE_ROW_COUNT and max(row_counts) < 2000


def test_unique_sessions_are_shuffled_only_as_hashes(spark):
    sessions_df = generate_sessions(spark, partitions=2, note="sha2(string(n), 512)")
    deduplicated_df = copies.keep_first_deliveries(sessions_df)
    assert measure_shuffle_bytes(deduplicated_df) < 30 * LARGE_ROW_COUNT


@pytest.mark.parametrize("words", [1, 16, 1 << 20])
def test_deduplication_is_exact_regardless_of_filter_saturation(
    spark, monkeypatch, words
):
    monkeypatch.setattr(joins, "FILTER_WORDS", words)
    deduplicated_df = copies.keep_first_deliveries(generate_sessions(spark))
    assert collect_sorted(deduplicated_df, "line_no", "questions", "occurrences") == [
        (n, "10", 1) if n % 100 else (n, "10.0", 2)
        for n in range(LARGE_ROW_COUNT)
        if n % 100 != 1
    ]


def test_near_duplicates_are_detected_without_shuffling_unique_sessions(
    spark, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    name_variant_df = generate_sessions(spark, student_name="'name_7'").filter(
        "line_no = 7"
    )
    sessions_df = generate_sessions(spark, note="sha2(string(n), 512)").union(
        name_variant_df
    )
    duplicates_df = copies.disguised_duplicates(sessions_df)
    assert measure_shuffle_bytes(duplicates_df) < 30 * LARGE_ROW_COUNT
    assert collect_sorted(duplicates_df, "student_name", "variants", "name_forms") == [
        ("name7", 2, 2)
    ]


def test_clean_sessions_write_limits_rows_per_task(
    spark, tmp_path, output, monkeypatch
):
    monkeypatch.setattr(layout, "ROWS_PER_TASK", 1000)
    generate_sessions(spark).write.parquet(str(tmp_path / "practice_sessions.parquet"))
    assert clean_sessions(spark, str(tmp_path), output).count() == LARGE_ROW_COUNT
    assert max(rows_per_file(output, "period_folder=week/*.parquet")) < 2000


def test_cleaning_audit_shuffles_full_rows_only_for_candidate_duplicates(spark):
    sessions_df = generate_sessions(spark, partitions=2, note="sha2(string(n), 512)")
    audit_df = cleaning_audit(sessions_df, excluded(spark, "name 7"))
    assert measure_shuffle_bytes(audit_df) < 50 * LARGE_ROW_COUNT
    expected_counts = [LARGE_ROW_COUNT, 19_800, 19_400, 19_400, 49]
    assert collect_sorted(audit_df, "stage_no", "row_count") == list(
        enumerate(expected_counts, 1)
    )
