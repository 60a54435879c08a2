"""Streaming activity metrics: hourly sliding-window totals and sessionization into sittings."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, expr, lit, window

from studytrail.functions.counts import row_count, sum_columns
from studytrail.functions.dates import parse_timestamp
from studytrail.functions.names import short_id
from studytrail.functions.scores import accuracy, round_to_tenth
from studytrail.operators.cleaning import with_counts
from studytrail.schema import COUNT_COLUMNS, LINE_KEY
from studytrail.storage.scratch import materialize, spool
from studytrail.storage.tables import (
    KeyedTable,
    StoredTable,
    bucket_partition,
    week_partition,
)
from studytrail.storage.versions import Version
from studytrail.streaming.runner import StreamJob, filter_new_rows, find_stored_matches

# A sitting ends only when the gap between sessions is strictly greater than this threshold.
INACTIVITY_GAP = "30 minutes"

_TOTALS_SCHEMA = "sessions bigint, questions bigint, correct bigint"
_LINES_SCHEMA = "upload_id bigint, line_no bigint, moment timestamp_ntz"
_WINDOWS_SCHEMA = (
    f"window_start timestamp_ntz, field string, {_TOTALS_SCHEMA}, accuracy_pct double"
)
_SITTINGS_SCHEMA = f"student_id string, started_at timestamp_ntz, ended_at timestamp_ntz, {_TOTALS_SCHEMA}"


def _with_event_time(sessions: DataFrame) -> DataFrame:
    return (
        with_counts(sessions)
        .withColumn("moment", parse_timestamp())
        .filter("moment IS NOT NULL")
    )


def hourly_activity(sessions: DataFrame, root: str) -> StreamJob:
    """Maintain per-field totals over one-hour windows that slide every 30 minutes.

    Loader retries are deduplicated. Processed line keys are stored in weekly partitions, so each
    batch is checked only against the weeks it covers, and the streaming query is stateless.
    """
    spark = sessions.sparkSession
    keys = ["window_start", "field"]
    windows = KeyedTable(
        spark, root, "windows", _WINDOWS_SCHEMA, keys, week_partition("window_start")
    )
    processed_lines = StoredTable(
        spark, root, "lines", _LINES_SCHEMA, part=week_partition("moment")
    )
    events = _with_event_time(sessions.filter("field IS NOT NULL"))
    lines = events.select(*LINE_KEY, "moment", "field", *COUNT_COLUMNS)

    def process_batch(version: Version, batch: DataFrame) -> None:
        new_lines = spool(
            filter_new_rows(processed_lines, batch.distinct(), list(LINE_KEY))
        )
        processed_lines.append(version, new_lines)
        deltas = materialize(
            new_lines.groupBy(window("moment", "60 minutes", "30 minutes"), "field")
            .agg(row_count("sessions"), *sum_columns(*COUNT_COLUMNS))
            .selectExpr("window.start AS window_start", "* EXCEPT (window)")
        )
        existing = find_stored_matches(windows, deltas, keys).drop("accuracy_pct")
        merged = (
            deltas.unionByName(existing)
            .groupBy(*keys)
            .agg(*sum_columns("sessions", *COUNT_COLUMNS))
        )
        windows.upsert(
            version, merged.withColumn("accuracy_pct", round_to_tenth(accuracy()))
        )

    return StreamJob(lines, windows, process_batch)


def _merge_intervals(intervals: DataFrame) -> DataFrame:
    """Merge each student's intervals into sittings, tracking which stored sittings were merged."""
    student_window = Window.partitionBy("student_id").orderBy("started_at", "is_stored")
    prev_max_end = F.max("ended_at").over(
        student_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_sitting = expr(f"started_at - INTERVAL {INACTIVITY_GAP}") > prev_max_end
    return (
        intervals.withColumn("opens_sitting", is_new_sitting)
        .withColumn("sitting", count_if("opens_sitting").over(student_window))
        .groupBy("student_id", "sitting")
        .agg(
            expr("min(started_at) AS first_moment"),
            expr("max(ended_at) AS ended_at"),
            expr("collect_list(started_at) FILTER (WHERE is_stored) AS absorbed"),
            *sum_columns("sessions", *COUNT_COLUMNS),
        )
    )


def study_sittings(sessions: DataFrame, root: str) -> StreamJob:
    """Maintain sittings per short ID. A late-arriving session can merge two stored sittings.

    Spark's session windows need a watermark to emit changes, so state is kept in the stored table.
    Each batch is pre-aggregated to one interval per student and 30-minute window. This limits skew
    by bounding a hot key's row count by the time range it covers.
    """
    spark = sessions.sparkSession
    keys = ["student_id", "started_at"]
    sittings = KeyedTable(
        spark, root, "sittings", _SITTINGS_SCHEMA, keys, bucket_partition("student_id")
    )
    events = _with_event_time(sessions.filter("student_id IS NOT NULL"))

    def process_batch(version: Version, batch: DataFrame) -> None:
        intervals = materialize(
            batch.groupBy("student_id", window("moment", INACTIVITY_GAP))
            .agg(
                expr("min(moment) AS started_at"),
                expr("max(moment) AS ended_at"),
                row_count("sessions"),
                *sum_columns(*COUNT_COLUMNS),
            )
            .selectExpr("* EXCEPT (window)", "false AS is_stored")
        )
        bounds = intervals.groupBy("student_id").agg(
            expr(f"min(started_at) - INTERVAL {INACTIVITY_GAP} AS earliest"),
            expr(f"max(ended_at) + INTERVAL {INACTIVITY_GAP} AS latest"),
        )
        join_condition = expr(
            "stored.student_id = batch.student_id AND ended_at >= earliest AND started_at <= latest"
        )
        existing = find_stored_matches(sittings, bounds, join_condition).withColumn(
            "is_stored", lit(True)
        )
        changes = (
            _merge_intervals(intervals.unionByName(existing))
            .withColumn(
                "started_at",
                expr("explode(array_union(array(first_moment), absorbed))"),
            )
            .withColumn("removed", expr("started_at != first_moment"))
        )
        sittings.upsert(version, changes)

    return StreamJob(
        events.select(short_id().alias("student_id"), "moment", *COUNT_COLUMNS),
        sittings,
        process_batch,
    )
