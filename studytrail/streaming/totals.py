"""Streaming aggregations over sessions: daily rollups, student standings and weak-field alerts."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit, struct

from studytrail.functions import all_not_null
from studytrail.functions.counts import row_count, sum_columns
from studytrail.functions.scores import (
    accuracy_or_zero,
    is_weak,
    level,
    rounded_accuracy,
)
from studytrail.operators.cleaning import (
    with_counts,
    with_date_and_counts,
    drop_excluded_totals,
)
from studytrail.operators.identity import normalize_by_short_id, canonical_name_agg
from studytrail.operators.joins import broadcast_if_fits
from studytrail.operators.profiles import compute_field_baseline, totals_by_name
from studytrail.operators.rollups import ID_DAY_FIELD, sum_by
from studytrail.policy import MIN_QUESTIONS
from studytrail.schema import COUNT_COLUMNS
from studytrail.storage.scratch import materialize
from studytrail.storage.tables import KeyedTable, bucket_partition, week_partition
from studytrail.storage.versions import Version
from studytrail.streaming.runner import StreamJob, find_stored_matches

_TOTALS_SCHEMA = "sessions bigint, questions bigint, correct bigint"
_DAILY_SCHEMA = f"student_id string, study_date date, field string, {_TOTALS_SCHEMA}, accuracy_pct bigint"
_STANDING_SCHEMA = (
    f"student_id string, student_name string, {_TOTALS_SCHEMA}, accuracy_pct double, level string, "
    "last_day date"
)
_IDENTITY_VARIANTS_SCHEMA = f"spelling struct<student_id: string, student_name: string>, {_TOTALS_SCHEMA}, last_day date"
_ALERTS_SCHEMA = (
    "student_name string, field string, questions bigint, score double, school_avg double, "
    "gap double"
)


def daily_rollup(sessions: DataFrame, root: str) -> StreamJob:
    """Maintain totals per short ID, day and field, including late-arriving data."""
    spark = sessions.sparkSession
    table = KeyedTable(
        spark, root, "daily", _DAILY_SCHEMA, ID_DAY_FIELD, week_partition("study_date")
    )
    daily_totals = sum_by(
        with_date_and_counts(normalize_by_short_id(sessions)), ID_DAY_FIELD
    )
    return StreamJob(
        daily_totals.withColumn("accuracy_pct", rounded_accuracy()), table, table.upsert
    )


def student_standing(sessions: DataFrame, root: str) -> StreamJob:
    """Maintain the canonical name, totals, level and latest study date for each short ID.

    State is keyed by (ID, name) variant rather than by student, so a shared account with an
    unbounded number of names is split across many small state entries.
    """
    spark = sessions.sparkSession
    student_bucket = bucket_partition("student_id")
    variant_bucket = bucket_partition("spelling.student_id")
    students = KeyedTable(
        spark, root, "students", _STANDING_SCHEMA, ["student_id"], student_bucket
    )
    variants = KeyedTable(
        spark,
        root,
        "spellings",
        _IDENTITY_VARIANTS_SCHEMA,
        ["spelling"],
        variant_bucket,
    )
    updates = (
        with_date_and_counts(normalize_by_short_id(sessions))
        .groupBy("student_id", "student_name")
        .agg(
            row_count("sessions"),
            *sum_columns(*COUNT_COLUMNS),
            expr("max(study_date) AS last_day"),
        )
        .withColumn("spelling", struct("student_id", "student_name"))
    )

    def process_batch(version: Version, batch: DataFrame) -> None:
        changed_variants = materialize(batch)
        affected_ids = changed_variants.selectExpr(
            "struct(student_id) AS spelling"
        ).distinct()
        join_condition = expr("stored.spelling.student_id = batch.spelling.student_id")
        unchanged_variants = (
            find_stored_matches(variants, affected_ids, join_condition)
            .join(changed_variants, "spelling", "left_anti")
            .select("*", "spelling.*")
        )
        standings = (
            changed_variants.unionByName(unchanged_variants)
            .groupBy("student_id")
            .agg(
                canonical_name_agg()["value"].alias("student_name"),
                expr("max(last_day) AS last_day"),
                *sum_columns("sessions", *COUNT_COLUMNS),
            )
            .withColumn("accuracy_pct", accuracy_or_zero())
            .withColumn("level", level())
        )
        students.upsert(version, standings)
        variants.upsert(version, changed_variants)

    return StreamJob(updates, students, process_batch)


def weak_field_alerts(
    sessions: DataFrame,
    daily_totals: DataFrame,
    exclusions: DataFrame | None,
    root: str,
) -> StreamJob:
    """Maintain an alert for each student and field with a weak score relative to the school average.

    The school average comes from the static `daily_totals` table. An alert requires at least
    `MIN_QUESTIONS` questions and is deleted once later sessions close the gap.
    """
    spark = sessions.sparkSession
    keys = ["student_name", "field"]
    alerts = KeyedTable(
        spark, root, "alerts", _ALERTS_SCHEMA, keys, bucket_partition("student_name")
    )
    averages = compute_field_baseline(
        totals_by_name(daily_totals, ["field"], exclusions)
    ).filter("questions > 0")
    baseline = broadcast_if_fits(averages.select("field", "school_avg"))

    def process_batch(version: Version, batch: DataFrame) -> None:
        scored = (
            drop_excluded_totals(materialize(batch), exclusions)
            .join(baseline, "field")
            .withColumn("score", accuracy_or_zero())
            .withColumn("gap", expr("score - school_avg"))
            .withColumn("removed", ~(is_weak() & expr(f"questions >= {MIN_QUESTIONS}")))
            .drop("correct")
        )
        resolved_alerts = find_stored_matches(
            alerts, scored.filter("removed").select(*keys), keys
        )
        tombstones = resolved_alerts.withColumn("removed", lit(True))
        alerts.upsert(version, scored.filter("NOT removed").unionByName(tombstones))

    updates = totals_by_name(
        with_counts(sessions.filter(all_not_null(*keys))), ["field"]
    )
    return StreamJob(updates, alerts, process_batch)
