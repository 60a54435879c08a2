"""Incremental upserts of uploaded sessions into the integrated daily table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, struct

from studytrail.functions.counts import sum_columns
from studytrail.functions.scores import accuracy, round_to_tenth
from studytrail.operators.cleaning import with_date_and_counts
from studytrail.operators.identity import (
    normalize_by_bare_name,
    resolve_canonical_ids,
    count_identity_variants,
)
from studytrail.operators.joins import broadcast_if_fits, anti_join_keys
from studytrail.operators.rollups import NAME_DAY_FIELD, sum_by
from studytrail.schema import COUNT_COLUMNS, TABLE_SCHEMAS
from studytrail.session import run_concurrently
from studytrail.storage.scratch import materialize
from studytrail.storage.tables import KeyedTable, StoredTable, week_partition
from studytrail.storage.versions import Version, publish

_DAILY_SCHEMA = f"{TABLE_SCHEMAS['daily_records']}, accuracy_pct double, origin string"
_VOTES_SCHEMA = "student_name string, student_id string, sessions bigint"
_INPUT_COLUMNS = ("student_id", *NAME_DAY_FIELD, *COUNT_COLUMNS)


def daily_table(spark: SparkSession, root: str) -> KeyedTable:
    """Return the stored daily table, keyed by bare name, day and field.

    `origin` is `existing` for rows sourced only from the initial table, `inserted` for rows sourced
    only from uploads, and `updated` for rows sourced from both.
    """
    return KeyedTable(
        spark,
        root,
        "daily",
        _DAILY_SCHEMA,
        NAME_DAY_FIELD,
        week_partition("study_date"),
    )


def _resolve_ids(id_counts: DataFrame) -> DataFrame:
    variant_counts = id_counts.groupBy("student_name", "student_id").agg(
        *sum_columns("sessions")
    )
    return resolve_canonical_ids(variant_counts).select("student_name", "student_id")


def _read_merge_candidates(
    daily: KeyedTable, incoming: DataFrame, reassigned_ids: DataFrame
) -> DataFrame:
    """Read the stored rows a merge can affect, pruning other week partitions if no ID changes."""
    incoming_dates = broadcast_if_fits(incoming.select("study_date").distinct())
    reassigned_names = broadcast_if_fits(reassigned_ids.select("student_name"))
    incoming_date_rows = daily.read(daily.parts_of(incoming_dates)).join(
        incoming_dates, "study_date", "left_semi"
    )
    if reassigned_names.isEmpty():
        return incoming_date_rows
    other_date_rows = daily.read().join(incoming_dates, "study_date", "left_anti")
    return incoming_date_rows.unionByName(
        other_date_rows.join(reassigned_names, "student_name", "left_semi")
    )


def _changed_rows(
    existing: DataFrame, incoming: DataFrame, canonical_ids: DataFrame
) -> DataFrame:
    """Return the post-merge values of rows with incoming counts or a changed student ID."""
    totals = sum_by(
        incoming, NAME_DAY_FIELD, also=[expr("count_if(uploaded) AS uploaded")]
    )
    origin_sql = "CASE uploaded WHEN 0 THEN 'existing' WHEN sessions THEN 'inserted' ELSE 'updated' END"
    source = totals.selectExpr(
        *NAME_DAY_FIELD, f"struct(questions, correct, {origin_sql} AS origin) AS new"
    )
    target = existing.select(
        *NAME_DAY_FIELD, struct("student_id", *COUNT_COLUMNS, "origin").alias("old")
    )
    return (
        target.join(source, list(NAME_DAY_FIELD), "full")
        .join(canonical_ids, "student_name")
        .filter("new IS NOT NULL OR NOT old.student_id <=> student_id")
        .selectExpr(
            "student_id",
            *NAME_DAY_FIELD,
            *[
                f"coalesce(old.{name}, 0) + coalesce(new.{name}, 0) AS {name}"
                for name in COUNT_COLUMNS
            ],
            "IF(old.origin != new.origin, 'updated', coalesce(old.origin, new.origin)) AS origin",
        )
        .withColumn("accuracy_pct", round_to_tenth(accuracy()))
    )


def merge_sessions(
    sessions: DataFrame, root: str, initial: DataFrame | None = None
) -> Version:
    """Merge sessions from unprocessed uploads into the stored daily table.

    If the table doesn't exist, it is seeded from `initial`. Only changed rows are written. They are
    published atomically with the ID frequency counts and the list of merged uploads, so an
    interrupted merge commits nothing and is safe to retry.
    """
    spark = sessions.sparkSession
    daily = daily_table(spark, root)
    id_counts = StoredTable(spark, root, "id_votes", _VOTES_SCHEMA)
    merged_uploads = StoredTable(spark, root, "merged_uploads", "upload_id bigint")

    new_sessions = anti_join_keys(sessions, "upload_id", merged_uploads.read())
    incoming = with_date_and_counts(new_sessions).selectExpr(
        *_INPUT_COLUMNS, "true AS uploaded"
    )
    if initial is not None and not daily.exists():
        incoming = incoming.union(initial.selectExpr(*_INPUT_COLUMNS, "false"))
    incoming = normalize_by_bare_name(incoming)

    new_id_counts = materialize(count_identity_variants(incoming))
    old_id_counts = id_counts.read().join(new_id_counts, "student_name", "left_semi")
    canonical_ids = _resolve_ids(old_id_counts.unionByName(new_id_counts))
    reassigned_ids = _resolve_ids(old_id_counts).subtract(canonical_ids)
    existing = (
        _read_merge_candidates(daily, incoming, reassigned_ids)
        if daily.exists()
        else daily.read()
    )
    with publish(spark, root) as version:
        run_concurrently(
            spark,
            lambda: daily.upsert(
                version, _changed_rows(existing, incoming, canonical_ids)
            ),
            lambda: id_counts.append(version, new_id_counts),
            lambda: merged_uploads.append(
                version, new_sessions.select("upload_id").distinct()
            ),
        )
    return version
