"""Data quality audits of stored sessions: invalid values, late arrivals and dropped rows."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import datediff, expr, spark_partition_id

from studytrail.functions.counts import is_junk, row_count, sum_columns
from studytrail.functions.dates import is_bad_date, to_day
from studytrail.functions.names import bare_name, is_blank, tidy_name
from studytrail.operators.cleaning import with_excluded_flag
from studytrail.operators.copies import distinct_sessions
from studytrail.operators.identity import most_frequent
from studytrail.schema import DATA_COLUMNS, LINE_KEY, PER_PERIOD
from studytrail.storage.scratch import materialize

_INCLUDED_WITH_COMPLETE_KEY = "NOT is_excluded AND student_name IS NOT NULL AND day IS NOT NULL AND field IS NOT NULL"

# Maps each stage, in pipeline order, to SQL expressions for the row and question counts that one
# (tidy name, day, field) group contributes to it.
_CLEANING_STAGES = {
    "loaded": ("delivered", "delivered_questions"),
    "deduplicated": ("sessions", "questions"),
    "filtered": ("IF(is_excluded, 0, sessions)", "IF(is_excluded, 0, questions)"),
    "keyed": (
        f"IF({_INCLUDED_WITH_COMPLETE_KEY}, sessions, 0)",
        f"IF({_INCLUDED_WITH_COMPLETE_KEY}, questions, 0)",
    ),
    "rolled_up": (
        f"IF({_INCLUDED_WITH_COMPLETE_KEY}, 1, 0)",
        f"IF({_INCLUDED_WITH_COMPLETE_KEY}, questions, 0)",
    ),
}


def cleaning_audit(sessions: DataFrame, excluded: DataFrame) -> DataFrame:
    """Count the rows and questions remaining in each period after each cleaning stage."""
    group_totals = (
        distinct_sessions(sessions, PER_PERIOD)
        .withColumns({"student_name": tidy_name(), "day": to_day()})
        # Key cardinality is close to the row count, too high for map-side partial aggregation.
        .repartition("student_name", "day", spark_partition_id())
        .groupBy(*PER_PERIOD, "student_name", "day", "field")
        .agg(
            expr("sum(occurrences) AS delivered"),
            expr("sum(occurrences * questions) AS delivered_questions"),
            row_count("sessions"),
            *sum_columns("questions"),
        )
    )
    stage_structs = ", ".join(
        f"struct('{stage}' AS stage, sum({rows_sql}) AS row_count, sum({questions_sql}) AS questions)"
        for stage, (rows_sql, questions_sql) in _CLEANING_STAGES.items()
    )
    return (
        with_excluded_flag(group_totals, excluded)
        .groupBy(*PER_PERIOD)
        .agg(expr(f"array({stage_structs}) AS stages"))
        .selectExpr("*", "posexplode(stages) AS (index, this)")
        .selectExpr(
            *PER_PERIOD,
            "index + 1L AS stage_no",
            "this.stage",
            "this.row_count",
            "coalesce(get(stages, index - 1).row_count - this.row_count, 0) AS removed",
            "this.questions",
        )
    )


def column_quality_profile(sessions: DataFrame) -> DataFrame:
    """Profile each raw column per period: null, blank and distinct counts, max length and mode."""
    value_counts = (
        sessions.unpivot(list(PER_PERIOD), list(DATA_COLUMNS), "column_name", "text")
        .groupBy(*PER_PERIOD, "column_name", "text")
        .agg(row_count("frequency"))
    )
    return (
        value_counts.withColumn("blank", is_blank("text"))
        .groupBy(*PER_PERIOD, "column_name")
        .agg(
            expr("sum(IF(text IS NULL, frequency, 0)) AS null_count"),
            expr("sum(IF(blank, frequency, 0)) AS blank_count"),
            expr("count(text) AS distinct_count"),
            expr("bigint(max(length(text))) AS max_length"),
            most_frequent("text", "frequency").alias("top"),
        )
        .selectExpr(
            "* EXCEPT (top)",
            "top.value AS top_value",
            "coalesce(top.votes, 0) AS top_count",
        )
    )


def validate_uploads(sessions: DataFrame, uploads: DataFrame) -> DataFrame:
    """Count each upload's validation errors and assign its `verdict`.

    The verdict is `empty` with no sessions, `rejected` if any value is invalid, else `accepted`.
    """
    error_counts = (
        sessions.select(
            *LINE_KEY,
            is_bad_date().alias("bad_date"),
            (is_junk("questions") | is_junk("correct")).alias("junk"),
        )
        .distinct()
        .groupBy("upload_id")
        .agg(
            row_count("sessions"),
            expr("count_if(bad_date) AS bad_dates"),
            expr("count_if(junk) AS junk_counts"),
            expr("min(line_no) FILTER (WHERE bad_date OR junk) AS first_bad_line"),
        )
    )
    status_sql = """
        CASE WHEN sessions = 0 THEN 'empty'
             WHEN first_bad_line IS NULL THEN 'accepted'
             ELSE 'rejected' END"""
    return (
        uploads.select("upload_id", "file_path")
        .join(error_counts, "upload_id", "full")
        .fillna(0, ["sessions", "bad_dates", "junk_counts"])
        .withColumn("verdict", expr(status_sql))
    )


def exclusion_list_audit(sessions: DataFrame, excluded: DataFrame) -> DataFrame:
    """Count the sessions each exclusion entry matches, and those it misses due to name variants."""
    name_counts = materialize(
        with_excluded_flag(
            sessions.groupBy(tidy_name().alias("student_name")).agg(
                row_count("sessions")
            ),
            excluded,
        )
    )
    matched = name_counts.filter("is_excluded").selectExpr(
        "student_name", "sessions AS rows_matched"
    )
    unmatched = (
        name_counts.filter("NOT is_excluded")
        .groupBy(bare_name().alias("bare"))
        .agg(expr("sum(sessions) AS rows_missed"), row_count("missed_spellings"))
    )
    metric_cols = ["rows_matched", "rows_missed", "missed_spellings"]
    return (
        excluded.filter("student_name IS NOT NULL")
        .groupBy("student_name")
        .agg(row_count("times_listed"))
        .join(matched, "student_name", "left")
        .withColumn("bare", bare_name())
        .join(unmatched, "bare", "left")
        .selectExpr("student_name AS entry", "times_listed", *metric_cols)
        .fillna(0, metric_cols)
    )


def late_session_report(
    sessions: DataFrame, uploads: DataFrame, periods: DataFrame
) -> DataFrame:
    """Report out-of-period session counts and arrival delay in days for each period folder.

    The before, in and after period counts are null for a folder missing from `periods`.
    """
    arrival_counts = (
        sessions.groupBy(*PER_PERIOD, "upload_id", "date_raw")
        .agg(row_count("lines"))
        .join(uploads, "upload_id", "left")
        .groupBy(
            *PER_PERIOD, to_day().alias("day"), expr("date(received_at) AS received_on")
        )
        .agg(*sum_columns("lines"))
        .withColumn("delay", datediff("received_on", "day"))
    )
    period_predicates = {
        "before_period": "day < starts_on",
        "in_period": "day BETWEEN starts_on AND ends_on",
        "after_period": "day > ends_on",
    }
    return (
        arrival_counts.join(periods, list(PER_PERIOD), "left")
        .groupBy(*PER_PERIOD)
        .agg(
            expr("sum(lines) AS sessions"),
            expr("sum(IF(day IS NULL, lines, 0)) AS undated"),
            *[
                expr(
                    f"sum(IF({predicate}, lines, 0)) FILTER (WHERE starts_on IS NOT NULL) AS {name}"
                )
                for name, predicate in period_predicates.items()
            ],
            expr("sum(IF(delay > 7, lines, 0)) AS over_a_week"),
            expr("percentile(delay, 0.5, lines) AS median_delay"),
        )
    )
