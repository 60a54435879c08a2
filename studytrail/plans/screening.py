"""Data quality jobs that split stored sessions into valid and invalid records."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from studytrail.operators.cleaning import (
    find_invalid_values,
    quarantine_reasons,
    require_empty,
)
from studytrail.operators.copies import drop_retries
from studytrail.operators.joins import skew_aware_left_join
from studytrail.operators.quality import validate_uploads
from studytrail.schema import DATA_COLUMNS, LINE_KEY, PER_PERIOD
from studytrail.storage.versions import Version, publish


def quarantine_bad_sessions(sessions: DataFrame, output: str) -> Version:
    """Quarantine rows that a job would drop, coerce to 0 or fail on, recording all `reasons`.

    Writes every row to `sessions/outcome=accepted` or `.../outcome=quarantined` in a single pass.
    """
    reasons = quarantine_reasons().alias("reasons")
    records = drop_retries(sessions).select(
        *LINE_KEY, *PER_PERIOD, reasons, *DATA_COLUMNS
    )
    outcome = expr("IF(reasons = '', 'accepted', 'quarantined')")
    with publish(sessions.sparkSession, output) as run:
        run.save("sessions", records.withColumn("outcome", outcome), split_by="outcome")
    return run


def filter_valid_uploads(
    sessions: DataFrame, uploads: DataFrame, output: str, strict: bool = False
) -> Version:
    """Filter out uploads that contain an invalid date or count.

    Writes each upload's validation result to `verdicts` and accepted uploads' rows to `sessions`.
    With `strict`, fails on the first invalid value instead, before writing any output.
    """
    if strict:
        require_empty(find_invalid_values(sessions, LINE_KEY), "bad value")
    with publish(sessions.sparkSession, output) as run:
        validation_results = run.save("verdicts", validate_uploads(sessions, uploads))
        rejected = validation_results.filter("verdict = 'rejected'").selectExpr(
            "upload_id", "verdict", "sessions AS weight"
        )
        accepted = skew_aware_left_join(sessions, rejected, ["upload_id"]).filter(
            "verdict IS NULL"
        )
        run.save("sessions", drop_retries(accepted.drop("verdict")))
    return run
