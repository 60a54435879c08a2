"""Audit queries for the files in the export directory tree."""

from pyspark.sql import DataFrame, SparkSession

from studytrail.operators import export_audit
from studytrail.operators.cleaning import find_invalid_values
from studytrail.schema import RECORD_KEY
from studytrail.sources.exports import read_exports
from studytrail.sources.tables import Tables
from studytrail.storage.scratch import new_scratch_path
from studytrail.storage.versions import publish_table


def export_file_manifest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish a manifest of each CSV file's encoding, header, record count and usability."""
    manifest = export_audit.build_file_manifest(Tables(spark, data_dir).files)
    return publish_table(
        manifest, output or new_scratch_path(spark, "manifest"), "manifest"
    )


def export_header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each export header layout, when it first appeared and its missing or extra columns."""
    return export_audit.detect_header_drift(Tables(spark, data_dir).files)


def export_coverage_by_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the files and records each file-reading job processes or silently skips per period."""
    return export_audit.compute_coverage_by_job(Tables(spark, data_dir).files)


def duplicate_export_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find exports that duplicate an earlier file under a different name, layout or encoding."""
    return export_audit.find_duplicate_files(Tables(spark, data_dir).files)


def student_file_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records in existing per-student files that the summary includes on top of exports."""
    return export_audit.detect_student_file_drift(Tables(spark, data_dir).files)


def export_bad_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List unparsable dates and invalid counts in the exports so staff can correct the files."""
    return find_invalid_values(
        read_exports(Tables(spark, data_dir).files).records(), RECORD_KEY
    )
