"""Audit the export tree for file validity, header drift, record coverage and duplicate files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_join,
    bool_or,
    coalesce,
    expr,
    inline,
    isnull,
    lit,
    sha2,
    struct,
    to_json,
    when,
)

from studytrail.functions.counts import row_count, sum_columns
from studytrail.operators.copies import dedup_key, with_copy_key
from studytrail.operators.joins import skew_aware_left_join
from studytrail.schema import DATA_COLUMNS, EXPORT_HEADERS
from studytrail.sources.exports import read_exports
from studytrail.sources.file_rules import (
    COPY_MARKER,
    JOB_RULES,
    SUMMARY_FILES,
    has_columns,
    in_student_folder,
    name_contains,
)
from studytrail.storage.scratch import materialize

_EXPECTED_HEADERS = [
    header for name, header in EXPORT_HEADERS.items() if name != "note"
]


def build_file_manifest(files: DataFrame) -> DataFrame:
    """Return each CSV file's size, encoding, header, record count and `status`."""
    files_with_metadata = files.selectExpr(
        "file_path",
        "bigint(length(file_bytes)) AS size_bytes",
        "substring(file_bytes, 1, 3) = X'EFBBBF' AS has_bom",
        "file_bytes",
    )
    has_required_cols = has_columns(*SUMMARY_FILES.required_columns)
    status = coalesce(
        "defect", when(has_required_cols, "ok").otherwise("missing_columns")
    )
    manifest = read_exports(files_with_metadata, with_cells=False).manifest()
    return manifest.select(
        "file_path",
        "size_bytes",
        "encoding",
        "has_bom",
        status.alias("status"),
        array_join("header", "|").alias("header"),
        "records",
    )


def detect_header_drift(files: DataFrame) -> DataFrame:
    """Report each header layout's usage, first and last seen times, and missing or extra columns."""
    expected = lit(_EXPECTED_HEADERS)
    layouts = (
        read_exports(files, with_cells=False)
        .manifest()
        .filter("defect IS NULL")
        .withColumnRenamed("header", "names")
        .groupBy(array_join("names", "|").alias("header"))
        .agg(
            row_count("files"),
            *sum_columns("records"),
            expr("min(modified_at) AS first_seen"),
            expr("max(modified_at) AS last_seen"),
            expr("min(names) AS names"),
        )
    )
    extra_cols = F.filter("names", lambda name: ~array_contains(expected, name))
    return layouts.withColumns(
        {
            "missing_columns": array_join(array_except(expected, "names"), "|"),
            "extra_columns": array_join(extra_cols, "|"),
        }
    ).drop("names")


def compute_coverage_by_job(files: DataFrame) -> DataFrame:
    """Count the files and records used, and readable records missed, per period folder and job."""
    job_flags = [
        struct(
            lit(rule.job).alias("job"),
            rule.picks().alias("picked"),
            (rule.picks() & isnull(rule.skip_reason())).alias("used"),
        )
        for rule in JOB_RULES
    ]
    return (
        read_exports(files, with_cells=False)
        .manifest()
        .filter("period_folder IS NOT NULL")
        .fillna(0, ["records"])
        .select("period_folder", "records", inline(array(*job_flags)))
        .groupBy("period_folder", "job")
        .agg(
            expr("count_if(picked) AS files_picked"),
            expr("count_if(used) AS files_used"),
            expr("sum(IF(used, records, 0)) AS records_used"),
            expr("sum(IF(used, 0, records)) AS records_missed"),
        )
    )


def find_duplicate_files(files: DataFrame) -> DataFrame:
    """Find files with the same records as an earlier file, ignoring order, layout and encoding.

    A file's fingerprint is the sum of its records' SHA-256 digests, truncated to 120 bits. Sums are
    order-independent and merge across tasks, so duplicates are found without pairwise comparison.
    """
    hashed_files = files.selectExpr("*", "sha2(file_bytes, 256) AS bytes_digest")
    digest_sums = [
        f"sum(CAST(conv(substr(digest, {start}, 15), 16, 10) AS decimal(28)))"
        for start in (1, 16)
    ]
    fingerprints = materialize(
        read_exports(hashed_files)
        .spread()
        .records("modified_at", "bytes_digest")
        .withColumn("digest", sha2(to_json(struct(*DATA_COLUMNS, "extra")), 256))
        .groupBy("file_path", "modified_at", "bytes_digest")
        .agg(
            row_count("records"),
            expr(f"array({', '.join(digest_sums)}) AS fingerprint"),
        )
    )
    originals = fingerprints.groupBy("records", "fingerprint").agg(
        expr("min(struct(modified_at, file_path, bytes_digest)) AS original"),
        row_count("weight"),
    )
    return (
        skew_aware_left_join(
            fingerprints, originals.filter("weight > 1"), ["records", "fingerprint"]
        )
        .filter("file_path != original.file_path")
        .select(
            "file_path",
            expr("original.file_path AS original_path"),
            "records",
            expr("bytes_digest = original.bytes_digest AS same_bytes"),
            name_contains(COPY_MARKER).alias("marked_as_copy"),
        )
    )


def detect_student_file_drift(files: DataFrame) -> DataFrame:
    """Measure drift between the per-student files and the exports in each period folder.

    The summary reads both and deduplicates them. Of the distinct `records` in the student files,
    `id_rewritten` records differ from an export only in their ID and so are double-counted, and
    `orphaned` records match no export at all.
    """
    records = read_exports(files, SUMMARY_FILES).spread().records()
    key_without_id = [name for name in dedup_key(records) if name != "student_id"]
    in_student_file = in_student_folder()
    return (
        with_copy_key(records)
        .groupBy("period_folder", *dedup_key(records))
        .agg(
            bool_or(in_student_file).alias("filed"),
            bool_or(~in_student_file).alias("exported"),
        )
        .groupBy("period_folder", *key_without_id)
        .agg(
            expr("count_if(filed) AS records"),
            expr("count_if(NOT exported) AS unmatched"),
            expr("bool_or(exported) AS has_export"),
        )
        .groupBy("period_folder")
        .agg(
            *sum_columns("records"),
            expr("sum(IF(has_export, unmatched, 0)) AS id_rewritten"),
            expr("sum(IF(has_export, 0, unmatched)) AS orphaned"),
        )
    )
