"""Writers for individually named output files, such as one page or one CSV per student.

Executors write the files in parallel. Each writer runs eagerly and returns a listing of the
written files: `file_path`, relative to the output folder, and `size_bytes`.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat_ws,
    expr,
    isnull,
    lit,
    lower,
    row_number,
    struct,
    when,
)

from studytrail.functions.filenames import safe_file_name
from studytrail.storage import paths
from studytrail.storage.scratch import materialize, new_scratch_path
from studytrail.storage.task_files import WRITTEN_SCHEMA, stitch_files, write_files

# Files with more lines than this are sorted and written by multiple tasks.
LINES_PER_TASK = 500_000


def with_file_stem(
    df: DataFrame,
    id_col: str,
    folder_cols: Sequence[str] = (),
    subfolder: str | None = None,
) -> DataFrame:
    """Add a sanitized, unique `file_stem` column: `<folder_cols>/<subfolder>/<file_key>`.

    When stems collide (case-insensitively), later rows get the suffixes `~2`, `~3` and so on.
    """
    folders = [*map(safe_file_name, folder_cols), lit(subfolder)]
    stems_df = df.withColumn(
        "file_stem", concat_ws("/", *folders, safe_file_name("file_key"))
    )
    rank = row_number().over(
        Window.partitionBy(lower("file_stem")).orderBy(*folder_cols, id_col)
    )
    return stems_df.withColumn(
        "file_stem", concat_ws("~", "file_stem", when(rank > 1, rank))
    )


def write_documents(documents_df: DataFrame, folder: str) -> DataFrame:
    """Write each row's `content` to its `file_path` under `folder`, encoding text as UTF-8."""
    output_dir = paths.qualify_path(documents_df.sparkSession, folder)
    binary_df = documents_df.selectExpr(
        "file_path", "CAST(content AS binary) AS content"
    )
    return materialize(
        binary_df.mapInArrow(partial(write_files, output_dir), WRITTEN_SCHEMA)
    )


def _write_in_chunks(sorted_df: DataFrame, folder: str) -> DataFrame:
    """Write files that may span partitions, then concatenate each file's fragments."""
    spark = sorted_df.sparkSession
    output_dir = paths.qualify_path(spark, folder)
    fragments_dir = paths.qualify_path(spark, new_scratch_path(spark, "fragments"))
    paths.make_folder(spark, fragments_dir)
    written_df = materialize(
        sorted_df.selectExpr("file_path", "CAST(content AS binary) AS content")
        .mapInArrow(
            partial(write_files, output_dir, fragments=fragments_dir), WRITTEN_SCHEMA
        )
        .selectExpr(
            "*", "spark_partition_id() AS task", "monotonically_increasing_id() AS nth"
        )
    )
    tasks_df = written_df.groupBy("task").agg(
        expr(
            "max(IF(file_path IS NULL, NULL, struct(nth, file_path, size_bytes))) AS last"
        ),
        expr("max(IF(file_path IS NULL, size_bytes, NULL)) AS size"),
    )
    preceding_window = Window.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    merged_df = materialize(
        tasks_df.withColumn("head", F.max("last").over(preceding_window))
        .filter("size IS NOT NULL")
        .groupBy("head.file_path", "head.size_bytes")
        .agg(expr("sort_array(collect_list(struct(task, size))) AS rest"))
        .repartition(spark.sparkContext.defaultParallelism)
        .mapInArrow(partial(stitch_files, output_dir, fragments_dir), WRITTEN_SCHEMA)
    )
    unsplit_df = written_df.filter("file_path IS NOT NULL").join(
        merged_df, "file_path", "left_anti"
    )
    return unsplit_df.select(*merged_df.columns).union(merged_df)


def write_concatenated_files(
    df: DataFrame,
    folder: str,
    file_keys: Sequence[str],
    order_by: Sequence[str],
    chunked: bool,
) -> DataFrame:
    """Write one file per `file_keys` group by concatenating its `content` values.

    Exactly one row per group has a `file_path`; it is written first, followed by the rest sorted
    by `order_by`. Set `chunked` if any file is large, so that tasks write row ranges instead of
    whole files. The output is the same either way.
    """
    sort_cols = [*file_keys, isnull("file_path"), *order_by]
    if chunked:
        return _write_in_chunks(df.orderBy(*sort_cols), folder)
    return write_documents(
        df.repartition(*file_keys).sortWithinPartitions(*sort_cols), folder
    )


def write_csv_files(
    files_df: DataFrame,
    lines_df: DataFrame,
    folder: str,
    file_keys: Sequence[str],
    order_by: Sequence[str],
    chunked: bool,
) -> DataFrame:
    """Write `<file_stem>.csv` for each row of `files_df`: its `header`, then its sorted lines."""
    body_df = lines_df.select(
        *file_keys,
        struct(*order_by).alias("position"),
        expr(r"concat(line, '\n') AS content"),
    )
    headers_df = files_df.selectExpr(
        *file_keys,
        "concat(file_stem, '.csv') AS file_path",
        r"concat(header, '\n') AS content",
    )
    content_df = headers_df.unionByName(body_df, allowMissingColumns=True)
    return write_concatenated_files(
        content_df, folder, file_keys, ["position"], chunked
    )
