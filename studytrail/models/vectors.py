"""Represent students as sparse vectors over fields, so rare field names add little overhead."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, collect_list, desc, expr, sort_array, struct

from studytrail.functions.counts import row_count, sum_columns
from studytrail.operators.joins import broadcast_if_fits
from studytrail.operators.ordering import number_rows
from studytrail.operators.profiles import compare_to_baseline, filter_by_min_questions
from studytrail.schema import COUNT_COLUMNS
from studytrail.storage.scratch import materialize

# Minimum number of fields with enough questions for a student's vector to be meaningful.
MIN_SCORED_FIELDS = 3


def build_field_index(totals: DataFrame) -> DataFrame:
    """Sum the counts per field and assign a zero-based `position`, most practised first."""
    fields = totals.groupBy("field").agg(*sum_columns(*COUNT_COLUMNS))
    numbered = number_rows(fields, [desc("questions"), "field"], "position")
    return materialize(numbered.withColumn("position", expr("int(position - 1)")))


def build_sparse_vectors(
    df: DataFrame, field_index: DataFrame, **columns: Column
) -> DataFrame:
    """Aggregate student-field rows into one row per student, with an array for each of `columns`.

    The arrays align with `positions`, the sorted `field_index` positions of the student's fields.
    `scored_fields` is their length.
    """
    values = [column.cast("double").alias(name) for name, column in columns.items()]
    sorted_entries = sort_array(collect_list(struct("position", *values))).alias("own")
    return materialize(
        df.join(broadcast_if_fits(field_index.select("field", "position")), "field")
        .groupBy("student_name")
        .agg(row_count("scored_fields"), sorted_entries)
        .selectExpr(
            "student_name",
            "scored_fields",
            "own.position AS positions",
            *[f"own.{name} AS {name}" for name in columns],
        )
    )


@dataclass(frozen=True)
class GapVectors:
    """`students` holds `gaps` from the school average; `fields` maps their `positions` to names."""

    fields: DataFrame
    students: DataFrame


def build_gap_vectors(totals: DataFrame) -> GapVectors:
    """Build gap vectors for students with at least `MIN_SCORED_FIELDS` scored fields.

    Fields with too few questions are treated as average (zero gap) and omitted from the vector.
    """
    scores = filter_by_min_questions(compare_to_baseline(totals))
    field_index = build_field_index(filter_by_min_questions(totals))
    students = build_sparse_vectors(scores, field_index, gaps=col("gap"))
    return GapVectors(
        field_index, students.filter(f"scored_fields >= {MIN_SCORED_FIELDS}")
    )
