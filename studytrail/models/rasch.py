"""Jointly estimate student ability and field difficulty with a Rasch model.

A student of ability a answers a question of difficulty d correctly with log-odds a - d, and both
have a standard normal prior. For fixed difficulties, each ability can be solved independently, so
difficulties are updated with Newton steps aggregated over students and converge in a few iterations.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col

from studytrail.models.kernels import RaschTerms
from studytrail.models.vectors import build_field_index, build_sparse_vectors

# Newton's method converges quadratically, so a step this small leaves an error of about 1e-5.
_STEP_TOLERANCE = 3e-3
_MAX_ITERATIONS = 100

# Number of most-practised fields with exact Hessian entries in the preconditioner. This affects
# only the number of passes, not the result.
_COUPLED_FIELDS = 128
_VECTOR_COLUMNS = ("positions", "questions", "correct")


@dataclass(frozen=True)
class RaschFit:
    """A fitted Rasch model.

    `fields` has each field's zero-based `position`, `questions` and `difficulty`. `students` has
    each student's `ability`, plus `questions` and `correct` arrays aligned with `positions`.
    """

    fields: DataFrame
    students: DataFrame

    def odds(self) -> DataFrame:
        """Return student abilities and field difficulties as odds in a single DataFrame."""
        students = self.students.selectExpr(
            "'student' AS kind",
            "student_name AS subject",
            "aggregate(questions, 0L, (total, asked) -> total + bigint(asked)) AS questions",
            "exp(ability) AS odds",
        )
        return students.union(
            self.fields.selectExpr("'field'", "field", "questions", "exp(difficulty)")
        )


def _sum_over_students(
    students: DataFrame,
    difficulties: np.ndarray,
    term_fn: Callable[[RaschTerms], np.ndarray],
) -> np.ndarray:
    """Sum the vectors returned by `term_fn` over all students in a single pass."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms = np.atleast_1d(
            sum((term_fn(RaschTerms(b, difficulties)) for b in batches), 0.0)
        )
        yield pa.record_batch({"cell": np.arange(terms.size), "term": terms})

    partial_sums = students.select(*_VECTOR_COLUMNS).mapInArrow(
        sum_partition, "cell bigint, term double"
    )
    return (
        partial_sums.groupBy("cell").sum("term").toArrow().sort_by("cell")[1].to_numpy()
    )


def _newton_step(students: DataFrame, difficulties: np.ndarray) -> np.ndarray:
    """Solve for the step by conjugate gradients, with a preconditioner that pools rare fields."""
    num_fields = len(difficulties)
    num_blocks = min(num_fields, _COUPLED_FIELDS + 1)
    summary = _sum_over_students(
        students, difficulties, lambda terms: terms.summary(num_blocks)
    )
    gradient, hessian_diag, block_hessian = np.split(
        summary, [num_fields, 2 * num_fields]
    )
    block_ids = np.minimum(np.arange(num_fields), num_blocks - 1)
    block_hessian = block_hessian.reshape(num_blocks, num_blocks) + np.diag(
        np.bincount(block_ids)
    )

    def precondition(residual: np.ndarray) -> np.ndarray:
        block_sums = np.bincount(block_ids, residual)
        within_block = (
            residual / (hessian_diag + 1)
            - (block_sums / np.bincount(block_ids, hessian_diag + 1))[block_ids]
        )
        return np.linalg.solve(block_hessian, block_sums)[block_ids] + within_block

    step, residual = np.zeros(num_fields), gradient - difficulties
    direction = precondition(residual)
    if num_blocks == num_fields:
        return direction
    error = initial_error = residual @ direction
    while error > 1e-6 * initial_error:
        hessian_product = direction + _sum_over_students(
            students, difficulties, lambda t: t.curvature_along(direction)
        )
        step_size = error / (direction @ hessian_product)
        step, residual = (
            step + step_size * direction,
            residual - step_size * hessian_product,
        )
        preconditioned = precondition(residual)
        direction, error = (
            preconditioned + direction * (residual @ preconditioned) / error,
            residual @ preconditioned,
        )
    return step


def _fit_difficulties(students: DataFrame, difficulties: np.ndarray) -> np.ndarray:
    for _ in range(_MAX_ITERATIONS):
        step = _newton_step(students, difficulties)
        step_norm = np.abs(step).max()
        if step_norm < _STEP_TOLERANCE:
            return difficulties + step
        difficulties = difficulties + step * math.log1p(step_norm) / step_norm
    raise RuntimeError(f"the Rasch fit did not converge in {_MAX_ITERATIONS} passes")


def fit_rasch(totals: DataFrame) -> RaschFit:
    """Fit the model to totals per student and field, ignoring rows with nulls or invalid counts."""
    valid_totals = totals.dropna().filter(
        "questions > 0 AND correct BETWEEN 0 AND questions"
    )
    field_index = build_field_index(valid_totals)
    students = build_sparse_vectors(
        valid_totals, field_index, questions=col("questions"), correct=col("correct")
    )
    pooled_log_odds = field_index.selectExpr(
        "position", "ln((questions - correct + 1) / (correct + 1))"
    ).toArrow()
    difficulties = pooled_log_odds.sort_by("position")[1].to_numpy()
    if len(difficulties):
        difficulties = _fit_difficulties(students, difficulties)

    @arrow_udf("double")
    def estimate_ability(
        positions: pa.Array, questions: pa.Array, correct: pa.Array
    ) -> pa.Array:
        batch = pa.record_batch([positions, questions, correct], list(_VECTOR_COLUMNS))
        return pa.array(RaschTerms(batch, difficulties).abilities)

    difficulty_table = pa.table(
        {"position": np.arange(len(difficulties)), "difficulty": difficulties}
    )
    return RaschFit(
        field_index.drop("correct").join(
            totals.sparkSession.createDataFrame(difficulty_table), "position"
        ),
        students.drop("scored_fields").withColumn(
            "ability", estimate_ability(*_VECTOR_COLUMNS)
        ),
    )
