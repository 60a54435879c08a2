"""Column expressions for accuracy, rounding and evaluation levels.

The order of operations matters for rounding ties: dividing first and rounding the scaled double
half to even gives 28.7 for 23 out of 80, whereas `round` and `bround` give 28.8.
"""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat, lit, rint, try_divide, when

from studytrail.functions import ColumnOrName, as_column
from studytrail.policy import LEVEL_FLOORS, LEVEL_LABELS, STRONG_GAP, WEAK_GAP


def accuracy(
    correct: ColumnOrName = "correct", questions: ColumnOrName = "questions"
) -> Column:
    """Return the uncapped percentage of correct answers, or null for 0 questions."""
    return try_divide(correct, questions) * 100


def accuracy_or_zero(
    correct: ColumnOrName = "correct", questions: ColumnOrName = "questions"
) -> Column:
    """Return the percentage of correct answers if the question count is positive, otherwise 0."""
    return when(as_column(questions) > 0, accuracy(correct, questions)).otherwise(0.0)


def rounded_accuracy(
    correct: ColumnOrName = "correct", questions: ColumnOrName = "questions"
) -> Column:
    """Return accuracy as an integer percentage, rounded half to even, or 0 for 0 questions."""
    return coalesce(rint(accuracy(correct, questions)).cast("bigint"), lit(0))


def round_to_tenth(value: ColumnOrName) -> Column:
    """Round to one decimal place using half-even rounding."""
    return rint(as_column(value) * 10) / 10


def assign_band(
    value: ColumnOrName, thresholds: Mapping[str, float], default: str
) -> Column:
    """Return the first band whose threshold the value meets, or `default` if none match."""
    value = as_column(value)
    matches = [when(value >= threshold, band) for band, threshold in thresholds.items()]
    return coalesce(*matches, lit(default))


def level(accuracy_pct: ColumnOrName = "accuracy_pct") -> Column:
    """Map an unrounded accuracy to the evaluation level label used in reports."""
    thresholds = {
        LEVEL_LABELS[name]: threshold for name, threshold in LEVEL_FLOORS.items()
    }
    return assign_band(accuracy_pct, thresholds, LEVEL_LABELS["critical"])


def level_class(accuracy_pct: ColumnOrName = "accuracy_pct") -> Column:
    """Return the CSS class for the evaluation level in HTML reports."""
    return concat(
        lit("evaluation-"), assign_band(accuracy_pct, LEVEL_FLOORS, "critical")
    )


def is_weak(gap: ColumnOrName = "gap") -> Column:
    return as_column(gap) <= WEAK_GAP


def is_strong(gap: ColumnOrName = "gap") -> Column:
    return as_column(gap) >= STRONG_GAP


def standing(gap: ColumnOrName = "gap") -> Column:
    """Classify the gap to the school average as `weak`, `strong` or `neutral`."""
    gap = as_column(gap)
    return (
        when(is_weak(gap), "weak").when(is_strong(gap), "strong").otherwise("neutral")
    )
