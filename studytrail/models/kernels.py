"""The numpy that the models run inside tasks, on one batch of students' sparse vectors."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from studytrail.session import register_pickle_by_value

register_pickle_by_value(__name__)

_MAX_NEWTON_STEPS = 200


def entries(students: pa.RecordBatch | pa.Table, *names: str) -> list[np.ndarray]:
    """For all entries end to end: the student's row, the position, and the named values."""
    sizes = pc.list_value_length(students["positions"]).to_numpy()
    values = [
        pc.list_flatten(students[name]).to_numpy() for name in ("positions", *names)
    ]
    return [np.repeat(np.arange(len(sizes)), sizes), *values]


def gap_matrix(students: pa.RecordBatch | pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """A few students' `gaps` as a matrix over just the positions they use, and those positions."""
    rows, positions, gaps = entries(students, "gaps")
    used, columns = np.unique(positions, return_inverse=True)
    matrix = np.zeros((len(students), len(used)))
    matrix[rows, columns] = gaps
    return matrix, used


class RaschTerms:
    """Students' best `abilities` for given difficulties, and what they say about the difficulties.

    Curvatures allow for the abilities following the difficulties to their new optimum.
    """

    def __init__(self, students: pa.RecordBatch, difficulties: np.ndarray):
        self.rows, self.positions, questions, correct = entries(
            students, "questions", "correct"
        )
        self.width = len(difficulties)
        self.abilities = np.zeros(len(students))
        step = np.inf
        for _ in range(_MAX_NEWTON_STEPS):
            odds = np.exp(self.abilities[self.rows] - difficulties[self.positions])
            failure = 1 / (1 + odds)
            success = odds * failure
            self.slopes = correct * failure - (questions - correct) * success
            self.weights = questions * success * failure
            self.stiffness = np.bincount(self.rows, self.weights) + 1
            if np.max(np.abs(step)) < 1e-7:
                return
            step = (
                np.bincount(self.rows, self.slopes) - self.abilities
            ) / self.stiffness
            # A Newton step shortened this way never overshoots on a logistic likelihood.
            self.abilities += np.sign(step) * np.log1p(np.abs(step))
        raise ArithmeticError("the abilities did not converge")

    def _by_field(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self.positions, values, self.width)

    def summary(self, blocks: int) -> np.ndarray:
        """End to end: each field's slope, its own curvature, and the curvature between blocks.

        Each block is one field, except that the last holds all the remaining ones.
        """
        own = self.weights * (1 - self.weights / self.stiffness[self.rows])
        lumped = np.zeros((len(self.abilities), blocks))
        np.add.at(
            lumped, (self.rows, np.minimum(self.positions, blocks - 1)), self.weights
        )
        between = np.diag(lumped.sum(axis=0)) - lumped.T @ (
            lumped / self.stiffness[:, None]
        )
        return np.concatenate(
            [self._by_field(-self.slopes), self._by_field(own), between.ravel()]
        )

    def curvature_along(self, direction: np.ndarray) -> np.ndarray:
        """The field-by-field curvature times a vector, without ever forming that matrix."""
        moves = direction[self.positions]
        followed = np.bincount(self.rows, self.weights * moves) / self.stiffness
        return self._by_field(self.weights * (moves - followed[self.rows]))


def nearest_students(students: pa.Table, count: int) -> pa.Table:
    """The `count` students whose gaps are nearest to each one's, and their distances."""
    points, _ = gap_matrix(students)
    count = min(count, len(points))
    remoteness = (points**2).sum(axis=1) - 2 * points @ points.T
    rows = np.argpartition(remoteness, count - 1, axis=1)[:, :count]
    distances = [np.linalg.norm(points - points[nth], axis=1) for nth in rows.T]
    return pa.table(
        {
            "student_name": students["student_name"].take(
                np.arange(len(points)).repeat(count)
            ),
            "neighbour_name": students["student_name"].take(rows.ravel()),
            "distance": np.column_stack(distances).ravel(),
        }
    )
