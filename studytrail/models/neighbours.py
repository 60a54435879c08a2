"""Approximate nearest-neighbour search for students with similar strengths and weaknesses.

Uses a locality-sensitive hashing (LSH) forest (Bawa et al., WWW 2005). Each tree sorts students by
a random-hyperplane signature, which groups nearby vectors, and is split into equal-sized leaves.
Each leaf is searched exactly, and the nearest candidates across all trees are kept. Deeper trees
separate more true neighbours, so the number of trees grows with depth and the cost is O(n log n).
Large groups of identical vectors span more leaves instead of causing skew.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, expr

from studytrail.models.kernels import gap_matrix, nearest_students
from studytrail.operators.ordering import top_n_per_group, number_rows

_PLANES_PER_TREE = 128
_STUDENTS_PER_BATCH = 1024
_CANDIDATES_SCHEMA = "student_name string, neighbour_name string, distance double"


def _with_tree_paths(
    students: DataFrame, rms_norm: float, num_trees: int, seed: int
) -> DataFrame:
    """Return one row per student and `tree`, with a `path` holding one bit per hyperplane.

    Gaps are centred on 0, so offsets on the scale of `rms_norm / 2` keep the planes near the data.
    """
    num_planes = num_trees * _PLANES_PER_TREE
    offsets = np.random.default_rng(seed).normal(0, rms_norm / 2, num_planes)

    @arrow_udf("binary")
    def compute_signatures(positions: pa.Array, gaps: pa.Array) -> pa.Array:
        signatures = []
        for batch in pa.table({"positions": positions, "gaps": gaps}).to_batches(
            _STUDENTS_PER_BATCH
        ):
            points, used_positions = gap_matrix(batch)
            normals = [
                np.random.default_rng([seed, 1, int(pos)]).normal(size=num_planes)
                for pos in used_positions
            ]
            signatures += map(
                np.ndarray.tobytes, np.packbits(points @ normals > offsets, axis=1)
            )
        return pa.array(signatures, pa.binary())

    path_bytes = _PLANES_PER_TREE // 8
    return (
        students.withColumn("sides", compute_signatures("positions", "gaps"))
        .withColumn("tree", expr(f"explode(sequence(0, {num_trees - 1}))"))
        .selectExpr(
            "* EXCEPT (sides)",
            f"substr(sides, tree * {path_bytes} + 1, {path_bytes}) AS path",
        )
    )


def _top_k_neighbours(candidates: DataFrame, k: int) -> DataFrame:
    pairs = candidates.filter("student_name != neighbour_name").repartition(
        "student_name"
    )
    deduplicated = pairs.groupBy("student_name", "neighbour_name").agg(
        expr("min(distance) AS distance")
    )
    ranked = top_n_per_group(
        deduplicated, ["student_name"], ["distance", "neighbour_name"], k
    )
    return ranked.select("student_name", "place", "neighbour_name", "distance")


def find_similar_students(
    students: DataFrame,
    k: int = 5,
    min_trees: int = 8,
    leaf_size: int = 1024,
    seed: int = 1,
) -> DataFrame:
    """Find `k` approximate neighbours per student, ranked by exact Euclidean distance on `gaps`.

    Uses `min_trees` trees for up to four leaves, and `min_trees` more each time the leaf count
    quadruples. More trees or larger leaves improve recall.
    """
    squared_norm = "aggregate(gaps, 0D, (total, gap) -> total + gap * gap)"
    num_students, rms_norm = students.selectExpr(
        "count(*)", f"sqrt(avg({squared_norm}))"
    ).first()
    num_leaves = max(math.ceil(num_students / leaf_size), 1)
    num_trees = math.ceil(min_trees * max(math.log2(num_leaves) / 2, 1))
    paths = _with_tree_paths(students, rms_norm or 0.0, num_trees, seed)
    leaf_sql = f"floor((position - 1) / {max(num_students, 1)} * {num_leaves}) AS leaf"
    ordered = number_rows(paths, ["path", "student_name"], "position", ["tree"])
    bucketed = ordered.selectExpr("student_name", "positions", "gaps", "tree", leaf_sql)

    def search_leaf(leaf: pa.Table) -> pa.Table:
        return nearest_students(leaf, k + 1)

    return _top_k_neighbours(
        bucketed.groupBy("tree", "leaf").applyInArrow(search_leaf, _CANDIDATES_SCHEMA),
        k,
    )
