"""Cluster students by their strengths and weaknesses with k-means."""

from dataclasses import dataclass

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, from_json, get, lit, pmod, when
from pyspark.sql.types import StructType

from studytrail.functions.counts import row_count
from studytrail.models.vectors import GapVectors
from studytrail.operators.joins import broadcast_if_fits
from studytrail.storage.scratch import materialize

# Maximum centroid movement at convergence, in percentage points.
_CONVERGENCE_TOLERANCE = 0.25
_MAX_ITERATIONS = 10_000
_MAX_SEEDS = 20
_STUDENTS_PER_TASK = 100_000
_MIN_TASKS = 16


@dataclass(frozen=True)
class StudentClusters:
    """Cluster assignments (`members`) and each cluster's size and mean gaps (`profiles`)."""

    members: DataFrame
    profiles: DataFrame


def _as_ml_vector(size: int) -> Column:
    """Convert `gaps` to a sparse MLlib vector via JSON, the only built-in way to construct one."""
    vector_sql = f"struct(0 AS type, {size} AS size, positions AS indices, gaps AS values) AS vector"
    schema = StructType().add("vector", VectorUDT())
    return from_json(expr(f"to_json(struct({vector_sql}))"), schema)["vector"]


def _fit_kmeans(points: DataFrame, k: int, seed: int) -> KMeansModel:
    """Retry k-means with new seeds until it converges with no empty clusters or near-zero cost."""
    for attempt in range(_MAX_SEEDS):
        # The block solver fails when there are fewer distinct points than clusters.
        kmeans = KMeans(
            k=k, tol=_CONVERGENCE_TOLERANCE, maxIter=_MAX_ITERATIONS, solver="row"
        )
        model = kmeans.setSeed(seed + attempt).setInitSteps(2 + attempt).fit(points)
        sizes = model.summary.clusterSizes
        has_zero_cost = model.summary.trainingCost < 1e-12 * sum(sizes)
        if model.summary.numIter < _MAX_ITERATIONS and (all(sizes) or has_zero_cost):
            return model
    raise RuntimeError(
        f"k-means did not settle on {k} clusters from {_MAX_SEEDS} seeds"
    )


def _with_cluster(points: DataFrame, k: int, seed: int) -> DataFrame:
    if points.isEmpty():
        return points.withColumn("cluster_no", expr("0L"))
    model = _fit_kmeans(points, k, seed)
    sizes = model.summary.clusterSizes
    largest_id = sizes.index(max(sizes))
    # With fewer than k distinct points, spread the largest cluster's duplicates over the empty ones.
    target_ids = [
        largest_id,
        *(cluster_id for cluster_id, size in enumerate(sizes) if size == 0),
    ]
    reassigned_id = get(
        lit(target_ids), pmod(F.hash("student_name"), lit(len(target_ids)))
    )
    predicted_id = col("prediction")
    cluster_no = when(predicted_id == largest_id, reassigned_id).otherwise(predicted_id)
    return model.transform(points).withColumn("cluster_no", cluster_no.cast("bigint"))


def student_types(vectors: GapVectors, k: int = 6, seed: int = 1) -> StudentClusters:
    """Cluster students with k-means and compute each member's `distance` to their centroid."""
    features = _as_ml_vector(vectors.fields.count()).alias("features")
    # Initial centroids are sampled by position, so partitioning and order must depend only on names.
    num_partitions = max(_MIN_TASKS, vectors.students.count() // _STUDENTS_PER_TASK + 1)
    students = vectors.students.repartition(num_partitions, "student_name")
    points = materialize(
        students.sortWithinPartitions("student_name").select("*", features)
    )
    assignments = _with_cluster(points, k, seed)
    centroid = vector_to_array(Summarizer.mean(col("features"))).alias("centre")
    squared_norm = "aggregate({}, 0D, (total, x) -> total + x * x)".format
    clusters = broadcast_if_fits(
        assignments.groupBy("cluster_no")
        .agg(row_count("students"), centroid)
        .withColumn("whole", expr(squared_norm("centre")))
    )
    scored_sq_dist = squared_norm(
        "zip_with(positions, gaps, (at, gap) -> gap - centre[at])"
    )
    unscored_sq_dist = (
        f"greatest(whole - {squared_norm('transform(positions, at -> centre[at])')}, 0)"
    )
    distance = f"sqrt({scored_sq_dist} + {unscored_sq_dist}) AS distance"
    members = assignments.join(clusters, "cluster_no").selectExpr(
        "student_name", "scored_fields", "cluster_no", distance
    )
    profiles = (
        clusters.selectExpr(
            "cluster_no", "students", "posexplode(centre) AS (position, mean_gap)"
        )
        .join(vectors.fields, "position")
        .select("cluster_no", "students", "field", "mean_gap")
    )
    return StudentClusters(members, profiles)
