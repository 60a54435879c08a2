"""Validate model and approximate results against exact computations and holdout weeks."""

from collections import defaultdict
from datetime import timedelta
from functools import partial
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit, spark_partition_id

from studytrail.models import clusters, neighbours, rasch, risk
from studytrail.models.associations import field_score_correlation
from studytrail.models.clusters import student_types
from studytrail.models.rasch import fit_rasch
from studytrail.models.vectors import GapVectors, build_gap_vectors
from studytrail.operators.profiles import field_totals
from studytrail.plans import training
from studytrail.queries import models
from studytrail.session import run_concurrently
from tests.support import (
    assert_same_rows,
    daily,
    make_df,
    collect_sorted,
    run_sql_with_shared_definitions,
)

SAMPLES = ["sf0.001", "sf0.01", "sf0.1", "odd_rows"]


def expected_vectors(data_dir):
    rows = run_sql_with_shared_definitions(
        data_dir,
        """SELECT tidy, field, sum(c) / sum(q) * 100 - school_avg
           FROM daily JOIN (
               SELECT field, if(sum(q) > 0, sum(c) / sum(q) * 100, 0) AS school_avg
               FROM daily GROUP BY field) USING (field)
           WHERE tidy IS NOT NULL GROUP BY tidy, field, school_avg HAVING sum(q) >= 10""",
    )
    fields = sorted({field for _, field, _ in rows})
    gaps = defaultdict(dict)
    for name, field, gap in rows:
        gaps[name][field] = gap
    return {
        name: np.array([student_gaps.get(field, 0.0) for field in fields])
        for name, student_gaps in gaps.items()
        if len(student_gaps) >= 3
    }


def make_vector_df(spark, vectors):
    columns = {
        "student_name": list(vectors),
        "positions": [
            np.arange(len(gaps), dtype=np.int32) for gaps in vectors.values()
        ],
        "gaps": [list(gaps) for gaps in vectors.values()],
    }
    return spark.createDataFrame(pa.table(columns)).withColumn("scored_fields", lit(3))


def make_field_index_df(spark, fields):
    return make_df(spark, "position bigint, field string", enumerate(fields))


def near_neighbour_precision(neighbours_df, vectors):
    """Validate a neighbour table and return the fraction of rows within 25% of the exact kNN distance."""
    points = np.array(list(vectors.values()))
    by_student = defaultdict(list)
    within_tolerance = []
    for row in sorted(neighbours_df.collect()):
        by_student[row.student_name].append(row)
    assert by_student.keys() == vectors.keys()
    for name, rows in by_student.items():
        distances = [row.distance for row in rows]
        assert [row.place for row in rows] == list(range(1, min(6, len(vectors))))
        assert len({name, *(row.neighbour_name for row in rows)}) == len(rows) + 1
        assert distances == sorted(distances)
        assert distances == pytest.approx(
            [np.linalg.norm(vectors[name] - vectors[r.neighbour_name]) for r in rows]
        )
        exact_distances = np.sort(np.linalg.norm(points - vectors[name], axis=1))[
            1 : len(rows) + 1
        ]
        within_tolerance += list(distances <= exact_distances * 1.25 + 1e-9)
    return np.mean(within_tolerance)


def test_neighbour_precision_with_small_leaves_and_many_duplicate_vectors(spark):
    points = np.random.default_rng(3).normal(0, 15, (6000, 12))
    points[:2000] = points[0]
    vectors = {f"s{i}": point for i, point in enumerate(points)}
    neighbours_df = neighbours.find_similar_students(
        make_vector_df(spark, vectors), leaf_size=128
    )
    assert near_neighbour_precision(neighbours_df, vectors) >= 0.95


def test_neighbour_recall_when_leaf_size_is_small_relative_to_dataset(spark):
    points = np.random.default_rng(4).normal(0, 15, (4000, 16))
    vectors = {f"s{i}": point for i, point in enumerate(points)}
    neighbours_df = neighbours.find_similar_students(
        make_vector_df(spark, vectors), leaf_size=16
    )
    kth_distance = {
        name: np.sort(np.linalg.norm(points - vector, axis=1))[5]
        for name, vector in vectors.items()
    }
    true_positives = sum(
        row.distance <= kth_distance[row.student_name] + 1e-9
        for row in neighbours_df.collect()
    )
    assert true_positives / (5 * len(points)) >= 0.7


def test_three_students_get_two_neighbours_each(spark):
    vectors = {"a": np.array([0.0]), "b": np.array([0.0]), "c": np.array([3.0])}
    assert (
        near_neighbour_precision(
            neighbours.find_similar_students(make_vector_df(spark, vectors)), vectors
        )
        == 1
    )


def test_duplicate_vectors_leave_no_empty_clusters(spark):
    students_df = make_vector_df(spark, {f"s{i}": [float(i % 2)] for i in range(200)})
    members_df = student_types(
        GapVectors(make_field_index_df(spark, "x"), students_df)
    ).members
    assert set(collect_sorted(members_df, "cluster_no", "distance")) == {
        (label, 0.0) for label in range(6)
    }


def test_clustering_small_dataset_is_parallel_and_deterministic(spark, monkeypatch):
    partition_counts = []
    original_fit = clusters.KMeans.fit

    def fit_spy(estimator, features_df):
        partition_counts.append(
            features_df.select(spark_partition_id()).distinct().count()
        )
        return original_fit(estimator, features_df)

    monkeypatch.setattr(clusters.KMeans, "fit", fit_spy)
    points = np.random.default_rng(5).normal(0, 15, (300, 2))
    students_df = make_vector_df(
        spark, {f"s{i}": point for i, point in enumerate(points)}
    )
    first_df, second_df = (
        student_types(GapVectors(make_field_index_df(spark, "xy"), df)).members
        for df in (students_df, students_df.repartition(3))
    )
    assert min(partition_counts) == 16
    columns = "student_name", "cluster_no"
    assert collect_sorted(first_df, *columns) == collect_sorted(second_df, *columns)


def test_single_student_forms_one_cluster(spark):
    students_df = make_vector_df(spark, {"only": [1.0, 2.0, 3.0]})
    members_df = student_types(
        GapVectors(make_field_index_df(spark, "xyz"), students_df)
    ).members
    assert collect_sorted(members_df, "distance") == [(0.0,)]


def test_kmeans_is_reseeded_when_fit_has_empty_clusters(spark, monkeypatch):
    summary = SimpleNamespace(
        clusterSizes=[40, 20, 0, 0, 0, 0], trainingCost=5500.0, numIter=2
    )
    bad_fits = [SimpleNamespace(summary=summary)]
    original_fit = clusters.KMeans.fit
    monkeypatch.setattr(
        clusters.KMeans,
        "fit",
        lambda *args: bad_fits.pop() if bad_fits else original_fit(*args),
    )
    students_df = make_vector_df(spark, {f"s{i}": [i % 6 * 10.0] for i in range(60)})
    members_df = student_types(
        GapVectors(make_field_index_df(spark, "x"), students_df)
    ).members
    assert set(collect_sorted(members_df, "cluster_no", "distance")) == {
        (label, 0.0) for label in range(6)
    }


def assert_zero_gradient(fitted_rows, observations):
    """Assert that the penalised log-likelihood has a near-zero gradient for every parameter."""
    params = {(row.kind, row.subject): np.log(row.odds) for row in fitted_rows}
    gradients = {key: -value for key, value in params.items()}
    question_counts = defaultdict(int)
    for name, field, questions, correct in observations:
        residual = correct - questions / (
            1 + np.exp(params["field", field] - params["student", name])
        )
        for key, sign in ((("student", name), 1), (("field", field), -1)):
            gradients[key] += sign * residual
            question_counts[key] += questions
    assert question_counts == {
        (row.kind, row.subject): row.questions for row in fitted_rows
    }
    assert all(
        abs(gradient) < 1e-5 * (1 + question_counts[key])
        for key, gradient in gradients.items()
    )
    # Adding a constant to every parameter changes only the penalty, so check that direction separately.
    assert abs(np.mean(list(params.values()))) < 1e-4


def test_rasch_fit_converges_with_large_counts_and_extreme_scores(spark):
    observations = [
        ("perfect", "easy", 10**11, 10**11),
        ("hopeless", "hard", 10**9, 0),
        ("shared", "easy", 10**12, 9 * 10**11),
        ("shared", "hard", 10**12, 10**6),
        ("alone", "island", 1, 1),
    ]
    assert_zero_gradient(
        fit_rasch(field_totals(daily(spark, *observations))).odds().collect(),
        observations,
    )


def test_rasch_fit_converges_with_interdependent_minor_fields(spark, monkeypatch):
    monkeypatch.setattr(rasch, "_COUPLED_FIELDS", 1)
    observations = [
        (
            f"s{school}{student}",
            f"f{school}{field}",
            500,
            90 * school + 50 * field + 9 * student,
        )
        for school in (1, 2, 3)
        for student in range(4)
        for field in range(2)
    ]
    assert_zero_gradient(
        fit_rasch(field_totals(daily(spark, *observations))).odds().collect(),
        observations,
    )


def test_models_are_robust_to_thousands_of_misspelled_fields(spark, output):
    rng = np.random.default_rng(1)
    valid_rows = [
        (f"s{n}", f, 40, int(rng.integers(41))) for n in range(20) for f in "vwxyz"
    ]
    typo_rows = [(f"s{n % 20}", f"typo {n}", 1, n % 2) for n in range(5000)]
    clean_df, dirty_df = (
        field_totals(daily(spark, *rows))
        for rows in (valid_rows, valid_rows + typo_rows)
    )

    def assert_output_unchanged(model):
        assert_same_rows(model(dirty_df).collect(), model(clean_df).collect())

    def assert_all_fields_predicted():
        cutoff = models.CUTOFF + timedelta(days=365)
        run = training.predict_field_scores(
            daily(spark, *valid_rows, *typo_rows), output, cutoff
        )
        assert (
            run.table("predictions").filter("predicted_pct BETWEEN 0 AND 100").count()
            == 100_100
        )

    run_concurrently(
        spark,
        partial(assert_output_unchanged, field_score_correlation),
        partial(
            assert_output_unchanged,
            lambda df: neighbours.find_similar_students(build_gap_vectors(df).students),
        ),
        partial(
            assert_output_unchanged,
            lambda df: student_types(build_gap_vectors(df)).members,
        ),
        lambda: assert_zero_gradient(
            fit_rasch(dirty_df).odds().collect(), valid_rows + typo_rows
        ),
        assert_all_fields_predicted,
    )


@pytest.mark.parametrize("days", [10, 1])
def test_risk_model_trains_on_real_students_with_short_history(spark, output, days):
    rows = [
        (
            None,
            f"s{correct:02}",
            models.CUTOFF - timedelta(days=day + 1),
            "x",
            20,
            correct,
        )
        for correct in range(21)
        for day in range(days)
    ]
    run = training.forecast_risk(
        make_df(spark, "daily_records", rows), output, models.CUTOFF
    )
    risks = [
        probability
        for _, probability in collect_sorted(
            run.table("forecasts"), "student_name", "risk"
        )
    ]
    assert run.details()["examples"] == 21
    assert [probability > 0.5 for probability in risks] == [True] * 10 + [False] * 11


def roc_auc(scores, labels):
    differences = scores[labels][:, None] - scores[~labels]
    return np.mean((differences > 0) + (differences == 0) / 2)


def test_correlation_is_null_for_a_constant_score(spark):
    rows = [(name, "flat", 30, 10) for name in "abc"] + [("d", "flat", 10, 9)]
    rows += [
        (name, field, 10, correct)
        for correct, name in enumerate("abc")
        for field in ("x", "y")
    ]
    assert collect_sorted(
        field_score_correlation(field_totals(daily(spark, *rows)))
    ) == [
        ("flat", "x", 3, None),
        ("flat", "y", 3, None),
        ("x", "y", 3, pytest.approx(1.0)),
    ]
