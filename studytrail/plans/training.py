"""Jobs that train a model on the daily table and publish it with its results and metrics."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from studytrail.functions.scores import accuracy
from studytrail.models import risk
from studytrail.models.clusters import student_types
from studytrail.models.field_scores import FieldScoreModel, relative_rmse
from studytrail.models.vectors import build_gap_vectors
from studytrail.operators.profiles import (
    field_totals,
    totals_by_name,
    filter_by_min_questions,
)
from studytrail.session import run_concurrently
from studytrail.storage.versions import Version, publish


def cluster_students(daily: DataFrame, output: str) -> Version:
    """Cluster students. Writes assignments to `members` and sizes and score gaps to `clusters`."""
    clusters = student_types(build_gap_vectors(field_totals(daily)))
    with publish(daily.sparkSession, output) as run:
        run.save_all({"members": clusters.members, "clusters": clusters.profiles})
    return run


def forecast_risk(daily: DataFrame, output: str, cutoff: date) -> Version:
    """Forecast risk from rows before the cutoff. Writes `model`, `forecasts` and `quality`.

    Load the model with `LogisticRegressionModel.load` to run `risk.forecast` at a later cutoff.
    Version metadata records the number of training `examples`; no model is saved if there are none.
    """
    examples = risk.build_training_examples(daily, cutoff)
    count = examples.count()
    model = risk.fit_risk_model(examples) if count else None

    def write_forecasts() -> None:
        forecasts = run.save("forecasts", risk.forecast(model, daily, cutoff))
        run.save("quality", risk.evaluate_forecasts(forecasts))

    with publish(
        daily.sparkSession, output, cutoff=cutoff.isoformat(), examples=count
    ) as run:
        run_concurrently(
            run.spark, write_forecasts, lambda: model and model.save(run.path("model"))
        )
    return run


def predict_field_scores(daily: DataFrame, output: str, cutoff: date) -> Version:
    """Predict scores from rows before the cutoff. Writes `model`, `predictions` and `quality`.

    Each student-field prediction includes `earlier_questions` and, given enough questions on or
    after the cutoff, the holdout accuracy `later_pct` used for evaluation.
    """
    records = daily.filter("field IS NOT NULL")
    is_train = col("study_date") < cutoff
    has_valid_counts = expr("correct BETWEEN 0 AND questions")
    train, valid_train = run_concurrently(
        daily.sparkSession,
        lambda: field_totals(records.filter(is_train)),
        lambda: field_totals(records.filter(is_train & has_valid_counts)),
    )
    holdout = filter_by_min_questions(
        totals_by_name(records.filter(~is_train), ["field"])
    )
    join_keys = ["student_name", "field"]
    with publish(daily.sparkSession, output, cutoff=cutoff.isoformat()) as run:
        FieldScoreModel.fit(train, valid_train).save(run)
        predictions = (
            FieldScoreModel.load(run)
            .predict()
            .join(
                train.selectExpr(*join_keys, "questions AS earlier_questions"),
                join_keys,
                "left",
            )
            .join(
                holdout.select(*join_keys, accuracy().alias("later_pct")),
                join_keys,
                "left",
            )
            .fillna(0, ["earlier_questions"])
        )
        run.save("quality", relative_rmse(run.save("predictions", predictions)))
    return run
