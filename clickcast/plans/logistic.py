"""Logistic regression booking models trained by gradient descent."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from clickcast.distributed.frames import create_local_df
from clickcast.distributed.workspace import new_scratch_path
from clickcast.functions.draws import assign_split
from clickcast.jobs.refresh import ModelRefresh
from clickcast.layouts import BOOKING
from clickcast.models.descent import (
    DescentState,
    DescentSettings,
    TrainingSet,
    fit_logistic,
)
from clickcast.models.estimator import GradientDescentClassifier
from clickcast.models.linear import Scaler
from clickcast.models.studies import (
    backtest_by_month,
    evaluate_click_feature_uplift,
    fit_per_site,
)
from clickcast.models.tuning import LOGISTIC_SPACE
from clickcast.plans.inputs import read_examples
from clickcast.sources.store import publish_snapshot
from clickcast.sources.tables import read_table


def _read_training_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_examples(spark, data_dir, "booking_train_lines")


def logreg_sgd_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the default mini-batch SGD model as a ``pyspark.ml`` stage on the training split and return its weights."""
    train_df = _read_training_examples(spark, data_dir).filter(
        assign_split() == "train"
    )
    model = GradientDescentClassifier(keyCol="line_id").fit(train_df).linear_model
    return model.to_table(spark, model_id=1).select(
        "feature_no", "center", "spread", "weight"
    )


def booking_logreg_full_batch_fit(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train on all examples by full-batch gradient descent, save the model and scaler, and return the weights."""
    final_state = fit_logistic(
        _read_training_examples(spark, data_dir), BOOKING.width, DescentSettings()
    )
    output = output or new_scratch_path(spark, "booking-model")
    weights_df = publish_snapshot(
        final_state.model.to_table(spark, model_id=1), f"{output}/model"
    )
    return weights_df.select(
        "feature_no", "weight", lit(final_state.iteration).alias("iterations")
    ).filter("iterations > 0")


def booking_logreg_loss_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training loss per iteration for each step size in the sweep, to show convergence or oscillation."""
    train_df = _read_training_examples(spark, data_dir)
    scaler = Scaler.fit(train_df, BOOKING.width)
    initial_states = [
        DescentState.start(scaler, settings)
        for settings in LOGISTIC_SPACE.sweeps["step_size"]
    ]
    with TrainingSet(train_df) as training_set:
        rows = [
            (
                state.settings.step_size,
                state.iteration,
                loss,
                math.hypot(*state.model.weights),
                state.change_norm,
            )
            for state, loss in training_set.trace(initial_states)
        ]
    schema = "step_size double, iteration int, log_loss double, weight_norm double, change_norm double"
    return create_local_df(spark, rows, schema)


def booking_logreg_warm_restart(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Warm-start the latest saved model on new data, pausing once and resuming from the checkpoint alone."""
    weights_df = read_table(spark, data_dir, "linear_weights")
    output = output or new_scratch_path(spark, "refresh")
    with TrainingSet(_read_training_examples(spark, data_dir)) as training_set:
        ModelRefresh(weights_df, output).run(training_set, pause_after=1)
        resumed_job = ModelRefresh(weights_df, output)
        final_state = resumed_job.run(training_set)
    weight_pairs = zip(
        resumed_job.old_model.weights, final_state.model.weights, strict=True
    )
    rows = [
        (feature_no, old, new, final_state.iteration)
        for feature_no, (old, new) in enumerate(weight_pairs)
    ]
    return create_local_df(
        spark, rows, "feature_no int, old_weight double, weight double, iterations int"
    )


def booking_click_feature_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate whether the click indicator or the property's historical click rate improves booking predictions."""
    return evaluate_click_feature_uplift(read_table(spark, data_dir, "impressions"))


def site_booking_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a separate booking model for each site."""
    return fit_per_site(read_table(spark, data_dir, "impressions"))


def booking_monthly_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest monthly retraining by evaluating each month's model on the following month."""
    return backtest_by_month(read_table(spark, data_dir, "impressions"))
