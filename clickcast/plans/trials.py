"""Model selection: on-demand hyperparameter searches and analysis of the trial log.

The training jobs use trees for clicks and logistic regression for bookings. The searches here swap that pairing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from clickcast.distributed.workspace import new_scratch_path, stage
from clickcast.functions.draws import assign_split
from clickcast.layouts import BOOKING, CLICK, Layout
from clickcast.models.learners import LogisticLearner, TreeLearner
from clickcast.models.linear import Scaler
from clickcast.models.tree_fit import TreeSettings
from clickcast.models.tuning import (
    LOGISTIC_SPACE,
    TREE_SPACE,
    build_grid_table,
    run_trials,
    build_trial_table,
)
from clickcast.operators import trial_history
from clickcast.plans.inputs import read_examples
from clickcast.sources.tables import read_table


def _read_train_validation_splits(
    spark: SparkSession, data_dir: str, layout: Layout
) -> tuple[DataFrame, DataFrame]:
    examples = read_examples(spark, data_dir, f"{layout.name}_train_lines")
    examples = stage(
        examples.select("line_id", "label", "features", assign_split().alias("split")),
        "examples",
    )
    return examples.filter("split = 'train'"), examples.filter("split = 'validation'")


def _run_booking_tree_trials(
    spark: SparkSession, data_dir: str, candidates: Sequence[TreeSettings]
) -> DataFrame:
    learner = TreeLearner(
        *_read_train_validation_splits(spark, data_dir, BOOKING),
        new_scratch_path(spark, "booking-trees"),
    )
    return build_trial_table(spark, TREE_SPACE, run_trials(learner, candidates)).drop(
        "seconds", "shared_seconds"
    )


def train_evaluate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the default tree on the booking training split and evaluate it on the validation split."""
    return _run_booking_tree_trials(spark, data_dir, [TREE_SPACE.default]).drop(
        "trial_no", "is_best"
    )


def grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a grid search over all 72 tree configurations on the booking data and flag the best trial."""
    return _run_booking_tree_trials(spark, data_dir, TREE_SPACE.grid)


def parameter_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report a logistic click model's AUC while varying iterations, step size and batch fraction one at a time."""
    train, validation = _read_train_validation_splits(spark, data_dir, CLICK)
    trials = run_trials(
        LogisticLearner(train, validation, Scaler.fit(train, CLICK.width)),
        LOGISTIC_SPACE.swept,
    )
    return LOGISTIC_SPACE.name_sweeps(
        build_trial_table(spark, LOGISTIC_SPACE, trials)
    ).drop("seconds", "shared_seconds")


def best_trial_per_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best trial for each logged run and learner."""
    return trial_history.select_best_trials(
        read_table(spark, data_dir, "trial_log"), ["run_id", "learner"]
    )


def best_trial(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best trial for each learner across all logged runs."""
    return trial_history.select_best_trials(
        read_table(spark, data_dir, "trial_log"), ["learner"]
    )


def grid_point_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each grid point across all logged runs to compare model quality with training cost."""
    return trial_history.summarize_settings(read_table(spark, data_dir, "trial_log"))


def pending_grid_trials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trials still pending in interrupted or partially failed grid searches."""
    return trial_history.find_pending_trials(
        read_table(spark, data_dir, "trial_log"), build_grid_table(spark)
    )
