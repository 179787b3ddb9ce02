"""Analyze the log of past hyperparameter tuning runs.

A *trial* is identified by its run, learner and grid position. It may have several attempts, and its *result* is
the latest successful one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    coalesce,
    col,
    count,
    expr,
    lit,
    max_by,
    min_by,
    struct,
)

from clickcast.distributed.joins import lookup_join
from clickcast.distributed.workspace import materialize

SETTING_COLUMNS = (
    "impurity",
    "max_depth",
    "max_bins",
    "num_iterations",
    "step_size",
    "batch_fraction",
)

_RUN_KEYS = ["run_id", "learner"]
_TRIAL_KEYS = [*_RUN_KEYS, "trial_no"]


def _succeeded() -> Column:
    return col("auc").between(0, 1)


def get_trial_results(attempts_df: DataFrame) -> DataFrame:
    """Return the latest successful attempt for each trial that has one."""
    latest_attempt = max_by(
        struct("auc", "duration_s", *SETTING_COLUMNS),
        struct("finished_at", "attempt_id"),
    )
    return (
        attempts_df.filter(_succeeded())
        .groupBy(*_TRIAL_KEYS)
        .agg(latest_attempt.alias("result"))
        .select(*_TRIAL_KEYS, "result.*")
    )


def select_best_trials(attempts_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Select the result with the highest AUC in each group, breaking ties by earliest run and then trial."""
    tiebreak_cols = [name for name in _TRIAL_KEYS if name not in by]
    best_trial = min_by(
        struct(*tiebreak_cols, "auc", *SETTING_COLUMNS),
        struct(-F.abs("auc"), *tiebreak_cols),
    )
    return (
        get_trial_results(attempts_df)
        .groupBy(*by)
        .agg(best_trial.alias("best"), count("*").alias("trial_count"))
        .select(*by, "best.*", "trial_count")
    )


def summarize_settings(attempts_df: DataFrame) -> DataFrame:
    """Compute mean AUC, best-in-run count, mean regret and mean duration for each hyperparameter combination."""
    results_df = materialize(get_trial_results(attempts_df))
    best_auc_df = results_df.groupBy(*_RUN_KEYS).agg(F.max("auc").alias("best_auc"))
    return (
        lookup_join(results_df, best_auc_df, _RUN_KEYS)
        .groupBy("learner", *SETTING_COLUMNS)
        .agg(
            expr("count(*) AS trial_count"),
            expr("avg(auc) AS mean_auc"),
            expr("count_if(auc = best_auc) AS top_count"),
            expr("avg(best_auc - auc) AS mean_regret"),
            expr(
                "avg(if(abs(duration_s) < double('inf'), duration_s, NULL)) AS mean_duration_s"
            ),
        )
    )


def find_pending_trials(attempts_df: DataFrame, grids_df: DataFrame) -> DataFrame:
    """Return the grid points that each logged run has not completed, with their failed attempt counts.

    ``grids_df`` lists the configured ``learner``, ``trial_no`` and hyperparameters. It does not grow with the log,
    so it is safe to broadcast.
    """
    trial_status_df = (
        attempts_df.select(*_TRIAL_KEYS, "attempt_id", _succeeded().alias("succeeded"))
        .distinct()
        .groupBy(*_TRIAL_KEYS)
        .agg(count("*").alias("attempts"), bool_or("succeeded").alias("succeeded"))
    )
    expected_trials_df = (
        attempts_df.select(*_RUN_KEYS).distinct().join(broadcast(grids_df), "learner")
    )
    return (
        expected_trials_df.join(trial_status_df, _TRIAL_KEYS, "left")
        .filter("succeeded IS NOT TRUE")
        .select(
            *_TRIAL_KEYS,
            *SETTING_COLUMNS,
            coalesce("attempts", lit(0)).alias("failed_attempts"),
        )
    )
