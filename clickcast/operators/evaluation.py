"""Binary classification evaluation for DataFrames with ``label`` and ``prediction`` columns."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    desc_nulls_last,
    expr,
    lit,
    pandas_udf,
    row_number,
    shiftrightunsigned,
    sort_array,
    struct,
    to_date,
    trunc,
    try_divide,
    xxhash64,
)

from clickcast.distributed.frames import union_tagged
from clickcast.functions import metrics
from clickcast.functions.draws import DEFAULT_SEED

DECISION_THRESHOLD = 0.5


def served_prediction() -> Column:
    return (col("score") > DECISION_THRESHOLD).cast("double")


def has_valid_score() -> Column:
    """Check that a logged score is in [0, 1]. Spark orders NaN above every number, so NaN also fails the check."""
    return col("score").between(0, 1)


def filter_valid_scores(score_log: DataFrame) -> DataFrame:
    """Keep rows with a valid score and a known outcome, and add ``label`` and ``prediction``."""
    return score_log.where(
        has_valid_score() & metrics.is_known_label("outcome")
    ).withColumns({"label": col("outcome"), "prediction": served_prediction()})


def week_start() -> Column:
    """Return the Monday of the week in which a row was scored."""
    return trunc(to_date("scored_at"), "week").alias("week_start")


def compute_confusion_matrix(
    predictions: DataFrame, by: Sequence[Column | str] = ()
) -> DataFrame:
    """Count ``tp``, ``fn``, ``fp`` and ``tn`` for each group."""
    return predictions.groupBy(*by).agg(*metrics.confusion_counts())


def evaluate(predictions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the confusion matrix and its derived metrics for each group."""
    return compute_confusion_matrix(predictions, by).select(
        "*",
        metrics.correct(),
        metrics.wrong(),
        metrics.error_rate(),
        metrics.precision(),
        metrics.recall(),
        metrics.f_measure(),
        metrics.auc(),
    )


def rank_models(learners: Mapping[str, tuple[DataFrame, DataFrame]]) -> DataFrame:
    """Rank each learner's models by AUC, breaking ties by lowest ``model_id``.

    ``learners`` maps each learner name to its saved models and their predictions. Models with no predictions are
    still included.
    """
    matrices = {
        learner: models.select("model_id")
        .distinct()
        .join(compute_confusion_matrix(predictions, ["model_id"]), "model_id", "left")
        for learner, (models, predictions) in learners.items()
    }
    rank_window = Window.partitionBy("learner").orderBy(
        desc_nulls_last("auc"), "model_id"
    )
    return (
        union_tagged("learner", matrices)
        .fillna(0, list(metrics.CONFUSION_CELLS))
        .select("*", metrics.error_rate(), metrics.auc())
        .withColumn("rank_no", row_number().over(rank_window))
    )


def evaluate_segments(predictions: DataFrame) -> DataFrame:
    """Compute each model's confusion matrix by destination and week, with rollups by destination and by week."""
    keys = ["model_name", "destination_id", "week_start"]
    grain_sql = """CASE WHEN grouping(week_start) = 1 THEN 'destination'
                    WHEN grouping(destination_id) = 1 THEN 'week' ELSE 'both' END"""
    return (
        compute_confusion_matrix(
            predictions, ["model_name", "destination_id", week_start()]
        )
        .groupingSets(
            [["model_name", "destination_id"], ["model_name", "week_start"], keys],
            *keys,
        )
        .agg(
            expr(f"{grain_sql} AS grain"),
            *[F.sum(cell).alias(cell) for cell in metrics.CONFUSION_CELLS],
        )
        .select(
            "model_name",
            "grain",
            *keys[1:],
            *metrics.CONFUSION_CELLS,
            metrics.error_rate(),
            metrics.auc(),
        )
    )


def calibration(
    predictions: DataFrame, by: Sequence[str], num_bins: int = 10
) -> DataFrame:
    """Compute the mean score, observed positive rate, Brier score and lift for equal-width score bins."""
    group_window = Window.partitionBy(*by)
    overall_rate = F.sum("positives").over(group_window) / F.sum("row_count").over(
        group_window
    )
    return (
        predictions.groupBy(
            *by, expr(f"least(int(score * {num_bins}D), {num_bins - 1}) AS band")
        )
        .agg(
            expr("count(*) AS row_count"),
            expr("avg(score) AS mean_score"),
            expr("avg(label) AS observed_rate"),
            expr("avg((score - label) * (score - label)) AS brier"),
            expr("count_if(label = 1) AS positives"),
        )
        .withColumn("lift", try_divide("observed_rate", overall_rate))
        .drop("positives")
    )


def compare_models(predictions: DataFrame) -> DataFrame:
    """Compute McNemar's contingency table and statistic for each pair of models, over the impressions both scored.

    Only a model's latest score for each impression is used. Impressions are counted by their pattern of correct and
    incorrect models, and pairs are generated from the few distinct patterns to avoid a self-join of the log.
    """
    is_correct = (col("prediction") == col("label")).alias("is_right")
    pattern_counts = (
        predictions.groupBy("impression_id", "model_name")
        .agg(
            F.max(struct("scored_at", "score_id", is_correct))["is_right"].alias(
                "is_right"
            )
        )
        .groupBy("impression_id")
        .agg(
            sort_array(collect_list(struct("model_name", "is_right"))).alias("verdicts")
        )
        .where("size(verdicts) > 1")
        .groupBy("verdicts")
        .agg(count("*").alias("impressions"))
    )
    cell_conditions = {
        "both_right": "a.is_right AND b.is_right",
        "only_a_right": "a.is_right AND NOT b.is_right",
        "only_b_right": "NOT a.is_right AND b.is_right",
        "both_wrong": "NOT a.is_right AND NOT b.is_right",
    }
    return (
        pattern_counts.selectExpr("*", "posexplode(verdicts) AS (place, a)")
        .selectExpr(
            "impressions",
            "a",
            "explode(slice(verdicts, place + 2, size(verdicts))) AS b",
        )
        .groupBy(expr("a.model_name AS model_a"), expr("b.model_name AS model_b"))
        .agg(
            *[
                expr(f"sum(if({condition}, impressions, 0)) AS {name}")
                for name, condition in cell_conditions.items()
            ]
        )
        .selectExpr(
            "*",
            "try_divide(pow(only_a_right - only_b_right, 2), only_a_right + only_b_right) AS chi_square",
        )
    )


def bootstrap_auc(
    predictions: DataFrame,
    by: Sequence[str],
    num_resamples: int = 4000,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Compute a 95% bootstrap confidence interval for the AUC of each group that contains both classes.

    A resample's AUC depends only on its confusion matrix, and sampling n rows with replacement gives multinomial
    counts for the four cells. Rows are therefore aggregated once and the resamples are drawn from the counts.
    """

    @pandas_udf("array<double>")
    def auc_interval_udf(
        batches: Iterator[tuple[pd.Series, pd.Series]],
    ) -> Iterator[pd.Series]:
        def compute_interval(counts: np.ndarray, group_hash: int) -> np.ndarray:
            rng = np.random.default_rng([seed, group_hash])
            tp, fn, fp, tn = rng.multinomial(
                counts.sum(), counts / counts.sum(), num_resamples
            ).T
            with np.errstate(invalid="ignore"):
                return np.nanpercentile(
                    (tp / (tp + fn) + tn / (tn + fp)) / 2, [2.5, 97.5]
                )

        for matrices, hashes in batches:
            yield pd.Series(list(map(compute_interval, matrices, hashes)), dtype=object)

    group_hash = shiftrightunsigned(xxhash64(lit("bootstrap"), *by), 1)
    return (
        compute_confusion_matrix(predictions, by)
        .where("tp + fn > 0 AND fp + tn > 0")
        .select(
            "*",
            metrics.auc(),
            auc_interval_udf(array(*metrics.CONFUSION_CELLS), group_hash).alias(
                "bounds"
            ),
        )
        .selectExpr(
            *by,
            "tp + fn AS positives",
            "fp + tn AS negatives",
            "auc",
            "bounds[0] AS auc_low",
            "bounds[1] AS auc_high",
        )
    )
