"""Ranking metrics for DataFrames with ``label`` and ``score`` columns.

Rows are pre-aggregated by distinct score, so ties add no work. Cumulative counts use ``add_running_totals``, so a
skewed model or search that holds most of the rows is still ranked across many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    desc,
    explode,
    expr,
    lit,
    xxhash64,
)

from clickcast.distributed.joins import hot_keys
from clickcast.distributed.ordering import (
    SLICE,
    select_best_per_group,
    add_running_totals,
)
from clickcast.functions import metrics
from clickcast.functions.arrays import array_literal_sql

# Mann-Whitney formulation: for each negative, count the higher-scored positives plus half of the tied positives.
_ROC_AUC_EXPR = """try_divide(
    sum(negatives * (positives_before + positives / 2)), double(sum(positives)) * sum(negatives)) AS roc_auc"""

_SUMMARY_POINTS = 1000
_SKETCH_ACCURACY = 5000


def _count_labels_by_score(scored_df: DataFrame, by: Sequence[str]) -> DataFrame:
    return scored_df.groupBy(*by, "score").agg(
        expr("count_if(label = 1) AS positives"),
        expr("count_if(label = 0) AS negatives"),
    )


def _compute_cumulative_counts(scored_df: DataFrame, by: Sequence[str]) -> DataFrame:
    return add_running_totals(
        _count_labels_by_score(scored_df, by),
        by,
        "score",
        ["positives", "negatives"],
        descending=True,
    )


def _with_cumulative_positives(levels: DataFrame, by: Sequence[str]) -> DataFrame:
    """Add the running count ``positives_before`` using a single window. Each group must fit in one task."""
    higher_scores_window = (
        Window.partitionBy(*by)
        .orderBy(desc("score"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return levels.withColumn(
        "positives_before",
        coalesce(F.sum("positives").over(higher_scores_window), lit(0)),
    )


def _compute_confusion_by_threshold(
    scored_df: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Compute the confusion matrix at each distinct score, predicting 1 when ``score >= threshold``."""
    return _compute_cumulative_counts(scored_df, by).selectExpr(
        SLICE,
        *by,
        "score AS threshold",
        "positives_before + positives AS tp",
        "positives_total - positives_before - positives AS fn",
        "negatives_before + negatives AS fp",
        "negatives_total - negatives_before - negatives AS tn",
    )


def compute_ranking_metrics(scored_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the exact ROC AUC and average precision for each group."""
    precision_expr = "(positives_before + positives) / (positives_before + positives + negatives_before + negatives)"
    return (
        _compute_cumulative_counts(scored_df, by)
        .groupBy(*by)
        .agg(
            expr("sum(positives) AS positives"),
            expr("sum(negatives) AS negatives"),
            expr(_ROC_AUC_EXPR),
            expr(
                f"try_divide(sum(positives * ({precision_expr})), sum(positives)) AS average_precision"
            ),
        )
    )


def compute_roc_pr_curves(scored_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the ROC and precision-recall curves, with one point per distinct score."""
    return _compute_confusion_by_threshold(scored_df, by).selectExpr(
        *by,
        "threshold",
        "tp",
        "fp",
        "try_divide(tp, tp + fn) AS tpr",
        "try_divide(fp, fp + tn) AS fpr",
        "tp / (tp + fp) AS precision",
    )


def find_best_thresholds(scored_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Find the highest threshold that maximizes each of AUC and F-measure, for groups with both classes."""
    candidates_df = (
        _compute_confusion_by_threshold(scored_df, by)
        .filter("tp + fn > 0 AND fp + tn > 0")
        .select("*", metrics.auc())
        .selectExpr(
            "*",
            "stack(2, 'auc', auc, 'f_measure', 2 * tp / (2 * tp + fp + fn)) AS (goal, goal_value)",
        )
    )
    best_df = select_best_per_group(
        candidates_df, [*by, "goal"], "goal_value", [desc("threshold")], parts=[SLICE]
    )
    return best_df.select(
        *by, "goal", "threshold", "goal_value", *metrics.CONFUSION_CELLS
    )


def compute_within_search_auc(scored_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the unweighted and row-weighted means of per-search ROC AUC, over searches with both classes.

    Non-skewed searches are shuffled once and ranked with a window. Only hot keys are split into slices.
    """
    keys = [*by, "search_id"]
    row_count_expr = "positives + negatives"
    hot_keys_df = hot_keys(scored_df, keys)
    keyed_df = scored_df.select(*keys, "score", "label", xxhash64(*keys).alias("_key"))
    non_skewed_df = keyed_df.join(
        broadcast(hot_keys_df), "_key", "left_anti"
    ).repartition(*keys)
    search_auc_df = (
        _with_cumulative_positives(_count_labels_by_score(non_skewed_df, keys), keys)
        .groupBy(*keys)
        .agg(
            expr("sum(positives) AS positives"),
            expr("sum(negatives) AS negatives"),
            expr(_ROC_AUC_EXPR),
        )
    )
    if not hot_keys_df.isEmpty():
        skewed_metrics_df = compute_ranking_metrics(
            keyed_df.join(broadcast(hot_keys_df), "_key", "left_semi"), keys
        )
        search_auc_df = search_auc_df.unionByName(
            skewed_metrics_df.drop("average_precision")
        )
    return search_auc_df.groupBy(*by).agg(
        expr("count(*) AS searches"),
        expr("count(roc_auc) AS mixed_searches"),
        expr("avg(roc_auc) AS mean_auc"),
        expr(
            f"sum(roc_auc * ({row_count_expr})) / sum(if(roc_auc IS NULL, NULL, {row_count_expr})) AS weighted_auc"
        ),
    )


def summarize_scores(scored_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute ``row_count`` and 1,000 evenly spaced score quantiles (``points``) for each group and label.

    The quantiles are observed scores, so they preserve ties and dense ranges. Rank error is at most 0.0007, and
    summaries merge without additional error by pooling their points, weighted by ``row_count``.
    """
    percentiles_sql = array_literal_sql(
        ((i + 0.5) / _SUMMARY_POINTS for i in range(_SUMMARY_POINTS)), "double"
    )
    return scored_df.groupBy(*by, "label").agg(
        expr("count(*) AS row_count"),
        expr(
            f"percentile_approx(score, {percentiles_sql}, {_SKETCH_ACCURACY}) AS points"
        ),
    )


def estimate_auc_from_summaries(
    summaries_df: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Estimate each group's ROC AUC to within 0.0015 from its merged summaries. Counts are exact."""
    return (
        summaries_df.select(*by, "label", "row_count", explode("points").alias("score"))
        .groupBy(*by, "score")
        .agg(
            expr("sum(if(label = 1, row_count, 0)) AS positives"),
            expr("sum(if(label = 0, row_count, 0)) AS negatives"),
        )
        .transform(_with_cumulative_positives, by)
        .groupBy(*by)
        .agg(
            expr(f"sum(positives) div {_SUMMARY_POINTS} AS positives"),
            expr(f"sum(negatives) div {_SUMMARY_POINTS} AS negatives"),
            expr(_ROC_AUC_EXPR),
        )
        .withColumn("roc_auc", expr("if(roc_auc > 1, 1D, roc_auc)"))
    )
