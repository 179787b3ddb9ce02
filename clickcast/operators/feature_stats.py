"""Feature vector statistics. Each uses map-side aggregation and shuffles only a few rows per feature."""

from __future__ import annotations

import statistics
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    broadcast,
    col,
    expr,
    isnan,
    lit,
    nanvl,
    percentile_approx,
)

from clickcast.distributed.frames import create_local_df
from clickcast.distributed.workspace import materialize
from clickcast.functions.arrays import array_of, explode_features, array_literal_sql

# Approximate quantiles have a relative rank error of at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 2000
_ORIGIN_SAMPLE_ROWS = 15


def moments(examples: DataFrame) -> DataFrame:
    """Compute the ``moment_aggregates`` for each feature.

    Values are centered on the median of the first few examples to avoid losing precision when they share a large
    offset. The choice of origin does not change the statistics.
    """
    sample_features = [
        row.features for row in examples.select("features").take(_ORIGIN_SAMPLE_ROWS)
    ]
    origin = [
        statistics.median_low(values) for values in zip(*sample_features, strict=True)
    ] or [0.0]
    values = examples.select(explode_features())
    return values.groupBy("feature_no").agg(
        *moment_aggregates(f"get({array_literal_sql(origin, 'double')}, feature_no)")
    )


def compute_moments_by_group(examples: DataFrame, group_column: str) -> DataFrame:
    """Compute the ``moment_aggregates`` for each feature within each group."""
    return (
        examples.select(group_column, explode_features())
        .groupBy(group_column, "feature_no")
        .agg(*moment_aggregates())
    )


def moment_aggregates(origin_sql: str = "0") -> list[Column]:
    """Return the ``line_count``, ``mean``, ``deviation``, ``lowest`` and ``highest`` aggregates over ``value``.

    ``deviation`` is the sample standard deviation (divisor n-1), and is exactly 0 if all values are equal.
    """
    return [
        expr("count(*) AS line_count"),
        expr(
            f"if(min(value) = max(value), min(value), {origin_sql} + avg(value - {origin_sql})) AS mean"
        ),
        expr(
            f"if(min(value) = max(value), 0D, stddev_samp(value - {origin_sql})) AS deviation"
        ),
        expr("min(value) AS lowest"),
        expr("max(value) AS highest"),
    ]


def explode_imputed_features(
    examples: DataFrame, *extra_columns: Column | str
) -> DataFrame:
    """Return one row per example and feature, with ``value`` (0 where missing) and ``is_missing``."""
    return examples.select(*extra_columns, explode_features("readings")).withColumns(
        {"is_missing": isnan("value"), "value": nanvl("value", lit(0.0))}
    )


def compute_feature_drift(train_df: DataFrame, scoring_df: DataFrame) -> DataFrame:
    """Compare each feature's mean, missing rate and range between the training and scoring data."""
    missing_rate = expr("avg(int(is_missing))")
    train_stats = (
        explode_imputed_features(train_df)
        .groupBy("feature_no")
        .agg(*moment_aggregates(), missing_rate.alias("train_missing"))
    )
    return (
        explode_imputed_features(scoring_df)
        .join(broadcast(materialize(train_stats)), "feature_no")
        .groupBy("feature_no")
        .agg(
            expr("first(mean) AS train_mean"),
            expr("avg(value) AS score_mean"),
            expr(
                "try_divide(avg(value) - first(mean), first(deviation)) AS mean_shift"
            ),
            expr("first(train_missing) AS train_missing"),
            missing_rate.alias("score_missing"),
            expr("count_if(value < lowest OR value > highest) AS out_of_range"),
        )
    )


def compute_correlations(examples: DataFrame, num_features: int) -> DataFrame:
    """Compute pairwise Pearson correlations, null if a variable is constant. The label has index ``num_features``."""
    variable_indices = range(num_features + 1)
    matrix_rows = (
        examples.select(array_append("features", col("label")).alias("variables"))
        .select("variables", explode_features("variables"))
        .groupBy("feature_no")
        .agg(
            expr("count(*) AS line_count"),
            expr("min(value) < max(value) AS varies"),
            array_of(
                f"covar_pop(value, get(variables, {index}))"
                for index in variable_indices
            ).alias("covariances"),
        )
        .collect()
    )
    covariance = {row.feature_no: row.covariances for row in matrix_rows if row.varies}
    line_count = matrix_rows[0].line_count if matrix_rows else 0

    def compute_pearson(left: int, right: int) -> float | None:
        if left not in covariance or right not in covariance:
            return None
        scale = covariance[left][left] ** 0.5 * covariance[right][right] ** 0.5
        return covariance[left][right] / scale if 0 < scale < float("inf") else None

    return create_local_df(
        examples.sparkSession,
        [
            (left, right, line_count, compute_pearson(left, right))
            for left, right in combinations(variable_indices, 2)
        ],
        "left_no int, right_no int, line_count bigint, correlation double",
    )


def compute_quantile_bins(examples: DataFrame, num_bins: int) -> DataFrame:
    """Bin each feature at approximate quantiles, with exact cumulative counts and click rates at each threshold."""
    quantiles = [cut_no / num_bins for cut_no in range(1, num_bins)]
    values = examples.select("label", explode_features())
    feature_quantiles = materialize(
        values.groupBy("feature_no").agg(
            percentile_approx("value", quantiles, _QUANTILE_ACCURACY).alias("cuts")
        )
    )
    bin_number_sql = " + ".join(
        ["1", *[f"int(value > get(cuts, {index}))" for index in range(num_bins - 1)]]
    )
    bin_counts = (
        values.join(broadcast(feature_quantiles), "feature_no")
        .groupBy("feature_no", expr(f"{bin_number_sql} AS cut_no"))
        .agg(expr("count(*) AS lines"), expr("count_if(label = 1) AS clicks"))
    )
    thresholds = feature_quantiles.selectExpr(
        "feature_no", "posexplode(cuts) AS (place, threshold)"
    ).selectExpr("feature_no", "place + 1 AS cut_no", "threshold")
    feature_window = Window.partitionBy("feature_no")
    cumulative_window = feature_window.orderBy("cut_no")
    return (
        thresholds.join(bin_counts, ["feature_no", "cut_no"], "full")
        .select(
            "feature_no",
            "cut_no",
            F.sum("lines").over(feature_window).alias("line_count"),
            "threshold",
            F.sum("lines").over(cumulative_window).alias("left_lines"),
            (
                F.sum("clicks").over(cumulative_window)
                / F.sum("lines").over(cumulative_window)
            ).alias("left_click_rate"),
        )
        .filter(col("cut_no") < num_bins)
    )
