"""Daily monitors implemented as streaming aggregations.

No watermark is set, because a row must count toward its own day no matter how late it arrives. The state is one small
row per day and model or feature, so it grows with the number of days rather than with data volume.
"""

from __future__ import annotations

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count_if, to_date

from clickcast.functions import metrics
from clickcast.functions.arrays import array_literal_sql
from clickcast.layouts import Layout
from clickcast.models.linear import Scaler
from clickcast.operators.evaluation import compute_confusion_matrix, filter_valid_scores
from clickcast.operators.feature_stats import (
    explode_imputed_features,
    moment_aggregates,
)
from clickcast.operators.lines import valid_examples
from clickcast.sources.store import KeyedTable
from clickcast.streaming.base import AggregateJob

_CONFUSION_SCHEMA = f"model_name string, score_date date, {metrics.CONFUSION_SCHEMA}, error_rate double, auc double"
_DRIFT_SCHEMA = """
    landed_date date, feature_no int, line_count bigint, missing_count bigint, scaled_mean double,
    scaled_deviation double"""


class DailyConfusionMonitor(AggregateJob):
    """Maintains the daily confusion matrix, error rate and AUC of each served model in ``metrics``."""

    def __init__(self, spark: SparkSession, output: str):
        table = KeyedTable(
            spark, f"{output}/metrics", _CONFUSION_SCHEMA, ["model_name", "score_date"]
        )
        super().__init__(spark, output, table)

    def _aggregate(self, score_log_df: DataFrame) -> DataFrame:
        daily_df = compute_confusion_matrix(
            filter_valid_scores(score_log_df),
            ["model_name", to_date("scored_at").alias("score_date")],
        )
        return daily_df.select("*", metrics.error_rate(), metrics.auc())


class ScalerDriftMonitor(AggregateJob):
    """Maintains the daily mean and standard deviation of each scaled feature in ``statistics``.

    Without drift, these should stay close to 0 and 1 respectively.
    """

    def __init__(
        self, spark: SparkSession, output: str, layout: Layout, scaler: Scaler
    ):
        table = KeyedTable(
            spark, f"{output}/statistics", _DRIFT_SCHEMA, ["landed_date", "feature_no"]
        )
        super().__init__(spark, output, table)
        self._layout = layout
        self._scaler = Scaler.from_dict(self._as_at_first_start(asdict(scaler)))

    def _aggregate(self, lines_df: DataFrame) -> DataFrame:
        raw_stats_df = (
            explode_imputed_features(
                valid_examples(lines_df, self._layout),
                to_date("landed_at").alias("landed_date"),
            )
            .groupBy("landed_date", "feature_no")
            .agg(*moment_aggregates(), count_if("is_missing").alias("missing_count"))
        )
        # Scaling is linear, so apply it to the daily moments instead of to every value.
        center_expr = (
            f"get({array_literal_sql(self._scaler.center, 'double')}, feature_no)"
        )
        spread_expr = (
            f"get({array_literal_sql(self._scaler.spread, 'double')}, feature_no)"
        )
        return raw_stats_df.selectExpr(
            "*",
            f"nvl(try_divide(mean - {center_expr}, {spread_expr}), 0) AS scaled_mean",
            f"nvl(try_divide(deviation, {spread_expr}), 0) AS scaled_deviation",
        )
