"""Performance metrics for served models, computed from the score log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from clickcast.operators import evaluation, ranking
from clickcast.plans.inputs import read_scores

_MODEL = ["model_name"]


def confusion_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's confusion matrix, error rate, precision, recall, F-measure and AUC from 0/1 predictions."""
    return evaluation.evaluate(read_scores(spark, data_dir), _MODEL)


def segment_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each model by destination, by week and by both to identify underperforming segments."""
    return evaluation.evaluate_segments(read_scores(spark, data_dir))


def score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model's mean score with the observed rate in ten calibration bins."""
    return evaluation.calibration(read_scores(spark, data_dir), _MODEL)


def paired_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the errors of each pair of models with McNemar's test on the impressions that both scored."""
    return evaluation.compare_models(read_scores(spark, data_dir))


def auc_bootstrap_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 95% bootstrap confidence interval for each model's AUC, to distinguish real differences from noise."""
    return evaluation.bootstrap_auc(read_scores(spark, data_dir), _MODEL)


def ranking_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's exact ROC AUC and average precision from its scores rather than its 0/1 predictions."""
    return ranking.compute_ranking_metrics(read_scores(spark, data_dir), _MODEL)


def roc_pr_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's full ROC and precision-recall curves."""
    return ranking.compute_roc_pr_curves(read_scores(spark, data_dir), _MODEL)


def best_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the thresholds that maximize each model's AUC and F-measure, since 0.5 works poorly on imbalanced classes."""
    return ranking.find_best_thresholds(read_scores(spark, data_dir), _MODEL)


def within_search_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's within-search AUC, which evaluates the ranking that a visitor sees."""
    return ranking.compute_within_search_auc(read_scores(spark, data_dir), _MODEL)


def approx_ranking_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each model's weekly and overall (null ``week_start``) ROC AUC from compact, mergeable summaries."""
    weekly_df = ranking.summarize_scores(
        read_scores(spark, data_dir), [*_MODEL, evaluation.week_start()]
    )
    weekly_and_overall_df = weekly_df.withColumn(
        "week_start", expr("explode(array(week_start, NULL))")
    )
    return ranking.estimate_auc_from_summaries(
        weekly_and_overall_df, [*_MODEL, "week_start"]
    )
