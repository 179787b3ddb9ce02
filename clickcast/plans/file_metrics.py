"""Per-file metrics for the latest tree model on the click scoring data, used to identify bad input files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickcast.functions import metrics
from clickcast.operators.evaluation import compute_confusion_matrix
from clickcast.plans.saved_models import score_label_align


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count true and false positives and negatives per file."""
    return compute_confusion_matrix(score_label_align(spark, data_dir), ["file_name"])


def correct_wrong_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count correct and incorrect predictions per file."""
    return confusion_matrix(spark, data_dir).select(
        "file_name", metrics.correct(), metrics.wrong()
    )


def error_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of incorrect predictions per file."""
    return confusion_matrix(spark, data_dir).select("file_name", metrics.error_rate())


def precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision (the fraction of predicted clicks that were actual clicks) per file."""
    return confusion_matrix(spark, data_dir).select("file_name", metrics.precision())


def recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute recall (the fraction of actual clicks that were predicted) per file."""
    return confusion_matrix(spark, data_dir).select("file_name", metrics.recall())


def f_measure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the F1 score (the harmonic mean of precision and recall) per file."""
    return confusion_matrix(spark, data_dir).select("file_name", metrics.f_measure())


def auc_roc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ROC AUC of the binary predictions per file."""
    return confusion_matrix(spark, data_dir).select("file_name", metrics.auc())
