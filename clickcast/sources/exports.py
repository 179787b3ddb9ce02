"""CSV exports of a scoring run for downstream tools. Every file includes a header row."""

from __future__ import annotations

from pyspark.sql import SparkSession

from clickcast.sources.store import SnapshotTable


def predictions_csv(spark: SparkSession, output: str) -> SnapshotTable:
    """Return the predictions table, with one row per scored line. ``seq_no`` and part file names follow input order."""
    schema = "seq_no bigint, line_id bigint, prediction double"
    return SnapshotTable(spark, f"{output}/predictions", schema, file_format="csv")


def metrics_csv(spark: SparkSession, output: str) -> SnapshotTable:
    """Return the single-row metrics table containing the error rate and confusion matrix."""
    schema = "error double, TP bigint, FN bigint, FP bigint, TN bigint"
    return SnapshotTable(spark, f"{output}/metrics", schema, file_format="csv")
