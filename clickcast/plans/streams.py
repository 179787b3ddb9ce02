"""Streaming jobs, each run until all available input has been processed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from clickcast.distributed.workspace import new_scratch_path
from clickcast.layouts import BOOKING, CLICK
from clickcast.plans.inputs import read_booking_model, read_click_tree
from clickcast.sources.tables import read_table_stream
from clickcast.streaming.history import LateLabelJoin, PropertyRates
from clickcast.streaming.ingest import LineIngest
from clickcast.streaming.monitors import DailyConfusionMonitor, ScalerDriftMonitor
from clickcast.streaming.online import OnlineLogisticRegression
from clickcast.streaming.scoring import TreeScoring


def stream_extract_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Route incoming booking lines to the example or reject table, and aggregate both by file and status."""
    job = LineIngest(spark, output or new_scratch_path(spark, "ingest"), BOOKING)
    return (
        job.catch_up(read_table_stream(spark, data_dir, "booking_train_lines"))
        .groupBy("file_name", "status")
        .agg(
            expr("count(*) AS line_count"),
            expr("sum(booked) AS booking_count"),
            expr("sum(if(status = 'valid', nvl(price, 0), NULL)) AS price_sum"),
        )
    )


def stream_click_scoring(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Score incoming click lines with the latest saved tree."""
    job = TreeScoring(
        spark,
        output or new_scratch_path(spark, "click-stream"),
        CLICK,
        read_click_tree(spark, data_dir),
    )
    return job.catch_up(read_table_stream(spark, data_dir, "click_score_lines"))


def stream_daily_confusion(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally update each served model's daily confusion matrix, error rate and AUC."""
    job = DailyConfusionMonitor(
        spark, output or new_scratch_path(spark, "daily-confusion")
    )
    return job.catch_up(read_table_stream(spark, data_dir, "score_log"))


def stream_scaler_drift(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Monitor incoming booking lines for feature drift relative to the latest saved scaler."""
    scaler = read_booking_model(spark, data_dir).scaler
    job = ScalerDriftMonitor(
        spark, output or new_scratch_path(spark, "scaler-drift"), BOOKING, scaler
    )
    return job.catch_up(read_table_stream(spark, data_dir, "booking_score_lines"))


def stream_property_rates(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain running click and booking rates per property from an impression stream that contains duplicates."""
    job = PropertyRates(spark, output or new_scratch_path(spark, "property-rates"))
    return job.catch_up(read_table_stream(spark, data_dir, "impressions"))


def stream_late_label_join(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Join served scores with their labels when the labels arrive within one week."""
    job = LateLabelJoin(spark, output or new_scratch_path(spark, "late-labels"))
    return job.catch_up(
        read_table_stream(spark, data_dir, "score_log"),
        read_table_stream(spark, data_dir, "label_updates"),
    )


def stream_online_logreg(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update the latest booking model online, with one gradient step per day of ingested lines."""
    job = OnlineLogisticRegression(
        spark,
        output or new_scratch_path(spark, "online"),
        BOOKING,
        read_booking_model(spark, data_dir),
    )
    return job.catch_up(read_table_stream(spark, data_dir, "booking_train_lines"))
