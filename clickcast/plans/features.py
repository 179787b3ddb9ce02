"""Feature statistics and scaling, plus features and labels derived from the impression log."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from clickcast.distributed.frames import run_concurrently, union_tagged
from clickcast.distributed.workspace import materialize, new_scratch_path
from clickcast.functions.arrays import feature_name, array_to_columns
from clickcast.jobs.labels import LabelStore
from clickcast.layouts import BOOKING, CLICK
from clickcast.models.linear import Scaler
from clickcast.models.tree_fit import TreeSettings
from clickcast.operators.categories import estimate_distinct
from clickcast.operators.feature_stats import (
    compute_correlations,
    compute_feature_drift,
    moments,
    compute_quantile_bins,
)
from clickcast.operators.impressions import (
    compute_base_rates,
    deduplicate_with_click_history,
    with_click_history,
)
from clickcast.operators.lines import INPUT_ORDER
from clickcast.plans.inputs import read_examples
from clickcast.sources.tables import read_table


def feature_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and sample standard deviation of each booking feature, as used by the scaler."""
    return moments(read_examples(spark, data_dir, "booking_train_lines")).select(
        "feature_no",
        feature_name(BOOKING.features).alias("feature_name"),
        "line_count",
        "mean",
        "deviation",
    )


def _read_scaled_examples(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    scaler = Scaler.fit(
        read_examples(spark, data_dir, "booking_train_lines"), BOOKING.width
    )
    return read_examples(spark, data_dir, table).withColumn("scaled", scaler.scaled())


def standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize the booking scoring data using statistics from the training data only."""
    scaled_df = _read_scaled_examples(spark, data_dir, "booking_score_lines")
    return scaled_df.select("line_id", *array_to_columns("scaled", BOOKING.features))


def label_feature_align(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each booking training label with its standardized features. They share a row, so no join is needed."""
    scaled_df = _read_scaled_examples(spark, data_dir, "booking_train_lines")
    return scaled_df.select(
        "line_id", "label", *array_to_columns("scaled", BOOKING.features)
    )


def first_n(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the raw and scaled values of the first booking training example, one row per feature."""
    first_example_df = (
        _read_scaled_examples(spark, data_dir, "booking_train_lines")
        .orderBy(*INPUT_ORDER)
        .limit(1)
    )
    return first_example_df.selectExpr(
        "line_id", "scaled", "posexplode(features) AS (feature_no, raw_value)"
    ).selectExpr(
        "line_id", "feature_no", "raw_value", "scaled[feature_no] AS scaled_value"
    )


def feature_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report feature drift between training and scoring data, to check whether a model and its scaler still apply."""

    def compute_layout_drift(layout: str) -> DataFrame:
        return compute_feature_drift(
            *[
                read_examples(spark, data_dir, f"{layout}_{dataset}_lines")
                for dataset in ("train", "score")
            ]
        )

    layouts = [CLICK.name, BOOKING.name]
    report_dfs = run_concurrently(
        spark, [partial(compute_layout_drift, layout) for layout in layouts]
    )
    return union_tagged("layout", dict(zip(layouts, report_dfs, strict=True)))


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of the booking features and label, to detect redundancy and label leakage."""
    return compute_correlations(
        read_examples(spark, data_dir, "booking_train_lines"), BOOKING.width
    )


def approx_feature_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quantile bins and cumulative click rates per click feature, using the default tree's ``max_bins``."""
    return compute_quantile_bins(
        read_examples(spark, data_dir, "click_train_lines"), TreeSettings().max_bins
    )


def approx_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of the categorical impression columns, to size dictionaries before building them."""
    categorical_cols = ["search_id", "destination_id", "property_id", "channel"]
    return estimate_distinct(
        read_table(spark, data_dir, "impressions"), categorical_cols, by="site"
    )


def click_booking_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute baseline click and booking rates: overall, by site, and by destination within site."""
    return compute_base_rates(read_table(spark, data_dir, "impressions"))


def click_rate_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each impression's historical property and destination click rates from days before its search date."""
    impressions_df = read_table(spark, data_dir, "impressions")
    deduplicated_df = materialize(
        deduplicate_with_click_history(impressions_df, "property", "destination_id")
    )
    return with_click_history(deduplicated_df, ["destination"]).select(
        "impression_id",
        "property_shown",
        "property_click_rate",
        "destination_shown",
        "destination_click_rate",
    )


def late_label_merge(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge late-arriving clicks, bookings and cancellations into a persisted table of final labels."""
    store = LabelStore(spark, output or new_scratch_path(spark, "labels"))
    return store.merge(
        read_table(spark, data_dir, "impressions"),
        read_table(spark, data_dir, "label_updates"),
    )
