"""Batch scoring and evaluation of saved models on examples and the impression log."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import replace
from typing import Protocol

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, desc, expr, row_number, struct

from clickcast.distributed.frames import create_local_df
from clickcast.distributed.joins import lookup_join
from clickcast.distributed.workspace import materialize
from clickcast.functions import metrics
from clickcast.functions.arrays import array_of
from clickcast.layouts import CLICK_FEATURES
from clickcast.models.forest import Forest
from clickcast.models.linear import LinearModel, Scaler, score_by_id, score_with_models
from clickcast.operators.impressions import (
    deduplicate_impressions,
    feature_vector,
    search_month,
)


class Model(Protocol):
    """Scoring interface for a ``LinearModel`` or a single-tree ``Forest``."""

    def accepts(self, width: int) -> bool:
        """Return whether the model can score feature vectors of length ``width``."""

    def score(self, examples: DataFrame) -> DataFrame:
        """Add ``probability`` and ``prediction`` columns to rows with raw ``features``."""


def _weighted_confusion(prediction_col: str) -> list[Column]:
    """Build confusion matrix aggregates, weighting each row by its ``count`` column."""
    return [
        expr(
            f"sum(if(label = {label} AND {prediction_col} = {predicted}, count, 0)) AS {cell}"
        )
        for cell, (label, predicted) in metrics.CONFUSION_CELLS.items()
    ]


def evaluate_missing_feature_impact(
    model: Model, examples: DataFrame, width: int
) -> DataFrame:
    """Treat each feature in turn as missing (0) and report the number of changed predictions and the resulting AUC."""
    masked_features = array_of(
        f"if(feature_no = {i}, 0D, get(features, {i}))" for i in range(width)
    )
    masked_examples = (
        model.score(examples)
        .selectExpr(
            "label",
            "prediction AS base",
            "features",
            f"explode(sequence(0, {width - 1})) AS feature_no",
        )
        .withColumn("features", masked_features)
    )
    prediction_counts = (
        model.score(masked_examples)
        .groupBy("feature_no", "label", "base", "prediction")
        .count()
    )
    feature_indices = create_local_df(
        examples.sparkSession, [(i,) for i in range(width)], "feature_no int"
    )
    return (
        feature_indices.join(prediction_counts, "feature_no", "left")
        .groupBy("feature_no")
        .agg(
            expr("sum(if(base != prediction, count, 0)) AS changed_lines"),
            struct(*_weighted_confusion("base")).alias("before"),
            *_weighted_confusion("prediction"),
        )
        .select("feature_no", "changed_lines", "before.*", metrics.auc("missing_auc"))
        .select("feature_no", "changed_lines", metrics.auc("base_auc"), "missing_auc")
    )


def audit_scaling(models: Mapping[int, LinearModel], examples: DataFrame) -> DataFrame:
    """Compute each model's confusion matrix with and without scaling, and count the predictions that differ."""
    unscaled_models = {
        key: replace(model, scaler=Scaler.identity(model.width))
        for key, model in models.items()
    }
    scored = score_with_models(examples, models).selectExpr(
        "model_id", "label", "features", "prediction AS scaled"
    )
    prediction_counts = (
        score_by_id(scored, unscaled_models)
        .groupBy("model_id", "label", "scaled", col("prediction").alias("raw"))
        .count()
    )
    model_ids = create_local_df(
        examples.sparkSession, [(model_id,) for model_id in models], "model_id bigint"
    )
    return (
        model_ids.join(prediction_counts, "model_id", "left")
        .selectExpr(
            "*", "stack(2, 'scaled', scaled, 'raw', raw) AS (scaling, prediction)"
        )
        .groupBy("model_id", "scaling")
        .agg(
            *_weighted_confusion("prediction"),
            expr("sum(if(scaled != raw, count, 0)) AS differing_lines"),
        )
        .select(
            "model_id",
            "scaling",
            *metrics.CONFUSION_CELLS,
            metrics.error_rate(),
            "differing_lines",
        )
    )


def _score_clicks_and_bookings(
    impressions: DataFrame, tree: Forest, booking_model: LinearModel, clicked_sql: str
) -> DataFrame:
    """Add ``click_prob``, ``click_prediction``, ``booking_prob`` and ``booking_prediction`` columns."""
    examples = impressions.withColumn(
        "features", feature_vector([*CLICK_FEATURES, clicked_sql])
    )
    scored = tree.score(examples).withColumnsRenamed(
        {"probability": "click_prob", "prediction": "click_prediction"}
    )
    return booking_model.score(scored).withColumnsRenamed(
        {"probability": "booking_prob", "prediction": "booking_prediction"}
    )


def compute_predicted_rates(
    impressions: DataFrame, tree: Forest, booking_model: LinearModel
) -> DataFrame:
    """Compute predicted and observed rates by destination and month, scoring first to avoid shuffling features."""
    scored = _score_clicks_and_bookings(impressions, tree, booking_model, "clicked")
    value_cols = [
        "click_prediction",
        "booking_prediction",
        "click_prob",
        "clicked",
        "booked",
    ]
    return (
        deduplicate_impressions(scored, "destination_id", search_month(), *value_cols)
        .groupBy("destination_id", "search_month")
        .agg(
            count("*").alias("shown"),
            avg("click_prediction").alias("predicted_click_rate"),
            avg("booking_prediction").alias("predicted_booking_rate"),
            avg("click_prob").alias("mean_click_prob"),
            metrics.observed_rate("clicked").alias("click_rate"),
            metrics.observed_rate("booked").alias("booking_rate"),
        )
    )


def rank_results(
    impressions: DataFrame, tree: Forest, booking_model: LinearModel, top: int
) -> DataFrame:
    """Return the ``top`` results per search, ranked by P(click) * P(booking | click).

    Spark also applies the rank limit before the shuffle, so even a skewed search shuffles only ``top`` rows per task.
    """
    scored = _score_clicks_and_bookings(impressions, tree, booking_model, "1")
    rank_window = Window.partitionBy("search_id").orderBy(
        desc("joint_prob"), "impression_id"
    )
    return (
        deduplicate_impressions(
            scored, "search_id", "property_id", "click_prob", "booking_prob"
        )
        .withColumn("joint_prob", col("click_prob") * col("booking_prob"))
        .withColumn("rank_no", row_number().over(rank_window))
        .filter(col("rank_no") <= top)
        .select(
            "search_id",
            "rank_no",
            "impression_id",
            "property_id",
            "click_prob",
            "booking_prob",
            "joint_prob",
        )
    )


def compute_position_bias(impressions: DataFrame, tree: Forest) -> DataFrame:
    """Compute each list slot's observed and predicted click rates, and the counterfactual prediction at slot 1.

    If the counterfactual is similar across slots, the tree attributes clicks to position, not the properties shown.
    """
    labelled = impressions.filter(metrics.is_known_label("clicked"))
    first_slot_features = [
        "1" if name == "list_slot" else name for name in CLICK_FEATURES
    ]
    for name, feature_exprs in (
        ("as_shown", CLICK_FEATURES),
        ("as_first", first_slot_features),
    ):
        scored = tree.score(
            labelled.withColumn("features", feature_vector(feature_exprs))
        )
        labelled = scored.select(*labelled.columns, col("probability").alias(name))
    return (
        deduplicate_impressions(
            labelled, "list_slot", "clicked", "as_shown", "as_first"
        )
        .groupBy("list_slot")
        .agg(
            count("*").alias("shown"),
            avg("clicked").alias("click_rate"),
            avg("as_shown").alias("mean_click_prob"),
            avg("as_first").alias("first_slot_click_prob"),
        )
    )


def compare_rankings(
    impressions: DataFrame, tree: Forest, booking_model: LinearModel, top: int
) -> DataFrame:
    """Compare the logged and ``rank_results`` orderings by the rank of each search's first booked result.

    To avoid sorting each search, that rank is computed as one plus the number of results ranked ahead of it.
    """
    scored = _score_clicks_and_bookings(impressions, tree, booking_model, "1")
    joint_prob = (col("click_prob") * col("booking_prob")).alias("joint_prob")
    unpivot_sql = "stack(2, 'logged', nvl(double(list_slot), double('inf')), 'models', 0 - joint_prob) AS (ordering, place)"
    results = materialize(
        deduplicate_impressions(scored, "search_id", "booked", "list_slot", joint_prob)
    )
    results = results.selectExpr("search_id", "impression_id", "booked", unpivot_sql)
    first_booked = (
        results.filter("booked = 1")
        .groupBy("ordering", "search_id")
        .agg(F.min(struct("place", "impression_id")).alias("first"))
        .selectExpr(
            "ordering",
            "search_id",
            "first.place AS booked_place",
            "first.impression_id AS booked_id",
        )
    )
    is_ahead = (
        "place < booked_place OR (place = booked_place AND impression_id < booked_id)"
    )
    return (
        lookup_join(
            results, first_booked, ["ordering", "search_id"], stored_id="impression_id"
        )
        .filter("booked_id IS NOT NULL")
        .groupBy("ordering", "search_id")
        .agg(expr(f"1 + count_if({is_ahead}) AS rank_no"))
        .groupBy("ordering")
        .agg(
            expr("count(*) AS booked_searches"),
            expr("avg(rank_no) AS mean_rank"),
            expr("avg(1 / rank_no) AS mean_reciprocal_rank"),
            expr(f"avg(int(rank_no <= {top})) AS top_share"),
        )
    )
