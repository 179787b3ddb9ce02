"""Batch scoring and evaluation of saved models on the holdout sets and the impression log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickcast.distributed.frames import union_all, union_tagged
from clickcast.distributed.workspace import new_scratch_path
from clickcast.layouts import BOOKING, CLICK, Layout
from clickcast.models import serving
from clickcast.models.forest import Forest, saved_forests
from clickcast.models.linear import (
    load_latest_linear_model,
    iter_linear_model_batches,
    score_with_models,
)
from clickcast.operators.evaluation import rank_models
from clickcast.operators.impressions import deduplicate_impressions, feature_vector
from clickcast.plans.inputs import read_booking_model, read_click_tree, read_examples
from clickcast.sources.store import publish_snapshot
from clickcast.sources.tables import read_table


def _read_holdout_examples(
    spark: SparkSession, data_dir: str, layout: Layout
) -> DataFrame:
    examples_df = read_examples(spark, data_dir, f"{layout.name}_score_lines")
    return examples_df.select("line_id", "file_name", "label", "features")


def _read_impressions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "impressions")


def _score_impressions(
    spark: SparkSession, data_dir: str, layout: Layout, model: serving.Model
) -> DataFrame:
    scored_df = model.score(
        _read_impressions(spark, data_dir).withColumn(
            "features", feature_vector(layout.features)
        )
    )
    return deduplicate_impressions(scored_df, "probability", "prediction")


def tree_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest tree's click probability and prediction for each impression."""
    return _score_impressions(spark, data_dir, CLICK, read_click_tree(spark, data_dir))


def logreg_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest logistic model's booking probability and prediction for each impression."""
    return _score_impressions(
        spark, data_dir, BOOKING, read_booking_model(spark, data_dir)
    )


def score_label_align(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair the latest tree's prediction with the label of each click holdout example, for computing metrics."""
    scored_df = read_click_tree(spark, data_dir).score(
        _read_holdout_examples(spark, data_dir, CLICK)
    )
    return scored_df.select("line_id", "file_name", "prediction", "label")


def model_save(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save the latest model of each type as a standalone release artifact, then reload it and score the holdout set."""
    output = output or new_scratch_path(spark, "release")
    tree = Forest(
        publish_snapshot(read_click_tree(spark, data_dir).nodes, f"{output}/tree")
    )
    model_id, logistic = load_latest_linear_model(
        read_table(spark, data_dir, "linear_weights")
    )
    _, logistic = load_latest_linear_model(
        publish_snapshot(logistic.to_table(spark, model_id), f"{output}/logistic")
    )
    scores_by_learner = {
        "tree": tree.score(_read_holdout_examples(spark, data_dir, CLICK)),
        "logistic": logistic.score(_read_holdout_examples(spark, data_dir, BOOKING)),
    }
    columns = ["line_id", "probability", "prediction"]
    return union_tagged(
        "learner", {name: df.select(columns) for name, df in scores_by_learner.items()}
    )


def predicted_rates_by_destination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the latest models' predicted click and booking rates with observed rates by destination and month."""
    models = read_click_tree(spark, data_dir), read_booking_model(spark, data_dir)
    return serving.compute_predicted_rates(_read_impressions(spark, data_dir), *models)


def two_stage_search_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three results per search by joint click and booking probability."""
    models = read_click_tree(spark, data_dir), read_booking_model(spark, data_dir)
    return serving.rank_results(_read_impressions(spark, data_dir), *models, top=3)


def search_ranking_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the ranks of booked results under the two-stage ranking and the logged order."""
    models = read_click_tree(spark, data_dir), read_booking_model(spark, data_dir)
    return serving.compare_rankings(_read_impressions(spark, data_dir), *models, top=3)


def position_bias_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much of the latest tree's click probability is attributable to list position alone."""
    return serving.compute_position_bias(
        _read_impressions(spark, data_dir), read_click_tree(spark, data_dir)
    )


def saved_models_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the saved models of each type by holdout AUC."""
    nodes_df = read_table(spark, data_dir, "tree_nodes")
    weights_df = read_table(spark, data_dir, "linear_weights")
    clicks_df = _read_holdout_examples(spark, data_dir, CLICK)
    bookings_df = _read_holdout_examples(spark, data_dir, BOOKING)
    tree_scores_df = union_all(
        forest.score(clicks_df) for forest in saved_forests(nodes_df)
    )
    logistic_scores_df = union_all(
        score_with_models(bookings_df, models)
        for models in iter_linear_model_batches(weights_df)
    )
    return rank_models(
        {
            "tree": (nodes_df, tree_scores_df),
            "logistic": (weights_df, logistic_scores_df),
        }
    )


def missing_feature_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how the latest models degrade when each feature in turn is missing."""
    tree = read_click_tree(spark, data_dir)
    logistic = read_booking_model(spark, data_dir)
    impact_by_learner = {
        "tree": serving.evaluate_missing_feature_impact(
            tree, _read_holdout_examples(spark, data_dir, CLICK), CLICK.width
        ),
        "logistic": serving.evaluate_missing_feature_impact(
            logistic, _read_holdout_examples(spark, data_dir, BOOKING), BOOKING.width
        ),
    }
    return union_tagged("learner", impact_by_learner)


def booking_unscaled_scoring_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each saved booking model's performance on raw and scaled features."""
    holdout_df = _read_holdout_examples(spark, data_dir, BOOKING)
    weights_df = read_table(spark, data_dir, "linear_weights")
    return union_all(
        serving.audit_scaling(models, holdout_df)
        for models in iter_linear_model_batches(weights_df)
    )
