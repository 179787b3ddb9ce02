"""Tests that approximate queries match exact results within their stated error bounds."""

from collections import defaultdict
from datetime import timedelta

import numpy as np
import pytest

from clickcast.operators.categories import estimate_distinct
from clickcast.operators.evaluation import bootstrap_auc
from clickcast.operators.ranking import estimate_auc_from_summaries, summarize_scores
from clickcast.plans import features, served_models
from clickcast.plans.inputs import read_scores
from clickcast.sources.tables import read_table
from tests import brute_force


@pytest.fixture(params=["medium_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_bins_approximate_deciles_with_exact_counts(spark, data_dir):
    _, labels, values = brute_force.examples(data_dir, "click_train_lines")
    rows = sorted(features.approx_feature_bins(spark, data_dir).collect())
    assert [row[:3] for row in rows] == [
        (feature, cut, len(labels)) for feature in range(16) for cut in range(1, 10)
    ]
    for row in rows:
        column = values[:, row.feature_no]
        quantile = row.cut_no / 10
        left_mask = column <= row.threshold
        assert row.threshold in column
        assert (column < row.threshold).sum() <= (quantile + 0.001) * len(labels) + 1
        assert row.left_lines == left_mask.sum() >= (quantile - 0.001) * len(labels) - 1
        assert row.left_click_rate == pytest.approx(labels[left_mask].mean())


def test_distinct_counts_by_site_and_overall(spark, data_dir):
    values = defaultdict(list)
    for row in read_table(spark, data_dir, "impressions").collect():
        for column in ("search_id", "destination_id", "property_id", "channel"):
            for group in (("site", row.site), ("all", None)):
                values[*group, column] += [] if row[column] is None else [row[column]]
    rows = features.approx_category_counts(spark, data_dir).collect()
    assert len(rows) == len(values)
    for row in rows:
        distinct_count = len(set(values[row[:3]]))
        assert row.value_count == len(values[row[:3]])
        assert abs(row.distinct_estimate - distinct_count) <= 0.03 * distinct_count + (
            distinct_count > 0
        )


def test_high_cardinality_estimate_ignores_duplicates_and_order(spark):
    input_df = spark.range(300_000).selectExpr(
        "id", "if(id < 20000, 'small', 'large') AS site"
    )
    baseline, with_duplicates = (
        dict(
            estimate_distinct(df, ["id"], "site")
            .select("site", "distinct_estimate")
            .collect()
        )
        for df in (input_df, input_df.union(input_df.limit(50_000)).repartition(3))
    )
    assert (
        baseline
        == with_duplicates
        == pytest.approx({"small": 20_000, "large": 280_000, None: 300_000}, rel=0.03)
    )


def test_weekly_and_overall_auc_from_summaries(spark, data_dir):
    groups = defaultdict(list)
    for row in read_scores(spark, data_dir).collect():
        for week in (row.scored_at.date() - timedelta(row.scored_at.weekday()), None):
            groups[row.model_name, week].append((row.label, row.score))
    rows = served_models.approx_ranking_auc(spark, data_dir).collect()
    assert len(rows) == len(groups)
    for row in rows:
        labels, scores = zip(*groups[row[:2]], strict=True)
        assert (row.positives, row.negatives) == (labels.count(1), labels.count(0))
        assert row.roc_auc == pytest.approx(
            brute_force.pairwise_auc(labels, scores), abs=0.0015
        )


@pytest.mark.parametrize(
    "shape", ["0.5 + 1e-12 * u", "pow(u / 2, 60)", "floor(u * 3) / 10"]
)
def test_auc_from_summaries_handles_clustered_and_tied_scores(spark, shape):
    scores_df = spark.range(150_000, numPartitions=6).selectExpr(
        "id % 3 AS week",
        "int(rand(1) < 0.02) AS label",
        "rand(2) + 0.3 * label AS u",
        f"double({shape}) AS score",
    )
    table = scores_df.toArrow()
    estimate = estimate_auc_from_summaries(
        summarize_scores(scores_df, ["week"]), []
    ).first()
    assert estimate.roc_auc == pytest.approx(
        brute_force.pairwise_auc(table["label"], table["score"]), abs=0.0015
    )


def test_auc_interval_matches_row_level_bootstrap(spark, odd_dir):
    scores = read_scores(spark, odd_dir).toPandas()
    rows = served_models.auc_bootstrap_interval(spark, odd_dir).collect()
    num_classes = scores.groupby("model_name").label.nunique()
    assert {row.model_name for row in rows} == set(num_classes.index[num_classes == 2])
    for row in rows:
        model_scores = scores[scores.model_name == row.model_name]
        labels, predictions = (
            model_scores.label.to_numpy(),
            model_scores.prediction.to_numpy(),
        )
        resamples = np.random.default_rng(0).integers(
            len(model_scores), size=(4000, len(model_scores))
        )
        aucs = [
            brute_force.balanced_accuracy(labels[indices], predictions[indices])
            for indices in resamples
        ]
        assert row.auc == pytest.approx(
            brute_force.balanced_accuracy(labels, predictions)
        )
        assert [row.auc_low, row.auc_high] == pytest.approx(
            np.percentile(aucs, [2.5, 97.5]), abs=np.std(aucs) / 4
        )


def test_bootstrap_skips_resamples_missing_a_class(spark):
    df = spark.range(2).selectExpr("id AS label", "id AS prediction")
    assert bootstrap_auc(df, []).first() == (1, 1, 1.0, 1.0, 1.0)


@pytest.mark.parametrize(
    "query",
    [
        features.approx_feature_bins,
        served_models.approx_ranking_auc,
        served_models.auc_bootstrap_interval,
    ],
)
def test_returns_no_estimates_without_valid_input(spark, barren_dir, query):
    assert query(spark, barren_dir).collect() == []


def test_empty_log_has_no_distinct_values(spark, barren_dir):
    rows = features.approx_category_counts(spark, barren_dir).collect()
    assert [(row.grain, row.value_count, row.distinct_estimate) for row in rows] == [
        ("all", 0, 0)
    ] * 4
