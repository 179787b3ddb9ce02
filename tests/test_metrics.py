"""Tests for evaluation metrics, using cases small enough to verify by hand."""

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator

from clickcast.distributed.frames import create_local_df
from clickcast.functions import metrics
from clickcast.operators.evaluation import evaluate, filter_valid_scores
from clickcast.operators.ranking import compute_ranking_metrics


@pytest.fixture
def scored(spark):
    rows = [(score, 1) for score in (0.9, 0.8, 0.7, 0.5, 0.3)] + [
        (score, 0) for score in (0.7, 0.4, 0.3, 0.2, 0.1)
    ]
    invalid_rows = [(None, 1), (float("nan"), 1), (1.5, 0), (0.9, None), (0.9, -1)]
    return filter_valid_scores(
        create_local_df(spark, rows + invalid_rows, "score double, outcome int")
    )


def test_evaluate_returns_all_metrics(scored):
    counts = {"tp": 3, "fn": 2, "fp": 1, "tn": 4, "correct": 7, "wrong": 3}
    ratios = {
        "error_rate": 0.3,
        "precision": 0.75,
        "recall": 0.6,
        "f_measure": 0.667,
        "auc": 0.7,
    }
    assert evaluate(scored).first().asDict() == pytest.approx(counts | ratios)


def test_prediction_auc_and_score_auc_match_spark_ml(scored):
    def compute_reference_auc(column):
        return BinaryClassificationEvaluator(
            rawPredictionCol=column, numBins=0
        ).evaluate(scored)

    assert evaluate(scored).first().auc == pytest.approx(
        compute_reference_auc("prediction")
    )
    assert (
        compute_ranking_metrics(scored, []).first().roc_auc
        == pytest.approx(compute_reference_auc("score"))
        == 0.84
    )


@pytest.mark.parametrize(
    ("cells", "expected"),
    [
        ((1001, 0, 999, 1), (0.501, 1.0, 0.668)),
        ((1, 2, 5, 0), (0.167, 0.333, 0.222)),
        ((1, 1, 13, 0), (0.071, 0.5, 0.124)),
        ((0, 3, 0, 3), (None, 0.0, None)),
        ((0, 3, 3, 0), (0.0, 0.0, None)),
        ((10**13, 10**13, 3 * 10**13, 0), (0.25, 0.5, 0.333)),
    ],
)
def test_ratios_round_half_up_and_f_measure_uses_rounded_inputs(spark, cells, expected):
    confusion_df = create_local_df(
        spark, [cells], "tp bigint, fn bigint, fp bigint, tn bigint"
    )
    assert (
        confusion_df.select(
            metrics.precision(), metrics.recall(), metrics.f_measure()
        ).first()
        == expected
    )


def test_auc_is_null_with_one_class(scored):
    assert evaluate(scored.filter("label = 1")).first().auc is None
