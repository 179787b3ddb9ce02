"""Tests for feature scaling, linear model scoring and gradient descent."""

import numpy as np
import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.tuning import CrossValidator
from pyspark.mllib.classification import LogisticRegressionWithSGD
from pyspark.mllib.regression import LabeledPoint

from clickcast.functions.draws import random_bits, assign_split
from clickcast.jobs.refresh import ModelRefresh
from clickcast.models import blocks, descent, forest, linear
from clickcast.models.descent import DescentState, DescentSettings, TrainingSet
from clickcast.models.estimator import GradientDescentClassifier
from clickcast.models.linear import (
    LinearModel,
    Scaler,
    load_latest_linear_model,
    score_with_models,
)
from clickcast.models.studies import backtest_by_month, evaluate_click_feature_uplift
from clickcast.plans import logistic, logistic_sql, saved_models, saved_models_sql
from clickcast.plans.inputs import read_examples
from clickcast.sources.tables import read_table
from tests import brute_force
from tests.compare import assert_matches_sql
from tests.toy import POINTS, make_examples_df


def fit(examples, *all_settings):
    with TrainingSet(examples) as training_set:
        return training_set.finish(
            [
                DescentState.start(Scaler.identity(2), settings)
                for settings in all_settings
            ]
        )


def test_scaler_uses_sample_stddev_and_handles_large_offset(spark):
    examples = make_examples_df(
        spark, [(1, 0.1, 1e12 + 1, 0), (2, 0.1, 1e12 + 2, 0), (3, 0.1, 1e12 + 3, 0)]
    )
    scaled = examples.select(Scaler.fit(examples, 3).scaled()).collect()
    assert [row[0] for row in scaled] == [[-1, 0, -1], [0, 0, 0], [1, 0, 1]]


def test_stddev_is_shift_invariant_on_large_input(spark):
    examples = spark.range(50_000).selectExpr(
        "array(double(id % 7), 1e14 + id % 7) AS features"
    )
    scaler = Scaler.fit(examples, 2)
    assert scaler.spread[1] == pytest.approx(scaler.spread[0], rel=1e-12)
    assert scaler.center[1] == 1e14 + scaler.center[0]


def test_single_month_yields_null_uplift_and_empty_backtest(spark, odd_dir):
    january_df = read_table(spark, odd_dir, "impressions").filter(
        "month(searched_at) = 1"
    )
    assert [
        row[2:]
        for row in evaluate_click_feature_uplift(january_df)
        .filter("test_count > 0")
        .collect()
    ] == [(None, None)] * 3
    assert backtest_by_month(january_df).collect() == []


def test_extreme_margins_yield_valid_probabilities_and_zero_margin_predicts_0(spark):
    model = LinearModel(Scaler((0.0, 0.0, 5.0), (1e-3, 1e-3, 0.0)), (2.0, -2.0, 9.0))
    points = [
        (1e308, 1e308, 1e308, 0),
        (1e308, 5e307, 0, 0),
        (-1e308, 1e308, 0, 0),
        (49, 49, 7, 0),
    ]
    examples = make_examples_df(spark, points)
    for scored_df in (model.score(examples), score_with_models(examples, {-3: model})):
        assert scored_df.select("probability", "prediction").collect() == [
            (0.5, 0),
            (1, 1),
            (0, 0),
            (0.5, 0),
        ]


def test_saved_model_round_trips_exactly(spark):
    model = LinearModel(Scaler((0.1 + 0.2, -1e-300), (0.0, 1 / 3)), (np.pi, -0.0))
    older_model_df = LinearModel.untrained(model.scaler).to_table(spark, 3)
    assert load_latest_linear_model(older_model_df.union(model.to_table(spark, 4))) == (
        4,
        model,
    )


def test_models_trained_in_shared_passes_stop_independently(spark):
    # (max iterations, step size): (iterations run, weights)
    expected = {
        (1, 10): (1, (3.4375, 3.4375)),
        (2, 10): (2, (2.288036, 3.766763)),
        (5, 10): (5, (1.989778, 3.418578)),
        (100, 10): (57, (1.519825, 2.442753)),
        (100, 50): (52, (1.490578, 2.381154)),
        (100, 200): (100, (0.798548, 3.773993)),
    }
    final_states = fit(
        make_examples_df(spark, POINTS),
        *[DescentSettings(*settings) for settings in expected],
    )
    for state, (iterations, weights) in zip(
        final_states, expected.values(), strict=True
    ):
        assert (state.iteration, state.model.weights) == (
            iterations,
            pytest.approx(weights, abs=1e-6),
        )


@pytest.mark.filterwarnings("ignore::FutureWarning")
def test_full_batch_weights_match_spark_mllib(spark):
    points = spark.sparkContext.parallelize(
        [LabeledPoint(point[-1], point[:-1]) for point in POINTS], 1
    )
    expected = LogisticRegressionWithSGD.train(points, 12, 50.0, 1.0).weights.toArray()
    (final_state,) = fit(make_examples_df(spark, POINTS), DescentSettings(12, 50.0))
    assert final_state.model.weights == pytest.approx(expected, abs=1e-12)


def test_mini_batches_are_independent_of_partitioning_and_aggregation_strategy(
    spark, monkeypatch
):
    settings = DescentSettings(6, batch_fraction=0.2)
    (baseline,) = fit(make_examples_df(spark, POINTS), settings)
    monkeypatch.setattr(descent, "MAX_COLLECTED_SUMS", 1)
    shuffled, _ = fit(
        make_examples_df(spark, POINTS).repartition(5), settings, DescentSettings(3)
    )
    assert shuffled.model.weights == pytest.approx(baseline.model.weights)


def test_mini_batches_match_sampling_fraction_and_are_independent_across_iterations():
    keys = np.arange(100_000, dtype=np.uint32)
    first_mask, second_mask = (
        blocks.hash_to_uniform(keys, iteration) < 0.8 for iteration in (1, 2)
    )
    assert [first_mask.mean(), (first_mask & second_mask).mean()] == pytest.approx(
        [0.8, 0.64], abs=0.006
    )


def test_default_mini_batch_fit_matches_reference_implementation(spark, odd_dir):
    train_df = (
        read_examples(spark, odd_dir, "booking_train_lines")
        .filter(assign_split() == "train")
        .orderBy("line_id")
    )
    ids, keys = zip(
        *train_df.select("line_id", random_bits("line_id", "batch")).collect(),
        strict=True,
    )
    _, labels, features = brute_force.examples(odd_dir, "booking_train_lines").only(ids)
    keys = np.array(keys).astype(np.uint32)
    expected = brute_force.run_gradient_descent(
        brute_force.standardize(features, by=features),
        labels,
        25,
        10,
        lambda step: blocks.hash_to_uniform(keys, step) < 0.5,
    )
    weights = [
        row.weight
        for row in sorted(logistic.logreg_sgd_train(spark, odd_dir).collect())
    ]
    assert weights == pytest.approx(expected, abs=1e-7)


def test_classifier_round_trips_as_pipeline_stage(spark, tmp_path):
    df = make_examples_df(spark, POINTS).selectExpr(
        "features[0] AS a", "features[1] AS b", "int(label) AS y"
    )
    classifier = GradientDescentClassifier(
        featuresCol="x", labelCol="y", miniBatchFraction=1.0, standardization=False
    )
    pipeline = Pipeline(
        stages=[VectorAssembler(inputCols=["a", "b"], outputCol="x"), classifier]
    )
    pipeline.fit(df, {classifier.maxIter: 2}).save(str(tmp_path / "model"))

    model = PipelineModel.load(str(tmp_path / "model"))
    scored_df = model.transform(df)

    assert model.stages[-1].linear_model.weights == pytest.approx(
        (2.288036, 3.766763), abs=1e-6
    )
    assert scored_df.columns == [
        "a",
        "b",
        "y",
        "x",
        "rawPrediction",
        "probability",
        "prediction",
    ]
    assert [row.prediction for row in scored_df.collect()] == [0, 0, 1, 0, 1, 1, 1, 1]


def test_classifier_supports_cross_validation_with_default_evaluator(spark):
    classifier = GradientDescentClassifier().setMiniBatchFraction(1.0).setStepSize(1.0)
    param_grid = [{classifier.maxIter: iterations} for iterations in (0, 2)]
    cv = CrossValidator(
        estimator=classifier,
        estimatorParamMaps=param_grid,
        evaluator=BinaryClassificationEvaluator(),
    )
    untrained_auc, trained_auc = (
        cv.setNumFolds(2)
        .setSeed(1)
        .fit(make_examples_df(spark, POINTS * 10))
        .avgMetrics
    )
    assert untrained_auc == 0.5 and trained_auc > 0.9


@pytest.mark.parametrize(
    ("point", "complaint"),
    [
        ((None, 1, 0), "null"),
        ((float("nan"), 1, 0), "NaN"),
        ((1, 1, 2), "label"),
        ((1, 1, None), "label"),
        ((1, 0), "1 to 2"),
    ],
)
def test_classifier_raises_descriptive_error_for_invalid_row(spark, point, complaint):
    with pytest.raises(ValueError, match=complaint):
        GradientDescentClassifier().fit(make_examples_df(spark, [*POINTS, point]))


def test_block_encoding_is_lossless_and_compact_for_short_decimals():
    features = np.array(
        [
            [0, 127, -127],
            [128, -128, 1],
            [0.1, 3276.8, -2.25],
            [1 / 3, 0.1 + 0.2, 5e-324],
            [2**31, 1e308, np.nan],
        ]
    )
    np.testing.assert_array_equal(
        blocks.decode(blocks.encode(features), *features.shape), features
    )
    assert len(blocks.encode(np.arange(1000)[None] / 100)) == 16 + 2 * 1000


def test_training_recovers_from_cache_eviction(spark):
    initial_state = DescentState.start(
        Scaler.identity(2), DescentSettings(3, batch_fraction=0.8)
    )
    with TrainingSet(make_examples_df(spark, POINTS)) as training_set:
        expected = training_set.finish([initial_state])
        intermediate_states = next(training_set.iterate([initial_state]))
        spark.catalog.clearCache()
        assert training_set.finish(intermediate_states) == expected


@pytest.mark.parametrize(
    "settings", [{"step_size": 0}, {"batch_fraction": 0}, {"batch_fraction": 1.5}]
)
def test_rejects_out_of_range_settings(settings):
    with pytest.raises(ValueError, match="out of range"):
        DescentSettings(**settings)


def test_paused_refresh_resumes_without_repeating_iterations(
    spark, small_dir, tmp_path, monkeypatch
):
    weights_df = read_table(spark, small_dir, "linear_weights")
    old_id, old_model = load_latest_linear_model(weights_df)
    with TrainingSet(
        read_examples(spark, small_dir, "booking_train_lines")
    ) as training_set:
        (expected_state,) = training_set.finish([DescentState(old_model)])
        iterations, gradients = [], training_set.gradients
        monkeypatch.setattr(
            training_set,
            "gradients",
            lambda states: iterations.append(states[0].iteration) or gradients(states),
        )

        paused_job = ModelRefresh(weights_df, str(tmp_path))
        assert paused_job.run(training_set, pause_after=3).iteration == 3
        assert paused_job.model_table.read().isEmpty()
        resumed_job = ModelRefresh(weights_df, str(tmp_path))
        assert resumed_job.run(training_set) == expected_state

    assert iterations == list(range(expected_state.iteration))
    assert load_latest_linear_model(resumed_job.model_table.read()) == (
        old_id + 1,
        expected_state.model,
    )
    with pytest.raises(ValueError, match="holds the refresh"):
        ModelRefresh(resumed_job.model_table.read(), str(tmp_path))


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (logistic.site_booking_models, logistic_sql.SITE_BOOKING_MODELS_SQL),
        (logistic.booking_monthly_backtest, logistic_sql.BOOKING_MONTHLY_BACKTEST_SQL),
        (
            saved_models.saved_models_leaderboard,
            saved_models_sql.SAVED_MODELS_LEADERBOARD_SQL,
        ),
    ],
    ids=["sites", "months", "saved models"],
)
def test_results_match_sql_when_models_exceed_per_pass_limit(
    spark, odd_dir, monkeypatch, query, sql
):
    monkeypatch.setattr(linear, "MAX_MODELS_PER_PASS", 2)
    monkeypatch.setattr(forest, "MAX_TREES_PER_PASS", 2)
    assert_matches_sql(query(spark, odd_dir), sql, odd_dir, tolerance=1e-7)
