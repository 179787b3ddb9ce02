"""Tests for decision tree training and traversal."""

from collections import defaultdict

import pytest
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.mllib.regression import LabeledPoint
from pyspark.mllib.tree import DecisionTree

from clickcast.distributed import joins
from clickcast.jobs.common import JobOptions
from clickcast.models import forest
from clickcast.models.exact_tree import find_best_split_per_feature, grow_exact_tree
from clickcast.models.forest import Forest, truncate_to_depth
from clickcast.models.learners import TreeLearner
from clickcast.models.tree_analysis import describe_tree
from clickcast.models.tree_fit import (
    TreeSettings,
    cached_vectors,
    fit_tree,
    import_rdd_tree,
    import_tree,
)
from clickcast.plans.inputs import read_examples
from clickcast.sources.tables import read_table
from tests import brute_force
from tests.toy import POINTS, make_examples_df


def predictions(model, examples):
    return dict(model.score(examples).select("line_id", "prediction").collect())


def fit_reference_tree(spark, train, settings=("entropy", 10, 10)):
    """Fit a tree with the RDD-based MLlib API, where `settings` is (impurity, max depth, max bins)."""
    points = spark.sparkContext.parallelize(
        list(map(LabeledPoint, train.labels, train.features)), 1
    )
    return DecisionTree.trainClassifier(points, 2, {}, *settings)


def predict_with_reference_tree(spark, train, features, *settings):
    vectors = spark.sparkContext.parallelize(features.tolist(), 1)
    return fit_reference_tree(spark, train, *settings).predict(vectors).collect()


def test_describe_tree_returns_decision_stump_rules(spark):
    nodes = describe_tree(
        fit_tree(make_examples_df(spark, POINTS), TreeSettings(max_depth=1)),
        ["x0", "x1"],
    )
    assert nodes.orderBy("print_no").select(
        "rule", "line_count", "click_count"
    ).collect() == [
        ("if x1 <= -0.25", 8, 4),
        ("  then predict 0", 3, 0),
        ("  else predict 1", 5, 4),
    ]


def test_best_split_gain_for_gini_and_entropy(spark):
    splits = find_best_split_per_feature(make_examples_df(spark, POINTS)).filter(
        "feature_no = 1"
    )
    assert {row.impurity: (row.threshold, row.gain) for row in splits.collect()} == {
        "gini": pytest.approx((-0.25, 0.3)),
        "entropy": pytest.approx((-0.25, 0.548795)),
    }


def test_exact_tree_separates_adjacent_doubles_and_stops_at_zero_gain(spark):
    adjacent_df = make_examples_df(spark, [(1 + 2**-52, 0), (1 + 2**-51, 1)])
    assert predictions(Forest(grow_exact_tree(adjacent_df, 3)), adjacent_df) == {
        0: 0,
        1: 1,
    }
    assert (
        grow_exact_tree(
            make_examples_df(spark, [(0, 0, 0), (0, 1, 1), (1, 0, 1), (1, 1, 0)]), 3
        ).count()
        == 1
    )


@pytest.mark.parametrize("points", [[], [(1, 0)], [(1, 1), (2, 1)], [(1, 0), (1, 1)]])
def test_degenerate_inputs_produce_single_leaf(spark, points):
    (leaf,) = fit_tree(make_examples_df(spark, points)).collect()
    clicks = sum(point[-1] for point in points)
    assert (leaf.feature_no, leaf.line_count, leaf.node_class) == (
        -1,
        len(points),
        int(2 * clicks > len(points)),
    )


def test_imported_tree_matches_spark_ml_at_full_and_truncated_depth(
    spark, small_dir, tmp_path
):
    examples = read_examples(spark, small_dir, "click_train_lines")
    with cached_vectors(examples, "line_id") as vectors:
        train_df = vectors.filter("line_id % 3 > 0")
        models_by_depth = {
            depth: DecisionTreeClassifier(maxDepth=depth).fit(train_df)
            for depth in (4, 25)
        }
        models_by_depth[25].save(str(tmp_path / "tree"))
        nodes = import_tree(spark, str(tmp_path / "tree"), model_id=9)
        for depth, model in models_by_depth.items():
            expected = dict(
                model.transform(vectors).select("line_id", "prediction").collect()
            )
            assert (
                predictions(Forest(truncate_to_depth(nodes, depth)), examples)
                == expected
            )


def test_tree_training_does_not_sample_by_default():
    assert JobOptions().max_fit_rows == TreeLearner.max_fit_rows == 0


def test_imports_tree_saved_by_rdd_api(spark, small_dir, tmp_path):
    train, holdout = (
        brute_force.examples(small_dir, f"click_{split}_lines")
        for split in ("train", "score")
    )
    fit_reference_tree(spark, train).save(spark.sparkContext, str(tmp_path / "tree"))
    tree = Forest(import_rdd_tree(spark, str(tmp_path / "tree"), model_id=1))
    rows = (
        tree.score(read_examples(spark, small_dir, "click_score_lines"))
        .orderBy("line_id")
        .collect()
    )
    assert [row.prediction for row in rows] == predict_with_reference_tree(
        spark, train, holdout.features
    )
    assert all(row.prediction == (row.probability > 0.5) for row in rows)


@pytest.mark.parametrize(
    ("inline_nodes", "broadcast_bytes", "depth"),
    [(4096, 1 << 20, 30), (5, 1 << 20, 30), (20, 0, 4)],
)
def test_inline_broadcast_and_salted_traversals_reach_same_leaves(
    spark, odd_dir, monkeypatch, inline_nodes, broadcast_bytes, depth
):
    monkeypatch.setattr(forest, "MAX_INLINE_NODES", inline_nodes)
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", broadcast_bytes)
    nodes = truncate_to_depth(read_table(spark, odd_dir, "tree_nodes"), depth)
    nodes_by_model = defaultdict(dict)
    for node in nodes.collect():
        nodes_by_model[node.model_id][node.node_no] = node
    examples = read_examples(spark, odd_dir, "click_score_lines").select("features")

    rows = Forest(nodes).score(examples).filter("prediction >= 0").collect()

    assert len(rows) == 3 * examples.count()
    for row in rows:
        leaf = nodes_by_model[row.model_id][
            brute_force.path(nodes_by_model[row.model_id], row.features)[-1]
        ]
        assert (row.leaf_no, row.probability, row.prediction) == (
            leaf.node_no,
            leaf.click_prob,
            leaf.node_class,
        )


def test_deepest_tree_is_scored_with_two_joins(spark, odd_dir, monkeypatch, capsys):
    monkeypatch.setattr(forest, "MAX_INLINE_NODES", 5)
    tree = Forest(read_table(spark, odd_dir, "tree_nodes").filter("model_id = 5"))
    tree.score(read_examples(spark, odd_dir, "click_score_lines")).explain()
    assert capsys.readouterr().out.count("Join ") == 2
