"""Analysis and pruning of saved decision trees against a set of examples.

Only ``node_traffic`` scans the examples. The other functions operate on its output, which has one row per node
regardless of input size.
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    explode,
    expr,
    lit,
    row_number,
    shiftright,
    try_divide,
)

from clickcast.functions import metrics
from clickcast.functions.arrays import feature_name
from clickcast.functions.trees import node_depth, path_to_root, preorder_sort_key
from clickcast.models.forest import LEAF, NODE_COLUMNS, Forest, convert_to_leaves
from clickcast.sources.tables import SCHEMAS

_IS_LEAF = f"feature_no = {LEAF}"


def node_traffic(forest: Forest, examples: DataFrame) -> DataFrame:
    """Return every node with the number of examples (``line_count``) and positives (``click_count``) that reach it.

    Examples are aggregated per leaf first, and only those counts are rolled up to the ancestors.
    """
    count_cols = ["line_count", "click_count"]
    node_counts = (
        forest.score(examples.select("label", "features"))
        .groupBy("model_id", "leaf_no")
        .agg(expr("count(*) AS line_count"), expr("count_if(label = 1) AS click_count"))
        .select(
            "model_id", explode(path_to_root("leaf_no")).alias("node_no"), *count_cols
        )
        .groupBy("model_id", "node_no")
        .agg(*[F.sum(name).alias(name) for name in count_cols])
    )
    return forest.nodes.join(node_counts, ["model_id", "node_no"], "left").fillna(
        0, count_cols
    )


def list_nodes(node_stats: DataFrame) -> DataFrame:
    """List a fitted tree's nodes with their depth, omitting those with no examples. Leaves have null split columns."""
    return node_stats.where("line_count > 0").select(
        "node_no",
        node_depth().alias("depth"),
        expr(f"nullif(feature_no, {LEAF}) AS feature_no"),
        expr(f"if({_IS_LEAF}, NULL, threshold) AS threshold"),
        "line_count",
        "click_count",
        "node_class",
    )


def describe_tree(node_stats: DataFrame, feature_names: Sequence[str]) -> DataFrame:
    """Annotate each node with its preorder position, split feature name, observed click rate and rule text."""
    annotated = node_stats.withColumns(
        {
            "depth": node_depth(),
            "print_no": row_number()
            .over(Window.partitionBy("model_id").orderBy(preorder_sort_key()))
            .cast("bigint"),
            "feature_name": feature_name(feature_names),
            "threshold": expr(f"if({_IS_LEAF}, NULL, threshold)"),
            "click_rate": try_divide("click_count", "line_count"),
        }
    )
    branch_sql = "CASE WHEN node_no = 1 THEN '' WHEN node_no & 1 = 0 THEN 'then ' ELSE 'else ' END"
    action_sql = f"if({_IS_LEAF}, 'predict ' || node_class, 'if ' || feature_name || ' <= ' || threshold)"
    return annotated.withColumn(
        "rule", expr(f"repeat('  ', depth) || {branch_sql} || {action_sql}")
    )


def compute_feature_importance(node_stats: DataFrame, width: int) -> DataFrame:
    """Compute each feature's split count and its share of the tree's total weighted Gini impurity decrease."""
    # The impurity decrease depends only on the two child nodes. This form is exactly 0 when their rates are equal.
    impurity_decreases = (
        node_stats.where("node_no > 1")
        .withColumn("rate", try_divide("click_count", "line_count"))
        .groupBy("model_id", shiftright("node_no", 1).alias("node_no"))
        .agg(
            expr(
                "try_divide(2D * min(line_count) * max(line_count), sum(line_count)) * pow(max(rate) - min(rate), 2)"
            ).alias("decrease")
        )
    )
    internal_nodes = node_stats.join(impurity_decreases, ["model_id", "node_no"])
    splits = internal_nodes.selectExpr(
        "model_id", "feature_no", "1 AS splits", "decrease"
    )
    all_features = node_stats.where("node_no = 1").selectExpr(
        "model_id",
        f"explode(sequence(0, {width - 1})) AS feature_no",
        "0 AS splits",
        "0D AS decrease",
    )
    importance = try_divide(
        "decrease", F.sum("decrease").over(Window.partitionBy("model_id"))
    )
    return (
        splits.unionByName(all_features)
        .groupBy("model_id", "feature_no")
        .agg(F.sum("splits").alias("split_count"), F.sum("decrease").alias("decrease"))
        .select(
            "model_id",
            "feature_no",
            "split_count",
            coalesce(importance, lit(0.0)).alias("importance"),
        )
    )


def compute_depth_curve(node_stats: DataFrame) -> DataFrame:
    """Compute each tree's confusion matrix and AUC when truncated at each depth.

    An internal node contributes predictions only at its own depth; a leaf also contributes at every greater depth.
    """
    count_sql_by_label = {1: "click_count", 0: "line_count - click_count"}
    level_counts = node_stats.groupBy(
        "model_id", node_depth().alias("depth"), expr(f"{_IS_LEAF} AS is_leaf")
    ).agg(
        *[
            expr(
                f"sum(if(node_class = {predicted}, {count_sql_by_label[label]}, 0)) AS {cell}"
            )
            for cell, (label, predicted) in metrics.CONFUSION_CELLS.items()
        ]
    )
    return (
        level_counts.withColumn(
            "deepest", F.max("depth").over(Window.partitionBy("model_id"))
        )
        .withColumn(
            "max_depth", expr("explode(sequence(depth, if(is_leaf, deepest, depth)))")
        )
        .groupBy("model_id", "max_depth")
        .agg(*[F.sum(cell).alias(cell) for cell in metrics.CONFUSION_CELLS])
        .select("*", metrics.auc())
    )


def prune(node_stats: DataFrame) -> DataFrame:
    """Apply reduced-error pruning and return the remaining nodes with ``is_leaf`` and their subtree ``error_count``.

    Working bottom-up, a node is collapsed into a leaf unless its pruned subtree makes strictly fewer errors.
    Pruning runs on the aggregated node counts of one tree at a time.
    """

    def prune_tree(nodes: pd.DataFrame) -> pd.DataFrame:
        errors = dict(zip(nodes.node_no, nodes.error_count, strict=True))
        split_nodes = set()
        for node in sorted(errors, reverse=True):
            if (
                2 * node in errors
                and errors[2 * node] + errors[2 * node + 1] < errors[node]
            ):
                errors[node] = errors[2 * node] + errors[2 * node + 1]
                split_nodes.add(node)
        reachable_nodes = {1}
        for node in sorted(split_nodes):
            if node in reachable_nodes:
                reachable_nodes |= {2 * node, 2 * node + 1}
        pruned = nodes.assign(
            error_count=nodes.node_no.map(errors),
            is_leaf=~nodes.node_no.isin(split_nodes),
        )
        return pruned[pruned.node_no.isin(reachable_nodes)]

    errors_as_leaf = expr(
        "if(node_class = 1, line_count - click_count, click_count) AS error_count"
    )
    pruned = (
        node_stats.select(*NODE_COLUMNS, errors_as_leaf)
        .groupBy("model_id")
        .applyInPandas(
            prune_tree, SCHEMAS["tree_nodes"] + ", error_count bigint, is_leaf boolean"
        )
    )
    return convert_to_leaves(pruned, "is_leaf")
