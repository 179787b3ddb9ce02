"""Exact decision tree split search over all midpoints, without the binning and sampling of ``pyspark.ml``.

Counts are pre-aggregated by node, feature and distinct value before any shuffle. Running totals over those counts
give the left and right counts for every candidate split, and a feature's values can span multiple partitions.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, stack

from clickcast.distributed.frames import create_local_df
from clickcast.distributed.ordering import (
    SLICE,
    TIE_TOLERANCE,
    select_best_per_group,
    add_running_totals,
)
from clickcast.distributed.workspace import materialize
from clickcast.functions.arrays import explode_features
from clickcast.functions.trees import IMPURITIES, split_gain
from clickcast.models.forest import LEAF, Forest
from clickcast.models.tree_fit import FITTED_SCHEMA


def _candidates(examples: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return one candidate split per midpoint between consecutive distinct values of a feature within a group."""
    counts_df = (
        examples.select(*group_cols, "label", explode_features())
        .groupBy(*group_cols, "feature_no", "value")
        .agg(expr("count(*) AS lines"), expr("count_if(label = 1) AS clicks"))
    )
    # The midpoint of two adjacent doubles may round up, which would also route the upper value to the left child.
    midpoint_sql = "previous_value / 2 + value / 2"
    return (
        add_running_totals(
            counts_df, [*group_cols, "feature_no"], "value", ["lines", "clicks"]
        )
        .filter("lines_before > 0")
        .withColumn(
            "threshold",
            expr(f"if({midpoint_sql} < value, {midpoint_sql}, previous_value)"),
        )
        .withColumnsRenamed(
            {"lines_before": "left_lines", "clicks_before": "left_clicks"}
        )
    )


def _gain(impurity: str) -> Column:
    return split_gain(
        impurity, "lines_total", "clicks_total", "left_lines", "left_clicks"
    )


def find_best_split_per_feature(examples: DataFrame) -> DataFrame:
    """Return the highest-gain split per impurity measure and non-constant feature, breaking ties by lowest threshold."""
    stack_args = [
        column for impurity in IMPURITIES for column in (lit(impurity), _gain(impurity))
    ]
    gain_by_impurity = stack(lit(len(IMPURITIES)), *stack_args).alias(
        "impurity", "gain"
    )
    candidates_df = _candidates(examples, []).select("*", gain_by_impurity)
    splits_df = select_best_per_group(
        candidates_df, ["impurity", "feature_no"], "gain", ["threshold"], parts=[SLICE]
    )
    return splits_df.select(
        "impurity", "feature_no", "threshold", "gain", "left_lines", "left_clicks"
    )


@dataclass
class _Node:
    lines: int
    clicks: int
    feature_no: int = LEAF
    threshold: float = 0.0

    def row(self, node_no: int) -> tuple:
        majority_class = int(2 * self.clicks > self.lines)
        click_prob = self.clicks / self.lines
        return (
            1,
            node_no,
            self.feature_no,
            self.threshold,
            majority_class,
            click_prob,
            self.lines,
            self.clicks,
        )


def grow_exact_tree(
    examples: DataFrame, max_depth: int, impurity: str = "entropy"
) -> DataFrame:
    """Grow a decision tree greedily, one level per pass, and return its nodes.

    Ties are broken by lowest feature number, then lowest threshold.
    """
    examples = materialize(examples.select("label", "features"))
    root = _Node(*examples.selectExpr("count(*)", "count_if(label = 1)").first())
    nodes = {1: root} if root.lines else {}

    def build_nodes_df() -> DataFrame:
        return create_local_df(
            examples.sparkSession,
            [node.row(node_no) for node_no, node in nodes.items()],
            FITTED_SCHEMA,
        )

    for depth in range(max_depth):
        impure_leaves = [
            node_no
            for node_no, node in nodes.items()
            if node_no >= 2**depth and 0 < node.clicks < node.lines
        ]
        if not impure_leaves:
            break
        leaf_examples_df = (
            Forest(build_nodes_df())
            .score(examples)
            .filter(col("leaf_no").isin(impure_leaves))
        )
        candidates_df = _candidates(leaf_examples_df, ["leaf_no"]).withColumn(
            "gain", _gain(impurity)
        )
        splits_df = select_best_per_group(
            candidates_df,
            ["leaf_no"],
            "gain",
            ["feature_no", "threshold"],
            [SLICE, "feature_no"],
        )
        for split in splits_df.filter(col("best_gain") > TIE_TOLERANCE).collect():
            parent = nodes[split.leaf_no]
            parent.feature_no, parent.threshold = split.feature_no, split.threshold
            nodes[2 * split.leaf_no] = _Node(split.left_lines, split.left_clicks)
            nodes[2 * split.leaf_no + 1] = _Node(
                parent.lines - split.left_lines, parent.clicks - split.left_clicks
            )
    return build_nodes_df()
