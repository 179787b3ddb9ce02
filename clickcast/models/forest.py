"""Scoring with saved decision trees, stored in a table with the ``tree_nodes`` schema.

The root is node 1 and the children of node n are 2n and 2n+1. Values less than or equal to the threshold go to the
left child. Leaves have ``feature_no`` -1.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    collect_list,
    count_if,
    expr,
    lit,
    sort_array,
    struct,
    when,
)

from clickcast.distributed import joins
from clickcast.distributed.frames import break_codegen, pages
from clickcast.errors import InvalidInputError
from clickcast.functions.arrays import array_literal_sql
from clickcast.functions.trees import node_depth

NODE_COLUMNS = (
    "model_id",
    "node_no",
    "feature_no",
    "threshold",
    "node_class",
    "click_prob",
)
LEAF = -1

MAX_INLINE_NODES = 4096
MAX_TREES_PER_PASS = 1024

_LEVELS_PER_METHOD = 8
_TREES_AT_ONCE = 8
_OUTPUTS = ("leaf_no", "probability", "prediction")


class Forest:
    """A set of trees scored in a single pass, each producing its own prediction.

    The top levels, up to ``MAX_INLINE_NODES`` nodes, are inlined into the query plan as array literals and traversed
    in generated code with three lookups per level and no shuffle. Any deeper levels are packed into one row of
    arrays per subtree and traversed with at most two joins.
    """

    def __init__(self, nodes: DataFrame):
        self.nodes = nodes.select(*NODE_COLUMNS)
        top_nodes = (
            self.nodes.withColumn("depth", node_depth())
            .orderBy("node_no")
            .limit(MAX_INLINE_NODES + 1)
        )
        top_nodes = top_nodes.toArrow().to_pandas()
        if top_nodes.empty or top_nodes.isna().any(axis=None):
            raise InvalidInputError("the table holds no tree")
        self._is_inline = len(top_nodes) <= MAX_INLINE_NODES
        if not self._is_inline:
            top_nodes = top_nodes[top_nodes.depth < top_nodes.depth.max()]
        if top_nodes.empty:
            raise ValueError(
                f"more than {MAX_INLINE_NODES} trees must be scored in lots, see saved_forests"
            )
        self._top = top_nodes.sort_values(
            ["depth", "model_id", "node_no"], ignore_index=True
        )
        self._ids_sql = array_literal_sql(
            self._top.model_id[self._top.depth == 0], "bigint"
        )

    @classmethod
    def newest(cls, nodes: DataFrame) -> Forest:
        """Return a forest containing only the tree with the highest ``model_id``."""
        return cls(
            nodes.where(col("model_id") == nodes.agg(F.max("model_id")).scalar())
        )

    def accepts(self, width: int) -> bool:
        if self._is_inline:
            return bool(self._top.feature_no.max() < width)
        return self.nodes.where(col("feature_no") >= width).isEmpty()

    def score(self, examples: DataFrame) -> DataFrame:
        """Return one row per example and tree, with ``model_id``, ``leaf_no``, ``probability`` and ``prediction``."""
        return self._walk(
            examples.selectExpr("*", f"posexplode({self._ids_sql}) AS (_at, model_id)")
        )

    def score_by_id(self, examples: DataFrame) -> DataFrame:
        """Like ``score``, but score each example only with the tree matching its ``model_id``."""
        root_index_sql = f"int(array_position({self._ids_sql}, bigint(model_id))) - 1"
        return self._walk(examples.withColumn("_at", expr(root_index_sql)))

    def _walk(self, df: DataFrame) -> DataFrame:
        """Traverse the trees, using ``_at`` as each row's current node index in ``self._top``.

        Siblings have adjacent indices, and leaves point to themselves.
        """
        top_nodes = self._top
        node_index = pd.MultiIndex.from_arrays([top_nodes.model_id, top_nodes.node_no])
        left_indices = node_index.get_indexer(
            pd.MultiIndex.from_arrays([top_nodes.model_id, 2 * top_nodes.node_no])
        )
        transitions = top_nodes.assign(
            left=np.where(left_indices >= 0, left_indices, top_nodes.index),
            feature_no=np.where(left_indices >= 0, top_nodes.feature_no, 0),
            threshold=np.where(left_indices >= 0, top_nodes.threshold, np.inf),
        )
        for depth, level in transitions[
            transitions.depth < transitions.depth.max()
        ].groupby("depth"):
            value_sql = f"get(features, {_array_lookup_sql(level.feature_no, 'int')})"
            child_sql = f"{_array_lookup_sql(level.left, 'int')} + int({value_sql} > {_array_lookup_sql(level.threshold, 'double')})"
            df = df.withColumn("_at", expr(f"coalesce({child_sql}, _at)"))
            if (depth + 1) % _LEVELS_PER_METHOD == 0:
                df = break_codegen(df)

        outputs_sql = (
            _array_lookup_sql(top_nodes.node_no, "bigint"),
            _array_lookup_sql(top_nodes.click_prob, "double"),
            _array_lookup_sql(top_nodes.node_class, "double"),
        )
        df = df.selectExpr("* EXCEPT (_at)", _with_pushdown_barrier(outputs_sql))
        return df if self._is_inline else self._walk_by_joins(df)

    def _walk_by_joins(self, df: DataFrame) -> DataFrame:
        start_depth = int(self._top.depth.max())
        max_depth = self.nodes.agg(F.max(node_depth())).first()[0]
        levels_per_join = max(
            -(-(max_depth - start_depth) // 2),
            min(max_depth - start_depth, _LEVELS_PER_METHOD),
        )
        passthrough_cols = [name for name in df.columns if name not in _OUTPUTS]
        child_sql = "get(_left, _at) + int(get(features, get(_feature_no, _at)) > get(_threshold, _at))"
        for depth in range(start_depth, max_depth, levels_per_join):
            # Hyperparameter search scores many trees at once, so each gets only a share of the broadcast budget.
            broadcast_limit = joins.MAX_BROADCAST_BYTES // _TREES_AT_ONCE
            subtree_lookup = joins.Lookup(
                self._subtrees(depth, levels_per_join),
                ["model_id", "leaf_no"],
                broadcast_limit,
            )
            df = subtree_lookup.attach(df).withColumn("_at", lit(0))
            for level in range(1, levels_per_join + 1):
                df = df.withColumn("_at", expr(f"coalesce({child_sql}, _at)"))
                if level % _LEVELS_PER_METHOD == 0:
                    df = break_codegen(df)
            df = df.selectExpr(
                *passthrough_cols,
                _with_pushdown_barrier(
                    f"coalesce(get(_{name}, _at), {name})" for name in _OUTPUTS
                ),
            )
        return df

    def _subtrees(self, depth: int, num_levels: int) -> DataFrame:
        """Pack each node at ``depth`` and the ``num_levels`` levels below it into one row of arrays.

        Nodes on the last level are treated as leaves. Arrays are sorted by ``node_no``, so the children of the n-th
        internal node are at indices 2n - 1 and 2n.
        """
        relative_depth = node_depth() - depth
        subtree_window = Window.partitionBy("model_id", "leaf_no").orderBy("node_no")
        nodes = (
            self.nodes.where(relative_depth.between(0, num_levels))
            .withColumn(
                "leaf_no", call_function("shiftright", "node_no", relative_depth)
            )
            .withColumn(
                "feature_no",
                when(relative_depth < num_levels, col("feature_no")).otherwise(LEAF),
            )
            .withColumn(
                "left",
                (2 * count_if(col("feature_no") != LEAF).over(subtree_window) - 1).cast(
                    "int"
                ),
            )
        )
        sorted_nodes = sort_array(
            collect_list(struct(*NODE_COLUMNS[1:], "left"))
        ).alias("nodes")
        return (
            nodes.groupBy("model_id", "leaf_no")
            .agg(sorted_nodes)
            .selectExpr(
                "model_id",
                "leaf_no",
                *[
                    f"nodes.{name} AS _{name}"
                    for name in ("left", "feature_no", "threshold")
                ],
                "nodes.node_no AS _leaf_no",
                "nodes.click_prob AS _probability",
                "cast(nodes.node_class AS array<double>) AS _prediction",
            )
        )


def saved_forests(nodes: DataFrame) -> Iterator[Forest]:
    """Yield all trees in a ``tree_nodes`` table, in batches small enough to score in one pass."""
    for batch in pages(
        nodes.where("node_no = 1").select("model_id"), "model_id", MAX_TREES_PER_PASS
    ):
        yield Forest(
            nodes.where(col("model_id").between(batch[0].model_id, batch[-1].model_id))
        )


def _with_pushdown_barrier(values_sql: Iterable[str]) -> str:
    """Wrap the output expressions in a ``stack`` generator to block predicate pushdown.

    Otherwise, downstream filters would be rewritten through every tree level and grow exponentially.
    """
    return f"stack(1, {', '.join(values_sql)}) AS ({', '.join(_OUTPUTS)})"


def _array_lookup_sql(values: pd.Series, element_type: str) -> str:
    """Build SQL returning the value at index ``_at``, or null if out of range. The index must be contiguous."""
    return f"get({array_literal_sql(values, element_type)}, _at - {values.index[0]})"


def truncate_to_depth(nodes: DataFrame, max_depth: int) -> DataFrame:
    """Drop nodes deeper than ``max_depth`` and convert those at ``max_depth`` to leaves."""
    return convert_to_leaves(
        nodes.where(col("node_no") < 2 ** (max_depth + 1)), f"node_no >= {2**max_depth}"
    )


def convert_to_leaves(nodes: DataFrame, condition_sql: str) -> DataFrame:
    """Convert nodes matching the condition to leaves by resetting their split feature and threshold."""
    return nodes.withColumns(
        {
            "feature_no": expr(f"if({condition_sql}, {LEAF}, feature_no)"),
            "threshold": expr(f"if({condition_sql}, 0D, threshold)"),
        }
    )
