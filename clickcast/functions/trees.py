"""Decision tree impurity measures and node indexing. The root is 1, and node n has children 2n and 2n+1."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

# Impurity of {n} rows with {k} positives, weighted by {n}. Entropy is in bits; log2(0) is null in Spark.
_WEIGHTED_IMPURITY_TEMPLATES = {
    "gini": "2D * {k} * ({n} - {k}) / {n}",
    "entropy": "-coalesce({k} * log2({k} / {n}), 0) - coalesce(({n} - {k}) * log2(({n} - {k}) / {n}), 0)",
}
IMPURITIES = tuple(_WEIGHTED_IMPURITY_TEMPLATES)


def node_impurity(impurity: str, row_count: str, positive_count: str) -> Column:
    """Return the impurity of a non-empty node."""
    return expr(
        f"{_weighted_impurity_sql(impurity, row_count, positive_count)} / {row_count}"
    )


def split_gain(
    impurity: str,
    row_count: str,
    positive_count: str,
    left_row_count: str,
    left_positive_count: str,
) -> Column:
    """Return a node's impurity minus the size-weighted impurity of its two non-empty children."""
    left_sql = _weighted_impurity_sql(impurity, left_row_count, left_positive_count)
    right_sql = _weighted_impurity_sql(
        impurity,
        f"{row_count} - {left_row_count}",
        f"{positive_count} - {left_positive_count}",
    )
    return expr(
        f"({_weighted_impurity_sql(impurity, row_count, positive_count)} - {left_sql} - {right_sql}) / {row_count}"
    )


def _weighted_impurity_sql(impurity: str, row_count: str, positive_count: str) -> str:
    return (
        "("
        + _WEIGHTED_IMPURITY_TEMPLATES[impurity].format(
            n=f"({row_count})", k=f"({positive_count})"
        )
        + ")"
    )


def node_depth(node_no: str = "node_no") -> Column:
    """Return the depth of a node, with the root at depth 0."""
    return expr(f"length(bin({node_no})) - 1")


def path_to_root(node_no: str) -> Column:
    """Return an array of the node and all its ancestors."""
    return expr(
        f"transform(sequence(0, length(bin({node_no})) - 1), up -> shiftright({node_no}, up))"
    )


def preorder_sort_key(node_no: str = "node_no") -> Column:
    """Return a sort key for preorder traversal: node, left subtree, then right subtree."""
    return F.bin(node_no)
