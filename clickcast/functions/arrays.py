"""Expressions over fixed-length feature arrays.

They are unrolled per feature because higher-order functions disable whole-stage code generation, and
written as SQL strings because parsing one string is far cheaper than making hundreds of Py4J calls.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, get, lit, posexplode_outer


def double_literal_sql(value: float) -> str:
    """Return SQL that represents the double exactly, including infinities."""
    return f"double('{float(value)!r}')"


def array_literal_sql(values: Iterable[float], element_type: str) -> str:
    """Return SQL for a numeric array that is constant-folded to a single literal regardless of length."""
    return f"cast(split('{','.join(map(str, values))}', ',') as array<{element_type}>)"


def array_of(elements_sql: Iterable[str]) -> Column:
    """Build an array column with one element per SQL expression."""
    return expr(f"array({', '.join(elements_sql)})")


def array_to_columns(array_col: str, names: Sequence[str]) -> list[Column]:
    """Expand an array into one named column per element."""
    return [
        expr(f"get({array_col}, {index}) AS `{name}`")
        for index, name in enumerate(names)
    ]


def explode_features(features_col: str = "features") -> Column:
    """Explode a feature array into one ``(feature_no, value)`` row per element.

    The arrays are never empty. ``posexplode_outer`` is used only to stop Catalyst from evaluating each array
    a second time for an emptiness check.
    """
    return posexplode_outer(features_col).alias("feature_no", "value")


def feature_name(names: Sequence[str], index_col: str = "feature_no") -> Column:
    """Look up a feature name by index, returning null for a negative index."""
    return get(lit(list(names)), col(index_col))
