"""Skew-resistant row numbering, running totals and best-row-per-group selection.

A window function processes each group in a single task. Here rows are range-partitioned into *slices*, so a large
group spans many partitions, and only one or two rows per slice are exchanged to carry totals across boundaries.
Slices are checkpointed because their range bounds are sampled and every consumer must see the same partitioning.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    col,
    count,
    desc,
    lag,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
)

from clickcast.distributed.workspace import materialize
from clickcast.functions.arrays import array_literal_sql

SLICE = "slice_no"
TIE_TOLERANCE = 1e-12

# monotonically_increasing_id() stores the row index within a partition in its lower 33 bits.
_ROW_INDEX_MASK = (1 << 33) - 1


def add_row_numbers(
    df: DataFrame,
    order_cols: Sequence[str],
    name: str,
    materialize_fn: Callable[[DataFrame], DataFrame] = materialize,
) -> DataFrame:
    """Add consecutive row numbers, starting at 1, as column ``name``.

    The result is sorted by ``order_cols`` across and within partitions. If only the numbers matter,
    ``materialize_fn`` can write the slices to a table instead, which uses far less storage than a checkpoint.
    """
    row_index = monotonically_increasing_id().bitwiseAND(_ROW_INDEX_MASK)
    partitioned_df = materialize_fn(
        df.repartitionByRange(*order_cols)
        .sortWithinPartitions(*order_cols)
        .withColumns({SLICE: spark_partition_id(), name: row_index})
    )
    slice_sizes = dict(partitioned_df.groupBy(SLICE).count().collect())
    offsets = accumulate(
        (
            slice_sizes.get(slice_no, 0)
            for slice_no in range(max(slice_sizes, default=0))
        ),
        initial=1,
    )
    return partitioned_df.withColumn(
        name, F.expr(f"{name} + get({array_literal_sql(offsets, 'bigint')}, {SLICE})")
    ).drop(SLICE)


def add_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    sum_cols: Sequence[str],
    descending: bool = False,
) -> DataFrame:
    """Add cumulative sums per group. Rows must be unique by non-null ``keys`` and ``order_col``.

    Adds ``<sum_col>_before`` (the sum over the group's preceding rows), ``<sum_col>_total`` (the group total),
    ``previous_<order_col>`` and ``slice_no``. The result is partitioned by ``slice_no`` and the keys.
    """
    if not keys:
        # Spark warns about any unpartitioned window, even though the cross-slice window has only one row per slice.
        return add_running_totals(
            df.withColumn("_all", lit(0)), ["_all"], order_col, sum_cols, descending
        ).drop("_all")
    sort_fn, last_value_fn = (desc, F.min) if descending else (asc, F.max)
    partitioned_df = materialize(
        df.repartitionByRange(*keys, sort_fn(order_col)).withColumn(
            SLICE, spark_partition_id()
        )
    )
    slice_totals_df = partitioned_df.groupBy(SLICE, *keys).agg(
        last_value_fn(order_col).alias(order_col),
        *[F.sum(c).alias(c) for c in sum_cols],
    )

    def build_window_exprs(window) -> dict[str, Column]:
        preceding_frame = window.rowsBetween(Window.unboundedPreceding, -1)
        full_frame = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        return {
            f"previous_{order_col}": lag(order_col).over(window),
            **{
                f"{sum_col}_before": F.sum(sum_col).over(preceding_frame)
                for sum_col in sum_cols
            },
            **{
                f"{sum_col}_total": F.sum(sum_col).over(full_frame)
                for sum_col in sum_cols
            },
        }

    group_window = Window.partitionBy(*keys)
    cross_slice_exprs = build_window_exprs(group_window.orderBy(SLICE))
    # Only a slice's first and last groups can span other slices, so this has at most two rows per slice.
    carryover_df = slice_totals_df.select(
        SLICE,
        *keys,
        struct(*[expr.alias(name) for name, expr in cross_slice_exprs.items()]).alias(
            "_carried"
        ),
        count("*").over(group_window).alias("_slices"),
    ).filter("_slices > 1")

    within_slice_exprs = build_window_exprs(
        Window.partitionBy(SLICE, *keys).orderBy(sort_fn(order_col))
    )
    combined_exprs = {
        f"previous_{order_col}": F.expr(
            f"coalesce(previous_{order_col}, _carried.previous_{order_col})"
        )
    }
    for sum_col in sum_cols:
        combined_exprs[f"{sum_col}_before"] = F.expr(
            f"nvl({sum_col}_before, 0) + nvl(_carried.{sum_col}_before, 0)"
        )
        combined_exprs[f"{sum_col}_total"] = F.expr(
            f"coalesce(_carried.{sum_col}_total, {sum_col}_total)"
        )
    return (
        partitioned_df.withColumns(within_slice_exprs)
        .join(broadcast(carryover_df), [SLICE, *keys], "left")
        .withColumns(combined_exprs)
        .drop("_carried", "_slices")
    )


def select_best_per_group(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    tie_breakers: Sequence[Column | str],
    parts: Sequence[str],
) -> DataFrame:
    """Select each group's first row by ``tie_breakers`` among those within ``TIE_TOLERANCE`` of its maximum value.

    The maximum is added as ``best_<value_col>``. ``parts`` names the columns that split a group into task-sized
    subgroups. Each subgroup is first pruned to the rows that are within tolerance of its own maximum and have a
    higher value than every row before them in tie-break order.
    """

    def filter_near_max(input_df: DataFrame, window) -> DataFrame:
        with_max_df = input_df.withColumn(
            f"best_{value_col}", F.max(value_col).over(window)
        )
        return with_max_df.filter(
            col(value_col) >= col(f"best_{value_col}") - TIE_TOLERANCE
        )

    subgroup_window = Window.partitionBy(*parts, *keys)
    group_window = Window.partitionBy(*keys)
    preceding_max = F.max(value_col).over(
        subgroup_window.orderBy(*tie_breakers).rowsBetween(
            Window.unboundedPreceding, -1
        )
    )
    candidates_df = (
        filter_near_max(df, subgroup_window)
        .withColumn("_rival", preceding_max)
        .filter(f"_rival IS NULL OR {value_col} > _rival")
    )
    return (
        filter_near_max(candidates_df, group_window)
        .withColumn("_place", row_number().over(group_window.orderBy(*tie_breakers)))
        .filter("_place = 1")
        .drop("_rival", "_place")
    )
