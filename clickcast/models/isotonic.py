"""Exact isotonic calibration of scores, for any number of models at once.

The pool adjacent violators algorithm (PAVA) gives the same result regardless of merge order. Each range partition of
the scores is therefore pooled independently, and the few remaining blocks are merged hierarchically across partitions.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, expr, lit, size, sort_array, struct

from clickcast.distributed.frames import break_codegen
from clickcast.distributed.joins import lookup_join
from clickcast.distributed.workspace import materialize

SLICES_POOLED_AT_ONCE = 64

_BLOCKS = "slice_no int, model_name string, lowest double, highest double, row_count bigint, positives bigint"
_STEPS_PER_METHOD = 10


def fit_isotonic(scored: DataFrame) -> DataFrame:
    """Fit an isotonic regression per model from rows with ``model_name``, ``score`` and ``label``.

    Each output row is a block of scores from ``lowest`` to ``highest`` with a single fitted ``rate``. Rates increase
    from block to block and minimize the squared error.
    """

    def pool_adjacent_violators(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        """Run PAVA over a stream of sorted blocks, buffering only the pooled blocks of the current slice and model."""
        pooled = []
        for batch in batches:
            completed = []
            for slice_no, model_name, lowest, highest, count, positives in zip(
                *batch.to_pydict().values(), strict=True
            ):
                if pooled and pooled[-1][:2] != (slice_no, model_name):
                    completed += pooled
                    pooled = []
                while pooled and pooled[-1][5] * count >= positives * pooled[-1][4]:
                    *_, lowest, _, prev_count, prev_positives = pooled.pop()
                    count = count + prev_count
                    positives = positives + prev_positives
                pooled.append((slice_no, model_name, lowest, highest, count, positives))
            if completed:
                yield pa.record_batch(
                    list(zip(*completed, strict=True)), schema=batch.schema
                )
        if pooled:
            yield pa.record_batch(list(zip(*pooled, strict=True)), schema=batch.schema)

    def pool_slices(df: DataFrame) -> DataFrame:
        return df.sortWithinPartitions("slice_no", "model_name", "lowest").mapInArrow(
            pool_adjacent_violators, _BLOCKS
        )

    score_counts_df = scored.groupBy("model_name", "score").agg(
        expr("count(*) AS row_count"), expr("count_if(label = 1) AS positives")
    )
    partitioned_df = score_counts_df.repartitionByRange(
        "model_name", "score"
    ).selectExpr(
        "spark_partition_id() AS slice_no",
        "model_name",
        "score AS lowest",
        "score AS highest",
        "row_count",
        "positives",
    )
    blocks_df = materialize(pool_slices(partitioned_df))
    num_slices = blocks_df.rdd.getNumPartitions()
    while num_slices > 1:
        num_slices = -(-num_slices // SLICES_POOLED_AT_ONCE)
        regrouped_df = blocks_df.withColumn(
            "slice_no", expr(f"int(slice_no div {SLICES_POOLED_AT_ONCE})")
        )
        blocks_df = pool_slices(regrouped_df.repartition("slice_no"))
    return blocks_df.selectExpr("* EXCEPT (slice_no)", "positives / row_count AS rate")


def calibrate(scores: DataFrame, blocks: DataFrame) -> DataFrame:
    """Add ``calibrated_rate`` by linear interpolation between a model's blocks.

    The rate is clamped outside the fitted score range, and is null for models with no blocks.

    Each block has a distinct ratio of positives to rows, so ``n`` rows produce at most about ``n ** (2 / 3)`` blocks.
    Each model's blocks are packed into one row of arrays, and scores are located in them by binary search.
    """
    knots_df = blocks.selectExpr(
        "model_name", "explode(array_distinct(array(lowest, highest))) AS score", "rate"
    )
    lookup_df = materialize(
        knots_df.groupBy("model_name")
        .agg(sort_array(collect_list(struct("score", "rate"))).alias("knots"))
        .selectExpr("model_name", "knots.score AS _scores", "knots.rate AS _rates")
    )
    max_knots = lookup_df.agg(F.max(size("_scores"))).first()[0] or 0
    df = lookup_join(scores, lookup_df, ["model_name"]).withColumn("_at", lit(0))
    for bit in reversed(range(max_knots.bit_length())):
        df = df.withColumn(
            "_at",
            expr(f"if(get(_scores, _at + {1 << bit}) <= score, _at + {1 << bit}, _at)"),
        )
        if bit % _STEPS_PER_METHOD == 0:
            df = break_codegen(df)
    fraction_sql = "greatest(score - get(_scores, _at), 0) / (get(_scores, _at + 1) - get(_scores, _at))"
    rate_sql = f"get(_rates, _at) + nvl((get(_rates, _at + 1) - get(_rates, _at)) * ({fraction_sql}), 0)"
    return df.selectExpr(*scores.columns, f"stack(1, {rate_sql}) AS calibrated_rate")
