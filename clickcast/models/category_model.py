"""Logistic regression with an additional weight for each category of selected categorical fields.

Field cardinality is unbounded, so category weights are stored in a DataFrame. For small models, gradient descent keeps
the weights in a driver-side array and makes one pass over cached examples per iteration. For larger models, the weights
stay distributed: each partition of examples is joined with the weights it needs, and the driver receives only two norms
per iteration.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, get, spark_partition_id

from clickcast.distributed.frames import create_df_from_arrow
from clickcast.distributed.joins import lookup_join
from clickcast.distributed.ordering import add_row_numbers
from clickcast.distributed.workspace import (
    ScratchDir,
    materialize,
    releasing_scratch,
    stage,
)
from clickcast.functions.arrays import array_of
from clickcast.functions.fields import split_line
from clickcast.models.descent import DescentSettings
from clickcast.models.linear import LinearModel, Scaler, load_latest_linear_model
from clickcast.sources.store import Snapshot

# In-memory training sends the weights to every task and collects their gradients on each iteration.
MAX_WEIGHTS_IN_MEMORY = 50_000
ROWS_PER_PART = 200_000

# Maximum number of partial sums to aggregate on the driver; above this, pre-aggregate with a shuffle.
_MAX_COLLECTED_SUMS = 100_000


@dataclass(frozen=True)
class CategoryModel:
    """A ``linear`` model of the features plus a table with one ``weight`` per ``field_no`` and ``category``."""

    linear: LinearModel
    categories: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> CategoryModel:
        linear = load_latest_linear_model(spark.read.parquet(f"{path}/features"))[1]
        return cls(linear, spark.read.parquet(f"{path}/categories"))

    def save(self, path: str) -> None:
        spark = self.categories.sparkSession

        def write(output_dir: str) -> None:
            self.linear.to_table(spark, model_id=1).write.parquet(
                f"{output_dir}/features"
            )
            self.categories.write.parquet(f"{output_dir}/categories")

        Snapshot(spark, path).replace_with(write)

    def score(self, examples: DataFrame) -> DataFrame:
        """Return ``line_id``, ``label`` and ``probability`` for each example.

        Requires a ``line_text`` column. Unseen categories get a weight of zero.
        """
        field_numbers = sorted(
            row.field_no
            for row in self.categories.select("field_no").distinct().collect()
        )
        scored_df = _with_category_columns(
            self.linear.score(examples), field_numbers, "line_id", "label", "margin"
        )
        margin_sql = " + ".join(
            ["margin", *[f"nvl(weight_{field_no}, 0)" for field_no in field_numbers]]
        )
        weighted_df = _look_up(scored_df, self.categories, field_numbers, "weight")
        return weighted_df.selectExpr(
            "line_id", "label", f"1 / (1 + exp(-({margin_sql}))) AS probability"
        )


def fit_category_model(
    examples: DataFrame,
    width: int,
    field_numbers: Sequence[int],
    settings: DescentSettings = DescentSettings(),
) -> CategoryModel:
    """Fit by full-batch gradient descent from zero weights, on standardized features and unscaled one-hot categories."""
    if settings.batch_fraction < 1:
        raise ValueError("this model is fitted on full batches")
    with ScratchDir(examples.sparkSession, "category-model") as scratch:
        df = scratch.stage(
            _with_category_columns(
                examples, field_numbers, "line_id", "label", "features"
            ),
            "examples",
        )
        scaler = Scaler.fit(df, width)
        stack_args = ", ".join(
            f"{field_no}, category_{field_no}" for field_no in field_numbers
        )
        categories_df = df.selectExpr(
            f"stack({len(field_numbers)}, {stack_args}) AS (field_no, category)"
        ).distinct()
        # A slot is an index into the weight vector: features first, then categories.
        slots_df = add_row_numbers(
            categories_df, categories_df.columns, "slot"
        ).withColumn("slot", col("slot") + (width - 1))
        cardinalities = Counter(dict(slots_df.groupBy("field_no").count().collect()))
        fields_by_cardinality = sorted(
            field_numbers, key=lambda field_no: -cardinalities[field_no]
        )
        encoded_df = _look_up(
            df, slots_df, field_numbers, "slot", stored_id="line_id"
        ).select(
            "line_id",
            "label",
            scaler.scaled().alias("scaled"),
            array_of(f"slot_{field_no}" for field_no in fields_by_cardinality).alias(
                "slots"
            ),
        )
        num_weights = width + cardinalities.total()
        fit_weights = (
            _fit_weights_in_memory
            if num_weights <= MAX_WEIGHTS_IN_MEMORY
            else _fit_weights_with_joins
        )
        weights_df = fit_weights(
            scratch.stage(encoded_df, "coded"), num_weights, settings, scratch
        )
        dense_weights = tuple(
            row.weight
            for row in sorted(weights_df.filter(col("slot") < width).collect())
        )
        return CategoryModel(
            LinearModel(scaler, dense_weights),
            stage(slots_df.join(weights_df, "slot").drop("slot"), "categories"),
        )


def _with_category_columns(
    examples: DataFrame, field_numbers: Sequence[int], *kept: str
) -> DataFrame:
    category_cols = [
        get("fields", field_no).alias(f"category_{field_no}")
        for field_no in field_numbers
    ]
    return examples.select(*kept, split_line().alias("fields")).select(
        *kept, *category_cols
    )


def _look_up(
    df: DataFrame,
    categories: DataFrame,
    field_numbers: Sequence[int],
    value: str,
    stored_id: str | None = None,
) -> DataFrame:
    """Replace each ``category_<n>`` column with ``<value>_<n>`` using a lookup join on ``categories``."""
    for field_no in field_numbers:
        join_key = f"category_{field_no}"
        lookup_df = categories.filter(col("field_no") == field_no).selectExpr(
            f"category AS {join_key}", f"{value} AS {value}_{field_no}"
        )
        df = lookup_join(df, lookup_df, [join_key], stored_id).drop(join_key)
    return df


def _fit_weights_in_memory(
    coded: DataFrame, size: int, settings: DescentSettings, scratch: ScratchDir
) -> DataFrame:
    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [
                batch["label"],
                batch["scaled"].flatten(),
                batch["slots"].flatten(),
            ]
            yield pa.record_batch(
                [[column.to_numpy().tobytes()] for column in columns],
                ["labels", "scaled", "slots"],
            )

    def sum_gradients(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(size)
        for block in (block for batch in batches for block in batch.to_pylist()):
            labels = np.frombuffer(block["labels"])
            scaled = np.frombuffer(block["scaled"]).reshape(len(labels), -1)
            slots = np.frombuffer(block["slots"], np.int64).reshape(len(labels), -1)
            margins = scaled @ weights[: scaled.shape[1]] + weights[slots].sum(axis=1)
            residuals = (np.tanh(margins / 2) + 1) / 2 - labels
            sums[: scaled.shape[1]] += residuals @ scaled
            np.add.at(sums, slots.ravel(), np.repeat(residuals, slots.shape[1]))
        yield pa.record_batch({"slot": np.flatnonzero(sums), "total": sums[sums != 0]})

    spark, row_count, weights = coded.sparkSession, coded.count(), np.zeros(size)
    blocks_df = coded.mapInArrow(
        pack_batches, "labels binary, scaled binary, slots binary"
    ).persist()
    num_partitions = coded.rdd.getNumPartitions()
    try:
        for iteration in range(1, settings.num_iterations + 1 if row_count else 0):
            sums_df = blocks_df.mapInArrow(sum_gradients, "slot bigint, total double")
            if num_partitions * size > _MAX_COLLECTED_SUMS:
                sums_df = sums_df.groupBy("slot").agg(F.sum("total").alias("total"))
            slots, totals = (column.to_numpy() for column in sums_df.toArrow().columns)
            update = settings.step_at(iteration) * (
                np.bincount(slots, totals, size) / row_count + settings.l2 * weights
            )
            weights = weights - update
            if settings.has_converged(
                iteration, np.linalg.norm(update), np.linalg.norm(weights)
            ):
                break
    finally:
        blocks_df.unpersist()
    return create_df_from_arrow(
        spark, pa.table({"slot": np.arange(size), "weight": weights})
    )


def _fit_weights_with_joins(
    coded: DataFrame, size: int, settings: DescentSettings, scratch: ScratchDir
) -> DataFrame:
    """Run gradient descent over cached partitions, replicating each weight to every partition that uses it.

    Examples are range-partitioned by their first slot, which belongs to the highest-cardinality field, so most
    weights have a single replica.
    """

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if batches := list(batches):
            rows = pa.concat_batches(batches)
            slots, slot_indices = np.unique(
                rows["slots"].flatten().to_numpy(), return_inverse=True
            )
            scaled = rows["scaled"].flatten().to_numpy().reshape(len(rows), -1).T
            yield pa.RecordBatch.from_pydict(
                {
                    "part": rows["part"][:1],
                    "slots": [slots],
                    "width": [len(scaled)],
                    "labels": [rows["label"].to_numpy().astype(np.int8).tobytes()],
                    "scaled": [pa.compress(scaled.tobytes(), "lz4", asbytes=True)],
                    "places": [slot_indices.astype(np.int32).tobytes()],
                }
            )

    def sum_gradients(block_table: pa.Table, weights_table: pa.Table) -> pa.Table:
        (block,), weights_table = block_table.to_pylist(), weights_table.sort_by("slot")
        width = block["width"]
        labels = np.frombuffer(block["labels"], np.int8)
        scaled = np.frombuffer(
            pa.decompress(block["scaled"], 8 * width * len(labels), "lz4")
        ).reshape(width, -1)
        slot_indices = np.frombuffer(block["places"], np.int32).reshape(len(labels), -1)
        dense_weights, category_weights = np.split(
            weights_table["weight"].to_numpy(), [width]
        )
        residuals = (
            np.tanh(
                (dense_weights @ scaled + category_weights[slot_indices].sum(axis=1))
                / 2
            )
            + 1
        ) / 2 - labels
        sums = scaled @ residuals, np.bincount(
            slot_indices.ravel(), np.repeat(residuals, slot_indices.shape[1])
        )
        return weights_table.append_column("total", pa.array(np.concatenate(sums)))

    spark = coded.sparkSession
    row_count = coded.count()
    if not row_count:
        return spark.range(size).selectExpr("id AS slot", "0D AS weight")
    num_partitions = math.ceil(row_count / ROWS_PER_PART)
    partitioned_df = coded.repartitionByRange(
        num_partitions, get("slots", 0), "line_id"
    ).withColumn("part", spark_partition_id())
    schema = "part int, slots array<bigint>, width bigint, labels binary, scaled binary, places binary"
    slot_window = Window.partitionBy("slot")
    staging_dirs = [scratch.path("weights"), scratch.path("weights")]
    with releasing_scratch(spark):
        packed_df = materialize(partitioned_df.mapInArrow(pack_partition, schema))
        initial_df = packed_df.selectExpr(
            "part",
            "explode(concat(sequence(0L, width - 1), slots)) AS slot",
            "0D AS weight",
        )
        weights_df = scratch.stage(initial_df, "weights")
        blocks_df = (
            packed_df.drop("slots")
            .repartition(2 * num_partitions, "part")
            .sortWithinPartitions("part")
            .persist()
        )
        try:
            # Populate the cache so Spark knows its partitioning and avoids shuffling the examples on every iteration.
            blocks_df.count()
            for iteration in range(1, settings.num_iterations + 1):
                cogrouped = blocks_df.groupBy("part").cogroup(
                    weights_df.groupBy("part")
                )
                sums_df = cogrouped.applyInArrow(
                    sum_gradients, "part int, slot bigint, weight double, total double"
                )
                gradient = F.sum("total").over(
                    slot_window
                ) / row_count + settings.l2 * col("weight")
                updated_df = sums_df.withColumns(
                    {
                        "change": settings.step_at(iteration) * gradient,
                        "copies": count("*").over(slot_window),
                    }
                ).withColumn("weight", expr("weight - change"))
                norms, output_dir = Observation(), staging_dirs[iteration % 2]
                norm_exprs = [
                    expr(f"sqrt(sum({name} * {name} / copies)) AS {name}")
                    for name in ("change", "weight")
                ]
                updated_df.observe(norms, *norm_exprs).select(
                    weights_df.columns
                ).write.parquet(output_dir, mode="overwrite")
                weights_df = spark.read.schema(weights_df.schema).parquet(output_dir)
                if settings.has_converged(
                    iteration, norms.get["change"], norms.get["weight"]
                ):
                    break
        finally:
            blocks_df.unpersist()
    return weights_df.drop("part").dropDuplicates(["slot"])
