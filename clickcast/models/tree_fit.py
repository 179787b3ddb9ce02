"""Train decision trees as node tables and convert them to and from the ``pyspark.ml`` model format."""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark import StorageLevel
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, expr, row_number, struct, when

from clickcast.distributed.files import FileSystem
from clickcast.distributed.frames import run_concurrently, union_all
from clickcast.functions.draws import DEFAULT_SEED, assign_fold
from clickcast.functions.trees import (
    IMPURITIES,
    node_impurity,
    preorder_sort_key,
    split_gain,
)
from clickcast.models.forest import LEAF, Forest
from clickcast.models.tree_growth import grow_tree
from clickcast.sources.tables import SCHEMAS

FITTED_SCHEMA = SCHEMAS["tree_nodes"] + ", line_count bigint, click_count bigint"

_SAVED_NODE_SCHEMA = """
    id int, impurityStats array<double>, leftChild int, rightChild int,
    split struct<featureIndex: int, leftCategoriesOrThreshold: array<double>>"""
# Declaring both classes avoids a pass over the labels and keeps the model binary even if the input has only one class.
_BINARY_LABEL_METADATA = {"ml_attr": {"type": "nominal", "num_vals": 2}}
# Histogram memory limits the number of nodes split per pass, so more memory means fewer passes for a deep tree.
_HISTOGRAM_MB = 512


@dataclass(frozen=True)
class TreeSettings:
    """Decision tree hyperparameters. All features are continuous, each with at most ``max_bins - 1`` thresholds."""

    impurity: str = "entropy"
    max_depth: int = 10
    max_bins: int = 10

    def __post_init__(self):
        if (
            self.impurity.lower() not in IMPURITIES
            or not 0 <= self.max_depth <= 30
            or self.max_bins < 2
        ):
            raise ValueError(f"out of range: {self}")

    @property
    def is_deep(self) -> bool:
        """Whether the tree is deep enough for node count, rather than row count, to dominate training cost."""
        return self.max_depth > 12


@contextmanager
def cached_vectors(examples: DataFrame, *keep: str) -> Iterator[DataFrame]:
    """Convert examples to the ``fit_vectors`` input format and cache them for the duration of a ``with`` block."""
    label = col("label").cast("double").alias("label", metadata=_BINARY_LABEL_METADATA)
    vectors = examples.select(
        label, array_to_vector(col("features")).alias("features"), *keep
    )
    # This storage level keeps the cache serialized, and therefore compressed.
    vectors.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        vectors.count()
        yield vectors
    finally:
        vectors.unpersist()


def fit_vectors(
    vectors: DataFrame,
    settings: TreeSettings,
    model_id: int = 1,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Fit a tree and return its nodes with their example and positive counts. Empty input gives one leaf of class 0."""
    nodes = grow_tree(
        vectors, settings.impurity.lower(), settings.max_depth, settings.max_bins, seed
    )
    return _with_node_predictions(nodes, model_id)


def _with_node_predictions(nodes: DataFrame, model_id: int) -> DataFrame:
    """Derive each node's class and click probability from its counts, returning rows in ``FITTED_SCHEMA``."""
    return nodes.selectExpr(
        f"bigint({model_id}) AS model_id",
        "node_no",
        "int(feature_no) AS feature_no",
        "threshold",
        "int(2 * click_count > line_count) AS node_class",
        "click_count / greatest(line_count, 1) AS click_prob",
        "line_count",
        "click_count",
    )


def fit_and_save(
    vectors: DataFrame, settings: TreeSettings, path: str, seed: int = DEFAULT_SEED
) -> None:
    """Fit and save a tree with ``pyspark.ml``, which requires non-empty input and holds all nodes on the driver."""
    classifier = DecisionTreeClassifier(
        impurity=settings.impurity,
        maxDepth=settings.max_depth,
        maxBins=settings.max_bins,
        seed=seed,
        cacheNodeIds=settings.is_deep,
        checkpointInterval=5,
        maxMemoryInMB=_HISTOGRAM_MB,
    )
    classifier.fit(vectors).save(path)


def fit_tree(
    examples: DataFrame,
    settings: TreeSettings = TreeSettings(),
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Run ``fit_vectors`` on examples with a ``label`` column and a ``features`` array."""
    with cached_vectors(examples) as vectors:
        return fit_vectors(vectors, settings, seed=seed)


def import_tree(spark: SparkSession, path: str, model_id: int) -> DataFrame:
    """Load a saved binary ``DecisionTreeClassificationModel`` with continuous features as a node table.

    The saved files are the only public way to access internal nodes. Nodes are listed in preorder, so each
    ``node_no`` can be derived from the previous one and a single task renumbers them in one streaming pass.
    """

    def add_node_numbers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node_no = 1
        for batch in batches:
            node_numbers = []
            for is_inner in batch["is_inner"].to_pylist():
                node_numbers.append(node_no)
                # After a leaf, walk up to the nearest left child (possibly the leaf itself) and take its right sibling.
                node_no = (
                    2 * node_no
                    if is_inner
                    else (node_no + 1) // ((node_no + 1) & ~node_no)
                )
            yield batch.append_column("node_no", pa.array(node_numbers, pa.int64()))

    nodes = (
        spark.read.schema(_SAVED_NODE_SCHEMA)
        .parquet(f"{path}/data")
        .selectExpr(
            "id",
            "leftChild >= 0 AS is_inner",
            "split.featureIndex AS feature_no",
            "nvl(get(split.leftCategoriesOrThreshold, 0), 0D) AS threshold",
            "bigint(impurityStats[0] + impurityStats[1]) AS line_count",
            "bigint(impurityStats[1]) AS click_count",
        )
        .coalesce(1)
        .sortWithinPartitions("id")
    )
    return _with_node_predictions(
        nodes.mapInArrow(
            add_node_numbers, nodes.selectExpr("*", "0L AS node_no").schema
        ),
        model_id,
    )


def export_tree(
    nodes: DataFrame, settings: TreeSettings, num_features: int, path: str
) -> None:
    """Save one fitted tree, which may be truncated, in the format read by ``DecisionTreeClassificationModel.load``."""
    indexed_nodes = nodes.withColumn(
        "id",
        row_number().over(Window.partitionBy("model_id").orderBy(preorder_sort_key()))
        - 1,
    )
    right_children = indexed_nodes.filter("node_no > 1 AND node_no & 1 = 1").selectExpr(
        "shiftright(node_no, 1) AS node_no",
        "id AS right_id",
        "line_count AS right_lines",
        "click_count AS right_clicks",
    )
    gain = split_gain(
        settings.impurity, "line_count", "click_count", "right_lines", "right_clicks"
    )
    indexed_nodes.join(right_children, "node_no", "left").select(
        "id",
        expr("double(node_class) AS prediction"),
        node_impurity(
            settings.impurity, "greatest(line_count, 1)", "click_count"
        ).alias("impurity"),
        expr(
            "array(double(greatest(line_count, 1) - click_count), double(click_count)) AS impurityStats"
        ),
        expr("line_count AS rawCount"),
        when(col("right_id").isNull(), -1.0).otherwise(gain).alias("gain"),
        expr("if(right_id IS NULL, -1, id + 1) AS leftChild"),
        expr("nvl(right_id, -1) AS rightChild"),
        struct(
            expr("feature_no AS featureIndex"),
            expr(
                "if(right_id IS NULL, array(), array(threshold)) AS leftCategoriesOrThreshold"
            ),
            expr("-1 AS numCategories"),
        ).alias("split"),
    ).write.parquet(f"{path}/data")
    metadata = {
        "class": "org.apache.spark.ml.classification.DecisionTreeClassificationModel",
        "timestamp": round(1000 * time.time()),
        "sparkVersion": nodes.sparkSession.version,
        "uid": f"DecisionTreeClassifier_{uuid.uuid4().hex[:12]}",
        "paramMap": {
            "impurity": settings.impurity,
            "maxDepth": settings.max_depth,
            "maxBins": settings.max_bins,
        },
        "defaultParamMap": {},
        "numFeatures": num_features,
        "numClasses": 2,
    }
    FileSystem(nodes.sparkSession, path).write_text(
        f"{path}/metadata/part-00000", json.dumps(metadata) + "\n"
    )


def import_rdd_tree(spark: SparkSession, path: str, model_id: int) -> DataFrame:
    """Like ``import_tree``, but for a tree saved by the older ``pyspark.mllib``, whose node IDs need no renumbering."""
    return spark.read.parquet(f"{path}/data").selectExpr(
        f"bigint({model_id}) AS model_id",
        "bigint(nodeId) AS node_no",
        f"if(isLeaf, {LEAF}, split.feature) AS feature_no",
        "if(isLeaf, 0D, split.threshold) AS threshold",
        "int(predict.predict) AS node_class",
        "if(predict.predict = 1, predict.prob, 1 - predict.prob) AS click_prob",
    )


def score_out_of_fold(
    examples: DataFrame,
    settings: TreeSettings,
    num_folds: int,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add ``fold`` and score each row with a tree trained on the other folds. The trees are trained concurrently."""
    examples_with_fold = examples.withColumn("fold", assign_fold(num_folds, seed=seed))
    with cached_vectors(examples_with_fold, "fold") as vectors:
        fit_jobs = [
            partial(
                fit_vectors, vectors.filter(f"fold != {fold}"), settings, fold, seed
            )
            for fold in range(num_folds)
        ]
        trees = run_concurrently(examples.sparkSession, fit_jobs)
    return (
        Forest(union_all(trees))
        .score_by_id(examples_with_fold.withColumn("model_id", col("fold")))
        .drop("model_id")
    )
