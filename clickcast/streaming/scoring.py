"""Streaming inference on incoming lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from clickcast.layouts import Layout
from clickcast.models.forest import Forest
from clickcast.operators.lines import valid_examples
from clickcast.sources.store import AppendTable, SnapshotTable
from clickcast.sources.tables import SCHEMAS
from clickcast.streaming.base import StreamJob

_PREDICTION_SCHEMA = (
    "line_id bigint, label double, leaf_no bigint, prediction double, click_prob double"
)


class TreeScoring(StreamJob):
    """Scores each valid line with a single decision tree and appends the result to ``predictions``.

    The model from the first run is persisted in ``tree`` and reused after every restart.
    """

    def __init__(self, spark: SparkSession, output: str, layout: Layout, tree: Forest):
        super().__init__(spark, output)
        self._layout = layout
        tree_snapshot = SnapshotTable(spark, f"{output}/tree", SCHEMAS["tree_nodes"])
        if tree_snapshot.version() is None:
            tree_snapshot.replace(tree.nodes)
        else:
            tree = Forest(tree_snapshot.read())
        self._tree = tree
        self.predictions = AppendTable(
            spark, f"{output}/predictions", _PREDICTION_SCHEMA
        )

    def _writer(self, lines_df: DataFrame) -> DataStreamWriter:
        return self._each_batch(lines_df, self._score)

    def _score(self, lines_df: DataFrame, batch_id: int) -> None:
        scored_df = self._tree.score(
            valid_examples(lines_df, self._layout).select(
                "line_id", "label", "features"
            )
        )
        self.predictions.append(
            scored_df.withColumnRenamed("probability", "click_prob"), batch_id
        )

    def result(self) -> DataFrame:
        return self.predictions.read()
