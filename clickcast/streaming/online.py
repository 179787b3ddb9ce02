"""Online learning: one gradient step for each day of newly landed lines."""

from __future__ import annotations

from dataclasses import asdict
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import desc, posexplode, to_date, unix_date
from pyspark.sql.streaming import DataStreamWriter

from clickcast.distributed.frames import create_local_df
from clickcast.layouts import Layout
from clickcast.models.descent import DescentState, DescentSettings, fit_incrementally
from clickcast.models.linear import LinearModel, Scaler
from clickcast.operators.lines import valid_examples
from clickcast.sources.store import HistoryTable, KeyedTable
from clickcast.streaming.base import StreamJob

_EXAMPLE_SCHEMA = "line_id bigint, label double, features array<double>"
_VERSION_SCHEMA = "landed_date date, step int, line_count bigint, weights array<double>"
_EPOCH = date(1970, 1, 1)


def _landed_epoch_day() -> Column:
    return unix_date("landed_date")


class OnlineLogisticRegression(StreamJob):
    """Stores the model weights after each daily gradient step in ``versions``.

    Each day's gradient depends on all earlier days, and a batch may contain a partial day or late data. Examples
    are therefore partitioned by day, and each batch recomputes the steps from the earliest affected day. When
    lines arrive in order, only the current day is recomputed.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        layout: Layout,
        model: LinearModel,
        settings: DescentSettings = DescentSettings(),
    ):
        super().__init__(spark, output)
        self._layout = layout
        initial_params = self._as_at_first_start(asdict(model))
        self._start = DescentState(
            LinearModel(
                Scaler.from_dict(initial_params["scaler"]),
                tuple(initial_params["weights"]),
            ),
            settings,
        )
        self.examples = HistoryTable(
            spark, f"{output}/examples", _EXAMPLE_SCHEMA, "day_no"
        )
        self.versions = KeyedTable(
            spark, f"{output}/versions", _VERSION_SCHEMA, ["landed_date"]
        )

    def _writer(self, lines_df: DataFrame) -> DataStreamWriter:
        return lines_df.withColumn(
            "landed_date", to_date("landed_at")
        ).writeStream.foreachBatch(self._learn)

    def _learn(self, lines_df: DataFrame, batch_id: int) -> None:
        affected_days = self.examples.append(
            valid_examples(lines_df, self._layout).withColumn(
                "day_no", _landed_epoch_day()
            ),
            batch_id,
        )
        if not affected_days or self.versions.folder_of(batch_id):
            return
        days = [day for day in self.examples.partitions() if day >= affected_days[0]]
        steps = fit_incrementally(
            self.examples.read(days), "day_no", days, self._descent_before(days[0])
        )
        version_rows = [
            (_EPOCH + timedelta(day), state.iteration, line_count, state.model.weights)
            for day, (state, line_count) in zip(days, steps, strict=True)
        ]
        self.versions.upsert(
            create_local_df(self.spark, version_rows, self.versions.schema), batch_id
        )

    def _descent_before(self, day: int) -> DescentState:
        prev_version = (
            self.versions.read()
            .filter(_landed_epoch_day() < day)
            .orderBy(desc("landed_date"))
            .first()
        )
        if prev_version is None:
            return self._start
        return self._start.resumed(
            {
                "weights": prev_version.weights,
                "iteration": prev_version.step,
                "converged": False,
            }
        )

    def result(self) -> DataFrame:
        exploded_weights = posexplode("weights").alias("feature_no", "weight")
        return self.versions.read().select(
            "landed_date", exploded_weights, "line_count"
        )
