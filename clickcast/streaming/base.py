"""Base classes and shared helpers for streaming jobs."""

from __future__ import annotations

import uuid
from abc import ABC, abstractmethod
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from clickcast.distributed.workspace import releasing_scratch
from clickcast.sources.store import Journal, KeyedTable

_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


class StreamJob(ABC):
    """A streaming job that stores its checkpoint and tables under ``output`` and resumes from them on restart.

    Spark replays an unfinished micro-batch with the same batch ID and rows, and table commits are idempotent per
    batch ID. Together, these give exactly-once results.
    """

    def __init__(self, spark: SparkSession, output: str):
        self.spark = spark
        self.output = output

    def start(self, *streams: DataFrame, **trigger_kwargs) -> StreamingQuery:
        """Start the query in the background. Keyword arguments are passed to ``DataStreamWriter.trigger``."""
        writer = self._writer(*streams).option(
            "checkpointLocation", f"{self.output}/checkpoint"
        )
        return (writer.trigger(**trigger_kwargs) if trigger_kwargs else writer).start()

    def catch_up(self, *streams: DataFrame) -> DataFrame:
        """Process all available data, stop, and return the result."""
        self.start(*streams, availableNow=True).awaitTermination()
        return self.result()

    def _each_batch(
        self, stream_df: DataFrame, process_batch: Callable[[DataFrame, int], None]
    ) -> DataStreamWriter:
        """Build a ``foreachBatch`` sink that processes each micro-batch and then releases its scratch data."""

        def process_and_clean_up(batch_df: DataFrame, batch_id: int) -> None:
            with releasing_scratch(self.spark):
                process_batch(batch_df, batch_id)

        return stream_df.writeStream.foreachBatch(process_and_clean_up)

    def _as_at_first_start(self, parameters: dict) -> dict:
        """Persist the parameters on the first run and return the persisted values on every run.

        This prevents results from a newer model from being mixed with earlier results.
        """
        journal = Journal(self.spark, f"{self.output}/parameters")
        if journal.latest_folder() is None:
            journal.write(parameters)
        return journal.latest()

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the job's current result from its output tables."""

    @abstractmethod
    def _writer(self, *streams: DataFrame) -> DataStreamWriter:
        """Build the query and its sink, without a checkpoint location or trigger."""


class AggregateJob(StreamJob):
    """Maintains a low-cardinality streaming aggregate in ``table`` by upserting the groups each batch updates."""

    # Each state partition writes a file per batch, so a large cluster's shuffle setting would create thousands.
    MAX_STATE_PARTITIONS = 8

    def __init__(self, spark: SparkSession, output: str, table: KeyedTable):
        super().__init__(spark, output)
        self.table = table

    def start(self, *streams: DataFrame, **trigger_kwargs) -> StreamingQuery:
        # State partitions can only be set per session, so pass the stream to a new session via a global temp view.
        (stream_df,), session, view_name = (
            streams,
            self.spark.newSession(),
            f"stream_{uuid.uuid4().hex}",
        )
        for key, value in self.spark.conf.getAll.items():
            if session.conf.isModifiable(key):
                session.conf.set(key, value)
        session.conf.set(
            _SHUFFLE_PARTITIONS,
            min(int(session.conf.get(_SHUFFLE_PARTITIONS)), self.MAX_STATE_PARTITIONS),
        )
        stream_df.createGlobalTempView(view_name)
        try:
            return super().start(
                session.table(
                    f"{session.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
                ),
                **trigger_kwargs,
            )
        finally:
            self.spark.catalog.dropGlobalTempView(view_name)

    def result(self) -> DataFrame:
        return self.table.read()

    @abstractmethod
    def _aggregate(self, stream_df: DataFrame) -> DataFrame:
        """Aggregate the stream into rows for the output table."""

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return (
            self._aggregate(stream_df)
            .writeStream.outputMode("update")
            .foreachBatch(self._upsert)
        )

    def _upsert(self, updates_df: DataFrame, batch_id: int) -> None:
        if self.table.folder_of(batch_id):
            # The rows are already committed, but a replayed batch must still run for Spark to commit its state.
            updates_df.write.format("noop").mode("append").save()
        else:
            self.table.upsert(updates_df, batch_id)


def collect_distinct_days(df: DataFrame, column: str) -> list:
    """Collect the sorted distinct values of a day column. The result size is bounded by the date range."""
    return sorted(row[0] for row in df.select(column).distinct().collect())
