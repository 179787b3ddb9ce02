"""Streaming ingestion of CSV extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, to_date
from pyspark.sql.streaming import DataStreamWriter

from clickcast.distributed.frames import run_concurrently, create_local_df
from clickcast.errors import InvalidInputError
from clickcast.functions.fields import passes_fast_validation
from clickcast.jobs.common import write_report
from clickcast.layouts import Layout
from clickcast.operators.lines import invalid_lines, malformed_lines, to_typed_records
from clickcast.sources.csv_lines import number_lines, scan_text, warn_of_hidden_files
from clickcast.sources.store import AppendTable
from clickcast.sources.tables import LINES_SCHEMA, create_file_stream_reader
from clickcast.streaming.base import StreamJob

_QUARANTINE_SCHEMA = """
    file_name string, line_no bigint, reason string, field_count int, field_no int, field_text string,
    line_text string"""


def _empty_lines_df(spark: SparkSession) -> DataFrame:
    return create_local_df(spark, [], LINES_SCHEMA)


class LineIngest(StreamJob):
    """Routes valid lines to ``examples`` and invalid lines, unmodified and with a status, to ``rejects``.

    A file's header and its repeats may arrive in different batches, so headers are rejected like any invalid line.
    """

    def __init__(self, spark: SparkSession, output: str, layout: Layout):
        super().__init__(spark, output)
        self._layout = layout
        self.examples = AppendTable(
            spark,
            f"{output}/examples",
            to_typed_records(_empty_lines_df(spark), layout).schema,
        )
        self.rejects = AppendTable(
            spark, f"{output}/rejects", LINES_SCHEMA + ", status string"
        )

    def _writer(self, lines_df: DataFrame) -> DataStreamWriter:
        return lines_df.writeStream.foreachBatch(self._route)

    def _route(self, lines_df: DataFrame, batch_id: int) -> None:
        examples_df = to_typed_records(lines_df, self._layout)
        rejects_df = invalid_lines(lines_df, self._layout).withColumnRenamed(
            "reason", "status"
        )
        run_concurrently(
            self.spark,
            [
                lambda: self.examples.append(examples_df, batch_id),
                lambda: self.rejects.append(rejects_df, batch_id),
            ],
        )

    def result(self) -> DataFrame:
        """Return the union of both tables: every line with its ``status`` and either typed fields or raw text."""
        valid_df = self.examples.read().withColumn("status", lit("valid"))
        return valid_df.unionByName(self.rejects.read(), allowMissingColumns=True)


class CsvFolderIngest(StreamJob):
    """Loads a directory of CSV files into ``records``, partitioned by search date, and ``quarantine``.

    The checkpoint tracks processed files, so later loads read only unprocessed ones, regardless of file age.
    Files that Spark treats as hidden are listed in the ``report``.
    """

    def __init__(self, spark: SparkSession, output: str, layout: Layout):
        super().__init__(spark, output)
        self._layout = layout
        stored_fields = self._as_at_first_start({"fields": layout.fields})["fields"]
        if stored_fields != list(layout.fields):
            raise InvalidInputError(
                f"{output} holds records of another layout, with {len(stored_fields)} fields"
            )
        schema = self._dated(_empty_lines_df(spark).drop("line_id")).schema
        self.records = AppendTable(
            spark, f"{output}/records", schema, partition_by=["search_date"]
        )
        self.quarantine = AppendTable(spark, f"{output}/quarantine", _QUARANTINE_SCHEMA)

    def load(self, input_dir: str) -> DataFrame:
        """Recursively load new files from ``input_dir`` and return all records."""
        records_df = self.catch_up(
            scan_text(create_file_stream_reader(self.spark), input_dir)
        )
        write_report(
            self.spark,
            self.output,
            {"hidden_files": warn_of_hidden_files(self.spark, input_dir)},
        )
        return records_df

    def _writer(self, raw_df: DataFrame) -> DataStreamWriter:
        return self._each_batch(raw_df, self._load_files)

    def _load_files(self, raw_df: DataFrame, batch_id: int) -> None:
        lines_df, flagged_df = number_lines(
            raw_df, pick=~passes_fast_validation(self._layout)
        )
        # Rebalancing limits the number of files per date while still splitting a skewed date across tasks.
        records_df = self._dated(lines_df).hint("rebalance", "search_date")
        run_concurrently(
            self.spark,
            [
                lambda: self.records.append(records_df, batch_id),
                lambda: self.quarantine.append(
                    malformed_lines(flagged_df, self._layout), batch_id
                ),
            ],
        )

    def _dated(self, lines_df: DataFrame) -> DataFrame:
        return to_typed_records(lines_df, self._layout).withColumn(
            "search_date", to_date("searched_at")
        )

    def result(self) -> DataFrame:
        return self.records.read()
