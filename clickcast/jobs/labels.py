"""Merge late-arriving updates into a persistent table of impression labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from clickcast.distributed.frames import run_concurrently
from clickcast.distributed.workspace import releasing_scratch
from clickcast.operators.labels import (
    LABELS,
    apply_label_updates,
    find_unmatched_updates,
)
from clickcast.sources.store import HistoryTable, SnapshotTable
from clickcast.sources.tables import SCHEMAS

_LOGGED_SCHEMA = "impression_id bigint, clicked int, booked int"
_LABEL_SCHEMA = _LOGGED_SCHEMA + ", update_count bigint, changed boolean"


class LabelStore:
    """Deduplicated ``logged`` and ``updates`` history, plus the ``labels`` and ``unmatched`` tables derived from it.

    Labels depend only on the deduplicated history, so merges are idempotent: rows can arrive in any order, in any
    batches and more than once, and an interrupted merge is safe to retry. An update for an unknown impression stays in
    ``unmatched`` and is applied if the impression is logged later.

    All four tables are partitioned by ``bucket``, with ranges of consecutive impression ids assigned round-robin. A
    merge reads and rewrites only the buckets in its input, and updates to recent impressions affect only a few buckets.
    """

    BUCKETS = 1024
    IDS_PER_RUN = 1 << 22

    def __init__(self, spark: SparkSession, output: str):
        self._spark = spark
        self._logged = HistoryTable(spark, f"{output}/logged", _LOGGED_SCHEMA, "bucket")
        self._updates = HistoryTable(
            spark, f"{output}/updates", SCHEMAS["label_updates"], "bucket"
        )
        self.labels = SnapshotTable(
            spark, f"{output}/labels", _LABEL_SCHEMA + ", bucket bigint", ["bucket"]
        )
        self.unmatched = SnapshotTable(
            spark, f"{output}/unmatched", self._updates.schema, ["bucket"]
        )

    def merge(self, impressions: DataFrame, updates: DataFrame) -> DataFrame:
        """Merge new impressions and a batch of updates, then read back and return the full label table."""
        bucket = expr(f"pmod(impression_id div {self.IDS_PER_RUN}, {self.BUCKETS})")
        logged_df = impressions.select("impression_id", *LABELS).withColumn(
            "bucket", bucket
        )
        updates = updates.withColumn("bucket", bucket)
        affected_buckets = [
            row.bucket
            for row in logged_df.select("bucket")
            .union(updates.select("bucket"))
            .distinct()
            .collect()
        ]

        def append_new_rows(
            table: HistoryTable, df: DataFrame, join_key: str
        ) -> DataFrame:
            table.append(
                df.distinct().join(table.read(affected_buckets), join_key, "left_anti")
            )
            return table.read(affected_buckets)

        with releasing_scratch(self._spark):
            logged_history, update_history = run_concurrently(
                self._spark,
                [
                    lambda: append_new_rows(self._logged, logged_df, "impression_id"),
                    lambda: append_new_rows(self._updates, updates, "update_id"),
                ],
            )
            self.labels.replace_partitions(
                apply_label_updates(logged_history, update_history).withColumn(
                    "bucket", bucket
                ),
                affected_buckets,
            )
            merged_df = self.labels.read().filter(col("bucket").isin(affected_buckets))
            self.unmatched.replace_partitions(
                find_unmatched_updates(merged_df, update_history), affected_buckets
            )
        return self.labels.read().drop("bucket")
