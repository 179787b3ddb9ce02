"""Streaming jobs that retain full history, because a duplicate or a join match may arrive arbitrarily late.

No watermark can bound this state, and a state store would have to hold the whole log on the executors. Instead,
previously seen rows are stored as time-partitioned Parquet on shared storage, and each micro-batch lists and reads
only the days that could contain matches for its rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, floor, to_date, unix_date
from pyspark.sql.streaming import DataStreamWriter

from clickcast.distributed.frames import run_concurrently
from clickcast.distributed.joins import Lookup
from clickcast.functions.metrics import is_known_label
from clickcast.operators.evaluation import has_valid_score, served_prediction
from clickcast.operators.impressions import (
    TALLIES,
    count_aggregates,
    search_date,
    merge_count_aggregates,
    label_rate_columns,
)
from clickcast.sources.store import AppendTable, HistoryTable, KeyedTable
from clickcast.streaming.base import StreamJob, collect_distinct_days

_DAYS_PER_PARTITION = 14


def _epoch_day(timestamp: Column | str) -> Column:
    return unix_date(to_date(timestamp)).alias("day")


def _build_in_predicate(column: str, values: Iterable[int]) -> str:
    return f"{column} IN ({', '.join(map(str, values)) or 'NULL'})"


class StreamDeduplicator:
    """Deduplicates a stream across micro-batches, storing each row under the first batch it appears in.

    Rows with the same ``key`` are exact duplicates. They share a ``day``, so only that day needs to be checked.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, key: str):
        self._table = HistoryTable(spark, path, schema + ", day int", "fortnight")
        self._key = key

    def add(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Store and return the rows not seen in any earlier batch."""
        partition_expr = floor(col("day") / _DAYS_PER_PARTITION)
        new_df = (
            batch_df.withColumn("fortnight", partition_expr)
            .select(*self._table.schema.names)
            .distinct()
        )
        if batch_id:
            new_df = new_df.join(
                self.read(collect_distinct_days(batch_df, "day"), before=batch_id),
                self._key,
                "left_anti",
            )
        partitions = self._table.append(
            new_df.sortWithinPartitions("fortnight", "day"), batch_id
        )
        return self._table.read(partitions, range(batch_id, batch_id + 1)).drop(
            "fortnight"
        )

    def read(self, days: Sequence[int], before: int) -> DataFrame:
        """Read the rows for the given days from batches with an ID less than ``before``."""
        partitions = {day // _DAYS_PER_PARTITION for day in days}
        return (
            self._table.read(partitions, range(before))
            .filter(_build_in_predicate("day", days))
            .drop("fortnight")
        )


class PropertyRates(StreamJob):
    """Maintains running counts and rates per property in ``features``, based on deduplicated impressions."""

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        impression_schema = "impression_id bigint, property_id bigint, search_date date, clicked int, booked int"
        self._seen = StreamDeduplicator(
            spark, f"{output}/impressions", impression_schema, "impression_id"
        )
        count_fields = ", ".join(f"{name} bigint" for name in TALLIES)
        schema = f"property_id bigint, {count_fields}, click_rate double, booking_rate double, last_search_date date"
        self.features = KeyedTable(spark, f"{output}/features", schema, ["property_id"])

    def _writer(self, impressions_df: DataFrame) -> DataStreamWriter:
        valid_df = impressions_df.filter("property_id IS NOT NULL").select(
            "impression_id",
            "property_id",
            search_date(),
            "clicked",
            "booked",
            _epoch_day("logged_at"),
        )
        return self._each_batch(valid_df, self._update)

    def _update(self, batch_df: DataFrame, batch_id: int) -> None:
        new_df = self._seen.add(batch_df, batch_id).withColumnRenamed(
            "search_date", "last_search_date"
        )
        max_search_date = F.max("last_search_date").alias("last_search_date")
        totals_df = new_df.groupBy("property_id").agg(
            *count_aggregates(), max_search_date
        )
        if batch_id:
            previous_df = self.features.read(before=batch_id).join(
                totals_df, "property_id", "left_semi"
            )
            combined_df = totals_df.unionByName(previous_df.select(*totals_df.columns))
            totals_df = combined_df.groupBy("property_id").agg(
                *merge_count_aggregates(), max_search_date
            )
        self.features.upsert(totals_df.select("*", *label_rate_columns()), batch_id)

    def result(self) -> DataFrame:
        return self.features.read().select(
            "property_id", "shown", "click_rate", "booking_rate", "last_search_date"
        )


class LateLabelJoin(StreamJob):
    """Joins served scores to the label updates that follow within ``window_days`` and appends them to ``pairs``.

    Each pair is written by the batch in which its second row arrives: new scores are joined to all updates so far,
    and new updates are joined to scores from earlier batches.
    """

    def __init__(self, spark: SparkSession, output: str, window_days: int = 7):
        super().__init__(spark, output)
        self._window_days = window_days
        score_schema = "score_id bigint, impression_id bigint, scored_at timestamp_ntz, model_name string, prediction double"
        update_schema = "update_id bigint, impression_id bigint, updated_at timestamp_ntz, clicked int, booked int"
        pair_schema = "score_id bigint, update_id bigint, model_name string, prediction double, clicked int, booked int"
        self._scores = StreamDeduplicator(
            spark, f"{output}/scores", score_schema, "score_id"
        )
        self._updates = StreamDeduplicator(
            spark, f"{output}/updates", update_schema, "update_id"
        )
        self.pairs = AppendTable(spark, f"{output}/pairs", pair_schema)

    def _writer(
        self, score_log_df: DataFrame, label_updates_df: DataFrame
    ) -> DataStreamWriter:
        scores_df = score_log_df.filter(has_valid_score()).select(
            "score_id",
            "impression_id",
            "scored_at",
            "model_name",
            served_prediction().alias("prediction"),
        )
        updates_df = label_updates_df.filter(
            is_known_label("clicked") | is_known_label("booked")
        )
        combined_df = scores_df.unionByName(updates_df, allowMissingColumns=True)
        events_df = combined_df.select(
            "*", _epoch_day(coalesce("scored_at", "updated_at"))
        )
        return self._each_batch(events_df, self._join)

    def _join(self, batch_df: DataFrame, batch_id: int) -> None:
        new_scores_df, new_updates_df = run_concurrently(
            self.spark,
            [
                lambda: self._scores.add(
                    batch_df.filter("score_id IS NOT NULL"), batch_id
                ),
                lambda: self._updates.add(
                    batch_df.filter("update_id IS NOT NULL"), batch_id
                ),
            ],
        )
        pairs_df = self._pair(
            new_scores_df,
            self._updates.read(self._reach(new_scores_df, +1), before=batch_id + 1),
        )
        if batch_id:
            previous_scores_df = self._scores.read(
                self._reach(new_updates_df, -1), before=batch_id
            )
            pairs_df = pairs_df.unionByName(
                self._pair(previous_scores_df, new_updates_df)
            )
        self.pairs.append(pairs_df, batch_id)

    def _reach(self, df: DataFrame, direction: int) -> list[int]:
        """Return the days that could contain join matches for ``df``, looking forward (+1) or backward (-1)."""
        offsets = [direction * offset for offset in range(self._window_days + 1)]
        return sorted(
            {
                day + offset
                for day in collect_distinct_days(df, "day")
                for offset in offsets
            }
        )

    def _pair(self, scores_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        """Join on impression ID and a window-sized time bucket to avoid comparing rows far apart in time."""
        bucket_expr = f"floor(day / {max(self._window_days, 1)})"
        scores_df = scores_df.selectExpr("* EXCEPT (day)", f"{bucket_expr} AS period")
        updates_df = updates_df.selectExpr(
            "* EXCEPT (day)",
            f"explode(array({bucket_expr} - 1, {bucket_expr})) AS period",
        )
        in_window = f"updated_at BETWEEN scored_at AND scored_at + INTERVAL {self._window_days} DAYS"
        pairs_df = (
            Lookup(updates_df, ["impression_id", "period"])
            .pair(scores_df, "score_id", "update_id")
            .filter(in_window)
        )
        return pairs_df.select(*self.pairs.schema.names)

    def result(self) -> DataFrame:
        return self.pairs.read()
