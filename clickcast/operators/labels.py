"""Resolve final outcomes from logged labels and late-arriving updates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct, when

from clickcast.distributed.joins import lookup_join
from clickcast.functions.metrics import is_known_label
from clickcast.operators.impressions import deduplicate_impressions

LABELS = ("clicked", "booked")


def apply_label_updates(
    impressions: DataFrame, updates: DataFrame, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Return each impression's updated labels, with ``update_count``, ``changed`` and any ``extra_columns``.

    Expects deduplicated updates. Each label comes from the latest update that sets it, ordered by ``updated_at`` and
    then ``update_id``. Both sides are reduced to one row per impression before the join, so it has no hot keys.
    """
    latest_labels = [
        F.max(when(is_known_label(label), struct("updated_at", "update_id", label)))[
            label
        ].alias(f"new_{label}")
        for label in LABELS
    ]
    latest_updates = updates.groupBy("impression_id").agg(
        count("*").alias("update_count"), *latest_labels
    )
    final_labels = {label: coalesce(f"new_{label}", label) for label in LABELS}
    is_unchanged = final_labels["clicked"].eqNullSafe(col("clicked")) & final_labels[
        "booked"
    ].eqNullSafe(col("booked"))
    return (
        deduplicate_impressions(impressions, *extra_columns, *LABELS)
        .join(latest_updates, "impression_id", "left")
        .select(
            "impression_id",
            *extra_columns,
            *[value.alias(label) for label, value in final_labels.items()],
            coalesce("update_count", lit(0)).alias("update_count"),
            (~is_unchanged).alias("changed"),
        )
    )


def find_unmatched_updates(
    updated_impressions: DataFrame, updates: DataFrame
) -> DataFrame:
    """Return the updates whose ``impression_id`` is missing from the output of ``apply_label_updates``."""
    referenced_ids = updates.select(
        "impression_id", lit(True).alias("is_unknown")
    ).distinct()
    unmatched_ids = referenced_ids.join(
        updated_impressions.filter("update_count > 0"), "impression_id", "left_anti"
    )
    return (
        lookup_join(updates, unmatched_ids, ["impression_id"])
        .filter("is_unknown")
        .select(*updates.columns)
    )
