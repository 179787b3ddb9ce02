"""Features and base rates from the typed impression log.

The log contains duplicates. Rows with the same ``impression_id`` are identical, so they are deduplicated after
column pruning, either by a hash aggregate that removes most duplicates before the shuffle, or as part of a sort
that the next step already requires.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    count,
    row_number,
    to_date,
    trunc,
    try_divide,
    xxhash64,
)

from clickcast.distributed.joins import hot_keys, lookup_join
from clickcast.distributed.workspace import materialize
from clickcast.functions.arrays import array_of

# The count columns used to compute rates, each mapped to the SQL condition for the impressions it counts.
TALLIES = {
    "shown": "true",
    "click_count": "clicked = 1",
    "click_known": "clicked IN (0, 1)",
    "booking_count": "booked = 1",
    "booking_known": "booked IN (0, 1)",
    "after_click_count": "clicked = 1 AND booked = 1",
    "after_click_known": "clicked = 1 AND booked IN (0, 1)",
}

# Fraction of the log sampled to detect hot keys. It only affects partitioning, not results.
_SAMPLED_FOR_HOT_IDS = 0.01


def deduplicate_impressions(
    impressions: DataFrame, *columns: Column | str, sorted_by: Sequence[str] = ()
) -> DataFrame:
    """Return one row per impression, with ``impression_id`` and the given columns.

    With ``sorted_by``, rows are repartitioned by the first of those columns, which should have no hot keys, and sorted
    by all of them. A downstream window in that order then needs no additional shuffle or sort.
    """
    projected = impressions.select("impression_id", *columns)
    if not sorted_by:
        return projected.distinct()
    dedup_window = Window.partitionBy(
        *sorted_by, *projected.drop(*sorted_by).columns
    ).orderBy("impression_id")
    numbered = projected.repartition(sorted_by[0]).withColumn(
        "_copy", row_number().over(dedup_window)
    )
    return numbered.filter("_copy = 1").drop("_copy")


def feature_vector(feature_exprs: Sequence[str]) -> Column:
    """Build a feature array from SQL expressions, imputing null, NaN and infinite values with 0."""
    return array_of(
        f"if(abs(double({expr})) < double('inf'), double({expr}), 0D)"
        for expr in feature_exprs
    )


def search_date() -> Column:
    return to_date("searched_at").alias("search_date")


def search_month() -> Column:
    return trunc(to_date("searched_at"), "month").alias("search_month")


def count_aggregates() -> list[Column]:
    """Return aggregate expressions that compute the ``TALLIES`` counts over deduplicated impressions."""
    return [
        F.expr(f"count_if({condition}) AS {name}")
        for name, condition in TALLIES.items()
    ]


def merge_count_aggregates() -> list[Column]:
    """Return aggregate expressions that sum partial ``TALLIES`` counts."""
    return [F.expr(f"sum({name}) AS {name}") for name in TALLIES]


def label_rate_columns() -> list[Column]:
    """Return expressions for the positive rates among known labels."""
    return [
        F.expr("try_divide(click_count, click_known) AS click_rate"),
        F.expr("try_divide(booking_count, booking_known) AS booking_rate"),
        F.expr(
            "try_divide(after_click_count, after_click_known) AS booking_rate_after_click"
        ),
    ]


def compute_base_rates(impressions: DataFrame) -> DataFrame:
    """Compute click and booking rates overall, by site, and by destination within site.

    Impressions are pre-aggregated by search before being expanded into the three grouping sets. The overall row is
    returned even if the log is empty.
    """
    keys = ["search_id", "site", "destination_id"]
    grain_sql = """CASE WHEN grouping(site) = 1 THEN 'all'
                    WHEN grouping(destination_id) = 1 THEN 'site' ELSE 'destination' END"""
    zero_counts = [f"0L AS {name}" for name in TALLIES]
    zero_totals = impressions.sparkSession.range(1, numPartitions=1).selectExpr(
        "'all' AS grain", *zero_counts
    )
    return (
        deduplicate_impressions(impressions, *keys, "clicked", "booked")
        .groupBy(*keys)
        .agg(*count_aggregates())
        .groupingSets([keys[:1], keys[:2], keys], *keys)
        .agg(F.expr(f"{grain_sql} AS grain"), *merge_count_aggregates())
        .unionByName(zero_totals, allowMissingColumns=True)
        .groupBy("grain", *keys[1:])
        .agg(count("search_id").alias("searches"), *merge_count_aggregates())
        .select(
            "grain",
            *keys[1:],
            "shown",
            "searches",
            "click_count",
            "booking_count",
            *label_rate_columns(),
        )
    )


def with_click_history(impressions: DataFrame, entities: Sequence[str]) -> DataFrame:
    """Add ``<entity>_shown`` and ``<entity>_click_rate``, computed per ``<entity>_id`` over strictly earlier days.

    Expects deduplicated, materialized impressions with ``search_date`` and ``clicked``. Running sums are computed over
    daily totals, so even the most frequently shown property contributes only one row per day to its window.
    """
    enriched = impressions
    for entity in entities:
        keys = [f"{entity}_id", "search_date"]
        history_window = (
            Window.partitionBy(keys[0])
            .orderBy("search_date")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        labeled_count = F.sum("known").over(history_window)
        click_count = F.sum("clicks").over(history_window)
        history = (
            impressions.dropna(subset=keys)
            .groupBy(*keys)
            .agg(
                F.expr("count_if(clicked IN (0, 1)) AS known"),
                F.expr("count_if(clicked = 1) AS clicks"),
            )
            .select(
                *keys,
                labeled_count.alias(f"{entity}_shown"),
                try_divide(click_count, labeled_count).alias(f"{entity}_click_rate"),
            )
        )
        row_id_column = "impression_id" if enriched is impressions else None
        enriched = lookup_join(enriched, history, keys, row_id_column).fillna(
            {f"{entity}_shown": 0}
        )
    return enriched


def deduplicate_with_click_history(
    impressions: DataFrame, entity: str, *kept: str
) -> DataFrame:
    """Each logged impression once, with ``search_date``, ``clicked``, ``kept`` and one subject's click history.

    For a subject whose ids are shown so seldom that its daily totals would be nearly as large as the log. Its ordinary
    ids are shuffled once, both to drop copies and to count earlier days. Only hot ids go through daily totals.
    """
    key = f"{entity}_id"
    columns = [key, search_date(), "clicked", *kept]
    hot_key_hashes = hot_keys(
        materialize(impressions.select(key).sample(_SAMPLED_FOR_HOT_IDS, seed=0)), [key]
    )
    keyed = impressions.withColumn("_key", xxhash64(key))

    def count_over_prior_days(condition: str) -> Column:
        return F.expr(
            f"""
            count_if({condition} AND {key} IS NOT NULL AND search_date IS NOT NULL)
            OVER (PARTITION BY {key} ORDER BY search_date RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""
        )

    labeled_count = count_over_prior_days(TALLIES["click_known"])
    click_count = count_over_prior_days(TALLIES["click_count"])
    history_columns = {
        f"{entity}_shown": labeled_count,
        f"{entity}_click_rate": try_divide(click_count, labeled_count),
    }
    non_hot_rows = keyed.join(broadcast(hot_key_hashes), "_key", "left_anti")
    enriched = deduplicate_impressions(
        non_hot_rows, *columns, sorted_by=[key, "search_date"]
    ).withColumns(history_columns)
    if not hot_key_hashes.isEmpty():
        hot_rows = materialize(
            deduplicate_impressions(
                keyed.join(broadcast(hot_key_hashes), "_key", "left_semi"), *columns
            )
        )
        enriched = enriched.unionByName(with_click_history(hot_rows, [entity]))
    return enriched.drop(key)
