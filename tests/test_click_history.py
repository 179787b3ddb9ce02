"""Tests historical click rates for properties with and without key skew. The logs are synthetic."""

from collections import Counter
from datetime import datetime

import pytest
from pyspark.sql.functions import spark_partition_id, xxhash64

from clickcast.distributed.frames import create_local_df
from clickcast.operators import impressions
from clickcast.plans.features import click_rate_features
from tests import odd_tables

COLUMNS = ("impression_id", "searched_at", "property_id", "destination_id", "clicked")


def collect_click_rate_features(spark, base_dir, rows):
    data_dir = odd_tables.write(
        {"impressions": [dict(zip(COLUMNS, row, strict=True)) for row in rows]},
        base_dir,
    )
    return Counter(map(tuple, click_rate_features(spark, data_dir).collect()))


def test_non_skewed_properties_are_shuffled_once(spark, tmp_path, monkeypatch, capsys):
    dataframe_cls = type(spark.range(0))
    original_checkpoint = dataframe_cls.checkpoint

    def explain_and_checkpoint(df):
        df.explain()
        return original_checkpoint(df)

    monkeypatch.setattr(dataframe_cls, "checkpoint", explain_and_checkpoint)
    collect_click_rate_features(
        spark, tmp_path, [(i, datetime(2024, 3, 1), i, 5, 1) for i in range(20)]
    )
    shuffles = [
        line
        for line in capsys.readouterr().out.splitlines()
        if "Exchange hashpartitioning" in line
    ]
    assert sum("property_id" in line for line in shuffles) == 1


@pytest.mark.parametrize(
    "hot", [[], [9], [8, 9, None]], ids=["none hot", "one hot", "all hot"]
)
def test_handles_nulls_duplicates_and_unknown_labels_regardless_of_hot_keys(
    spark, tmp_path, monkeypatch, hot
):
    hot_keys_df = create_local_df(spark, zip(hot), "id bigint").select(
        xxhash64("id").alias("_key")
    )
    monkeypatch.setattr(impressions, "hot_keys", lambda df, keys: hot_keys_df)
    first_day = datetime(2024, 3, 1)
    second_day = datetime(2024, 3, 2)
    later_day = datetime(2024, 5, 1)
    expected = {
        (1, first_day, 9, 5, 1): (0, None, 0, None),
        (2, datetime(2024, 3, 1, 23, 59, 59), 9, 5, 0): (0, None, 0, None),
        (3, None, 9, 5, 1): (0, None, 0, None),
        (4, first_day, None, None, 1): (0, None, 0, None),
        (5, second_day, None, 5, 0): (0, None, 2, 0.5),
        (6, second_day, 9, None, 2): (2, 0.5, 0, None),
        (7, second_day, 9, 5, 0): (2, 0.5, 2, 0.5),
        (7, second_day, 9, 5, 1): (2, 0.5, 2, 0.5),
        (8, later_day, 8, 6, None): (0, None, 0, None),
        (None, later_day, 9, 5, None): (4, 0.5, 5, 0.4),
    }
    actual = collect_click_rate_features(spark, tmp_path, [*expected, *expected])
    assert actual == Counter((row[0], *features) for row, features in expected.items())


def test_empty_log_produces_no_features(spark, tmp_path):
    assert not collect_click_rate_features(spark, tmp_path, [])


@pytest.mark.parametrize("hot_id", ["3", "NULL"])
def test_hot_property_is_spread_across_partitions(spark, hot_id):
    log_df = spark.range(60_000, numPartitions=4).selectExpr(
        "id AS impression_id",
        "make_timestamp_ntz(2024, 3, 1 + id % 2, 0, 0, 0) AS searched_at",
        f"if(id % 3 = 0, {hot_id}, id % 4001) AS property_id",
        "int(id % 5 = 0) AS clicked",
    )
    enriched_df = impressions.deduplicate_with_click_history(
        log_df.union(log_df), "property"
    )
    rows = enriched_df.select("*", spark_partition_id()).collect()
    assert max(Counter(row[-1] for row in rows).values()) < 10_000

    expected_df = impressions.with_click_history(
        log_df.select("*", impressions.search_date()), ["property"]
    )
    assert sorted(row[:-1] for row in rows) == sorted(
        expected_df.select(*enriched_df.columns).collect()
    )
