"""Tests the distributed utilities on skewed inputs, where one key holds at least a third of the rows."""

from collections import Counter, defaultdict
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import spark_partition_id

from clickcast.distributed import joins
from clickcast.distributed.frames import (
    run_concurrently,
    run_concurrently,
    create_local_df,
    pages,
)
from clickcast.distributed.ordering import (
    SLICE,
    select_best_per_group,
    add_row_numbers,
    add_running_totals,
)
from clickcast.distributed.workspace import get_checkpoint_dir
from clickcast.distributed.workspace import materialize, releasing_scratch, stage
from clickcast.plans import (
    extracts,
    extracts_sql,
    features,
    features_sql,
    streams,
    streams_sql,
)
from tests.compare import assert_matches_sql


@pytest.fixture
def skewed(spark):
    return spark.range(3000, numPartitions=5).selectExpr(
        "if(id % 2 = 0, 3, id % 401) key", "id * 7 % 3001 place", "id"
    )


def test_row_numbers_are_sequential_across_balanced_partitions(skewed):
    rows = (
        add_row_numbers(skewed, ["key", "place"], "no")
        .withColumn("task", spark_partition_id())
        .collect()
    )
    assert [row.no for row in sorted(rows)] == list(range(1, 3001))
    assert max(Counter(row.task for row in rows).values()) < 750


def test_row_numbers_are_sequential_when_partitions_are_staged(skewed):
    rows = add_row_numbers(
        skewed, ["key", "place"], "no", lambda df: stage(df, "slices")
    ).collect()
    assert [row.no for row in sorted(rows)] == list(range(1, 3001))


@pytest.mark.parametrize("descending", [False, True])
def test_running_totals_accumulate_across_partitions(skewed, descending):
    groups = defaultdict(list)
    for row in (
        add_running_totals(skewed, ["key"], "place", ["id"], descending)
        .orderBy("place")
        .collect()
    ):
        groups[row.key].append(row)
    assert sum(map(len, groups.values())) == 3000
    assert len({row[SLICE] for row in groups[3]}) >= 4
    for rows in groups.values():
        running_total = 0
        previous = None
        total = sum(row.id for row in rows)
        for row in reversed(rows) if descending else rows:
            assert (row.id_before, row.id_total, row.previous_place) == (
                running_total,
                total,
                previous,
            )
            running_total = running_total + row.id
            previous = row.place


def test_tie_tolerance_is_relative_to_group_maximum(spark):
    values = [
        (0, 1, 0.5),
        (0, 2, 0.5 + 0.6e-12),
        (0, 3, 0.5 + 0.9e-12),
        (1, 4, 0.5 + 1.5e-12),
        (1, 0, 0.1),
    ]
    df = create_local_df(
        spark,
        [("g", *row) for row in values],
        "key string, part int, place int, value double",
    )
    (best_row,) = select_best_per_group(
        df, ["key"], "value", ["place"], ["part"]
    ).collect()
    assert (best_row.place, best_row.best_value) == (2, 0.5 + 1.5e-12)


@pytest.mark.parametrize("stored_id", [None, "id"])
def test_lookup_too_large_to_broadcast_is_salted(spark, monkeypatch, stored_id):
    facts_df = spark.range(9000, numPartitions=4).selectExpr(
        "CASE id % 3 WHEN 0 THEN 'k0' WHEN 1 THEN NULL ELSE 'k' || id END AS key", "id"
    )
    lookup_df = spark.range(5000).selectExpr("'k' || id AS key", "-id AS value")
    expected = sorted(
        facts_df.join(lookup_df, "key", "left").select("id", "value").collect()
    )

    broadcast_df = joins.lookup_join(facts_df, lookup_df, ["key"])
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 100_000)
    salted_df = joins.lookup_join(facts_df, lookup_df, ["key"], stored_id)

    assert broadcast_df.columns == salted_df.columns
    assert sorted(broadcast_df.select("id", "value").collect()) == expected
    rows = salted_df.select("id", "value", spark_partition_id()).collect()
    assert sorted(row[:2] for row in rows) == expected
    partition_sizes = Counter(row[2] for row in rows)
    assert len(partition_sizes) == 8 and max(partition_sizes.values()) < 2250


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (extracts.header_filter, extracts_sql.HEADER_FILTER_SQL),
        (features.click_rate_features, features_sql.CLICK_RATE_FEATURES_SQL),
        (streams.stream_late_label_join, streams_sql.STREAM_LATE_LABEL_JOIN_SQL),
    ],
    ids=["headers", "click history", "late labels"],
)
def test_queries_match_sql_with_broadcast_disabled(
    spark, odd_dir, monkeypatch, query, sql
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    assert_matches_sql(query(spark, odd_dir), sql, odd_dir)


def test_hot_keys_on_either_join_side_are_spread_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    scores_df = spark.range(3000).selectExpr(
        "id AS score_id", "if(id % 3 = 1, 1, id) AS key"
    )
    updates_df = spark.range(6000).selectExpr(
        "id AS update_id", "if(id % 3 = 0, 0, id) AS key"
    )
    pairs_df = joins.Lookup(updates_df, ["key"]).pair(
        scores_df, "score_id", "update_id"
    )
    rows = pairs_df.select("*", spark_partition_id()).collect()
    assert sorted(row[:3] for row in rows) == sorted(
        scores_df.join(updates_df, "key").collect()
    )
    assert all(
        len({row[3] for row in rows if row.key == hot_key}) > 4 for hot_key in (0, 1)
    )


def test_releasing_scratch_deletes_only_data_created_in_its_scope(spark):
    outer_df = stage(spark.range(3), "kept")
    with releasing_scratch(spark):
        scoped_dfs = run_concurrently(
            spark, [lambda: stage(outer_df, "copy"), lambda: materialize(outer_df)]
        )
        assert [df.count() for df in scoped_dfs] == [3, 3]
    assert outer_df.count() == 3
    for df in scoped_dfs:
        with pytest.raises(Exception, match="exist"):
            df.count()


def test_pagination_returns_all_rows_in_bounded_pages(spark):
    assert [[row.id for row in page] for page in pages(spark.range(6), "id", 3)] == [
        [0, 1, 2],
        [3, 4, 5],
    ]
    assert list(pages(spark.range(0), "id", 3)) == []


def test_run_concurrently_preserves_order_and_propagates_errors(spark):
    assert run_concurrently(spark, [spark.range(size).count for size in (5, 1, 3)]) == [
        5,
        1,
        3,
    ]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, [lambda: 1, lambda: 1 / 0])


def make_stub_session(master, conf):
    context = SimpleNamespace(
        master=master, getCheckpointDir=lambda: None, setCheckpointDir=lambda path: None
    )
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_checkpoint_dir_falls_back_to_temp_dir_only_in_local_mode():
    assert (
        get_checkpoint_dir(
            make_stub_session("yarn", {"spark.checkpoint.dir": "hdfs:///shared/"})
        )
        == "hdfs:///shared"
    )
    assert get_checkpoint_dir(make_stub_session("local[2]", {})).startswith("file://")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(make_stub_session("yarn", {}))
