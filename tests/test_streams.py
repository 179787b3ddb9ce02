"""Tests for streaming jobs with out-of-order rows, backdated files, multiple micro-batches, restarts and replay."""

import os
import random
import time
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql.functions import udf

from clickcast import cli
from clickcast.distributed import joins
from clickcast.layouts import CLICK
from clickcast.plans import streams, streams_sql
from clickcast.sources.csv_lines import scan_text
from clickcast.sources.store import KeyedTable
from clickcast.sources.tables import create_file_stream_reader, read_table_stream
from clickcast.streaming.ingest import CsvFolderIngest
from clickcast.streaming.monitors import DailyConfusionMonitor
from tests import odd_tables
from tests.compare import assert_matches_sql

STREAMS = {
    streams.stream_extract_ingest: streams_sql.STREAM_EXTRACT_INGEST_SQL,
    streams.stream_click_scoring: streams_sql.STREAM_CLICK_SCORING_SQL,
    streams.stream_daily_confusion: streams_sql.STREAM_DAILY_CONFUSION_SQL,
    streams.stream_scaler_drift: streams_sql.STREAM_SCALER_DRIFT_SQL,
    streams.stream_property_rates: streams_sql.STREAM_PROPERTY_RATES_SQL,
    streams.stream_late_label_join: streams_sql.STREAM_LATE_LABEL_JOIN_SQL,
    streams.stream_online_logreg: streams_sql.STREAM_ONLINE_LOGREG_SQL,
}


def remove_checkpoint_commit(output_dir, batch_no):
    """Delete a batch's commit markers to simulate a crash between writing its output and committing it."""
    markers = list(Path(output_dir, "checkpoint", "commits").glob(f"*{batch_no}*"))
    assert markers
    for marker in markers:
        marker.unlink()


def backdate_files(files, days):
    """Backdate file timestamps to simulate files restored from an archive."""
    for file in files:
        os.utime(file, (time.time() - days * 86400,) * 2)


@pytest.mark.parametrize("query", STREAMS)
def test_streaming_result_matches_batch_sql(spark, tmp_path, monkeypatch, query):
    monkeypatch.setattr(KeyedTable, "FULL_EVERY", 2)
    tables = odd_tables.odd(seed=2)
    output_dir = str(tmp_path / "output")
    models = {name: tables.pop(name) for name in ("tree_nodes", "linear_weights")}
    data_dir = odd_tables.write(models, tmp_path / "data")
    for rows in tables.values():
        random.Random(0).shuffle(rows)

    for batch_no in range(3):
        odd_tables.write(
            {name: rows[batch_no::3] for name, rows in tables.items()},
            data_dir,
            str(batch_no),
        )
        backdate_files(
            Path(data_dir).glob(f"*/part-{batch_no}.parquet"), days=30 * batch_no
        )
        result_df = query(spark, data_dir, output_dir)
        if batch_no == 1:
            remove_checkpoint_commit(output_dir, batch_no)

    assert_matches_sql(result_df, STREAMS[query], data_dir, tolerance=1e-7)


def test_monitor_runs_in_background_with_capped_state_partitions(
    spark, configure, tmp_path
):
    configure("spark.sql.shuffle.partitions", 500)
    scores = odd_tables.odd()["score_log"]
    data_dir = odd_tables.write({"score_log": scores[:100]}, tmp_path / "data")
    job = DailyConfusionMonitor(spark, str(tmp_path / "output"))

    query = job.start(read_table_stream(spark, data_dir, "score_log"))
    try:
        query.processAllAvailable()
        # Source files must appear atomically, so write to a staging directory and hard-link the file in.
        staging_dir = Path(
            odd_tables.write({"score_log": scores[100:]}, tmp_path / "staged")
        )
        Path(data_dir, "score_log.parquet/late.parquet").hardlink_to(
            staging_dir / "score_log.parquet/part-0.parquet"
        )
        # Wait twice: the first call may return after a file listing that started before the new file existed.
        query.processAllAvailable()
        query.processAllAvailable()
    finally:
        query.stop()

    assert spark.conf.get("spark.sql.shuffle.partitions") == "500"
    assert (
        len(list(Path(job.output, "checkpoint/state/0").glob("[0-9]*")))
        == job.MAX_STATE_PARTITIONS
    )
    assert_matches_sql(job.result(), streams_sql.STREAM_DAILY_CONFUSION_SQL, data_dir)


def test_online_learning_recomputes_only_latest_day_for_in_order_data(spark, tmp_path):
    tables = odd_tables.odd()
    output_dir = str(tmp_path / "output")
    data_dir = odd_tables.write(
        {"linear_weights": tables["linear_weights"]}, tmp_path / "data"
    )
    lines = sorted(tables["booking_train_lines"], key=lambda row: row["landed_at"])
    lines[:5] = [{**row, "landed_at": datetime.min} for row in lines[:5]]
    blank_lines = [{**lines[-1], "line_id": -1000, "line_text": ""}]
    for batch_no, rows in enumerate([lines[:-10], blank_lines, lines[-10:]]):
        odd_tables.write({"booking_train_lines": rows}, data_dir, str(batch_no))
        result_df = streams.stream_online_logreg(spark, data_dir, output_dir)

    assert_matches_sql(
        result_df, streams_sql.STREAM_ONLINE_LOGREG_SQL, data_dir, tolerance=1e-7
    )
    assert (
        spark.read.parquet(
            str(max(Path(output_dir, "versions").glob("epoch=0/commit=*")))
        ).count()
        == 1
    )


@pytest.mark.parametrize(
    "query",
    [
        streams.stream_click_scoring,
        streams.stream_scaler_drift,
        streams.stream_online_logreg,
    ],
)
def test_model_version_stays_pinned_across_restarts(spark, tmp_path, query):
    tables = odd_tables.odd()
    output_dir = str(tmp_path / "output")
    baseline_dir = odd_tables.write(tables, tmp_path / "unchanged")
    models = {name: tables.pop(name) for name in ("tree_nodes", "linear_weights")}
    newer_models = {
        "tree_nodes": [{**models["tree_nodes"][0], "model_id": 2**50}],
        "linear_weights": [
            {**row, "model_id": 2**50, "center": 9.0}
            for row in models["linear_weights"][:17]
        ],
    }
    for batch_no, model_tables in enumerate([models, newer_models]):
        batch_tables = {name: rows[batch_no::2] for name, rows in tables.items()}
        data_dir = odd_tables.write(
            batch_tables | model_tables, tmp_path / "data", str(batch_no)
        )
        result_df = query(spark, data_dir, output_dir)
    assert_matches_sql(result_df, STREAMS[query], baseline_dir, tolerance=1e-7)


def test_ingest_loads_each_file_exactly_once(spark, tmp_path):
    input_dir = tmp_path / "in"
    job = CsvFolderIngest(spark, str(tmp_path / "out"), CLICK)
    input_dir.mkdir()
    header = ",".join(CLICK.fields)
    features = ",".join(["1", "?", *["2"] * 14])
    # Synthetic data: a duplicate header, an unmatched quote, a truncated line and an invalid date.
    lines = [
        header,
        f'1,2024-03-09 17:05:00,2,3,"app,{features},1',
        header,
        "1,2024-03",
    ]
    lines += [f"1,2024-02-30 10:00:00,2,3,,{features},0"]
    (input_dir / "a.csv").write_text("\n".join(lines))
    assert job.load(str(input_dir)).count() == job.load(str(input_dir)).count() == 2

    (input_dir / "b.csv").write_text("\n".join(lines[:2]))
    backdate_files([input_dir / "b.csv"], days=30)
    cli.main(["load", "click", "--folder", str(input_dir), "--output", job.output])

    records_df = job.result().selectExpr(
        "right(file_name, 5)", "line_no", "string(search_date)", "channel", "price"
    )
    assert sorted(records_df.collect()) == [
        ("a.csv", 2, "2024-03-09", '"app', None),
        ("a.csv", 5, None, "", None),
        ("b.csv", 2, "2024-03-09", '"app', None),
    ]
    rejected_df = job.quarantine.read().selectExpr(
        "right(file_name, 5)", "line_no", "reason", "line_text"
    )
    assert rejected_df.collect() == [("a.csv", 4, "field_count", "1,2024-03")]
    assert len(list(Path(job.output, "records").glob("*/search_date=2024-03-09"))) == 2


def test_ingest_scans_input_once_to_count_and_once_to_parse(spark, tmp_path):
    input_dir = tmp_path / "in"
    job = CsvFolderIngest(spark, str(tmp_path / "out"), CLICK)
    input_dir.mkdir()
    # Synthetic data: a header, a valid line and a truncated line.
    (input_dir / "a.csv").write_text(
        "\n".join([",".join(CLICK.fields), ",".join("1" * 22), "1,2024-03"])
    )
    lines_read = spark.sparkContext.accumulator(0)

    @udf("string")
    def count_reads(text):
        lines_read.add(1)
        return text

    records_df = job.catch_up(
        scan_text(create_file_stream_reader(spark), str(input_dir)).withColumn(
            "line_text", count_reads("line_text")
        )
    )
    assert records_df.count() == job.quarantine.read().count() == 1
    assert lines_read.value == 2 * 3


@pytest.mark.parametrize("broadcast_bytes", [joins.MAX_BROADCAST_BYTES, 0])
def test_ingest_preserves_duplicates_and_line_numbers_across_file_splits(
    spark, configure, monkeypatch, tmp_path, broadcast_bytes
):
    configure("spark.sql.files.maxPartitionBytes", 700)
    configure("spark.sql.files.openCostInBytes", 1)
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", broadcast_bytes)
    input_dir = tmp_path / "in"
    job = CsvFolderIngest(spark, str(tmp_path / "out"), CLICK)
    input_dir.mkdir()
    # Synthetic data: valid lines in common and unusual number formats, blank lines, overflows and an invalid label.
    header = ",".join(CLICK.fields)
    prefix = ",".join("1" * 20)
    valid = [f"{prefix},?,0", f"{prefix},1e300,.1e1"]
    malformed = ["", "", f"{prefix},1e999,1", f"{prefix},1,2"]
    files = {
        "a+1%.csv": [header, *valid, *malformed] * 8,
        "headless.csv": [*reversed(valid), header, *malformed],
        "unusable.csv": [header, *malformed * 9],
        "clean.csv": valid[:1] * 30,
        "empty.csv": [],
    }
    for name, lines in files.items():
        (input_dir / name).write_text("".join(f"{line}\n" for line in lines))

    def collect_locations(df):
        return sorted((Path(row.file_name).name, row.line_no) for row in df.collect())

    source_lines = sorted(
        ((name, line_no), text)
        for name, lines in files.items()
        for line_no, text in enumerate(lines, 1)
    )
    assert collect_locations(job.load(str(input_dir))) == [
        location for location, text in source_lines if text in valid
    ]
    expected_rejected = [
        (location, text)
        for location, text in source_lines
        if text not in (*valid, files[location[0]][0])
    ]
    quarantine_df = job.quarantine.read().orderBy("file_name", "line_no")
    assert (
        list(
            zip(
                collect_locations(quarantine_df),
                [row.line_text for row in quarantine_df.collect()],
                strict=True,
            )
        )
        == expected_rejected
    )


def test_ingest_of_empty_files_produces_no_rows(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "empty.csv").touch()
    job = CsvFolderIngest(spark, str(tmp_path / "out"), CLICK)
    assert job.load(str(tmp_path / "in")).count() == job.quarantine.read().count() == 0
