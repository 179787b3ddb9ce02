"""Tests for CSV reading and for output tables that tolerate reruns and failed writes."""

import gzip

import pytest

from clickcast.distributed.files import FileSystem
from clickcast.distributed.frames import create_local_df
from clickcast.errors import InvalidInputError
from clickcast.layouts import CLICK
from clickcast.operators.lines import malformed_lines
from clickcast.sources.csv_lines import read_lines, infer_field_count
from clickcast.sources.store import (
    AppendTable,
    HistoryTable,
    Journal,
    KeyedTable,
    SnapshotTable,
)


def test_line_numbers_are_preserved_across_file_splits(spark, configure, tmp_path):
    configure("spark.sql.files.maxPartitionBytes", 700)
    configure("spark.sql.files.openCostInBytes", 1)
    files = {
        "a big+1%.csv": [
            f'line "{number}", é' if number % 9 else "" for number in range(1, 400)
        ],
        "later/b.csv": ["x", "", "y"],
        "z.csv.gz": ["packed"] * 3,
    }
    (tmp_path / "later").mkdir()
    for name, lines in files.items():
        content = "".join(
            line + ("\r\n" if name.startswith("later") else "\n") for line in lines
        ).encode()
        (tmp_path / name).write_bytes(
            gzip.compress(content) if name.endswith(".gz") else content
        )

    rows = read_lines(spark, str(tmp_path)).orderBy("file_name", "line_id").collect()

    expected = [
        (f"file:{tmp_path}/{name}", *line)
        for name, lines in files.items()
        for line in enumerate(lines, 1)
    ]
    assert [(row.file_name, row.line_no, row.line_text) for row in rows] == expected
    assert len({row.line_id for row in rows}) == len(rows)


def test_line_ids_are_stable_when_files_are_added_or_moved(spark, tmp_path):
    for directory, names in (
        ("before", ["b.csv", "c.csv"]),
        ("after", ["a.csv", "b.csv", "c.csv"]),
    ):
        (tmp_path / directory).mkdir()
        for name in names:
            (tmp_path / directory / name).write_text(f"{name} 1\n{name} 2")
    ids = {
        location: set(
            read_lines(spark, f"{tmp_path}/{location}")
            .select("line_id", "line_text")
            .collect()
        )
        for location in ("before/b.csv", "before", "after", "after/*.csv")
    }
    assert ids["before/b.csv"] < ids["before"] < ids["after"] == ids["after/*.csv"]
    assert len({line_id for line_id, _ in ids["after"]}) == 6


def test_strips_boms_from_concatenated_exports_and_logs_hidden_files(
    spark, tmp_path, caplog
):
    export = "\ufeff" + ",".join(CLICK.fields) + "\n" + ",".join(["1"] * 22) + "\n"
    files = {
        "a[1].csv": export * 2,
        "b.csv": "one,short",
        "c.csv": export,
        "_b.csv": export,
        "_SUCCESS": "",
    }
    for name, text in files.items():
        (tmp_path / name).write_text(text)
    lines_df = read_lines(spark, str(tmp_path))
    assert (lines_df.count(), malformed_lines(lines_df, CLICK).count()) == (7, 0)
    assert "_b.csv" in caplog.text and "_SUCCESS" not in caplog.text
    assert infer_field_count(spark, str(tmp_path)) == 22


def test_snapshot_retains_previous_version_and_rejects_unmanaged_directories(
    spark, tmp_path
):
    table = SnapshotTable(spark, str(tmp_path / "table"), "id bigint")
    table.replace(spark.range(3))
    table.replace(table.read().filter("id > 0"))
    assert spark.read.parquet(table.path).count() == 2
    assert (
        spark.read.parquet(str(*(tmp_path / "_versions/table").iterdir())).count() == 3
    )

    (tmp_path / "foreign").mkdir()
    with pytest.raises(InvalidInputError, match="another output"):
        SnapshotTable(spark, str(tmp_path / "foreign"), "id bigint").replace(
            spark.range(1)
        )


def test_history_table_prunes_partitions_and_retry_writes_only_missing_partitions(
    spark, tmp_path
):
    table = HistoryTable(spark, str(tmp_path), "id bigint", "day")
    df = spark.range(6).selectExpr("id", "id % 3 - 1 AS day")
    table.append(df.filter("day = 0"), 0)
    assert table.append(df, 0) == table.partitions() == [-1, 0, 1]
    table.append(df.filter("id = 1"), 1)
    assert sorted(table.read([-1, 0], range(1)).collect()) == [
        (0, -1),
        (1, 0),
        (3, -1),
        (4, 0),
    ]
    assert table.read([0]).count() == 3 and table.read([7]).count() == 0
    assert all("/day=0/" in path for path in table.read([0]).inputFiles())


def test_failed_write_preserves_previous_snapshot(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path / "table"), "id bigint")
    assert table.read().collect() == []
    table.replace(spark.range(3))
    with pytest.raises(Exception, match="disk full"):
        table.replace(
            spark.range(8).selectExpr("if(id = 7, raise_error('disk full'), id) AS id")
        )
    assert table.read().count() == 3
    assert table.replace(spark.range(5)).count() == 5


def test_append_is_idempotent_per_commit_number(spark, tmp_path):
    table = AppendTable(
        spark, str(tmp_path), "id bigint, part int", partition_by=["part"]
    )
    for commit_no in (0, 1, 1, 0):
        table.append(
            spark.range(4).selectExpr(
                f"id + 10 * {commit_no} AS id", "nullif(int(id % 2), 0) AS part"
            ),
            commit_no,
        )
    assert sorted(row.id for row in table.read().collect()) == [
        0,
        1,
        2,
        3,
        10,
        11,
        12,
        13,
    ]
    assert sorted(table.read(before=1).collect()) == [
        (0, None),
        (1, 1),
        (2, None),
        (3, 1),
    ]
    assert table.read_commit(1).agg({"id": "min"}).first()[0] == 10


def test_upsert_keeps_latest_row_per_key_and_compacts_history(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(KeyedTable, "FULL_EVERY", 3)
    table = KeyedTable(spark, str(tmp_path), "key int, value int", ["key"])
    expected = {}
    for index, key in enumerate([None, 1, 2, 1, None, 3, 2, 3]):
        assert dict(table.read(before=2 * index).collect()) == expected
        table.upsert(create_local_df(spark, [(key, index)], table.schema), 2 * index)
        expected[key] = index
    assert dict(table.read().collect()) == expected
    assert len({path.rpartition("/")[0] for path in table.read().inputFiles()}) == 2


def test_upsert_lists_only_current_and_previous_epochs(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(KeyedTable, "FULL_EVERY", 2)
    table = KeyedTable(spark, str(tmp_path), "key int, value int", ["key"])
    for commit_no in (0, 1, 8, 9):
        table.upsert(
            create_local_df(spark, [(commit_no % 3, commit_no)], table.schema),
            commit_no,
        )
    listed_dirs = set()
    original_glob = FileSystem.glob

    def spy_glob(fs, pattern):
        listed_dirs.add(pattern.removeprefix(f"{tmp_path}/").partition("/")[0])
        return original_glob(fs, pattern)

    monkeypatch.setattr(FileSystem, "glob", spy_glob)
    for commit_no in (10, 11, 10):
        table.upsert(create_local_df(spark, [(3, commit_no)], table.schema), commit_no)
    assert dict(table.read(before=12).collect()) == {0: 9, 1: 1, 2: 8, 3: 11}
    assert listed_dirs == {"epoch=4", "epoch=5"}
    assert dict(table.read(before=7).collect()) == {0: 0, 1: 1}


def test_journal_ignores_partially_written_entry(spark, tmp_path):
    journal = Journal(spark, str(tmp_path))
    assert journal.latest() is None
    journal.write({"weight": 0.1 + 0.2})
    # Simulate the partial entry left by an interrupted write.
    (tmp_path / "commit=0000000001-stopped").mkdir()
    (tmp_path / "commit=0000000001-stopped" / "entry.json").write_text('{"wei')
    journal.write(["é"])
    assert journal.entries() == [{"weight": 0.1 + 0.2}, ["é"]]
