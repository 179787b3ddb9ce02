"""Storage that tolerates reruns and interruptions on any file system Spark can write to. Outputs are never deleted.

A *snapshot* has a fixed path that any tool can read. A new version is written to a staging directory and swapped in
with two renames once complete. The previous version is archived under ``_versions``.

Incremental tables get a new ``commit=<number>-<attempt>`` subdirectory for each write, which is committed only once
its ``_SUCCESS`` marker exists. Rewriting an existing commit ID is a no-op, so replaying a streaming micro-batch is
idempotent.
"""

from __future__ import annotations

import json
import math
import time
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, max_by, struct
from pyspark.sql.types import StructType

from clickcast.distributed.files import FileSystem
from clickcast.errors import InvalidInputError

_SUCCESS_MARKER = "_SUCCESS"
_VERSION = "_VERSION"


def _to_struct_type(schema: str | StructType) -> StructType:
    return (
        StructType.fromDDL(schema)
        if isinstance(schema, str)
        else StructType(list(schema))
    )


def _write_dataframe(
    df: DataFrame, path: str, partition_by: Sequence[str], file_format: str = "parquet"
) -> None:
    (
        df.write.format(file_format)
        .option("header", True)
        .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)
        .partitionBy(*partition_by)
        .save(path)
    )


class _StorageLocation:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._files = FileSystem(spark, self.path)


class Snapshot(_StorageLocation):
    """A directory that is fully replaced on each write. A failed write leaves it unchanged."""

    def version(self) -> str | None:
        """Return the current version ID, or ``None`` if no version has been written."""
        marker = f"{self.path}/{_VERSION}"
        return self._files.read_text(marker) if self._files.exists(marker) else None

    def replace_with(self, write_fn: Callable[[str], None]) -> None:
        """Call ``write_fn`` to populate a staging directory, then swap it in as the current version."""
        staging_path, archive_path = self._begin()
        write_fn(staging_path)
        self._files.write_text(f"{staging_path}/{_VERSION}", uuid.uuid4().hex)
        self._exchange(self.path, staging_path, archive_path)

    def _begin(self) -> tuple[str, str]:
        """Return the staging path for the next version and the archive path for the current one."""
        if self.version() is None and self._files.exists(self.path):
            raise InvalidInputError(
                f"{self.path} holds something that is not a result of this job; choose another output"
            )
        parent, _, name = self._files.qualified(self.path).rpartition("/")
        prefix = f"{parent}/_versions/{name}/{time.strftime('%Y%m%dT%H%M%SZ', time.gmtime())}-{uuid.uuid4().hex[:8]}"
        return f"{prefix}-unfinished", f"{prefix}-superseded"

    def _exchange(self, target_path: str, staging_path: str, archive_path: str) -> None:
        target_existed = self._files.exists(target_path)
        if target_existed:
            self._files.rename(target_path, archive_path)
        try:
            if self._files.exists(staging_path):
                self._files.rename(staging_path, target_path)
        except Exception:
            if target_existed:
                self._files.rename(archive_path, target_path)
            raise


class SnapshotTable(Snapshot):
    """A snapshot that stores a table with an explicit schema."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | StructType,
        partition_by: Sequence[str] = (),
        file_format: str = "parquet",
    ):
        super().__init__(spark, path)
        self.schema = _to_struct_type(schema)
        self._partition_by = partition_by
        self._format = file_format

    def replace(self, df: DataFrame) -> DataFrame:
        """Overwrite the table with ``df`` and read it back."""
        self.replace_with(
            lambda staging_path: _write_dataframe(
                df.select(*self.schema.names),
                staging_path,
                self._partition_by,
                self._format,
            )
        )
        return self.read()

    def replace_partitions(self, df: DataFrame, partitions: Iterable[int]) -> None:
        """Overwrite only the given partitions, one at a time. The table must have exactly one partition column."""
        (partition_col,), (staging_path, archive_path) = (
            self._partition_by,
            self._begin(),
        )
        _write_dataframe(
            df.select(*self.schema.names),
            staging_path,
            self._partition_by,
            self._format,
        )
        if self.version() is None:
            self._files.write_text(f"{self.path}/{_VERSION}", uuid.uuid4().hex)
        for partition in partitions:
            self._exchange(
                *(
                    f"{base_path}/{partition_col}={partition}"
                    for base_path in (self.path, staging_path, archive_path)
                )
            )
        self._files.remove_own(staging_path)

    def read(self) -> DataFrame:
        reader = (
            self.spark.read.format(self._format)
            .schema(self.schema)
            .option("header", True)
        )
        return reader.load(self.path if self._files.exists(self.path) else []).select(
            *self.schema.names
        )


class HistoryTable(_StorageLocation):
    """An append-only table laid out as ``<partition_col>=<value>/commit=<number>``, with integer partition values.

    Reads list only the requested partitions, so their cost does not grow with the table's history. Retrying a
    partially written commit completes it.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | StructType,
        partition_col: str,
    ):
        super().__init__(spark, path)
        self.schema = _to_struct_type(schema).add(partition_col, "long")
        self._column = partition_col

    def append(self, df: DataFrame, commit_id: int | None = None) -> list[int]:
        """Append ``df``, skipping partitions that already have this commit, and return all its partition values."""
        commit_id = time.time_ns() if commit_id is None else commit_id
        staging_path = f"{self.path}/_unfinished-{uuid.uuid4().hex}"
        try:
            _write_dataframe(
                df.select(*self.schema.names), staging_path, [self._column]
            )
            staged_partitions = self._partitions_in(staging_path)
            for partition in staged_partitions:
                partition_dir = f"{self._column}={partition}"
                if not self._files.exists(
                    f"{self.path}/{partition_dir}/commit={commit_id}"
                ):
                    self._files.rename(
                        f"{staging_path}/{partition_dir}",
                        f"{self.path}/{partition_dir}/commit={commit_id}",
                    )
        finally:
            self._files.remove_own(staging_path)
        return staged_partitions

    def partitions(self) -> list[int]:
        return self._partitions_in(self.path)

    def read(
        self, partitions: Iterable[int], commits: range | None = None
    ) -> DataFrame:
        """Read the given partitions, optionally restricted to a range of commit IDs."""
        commit_dirs = [
            commit_dir
            for partition in partitions
            for commit_dir in self._files.glob(
                f"{self.path}/{self._column}={partition}/commit=*"
            )
            if commits is None or int(commit_dir.rpartition("=")[2]) in commits
        ]
        reader = self.spark.read.schema(
            _to_struct_type(self.schema).add("commit", "long")
        )
        if commit_dirs:
            reader = reader.option("basePath", self.path)
        return reader.parquet(*commit_dirs).select(*self.schema.names)

    def _partitions_in(self, base_path: str) -> list[int]:
        return sorted(
            int(path.rpartition("=")[2])
            for path in self._files.glob(f"{base_path}/{self._column}=*")
        )


class _CommitLog(_StorageLocation):
    """A directory of numbered commits."""

    def commits(self, pattern: str = "*") -> dict[int, str]:
        """Map each completed commit's ID to its directory, oldest first."""
        markers = self._files.glob(f"{self.path}/commit={pattern}/{_SUCCESS_MARKER}")
        commit_dirs = [marker.removesuffix(f"/{_SUCCESS_MARKER}") for marker in markers]
        return {
            int(commit_dir.rpartition("=")[2].partition("-")[0]): commit_dir
            for commit_dir in commit_dirs
        }

    def folder_of(self, commit_id: int) -> str | None:
        """Return the commit's directory, or ``None`` if the commit is missing or incomplete."""
        return self.commits(f"{commit_id:010d}-*").get(commit_id)

    def latest_folder(self) -> str | None:
        return next(reversed(self.commits().values()), None)

    def _folders(self, before: int | None = None) -> list[str]:
        return [
            commit_dir
            for commit_id, commit_dir in self.commits().items()
            if before is None or commit_id < before
        ]

    def _new_folder(self, commit_id: int | None = None) -> str:
        if commit_id is None:
            commit_id = max(self.commits(), default=-1) + 1
        return f"{self.path}/commit={commit_id:010d}-{uuid.uuid4().hex[:8]}"


class Journal(_CommitLog):
    """An append-only log of small JSON documents, such as reports, completed trials and training progress."""

    def write(self, document: Any) -> None:
        commit_dir = self._new_folder()
        self._files.write_text(
            f"{commit_dir}/entry.json", json.dumps(document, indent=2)
        )
        self._files.write_text(f"{commit_dir}/{_SUCCESS_MARKER}", "")

    def entries(self) -> list[Any]:
        return [self._entry(commit_dir) for commit_dir in self._folders()]

    def latest(self) -> Any | None:
        commit_dir = self.latest_folder()
        return self._entry(commit_dir) if commit_dir else None

    def _entry(self, commit_dir: str) -> Any:
        return json.loads(self._files.read_text(f"{commit_dir}/entry.json"))


class _CommitTable(_CommitLog):
    """A commit log that stores rows with an explicit schema."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | StructType,
        partition_by: Sequence[str] = (),
    ):
        super().__init__(spark, path)
        self.schema = _to_struct_type(schema)
        self._partition_by = partition_by

    def _write(self, df: DataFrame, commit_id: int | None) -> None:
        if commit_id is None or not self.folder_of(commit_id):
            _write_dataframe(
                df.select(*self.schema.names),
                self._new_folder(commit_id),
                self._partition_by,
            )

    def _scan(self, commit_dirs: Sequence[str]) -> DataFrame:
        """Read the given commit directories, with a ``commit`` column identifying each row's commit."""
        reader = self.spark.read.schema(
            _to_struct_type(self.schema).add("commit", "string")
        )
        return (
            reader.option("basePath", self.path) if commit_dirs else reader
        ).parquet(*commit_dirs)


class AppendTable(_CommitTable):
    """An append-only table with one commit per batch."""

    def append(self, df: DataFrame, commit_id: int | None = None) -> None:
        self._write(df, commit_id)

    def read(self, before: int | None = None) -> DataFrame:
        """Read all commits, or only those with an ID less than ``before``."""
        return self._scan(self._folders(before)).select(*self.schema.names)

    def read_commit(self, commit_id: int) -> DataFrame:
        return self._scan([self.folder_of(commit_id)]).select(*self.schema.names)


class KeyedTable(_StorageLocation):
    """A merge-on-read table with one row per key, updated by upserts.

    Each range of ``FULL_EVERY`` commit IDs shares an ``epoch=<number>`` directory. Its first commit is a full snapshot
    and the rest are deltas, so a batch lists and merges only one epoch regardless of the table's age.
    """

    FULL_EVERY = 16

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | StructType,
        keys: Sequence[str],
    ):
        super().__init__(spark, path)
        self.schema = _to_struct_type(schema)
        self.keys = list(keys)

    def folder_of(self, commit_id: int) -> str | None:
        """Return the commit's directory, or ``None`` if the commit is missing or incomplete."""
        return self._epoch(commit_id // self.FULL_EVERY).folder_of(commit_id)

    def upsert(self, updates: DataFrame, commit_id: int) -> None:
        epoch = self._epoch(commit_id // self.FULL_EVERY)
        if commit_id >= self.FULL_EVERY and not epoch._folders(commit_id):
            existing = self.read(commit_id).withColumn("commit", lit(0))
            updates = self._newest(
                existing.unionByName(
                    updates.select(*self.schema.names, lit(1).alias("commit"))
                )
            )
        epoch._write(updates, commit_id)

    def read(self, before: int | None = None) -> DataFrame:
        """Read the latest row for each key, optionally using only commits with an ID less than ``before``."""
        for epoch in map(self._epoch, self._epochs_backwards(before)):
            if commit_dirs := epoch._folders(before):
                df = epoch._scan(commit_dirs)
                return (
                    self._newest(df)
                    if len(commit_dirs) > 1
                    else df.select(*self.schema.names)
                )
        return self.spark.read.schema(self.schema).parquet()

    def _epoch(self, epoch_id: int) -> _CommitTable:
        return _CommitTable(self.spark, f"{self.path}/epoch={epoch_id}", self.schema)

    def _epochs_backwards(self, before: int | None) -> Iterator[int]:
        """Yield epoch IDs in descending order, trying the one implied by ``before`` first to avoid listing the table."""
        expected_epoch_id = (
            math.inf if before is None else (before - 1) // self.FULL_EVERY
        )
        if before:
            yield expected_epoch_id
        epoch_ids = (
            int(epoch_dir.rpartition("=")[2])
            for epoch_dir in self._files.glob(f"{self.path}/epoch=*")
        )
        yield from sorted(
            (epoch_id for epoch_id in epoch_ids if epoch_id < expected_epoch_id),
            reverse=True,
        )

    def _newest(self, df: DataFrame) -> DataFrame:
        values = struct(*[name for name in self.schema.names if name not in self.keys])
        latest = df.groupBy(*self.keys).agg(max_by(values, "commit").alias("newest"))
        return latest.select(*self.keys, "newest.*").select(*self.schema.names)


def publish_snapshot(
    df: DataFrame, path: str, file_format: str = "parquet"
) -> DataFrame:
    """Overwrite the snapshot table at ``path`` with ``df`` and read it back."""
    return SnapshotTable(
        df.sparkSession, path, df.schema, file_format=file_format
    ).replace(df)
