"""Checkpointing and staging of intermediate results on shared storage, so they survive executor loss."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from clickcast.distributed.files import FileSystem

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_PATHS_TO_CLEAN_UP: ContextVar[list[str]] = ContextVar("to_release")


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the configured checkpoint directory, falling back to a temporary one in local mode only."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
            )
        checkpoint_dir = Path(tempfile.mkdtemp(prefix="clickcast-")).as_uri()
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, name: str) -> str:
    """Return a unique scratch path under the checkpoint directory."""
    path = f"{get_checkpoint_dir(spark)}/{name}-{uuid.uuid4().hex}"
    _PATHS_TO_CLEAN_UP.get([]).append(path)
    return path


def materialize(rows: DataFrame) -> DataFrame:
    """Compute the DataFrame once and truncate its lineage with a reliable checkpoint."""
    get_checkpoint_dir(rows.sparkSession)
    checkpointed_df = rows.checkpoint()
    _PATHS_TO_CLEAN_UP.get([]).append(
        checkpointed_df._jdf.queryExecution().logical().rdd().getCheckpointFile().get()
    )
    return checkpointed_df


def stage(rows: DataFrame, name: str) -> DataFrame:
    """Materialize the DataFrame as Parquet, so reads benefit from column pruning and predicate pushdown."""
    return _write_and_reread(rows, new_scratch_path(rows.sparkSession, name))


@contextmanager
def releasing_scratch(spark: SparkSession) -> Iterator[None]:
    """Delete the checkpoints and scratch paths created in the block on exit. Results must be saved before then."""
    created_paths: list[str] = []
    token = _PATHS_TO_CLEAN_UP.set(created_paths)
    try:
        yield
    finally:
        _PATHS_TO_CLEAN_UP.reset(token)
        for path in created_paths:
            FileSystem(spark, path).remove_own(path)


class ScratchDir:
    """A temporary directory for data read only inside a ``with`` block. It is deleted on exit."""

    def __init__(self, spark: SparkSession, name: str):
        self._spark = spark
        self._folder = new_scratch_path(spark, name)

    def __enter__(self) -> ScratchDir:
        return self

    def __exit__(self, *exc_info) -> None:
        FileSystem(self._spark, self._folder).remove_own(self._folder)

    def path(self, name: str) -> str:
        return f"{self._folder}/{name}-{uuid.uuid4().hex}"

    def stage(self, rows: DataFrame, name: str) -> DataFrame:
        return _write_and_reread(rows, self.path(name))


def _write_and_reread(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
