"""Shared DataFrame helpers for the corpus operators."""

from __future__ import annotations

import re
from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, octet_length

from clickcast.distributed.files import FileSystem
from clickcast.distributed.joins import Lookup
from clickcast.distributed.workspace import ScratchDir, stage

BROADCAST_BYTES = 8 << 20

_ROW_OVERHEAD_BYTES = 32
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def column(name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def text_or_empty(name: str) -> Column:
    return coalesce(column(name).cast("string"), lit(""))


def row_bytes(text: Column) -> Column:
    """Estimate a text's in-memory size in bytes. Per-row overhead applies even to empty strings."""
    return octet_length(text).cast("long") + _ROW_OVERHEAD_BYTES


def columns_except(rows: DataFrame, excluded: Collection[str]) -> list[Column]:
    """Return the columns whose names are not in ``excluded``, ignoring case."""
    excluded_lower = {name.lower() for name in excluded}
    return [column(name) for name in rows.columns if name.lower() not in excluded_lower]


def arrow_uri(spark: SparkSession, path: str) -> str:
    """Convert a path to a ``pyarrow.fs`` URI. Paths with no scheme use Spark's default file system, not local disk."""
    return re.sub("^s3[an]:", "s3:", FileSystem(spark, path).uri(path))


def attach(
    facts: DataFrame, lookup_table: DataFrame, join_keys: Sequence[str], salt_expr: str
) -> DataFrame:
    """Left-join a lookup table of scalar columns: broadcast it if it fits in ``BROADCAST_BYTES``, else salt hot keys.

    ``salt_expr`` is one or more SQL expressions whose values vary among fact rows with the same join key.
    """
    return Lookup(lookup_table, join_keys, BROADCAST_BYTES).attach(facts, salt_expr)


def settle(rows: DataFrame, name: str, scratch: ScratchDir | None = None) -> DataFrame:
    """Materialize a DataFrame to shared storage and clean up its upstream shuffle files.

    Spark otherwise keeps shuffle files until garbage collection, so they would accumulate across steps.
    """
    conf = rows.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_SETTING)
    conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        return scratch.stage(rows, name) if scratch else stage(rows, name)
    finally:
        conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)
