"""Read CSV files as a table of raw, numbered lines.

The extracts have no quoting and contain repeated headers, so they are read as text. Large files are still read in
parallel splits, with line numbers derived from per-split line counts. This needs a counting pass but no data copy.
"""

from __future__ import annotations

import hashlib
import logging
import re
import statistics
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    shiftright,
    substr,
    when,
    xxhash64,
)
from pyspark.sql.streaming import DataStreamReader

from clickcast.distributed.files import FileSystem
from clickcast.distributed.joins import Lookup
from clickcast.distributed.workspace import materialize
from clickcast.functions.fields import strip_byte_order_marks
from clickcast.sources.tables import LINES_SCHEMA

log = logging.getLogger(__name__)

_MAX_BROADCAST_SPLITS = 200_000
_FILES_PROBED_FOR_WIDTH = 9
_HIDDEN_PATH_PATTERN = re.compile(r"/(\.|_[^/=]*(/|$))")
_WILDCARD_PATTERN = re.compile(r"[\\*?\[\]{}]")
_METADATA_FILE_PATTERN = re.compile(r"(/(_SUCCESS|_VERSION)|\.crc)$")


class NumberedLines(NamedTuple):
    """All numbered lines, plus the materialized subset matching the ``pick`` predicate if one was given."""

    lines: DataFrame
    picked: DataFrame | None


def is_line_table(location: str) -> bool:
    return location.rstrip("/").endswith(".parquet")


def read_lines(spark: SparkSession, location: str) -> DataFrame:
    """Read lines from a ``.parquet`` line table, or otherwise from a CSV file, directory or glob pattern.

    A CSV line's ID is its line number plus a hash of the file's relative path. The ID, and therefore the line's
    train/validation/test split, stays stable when other files are added or the input is moved.
    """
    if is_line_table(location):
        return spark.read.schema(LINES_SCHEMA).parquet(location)
    warn_of_hidden_files(spark, location)
    raw_lines = scan_text(spark.read, location)
    lines = number_lines(raw_lines, len(raw_lines.inputFiles())).lines
    relative_path = substr(
        "file_name", lit(len(_resolve_base_dir(spark, location)) + 1)
    )
    return lines.select(
        (shiftright(xxhash64(relative_path), 1) + col("line_no")).alias("line_id"), "*"
    )


def fingerprint_file_listing(spark: SparkSession, location: str) -> str:
    """Hash the file listing to detect added, removed or modified files without opening them."""
    return hashlib.sha256(
        repr(sorted(FileSystem(spark, location).walk(location))).encode()
    ).hexdigest()


def warn_of_hidden_files(spark: SparkSession, location: str) -> list[str]:
    """Log and return non-empty data files that Spark skips because a path component starts with ``_`` or ``.``."""
    root = _resolve_base_dir(spark, location)
    hidden_paths = sorted(
        file.path
        for file in FileSystem(spark, location).walk(location)
        if file.size
        and _HIDDEN_PATH_PATTERN.search(file.path, len(root))
        and not _METADATA_FILE_PATTERN.search(file.path)
    )
    if hidden_paths:
        log.warning(
            "%d files are not read, since their names start with _ or a dot: %s",
            len(hidden_paths),
            hidden_paths[:20],
        )
    return hidden_paths


def infer_field_count(spark: SparkSession, location: str) -> int | None:
    """Return the most common first-line field count among the first few non-empty CSV files."""
    root = _resolve_base_dir(spark, location)
    paths = sorted(
        file.path for file in FileSystem(spark, location).walk(location) if file.size
    )
    sample_paths = [
        path for path in paths if not _HIDDEN_PATH_PATTERN.search(path, len(root))
    ][:_FILES_PROBED_FOR_WIDTH]
    first_rows = (
        spark.read.text(_WILDCARD_PATTERN.sub(r"\\\g<0>", path)).first()
        for path in sample_paths
    )
    field_counts = [row.value.count(",") + 1 for row in first_rows if row]
    return statistics.mode(field_counts) if field_counts else None


def scan_text(reader: DataFrameReader | DataStreamReader, location: str) -> DataFrame:
    """Read unnumbered lines with their source file and split metadata, in batch or streaming mode.

    Spark only strips the byte-order mark from a file's first line. Extra marks in concatenated files are removed here.
    """
    return (
        reader.option("recursiveFileLookup", True)
        .text(location)
        .select(
            col("_metadata.file_path").alias("file_uri"),
            col("_metadata.file_block_start").alias("split_start"),
            col("_metadata.file_modification_time").alias("modified_at"),
            strip_byte_order_marks(col("value")).alias("line_text"),
        )
    )


def number_lines(
    raw_lines: DataFrame, file_count: int | None = None, pick: Column | None = None
) -> NumberedLines:
    """Convert a batch from ``scan_text`` to ``(file_name, line_no, landed_at, line_text)``.

    Lines matching ``pick`` are materialized during the counting pass to avoid another scan. Evaluation is fully lazy
    if ``pick`` is omitted and ``file_count`` shows that there are few enough splits to broadcast.
    """
    spark = raw_lines.sparkSession
    indexed_lines = raw_lines.withColumn("position", monotonically_increasing_id())
    # Replanning the scan could change the file split boundaries. Pin them by reusing its RDD, which stays in the JVM.
    java_rdd = indexed_lines._jdf.javaRDD()
    indexed_lines = DataFrame(
        spark._jsparkSession.createDataFrame(java_rdd, indexed_lines._jdf.schema()),
        spark,
    )
    split_keys = ["file_uri", "split_start"]
    line_counts = (
        indexed_lines.withColumn("lines", lit(1))
        if pick is None
        else _count_and_filter_lines(indexed_lines, pick)
    )
    preceding_splits = (
        Window.partitionBy("file_uri")
        .orderBy("split_start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    split_offsets = (
        line_counts.groupBy(*split_keys)
        .agg(F.sum("lines").alias("lines"), F.min("position").alias("first_position"))
        .select(
            *split_keys,
            expr("url_decode(replace(file_uri, '+', '%2B')) AS file_name"),
            (
                coalesce(F.sum("lines").over(preceding_splits), lit(0))
                + 1
                - col("first_position")
            ).alias("shift"),
        )
    )
    can_broadcast = (
        file_count is not None
        and file_count + java_rdd.getNumPartitions() <= _MAX_BROADCAST_SPLITS
    )
    offset_lookup = None if can_broadcast else Lookup(split_offsets, split_keys)

    def add_line_numbers(df: DataFrame) -> DataFrame:
        with_offsets = (
            df.join(broadcast(split_offsets), split_keys, "left")
            if can_broadcast
            else offset_lookup.attach(df, "position")
        )
        return with_offsets.selectExpr(
            "file_name",
            "position + shift AS line_no",
            "convert_timezone('UTC', cast(modified_at AS timestamp_ntz)) AS landed_at",
            "line_text",
        )

    matched_lines = (
        None
        if pick is None
        else add_line_numbers(line_counts.filter("line_text IS NOT NULL"))
    )
    return NumberedLines(add_line_numbers(indexed_lines), matched_lines)


def _count_and_filter_lines(indexed_lines: DataFrame, pick: Column) -> DataFrame:
    """Materialize lines matching ``pick``, aggregating the rest of each split to a count and minimum ``position``."""
    match_keys = when(pick, col("position")).alias("picked"), when(
        pick, col("line_text")
    ).alias("line_text")
    return materialize(
        indexed_lines.groupBy("file_uri", "split_start", "modified_at", *match_keys)
        .agg(count("*").alias("lines"), F.min("position").alias("position"))
        .drop("picked")
    )


def _resolve_base_dir(spark: SparkSession, location: str) -> str:
    """Return the location if it is a directory, otherwise the parent of the file or first wildcard component."""
    fs = FileSystem(spark, location)
    root = re.sub(r"/[^/]*[*?\[{].*", "", fs.qualified(location))
    is_file = next(fs.walk(root), [None])[0] == root
    return root.rpartition("/")[0] if is_file else root
