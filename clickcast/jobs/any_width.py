"""Load files whose feature count is not declared and may vary between files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    forall,
    get,
    greatest,
    lit,
    min_by,
    size,
    transform,
    when,
)

from clickcast.distributed.joins import lookup_join
from clickcast.distributed.workspace import releasing_scratch
from clickcast.functions.fields import (
    is_missing,
    parse_number,
    split_line,
    strip_byte_order_marks,
)
from clickcast.layouts import Layout
from clickcast.sources.store import SnapshotTable

_SCHEMA = """
    file_name string, line_no bigint, label double, features array<double>, line_text string, status string,
    feature_count int"""


def load_any_width(lines: DataFrame, layout: Layout, output: str) -> DataFrame:
    """Overwrite ``<output>/<layout>`` with all lines and return per-file statistics from the written table.

    Each file's field count is inferred from its first line; the layout only identifies the non-feature fields. The
    table is partitioned by ``status`` and ``feature_count``: ``status=example/feature_count=16`` holds the examples
    with 16 features, and ``status=rejected`` holds the quarantined raw lines.
    """
    spark = lines.sparkSession
    table = SnapshotTable(
        spark, f"{output}/{layout.name}", _SCHEMA, ["status", "feature_count"]
    )
    with releasing_scratch(spark):
        snapshot_df = table.replace(_classify_lines(lines, layout))
    return snapshot_df.groupBy("file_name", "feature_count").agg(
        *[
            expr(f"count_if(status = '{status}') AS {status}_lines")
            for status in ("header", "rejected", "example")
        ],
        expr("count_if(label = 1) AS positive_lines"),
        expr(
            "nvl(sum(aggregate(features, 0D, (total, value) -> total + value)), 0D) AS feature_sum"
        ),
    )


def _classify_lines(lines: DataFrame, layout: Layout) -> DataFrame:
    non_feature_count = len(layout.fields) - layout.width
    # Aggregate only the line numbers, then join back to get the text of each file's first line.
    first_line_numbers_df = lines.groupBy("file_name").agg(
        F.min("line_no").alias("first_line_no")
    )
    first_line = min_by("line_text", "line_id")
    file_metadata_df = (
        lookup_join(lines, first_line_numbers_df, ["file_name"], stored_id="line_id")
        .filter("line_no = first_line_no")
        .groupBy("file_name")
        .agg(
            strip_byte_order_marks(first_line).alias("header"),
            greatest(size(split_line(first_line)) - non_feature_count, lit(0)).alias(
                "feature_count"
            ),
        )
    )
    feature_count = col("feature_count")
    feature_offset = layout.first_feature_field
    features = transform(
        F.slice("fields", lit(feature_offset + 1), feature_count),
        lambda text: when(is_missing(text, layout), 0.0).otherwise(parse_number(text)),
    )
    has_valid_field_count = (feature_count > 0) & (
        size("fields") == feature_count + non_feature_count
    )
    is_example = col("label").isin(0, 1) & forall(
        "features", lambda value: value.isNotNull()
    )
    is_header = strip_byte_order_marks(col("line_text")) == col("header")
    return (
        lookup_join(lines, file_metadata_df, ["file_name"], stored_id="line_id")
        .withColumn("fields", split_line())
        .withColumns(
            {
                "features": when(has_valid_field_count, features),
                "label": parse_number(get("fields", feature_offset + feature_count)),
            }
        )
        .withColumn(
            "status",
            when(is_example, "example").when(is_header, "header").otherwise("rejected"),
        )
        .selectExpr(
            *["file_name", "line_no", "status", "feature_count"],
            "if(status = 'example', abs(label), NULL) AS label",
            "if(status = 'example', features, NULL) AS features",
            "if(status = 'example', NULL, line_text) AS line_text",
        )
    )
