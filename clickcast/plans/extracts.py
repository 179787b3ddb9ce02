"""Data quality checks and preprocessing steps for the raw CSV extracts."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, expr, size

from clickcast.distributed.frames import run_concurrently, union_tagged
from clickcast.distributed.workspace import new_scratch_path
from clickcast.functions.arrays import array_to_columns
from clickcast.functions.draws import assign_split
from clickcast.functions.fields import split_line
from clickcast.layouts import BOOKING, CLICK, Layout
from clickcast.operators.audit import audit_files, profile_feature_fields
from clickcast.operators.categories import build_dictionaries, encode_fields
from clickcast.operators.lines import (
    data_lines,
    limit_in_input_order,
    invalid_lines,
    mark_headers,
    valid_examples,
)
from clickcast.plans.inputs import read_examples
from clickcast.sources.store import publish_snapshot
from clickcast.sources.tables import LINE_TABLES, read_table

# Maximum number of examples per input table in a capped scoring run.
SCORING_CAPS = {"click_score_lines": 500_000, "booking_score_lines": 20_000}

# Maps the position of each categorical field in the click layout to its encoded column name.
_CODE_COLUMNS = {2: "destination_code", 3: "property_code", 4: "channel_code"}


def _map_and_union_line_tables(
    spark: SparkSession, data_dir: str, step: Callable[[DataFrame, Layout], DataFrame]
) -> DataFrame:
    tasks = [
        partial(step, read_table(spark, data_dir, name), layout)
        for name, layout in LINE_TABLES.items()
    ]
    return union_tagged(
        "table_name",
        dict(zip(LINE_TABLES, run_concurrently(spark, tasks), strict=True)),
    )


def extract_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the header, data and valid lines per input file, and flag files that would fail a strict load."""
    return _map_and_union_line_tables(spark, data_dir, audit_files)


def row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the files and data lines in each input table."""
    return (
        extract_file_audit(spark, data_dir)
        .groupBy("table_name")
        .agg(count("*").alias("file_count"), F.sum("data_lines").alias("data_lines"))
    )


def malformed_line_quarantine(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write malformed lines to a quarantine table, with the rejection reason and the invalid field."""
    invalid_df = mark_headers(
        _map_and_union_line_tables(spark, data_dir, invalid_lines),
        ["table_name", "file_name"],
    )
    malformed_df = (
        invalid_df.filter("NOT is_header").drop("is_header").hint("rebalance")
    )
    output = output or new_scratch_path(spark, "malformed")
    quarantine_df = publish_snapshot(malformed_df, f"{output}/quarantine")
    return quarantine_df.select(
        "table_name", "line_id", "reason", "field_count", "field_no", "field_text"
    )


def feature_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each feature per input table: its range and its numeric, missing, empty and unparseable counts."""
    return _map_and_union_line_tables(spark, data_dir, profile_feature_fields)


def scoring_first_n(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the examples that a capped scoring run would select, numbered in input order."""

    def read_capped_examples(table: str) -> DataFrame:
        def select_valid_examples(lines: DataFrame) -> DataFrame:
            return valid_examples(lines, LINE_TABLES[table]).select(
                "file_name", "line_no", "line_id", "label"
            )

        capped_df = limit_in_input_order(
            read_table(spark, data_dir, table),
            SCORING_CAPS[table],
            select_valid_examples,
        )
        return capped_df.select("seq_no", "line_id", "label")

    capped_dfs = run_concurrently(
        spark, [partial(read_capped_examples, table) for table in SCORING_CAPS]
    )
    return union_tagged("table_name", dict(zip(SCORING_CAPS, capped_dfs, strict=True)))


def category_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign integer codes to the destinations, properties and channels in the click training data."""
    return build_dictionaries(
        read_examples(spark, data_dir, "click_train_lines"), list(_CODE_COLUMNS)
    )


def category_encode_scoring(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save the training dictionaries and use them to encode the scoring data, reporting unseen categories."""
    output = output or new_scratch_path(spark, "categories")
    dictionaries_df = publish_snapshot(
        category_index(spark, data_dir), f"{output}/dictionaries"
    )
    return encode_fields(
        read_examples(spark, data_dir, "click_score_lines"),
        dictionaries_df,
        _CODE_COLUMNS,
    )


def header_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop headers, including repeated ones, from the click training lines."""
    return data_lines(read_table(spark, data_dir, "click_train_lines"), CLICK).select(
        "line_id", "file_name", "line_no"
    )


def split_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each click training line into its raw fields, padding short lines with nulls."""
    lines = read_table(spark, data_dir, "click_train_lines").withColumn(
        "fields", split_line()
    )
    return lines.select(
        "line_id",
        size("fields").alias("field_count"),
        *array_to_columns("fields", CLICK.fields),
    )


def impute_cast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the click training features as doubles, with a per-line count of missing values imputed as 0."""
    imputed_count_expr = " + ".join(
        f"int(isnan(get(readings, {i})))" for i in range(CLICK.width)
    )
    return read_examples(spark, data_dir, "click_train_lines").select(
        "line_id",
        *array_to_columns("features", CLICK.features),
        expr(imputed_count_expr).alias("imputed_fields"),
    )


def label_select(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the label of each valid line: the last field for clicks, the second to last for bookings."""
    return _map_and_union_line_tables(spark, data_dir, valid_examples).select(
        "table_name", "line_id", "label"
    )


def feature_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the model features of each booking training line, excluding the leading IDs, label and revenue."""
    examples_df = read_examples(spark, data_dir, "booking_train_lines")
    return examples_df.select(
        "line_id", *array_to_columns("features", BOOKING.features)
    )


def assemble_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the model input for each click scoring example: its label and one column per feature."""
    examples_df = read_examples(spark, data_dir, "click_score_lines")
    return examples_df.select(
        "line_id", "label", *array_to_columns("features", CLICK.features)
    )


def random_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each click training example to a dataset split."""
    return read_examples(spark, data_dir, "click_train_lines").select(
        "line_id", "label", assign_split().alias("split")
    )


def split_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the size and click rate of each split. Sizes should be roughly 8:1:1, with similar click rates."""
    return (
        random_split(spark, data_dir)
        .groupBy("split")
        .agg(count("*").alias("line_count"), avg("label").alias("click_rate"))
    )
