"""Parse and validate raw CSV lines into labelled examples.

A line is *valid* if its field count matches the layout, every feature is numeric or the missing-value marker, and
the label is a number equal to 0 or 1. A *header* is an invalid line, at any position, that equals line 1 of its
file. All other invalid lines are *malformed*.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    expr,
    get,
    lit,
    nullif,
    size,
    struct,
    substring_index,
    transform,
    when,
)

from clickcast.distributed.frames import filter_without_pushdown
from clickcast.distributed.joins import lookup_join
from clickcast.distributed.ordering import add_row_numbers, add_running_totals
from clickcast.distributed.workspace import materialize
from clickcast.functions.arrays import array_of
from clickcast.functions.fields import (
    is_missing,
    extract_model_fields,
    parse_number,
    parse_timestamp,
    split_line,
)
from clickcast.layouts import Layout

INPUT_ORDER = ("file_name", "line_no", "line_id")

_LINES_PER_BLOCK = 4096


def parse_lines(lines: DataFrame, layout: Layout) -> DataFrame:
    """Add ``is_valid`` and, for valid lines, ``label`` and ``readings`` (raw feature values, NaN where missing)."""
    num_features = layout.width
    # With no match, array_contains returns null if the array has a null, so this also rejects non-numeric fields.
    is_valid = f"""
        NOT array_contains(_numbers, double('inf')) AND NOT array_contains(_numbers, double('-inf'))
        AND get(_numbers, {num_features}) IN (0, 1)"""
    return (
        lines.withColumn("_tokens", extract_model_fields(layout))
        .withColumn(
            "_numbers",
            expr(
                f"if(size(_tokens) = {num_features + 1}, try_cast(_tokens AS array<double>), NULL)"
            ),
        )
        .withColumn("_numbers", expr(f"if({is_valid}, _numbers, NULL)"))
        .selectExpr(
            "* EXCEPT (_tokens, _numbers)",
            "_numbers IS NOT NULL AS is_valid",
            f"abs(get(_numbers, {num_features})) AS label",
            f"slice(_numbers, 1, {num_features}) AS readings",
        )
    )


def imputed_features(layout: Layout) -> Column:
    """Return the ``readings`` array from ``parse_lines`` with missing values imputed as 0."""
    return array_of(f"nanvl(get(readings, {i}), 0D)" for i in range(layout.width))


def valid_examples(lines: DataFrame, layout: Layout) -> DataFrame:
    """Return the valid lines with ``label``, ``readings`` and the imputed ``features``."""
    valid_df = filter_without_pushdown(
        parse_lines(lines, layout), col("is_valid")
    ).drop("is_valid")
    return valid_df.withColumn("features", imputed_features(layout))


def invalid_lines(lines: DataFrame, layout: Layout) -> DataFrame:
    """Return headers and malformed lines, each with the first validation rule it fails.

    ``reason`` is ``field_count``, ``bad_feature`` or ``bad_label``. For the last two, ``field_no`` and
    ``field_text`` identify the first invalid field.
    """
    invalid_df = filter_without_pushdown(parse_lines(lines, layout), ~col("is_valid"))
    tokenized_df = invalid_df.select(*lines.columns, split_line().alias("_fields"))
    features = F.slice("_fields", layout.first_feature_field + 1, layout.width)
    is_unparseable = transform(
        features, lambda text: ~is_missing(text, layout) & parse_number(text).isNull()
    )
    bad_feature_field_no = nullif(array_position(is_unparseable, True), lit(0)) + (
        layout.first_feature_field - 1
    )
    field_no = when(
        size("_fields") == len(layout.fields),
        coalesce(bad_feature_field_no, lit(layout.label_field)),
    )
    return tokenized_df.withColumn("field_no", field_no.cast("int")).selectExpr(
        "* EXCEPT (_fields, field_no)",
        f"""CASE WHEN field_no IS NULL THEN 'field_count'
                 WHEN field_no = {layout.label_field} THEN 'bad_label' ELSE 'bad_feature' END AS reason""",
        "size(_fields) AS field_count",
        "field_no",
        "get(_fields, field_no) AS field_text",
    )


def mark_headers(
    invalid_df: DataFrame, file_keys: Sequence[str] = ("file_name",)
) -> DataFrame:
    """Add ``is_header`` to invalid lines. A header matches an invalid line 1, so the join can skip valid lines."""
    invalid_df = materialize(invalid_df)
    join_keys = [*file_keys, "line_text"]
    first_lines_df = (
        invalid_df.filter("line_no = 1")
        .select(*join_keys, lit(True).alias("is_header"))
        .distinct()
    )
    joined_df = lookup_join(invalid_df, first_lines_df, join_keys, stored_id="line_no")
    return joined_df.select(
        *invalid_df.columns, expr("is_header <=> true AS is_header")
    )


def malformed_lines(lines: DataFrame, layout: Layout) -> DataFrame:
    """Return the invalid lines that are not headers."""
    return (
        mark_headers(invalid_lines(lines, layout))
        .filter("NOT is_header")
        .drop("is_header")
    )


def data_lines(lines: DataFrame, layout: Layout) -> DataFrame:
    """Return all lines except headers."""
    valid_df = valid_examples(lines, layout)
    malformed_df = malformed_lines(lines, layout)
    return valid_df.select(*lines.columns).unionByName(
        malformed_df.select(*lines.columns)
    )


def to_typed_records(lines: DataFrame, layout: Layout) -> DataFrame:
    """Return valid lines with ``line_text`` replaced by one typed column per field. Missing values are null."""

    def cast_fields(array_col: str, field_names: Sequence[str]) -> Iterator[Column]:
        for i, name in enumerate(field_names):
            text = get(array_col, i)
            if name.endswith("_id"):
                yield text.try_cast("bigint").alias(name)
            else:
                yield (parse_timestamp(text) if name.endswith("_at") else text).alias(
                    name
                )

    outer_fields = {
        "_leading": split_line(substring_index("line_text", ",", len(layout.leading))),
        "_trailing": split_line(
            substring_index("line_text", ",", -len(layout.trailing))
        ),
    }
    return (
        valid_examples(lines, layout)
        .withColumns(outer_fields)
        .select(
            *[name for name in lines.columns if name != "line_text"],
            *cast_fields("_leading", layout.leading),
            *[
                expr(f"nanvl(get(readings, {i}), NULL) AS {name}")
                for i, name in enumerate(layout.features)
            ],
            col("label").cast("int").alias(layout.label),
            *cast_fields("_trailing", layout.trailing),
        )
    )


def with_sequence_number(df: DataFrame) -> DataFrame:
    """Add a 1-based ``seq_no``, ordered by file name and then line number."""
    return add_row_numbers(df, INPUT_ORDER, "seq_no")


def limit_in_input_order(
    lines: DataFrame,
    limit: int,
    filter_fn: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Return the first ``limit`` lines that pass ``filter_fn``, with ``seq_no``.

    Sorting with a limit would send ``limit`` rows from every partition to one task. Instead, per-block line counts
    give a scan cutoff without reading the line text, and only blocks up to the cutoff are filtered and sorted. If
    they yield too few rows, the scan range grows until there are enough or the input is exhausted.
    """
    file_name = col("file_name")
    line_no = col("line_no")
    block_end = struct(
        file_name, line_no.bitwiseOR(_LINES_PER_BLOCK - 1).alias("line_no")
    )
    block_counts_df = add_running_totals(
        lines.groupBy(block_end.alias("end")).count(), [], "end", ["count"]
    )
    scan_limit = limit + limit // 8 + 1
    while True:
        cutoff, total_lines = (
            block_counts_df.filter(col("count_before") < scan_limit)
            .agg(F.max("end"), F.max("count_total"))
            .first()
        )
        head_df = lines
        if cutoff is not None and scan_limit < total_lines:
            head_df = lines.filter(
                (file_name < cutoff.file_name)
                | ((file_name == cutoff.file_name) & (line_no <= cutoff.line_no))
            )
        filtered_df = materialize(filter_fn(head_df))
        if head_df is lines or filtered_df.count() >= limit:
            return with_sequence_number(filtered_df).filter(col("seq_no") <= limit)
        scan_limit *= 4
