"""Dictionary encoding for categorical fields. Dictionaries are DataFrames, so there is no limit on cardinality."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, expr, get, lit

from clickcast.distributed.joins import lookup_join
from clickcast.distributed.ordering import add_row_numbers
from clickcast.functions.fields import split_line

_SKETCH_BITS = 14


def build_dictionaries(lines: DataFrame, field_numbers: Sequence[int]) -> DataFrame:
    """Return ``(field_no, category, line_count, code)``, numbering each field's categories from 0 in byte order."""
    stack_args = ", ".join(
        f"{field_no}, get(fields, {field_no})" for field_no in field_numbers
    )
    category_counts = (
        lines.select(split_line().alias("fields"))
        .selectExpr(
            f"stack({len(field_numbers)}, {stack_args}) AS (field_no, category)"
        )
        .groupBy("field_no", "category")
        .agg(count("*").alias("line_count"))
    )
    indexed_categories = add_row_numbers(
        category_counts, ["field_no", "category"], "place"
    )
    field_offsets = indexed_categories.groupBy("field_no").agg(
        F.min("place").alias("first_place")
    )
    return indexed_categories.join(broadcast(field_offsets), "field_no").selectExpr(
        "field_no", "category", "line_count", "place - first_place AS code"
    )


def encode_fields(
    lines: DataFrame, dictionaries: DataFrame, code_columns: Mapping[int, str]
) -> DataFrame:
    """Encode the given fields of each line. Unseen categories get a null code and are counted in ``unseen_fields``."""
    encoded = lines.select("line_id", split_line().alias("fields")).select(
        "line_id",
        *[
            get("fields", field_no).alias(f"text_{field_no}")
            for field_no in code_columns
        ],
    )
    for field_no, code_column in code_columns.items():
        join_key = f"text_{field_no}"
        codes = dictionaries.filter(col("field_no") == field_no).selectExpr(
            f"category AS {join_key}", f"code AS {code_column}"
        )
        encoded = lookup_join(encoded, codes, [join_key]).drop(join_key)
    unseen_count = sum(
        col(code_column).isNull().cast("int") for code_column in code_columns.values()
    )
    return encoded.select(
        "line_id", *code_columns.values(), unseen_count.alias("unseen_fields")
    )


def estimate_distinct(df: DataFrame, columns: Sequence[str], by: str) -> DataFrame:
    """Compute each column's non-null count and approximate distinct count, per value of ``by`` and overall.

    Each group uses a theta sketch of its 16,384 lowest value hashes, which has a standard error of 0.8%.
    Sketches merge exactly, so the overall estimate comes from the group sketches, and estimates are unaffected by
    duplicates or row order. Values are hashed first because the sketch would otherwise ignore empty strings.
    """
    stack_args = ", ".join(
        f"{index}, if({name} IS NULL, NULL, xxhash64({name}))"
        for index, name in enumerate(columns)
    )
    sketches = (
        df.selectExpr(by, f"stack({len(columns)}, {stack_args}) AS (column_no, bits)")
        .groupBy(by, "column_no")
        .agg(
            expr("count(bits) AS value_count"),
            expr(f"theta_sketch_agg(bits, {_SKETCH_BITS}) AS sketch"),
        )
        .selectExpr(
            f"stack(2, '{by}', {by}, 'all', NULL) AS (grain, {by})",
            "column_no",
            "value_count",
            "sketch",
        )
    )
    zero_totals = df.sparkSession.range(len(columns), numPartitions=1).selectExpr(
        "'all' AS grain", "int(id) AS column_no", "0L AS value_count"
    )
    return (
        sketches.unionByName(zero_totals, allowMissingColumns=True)
        .groupBy(
            "grain", by, get(lit(list(columns)), col("column_no")).alias("column_name")
        )
        .agg(
            expr("sum(value_count) AS value_count"),
            expr(
                f"theta_sketch_estimate(theta_union_agg(sketch, {_SKETCH_BITS})) AS distinct_estimate"
            ),
        )
    )
