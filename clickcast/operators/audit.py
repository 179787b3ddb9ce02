"""Data quality audits of the raw extracts, before cleaning and imputation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, posexplode

from clickcast.functions.arrays import feature_name, explode_features
from clickcast.functions.fields import is_missing, parse_number, split_line
from clickcast.layouts import Layout
from clickcast.operators.lines import malformed_lines, parse_lines, valid_examples


def audit_files(lines: DataFrame, layout: Layout) -> DataFrame:
    """Count each file's header, data, valid and positive lines, and flag whether a strict load would accept it.

    A file's invalid lines are grouped by text, and the group containing line 1 is treated as its headers. This needs
    one scan and no join, and a file's valid lines are aggregated to one row before the shuffle.
    """
    line_groups = (
        parse_lines(lines, layout)
        .groupBy("file_name", "is_valid", expr("if(is_valid, '', line_text) AS text"))
        .agg(
            expr("count(*) AS lines"),
            expr("count_if(label = 1) AS positives"),
            expr("min(line_no) AS first_line_no"),
            expr("bool_or(line_no = 1 AND NOT is_valid) AS is_header"),
        )
    )
    file_stats = line_groups.groupBy("file_name").agg(
        expr("sum(lines) AS total_lines"),
        expr("sum(if(is_header, lines, 0)) AS header_lines"),
        expr("sum(if(is_header, 0, lines)) AS data_lines"),
        expr("sum(if(is_valid, lines, 0)) AS valid_lines"),
        expr("sum(positives) AS positive_lines"),
        expr(
            "min(if(is_valid OR is_header, NULL, first_line_no)) AS first_bad_line_no"
        ),
    )
    return file_stats.withColumn("strict_ok", col("first_bad_line_no").isNull())


def profile_feature_fields(lines: DataFrame, layout: Layout) -> DataFrame:
    """Count each feature's numeric, missing, empty and other values, and compute its numeric range.

    Covers data lines with the expected field count. Only the malformed ones are parsed field by field.
    """
    valid_line_fields = (
        valid_examples(lines, layout)
        .select(explode_features("readings"))
        .selectExpr(
            "feature_no",
            "nanvl(value, NULL) AS number",
            "isnan(value) AS is_missing",
            "false AS is_empty",
        )
    )
    text = col("text")
    malformed_line_fields = (
        malformed_lines(lines, layout)
        .filter(col("field_count") == len(layout.fields))
        .select(
            posexplode(
                F.slice(split_line(), layout.first_feature_field + 1, layout.width)
            )
        )
        .toDF("feature_no", "text")
        .select(
            "feature_no",
            parse_number(text).alias("number"),
            is_missing(text, layout).alias("is_missing"),
            (text == "").alias("is_empty"),
        )
    )
    return (
        valid_line_fields.unionByName(malformed_line_fields)
        .groupBy("feature_no")
        .agg(
            feature_name(layout.features).alias("feature_name"),
            expr("count(number) AS number_count"),
            expr("count_if(is_missing) AS missing_count"),
            expr("count_if(is_empty) AS empty_count"),
            expr(
                "count_if(number IS NULL AND NOT is_missing AND NOT is_empty) AS other_count"
            ),
            expr("min(number) AS min_value"),
            expr("max(number) AS max_value"),
        )
    )


def summarize_days(records: DataFrame, layout: Layout) -> DataFrame:
    """Aggregate typed records by ``search_date`` into line, file, click and missing-value counts and mean price."""
    null_count_sql = " + ".join(f"int({name} IS NULL)" for name in layout.features)
    return records.groupBy("search_date").agg(
        expr("count(*) AS line_count"),
        expr("count(DISTINCT file_name) AS file_count"),
        expr("count_if(clicked = 1) AS click_count"),
        expr(f"sum({null_count_sql}) AS missing_values"),
        expr("avg(nvl(price, 0)) AS mean_price"),
    )
