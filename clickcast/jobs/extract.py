"""Export monthly CSV extracts for the training jobs from the typed impression log and late-arriving labels."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    date_format,
    expr,
    lit,
    regexp_extract,
    regexp_replace,
    to_date,
    trunc,
    when,
)

from clickcast.distributed.frames import run_concurrently
from clickcast.distributed.workspace import ScratchDir
from clickcast.functions.arrays import explode_features
from clickcast.functions.fields import MISSING
from clickcast.functions.metrics import is_known_label
from clickcast.layouts import BOOKING, CLICK, Layout
from clickcast.operators.labels import LABELS, apply_label_updates
from clickcast.operators.lines import valid_examples
from clickcast.sources.csv_lines import scan_text
from clickcast.sources.store import Snapshot

LAYOUTS = (CLICK, BOOKING)

# Groups of adjacent fields, in CSV column order. A layout includes either all fields of a group or none.
_FIELD_GROUPS = {
    "search": BOOKING.leading,
    "channel": ("channel",),
    "features": CLICK.features,
    "clicked": ("clicked",),
    "booked": ("booked",),
    "revenue": ("revenue",),
}

# Each line is written as a single column whose name is the header row. The separator is a vertical tab, which never
# appears in a line, so lines are written without quoting or trimming.
_RAW_CSV_OPTIONS = {
    "header": True,
    "sep": "\v",
    "escapeQuotes": False,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "quote": "\0",
    "escape": "\0",
}


def export_extracts(impressions: DataFrame, updates: DataFrame, output: str) -> None:
    """Overwrite the CSV extracts in ``<output>/<layout>/search_month=<first day>``, with a header in every file.

    An impression produces one line in a layout's extract if it has a search time and, after applying updates, that
    layout's label. Null, non-finite and unknown values are written as missing, as is revenue, which is not in the log.
    """
    spark = impressions.sparkSession
    non_label_cols = [name for name in CLICK.fields if name not in LABELS]

    def export_layout(df: DataFrame, layout: Layout) -> None:
        line = concat_ws(
            ",",
            *[
                group
                for group, names in _FIELD_GROUPS.items()
                if names[0] in layout.fields
            ],
        )
        lines = df.filter(col(layout.label) != MISSING).select(
            "search_month", line.alias(",".join(layout.fields))
        )
        writer = lines.write.options(**_RAW_CSV_OPTIONS).partitionBy("search_month")
        Snapshot(spark, f"{output}/{layout.name}").replace_with(writer.csv)

    with ScratchDir(spark, "extracts") as scratch:
        updated_df = apply_label_updates(
            impressions.filter("searched_at IS NOT NULL"), updates, non_label_cols
        )
        formatted_df = scratch.stage(_format_field_groups(updated_df), "log")
        run_concurrently(
            spark, [partial(export_layout, formatted_df, layout) for layout in LAYOUTS]
        )


def profile_extracts(spark: SparkSession, output: str, layout: Layout) -> DataFrame:
    """Read one layout's extracts as a training job would and compute monthly summary statistics per feature."""
    month = (
        regexp_extract("file_uri", "search_month=([^/]*)/[^/]*$", 1)
        .cast("date")
        .alias("search_month")
    )
    return (
        valid_examples(scan_text(spark.read, f"{output}/{layout.name}"), layout)
        .withColumn("search_month", month)
        .select("search_month", "label", explode_features("readings"))
        .groupBy("search_month", "feature_no")
        .agg(
            expr("count(*) AS line_count"),
            expr("count_if(label = 1) AS positive_count"),
            expr("count_if(isnan(value)) AS missing_count"),
            expr("avg(nanvl(value, NULL)) AS mean_value"),
        )
    )


def _format_field_groups(df: DataFrame) -> DataFrame:
    """Return each labelled impression's month and ``_FIELD_GROUPS`` as CSV text, formatted once for all layouts."""
    month = trunc(to_date("searched_at"), "month").alias("search_month")
    group_cols = [
        concat_ws(",", *[_format_field(df, name) for name in names]).alias(group)
        for group, names in _FIELD_GROUPS.items()
    ]
    return df.filter(is_known_label("clicked") | is_known_label("booked")).select(
        month, *group_cols
    )


def _format_field(df: DataFrame, name: str) -> Column:
    value = col(name)
    dtype = dict(df.dtypes).get(name)
    if dtype is None:
        value = lit(None)
    elif name in LABELS:
        value = when(is_known_label(name), value)
    elif dtype == "double":
        value = when(F.abs(value) < float("inf"), value)
    elif dtype == "string":
        value = regexp_replace(value, r"[,\v]", " ")
    elif dtype == "timestamp_ntz":
        value = date_format(value, "yyyy-MM-dd HH:mm:ss")
    return coalesce(value.cast("string"), lit(MISSING)).alias(name)
