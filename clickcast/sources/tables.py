"""Batch and streaming readers for the Parquet tables in a data directory, using explicit schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from clickcast.layouts import BOOKING, CLICK

LINE_TABLES = {
    "click_train_lines": CLICK,
    "click_score_lines": CLICK,
    "booking_train_lines": BOOKING,
    "booking_score_lines": BOOKING,
}

LINES_SCHEMA = "line_id bigint, file_name string, line_no bigint, landed_at timestamp_ntz, line_text string"

SCHEMAS = {
    **dict.fromkeys(LINE_TABLES, LINES_SCHEMA),
    "impressions": """
        impression_id bigint, search_id bigint, searched_at timestamp_ntz, logged_at timestamp_ntz, site string,
        destination_id bigint, property_id bigint, channel string, list_slot int, price double,
        usual_price double, star_rating int, review_score double, is_chain int, location_score double,
        on_promotion int, stay_nights int, lead_days int, adults int, children int, visitor_stars double,
        distance_km double, affinity double, tax_included int, clicked int, booked int""",
    "label_updates": "update_id bigint, impression_id bigint, updated_at timestamp_ntz, clicked int, booked int",
    "score_log": """
        score_id bigint, model_name string, impression_id bigint, search_id bigint, destination_id bigint,
        scored_at timestamp_ntz, score double, outcome int""",
    "trial_log": """
        attempt_id bigint, run_id bigint, trial_no int, learner string, impurity string, max_depth int,
        max_bins int, num_iterations int, step_size double, batch_fraction double, auc double,
        duration_s double, finished_at timestamp_ntz""",
    "tree_nodes": """
        model_id bigint, node_no bigint, feature_no int, threshold double, node_class int, click_prob double""",
    "linear_weights": "model_id bigint, feature_no int, center double, spread double, weight double",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a single file or a directory."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def create_file_stream_reader(
    spark: SparkSession, files_per_batch: int = 10_000
) -> DataStreamReader:
    """Create a stream reader for files of any age. By default Spark ignores files a week older than the newest."""
    return spark.readStream.option("maxFilesPerTrigger", files_per_batch).option(
        "maxFileAge", "365000d"
    )


def read_table_stream(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int = 10_000
) -> DataFrame:
    """Read a table as a stream of its existing and newly added files."""
    reader = create_file_stream_reader(spark, files_per_batch).schema(SCHEMAS[name])
    # The file stream source rejects a single-file path, but accepts a glob that matches it.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")
