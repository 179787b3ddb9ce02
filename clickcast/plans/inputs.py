"""Input readers shared by multiple queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickcast.models.forest import Forest
from clickcast.models.linear import LinearModel, load_latest_linear_model
from clickcast.operators.evaluation import filter_valid_scores
from clickcast.operators.lines import valid_examples
from clickcast.sources.tables import LINE_TABLES, read_table


def read_examples(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return valid_examples(read_table(spark, data_dir, table), LINE_TABLES[table])


def read_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_valid_scores(read_table(spark, data_dir, "score_log"))


def read_click_tree(spark: SparkSession, data_dir: str) -> Forest:
    """Load the latest saved decision tree."""
    return Forest.newest(read_table(spark, data_dir, "tree_nodes"))


def read_booking_model(spark: SparkSession, data_dir: str) -> LinearModel:
    """Load the latest saved logistic regression model."""
    return load_latest_linear_model(read_table(spark, data_dir, "linear_weights"))[1]
