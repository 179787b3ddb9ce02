"""Model lifecycle jobs: extract export and load, learning curves, categorical models, calibration and release."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from clickcast.distributed.frames import run_concurrently, union_tagged
from clickcast.distributed.workspace import releasing_scratch, new_scratch_path
from clickcast.jobs.any_width import load_any_width
from clickcast.jobs.common import quarantine
from clickcast.jobs.extract import LAYOUTS, export_extracts, profile_extracts
from clickcast.jobs.release import TreeRelease
from clickcast.jobs.sizing import learning_curve
from clickcast.layouts import BOOKING, CLICK
from clickcast.models.category_model import CategoryModel, fit_category_model
from clickcast.models.descent import fit_logistic
from clickcast.models.forest import Forest
from clickcast.models.isotonic import calibrate, fit_isotonic
from clickcast.models.tree_fit import fit_tree
from clickcast.models.tuning import LOGISTIC_SPACE, TREE_SPACE
from clickcast.operators.evaluation import has_valid_score, filter_valid_scores
from clickcast.plans.inputs import read_click_tree, read_examples
from clickcast.sources.store import publish_snapshot
from clickcast.sources.tables import LINE_TABLES, read_table

_CATEGORY_FIELDS = [
    CLICK.fields.index(name) for name in ("destination_id", "property_id", "channel")
]


def _read_train_and_score_lines(
    spark: SparkSession, data_dir: str, kind: str
) -> list[DataFrame]:
    return [
        read_table(spark, data_dir, f"{kind}_{split}_lines")
        for split in ("train", "score")
    ]


def log_extract_export_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export impressions with late-arriving labels as monthly click and booking CSV files, and profile the files."""
    output = output or new_scratch_path(spark, "extracts")
    export_extracts(
        read_table(spark, data_dir, "impressions"),
        read_table(spark, data_dir, "label_updates"),
        output,
    )
    return union_tagged(
        "layout",
        {layout.name: profile_extracts(spark, output, layout) for layout in LAYOUTS},
    )


def any_width_load_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load both training inputs, inferring each file's feature count, and report line counts per file."""
    output, tables = output or new_scratch_path(spark, "any-width"), (
        "click_train_lines",
        "booking_train_lines",
    )
    tasks = [
        partial(
            load_any_width, read_table(spark, data_dir, name), LINE_TABLES[name], output
        )
        for name in tables
    ]
    return union_tagged(
        "table_name", dict(zip(tables, run_concurrently(spark, tasks), strict=True))
    )


def click_tree_release_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compare a newly trained click tree with the latest saved one and publish the better model's predictions."""
    release = TreeRelease(spark, output or new_scratch_path(spark, "release"))
    promoted = release.run(
        *_read_train_and_score_lines(spark, data_dir, "click"),
        read_click_tree(spark, data_dir),
    )["promoted"]
    served_df = release.served_predictions().withColumnRenamed(
        "prediction", "served_prediction"
    )
    return (
        release.scores()
        .withColumn("promoted", lit(promoted))
        .join(served_df, "line_id")
    )


def learning_curve_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute each default model's holdout AUC for increasing fractions of the training data."""
    output = output or new_scratch_path(spark, "learning-curves")
    learners = {
        "tree": (
            CLICK,
            lambda sample_df: Forest(fit_tree(sample_df, TREE_SPACE.default)),
        ),
        "logistic": (
            BOOKING,
            lambda sample_df: fit_logistic(
                sample_df, BOOKING.width, LOGISTIC_SPACE.default
            ).model,
        ),
    }
    curves = {
        name: learning_curve(
            *_read_train_and_score_lines(spark, data_dir, layout.name),
            layout,
            fit,
            f"{output}/{name}",
        )
        for name, (layout, fit) in learners.items()
    }
    return union_tagged("learner", curves).drop("seconds")


def click_category_model_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit a click model with one weight per destination, property and channel, and score the holdout set."""
    output = output or new_scratch_path(spark, "category-model")
    inputs = zip(
        _read_train_and_score_lines(spark, data_dir, "click"),
        ("train", "score"),
        strict=True,
    )
    run_concurrently(
        spark,
        [
            partial(quarantine, lines_df, CLICK, f"{output}/{split}")
            for lines_df, split in inputs
        ],
    )
    with releasing_scratch(spark):
        train_df = read_examples(spark, data_dir, "click_train_lines")
        fit_category_model(train_df, CLICK.width, _CATEGORY_FIELDS).save(
            f"{output}/model"
        )
    return CategoryModel.load(spark, f"{output}/model").score(
        read_examples(spark, data_dir, "click_score_lines")
    )


def score_recalibration_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Calibrate each model's served scores to observed rates by isotonic regression, without reversing their order."""
    output = output or new_scratch_path(spark, "calibration")
    scores_df = read_table(spark, data_dir, "score_log").filter(has_valid_score())
    scores_df = scores_df.select(
        "score_id", "model_name", "score", "outcome"
    ).distinct()
    with releasing_scratch(spark):
        calibration_df = publish_snapshot(
            fit_isotonic(filter_valid_scores(scores_df)), f"{output}/maps"
        )
    return calibrate(scores_df.drop("outcome"), calibration_df)
