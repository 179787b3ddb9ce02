"""End-to-end click and booking jobs, and their individual stages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from clickcast.distributed.frames import run_concurrently, create_local_df, union_tagged
from clickcast.distributed.workspace import new_scratch_path
from clickcast.functions.arrays import array_to_columns
from clickcast.functions.metrics import CONFUSION_CELLS, CONFUSION_SCHEMA
from clickcast.jobs.score import score
from clickcast.jobs.train import (
    BookingJob,
    ClickJob,
    TuningMode,
    TrainingResult,
    TrainingJob,
)
from clickcast.layouts import CLICK
from clickcast.operators.evaluation import evaluate
from clickcast.plans.inputs import read_booking_model, read_click_tree, read_examples
from clickcast.sources.csv_lines import fingerprint_file_listing
from clickcast.sources.exports import metrics_csv, predictions_csv
from clickcast.sources.tables import read_table


def _create_click_job(spark: SparkSession, output: str | None = None) -> ClickJob:
    return ClickJob(spark, output or new_scratch_path(spark, "click"))


def _create_booking_job(spark: SparkSession, output: str | None = None) -> BookingJob:
    return BookingJob(spark, output or new_scratch_path(spark, "booking"))


def _lines(job: TrainingJob, data_dir: str, role: str) -> DataFrame:
    return read_table(job.spark, data_dir, f"{job.layout.name}_{role}_lines")


def _fingerprint_training_source(job: TrainingJob, data_dir: str) -> str:
    return fingerprint_file_listing(
        job.spark, f"{data_dir}/{job.layout.name}_train_lines.parquet"
    )


def _run_job(job: TrainingJob, data_dir: str, mode: TuningMode) -> TrainingResult:
    score_lines = None if mode is TuningMode.SWEEP else _lines(job, data_dir, "score")
    return job.run(
        _lines(job, data_dir, "train"),
        score_lines,
        mode,
        _fingerprint_training_source(job, data_dir),
    )


def _valid_line_count(outcome: TrainingResult, stage: str) -> Column:
    return lit(outcome.report[stage]["lines"]["valid_lines"]).cast("bigint")


def _build_sweep_table(job: TrainingJob, data_dir: str) -> DataFrame:
    outcome = _run_job(job, data_dir, TuningMode.SWEEP)
    example_count = _valid_line_count(outcome, "training").alias("examples")
    return outcome.trials.select(
        "trial_no",
        "swept",
        *job.space.setting_names,
        example_count,
        *CONFUSION_CELLS,
        "validation_auc",
    )


def _build_grid_search_table(job: TrainingJob, data_dir: str) -> DataFrame:
    outcome = _run_job(job, data_dir, TuningMode.TUNE)
    best_model_aucs = {
        "test_auc": outcome.report["test"]["auc"],
        "scoring_auc": outcome.report["scoring"]["metrics"]["auc"],
    }
    return outcome.trials.select(
        "trial_no",
        *job.space.setting_names,
        _valid_line_count(outcome, "training").alias("examples"),
        _valid_line_count(outcome, "scoring").alias("scored"),
        *CONFUSION_CELLS,
        "validation_auc",
        "is_best",
        *[
            when(col("is_best"), lit(auc)).cast("double").alias(name)
            for name, auc in best_model_aucs.items()
        ],
    )


def _build_example_table(job: TrainingJob, data_dir: str) -> DataFrame:
    prepared = job.prepare(
        _lines(job, data_dir, "train"), _fingerprint_training_source(job, data_dir)
    )
    examples = prepared.examples
    if job.standardizes:
        examples = prepared.store_standardized(f"{job.output}/train/standardized")
    return examples.select(
        "line_id", "split", "label", *array_to_columns("features", job.layout.features)
    )


def click_tree_default_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit, test and save the default click tree, then return its predictions for the scoring input."""
    return _run_job(
        _create_click_job(spark, output), data_dir, TuningMode.DEFAULT
    ).scored.select("line_id", "label", "prediction")


def click_tree_tuned_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Grid-search 72 click tree configurations, then test, save and apply the best model to the scoring input."""
    return _build_grid_search_table(_create_click_job(spark, output), data_dir)


def click_tree_sweep_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Report validation AUC while varying each tree hyperparameter, holding the others at their defaults."""
    return _build_sweep_table(_create_click_job(spark, output), data_dir)


def booking_logreg_default_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit, test and save the default booking model, then return its scores for the scoring input."""
    scored = _run_job(
        _create_booking_job(spark, output), data_dir, TuningMode.DEFAULT
    ).scored
    return scored.select("line_id", "label", "probability", "prediction")


def booking_logreg_tuned_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Grid-search 36 gradient descent configurations, then test, save and apply the best model to the scoring input."""
    return _build_grid_search_table(_create_booking_job(spark, output), data_dir)


def booking_logreg_sweep_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Report validation AUC while varying iterations, step size and batch fraction one at a time."""
    return _build_sweep_table(_create_booking_job(spark, output), data_dir)


def click_prepare_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the click training lines as numeric examples with a deterministic split."""
    return _build_example_table(_create_click_job(spark, output), data_dir)


def booking_prepare_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the booking training lines as standardized examples with a deterministic split."""
    return _build_example_table(_create_booking_job(spark, output), data_dir)


def prepare_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepare both training inputs and count their lines by category: header, malformed or assigned split."""

    def count_lines(job: TrainingJob) -> list[tuple]:
        report = job.prepare(_lines(job, data_dir, "train")).report
        line_counts = {
            category: report["lines"][f"{category}_lines"]
            for category in ("header", "malformed")
        } | report["split_sizes"]
        return [(job.layout.name, *item) for item in line_counts.items()]

    click_counts, booking_counts = run_concurrently(
        spark,
        [
            lambda: count_lines(_create_click_job(spark)),
            lambda: count_lines(_create_booking_job(spark)),
        ],
    )
    return create_local_df(
        spark,
        click_counts + booking_counts,
        "layout string, fate string, line_count bigint",
    )


def holdout_evaluate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each default model's AUC on the held-out test split with its validation AUC."""

    def train_and_evaluate(job: TrainingJob) -> dict:
        report = job.run(_lines(job, data_dir, "train")).report
        aucs = {
            "validation_auc": report["validation"]["auc"],
            "test_auc": report["test"]["auc"],
        }
        return {"learner": job.space.learner, **report["test"], **aucs}

    rows = run_concurrently(
        spark,
        [
            lambda: train_and_evaluate(_create_click_job(spark)),
            lambda: train_and_evaluate(_create_booking_job(spark)),
        ],
    )
    return create_local_df(
        spark,
        rows,
        f"learner string, validation_auc double, {CONFUSION_SCHEMA}, test_auc double",
    )


def click_scoring_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Apply the latest saved tree to the click scoring input and export predictions and metrics."""
    job = _create_click_job(spark, output)
    scored = job.score(_lines(job, data_dir, "score"), read_click_tree(spark, data_dir))
    return scored.lines.select("line_id", "seq_no", "label", "prediction")


def booking_scoring_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Apply the latest saved logistic model and its fitted scaler to the booking scoring input."""
    job = _create_booking_job(spark, output)
    scored = job.score(
        _lines(job, data_dir, "score"), read_booking_model(spark, data_dir)
    )
    return scored.lines.select("line_id", "label", "probability", "prediction")


def batch_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the confusion matrix and metrics of the latest saved models on all valid lines of each scoring input."""
    models = {
        "click_score_lines": read_click_tree(spark, data_dir),
        "booking_score_lines": read_booking_model(spark, data_dir),
    }
    reports = {
        table: evaluate(model.score(read_examples(spark, data_dir, table)))
        for table, model in models.items()
    }
    return union_tagged("table_name", reports)


def _export_click_scores(spark: SparkSession, data_dir: str) -> str:
    output = new_scratch_path(spark, "click-scores")
    lines = read_table(spark, data_dir, "click_score_lines")
    score(lines, CLICK, read_click_tree(spark, data_dir), output, export=True)
    return output


def predictions_csv_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the click predictions to CSV and read them back as a downstream consumer would."""
    return predictions_csv(spark, _export_click_scores(spark, data_dir)).read()


def metrics_csv_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the click metrics to CSV and read them back as a downstream consumer would."""
    return metrics_csv(spark, _export_click_scores(spark, data_dir)).read()
