"""End-to-end tests for the batch jobs: results, persisted outputs and restart behavior."""

import csv
import json
from dataclasses import replace
from itertools import product
from pathlib import Path

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    DecisionTreeClassifier,
)

from clickcast import cli
from clickcast.errors import InvalidInputError
from clickcast.functions.draws import assign_split
from clickcast.jobs.common import JobOptions
from clickcast.jobs.labels import LabelStore
from clickcast.jobs.train import BookingJob, ClickJob, TuningMode
from clickcast.layouts import BOOKING, CLICK
from clickcast.models import learners
from clickcast.models.descent import DescentSettings, TrainingSet
from clickcast.models.learners import LogisticLearner, TreeLearner, Trial
from clickcast.models.linear import Scaler
from clickcast.models.tree_fit import TreeSettings, cached_vectors
from clickcast.models.tuning import (
    LOGISTIC_SPACE,
    TREE_SPACE,
    find_best_trial_index,
    grid,
    run_trials,
)
from clickcast.operators.evaluation import evaluate
from clickcast.plans import extracts, features, trials, workflows
from clickcast.plans.features_sql import LATE_LABEL_MERGE_SQL
from clickcast.plans.inputs import read_examples
from clickcast.sources.csv_lines import fingerprint_file_listing, read_lines
from clickcast.sources.store import Journal
from clickcast.sources.tables import read_table
from tests import brute_force
from tests.compare import assert_matches_sql
from tests.test_trees import predict_with_reference_tree
from tests.toy import POINTS, make_examples_df


def read_csv_rows(folder):
    """Read the rows of all CSV part files, ordered by file name."""
    files = sorted(Path(str(folder).removeprefix("file:")).rglob("part-*.csv"))
    return [
        row for file in files for row in csv.DictReader(file.read_text().splitlines())
    ]


def load_job_splits(job, data_dir):
    """Return the job's train, validation and test splits, with features from the reference parser."""
    table = f"{job.layout.name}_train_lines"
    rows = (
        job.prepare(read_table(job.spark, data_dir, table))
        .examples.select("line_id", "split")
        .collect()
    )
    examples = brute_force.examples(data_dir, table)
    return [
        examples.only(row.line_id for row in rows if row.split == name)
        for name in ("train", "validation", "test")
    ]


@pytest.mark.parametrize(
    ("query", "layout"),
    [(workflows.click_prepare_job, CLICK), (workflows.booking_prepare_job, BOOKING)],
)
def test_prepare_keeps_valid_lines_and_quarantines_malformed(
    spark, odd_dir, tmp_path, query, layout
):
    ids, labels, raw = brute_force.examples(odd_dir, f"{layout.name}_train_lines")
    rows = sorted(query(spark, odd_dir, str(tmp_path)).collect())
    report = Journal(spark, f"{tmp_path}/train/report").latest()

    assert [(row.line_id, row.label) for row in rows] == list(
        zip(ids, labels, strict=True)
    )
    expected = raw if layout is CLICK else brute_force.standardize(raw, by=raw)
    assert np.array([row[3:] for row in rows]) == pytest.approx(expected, abs=1e-9)
    assert report["split_sizes"] == {
        name: sum(row.split == name for row in rows) for name in report["split_sizes"]
    }
    assert (
        report["lines"]["total_lines"]
        == read_table(spark, odd_dir, f"{layout.name}_train_lines").count()
    )
    assert (
        report["lines"]["malformed_lines"]
        == spark.read.parquet(f"{tmp_path}/train/quarantine").count()
        > 0
    )
    if layout is BOOKING:
        first = report["first_example"]
        index = ids.searchsorted(first["line_id"])
        assert (first["features"], first["scaled"]) == (
            raw[index].tolist(),
            pytest.approx(expected[index]),
        )


def test_prepare_reuses_output_only_for_same_input_and_options(
    spark, odd_dir, tmp_path
):
    lines_df = read_table(spark, odd_dir, "booking_train_lines")
    job = BookingJob(spark, str(tmp_path))
    first_run = job.prepare(lines_df)
    assert (
        job.prepare(lines_df.repartition(3)).report["version"]
        == first_run.report["version"]
    )

    original_splits = set(first_run.examples.select("line_id", "split").collect())
    subset_run = job.prepare(lines_df.filter("file_name != 'Upper.csv'").repartition(3))
    assert (
        set(subset_run.examples.select("line_id", "split").collect()) < original_splits
    )

    train_scaled_job = replace(job, options=JobOptions(scale_on_train=True))
    assert train_scaled_job.prepare(lines_df).scaler.center == pytest.approx(
        load_job_splits(train_scaled_job, odd_dir)[0].features.mean(axis=0)
    )
    with pytest.raises(InvalidInputError, match="quarantine"):
        replace(job, options=JobOptions(scale_on_train=True, max_malformed=0)).prepare(
            lines_df
        )


def test_default_click_job_persists_model_rules_and_exports(
    spark, medium_dir, tmp_path
):
    rows = sorted(
        workflows.click_tree_default_job(spark, medium_dir, str(tmp_path)).collect()
    )
    report = Journal(spark, f"{tmp_path}/report").latest()
    nodes = {
        node.node_no: node for node in spark.read.parquet(report["model"]).collect()
    }
    ids, labels, vectors = brute_force.examples(medium_dir, "click_score_lines")

    expected = [
        nodes[brute_force.path(nodes, vector)[-1]].node_class for vector in vectors
    ]
    assert rows == list(zip(ids, labels, expected, strict=True))
    assert min(report["validation"]["auc"], report["test"]["auc"]) > 0.55
    assert brute_force.balanced_accuracy(labels, expected) > 0.55
    assert spark.read.parquet(f"{tmp_path}/rules").count() == len(nodes)

    exported = read_csv_rows(report["scoring"]["exports"]["predictions"])
    ordered_df = (
        read_examples(spark, medium_dir, "click_score_lines")
        .orderBy("file_name", "line_no")
        .select("line_id")
    )
    assert [(int(row["seq_no"]), (int(row["line_id"]),)) for row in exported] == list(
        enumerate(ordered_df.collect(), 1)
    )
    (summary,) = read_csv_rows(report["scoring"]["exports"]["metrics"])
    assert list(summary) == ["error", "TP", "FN", "FP", "TN"]
    assert float(summary["error"]) == pytest.approx(np.mean(labels != expected))


def test_default_booking_job_scores_with_training_scaler(spark, medium_dir, tmp_path):
    rows = sorted(
        workflows.booking_logreg_default_job(spark, medium_dir, str(tmp_path)).collect()
    )
    weights = np.array(
        [
            row.weight
            for row in sorted(
                BookingJob(spark, str(tmp_path)).model_table().read().collect()
            )
        ]
    )
    train, holdout = (
        brute_force.examples(medium_dir, f"booking_{role}_lines")
        for role in ("train", "score")
    )

    margins = brute_force.standardize(holdout.features, by=train.features) @ weights
    expected = np.column_stack(
        [holdout.labels, 1 / (1 + np.exp(-margins)), margins > 0]
    )
    assert np.array(rows)[:, 1:] == pytest.approx(expected)

    x = brute_force.standardize(train.features, by=train.features)
    actual_loss, reference_loss = (
        np.mean(np.logaddexp(0, x @ w) - train.labels * (x @ w)) + 0.005 * w @ w
        for w in (weights, brute_force.run_gradient_descent(x, train.labels, 100, 10))
    )
    assert actual_loss < reference_loss + 0.002


@pytest.mark.parametrize(
    ("query", "outputs"),
    [
        (
            workflows.click_scoring_job,
            {
                ("score/predictions", "csv"): "seq_no line_id prediction",
                ("score/metrics", "csv"): "error TP FN FP TN",
            },
        ),
        (
            extracts.malformed_line_quarantine,
            {
                (
                    "quarantine",
                    "parquet",
                ): "table_name line_id file_name line_no landed_at line_text "
                "reason field_count field_no field_text"
            },
        ),
        (
            features.late_label_merge,
            {
                (
                    "labels",
                    "parquet",
                ): "impression_id clicked booked update_count changed bucket"
            },
        ),
    ],
    ids=["exports", "quarantine", "labels"],
)
def test_rerun_does_not_duplicate_output_rows(
    spark, small_dir, tmp_path, query, outputs
):
    query(spark, small_dir, str(tmp_path))
    count = query(spark, small_dir, str(tmp_path)).count()
    for (folder, file_format), columns in outputs.items():
        stored_df = spark.read.load(f"{tmp_path}/{folder}", file_format, header=True)
        assert (stored_df.columns, stored_df.count()) == (
            columns.split(),
            1 if folder == "score/metrics" else count,
        )


def test_unchanged_csv_files_are_not_reread(spark, tmp_path):
    source = tmp_path / "input.csv"
    source.write_text("\n".join(f",,,,,{n},{n % 2}" for n in range(50)))
    job = ClickJob(spark, str(tmp_path / "out"), layout=CLICK.with_field_count(7))
    lines_df = read_lines(spark, str(source))
    fingerprint = fingerprint_file_listing(spark, str(source))
    first_run = job.prepare(lines_df, fingerprint)
    unreadable_df = lines_df.filter("raise_error('read again') IS NULL")
    assert (
        job.prepare(unreadable_df, fingerprint_file_listing(spark, str(source))).report
        == first_run.report
    )

    source.write_text(",,,,,1,1")
    updated_run = job.prepare(
        read_lines(spark, str(source)), fingerprint_file_listing(spark, str(source))
    )
    assert updated_run.report["lines"]["valid_lines"] == 1


def test_tree_grid_search_matches_independent_fits(spark, small_dir, tmp_path):
    rows = sorted(
        workflows.click_tree_tuned_job(spark, small_dir, str(tmp_path)).collect()
    )
    param_grid = product(
        ["gini", "entropy"], [3, 5, 10, 15, 20, 25], [3, 5, 10, 50, 100, 200]
    )
    assert [row[:4] for row in rows] == [
        (index, *params) for index, params in enumerate(param_grid)
    ]
    best = max(rows, key=lambda row: row.validation_auc)
    for row in rows:
        assert (
            (row == best)
            == row.is_best
            == (row.test_auc is not None)
            == (row.scoring_auc is not None)
        )

    prepared = ClickJob(spark, str(tmp_path)).prepare(
        read_table(spark, small_dir, "click_train_lines")
    )
    score_df = read_examples(spark, small_dir, "click_score_lines").selectExpr(
        "label", "features", "'second' AS split"
    )
    with cached_vectors(
        prepared.examples.select(score_df.columns).union(score_df), "split"
    ) as vectors_df:
        for row in (rows[0], rows[27], rows[44], best):
            classifier = DecisionTreeClassifier(
                impurity=row.impurity, maxDepth=row.max_depth, maxBins=row.max_bins
            )
            predictions_df = classifier.fit(
                vectors_df.filter("split = 'train'")
            ).transform(vectors_df)
            metrics = {
                result.split: result
                for result in evaluate(predictions_df, ["split"]).collect()
            }
            assert (row.tp, row.fn, row.fp, row.tn) == metrics["validation"][1:5]
        actual_df = PipelineModel(
            [DecisionTreeClassificationModel.load(f"{tmp_path}/spark_model")]
        ).transform(vectors_df)
        assert (
            actual_df.select("prediction").collect()
            == predictions_df.select("prediction").collect()
        )
    assert (best.test_auc, best.scoring_auc) == pytest.approx(
        (metrics["test"].auc, metrics["second"].auc)
    )
    assert {
        (row["seconds"], float(row["shared_seconds"]) > 0)
        for row in read_csv_rows(tmp_path / "trials")
    } == {("", True)}

    sweep = sorted(
        workflows.click_tree_sweep_job(spark, small_dir, str(tmp_path)).collect()
    )
    assert [row.swept for row in sweep] == ["impurity"] * 2 + ["max_depth"] * 6 + [
        "max_bins"
    ] * 6
    assert {(*row[2:5], row.validation_auc) for row in sweep} <= {
        (*row[1:4], row.validation_auc) for row in rows
    }
    depth_rows = read_csv_rows(tmp_path / "sweeps" / "max_depth")
    assert [int(row["max_depth"]) for row in depth_rows] == [
        row.max_depth for row in sweep[2:8]
    ]
    assert len({float(row["seconds"]) for row in depth_rows}) == 6


@pytest.mark.parametrize(
    ("query", "expected_settings"),
    [
        (
            workflows.booking_logreg_tuned_job,
            list(product([70, 80, 100], [10, 20, 50, 70], [0.5, 0.8, 1])),
        ),
        (
            workflows.booking_logreg_sweep_job,
            [
                *product([5, 15, 20, 60, 100], [10], [1]),
                *product([100], [10, 50, 100, 200], [1]),
                *product([100], [100], [0.5, 0.8, 1]),
            ],
        ),
    ],
    ids=["tuned", "sweep"],
)
def test_booking_logistic_trials_match_reference_gradient_descent(
    spark, small_dir, tmp_path, query, expected_settings
):
    rows = sorted(query(spark, small_dir, str(tmp_path)).collect())
    assert [
        (row.num_iterations, row.step_size, row.batch_fraction) for row in rows
    ] == expected_settings
    all_features = brute_force.examples(small_dir, "booking_train_lines").features
    train, validation, test = load_job_splits(
        BookingJob(spark, str(tmp_path)), small_dir
    )
    x_train, x_val = (
        brute_force.standardize(split.features, by=all_features)
        for split in (train, validation)
    )
    for row in rows:
        assert (row.examples, row.tp + row.fn + row.fp + row.tn) == (
            len(all_features),
            len(x_val),
        )
        if row.batch_fraction == 1 and row.step_size <= 50:
            weights = brute_force.run_gradient_descent(
                x_train, train.labels, row.num_iterations, row.step_size
            )
            auc = brute_force.balanced_accuracy(validation.labels, x_val @ weights > 0)
            assert row.validation_auc == pytest.approx(auc)
    if query is workflows.booking_logreg_tuned_job:
        (best,) = (row for row in rows if row.is_best)
        weights = [
            row.weight
            for row in sorted(spark.read.parquet(f"{tmp_path}/model").collect())
        ]
        aucs = [
            brute_force.balanced_accuracy(
                split.labels,
                brute_force.standardize(split.features, all_features) @ weights > 0,
            )
            for split in (
                validation,
                test,
                brute_force.examples(small_dir, "booking_score_lines"),
            )
        ]
        assert [best.validation_auc, best.test_auc, best.scoring_auc] == pytest.approx(
            aucs
        )


class SimulatedInterruption(Exception):
    """Raised to simulate a failure partway through a run."""


def count_calls(monkeypatch, target, name, stop_when=lambda *args: False):
    calls, original = [], getattr(target, name)

    def spy(*args, **kwargs):
        if stop_when(*args):
            raise SimulatedInterruption
        calls.append(args)
        return original(*args, **kwargs)

    monkeypatch.setattr(target, name, spy)
    return calls


def test_restarted_tree_search_fits_only_missing_trials(
    spark, small_dir, tmp_path, monkeypatch
):
    space = replace(
        TREE_SPACE, grid=grid(TreeSettings(), max_depth=(1, 2), max_bins=(3, 5))
    )
    job = ClickJob(spark, str(tmp_path), space=space)
    lines_df = read_table(spark, small_dir, "click_train_lines")
    with monkeypatch.context() as patch, pytest.raises(SimulatedInterruption):
        count_calls(
            patch,
            learners,
            "fit_vectors",
            lambda vectors_df, settings: settings.max_bins == 5,
        )
        job.run(lines_df, mode=TuningMode.TUNE)

    fit_calls = count_calls(monkeypatch, learners, "fit_vectors")
    assert job.run(lines_df, mode=TuningMode.TUNE).trials.count() == 4
    assert [settings for _, settings in fit_calls] == [
        TreeSettings(max_depth=2, max_bins=5)
    ]


def test_restarted_logistic_search_resumes_from_completed_trials(
    spark, small_dir, tmp_path, monkeypatch
):
    space = replace(
        LOGISTIC_SPACE,
        grid=grid(DescentSettings(), num_iterations=(3, 6), batch_fraction=(0.5, 1.0)),
    )
    lines_df = read_table(spark, small_dir, "booking_train_lines")
    baseline_job, job = (
        BookingJob(spark, str(tmp_path / name), space=space)
        for name in ("unbroken", "stopped")
    )
    expected = (
        baseline_job.run(lines_df, mode=TuningMode.TUNE)
        .trials.drop("shared_seconds")
        .collect()
    )
    with monkeypatch.context() as patch, pytest.raises(SimulatedInterruption):
        count_calls(
            patch,
            TrainingSet,
            "gradients",
            lambda training_set, descents: descents[0].iteration == 4,
        )
        job.run(lines_df, mode=TuningMode.TUNE)

    gradient_calls = count_calls(monkeypatch, TrainingSet, "gradients")
    assert (
        job.run(lines_df, mode=TuningMode.TUNE).trials.drop("shared_seconds").collect()
        == expected
    )
    assert [descents[0].iteration for _, descents in gradient_calls] == [3, 4, 5]
    assert (
        job.model_table().read().collect()
        == baseline_job.model_table().read().collect()
    )


def test_sweep_fits_and_times_trials_separately_and_matches_grid_search(
    spark, small_dir, tmp_path, monkeypatch
):
    param_grid = grid(TreeSettings(), max_depth=(1, 3))
    job = ClickJob(
        spark,
        str(tmp_path),
        space=replace(TREE_SPACE, sweeps={"max_depth": param_grid}, grid=param_grid),
    )
    lines_df = read_table(spark, small_dir, "click_train_lines")
    fit_calls = count_calls(monkeypatch, learners, "fit_vectors")
    grid_rows, sweep_rows = (
        job.run(lines_df, mode=mode).trials.collect()
        for mode in (TuningMode.TUNE, TuningMode.SWEEP)
    )
    assert [settings.max_depth for _, settings in fit_calls] == [3, 1, 3]
    assert [row[:9] for row in sweep_rows] == [row[:9] for row in grid_rows]
    assert (
        [row.seconds for row in grid_rows]
        == [row.shared_seconds for row in sweep_rows]
        == [None, None]
    )
    assert sweep_rows[0].seconds != sweep_rows[1].seconds


def test_tree_sweep_caches_vectors_once(spark, tmp_path, monkeypatch):
    examples_df = make_examples_df(spark, POINTS)
    param_grid = grid(TreeSettings(), max_depth=(1, 2))
    cache_calls, fit_calls = (
        count_calls(monkeypatch, learners, name)
        for name in ("cached_vectors", "fit_vectors")
    )
    results = run_trials(
        TreeLearner(examples_df, examples_df, str(tmp_path)), param_grid, isolated=True
    )
    assert (len(cache_calls), len(fit_calls)) == (1, 2)
    assert not any(trial.is_shared for trial in results)


def test_logistic_sweep_builds_training_set_once_and_starts_each_trial_from_zero(
    spark, monkeypatch
):
    examples_df = make_examples_df(spark, POINTS)
    param_grid = grid(DescentSettings(), num_iterations=(2, 3))
    enter_calls, gradient_calls = (
        count_calls(monkeypatch, TrainingSet, name)
        for name in ("__enter__", "gradients")
    )
    results = run_trials(
        LogisticLearner(examples_df, examples_df, Scaler.identity(2)),
        param_grid,
        isolated=True,
    )
    assert len(enter_calls) == 1
    assert [descent.iteration for _, (descent,) in gradient_calls] == [0, 1, 0, 1, 2]
    assert not any(trial.is_shared for trial in results)


def test_deep_trial_on_capped_sample_is_independent_of_partitioning_and_other_trials(
    spark, tmp_path
):
    # Use enough rows that Spark samples them to compute bin boundaries.
    examples_df = spark.range(40_000).selectExpr(
        "id AS line_id",
        "array(xxhash64(id, 1) / 1e19, xxhash64(id, 2) / 1e19) AS features",
        "double(features[0] + features[1] + xxhash64(id, 3) / 1e19 > 0) AS label",
    )
    settings = TreeSettings(max_depth=15)
    metrics = []
    for num_partitions, candidates in (
        (3, [settings]),
        (
            7,
            [
                settings,
                replace(settings, impurity="gini"),
                replace(settings, max_depth=20),
            ],
        ),
    ):
        train_df = examples_df.filter("line_id >= 5000").repartition(num_partitions)
        validation_df = examples_df.filter("line_id < 5000")
        learner = TreeLearner(
            train_df, validation_df, str(tmp_path), max_fit_rows=25_000
        )
        trial = run_trials(learner, candidates)[0]
        metrics.append(trial.validation)
        assert learner.nodes(trial).filter(
            "node_no = 1"
        ).first().line_count == pytest.approx(25_000, rel=0.02)
    assert metrics[0] == metrics[1]
    assert sum(metrics[0][key] for key in ("tp", "fn", "fp", "tn")) == 5000


@pytest.mark.parametrize(
    ("aucs", "best"),
    [([0.61, 0.67, 0.67, None], 1), ([None, 0.0], 1), ([None, None], 0)],
)
def test_best_trial_breaks_ties_by_lowest_index(aucs, best):
    assert (
        find_best_trial_index([Trial(None, {"auc": auc}, 0.0, {}) for auc in aucs])
        == best
    )


def test_jobs_handle_input_with_no_valid_lines(spark, barren_dir):
    metrics = workflows.holdout_evaluate(spark, barren_dir).collect()
    assert [row[1:] for row in metrics] == [(None, 0, 0, 0, 0, None)] * 2
    line_counts = (
        workflows.prepare_data(spark, barren_dir).filter("line_count > 0").collect()
    )
    assert sorted(line_counts) == list(
        product(["booking", "click"], ["header", "malformed"], [1])
    )


def compute_reference_splits(spark, data_dir, table):
    """Return a table's train, validation and test examples using the reference parser, without running a job."""
    assignments = (
        read_table(spark, data_dir, table).select("line_id", assign_split()).collect()
    )
    examples = brute_force.examples(data_dir, table)
    return {
        name: examples.only(line_id for line_id, split in assignments if split == name)
        for name in ("train", "validation", "test")
    }


def cells(labels, predictions):
    pairs = list(zip(labels, predictions, strict=True))
    return tuple(pairs.count(pair) for pair in ((1, 1), (1, 0), (0, 1), (0, 0)))


def test_split_header_and_malformed_counts_match_reference(spark, odd_dir):
    line_counts = {
        row[:2]: row.line_count
        for row in workflows.prepare_data(spark, odd_dir).collect()
    }
    for kind in ("click", "booking"):
        splits, lines_df = compute_reference_splits(
            spark, odd_dir, f"{kind}_train_lines"
        ), read_table(spark, odd_dir, f"{kind}_train_lines")
        valid_ids = {line_id for split in splits.values() for line_id in split.ids}
        invalid_rows = [
            row for row in lines_df.collect() if row.line_id not in valid_ids
        ]
        headers = {
            (row.file_name, row.line_text) for row in invalid_rows if row.line_no == 1
        }
        header_count = sum(
            (row.file_name, row.line_text) in headers for row in invalid_rows
        )
        assert (line_counts[kind, "header"], line_counts[kind, "malformed"]) == (
            header_count,
            len(invalid_rows) - header_count,
        )
        assert {name: line_counts[kind, name] for name in splits} == {
            name: len(split.ids) for name, split in splits.items()
        }
    splits = compute_reference_splits(spark, odd_dir, "click_train_lines")
    assert {
        row.split: row[1:] for row in extracts.split_counts(spark, odd_dir).collect()
    } == {
        name: (len(split.ids), pytest.approx(split.labels.mean()))
        for name, split in splits.items()
    }


def test_validation_and_test_metrics_use_correct_splits(spark, small_dir):
    tree, logistic = workflows.holdout_evaluate(spark, small_dir).collect()
    train, validation, test = compute_reference_splits(
        spark, small_dir, "click_train_lines"
    ).values()
    val_preds, test_preds = (
        predict_with_reference_tree(spark, train, split.features)
        for split in (validation, test)
    )
    assert (
        tree[2:6]
        == cells(test.labels, test_preds)
        != cells(validation.labels, val_preds)
    )
    assert tree.validation_auc == pytest.approx(
        brute_force.balanced_accuracy(validation.labels, val_preds)
    )
    assert tree.test_auc == pytest.approx(
        brute_force.balanced_accuracy(test.labels, test_preds)
    )
    labels = compute_reference_splits(spark, small_dir, "booking_train_lines")[
        "test"
    ].labels
    assert (logistic.tp + logistic.fn, logistic.fp + logistic.tn) == (
        sum(labels == 1),
        sum(labels == 0),
    )


def test_booking_trees_match_independent_fits(spark, small_dir):
    train, validation, _ = compute_reference_splits(
        spark, small_dir, "booking_train_lines"
    ).values()
    grid_rows = trials.grid_search(spark, small_dir).collect()
    assert [TreeSettings(*row[1:4]) for row in grid_rows] == list(TREE_SPACE.grid)
    assert [row for row in grid_rows if row.is_best] == [
        max(grid_rows, key=lambda row: row.validation_auc)
    ]
    for row in (
        trials.train_evaluate(spark, small_dir).first(),
        grid_rows[4][1:],
        grid_rows[67][1:],
    ):
        assert row[3:7] == cells(
            validation.labels,
            predict_with_reference_tree(spark, train, validation.features, row[:3]),
        )


def test_booking_search_pushes_down_split_filter(spark, odd_dir, monkeypatch, capsys):
    node_traffic_calls = count_calls(monkeypatch, learners, "node_traffic")
    classifier_fit_calls = count_calls(monkeypatch, DecisionTreeClassifier, "fit")
    trials.train_evaluate(spark, odd_dir)
    ((_, validation_df),) = node_traffic_calls
    validation_df.explain("formatted")
    assert "EqualTo(split,validation)" in capsys.readouterr().out
    assert not classifier_fit_calls


def test_click_logistic_trials_match_reference_gradient_descent(spark, small_dir):
    train, validation, _ = compute_reference_splits(
        spark, small_dir, "click_train_lines"
    ).values()
    x_train, x_val = (
        brute_force.standardize(split.features, by=train.features)
        for split in (train, validation)
    )
    rows = trials.parameter_sweep(spark, small_dir).collect()
    assert [row.swept for row in rows] == ["num_iterations"] * 5 + ["step_size"] * 4 + [
        "batch_fraction"
    ] * 3
    assert [row for row in rows if row.is_best] == [
        max(rows, key=lambda row: row.validation_auc)
    ]
    for row in rows[:7]:
        weights = brute_force.run_gradient_descent(
            x_train, train.labels, row.num_iterations, row.step_size
        )
        assert row[4:8] == cells(validation.labels, x_val @ weights > 0)


def test_label_merge_is_idempotent_and_order_independent(
    spark, odd_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(LabelStore, "IDS_PER_RUN", 200)
    impressions_df, updates_df = (
        read_table(spark, odd_dir, name) for name in ("impressions", "label_updates")
    )
    store = LabelStore(spark, str(tmp_path))
    store.merge(
        impressions_df.filter("impression_id > 20"),
        updates_df.filter("update_id % 3 = 0"),
    )
    store.merge(impressions_df, updates_df.filter("updated_at > '2024-01-05'"))
    labels_df = store.merge(
        impressions_df, updates_df.filter("updated_at < '2024-02-01'")
    )
    assert_matches_sql(labels_df, LATE_LABEL_MERGE_SQL, odd_dir)
    unmatched_df = updates_df.filter("impression_id >= 500").distinct()
    assert sorted(store.unmatched.read().drop("bucket").collect()) == sorted(
        unmatched_df.collect()
    )

    files_before = set((tmp_path / "labels").glob("*/part-*"))
    labels_df = store.merge(
        impressions_df.limit(0), updates_df.filter("impression_id = 3")
    )
    assert {
        path.parent.name
        for path in files_before - set((tmp_path / "labels").glob("*/part-*"))
    } == {"bucket=0"}
    assert_matches_sql(labels_df, LATE_LABEL_MERGE_SQL, odd_dir)


@pytest.mark.parametrize("kind", ["click", "booking"])
def test_cli_trains_and_scores_csv_with_any_field_count(spark, tmp_path, capsys, kind):
    # The last two fields are equal and derived from field 5, which is a feature in both layouts.
    lines = [
        f"a,b,c,d,?,{n % 10},{n % 7},{int(n % 10 > 4)},{int(n % 10 > 4)}"
        for n in range(300)
    ]
    source = tmp_path / "input.csv"
    source.write_text("\n".join(["c0,c1,c2,c3,c4,c5,c6,c7,c8", *lines]))
    common_args = [kind, "--max-malformed", "0"]

    cli.main(
        [
            "train",
            *common_args,
            "--train",
            str(source),
            "--score",
            str(source),
            "--output",
            f"{tmp_path}/trained",
        ]
    )
    train_report = json.loads(capsys.readouterr().out)
    model_args = ["--model", f"{tmp_path}/trained/model"]
    cli.main(
        [
            "score",
            *common_args,
            *model_args,
            "--input",
            str(source),
            "--output",
            f"{tmp_path}/scored",
        ]
    )
    score_report = json.loads(capsys.readouterr().out)

    assert (train_report["test"]["auc"], score_report["metrics"]["correct"]) == (
        1.0,
        300,
    )
    assert score_report["metrics"] == train_report["scoring"]["metrics"]


@pytest.mark.parametrize(
    ("command", "complaint"),
    [
        (
            "score booking --model {0}/tree_nodes.parquet --input {0}/booking_score_lines.parquet",
            "no linear model",
        ),
        (
            "score click --model {0}/linear_weights.parquet --input {0}/click_score_lines.parquet",
            "no tree",
        ),
        (
            "score click --fields 9 --model {0}/tree_nodes.parquet --input {0}/click_score_lines.parquet",
            "3 features",
        ),
        (
            "train click --train {0}/booking_train_lines.parquet",
            "data lines are malformed",
        ),
    ],
)
def test_cli_rejects_mismatched_inputs_without_writing_model(
    spark, small_dir, tmp_path, command, complaint
):
    with pytest.raises(SystemExit, match=complaint):
        cli.main(
            [
                *[arg.format(small_dir) for arg in command.split()],
                "--output",
                str(tmp_path),
            ]
        )
    assert not (tmp_path / "model").exists()


def test_cli_lists_and_runs_queries(spark, small_dir, tmp_path, capsys):
    cli.main(["queries"])
    assert "confusion_metrics" in capsys.readouterr().out
    cli.main(
        ["query", "late_label_merge", "--data", small_dir, "--output", str(tmp_path)]
    )
    result_df, stored_df = (
        spark.read.parquet(f"{tmp_path}/{folder}")
        for folder in ("result", "stored/labels")
    )
    assert result_df.count() == stored_df.count() > 0
