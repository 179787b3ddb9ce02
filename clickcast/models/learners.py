"""Learners that run hyperparameter trials for each model type, reusing computation across trials."""

from __future__ import annotations

import math
import time
import uuid
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import partial
from typing import Any, ClassVar, Protocol

from pyspark.sql import DataFrame, Row

from clickcast.distributed.frames import run_concurrently
from clickcast.distributed.workspace import releasing_scratch
from clickcast.functions import metrics
from clickcast.functions.draws import DEFAULT_SEED, is_sampled
from clickcast.models.descent import DescentState, DescentSettings, TrainingSet
from clickcast.models.forest import Forest, truncate_to_depth
from clickcast.models.linear import LinearModel, Scaler, score_with_models
from clickcast.models.tree_analysis import compute_depth_curve, node_traffic
from clickcast.models.tree_fit import (
    FITTED_SCHEMA,
    TreeSettings,
    cached_vectors,
    fit_vectors,
)
from clickcast.operators.evaluation import compute_confusion_matrix

# Keep the partition count low, since each partition emits a histogram for every large node.
_ROWS_PER_TREE_TASK = 500_000


@dataclass(frozen=True)
class Trial:
    """A fitted model and its validation metrics.

    ``validation`` holds the confusion counts and ``auc``. ``seconds`` is the elapsed time, and ``is_shared`` is true
    if that time includes work shared with other trials. ``model`` holds the serializable state from which the learner
    restores the model.
    """

    settings: Any
    validation: dict
    seconds: float
    model: dict
    is_shared: bool = False

    @property
    def timing(self) -> dict[str, float | None]:
        """The elapsed time as either ``seconds`` or ``shared_seconds``, with the other set to ``None``."""
        own_seconds, shared_seconds = (
            (None, self.seconds) if self.is_shared else (self.seconds, None)
        )
        return {"seconds": own_seconds, "shared_seconds": shared_seconds}


TrialRecorder = Callable[[list[Trial]], None]


class Learner(Protocol):
    """Fits models on a fixed training set and evaluates them on a fixed validation set."""

    settings_type: ClassVar[type]

    def run(
        self, pending: Sequence, finished: Sequence[Trial], recorder: TrialRecorder
    ) -> None:
        """Run a trial for each of the pending settings, passing trials to ``recorder`` as they complete."""

    def run_each(self, pending: Sequence, recorder: TrialRecorder) -> None:
        """Run trials sequentially. Only the cached examples are shared, and timings exclude the caching."""


def _extract_validation_metrics(row: Row | None) -> dict:
    if row is None:
        return {**dict.fromkeys(metrics.CONFUSION_CELLS, 0), "auc": None}
    return {name: row[name] for name in (*metrics.CONFUSION_CELLS, "auc")}


@dataclass(frozen=True)
class TreeLearner:
    """Runs decision tree trials and saves the fitted trees under ``folder``.

    A greedy tree is a truncation of any deeper tree with the same impurity and bins. Trials are therefore grouped by
    those settings: only the deepest tree per group is fitted, and one validation pass evaluates it at every depth.

    Trees are fitted on the full training set, or on a sample of about ``max_fit_rows`` rows if set. Bin boundaries
    come from a partition-dependent sample, so partitioning is determined by the data alone. This keeps a trial
    reproducible regardless of which trials run concurrently.
    """

    train: DataFrame
    validation: DataFrame
    folder: str
    seed: int = DEFAULT_SEED
    max_fit_rows: int = 0

    settings_type: ClassVar[type] = TreeSettings

    def run(
        self,
        pending: Sequence[TreeSettings],
        finished: Sequence[Trial],
        recorder: TrialRecorder,
    ) -> None:
        groups = defaultdict(list)
        for settings in pending:
            groups[settings.impurity, settings.max_bins].append(settings)
        spark = self.train.sparkSession
        with self._vectors() as (vectors, num_partitions):
            # Each fit caches its own binned copy, so limit concurrency to what is needed to keep the cores busy.
            fit_jobs = [
                partial(self._run_family, vectors, group, recorder)
                for group in groups.values()
            ]
            run_concurrently(
                spark,
                fit_jobs,
                at_once=4 + 2 * spark.sparkContext.defaultParallelism // num_partitions,
            )

    def run_each(
        self, pending: Sequence[TreeSettings], recorder: TrialRecorder
    ) -> None:
        with self._vectors() as (vectors, _):
            for settings in pending:
                with releasing_scratch(self.train.sparkSession):
                    self._run_family(vectors, [settings], recorder)

    @contextmanager
    def _vectors(self) -> Iterator[tuple[DataFrame, int]]:
        """Yield the cached training vectors and their partition count."""
        total_rows = self.train.count()
        fit_rows = min(total_rows, self.max_fit_rows or total_rows)
        sample = (
            self.train
            if fit_rows == total_rows
            else self.train.filter(
                is_sampled(fit_rows / total_rows, "fit", seed=self.seed)
            )
        )
        num_partitions = max(math.ceil(fit_rows / _ROWS_PER_TREE_TASK), 1)
        repartitioned = sample.repartition(
            num_partitions, "line_id"
        ).sortWithinPartitions("line_id")
        with releasing_scratch(self.train.sparkSession), cached_vectors(
            repartitioned
        ) as vectors:
            yield vectors, num_partitions

    def _run_family(
        self, vectors: DataFrame, group: Sequence[TreeSettings], recorder: TrialRecorder
    ) -> None:
        start_time = time.perf_counter()
        path = f"{self.folder}/{uuid.uuid4().hex}"
        deepest_settings = max(group, key=lambda settings: settings.max_depth)
        fit_vectors(vectors, deepest_settings, seed=self.seed).write.parquet(path)
        depth_curve = compute_depth_curve(
            node_traffic(Forest(self._read(path)), self.validation)
        )
        metrics_by_depth = {
            row.max_depth: _extract_validation_metrics(row)
            for row in depth_curve.collect()
        }
        seconds = time.perf_counter() - start_time
        results = {
            settings: metrics_by_depth[min(settings.max_depth, max(metrics_by_depth))]
            for settings in group
        }
        recorder(
            [
                Trial(*result, seconds, {"path": path}, len(group) > 1)
                for result in results.items()
            ]
        )

    def nodes(self, trial: Trial) -> DataFrame:
        """Return the trial's tree, with the counts of training examples and positives at each node."""
        return truncate_to_depth(
            self._read(trial.model["path"]), trial.settings.max_depth
        )

    def _read(self, path: str) -> DataFrame:
        return self.train.sparkSession.read.schema(FITTED_SCHEMA).parquet(path)


@dataclass(frozen=True)
class LogisticLearner:
    """Runs logistic regression trials, standardizing features on read with ``scaler``.

    Trials that differ only in iteration count are checkpoints of one training run, and all runs share each pass
    over the data. A full grid search therefore needs no more passes than its longest trial.
    """

    train: DataFrame
    validation: DataFrame
    scaler: Scaler
    seed: int = DEFAULT_SEED

    settings_type: ClassVar[type] = DescentSettings

    def run(
        self,
        pending: Sequence[DescentSettings],
        finished: Sequence[Trial],
        recorder: TrialRecorder,
    ) -> None:
        with releasing_scratch(self.train.sparkSession), TrainingSet(
            self.train, seed=self.seed
        ) as training_set:
            self._run_together(training_set, pending, finished, recorder)

    def run_each(
        self, pending: Sequence[DescentSettings], recorder: TrialRecorder
    ) -> None:
        with releasing_scratch(self.train.sparkSession), TrainingSet(
            self.train, seed=self.seed
        ) as training_set:
            for settings in pending:
                self._run_together(training_set, [settings], [], recorder)

    def _run_together(
        self,
        training_set: TrainingSet,
        pending: Sequence[DescentSettings],
        finished: Sequence[Trial],
        recorder: TrialRecorder,
    ) -> None:
        checkpoints = defaultdict(set)
        for settings in pending:
            checkpoints[_path(settings)].add(settings.num_iterations)
        states = {key: DescentState.start(self.scaler, key) for key in checkpoints}
        seconds = dict.fromkeys(checkpoints, 0.0)
        for trial in sorted(finished, key=lambda trial: trial.settings.num_iterations):
            key = _path(trial.settings)
            if key in checkpoints and trial.settings.num_iterations < min(
                checkpoints[key]
            ):
                states[key], seconds[key] = (
                    states[key].resumed(trial.model),
                    trial.seconds,
                )

        for checkpoint in sorted(set().union(*checkpoints.values())):
            active_keys = [
                key for key in checkpoints if max(checkpoints[key]) >= checkpoint
            ]
            for key in active_keys:
                states[key] = replace(
                    states[key], settings=replace(key, num_iterations=checkpoint)
                )
            start_time = time.perf_counter()
            for updated_states in training_set.iterate(
                [states[key] for key in active_keys]
            ):
                elapsed = time.perf_counter() - start_time
                start_time = time.perf_counter()
                for key, state in zip(active_keys, updated_states, strict=True):
                    seconds[key] += elapsed if state is not states[key] else 0.0
                    states[key] = state
            trials = self._validate(
                [
                    (states[key], seconds[key])
                    for key in active_keys
                    if checkpoint in checkpoints[key]
                ]
            )
            recorder(
                [
                    replace(trial, is_shared=len(pending) + len(finished) > 1)
                    for trial in trials
                ]
            )

    def _validate(
        self, timed_states: Sequence[tuple[DescentState, float]]
    ) -> list[Trial]:
        start_time = time.perf_counter()
        scored = score_with_models(
            self.validation, dict(enumerate(state.model for state, _ in timed_states))
        )
        rows = {
            row.model_id: row
            for row in compute_confusion_matrix(scored, ["model_id"])
            .select("*", metrics.auc())
            .collect()
        }
        elapsed = time.perf_counter() - start_time
        return [
            Trial(
                state.settings,
                _extract_validation_metrics(rows.get(model_id)),
                seconds + elapsed,
                state.progress(),
            )
            for model_id, (state, seconds) in enumerate(timed_states)
        ]

    def model(self, trial: Trial) -> LinearModel:
        return LinearModel(self.scaler, tuple(trial.model["weights"]))


def _path(settings: DescentSettings) -> DescentSettings:
    """Return the key that identifies a training run: the settings with the iteration count set to 0."""
    return replace(settings, num_iterations=0)
