"""End-to-end click and booking training jobs: prepare, fit or tune, test, save, and score a separate input.

Each job writes the following under its output path:

* ``train/``: the prepared examples and quarantined lines,
* ``search/``: completed trials, keyed by dataset fingerprint so a restart only resumes a search on the same data,
* ``trials`` and ``sweeps/<setting>``: CSV tables of validation AUC and runtime in seconds,
* ``model``: the selected model, in the ``tree_nodes`` or ``linear_weights`` schema,
* ``score/``: the results for the scoring input, and
* ``report``.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from dataclasses import asdict, dataclass
from enum import StrEnum
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from clickcast.distributed.frames import run_concurrently
from clickcast.jobs.common import JobOptions, write_report
from clickcast.jobs.prepare import PreparedData, prepare
from clickcast.jobs.score import ScoringResult, score
from clickcast.layouts import BOOKING, CLICK, Layout
from clickcast.models.forest import Forest
from clickcast.models.learners import Learner, LogisticLearner, TreeLearner, Trial
from clickcast.models.linear import load_latest_linear_model
from clickcast.models.serving import Model
from clickcast.models.tree_analysis import describe_tree
from clickcast.models.tree_fit import export_tree
from clickcast.models.tuning import (
    LOGISTIC_SPACE,
    TREE_SPACE,
    SearchSpace,
    find_best_trial_index,
    run_trials,
    build_trial_table,
)
from clickcast.operators.evaluation import evaluate
from clickcast.sources.store import Journal, Snapshot, SnapshotTable, publish_snapshot
from clickcast.sources.tables import SCHEMAS


class TuningMode(StrEnum):
    """Fit the defaults, sweep one hyperparameter at a time without releasing a model, or run a full grid search."""

    DEFAULT = "default"
    SWEEP = "sweep"
    TUNE = "tune"


@dataclass(frozen=True)
class TrainingResult:
    """The trials table, the report, and the scored lines if a scoring input was given."""

    trials: DataFrame
    report: dict
    scored: DataFrame | None = None


@dataclass(frozen=True)
class TrainingJob(ABC):
    """Base class for training jobs. Subclasses define how their model type is fitted, saved and loaded."""

    spark: SparkSession
    output: str
    options: JobOptions
    layout: Layout
    space: SearchSpace

    model_schema: ClassVar[str]
    standardizes: ClassVar[bool]
    exports: ClassVar[bool]

    def run(
        self,
        train_lines: DataFrame,
        score_lines: DataFrame | None = None,
        mode: TuningMode = TuningMode.DEFAULT,
        source_fingerprint: str | None = None,
    ) -> TrainingResult:
        """Run the job, resuming any earlier run with the same input and output path.

        ``source_fingerprint`` identifies the training files; see ``prepare``.
        """
        mode = TuningMode(mode)
        prepared = self.prepare(train_lines, source_fingerprint)
        search_dir = (
            f"{self.output}/search/{prepared.fingerprint}-{self.options.max_fit_rows}"
        )
        learner = self._learner(prepared, search_dir)
        isolated = self.options.isolate_trials or mode is not TuningMode.TUNE
        journal = Journal(
            self.spark, f"{search_dir}/{'isolated_trials' if isolated else 'trials'}"
        )
        trials = run_trials(learner, self._candidates(mode), journal, isolated)
        trials_df = publish_snapshot(
            build_trial_table(self.spark, self.space, trials),
            f"{self.output}/trials",
            "csv",
        )

        if mode is TuningMode.SWEEP:
            trials_df = self._publish_sweeps(trials_df)
            model_report = {}
            scored_df = None
        else:
            model_report, scored_df = self._release(
                learner, trials[find_best_trial_index(trials)], prepared, score_lines
            )
        report = {"mode": mode, "training": prepared.report, **model_report}
        write_report(self.spark, self.output, report)
        return TrainingResult(trials_df, report, scored_df)

    def prepare(
        self, lines: DataFrame, source_fingerprint: str | None = None
    ) -> PreparedData:
        return prepare(
            lines,
            self.layout,
            f"{self.output}/train",
            self.standardizes,
            self.options,
            source_fingerprint,
        )

    def score(self, lines: DataFrame, model: Model) -> ScoringResult:
        return score(
            lines,
            self.layout,
            model,
            f"{self.output}/score",
            self.exports,
            self.options,
        )

    def model_table(self) -> SnapshotTable:
        return SnapshotTable(self.spark, f"{self.output}/model", self.model_schema)

    def _candidates(self, mode: TuningMode) -> tuple:
        return {
            TuningMode.DEFAULT: (self.space.default,),
            TuningMode.SWEEP: self.space.swept,
            TuningMode.TUNE: self.space.grid,
        }[mode]

    def _release(
        self,
        learner: Learner,
        best_trial: Trial,
        prepared: PreparedData,
        score_lines: DataFrame | None,
    ) -> tuple[dict, DataFrame | None]:
        """Save the best trial's model without refitting, then reload it for test evaluation and scoring."""
        model = self.load_model(
            self.model_table().replace(self._model_rows(learner, best_trial))
        )
        test_metrics, scoring_result, _ = run_concurrently(
            self.spark,
            [
                lambda: evaluate(model.score(prepared.split("test"))).first().asDict(),
                lambda: None if score_lines is None else self.score(score_lines, model),
                lambda: self._explain(learner, best_trial),
            ],
        )
        report = {
            "settings": asdict(best_trial.settings),
            **best_trial.timing,
            "validation": best_trial.validation,
            "test": test_metrics,
            "model": self.model_table().path,
        }
        return (
            (report, None)
            if scoring_result is None
            else ({**report, "scoring": scoring_result.report}, scoring_result.lines)
        )

    def _publish_sweeps(self, trials_df: DataFrame) -> DataFrame:
        """Write one table per swept hyperparameter and return the trials with its name in a ``swept`` column."""
        trials_df = self.space.name_sweeps(trials_df)
        for name in self.space.sweeps:
            sweep_df = trials_df.filter(col("swept") == name).select(
                name, "validation_auc", "seconds"
            )
            publish_snapshot(sweep_df, f"{self.output}/sweeps/{name}", "csv")
        return trials_df

    @abstractmethod
    def load_model(self, saved_models: DataFrame) -> Model:
        """Load the latest model from a table of saved models."""

    @abstractmethod
    def _learner(self, prepared: PreparedData, search_dir: str) -> Learner:
        """Create a learner for the prepared examples. It may save its models under ``search_dir``."""

    @abstractmethod
    def _model_rows(self, learner: Learner, trial: Trial) -> DataFrame:
        """Return the trial's model as rows for the model table."""

    def _explain(self, learner: Learner, trial: Trial) -> None:
        """Export the trial's model in additional formats, for inspection and for external tools."""


@dataclass(frozen=True)
class ClickJob(TrainingJob):
    """Predicts clicks with a decision tree on unscaled features.

    Also writes the tree's rules to ``<output>/rules`` and saves it to ``<output>/spark_model`` as a ``pyspark.ml`` stage.
    """

    options: JobOptions = JobOptions()
    layout: Layout = CLICK
    space: SearchSpace = TREE_SPACE

    model_schema = SCHEMAS["tree_nodes"]
    standardizes = False
    exports = True

    def load_model(self, saved_models: DataFrame) -> Forest:
        return Forest.newest(saved_models)

    def _learner(self, prepared: PreparedData, search_dir: str) -> TreeLearner:
        splits = prepared.split("train"), prepared.split("validation")
        return TreeLearner(
            *splits, f"{search_dir}/trees", self.options.seed, self.options.max_fit_rows
        )

    def _model_rows(self, learner: TreeLearner, trial: Trial) -> DataFrame:
        return learner.nodes(trial)

    def _explain(self, learner: TreeLearner, trial: Trial) -> None:
        nodes = learner.nodes(trial)
        rules = describe_tree(nodes, self.layout.features)
        publish_snapshot(
            rules.select("print_no", "node_no", "rule", "line_count", "click_rate"),
            f"{self.output}/rules",
        )
        model_snapshot = Snapshot(self.spark, f"{self.output}/spark_model")
        model_snapshot.replace_with(
            lambda path: export_tree(nodes, trial.settings, self.layout.width, path)
        )


@dataclass(frozen=True)
class BookingJob(TrainingJob):
    """Predicts bookings with logistic regression on standardized features. The scaler is saved with the weights."""

    options: JobOptions = JobOptions()
    layout: Layout = BOOKING
    space: SearchSpace = LOGISTIC_SPACE

    model_schema = SCHEMAS["linear_weights"]
    standardizes = True
    exports = False

    def load_model(self, saved_models: DataFrame) -> Model:
        return load_latest_linear_model(saved_models)[1]

    def _learner(self, prepared: PreparedData, search_dir: str) -> LogisticLearner:
        splits = prepared.split("train"), prepared.split("validation")
        return LogisticLearner(*splits, prepared.scaler, self.options.seed)

    def _model_rows(self, learner: LogisticLearner, trial: Trial) -> DataFrame:
        return learner.model(trial).to_table(self.spark, model_id=1)
