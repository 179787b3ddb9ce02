"""Hyperparameter search spaces and a resumable search over them.

``TrainValidationSplit`` is unsuitable: it creates its own split, refits the best model and does not persist progress.
"""

from __future__ import annotations

import logging
import threading
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace
from itertools import product
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, get, lit

from clickcast.distributed.frames import create_local_df
from clickcast.functions.metrics import CONFUSION_SCHEMA
from clickcast.models.descent import DescentSettings
from clickcast.models.learners import Learner, Trial
from clickcast.models.tree_fit import TreeSettings
from clickcast.sources.store import Journal

log = logging.getLogger(__name__)


def grid(base: Any, **param_values: Sequence) -> tuple:
    """Return a copy of ``base`` for every combination of parameter values. The first keyword varies slowest."""
    return tuple(
        replace(base, **dict(zip(param_values, point, strict=True)))
        for point in product(*param_values.values())
    )


@dataclass(frozen=True)
class SearchSpace:
    """A learner's default settings, single-parameter sweeps keyed by parameter name, and full parameter grid.

    ``columns`` is the DDL schema of the settings included in the trial table.
    """

    learner: str
    columns: str
    default: Any
    sweeps: dict[str, tuple]
    grid: tuple

    @property
    def setting_names(self) -> list[str]:
        return [column.split()[0] for column in self.columns.split(",")]

    @property
    def swept(self) -> tuple:
        """The settings of all sweeps, concatenated in order."""
        return tuple(settings for sweep in self.sweeps.values() for settings in sweep)

    def name_sweeps(self, trials: DataFrame) -> DataFrame:
        """Add a ``swept`` column with the name of the varied parameter to the trial table for ``self.swept``."""
        param_names = [name for name, sweep in self.sweeps.items() for _ in sweep]
        return trials.withColumn("swept", get(lit(param_names), col("trial_no")))


# Candidate values for each tree hyperparameter, shared by the sweeps and the grid.
_TREE_PARAM_VALUES = {
    "impurity": ("gini", "entropy"),
    "max_depth": (3, 5, 10, 15, 20, 25),
    "max_bins": (3, 5, 10, 50, 100, 200),
}
TREE_SPACE = SearchSpace(
    learner="tree",
    columns="impurity string, max_depth int, max_bins int",
    default=TreeSettings(),
    sweeps={
        name: grid(TreeSettings(), **{name: values})
        for name, values in _TREE_PARAM_VALUES.items()
    },
    grid=grid(TreeSettings(), **_TREE_PARAM_VALUES),
)
LOGISTIC_SPACE = SearchSpace(
    learner="logistic",
    columns="num_iterations int, step_size double, batch_fraction double",
    default=DescentSettings(num_iterations=25, step_size=10.0, batch_fraction=0.5),
    sweeps={
        "num_iterations": grid(DescentSettings(), num_iterations=(5, 15, 20, 60, 100)),
        "step_size": grid(DescentSettings(), step_size=(10.0, 50.0, 100.0, 200.0)),
        "batch_fraction": grid(
            DescentSettings(step_size=100.0), batch_fraction=(0.5, 0.8, 1.0)
        ),
    },
    grid=grid(
        DescentSettings(),
        num_iterations=(70, 80, 100),
        step_size=(10.0, 20.0, 50.0, 70.0),
        batch_fraction=(0.5, 0.8, 1.0),
    ),
)


def run_trials(
    learner: Learner,
    candidates: Sequence,
    journal: Journal | None = None,
    isolated: bool = False,
) -> list[Trial]:
    """Return one trial per candidate, running only those not already recorded in the journal.

    Unless ``isolated`` is set, the learner runs all pending settings together and may share computation between them.
    """
    trials = {}
    for entry in journal.entries() if journal else []:
        for saved_trial in entry:
            settings = learner.settings_type(**saved_trial["settings"])
            trials[settings] = Trial(**{**saved_trial, "settings": settings})
    lock = threading.Lock()

    def record_trials(completed: list[Trial]) -> None:
        with lock:
            if journal:
                journal.write([asdict(trial) for trial in completed])
            for trial in completed:
                trials[trial.settings] = trial
                log.info(
                    "%s: validation AUC %s in %.1f s",
                    trial.settings,
                    trial.validation["auc"],
                    trial.seconds,
                )

    pending = [
        settings for settings in dict.fromkeys(candidates) if settings not in trials
    ]
    if pending and isolated:
        learner.run_each(pending, record_trials)
    elif pending:
        learner.run(pending, list(trials.values()), record_trials)
    return [trials[settings] for settings in candidates]


def find_best_trial_index(trials: Sequence[Trial]) -> int:
    """Return the index of the trial with the highest validation AUC. Missing AUCs rank last; ties go to the first."""
    scores = [
        -1.0 if trial.validation["auc"] is None else trial.validation["auc"]
        for trial in trials
    ]
    return scores.index(max(scores))


def build_trial_table(
    spark: SparkSession, space: SearchSpace, trials: Sequence[Trial]
) -> DataFrame:
    """Return the trials numbered from 0, with settings, confusion counts, ``validation_auc``, timing and ``is_best``."""
    best_index = find_best_trial_index(trials)
    rows = [
        {
            "trial_no": trial_no,
            **asdict(trial.settings),
            **trial.validation,
            "validation_auc": trial.validation["auc"],
            **trial.timing,
            "is_best": trial_no == best_index,
        }
        for trial_no, trial in enumerate(trials)
    ]
    result_schema = f"{CONFUSION_SCHEMA}, validation_auc double, seconds double, shared_seconds double, is_best boolean"
    return create_local_df(
        spark, rows, f"trial_no int, {space.columns}, {result_schema}"
    )


def build_grid_table(spark: SparkSession) -> DataFrame:
    """Return both full grids with ``learner``, ``trial_no`` and settings. The other learner's settings are null."""
    spaces = (TREE_SPACE, LOGISTIC_SPACE)
    rows = [
        {"learner": space.learner, "trial_no": trial_no, **asdict(settings)}
        for space in spaces
        for trial_no, settings in enumerate(space.grid)
    ]
    return create_local_df(
        spark,
        rows,
        ", ".join(
            ["learner string, trial_no int", *[space.columns for space in spaces]]
        ),
    )
