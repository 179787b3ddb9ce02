"""Warm-start gradient descent on new examples from a saved booking model."""

from __future__ import annotations

from itertools import islice

from pyspark.sql import DataFrame

from clickcast.errors import InvalidInputError
from clickcast.models.descent import DescentState, DescentSettings, TrainingSet
from clickcast.models.linear import load_latest_linear_model
from clickcast.sources.store import Journal, SnapshotTable
from clickcast.sources.tables import SCHEMAS


class ModelRefresh:
    """A resumable refresh of the latest model in ``saved_models``, reusing its scaler and leaving the original intact.

    Every iteration is checkpointed to ``<output>/progress``. A new instance with the same output path resumes from that
    checkpoint, so each refresh needs its own path. The result is saved to ``<output>/model`` with the next model id.
    """

    def __init__(
        self,
        saved_models: DataFrame,
        output: str,
        settings: DescentSettings = DescentSettings(),
    ):
        self._spark = saved_models.sparkSession
        self._old_id, self.old_model = load_latest_linear_model(saved_models)
        self._progress = Journal(self._spark, f"{output}/progress")
        self.model_table = SnapshotTable(
            self._spark, f"{output}/model", SCHEMAS["linear_weights"]
        )
        self.descent = DescentState(self.old_model, settings)
        if checkpoint := self._progress.latest():
            if checkpoint["model_id"] != self._old_id:
                raise InvalidInputError(
                    f"{output} holds the refresh of model {checkpoint['model_id']}, not {self._old_id}"
                )
            self.descent = self.descent.resumed(checkpoint)

    def run(
        self, training_set: TrainingSet, pause_after: int | None = None
    ) -> DescentState:
        """Train to completion and save the new model, or pause after ``pause_after`` more iterations."""
        for (state,) in islice(training_set.iterate([self.descent]), pause_after):
            self._progress.write({"model_id": self._old_id, **state.progress()})
            self.descent = state
        if self.descent.finished:
            self.model_table.replace(
                self.descent.model.to_table(self._spark, self._old_id + 1)
            )
        return self.descent
