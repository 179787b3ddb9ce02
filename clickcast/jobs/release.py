"""Fit a candidate click tree and promote it only if it outperforms the serving model."""

from __future__ import annotations

import json

from pyspark.ml.classification import DecisionTreeClassificationModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from clickcast.distributed.files import FileSystem
from clickcast.distributed.frames import run_concurrently
from clickcast.distributed.workspace import releasing_scratch
from clickcast.errors import InvalidInputError
from clickcast.jobs.common import JobOptions, write_report
from clickcast.jobs.prepare import prepare
from clickcast.layouts import CLICK, Layout
from clickcast.models.forest import NODE_COLUMNS, Forest
from clickcast.models.tree_fit import (
    TreeSettings,
    cached_vectors,
    fit_and_save,
    import_tree,
)
from clickcast.operators.evaluation import evaluate
from clickcast.sources.store import Snapshot

_STACK_PREDICTIONS_SQL = "stack(2, 'incumbent', incumbent_prediction, 'candidate', candidate_prediction) AS (tree, prediction)"


class TreeRelease:
    """Manages the latest release in ``<output>/release``, which each run replaces atomically.

    * ``candidate``: the new tree, loadable with ``DecisionTreeClassificationModel.load``,
    * ``decision.json``: both AUCs and which tree was selected for serving,
    * ``serving``: a copy of the selected tree's nodes,
    * ``scores``: both trees' predictions for the scoring input, and
    * ``predictions``: the serving tree's predictions, as CSV.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        options: JobOptions = JobOptions(),
        layout: Layout = CLICK,
    ):
        self._spark = spark
        self._output = output
        self._options = options
        self._layout = layout
        self._release = Snapshot(spark, f"{output}/release")

    def run(
        self,
        train_lines: DataFrame,
        score_lines: DataFrame,
        incumbent: Forest,
        settings: TreeSettings = TreeSettings(),
    ) -> dict:
        """Fit the candidate on all valid training lines and promote it if it has the higher AUC on ``score_lines``."""
        if not incumbent.accepts(self._layout.width):
            raise InvalidInputError(
                f"the serving tree was not made for the {self._layout.width} features of this layout"
            )
        train_data, score_data = run_concurrently(
            self._spark,
            [
                lambda: prepare(
                    train_lines,
                    self._layout,
                    f"{self._output}/train",
                    options=self._options,
                ),
                lambda: prepare(
                    score_lines,
                    self._layout,
                    f"{self._output}/score",
                    options=self._options,
                ),
            ],
        )

        def write_release(release_dir: str) -> None:
            scored_df = incumbent.score(score_data.examples).withColumnRenamed(
                "prediction", "incumbent_prediction"
            )
            scored_df = scored_df.select(
                "line_id", "label", "incumbent_prediction", "features"
            )
            if train_data.report["lines"]["valid_lines"]:
                scored_df = self._score_with_candidate(
                    train_data.examples, scored_df, settings, f"{release_dir}/candidate"
                )
            else:
                scored_df = scored_df.withColumn(
                    "candidate_prediction", lit(None).cast("double")
                )
            scored_df.drop("features").write.parquet(f"{release_dir}/scores")
            self._decide(release_dir, incumbent)

        with releasing_scratch(self._spark):
            self._release.replace_with(write_release)
        report = {
            "training": train_data.report["lines"],
            "scoring": score_data.report["lines"],
            **self.decision(),
        }
        write_report(self._spark, self._output, report)
        return report

    def decision(self) -> dict:
        return json.loads(
            FileSystem(self._spark, self._output).read_text(
                f"{self._release.path}/decision.json"
            )
        )

    def scores(self) -> DataFrame:
        return self._spark.read.parquet(f"{self._release.path}/scores")

    def served_predictions(self) -> DataFrame:
        return self._spark.read.csv(
            f"{self._release.path}/predictions",
            "line_id bigint, prediction double",
            header=True,
        )

    def _score_with_candidate(
        self,
        train_df: DataFrame,
        examples: DataFrame,
        settings: TreeSettings,
        model_path: str,
    ):
        with cached_vectors(train_df) as vectors:
            fit_and_save(vectors, settings, model_path, self._options.seed)
        candidate = DecisionTreeClassificationModel.load(model_path).setPredictionCol(
            "candidate_prediction"
        )
        vectors = examples.withColumn("features", array_to_vector(col("features")))
        return candidate.transform(vectors).select(
            *examples.columns, "candidate_prediction"
        )

    def _decide(self, release_dir: str, incumbent: Forest) -> None:
        scores = self._spark.read.parquet(f"{release_dir}/scores")
        auc_by_tree = {
            row.tree: row.auc
            for row in evaluate(
                scores.selectExpr("label", _STACK_PREDICTIONS_SQL), ["tree"]
            ).collect()
        }
        aucs = {
            f"{tree}_auc": auc_by_tree.get(tree) for tree in ("incumbent", "candidate")
        }
        promoted = (
            None not in aucs.values() and aucs["candidate_auc"] > aucs["incumbent_auc"]
        )
        serving_tree = "candidate" if promoted else "incumbent"
        model_id = incumbent.nodes.first().model_id + promoted
        nodes = (
            import_tree(self._spark, f"{release_dir}/candidate", model_id)
            if promoted
            else incumbent.nodes
        )
        nodes.select(*NODE_COLUMNS).write.parquet(f"{release_dir}/serving")
        predictions = scores.selectExpr(
            "line_id", f"{serving_tree}_prediction AS prediction"
        )
        predictions.write.csv(f"{release_dir}/predictions", header=True)
        decision = {
            **aucs,
            "promoted": promoted,
            "serving": serving_tree,
            "model_id": model_id,
        }
        FileSystem(self._spark, release_dir).write_text(
            f"{release_dir}/decision.json", json.dumps(decision, indent=2)
        )
