"""Learning curves: measure how a learner's AUC and runtime scale with training set size."""

from __future__ import annotations

import time
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from clickcast.distributed.frames import run_concurrently, create_local_df
from clickcast.distributed.workspace import releasing_scratch
from clickcast.functions.draws import is_sampled
from clickcast.functions.metrics import CONFUSION_SCHEMA
from clickcast.jobs.common import JobOptions
from clickcast.jobs.prepare import prepare
from clickcast.layouts import Layout
from clickcast.models.serving import Model
from clickcast.operators.evaluation import evaluate
from clickcast.sources.store import publish_snapshot

SAMPLE_FRACTIONS = (0.03, 0.1, 0.3, 1.0)

_SCHEMA = f"""
    share double, examples bigint, train_count bigint, scored bigint, {CONFUSION_SCHEMA}, auc double, seconds double"""


def learning_curve(
    train_lines: DataFrame,
    score_lines: DataFrame,
    layout: Layout,
    fit: Callable[[DataFrame], Model],
    output: str,
    fractions: Sequence[float] = SAMPLE_FRACTIONS,
    options: JobOptions = JobOptions(),
) -> DataFrame:
    """For each fraction, fit a model on a random training sample and evaluate it on ``score_lines``. Write ``curve``.

    Smaller samples are subsets of larger ones. Trials run sequentially and share only the parsed inputs, so ``seconds``
    measures each trial's own fit and evaluation.
    """
    spark = train_lines.sparkSession
    train_data, score_data = run_concurrently(
        spark,
        [
            lambda: prepare(train_lines, layout, f"{output}/train", options=options),
            lambda: prepare(score_lines, layout, f"{output}/score", options=options),
        ],
    )
    sizes = {
        "examples": train_data.report["lines"]["valid_lines"],
        "scored": score_data.report["lines"]["valid_lines"],
    }

    def run_trial(fraction: float) -> dict:
        sample_df = train_data.examples.filter(
            is_sampled(fraction, "curve", seed=options.seed)
        )
        with releasing_scratch(spark):
            start_time = time.perf_counter()
            metrics = (
                evaluate(fit(sample_df).score(score_data.examples)).first().asDict()
            )
            seconds = time.perf_counter() - start_time
        return {
            "share": fraction,
            "train_count": sample_df.count(),
            "seconds": seconds,
            **sizes,
            **metrics,
        }

    return publish_snapshot(
        create_local_df(spark, map(run_trial, fractions), _SCHEMA),
        f"{output}/curve",
        "csv",
    )
