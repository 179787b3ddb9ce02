"""Score labelled input with a fitted model and export the results."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from clickcast.distributed.frames import (
    break_codegen,
    run_concurrently,
    create_local_df,
)
from clickcast.errors import InvalidInputError
from clickcast.jobs.common import (
    JobOptions,
    check_malformed,
    line_counts,
    quarantine,
    write_report,
)
from clickcast.layouts import Layout
from clickcast.models.serving import Model
from clickcast.operators.evaluation import evaluate
from clickcast.operators.lines import (
    INPUT_ORDER,
    imputed_features,
    with_sequence_number,
    parse_lines,
)
from clickcast.sources.exports import metrics_csv, predictions_csv
from clickcast.sources.store import SnapshotTable

_SCORE_SCHEMA = """
    file_name string, line_no bigint, line_id bigint, label double, probability double, prediction double,
    line_text string, status string"""


@dataclass(frozen=True)
class ScoringResult:
    """The scored lines, with ``label``, ``probability`` and ``prediction`` columns, and the scoring report."""

    lines: DataFrame
    report: dict


def score(
    lines: DataFrame,
    layout: Layout,
    model: Model,
    output: str,
    export: bool,
    options: JobOptions = JobOptions(),
) -> ScoringResult:
    """Score the lines and write ``scores``, ``quarantine`` and ``report`` under ``output``.

    If ``export`` is set, also add a ``seq_no`` column and overwrite the ``predictions`` and ``metrics`` CSV exports.
    """
    if not model.accepts(layout.width):
        raise InvalidInputError(
            f"the model was not made for the {layout.width} features of this layout"
        )
    spark = lines.sparkSession
    table = SnapshotTable(
        spark, f"{output}/scores", _SCORE_SCHEMA, partition_by=["status"]
    )
    stored_df = table.replace(_score_lines(lines, layout, model))
    valid_df = stored_df.filter("status = 'scored'").drop("status", "line_text")
    rejected, metrics, scored_df = run_concurrently(
        spark,
        [
            lambda: quarantine(stored_df.filter("status = 'rejected'"), layout, output),
            lambda: evaluate(valid_df).first().asDict(),
            lambda: with_sequence_number(valid_df) if export else valid_df,
        ],
    )
    scored_count = metrics["correct"] + metrics["wrong"]
    counts = line_counts(rejected, scored_count)
    check_malformed(counts, output, options)

    report = {"lines": {**counts, "scored_lines": scored_count}, "metrics": metrics}
    if export:
        report["exports"] = _export_results(scored_df, metrics, output)
    write_report(spark, output, report)
    return ScoringResult(scored_df, report)


def _score_lines(lines: DataFrame, layout: Layout, model: Model) -> DataFrame:
    """Score valid lines and keep the raw text of invalid ones, so the input is parsed only once."""
    parsed_df = break_codegen(parse_lines(lines, layout)).withColumn(
        "features", imputed_features(layout)
    )
    return model.score(parsed_df).selectExpr(
        *INPUT_ORDER,
        "label",
        "if(is_valid, probability, NULL) AS probability",
        "if(is_valid, prediction, NULL) AS prediction",
        "if(is_valid, NULL, line_text) AS line_text",
        "if(is_valid, 'scored', 'rejected') AS status",
    )


def _export_results(scored_df: DataFrame, metrics: dict, output: str) -> dict[str, str]:
    spark = scored_df.sparkSession
    predictions_table = predictions_csv(spark, output)
    metrics_table = metrics_csv(spark, output)
    row = [metrics[name] for name in ("error_rate", "tp", "fn", "fp", "tn")]
    metrics_df = create_local_df(spark, [row], metrics_table.schema)
    run_concurrently(
        spark,
        [
            lambda: predictions_table.replace(scored_df),
            lambda: metrics_table.replace(metrics_df),
        ],
    )
    return {"predictions": predictions_table.path, "metrics": metrics_table.path}
