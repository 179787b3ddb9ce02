"""Options, reporting and quarantine handling shared by all batch jobs."""

from __future__ import annotations

import json
import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from clickcast.distributed.workspace import releasing_scratch
from clickcast.errors import InvalidInputError
from clickcast.functions.draws import DEFAULT_SEED
from clickcast.layouts import Layout
from clickcast.operators.lines import invalid_lines, mark_headers
from clickcast.sources.store import Journal, publish_snapshot

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class JobOptions:
    """Options for a job's input handling and tuning trials.

    * ``max_malformed``: malformed lines are quarantined, and the job fails if they exceed this fraction of an
      input's data lines. Set to 0 to fail on any malformed line.
    * ``scale_on_train``: fit the scaler on the training split only, to avoid leakage from held-out data.
    * ``isolate_trials``: run grid search trials sequentially without sharing computation, as sweeps always do.
      This is slower, but lets each trial be timed separately.
    * ``max_fit_rows``: for quick experiments, fit trees on a random sample of about this many training examples.
      Set to 0 to use all of them. Validation, testing and scoring always use every line.
    """

    seed: int = DEFAULT_SEED
    max_malformed: float = 1.0
    scale_on_train: bool = False
    isolate_trials: bool = False
    max_fit_rows: int = 0


def quarantine(lines: DataFrame, layout: Layout, output: str) -> dict[str, int]:
    """Write malformed lines to ``<output>/quarantine`` and return the header and malformed line counts."""
    with releasing_scratch(lines.sparkSession):
        invalid_df = mark_headers(
            invalid_lines(
                lines.select("line_id", "file_name", "line_no", "line_text"), layout
            )
        )
        publish_snapshot(
            invalid_df.filter("NOT is_header").drop("is_header").hint("rebalance"),
            f"{output}/quarantine",
        )
        counts_df = invalid_df.selectExpr(
            "count_if(is_header) AS header_lines",
            "count_if(NOT is_header) AS malformed_lines",
        )
        return counts_df.first().asDict()


def line_counts(
    rejected_counts: dict[str, int], valid_line_count: int
) -> dict[str, int]:
    """Combine the counts from ``quarantine`` with the valid, data and total line counts."""
    data_line_count = valid_line_count + rejected_counts["malformed_lines"]
    return {
        "total_lines": data_line_count + rejected_counts["header_lines"],
        "data_lines": data_line_count,
        "valid_lines": valid_line_count,
        **rejected_counts,
    }


def check_malformed(counts: dict[str, int], output: str, options: JobOptions) -> None:
    malformed_count = counts["malformed_lines"]
    data_line_count = counts["data_lines"]
    if malformed_count > options.max_malformed * data_line_count:
        raise InvalidInputError(
            f"{malformed_count} of {data_line_count} data lines are malformed; they are listed in {output}/quarantine"
        )


def write_report(spark: SparkSession, output: str, report: dict) -> None:
    """Append the report to ``<output>/report`` and log it."""
    Journal(spark, f"{output}/report").write(report)
    log.info("report for %s: %s", output, json.dumps(report))
