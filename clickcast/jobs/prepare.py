"""Parse raw training lines into a table of examples, split 8:1:1 into train, validation and test."""

from __future__ import annotations

import hashlib
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import col, count_if, expr, when

from clickcast.distributed.frames import run_concurrently
from clickcast.functions.draws import SPLIT_WEIGHTS, assign_split
from clickcast.jobs.common import (
    JobOptions,
    check_malformed,
    line_counts,
    quarantine,
    write_report,
)
from clickcast.layouts import Layout
from clickcast.models.linear import Scaler
from clickcast.operators.feature_stats import moments
from clickcast.operators.lines import INPUT_ORDER, imputed_features, parse_lines
from clickcast.sources.store import Journal, SnapshotTable, publish_snapshot

_EXAMPLE_SCHEMA = "line_id bigint, file_name string, line_no bigint, label double, features array<double>, split string"
_REJECTED = "rejected"
_CONTENT_CHECKSUM_SQL = (
    "count(*) || ':' || nvl(bit_xor(xxhash64(line_id, line_text)), 0) AS content"
)


@dataclass(frozen=True)
class PreparedData:
    """The stored examples, with unscaled features, and their preparation report."""

    examples: DataFrame
    report: dict

    def split(self, name: str) -> DataFrame:
        return self.examples.filter(col("split") == name)

    @property
    def fingerprint(self) -> str:
        """A hash of the input and settings that determine the examples and their split."""
        return self.report["fingerprint"]

    @property
    def scaler(self) -> Scaler:
        """The feature scaler. Available only if one was fitted."""
        return Scaler.from_dict(self.report["scaler"])

    def store_standardized(self, path: str) -> DataFrame:
        """Write a copy of the examples with scaled features for external tools. Built-in learners scale on read."""
        table = SnapshotTable(
            self.examples.sparkSession, path, _EXAMPLE_SCHEMA, ["split"]
        )
        return table.replace(self.examples.withColumn("features", self.scaler.scaled()))


def prepare(
    lines: DataFrame,
    layout: Layout,
    output: str,
    fit_scaler: bool = False,
    options: JobOptions = JobOptions(),
    source_fingerprint: str | None = None,
) -> PreparedData:
    """Write ``examples``, ``quarantine``, ``report`` and optionally ``scaler`` under ``output``.

    The input is read and parsed once: invalid lines go to a fourth partition of ``examples``, from which the quarantine
    table is built. An existing result in ``output`` is reused if the lines and options are unchanged. That check scans
    the input, unless ``source_fingerprint`` (e.g. from ``fingerprint_file_listing``) matches the previous run's.
    """
    spark = lines.sparkSession
    table = SnapshotTable(
        spark, f"{output}/examples", _EXAMPLE_SCHEMA + ", line_text string", ["split"]
    )

    def hash_with_settings(input_digest: str) -> str:
        settings = (layout, fit_scaler, options.seed, options.scale_on_train)
        return hashlib.sha256(repr((input_digest, settings)).encode()).hexdigest()[:16]

    def is_up_to_date(report: dict | None) -> bool:
        if not report or report.get("version") != table.version():
            return False
        source_unchanged = source_fingerprint is not None and report[
            "source"
        ] == hash_with_settings(source_fingerprint)
        return source_unchanged or report["fingerprint"] == hash_with_settings(
            lines.selectExpr(_CONTENT_CHECKSUM_SQL).first().content
        )

    report = Journal(spark, f"{output}/report").latest()
    if not is_up_to_date(report):
        checksum_obs = Observation()
        split_sizes_obs = Observation()
        parsed_df = _parse_and_split(
            lines.observe(checksum_obs, expr(_CONTENT_CHECKSUM_SQL)),
            layout,
            options.seed,
        )
        count_exprs = [
            count_if(col("split") == name).alias(name) for name in SPLIT_WEIGHTS
        ]
        stored_df = table.replace(parsed_df.observe(split_sizes_obs, *count_exprs))
        examples = stored_df.filter(col("split") != _REJECTED)
        rejected, scaler_report = run_concurrently(
            spark,
            [
                lambda: quarantine(
                    stored_df.filter(col("split") == _REJECTED), layout, output
                ),
                lambda: (
                    _fit_scaler(examples, layout, output, options) if fit_scaler else {}
                ),
            ],
        )
        report = {
            "fingerprint": hash_with_settings(checksum_obs.get["content"]),
            "source": source_fingerprint and hash_with_settings(source_fingerprint),
            "examples": table.path,
            "version": table.version(),
            "lines": line_counts(rejected, sum(split_sizes_obs.get.values())),
            "split_sizes": split_sizes_obs.get,
            **scaler_report,
        }
        write_report(spark, output, report)
    check_malformed(report["lines"], output, options)
    return PreparedData(
        table.read().filter(col("split") != _REJECTED).drop("line_text"), report
    )


def _parse_and_split(lines: DataFrame, layout: Layout, seed: int) -> DataFrame:
    is_valid = col("is_valid")
    return parse_lines(lines, layout).select(
        *INPUT_ORDER,
        "label",
        when(is_valid, imputed_features(layout)).alias("features"),
        when(is_valid, assign_split(seed=seed)).otherwise(_REJECTED).alias("split"),
        when(~is_valid, col("line_text")).alias("line_text"),
    )


def _fit_scaler(
    examples: DataFrame, layout: Layout, output: str, options: JobOptions
) -> dict:
    """Fit and save the scaler, and return its parameters with the first example before and after scaling."""
    fit_df = examples.filter("split = 'train'") if options.scale_on_train else examples
    scaler = Scaler.from_moments(
        publish_snapshot(moments(fit_df), f"{output}/scaler").collect(), layout.width
    )
    preview_df = examples.orderBy(*INPUT_ORDER).limit(1)
    first_row = preview_df.select(
        "line_id", "features", scaler.scaled().alias("scaled")
    ).first()
    return {"scaler": asdict(scaler), "first_example": first_row and first_row.asDict()}
