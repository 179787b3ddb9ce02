"""Train, apply and inspect click and booking models. Paths can be any URI accessible from the cluster."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Sequence
from dataclasses import fields, replace

from pyspark.sql import SparkSession

from clickcast.errors import InvalidInputError
from clickcast.jobs.any_width import load_any_width
from clickcast.jobs.common import JobOptions
from clickcast.jobs.release import TreeRelease
from clickcast.jobs.train import BookingJob, ClickJob, TuningMode, TrainingJob
from clickcast.layouts import Layout
from clickcast.models.serving import Model
from clickcast.plans.catalog import all_queries
from clickcast.sources.csv_lines import (
    is_line_table,
    fingerprint_file_listing,
    read_lines,
    infer_field_count,
)
from clickcast.sources.store import publish_snapshot
from clickcast.streaming.ingest import CsvFolderIngest

_JOBS = {"click": ClickJob, "booking": BookingJob}
_INPUT_HELP = "a CSV file, folder or pattern, or a .parquet table of lines"
_MODEL_HELP = "a job's model folder, or a Parquet table of saved models"


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("clickcast").setLevel(logging.INFO)
    try:
        args.run(args)
    except InvalidInputError as error:
        raise SystemExit(f"clickcast: {error}") from error


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="clickcast", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    kind_parser = argparse.ArgumentParser(add_help=False)
    kind_parser.add_argument(
        "kind", choices=_JOBS, help="which outcome, and with it which file layout"
    )
    io_parser = argparse.ArgumentParser(add_help=False)
    io_parser.add_argument(
        "--output", required=True, help="where results are kept; reuse it to resume"
    )
    io_parser.add_argument(
        "--missing",
        action="append",
        default=[],
        help="a text that marks a missing feature, besides ?",
    )
    field_count_parser = argparse.ArgumentParser(add_help=False, parents=[io_parser])
    field_count_parser.add_argument(
        "--fields",
        type=int,
        help="fields per line; by default those of the CSV files' first lines",
    )
    job_parser = argparse.ArgumentParser(add_help=False, parents=[field_count_parser])
    job_parser.add_argument(
        "--max-malformed",
        type=float,
        default=0.5,
        help="fail above this share of malformed lines",
    )

    train_parser = subparsers.add_parser(
        "train",
        parents=[kind_parser, job_parser],
        help="prepare, fit or tune, test, save and score",
    )
    train_parser.add_argument("--train", required=True, help=_INPUT_HELP)
    train_parser.add_argument("--score", help=f"a second labelled input: {_INPUT_HELP}")
    train_parser.add_argument(
        "--mode",
        type=TuningMode,
        choices=list(TuningMode),
        default=TuningMode.DEFAULT,
        help=TuningMode.__doc__,
    )
    train_parser.add_argument(
        "--seed",
        type=int,
        default=JobOptions.seed,
        help="for the split, mini-batches and tree bins",
    )
    train_parser.add_argument(
        "--scale-on-train",
        action="store_true",
        help="fit the scaler on the training split alone",
    )
    train_parser.add_argument(
        "--isolate-trials",
        action="store_true",
        help="share no work in a grid, to time each trial",
    )
    train_parser.add_argument(
        "--max-fit-rows",
        type=int,
        default=JobOptions.max_fit_rows,
        help="rows per tree fit; 0 for all",
    )
    train_parser.set_defaults(run=_train)

    score_parser = subparsers.add_parser(
        "score",
        parents=[kind_parser, job_parser],
        help="score an input with a saved model",
    )
    score_parser.add_argument("--model", required=True, help=_MODEL_HELP)
    score_parser.add_argument("--input", required=True, help=_INPUT_HELP)
    score_parser.set_defaults(run=_score)

    release_parser = subparsers.add_parser(
        "release",
        parents=[job_parser],
        help="fit a click tree and let it serve if it is better",
    )
    release_parser.add_argument("--train", required=True, help=_INPUT_HELP)
    release_parser.add_argument(
        "--score",
        required=True,
        help=f"the input on which the trees compete: {_INPUT_HELP}",
    )
    release_parser.add_argument(
        "--model", required=True, help=f"the serving tree: {_MODEL_HELP}"
    )
    release_parser.set_defaults(run=_release, kind="click")

    load_parser = subparsers.add_parser(
        "load",
        parents=[kind_parser, field_count_parser],
        help="load a folder's new CSV files as typed records",
    )
    load_parser.add_argument("--folder", required=True)
    load_parser.set_defaults(run=_load)

    any_width_parser = subparsers.add_parser(
        "load-any-width",
        parents=[kind_parser, io_parser],
        help="load CSV files of differing widths",
    )
    any_width_parser.add_argument("--folder", required=True)
    any_width_parser.set_defaults(run=_load_any_width)

    query_parser = subparsers.add_parser("query", help="run a ready-made query")
    query_parser.add_argument("name", choices=all_queries(), metavar="NAME")
    query_parser.add_argument(
        "--data", required=True, help="the folder that holds the tables"
    )
    query_parser.add_argument(
        "--output",
        help="where the result, and anything else that the query stores, is kept",
    )
    query_parser.set_defaults(run=_run_query)

    subparsers.add_parser("queries", help="list the ready-made queries").set_defaults(
        run=_list_queries
    )
    return parser


def _get_spark_session() -> SparkSession:
    return SparkSession.builder.appName("clickcast").getOrCreate()


def _layout(args: argparse.Namespace, input_path: str | None = None) -> Layout:
    """Return the layout for ``args.kind``. Given a path, use the field count from ``--fields`` or its CSV files."""
    layout = replace(_JOBS[args.kind].layout, also_missing=tuple(args.missing))
    if input_path is None:
        return layout
    field_count = args.fields or (
        None
        if is_line_table(input_path)
        else infer_field_count(_get_spark_session(), input_path)
    )
    return layout.with_field_count(field_count) if field_count else layout


def _create_job(args: argparse.Namespace, input_path: str) -> TrainingJob:
    options = JobOptions(
        **{
            field.name: getattr(args, field.name)
            for field in fields(JobOptions)
            if field.name in args
        }
    )
    return _JOBS[args.kind](
        _get_spark_session(), args.output, options, _layout(args, input_path)
    )


def _load_saved_model(job: TrainingJob, model_path: str) -> Model:
    return job.load_model(job.spark.read.schema(job.model_schema).parquet(model_path))


def _train(args: argparse.Namespace) -> None:
    job = _create_job(args, args.train)
    score_lines = (
        read_lines(job.spark, args.score)
        if args.score and args.mode is not TuningMode.SWEEP
        else None
    )
    fingerprint = fingerprint_file_listing(job.spark, args.train)
    print(
        json.dumps(
            job.run(
                read_lines(job.spark, args.train), score_lines, args.mode, fingerprint
            ).report,
            indent=2,
        )
    )


def _score(args: argparse.Namespace) -> None:
    job = _create_job(args, args.input)
    print(
        json.dumps(
            job.score(
                read_lines(job.spark, args.input), _load_saved_model(job, args.model)
            ).report,
            indent=2,
        )
    )


def _release(args: argparse.Namespace) -> None:
    job = _create_job(args, args.train)
    input_dfs = [read_lines(job.spark, path) for path in (args.train, args.score)]
    report = TreeRelease(job.spark, job.output, job.options, job.layout).run(
        *input_dfs, _load_saved_model(job, args.model)
    )
    print(json.dumps(report, indent=2))


def _load(args: argparse.Namespace) -> None:
    records_df = CsvFolderIngest(
        _get_spark_session(), args.output, _layout(args, args.folder)
    ).load(args.folder)
    records_df.groupBy("search_date").count().orderBy(
        "search_date", ascending=False
    ).show()


def _load_any_width(args: argparse.Namespace) -> None:
    load_any_width(
        read_lines(_get_spark_session(), args.folder), _layout(args), args.output
    ).show(truncate=False)


def _run_query(args: argparse.Namespace) -> None:
    query = all_queries()[args.name]
    writes_output = args.output and "output" in inspect.signature(query).parameters
    result_df = (
        query(_get_spark_session(), args.data, f"{args.output}/stored")
        if writes_output
        else query(_get_spark_session(), args.data)
    )
    (
        publish_snapshot(result_df, f"{args.output}/result")
        if args.output
        else result_df
    ).show(truncate=60)


def _list_queries(args: argparse.Namespace) -> None:
    for name, query in all_queries().items():
        print(f"{name:32}{inspect.getdoc(query).splitlines()[0]}")
