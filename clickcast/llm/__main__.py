"""Applies one corpus operator to the tables of a folder, and stores the result in ``<output>/result``."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from clickcast.llm import queries
from clickcast.sources.store import publish_snapshot

_QUERIES = {
    name: function
    for name, function in inspect.getmembers(queries, inspect.isfunction)
    if list(inspect.signature(function).parameters) == ["spark", "data_dir"]
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="python -m clickcast.llm", description=__doc__
    )
    parser.add_argument("name", choices=_QUERIES)
    parser.add_argument(
        "--data", required=True, help="the folder that holds the tables"
    )
    parser.add_argument("--output", required=True, help="where the result is kept")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("clickcast").getOrCreate()
    publish_snapshot(
        _QUERIES[args.name](spark, args.data), f"{args.output}/result"
    ).show(truncate=60)


if __name__ == "__main__":
    main()
