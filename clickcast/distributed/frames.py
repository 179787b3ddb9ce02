"""Helpers for creating and transforming DataFrames and running Spark actions."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from functools import reduce
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import array, col, explode, lit, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from clickcast.distributed.workspace import materialize

_LOCAL_ROWS_PER_PARTITION = 100_000


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence | Mapping], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame from driver-side tuples or mappings. Keys not in the schema are ignored."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [
        (
            row
            if isinstance(row, Mapping)
            else dict(zip(struct_type.names, row, strict=True))
        )
        for row in rows
    ]
    return create_df_from_arrow(
        spark, pa.Table.from_pylist(records, to_arrow_schema(struct_type))
    )


def create_df_from_arrow(spark: SparkSession, table: pa.Table) -> DataFrame:
    """Create a local relation, which needs no Python worker, coalesced to limit the number of output files."""
    return spark.createDataFrame(table).coalesce(
        1 + len(table) // _LOCAL_ROWS_PER_PARTITION
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def union_tagged(tag_col: str, dfs_by_tag: Mapping[Any, DataFrame]) -> DataFrame:
    """Union the DataFrames, prepending a ``tag_col`` column with each one's mapping key."""
    return union_all(
        df.select(lit(tag).alias(tag_col), "*") for tag, df in dfs_by_tag.items()
    )


def filter_without_pushdown(df: DataFrame, condition: Column) -> DataFrame:
    """Filter rows while preventing predicate pushdown.

    Catalyst pushes ``where`` below a projection by inlining the projected expressions into the condition,
    which repeats expensive parsing for every reference. A generator that emits zero or one row is never pushed down.
    """
    return df.select(
        "*", explode(when(condition, array(lit(True)))).alias("_kept")
    ).drop("_kept")


def break_codegen(df: DataFrame) -> DataFrame:
    """Force the generated code for downstream operators into a new method, leaving the rows unchanged.

    Spark fuses consecutive projections into one method, and the JVM does not JIT-compile methods over 8,000 bytes.
    """
    return filter_without_pushdown(df, lit(True))


def pages(df: DataFrame, key_col: str, page_size: int) -> Iterator[list[Row]]:
    """Yield pages of at most ``page_size`` rows, using keyset pagination on a unique, non-null key."""
    page = df.orderBy(key_col).limit(page_size).collect()
    if len(page) == page_size:
        df = materialize(df)
    while page:
        yield page
        page = (
            df.where(col(key_col) > page[-1][key_col])
            .orderBy(key_col)
            .limit(page_size)
            .collect()
            if len(page) == page_size
            else []
        )


def run_concurrently(
    spark: SparkSession,
    actions: Sequence[Callable[[], Any]],
    at_once: int | None = None,
) -> list:
    """Run independent Spark actions concurrently in the caller's job group and return their results."""
    with ThreadPoolExecutor(at_once or max(len(actions), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        try:
            return [future.result() for future in futures]
        finally:
            pool.shutdown(cancel_futures=True)
