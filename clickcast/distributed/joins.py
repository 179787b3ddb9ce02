"""Lookup joins that broadcast a table if its measured size allows, and salt hot keys otherwise."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    broadcast,
    ceil,
    coalesce,
    count,
    desc,
    expr,
    lit,
    monotonically_increasing_id,
    octet_length,
    xxhash64,
)
from pyspark.sql.types import ArrayType, AtomicType, BinaryType, NumericType, StringType

from clickcast.distributed.workspace import materialize, stage

MAX_BROADCAST_BYTES = 64 << 20

_PIECES_PER_TASK = 8
_SAMPLED_PER_PIECE = 50


class Lookup:
    """The smaller side of a join, materialized and sized once. Supports scalar and numeric array columns."""

    def __init__(
        self, df: DataFrame, keys: Sequence[str], broadcast_bytes: int | None = None
    ):
        self._rows = materialize(df)
        self._keys = list(keys)
        self._is_small = _size_in_bytes(self._rows) <= (
            broadcast_bytes or MAX_BROADCAST_BYTES
        )

    def attach(self, fact_df: DataFrame, stored_id: str | None = None) -> DataFrame:
        """Left-join ``fact_df`` to the lookup table.

        Salting reads ``fact_df`` more than once and must assign the same salts on task retry, so the rows are first
        staged with unique IDs. If they are already materialized, pass their unique ID column as ``stored_id``.
        """
        if self._is_small:
            return fact_df.join(broadcast(self._rows), self._keys, "left")
        if stored_id:
            return _salted_join(fact_df, stored_id, self._rows, self._keys)
        staged_df = stage(
            fact_df.withColumn("_row", monotonically_increasing_id()), "facts"
        )
        return _salted_join(staged_df, "_row", self._rows, self._keys).drop("_row")

    def pair(self, fact_df: DataFrame, stored_id: str, lookup_id: str) -> DataFrame:
        """Inner-join a materialized ``fact_df`` to the lookup table, handling key skew on either or both sides."""
        if self._is_small:
            return fact_df.join(broadcast(self._rows), self._keys)
        lookup_salting = Salting(self._rows, self._keys, "_own_salt")
        fact_salting = Salting(fact_df, self._keys, "_salt")
        fact_df = fact_salting.deal(lookup_salting.copy(fact_df), stored_id)
        lookup_df = fact_salting.copy(lookup_salting.deal(self._rows, lookup_id))
        return fact_df.join(
            lookup_df.hint("merge"), [*self._keys, "_salt", "_own_salt"]
        ).drop("_salt", "_own_salt")


def lookup_join(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    stored_id: str | None = None,
) -> DataFrame:
    """Left-join ``fact_df`` to ``lookup_df`` with a single-use ``Lookup``."""
    return Lookup(lookup_df, keys).attach(fact_df, stored_id)


def _size_in_bytes(df: DataFrame) -> int:
    """Estimate the size in UnsafeRow format: a null bitmap word, one word per column, and variable-length data."""
    row_bytes = lit(8 * (len(df.columns) + 1))
    for field in df.schema:
        if isinstance(field.dataType, ArrayType) and isinstance(
            field.dataType.elementType, NumericType
        ):
            row_bytes += 16 + 8 * coalesce(array_size(field.name), lit(0))
        elif not isinstance(field.dataType, AtomicType):
            raise TypeError(f"cannot measure the nested column {field.name}")
        elif isinstance(field.dataType, StringType | BinaryType):
            row_bytes += coalesce(octet_length(field.name), lit(0))
    return df.agg(F.sum(row_bytes)).first()[0] or 0


def hot_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each hot key's hash (``_key``) and salt bucket count (``_salts``).

    Buckets are sized well below one task's share of the rows, and at most eight keys per shuffle partition are
    returned. Key frequencies come from a sample, which affects only how rows are distributed.
    """
    num_buckets = _PIECES_PER_TASK * int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    rows_per_bucket = max(df.count() / num_buckets, 1)
    fraction = min(_SAMPLED_PER_PIECE / rows_per_bucket, 1.0)
    return materialize(
        df.sample(fraction, seed=0)
        .groupBy(xxhash64(*keys).alias("_key"))
        .agg(ceil(count("*") / (fraction * rows_per_bucket)).alias("_salts"))
        .filter("_salts > 1")
        .orderBy(desc("_salts"))
        .limit(num_buckets)
    )


class Salting:
    """Add ``salt_col`` to both sides of a join as an extra join key that splits the hot keys of ``df`` into buckets."""

    def __init__(self, df: DataFrame, keys: Sequence[str], salt_col: str):
        self._hot = hot_keys(df, keys)
        self._keys = keys
        self._column = salt_col

    def deal(self, skewed_df: DataFrame, row_id_sql: str) -> DataFrame:
        """Assign each row one of its key's salts. ``row_id_sql`` is one or more SQL expressions that identify a row."""
        return self._salted(skewed_df, f"pmod(xxhash64({row_id_sql}), nvl(_salts, 1))")

    def copy(self, df: DataFrame) -> DataFrame:
        """Replicate each row once per salt value of its key."""
        return self._salted(df, "explode(sequence(0L, nvl(_salts, 1) - 1))")

    def _salted(self, df: DataFrame, salt_sql: str) -> DataFrame:
        joined_df = df.withColumn("_key", xxhash64(*self._keys)).join(
            broadcast(self._hot), "_key", "left"
        )
        return joined_df.withColumn(self._column, expr(salt_sql)).drop("_key", "_salts")


def _salted_join(
    fact_df: DataFrame, fact_id: str, lookup_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Run a left sort-merge join with hot keys salted. Every fact row is joined, whether or not its key is hot."""
    salting = Salting(fact_df, keys, "_salt")
    return (
        salting.deal(fact_df, fact_id)
        .join(salting.copy(lookup_df).hint("merge"), [*keys, "_salt"], "left")
        .drop("_salt")
    )
