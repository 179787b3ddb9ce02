"""Pack document chunks into training sequences using best-fit decreasing.

Chunks are processed longest first, and each is assigned to the open sequence with the smallest remaining capacity that
fits it. A segment tree over the remaining capacities finds that sequence in logarithmic time.

Chunks of equal length are interchangeable, as are sequences with equal remaining capacity. Placements are therefore
planned in batches from the length histogram alone, and the plan size depends on the capacity but not on the corpus.
Each chunk then looks up its placement by rank. The result matches a single global best-fit pass, with no loss of
packing efficiency at partition boundaries.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    lit,
    sort_array,
    struct,
    when,
)

from clickcast.distributed.ordering import add_row_numbers
from clickcast.distributed.workspace import ScratchDir
from clickcast.llm.frames import column, columns_except


class Placement(NamedTuple):
    """Maps chunks from ``first_rank`` onward to consecutive sequences, ``per_sequence`` each, from ``offset``."""

    first_rank: int
    length: int
    per_sequence: int
    first_sequence: int
    offset: int


def pack_best_fit(
    chunks: DataFrame,
    capacity: int = 2048,
    tiebreak_cols: Sequence[str] = ("doc_id", "piece"),
) -> DataFrame:
    """Assign each row a ``sequence_id`` and an ``offset`` within that sequence, based on its ``length``.

    Sequences are numbered from 0, have no gaps and hold at most ``capacity`` tokens. Rows of equal length are ordered
    by ``tiebreak_cols``, and duplicate rows are placed separately. Rows whose length is null, below 1 or above the
    capacity get nulls in both output columns. Existing columns with the output names are replaced; all others pass
    through. Empty input returns no rows.
    """
    length = when(col("length").between(1, capacity), col("length"))
    sort_keys = {"room": coalesce(capacity - length, lit(capacity))}
    sort_keys |= {f"tie_{i}": column(name) for i, name in enumerate(tiebreak_cols)}
    keyed_df = chunks.select(
        struct(*columns_except(chunks, ["sequence_id", "offset"])).alias("row"),
        *[value.alias(name) for name, value in sort_keys.items()],
    )
    with ScratchDir(chunks.sparkSession, "packing") as scratch:
        ranked_df = add_row_numbers(
            scratch.stage(keyed_df, "pieces"), list(sort_keys), "rank"
        )
    counts = {
        capacity - remaining: count
        for remaining, count in ranked_df.groupBy("room").count().collect()
        if remaining < capacity
    }
    plan = np.array(
        plan_best_fit(counts, capacity) or [Placement(0, 0, 1, 0, 0)], np.int64
    )

    @arrow_udf("sequence_id long, offset long")
    def lookup_placement(ranks: pa.Array) -> pa.Array:
        ranks = ranks.to_numpy()
        first_rank, lengths, per_sequence, first_sequence, offset = plan[
            plan[:, 0].searchsorted(ranks, "right") - 1
        ].T
        sequence_idx, slot_idx = np.divmod(ranks - first_rank, per_sequence)
        placements = [first_sequence + sequence_idx, offset + slot_idx * lengths]
        return pa.StructArray.from_arrays(placements, ["sequence_id", "offset"])

    placed_df = ranked_df.withColumn(
        "place", when(col("room") < capacity, lookup_placement(col("rank") - 1))
    )
    return placed_df.select("row.*", "place.sequence_id", "place.offset")


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per sequence with its concatenated ``ids`` and the chunk ``lengths`` for attention masks."""
    sorted_chunks = sort_array(collect_list(struct("offset", "length", "ids"))).alias(
        "pieces"
    )
    return (
        packed_df.filter("sequence_id IS NOT NULL")
        .groupBy("sequence_id")
        .agg(sorted_chunks)
        .selectExpr(
            "sequence_id",
            "aggregate(pieces.ids, X'', (earlier, ids) -> concat(earlier, ids)) AS ids",
            "pieces.length AS lengths",
        )
    )


def plan_best_fit(counts: Mapping[int, int], capacity: int) -> list[Placement]:
    """Build a best-fit decreasing plan from the chunk count per length. Chunks are ranked from 0, longest first."""
    open_sequences = _OpenSequences(capacity)
    plan = []
    rank = 0
    num_sequences = 0
    for length in sorted(counts, reverse=True):
        pending = counts[length]
        while pending:
            best_fit = open_sequences.tightest(length)
            remaining = best_fit or capacity
            # After receiving a chunk, a sequence remains the best fit for as long as the next chunk fits.
            per_sequence = min(remaining // length, pending)
            if best_fit:
                sequence_ids = open_sequences.take(remaining, pending // per_sequence)
            else:
                sequence_ids = range(
                    num_sequences, num_sequences + pending // per_sequence
                )
                num_sequences = sequence_ids.stop
            open_sequences.add(remaining - per_sequence * length, sequence_ids)
            plan.append(
                Placement(
                    rank, length, per_sequence, sequence_ids.start, capacity - remaining
                )
            )
            rank = rank + per_sequence * len(sequence_ids)
            pending = pending - per_sequence * len(sequence_ids)
    return plan


class _OpenSequences:
    """Ranges of sequence IDs indexed by remaining capacity.

    Leaf ``r`` of the segment tree stores ``r`` if any sequence has that remaining capacity, and 0 otherwise. Each
    internal node stores the maximum of its children.
    """

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._tree = [0] * (2 * self._leaves)
        self._runs: dict[int, list[range]] = defaultdict(list)

    def tightest(self, length: int) -> int | None:
        """Return the smallest remaining capacity that fits ``length``, or None if there is none."""
        if self._tree[1] < length:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node if self._tree[2 * node] >= length else 2 * node + 1
        return node - self._leaves

    def add(self, remaining: int, sequence_ids: range) -> None:
        self._runs[remaining].append(sequence_ids)
        self._refresh(remaining)

    def take(self, remaining: int, limit: int) -> range:
        sequence_ids = self._runs[remaining].pop()
        if len(sequence_ids) > limit:
            self._runs[remaining].append(sequence_ids[limit:])
        self._refresh(remaining)
        return sequence_ids[:limit]

    def _refresh(self, remaining: int) -> None:
        node = self._leaves + remaining
        self._tree[node] = remaining if self._runs[remaining] else 0
        while node := node // 2:
            self._tree[node] = max(self._tree[2 * node], self._tree[2 * node + 1])
