"""Cluster near-duplicate documents by the Jaccard similarity of their word shingles, with no false negatives.

1. Deduplicate identical texts and compute each shingle's document frequency across the corpus.
2. Generate signatures from each text's prefix of rarest shingles (see ``signatures``): rare shingles individually,
   frequent ones in pairs or triples. Texts with too many unshared shingles to reach the threshold are pruned here.
3. For each signature, pick the most representative text as the *hub* and verify the others against it. This connects
   a near-duplicate cluster of any size with one comparison per member.
4. Texts that match the same hub are already connected. Verify each *unmatched* text against all members of that hub,
   in tiles (block pairs) of bounded size.
5. Merge the verified edges into connected components.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    ceil,
    coalesce,
    col,
    concat,
    count,
    explode,
    lit,
    md5,
    min_by,
    pmod,
    shiftleft,
    size,
    struct,
    unhex,
    when,
    xxhash64,
)

from clickcast.distributed.workspace import ScratchDir
from clickcast.llm.arrays import (
    list_array,
    mix64,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    find_runs,
    segment_sums,
)
from clickcast.llm.components import connected_components, find_local_roots
from clickcast.llm.frames import attach, column, row_bytes, settle, text_or_empty
from clickcast.llm.parcels import (
    bucket_count,
    hash_to_bucket,
    apply_per_bucket,
    pack_messages,
    unpack_messages,
    make_records,
)
from clickcast.llm.signatures import min_overlap, prefix_signatures
from clickcast.llm.text import (
    ngram_hashes,
    iter_text_batches,
    to_text_buffer,
    word_hashes,
)

# Shingles with a document frequency above the first limit form signatures in pairs; above the second, in triples.
CLASS_LIMITS = (16, 1024)

_SETS = "digest binary, node long, size long, shared array<long>, n_shared long, signatures array<long>"
_LINKS = "a long, b long, similarity double"
_TALLY = np.dtype([("tag", "<u4"), ("texts", "<u4")])

_REMEMBERED_DIGESTS = 1 << 19
_SHINGLES_PER_TILE_SIDE = 1 << 20
_TEXTS_PER_TILE_SIDE = 1 << 11
_MATRIX_CELLS = 1 << 22


def similar_groups(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    id_col: str = "doc_id",
    text_col: str = "text",
    class_limits: Sequence[int] = CLASS_LIMITS,
    buckets: int | None = None,
) -> DataFrame:
    """Group documents into connected components, linking pairs with a Jaccard similarity of at least ``threshold``.

    Text is split on ASCII whitespace, with A-Z lowercased. A document's set contains its distinct shingles, or its
    entire word sequence if that is shorter than one shingle. Returns ``doc_id``, ``n_shingles``, ``component_id`` (the
    smallest id in the component), ``is_first`` (whether this is that document) and the text's MD5 ``digest`` per row.

    Null texts and texts with no words have an empty set and match nothing. Rows with null or duplicate ids are treated
    as ordinary documents; null ids sort last, and ties go to the smaller digest. Texts are never truncated, other
    columns are ignored, and empty input returns no rows. ``class_limits`` and ``buckets`` only affect performance.
    """
    with ScratchDir(docs.sparkSession, "jaccard") as scratch:
        tasks = _JaccardJoinTasks(
            shingle_words,
            Fraction(threshold).limit_denominator(10**6),
            tuple(class_limits),
            buckets,
        )
        members, shingle_sets = _build_index(docs, id_col, text_col, tasks, scratch)
        hub_edges = settle(
            _verify_against_hubs(
                _build_hub_edges(shingle_sets, scratch), shingle_sets, tasks.threshold
            ),
            "spokes",
            scratch,
        )
        tile_edges = _group_block_pairs(hub_edges, shingle_sets).applyInArrow(
            lambda key, tile: tasks.span_links(key, tile), "a long, b long"
        )
        edges = (
            hub_edges.filter("linked")
            .selectExpr("node AS a", "hub AS b")
            .union(tile_edges)
        )
        components = shingle_sets.join(
            connected_components(edges, scratch), "node", "left"
        ).select("digest", "size", coalesce("root", "node").alias("root"))
        members = settle(
            attach(members, components, ["digest"], "doc_id"), "members", scratch
        )
        return settle(_assign_component_ids(members), "similar-groups")


def similar_pairs(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    id_col: str = "doc_id",
    text_col: str = "text",
    class_limits: Sequence[int] = CLASS_LIMITS,
    buckets: int | None = None,
) -> DataFrame:
    """Return similar pairs as ``doc_a``, ``doc_b`` and ``similarity``. See ``similar_groups`` for edge cases.

    Exact duplicates are represented by their smallest id. Every similar pair of representatives is returned, and each
    remaining duplicate is paired once with its representative. The number of pairs is quadratic in the size of a
    near-duplicate cluster, a cost that ``similar_groups`` avoids.
    """
    with ScratchDir(docs.sparkSession, "jaccard") as scratch:
        tasks = _JaccardJoinTasks(
            shingle_words,
            Fraction(threshold).limit_denominator(10**6),
            tuple(class_limits),
            buckets,
        )
        members, shingle_sets = _build_index(docs, id_col, text_col, tasks, scratch)
        hub_members = (
            _build_hub_edges(shingle_sets, scratch)
            .selectExpr("hub", "explode(array(node, hub)) AS node")
            .distinct()
        )
        candidates = scratch.stage(
            hub_members.join(
                shingle_sets.selectExpr("node", "size", "false AS linked"), "node"
            ),
            "strays",
        )
        edges = (
            _group_block_pairs(candidates, shingle_sets)
            .applyInArrow(lambda key, tile: tasks.list_links(key, tile), _LINKS)
            .distinct()
        )
        representatives = members.groupBy("digest").agg(
            F.min("doc_id").alias("first_id")
        )
        representatives = scratch.stage(
            representatives.join(
                shingle_sets.filter("size > 0").select("digest", "node"), "digest"
            ),
            "firsts",
        )
        edges = settle(edges, "links", scratch)
        for side in ("a", "b"):
            edges = attach(
                edges,
                representatives.selectExpr(f"node AS {side}", f"first_id AS id_{side}"),
                [side],
                "a, b",
            )
        exact_duplicates = attach(
            members, representatives, ["digest"], "doc_id"
        ).filter("node IS NOT NULL AND NOT doc_id <=> first_id")
        sorted_ids_expr = (
            "if(id_a > id_b OR id_a IS NULL, array(id_b, id_a), array(id_a, id_b))"
        )
        pairs = edges.selectExpr(
            f"{sorted_ids_expr}[0] AS doc_a",
            f"{sorted_ids_expr}[1] AS doc_b",
            "similarity",
        )
        return settle(
            pairs.union(exact_duplicates.selectExpr("first_id", "doc_id", "1D")),
            "similar-pairs",
        )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep the row with the smallest id in each ``similar_groups`` component, preserving all columns.

    Duplicate rows are reduced to one. Rows with no words belong to no component and are always kept.
    """

    def build_dedup_key(doc_id: Column, digest: Column) -> Column:
        return concat(
            digest,
            coalesce(concat(lit("="), doc_id.cast("string")), lit("")).cast("binary"),
        )

    duplicate_keys = settle(
        similar_groups(docs, shingle_words, threshold, id_col, text_col)
        .filter("n_shingles > 0")
        .groupBy(build_dedup_key(col("doc_id"), col("digest")).alias("key"), "is_first")
        .count()
        .filter("NOT is_first OR count > 1")
        .drop("count"),
        "duplicates",
    )
    digest = unhex(md5(text_or_empty(text_col)))
    keyed = docs.select(
        struct(*map(column, docs.columns)).alias("row"),
        build_dedup_key(column(id_col), digest).alias("key"),
    )
    flagged = attach(keyed, duplicate_keys, ["key"], "key")
    deduped = flagged.filter("is_first IS NULL")
    if not duplicate_keys.filter("is_first").isEmpty():
        deduped = deduped.unionByName(
            settle(flagged.filter("is_first").dropDuplicates(["key"]), "repeated")
        )
    return deduped.select("row.*")


def _build_index(
    docs: DataFrame,
    id_col: str,
    text_col: str,
    tasks: _JaccardJoinTasks,
    scratch: ScratchDir,
) -> tuple[DataFrame, DataFrame]:
    """Return each row's id and digest, and each distinct text's set size, shared shingles and signatures."""
    text = text_or_empty(text_col)
    digest = unhex(md5(text)).alias("digest")
    members = scratch.stage(
        docs.select(column(id_col).alias("doc_id"), digest, row_bytes(text).alias("n")),
        "ids",
    )
    buckets = tasks.buckets or bucket_count(
        docs.sparkSession, members.agg(F.sum("n")).first()[0]
    )
    tasks = replace(tasks, buckets=buckets)
    texts = docs.select(digest, text.alias("text"))

    bucket = pmod(xxhash64("digest"), lit(buckets)).cast("int")
    bucketed = texts.mapInArrow(_deduplicate_partition, texts.schema).withColumn(
        "bucket", bucket
    )
    frequencies = apply_per_bucket(
        _sum_counts, buckets, apply_per_bucket(tasks.tally_shingles, buckets, bucketed)
    )
    return members, settle(
        apply_per_bucket(tasks.sign, buckets, bucketed, frequencies, _SETS),
        "sets",
        scratch,
    )


def _build_hub_edges(shingle_sets: DataFrame, scratch: ScratchDir) -> DataFrame:
    """Return candidate edges from each text (``node``) to the ``hub`` of each of its signatures, without self-loops."""
    index = shingle_sets.select(
        "node",
        # Texts with the fewest unshared shingles are the most central in their cluster.
        (shiftleft(col("size") - col("n_shared"), 32) + F.hash("node")).alias(
            "oddness"
        ),
        explode("signatures").alias("signature"),
    )
    hubs = (
        index.groupBy("signature")
        .agg(
            min_by("node", "oddness").alias("hub"),
            (F.min("node") < F.max("node")).alias("is_shared"),
        )
        .filter("is_shared")
        .select("signature", "hub")
    )
    hub_edges = (
        attach(index, hubs, ["signature"], "node")
        .filter("node != hub")
        .select("node", "hub")
        .distinct()
    )
    return settle(hub_edges, "candidates", scratch)


def _verify_against_hubs(
    hub_edges: DataFrame, shingle_sets: DataFrame, threshold: Fraction
) -> DataFrame:
    shingles = (
        shingle_sets.filter("n_shared > 0")
        .select("node", "size", "shared")
        .hint("merge")
    )
    overlap = size(array_intersect("shared", "hub_shared")).cast("long")
    return (
        hub_edges.join(shingles, "node")
        .join(shingles.toDF("hub", "hub_size", "hub_shared"), "hub")
        .select(
            "hub",
            "node",
            "size",
            _links(overlap, col("size") + col("hub_size"), threshold).alias("linked"),
        )
    )


def _group_block_pairs(hub_edges: DataFrame, shingle_sets: DataFrame) -> GroupedData:
    """Group shingle sets into block pairs so that each unmatched member of a hub is compared with all the others."""
    block_fraction = col("size") / _SHINGLES_PER_TILE_SIDE + 1 / _TEXTS_PER_TILE_SIDE
    block_counts = (
        hub_edges.groupBy("hub")
        .agg(
            ceil(F.sum(when(~col("linked"), block_fraction))).alias("rows"),
            ceil(F.sum(when(col("linked"), block_fraction).otherwise(0))).alias(
                "linked_blocks"
            ),
            count("*").alias("members"),
        )
        .filter("rows > 0 AND members > 1")
    )
    # Unmatched members fill the first blocks. Tile (i, j) compares unmatched block i with block j, for j >= i.
    block_expr = "if(linked, rows + pmod(xxhash64(node), linked_blocks), pmod(xxhash64(node), rows))"
    tiled = (
        attach(hub_edges, block_counts, ["hub"], "node")
        .filter("rows > 0")
        .selectExpr(
            "hub",
            "node",
            f"{block_expr} AS block",
            "sequence(0, rows + if(linked, 0, linked_blocks) - 1) AS others",
        )
        .join(
            shingle_sets.filter("n_shared > 0")
            .select("node", "size", "shared")
            .hint("merge"),
            "node",
        )
        .withColumn("other", explode("others"))
        .selectExpr(
            "hub",
            "least(block, other) AS i",
            "greatest(block, other) AS j",
            "block",
            "node",
            "size",
            "shared",
        )
    )
    return tiled.groupBy("hub", "i", "j")


def _assign_component_ids(members: DataFrame) -> DataFrame:
    sort_key = struct(
        col("doc_id").isNull(),
        col("doc_id").alias("first_id"),
        col("digest").alias("first"),
    )
    representatives = (
        members.filter("size > 0")
        .groupBy("root")
        .agg(F.min(sort_key).alias("senior"), count("*").alias("members"))
        .filter("members > 1")
        .select("root", "senior.first_id", "senior.first")
    )
    return attach(members, representatives, ["root"], "doc_id").selectExpr(
        "doc_id",
        "size AS n_shingles",
        "coalesce(first_id, doc_id) AS component_id",
        "first IS NULL OR (first_id <=> doc_id AND first = digest) AS is_first",
        "digest",
    )


def _links(overlap, size_sum, threshold: Fraction):
    """Check whether Jaccard similarity meets the threshold using integer arithmetic. Accepts columns or arrays."""
    return (
        overlap * (threshold.numerator + threshold.denominator)
        >= size_sum * threshold.numerator
    )


def _deduplicate_partition(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Deduplicate texts within a partition (best effort) so that heavily repeated texts do not skew their bucket."""
    seen: set[bytes] = set()
    for batch in batches:
        if len(seen) > _REMEMBERED_DIGESTS:
            seen.clear()
        unseen = {
            digest: row
            for row, digest in enumerate(batch["digest"].to_pylist())
            if digest not in seen
        }
        seen.update(unseen)
        yield batch.take(pa.array(unseen.values(), pa.int64()))


def _sum_counts(bucket: int, parcels: pa.Table) -> pa.Table:
    partial_counts, senders = unpack_messages(parcels, _TALLY)
    group_ids = np.unique(
        np.ascontiguousarray(partial_counts["tag"]), return_inverse=True
    )[1]
    totals = np.minimum(
        np.bincount(group_ids, partial_counts["texts"]), np.iinfo(np.uint32).max
    )
    return pack_messages(totals.astype(np.uint32)[group_ids], senders, bucket)


@dataclass(frozen=True)
class _JaccardJoinTasks:
    """Executor-side functions that depend on the join parameters."""

    shingle_words: int
    threshold: Fraction
    class_limits: tuple[int, ...]
    buckets: int | None

    def __post_init__(self):
        if not 0 < self.threshold <= 1 or self.shingle_words < 1:
            raise ValueError(
                "the threshold must be above 0 and at most 1, and a shingle needs a word"
            )

    def tally_shingles(self, bucket: int, texts: pa.Table) -> pa.Table:
        """Send each shingle's partial document frequency to the bucket that owns the shingle.

        Only the 32 bits that locate a hash within its bucket are sent. Shingles that collide on these bits are counted
        together, which can change their frequency order, but does so consistently for all texts.
        """
        shingles = self._sets(texts)[1]
        shingles.sort()
        starts, counts = find_runs(shingles)
        distinct = shingles[starts]
        partial_counts = make_records(
            _TALLY,
            tag=distinct * np.uint64(self.buckets) >> np.uint64(32),
            texts=counts,
        )
        return pack_messages(
            partial_counts, hash_to_bucket(distinct, self.buckets), bucket
        )

    def sign(self, bucket: int, texts: pa.Table, parcels: pa.Table) -> pa.Table:
        digests, shingles, sizes = self._sets(texts)
        order = np.argsort(shingles)
        frequencies = np.empty(len(shingles), np.uint32)
        frequencies[order] = np.repeat(
            unpack_messages(parcels, np.uint32)[0], find_runs(shingles[order])[1]
        )

        shared_counts = segment_sums(frequencies > 1, sizes)
        shared_counts[shared_counts < min_overlap(sizes, self.threshold)] = 0
        keep_mask = (frequencies > 1) & np.repeat(shared_counts > 0, sizes)
        shared = shingles[keep_mask]
        frequencies = frequencies[keep_mask]
        frequency_order = np.argsort(
            parent_indices(shared_counts).astype(np.int64) << 32 | frequencies,
            kind="stable",
        )
        arities = 1 + np.searchsorted(self.class_limits, frequencies[frequency_order])
        signatures, signature_counts = prefix_signatures(
            shared[frequency_order],
            arities,
            shared_counts,
            sizes,
            self.threshold,
            len(self.class_limits) + 1,
        )
        return pa.table(
            {
                "digest": digests,
                "node": (bucket << 32) + np.arange(len(sizes)),
                "size": sizes,
                "shared": list_array(shared.view(np.int64), shared_counts),
                "n_shared": shared_counts,
                "signatures": list_array(signatures.view(np.int64), signature_counts),
            }
        )

    def span_links(self, key: tuple, tile: pa.Table) -> pa.Table:
        """Return a forest with the same connected components as the tile's verified edges."""
        (a, b, _), nodes = self._verify(key, tile), tile["node"].to_numpy()
        roots = nodes[find_local_roots(a, b, len(tile))]
        return pa.table({"a": nodes[nodes != roots], "b": roots[nodes != roots]})

    def list_links(self, key: tuple, tile: pa.Table) -> pa.Table:
        (a, b, similarities), nodes = self._verify(key, tile), tile["node"].to_numpy()
        a, b = np.minimum(nodes[a], nodes[b]), np.maximum(nodes[a], nodes[b])
        return pa.table({"a": a, "b": b, "similarity": similarities}).filter(a < b)

    def _verify(
        self, key: tuple, tile: pa.Table
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return matching row pairs from the tile's two blocks and their similarities, via binary matrix products."""
        blocks = tile["block"].to_numpy()
        sizes = tile["size"].to_numpy()
        shared = tile["shared"].combine_chunks()
        shingles = shared.flatten().to_numpy()
        order = np.argsort(shingles)
        frequencies = find_runs(shingles[order])[1]
        row_idx = parent_indices(shared.value_lengths().to_numpy())[order][
            np.repeat(frequencies > 1, frequencies)
        ]
        col_idx = parent_indices(frequencies[frequencies > 1])

        left = np.flatnonzero(blocks == key[1].as_py())
        right = np.flatnonzero(blocks == key[2].as_py())
        overlaps = np.zeros((len(left), len(right)), np.int64)
        num_cols = np.count_nonzero(frequencies > 1)
        chunk_size = max(_MATRIX_CELLS // len(tile), 1)
        for start in range(0, num_cols, chunk_size):
            cells = slice(*np.searchsorted(col_idx, [start, start + chunk_size]))
            matrix = np.zeros(
                (len(tile), min(chunk_size, num_cols - start)), np.float32
            )
            matrix[row_idx[cells], col_idx[cells] - start] = 1
            overlaps += (matrix[left] @ matrix[right].T).astype(np.int64)
        a, b = np.nonzero(
            _links(overlaps, sizes[left, None] + sizes[right], self.threshold)
        )
        return (
            left[a],
            right[b],
            overlaps[a, b] / (sizes[left[a]] + sizes[right[b]] - overlaps[a, b]),
        )

    def _sets(self, texts: pa.Table) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """Return the digests, sorted shingle sets and set sizes of the distinct texts, ordered by digest."""
        unique_idx = np.unique(
            to_text_buffer(texts["digest"]).data.view("S16"), return_index=True
        )[1]
        batch_results = [(np.empty(0, np.uint64), np.empty(0, np.int64))]
        for _, batch in iter_text_batches(
            to_text_buffer(texts["text"].take(unique_idx))
        ):
            shingles, counts = self._shingles(*word_hashes(batch))
            for text_shingles in np.split(shingles, np.cumsum(counts)[:-1]):
                text_shingles.sort()
            text_idx = parent_indices(counts)
            starts = find_runs(shingles, text_idx)[0]
            batch_results.append(
                (shingles[starts], np.bincount(text_idx[starts], minlength=len(counts)))
            )
        return texts["digest"].take(unique_idx), *map(
            np.concatenate, zip(*batch_results, strict=True)
        )

    def _shingles(
        self, words: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return shingle hashes and per-text counts. Non-empty texts shorter than one shingle are zero-padded."""
        padded_lengths = np.where(
            lengths > 0, np.maximum(lengths, self.shingle_words), 0
        )
        starts = lengths_to_offsets(padded_lengths)
        padded = np.zeros(starts[-1], np.uint64)
        padded[concat_ranges(starts[:-1], lengths)] = words
        counts = np.maximum(padded_lengths - self.shingle_words + 1, 0)
        return (
            mix64(
                ngram_hashes(padded, self.shingle_words)[
                    concat_ranges(starts[:-1], counts)
                ]
            ),
            counts,
        )
