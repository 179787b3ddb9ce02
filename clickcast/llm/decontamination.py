"""Detect benchmark contamination in training documents using winnowing.

Documents and benchmark items are both fingerprinted with the minimum k-gram hash of each window. A shared window has
the same fingerprint at the same offset on both sides, so joining on fingerprints and extending each hit word by word
finds every shared window using only a fraction of the k-grams.

A benchmark no larger than ``broadcast_bytes`` is broadcast to the tasks, which avoids shuffling the documents. For a
larger one, Spark joins on fingerprints and each document is compared only with its candidate items.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    arrow_udf,
    col,
    collect_list,
    explode,
    inline,
    lit,
    md5,
    monotonically_increasing_id,
    sort_array,
    struct,
    unhex,
)

from clickcast.llm.arrays import (
    list_array,
    merge_spans,
    lengths_to_offsets,
    parent_indices,
    batch_slices,
    concat_ranges,
    span_array,
)
from clickcast.llm.frames import (
    BROADCAST_BYTES,
    column,
    columns_except,
    row_bytes,
    settle,
    text_or_empty,
)
from clickcast.llm.text import (
    NOT_ALPHANUMERIC,
    TextBuffer,
    ngram_hashes,
    iter_text_batches,
    to_text_buffer,
    winnow,
    word_hashes,
)

_ADDED_COLUMNS = ("n_words", "hit_spans", "n_hit", "items", "contaminated")
_BYTES_PER_BATCH = 1 << 20
_HITS_PER_BATCH = 1 << 19


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    percent: int = 5,
    text_col: str = "text",
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Flag the spans of each document that match ``window`` consecutive words of a ``benchmark`` item.

    ``benchmark`` must have ``item_id`` and ``text`` columns. Words are runs of ASCII letters, digits and non-ASCII
    characters, with A-Z lowercased. An item shorter than the window must match in full. Adds ``n_words``, ``hit_spans``
    (half-open word ranges), ``n_hit``, ``items`` (sorted distinct ids of the matched items) and ``contaminated`` (at
    least one word and at least ``percent`` percent of the words match), replacing existing columns with those names.

    Null and empty texts have no words on either side, and an empty benchmark matches nothing. An item with a null id
    still flags words but is omitted from ``items``. Each row, including duplicates, is evaluated independently on its
    full text.
    """
    if window < 1:
        raise ValueError("a window needs a word")
    items = benchmark.select("item_id", text_or_empty("text").alias("text"))
    id_type = items.schema["item_id"].dataType.simpleString()
    schema = f"n_words long, hit_spans array<struct<start: long, end: long>>, items array<{id_type}>"
    nested = docs.select(
        struct(*columns_except(docs, _ADDED_COLUMNS)).alias("row"),
        text_or_empty(text_col).alias("text"),
    )
    if (items.agg(F.sum(row_bytes(col("text")))).first()[0] or 0) <= broadcast_bytes:
        matched = nested.withColumn(
            "match", _match_all_items(items.toArrow(), window, schema)
        )
    else:
        matched = _with_candidate_items(nested, items, window).withColumn(
            "match", _match_candidates(window, schema)
        )
    n_hit = aggregate(
        "match.hit_spans",
        lit(0).cast("long"),
        lambda acc, span: acc + span.end - span.start,
    )
    return matched.select(
        "row.*",
        "match.n_words",
        "match.hit_spans",
        n_hit.alias("n_hit"),
        sort_array(array_distinct(array_compact("match.items"))).alias("items"),
        ((n_hit > 0) & (100 * n_hit >= percent * col("match.n_words"))).alias(
            "contaminated"
        ),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, text_col: str = "text", **kwargs
) -> DataFrame:
    """Drop the rows that ``find_contamination`` flags as contaminated and return the rest unchanged."""
    nested = docs.select(
        struct(*map(column, docs.columns)).alias("whole"),
        column(text_col).alias("text"),
    )
    return (
        find_contamination(nested, benchmark, **kwargs)
        .filter("NOT contaminated")
        .select("whole.*")
    )


class _ItemIndex:
    """In-memory index of the word hashes and sorted fingerprints of benchmark items."""

    def __init__(self, ids: pa.Array, texts: pa.Array, window: int):
        self._ids = ids
        self._words, lengths = word_hashes(to_text_buffer(texts), NOT_ALPHANUMERIC)
        self._offsets = lengths_to_offsets(lengths)
        self._owners = parent_indices(lengths)
        self._needed = np.minimum(lengths, window)
        thresholds = _guarantee_thresholds(lengths, window)
        self._prints = {}
        for threshold in set(thresholds[lengths > 0].tolist()):
            fingerprints, positions = _fingerprints(self._words, lengths, threshold)
            selected = np.flatnonzero(thresholds[self._owners[positions]] == threshold)
            selected = selected[np.argsort(fingerprints[selected])]
            self._prints[threshold] = fingerprints[selected], positions[selected]

    def match(self, texts: TextBuffer) -> pa.StructArray:
        words, lengths = word_hashes(texts, NOT_ALPHANUMERIC)
        offsets = lengths_to_offsets(lengths)
        starts = ends = pairs = np.empty(0, np.int64)
        for ngram_size, doc_pos, item_pos in self._hits(words, lengths):
            doc_idx = np.searchsorted(offsets, doc_pos, "right") - 1
            item_idx = self._owners[item_pos]
            # Every shared window contains a hit, so each hit only needs extending as far as one window can span.
            max_extension = self._needed[item_idx] - ngram_size
            available = np.minimum(
                doc_pos - offsets[doc_idx], item_pos - self._offsets[item_idx]
            )
            left_len = self._agreeing(
                words,
                doc_pos - 1,
                item_pos - 1,
                np.minimum(available, max_extension),
                -1,
            )
            available = np.minimum(
                offsets[doc_idx + 1] - doc_pos, self._offsets[item_idx + 1] - item_pos
            )
            right_len = self._agreeing(
                words,
                doc_pos,
                item_pos,
                np.minimum(available, ngram_size + max_extension),
                1,
            )
            is_match = left_len + right_len >= self._needed[item_idx]
            starts = np.append(starts, (doc_pos - left_len)[is_match])
            ends = np.append(ends, (doc_pos + right_len)[is_match])
            starts, ends = merge_spans(starts, ends, offsets)
            pairs = np.union1d(pairs, doc_idx[is_match] << 32 | item_idx[is_match])
        matched_ids = list_array(
            self._ids.take(pairs & 0xFFFFFFFF),
            np.bincount(pairs >> 32, minlength=len(lengths)),
        )
        fields = {
            "n_words": pa.array(lengths),
            "hit_spans": span_array(starts, ends, offsets),
            "items": matched_ids,
        }
        return pa.StructArray.from_arrays(fields.values(), fields.keys())

    def _hits(
        self, words: np.ndarray, lengths: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield the n-gram size and the document and item positions of matching fingerprints, in bounded batches."""
        for threshold, (item_fingerprints, item_positions) in self._prints.items():
            fingerprints, positions = _fingerprints(words, lengths, threshold)
            starts = np.searchsorted(item_fingerprints, fingerprints)
            hit_idx = np.flatnonzero(
                item_fingerprints.take(starts, mode="clip") == fingerprints
            )
            positions = positions[hit_idx]
            starts = starts[hit_idx]
            counts = (
                np.searchsorted(item_fingerprints, fingerprints[hit_idx], "right")
                - starts
            )
            for batch in batch_slices(counts, _HITS_PER_BATCH):
                hit_item_positions = item_positions[
                    concat_ranges(starts[batch], counts[batch])
                ]
                yield _ngram_size(threshold), np.repeat(
                    positions[batch], counts[batch]
                ), hit_item_positions

    def _agreeing(
        self,
        words: np.ndarray,
        doc_pos: np.ndarray,
        item_pos: np.ndarray,
        max_lengths: np.ndarray,
        step: int,
    ):
        """Count consecutive matching document and item words in the direction of ``step``, up to ``max_lengths``."""
        match_lengths = np.zeros(len(doc_pos), np.int64)
        active = np.flatnonzero(max_lengths > 0)
        while len(active):
            offsets = step * match_lengths[active]
            active = active[
                words[doc_pos[active] + offsets]
                == self._words[item_pos[active] + offsets]
            ]
            match_lengths[active] += 1
            active = active[match_lengths[active] < max_lengths[active]]
        return match_lengths


def _guarantee_thresholds(lengths: np.ndarray, window: int) -> np.ndarray:
    """Return the match length that each item's fingerprints are guaranteed to detect.

    Lengths shorter than the window are rounded down to a power of two to reduce the number of passes.
    """
    return np.where(
        lengths >= window, window, (1 << np.frexp(lengths)[1].astype(np.int64)) >> 1
    )


def _ngram_size(threshold: int) -> int:
    return 3 * threshold // 5 + 1


def _fingerprints(
    words: np.ndarray, lengths: np.ndarray, threshold: int
) -> tuple[np.ndarray, np.ndarray]:
    hashes = ngram_hashes(words, _ngram_size(threshold))
    positions = winnow(hashes, lengths, threshold, _ngram_size(threshold))[0]
    return hashes[positions], positions


def _match_all_items(items: pa.Table, window: int, schema: str) -> Column:
    index = _ItemIndex(items["item_id"].combine_chunks(), items["text"], window)

    def match(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                index.match(batch)
                for _, batch in iter_text_batches(
                    to_text_buffer(texts), _BYTES_PER_BATCH
                )
            ]
        )

    return arrow_udf(match, schema)("text")


def _match_candidates(window: int, schema: str) -> Column:
    def match(texts: pa.Array, candidates: pa.Array) -> pa.Array:
        items = candidates.flatten()
        items = items.take(
            np.unique(items.field("item_no").to_numpy(), return_index=True)[1]
        )
        index = _ItemIndex(items.field("item_id"), items.field("text"), window)
        return pa.concat_arrays(
            [
                index.match(batch)
                for _, batch in iter_text_batches(
                    to_text_buffer(texts), _BYTES_PER_BATCH
                )
            ]
        )

    return arrow_udf(match, schema)("text", "candidates")


def _with_candidate_items(docs: DataFrame, items: DataFrame, window: int) -> DataFrame:
    """Add a ``candidates`` column listing the items that share a fingerprint with each row's text."""

    @arrow_udf("long")
    def compute_thresholds(texts: pa.Array) -> pa.Array:
        return pa.array(
            _guarantee_thresholds(
                word_hashes(to_text_buffer(texts), NOT_ALPHANUMERIC)[1], window
            )
        )

    items = settle(
        items.distinct().withColumn("item_no", monotonically_increasing_id()), "items"
    )
    thresholds = [
        row[0]
        for row in items.select(compute_thresholds("text")).distinct().collect()
        if row[0]
    ]
    item_fingerprints = _explode_fingerprints(
        items.withColumn("own", compute_thresholds("text")), thresholds
    )
    docs = docs.withColumn("digest", unhex(md5("text")))
    candidates = (
        _explode_fingerprints(docs.select("digest", "text"), thresholds)
        .join(
            item_fingerprints.filter("guarantee = own").select(
                "item_no", "guarantee", "print"
            ),
            ["guarantee", "print"],
        )
        .select("digest", "item_no")
        .distinct()
        .join(items, "item_no")
        .groupBy("digest")
        .agg(collect_list(struct("item_no", "item_id", "text")).alias("candidates"))
    )
    return docs.join(settle(candidates, "candidate-items"), "digest", "left")


def _explode_fingerprints(df: DataFrame, thresholds: Sequence[int]) -> DataFrame:
    """Replace ``text`` with one row per threshold (``guarantee``) and distinct fingerprint (``print``)."""

    def build_fingerprint_struct(threshold: int) -> Column:
        def compute_fingerprints(texts: pa.Array) -> pa.Array:
            words, lengths = word_hashes(to_text_buffer(texts), NOT_ALPHANUMERIC)
            fingerprints, positions = _fingerprints(words, lengths, threshold)
            return list_array(
                fingerprints.view(np.int64),
                np.diff(np.searchsorted(positions, lengths_to_offsets(lengths))),
            )

        fingerprints = array_distinct(
            arrow_udf(compute_fingerprints, "array<long>")("text")
        )
        return struct(lit(threshold).alias("guarantee"), fingerprints.alias("prints"))

    fingerprinted = df.select(
        "*", inline(array(*map(build_fingerprint_struct, thresholds or [1])))
    )
    return fingerprinted.withColumn("print", explode("prints")).drop("text", "prints")
