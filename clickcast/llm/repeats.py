"""Exact substring deduplication: remove long repeated substrings from a corpus using suffix sorting.

A single task cannot suffix-sort a whole corpus, so it is first split into strings that can be sorted independently:

1. Each window of ``min_bytes`` bytes selects an *anchor* (minimizer), the smallest hash among its long substrings.
   Consecutive windows with the same anchor form a *segment*. Identical windows have identical anchors, so partitioning
   segments by anchor never misses a repeat.
2. Duplicate segments are collapsed into one representative, and all of their windows are repeats. A segment with a
   unique anchor contains no repeats.
3. The remaining segments in a bucket form a string collection, with each anchor encoded as a single symbol. Its
   Burrows-Wheeler transform and LCP array, built column by column on disk, identify the repeated windows.
4. Repeated windows are sent back to their source documents, and the bytes they cover are removed.

Texts are shuffled once. The other shuffles carry only hashes and, for step 3, the bytes flanking each anchor.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_join,
    array_prepend,
    col,
    count_distinct,
    desc,
    length,
    lit,
    pmod,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zip_with,
)
from pyspark.sql.types import StructType

from clickcast.distributed.workspace import new_scratch_path
from clickcast.llm.arrays import (
    binary_array,
    search_sorted,
    merge_spans,
    mix64,
    lengths_to_offsets,
    batch_slices,
    concat_ranges,
    find_runs,
    span_array,
)
from clickcast.llm.collection_bwt import END, build_bwt, longest_repeats
from clickcast.llm.frames import (
    arrow_uri,
    column,
    columns_except,
    row_bytes,
    text_or_empty,
)
from clickcast.llm.parcels import (
    bucket_count,
    hash_to_bucket,
    apply_per_bucket,
    pack_messages,
    unpack_messages,
    make_records,
)
from clickcast.llm.text import (
    TextBuffer,
    byte_ngram_hashes,
    iter_text_batches,
    to_text_buffer,
    winnow,
)

_RESULT = (
    "n_bytes long, removed_spans array<struct<start: long, end: long>>, kept binary"
)

_MAX_FLANK = 47
_FIRST_ANCHOR_SYMBOL = END + 257
_SEGMENTS_PER_COLLECTION = 1 << 15
_BYTES_AT_ONCE = 1 << 16

# Sample 1% of texts to detect skewed anchors. The sample only affects how segments are partitioned, not the result.
_SAMPLED_ONE_IN = 100
_CROWD_IN_SAMPLE = 8
_MAX_CROWDED = 1 << 18

# ``first`` is the offset of a segment's first window in its bucket's texts; ``lead`` is the anchor's offset from there.
_PLACE = [("first", "<u4"), ("windows", "<u4")]
_WINDOWS = np.dtype(_PLACE)
_SEGMENT = np.dtype(
    [("anchor", "<u8"), ("digest", "<u8"), *_PLACE, ("lead", "u1"), ("copied", "?")]
)
_FLANKED = np.dtype(
    [("anchor", "<u8"), *_PLACE, ("lead", "u1"), ("flanks", "u1", 2 * _MAX_FLANK + 1)]
)


def find_repeats(
    docs: DataFrame,
    min_bytes: int = 200,
    id_col: str = "doc_id",
    text_col: str = "text",
    buckets: int | None = None,
) -> DataFrame:
    """Find the UTF-8 bytes covered by any substring of ``min_bytes`` bytes that occurs more than once.

    Returns every row with ``n_bytes``, ``removed_spans`` (the maximal covered spans as half-open byte ranges) and
    ``kept`` (the remaining bytes). Existing columns with these names are replaced; all others pass through.

    All occurrences are marked, including the first. They may overlap or fall within one text, but never span two. Each
    row is treated as a document even if its ID is null or duplicated, so duplicate rows count as repeats; only rows
    with the same ID and text must share a task. Null texts are treated as empty, long texts are processed whole, and
    empty input returns no rows. ``buckets`` defaults to a count derived from the corpus size.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be positive")
    spark = docs.sparkSession
    text = text_or_empty(text_col)
    buckets = buckets or bucket_count(
        spark, docs.agg(F.sum(row_bytes(text))).first()[0]
    )
    steps = _RepeatDetectionTasks(
        min_bytes, buckets, arrow_uri(spark, new_scratch_path(spark, "transforms"))
    )
    sample = docs.filter(
        pmod(F.hash(column(id_col), text), lit(_SAMPLED_ONE_IN)) == 0
    ).select(text.alias("text"))
    steps = replace(steps, text_col=text_col, crowded=_crowded_anchors(sample, steps))

    result_schema = StructType.fromDDL(_RESULT)
    bucketed_df = docs.select(
        pmod(xxhash64(column(id_col), text), lit(buckets)).cast("int").alias("bucket"),
        struct(*columns_except(docs, result_schema.names)).alias("row"),
    )
    segments_df = apply_per_bucket(steps.deal_segments, buckets, bucketed_df)
    requests_df = apply_per_bucket(steps.ask_for_flanks, buckets, segments_df)
    flanks_df = apply_per_bucket(steps.send_flanks, buckets, bucketed_df, requests_df)
    repeats_df = apply_per_bucket(steps.sort_suffixes, buckets, flanks_df)
    duplicates_df = apply_per_bucket(steps.report_copies, buckets, segments_df)
    result_df = apply_per_bucket(
        steps.cut,
        buckets,
        bucketed_df,
        repeats_df.union(duplicates_df),
        StructType([bucketed_df.schema["row"], *result_schema]),
    )
    return result_df.select("row.*", *result_schema.names)


def remove_repeats(
    docs: DataFrame,
    min_bytes: int = 200,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove the spans detected by ``find_repeats`` from each text, preserving all rows and columns.

    A character is dropped if any of its bytes is covered, so the output remains valid UTF-8. Texts without repeats,
    including nulls, are unchanged.
    """
    nested_df = docs.select(
        column(id_col).alias("doc_id"),
        column(text_col).alias("text"),
        struct(*columns_except(docs, [text_col])).alias("rest"),
    )
    deduped_text = _remove_utf8_spans(col("text").cast("binary"), "removed_spans")
    return find_repeats(nested_df, min_bytes).select(
        *[
            (deduped_text if name == text_col else col("rest")[name]).alias(name)
            for name in docs.columns
        ]
    )


def _remove_utf8_spans(data: Column, spans_col: str) -> Column:
    """Expand each span to the nearest UTF-8 character boundaries and return the text outside the spans."""

    def count_continuation_bytes(position: Column, step: int) -> Column:
        adjacent_bytes = [
            substring(data, (position + 1 + step * i).cast("int"), 1) for i in range(3)
        ]
        first, second, third = (
            byte.between(lit(b"\x80"), lit(b"\xbf")) for byte in adjacent_bytes
        )
        return when(~first, 0).when(~second, 1).when(~third, 2).otherwise(3)

    starts = array_prepend(
        transform(
            spans_col,
            lambda span: span["end"] + count_continuation_bytes(span["end"], 1),
        ),
        0,
    )
    stops = transform(
        spans_col,
        lambda span: span["start"] - count_continuation_bytes(span["start"], -1),
    )
    substrings = zip_with(
        starts,
        array_append(stops, length(data).cast("long")),
        lambda start, stop: substring(
            data, (start + 1).cast("int"), (stop - start).cast("int")
        ).cast("string"),
    )
    return when(data.isNotNull(), array_join(substrings, ""))


def _crowded_anchors(sample: DataFrame, steps: _RepeatDetectionTasks) -> np.ndarray:
    """Return the anchors with enough distinct segments to skew a bucket, e.g. at the boundary of a common passage."""
    skewed_df = (
        sample.mapInArrow(steps.list_segments, "anchor long, digest long")
        .groupBy("anchor")
        .agg(count_distinct("digest").alias("segments"))
        .filter(col("segments") >= _CROWD_IN_SAMPLE)
        .orderBy(desc("segments"))
        .limit(_MAX_CROWDED)
    )
    return np.sort(skewed_df.toArrow()["anchor"].to_numpy().view(np.uint64))


@dataclass(frozen=True)
class _RepeatDetectionTasks:
    """Executor-side steps of repeat detection, in pipeline order."""

    min_bytes: int
    buckets: int
    folder: str
    text_col: str = "text"
    crowded: np.ndarray = field(default_factory=lambda: np.empty(0, np.uint64))

    @property
    def flank(self) -> int:
        """Window length minus anchor length, in bytes."""
        return min(self.min_bytes // 2, _MAX_FLANK)

    def list_segments(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            segments = self._segments(to_text_buffer(batch["text"]))
            yield pa.record_batch(
                {name: segments[name].astype(np.int64) for name in ("anchor", "digest")}
            )

    def deal_segments(self, bucket: int, docs: pa.Table) -> pa.Table:
        """Partition distinct segments by anchor. Duplicates within this bucket are emitted as merged window ranges."""
        texts = self._ordered(docs)[1]
        segments = self._segments(texts)
        distinct_idx, is_duplicate = _deduplicate_segments(segments)
        segments["copied"] = is_duplicate
        segment_starts = segments["first"][is_duplicate]
        window_counts = segments["windows"][is_duplicate]
        starts, ends = merge_spans(
            segment_starts, segment_starts + window_counts, texts.offsets
        )
        local_repeats = make_records(
            _SEGMENT, first=starts, windows=ends - starts, copied=True
        )
        target_buckets = np.append(
            hash_to_bucket(segments["anchor"][distinct_idx], self.buckets),
            np.full(len(local_repeats), bucket),
        )
        return pack_messages(
            np.concatenate([segments.take(distinct_idx), local_repeats]),
            target_buckets,
            bucket,
        )

    def report_copies(self, bucket: int, messages: pa.Table) -> pa.Table:
        segments, senders = unpack_messages(messages, _SEGMENT)
        _, is_duplicate = _deduplicate_segments(segments)
        windows = make_records(
            _WINDOWS,
            first=segments["first"][is_duplicate],
            windows=segments["windows"][is_duplicate],
        )
        return pack_messages(windows, senders[is_duplicate])

    def ask_for_flanks(self, bucket: int, messages: pa.Table) -> pa.Table:
        """Request flanking bytes for distinct segments that share an anchor, unless all of them are known repeats."""
        segments, senders = unpack_messages(messages, _SEGMENT)
        distinct_idx, is_duplicate = _deduplicate_segments(segments)
        distinct_idx = distinct_idx[np.argsort(segments["anchor"][distinct_idx])]
        starts, sizes = find_runs(segments["anchor"][distinct_idx])
        needs_flanks = (sizes > 1) & ~np.logical_and.reduceat(
            is_duplicate[distinct_idx], starts
        )
        request_idx = distinct_idx[np.repeat(needs_flanks, sizes)]
        return pack_messages(segments.take(request_idx), senders[request_idx])

    def send_flanks(self, bucket: int, docs: pa.Table, messages: pa.Table) -> pa.Table:
        """Send the bytes before and after each requested segment's anchor, with a placeholder for the anchor symbol."""
        requests = unpack_messages(messages, _SEGMENT)[0]
        data = self._ordered(docs)[1].data
        responses = make_records(
            _FLANKED,
            **{name: requests[name] for name in ("anchor", "first", "windows", "lead")},
        )
        segment_starts = requests["first"].astype(np.int64)
        skipped_bytes = self.min_bytes - self.flank - 1
        for offset in range(2 * self.flank + 1):
            positions = (
                segment_starts
                + offset
                + np.where(requests["lead"] < offset, skipped_bytes, 0)
            )
            responses["flanks"][:, offset] = data.take(positions, mode="clip") * (
                requests["windows"] + self.flank > offset
            )
        return pack_messages(
            responses, hash_to_bucket(requests["anchor"], self.buckets), bucket
        )

    def sort_suffixes(self, bucket: int, messages: pa.Table) -> pa.Table:
        """Emit the windows whose suffix shares a full-window prefix with an adjacent entry in the suffix array."""
        segments, senders = unpack_messages(messages, _FLANKED)
        order = np.argsort(segments["anchor"])
        sizes = find_runs(segments["anchor"][order])[1]
        bounds, results = lengths_to_offsets(sizes), []
        for anchor_slice in batch_slices(sizes, _SEGMENTS_PER_COLLECTION):
            batch_idx = order[bounds[anchor_slice.start] : bounds[anchor_slice.stop]]
            collection = segments.take(batch_idx)
            lengths = collection["windows"].astype(np.int64) + self.flank
            rows = collection["flanks"].astype(np.uint16) + (END + 1)
            anchor_symbols = (
                np.repeat(
                    np.arange(anchor_slice.stop - anchor_slice.start),
                    sizes[anchor_slice],
                )
                + _FIRST_ANCHOR_SYMBOL
            )
            rows[np.arange(len(rows)), collection["lead"]] = anchor_symbols
            symbols = rows[np.arange(rows.shape[1]) < lengths[:, None]]
            is_repeat = (
                longest_repeats(*build_bwt(symbols, lengths, self.folder), lengths)
                > self.flank
            )

            starts, window_counts = find_runs(is_repeat)
            starts, window_counts, offsets = (
                starts[is_repeat[starts]],
                window_counts[is_repeat[starts]],
                lengths_to_offsets(lengths),
            )
            segment_idx = np.searchsorted(offsets, starts, "right") - 1
            repeat_starts = (
                collection["first"][segment_idx] + starts - offsets[segment_idx]
            )
            results.append(
                pack_messages(
                    make_records(_WINDOWS, first=repeat_starts, windows=window_counts),
                    senders[batch_idx[segment_idx]],
                )
            )
        return pa.concat_tables(results)

    def cut(self, bucket: int, docs: pa.Table, messages: pa.Table) -> pa.Table:
        rows, texts = self._ordered(docs)
        repeats = unpack_messages(messages, _WINDOWS)[0]
        ends = (
            repeats["first"].astype(np.int64) + repeats["windows"] + self.min_bytes - 1
        )
        starts, ends = merge_spans(repeats["first"], ends, texts.offsets)
        run_lengths = np.diff(
            np.column_stack([starts, ends]).ravel(), prepend=0, append=len(texts.data)
        )
        retained_bytes = texts.data[
            np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)
        ]
        removed_counts = np.diff(
            lengths_to_offsets(ends - starts)[np.searchsorted(starts, texts.offsets)]
        )
        return pa.table(
            {
                "row": rows,
                "n_bytes": texts.lengths,
                "removed_spans": span_array(starts, ends, texts.offsets),
                "kept": binary_array(retained_bytes, texts.lengths - removed_counts),
            }
        )

    def _ordered(self, docs: pa.Table) -> tuple[pa.StructArray, TextBuffer]:
        """Sort a bucket's rows by text hash so that byte offsets are consistent across steps."""
        rows = docs["row"].combine_chunks()
        data, offsets = to_text_buffer(rows.field(self.text_col))
        digests = [
            xxhash.xxh3_128_digest(data[start:end])
            for start, end in zip(offsets, offsets[1:], strict=False)
        ]
        rows = rows.take(np.argsort(np.array(digests, "S16")))
        return rows, to_text_buffer(rows.field(self.text_col))

    def _segments(self, texts: TextBuffer) -> np.ndarray:
        """Extract all segments. Those with a skewed anchor are split into single windows, each keyed by its digest."""
        segment_batches = [np.empty(0, _SEGMENT)]
        anchor_bytes = self.min_bytes - self.flank
        for batch_offset, batch in iter_text_batches(texts, _BYTES_AT_ONCE):
            hashes = byte_ngram_hashes(batch.data, anchor_bytes)
            anchor_positions, starts, window_counts = winnow(
                hashes, batch.lengths, self.min_bytes, anchor_bytes
            )
            anchors = mix64(hashes[anchor_positions])
            is_skewed = search_sorted(self.crowded, anchors)[1]
            split_counts = np.where(is_skewed, window_counts, 1)
            anchor_positions, anchors, is_skewed = (
                np.repeat(values, split_counts)
                for values in (anchor_positions, anchors, is_skewed)
            )
            starts = concat_ranges(starts, split_counts)
            window_counts = np.repeat(window_counts // split_counts, split_counts)
            # The anchor and the anchor-length substrings at both ends together cover every byte of the segment.
            layout = ((anchor_positions - starts) << 8 | window_counts).view(np.uint64)
            digests = mix64(
                mix64(mix64(anchors + layout) + hashes[starts])
                + hashes[starts + window_counts - 1 + self.flank]
            )
            segment_batches.append(
                make_records(
                    _SEGMENT,
                    anchor=np.where(is_skewed, digests, anchors),
                    digest=digests,
                    first=batch_offset + starts,
                    windows=window_counts,
                    lead=anchor_positions - starts,
                )
            )
        return np.concatenate(segment_batches)


def _deduplicate_segments(segments: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return one index per distinct segment and a mask marking every segment that has a duplicate."""
    order = np.argsort(np.ascontiguousarray(segments["digest"]))
    starts, sizes = find_runs(segments["digest"][order], segments["anchor"][order])
    is_duplicate = segments["copied"].copy()
    is_duplicate[order[np.repeat(sizes > 1, sizes)]] = True
    return order[starts], is_duplicate
