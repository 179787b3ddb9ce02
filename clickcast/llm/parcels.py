"""Batched shuffles for records that are too small and numerous to shuffle as individual rows.

A corpus yields nearly one record per word, and a Spark row would be several times larger than the record itself. Each
task therefore packs its records for a *bucket* into one compressed row, a *message*, and Spark groups the messages by
bucket. The bucket count scales with the corpus to keep bucket size constant. Each message also identifies its sender
bucket, so the receiver can respond in request order without echoing the requests. The message *topic* separates
different record types.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql.types import StructType

from clickcast.llm.arrays import find_runs

MESSAGE_SCHEMA = "bucket int, sender int, topic string, records binary"

TEXT_BYTES_PER_BUCKET = 16 << 20
_MIN_TEXT_BYTES = 128 << 10


def bucket_count(
    spark: SparkSession, text_bytes: int | None, min_bucket_bytes: int = _MIN_TEXT_BYTES
) -> int:
    """Return a bucket count that bounds bucket size, scaling up to the shuffle partition count given enough data."""
    text_bytes = text_bytes or 1
    parallelism = min(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        text_bytes // min_bucket_bytes,
    )
    return max(math.ceil(text_bytes / TEXT_BYTES_PER_BUCKET), parallelism)


def apply_per_bucket(
    func: Callable[..., pa.Table],
    num_buckets: int,
    df: DataFrame,
    responses_df: DataFrame | None = None,
    schema: str | StructType = MESSAGE_SCHEMA,
) -> DataFrame:
    """Call ``func`` with each bucket's ID, rows and, if provided, responses. Each bucket runs in its own task.

    Spark reuses a DataFrame's shuffle across all steps that read it within one query.
    """

    def group_by_bucket(input_df: DataFrame) -> GroupedData:
        return input_df.repartitionById(num_buckets, "bucket").groupBy("bucket")

    if responses_df is None:
        return group_by_bucket(df).applyInArrow(
            lambda key, rows: func(key[0].as_py(), rows), schema
        )
    cogrouped = group_by_bucket(df).cogroup(group_by_bucket(responses_df))
    return cogrouped.applyInArrow(
        lambda key, rows, responses: func(key[0].as_py(), rows, responses), schema
    )


def hash_to_bucket(hashes: np.ndarray, num_buckets: int) -> np.ndarray:
    """Range-partition 64-bit hashes into equal-width buckets, so sorted hashes are also sorted by bucket."""
    return ((hashes >> np.uint64(32)) * np.uint64(num_buckets) >> np.uint64(32)).astype(
        np.int32
    )


def make_records(dtype: np.dtype, **fields) -> np.ndarray:
    """Build a structured array with the length of the first field provided. Omitted fields default to 0."""
    records = np.zeros(len(next(iter(fields.values()))), dtype)
    for name, values in fields.items():
        records[name] = values
    return records


def pack_messages(
    records: np.ndarray, bucket_ids: np.ndarray | int, sender: int = 0, topic: str = ""
) -> pa.Table:
    """Pack records into one compressed message per destination bucket, preserving their order within each bucket."""
    bucket_ids = np.broadcast_to(bucket_ids, len(records))
    rows = (
        np.ascontiguousarray(records)
        .view(np.uint8)
        .reshape(len(records), records.itemsize)
    )
    if np.any(bucket_ids[1:] < bucket_ids[:-1]):
        order = message_order(bucket_ids)
        rows, bucket_ids = rows.take(order, axis=0), bucket_ids[order]
    starts, lengths = find_runs(bucket_ids)
    compress = zstandard.ZstdCompressor(level=1).compress
    # Transpose to group bytes by their position in the record, so sorted hashes and small counts compress well.
    payloads = [
        compress(rows[start:end].T.tobytes())
        for start, end in zip(starts, starts + lengths, strict=True)
    ]
    return pa.table(
        {
            "bucket": pa.array(bucket_ids[starts], pa.int32()),
            "sender": np.full(len(starts), sender, np.int32),
            "topic": pa.repeat(topic, len(starts)),
            "records": pa.array(payloads, pa.binary()),
        }
    )


def message_order(bucket_ids: np.ndarray) -> np.ndarray:
    """Return the order in which ``pack_messages`` emits records for these buckets, which is also the response order."""
    return np.argsort(
        bucket_ids.astype(np.min_scalar_type(bucket_ids.max(initial=0))), kind="stable"
    )


def filter_by_topic(messages: pa.Table, topic: str) -> pa.Table:
    return messages.filter(pc.equal(messages["topic"], topic))


def unpack_messages(
    messages: pa.Table, dtype: np.dtype, topic: str = ""
) -> tuple[np.ndarray, np.ndarray]:
    """Return the decompressed records for ``topic``, ordered by sender, and the sender of each record."""
    messages = filter_by_topic(messages, topic)
    record_size = np.dtype(dtype).itemsize
    senders = messages["sender"].to_numpy()
    order = np.argsort(senders, kind="stable")
    decompress = zstandard.ZstdDecompressor().decompress
    payloads = messages["records"].to_numpy()[order]
    lengths = [
        zstandard.frame_content_size(payload) // record_size for payload in payloads
    ]
    rows = np.empty((sum(lengths), record_size), np.uint8)
    start = 0
    for payload, length in zip(payloads, lengths, strict=True):
        rows[start : start + length] = (
            np.frombuffer(decompress(payload), np.uint8).reshape(record_size, length).T
        )
        start += length
    return rows.reshape(-1).view(dtype), np.repeat(senders[order], lengths)
