"""Read and write web pages as dictionary-compressed WARC archives.

Each record is a separate Zstandard frame, so it can be fetched by offset. Small frames compress poorly on their own, so
a dictionary is trained on a bounded sample of the records and embedded at the start of every file. Tasks stream files
through ``pyarrow.fs``, so the directory must be on a filesystem it supports: a shared mount, HDFS, S3, GCS or Azure.
"""

from __future__ import annotations

import base64
import math
import re
import uuid
from collections.abc import Iterator
from dataclasses import dataclass, replace
from datetime import UTC, datetime
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyarrow.fs import FileSelector, FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    lit,
    sha1,
    struct,
    substring,
    unhex,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from clickcast.llm.frames import arrow_uri, attach, column, settle, text_or_empty
from clickcast.llm.warc_format import (
    BLANK_LINE,
    build_dictionary_frame,
    format_record,
    parse_fields,
    read_records,
    sha1_base32,
)

SAMPLE_RECORDS = 1000
DICTIONARY_BYTES = 110 << 10

_SUFFIX = ".warc.zst"
_SAMPLED_PAYLOAD_BYTES = 16 << 10
_BYTES_PER_BATCH = 8 << 20
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_UNSAFE_IN_FIELD = re.compile(r"[\x00-\x20\x7f]")

_INDEX_SCHEMA = "page_id long, record_id string, record_type string, archive string, offset long, length long"
_RECORD_SCHEMA = """
    archive string, record_id string, record_type string, page_id long, url string, refers_to_record string,
    payload_bytes long, payload_digest string, payload binary"""


def write_archives(
    pages: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 0,
    level: int = 3,
    date: datetime | None = None,
) -> DataFrame:
    """Write one record per row of ``page_id``, ``url`` and ``html`` to a directory with no existing archives.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest id is written as a
    ``response`` and the rest as ``revisit`` records. Returns an index of each record's ``archive``, ``offset`` and
    ``length``.

    Null html becomes an empty payload, and payloads are never truncated. A null URL is written as ``about:blank``, and
    spaces and control characters in URLs are percent-encoded. Null ids sort last, and rows tied for the smallest id are
    all responses. Other columns are ignored, and empty input writes no files. Files are named by partition id and only
    become visible once complete, so a retried task overwrites its own output.
    """
    output_dir = arrow_uri(pages.sparkSession, output_dir)
    fs, path = FileSystem.from_uri(output_dir)
    fs.create_dir(path)
    if any(
        entry.path.endswith(_SUFFIX) for entry in fs.get_file_info(FileSelector(path))
    ):
        raise FileExistsError(f"{output_dir} holds archives already")
    payload = text_or_empty("html").cast("binary")
    page_payloads = pages.select(
        column("page_id").cast("long").alias("page_id"),
        coalesce(column("url").cast("string"), lit("about:blank")).alias("url"),
        payload.alias("payload"),
        F.length(payload).alias("size"),
        unhex(sha1(payload)).alias("digest"),
    )
    canonical_pages = (
        page_payloads.where(col("size") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(
            F.min(struct(col("page_id").isNull(), "page_id", "url")).alias("first"),
            count("*").alias("copies"),
        )
        .where("copies > 1")
        .selectExpr("digest", "first.page_id AS first_id", "first.url AS first_url")
    )
    records = attach(
        page_payloads, canonical_pages, ["digest"], "page_id, url"
    ).withColumn(
        "is_revisit", expr("first_url IS NOT NULL AND NOT first_id <=> page_id")
    )
    records = records.withColumn("payload", expr("if(is_revisit, X'', payload)"))
    writer = _WarcWriter(
        output_dir,
        level,
        (date or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ"),
    )
    writer = replace(writer, dictionary=_train_dictionary(page_payloads, writer))
    index_schema = StructType.fromDDL(_INDEX_SCHEMA)
    arrow_schema = to_arrow_schema(index_schema)
    return settle(
        records.mapInArrow(
            lambda batches: writer.write(batches, arrow_schema), index_schema
        ),
        "warc-index",
    )


def read_archives(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read response and revisit records from a directory of ``.warc.zst`` files, with or without a dictionary.

    For responses, ``payload_bytes`` and ``payload_digest`` are computed from ``payload``. Revisits have a null payload
    and report the size and digest of the payload they refer to. A corrupt archive fails the job.
    """
    record_schema = StructType.fromDDL(_RECORD_SCHEMA)
    arrow_schema = to_arrow_schema(record_schema)
    uri = arrow_uri(spark, input_dir)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, batch_bytes = [], 0
        for row in (
            row
            for batch in batches
            for name in batch["name"]
            for row in _read_archive(f"{uri}/{name}")
        ):
            rows.append(row)
            batch_bytes += len(row["payload"] or b"") + 1024
            if batch_bytes >= _BYTES_PER_BATCH:
                yield pa.RecordBatch.from_pylist(rows, arrow_schema)
                rows, batch_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    archives = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", f"*{_SUFFIX}")
        .load(input_dir)
    )
    return archives.select(col("_metadata.file_name").alias("name")).mapInArrow(
        read_partition, record_schema
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Drop payloads from ``read_archives`` output and add ``refers_to``, the original page id of each revisit."""
    records = settle(records.drop("payload"), "warc-records")
    referenced_ids = (
        records.where("record_type = 'revisit'").select("refers_to_record").distinct()
    )
    responses = records.where("record_type = 'response'").selectExpr(
        "record_id AS refers_to_record", "page_id AS refers_to"
    )
    return attach(
        records,
        responses.join(referenced_ids, "refers_to_record").distinct(),
        ["refers_to_record"],
        "record_id",
    )


def _train_dictionary(df: DataFrame, writer: _WarcWriter) -> bytes:
    """Train a dictionary on about ``SAMPLE_RECORDS`` truncated records. Return empty bytes if there are too few."""
    sample_modulus = max(math.ceil(df.count() / SAMPLE_RECORDS), 1)
    sample = df.where(xxhash64("page_id", "url") % sample_modulus == 0).withColumns(
        {
            "payload": substring("payload", 1, _SAMPLED_PAYLOAD_BYTES),
            "is_revisit": lit(False),
        }
    )
    examples = sorted(
        writer.record(row.asDict()) for row in sample.take(2 * SAMPLE_RECORDS)
    )
    size = min(DICTIONARY_BYTES, sum(map(len, examples)) // 20)
    try:
        return zstandard.train_dictionary(
            size, examples, k=256, d=8, level=writer.level
        ).as_bytes()
    except zstandard.ZstdError:
        return b""


@dataclass(frozen=True)
class _WarcWriter:
    folder: str
    level: int
    date: str
    dictionary: bytes = b""

    def write(
        self, batches: Iterator[pa.RecordBatch], index_schema: pa.Schema
    ) -> Iterator[pa.RecordBatch]:
        chunks = (
            chunk
            for batch in batches
            for chunk in pa.table(batch).to_batches(1024)
            if len(chunk)
        )
        if (chunk := next(chunks, None)) is None:
            return
        dictionary = (
            zstandard.ZstdCompressionDict(self.dictionary) if self.dictionary else None
        )
        compress = zstandard.ZstdCompressor(
            self.level, dictionary, write_checksum=True
        ).compress
        fs, path = FileSystem.from_uri(self.folder)
        name = f"pages-{TaskContext.get().partitionId():05d}{_SUFFIX}"
        temp_path = f"{path}/.{uuid.uuid4().hex}.open"
        with fs.open_output_stream(
            temp_path, compression=None, buffer_size=1 << 20
        ) as file:
            offset = file.write(
                build_dictionary_frame(self.dictionary) + compress(self._info(name))
            )
            while chunk is not None:
                rows = chunk.to_pylist()
                for row in rows:
                    length = file.write(compress(self.record(row)))
                    row.update(archive=name, offset=offset, length=length)
                    offset += length
                yield pa.RecordBatch.from_pylist(rows, index_schema)
                chunk = next(chunks, None)
        fs.move(temp_path, f"{path}/{name}")

    def record(self, row: dict) -> bytes:
        """Serialize ``row`` as a WARC record, setting its ``record_id`` and ``record_type`` in place."""
        digest = base64.b32encode(row["digest"]).decode()
        row["record_id"] = self._record_id(row["page_id"], row["url"], digest)
        row["record_type"] = "revisit" if row["is_revisit"] else "response"
        fields = {
            "WARC-Type": row["record_type"],
            "WARC-Record-ID": row["record_id"],
            "WARC-Date": self.date,
            "WARC-Target-URI": _escape_url(row["url"]),
            "WARC-Page-ID": row["page_id"],
            "WARC-Payload-Digest": f"sha1:{digest}",
            "Content-Type": "application/http; msgtype=response",
        }
        if row["is_revisit"]:
            fields |= {
                "WARC-Profile": _REVISIT_PROFILE,
                "WARC-Refers-To": self._record_id(
                    row["first_id"], row["first_url"], digest
                ),
                "WARC-Refers-To-Target-URI": _escape_url(row["first_url"]),
                "WARC-Refers-To-Date": self.date,
            }
        http_headers = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {row['size']}"
        return format_record(
            fields, http_headers.encode() + BLANK_LINE + row["payload"]
        )

    def _info(self, name: str) -> bytes:
        fields = {
            "WARC-Type": "warcinfo",
            "WARC-Record-ID": self._record_id(self.folder, name),
            "WARC-Date": self.date,
            "WARC-Filename": name,
            "Content-Type": "application/warc-fields",
        }
        return format_record(
            fields, b"software: clickcast\r\nformat: WARC File Format 1.1\r\n"
        )

    def _record_id(self, *key_parts) -> str:
        return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, ascii((self.date, *key_parts)))}>"


def _escape_url(url: str) -> str:
    return _UNSAFE_IN_FIELD.sub(lambda match: quote(match[0]), url)


def _read_archive(uri: str) -> Iterator[dict]:
    fs, path = FileSystem.from_uri(uri)
    with fs.open_input_file(path) as file:
        for fields, block in read_records(file):
            if fields.get("warc-type") not in ("response", "revisit"):
                continue
            http_headers, _, payload = block.partition(BLANK_LINE)
            if fields["warc-type"] == "response":
                size, digest = len(payload), sha1_base32(payload)
            else:
                size = parse_fields(http_headers.split(b"\r\n")).get("content-length")
                payload, digest = None, fields.get(
                    "warc-payload-digest", ""
                ).removeprefix("sha1:")
            page_id = fields.get("warc-page-id", "")
            yield {
                "archive": path.rpartition("/")[2],
                "record_id": fields.get("warc-record-id"),
                "record_type": fields["warc-type"],
                "page_id": (
                    int(page_id) if page_id.removeprefix("-").isdecimal() else None
                ),
                "url": fields.get("warc-target-uri"),
                "refers_to_record": fields.get("warc-refers-to"),
                "payload_bytes": None if size is None else int(size),
                "payload_digest": digest,
                "payload": payload,
            }
