"""WARC round-trip tests using the library reader and direct per-record Zstandard decoding. The pages are synthetic."""

import io
import random
from collections import Counter

import pytest
import zstandard

from clickcast.llm.warc import read_archives, resolve_revisits, write_archives
from clickcast.llm.warc_format import format_record, read_records, sha1_base32
from tests.llm.made_up import make_df, generate_text

PAGES_SCHEMA = "page_id long, url string, html string"


def test_each_record_is_one_frame_compressed_with_embedded_dictionary(spark, tmp_path):
    rng = random.Random(0)
    menu = generate_text(rng, 150)
    pages = {
        n: f"<html><nav>{menu}</nav><p>{generate_text(rng, 40)}</p></html>"
        for n in range(300)
    }
    rows = [(n, f"http://site.example/{n}", html) for n, html in pages.items()]
    index = write_archives(
        make_df(spark, rows, PAGES_SCHEMA), tmp_path.as_uri()
    ).collect()

    assert {path.name for path in tmp_path.iterdir()} == {
        entry.archive for entry in index
    }
    for entry in index[::10]:
        data = (tmp_path / entry.archive).read_bytes()
        assert data[:4] == bytes([0x5D, 0x2A, 0x4D, 0x18])
        dictionary = zstandard.ZstdCompressionDict(
            zstandard.decompress(data[8 : 8 + int.from_bytes(data[4:8], "little")])
        )
        compressed = data[entry.offset : entry.offset + entry.length]
        record = zstandard.ZstdDecompressor(dictionary).decompress(
            compressed, allow_extra_data=False
        )
        assert record.startswith(b"WARC/1.1\r\nWARC-Type: response\r\n")
        assert record.endswith(
            b"\r\n\r\n" + pages[entry.page_id].encode() + b"\r\n\r\n"
        )
        assert len(compressed) < 0.6 * len(zstandard.compress(record))
    with pytest.raises(FileExistsError):
        write_archives(make_df(spark, rows, PAGES_SCHEMA), tmp_path.as_uri())


def test_edge_case_pages_round_trip_and_duplicates_refer_to_smallest_id(
    spark, tmp_path
):
    long_text = generate_text(random.Random(0), 200_000)
    warc_like_text = "a\r\n\r\nWARC/1.1\r\n\x00é"
    rows = [
        (5, "u5", "same"),
        (3, "u3", "same"),
        (None, "u", "same"),
        (-1, None, None),
        (2, "a b\r\nX: y", ""),
    ]
    rows += [
        (7, "u7", warc_like_text),
        (7, "u7", warc_like_text),
        (8, "u8", warc_like_text),
        (9, "ü", long_text),
    ]
    archive_dir = str(tmp_path / "with space")
    write_archives(
        make_df(
            spark,
            [(*row, 1, 2) for row in rows],
            f"{PAGES_SCHEMA}, payload int, digest int",
        ),
        archive_dir,
    )

    records_df = read_archives(spark, archive_dir)
    assert Counter(records_df.select("page_id", "url", "payload").collect()) == Counter(
        [
            (5, "u5", None),
            (3, "u3", b"same"),
            (None, "u", None),
            (-1, "about:blank", b""),
            (2, "a%20b%0D%0AX:%20y", None),
        ]
        + [(7, "u7", warc_like_text.encode())] * 2
        + [(8, "u8", None), (9, "ü", long_text.encode())]
    )
    resolved = resolve_revisits(records_df).collect()
    payloads = {row[0]: (row[2] or "").encode() for row in rows}
    assert len(resolved) == len(rows)
    revisits = {
        row.page_id: row.refers_to for row in resolved if row.record_type == "revisit"
    }
    assert revisits == {5: 3, None: 3, 2: -1, 8: 7}
    for row in resolved:
        assert (row.payload_bytes, row.payload_digest) == (
            len(payloads[row.page_id]),
            sha1_base32(payloads[row.page_id]),
        )


def test_respects_min_revisit_bytes_and_handles_empty_input(spark, tmp_path):
    pages_df = make_df(
        spark, [(n, "u", "x" * (n // 2)) for n in range(6)], PAGES_SCHEMA
    )
    index_df = write_archives(pages_df, f"{tmp_path}/some", min_revisit_bytes=2)
    assert index_df.filter("record_type = 'revisit'").select("page_id").collect() == [
        (5,)
    ]
    assert write_archives(pages_df.limit(0), f"{tmp_path}/none").collect() == []
    assert resolve_revisits(read_archives(spark, f"{tmp_path}/none")).collect() == []


def test_read_records_rejects_corrupt_data():
    record = format_record({"WARC-Type": "resource"}, b"content")
    compressed = zstandard.compress(record)
    assert [block for _, block in read_records(io.BytesIO(compressed * 2))] == [
        b"content"
    ] * 2
    # Synthetic corruption: a truncated file, a modified block, and data that is not a WARC record.
    for corrupted in (
        compressed + compressed[:20],
        zstandard.compress(record.replace(b"content", b"changed")),
        zstandard.compress(b"x"),
    ):
        with pytest.raises(ValueError):
            list(read_records(io.BytesIO(corrupted)))
