"""WARC 1.1 record serialization and Zstandard framing for the IIPC ``.warc.zst`` format."""

from __future__ import annotations

import base64
import hashlib
import io
import struct
from collections.abc import Iterator, Mapping
from typing import BinaryIO

import zstandard

# Magic numbers for the skippable frame that holds a file's dictionary and for a regular Zstandard frame.
DICTIONARY_MAGIC = struct.pack("<I", 0x184D2A5D)
FRAME_MAGIC = struct.pack("<I", 0xFD2FB528)

BLANK_LINE = b"\r\n\r\n"


def sha1_base32(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def format_record(fields: Mapping[str, str | None], block: bytes) -> bytes:
    """Serialize a WARC record, omitting fields set to None and adding the block's digest and length."""
    fields = {
        **fields,
        "WARC-Block-Digest": f"sha1:{sha1_base32(block)}",
        "Content-Length": len(block),
    }
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    return b"".join(["\r\n".join(lines).encode(), BLANK_LINE, block, BLANK_LINE])


def build_dictionary_frame(dictionary: bytes) -> bytes:
    """Build the skippable frame that embeds the compression dictionary at the start of a file."""
    if not dictionary:
        return b""
    compressed = zstandard.ZstdCompressor(write_checksum=True).compress(dictionary)
    return DICTIONARY_MAGIC + struct.pack("<I", len(compressed)) + compressed


def read_records(file: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's fields (keyed by lowercase name) and block from a seekable file. Raise on corrupt data."""
    dictionary = None
    if file.read(4) == DICTIONARY_MAGIC:
        content = file.read(struct.unpack("<I", file.read(4))[0])
        if content.startswith(FRAME_MAGIC):
            content = zstandard.ZstdDecompressor().decompressobj().decompress(content)
        dictionary = zstandard.ZstdCompressionDict(content)
    else:
        file.seek(0)
    reader = io.BufferedReader(
        _ZstdFrameReader(file, zstandard.ZstdDecompressor(dictionary))
    )
    while version := reader.readline():
        lines = []
        while line := reader.readline().rstrip(b"\r\n"):
            lines.append(line)
        fields = parse_fields(lines)
        if not version.startswith(b"WARC/") or "content-length" not in fields:
            raise ValueError("a record does not start with a WARC header")
        block = reader.read(int(fields["content-length"]))
        algorithm, _, digest = fields.get("warc-block-digest", "").partition(":")
        if reader.read(len(BLANK_LINE)) != BLANK_LINE or (
            algorithm == "sha1" and digest != sha1_base32(block)
        ):
            raise ValueError(f"record {fields.get('warc-record-id')} is damaged")
        yield fields, block


def parse_fields(lines: list[bytes]) -> dict[str, str]:
    pairs = (line.decode(errors="replace").partition(":") for line in lines)
    return {name.lower(): value.strip(" \t") for name, _, value in pairs}


class _ZstdFrameReader(io.RawIOBase):
    """Reader for consecutive Zstandard frames. Unlike the library's stream reader, detects a truncated last frame."""

    def __init__(self, file: BinaryIO, decompressor: zstandard.ZstdDecompressor):
        self._file = file
        self._decompressor = decompressor
        self._frame = None
        self._unread = b""
        self._content = memoryview(b"")

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        while not self._content:
            compressed, self._unread = self._unread or self._file.read(1 << 16), b""
            if not compressed:
                if self._frame:
                    raise ValueError("the archive ends inside a record")
                return 0
            self._frame = self._frame or self._decompressor.decompressobj()
            self._content = memoryview(self._frame.decompress(compressed))
            if self._frame.eof:
                self._frame, self._unread = None, self._frame.unused_data
        size = min(len(buffer), len(self._content))
        buffer[:size], self._content = self._content[:size], self._content[size:]
        return size
