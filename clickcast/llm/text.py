"""64-bit word hashes, n-gram hashes and winnowing fingerprints for text columns."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

from clickcast.llm.arrays import (
    mix64,
    batch_slices,
    concat_ranges,
    find_runs,
    fast_mix64,
)

SPACE = 0x20
WHITESPACE = b" \t\n\v\f\r"
NOT_ALPHANUMERIC = bytes(byte for byte in range(0x80) if not chr(byte).isalnum())

_BYTES_PER_BATCH = 1 << 18
_LONG_WORD_BYTES = 48
_LENGTH_SALT = np.uint64(0x9E3779B97F4A7C15)
_POSITION_MASK = np.uint64(0xFFFFFFFF)
_NO_WINDOW = np.iinfo(np.uint64).max


class TextBuffer(NamedTuple):
    """Concatenated UTF-8 bytes of multiple texts, with offsets marking their boundaries."""

    data: np.ndarray
    offsets: np.ndarray

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)


def to_text_buffer(column: pa.Array | pa.ChunkedArray) -> TextBuffer:
    """Convert a string or binary column to a ``TextBuffer``, treating nulls as empty strings."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    if isinstance(column, pa.ChunkedArray):
        column = column.chunk(0) if column.num_chunks == 1 else column.combine_chunks()
    if not len(column):
        return TextBuffer(np.empty(0, np.uint8), np.zeros(1, np.int64))
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
    return TextBuffer(
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def iter_text_batches(
    texts: TextBuffer, batch_bytes: int = _BYTES_PER_BATCH
) -> Iterator[tuple[int, TextBuffer]]:
    """Yield (byte offset, batch) pairs of about ``batch_bytes`` bytes each, without splitting any text."""
    for rows in batch_slices(texts.lengths, batch_bytes):
        offsets = texts.offsets[rows.start : rows.stop + 1]
        yield int(offsets[0]), TextBuffer(
            texts.data[offsets[0] : offsets[-1]], offsets - offsets[0]
        )


def fold(texts: TextBuffer, separators: bytes) -> np.ndarray:
    """Return the bytes with ASCII letters lowercased and each separator replaced by a space."""
    table = bytes.maketrans(separators, b" " * len(separators)).lower()
    return np.frombuffer(texts.data.tobytes().translate(table), np.uint8)


def word_bounds(
    folded: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of space-delimited words. Words never cross text boundaries."""
    in_word = folded != SPACE
    is_continuation = np.zeros(len(folded) + 1, bool)
    np.logical_and(in_word[:-1], in_word[1:], out=is_continuation[1:-1])
    is_continuation[offsets] = False
    return (
        np.flatnonzero(in_word & ~is_continuation[:-1]),
        np.flatnonzero(in_word & ~is_continuation[1:]) + 1,
    )


def word_hashes(
    texts: TextBuffer, separators: bytes = WHITESPACE
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of every word after ASCII lowercasing, and the word count of each text."""
    hashes = [np.empty(0, np.uint64)]
    counts = [np.empty(0, np.int64)]
    for _, batch in iter_text_batches(texts):
        folded = fold(batch, separators)
        starts, ends = word_bounds(folded, batch.offsets)
        hashes.append(_hash_spans(folded, starts, ends - starts))
        counts.append(np.diff(np.searchsorted(starts, batch.offsets)))
    return np.concatenate(hashes), np.concatenate(counts)


def ngram_hashes(
    hashes: np.ndarray, ngram_size: int, current_size: int = 1
) -> np.ndarray:
    """Hash every n-gram by repeated doubling, starting from hashes that each span ``current_size`` units."""
    while current_size < ngram_size:
        step = min(current_size, ngram_size - current_size)
        combined = fast_mix64(hashes[:-step])
        combined += hashes[step:]
        hashes = combined
        current_size = current_size + step
    return hashes


def byte_ngram_hashes(data: np.ndarray, ngram_size: int) -> np.ndarray:
    """Hash every sequence of ``ngram_size`` consecutive bytes."""
    prefix_size = min(ngram_size, 8)
    prefixes = _sliding_uint64(data)[
        : max(len(data) - prefix_size + 1, 0)
    ] << np.uint64(64 - 8 * prefix_size)
    return ngram_hashes(mix64(prefixes ^ _LENGTH_SALT), ngram_size, prefix_size)


def winnow(
    hashes: np.ndarray, lengths: np.ndarray, window_size: int, ngram_size: int
) -> tuple[np.ndarray, ...]:
    """Select the minimum n-gram hash in each sliding window of ``window_size`` units within a single text.

    Identical windows select the same n-gram at the same offset, with ties going to the leftmost. Returns the position
    of each selected n-gram, the start of the first window that selected it, and how many consecutive windows did.
    """
    sort_keys = hashes & ~_POSITION_MASK
    sort_keys |= np.arange(len(hashes), dtype=np.uint64)
    span = 1
    ngrams_per_window = window_size - ngram_size + 1
    while span < ngrams_per_window:
        step = min(span, ngrams_per_window - span)
        sort_keys = np.minimum(sort_keys[:-step], sort_keys[step:])
        span = span + step
    tail_lengths = np.minimum(lengths, window_size - 1)
    invalid_starts = concat_ranges(np.cumsum(lengths) - tail_lengths, tail_lengths)
    sort_keys[invalid_starts[invalid_starts < len(sort_keys)]] = _NO_WINDOW
    starts, counts = find_runs(sort_keys)
    is_valid = sort_keys[starts] != _NO_WINDOW
    return (
        (sort_keys[starts[is_valid]] & _POSITION_MASK).astype(np.int64),
        starts[is_valid],
        counts[is_valid],
    )


def _sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Read a little-endian uint64 at every byte offset, zero-padding past the end."""
    return np.ndarray(len(data), "<u8", data.tobytes() + bytes(8), strides=(1,))


def _hash_spans(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    blocks = _sliding_uint64(data)

    def read_blocks(positions: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        return blocks[positions] << (8 * np.maximum(8 - remaining, 0)).view(np.uint64)

    hashes = mix64(
        read_blocks(starts, lengths) + lengths.view(np.uint64) * _LENGTH_SALT
    )
    pending = np.flatnonzero(lengths > 8)
    for offset in range(8, _LONG_WORD_BYTES, 8):
        remaining = lengths[pending] - offset
        hashes[pending] = mix64(
            hashes[pending] + read_blocks(starts[pending] + offset, remaining)
        )
        pending = pending[remaining > 8]
    for index in pending:
        hashes[index] = xxhash.xxh3_64_intdigest(
            data[starts[index] : starts[index] + lengths[index]]
        )
    return hashes
