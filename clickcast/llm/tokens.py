"""Turns texts into pieces of token ids that each fit into a training sequence."""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from clickcast.llm.arrays import (
    binary_array,
    lengths_to_offsets,
    parent_indices,
    batch_slices,
    concat_ranges,
    segment_sums,
)
from clickcast.llm.frames import column, text_or_empty
from clickcast.llm.text import SPACE, TextBuffer, iter_text_batches, to_text_buffer

_CHUNK_SCHEMA = "piece int, start long, length long, ids binary"

_BYTES_PER_BATCH = 40 << 20
_BYTES_PER_CALL = 1 << 15
_SEGMENTS_PER_BATCH = 1 << 17


def tokenize_and_chunk(
    docs: DataFrame,
    tokenizer_file: str,
    capacity: int = 2048,
    end_id: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Encodes each text with a ``tokenizers`` file, appends ``end_id``, and cuts it if it exceeds ``capacity``.

    Returns ``doc_id``, ``piece`` (from 0), ``start`` (the document's ids before it), ``length`` and ``ids``
    (little-endian unsigned 32-bit integers). All pieces of a document but the first are full. A null or empty text
    gives ``end_id`` alone. Every row is encoded whole and on its own, whether its id is null or repeated, and other
    columns are ignored. The file is read by the application, so executors need not see it.
    """
    if capacity < 1:
        raise ValueError("capacity must be positive")
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    by_word = _supports_per_word_encoding(json.loads(definition))
    texts = docs.select(
        column(id_col).alias("doc_id"), text_or_empty(text_col).alias("text")
    )

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in batches:
            encoder = encoder or _Encoder(definition, by_word)
            for rows in batch_slices(
                to_text_buffer(batch["text"]).lengths, _BYTES_PER_BATCH
            ):
                for some, ids, lengths in encoder.encode(
                    to_text_buffer(batch["text"][rows])
                ):
                    ended = np.insert(ids, np.cumsum(lengths), end_id)
                    yield _split_into_chunks(
                        batch["doc_id"][rows][some], ended, lengths + 1, capacity
                    )
                pa.default_memory_pool().release_unused()

    return texts.mapInArrow(
        encode, StructType([texts.schema["doc_id"], *StructType.fromDDL(_CHUNK_SCHEMA)])
    )


def _supports_per_word_encoding(definition: dict) -> bool:
    """Whether this is a plain byte-level BPE, none of whose tokens reaches from a word into the space after it."""
    splitter = definition.get("pre_tokenizer") or {}
    plain_splitter = splitter.get("type") == "ByteLevel" and splitter.get(
        "use_regex", True
    )
    plain_model = definition["model"].get("type") == "BPE" and not any(
        definition["model"].get(name)
        for name in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    )
    plain_extras = all(
        token["content"].isascii()
        and token["content"].split() == [token["content"]]
        and not (token["lstrip"] or token["rstrip"])
        for token in definition.get("added_tokens", [])
    )
    all_bytes = (
        sum(len(token) == 1 for token in definition["model"].get("vocab", ())) == 256
    )
    unaltered = not definition.get("normalizer") and not splitter.get(
        "add_prefix_space"
    )
    return plain_splitter and plain_model and plain_extras and all_bytes and unaltered


class _Encoder:
    """Encodes each distinct stretch of text once. Stretches are words where the tokenizer allows, else whole texts."""

    def __init__(self, definition: str, by_word: bool):
        # A task has one core. The library's own threads would compete for the others, and each keeps its own memory.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._by_word = by_word
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        # The model's cache of words outlives it, and so would grow with every task of a reused worker.
        if hasattr(self._tokenizer.model, "_resize_cache"):
            self._tokenizer.model._resize_cache(0)
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))

    def encode(
        self, texts: TextBuffer
    ) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """For one run of texts after another: their rows, their ids end to end, and each one's number of ids."""
        counts, chunks = zip(
            *(self._stretches(portion) for _, portion in iter_text_batches(texts)),
            strict=True,
        )
        chunks = pa.chunked_array(chunks).dictionary_encode().combine_chunks()
        distinct = chunks.dictionary
        numbers = chunks.indices.to_numpy()
        encode = self._encode_words if self._by_word else self._encode_texts
        encoded = [(np.empty(0, np.uint32), np.empty(0, np.int64))]
        for some in batch_slices(to_text_buffer(distinct).lengths, _BYTES_PER_CALL):
            encoded.append(encode(distinct[some]))
        ids, lengths = map(np.concatenate, zip(*encoded, strict=True))
        counts = np.concatenate(counts)
        starts = lengths_to_offsets(lengths)
        firsts = lengths_to_offsets(counts)
        for rows in batch_slices(counts, _SEGMENTS_PER_BATCH):
            used = numbers[firsts[rows.start] : firsts[rows.stop]]
            yield rows, ids[concat_ranges(starts[used], lengths[used])], segment_sums(
                lengths[used], counts[rows]
            )

    def _stretches(self, texts: TextBuffer) -> tuple[np.ndarray, pa.Array]:
        """The number of stretches in each text, and all of them."""
        cuts = np.zeros(len(texts.data) + 1, bool)
        if self._by_word:
            cuts[1:-1] = _is_split_point(texts.data)
        cuts[texts.offsets] = True
        cuts = np.flatnonzero(cuts)
        return np.diff(np.searchsorted(cuts, texts.offsets)), binary_array(
            texts.data, np.diff(cuts)
        )

    def _encode_texts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        strings = [
            text.decode(errors="replace")
            for text in texts.to_numpy(zero_copy_only=False)
        ]
        ids = [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                strings, add_special_tokens=False
            )
        ]
        return np.fromiter(chain.from_iterable(ids), np.uint32), np.fromiter(
            map(len, ids), np.int64
        )

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Saves the cost of a call for each word by leaving them joined wherever they would be cut apart again."""
        data, offsets = to_text_buffer(words)
        joins = offsets[1:-1]
        calls = np.concatenate(
            [[0], joins[~_is_split_point(data)[joins - 1]], [len(data)]]
        )
        ids = self._encode_texts(binary_array(data, np.diff(calls)))[0]
        ends = lengths_to_offsets(self._token_bytes[ids])
        # Only bytes that are not UTF-8 change their length on the way.
        return (
            (ids, np.diff(np.searchsorted(ends, offsets)))
            if ends[-1] == len(data)
            else self._encode_texts(words)
        )


def _is_split_point(data: np.ndarray) -> np.ndarray:
    """For each byte but the last, whether it ends a visible character and a space or line feed follows.

    Visible here are ASCII graphics and the two-byte characters from U+00C0, among which there is no white space.
    """
    visible = (data > SPACE) & (data < 0x7F)
    visible[1:] |= (data[:-1] >= 0xC3) & (data[:-1] < 0xE0) & (data[1:] >= 0x80)
    return visible[:-1] & ((data[1:] == SPACE) | (data[1:] == ord("\n")))


def _split_into_chunks(
    doc_ids: pa.Array, ids: np.ndarray, totals: np.ndarray, capacity: int
) -> pa.RecordBatch:
    counts = -(-totals // capacity)
    owners = parent_indices(counts)
    pieces = concat_ranges(0, counts)
    ends = totals[owners] - capacity * (counts[owners] - pieces - 1)
    starts = np.maximum(ends - capacity, 0)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(owners),
            "piece": pieces.astype(np.int32),
            "start": starts,
            "length": ends - starts,
            "ids": binary_array(ids.astype("<u4", copy=False), ends - starts),
        }
    )
