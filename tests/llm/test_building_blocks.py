"""Tests for hashing, winnowing, message packing and connected components."""

import random

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from clickcast.distributed.workspace import ScratchDir
from clickcast.llm.components import connected_components
from clickcast.llm.parcels import (
    pack_messages,
    message_order,
    unpack_messages,
    make_records,
)
from clickcast.llm.text import (
    NOT_ALPHANUMERIC,
    WHITESPACE,
    to_text_buffer,
    winnow,
    word_hashes,
)
from tests.llm import brute_force
from tests.llm.made_up import make_df

TEXT_FRAGMENTS = st.sampled_from(
    ["a", "A", "É", "é", " ", "\n", "\x00", "-", "\xa0", "abcdefgh", "x" * 47]
)
TEXTS = st.lists(
    st.none() | st.lists(TEXT_FRAGMENTS, max_size=12).map("".join), max_size=5
)


@settings(deadline=None)
@given(TEXTS)
def test_word_hashes_match_iff_words_are_equal(texts):
    for separators, tokenize in (
        (WHITESPACE, brute_force.spaced_words),
        (NOT_ALPHANUMERIC, brute_force.alphanumeric_words),
    ):
        hashes, counts = word_hashes(
            to_text_buffer(pa.array(["sliced off", *texts])[1:]), separators
        )
        expected = [word for text in texts for word in tokenize(text)]
        assert counts.tolist() == [len(tokenize(text)) for text in texts]
        assert (
            len(set(hashes))
            == len(set(expected))
            == len(set(zip(hashes, expected, strict=True)))
        )


@settings(deadline=None)
@given(
    st.lists(st.lists(st.integers(0, 4), max_size=12), max_size=4), st.integers(1, 6)
)
def test_winnow_selects_leftmost_min_hash_per_window(texts, window_size):
    hashes = [value for text in texts for value in text]
    lengths = np.array(list(map(len, texts)), np.int64)
    positions, first_windows, counts = winnow(
        np.array(hashes, np.uint64) << np.uint64(40), lengths, window_size, 1
    )
    actual = {
        start + offset: position
        for position, start, count in zip(positions, first_windows, counts, strict=True)
        for offset in range(count)
    }
    window_starts = [
        start
        for end, length in zip(lengths.cumsum(), lengths, strict=True)
        for start in range(end - length, end - window_size + 1)
    ]
    assert actual == {
        start: start + int(np.argmin(hashes[start : start + window_size]))
        for start in window_starts
    }


def test_responses_are_unpacked_in_send_order():
    dtype = np.dtype([("key", "<u8"), ("flag", "?")])
    buckets = np.array([300, 0, 300, 7, 0])
    records = make_records(dtype, key=[2**64 - 1, 1, 2, 3, 4], flag=True)
    requests = pack_messages(records, buckets, sender=9)
    responses = []
    for i in reversed(range(len(requests))):
        received, senders = unpack_messages(requests[i : i + 1], dtype)
        responses.append(
            pack_messages(received, senders, requests["bucket"][i].as_py(), "echo")
        )
    assert (
        unpack_messages(pa.concat_tables(responses), dtype, "echo")[0].tolist()
        == records[message_order(buckets)].tolist()
    )
    assert not len(unpack_messages(pa.concat_tables(responses), dtype, "other")[0])


def test_connected_components_handles_path_and_star_graphs_across_tasks(spark):
    edges = (
        [(n, n + 1) for n in range(150)]
        + [(-1, n) for n in range(200, 400)]
        + [(500, 501), (501, 500), (600, 600)]
    )
    random.Random(0).shuffle(edges)
    with ScratchDir(spark, "test") as scratch:
        roots = dict(
            connected_components(
                make_df(spark, edges, "a long, b long"), scratch, edges_per_task=60
            ).collect()
        )
    expected = brute_force.find_connected_components(roots, edges)
    assert set(roots) == {node for edge in edges for node in edge} - {600}
    assert (
        len(set(roots.values()))
        == len({(roots[node], expected[node]) for node in roots})
        == 3
    )
