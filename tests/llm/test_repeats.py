"""Test the column-wise BWT against a naive suffix sort, and repeat removal against brute-force window counts."""

import random
from os.path import commonprefix

import numpy as np
import pytest

from clickcast.llm import repeats
from clickcast.llm.collection_bwt import END, build_bwt, longest_repeats
from clickcast.llm.repeats import find_repeats, remove_repeats
from tests.llm import brute_force
from tests.llm.made_up import apply_random_edits, make_df, generate_text


def assert_matches_brute_force(spark, docs, min_bytes, **kwargs):
    rows = find_repeats(make_df(spark, docs), min_bytes, **kwargs).collect()
    assert sorted(map(repr, docs)) == sorted(
        repr((row.doc_id, row.text)) for row in rows
    )
    assert [
        (row.removed_spans, row.kept) for row in rows
    ] == brute_force.find_repeated_spans([row.text for row in rows], min_bytes)
    assert all(row.n_bytes == len((row.text or "").encode()) for row in rows)


@pytest.mark.parametrize("block", [1, 7, 1000])
@pytest.mark.parametrize("seed", range(4))
def test_bwt_and_lcp_array_match_naive_suffix_sort(tmp_path, block, seed):
    rng = random.Random(seed)
    strings = [rng.choices([1, 2, 2, 300], k=rng.randrange(12)) for _ in range(7)] * (
        1 + seed % 2
    )
    suffixes = sorted(
        (string[offset:], string_id, offset)
        for string_id, string in enumerate(strings)
        for offset in range(len(string) + 1)
    )
    lengths = np.array(list(map(len, strings)))

    bwt, lcp = build_bwt(
        np.array(sum(strings, []), np.uint16), lengths, tmp_path.as_uri(), block
    )

    assert bwt.tolist() == [
        strings[string_id][offset - 1] if offset else END
        for _, string_id, offset in suffixes
    ]
    assert lcp[1:].tolist() == [
        len(commonprefix([a[0], b[0]]))
        for a, b in zip(suffixes, suffixes[1:], strict=False)
    ]
    assert longest_repeats(bwt, lcp, lengths).tolist() == [
        max(
            len(commonprefix([string[offset:], other[0]]))
            for other in suffixes
            if other[1:] != (string_id, offset)
        )
        for string_id, string in enumerate(strings)
        for offset in range(len(string))
    ]
    assert not list(tmp_path.iterdir())


@pytest.mark.parametrize("size", [1, 5, 12])
def test_finds_dense_and_overlapping_repeats(spark, size):
    rng = random.Random(size)
    texts = [
        "".join(rng.choices("abé"[: 2 + n % 2], k=rng.randrange(60))) for n in range(40)
    ] + ["q", "z" * 30]
    assert_matches_brute_force(spark, list(enumerate(texts)), size, buckets=3)


def test_handles_edge_case_rows_and_min_length_boundary(spark):
    rng = random.Random(0)
    at_limit = generate_text(rng, 60).encode("ascii", "ignore").decode()[:200]
    below_limit = "x" * 150 + "y" * 49
    base = generate_text(rng, 300)
    docs = [
        (1, None),
        (None, ""),
        (2, f"<{at_limit}>"),
        (2, f"[{at_limit}]"),
        (3, f"<{below_limit}>"),
        (None, f"[{below_limit}]"),
    ]
    docs += [
        (4, base),
        (5, apply_random_edits(rng, base, 6)),
        (6, at_limit[:100]),
        (7, at_limit[100:]),
        *[(8, generate_text(rng, 50))] * 2,
    ]
    docs += [
        (9, f"{generate_text(rng, 30_000)} {base[:500]}"),
        (10, "ab" * 101),
        (11, "c" * 200),
    ]
    assert_matches_brute_force(spark, docs, 200, buckets=4)


def test_handles_skew_from_frequent_passage_in_distinct_contexts(spark, monkeypatch):
    rng = random.Random(0)
    hot_anchors = []
    find_hot_anchors = repeats._crowded_anchors
    monkeypatch.setattr(repeats, "_SAMPLED_ONE_IN", 2)
    monkeypatch.setattr(
        repeats,
        "_crowded_anchors",
        lambda *args: hot_anchors.append(find_hot_anchors(*args)) or hot_anchors[0],
    )
    passage = generate_text(rng, 60)
    assert_matches_brute_force(
        spark,
        [
            (n, f"{generate_text(rng, 20)} {passage} {generate_text(rng, 20)}")
            for n in range(90)
        ],
        200,
        buckets=3,
    )
    assert len(hot_anchors[0])


def test_removal_respects_utf8_boundaries_and_preserves_other_columns(spark):
    # The three character pairs next to the repeated words share their last, first and first three UTF-8 bytes,
    # respectively.
    texts = [
        "one é shared wordsé",
        "two © shared wordsè",
        "1other words\U0001f600!",
        "2other words\U0001f601?",
        None,
        "é",
    ]
    schema = "kept int, body string, row string, `a.b` int, bucket int"
    docs_df = make_df(
        spark, [(n, text, "r", 1, 2) for n, text in enumerate(texts)], schema
    )
    result_df = remove_repeats(docs_df, 10, id_col="kept", text_col="body")
    assert result_df.dtypes == docs_df.dtypes
    assert sorted(result_df.collect()) == [
        (n, text, "r", 1, 2)
        for n, text in enumerate(["one ", "two ", "1!", "2?", None, "é"])
    ]
    assert find_repeats(docs_df, 10, "bucket", "body").columns == [
        *docs_df.columns[1:],
        "n_bytes",
        "removed_spans",
        "kept",
    ]


def test_handles_empty_input(spark):
    assert find_repeats(make_df(spark, [])).collect() == []
