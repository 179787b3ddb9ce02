"""Test winnowing-based decontamination against a brute-force lookup of every n-gram."""

import random

import pytest

from clickcast.llm.decontamination import drop_contaminated, find_contamination
from tests.llm import brute_force
from tests.llm.made_up import make_df, generate_text

ITEMS_SCHEMA = "item_id long, text string"
PARAMETRIZE_JOIN_STRATEGIES = pytest.mark.parametrize(
    "broadcast_bytes", [1 << 20, -1], ids=["broadcast", "shuffled"]
)


@PARAMETRIZE_JOIN_STRATEGIES
@pytest.mark.parametrize(
    ("window", "vocabulary"), [(13, ["a", "B"]), (5, ["a", "b", "É", "é"])]
)
def test_finds_all_shared_ngrams(spark, broadcast_bytes, window, vocabulary):
    rng = random.Random(window)

    def make_text(n_words):
        return "".join(
            rng.choice(vocabulary) + rng.choice([" ", ", ", "\n", "_"])
            for _ in range(n_words)
        )

    items = [
        (n, make_text(length))
        for n, length in enumerate([3, 4, 7, 9, 12, 13, 14, 40, 200])
    ]
    items += [
        (8, make_text(20)),
        (None, make_text(6)),
        (9, None),
        (10, "..."),
        (11, "Solo"),
        items[5],
    ]
    docs = [(n % 50 or None, make_text(rng.randrange(80))) for n in range(70)] + [
        (1, None),
        (2, ""),
        (3, "x solo!"),
    ]
    docs += [(4, make_text(20_000)), docs[7], *items]

    rows = find_contamination(
        make_df(spark, docs),
        make_df(spark, items, ITEMS_SCHEMA),
        window,
        broadcast_bytes=broadcast_bytes,
    ).collect()

    assert len(rows) == len(docs)
    expected = brute_force.contamination([row.text for row in rows], items, window)
    assert [(row.n_words, row.hit_spans, row["items"]) for row in rows] == expected
    assert all(
        row.n_hit == sum(end - start for start, end in row.hit_spans) for row in rows
    )


def test_drops_docs_at_five_percent_overlap_and_preserves_columns(spark):
    rng = random.Random(0)
    item = generate_text(rng, 13)
    texts = [
        f"{generate_text(rng, 247)} {item}",
        f"{item} {generate_text(rng, 248)}",
        item.rpartition(" ")[0],
        None,
    ]
    docs_df = make_df(
        spark,
        [(n, text, "x", True) for n, text in enumerate(texts)],
        "row int, text string, items string, contaminated boolean",
    )
    clean_df = drop_contaminated(docs_df, make_df(spark, [(1, item)], ITEMS_SCHEMA))
    assert sorted(clean_df.collect()) == [(n, texts[n], "x", True) for n in (1, 2, 3)]
    flagged_df = find_contamination(
        docs_df, make_df(spark, [("q", item)], "item_id string, text string")
    )
    assert flagged_df.filter("contaminated").select("row", "items").collect() == [
        (0, ["q"])
    ]


@PARAMETRIZE_JOIN_STRATEGIES
def test_handles_empty_inputs(spark, broadcast_bytes):
    docs_df = make_df(spark, [(1, "some words")])
    items_df = make_df(spark, [(1, "some")], ITEMS_SCHEMA)
    assert (
        find_contamination(
            docs_df.limit(0), items_df, broadcast_bytes=broadcast_bytes
        ).collect()
        == []
    )
    unmatched_df = find_contamination(
        docs_df, items_df.limit(0), broadcast_bytes=broadcast_bytes
    )
    assert unmatched_df.first()[2:] == (2, [], 0, [], False)
