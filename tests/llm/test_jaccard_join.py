"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from clickcast.llm import jaccard_join
from clickcast.llm.arrays import mix64
from clickcast.llm.jaccard_join import (
    drop_near_duplicates,
    similar_groups,
    similar_pairs,
)
from clickcast.llm.signatures import prefix_signatures
from tests.llm import brute_force
from tests.llm.made_up import apply_random_edits, make_df, generate_text


def compute_signature_sets(token_sets, threshold, class_limits):
    doc_freq = Counter(token for tokens in token_sets for token in tokens)
    shared = [
        sorted((doc_freq[token], token) for token in tokens if doc_freq[token] > 1)
        for tokens in token_sets
    ]
    frequencies, tokens = np.array(sum(shared, []), np.uint64).T
    counts = np.array(list(map(len, shared)))
    sizes = np.array(list(map(len, token_sets)))
    arities = 1 + np.searchsorted(class_limits, frequencies)
    signatures, n_signatures = prefix_signatures(
        mix64(tokens + 1), arities, counts, sizes, threshold, len(class_limits) + 1
    )
    return [
        set(chunk.tolist())
        for chunk in np.split(signatures, n_signatures.cumsum()[:-1])
    ]


@pytest.mark.parametrize(
    "threshold", [Fraction(3, 10), Fraction(4, 5), Fraction(17, 20), Fraction(1)]
)
@pytest.mark.parametrize("universe", [6, 20, 90])
def test_similar_sets_always_share_a_signature(threshold, universe):
    rng, token_sets = random.Random(universe), []
    for _ in range(25):
        base = {
            token
            for token in range(universe)
            if rng.random() < rng.random() * (token + 3) / universe
        } | {1}
        token_sets += [
            (
                base
                ^ set(rng.sample(range(2 * universe), rng.randrange(1 + universe // 6)))
            )
            | {0}
            for _ in range(6)
        ]
    signatures = compute_signature_sets(token_sets, threshold, (20, 45))
    expected_pairs = [
        (a, b)
        for a, b in combinations(range(len(token_sets)), 2)
        if len(token_sets[a] & token_sets[b])
        >= threshold * len(token_sets[a] | token_sets[b])
    ]
    assert expected_pairs and all(
        signatures[a] & signatures[b] for a, b in expected_pairs
    )


def test_combining_frequent_tokens_reduces_candidate_pairs():
    rng = random.Random(0)
    token_sets = [set(rng.sample(range(400), 60)) for _ in range(150)]
    single_token_candidates, multi_token_candidates = (
        sum(
            bool(a & b)
            for a, b in combinations(
                compute_signature_sets(token_sets, Fraction(4, 5), limits), 2
            )
        )
        for limits in ((), (2, 4))
    )
    assert multi_token_candidates < single_token_candidates / 4


@pytest.mark.parametrize(("shingle_words", "threshold"), [(4, 0.85), (2, 0.6)])
def test_connected_components_match_brute_force_near_threshold(
    spark, monkeypatch, shingle_words, threshold
):
    monkeypatch.setattr(jaccard_join, "_TEXTS_PER_TILE_SIDE", 8)
    rng, texts = random.Random(shingle_words), []
    footer = generate_text(rng, 25)
    for length in (12, 40, 40, 90, 400):
        variants = [f"{generate_text(rng, length)} {footer}"]
        for _ in range(45):
            variants.append(
                apply_random_edits(
                    rng,
                    rng.choice(variants),
                    1 + int(rng.random() * length * (1 - threshold) ** 2 * 4),
                )
            )
        texts += variants + variants[:1] * 20
    docs = list(zip(rng.sample(range(-500, 500), len(texts)), texts, strict=True))

    rows = similar_groups(
        make_df(spark, docs), shingle_words, threshold, class_limits=(4, 25), buckets=3
    ).collect()

    expected = brute_force.similar_groups(docs, shingle_words, threshold)
    assert {row.doc_id: (row.n_shingles, row.component_id) for row in rows} == expected
    assert 5 < len({component for _, component in expected.values()}) < 200


def test_returns_all_near_duplicate_pairs_and_one_pair_per_exact_duplicate(
    spark, monkeypatch
):
    monkeypatch.setattr(jaccard_join, "_TEXTS_PER_TILE_SIDE", 8)
    rng = random.Random(0)
    texts = sorted(
        {
            apply_random_edits(rng, base, rng.randrange(4))
            for base in (generate_text(rng, 60), generate_text(rng, 90)) * 25
        }
    )
    shingles = [brute_force.windows(text.split(), 5) for text in texts]
    similarities = {
        (a, b): len(shingles[a] & shingles[b]) / len(shingles[a] | shingles[b])
        for a, b in combinations(range(len(shingles)), 2)
    }
    docs = [
        *enumerate(texts),
        (100, texts[3]),
        (None, texts[3]),
        (101, None),
        (102, None),
    ]

    rows = similar_pairs(
        make_df(spark, docs), class_limits=(4, 15), buckets=2
    ).collect()

    expected = [
        (*pair, similarity)
        for pair, similarity in similarities.items()
        if similarity >= 0.8
    ]
    assert (
        Counter(rows) == Counter([*expected, (3, 100, 1.0), (3, None, 1.0)])
        and len(expected) > 30
    )


def test_handles_edge_case_rows_and_threshold_boundary(spark):
    words = [f"w{n}" for n in range(23)]
    long_text = generate_text(random.Random(0), 40_000)
    docs = [
        (1, None),
        (2, " \n"),
        (3, "Two words"),
        (4, "two\tWORDS "),
        (5, "two"),
        (None, "two"),
        (None, "alone"),
    ]
    docs += [
        (6, " ".join(words)),
        (7, " ".join(words[:20])),
        (8, " ".join(words[4:])),
        (9, "a a a a a a"),
    ]
    docs += [
        (10, long_text),
        (10, long_text),
        (11, f"{long_text} more"),
        (11, "É"),
        (12, "é"),
    ]
    rows = similar_groups(make_df(spark, docs), 4, 0.85).collect()
    size = len(brute_force.windows(long_text.split(), 4))
    assert Counter(row[:3] for row in rows) == Counter(
        [
            (1, 0, 1),
            (2, 0, 2),
            (3, 1, 3),
            (4, 1, 3),
            (5, 1, 5),
            (None, 1, 5),
            (None, 1, None),
            (6, 20, 6),
            (7, 17, 6),
        ]
        + [
            (8, 16, 8),
            (9, 1, 9),
            (10, size, 10),
            (10, size, 10),
            (11, size + 1, 10),
            (11, 1, 11),
            (12, 1, 12),
        ]
    )


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    rng = random.Random(0)
    text_a = generate_text(rng, 200)
    text_b = generate_text(rng, 30)
    rows = [
        (3, text_a),
        (1, f"{text_a} end"),
        (None, text_a),
        (4, text_b),
        (4, text_b),
        (5, None),
        (5, None),
        (6, ""),
    ]
    docs_df = make_df(
        spark,
        [(*row, "k", 7, True) for row in rows],
        "doc_id long, text string, key string, row int, is_first boolean",
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert Counter(deduplicated_df.collect()) == Counter(
        (*rows[n], "k", 7, True) for n in (1, 3, 5, 6, 7)
    )


def test_handles_empty_input(spark):
    assert drop_near_duplicates(make_df(spark, [])).collect() == []
