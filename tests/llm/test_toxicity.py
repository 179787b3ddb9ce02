"""Tests the string kernel against its definition, and the classifier on held-out and obfuscated insults."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from clickcast.llm.fitting import fit_svm
from clickcast.llm.string_kernel import (
    DECAY,
    SUBSEQUENCE_LENGTH,
    MAX_SKIPPED,
    NystroemBasis,
    concat_sentences,
    kernel_sums,
    split_sentences,
)
from clickcast.llm.text import to_text_buffer
from clickcast.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity
from tests.llm.made_up import make_df, generate_text

# Synthetic test data: insults inserted into otherwise meaningless sentences.
INSULTS = ["idiot", "moron", "stupid", "worthless"]
LABELS_SCHEMA = "doc_id long, toxic int"


def generate_text_with_insults(rng, *insults):
    sentences = [
        f"{generate_text(rng, 3)} {insult} {generate_text(rng, 4)}."
        for insult in insults
    ]
    return " ".join(
        [*sentences, *(f"{generate_text(rng, 8)}." for _ in range(rng.randint(1, 4)))]
    )


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    docs = [
        (
            n,
            generate_text_with_insults(
                rng, *rng.choices(INSULTS, k=rng.randint(1, 3) * (n % 4 == 0))
            ),
        )
        for n in range(900)
    ]
    labels = [(n, int(n % 4 == 0)) for n in range(800)] + [
        (None, 1),
        (1, None),
        (2, 7),
        (0, 0),
        (4, 1),
        (5000, 1),
    ]
    docs += [(None, "idiot"), (3, None), docs[8], (5, "a" * 50_000)]
    return fit_toxicity(
        make_df(spark, docs), make_df(spark, labels, LABELS_SCHEMA), sample_rows=500
    )


def test_kernel_equals_weighted_count_of_common_subsequences():
    def subsequence_weights(word):
        padded, weights = f" {word} ", Counter()
        for indices in combinations(range(len(padded)), SUBSEQUENCE_LENGTH):
            if (
                skipped := indices[-1] - indices[0] + 1 - SUBSEQUENCE_LENGTH
            ) <= MAX_SKIPPED:
                weights["".join(padded[i] for i in indices)] += DECAY**skipped
        return {
            key: weight / np.linalg.norm(list(weights.values()))
            for key, weight in weights.items()
        }

    words = ["stupid", "stxupid", "cupid", "глупый", "глуп", "up"]
    expected = [
        [
            sum(
                w * subsequence_weights(b).get(key, 0)
                for key, w in subsequence_weights(a).items()
            )
            for b in words
        ]
        for a in words
    ]
    basis = NystroemBasis(pa.array(words))
    features = basis.kernel(pa.array(words)) @ basis.whitening
    assert features @ features.T == pytest.approx(np.array(expected), abs=1e-5)
    coefficients = np.arange(6.0)
    sums = kernel_sums(pa.array(words), *basis.combine(coefficients))
    assert sums == pytest.approx(features @ coefficients, abs=1e-4)


def test_kernel_is_bounded_for_long_single_character_runs():
    kernels = NystroemBasis(pa.array(["a" * 64, "word"])).kernel(
        pa.array(["a" * 10_000, "a" * 1_000_000])
    )
    assert 0 < kernels[1, 0] < kernels[0, 0] < 20 and not kernels[:, 1].any()


def test_batched_sentence_splitting_matches_unbatched():
    batches = [["one two. three", ""], [""], ["three four! one", "t w o"]]
    batched = concat_sentences(
        [split_sentences(to_text_buffer(pa.array(texts))) for texts in batches]
    )
    unbatched = split_sentences(to_text_buffer(pa.array(sum(batches, []))))
    assert [field.tolist() for field in batched] == [
        field.tolist() for field in unbatched
    ]


def test_svm_converges_to_zero_gradient():
    rng = np.random.default_rng(0)
    features = rng.standard_normal((5000, 6))
    weights = rng.uniform(0.5, 2, 5000)
    signs = np.sign(features[:, 0] + rng.standard_normal(5000) - 0.5)
    *coefficients, intercept = fit_svm(features, signs > 0, weights, ridge=3.0)
    weighted_residuals = (
        weights
        * signs
        * np.maximum(1 - signs * (features @ coefficients + intercept), 0)
    )
    assert weighted_residuals @ features == pytest.approx(
        3.0 * np.array(coefficients), abs=weights.sum() / 1000
    )


def test_splits_at_punctuation_and_text_boundaries_and_joins_spelled_out_words():
    sentences = split_sentences(
        to_text_buffer(
            pa.array(["You I.D.I.O.T! a b\nso m o r o n", None, "x y", "", "end"])
        )
    )
    assert (
        sentences.vocabulary.take(sentences.words).cast("string").to_pylist()
        == "you idiot a b so moron x y end".split()
    )
    assert (
        sentences.words_per_sentence.tolist(),
        sentences.sentences_per_text.tolist(),
    ) == ([2, 2, 2, 2, 1], [3, 0, 1, 0, 1])


@pytest.mark.parametrize(
    "disguise",
    [
        str,
        str.upper,
        ".".join,
        " ".join,
        lambda word: word[:3] + "x" + word[3:],
        lambda word: word[:2] + word[1:],
    ],
    ids=["plain", "capitals", "dotted", "spaced", "inserted letter", "doubled letter"],
)
def test_classifies_held_out_texts_despite_obfuscation(model, disguise):
    rng = random.Random(1)
    toxic_scores = model.probabilities(
        pa.array(
            [
                generate_text_with_insults(rng, *map(disguise, rng.sample(INSULTS, 2)))
                for _ in range(100)
            ]
        )
    )
    clean_scores = model.probabilities(
        pa.array(
            [generate_text_with_insults(rng, disguise("balomi")) for _ in range(100)]
        )
    )
    assert np.mean(toxic_scores >= 0.5) >= 0.95 and np.mean(clean_scores < 0.5) >= 0.98


def test_scores_edge_cases_without_truncating_long_texts(spark, model):
    long_text = generate_text(random.Random(2), 60_000)
    texts = [
        None,
        "",
        "?!",
        "\U0001f600" * 9,
        "z" * 100_000,
        long_text,
        f"{long_text} idiot",
        "you stupid moron",
        "you stupid moron",
    ]
    docs_df = make_df(
        spark,
        [(n, None, text, "old") for n, text in enumerate(texts)],
        "n int, doc_id long, text string, score string",
    )
    rows = sorted(score_toxicity(docs_df, model).collect())
    assert [row.predicted for row in rows[:6] + rows[7:]] == [0] * 6 + [1, 1]
    assert (
        rows[0].score == rows[1].score > 0
        and rows[6].score > rows[5].score
        and rows[7].score == rows[8].score
    )
    non_toxic_df = drop_toxic(docs_df, model).select("n", "score")
    assert sorted(non_toxic_df.collect()) == [
        (row.n, "old") for row in rows if not row.predicted
    ]
    assert score_toxicity(docs_df.limit(0), model).collect() == []


@pytest.mark.parametrize(
    ("labels", "score"),
    [
        ([], 1 / 3),
        ([(1, 0), (2, 0)], 1 / 7),
        ([(1, 1)], 0.6),
        ([(1, 0), (2, 1)], 3 / 7),
    ],
    ids=["none", "only clean", "only toxic", "toxic without words"],
)
def test_score_falls_back_to_smoothed_prior_when_a_class_has_no_words(
    spark, labels, score
):
    docs_df = make_df(spark, [(1, "some words"), (2, None)])
    scored_df = score_toxicity(
        docs_df, fit_toxicity(docs_df, make_df(spark, labels, LABELS_SCHEMA))
    )
    assert [row.score for row in scored_df.collect()] == pytest.approx([score] * 2)
