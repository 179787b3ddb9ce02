"""Test Gibbs sampling against the exact posterior, and scoring against the predictive formula."""

import math
import random
from collections import Counter
from itertools import product

import numpy as np
import pytest

from clickcast.llm.language_model import PitmanYorPrior, fit_language_model, score_texts
from clickcast.llm.seating import (
    sample_new_table_weights,
    sample_table_counts,
    log_stirling,
)
from tests.llm import brute_force
from tests.llm.made_up import make_df

END = None


def reference_tokenize(text):
    return [*brute_force.spaced_words(text), END]


@pytest.mark.parametrize("customers", [2, 40, 129, 1500])
@pytest.mark.parametrize("weight", [0.01, 3, 60, 5000])
def test_sampled_table_counts_match_conditional_distribution(customers, weight):
    table_counts = np.arange(customers + 1)
    probs = log_stirling(customers, 0.8)[customers] + table_counts * math.log(weight)
    probs = np.exp(probs - np.logaddexp.reduce(probs))
    mean = probs @ table_counts
    std = math.sqrt(probs @ (table_counts - mean) ** 2)
    samples = sample_table_counts(
        np.full(4000, customers), np.full(4000, weight), 0.8, np.random.default_rng(0)
    )
    assert samples.mean() == pytest.approx(mean, abs=0.25 * std + 0.01)
    assert samples.std() == pytest.approx(std, rel=0.15, abs=0.03)


def test_gibbs_sampler_converges_to_exact_posterior():
    customers = np.array([4, 3])
    parent_probs = np.array([0.5, 0.1])
    discount = 0.6
    strength = 2.0
    stirling = np.exp(log_stirling(4, discount))
    exact_weights = {}
    for table_counts in product(range(1, 5), range(1, 4)):
        new_table_factor = math.prod(
            strength + discount * n for n in range(sum(table_counts))
        )
        exact_weights[table_counts] = (
            new_table_factor
            * (stirling[customers, table_counts] * parent_probs**table_counts).prod()
        )
    chains, rng = np.ones((20_000, 2), np.int64), np.random.default_rng(0)
    for _ in range(10):
        weights = (
            sample_new_table_weights(chains.sum(axis=1), discount, strength, rng)[
                :, None
            ]
            * parent_probs
        )
        chains = sample_table_counts(
            np.tile(customers, len(chains)), weights.ravel(), discount, rng
        ).reshape(-1, 2)
    observed = Counter(map(tuple, chains.tolist()))
    assert [
        observed[table_counts] / len(chains) for table_counts in exact_weights
    ] == pytest.approx(
        [weight / sum(exact_weights.values()) for weight in exact_weights.values()],
        abs=0.01,
    )


def test_scores_match_predictive_formula_when_table_counts_are_deterministic(spark):
    # Each word occurs once, so every table count is 1 at both levels of the Chinese restaurant process.
    prior = PitmanYorPrior(0.5, 2.0, 0.25, 3.0)
    train_tokens = [f"w{n}" for n in range(30)] + [END]
    model = fit_language_model(
        make_df(spark, [(1, " ".join(train_tokens[:-1]))]),
        prior,
        burn_in=0,
        samples=2,
        buckets=3,
    )
    bigrams = set(zip([END, *train_tokens], train_tokens, strict=False))
    vocab_size = len(train_tokens)

    def compute_probability(context, word):
        parent_prob = (
            0.75 * (word in train_tokens) + (3 + 0.25 * vocab_size) / (vocab_size + 1)
        ) / (3 + vocab_size)
        return (
            (0.5 * ((context, word) in bigrams) + 2.5 * parent_prob) / 3
            if context in train_tokens
            else parent_prob
        )

    texts = [None, "", "W0 w1\nw2", "w29", "w3 new w4 w3 É", "w5 w6 " * 20_000, "w29"]
    docs_df = make_df(
        spark,
        [(None, text, "old", 1) for text in texts],
        "doc_id long, text string, score string, bucket int",
    )
    rows = score_texts(docs_df, model, buckets=2).collect()

    assert Counter(row.text for row in rows) == Counter(texts)
    for row in rows:
        tokens = reference_tokenize(row.text)
        assert (row.bucket, row.n_tokens, row.n_known) == (
            1,
            len(tokens),
            sum(token in train_tokens for token in tokens),
        )
        assert row.score == pytest.approx(
            sum(map(math.log10, map(compute_probability, [END, *tokens], tokens)))
        )
        assert row.perplexity == pytest.approx(10 ** (-row.score / len(tokens)))
    assert score_texts(docs_df.limit(0), model).collect() == []


def test_model_is_normalized_and_beats_unigram_baseline_on_held_out_text(spark):
    rng = random.Random(0)
    vocabulary = ["a", "b", "c", "d"]

    def generate_markov_text(length):
        state = 0
        return " ".join(
            vocabulary[state := (state + rng.choice([1] * 8 + [0, 2])) % 4]
            for _ in range(length)
        )

    train_docs = [(n, generate_markov_text(rng.randrange(30))) for n in range(150)] + [
        (None, None),
        (1, "a b"),
        (1, "a b"),
    ]
    model = fit_language_model(
        make_df(spark, train_docs), burn_in=1, samples=2, buckets=3
    )
    words = [*vocabulary, "unknown"]
    held_out_text = generate_markov_text(300)
    eval_texts = [
        "",
        *words,
        *(f"{v} {w}" for v in words for w in words),
        held_out_text,
    ]
    rows = {
        row.text: row
        for row in score_texts(
            make_df(spark, list(enumerate(eval_texts))), model
        ).collect()
    }

    counts = Counter(
        token for _, text in train_docs for token in reference_tokenize(text)
    )
    assert (model.train_tokens, model.vocabulary_size) == (counts.total(), 5)
    assert rows[held_out_text].unigram_score == pytest.approx(
        sum(
            math.log10((counts[t] + 0.5) / (counts.total() + 3))
            for t in reference_tokenize(held_out_text)
        )
    )
    assert rows[held_out_text].score > 0.6 * rows[held_out_text].unigram_score

    # P("v w") / P("v") is the transition probability from v to w, up to factors that cancel along a text,
    # so the total probability of all texts is a geometric series in the transition matrix.
    probs = {text: 10**row.score for text, row in rows.items()}
    transitions = np.array(
        [[probs[f"{v} {w}"] / probs[v] for w in words] for v in words]
    )
    nonempty_probs = np.array([probs[word] for word in words]) @ np.linalg.inv(
        np.eye(5) - transitions
    )
    assert probs[""] + nonempty_probs.sum() == pytest.approx(1)


def test_model_fit_on_empty_corpus_treats_all_tokens_as_unknown(spark):
    model = fit_language_model(make_df(spark, []), burn_in=0, samples=1)
    assert score_texts(make_df(spark, [(1, "two words")]), model).first()[2:] == (
        3,
        0,
        0.0,
        0.0,
        1.0,
    )
