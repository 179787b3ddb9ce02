"""Helpers for generating small test corpora. All words and texts are synthetic."""

import random

from clickcast.distributed.frames import create_local_df

DOCS_SCHEMA = "doc_id long, text string"
SYLLABLES = ["ka", "lo", "mi", "ne", "ru", "sa", "te", "vo", "ñu", "ße", "zy", "ba"]


def words(rng: random.Random, num_words: int) -> list[str]:
    return [
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    ]


def generate_text(rng: random.Random, num_words: int) -> str:
    return " ".join(words(rng, num_words))


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    """Apply up to ``num_edits`` random word substitutions, deletions or insertions to the text."""
    tokens = text.split()
    for _ in range(num_edits):
        index = rng.randrange(len(tokens))
        tokens[index : index + rng.randrange(2)] = words(rng, rng.randrange(2))
    return " ".join(tokens)


def make_df(spark, rows, schema=DOCS_SCHEMA):
    return create_local_df(spark, rows, schema).repartition(3)
