"""Test tokenization against the reference tokenizer, and packing against sequential best-fit decreasing."""

import os
import random
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from clickcast.llm.packing import assemble_sequences, pack_best_fit, plan_best_fit
from clickcast.llm.tokens import tokenize_and_chunk
from tests.llm.made_up import make_df, generate_text


def get_tokenizer_path(name="byte_bpe_50k.json"):
    return str(Path(os.environ["TOKENIZER_DIR"], name))


def compute_best_fit_loads(lengths, capacity):
    loads = []
    for length in sorted(lengths, reverse=True):
        best_load = max(
            (load for load in loads if load + length <= capacity), default=0
        )
        if best_load:
            loads.remove(best_load)
        loads.append(best_load + length)
    return sorted(loads)


def compute_contiguous_loads(placements):
    """Return sorted sequence loads, asserting that the ``(sequence, offset, length)`` placements are contiguous."""
    loads = defaultdict(int)
    for sequence, offset, length in sorted(placements):
        assert loads[sequence] == offset
        loads[sequence] += length
    return sorted(loads.values())


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.tuples(st.integers(1, 32), st.integers(1, 9)), max_size=12),
    st.sampled_from([32, 33, 50]),
)
def test_plan_matches_best_fit_decreasing(length_counts, capacity):
    lengths = sorted(
        (length for length, count in length_counts for _ in range(count)), reverse=True
    )
    plan = plan_best_fit(Counter(lengths), capacity)
    placements = []
    for rank, length in enumerate(lengths):
        run = max(run for run in plan if run.first_rank <= rank)
        sequence_index, slot_index = divmod(rank - run.first_rank, run.per_sequence)
        placements.append(
            (
                run.first_sequence + sequence_index,
                run.offset + slot_index * length,
                length,
            )
        )
    assert compute_contiguous_loads(placements) == compute_best_fit_loads(
        lengths, capacity
    )


def test_plan_size_is_bounded_for_large_corpus():
    rng = random.Random(0)
    assert (
        len(
            plan_best_fit(
                {length: rng.randrange(10**9) for length in range(1, 2049)}, 2048
            )
        )
        < 10_000
    )


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_concatenated_chunks_match_reference_token_ids(spark, name):
    rng = random.Random(0)
    fragments = [
        " ",
        "  ",
        "\n",
        "\r\n",
        "\t",
        "\xa0",
        "\x85",
        "\u3000",
        "\x1f",
        "'s",
        "'",
        "é",
        "語",
        "\U0001f600",
        "12",
        "a",
        "The",
    ]
    fragments += ["<|endoftext|>", ".", "\x00"]
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(400)
    ] + [None, "", generate_text(rng, 5000)]
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    ids_by_doc = defaultdict(list)

    for row in sorted(
        tokenize_and_chunk(
            make_df(spark, list(enumerate(texts))),
            get_tokenizer_path(name),
            capacity=16,
        ).collect()
    ):
        assert (row.start, len(row.ids)) == (
            len(ids_by_doc[row.doc_id]),
            4 * row.length,
        )
        assert row.length == 16 or (row.piece == 0 and 0 < row.length < 16)
        ids_by_doc[row.doc_id] += np.frombuffer(row.ids, "<u4").tolist()

    assert list(ids_by_doc.values()) == [
        tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        for text in texts
    ]


def test_packing_matches_sequential_best_fit_regardless_of_extra_columns(spark):
    rng = random.Random(0)
    rows = [
        (rng.choice([None, 1, n]), 0, rng.randint(1, 64), "kept", "replaced")
        for n in range(500)
    ]
    rows += rows[:9] + [
        (0, 0, invalid_length, "kept", "replaced") for invalid_length in (None, 0, 65)
    ]
    packed_rows = pack_best_fit(
        make_df(
            spark,
            rows,
            "doc_id long, piece int, length long, rank string, offset string",
        ),
        64,
    ).collect()
    assert Counter(row[:4] for row in packed_rows) == Counter(row[:4] for row in rows)
    placements = [
        (row.sequence_id, row.offset, row.length)
        for row in packed_rows
        if row.sequence_id is not None
    ]
    assert compute_contiguous_loads(placements) == compute_best_fit_loads(
        [row[2] for row in rows[:-3]], 64
    )


def test_assembles_sequences_from_chunks(spark):
    docs = [(None, "one two three"), (1, None), (1, None), (2, "a b c d e f g h i j")]
    packed_df = pack_best_fit(
        tokenize_and_chunk(make_df(spark, docs), get_tokenizer_path(), capacity=8), 8
    )
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    assert [sequences[sequence_id].lengths for sequence_id in range(3)] == [
        [8],
        [4, 3, 1],
        [1],
    ]
    for row in packed_df.collect():
        assert sequences[row.sequence_id].ids[4 * row.offset :].startswith(row.ids)


def test_handles_empty_input(spark):
    assert (
        pack_best_fit(
            tokenize_and_chunk(make_df(spark, []), get_tokenizer_path())
        ).collect()
        == []
    )
