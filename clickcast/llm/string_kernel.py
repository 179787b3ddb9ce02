"""Gap-weighted subsequence kernel (Lodhi et al.) for words and sentences.

A word's feature vector consists of its four-character subsequences, including a boundary marker at each end. The weight
of an occurrence decays with each skipped character, so ``idxiot`` is still similar to ``idiot``. The kernel of two words
is the dot product of their feature vectors, and the kernel of two sentences is the sum over all word pairs. Subsequences
that skip more than three characters are excluded, which keeps the number of features linear in the word length.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from clickcast.llm.arrays import (
    binary_array,
    parent_indices,
    batch_slices,
    concat_ranges,
    find_runs,
    segment_sums,
)
from clickcast.llm.text import (
    NOT_ALPHANUMERIC,
    SPACE,
    WHITESPACE,
    TextBuffer,
    fold,
    to_text_buffer,
    word_bounds,
)

SUBSEQUENCE_LENGTH = 4
MAX_SKIPPED = 3
DECAY = 0.6
MAX_SENTENCE_WORDS = 6
LONG_WORD_LENGTH = 32
HASH_SLOTS = 1 << 22

_GAP_PATTERNS = [
    (0, *rest)
    for rest in combinations(
        range(1, SUBSEQUENCE_LENGTH + MAX_SKIPPED), SUBSEQUENCE_LENGTH - 1
    )
]
# Odd multipliers that hash the four characters of a subsequence into a slot.
_MULTIPLIERS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D, 0x27D4EB2F], np.uint32)
_CHARACTERS_PER_BATCH = 1 << 16
_MIN_SPELLED_OUT_LETTERS = 3


class Sentences(NamedTuple):
    """Texts split into sentences, with words dictionary-encoded as indices into ``vocabulary``."""

    vocabulary: pa.Array
    words: np.ndarray
    words_per_sentence: np.ndarray
    sentences_per_text: np.ndarray


def split_sentences(texts: TextBuffer) -> Sentences:
    """Split texts into sentences at ``.``, ``!``, ``?`` and line breaks.

    Long sentences are split further so that surrounding words do not dilute an insult's score. ASCII punctuation is
    stripped from words, and three or more consecutive single letters are merged into one word, so ``i.d.i.o.t`` and
    ``i d i o t`` both normalize to ``idiot``.
    """
    folded = fold(texts, WHITESPACE)
    starts, ends = word_bounds(folded, texts.offsets)
    letters = np.frombuffer(
        folded.tobytes().translate(None, NOT_ALPHANUMERIC), np.uint8
    )
    punctuation_positions = np.flatnonzero(fold(texts, NOT_ALPHANUMERIC) != folded)
    lengths = (
        ends
        - starts
        - np.bincount(
            np.searchsorted(starts, punctuation_positions, "right") - 1,
            minlength=len(starts),
        )
    )

    text_starts = np.searchsorted(starts, texts.offsets)
    is_text_start = np.zeros(len(starts) + 1, bool)
    is_text_start[text_starts] = True
    follows_letter = np.zeros(len(starts), bool)
    follows_letter[1:] = (lengths[1:] == 1) & (lengths[:-1] == 1) & ~is_text_start[1:-1]
    run_lengths = find_runs(follows_letter)[1]
    merged_starts = np.flatnonzero(
        ~(
            follows_letter
            & np.repeat(run_lengths >= _MIN_SPELLED_OUT_LETTERS - 1, run_lengths)
        )
    )
    words = binary_array(
        letters, segment_sums(lengths, np.diff(merged_starts, append=len(starts)))
    ).dictionary_encode()

    is_boundary = is_text_start.copy()
    is_boundary[1:] |= np.isin(folded[ends - 1], list(b".!?")) | (
        texts.data[np.minimum(ends, len(folded) - 1)] == ord("\n")
    )
    sentence_lengths = np.diff(
        np.flatnonzero(is_boundary[merged_starts]), append=len(merged_starts)
    )
    sentence_starts = np.flatnonzero(
        concat_ranges(0, sentence_lengths) % MAX_SENTENCE_WORDS == 0
    )
    return Sentences(
        words.dictionary,
        words.indices.to_numpy(),
        np.diff(sentence_starts, append=len(merged_starts)),
        np.diff(np.searchsorted(merged_starts[sentence_starts], text_starts)),
    )


def concat_sentences(batches: Sequence[Sentences]) -> Sentences:
    """Concatenate one or more batches of sentences and merge their vocabularies."""
    vocabularies, words, words_per_sentence, sentences_per_text = zip(
        *batches, strict=True
    )
    merged = pa.concat_arrays(vocabularies).dictionary_encode()
    id_maps = np.split(
        merged.indices.to_numpy(), np.cumsum(list(map(len, vocabularies)))[:-1]
    )
    remapped_ids = [
        id_map[word_ids] for id_map, word_ids in zip(id_maps, words, strict=True)
    ]
    return Sentences(
        merged.dictionary,
        *map(np.concatenate, (remapped_ids, words_per_sentence, sentences_per_text)),
    )


def subsequences(
    words: pa.Array,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the word index, hash slot and weight of every subsequence occurrence, in batches."""
    for rows, characters, lengths in _padded_word_batches(words):
        word_indices = parent_indices(lengths)
        scales = _normalization_factors(lengths)
        for slots, in_bounds, weight in _occurrences(characters, lengths):
            yield rows.start + word_indices[in_bounds], slots[
                in_bounds
            ], weight * scales[word_indices[in_bounds]]


def kernel_sums(words: pa.Array, slots: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return the dot product of each word's feature vector with the sparse vector of ``slots`` and ``weights``."""
    dense_weights = np.zeros(HASH_SLOTS, np.float32)
    sums = np.zeros(len(words))
    dense_weights[slots] = weights
    for rows, characters, lengths in _padded_word_batches(words):
        position_sums = np.zeros(len(characters), np.float32)
        for occurrence_slots, in_bounds, weight in _occurrences(characters, lengths):
            position_sums += dense_weights.take(occurrence_slots) * (
                in_bounds * np.float32(weight)
            )
        sums[rows] = segment_sums(position_sums, lengths) * _normalization_factors(
            lengths
        )
    return sums


class NystroemBasis:
    """Nystroem kernel approximation that represents each string by its kernel values against a few landmark words."""

    def __init__(self, landmarks: pa.Array):
        self._count = len(landmarks)
        word_indices, slots, weights = map(
            np.concatenate, zip(*subsequences(landmarks), strict=True)
        )
        order = np.lexsort((word_indices, slots))
        starts, run_lengths = find_runs(slots[order], word_indices[order])
        self._numbers = word_indices[order[starts]]
        self._slots = slots[order[starts]]
        self._weights = segment_sums(weights[order], run_lengths)
        slot_gaps = np.diff(self._slots, prepend=-1, append=HASH_SLOTS)
        self._slot_starts = np.repeat(
            np.arange(len(slot_gaps), dtype=np.int32), slot_gaps
        )
        eigenvalues, eigenvectors = np.linalg.eigh(
            self.kernel(landmarks).astype(np.float64)
        )
        above_tolerance = eigenvalues > 1e-4 * eigenvalues[-1]
        self.whitening = eigenvectors[:, above_tolerance] / np.sqrt(
            eigenvalues[above_tolerance]
        )

    def kernel(self, words: pa.Array) -> np.ndarray:
        """Compute the word-by-landmark kernel matrix. Multiply it by ``whitening`` to get the word features."""
        matrix = np.zeros(len(words) * self._count, np.float32)
        for word_indices, slots, weights in subsequences(words):
            starts = self._slot_starts[slots]
            counts = self._slot_starts[slots + 1] - starts
            matches = concat_ranges(starts, counts)
            flat_indices = (
                np.repeat(word_indices.astype(np.int64), counts) * self._count
                + self._numbers[matches]
            )
            np.add.at(
                matrix,
                flat_indices,
                (np.repeat(weights, counts) * self._weights[matches]).astype(
                    np.float32
                ),
            )
        return matrix.reshape(len(words), self._count)

    def combine(self, coefficients: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Convert linear coefficients to slots and weights, so ``kernel_sums`` can score words without landmarks."""
        starts, lengths = find_runs(self._slots)
        return self._slots[starts], segment_sums(
            (self.whitening @ coefficients)[self._numbers] * self._weights, lengths
        )


def _padded_word_batches(
    words: pa.Array,
) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Pad words with a space on each side and yield batches of (row slice, lowercase code points, padded lengths)."""
    data, offsets = to_text_buffer(words)
    for rows in batch_slices(np.diff(offsets) + 2, _CHARACTERS_PER_BATCH):
        bounds = offsets[rows.start : rows.stop + 1]
        padded = np.insert(
            data[bounds[0] : bounds[-1]], np.repeat(bounds - bounds[0], 2)[1:-1], SPACE
        )
        characters = np.frombuffer(
            padded.tobytes().decode(errors="replace").lower().encode("utf-32-le"), "<u4"
        )
        spaces = np.flatnonzero(characters == SPACE)
        yield rows, characters, spaces[1::2] - spaces[::2] + 1


def _occurrences(
    characters: np.ndarray, lengths: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
    """For each gap pattern, yield the hash slot at every start position, a within-word mask and the decay weight."""
    char_hashes = (
        np.append(characters, np.zeros(SUBSEQUENCE_LENGTH + MAX_SKIPPED, np.uint32))
        * _MULTIPLIERS[0]
    )
    char_hashes ^= char_hashes >> np.uint32(15)
    terms = [char_hashes * multiplier for multiplier in _MULTIPLIERS]
    remaining = np.repeat(lengths, lengths) - concat_ranges(0, lengths)
    in_bounds = {
        last: remaining > last
        for last in range(SUBSEQUENCE_LENGTH - 1, SUBSEQUENCE_LENGTH + MAX_SKIPPED)
    }
    for pattern in _GAP_PATTERNS:
        slots = terms[0][: len(characters)].copy()
        for term, offset in zip(terms[1:], pattern[1:], strict=True):
            slots += term[offset : offset + len(characters)]
        slots >>= np.uint32(33 - HASH_SLOTS.bit_length())
        yield slots, in_bounds[pattern[-1]], DECAY ** (
            pattern[-1] + 1 - SUBSEQUENCE_LENGTH
        )


def _normalization_factors(lengths: np.ndarray) -> np.ndarray:
    """Return scale factors that give a word without repeated subsequences a self-similarity of 1.

    Very long words are scaled down further; otherwise a long run of one letter would dominate the kernel.
    """
    squared_norms = sum(
        np.maximum(lengths - last, 0) * DECAY ** (2 * (last + 1 - SUBSEQUENCE_LENGTH))
        for *_, last in _GAP_PATTERNS
    )
    return np.minimum(LONG_WORD_LENGTH / lengths, 1) / np.sqrt(
        np.maximum(squared_norms, 1)
    )
