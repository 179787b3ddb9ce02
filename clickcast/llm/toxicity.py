"""Toxicity scoring with a support vector machine (SVM) and a sentence-level subsequence kernel.

Labels apply to whole texts, which makes this a multiple-instance learning problem: every sentence of a clean text is
clean, and a toxic text has at least one toxic sentence. Each training round labels the highest-scoring sentences of
toxic texts as toxic, selects landmarks from the most discriminative words, and fits the SVM on the sentences' Nystroem
features. Logistic calibration then maps the count, rate and margins of a text's toxic sentences to a probability.

Training uses a bounded sample of the labelled rows. Scoring processes every sentence of every text without a shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, xxhash64

from clickcast.distributed.frames import create_df_from_arrow
from clickcast.llm.arrays import (
    lengths_to_offsets,
    parent_indices,
    batch_slices,
    concat_ranges,
    find_runs,
    segment_sums,
)
from clickcast.llm.fitting import fit_logistic, fit_svm, sigmoid
from clickcast.llm.frames import column, row_bytes, text_or_empty
from clickcast.llm.string_kernel import (
    LONG_WORD_LENGTH,
    HASH_SLOTS,
    NystroemBasis,
    Sentences,
    concat_sentences,
    kernel_sums,
    split_sentences,
    subsequences,
)
from clickcast.llm.text import TextBuffer, iter_text_batches, to_text_buffer

SAMPLE_ROWS = 4000
SAMPLE_BYTES = 12 << 20
NUM_LANDMARKS = 768

_TRAINING_ROUNDS = 3
_TRAINING_SENTENCES = 2000
_AUGMENT_ONE_IN = 2
_INITIAL_SCORE_HEADROOM = 1.5
_LABEL_NOISE_FRACTION = 0.15
_CLEAN_MARGIN_QUANTILE = 0.999
_SVM_RIDGE = 1.5
_CALIBRATION_RIDGE = 0.3
_EVIDENCE_COLUMNS = 4
_BYTES_PER_BATCH = 8 << 20
_SAMPLE_BYTES_PER_BATCH = 1 << 20
_WORDS_PER_BATCH = 1 << 11


@dataclass(frozen=True)
class ToxicityModel:
    """The SVM's subsequence ``weights`` and ``bias``, plus ``calibration`` coefficients for text-level features.

    ``false_alarms`` is the per-word false positive rate on clean text. The expected number of false positives is
    subtracted from each text's insult count.
    """

    slots: np.ndarray
    weights: np.ndarray
    bias: float
    calibration: np.ndarray
    false_alarms: float = 0.0

    def score(self, text: Column) -> Column:
        """Return the probability that the full text is toxic. Null is scored as empty text, which has no evidence."""

        def probabilities(texts: pa.Array) -> pa.Array:
            return pa.array(self.probabilities(texts))

        return arrow_udf(probabilities, "double")(text)

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        evidence = [np.empty((0, _EVIDENCE_COLUMNS))]
        for _, batch in iter_text_batches(to_text_buffer(texts), _BYTES_PER_BATCH):
            sentences = split_sentences(batch)
            word_scores = kernel_sums(sentences.vocabulary, self.slots, self.weights)
            evidence.append(
                _compute_evidence(
                    sentences,
                    _sentence_margins(sentences, word_scores, self.bias),
                    self.false_alarms,
                )
            )
        return sigmoid(
            np.concatenate(evidence) @ self.calibration[:-1] + self.calibration[-1]
        )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    sample_rows: int = SAMPLE_ROWS,
    sample_bytes: int = SAMPLE_BYTES,
    num_landmarks: int = NUM_LANDMARKS,
) -> ToxicityModel:
    """Fit the model on documents whose id has a ``toxic`` value of 0 or 1 in ``labels``.

    Whole texts are sampled by hash, up to ``sample_rows`` rows and ``sample_bytes`` bytes in total, with half of each
    limit per class. Calibration corrects for the true class proportions. Null ids and other label values are ignored,
    an id with both labels is toxic, and duplicate rows count once. Unless both classes contain words, every text gets
    the smoothed fraction of toxic labels, which is below 0.5 if there are none.
    """
    doc_labels = (
        labels.select(
            column(id_col).alias("id"), col("toxic").cast("int").alias("toxic")
        )
        .filter("id IS NOT NULL AND toxic IN (0, 1)")
        .groupBy("id")
        .agg(F.max("toxic").alias("toxic"))
        .join(docs.select(column(id_col).alias("id")).distinct(), "id")
    )
    totals = dict(doc_labels.groupBy("toxic").count().collect())
    sampled_labels = _limit_per_class(
        doc_labels.withColumn("draw", xxhash64("id")), sample_rows // 2
    ).drop("draw")
    texts = docs.select(
        column(id_col).alias("id"), text_or_empty(text_col).alias("text")
    )
    texts = texts.join(
        broadcast(create_df_from_arrow(docs.sparkSession, sampled_labels.toArrow())),
        "id",
    )
    texts = texts.withColumn("draw", xxhash64("id", "text"))

    sizes = texts.select(
        "draw", "toxic", row_bytes(col("text")).alias("size")
    ).distinct()
    remaining_bytes = [sample_bytes // 2] * 2
    sample_keys = []
    for sample_key, toxic, size in sorted(
        _limit_per_class(sizes, sample_rows // 2).collect()
    ):
        if size <= remaining_bytes[toxic]:
            remaining_bytes[toxic] -= size
            sample_keys.append(sample_key)
    sample_keys = create_df_from_arrow(
        docs.sparkSession, pa.table({"draw": pa.array(sample_keys, pa.int64())})
    )
    sample = (
        texts.join(broadcast(sample_keys), "draw")
        .drop("id")
        .distinct()
        .toArrow()
        .sort_by("draw")
    )
    return fit_on_texts(
        sample["text"],
        sample["toxic"].to_numpy(),
        (totals.get(0, 0), totals.get(1, 0)),
        num_landmarks,
    )


def fit_on_texts(
    texts: pa.Array,
    labels: np.ndarray,
    class_totals: tuple[int, int],
    num_landmarks: int = NUM_LANDMARKS,
) -> ToxicityModel:
    """Fit the model on an in-memory sample. ``class_totals`` holds the clean and toxic counts before sampling."""
    sentences = _split_sample_sentences(to_text_buffer(texts))
    in_toxic_text = np.repeat(labels == 1, sentences.sentences_per_text)
    initial_scores = _initial_word_scores(sentences, labels)
    if in_toxic_text.all() or not in_toxic_text.any() or not initial_scores.any():
        prior = np.log((class_totals[1] + 0.5) / (class_totals[0] + 1))
        return ToxicityModel(
            np.empty(0, np.int64),
            np.empty(0),
            -1.0,
            np.append(np.zeros(_EVIDENCE_COLUMNS), prior),
        )

    rng = np.random.default_rng(0)
    word_scores = initial_scores
    margins = np.maximum.reduceat(
        word_scores[sentences.words],
        lengths_to_offsets(sentences.words_per_sentence)[:-1],
    )
    # Label leakage inflates the initial scores of toxic texts, so require them to be well above the clean scores.
    margins -= _INITIAL_SCORE_HEADROOM * np.quantile(
        margins[~in_toxic_text], _CLEAN_MARGIN_QUANTILE
    )
    hard_negatives = np.empty(0, np.int64)
    for _ in range(_TRAINING_ROUNDS):
        toxic = _select_toxic_sentences(sentences, margins, in_toxic_text)
        toxic = rng.permutation(toxic)[:_TRAINING_SENTENCES]
        clean = np.flatnonzero(~in_toxic_text)
        hard_negatives = np.union1d(
            hard_negatives,
            clean[
                np.argsort(-margins[clean])[: _TRAINING_SENTENCES // _TRAINING_ROUNDS]
            ],
        )
        clean = np.union1d(
            hard_negatives, rng.permutation(clean)[: _TRAINING_SENTENCES // 2]
        )

        toxic_words, clean_words = (
            _top_scoring_words(sentences, word_scores, indices)
            for indices in (toxic, hard_negatives)
        )
        basis = NystroemBasis(
            _choose_landmarks(
                sentences.vocabulary,
                word_scores,
                toxic_words,
                clean_words,
                num_landmarks,
            )
        )
        kernels = _sentence_kernels(
            sentences, np.concatenate([clean, toxic, toxic[::_AUGMENT_ONE_IN]]), basis
        )
        original_words = sentences.vocabulary.take(toxic_words[::_AUGMENT_ONE_IN])
        kernels[-len(original_words) :] += basis.kernel(
            _insert_random_letters(original_words, rng)
        ) - basis.kernel(original_words)
        is_toxic = np.arange(len(kernels)) >= len(clean)
        *coefficients, bias = fit_svm(
            kernels @ basis.whitening, is_toxic, np.ones(len(kernels)), _SVM_RIDGE
        )
        slots, weights = basis.combine(np.array(coefficients))
        word_scores = kernel_sums(sentences.vocabulary, slots, weights)
        margins = _sentence_margins(sentences, word_scores, bias)

    class_weights = (
        np.array(class_totals) / sum(class_totals) * len(labels) / np.bincount(labels)
    )
    false_positive_rate = (
        _estimate_insult_counts(margins[~in_toxic_text]).sum() + 1
    ) / sentences.words_per_sentence[~in_toxic_text].sum()
    calibration = _calibrate(
        _compute_evidence(sentences, margins, false_positive_rate),
        labels,
        class_weights[labels],
    )
    return ToxicityModel(
        slots,
        weights.astype(np.float32),
        float(bias),
        calibration,
        float(false_positive_rate),
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text_col: str = "text"
) -> DataFrame:
    """Add or replace the ``score`` and ``predicted`` (1 if the score is at least 0.5) columns.

    A score depends only on the row's full text, so duplicate texts get the same score. Null text is treated as empty.
    """
    scored = docs.withColumn("score", model.score(text_or_empty(text_col)))
    return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, text_col: str = "text"
) -> DataFrame:
    """Return the rows that score below 0.5, unchanged."""
    return docs.filter(model.score(text_or_empty(text_col)) < 0.5)


def _limit_per_class(df: DataFrame, max_rows: int) -> DataFrame:
    clean, toxic = (
        df.filter(col("toxic") == label).orderBy("draw").limit(max_rows)
        for label in (0, 1)
    )
    return clean.union(toxic)


def _split_sample_sentences(texts: TextBuffer) -> Sentences:
    """Split the sample into sentences in batches, since splitting needs many times the input size in memory."""
    batches = [
        batch for _, batch in iter_text_batches(texts, _SAMPLE_BYTES_PER_BATCH)
    ] or [texts]
    return concat_sentences(list(map(split_sentences, batches)))


def _sentence_margins(
    sentences: Sentences, word_scores: np.ndarray, bias: float
) -> np.ndarray:
    return (
        segment_sums(word_scores[sentences.words], sentences.words_per_sentence) + bias
    )


def _estimate_insult_counts(margins: np.ndarray) -> np.ndarray:
    """Estimate the number of insults per sentence. A single insult raises the margin from about -1 to about 1."""
    return np.clip(margins, 0, 1) * (margins + 1) / 2


def _compute_evidence(
    sentences: Sentences, margins: np.ndarray, false_positive_rate: float
) -> np.ndarray:
    """Compute per-text features: excess insult count (capped at 2, and log-scaled), negative log length, max margin."""
    sentence_counts = sentences.sentences_per_text
    word_counts = segment_sums(sentences.words_per_sentence, sentence_counts)
    excess_insults = np.maximum(
        segment_sums(_estimate_insult_counts(margins), sentence_counts)
        - false_positive_rate * word_counts,
        0,
    )
    max_margins = np.full(len(sentence_counts), -1.0)
    np.maximum.at(max_margins, parent_indices(sentence_counts), np.minimum(margins, 1))
    return np.column_stack(
        [
            np.minimum(excess_insults, 2),
            np.log(excess_insults + 0.1),
            -np.log(word_counts + 50),
            max_margins,
        ]
    )


def _document_frequencies_by_class(
    sentences: Sentences, labels: np.ndarray
) -> np.ndarray:
    """Return each word's document frequency in clean texts (row 0) and toxic texts (row 1)."""
    lengths = segment_sums(sentences.words_per_sentence, sentences.sentences_per_text)
    counts = np.zeros((2, len(sentences.vocabulary)), np.int32)
    for label, start, length in zip(
        labels, lengths_to_offsets(lengths)[:-1], lengths, strict=True
    ):
        counts[label, np.unique(sentences.words[start : start + length])] += 1
    return counts


def _initial_word_scores(sentences: Sentences, labels: np.ndarray) -> np.ndarray:
    """Score each word by how strongly its subsequences are associated with toxic texts."""
    doc_freqs = _document_frequencies_by_class(sentences, labels)
    clean, toxic = np.zeros((2, HASH_SLOTS), np.float32)
    for words, slots, weights in subsequences(sentences.vocabulary):
        np.add.at(clean, slots, (weights * doc_freqs[0][words]).astype(np.float32))
        np.add.at(toxic, slots, (weights * doc_freqs[1][words]).astype(np.float32))
    slots = np.flatnonzero(toxic)
    odds = (doc_freqs[1].sum() + 1) / (doc_freqs[0].sum() + 1)
    log_ratios = np.log(np.maximum(toxic[slots], 1) / (odds * clean[slots] + 1))
    return kernel_sums(sentences.vocabulary, slots, np.maximum(log_ratios, 0) ** 2)


def _select_toxic_sentences(
    sentences: Sentences, margins: np.ndarray, in_toxic_text: np.ndarray
) -> np.ndarray:
    """Select each toxic text's top sentence, plus any with a positive margin above nearly all clean sentences.

    To tolerate label noise, the top sentences with the lowest margins are not selected automatically.
    """
    text_indices = parent_indices(sentences.sentences_per_text)
    max_margins = np.full(len(sentences.sentences_per_text), -np.inf)
    np.maximum.at(max_margins, text_indices, margins)
    is_top_sentence = in_toxic_text & (margins == max_margins[text_indices])
    above_noise_threshold = margins >= np.quantile(
        margins[is_top_sentence], _LABEL_NOISE_FRACTION
    )
    above_clean_threshold = margins > max(
        np.quantile(margins[~in_toxic_text], _CLEAN_MARGIN_QUANTILE), 0
    )
    return np.flatnonzero(
        (is_top_sentence & above_noise_threshold)
        | (in_toxic_text & above_clean_threshold)
    )


def _top_scoring_words(
    sentences: Sentences, word_scores: np.ndarray, indices: np.ndarray
) -> np.ndarray:
    """Return the highest-scoring word of each sentence in ``indices``."""
    lengths = sentences.words_per_sentence[indices]
    words = sentences.words[
        concat_ranges(
            lengths_to_offsets(sentences.words_per_sentence)[indices], lengths
        )
    ]
    return words[
        np.lexsort((-word_scores[words], parent_indices(lengths)))[
            lengths_to_offsets(lengths)[:-1]
        ]
    ]


def _choose_landmarks(
    vocabulary: pa.Array,
    word_scores: np.ndarray,
    toxic_words: np.ndarray,
    clean_words: np.ndarray,
    num_landmarks: int,
) -> pa.Array:
    """Select the most frequent top-scoring words of toxic sentences, followed by those of hard negatives."""

    def rank_by_frequency(words: np.ndarray) -> np.ndarray:
        distinct, counts = np.unique(words, return_counts=True)
        return distinct[np.lexsort((-word_scores[distinct], -counts))]

    toxic_words = rank_by_frequency(toxic_words)[: max(num_landmarks // 2, 1)]
    landmark_ids = np.append(
        toxic_words, rank_by_frequency(clean_words[~np.isin(clean_words, toxic_words)])
    )[:num_landmarks]
    return pc.binary_slice(vocabulary.take(landmark_ids), 0, 2 * LONG_WORD_LENGTH)


def _insert_random_letters(words: pa.Array, rng: np.random.Generator) -> pa.Array:
    """Insert a random letter into each word as data augmentation, so obfuscated insults must also clear the margin."""

    def obfuscate(word: str) -> str:
        position = rng.integers(1, max(len(word), 2))
        return (
            word[:position]
            + chr(rng.integers(ord("a"), ord("z") + 1))
            + word[position:]
        )

    return pa.array(
        [obfuscate(word.decode(errors="replace")) for word in words.to_pylist()],
        pa.string(),
    )


def _calibrate(
    evidence: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Fit a logistic regression with non-negative coefficients, so that length alone never flags a text as toxic."""
    while True:
        calibration = fit_logistic(evidence, labels, weights, _CALIBRATION_RIDGE)
        if calibration[:-1].min() >= 0:
            return calibration
        evidence = evidence * (
            np.arange(_EVIDENCE_COLUMNS) != calibration[:-1].argmin()
        )


def _sentence_kernels(
    sentences: Sentences, indices: np.ndarray, basis: NystroemBasis
) -> np.ndarray:
    starts = lengths_to_offsets(sentences.words_per_sentence)[indices]
    lengths = sentences.words_per_sentence[indices]
    kernels = np.empty((len(indices), len(basis.whitening)), np.float32)
    for batch in batch_slices(lengths, _WORDS_PER_BATCH):
        words = sentences.vocabulary.take(
            sentences.words[concat_ranges(starts[batch], lengths[batch])]
        )
        kernels[batch] = np.add.reduceat(
            basis.kernel(words), lengths_to_offsets(lengths[batch])[:-1]
        )
    return kernels
