"""A hierarchical Pitman-Yor bigram language model, following Teh.

In the Chinese restaurant representation, each context word has a restaurant whose dishes are the words that follow it.
Each table adds a customer to a parent restaurant shared by all contexts, whose base distribution is uniform over the
vocabulary plus one unknown word. Seating arrangements are drawn by Gibbs sampling (see ``seating``), and predictions
are averaged over the final samples.

The model grows with the corpus, so it stays in shared storage, partitioned into buckets of words and of bigrams (also
called *cells*). Bigrams are hash-partitioned on both words, which spreads a frequent context over all buckets. In each
sweep, the bigram buckets resample their table counts and send them to the word buckets, which resample the parent
restaurant and return updated weights. A bigram that occurs once always has one table, so the sweeps skip it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, pmod, struct, xxhash64
from pyspark.sql.types import StructType

from clickcast.distributed.frames import union_all
from clickcast.distributed.workspace import ScratchDir
from clickcast.llm.arrays import search_sorted, mix64, find_runs, segment_sums
from clickcast.llm.frames import (
    column,
    columns_except,
    row_bytes,
    settle,
    text_or_empty,
)
from clickcast.llm.parcels import (
    MESSAGE_SCHEMA,
    TEXT_BYTES_PER_BUCKET,
    bucket_count,
    hash_to_bucket,
    apply_per_bucket,
    filter_by_topic,
    pack_messages,
    message_order,
    unpack_messages,
    make_records,
)
from clickcast.llm.seating import sample_new_table_weights, sample_table_counts
from clickcast.llm.text import (
    TextBuffer,
    iter_text_batches,
    to_text_buffer,
    word_hashes,
)

_SCORES_SCHEMA = "n_tokens long, n_known long, unigram_score double, score double"
_MESSAGES_AND_TOTALS_SCHEMA = (
    f"{MESSAGE_SCHEMA}, total_a long, total_b long, total_c double"
)

# End-of-text token. It also serves as the context of the next text's first word.
_END_TOKEN_HASH = np.uint64(0x5851F42D4C957F2D)
_UNKNOWN_ID = 0
_ID_BITS = np.uint64(32)

# Each sweep sends two messages per pair of buckets, so very small buckets are not worth the overhead.
_MIN_BUCKET_BYTES = 1 << 20

_KEY_COUNT_DTYPE = np.dtype([("key", "<u8"), ("count", "<i8")])
_TABLE_COUNTS_DTYPE = np.dtype(
    [("word", "<u4"), ("as_context", "<i8"), ("as_dish", "<i8")]
)
_WEIGHTS_DTYPE = np.dtype([("openness", "<f4"), ("mass", "<f4")])
_WORD_SEATING_DTYPE = np.dtype(
    [("as_context", "<i8"), ("as_dish", "<i8"), ("in_parent", "<i8")]
)
_BIGRAM_SEATING_DTYPE = np.dtype([("customers", "<f4"), ("tables", "<f4")])


@dataclass(frozen=True)
class PitmanYorPrior:
    """Discount and strength hyperparameters for the context restaurants and their shared parent."""

    discount: float = 0.85
    strength: float = 5.0
    parent_discount: float = 0.7
    parent_strength: float = 10.0

    def __post_init__(self):
        discounts = (self.discount, self.parent_discount)
        strengths = (self.strength, self.parent_strength)
        if min(*discounts, *strengths) <= 0 or max(discounts) >= 1:
            raise ValueError(
                "discounts must lie between 0 and 1, and strengths must be positive"
            )


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model: the stored buckets, the parent's customer and table totals per sample, and the corpus size."""

    words: DataFrame
    cells: DataFrame
    buckets: int
    prior: PitmanYorPrior
    parent_totals: tuple[tuple[int, int], ...]
    train_tokens: int
    vocabulary_size: int


def fit_language_model(
    docs: DataFrame,
    prior: PitmanYorPrior = PitmanYorPrior(),
    burn_in: int = 3,
    samples: int = 3,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    buckets: int | None = None,
) -> LanguageModel:
    """Fit the model on every token in ``docs``, keeping ``samples`` Gibbs samples after ``burn_in`` sweeps.

    Text is split on ASCII whitespace, A-Z is lowercased, and an end token is appended. Null text is treated as empty
    and yields only the end token. Duplicate rows are counted each time, ids are used only for partitioning, and empty
    input gives an empty vocabulary. The result is deterministic for the same rows, seed and number of buckets.
    """
    if samples < 1 or burn_in < 0:
        raise ValueError("at least one seating must be sampled")
    spark = docs.sparkSession
    text = text_or_empty(text_col)
    buckets = buckets or _bucket_count(docs, text_col)
    word_counts = docs.select(text.alias("text")).mapInArrow(
        partial(_count_words, buckets), MESSAGE_SCHEMA
    )
    vocabulary, (train_tokens, vocabulary_size, _) = _split_totals(
        settle(
            apply_per_bucket(
                _rank_words, buckets, word_counts, schema=_MESSAGES_AND_TOTALS_SCHEMA
            ),
            "vocabulary",
        )
    )
    texts = _assign_buckets(
        docs.select(column(id_col), column(text_col)), id_col, text_col, buckets
    )
    encoder = _WordEncoder(text_col, buckets)
    ids = apply_per_bucket(
        encoder.answer_ids,
        buckets,
        vocabulary,
        apply_per_bucket(encoder.ask_words, buckets, texts),
    )
    bigrams = settle(
        apply_per_bucket(
            _aggregate_bigrams,
            buckets,
            apply_per_bucket(encoder.tally_cells, buckets, texts, ids),
        ),
        "cells",
    )

    with ScratchDir(spark, "sweeps") as scratch:
        state, seating_samples, parent_totals, parent_tables, parent_mass = (
            None,
            [],
            [],
            vocabulary_size,
            1.0,
        )
        for iteration in range(burn_in + samples + 1):
            sweep = _GibbsSweep(
                prior,
                buckets,
                vocabulary_size,
                seed,
                iteration,
                parent_tables,
                parent_mass,
            )
            if state is None:
                messages = apply_per_bucket(sweep.seat_first, buckets, bigrams)
            else:
                messages = apply_per_bucket(
                    sweep.reseat_cells,
                    buckets,
                    _filter_topics(bigrams, "repeated"),
                    _filter_topics(state, "weights"),
                )
                messages = messages.union(_filter_topics(state, "first tables"))
            resampled = apply_per_bucket(
                sweep.reseat_parent,
                buckets,
                messages,
                schema=_MESSAGES_AND_TOTALS_SCHEMA,
            )
            state, (parent_customers, parent_tables, parent_mass) = _split_totals(
                settle(resampled, "sweep", scratch)
            )
            if iteration > burn_in:
                seating_samples.append(
                    _filter_topics(state, "word seating", "cell seating")
                )
                parent_totals.append((parent_customers, parent_tables))
        seatings = settle(union_all(seating_samples), "seatings")
    words = vocabulary.union(_filter_topics(seatings, "word seating"))
    bigrams = bigrams.union(_filter_topics(seatings, "cell seating"))
    return LanguageModel(
        words,
        bigrams,
        buckets,
        prior,
        tuple(parent_totals),
        train_tokens,
        vocabulary_size,
    )


def score_texts(
    docs: DataFrame,
    model: LanguageModel,
    id_col: str = "doc_id",
    text_col: str = "text",
    buckets: int | None = None,
) -> DataFrame:
    """Add ``score``, the log10 probability of the full text under the model, and per-token ``perplexity``.

    Also adds ``n_tokens``, ``n_known`` (tokens seen in training) and ``unigram_score``, a unigram baseline with add-0.5
    smoothing. Existing columns with these names are replaced; all others are preserved. Null text is treated as empty.
    Each row is scored independently, even if its id is null or duplicated, and empty input returns no rows.
    """
    buckets = buckets or _bucket_count(docs, text_col)
    score_schema = StructType.fromDDL(_SCORES_SCHEMA)
    texts = _assign_buckets(
        docs.select(*columns_except(docs, [*score_schema.names, "perplexity"])),
        id_col,
        text_col,
        buckets,
    )
    scorer = _Scorer(
        text_col,
        model.buckets,
        model.prior,
        model.parent_totals,
        model.train_tokens,
        model.vocabulary_size,
    )
    word_requests = apply_per_bucket(scorer.ask_words, buckets, texts)
    ids = apply_per_bucket(scorer.answer_ids, model.buckets, model.words, word_requests)
    bigram_requests = apply_per_bucket(scorer.ask_cells, buckets, texts, ids)
    responses = apply_per_bucket(
        scorer.answer_words, model.buckets, model.words, word_requests
    ).union(
        apply_per_bucket(
            scorer.answer_cells, model.buckets, model.cells, bigram_requests
        )
    )
    scored = apply_per_bucket(
        scorer.score,
        buckets,
        texts,
        responses,
        StructType([texts.schema["row"], *score_schema]),
    )
    return scored.select(
        "row.*", *score_schema.names, expr("pow(10, -score / n_tokens) AS perplexity")
    )


def _bucket_count(docs: DataFrame, text_col: str) -> int:
    text_bytes = docs.agg(F.sum(row_bytes(text_or_empty(text_col)))).first()[0]
    return bucket_count(docs.sparkSession, text_bytes, _MIN_BUCKET_BYTES)


def _assign_buckets(
    docs: DataFrame, id_col: str, text_col: str, buckets: int
) -> DataFrame:
    return docs.select(
        pmod(xxhash64(column(id_col), column(text_col)), lit(buckets))
        .cast("int")
        .alias("bucket"),
        struct(*map(column, docs.columns)).alias("row"),
    )


def _filter_topics(parcels: DataFrame, *topics: str) -> DataFrame:
    return parcels.filter(col("topic").isin(*topics))


def _split_totals(df: DataFrame) -> tuple[DataFrame, list]:
    """Split the output of ``_append_totals`` into the messages and the totals summed across buckets."""
    total_cols = ("total_a", "total_b", "total_c")
    sums = df.agg(*map(F.sum, total_cols)).first()
    return df.filter("topic IS NOT NULL").drop(*total_cols), [
        value or 0 for value in sums
    ]


def _append_totals(
    parcels: list[pa.Table], total_a: int, total_b: int, total_c: float = 0.0
) -> pa.Table:
    totals = pa.table(
        {
            "total_a": [int(total_a)],
            "total_b": [int(total_b)],
            "total_c": [float(total_c)],
        }
    )
    return pa.concat_tables([*parcels, totals], promote_options="default")


def _tokens(texts: TextBuffer) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct token hashes, each token's index into them, and the token count per text."""
    hashes, lengths = word_hashes(texts)
    encoded = pa.array(
        np.insert(hashes, np.cumsum(lengths), _END_TOKEN_HASH)
    ).dictionary_encode()
    unique_hashes, inverse = np.unique(
        encoded.dictionary.to_numpy(), return_inverse=True
    )
    return (
        unique_hashes,
        inverse.astype(np.int32)[encoded.indices.to_numpy()],
        lengths + 1,
    )


def _bigram_keys(ids: np.ndarray) -> np.ndarray:
    """Pack each (previous id, current id) pair into a key. The first token uses the final end token as its context."""
    keys = np.roll(ids, 1).astype(np.uint64)
    keys <<= _ID_BITS
    keys |= ids
    return keys


def _sum_counts(parcels: pa.Table) -> np.ndarray:
    records = unpack_messages(parcels, _KEY_COUNT_DTYPE)[0]
    records = records.take(np.argsort(np.ascontiguousarray(records["key"])))
    starts, lengths = find_runs(records["key"])
    return make_records(
        _KEY_COUNT_DTYPE,
        key=records["key"][starts],
        count=segment_sums(records["count"], lengths),
    )


def _count_words(
    buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for _, texts in iter_text_batches(
            to_text_buffer(batch["text"]), TEXT_BYTES_PER_BUCKET
        ):
            words, word_idx, _ = _tokens(texts)
            word_counts = make_records(
                _KEY_COUNT_DTYPE, key=words, count=np.bincount(word_idx)
            )
            yield from pack_messages(
                word_counts, hash_to_bucket(words, buckets)
            ).to_batches()


def _rank_words(bucket: int, parcels: pa.Table) -> pa.Table:
    """Sort a bucket's words by descending frequency, so common words get small ids that compress well."""
    words = _sum_counts(parcels)
    words = words.take(np.argsort(-words["count"], kind="stable"))
    return _append_totals(
        [pack_messages(words, bucket, topic="vocabulary")],
        words["count"].sum(),
        len(words),
    )


def _aggregate_bigrams(bucket: int, parcels: pa.Table) -> pa.Table:
    bigrams = _sum_counts(parcels)
    singletons = bigrams["key"][bigrams["count"] == 1]
    repeated = bigrams.compress(bigrams["count"] > 1)
    return pa.concat_tables(
        [
            pack_messages(singletons, bucket, topic="single"),
            pack_messages(repeated, bucket, topic="repeated"),
        ]
    )


@dataclass(frozen=True)
class _WordEncoder:
    """Per-bucket steps that encode texts as word ids. Each id encodes the word's bucket and its rank within it."""

    text_col: str
    model_buckets: int

    def ask_words(self, bucket: int, texts: pa.Table) -> pa.Table:
        words = self._tokens(texts)[0]
        return pack_messages(words, hash_to_bucket(words, self.model_buckets), bucket)

    def answer_ids(self, bucket: int, words: pa.Table, requests: pa.Table) -> pa.Table:
        _, ids, senders = self._look_up(bucket, words, requests)
        return pack_messages(ids, senders, bucket, "ids")

    def tally_cells(self, bucket: int, texts: pa.Table, ids: pa.Table) -> pa.Table:
        keys, counts = self._distinct_cells(texts, ids)
        return pack_messages(
            make_records(_KEY_COUNT_DTYPE, key=keys, count=counts),
            hash_to_bucket(mix64(keys), self.model_buckets),
        )

    def _tokens(self, texts: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        return _tokens(
            to_text_buffer(texts["row"].combine_chunks().field(self.text_col))
        )

    def _look_up(
        self, bucket: int, words: pa.Table, requests: pa.Table
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each requested word's 1-based rank (0 if unknown), its id, and the requesting bucket."""
        vocabulary, (hashes, senders) = unpack_messages(
            words, _KEY_COUNT_DTYPE, "vocabulary"
        )[0]["key"], unpack_messages(requests, np.uint64)
        if (len(vocabulary) + 1) * self.model_buckets > 1 << int(_ID_BITS):
            raise OverflowError("the vocabulary has outgrown 32-bit word ids")
        order = np.argsort(vocabulary)
        positions, is_known = search_sorted(vocabulary[order], hashes)
        ranks = np.zeros(len(hashes), np.int64)
        ranks[is_known] = order[positions[is_known]] + 1
        return (
            ranks,
            np.where(is_known, ranks * self.model_buckets + bucket, _UNKNOWN_ID).astype(
                np.uint32
            ),
            senders,
        )

    def _distinct_cells(
        self, texts: pa.Table, ids: pa.Table
    ) -> tuple[np.ndarray, np.ndarray]:
        keys = _bigram_keys(
            unpack_messages(ids, np.uint32, "ids")[0][self._tokens(texts)[1]]
        )
        keys.sort()
        starts, counts = find_runs(keys)
        return keys[starts], counts


@dataclass(frozen=True)
class _GibbsSweep:
    """One Gibbs sweep. Each bigram's first table is sent once; only its extra tables are sent on every sweep."""

    prior: PitmanYorPrior
    buckets: int
    vocabulary_size: int
    seed: int
    number: int
    parent_tables: int
    parent_mass: float

    def seat_first(self, bucket: int, bigrams: pa.Table) -> pa.Table:
        """Initialize the table counts from the power law they follow under the prior."""
        repeated = unpack_messages(bigrams, _KEY_COUNT_DTYPE, "repeated")[0]
        keys = np.append(
            unpack_messages(bigrams, np.uint64, "single")[0], repeated["key"]
        )
        extra_tables = np.round(repeated["count"] ** self.prior.discount) - 1
        return pa.concat_tables(
            [
                self._report(
                    bucket,
                    *_unpack_bigram_keys(keys),
                    np.ones(len(keys)),
                    "first tables",
                ),
                self._report(
                    bucket,
                    *_unpack_bigram_keys(repeated["key"]),
                    extra_tables,
                    "further tables",
                ),
            ]
        )

    def reseat_cells(
        self, bucket: int, bigrams: pa.Table, responses: pa.Table
    ) -> pa.Table:
        repeated = unpack_messages(bigrams, _KEY_COUNT_DTYPE, "repeated")[0]
        words, contexts, dishes = _unpack_bigram_keys(repeated["key"])
        weights = np.empty(len(words), _WEIGHTS_DTYPE)
        weights[message_order(words % self.buckets)] = unpack_messages(
            responses, _WEIGHTS_DTYPE, "weights"
        )[0]
        dish_weights = (
            weights["openness"][contexts].astype(np.float64)
            * weights["mass"][dishes]
            / self.parent_mass
        )
        extra_tables = (
            sample_table_counts(
                repeated["count"],
                dish_weights,
                self.prior.discount,
                self._random(1, bucket),
            )
            - 1
        )
        messages = self._report(
            bucket, words, contexts, dishes, extra_tables, "further tables"
        )
        return pa.concat_tables(
            [messages, pack_messages(extra_tables, bucket, self.number, "cell seating")]
        )

    def reseat_parent(self, bucket: int, messages: pa.Table) -> pa.Table:
        """Resample each word's parent table count, then sample its parent mass and its new-table weight as a context."""
        prior, rng = self.prior, self._random(2, bucket)
        first_tables = self._add_reports(
            bucket, unpack_messages(messages, _TABLE_COUNTS_DTYPE, "first tables")[0], 0
        )
        partial_counts, senders = unpack_messages(
            messages, _TABLE_COUNTS_DTYPE, "further tables"
        )
        extra_tables = self._add_reports(bucket, partial_counts, len(first_tables))
        as_context, as_dish = (
            first_tables[role] + extra_tables[role]
            for role in ("as_context", "as_dish")
        )

        # Use a bucket-independent seed so every bucket samples the same new-table weight for the parent.
        new_table_weight = sample_new_table_weights(
            self.parent_tables,
            prior.parent_discount,
            prior.parent_strength,
            self._random(3, 0),
        )
        dish_weight = new_table_weight / (self.vocabulary_size + 1)
        in_parent = sample_table_counts(
            as_dish, np.full(len(first_tables), dish_weight), prior.parent_discount, rng
        )
        weights = make_records(
            _WEIGHTS_DTYPE,
            openness=sample_new_table_weights(
                as_context, prior.discount, prior.strength, rng
            ),
            mass=rng.gamma(as_dish - prior.parent_discount * in_parent + dish_weight),
        )
        seating = make_records(
            _WORD_SEATING_DTYPE,
            as_context=as_context,
            as_dish=as_dish,
            in_parent=in_parent,
        )
        output_messages = [
            pack_messages(
                weights.take(partial_counts["word"] // self.buckets - 1),
                senders,
                bucket,
                "weights",
            ),
            pack_messages(first_tables, bucket, topic="first tables"),
            pack_messages(seating, bucket, self.number, "word seating"),
            filter_by_topic(messages, "cell seating"),
        ]
        return _append_totals(
            output_messages,
            as_dish.sum(),
            in_parent.sum(),
            weights["mass"].sum(dtype=np.float64),
        )

    def _random(self, stream_id: int, bucket: int) -> np.random.Generator:
        return np.random.default_rng([self.seed, self.number, stream_id, bucket])

    def _report(
        self,
        bucket: int,
        words: np.ndarray,
        contexts: np.ndarray,
        dishes: np.ndarray,
        tables: np.ndarray,
        topic: str,
    ) -> pa.Table:
        as_context, as_dish = (
            np.bincount(word_idx, tables, len(words)) for word_idx in (contexts, dishes)
        )
        partial_counts = make_records(
            _TABLE_COUNTS_DTYPE, word=words, as_context=as_context, as_dish=as_dish
        )
        return pack_messages(
            partial_counts, (words % self.buckets).astype(np.int32), bucket, topic
        )

    def _add_reports(
        self, bucket: int, partial_counts: np.ndarray, num_words: int
    ) -> np.ndarray:
        """Sum partial table counts into one record per word in the bucket, ordered by rank."""
        word_idx = partial_counts["word"] // self.buckets - 1
        as_context, as_dish = (
            np.bincount(word_idx, partial_counts[role], num_words)
            for role in ("as_context", "as_dish")
        )
        ids = np.arange(1, len(as_dish) + 1) * self.buckets + bucket
        return make_records(
            _TABLE_COUNTS_DTYPE, word=ids, as_context=as_context, as_dish=as_dish
        )


def _unpack_bigram_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct word ids in ``keys``, and each bigram's context and next-word indices into them."""
    words, inverse = np.unique(
        np.append(keys >> _ID_BITS, keys).astype(np.uint32), return_inverse=True
    )
    return words, inverse[: len(keys)], inverse[len(keys) :]


@dataclass(frozen=True)
class _Scorer(_WordEncoder):
    """Per-bucket steps that look up the distinct words and bigrams in the model, then score each text."""

    prior: PitmanYorPrior
    parent_totals: tuple[tuple[int, int], ...]
    train_tokens: int
    vocabulary_size: int

    @property
    def _word_answer(self) -> np.dtype:
        return np.dtype(
            [
                ("count", "<i8"),
                ("seatings", _WORD_SEATING_DTYPE, (len(self.parent_totals),)),
            ]
        )

    def ask_cells(self, bucket: int, texts: pa.Table, ids: pa.Table) -> pa.Table:
        keys = self._distinct_cells(texts, ids)[0]
        return pack_messages(
            keys, hash_to_bucket(mix64(keys), self.model_buckets), bucket
        )

    def answer_words(
        self, bucket: int, words: pa.Table, requests: pa.Table
    ) -> pa.Table:
        ranks, ids, senders = self._look_up(bucket, words, requests)
        counts = unpack_messages(words, _KEY_COUNT_DTYPE, "vocabulary")[0]["count"]
        stats_by_rank = np.zeros(len(counts) + 1, self._word_answer)
        stats_by_rank["count"][1:] = counts
        seatings = unpack_messages(words, _WORD_SEATING_DTYPE, "word seating")[0]
        stats_by_rank["seatings"][1:] = seatings.reshape(len(self.parent_totals), -1).T
        return pa.concat_tables(
            [
                pack_messages(ids, senders, bucket, "ids"),
                pack_messages(stats_by_rank.take(ranks), senders, bucket, "words"),
            ]
        )

    def answer_cells(
        self, bucket: int, bigrams: pa.Table, requests: pa.Table
    ) -> pa.Table:
        """Return each requested bigram's customer count, and its table count summed over the samples."""
        (keys, senders), samples = unpack_messages(requests, np.uint64), len(
            self.parent_totals
        )
        is_singleton = search_sorted(
            unpack_messages(bigrams, np.uint64, "single")[0], keys
        )[1]
        responses = make_records(
            _BIGRAM_SEATING_DTYPE, customers=is_singleton, tables=samples * is_singleton
        )
        repeated = unpack_messages(bigrams, _KEY_COUNT_DTYPE, "repeated")[0]
        extra_tables = (
            unpack_messages(bigrams, np.int64, "cell seating")[0]
            .reshape(samples, -1)
            .sum(axis=0)
        )
        positions, is_repeated = search_sorted(
            np.ascontiguousarray(repeated["key"]), keys
        )
        responses["customers"][is_repeated] = repeated["count"][positions[is_repeated]]
        responses["tables"][is_repeated] = (
            samples + extra_tables[positions[is_repeated]]
        )
        return pack_messages(responses, senders, bucket, "cells")

    def score(self, bucket: int, texts: pa.Table, responses: pa.Table) -> pa.Table:
        _, word_idx, lengths = self._tokens(texts)
        words = unpack_messages(responses, self._word_answer, "words")[0]
        keys = _bigram_keys(unpack_messages(responses, np.uint32, "ids")[0][word_idx])
        order = np.argsort(keys).astype(np.int32)
        starts, counts = find_runs(keys[order])
        request_order = message_order(
            hash_to_bucket(mix64(keys[order[starts]]), self.model_buckets)
        )
        token_idx = order[starts[request_order]]
        del keys, starts

        bigram_log_probs = np.empty(len(request_order))
        token_log_probs = np.empty(len(word_idx))
        bigrams = unpack_messages(responses, _BIGRAM_SEATING_DTYPE, "cells")[0]
        bigram_log_probs[request_order] = np.log10(
            self._predict(words, word_idx[token_idx - 1], word_idx[token_idx], bigrams)
        )
        token_log_probs[order] = np.repeat(bigram_log_probs, counts)
        unigram_log_probs = np.log10(
            (words["count"] + 0.5)
            / (self.train_tokens + 0.5 * (self.vocabulary_size + 1))
        )
        return pa.table(
            {
                "row": texts["row"],
                "n_tokens": lengths,
                "n_known": segment_sums((words["count"] > 0)[word_idx], lengths),
                "unigram_score": segment_sums(unigram_log_probs[word_idx], lengths),
                "score": segment_sums(token_log_probs, lengths),
            }
        )

    def _predict(
        self,
        words: np.ndarray,
        contexts: np.ndarray,
        dishes: np.ndarray,
        bigrams: np.ndarray,
    ) -> np.ndarray:
        """Return P(word | context) for each bigram, averaged over the Gibbs samples."""
        prior = self.prior
        samples = len(self.parent_totals)
        weights = samples * bigrams["customers"].astype(
            np.float64
        ) - prior.discount * bigrams["tables"].astype(np.float64)
        for seating, (customers, tables) in zip(
            words["seatings"].T, self.parent_totals, strict=True
        ):
            base_weight = (prior.parent_strength + prior.parent_discount * tables) / (
                self.vocabulary_size + 1
            )
            parent_weights = (
                seating["as_dish"]
                - prior.parent_discount * seating["in_parent"]
                + base_weight
            )
            backoff_weights = (
                prior.strength + prior.discount * seating["as_context"]
            ) / (prior.parent_strength + customers)
            weights += backoff_weights[contexts] * parent_weights[dishes]
        return weights / (samples * (prior.strength + words["count"]))[contexts]
