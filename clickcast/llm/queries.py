"""Queries that run the corpus operators on the tables in a data directory, using production settings."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    lit,
    octet_length,
    sha2,
    size,
    sort_array,
)

from clickcast.distributed.workspace import ScratchDir
from clickcast.llm.decontamination import find_contamination
from clickcast.llm.jaccard_join import similar_groups
from clickcast.llm.language_model import fit_language_model, score_texts
from clickcast.llm.neighbours import nearest_neighbours
from clickcast.llm.packing import pack_best_fit
from clickcast.llm.repeats import find_repeats
from clickcast.llm.tokens import tokenize_and_chunk
from clickcast.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from clickcast.llm.url_filter import ALLOW, BLOCK, Rule, filter_urls
from clickcast.llm.warc import read_archives, resolve_revisits, write_archives

SEQUENCE_TOKENS = 2048
TOKENIZER_FILE = "byte_bpe_50k.json"
TOXICITY_HELD_OUT_FOLD = 0
LANGUAGE_MODEL_HELD_OUT_FOLD = 1
URL_RULES = (
    Rule("net", "/", BLOCK),
    Rule("example.net", "/en/", ALLOW),
    Rule("example.com", "/de/", BLOCK),
    Rule("org", "/fr/", ALLOW),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def in_fold(fold: int) -> Column:
    """Return whether ``doc_id`` hashes to the given fold (out of five). Null IDs belong to no fold."""
    return (crc32(col("doc_id").cast("string")) % 5).eqNullSafe(fold)


def packing_layout(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return the placement of each document chunk, with its token IDs replaced by a checksum."""
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    chunks = tokenize_and_chunk(docs, tokenizer_path, SEQUENCE_TOKENS)
    return pack_best_fit(
        chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def toxicity_model(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit the toxicity classifier, excluding labels in the held-out fold."""
    return fit_toxicity(docs, labels.filter(~in_fold(TOXICITY_HELD_OUT_FOLD)))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the ten nearest neighbours of each one whose ID is divisible by 100."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(embeddings, embeddings.filter("vec_id % 100 = 0"), k=10)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and whether its label was held out of training."""
    docs = read_table(spark, data_dir, "documents")
    scored_df = score_toxicity(
        docs, toxicity_model(docs, read_table(spark, data_dir, "labels"))
    )
    return scored_df.select(
        "doc_id",
        in_fold(TOXICITY_HELD_OUT_FOLD).alias("held_out"),
        "score",
        "predicted",
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a model fit on four of five folds and a unigram baseline."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = in_fold(LANGUAGE_MODEL_HELD_OUT_FOLD)
    model = fit_language_model(docs.filter(~held_out))
    return score_texts(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.train_tokens).cast("long").alias("train_tokens"),
        col("unigram_score").alias("base_score"),
        "score",
        "perplexity",
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the placement of each document chunk in 2,048-token sequences."""
    return packing_layout(read_table(spark, data_dir, "documents"))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 13-grams, and summarize the matching benchmark items."""
    contamination_df = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return contamination_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("items").cast("long").alias("n_items"),
        sha2(
            array_join(sort_array(col("items").cast("array<string>")), ","), 256
        ).alias("items_sha256"),
        "contaminated",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component, linking pairs with four-word shingle Jaccard similarity >= 0.85."""
    groups = similar_groups(
        read_table(spark, data_dir, "documents"), shingle_words=4, threshold=0.85
    )
    return groups.select("doc_id", "n_shingles", "component_id")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document statistics from removing every 200-byte substring that occurs more than once."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return find_repeats(docs, min_bytes=200).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - octet_length("kept")).alias("n_removed"),
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page URL by its matching rule, falling back to models trained on rule-matched URLs."""
    classified_df = filter_urls(
        read_table(spark, data_dir, "pages").select("page_id", "url"), URL_RULES
    )
    return classified_df.select(
        "page_id", "host", "path", "rule", "verdict", "log_ratio", "block_probability"
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip all pages through dictionary-compressed WARC archives and return each page's record metadata."""
    with ScratchDir(spark, "archives") as scratch:
        archive_dir = scratch.path("pages")
        write_archives(
            read_table(spark, data_dir, "pages"), archive_dir, min_revisit_bytes=0
        )
        records = resolve_revisits(read_archives(spark, archive_dir))
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )
