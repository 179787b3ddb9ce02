"""Pipeline that turns raw documents into packed training sequences.

The stages remove toxic documents, near duplicates, repeated passages and benchmark-contaminated documents, in that
order, then pack the remainder into sequences. Each stage reads the full materialized output of the previous one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, length

from clickcast.distributed.workspace import ScratchDir
from clickcast.llm.decontamination import drop_contaminated
from clickcast.llm.frames import settle
from clickcast.llm.jaccard_join import drop_near_duplicates
from clickcast.llm.queries import packing_layout, read_table, toxicity_model
from clickcast.llm.repeats import remove_repeats
from clickcast.llm.toxicity import drop_toxic


def without_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents flagged as toxic by a classifier trained on ``labels``. Null text is treated as empty."""
    return drop_toxic(docs, toxicity_model(docs, read_table(spark, sf_dir, "labels")))


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents whose five-word shingles have a Jaccard similarity of at least 0.8.

    The smallest ID in each connected component is kept, as are all documents with no words.
    """
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def without_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every repeated 200-byte substring and recompute ``n_chars``. Rows left with empty text are kept."""
    deduped_df = remove_repeats(docs, min_bytes=200)
    if "n_chars" not in docs.columns:
        return deduped_df
    return deduped_df.withColumn(
        "n_chars", coalesce(length("text").cast("long"), "n_chars")
    )


def without_contaminated_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with at least 5% of their words in ``benchmark`` 13-grams. Documents with no words are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document chunk's position in 2,048-token sequences. Null or empty text yields one EOS token."""
    return packing_layout(docs)


STAGES = [
    ("toxicity", without_toxic_documents),
    ("near_duplicates", without_near_duplicates),
    ("repeated_passages", without_repeated_passages),
    ("decontamination", without_contaminated_documents),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet on shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    *filter_stages, (last_name, last_stage) = STAGES
    with ScratchDir(spark, "corpus") as scratch:
        for name, stage in filter_stages:
            docs = settle(stage(spark, docs, sf_dir), name, scratch)
        return settle(last_stage(spark, docs, sf_dir), last_name)
