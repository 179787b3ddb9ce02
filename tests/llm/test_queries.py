"""Test the built-in corpus queries and the pipeline on the sample tables against brute-force results."""

import hashlib
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from tokenizers import Tokenizer

import corpus_pipeline
from clickcast.llm import queries
from clickcast.llm.__main__ import main
from clickcast.llm.warc_format import sha1_base32
from tests.llm import brute_force
from tests.llm.test_neighbours import compute_recall
from tests.llm.test_packing import (
    compute_best_fit_loads,
    compute_contiguous_loads,
    get_tokenizer_path,
)


def read_rows(data_dir, table, *columns):
    rows = pq.read_table(
        Path(data_dir, f"{table}.parquet"), columns=list(columns)
    ).to_pylist()
    return [tuple(row.values()) for row in rows]


def assign_fold(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 5


def assert_valid_packing(rows, docs):
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    expected = []
    for doc_id, text in docs.items():
        token_ids = np.array(
            tokenizer.encode(text, add_special_tokens=False).ids + [0], "<u4"
        )
        chunk_ends = range((len(token_ids) - 1) % 2048 + 1, len(token_ids) + 1, 2048)
        for chunk_index, (start, end) in enumerate(
            zip([0, *chunk_ends], chunk_ends, strict=False)
        ):
            expected.append(
                (
                    doc_id,
                    chunk_index,
                    start,
                    end - start,
                    zlib.crc32(token_ids[start:end]),
                )
            )
    assert sorted(row[:5] for row in rows) == sorted(expected)
    loads = compute_contiguous_loads(
        (row.sequence_id, row.offset, row.length) for row in rows
    )
    assert loads == compute_best_fit_loads([row.length for row in rows], 2048)


def test_embedding_neighbours(spark, medium_dir):
    ids, vectors = map(
        np.array,
        zip(*read_rows(medium_dir, "embeddings", "vec_id", "embedding"), strict=True),
    )
    rows = queries.embedding_neighbours(spark, medium_dir).collect()
    assert {row.query_id for row in rows} == set(
        ids[ids % 100 == 0]
    ) and compute_recall(rows, ids, vectors) >= 0.9


def test_toxicity_on_held_out_labels(spark, medium_dir):
    rows = queries.toxicity_scores(spark, medium_dir).collect()
    labels = dict(read_rows(medium_dir, "labels", "doc_id", "toxic"))
    assert all(
        row.held_out == (assign_fold(row.doc_id) == 0)
        and row.predicted == (row.score >= 0.5)
        for row in rows
    )
    for label, min_recall in ((0, 0.95), (1, 0.8)):
        held_out = [
            row for row in rows if row.held_out and labels.get(row.doc_id) == label
        ]
        assert np.mean([row.predicted == label for row in held_out]) >= min_recall


def test_language_model_beats_unigram_baseline_on_held_out_texts(spark, small_dir):
    tokens_by_doc = {
        doc_id: [*brute_force.spaced_words(text), ""]
        for doc_id, text in read_rows(small_dir, "documents", "doc_id", "text")
    }
    train_tokens = [
        token
        for doc_id, tokens in tokens_by_doc.items()
        if assign_fold(doc_id) != 1
        for token in tokens
    ]
    rows = queries.language_model_scores(spark, small_dir).collect()
    vocabulary = set(train_tokens)
    assert {row.doc_id: row[1:5] for row in rows} == {
        doc_id: (
            assign_fold(doc_id) == 1,
            len(tokens),
            sum(token in vocabulary for token in tokens),
            len(train_tokens),
        )
        for doc_id, tokens in tokens_by_doc.items()
    }
    assert sum(row.score - row.base_score for row in rows if row.held_out) > 0


def test_packing(spark, small_dir):
    assert_valid_packing(
        queries.packed_sequences(spark, small_dir).collect(),
        dict(read_rows(small_dir, "documents", "doc_id", "text")),
    )


def test_benchmark_overlap(spark, medium_dir):
    docs = dict(read_rows(medium_dir, "documents", "doc_id", "text"))
    items = read_rows(medium_dir, "benchmark", "item_id", "text")
    expected = {}
    for doc_id, (n_words, spans, ids) in zip(
        docs, brute_force.contamination(docs.values(), items, 13), strict=True
    ):
        n_hit = sum(end - start for start, end in spans)
        digest = hashlib.sha256(",".join(sorted(map(str, ids))).encode())
        expected[doc_id] = (
            n_words,
            n_hit,
            len(ids),
            digest.hexdigest(),
            n_hit > 0 and 20 * n_hit >= n_words,
        )
    assert {
        row.doc_id: row[1:]
        for row in queries.benchmark_overlap(spark, medium_dir).collect()
    } == expected


def test_cli_writes_result_to_parquet(spark, small_dir, tmp_path):
    main(["benchmark_overlap", "--data", small_dir, "--output", str(tmp_path)])
    assert spark.read.parquet(f"{tmp_path}/result").count() == len(
        read_rows(small_dir, "documents", "doc_id")
    )


def test_near_duplicates(spark, small_dir):
    expected = brute_force.similar_groups(
        read_rows(small_dir, "documents", "doc_id", "text"), 4, 0.85
    )
    assert {
        row.doc_id: row[1:]
        for row in queries.near_duplicate_groups(spark, small_dir).collect()
    } == expected


def test_url_verdicts(spark, small_dir):
    rows = queries.url_verdicts(spark, small_dir).collect()
    verdict_by_rule = {
        host + path: verdict for host, path, verdict in queries.URL_RULES
    }
    assert sorted((row.page_id,) for row in rows) == sorted(
        read_rows(small_dir, "pages", "page_id")
    )
    assert all(
        row.verdict
        == verdict_by_rule.get(
            row.rule, "block" if row.block_probability > 0.5 else "allow"
        )
        for row in rows
    )


def test_repeated_passages(spark, small_dir):
    docs = dict(read_rows(small_dir, "documents", "doc_id", "text"))
    expected = {
        doc_id: (
            len(text.encode()),
            len(text.encode()) - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for (doc_id, text), (spans, retained_bytes) in zip(
            docs.items(),
            brute_force.find_repeated_spans(docs.values(), 200),
            strict=True,
        )
    }
    assert {
        row.doc_id: row[1:]
        for row in queries.repeated_passages(spark, small_dir).collect()
    } == expected


def test_archived_pages(spark, medium_dir):
    first_id_by_html, expected = {}, []
    for page_id, html in sorted(read_rows(medium_dir, "pages", "page_id", "html")):
        warc_fields = (
            ("response", None)
            if first_id_by_html.setdefault(html, page_id) == page_id
            else ("revisit", first_id_by_html[html])
        )
        expected.append(
            (page_id, len(html.encode()), sha1_base32(html.encode()), *warc_fields)
        )
    assert sorted(queries.archived_pages(spark, medium_dir).collect()) == expected


def test_each_pipeline_stage_consumes_previous_stage_output(
    spark, small_dir, monkeypatch
):
    stage_inputs = []

    def capture_input(stage):
        def wrapper(spark, docs, sf_dir):
            assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
            stage_inputs.append(dict(docs.select("doc_id", "text").collect()))
            return stage(spark, docs, sf_dir)

        return wrapper

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, capture_input(stage)) for name, stage in corpus_pipeline.STAGES],
    )
    rows = corpus_pipeline.run(spark, small_dir).collect()

    raw, non_toxic, deduplicated, repeats_removed, decontaminated = stage_inputs
    labels = dict(read_rows(small_dir, "labels", "doc_id", "toxic"))
    assert non_toxic.items() < raw.items()
    assert (
        np.mean([(doc_id in non_toxic) != toxic for doc_id, toxic in labels.items()])
        > 0.95
    )
    groups = brute_force.similar_groups(non_toxic.items(), 5, 0.8)
    assert (
        deduplicated
        == {
            doc_id: text
            for doc_id, text in non_toxic.items()
            if groups[doc_id][1] == doc_id
        }
        != non_toxic
    )
    repeat_results = brute_force.find_repeated_spans(deduplicated.values(), 200)
    assert (
        repeats_removed.keys() == deduplicated.keys()
        and repeats_removed != deduplicated
    )
    assert [repeats_removed[doc_id] for doc_id in deduplicated] == [
        retained_bytes.decode(errors="ignore") for _, retained_bytes in repeat_results
    ]
    hits = brute_force.contamination(
        repeats_removed.values(),
        read_rows(small_dir, "benchmark", "item_id", "text"),
        13,
    )
    contaminated_ids = {
        doc_id
        for doc_id, (n_words, spans, _) in zip(repeats_removed, hits, strict=True)
        if spans and 20 * sum(end - start for start, end in spans) >= n_words
    }
    assert set(decontaminated) == set(repeats_removed) - contaminated_ids
    assert_valid_packing(rows, decontaminated)


def test_pipeline_handles_nulls_duplicates_and_column_name_collisions(spark, tmp_path):
    ids = [1, 1, None, 2, 3, 4]
    texts = ["same words", "same words", "no id", None, "", "a leaked item"]
    tables = {
        "documents": {
            "doc_id": ids,
            "text": texts,
            "n_chars": pa.nulls(6, pa.int64()),
            "row": ids,
            "kept": ids,
            "key": ids,
        },
        "labels": {"doc_id": [None, 1], "toxic": [1, None]},
        "benchmark": {"item_id": [None, 1], "text": ["Leaked item", None]},
    }
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), tmp_path / f"{name}.parquet")
    rows = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert len(rows) == 4 and {row.doc_id: row.length for row in rows} == {
        1: 3,
        None: 3,
        2: 1,
        3: 1,
    }
