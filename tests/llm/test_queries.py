"""Tests for the predefined queries and the pipeline on the sample corpus."""

from __future__ import annotations

import zlib
from itertools import accumulate

import numpy as np
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tenorbook.llm import queries
from tenorbook.sources.frames import create_local_df
from tenorbook.sources.scratch import get_scratch_root
from tests.compare import assert_same_rows, collect_by_key, get_data_folder
from tests.llm import plain
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    add_clashing_columns_and_null_id,
    generate_long_texts,
)

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def folder():
    return get_data_folder("sf0.01")


@pytest.fixture(scope="module")
def docs(folder):
    return table(folder, "documents", "doc_id", "text")


def table(folder: str, name: str, *columns: str) -> list[tuple]:
    arrow_table = pq.read_table(f"{folder}/{name}.parquet", columns=list(columns))
    return sorted(zip(*arrow_table.to_pydict().values()), key=lambda row: row[0])


def checksum(ids: list[int]) -> int:
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def get_fold(doc_id: int, num_folds: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % num_folds


def test_quality_signals(spark, folder, docs):
    actual = [row[:7] for row in queries.run_quality_rules(spark, folder).collect()]
    assert sorted(actual) == [(doc_id, *plain.signals(text)) for doc_id, text in docs]


def test_quality_filter_pass_rates(spark):
    folder = get_data_folder("sf0.1")
    kept_by_id = collect_by_key(
        queries.run_quality_rules(spark, folder).filter("NOT base_failed"),
        "doc_id",
        "kept",
    )
    labels = table(folder, "labels", "doc_id", "quality")
    bad_doc_flags, good_doc_flags = (
        [kept_by_id[n] for n, q in labels if n in kept_by_id and q == label]
        for label in (0, 1)
    )
    assert np.mean(good_doc_flags) >= 0.95 and np.mean(bad_doc_flags) <= 0.2


def test_language_id(spark, folder):
    lang_by_id = dict(table(folder, "documents", "doc_id", "lang"))
    rows = queries.run_language_id(spark, folder).collect()
    assert {row.doc_id: row.held_out for row in rows} == {
        n: get_fold(n, 3) == 1 for n in lang_by_id
    }
    assert (
        np.mean(
            [row.lang_pred == lang_by_id[row.doc_id] for row in rows if row.held_out]
        )
        >= 0.95
    )


def test_toxicity(spark):
    folder = get_data_folder("sf0.1")
    predictions = collect_by_key(
        queries.run_toxicity(spark, folder), "doc_id", "held_out", "predicted"
    )
    assert all(
        held_out == (get_fold(n, 4) == 2) for n, (held_out, _) in predictions.items()
    )
    labels = [
        (n, toxic)
        for n, toxic in table(folder, "labels", "doc_id", "toxic")
        if predictions[n][0]
    ]
    clean, toxic = (
        [predictions[n][1] for n, true_label in labels if true_label == label]
        for label in (0, 1)
    )
    assert np.mean(toxic) >= 0.9 and np.mean(clean) <= 0.01


def test_suffix_dedup(spark, folder, docs):
    assert sorted(queries.run_suffix_dedup(spark, folder).collect()) == [
        (doc_id, n_bytes, n_removed, len(spans), plain.sha256(deduped_bytes))
        for doc_id, deduped_bytes, n_bytes, n_removed, spans in plain.without_repeated_bytes(
            docs
        )
    ]


def test_substring_dedup(spark, folder, docs):
    assert sorted(queries.run_substring_dedup(spark, folder).collect()) == [
        (doc_id, n_words, n_removed, plain.sha256(" ".join(deduped_words)))
        for doc_id, deduped_words, n_words, n_removed, _ in plain.without_repeated_passages(
            docs
        )
    ]


def test_jaccard_join(spark, folder, docs):
    assert sorted(
        queries.jaccard_join(spark, folder).collect()
    ) == plain.cluster_near_duplicates(docs)


def test_decontamination(spark, folder, docs):
    expected = plain.decontaminate_docs(
        docs, table(folder, "benchmark", "item_id", "text")
    )
    assert sorted(queries.run_decontamination(spark, folder).collect()) == [
        (
            doc_id,
            size,
            n_matched,
            len(items),
            plain.sha256(",".join(items)),
            n_matched > 0,
        )
        for doc_id, _, size, n_matched, _, items in expected
    ]


def test_packing(spark, folder, docs):
    ids_by_doc = {
        doc_id: [*plain.encode_token_ids("word_bpe_49k.json", text), 1]
        for doc_id, text in docs
    }
    chunks = queries.run_packing(spark, folder).collect()
    assert sum(chunk.length for chunk in chunks) == sum(map(len, ids_by_doc.values()))
    for doc_id, start, length, ids_crc32, *_ in chunks:
        assert ids_crc32 == checksum(ids_by_doc[doc_id][start : start + length])


def test_token_store(spark, folder, docs):
    ids_by_doc = {
        doc_id: [*plain.encode_token_ids("byte_bpe_50k.json", text), 0]
        for doc_id, text in docs
    }
    token_counts = [len(token_ids) for token_ids in ids_by_doc.values()]
    expected = zip(
        ids_by_doc,
        accumulate(token_counts, initial=0),
        token_counts,
        map(checksum, ids_by_doc.values()),
    )
    assert sorted(queries.run_token_store(spark, folder).collect()) == list(expected)


def test_warc_round_trip(spark, folder):
    pages = table(folder, "pages", "page_id", "url", "html")
    assert_same_rows(
        queries.run_warc_round_trip(spark, folder), plain.build_expected_captures(pages)
    )


def test_each_stage_consumes_previous_stage_output(spark, folder, docs):
    toxic_by_id = collect_by_key(
        queries.run_toxicity(spark, folder), "doc_id", "predicted"
    )
    non_toxic_docs = [
        (doc_id, text) for doc_id, text in docs if not toxic_by_id[doc_id]
    ]
    cluster_roots = {
        doc_id: root
        for doc_id, _, root, _ in plain.cluster_near_duplicates(non_toxic_docs)
    }
    canonical_docs = [
        (doc_id, text)
        for doc_id, text in non_toxic_docs
        if cluster_roots[doc_id] == doc_id
    ]
    deduped_docs = [
        (row[0], " ".join(row[1]))
        for row in plain.without_repeated_passages(canonical_docs)
        if row[1]
    ]
    decontaminated = plain.decontaminate_docs(
        deduped_docs, table(folder, "benchmark", "item_id", "text")
    )
    assert len(docs) > len(non_toxic_docs) > len(canonical_docs) and any(
        row[3] for row in decontaminated
    )

    docs_df = spark.read.parquet(f"{folder}/documents.parquet")
    stage_outputs = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        result = stage(spark, docs_df, folder)
        assert result.dtypes == docs_df.dtypes
        docs_df = create_local_df(spark, result.collect(), DOCUMENTS_SCHEMA)
        assert docs_df.filter("n_chars != length(text)").isEmpty()
        stage_outputs.append(sorted(docs_df.select("doc_id", "text").collect()))

    assert stage_outputs[:2] == [non_toxic_docs, canonical_docs]
    assert [
        (doc_id, " ".join(plain.split_words(text))) for doc_id, text in stage_outputs[2]
    ] == deduped_docs
    remaining_docs = [
        (doc_id, words)
        for doc_id, words, _, n_matched, *_ in decontaminated
        if words or not n_matched
    ]
    assert [
        (doc_id, plain.split_benchmark_words(text)) for doc_id, text in stage_outputs[3]
    ] == remaining_docs

    existing_scratch_dirs = set(get_scratch_root(spark).glob("tenorbook/*"))
    token_counts_df = corpus_pipeline.run(spark, folder).groupBy("doc_id").sum("length")
    expected_counts = [
        (n, len(plain.encode_token_ids("word_bpe_49k.json", text)) + 1)
        for n, text in stage_outputs[3]
    ]
    assert sorted(token_counts_df.collect()) == expected_counts
    (new_scratch_dir,) = (
        set(get_scratch_root(spark).glob("tenorbook/*")) - existing_scratch_dirs
    )
    assert new_scratch_dir.name.startswith("packing")


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows_and_empty_input(spark, folder, name, stage):
    texts = [*EDGE_CASE_TEXTS, generate_long_texts()[0][1]]
    rows = [(doc_id, text, None, None, None) for doc_id, text in enumerate(texts)]
    docs_df = create_local_df(spark, rows + rows[:1], DOCUMENTS_SCHEMA)
    result = stage(spark, add_clashing_columns_and_null_id(docs_df), folder)
    if name == "packing":
        assert result.filter("start = 0").count() == len(rows) + 1
    else:
        assert_same_rows(result, rows if name == "jaccard_join" else docs_df)
    assert stage(spark, docs_df.limit(0), folder).collect() == []
