"""Tests that work is distributed and results are unchanged when most rows share one ID."""

from __future__ import annotations

from collections import Counter
from random import Random

import numpy as np
import pytest

from corpus_pipeline import drop_near_copies
from tenorbook.llm.corpus import load_storage_vocabulary
from tenorbook.llm.crowded_ids import SALT_COLUMN, salt_skewed_ids
from tenorbook.llm.jaccard_join import find_near_duplicates
from tenorbook.llm.shards import ShardConfig, ShardedCorpus
from tenorbook.llm.substring_dedup import remove_repeated_passages
from tenorbook.llm.suffix_dedup import remove_repeated_bytes
from tenorbook.llm.token_store import write_token_store
from tests.llm import plain
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    Documents,
    add_clashing_columns_and_null_id,
    create_docs_df,
    generate_words,
    generate_repetitive_corpus,
)

PLACEHOLDER_ID = 1000
LAYOUT = ShardConfig(shard_bytes=12_000)


@pytest.fixture(scope="module")
def docs() -> Documents:
    """Build a corpus whose skewed ID has shared passages, duplicate rows and copies of other texts."""
    rng = Random(3)
    base_docs = generate_repetitive_corpus()
    passage = generate_words(rng, 30)
    texts = [
        " ".join(generate_words(rng, rng.randrange(40)) + passage) for _ in range(150)
    ]
    texts += (
        [" ".join(generate_words(rng, 40))] * 200
        + EDGE_CASE_TEXTS
        + [text for _, text in base_docs[::5]]
    )
    rows = (
        base_docs
        + [(PLACEHOLDER_ID, text) for text in texts]
        + [(PLACEHOLDER_ID + 1, "twice")] * 2
    )
    rng.shuffle(rows)
    return rows


def sort_docs(docs: Documents) -> Documents:
    return sorted(
        docs, key=lambda doc: (doc[0], doc[1] is not None, (doc[1] or "").encode())
    )


def test_only_skewed_ids_are_salted_and_salts_follow_text_order(spark, docs):
    salted_df, total_bytes = salt_skewed_ids(
        create_docs_df(spark, docs), LAYOUT.shard_bytes
    )
    rows = salted_df.select(SALT_COLUMN, "doc_id", "text").collect()
    docs_by_salt = {
        salt: (doc_id, text) for salt, doc_id, text in rows if doc_id == PLACEHOLDER_ID
    }
    assert total_bytes == sum(len((text or "").encode()) + 32 for _, text in docs)
    assert Counter(row[1:] for row in rows) == Counter(docs)
    assert {salt for salt, doc_id, _ in rows if doc_id != PLACEHOLDER_ID} == {0}
    expected = sort_docs([doc for doc in docs if doc[0] == PLACEHOLDER_ID])
    assert [docs_by_salt[salt] for salt in sorted(docs_by_salt)] == expected


def test_skewed_id_is_distributed_across_shards(spark, docs):
    corpus = ShardedCorpus(create_docs_df(spark, docs), LAYOUT)
    row_counts = [
        n
        for (n,) in corpus.visit(
            lambda shard: {"n": [len(shard.rows)]}, "n long"
        ).collect()
    ]
    assert sum(row_counts) == len(docs)
    assert max(row_counts) < len(docs) / 8


def test_passage_dedup_keeps_first_occurrence_across_shards(spark, docs):
    result_df = remove_repeated_passages(
        add_clashing_columns_and_null_id(create_docs_df(spark, docs)), layout=LAYOUT
    )
    actual = [
        (row.doc_id, plain.split_words(row.text), *row[2:])
        for row in result_df.collect()
    ]
    assert sorted(actual) == sorted(plain.without_repeated_passages(docs))


def test_repeated_bytes_are_found_across_shards(spark, docs):
    result_df = remove_repeated_bytes(create_docs_df(spark, docs), layout=LAYOUT)
    assert sorted(result_df.collect()) == sorted(plain.without_repeated_bytes(docs))


def test_links_are_counted_across_shards(spark, docs):
    result_df = find_near_duplicates(create_docs_df(spark, docs), layout=LAYOUT)
    assert sorted(result_df.collect()) == sorted(plain.cluster_near_duplicates(docs))


def test_near_duplicate_cluster_keeps_first_row_of_smallest_id(spark, docs):
    selected_docs = [
        doc for doc in docs if doc[0] in (PLACEHOLDER_ID, PLACEHOLDER_ID + 1) and doc[1]
    ]
    docs_df = create_docs_df(spark, selected_docs).selectExpr(
        "*", "'en' AS lang", "'web' AS source", "7 AS n_chars"
    )
    deduplicated_rows = (
        drop_near_copies(spark, docs_df, "").select("doc_id", "text").collect()
    )
    assert sorted(deduplicated_rows) == [
        sort_docs(selected_docs)[0],
        (PLACEHOLDER_ID + 1, "twice"),
    ]


def test_token_store_shards_skewed_id_in_text_order(spark, docs, tmp_path):
    docs_df = create_docs_df(spark, docs)
    vocabulary = load_storage_vocabulary(spark)
    store = write_token_store(docs_df, vocabulary, tmp_path, LAYOUT.shard_bytes)
    shards = [np.fromfile(path, "<u2") for path in sorted(tmp_path.glob("shard-*.bin"))]
    encoded_docs = (
        plain.encode_token_ids("byte_bpe_50k.json", text) for _, text in sort_docs(docs)
    )
    expected = [token for token_ids in encoded_docs for token in (*token_ids, 0)]
    assert np.concatenate(shards).tolist() == expected
    assert max(map(len, shards)) < len(expected) / 4
    assert store.reader()[PLACEHOLDER_ID].tolist() == [0]
