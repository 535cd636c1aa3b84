"""Tests for cached encoding, packing and the token store against full-text tokenization."""

from __future__ import annotations

import json
from collections import defaultdict
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tenorbook.llm import files, tokens
from tenorbook.llm.corpus import load_packing_vocabulary, load_storage_vocabulary
from tenorbook.llm.packing import pack_documents, assemble_sequences
from tenorbook.llm.perfect_hash import PerfectHash
from tenorbook.llm.token_store import TokenStore, write_token_store
from tenorbook.llm.tokens import Encoder, Vocabulary, get_tokenizer_path
from tests.llm import plain
from tests.llm.corpora import (
    add_clashing_columns_and_null_id,
    create_docs_df,
    generate_long_texts,
    generate_repetitive_corpus,
)

WORDS = "word_bpe_49k.json"
BYTES = "byte_bpe_50k.json"
FRAGMENTS = [*"aB7 .,'\n\t\réΣİ日😀 \u0085 ́;\x1c", "  ", "'s", "<|endoftext|>"]
texts = st.lists(
    st.none() | st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1
)


def unpack_token_ids(content: bytes) -> list[int]:
    return np.frombuffer(content, "<u4").tolist()


def encode_to_id_lists(encoder: Encoder, input_texts: list) -> list[list[int]]:
    ids, offsets = encoder.encode(pa.array(input_texts, pa.string()))
    return [token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])]


@pytest.mark.parametrize("name", [WORDS, BYTES])
def test_cached_encoding_matches_full_text_tokenization(monkeypatch, name):
    monkeypatch.setattr(tokens, "CACHE_BYTES", 60)
    encoder = Encoder(plain.tokenizer(name).to_str())

    @given(texts)
    @settings(database=None, deadline=None, max_examples=400)
    def assert_matches_reference(input_texts):
        assert encode_to_id_lists(encoder, input_texts) == [
            plain.encode_token_ids(name, t) for t in input_texts
        ]

    assert_matches_reference()


def test_context_dependent_tokenizer_falls_back_to_full_text_encoding():
    config = json.loads(plain.tokenizer(BYTES).to_str())
    config["pre_tokenizer"]["add_prefix_space"] = True
    expected_ids = Tokenizer.from_str(json.dumps(config)).encode("one, two.\nthree").ids
    assert encode_to_id_lists(Encoder(json.dumps(config)), ["one, two.\nthree"]) == [
        expected_ids
    ]


@pytest.mark.parametrize(("length", "partitions"), [(2048, 1), (37, 9)])
def test_chunks_fill_sequences_and_reassemble_into_documents(spark, length, partitions):
    docs = generate_repetitive_corpus() + [(5000, generate_long_texts()[0][1])]
    docs_df = add_clashing_columns_and_null_id(create_docs_df(spark, docs)).repartition(
        partitions
    )
    chunks = pack_documents(docs_df, load_packing_vocabulary(spark), length).collect()

    position, ids_by_doc = 0, defaultdict(list)
    for chunk in sorted(chunks, key=lambda chunk: (chunk.sequence_id, chunk.offset)):
        assert (chunk.sequence_id, chunk.offset) == divmod(position, length)
        assert (
            0
            < chunk.length
            == len(unpack_token_ids(chunk.ids))
            <= length - chunk.offset
        )
        assert chunk.start == len(ids_by_doc[chunk.doc_id])
        ids_by_doc[chunk.doc_id] += unpack_token_ids(chunk.ids)
        position += chunk.length
    assert ids_by_doc == {
        doc_id: [*plain.encode_token_ids(WORDS, text), 1] for doc_id, text in docs
    }
    assert all(chunk.doc_tokens == len(ids_by_doc[chunk.doc_id]) for chunk in chunks)


@pytest.mark.parametrize(("last_text", "padding"), [("a", []), ("a a", [9] * 5)])
def test_pads_last_sequence_only_if_length_is_not_power_of_two(
    spark, last_text, padding
):
    docs_df = create_docs_df(
        spark, [(7, "a a a"), (7, "a a a"), (3, last_text)]
    ).coalesce(1)
    full_sequence, last_sequence = sorted(
        assemble_sequences(
            pack_documents(docs_df, load_packing_vocabulary(spark), 8), 8, pad_id=9
        ).collect()
    )
    assert (
        unpack_token_ids(full_sequence.ids)
        == [*plain.encode_token_ids(WORDS, "a a a"), 1] * 2
    )
    assert full_sequence.boundaries == [(0, 7, 0, 4), (4, 7, 0, 4)]
    assert unpack_token_ids(last_sequence.ids) == [
        *plain.encode_token_ids(WORDS, last_text),
        1,
        *padding,
    ]


def test_packing_empty_input_returns_no_rows(spark):
    assert (
        assemble_sequences(
            pack_documents(create_docs_df(spark, []), load_packing_vocabulary(spark))
        ).collect()
        == []
    )


@pytest.mark.parametrize("count", [0, 1, 50_000])
def test_perfect_hash_is_minimal_and_compact(count):
    keys = np.arange(count) * 3 - count
    perfect_hash = PerfectHash.build(keys)
    assert sorted(perfect_hash.slots(keys)) == list(range(count))
    assert perfect_hash.level_sizes.sum() <= 3.5 * count + 64


def test_store_is_sorted_by_doc_id_and_supports_key_lookup(spark, tmp_path):
    docs = sorted(generate_repetitive_corpus() + [(5000, generate_long_texts()[0][1])])
    expected = {
        doc_id: [*plain.encode_token_ids(BYTES, text), 0] for doc_id, text in docs
    }
    path = tmp_path / "100% a store"
    docs_df = add_clashing_columns_and_null_id(create_docs_df(spark, docs[::-1]))
    write_token_store(
        docs_df,
        load_storage_vocabulary(spark),
        path,
        shard_bytes=80_000,
        keys_per_index=7,
    )

    raw_bytes = b"".join(
        shard.read_bytes() for shard in sorted(path.glob("shard-*.bin"))
    )
    assert np.frombuffer(raw_bytes, "<u2").tolist() == [
        n for ids in expected.values() for n in ids
    ]

    store = TokenStore.open(spark, path)
    keys_df = (
        store.doc_ids(spark)
        .union(spark.range(-900, 6000))
        .union(spark.sql("SELECT NULL"))
    )
    fetched = [
        (row.doc_id, row.start, unpack_token_ids(row.ids))
        for row in store.read(keys_df).collect()
    ]
    start_offsets = accumulate(map(len, expected.values()), initial=0)
    assert sorted(fetched) == list(zip(expected, start_offsets, expected.values()))

    reader = store.reader(cached_parts=2)
    assert {doc_id: reader[doc_id].tolist() for doc_id in expected} == expected
    with pytest.raises(KeyError):
        reader[123_456]


def test_duplicate_ids_are_all_stored_but_only_first_is_indexed(spark, tmp_path):
    uint32_vocab = Vocabulary.load(spark, get_tokenizer_path(BYTES), end_id=70_000)
    docs_df = create_docs_df(spark, [(1, "b"), (1, "a"), (1, "a"), (2, None)])
    store = write_token_store(docs_df, uint32_vocab, tmp_path)
    fetched = sorted(store.read(docs_df).collect())
    assert (store.dtype, store.n_documents, store.n_tokens) == ("<u4", 4, 7)
    assert [(row.start, unpack_token_ids(row.ids)) for row in fetched] == [
        (0, [64, 70_000]),
        (6, [70_000]),
    ]


def test_empty_store_returns_no_rows_and_is_not_overwritten(spark, tmp_path):
    store = write_token_store(
        create_docs_df(spark, []), load_storage_vocabulary(spark), tmp_path
    )
    assert store.read(create_docs_df(spark, [(1, "")])).collect() == []
    with pytest.raises(FileExistsError):
        write_token_store(
            create_docs_df(spark, []), load_storage_vocabulary(spark), tmp_path
        )


def test_truncated_shard_raises_on_read(spark, tmp_path):
    store = write_token_store(
        create_docs_df(spark, [(1, "a b")]), load_storage_vocabulary(spark), tmp_path
    )
    (shard,) = tmp_path.glob("shard-*.bin")
    shard.write_bytes(shard.read_bytes()[:2])
    with pytest.raises(OSError, match="shorter"):
        store.reader()[1]


def test_failed_write_leaves_no_target_file(tmp_path):
    target = Path(tmp_path, "shard.bin")
    with pytest.raises(ZeroDivisionError), files.create_file(
        f"file:{target}"
    ) as stream:
        stream.write(bytes(1 // 0))
    assert not target.exists()
