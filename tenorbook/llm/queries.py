"""Run each operator on a corpus directory, reducing output text and ids to checksums."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenorbook.llm.corpus import (
    LANGUAGE_HOLDOUT,
    TOXICITY_HOLDOUT,
    Corpus,
    load_packing_vocabulary,
    load_storage_vocabulary,
)
from tenorbook.llm.decontamination import decontaminate
from tenorbook.llm.jaccard_join import find_near_duplicates
from tenorbook.llm.language import identify_languages, train_language_model
from tenorbook.llm.packing import pack_documents
from tenorbook.llm.quality import filter_by_quality
from tenorbook.llm.substring_dedup import remove_repeated_passages
from tenorbook.llm.suffix_dedup import remove_repeated_bytes
from tenorbook.llm.token_store import TokenStore, write_token_store
from tenorbook.llm.toxicity import score_toxicity
from tenorbook.llm.warc import read_warc, resolve_revisits, write_warc
from tenorbook.llm.words import SPACE
from tenorbook.sources.scratch import new_scratch_folder


def run_quality_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's quality signals and filter result, calibrated per language."""
    corpus = Corpus(spark, sf_dir)
    return filter_by_quality(corpus.table("documents"), corpus.table("labels")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        F.array_join("failed_rules", ",").alias("failed_rules"),
        "false_rejection_bound",
    )


def run_language_id(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on two thirds of the corpus."""
    docs = Corpus(spark, sf_dir).table("documents")
    is_holdout = LANGUAGE_HOLDOUT.contains
    predictions = identify_languages(
        docs, train_language_model(docs.filter(~is_holdout))
    )
    return predictions.select(
        "doc_id", is_holdout.alias("held_out"), "lang_pred", "score"
    )


def run_suffix_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove 200-byte substrings that occur more than once and summarize each document."""
    return remove_repeated_bytes(Corpus(spark, sf_dir).table("documents")).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def run_packing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each segment's position."""
    segments = pack_documents(
        Corpus(spark, sf_dir).table("documents"), load_packing_vocabulary(spark)
    )
    return segments.withColumn("ids", F.crc32("ids")).withColumnRenamed(
        "ids", "ids_crc32"
    )


def jaccard_join(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and link count."""
    return find_near_duplicates(Corpus(spark, sf_dir).table("documents"))


def run_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's toxicity with a lexicon trained on three quarters of the labels."""
    corpus = Corpus(spark, sf_dir)
    is_holdout = TOXICITY_HOLDOUT.contains
    scored = score_toxicity(corpus.table("documents"), corpus.toxicity_lexicon())
    return scored.select("doc_id", is_holdout.alias("held_out"), "score", "predicted")


def run_warc_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all pages to WARC files, then read them back and resolve revisit records."""
    warc_dir = new_scratch_folder(spark, "warc").path
    write_warc(Corpus(spark, sf_dir).table("pages"), warc_dir)
    return resolve_revisits(read_warc(spark, warc_dir))


def run_token_store(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Store all documents as token ids, then fetch each one through the index."""
    store_dir = new_scratch_folder(spark, "tokens").path
    write_token_store(
        Corpus(spark, sf_dir).table("documents"),
        load_storage_vocabulary(spark),
        store_dir,
    )
    store = TokenStore.open(spark, store_dir)
    fetched = store.read(store.doc_ids(spark))
    return fetched.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def run_substring_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate 20-word passages, keeping the first occurrence, and summarize each document."""
    deduplicated = remove_repeated_passages(Corpus(spark, sf_dir).table("documents"))
    normalized_text = F.trim(
        F.regexp_replace(F.coalesce("text", F.lit("")), f"{SPACE}+", " ")
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def run_decontamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's overlap with the benchmark and which items it matches."""
    corpus = Corpus(spark, sf_dir)
    return decontaminate(corpus.table("documents"), corpus.table("benchmark")).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
