"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the corpus directory, which
supplies labels and the benchmark. All but the last return the ``documents`` schema, dropping extra
columns and rows with a null id. Null or empty text passes through every stage and is packed as a
single EOS token. Texts are processed in full, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenorbook.llm.corpus import Corpus, load_packing_vocabulary
from tenorbook.llm.decontamination import decontaminate
from tenorbook.llm.jaccard_join import find_near_duplicates
from tenorbook.llm.packing import pack_documents
from tenorbook.llm.substring_dedup import remove_repeated_passages
from tenorbook.llm.toxicity import score_toxicity
from tenorbook.sources.scratch import materialize, new_scratch_folder, scratch_scope

METADATA = ("lang", "source", "n_chars")
COLUMNS = ("doc_id", "text", *METADATA)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a lexicon learned from corpus labels. Duplicates score the same."""
    lexicon = Corpus(spark, sf_dir).toxicity_lexicon()
    scored = score_toxicity(docs, lexicon, carry=("text", *METADATA))
    return scored.filter("predicted = 0").select(*COLUMNS)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster, breaking ties by text."""
    canonical_ids = find_near_duplicates(docs, count_links=False).filter(
        "doc_id = component_id"
    )
    # Partial aggregation runs before the shuffle, so a skewed id cannot overload a single task.
    deduplicated = docs.groupBy("doc_id").agg(
        F.min(F.struct("text", *METADATA)).alias("first")
    )
    return deduplicated.join(canonical_ids, "doc_id", "left_semi").select(
        "doc_id", "first.*"
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep only the first occurrence of each passage. Drop documents that lose all their words."""
    return _apply_text_removal(
        remove_repeated_passages(docs, carry=METADATA), "n_removed"
    )


def cut_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove benchmark text from every row. Drop documents that lose all their words."""
    benchmark = Corpus(spark, sf_dir).table("benchmark")
    return _apply_text_removal(decontaminate(docs, benchmark, carry=METADATA), "n_hit")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences, returning each chunk's token ids and position."""
    return pack_documents(docs, load_packing_vocabulary(spark)).withColumn(
        "ids_crc32", F.crc32("ids")
    )


def _apply_text_removal(trimmed_docs: DataFrame, removed_count_col: str) -> DataFrame:
    is_unchanged = F.col(removed_count_col) == 0
    n_chars = F.when(is_unchanged, F.col("n_chars")).otherwise(F.length("text"))
    retained_docs = trimmed_docs.filter(
        is_unchanged | (F.col(removed_count_col) < F.col("n_words"))
    )
    return retained_docs.withColumn("n_chars", n_chars).select(*COLUMNS)


STAGES = [
    ("toxicity", drop_toxic),
    ("jaccard_join", drop_near_copies),
    ("substring_dedup", cut_repeated_passages),
    ("decontamination", cut_benchmark_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each output as Parquet.

    Once an output is written, the stage's scratch files and the previous output are deleted, so the
    shared directory never holds more than two versions of the corpus.
    """
    docs = Corpus(spark, sf_dir).table("documents")
    previous_folder = None
    for name, stage in STAGES:
        output_folder = new_scratch_folder(spark, name)
        with scratch_scope():
            docs = materialize(stage(spark, docs, sf_dir), output_folder)
        if previous_folder is not None:
            previous_folder.discard()
        previous_folder = output_folder
    return docs
