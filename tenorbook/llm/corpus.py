"""Corpus table reader and configuration for the built-in jobs."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tenorbook.llm.tokens import Vocabulary, get_tokenizer_path
from tenorbook.llm.toxicity import Lexicon, learn_lexicon


@dataclass(frozen=True)
class Holdout:
    """A fold of documents held out from training, selected by the CRC32 of ``doc_id``."""

    folds: int
    fold: int

    @property
    def contains(self) -> Column:
        return F.crc32(F.col("doc_id").cast("string")) % self.folds == self.fold


LANGUAGE_HOLDOUT = Holdout(folds=3, fold=1)
TOXICITY_HOLDOUT = Holdout(folds=4, fold=2)


@dataclass(frozen=True)
class Corpus:
    """Reads ``documents``, ``labels``, ``benchmark`` and ``pages`` from ``<table>.parquet``."""

    spark: SparkSession
    folder: str

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/{name}.parquet")

    def toxicity_lexicon(self) -> Lexicon:
        train_labels = self.table("labels").filter(~TOXICITY_HOLDOUT.contains)
        return learn_lexicon(self.table("documents"), train_labels)


def load_packing_vocabulary(spark: SparkSession) -> Vocabulary:
    return Vocabulary.load(spark, get_tokenizer_path("word_bpe_49k.json"), end_id=1)


def load_storage_vocabulary(spark: SparkSession) -> Vocabulary:
    return Vocabulary.load(spark, get_tokenizer_path("byte_bpe_50k.json"), end_id=0)
