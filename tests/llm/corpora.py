"""Small synthetic corpora for tests."""

from __future__ import annotations

from collections.abc import Iterable
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenorbook.llm.shards import ShardConfig
from tenorbook.sources.frames import create_local_df

Documents = list[tuple[int, str | None]]

# Small shards and a low fan-out let a few kilobytes exercise the terabyte-scale code paths.
MANY_SHARDS = ShardConfig(shard_bytes=8_000, fan_out=3)
LAYOUTS = [ShardConfig(), MANY_SHARDS]

SYLLABLES = [
    "ka",
    "Lo",
    "mi",
    "ré",
    "su",
    "ßt",
    "日本",
    "on",
    "ti",
    "😀",
    "a.",
    "X,",
    "\x00",
]
EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\t\r ",
    "word",
    "two words",
    "  ",
    "a\x1cb\x85c",
    "\n\nx\n\n",
]

# Output and intermediate column names used by the operators.
CLASHING_COLUMNS = (
    "n_words n_removed spans kept score predicted terms words ids part start length offset digest "
    "content payload original component_id node root stratum quality toxic item_ids held_out "
    "lang_pred place _shard _turn _salt _spans _item_ids _text_hash hub lane parcel"
).split()


def generate_words(
    rng: Random, count: int, syllables: list[str] = SYLLABLES
) -> list[str]:
    return ["".join(rng.choices(syllables, k=rng.randint(1, 6))) for _ in range(count)]


def join_with_random_whitespace(rng: Random, words: Iterable[str]) -> str:
    return "".join(
        word + rng.choice([" "] * 12 + ["\n", "  ", "\t", "\r\n"]) for word in words
    )


def apply_random_edits(rng: Random, words: list[str], num_edits: int) -> list[str]:
    words = list(words)
    for _ in range(num_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randrange(2)] = generate_words(rng, rng.randrange(2))
    return words


def generate_repetitive_corpus(seed: int = 0) -> Documents:
    """Generate exact and near duplicates, periodic texts and shared passages.

    The shared passages vary in length and alignment.
    """
    rng = Random(seed)
    texts = [
        join_with_random_whitespace(rng, generate_words(rng, rng.randrange(1, 150)))
        for _ in range(25)
    ]
    passage = generate_words(rng, 70)
    for length in range(12, 46):
        start = rng.randrange(20)
        segments = [
            generate_words(rng, rng.randrange(30)),
            passage[start : start + length],
            generate_words(rng, 9),
        ]
        texts.append(" ".join(sum(segments, [])))
    original = generate_words(rng, 160)
    texts += [
        " ".join(apply_random_edits(rng, original, num_edits))
        for num_edits in (0, 0, 1, 1, 2, 3, 5, 9, 20)
    ]
    texts += [
        join_with_random_whitespace(rng, original),
        " ".join(original).upper(),
        texts[0],
        texts[0],
    ]
    repeated_passage = " ".join(generate_words(rng, 30))
    texts += [
        f"{repeated_passage} and then {repeated_passage}",
        "a" * 199,
        "b" * 200,
        "c" * 201,
        "no yes " * 90,
    ]
    texts += EDGE_CASE_TEXTS * 2
    doc_ids = rng.sample(range(-50, 1000), len(texts) - 2) + [2**63 - 1, -(2**63)]
    rng.shuffle(doc_ids)
    return list(zip(doc_ids, texts))


def generate_long_texts(seed: int = 1) -> Documents:
    """Generate two texts of about 1 MB each that share only a passage near the end."""
    rng = Random(seed)
    shared_passage = generate_words(rng, 60)
    return [
        (
            doc_id,
            " ".join(
                generate_words(rng, 100_000) + shared_passage + generate_words(rng, 3)
            ),
        )
        for doc_id in (1, 2)
    ]


def create_docs_df(spark: SparkSession, docs: Documents) -> DataFrame:
    return create_local_df(spark, docs, "doc_id long, text string")


def add_clashing_columns_and_null_id(
    df: DataFrame, id_column: str = "doc_id"
) -> DataFrame:
    """Add columns that clash with operator column names, and a copy of one row with a null ID."""
    null_id_df = df.limit(1).withColumn(id_column, F.lit(None).cast("long"))
    extra_columns = {
        name: F.lit("clutter") for name in CLASHING_COLUMNS if name not in df.columns
    }
    return df.unionByName(null_id_df).withColumns(extra_columns)
