"""Input split sizing, which limits how much file data each task reads."""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Account rows expand to about 20x their Parquet size when sorted or hashed.
SPLIT_BYTES = 16 * 1024 * 1024

_SPLIT_SIZE_CONFIG_KEY = "spark.sql.files.maxPartitionBytes"


def _parse_byte_size(size: str) -> int:
    number, unit = re.match(r"\s*(\d+)([kmgtp]?)", size.lower()).groups()
    return int(number) * 1024 ** "bkmgtp".index(unit or "b")


@contextmanager
def small_splits(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap the input split size so that each split fits in a task's memory.

    Larger tables then produce more tasks rather than larger ones. The session's setting is left
    unchanged if it is already within the cap, and is otherwise restored on exit.
    """
    if _parse_byte_size(spark.conf.get(_SPLIT_SIZE_CONFIG_KEY)) <= SPLIT_BYTES:
        yield
        return
    original_size = spark.conf.get(_SPLIT_SIZE_CONFIG_KEY, None)
    spark.conf.set(_SPLIT_SIZE_CONFIG_KEY, SPLIT_BYTES)
    try:
        yield
    finally:
        if original_size is None:
            spark.conf.unset(_SPLIT_SIZE_CONFIG_KEY)
        else:
            spark.conf.set(_SPLIT_SIZE_CONFIG_KEY, original_size)
