"""Strict parsing of CSV fields.

Spark's casts are lenient: they accept ``1e3`` as a rate and ``2024-1-5`` as a date. Here each
field is validated against the pattern for its type before it is cast.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tenorbook.schemas import RATE

_INTEGER_PATTERN = r"-?[0-9]+"
_TYPE_PATTERNS = {
    "date": r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}",
    "int": _INTEGER_PATTERN,
    "bigint": _INTEGER_PATTERN,
    RATE: _INTEGER_PATTERN + r"(?:\.[0-9]+)?",
}


def parse_field(text: Column, sql_type: str, max_length: int | None = None) -> Column:
    """Parse a field as ``sql_type``, returning null if it is empty or invalid for its column.

    Spaces around dates and numbers are trimmed. Strings are left unchanged.
    """
    if sql_type == "string":
        return (
            text
            if max_length is None
            else F.when(F.char_length(text) <= max_length, text)
        )
    return F.when(
        text.rlike(rf"\A *{_TYPE_PATTERNS[sql_type]} *\z"),
        F.trim(text).try_cast(sql_type),
    )
