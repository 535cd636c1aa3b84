"""Helpers for building CASE WHEN expressions and literal code lists."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def first_match(
    cases: Iterable[tuple[Column, object]], otherwise: object = None
) -> Column:
    """Return the value of the first case whose condition is true."""
    first, *rest = cases
    case_expr = F.when(*first)
    for condition, value in rest:
        case_expr = case_expr.when(condition, value)
    return case_expr if otherwise is None else case_expr.otherwise(otherwise)


def upper_bound_cases(
    value: Column, limits: Mapping[object, int]
) -> list[tuple[Column, object]]:
    """Build ``(condition, label)`` cases that bucket ``value`` by inclusive upper bound."""
    return [(value <= limit, label) for label, limit in limits.items()]


def _to_sql_list(codes: Iterable[str]) -> str:
    return ", ".join(f"'{code}'" for code in codes)


def isin_codes(column: str, codes: Iterable[str]) -> Column:
    """Build ``isin`` for library-defined codes in one JVM call instead of several per code."""
    return F.expr(f"{column} IN ({_to_sql_list(codes)})")


def code_array(codes: Iterable[str]) -> Column:
    return F.expr(f"array({_to_sql_list(codes)})")


def code_index(column: str, codes: Iterable[str]) -> Column:
    """Return the zero-based index of the column's value in ``codes``, or -1 if not found."""
    return F.array_position(code_array(codes), F.col(column)).cast("int") - 1
