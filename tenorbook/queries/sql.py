"""DuckDB SQL reference queries used to validate the Spark results.

Each statement lives in a ``.sql`` file named after the query, next to its code. Two macros keep
the files short: ``${name}`` includes another SQL file, and ``@ratio[a | b | n]`` computes ``a / b``
rounded exactly to ``n`` decimal places, which DuckDB's floating-point division can't guarantee.
"""

from __future__ import annotations

import re
from decimal import Decimal
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def _expand_ratio_macro(match: re.Match) -> str:
    numerator, denominator, scale = (arg.strip() for arg in match[1].split("|"))
    cents = f"CAST(({numerator}) * 100 AS HUGEINT)"
    divisor = f"nullif(CAST({denominator} AS HUGEINT) * 100, 0)"
    doubled_dividend = f"2 * abs({cents}) * {10 ** int(scale)}"
    unscaled_value = (
        f"sign({cents}) * (({doubled_dividend} + {divisor}) // (2 * {divisor}))"
    )
    return f"(CAST({unscaled_value} AS DECIMAL(28, 0)) * {Decimal(1).scaleb(-int(scale)):f})"


def expand_macros(sql: str) -> str:
    """Expand the include and ratio macros in ``sql``."""
    inlined_sql = re.sub(
        r"\$\{(\w+)\}", lambda match: f"\n{load_statement(match[1])}\n", sql
    )
    return re.sub(r"@ratio\[([^\]]+)\]", _expand_ratio_macro, inlined_sql)


def load_statement(name: str) -> str:
    """Load a query's expanded SQL, which expects views named after the extract tables."""
    return expand_macros(_SQL_FILES[name].read_text(encoding="utf-8"))


def has_statement(name: str) -> bool:
    return name in _SQL_FILES
