"""Date keys, tenors, date filters and timezone-naive timestamp arithmetic."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from tenorbook.functions.exact import as_column

ONE_DAY = timedelta(days=1)
DAY_KEY = "year(process_dt) * 10000 + month(process_dt) * 100 + day(process_dt)"
TENOR = "datediff(maturity_date, open_date)"


def day_key() -> Column:
    """Return ``process_dt`` as a yyyyMMdd integer."""
    return F.expr(DAY_KEY)


def month_start(column: str = "process_dt") -> Column:
    return F.expr(f"trunc(CAST({column} AS DATE), 'month')")


def day_bit() -> Column:
    """Encode the day of month of ``process_dt`` as a bit, for aggregation with ``bit_or``."""
    return F.expr("shiftleft(1L, day(process_dt))")


def days_from_bitmask(bitmask: str) -> Column:
    """Decode a :func:`day_bit` bitmask into dates in the month of ``month_start``."""
    month_dates = "sequence(month_start, last_day(month_start))"
    return F.expr(
        f"filter({month_dates}, candidate -> getbit({bitmask}, day(candidate)) = 1)"
    )


def tenor_days() -> Column:
    """Return an account's original term in days, not its remaining term."""
    return F.expr(TENOR)


def in_dates(days: Iterable[date], column: str = "process_dt") -> Column:
    """Check whether ``column`` is in ``days``, using literals to allow predicate pushdown."""
    sorted_days = sorted(set(days))
    if not sorted_days:
        return F.lit(False)
    literals = [f"DATE '{day.isoformat()}'" for day in sorted_days]
    if (sorted_days[-1] - sorted_days[0]).days + 1 == len(sorted_days):
        return F.expr(f"{column} >= {literals[0]} AND {column} <= {literals[-1]}")
    return F.expr(f"{column} IN ({', '.join(literals)})")


def local_timestamp_literal(timestamp: date) -> Column:
    """Return a ``timestamp_ntz`` literal, which is independent of the session time zone."""
    return F.lit(timestamp.isoformat()).cast("timestamp_ntz")


def _exact_seconds(start: Column | str, end: Column | str) -> Column:
    return (as_column(end) - as_column(start)).cast("decimal(20,6)")


def micros_between(start: Column | str, end: Column | str) -> Column:
    return (_exact_seconds(start, end) * 1_000_000).cast("bigint")


def second_boundaries_between(start: Column | str, end: Column | str) -> Column:
    """Count the second boundaries crossed between two timezone-naive timestamps.

    For example, 10.9 to 11.1 gives 1, and 10.1 to 10.9 gives 0.
    """
    epoch = local_timestamp_literal(date(1970, 1, 1))
    whole_seconds = F.floor(_exact_seconds(epoch, end)) - F.floor(
        _exact_seconds(epoch, start)
    )
    return whole_seconds.cast("bigint")


def run_date_or_yesterday(run_date: date | None) -> date:
    return run_date or date.today() - ONE_DAY


def date_range(start: date, end: date) -> list[date]:
    """Return all dates from ``start`` to ``end``, inclusive."""
    return [start + timedelta(days=offset) for offset in range((end - start).days + 1)]


def month_end(day: date) -> date:
    if day.month == 12:
        return day.replace(day=31)
    return date(day.year, day.month + 1, 1) - ONE_DAY


def month_to_date(days: Iterable[date]) -> list[date]:
    """Return the dates needed to compute month-to-date metrics for ``days``."""
    latest_by_month = {day.replace(day=1): day for day in sorted(days)}
    return [
        day for start, end in latest_by_month.items() for day in date_range(start, end)
    ]


def rest_of_month(days: Iterable[date]) -> list[date]:
    """Return the dates whose month-to-date metrics depend on ``days``."""
    earliest_by_month = {month_end(day): day for day in sorted(days, reverse=True)}
    return sorted(
        day
        for end, start in earliest_by_month.items()
        for day in date_range(start, end)
    )
