"""Business rules for classifying accounts and ratios."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from tenorbook.books import BOOKS, BUCKET_CODES, BUSINESS, DEPOSITS, Book
from tenorbook.functions.choices import (
    code_array,
    first_match,
    isin_codes,
    upper_bound_cases,
)
from tenorbook.functions.dates import TENOR
from tenorbook.functions.exact import to_wide_decimal

# Deposit buckets and the maximum original tenor of each, in days.
DEMAND_BUCKET = "DP01001"
DEPOSIT_TENOR_LIMITS = {
    "DP01002": 24,
    "DP01003": 165,
    "DP01004": 195,
    "DP01005": 225,
    "DP01006": 345,
    "DP01007": 375,
    "DP01008": 405,
    "DP01009": 705,
}
OTHER_DEPOSITS_BUCKET = "DP010010"

# Loan buckets in priority order: overdue, two products, then by maximum tenor in days.
OVERDUE_BUCKET = "LN01001"
LOAN_PRODUCTS = {"LN01002": "CV CCSTK", "LN01003": "CV VND LS USD"}
LOAN_TENOR_LIMITS = {"LN01004": 365, "LN01005": 1825, "LN01006": 3650, "LN01007": 5475}
OTHER_LOANS_BUCKET = "LN01008"

# The loan-to-deposit ratio is green below the limit and red above the alarm threshold.
LDR_LIMIT = Decimal("0.85")
LDR_ALARM = Decimal("0.9")

# Arrears bands and their maximum days past due. The last band has no upper bound.
ARREARS_BANDS = ("current", "1-30", "31-60", "61-90", "91+")
ARREARS_LIMITS = (0, 30, 60, 90)


def serialize_rules() -> str:
    """Serialize the classification rules, to detect stored aggregates built with other rules."""
    return repr(
        (BOOKS, BUSINESS, DEPOSIT_TENOR_LIMITS, LOAN_TENOR_LIMITS, LOAN_PRODUCTS)
    )


def in_book(book: Book) -> Column:
    return F.col("book") == book.name


def per_book(build_expr: Callable[[Book], object]) -> Column:
    """Build a CASE expression on the row's book. Spark folds it away over a union of the books."""
    return first_match((in_book(book), build_expr(book)) for book in BOOKS)


def book_for_code(column: str, get_codes: Callable[[Book], Iterable[str]]) -> Column:
    """Return the name of the book whose codes include the column's value, or null."""
    return first_match(
        (isin_codes(column, get_codes(book)), book.name) for book in BOOKS
    )


def _bucket_case(rules: Iterable[tuple[str, str]], default_code: str) -> Column:
    cases = " ".join(
        f"WHEN {condition} THEN {BUCKET_CODES.index(code)}" for condition, code in rules
    )
    return F.expr(f"CASE {cases} ELSE {BUCKET_CODES.index(default_code)} END")


def _tenor_rules(limits: Mapping[str, int]) -> list[tuple[str, str]]:
    return [(f"{TENOR} <= {max_tenor}", code) for code, max_tenor in limits.items()]


def deposit_bucket_no() -> Column:
    """Return a deposit's bucket index based on its open and maturity dates.

    Early settlement can overwrite the maturity date, so zero, negative and unknown tenors are
    expected. They share the last bucket with the longest terms.
    """
    rules = [
        ("maturity_date IS NULL", DEMAND_BUCKET),
        (f"{TENOR} <= 0", OTHER_DEPOSITS_BUCKET),
        *_tenor_rules(DEPOSIT_TENOR_LIMITS),
    ]
    return _bucket_case(rules, OTHER_DEPOSITS_BUCKET)


def loan_bucket_no() -> Column:
    """Return a loan's bucket index based on its arrears, product and tenor."""
    rules = [
        ("day_past_due > 0", OVERDUE_BUCKET),
        *(
            (f"account_type = '{product}'", code)
            for code, product in LOAN_PRODUCTS.items()
        ),
        *_tenor_rules(LOAN_TENOR_LIMITS),
    ]
    return _bucket_case(rules, OTHER_LOANS_BUCKET)


def rule_bucket_no() -> Column:
    """Return the rule-based bucket for a row of either book, ignoring manual overrides.

    The result is an index into ``BUCKET_CODES``, since grouping by an integer is much faster.
    """
    return F.when(in_book(DEPOSITS), deposit_bucket_no()).otherwise(loan_bucket_no())


def bucket_code(bucket_index: Column) -> Column:
    return code_array(BUCKET_CODES)[bucket_index]


def segment_text() -> Column:
    """Return the raw segment: ``account_type`` for deposits, ``customer_type`` for loans."""
    return per_book(lambda book: F.col(book.segment_column))


def is_business() -> Column:
    return segment_text().eqNullSafe(BUSINESS)


def segment_name() -> Column:
    return F.when(is_business(), "business").otherwise("individual")


def segment_code(business_flag: Column) -> Column:
    return per_book(
        lambda b: F.when(business_flag, b.business_code).otherwise(b.individual_code)
    )


def ldr_band(loans: Column | str, deposits: Column | str) -> Column:
    """Return the loan-to-deposit ratio's colour band without dividing, or null if undefined."""
    divisor = F.abs(F.nullif(to_wide_decimal(deposits), F.lit(0)))
    dividend = to_wide_decimal(loans) * F.signum(deposits).cast("int")
    return (
        F.when(dividend < divisor * F.lit(LDR_LIMIT), "green")
        .when(dividend <= divisor * F.lit(LDR_ALARM), "yellow")
        .when(dividend > divisor * F.lit(LDR_ALARM), "red")
    )


def arrears_stage() -> Column:
    """Return the index into :data:`ARREARS_BANDS` for a loan's days past due."""
    limits = dict(enumerate(ARREARS_LIMITS))
    return first_match(upper_bound_cases(F.col("day_past_due"), limits), len(limits))


def arrears_band() -> Column:
    limits = dict(zip(ARREARS_BANDS, ARREARS_LIMITS))
    return first_match(
        upper_bound_cases(F.col("day_past_due"), limits), ARREARS_BANDS[-1]
    )
