"""The bank's deposit and loan books and their report lines.

Codes are opaque: ``DP01001`` is a prefix of its sibling ``DP010010``, so they are always
compared by exact match.
"""

from __future__ import annotations

from dataclasses import dataclass

UNCLASSIFIED = -1
"""The ``funding_id`` of a row without a bucket, and of the dimension's unknown member."""

BUSINESS = "Business"
"""The only segment text that counts as business. Case and spaces matter."""


@dataclass(frozen=True)
class Book:
    """One side of the balance sheet."""

    name: str
    ftp_column: str
    segment_column: str
    section_code: str
    total_code: str
    segment_total_code: str
    business_code: str
    individual_code: str
    rule_buckets: tuple[str, ...]
    manual_buckets: tuple[str, ...] = ()

    @property
    def buckets(self) -> tuple[str, ...]:
        return self.rule_buckets + self.manual_buckets

    @property
    def segments(self) -> tuple[str, str]:
        return self.business_code, self.individual_code

    @property
    def computed_lines(self) -> tuple[str, ...]:
        """Report lines aggregated from accounts rather than copied from another line."""
        return self.total_code, *self.buckets, *self.segments

    @property
    def totals(self) -> tuple[str, str, str]:
        """The three report lines that each show the book total."""
        return self.section_code, self.total_code, self.segment_total_code


# Each book's report codes. Buckets are in report order.
DEPOSITS = Book(
    name="dp",
    ftp_column="vof_rate",
    segment_column="account_type",
    section_code="DP",
    total_code="DP01",
    segment_total_code="DP02",
    business_code="DP02001",
    individual_code="DP02002",
    rule_buckets=(
        "DP01001",
        "DP01002",
        "DP01003",
        "DP01004",
        "DP01005",
        "DP01006",
        "DP01007",
        "DP01008",
        "DP01009",
        "DP010010",
    ),
)

LOANS = Book(
    name="ln",
    ftp_column="cof_rate",
    segment_column="customer_type",
    section_code="LN",
    total_code="LN01",
    segment_total_code="LN02",
    business_code="LN02001",
    individual_code="LN02002",
    rule_buckets=(
        "LN01001",
        "LN01002",
        "LN01003",
        "LN01004",
        "LN01005",
        "LN01006",
        "LN01007",
        "LN01008",
    ),
    # Risk-weight lines. Snapshots have no risk weight, so these are only assigned manually.
    manual_buckets=("LN01009", "LN010010", "LN010011", "LN010012", "LN010013"),
)

BOOKS = (DEPOSITS, LOANS)
BOOK_NAMES = tuple(book.name for book in BOOKS)
BUCKET_CODES = DEPOSITS.buckets + LOANS.buckets
REPORT_CODES = tuple(
    code for book in BOOKS for code in book.totals + book.buckets + book.segments
)
