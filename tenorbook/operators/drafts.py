"""Validate complete drafts of the indicator dimension before one replaces the stored version."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tenorbook.books import UNCLASSIFIED
from tenorbook.functions.choices import first_match
from tenorbook.functions.exact import zero_if_null, total
from tenorbook.operators.dimension import MEMBER_COLUMNS, UNKNOWN_MEMBER
from tenorbook.schemas import INDICATORS

RULES = ("not_null", "max_length", "unique", "foreign_key")
IN_USE = "in_use"
INSTALLED = "installed"


def as_draft(indicators: DataFrame) -> DataFrame:
    """Convert a dimension to draft 0, numbering its lines in report order."""
    window = Window.partitionBy("draft_id").orderBy("sort_order", *MEMBER_COLUMNS)
    draft = indicators.withColumn("draft_id", F.lit(0).cast("bigint"))
    return draft.withColumn("line_no", F.row_number().over(window).cast("bigint"))


def with_unknown_members(drafts: DataFrame) -> DataFrame:
    """Append the unknown member as the last line of each draft that is missing its id."""
    has_member = F.bool_or(F.col("funding_id").eqNullSafe(UNCLASSIFIED))
    member_cols = {
        name: F.lit(value) for name, value in zip(MEMBER_COLUMNS, UNKNOWN_MEMBER)
    }
    inserts = (
        drafts.groupBy("draft_id")
        .agg(has_member.alias("has_member"), (F.max("line_no") + 1).alias("line_no"))
        .filter("NOT has_member")
        .withColumns(
            member_cols | dict.fromkeys(INDICATORS.stamped, F.localtimestamp())
        )
    )
    return drafts.unionByName(inserts.drop("has_member"))


def find_draft_violations(drafts: DataFrame) -> DataFrame:
    """Return one row per line, violated ``rule`` and ``column_name`` within each draft.

    All lines that share a duplicate id or code are flagged. Strings are compared exactly, and
    their length is measured in characters, including trailing spaces.
    """
    parents = drafts.selectExpr(
        "draft_id", "funding_id AS funding_parent_id", "true AS has_parent"
    )
    checks = {("not_null", name): F.isnull(name) for name in INDICATORS.not_null}
    for name, limit in INDICATORS.max_length.items():
        checks["max_length", name] = F.char_length(name) > limit
    for name in (*INDICATORS.key, *INDICATORS.unique):
        checks["unique", name] = (
            F.count(name).over(Window.partitionBy("draft_id", name)) > 1
        )
    is_orphan = F.isnotnull("funding_parent_id") & F.isnull("has_parent")
    checks["foreign_key", "funding_parent_id"] = is_orphan

    violations = (
        F.when(
            is_violated,
            F.struct(F.lit(rule).alias("rule"), F.lit(name).alias("column_name")),
        )
        for (rule, name), is_violated in checks.items()
    )
    return (
        drafts.join(parents.distinct(), ["draft_id", "funding_parent_id"], "left")
        .withColumn("faults", F.array(*violations))
        .selectExpr(
            "draft_id",
            "line_no",
            "funding_id",
            "funding_code",
            "inline(array_compact(faults))",
        )
    )


def evaluate_drafts(
    drafts: DataFrame, violations: DataFrame, used_ids: DataFrame
) -> DataFrame:
    """Return each draft's ``verdict``: the first violated rule, ``in_use`` or ``installed``.

    ``used_ids`` holds the ``count`` of snapshot rows per ``funding_id``. A draft that is missing
    one of these ids would orphan those rows.
    """
    total_ids, total_rows = used_ids.agg(F.count("*"), total("count")).first()
    id_coverage = (
        drafts.select("draft_id", "funding_id")
        .distinct()
        .join(used_ids, "funding_id", "left")
        .groupBy("draft_id")
        .agg(
            (total_ids - F.count("count")).alias("missing_ids"),
            (total_rows - total("count")).alias("orphaned_rows"),
        )
    )
    violation_summary = violations.groupBy("draft_id").agg(
        F.count_distinct("line_no").alias("faulty_lines"),
        F.collect_set("rule").alias("rules"),
    )
    rejection_rules = [(F.array_contains("rules", rule), rule) for rule in RULES]
    verdict = first_match(
        [*rejection_rules, (F.col("missing_ids") > 0, IN_USE)], INSTALLED
    )
    return id_coverage.join(violation_summary, "draft_id", "left").select(
        "draft_id",
        verdict.alias("verdict"),
        zero_if_null("faulty_lines").alias("faulty_lines"),
        "missing_ids",
        "orphaned_rows",
    )
