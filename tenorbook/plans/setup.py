"""Create the warehouse and maintain its indicator dimension."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tenorbook.errors import ConstraintError
from tenorbook.operators import dimension
from tenorbook.operators.drafts import (
    INSTALLED,
    as_draft,
    evaluate_drafts,
    find_draft_violations,
    with_unknown_members,
)
from tenorbook.operators.quality import require_valid
from tenorbook.schemas import INDICATORS
from tenorbook.sources.scratch import materialize, scratch_scope
from tenorbook.sources.tables import apply_defaults
from tenorbook.sources.warehouse import Warehouse


def set_up(
    warehouse: Warehouse, indicators: DataFrame | None = None, strict: bool = True
) -> None:
    """Create the tables and seed the dimension, using the standard indicators by default.

    Idempotent: existing rows and members are preserved. Duplicate codes, unknown parents and
    overlong text are rejected; if ``strict`` is false, they are stored and the violations are
    logged in ``dimension_faults``.
    """
    if indicators is None:
        indicators = dimension.build_standard_indicators(warehouse.spark)
    require_valid(indicators, INDICATORS, "indicators")
    incoming = dimension.with_unknown_member(apply_defaults(indicators, INDICATORS))
    existing = warehouse.indicators.read()
    has_new_members = not dimension.find_missing_members(existing, incoming).isEmpty()
    merged = dimension.insert_missing(existing, incoming)
    violations = find_draft_violations(as_draft(merged))
    if has_new_members and (rows := violations.collect()):
        if strict:
            errors = (
                f"{row.rule}({row.column_name}) at id {row.funding_id}" for row in rows
            )
            raise ConstraintError(
                f"the indicators break their rules: {'; '.join(sorted(errors))}"
            )
        warehouse.dimension_faults.append(violations)

    for table in (warehouse.snapshots, warehouse.summary, warehouse.run_log):
        table.create()
    if has_new_members:
        warehouse.indicators.replace(merged)


def install_drafts(
    warehouse: Warehouse, drafts: DataFrame, snapshots: DataFrame | None = None
) -> tuple[DataFrame, DataFrame]:
    """Validate drafts in ``draft_id`` order and overwrite the dimension with the last valid one.

    Returns each draft's verdict, with the dimension active after it, and the row-level violations.
    Use ``as_draft`` to submit a single dimension. ``snapshots`` overrides the stored snapshots.
    """
    if snapshots is None:
        warehouse.snapshots.recover()
        snapshots = warehouse.snapshots.read()
    drafts = materialize(with_unknown_members(drafts))
    violations = materialize(find_draft_violations(drafts))
    referenced_ids = materialize(snapshots.groupBy("funding_id").count())

    # The unpartitioned window only processes one row per draft.
    installed_draft = F.when(
        F.col("verdict") == INSTALLED, F.struct("draft_id", "count")
    )
    active_draft = F.max(installed_draft).over(Window.orderBy("draft_id"))
    member_count = F.coalesce(
        active_draft["count"], F.lit(warehouse.indicators.read().count())
    )
    verdicts = materialize(
        evaluate_drafts(drafts, violations, referenced_ids)
        .join(drafts.groupBy("draft_id").count(), "draft_id")
        .withColumns(
            {"stored_draft_id": active_draft["draft_id"], "stored_lines": member_count}
        )
        .drop("count")
    )
    warehouse.dimension_faults.append(violations)
    if (last_valid_id := verdicts.agg(F.max("stored_draft_id")).first()[0]) is not None:
        warehouse.indicators.replace(drafts.filter(F.col("draft_id") == last_valid_id))
    return verdicts, violations


def change_indicators(
    warehouse: Warehouse, changes: DataFrame, now: datetime | None = None
) -> None:
    """Upsert indicators in a single write, and quarantine invalid changes with a reason."""
    existing = warehouse.indicators.read()
    validated = dimension.validate_changes(changes, existing)
    warehouse.refused_changes.append_missing(
        validated.filter(F.isnotnull("reason")).distinct()
    )
    with scratch_scope():
        accepted = validated.filter(F.isnull("reason"))
        updated = dimension.apply_changes(existing, accepted, now or datetime.now())
        warehouse.indicators.replace(updated)
