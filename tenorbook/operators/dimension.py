"""Build and maintain the indicator dimension, a parent-child hierarchy of report lines."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenorbook.books import UNCLASSIFIED
from tenorbook.functions.choices import first_match
from tenorbook.functions.dates import local_timestamp_literal
from tenorbook.operators.scaling import (
    broadcast_if_small,
    latest_per_key,
    with_row_number,
)
from tenorbook.schemas import INDICATORS
from tenorbook.sources.frames import create_local_df
from tenorbook.sources.scratch import materialize
from tenorbook.sources.tables import apply_defaults

MEMBER_COLUMNS = [name for name in INDICATORS.names if name not in INDICATORS.stamped]
EDITABLE_COLUMNS = ["funding_name", "funding_parent_id", "funding_level", "sort_order"]

UNKNOWN_MEMBER = (UNCLASSIFIED, "UNKNOWN", "Unclassified", None, -1, -1)

# Standard report lines in report order: (id, code, name, parent id, level, sort order).
STANDARD_LINES = (
    (1, "DP", "Sources of funds", None, 0, 1000000),
    (3, "DP01", "Deposits by tenor", 1, 1, 1010000),
    (7, "DP01001", "a. Demand", 3, 2, 1010100),
    (8, "DP01002", "b. 1-3 weeks", 3, 2, 1010101),
    (9, "DP01003", "c. 1-5 months", 3, 2, 1010102),
    (10, "DP01004", "d. 6 months", 3, 2, 1010103),
    (11, "DP01005", "e. 7 months", 3, 2, 1010104),
    (12, "DP01006", "f. 8-11 months", 3, 2, 1010105),
    (13, "DP01007", "g. 12 months", 3, 2, 1010106),
    (14, "DP01008", "h. 13 months", 3, 2, 1010107),
    (15, "DP01009", "i. 14-23 months", 3, 2, 1010108),
    (16, "DP010010", "j. 24-36 months", 3, 2, 1010109),
    (4, "DP02", "Deposits by segment", 1, 1, 1020000),
    (17, "DP02001", "a. Business", 4, 2, 1020100),
    (18, "DP02002", "b. Individual", 4, 2, 1020101),
    (2, "LN", "Uses of funds", None, 0, 2000000),
    (5, "LN01", "Loans by tenor", 2, 1, 2010000),
    (19, "LN01001", "a. Overdue", 5, 2, 2010100),
    (20, "LN01002", "b. Savings-backed", 5, 2, 2010101),
    (21, "LN01003", "c. VND at USD rate", 5, 2, 2010102),
    (22, "LN01004", "d. Short term", 5, 2, 2010103),
    (23, "LN01005", "e. Medium term", 5, 2, 2010104),
    (24, "LN01006", "f. Long, to 120 months", 5, 2, 2010105),
    (25, "LN01007", "g. Long, to 180 months", 5, 2, 2010106),
    (26, "LN01008", "h. Long, over 180 months", 5, 2, 2010107),
    (27, "LN01009", "i. Short term, risk weight ≥ 120%", 5, 2, 2010108),
    (28, "LN010010", "j. Medium term, risk weight ≥ 120%", 5, 2, 2010109),
    (29, "LN010011", "k. To 120 months, risk weight ≥ 120%", 5, 2, 2010110),
    (30, "LN010012", "l. To 180 months, risk weight ≥ 120%", 5, 2, 2010111),
    (31, "LN010013", "m. Over 180 months, risk weight ≥ 120%", 5, 2, 2010112),
    (6, "LN02", "Loans by segment", 2, 1, 2020000),
    (32, "LN02001", "a. Business", 6, 2, 2020100),
    (33, "LN02002", "b. Individual", 6, 2, 2020101),
)


def _create_members_df(spark: SparkSession, *members: tuple) -> DataFrame:
    ddl = ", ".join(f"{name} {INDICATORS.columns[name]}" for name in MEMBER_COLUMNS)
    return apply_defaults(create_local_df(spark, members, ddl), INDICATORS)


def build_standard_indicators(spark: SparkSession) -> DataFrame:
    """Build the default dimension of 33 standard lines for banks that don't supply their own."""
    return _create_members_df(spark, *STANDARD_LINES)


def find_missing_members(indicators: DataFrame, members: DataFrame) -> DataFrame:
    return members.join(indicators.select("funding_id"), "funding_id", "left_anti")


def insert_missing(indicators: DataFrame, members: DataFrame) -> DataFrame:
    """Insert members whose id is not in the dimension, leaving existing rows unchanged."""
    return indicators.unionByName(find_missing_members(indicators, members))


def with_unknown_member(indicators: DataFrame) -> DataFrame:
    """Add the unknown member if missing, so unclassified snapshot rows have a valid foreign key."""
    return insert_missing(
        indicators, _create_members_df(indicators.sparkSession, UNKNOWN_MEMBER)
    )


def validate_changes(changes: DataFrame, indicators: DataFrame) -> DataFrame:
    """Add a rejection ``reason`` to each requested change, or null if the change is valid."""
    parents = indicators.select(
        F.col("funding_id").alias("funding_parent_id"),
        F.lit(True).alias("parent_known"),
    )
    rejection_rules = [
        *((F.isnull(name), f"missing_{name}") for name in INDICATORS.required),
        *(
            (F.char_length(c) > limit, f"long_{c}")
            for c, limit in INDICATORS.max_length.items()
        ),
        (F.isnotnull("funding_parent_id") & F.isnull("parent_known"), "unknown_parent"),
    ]
    joined = changes.join(broadcast_if_small(parents), "funding_parent_id", "left")
    return joined.select(*changes.columns, first_match(rejection_rules).alias("reason"))


def update_members(
    indicators: DataFrame, changes: DataFrame, now: datetime
) -> DataFrame:
    """Update members matched by code, setting ``rec_updated_dt`` even if no attribute changed."""
    updates = changes.select(
        "funding_code",
        F.struct(
            *EDITABLE_COLUMNS, local_timestamp_literal(now).alias("rec_updated_dt")
        ).alias("new"),
    )
    exprs = {
        name: F.when(F.isnotnull("new"), F.col(f"new.{name}")).otherwise(F.col(name))
        for name in (*EDITABLE_COLUMNS, "rec_updated_dt")
    }
    return (
        indicators.join(updates, "funding_code", "left")
        .withColumns(exprs)
        .select(INDICATORS.names)
    )


def append_members(
    indicators: DataFrame, changes: DataFrame, now: datetime
) -> DataFrame:
    """Insert new codes, assigning surrogate keys in code order after the current maximum id."""
    max_id = indicators.agg(F.max("funding_id")).first()[0] or 0
    inserts = changes.join(
        indicators.select("funding_code"), "funding_code", "left_anti"
    )
    with_ids = with_row_number(inserts, [], ["funding_code"], "position").withColumn(
        "funding_id", F.col("position") + max_id
    )
    return indicators.unionByName(apply_defaults(with_ids, INDICATORS, now))


def apply_changes(
    indicators: DataFrame, valid_changes: DataFrame, now: datetime
) -> DataFrame:
    """Upsert the latest valid change for each code into the dimension."""
    latest_changes = latest_per_key(
        valid_changes, ["funding_code"], ["changed_at", "change_id"]
    )
    return append_members(
        update_members(indicators, latest_changes, now), latest_changes, now
    )


def build_closure_table(indicators: DataFrame) -> DataFrame:
    """Pair every indicator with itself and each of its ancestors, for drill-down at any depth.

    Each iteration doubles the depth covered. Traversal stops at a null or unknown parent or an
    already visited node, so it terminates even if manually edited data contains a cycle.
    """
    parent_ids = indicators.select(
        F.col("funding_parent_id").alias("funding_id")
    ).distinct()
    members = indicators.select("funding_id", "funding_code").join(
        parent_ids.withColumn("is_leaf", F.lit(False)), "funding_id", "left"
    )
    ancestors = indicators.select(
        F.col("funding_id").alias("ancestor_id"),
        F.col("funding_code").alias("ancestor_code"),
        F.isnull("funding_parent_id").alias("is_root"),
    )

    def keep_shortest_paths(paths: DataFrame) -> DataFrame:
        pairs = paths.groupBy("funding_id", "ancestor_id")
        return materialize(pairs.agg(F.min("distance").alias("distance")))

    self_and_parent = F.array("funding_id", "funding_parent_id")
    edges = F.posexplode(self_and_parent).alias("distance", "ancestor_id")
    paths, depth = (
        keep_shortest_paths(indicators.select("funding_id", edges).dropna()),
        1,
    )
    while not (frontier := paths.filter(F.col("distance") == depth)).isEmpty():
        suffixes = paths.select(
            F.col("funding_id").alias("via"),
            "ancestor_id",
            (F.col("distance") + depth).alias("distance"),
        )
        prefixes = frontier.select("funding_id", F.col("ancestor_id").alias("via"))
        extended_paths = prefixes.join(suffixes, "via")
        paths, depth = (
            keep_shortest_paths(paths.unionByName(extended_paths.drop("via"))),
            depth * 2,
        )

    enriched_paths = paths.join(members, "funding_id").join(ancestors, "ancestor_id")
    return enriched_paths.select(
        "funding_id",
        "ancestor_id",
        "funding_code",
        "ancestor_code",
        "distance",
        F.coalesce("is_leaf", F.lit(True)).alias("is_leaf"),
        "is_root",
    )
