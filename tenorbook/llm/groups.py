"""Skew-resistant group aggregations, joins and connected components."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tenorbook.sources.scratch import materialize

AggregateSpec = tuple[Callable[[Column | str], Column], Column | str]


def _with_salt(df: DataFrame, spread: str) -> DataFrame:
    """Add a salt that splits a key with a third of all rows into average-sized partitions."""
    salt_count = math.ceil(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")) / 3
    )
    return df.withColumn("_salt", F.pmod(F.xxhash64(spread), F.lit(salt_count)))


def with_group_aggregates(
    df: DataFrame, key: str, spread: str, **aggregates: AggregateSpec
) -> DataFrame:
    """Add aggregates per non-null ``key``, each specified as ``(F.min, F.max or F.sum, value)``.

    Rows are salted by the ``spread`` column, so the final merge sees one partial result per salt.
    """
    salted_df = _with_salt(df, spread)
    partial_aggs_df = salted_df.groupBy(key, "_salt").agg(
        *(agg_fn(value).alias(name) for name, (agg_fn, value) in aggregates.items())
    )
    key_window = Window.partitionBy(key)
    final_aggs = {
        name: agg_fn(name).over(key_window) for name, (agg_fn, _) in aggregates.items()
    }
    return salted_df.join(partial_aggs_df.withColumns(final_aggs), [key, "_salt"]).drop(
        "_salt"
    )


def salted_left_join(
    df: DataFrame, lookup_df: DataFrame, key: str, spread: str
) -> DataFrame:
    """Left-join a lookup table with one row per ``key``, salting ``df`` by column ``spread``."""
    salted_df = _with_salt(df, spread)
    salted_lookup_df = salted_df.select(key, "_salt").distinct().join(lookup_df, key)
    return salted_df.join(salted_lookup_df, [key, "_salt"], "left").drop("_salt")


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node in a graph of ``(node, root)`` edges to the smallest node in its component.

    The smallest node itself has no output row. Alternates the large-star and small-star steps of
    Kiveris et al. (2014), which converge in a logarithmic number of iterations in practice.
    """
    oriented_edges = edges.select(
        F.greatest("node", "root").alias("node"), F.least("node", "root").alias("root")
    )
    edges = materialize(oriented_edges.filter("node != root").distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(materialize(_large_star(edges))))
    return edges


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, node, root, root, node) AS (node, other)")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one neighbour."""
    edges_by_node = _symmetrize_edges(edges).groupBy("node")
    neighbour_bounds = edges_by_node.agg(
        F.min("other").alias("lowest"), F.max("other").alias("highest")
    )
    return neighbour_bounds.filter("lowest < node AND lowest != highest").isEmpty()


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    neighbours = with_group_aggregates(
        _symmetrize_edges(edges), "node", "other", lowest=(F.min, "other")
    )
    larger_neighbours = neighbours.filter("other > node")
    return larger_neighbours.selectExpr(
        "other AS node", "least(node, lowest) AS root"
    ).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    neighbours = with_group_aggregates(edges, "node", "root", lowest=(F.min, "root"))
    return neighbours.selectExpr(
        "if(root = lowest, node, root) AS node", "lowest AS root"
    ).distinct()
