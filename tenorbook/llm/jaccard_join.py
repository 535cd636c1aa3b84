"""An exact Jaccard self-join on word shingles using T-occurrence search.

1. Prefix filtering: compute document frequencies and sort each set's shingles rarest first. Similar
   sets must share a prefix shingle, so sets whose prefix has only unique shingles are pruned.
2. Deduplication: equal-sized sets that differ only in unique shingles have the same overlap with
   every other set and are merged. This covers exact duplicates and lightly edited templates.
3. Blocking: a shingle's leader is the lowest-ID set with it in its prefix. Each set joins one
   candidate group per leader. It has few leaders, as one near-duplicate leads most of its shingles.
4. Verification: search each group with DivideSkip on an inverted index. Large groups are split into
   slices, and each task handles a pair of slices (a tile). Tasks return link counts and a spanning
   forest, never the matching pairs.
5. Clustering: merge the forests into connected components.
"""

from __future__ import annotations

import math
from collections import defaultdict
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenorbook.llm.arrays import lengths_to_offsets, distinct
from tenorbook.llm.divide_skip import InvertedIndex
from tenorbook.llm.groups import (
    connected_components,
    salted_left_join,
    with_group_aggregates,
)
from tenorbook.llm.shards import HashCounts, ShardConfig, Shard, ShardedCorpus
from tenorbook.llm.tasks import Columns, select_documents, map_groups, release_shuffles
from tenorbook.llm.words import TokenizedTexts
from tenorbook.sources.scratch import materialize, new_scratch_folder, scratch_scope

SLICE_SHINGLES = 400_000
# Fixed overhead per set, measured in shingles. Also limits the number of tiny sets in a slice.
SET_WEIGHT = 200

_PROFILE_SCHEMA = (
    "doc_id long, row_id long, n_shingles long, n_shared long, digest binary, "
    "prefix array<long>, shared array<long>"
)
_LINK_SCHEMA = "digest binary, node long, root long, links long"


def find_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    count_links: bool = True,
    layout: ShardConfig = ShardConfig(),
    slice_shingles: int = SLICE_SHINGLES,
) -> DataFrame:
    """Link documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Text is split on ASCII whitespace and ASCII letters are lowercased. A text with fewer than
    ``shingle_words`` words forms a single shingle. Shingles are compared by 64-bit hash.

    Returns one row per document: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest ID in
    its component) and, if ``count_links`` is set, ``n_links`` (the number of linked documents).
    Counting takes time proportional to the number of links between distinct sets. Disabling it
    skips comparisons between already connected sets and produces the same components.

    Text that is null or has no words has no shingles or links. Rows with the same ID are returned
    and counted as separate documents, but belong to the same component.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    spark = docs.sparkSession
    join = _SimilarityJoin(Fraction(str(threshold)), shingle_words, slice_shingles)
    result_folder = new_scratch_folder(spark, "similar")
    with scratch_scope():
        shards = ShardedCorpus(select_documents(docs), layout)
        profiles = materialize(
            shards.visit_with_counts([join.shingles], join.profiles, _PROFILE_SCHEMA)
        )
        release_shuffles(spark)

        sets = _deduplicate_sets(profiles)
        assignments = join.seats(
            _assign_candidate_groups(sets), is_connected=F.lit(False)
        )
        links = (
            join.links(sets, assignments)
            if count_links
            else join.connecting_links(sets, assignments)
        )
        result_df = join.per_document(profiles, sets, links)
        result_df = materialize(
            result_df if count_links else result_df.drop("n_links"), result_folder
        )
    release_shuffles(spark)
    return result_df


def _deduplicate_sets(profiles: DataFrame) -> DataFrame:
    """Deduplicate candidate sets by digest and count the documents each one represents."""
    profile_cols = ("n_shingles", "n_shared", "prefix", "shared")
    return (
        profiles.filter(F.col("digest").isNotNull())
        .groupBy("digest")
        .agg(
            F.min("row_id").alias("set_id"),
            F.min("doc_id").alias("node"),
            F.count("*").alias("copies"),
            *(F.first(name).alias(name) for name in profile_cols),
        )
    )


def _assign_candidate_groups(sets: DataFrame) -> DataFrame:
    """Return one row per (set, leader) pair, ignoring shingles that occur in only one prefix."""
    member_cols = ["set_id", "node", "n_shingles"]
    prefixes = materialize(sets.select(*member_cols, "prefix"))
    postings = prefixes.select(*member_cols, F.explode("prefix").alias("shingle"))
    with_leaders = with_group_aggregates(
        postings, "shingle", "set_id", leader=(F.min, "set_id"), last=(F.max, "set_id")
    )
    return materialize(
        with_leaders.filter("leader != last").select(*member_cols, "leader").distinct()
    )


@dataclass(frozen=True)
class _SimilarityJoin:
    threshold: Fraction
    width: int
    slice_shingles: int

    def is_link(self, overlap, union_size):
        """Check the Jaccard threshold exactly. Accepts Spark columns or NumPy arrays."""
        return (
            overlap * self.threshold.denominator
            >= union_size * self.threshold.numerator
        )

    def seats(self, members: DataFrame, is_connected: Column) -> DataFrame:
        """Assign each member a ``slice`` and the slices to compare with, ``first`` to ``last``.

        Members known to be connected get separate slices and are compared only with the rest.
        """
        weight = F.col("n_shingles") + SET_WEIGHT
        load_aggs = {
            "loose_load": (F.sum, weight * (~is_connected).cast("int")),
            "connected_load": (F.sum, weight * is_connected.cast("int")),
        }
        unconnected_slices, connected_slices = (
            F.ceil(F.col(name) / self.slice_shingles) for name in load_aggs
        )
        set_hash = F.xxhash64("set_id")
        slice_id = F.when(
            is_connected, unconnected_slices + F.pmod(set_hash, connected_slices)
        ).otherwise(F.pmod(set_hash, unconnected_slices))
        tile_count = F.when(is_connected, unconnected_slices).otherwise(
            unconnected_slices + connected_slices
        )
        with_loads = with_group_aggregates(
            members, "leader", "set_id", **load_aggs
        ).filter(unconnected_slices > 0)
        assignments = with_loads.withColumns(
            {"slice": slice_id, "first": F.lit(0), "last": tile_count - 1}
        )
        return assignments.drop(*load_aggs)

    def links(self, sets: DataFrame, assignments: DataFrame) -> DataFrame:
        """Replicate each set to its assigned tiles (slice pairs) and search each tile for links."""
        assignment = F.struct("leader", "slice", "first", "last")
        tiles = (
            sets.drop("prefix")
            .join(
                assignments.groupBy("set_id").agg(
                    F.collect_list(assignment).alias("seats")
                ),
                "set_id",
            )
            .select("*", F.col("seats.leader").alias("leaders"), F.inline("seats"))
            .withColumn("other", F.explode(F.sequence("first", "last")))
            .withColumn("low_slice", F.least("slice", "other"))
            .withColumn("high_slice", F.greatest("slice", "other"))
            .drop("seats", "first", "last", "other")
            .groupBy("leader", "low_slice", "high_slice")
        )
        return materialize(map_groups(tiles, self.search, _LINK_SCHEMA))

    def connecting_links(self, sets: DataFrame, assignments: DataFrame) -> DataFrame:
        """Return a subset of links that preserves the connected components.

        Comparing adjacent slices is enough to merge most of a large group into one component. Only
        the members outside that component then need to be compared with every slice.
        """
        assignments = materialize(assignments)
        slice_id = F.col("slice")
        adjacent_range = {
            "first": F.greatest("first", slice_id - 1),
            "last": F.least("last", slice_id + 1),
        }
        links = self.links(sets, assignments.withColumns(adjacent_range))
        if (large_groups := assignments.filter("last > 1")).isEmpty():
            return links
        with_roots = large_groups.join(connected_components(links), "node", "left")
        with_roots = materialize(
            with_roots.withColumn("root", F.coalesce("root", "node"))
        )
        component_sizes = with_roots.groupBy("leader", "root").count()
        largest_components = component_sizes.groupBy("leader").agg(
            F.max(F.struct("count", "root")).root.alias("main")
        )
        members = materialize(
            salted_left_join(with_roots, largest_components, "leader", "set_id")
        )
        return links.union(self.links(sets, self.seats(members, F.expr("root = main"))))

    def per_document(
        self, profiles: DataFrame, sets: DataFrame, links: DataFrame
    ) -> DataFrame:
        link_counts = links.groupBy("digest").agg(F.sum("links").alias("links"))
        copies_are_linked = self.is_link(
            F.col("n_shared"), 2 * F.col("n_shingles") - F.col("n_shared")
        )
        n_links = F.when(copies_are_linked, F.col("copies") - 1).otherwise(
            0
        ) + F.coalesce("links", F.lit(0))
        set_stats = sets.join(link_counts, "digest", "left")
        set_stats = set_stats.select(
            "digest", F.col("node").alias("root"), n_links.alias("n_links")
        )

        docs = profiles.select("doc_id", "row_id", "n_shingles", "digest")
        docs = materialize(
            salted_left_join(docs, set_stats, "digest", "row_id").drop("digest")
        )
        doc_to_set_edges = docs.filter("n_links > 0").selectExpr(
            "doc_id AS node", "root"
        )
        roots = connected_components(
            links.select("node", "root").union(doc_to_set_edges)
        )
        roots = roots.withColumnRenamed("node", "doc_id")
        return salted_left_join(
            docs.drop("root"), roots, "doc_id", "row_id"
        ).selectExpr(
            "doc_id",
            "n_shingles",
            "coalesce(root, doc_id) AS component_id",
            "coalesce(n_links, 0) AS n_links",
        )

    def _sets(self, shard: Shard) -> list[np.ndarray]:
        words = TokenizedTexts(shard.texts, lower=True)
        starts, lengths, offsets = words.windows(self.width)
        hashes = words.window_hashes(starts, lengths)
        return [distinct(doc_hashes) for doc_hashes in np.split(hashes, offsets[1:-1])]

    def shingles(self, shard: Shard) -> np.ndarray:
        return np.concatenate(self._sets(shard))

    def profiles(self, shard: Shard, counts: HashCounts) -> Columns:
        """Compute each set's size and, for candidates, its digest, prefix and shared shingles."""
        sets = self._sets(shard)
        digests, prefixes, shared_sets, n_shared = (
            [None] * len(sets) for _ in range(4)
        )
        for row, shingles in enumerate(sets):
            doc_freqs = counts.of(shingles)
            shared = shingles[doc_freqs > 1].view(np.int64)
            prefix_length = len(shared) - math.ceil(self.threshold * len(shingles)) + 1
            if len(shared) and prefix_length > 0:
                prefix_indices = np.argsort(doc_freqs[doc_freqs > 1], kind="stable")[
                    :prefix_length
                ]
                digests[row] = xxhash.xxh3_128_digest(np.append(shared, len(shingles)))
                prefixes[row], shared_sets[row], n_shared[row] = (
                    shared[prefix_indices],
                    shared,
                    len(shared),
                )
        return {
            "doc_id": shard.rows["doc_id"],
            "row_id": (shard.number << 32) + np.arange(len(sets)),
            "n_shingles": [len(shingles) for shingles in sets],
            "n_shared": n_shared,
            "digest": digests,
            "prefix": prefixes,
            "shared": shared_sets,
        }

    def search(self, tile: pa.Table) -> Columns:
        """Match each set against earlier ones in size order; return link counts and components."""
        tile = tile.sort_by([("n_shingles", "ascending"), ("set_id", "ascending")])
        sizes, copies, nodes = (
            tile[name].to_numpy() for name in ("n_shingles", "copies", "node")
        )
        shared_sets = tile["shared"].combine_chunks()
        index = InvertedIndex(
            shared_sets.flatten().to_numpy(),
            lengths_to_offsets(shared_sets.value_lengths()),
        )
        link_counts = np.zeros(len(tile), np.int64)
        roots = nodes.copy()
        for query_id, candidate_mask in enumerate(_select_tile_pairs(tile)):
            min_overlap = math.ceil(self.threshold * int(sizes[query_id]))
            candidate_mask &= sizes >= min_overlap
            if not candidate_mask.any():
                continue
            matches, overlaps = index.search(query_id, min_overlap, candidate_mask)
            matches = matches[
                self.is_link(overlaps, sizes[query_id] + sizes[matches] - overlaps)
            ]
            link_counts[query_id] += copies[matches].sum()
            link_counts[matches] += copies[query_id]
            roots_to_merge = distinct(np.append(roots[matches], roots[query_id]))
            for root in roots_to_merge[1:]:
                roots[roots == root] = roots_to_merge[0]
        has_links = link_counts > 0
        return {
            "digest": tile["digest"].filter(has_links),
            "node": nodes[has_links],
            "root": roots[has_links],
            "links": link_counts[has_links],
        }


def _select_tile_pairs(tile: pa.Table) -> np.ndarray:
    """Return a lower-triangular mask of the set pairs to compare in this tile.

    To avoid double counting, a pair is compared only in the group of its smallest common leader,
    in the tile for its two slices.
    """
    leader, low_slice, high_slice = (
        tile[name][0].as_py() for name in ("leader", "low_slice", "high_slice")
    )
    pair_mask = np.tri(len(tile), k=-1, dtype=bool)
    if low_slice != high_slice:
        slices = tile["slice"].to_numpy()
        pair_mask &= slices[:, None] != slices
    members_by_leader = defaultdict(lambda: np.zeros(len(tile), bool))
    for row, leaders in enumerate(tile["leaders"].to_pylist()):
        for smaller_leader in (other for other in leaders if other < leader):
            pair_mask[row] &= ~members_by_leader[smaller_leader]
            members_by_leader[smaller_leader][row] = True
    return pair_mask
