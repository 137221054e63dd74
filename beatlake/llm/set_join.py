"""An exact, size-aware Jaccard self-join of distinct sets.

Small sets enumerate their two-element subsets and match on shared subsets. Large sets would have
too many subsets, so they scan the inverted lists of single elements. The size boundary minimizes
the combined estimated cost (Deng, Tao and Li, "Overlap set similarity joins with theoretical
guarantees", 2018). Both kinds of *signature* use prefix filtering: they come only from a set's
rarest elements, which must include the first element it shares with any similar set.

Candidate pairs are never shuffled. Inverted lists with the same minimum node form a *cell*, and
each set is replicated to its few cells. A task reads a *tile*, which is a cell or a bounded part
of one, and verifies the candidates locally.

Input columns are ``node`` (a unique long), ``size``, ``shared`` (the elements that also occur in
other sets, rarest first in a global order) and ``scan_cost`` (the summed frequency of the shared
elements in the prefix).
"""

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from beatlake.llm.arrays import lengths_to_offsets, parent_indices, concat_ranges
from beatlake.llm.groups import salted_join
from beatlake.operators.components import connected_components
from beatlake.operators.ranking import most_frequent
from beatlake.storage.scratch import Workspace

# Approximate cost of shuffling one signature, measured in inverted list entries scanned.
SIGNATURE_COST = 100
# Fixed per-set overhead in a tile, added to the set's element count.
SET_WEIGHT = 200


@dataclass(frozen=True)
class SetSimilarityJoin:
    """Joins sets whose Jaccard similarity is at least ``percent`` / 100.

    ``boundary`` overrides the maximum size of a small set, and ``slice_weight`` is roughly the
    number of elements in half a tile. Neither affects the results.
    """

    percent: int = 80
    boundary: int | None = None
    slice_weight: int = 500_000

    def __post_init__(self):
        if not 50 < self.percent <= 100:
            raise ValueError(
                "percent must be above 50, so that similar sets share two elements"
            )

    def links(self, workspace: Workspace, sets: DataFrame) -> DataFrame:
        """Return all similar node pairs ``a`` < ``b``, with their ``similarity``."""
        members, _ = self._members(workspace, sets)
        members = members.withColumns(
            {"component": F.col("node"), "settled": F.lit(False)}
        )
        return self._scan(
            self._open_tiles(workspace, members), sets, spanning=False
        ).distinct()

    def components(self, workspace: Workspace, sets: DataFrame) -> DataFrame:
        """Return the connected ``component`` of each linked ``node`` without finding every edge.

        A first pass over adjacent slices of each cell connects most of any large cluster of
        near-duplicates in linear time. That covers all pairs in cells of up to three slices. In
        larger cells, a second pass compares only the sets outside the largest component with
        their remaining candidates.
        """
        members, cells = self._members(workspace, sets)
        slice_id = F.pmod(F.xxhash64("node"), "slices")
        tile_ids = F.array_distinct(F.array(slice_id, (slice_id + 1) % F.col("slices")))
        tiles = members.withColumn("component", F.col("node")).withColumn(
            "tile", F.explode(tile_ids)
        )
        edges = self._scan(tiles, sets, spanning=True)
        if cells.filter("slices > 3").isEmpty():
            return connected_components(edges)

        edges = workspace.store(edges, "edges")
        large_cell_members = members.filter("slices > 3")
        large_cell_members = _with_largest_components(
            workspace, large_cell_members, connected_components(edges)
        )
        extra_edges = self._scan(
            self._open_tiles(workspace, large_cell_members), sets, spanning=True
        )
        return connected_components(edges.unionByName(extra_edges))

    def choose_boundary(self, sets: DataFrame) -> int:
        """Return the size up to which subset enumeration is cheaper overall, or 0.

        Sizes are bucketed in steps of 10%.
        """
        prefix_length = self._shared_prefix().cast("double")
        subset_cost = SIGNATURE_COST * prefix_length * (prefix_length + 1) / 2
        list_cost = SIGNATURE_COST * prefix_length + F.col("scan_cost")
        size_classes = sets.groupBy(_size_class(1.1)).agg(
            F.max("size"), F.sum(list_cost - subset_cost)
        )
        sizes, savings = zip((0, 0), *sorted(row[1:] for row in size_classes.collect()))
        cumulative_savings = np.cumsum(savings)
        return sizes[np.flatnonzero(cumulative_savings == cumulative_savings.max())[-1]]

    def _shared_prefix(self) -> Column:
        """Return the length of the ``shared`` prefix that must overlap every similar set."""
        max_unmatched = F.floor(F.col("size") * (100 - self.percent) / 100)
        unshared_count = F.col("size") - F.size("shared")
        return (max_unmatched + 1 - unshared_count).cast("int")

    def _postings(self, sets: DataFrame) -> DataFrame:
        """Return one posting per set and signature.

        ``reach`` is the maximum size of a similar set whose first shared signature is this one.
        """
        boundary = (
            self.choose_boundary(sets) if self.boundary is None else self.boundary
        )

        def explode_prefix(condition: Column, extra: int) -> DataFrame:
            prefix = F.slice("shared", 1, self._shared_prefix() + extra).alias("prefix")
            df = sets.filter(condition).select(
                "node", "size", F.size("shared").alias("n"), prefix
            )
            return df.select("*", F.posexplode("prefix").alias("place", "element"))

        def build_postings(
            df: DataFrame, signature: Column, overlap: Column
        ) -> DataFrame:
            size_bound = F.floor(
                overlap.cast("long") * (100 + self.percent) / self.percent
            )
            size_bound = (size_bound - F.col("size")).alias("reach")
            return df.select(signature.alias("signature"), "node", "size", size_bound)

        remaining = F.col("n") - F.col("place")
        small = explode_prefix(F.col("size") <= boundary, extra=1)
        pairs = small.withColumn(
            "earlier", F.explode(F.slice("prefix", 1, F.col("place")))
        )
        # The inverted lists also include small sets that are large enough to match a large set.
        large = explode_prefix(
            100 * F.col("size") >= self.percent * (boundary + 1), extra=0
        )
        subset_postings = build_postings(
            pairs, F.xxhash64("earlier", "element"), remaining + 1
        )
        return subset_postings.unionByName(
            build_postings(large, F.col("element"), remaining)
        )

    def _members(
        self, workspace: Workspace, sets: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Return the cell members, with their ``postings`` and ``slices`` count, and the cells."""
        postings = self._postings(sets)
        list_stats = postings.groupBy("signature").agg(
            *_group_stats(), F.min("node").alias("cell")
        )
        list_stats = workspace.store(
            list_stats.filter("members > 1 and smallest <= farthest"), "lists"
        )
        candidates = salted_join(postings, list_stats, "signature", spread_by="node")
        candidates = candidates.filter("smallest <= reach and size <= farthest")
        members = candidates.groupBy("cell", "node", "size").agg(
            F.max("reach").alias("reach"),
            F.collect_list(F.struct("signature", "reach")).alias("postings"),
        )
        members = workspace.store(members, "members")
        cells = members.groupBy("cell").agg(
            F.count("*").alias("members"), self._slices()
        )
        cells = workspace.store(cells.filter("members > 1"), "cells")
        return (
            salted_join(members, cells, "cell", spread_by="node").drop("members"),
            cells,
        )

    def _slices(self) -> Column:
        num_slices = F.ceil(F.sum(F.col("size") + SET_WEIGHT) / self.slice_weight)
        return F.least(num_slices, F.count("*")).alias("slices")

    def _open_tiles(self, workspace: Workspace, members: DataFrame) -> DataFrame:
        """Assign members to one tile per slice pair that may contain an edge not yet ``settled``.

        Large cells are stratified before slicing, so size bounds can prune entire slice pairs.
        """
        kind = F.struct("settled", F.col("reach") >= F.col("size"), _size_class(1.02))
        stratum = F.struct("cell", F.when(F.col("slices") > 1, kind).alias("kind"))
        members = members.withColumn("stratum", stratum).drop("slices")
        strata = members.groupBy("stratum").agg(
            *_group_stats(), self._slices(), F.min("settled").alias("settled")
        )
        strata = workspace.store(strata, "strata")
        other_strata = strata.select(
            F.col("stratum.cell"), F.struct("*").alias("other")
        )
        stratum_pairs = strata.withColumn("cell", F.col("stratum.cell")).join(
            other_strata, "cell"
        )
        stratum_pairs = stratum_pairs.filter(
            "smallest <= other.farthest and other.smallest <= farthest"
            " and not (settled and other.settled)"
        )
        stratum_pairs = stratum_pairs.groupBy("stratum", "members", "slices").agg(
            F.collect_list(F.struct("other.stratum", "other.slices")).alias("others")
        )
        members = salted_join(
            members, workspace.store(stratum_pairs, "partners"), "stratum", "node"
        )
        members = members.withColumn("other", F.explode("others")).drop("others")
        members = members.withColumn(
            "slice", F.explode(F.expr("sequence(0, other.slices - 1)"))
        )
        own_slice = F.xxhash64("stratum", F.pmod(F.xxhash64("node"), "slices"))
        other_slice = F.xxhash64("other.stratum", "slice")
        return members.withColumn(
            "tile",
            F.xxhash64(
                F.least(own_slice, other_slice), F.greatest(own_slice, other_slice)
            ),
        )

    def _scan(self, tiles: DataFrame, sets: DataFrame, spanning: bool) -> DataFrame:
        percent = self.percent

        def find_edges(tile: pa.Table) -> pa.Table:
            return _scan_tile(tile.sort_by("node"), percent, spanning)

        tiles = tiles.select("cell", "tile", "node", "size", "component", "postings")
        tiles = tiles.join(sets.select("node", "shared"), "node").groupBy(
            "cell", "tile"
        )
        return tiles.applyInArrow(find_edges, "a long, b long, similarity double")


def _size_class(base: float) -> Column:
    return F.floor(F.log("size") / math.log(base)).alias("size_class")


def _group_stats() -> list[Column]:
    min_size = F.min("size").alias("smallest")
    max_size_bound = F.max("reach").alias("farthest")
    return [F.count("*").alias("members"), min_size, max_size_bound]


def _with_largest_components(
    workspace: Workspace, members: DataFrame, components: DataFrame
) -> DataFrame:
    """Add ``component``, and flag members of each cell's largest component as ``settled``."""
    members = members.join(components, "node", "left")
    members = members.withColumn("component", F.coalesce("component", "node"))
    component_sizes = members.groupBy("cell", "component").agg(
        F.count("*").alias("sets")
    )
    largest = component_sizes.groupBy("cell").agg(
        F.sum("sets").alias("members"), most_frequent("component", "sets").alias("main")
    )
    members = salted_join(
        members, workspace.store(largest, "mains"), "cell", spread_by="node"
    )
    members = members.withColumn("settled", F.col("component") == F.col("main"))
    return workspace.store(members.drop("members", "main"), "crowded")


def _scan_tile(tile: pa.Table, percent: int, spanning: bool) -> pa.Table:
    """Find each set's candidates in the later entries of its inverted lists, and verify them.

    If ``spanning``, skip pairs that are already connected, so there are fewer edges than sets.
    """
    nodes = tile["node"].to_numpy()
    sizes = tile["size"].to_numpy()
    component = tile["component"].to_numpy().copy()
    shared = tile["shared"].combine_chunks()
    postings = tile["postings"].combine_chunks()
    elements, unique_elements = pd.factorize(shared.flatten().to_numpy())
    lengths = shared.value_lengths().to_numpy()
    offsets = lengths_to_offsets(lengths)

    signature, size_bound = (field.to_numpy() for field in postings.flatten().flatten())
    posting_counts = postings.value_lengths().to_numpy()
    order = np.argsort(signature, kind="stable")
    signature = signature[order]
    size_bound = size_bound[order]
    set_indices = parent_indices(posting_counts)[order]
    tail_lengths = (
        signature.searchsorted(signature, "right") - np.arange(len(order)) - 1
    )

    edges = [(nodes[:0], nodes[:0], np.empty(0))]
    last_seen_in = np.full(len(unique_elements), -1)
    for i, entries in enumerate(
        np.split(np.argsort(order), lengths_to_offsets(posting_counts)[1:-1])
    ):
        if (component[i:] == component[i]).all():
            break
        hits = concat_ranges(entries + 1, tail_lengths[entries])
        candidates = set_indices[hits]
        is_eligible = sizes[candidates] <= size_bound[entries].repeat(
            tail_lengths[entries]
        )
        is_eligible &= (sizes[i] <= size_bound[hits]) & (
            component[candidates] != component[i]
        )
        candidates = np.flatnonzero(np.bincount(candidates[is_eligible]))
        if not len(candidates):
            continue
        last_seen_in[elements[offsets[i] : offsets[i + 1]]] = i
        is_common = (
            last_seen_in[
                elements[concat_ranges(offsets[candidates], lengths[candidates])]
            ]
            == i
        )
        overlap = np.add.reduceat(
            is_common, lengths_to_offsets(lengths[candidates])[:-1], dtype=np.int64
        )
        union = sizes[i] + sizes[candidates] - overlap
        matches = np.flatnonzero(100 * overlap >= percent * union)
        if spanning:
            merged, first_indices = np.unique(
                component[candidates[matches]], return_index=True
            )
            component[np.isin(component, merged)] = component[i]
            matches = matches[first_indices]
        similarity = overlap[matches] / union[matches]
        edges.append(
            (nodes[i].repeat(len(matches)), nodes[candidates[matches]], similarity)
        )
    return pa.table(
        list(map(np.concatenate, zip(*edges))), names=["a", "b", "similarity"]
    )
