"""Near-duplicate detection by Jaccard similarity of word n-gram sets.

A document's *shingles* are its distinct ASCII-lower-cased n-grams of ``width`` words. A shorter
document has a single shingle containing all its words. A document with no words or a null text has
no shingles and matches nothing. The similarity threshold is inclusive. Shingles are compared by
64-bit hashes; nothing else is approximate.

Shingle frequencies are first counted over the whole corpus. They are used to sort shingles rarest
first and to prune most documents, which have too many unique shingles to reach the threshold.
Identical shingle sets are deduplicated before the join.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from beatlake.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    run_offsets,
)
from beatlake.llm.corpus import ROW_KEY_FIELD, Columns, row_key, whole_text
from beatlake.llm.groups import salted_join
from beatlake.llm.set_join import SetSimilarityJoin
from beatlake.llm.tallies import Block, PartitionConfig, KeyTotals, WordBlocks
from beatlake.llm.words import hash_spans
from beatlake.storage.scratch import Workspace

SHINGLE_SETS_SCHEMA = (
    f"{ROW_KEY_FIELD}, size long, digest binary, shared array<long>, scan_cost double"
)


@dataclass(frozen=True)
class NearDuplicateFinder:
    """Find near duplicates, by default with five-word shingles and a threshold of 0.8."""

    width: int = 5
    join: SetSimilarityJoin = SetSimilarityJoin()
    sizing: PartitionConfig = PartitionConfig()

    def components(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_shingles`` and ``component_id`` for each row.

        ``component_id`` is the smallest id in the row's connected component. Rows with a null id
        are linked as usual, and ``component_id`` is null only if all ids in the component are null.
        """
        return self._with_keepers(docs).select(
            "row_key.doc_id",
            F.col("size").alias("n_shingles"),
            F.col("keeper.doc_id").alias("component_id"),
        )

    def drop(self, docs: DataFrame) -> DataFrame:
        """Deduplicate ``docs``, keeping the row with the smallest id in each connected component.

        All columns are preserved. Rows with the same id and text are duplicates even if they have
        no words, and a hash of their other columns breaks the tie.
        """
        representatives = (
            self._with_keepers(docs)
            .filter("row_key = keeper")
            .select("row_key")
            .distinct()
        )
        rows = docs.select(row_key(), F.struct("*").alias("row"))
        tiebreaker = F.to_json(F.col("row").dropFields("text"))
        row_num = F.row_number().over(
            Window.partitionBy("row_key").orderBy(F.xxhash64(tiebreaker))
        )
        deduplicated = rows.withColumn("place", row_num).filter("place = 1")
        return deduplicated.join(representatives, "row_key", "left_semi").select(
            "row.*"
        )

    def pairs(self, docs: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the full similarity join as links between representatives and a membership table.

        The links have ``doc_a``, ``doc_b`` and ``similarity``, with one row per matching pair of
        distinct sets. The membership table has ``doc_id``, ``n_shingles`` and ``representative``,
        the smallest id with an identical set. The number of links is quadratic in the number of
        near duplicates; see :meth:`components`.
        """
        with Workspace(docs.sparkSession, "near-duplicates") as workspace:
            shingled, sets = self._sets(workspace, docs)
            links = self.join.links(workspace, sets)
            for side in ("a", "b"):
                ids = sets.select(
                    F.col("node").alias(side), F.col("first.row_key.doc_id")
                )
                links = (
                    links.join(ids, side).drop(side).withColumnRenamed("doc_id", side)
                )
            pair = F.array_sort(F.array("a", "b"))
            links = links.select(
                pair[0].alias("doc_a"), pair[1].alias("doc_b"), "similarity"
            )
            membership = _assign_representatives(shingled, sets, sets).select(
                "row_key.doc_id",
                F.col("size").alias("n_shingles"),
                F.col("keeper.doc_id").alias("representative"),
            )
            return workspace.keep(links, "links"), workspace.keep(
                membership, "membership"
            )

    def _with_keepers(self, docs: DataFrame) -> DataFrame:
        with Workspace(docs.sparkSession, "near-duplicates") as workspace:
            shingled, sets = self._sets(workspace, docs)
            labelled = sets.join(
                self.join.components(workspace, sets), "node", "left"
            ).select(
                "digest", "first", F.coalesce("component", "node").alias("component")
            )
            groups = labelled.groupBy("component").agg(
                F.count("*").alias("members"), F.min("first").alias("first")
            )
            groups = workspace.store(groups, "groups")
            labelled = salted_join(
                labelled.drop("first"), groups, "component", spread_by="digest"
            )
            return workspace.keep(
                _assign_representatives(shingled, sets, labelled), "keepers"
            )

    def _sets(
        self, workspace: Workspace, docs: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Return the per-row shingle sets and the distinct candidate sets for the join."""
        texts = docs.select(row_key(), whole_text().alias("text"))
        blocks = WordBlocks(workspace, texts, pc.ascii_lower, self.sizing)
        hash_shingles = partial(_hash_shingles, width=self.width)
        build_sets = partial(
            _build_shingle_sets, width=self.width, percent=self.join.percent
        )
        shingled = workspace.store(
            blocks.tally(hash_shingles, np.add, build_sets, SHINGLE_SETS_SCHEMA),
            "shingled",
        )
        sort_key = F.struct(F.isnull("row_key.doc_id").alias("nameless"), "row_key")
        sets = shingled.filter(F.col("digest").isNotNull()).groupBy("digest")
        sets = sets.agg(
            F.count("*").alias("members"),
            F.min(sort_key).alias("first"),
            *(F.first(name).alias(name) for name in ("size", "shared", "scan_cost")),
        )
        sets = sets.withColumn("node", F.monotonically_increasing_id())
        return shingled, workspace.store(sets, "sets")


def _assign_representatives(
    shingled: DataFrame, sets: DataFrame, representatives: DataFrame
) -> DataFrame:
    """Set each row's ``keeper`` to its set's ``first`` row, or to itself if its digest is null."""
    rows = shingled.select("row_key", "size", "digest")
    joined = salted_join(
        rows, representatives.select("digest", "first"), "digest", "row_key", sizes=sets
    )
    joined = joined.select("row_key", "size", F.col("first.row_key").alias("keeper"))
    singletons = rows.filter(F.col("digest").isNull())
    return joined.unionByName(
        singletons.select("row_key", "size", F.col("row_key").alias("keeper"))
    )


def _shingle_counts(block: Block, width: int) -> np.ndarray:
    return np.maximum(block.words.lengths - width + 1, np.sign(block.words.lengths))


def _hash_shingles(block: Block, width: int) -> tuple[np.ndarray, np.ndarray]:
    counts = _shingle_counts(block, width)
    starts = concat_ranges(block.words.starts, counts)
    ends = starts + np.minimum(block.words.lengths, width).repeat(counts)
    return hash_spans(block.words.hashes(), starts, ends), np.ones(
        len(starts), np.int64
    )


def _build_shingle_sets(
    block: Block, counted: KeyTotals, width: int, percent: int
) -> Columns:
    """Build each text's shingle set.

    Only texts with enough shared shingles to reach the threshold get ``digest`` and ``shared``.
    """
    num_texts = len(block.rows)
    entries = np.sort(
        parent_indices(_shingle_counts(block, width)) << 32 | counted.places
    )
    text_idx, key_idx = np.divmod(entries[run_offsets(entries)[:-1]], 1 << 32)
    shingles = counted.keys[key_idx]
    frequency = counted.totals[key_idx]
    sizes = np.bincount(text_idx, minlength=num_texts)
    singleton_counts = np.bincount(text_idx[frequency == 1], minlength=num_texts)
    shared_prefix_lengths = sizes * (100 - percent) // 100 + 1 - singleton_counts
    is_candidate = (shared_prefix_lengths > 0) & (sizes > 0)

    shared_idx = np.flatnonzero(is_candidate[text_idx] & (frequency > 1))
    shared_idx = shared_idx[np.lexsort((frequency[shared_idx], text_idx[shared_idx]))]
    offsets = lengths_to_offsets(np.bincount(text_idx[shared_idx], minlength=num_texts))
    prefix_idx = shared_idx[
        concat_ranges(offsets[:-1], shared_prefix_lengths * is_candidate)
    ]
    full_sets = zip(np.split(shingles, lengths_to_offsets(sizes)[1:-1]), is_candidate)
    return {
        "row_key": block.rows["row_key"],
        "size": sizes,
        "digest": [
            xxhash.xxh3_128_digest(shingle_set) if eligible else None
            for shingle_set, eligible in full_sets
        ],
        "shared": to_list_array(shingles[shared_idx].view(np.int64), offsets),
        "scan_cost": np.bincount(
            text_idx[prefix_idx], frequency[prefix_idx], num_texts
        ).astype(float),
    }
