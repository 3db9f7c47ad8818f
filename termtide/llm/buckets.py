"""Verify similarity search candidates without materializing the candidate pairs.

Two items are candidates if they share a bucket, such as a prefix token or a signature band. A skewed bucket
can hold a third of the corpus, so its pairs can be neither emitted nor processed by a single task. Instead,
items that share buckets are assigned to a logical partition (a *side*), each side is split into *blocks* of
bounded size, and each pair of blocks forms a *tile*. An item is replicated only to the tiles of sides that
it shares a bucket with. A task verifies one tile at a time and emits only the edges needed to preserve
connectivity.

Connected components are computed in two rounds, which skips most tiles of a large side. The first round
compares every block with only the first block of each side. This takes linear work, resolves all small
buckets and connects most of a large one. The second round covers the remaining pairs, except those already
known to be connected.

The input is a materialized table with these columns, plus any that the ``SimilarityVerifier`` reads:

- ``node``: a unique, non-negative id.
- ``buckets``: the item's bucket keys.
- ``group``: a hash shared by items that the candidate filter treats as identical, so their buckets are equal.
- ``size``: the item's approximate shingle count.
"""

from abc import ABC, abstractmethod
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_set,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    shiftrightunsigned,
    sort_array,
    struct,
    when,
    xxhash64,
)

from termtide.llm.batches import group_start_mask, split_lists, align_batches_to_groups
from termtide.llm.union_find import EDGE_SCHEMA, find_roots, union_find
from termtide.operators.joins import lookup_join
from termtide.sources.scratch import Workspace

FIRST_ROUND_BLOCK = 64
FULL_BLOCK = 512
SHINGLES_PER_BLOCK = 500_000

_WORDS_PER_CHUNK = 1 << 17


@dataclass(frozen=True)
class SimilarityVerifier(ABC):
    """Base class for checking which pairs in a tile have a Jaccard similarity of at least ``threshold``."""

    threshold: float

    def __post_init__(self):
        if not 0 < self.threshold <= 1:
            raise ValueError("The threshold must be above 0 and at most 1")

    @property
    def ratio(self) -> tuple[int, int]:
        """The threshold as an integer ratio, so that pairs exactly at the threshold aren't lost to rounding."""
        return Fraction(self.threshold).limit_denominator(1_000_000).as_integer_ratio()

    def candidates(self, tile: pa.RecordBatch) -> np.ndarray:
        """Return a square boolean mask of the candidate pairs to verify."""
        return intersection_mask(split_lists(tile["buckets"]))

    @abstractmethod
    def shingles(self, tile: pa.RecordBatch) -> list[np.ndarray]:
        """Return the distinct shingles of each item."""


def find_connected_components(
    items: DataFrame, verifier: SimilarityVerifier, workspace: Workspace
) -> DataFrame:
    """Return the component ``root`` of every ``node`` that is connected to a smaller node by verified pairs."""
    with_sides = _assign_sides(items, workspace)
    block_counts = _block_counts(with_sides, FIRST_ROUND_BLOCK, workspace)
    tiles = _replicate_to_tiles(
        with_sides, block_counts, workspace, first_blocks_only=True
    )
    roots = union_find(
        workspace.store(_verify_candidates(tiles, verifier, all_pairs=False)), workspace
    )
    if block_counts.isEmpty():
        return roots
    unresolved = _find_unresolved_items(with_sides, block_counts, roots, workspace)
    tiles = _replicate_to_tiles(
        unresolved,
        _block_counts(unresolved, FULL_BLOCK, workspace),
        workspace,
        first_blocks_only=False,
    )
    return union_find(
        roots.union(
            workspace.store(_verify_candidates(tiles, verifier, all_pairs=False))
        ),
        workspace,
    )


def find_verified_pairs(
    items: DataFrame, verifier: SimilarityVerifier, workspace: Workspace
) -> DataFrame:
    """Return each verified pair once, as the nodes ``high`` and ``low`` with their ``similarity``."""
    with_sides = _assign_sides(items, workspace)
    tiles = _replicate_to_tiles(
        with_sides,
        _block_counts(with_sides, FULL_BLOCK, workspace),
        workspace,
        first_blocks_only=False,
    )
    return _verify_candidates(tiles, verifier, all_pairs=True)


def intersection_mask(sets: list[np.ndarray]) -> np.ndarray:
    """Return a square boolean mask of the pairs of sets that intersect. The diagonal is undefined."""
    rows, columns, width = _shared_element_incidence(sets)
    mask = np.zeros((len(sets), len(sets)), bool)
    chunk_size = max(1, 16 * _WORDS_PER_CHUNK // len(sets))
    for offset in range(0, width, chunk_size):
        start, stop = np.searchsorted(columns, [offset, offset + chunk_size])
        incidence = np.zeros((len(sets), min(chunk_size, width - offset)), np.float32)
        incidence[rows[start:stop], columns[start:stop] - offset] = 1
        mask |= incidence @ incidence.T > 0
    return mask


def intersection_sizes(
    sets: list[np.ndarray], left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute the intersection size for each given pair of distinct set indices, using bit vectors."""
    rows, columns, width = _shared_element_incidence(sets)
    bits = np.zeros((len(sets), width // 64 + 1), np.uint64)
    np.add.at(
        bits.reshape(-1),
        rows * bits.shape[1] + columns // 64,
        np.uint64(1) << (columns % 64).astype(np.uint64),
    )
    chunk_size = max(1, _WORDS_PER_CHUNK // bits.shape[1])
    chunks = (
        bits[left[i : i + chunk_size]] & bits[right[i : i + chunk_size]]
        for i in range(0, len(left), chunk_size)
    )
    return np.concatenate(
        [np.bitwise_count(chunk).sum(axis=1, dtype=np.int64) for chunk in chunks]
    )


def _shared_element_incidence(
    sets: list[np.ndarray],
) -> tuple[np.ndarray, np.ndarray, int]:
    """Return a sparse incidence matrix of the elements in two or more sets, as (rows, sorted columns, width)."""
    elements = np.concatenate(sets)
    order = elements.argsort()
    sorted_elements = elements[order]
    is_duplicate = np.zeros(len(sorted_elements) + 1, bool)
    is_duplicate[1:-1] = sorted_elements[1:] == sorted_elements[:-1]
    is_shared = is_duplicate[:-1] | is_duplicate[1:]
    is_first = ~is_duplicate[:-1][is_shared]
    set_indices = np.arange(len(sets)).repeat([len(members) for members in sets])
    return (
        set_indices[order[is_shared]],
        is_first.cumsum() - 1,
        int(np.count_nonzero(is_first)),
    )


def _entries(items: DataFrame, *columns: Column | str) -> DataFrame:
    """Group by ``columns`` and ``buckets``, then explode to one row per ``bucket`` with the item ``count``."""
    counts = items.groupBy(*columns, "buckets").count()
    return counts.withColumn("bucket", explode("buckets")).drop("buckets")


def _assign_sides(items: DataFrame, workspace: Workspace) -> DataFrame:
    """Derive each item's ``side`` from the smallest group in its buckets. Items with no candidates are dropped."""
    entries = _entries(items, "group")
    bucket_stats = entries.groupBy("bucket").agg(
        F.min("group").alias("leader"), F.sum("count").alias("members")
    )
    shared_buckets = workspace.store(
        bucket_stats.filter(col("members") > 1).drop("members")
    )
    with_leaders = lookup_join(entries, shared_buckets, "bucket", salt_by="group")
    sides = workspace.store(
        with_leaders.groupBy("group").agg(
            shiftrightunsigned(F.min("leader"), 1).alias("side")
        )
    )
    return workspace.store(lookup_join(items, sides, "group", salt_by="node"))


def _block_counts(items: DataFrame, block_size: int, workspace: Workspace) -> DataFrame:
    """Count the ``blocks`` of each side that needs more than one. Large items use more of a block's capacity."""
    weight = greatest(
        lit(1 / block_size), least(col("size") / SHINGLES_PER_BLOCK, lit(1.0))
    )
    return workspace.store(
        items.groupBy("side")
        .agg(ceil(F.sum(weight)).alias("blocks"))
        .filter(col("blocks") > 1)
    )


def _find_unresolved_items(
    items: DataFrame, block_counts: DataFrame, roots: DataFrame, workspace: Workspace
) -> DataFrame:
    """Return the items in buckets where the first round may have missed an edge, keeping only those buckets.

    Each large component gets its own side with a negative id; its blocks are not compared with each other.
    """
    multi_block_items = lookup_join(
        items, block_counts.select("side"), "side", salt_by="node"
    )
    with_roots = workspace.store(
        multi_block_items.join(roots, "node", "left").withColumn(
            "root", coalesce("root", "node")
        )
    )
    entries = _entries(with_roots, "group", "root")
    bucket_status = entries.groupBy("bucket").agg(
        (F.min("root") < F.max("root")).alias("divided")
    )
    unresolved_entries = lookup_join(
        entries,
        workspace.store(bucket_status.filter("divided")),
        "bucket",
        salt_by="group",
    )
    unresolved_groups = workspace.store(
        unresolved_entries.groupBy("group").agg(
            sort_array(collect_set("bucket")).alias("buckets")
        )
    )
    large_components = workspace.store(
        with_roots.groupBy("root").count().filter(col("count") >= FIRST_ROUND_BLOCK)
    )
    unresolved = lookup_join(
        with_roots.drop("buckets"), unresolved_groups, "group", salt_by="node"
    )
    side = when(col("count").isNull(), col("side")).otherwise(-1 - col("root"))
    with_sides = lookup_join(
        unresolved, large_components, "root", "left", salt_by="node"
    ).withColumn("side", side)
    return workspace.store(with_sides.drop("root", "count"))


def _replicate_to_tiles(
    items: DataFrame,
    block_counts: DataFrame,
    workspace: Workspace,
    *,
    first_blocks_only: bool,
) -> DataFrame:
    """Replicate each item to its tiles, adding the ``tile`` id and the ``half`` of the tile that holds its block."""
    unit = xxhash64("group", "side").alias("unit")
    entries = _entries(items, unit, "side")
    bucket_sides = lookup_join(
        entries.select("bucket", "side").distinct(),
        block_counts,
        "side",
        "left",
        salt_by="bucket",
    )
    partner = struct("side", coalesce("blocks", lit(1)).alias("blocks")).alias(
        "partner"
    )
    with_partners = lookup_join(
        entries,
        workspace.store(bucket_sides.select("bucket", partner)),
        "bucket",
        salt_by="unit",
    )
    needs_comparison = (col("side") >= 0) | (col("side") != col("partner.side"))
    partners = workspace.store(
        with_partners.filter(needs_comparison).select("unit", "partner").distinct()
    )

    block = pmod(xxhash64("node"), coalesce("blocks", lit(1)))
    with_blocks = lookup_join(
        items, block_counts, "side", "left", salt_by="node"
    ).select("*", unit, block.alias("block"))
    last_block = when((col("block") > 0) & first_blocks_only, 0).otherwise(
        col("partner.blocks") - 1
    )
    partner_block = explode(sequence(lit(0), last_block)).alias("partner_block")
    replicated = lookup_join(with_blocks, partners, "unit", salt_by="node").select(
        "*", partner_block
    )
    block_key = array("side", "block")
    partner_key = array("partner.side", "partner_block")
    tile = xxhash64(least(block_key, partner_key), greatest(block_key, partner_key))
    half = (
        when(block_key < partner_key, -1).when(block_key > partner_key, 1).otherwise(0)
    )
    return replicated.select(
        *items.drop("side").columns, tile.alias("tile"), half.alias("half")
    )


def _verify_candidates(
    tiles: DataFrame, verifier: SimilarityVerifier, *, all_pairs: bool
) -> DataFrame:
    """Return each tile's verified pairs if ``all_pairs`` is set, otherwise only edges that preserve connectivity."""
    numerator, denominator = verifier.ratio

    def verify_tile(tile: pa.RecordBatch) -> Iterator[tuple[np.ndarray, ...]]:
        nodes = tile["node"].to_numpy()
        half = tile["half"].to_numpy()
        pair_mask = (half[:, None] == -half) & (nodes[:, None] > nodes)
        high, low = np.nonzero(pair_mask & verifier.candidates(tile))
        if not len(high):
            return
        sets = verifier.shingles(tile)
        sizes = np.array([len(members) for members in sets])
        intersection = intersection_sizes(sets, high, low)
        union = sizes[high] + sizes[low] - intersection
        is_similar = denominator * intersection >= numerator * union
        if all_pairs:
            yield nodes[high[is_similar]], nodes[low[is_similar]], (
                intersection / union
            )[is_similar]
        else:
            roots = nodes[find_roots(len(nodes), high[is_similar], low[is_similar])]
            yield nodes[nodes != roots], roots[nodes != roots]

    def verify_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, boundaries in align_batches_to_groups(
            batches, lambda batch: group_start_mask(batch["tile"].to_numpy())
        ):
            spans = (
                span for span in pairwise(boundaries.tolist()) if span[1] - span[0] > 1
            )
            if results := [
                edges
                for start, stop in spans
                for edges in verify_tile(batch[start:stop])
            ]:
                yield pa.record_batch(
                    dict(
                        zip(
                            ("high", "low", "similarity"),
                            map(np.concatenate, zip(*results)),
                        )
                    )
                )

    sorted_tiles = tiles.repartition("tile").sortWithinPartitions("tile")
    return sorted_tiles.mapInArrow(
        verify_partition,
        f"{EDGE_SCHEMA}, similarity double" if all_pairs else EDGE_SCHEMA,
    )
