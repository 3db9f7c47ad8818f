"""Exact Jaccard similarity self-join of documents on word shingles, using grouped prefix filtering.

Shingles are ordered globally by ascending frequency. Two sets can then reach the threshold only if their
short prefixes share a shingle. Documents with the same prefix and size are collapsed into one group, the
filters run on pairs of groups, and only the pairs that pass are expanded to their members and verified
(Bouros, Ge and Mamoulis, 2012).

A singleton shingle (one that occurs in only one text) sorts first and cannot match. It is counted but
omitted from the prefix, so near-duplicates that differ only in singletons fall into one group, and a text
whose prefix contains only singletons is excluded from the join. In a typical corpus that is most texts.

Words are split on ASCII whitespace, and only A to Z are lowercased. Shingles are compared by their
64-bit hashes.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    arrow_udf,
    call_function,
    coalesce,
    col,
    collect_list,
    explode,
    lit,
    monotonically_increasing_id,
    size,
    sort_array,
    struct,
    xxhash64,
)

from termtide.llm.batches import to_list_array, split_lists
from termtide.llm.buckets import (
    SimilarityVerifier,
    find_connected_components,
    find_verified_pairs,
    intersection_mask,
)
from termtide.llm.columns import (
    pack_and_left_join,
    digest,
    null_to_empty,
    row_key,
    unpack_row,
)
from termtide.operators.joins import lookup_join, salted_join
from termtide.partitioning import repartition_if_small
from termtide.sources.scratch import Workspace, store

# The fraction of the hash range that the prefilter samples, as a multiple of a set's prefix fraction.
_SCREEN_MARGIN = 2


@dataclass(frozen=True)
class WordShingleConfig(SimilarityVerifier):
    """Match documents whose sets of ``width``-word shingles have a Jaccard similarity of at least ``threshold``."""

    threshold: float = 0.8
    width: int = 5

    def hashes(self, text: bytes) -> np.ndarray:
        """Return the distinct shingle hashes in ascending order.

        A text with fewer than ``width`` words yields one shingle, and a text with no words yields none.
        """
        words = text.lower().split()
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)
        )
        width = min(self.width, len(words))
        shingles = word_hashes[: len(words) - width + 1].copy()
        for offset in range(1, width):
            shingles ^= shingles >> 29
            shingles *= 0x9E3779B97F4A7C15
            shingles += word_hashes[offset : offset + len(shingles)]
        shingles.sort()
        return np.concatenate(
            [shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]]]
        )

    def candidates(self, tile: pa.RecordBatch) -> np.ndarray:
        """Apply the prefix, size and positional filters to group pairs, and expand passing pairs to their members."""
        _, first_indices, group_indices = np.unique(
            tile["group"].to_numpy(), return_index=True, return_inverse=True
        )
        prefixes = split_lists(tile["buckets"])
        sizes = tile["size"].to_numpy()[first_indices]
        shared_counts = tile["shared"].to_numpy()[first_indices]
        max_overlap = np.minimum.outer(shared_counts, shared_counts)
        can_meet_threshold = max_overlap + 1 > self.threshold * (
            np.add.outer(sizes, sizes) - max_overlap
        )
        prefix_mask = intersection_mask([prefixes[index] for index in first_indices])
        np.fill_diagonal(prefix_mask, True)
        return (prefix_mask & can_meet_threshold)[group_indices[:, None], group_indices]

    def shingles(self, tile: pa.RecordBatch) -> list[np.ndarray]:
        return split_lists(tile["shingles"])


def find_similarity_components(
    documents: DataFrame,
    similarity: WordShingleConfig = WordShingleConfig(),
    *,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return each row's id, ``n_shingles`` and ``component_id``, the smallest id in its connected component.

    No match is missed, however many duplicates a text has. A null text or one without words has no shingles and
    matches nothing, and long texts are not truncated. Every input row yields one output row based on its own text,
    even if its id is null or duplicated; a null id never identifies a component. Other columns aren't read.
    """
    with Workspace(documents.sparkSession) as workspace:
        assignments = _place(documents, similarity, doc_id, text, workspace)
        return store(
            assignments.select(
                col("key.id").alias(doc_id),
                col("size").alias("n_shingles"),
                "component_id",
            )
        )


def drop_near_duplicates(
    documents: DataFrame,
    similarity: WordShingleConfig = WordShingleConfig(),
    *,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep the row with the smallest id in each connected component, preserving all columns.

    Duplicate rows are also reduced to one. Null texts and texts without words match nothing, so all are kept.
    """
    with Workspace(documents.sparkSession) as workspace:
        assignments = _place(documents, similarity, doc_id, text, workspace).filter(
            col("size") > 0
        )
        key_counts = assignments.groupBy(
            "key", (col("key") == col("leader")).alias("leads")
        ).count()
        duplicate_keys = store(
            key_counts.filter(~col("leads") | (col("count") > 1)).drop("count")
        )
    joined = pack_and_left_join(documents, row_key(doc_id, text), duplicate_keys)
    deduplicated = joined.filter(col("leads").isNull()).select("row")
    if not duplicate_keys.filter("leads").isEmpty():
        deduplicated = deduplicated.union(
            joined.filter("leads").dropDuplicates(["key"]).select("row")
        )
    return unpack_row(deduplicated)


def find_similar_pairs(
    documents: DataFrame,
    similarity: WordShingleConfig = WordShingleConfig(),
    *,
    doc_id: str = "doc_id",
    text: str = "text",
) -> tuple[DataFrame, DataFrame]:
    """Return all matching pairs of distinct texts, and a mapping of exact duplicates to their representatives.

    The first DataFrame has ``first_id``, ``second_id`` and ``similarity``, and identifies a text by its smallest id.
    The second gives that ``representative_id`` for each row with a shingle. The number of pairs is quadratic in
    the size of a near-duplicate group; ``find_similarity_components`` avoids that cost.
    """
    with Workspace(documents.sparkSession) as workspace:
        profiles, distinct_texts, candidates = _prepare_candidates(
            documents, similarity, doc_id, text, workspace
        )
        pairs = workspace.store(
            find_verified_pairs(
                candidates.drop("digest", "first"), similarity, workspace
            )
        )
        for side in ("high", "low"):
            id_lookup = candidates.select(
                col("node").alias(side), col("first.key.id").alias(f"{side}_id")
            )
            pairs = lookup_join(pairs, id_lookup, side, salt_by=array("high", "low"))
        ids = array_sort(array("high_id", "low_id"))
        members = lookup_join(
            profiles, distinct_texts.select("digest", "first"), "digest", salt_by="key"
        )
        return (
            store(
                pairs.select(
                    ids[0].alias("first_id"), ids[1].alias("second_id"), "similarity"
                )
            ),
            store(
                members.select(
                    col("key.id").alias(doc_id),
                    col("first.key.id").alias("representative_id"),
                )
            ),
        )


def _place(
    documents: DataFrame,
    similarity: WordShingleConfig,
    doc_id: str,
    text: str,
    workspace: Workspace,
) -> DataFrame:
    """Return each row's ``key``, ``size``, ``component_id`` and ``leader``, its component representative's key."""
    profiles, distinct_texts, candidates = _prepare_candidates(
        documents, similarity, doc_id, text, workspace
    )
    roots = find_connected_components(
        candidates.drop("digest", "first"), similarity, workspace
    )
    with_roots = candidates.join(roots, "node", "left").select(
        "digest", "first", coalesce("root", "node").alias("root")
    )
    leaders = workspace.store(
        with_roots.groupBy("root").agg(F.min("first")["key"].alias("leader"))
    )
    with_leaders = lookup_join(with_roots, leaders, "root", salt_by="digest").select(
        "digest", "leader"
    )
    leader_lookup = distinct_texts.join(with_leaders, "digest", "left").select(
        "digest", coalesce("leader", "first.key").alias("leader")
    )
    assignments = lookup_join(
        profiles, workspace.store(leader_lookup), "digest", "left", salt_by="key"
    )
    return assignments.withColumn("component_id", coalesce("leader", "key")["id"])


def _prepare_candidates(
    documents: DataFrame,
    similarity: WordShingleConfig,
    doc_id: str,
    text: str,
    workspace: Workspace,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return a profile of every row, the distinct texts that have shingles, and the match candidates among them."""
    content = null_to_empty(text)
    rows = documents.select(row_key(doc_id, text).alias("key"), content.alias("text"))
    shingle_sample = _shingle_set(
        col("text"),
        similarity,
        min(1.0, _SCREEN_MARGIN * (1 - similarity.threshold) + 0.02),
    )
    with_samples = repartition_if_small(rows).select(
        "key", digest(col("text")).alias("digest"), shingle_sample.alias("set")
    )
    profiles = workspace.store(with_samples.select("key", "digest", "set.*"))
    first_row = F.min(struct(col("key.id").isNull().alias("unnamed"), "key")).alias(
        "first"
    )
    distinct_texts = workspace.store(
        profiles.filter(col("size") > 0).groupBy("digest", "size").agg(first_row)
    )

    candidate_keys = workspace.store(
        _prefilter_texts(profiles, distinct_texts, similarity).select(
            "first.key", "digest", "first"
        )
    )
    candidate_texts = lookup_join(
        rows, candidate_keys, "key", salt_by="key"
    ).dropDuplicates(["digest"])
    shingled = candidate_texts.select(
        "digest", "first", _shingle_set(col("text"), similarity, 1.0).alias("set")
    )
    # Materialize the generated ids before they are used, so a task retry can't change them.
    shingle_sets = workspace.store(
        shingled.select(
            monotonically_increasing_id().alias("node"), "digest", "first", "set.*"
        )
    )
    return (
        profiles.drop("shingles"),
        distinct_texts,
        workspace.store(_build_prefix_buckets(shingle_sets, similarity, workspace)),
    )


def _shingle_set(
    text: Column, similarity: WordShingleConfig, fraction: float
) -> Column:
    """Return the full ``size`` of a text's shingle set and its ``shingles`` in the lowest ``fraction`` of the hash range."""
    max_hash = np.uint64(min(int(fraction * 2**64), 2**64 - 1))

    @arrow_udf("size bigint, shingles array<bigint>")
    def compute_shingles(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            sizes, samples = [], []
            for value in texts.cast(pa.large_binary()):
                hashes = similarity.hashes(value.as_py())
                sizes.append(len(hashes))
                samples.append(hashes[hashes <= max_hash])
            fields = [pa.array(sizes, pa.int64()), to_list_array(samples, np.int64)]
            yield pa.StructArray.from_arrays(fields, ["size", "shingles"])

    return compute_shingles(text)


def _prefilter_texts(
    profiles: DataFrame, distinct_texts: DataFrame, similarity: WordShingleConfig
) -> DataFrame:
    """Filter out texts that have too many singleton shingles to reach the threshold.

    Only one hash range is counted, across all texts. That gives a lower bound on each text's singleton count,
    so the prefilter never drops a match and shuffles only a fraction of the corpus's shingles.
    """
    occurrences = profiles.select(
        col("key.version").alias("holder"), explode("shingles").alias("shingle")
    )
    by_shingle = occurrences.groupBy("shingle").agg(
        F.min("holder").alias("holder"), F.max("holder").alias("last_holder")
    )
    singleton_counts = (
        by_shingle.filter(col("holder") == col("last_holder")).groupBy("holder").count()
    )
    with_counts = distinct_texts.withColumn("holder", col("first.key.version")).join(
        singleton_counts, "holder", "left"
    )
    # Texts whose hashes collide have their counts summed, so sum their sizes as well.
    max_shared = F.sum("size").over(Window.partitionBy("holder")) - coalesce(
        "count", lit(0)
    )
    return with_counts.withColumn("shared", max_shared).filter(
        col("shared") >= _min_overlap(similarity)
    )


def _build_prefix_buckets(
    shingle_sets: DataFrame, similarity: WordShingleConfig, workspace: Workspace
) -> DataFrame:
    """Return the sets whose prefix contains shared shingles, adding those shingles as ``buckets`` and a ``group`` key."""
    occurrences = shingle_sets.select(
        "node", "size", explode("shingles").alias("shingle")
    )
    counts = workspace.store(
        occurrences.groupBy("shingle").count().filter(col("count") > 1)
    )
    with_counts = salted_join(
        occurrences, counts, "shingle", salt_by="node", row_counts=counts
    )
    rarest_first = sort_array(collect_list(struct("count", "shingle")))["shingle"]
    ordered = (
        with_counts.repartition("node")
        .groupBy("node", "size")
        .agg(rarest_first.alias("order"))
    )
    shared_count = size("order").cast("bigint")
    prefix = F.slice(
        "order", 1, (shared_count - _min_overlap(similarity) + 1).cast("int")
    )
    candidates = ordered.filter(shared_count >= _min_overlap(similarity))
    prefix_groups = candidates.select(
        "node", shared_count, prefix, xxhash64("size", prefix)
    )
    return shingle_sets.join(
        prefix_groups.toDF("node", "shared", "buckets", "group"), "node"
    )


def _min_overlap(similarity: WordShingleConfig) -> Column:
    """Return the minimum number of shingles that a set of ``size`` must share with another set to match it."""
    numerator, denominator = similarity.ratio
    return call_function(
        "div", col("size") * numerator + denominator - 1, lit(denominator)
    )
