"""Pack documents into training sequences without splitting any that fit in one (Ding et al., 2024).

Only documents longer than a sequence are split. The pieces are then bin-packed by best-fit decreasing:
longest first, each goes into the open sequence where it leaves the least remaining capacity. Pieces are
distributed evenly across shards that are packed in parallel. Each shard is a representative sample of the
lengths, so sharding adds about one sequence in ten thousand.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    flatten,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from termtide.llm.batches import split_ranges_by_weight
from termtide.llm.columns import unpack_row
from termtide.llm.tokenizer import WordTokenizer, pack_ids
from termtide.partitioning import MAX_TASKS, repartition_if_small
from termtide.sources.scratch import store

PIECES_PER_SHARD = 50_000

_WORDS_PER_BATCH = 1_000_000


class OpenBins:
    """Bins indexed by remaining capacity, with a segment tree that finds the best fit in logarithmic time.

    Leaf ``r`` represents the bins with exactly ``r`` remaining, and each node stores the maximum in its subtree.
    """

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._most_room = [0] * (2 * self._leaves)
        self._bins: dict[int, list[int]] = {}

    def add(self, bin_id: int, remaining: int) -> None:
        self._bins.setdefault(remaining, []).append(bin_id)
        self._set(remaining, remaining)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Remove the best-fit bin for ``length`` and return its id and remaining capacity, or None if none fits."""
        if self._most_room[1] < length:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._most_room[2 * node] < length)
        remaining = node - self._leaves
        bin_id = self._bins[remaining].pop()
        if not self._bins[remaining]:
            self._set(remaining, 0)
        return bin_id, remaining

    def _set(self, leaf: int, remaining: int) -> None:
        tree, node = self._most_room, self._leaves + leaf
        while node and tree[node] != remaining:
            tree[node] = remaining
            remaining = max(remaining, tree[node ^ 1])
            node = node // 2


def best_fit_decreasing(
    lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's bin and offset within it. Lengths must be 1 to ``capacity``; ties are placed in input order."""
    bins = np.empty(len(lengths), np.int64)
    offsets = np.empty(len(lengths), np.int64)
    open_bins, num_bins = OpenBins(capacity), 0
    order = np.argsort(-lengths, kind="stable")
    for index, length in zip(order.tolist(), lengths[order].tolist()):
        bin_id, remaining = open_bins.take_tightest(length) or (num_bins, capacity)
        num_bins = max(num_bins, bin_id + 1)
        bins[index], offsets[index] = bin_id, capacity - remaining
        if remaining > length:
            open_bins.add(bin_id, remaining - length)
    return bins, offsets


def split_into_pieces(
    documents: DataFrame,
    tokenizer: WordTokenizer,
    capacity: int,
    end_id: int,
    *,
    packed: bool = False,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Tokenize each document, append ``end_id`` and split the result every ``capacity`` tokens.

    Each output row has the document id, ``piece``, ``start``, ``length`` and ``ids``. A null or empty text yields
    one piece containing only ``end_id``. Every row yields its own pieces, even if its id is null or duplicated.
    Other columns aren't read. With ``packed``, the token ids are serialized as little-endian 32-bit integers.
    """
    encode = tokenizer.batch_encoder()

    def split_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        encoded = encode(batch["words"])
        token_ids = np.insert(
            encoded.values.to_numpy(), encoded.offsets.to_numpy()[1:], end_id
        )
        token_counts = encoded.value_lengths().to_numpy() + np.int64(1)
        piece_counts = -(-token_counts // capacity)
        doc_indices = np.arange(len(token_counts)).repeat(piece_counts)
        piece_indices = (
            np.arange(len(doc_indices))
            - (piece_counts.cumsum() - piece_counts)[doc_indices]
        )
        lengths = np.minimum(
            token_counts[doc_indices] - piece_indices * capacity, capacity
        )
        pieces = pa.ListArray.from_arrays(
            np.concatenate([[0], lengths.cumsum()]), token_ids
        )
        columns = [
            batch["id"].take(doc_indices),
            piece_indices.astype(np.int32),
            piece_indices * capacity,
            lengths,
        ]
        columns.append(pack_ids(pieces) if packed else pieces)
        return pa.record_batch(columns, [doc_id, "piece", "start", "length", "ids"])

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in split_ranges_by_weight(
                batch["words"].value_lengths().to_numpy(), _WORDS_PER_BATCH
            ):
                yield split_batch(batch[start:stop])

    texts = repartition_if_small(
        documents.select(col(doc_id).alias("id"), col(text).alias("text"))
    )
    ids_type = "binary" if packed else "array<int>"
    schema = f"`{doc_id}` {dict(texts.dtypes)['id']}, piece int, start bigint, length bigint, ids {ids_type}"
    return texts.select("id", tokenizer.words("text").alias("words")).mapInArrow(
        split_batches, schema
    )


def pack_pieces(
    pieces: DataFrame, capacity: int, *, pieces_per_shard: int = PIECES_PER_SHARD
) -> DataFrame:
    """Assign every row a ``sequence_id`` and ``offset`` by applying best-fit decreasing to ``length``.

    A sequence's pieces are contiguous from offset 0. Ties and duplicate rows are placed individually, in their
    stored order. A row whose length is null or outside 1 to ``capacity`` gets nulls.
    """
    # Materialize the generated ids before they are used, so a task retry can't change them.
    with_row_ids = store(
        pieces.select(
            monotonically_increasing_id().alias("number"), struct("*").alias("row")
        )
    )
    num_shards = max(1, math.ceil(with_row_ids.count() / pieces_per_shard))

    def pack_shard(shard: pa.Table) -> pa.Table:
        ordered = shard.sort_by("number")
        bins, offsets = best_fit_decreasing(ordered["length"].to_numpy(), capacity)
        sequence_ids = bins * num_shards + ordered["shard"][0].as_py()
        return pa.table(
            {
                "number": ordered["number"],
                "sequence_id": sequence_ids,
                "offset": offsets,
            }
        )

    shard_id = pmod(xxhash64("number"), lit(num_shards)).cast("int").alias("shard")
    lengths = with_row_ids.select("number", "row.length", shard_id).filter(
        col("length").between(1, capacity)
    )
    by_shard = lengths.repartitionById(min(num_shards, MAX_TASKS), "shard").groupBy(
        "shard"
    )
    assignments = by_shard.applyInArrow(
        pack_shard, "number bigint, sequence_id bigint, offset bigint"
    )
    return unpack_row(
        with_row_ids.join(assignments, "number", "left"),
        sequence_id=col("sequence_id"),
        offset=col("offset"),
    )


def assemble_sequences(assigned_pieces: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its ``ids`` and the ``piece_lengths`` needed for an attention mask."""
    pieces = sort_array(collect_list(struct("offset", "length", "ids"))).alias("pieces")
    sequences = (
        assigned_pieces.filter(col("sequence_id").isNotNull())
        .groupBy("sequence_id")
        .agg(pieces)
    )
    lengths = col("pieces.length").alias("piece_lengths")
    # Casts between binary and string don't validate the encoding, so array_join can concatenate packed ids.
    packed_ids = array_join(col("pieces.ids").cast("array<string>"), "").cast("binary")
    token_ids = (
        packed_ids
        if ("ids", "binary") in assigned_pieces.dtypes
        else flatten("pieces.ids")
    )
    return sequences.select("sequence_id", token_ids.alias("ids"), lengths)
