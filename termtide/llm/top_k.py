"""Exact top-k search by inner product, with branch-and-bound on a vertical layout (de Vries et al., 2002).

Queries and candidates are partitioned into blocks, and each pair of blocks forms a tile processed by one
task, so neither table has to fit in memory. Within a tile, candidates are stored in columnar layout and a
query's scores are accumulated one block of dimensions at a time. The contribution of the remaining
dimensions is bounded by the product of the two vectors' residual norms. Candidates that can't reach the
k-th best score are pruned, and the rest are compacted before the next block is read.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count,
    desc,
    exists,
    explode,
    floor,
    forall,
    isnan,
    lit,
    pmod,
    sequence,
    size,
    transform,
    when,
    xxhash64,
)

from termtide.operators.ordering import top_n_per_group
from termtide.partitioning import MAX_TASKS
from termtide.sources.scratch import store

VALUES_PER_BLOCK = 2_000_000
DIMENSION_BLOCKS = 8

_MIN_BLOCK_ROWS = 1_000
_HITS_SCHEMA = pa.schema(
    [("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64())]
)


def quantize(vector: Column | str, scale: int) -> Column:
    """Quantize each component to ``floor(scale * x)``. Return null if any component is null or non-finite."""
    is_invalid = exists(
        vector, lambda x: x.isNull() | isnan(x) | (F.abs(x) == math.inf)
    )
    return when(
        ~is_invalid, transform(vector, lambda x: floor(x.cast("double") * scale))
    )


def top_k_search(
    queries: DataFrame, candidates: DataFrame, k: int, *, exclude_own_id: bool = False
) -> DataFrame:
    """Return up to ``k`` top candidates per query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs need an integer ``vec_id`` and an integer ``vector``; other columns are ignored. Ties go to the
    smaller id. Rows with a null id, vector or component are dropped, duplicate ids keep their maximum vector,
    and shorter vectors are zero-padded. The search fails if scores could overflow 64 bits.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    queries, candidates = store(_clean_vectors(queries)), store(
        _clean_vectors(candidates)
    )
    (query_count, query_dim), (candidate_count, candidate_dim) = (
        df.agg(count("*"), F.max(size("vector"))).first()
        for df in (queries, candidates)
    )
    block_rows = max(1, VALUES_PER_BLOCK // max(query_dim or 1, candidate_dim or 1))
    cores = candidates.sparkSession.sparkContext.defaultParallelism
    query_blocks = max(1, math.ceil(query_count / block_rows))
    candidate_blocks = max(
        1,
        math.ceil(candidate_count / block_rows),
        min(math.ceil(cores / query_blocks), candidate_count // _MIN_BLOCK_ROWS),
    )

    def replicate_to_tiles(df: DataFrame, is_query: bool) -> DataFrame:
        block_id = pmod(
            xxhash64("vec_id"), lit(query_blocks if is_query else candidate_blocks)
        )
        replicated = df.withColumn(
            "other",
            explode(
                sequence(
                    lit(0), lit((candidate_blocks if is_query else query_blocks) - 1)
                )
            ),
        )
        tile_id = (
            block_id * candidate_blocks + col("other")
            if is_query
            else col("other").cast("bigint") * candidate_blocks + block_id
        )
        return replicated.select(
            tile_id.alias("tile"), lit(is_query).alias("is_query"), "vec_id", "vector"
        )

    def search(tile: pa.Table) -> pa.Table:
        return _search_tile(tile, k, exclude_own_id)

    tiles = (
        replicate_to_tiles(queries, True)
        .union(replicate_to_tiles(candidates, False))
        .repartition(min(4 * query_blocks * candidate_blocks, MAX_TASKS), "tile")
    )
    hits = tiles.groupBy("tile").applyInArrow(
        search, "query_id bigint, vec_id bigint, score bigint"
    )
    top_hits = top_n_per_group(hits, ["query_id"], [desc("score"), asc("vec_id")], k)
    return top_hits.select(
        "query_id", col("place").cast("int").alias("rank"), "vec_id", "score"
    )


class VerticalBlock:
    """Candidates in columnar layout, highest-energy dimensions first, with residual norms after each block."""

    def __init__(self, vectors: np.ndarray):
        self._order = np.argsort(
            -np.square(vectors, dtype=np.float64).sum(axis=0), kind="stable"
        )
        self._columns = np.ascontiguousarray(vectors.T[self._order])
        self._borders = np.unique(
            np.linspace(0, len(self._order), DIMENSION_BLOCKS + 1).astype(int)
        )
        self._remaining = self._remaining_lengths(self._columns)
        self.values_read = 0

    def best(self, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and scores of the top ``k`` candidates, best first; ties go to the smaller index."""
        query = query[self._order]
        query_residual_norms = self._remaining_lengths(query)
        active = np.arange(self._columns.shape[1])
        scores = np.zeros(self._columns.shape[1], self._columns.dtype)
        selection, threshold = slice(None), -np.inf
        for block, (start, stop) in enumerate(zip(self._borders, self._borders[1:])):
            scores += query[start:stop] @ self._columns[start:stop, selection]
            self.values_read += (stop - start) * len(active)
            if len(active) <= k:
                continue
            # Fully scoring the current top k gives a lower bound on the k-th best score.
            top_k = np.argpartition(scores, -k)[-k:]
            threshold = max(
                threshold,
                (
                    scores[top_k] + query[stop:] @ self._columns[stop:, active[top_k]]
                ).min(),
            )
            max_gain = query_residual_norms[block] * self._remaining[block, selection]
            unpruned = np.flatnonzero(
                scores + max_gain
                >= threshold - 1e-9 * (abs(threshold) + max_gain.max())
            )
            # A gather costs more than continuing the scan until enough candidates can be pruned.
            if len(unpruned) < len(active) / 2:
                active = active[unpruned]
                scores = scores[unpruned]
                selection = active
        ranked = np.argsort(-scores, kind="stable")[:k]
        return active[ranked], scores[ranked].astype(np.int64)

    def _remaining_lengths(self, columns: np.ndarray) -> np.ndarray:
        squared_norms = np.add.reduceat(
            np.square(columns, dtype=np.float64), self._borders[:-1]
        )
        return np.sqrt(
            np.concatenate(
                [
                    squared_norms[:0:-1].cumsum(axis=0)[::-1],
                    np.zeros_like(squared_norms[:1]),
                ]
            )
        )


def _clean_vectors(rows: DataFrame) -> DataFrame:
    typed = rows.select(
        col("vec_id").cast("bigint"), col("vector").cast("array<bigint>")
    )
    non_null = typed.filter(
        col("vec_id").isNotNull() & forall("vector", lambda x: x.isNotNull())
    )
    return non_null.groupBy("vec_id").agg(F.max("vector").alias("vector"))


def _search_tile(tile: pa.Table, k: int, exclude_own_id: bool) -> pa.Table:
    tile = tile.sort_by("vec_id").combine_chunks()
    ids = tile["vec_id"].to_numpy()
    is_query = tile["is_query"].to_numpy()
    vectors = _to_matrix(tile["vector"].chunk(0))
    if is_query.all() or not is_query.any():
        return _HITS_SCHEMA.empty_table()
    norms = np.sqrt(np.square(vectors, dtype=np.float64).sum(axis=1))
    score_bound = norms[is_query].max() * norms[~is_query].max()
    if score_bound >= 2**63:
        raise OverflowError(
            "The vectors are too long for 64-bit scores; quantize them with a smaller scale"
        )
    # float64 multiplication is much faster, and is exact as long as every partial sum fits in 53 bits.
    vectors = vectors.astype(np.float64) if score_bound < 2**52 else vectors
    block = VerticalBlock(vectors[~is_query])
    candidate_ids = ids[~is_query]
    hits = []
    for query_id, query in zip(ids[is_query], vectors[is_query]):
        indices, scores = block.best(query, k + exclude_own_id)
        query_hits = np.stack(
            [np.full(len(scores), query_id), candidate_ids[indices], scores]
        )
        hits.append(
            query_hits[:, query_hits[1] != query_id] if exclude_own_id else query_hits
        )
    return pa.table(list(np.concatenate(hits, axis=1)), schema=_HITS_SCHEMA)


def _to_matrix(vectors: pa.ListArray) -> np.ndarray:
    dims = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), max(1, dims.max())), np.int64)
    matrix[np.arange(matrix.shape[1]) < dims[:, None]] = vectors.flatten().to_numpy()
    return matrix
