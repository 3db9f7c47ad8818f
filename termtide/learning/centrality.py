"""PageRank on the undirected, weighted graph of adjacent lemmas, using one join and one group-by per iteration."""

from collections.abc import Callable, Iterator
from contextlib import ExitStack
from itertools import islice

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, greatest, least, lit, stack

from termtide.operators.corpus import Corpus
from termtide.operators.joins import broadcast_key_filter, salted_join
from termtide.partitioning import ROWS_PER_TASK, measure_table_size, task_count
from termtide.sources.scratch import Workspace, store

DAMPING = 0.85
TOLERANCE = 0.00099
MAX_STEPS = 400

_STEPS_BEFORE_CHECK = 16


def compute_term_centrality(
    corpus: Corpus, damping: float = DAMPING, tolerance: float = TOLERANCE
) -> DataFrame:
    """Return each non-isolated term's ``strength`` and its ``centrality``, accurate to a relative ``tolerance``."""
    adjacent = corpus.adjacent_pairs(by_document=False)
    pairs = adjacent.select(corpus.term_id("term"), corpus.term_id("next_term")).toDF(
        "one", "other"
    )
    endpoints = least("one", "other").alias("low"), greatest("one", "other").alias(
        "high"
    )
    edges = (
        pairs.filter("one != other")
        .groupBy(*endpoints)
        .count()
        .sortWithinPartitions("low", "high")
    )
    directed_edges = edges.select(
        stack(lit(2), "low", "high", "high", "low").alias("node", "target"), "count"
    )
    with Workspace(corpus.spark) as workspace, ExitStack() as cache_stack:
        # Clustering edges by target lets each iteration pre-aggregate before the shuffle. Rebalancing splits hot keys.
        with corpus.short_scans():
            sorted_edges = workspace.store(
                directed_edges.hint("rebalance", "target").sortWithinPartitions(
                    "target", "node"
                )
            )
        ranks = store(
            _page_rank(sorted_edges, damping, tolerance, workspace, cache_stack).select(
                "node", "strength", "centrality"
            )
        )
    term_lookup = corpus.vocabulary.select("term", corpus.term_id("term").alias("node"))
    return term_lookup.join(ranks.hint("merge"), "node").select(
        "term", "strength", "centrality"
    )


def _page_rank(
    edges: DataFrame,
    damping: float,
    tolerance: float,
    workspace: Workspace,
    cache_stack: ExitStack,
) -> DataFrame:
    """Run PageRank to convergence, storing each node's ``rank`` and ``next_rank`` on every iteration.

    Once convergence checks begin, also store ``centrality``, the result of one power iteration on ``rank``.
    """
    nodes = workspace.store(
        edges.groupBy("node").agg(
            F.sum("count").alias("strength"), count("*").alias("arcs")
        )
    )
    node_count, total_strength = nodes.agg(count("*"), F.sum("strength")).first()
    if node_count == 0:
        return nodes.withColumn("centrality", lit(0.0))
    teleport = (1 - damping) / node_count
    initial_inflow = damping * col("strength") / total_strength
    ranks = workspace.store(
        nodes.withColumns(
            dict.fromkeys(["rank", "next_rank"], teleport + initial_inflow)
        )
    )
    join_to_edges = _make_share_join(edges, nodes, cache_stack)

    for iteration, step_size in enumerate(
        islice(_chebyshev_step_sizes(damping), MAX_STEPS)
    ):
        current_ranks = ranks.select("node", "strength", "rank", "next_rank").toDF(
            "node", "strength", "before", "rank"
        )
        edge_shares = join_to_edges(
            current_ranks.withColumn("share", col("rank") / col("strength"))
        )
        contributions = edge_shares.select("target", col("share") * col("count")).toDF(
            "node", "inflow"
        )
        by_node = current_ranks.unionByName(
            contributions, allowMissingColumns=True
        ).groupBy("node")
        passthrough_cols = (
            F.max(name).alias(name) for name in ("strength", "before", "rank")
        )
        updated_ranks = by_node.agg(
            *passthrough_cols,
            (teleport + damping * F.sum("inflow")).alias("centrality"),
        )
        next_rank = col("before") + step_size * (col("centrality") - col("before"))
        drop_cols = (
            ["before"] if iteration >= _STEPS_BEFORE_CHECK else ["before", "centrality"]
        )
        previous_ranks = ranks
        ranks = workspace.store(
            updated_ranks.withColumn("next_rank", next_rank).drop(*drop_cols)
        )
        workspace.release(previous_ranks)
        if (
            iteration >= _STEPS_BEFORE_CHECK
            and _error_bound(ranks, teleport, damping) <= tolerance
        ):
            return ranks
    raise RuntimeError(f"The centralities did not settle in {MAX_STEPS} steps")


def _make_share_join(
    edges: DataFrame, nodes: DataFrame, cache_stack: ExitStack
) -> Callable[[DataFrame], DataFrame]:
    """Return a function that joins the edges to each source node's ``share``.

    Shares of the highest-strength nodes are broadcast, so most edges are not shuffled. The remaining edges
    are partitioned once, and each iteration shuffles only their shares.
    Every iteration has one share per node, so the table size only needs to be measured once.
    """
    if measure_table_size(nodes.drop("strength")).fits_broadcast:
        return lambda shares: edges.join(
            broadcast(shares.select("node", "share")), "node"
        )
    is_hot_key = broadcast_key_filter(nodes, "node", "strength")
    degrees = nodes.filter(~is_hot_key).select("node", col("arcs").alias("count"))
    min_partitions = task_count(
        edges.sparkSession, degrees.agg(F.sum("count")).first()[0] or 0, ROWS_PER_TASK
    )
    # Spark would reshuffle a join side that has fewer partitions than spark.sql.shuffle.partitions.
    num_partitions = max(
        min_partitions, int(edges.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    cold_edges = edges.join(
        broadcast(nodes.filter(is_hot_key).select("node")), "node", "left_anti"
    )
    cached_cold_edges = (
        cold_edges.repartition(num_partitions, "node")
        .sortWithinPartitions("node")
        .persist()
    )
    cache_stack.callback(cached_cold_edges.unpersist)
    cached_cold_edges.count()

    def join_shares(shares: DataFrame) -> DataFrame:
        hot_shares, cold_shares = (
            shares.filter(condition).select("node", "share")
            for condition in (is_hot_key, ~is_hot_key)
        )
        cold_joined = salted_join(
            cached_cold_edges, cold_shares, "node", salt_by="target", row_counts=degrees
        )
        return edges.join(broadcast(hot_shares), "node").unionByName(cold_joined)

    return join_shares


def _chebyshev_step_sizes(damping: float) -> Iterator[float]:
    """Yield step sizes for Chebyshev acceleration, which is valid because an undirected graph's spectrum is real."""
    yield 1.0
    step_size = 2 / (2 - damping**2)
    while True:
        yield step_size
        step_size = 1 / (1 - step_size * damping**2 / 4)


def _error_bound(ranks: DataFrame, teleport: float, damping: float) -> float:
    """Return an upper bound on the relative error of every node.

    Residuals below ``a * teleport + b * strength`` imply errors below
    ``a * centrality + b * strength / (1 - damping)``, because the strengths are the random walk's fixed point.
    """
    min_ratio = ranks.agg(
        greatest(F.min(col("centrality") / col("strength")), lit(0.0))
    ).first()[0]
    residual_scale = teleport + (1 - damping) * min_ratio * col("strength")
    return (
        2
        * ranks.agg(
            F.max(F.abs(col("centrality") - col("rank")) / residual_scale)
        ).first()[0]
    )
