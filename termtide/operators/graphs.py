"""Connected components via iterative joins, with a reliable checkpoint between steps."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    when,
)

from termtide.operators.joins import lookup_join
from termtide.sources.scratch import materialize

MAX_ITERATIONS = 100


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of an undirected graph with its ``component``, identified by that component's smallest node.

    ``edges`` must have two columns. Large-star and small-star steps alternate until the graph is a star forest,
    which takes a logarithmic number of iterations even on long chains (Kiveris et al., 2014). Neighbours are
    aggregated rather than collected into lists, so nodes of any degree are supported.
    """
    current_edges = materialize(_orient_edges(edges, *edges.columns))
    for _ in range(MAX_ITERATIONS):
        if is_star_forest(current_edges):
            roots = current_edges.select(
                "low", col("low").alias("component")
            ).distinct()
            return current_edges.union(roots).toDF("node", "component")
        current_edges = materialize(_small_star(materialize(large_star(current_edges))))
    raise RuntimeError(f"The components did not settle in {MAX_ITERATIONS} passes")


def _orient_edges(edges: DataFrame, src: Column | str, dst: Column | str) -> DataFrame:
    oriented = edges.select(
        greatest(src, dst).alias("high"), least(src, dst).alias("low")
    )
    return oriented.filter(col("high") != col("low")).distinct()


def large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's ``low`` endpoint with that node's smallest neighbour, if it has a smaller one."""
    min_neighbours = edges.groupBy("high").agg(F.min("low")).toDF("low", "smallest")
    joined = lookup_join(edges, min_neighbours, "low", "left", salt_by="high")
    return joined.select("high", coalesce("smallest", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("smallest"))
    joined = lookup_join(edges, min_neighbours, "high", salt_by="low")
    node = when(col("low") == col("smallest"), col("high")).otherwise(col("low"))
    return _orient_edges(joined, node, "smallest")


def is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an edge to a smaller node has degree 1."""
    endpoints = edges.select("high", lit(True).alias("is_high")).union(
        edges.select("low", lit(False))
    )
    violation_flags = endpoints.groupBy("high").agg(
        (bool_or("is_high") & (count("*") > 1)).alias("crowded")
    )
    return not violation_flags.agg(bool_or("crowded")).first()[0]
