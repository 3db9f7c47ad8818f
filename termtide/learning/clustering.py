"""Spherical k-means over the full vocabulary.

Given the cluster membership matrix ``X``, the product ``Y = A @ A.T @ X`` holds each document's dot
product with each cluster's vector sum, and ``X.T @ Y`` has the squared norms of those sums on its
diagonal. The centroids, which have one dimension per term, therefore never need to be collected.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col

from termtide.learning.matrix import Product, RowFunction, SparseMatrix, row_noise
from termtide.learning.features import build_document_matrix, with_document_keys
from termtide.operators.corpus import Corpus
from termtide.operators.joins import lookup_join
from termtide.sources.scratch import materialize

# Converged once the mean similarity improves by less than this and few documents are closer to another cluster.
MIN_GAIN = 0.0005
MAX_UNCONVERGED_FRACTION = 0.03
# During the first few iterations, clusters smaller than this fraction of the mean size are reseeded.
SMALL_CLUSTER_RATIO = 0.25
RESTART_PASSES = 4
MAX_PASSES = 100

_DECIMALS = 10


def assign_clusters(corpus: Corpus, num_clusters: int) -> DataFrame:
    """Return the ``cluster`` and cosine ``similarity`` to its centroid for each document with a positive weight."""
    with build_document_matrix(corpus) as matrix:
        assignments = (
            matrix.no_rows()
            if matrix.is_empty
            else _run_spherical_kmeans(matrix, num_clusters)
        )
    vector = col("vector")
    return with_document_keys(assignments, corpus).select(
        col("row").alias("seq"),
        "doc_key",
        vector[0].cast("int").alias("cluster"),
        vector[1].alias("similarity"),
    )


def compute_centroids(corpus: Corpus, assignments: DataFrame) -> DataFrame:
    """Return each cluster's mean vector as rows of ``cluster``, ``term`` and ``weight``."""
    members = assignments.select("seq", "cluster").repartition(corpus.task_count, "seq")
    weights = corpus.unit_weights().join(members.hint("merge"), "seq")
    sums = weights.groupBy("cluster", "term").agg(F.sum("unit_weight").alias("total"))
    sums_with_counts = lookup_join(
        sums, materialize(members.groupBy("cluster").count()), "cluster", salt_by="term"
    )
    return sums_with_counts.select(
        "cluster", "term", (col("total") / col("count")).alias("weight")
    )


def _run_spherical_kmeans(matrix: SparseMatrix, num_clusters: int) -> DataFrame:
    product = matrix.gram_product(
        lambda row_ids, x, y: _one_hot_argmax(row_noise(row_ids, num_clusters))
    )
    for iteration in range(MAX_PASSES):
        sizes = np.diag(product.xx)
        norms = _centroid_norms(product)
        is_undersized = sizes < SMALL_CLUSTER_RATIO * sizes.mean()
        if iteration < RESTART_PASSES and is_undersized.any():
            max_inertia_cluster = np.where(is_undersized, -1, sizes - norms).argmax()
            product = matrix.gram_product(
                _make_reseed_step(is_undersized, max_inertia_cluster, norms, iteration),
                product,
            )
        else:
            product = matrix.gram_product(_make_leave_one_out_step(norms), product)
            if (_centroid_norms(product) - norms).sum() < MIN_GAIN * sizes.sum():
                break
    for _ in range(MAX_PASSES):
        product = matrix.gram_product(
            _make_assignment_step(_centroid_norms(product)), product
        )
        assignments = matrix.row_vectors(
            _make_assignment_summary(_centroid_norms(product)), product
        )
        if (
            assignments.agg(avg(col("vector")[2])).first()[0]
            <= MAX_UNCONVERGED_FRACTION
        ):
            return assignments
    raise RuntimeError(f"The clusters did not settle in {MAX_PASSES} passes")


def _centroid_norms(product: Product) -> np.ndarray:
    return np.sqrt(np.diag(product.xy))


def _cosine_similarities(dot_products: np.ndarray, norms: np.ndarray) -> np.ndarray:
    return dot_products / np.where(norms > 1e-6, norms, np.inf)


def _one_hot_argmax(scores: np.ndarray) -> np.ndarray:
    return np.eye(scores.shape[1])[scores.round(_DECIMALS).argmax(axis=1)]


def _make_assignment_step(norms: np.ndarray) -> RowFunction:
    """Return the standard assignment step. It depends only on the vector, so identical documents share a cluster."""
    return lambda row_ids, x, y: _one_hot_argmax(_cosine_similarities(y, norms))


def _leave_one_out_cosines(
    x: np.ndarray, y: np.ndarray, norms: np.ndarray
) -> np.ndarray:
    return _cosine_similarities(
        y - x, np.sqrt(np.maximum(norms**2 - x * (2 * y - 1), 0))
    )


def _make_leave_one_out_step(norms: np.ndarray) -> RowFunction:
    """Return a step that excludes each document from its own centroid, so its rare terms don't prevent reassignment."""
    return lambda row_ids, x, y: _one_hot_argmax(_leave_one_out_cosines(x, y, norms))


def _make_reseed_step(
    is_undersized: np.ndarray, max_inertia_cluster: int, norms: np.ndarray, seed: int
) -> RowFunction:
    """Return a step that empties undersized clusters and reseeds them by randomly splitting the highest-inertia one."""
    is_split_target = is_undersized | (
        np.arange(len(is_undersized)) == max_inertia_cluster
    )

    def reseed(row_ids: np.ndarray, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        nearest = _one_hot_argmax(
            np.where(is_undersized, -1, _leave_one_out_cosines(x, y, norms))
        )
        random_assignments = _one_hot_argmax(
            row_noise(row_ids + seed + 1, len(is_undersized)) * is_split_target
        )
        return np.where(
            nearest[:, [max_inertia_cluster]] > 0, random_assignments, nearest
        )

    return reseed


def _make_assignment_summary(norms: np.ndarray) -> RowFunction:
    """Return a row function giving each document's cluster, its cosine similarity, and 1 if another cluster is closer."""

    def summarize(row_ids: np.ndarray, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        similarities = _cosine_similarities(y, norms)
        assigned_similarity = (similarities * x).sum(axis=1)
        return np.column_stack(
            [
                x.argmax(axis=1),
                assigned_similarity,
                similarities.max(axis=1) > assigned_similarity + 10.0**-_DECIMALS,
            ]
        )

    return summarize
