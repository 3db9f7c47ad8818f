"""Tests for branch-and-bound top-k search against brute-force scoring."""

import math
from unittest.mock import patch

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from hypothesis.extra.numpy import array_shapes, arrays

from termtide.llm import queries, queries_sql, top_k
from termtide.llm.top_k import VerticalBlock, quantize, top_k_search
from tests.llm.samples import with_conflicting_columns
from tests.support import assert_same_rows, make_df, collect_rows

VECTOR_SCHEMA = "vec_id bigint, vector array<bigint>"


def test_nearest_vectors_query_matches_reference_sql(spark, corpus_dir, corpus_sql):
    result_df = queries.nearest_vectors(spark, corpus_dir)
    assert result_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "bigint"),
    ]
    assert_same_rows(collect_rows(result_df), corpus_sql(queries_sql.NEAREST_VECTORS))


@given(
    arrays(
        np.int64,
        array_shapes(min_dims=2, max_dims=2, max_side=40),
        elements=st.integers(-3, 3),
    ),
    st.integers(1, 6),
    st.sampled_from([1.0, 100_000_007]),
)
def test_pruning_preserves_top_k_and_tie_order(unscaled_vectors, k, scale):
    vectors = unscaled_vectors * scale
    scores = vectors @ vectors[0]
    top_indices, top_scores = VerticalBlock(vectors).best(vectors[0], k)
    assert top_indices.tolist() == np.argsort(-scores, kind="stable")[:k].tolist()
    assert top_scores.tolist() == scores[top_indices].tolist()


def test_pruning_skips_most_values_when_dimension_magnitudes_are_skewed():
    vectors = np.floor(
        np.random.default_rng(0).normal(size=(5000, 64))
        * 200
        * 0.9 ** np.arange(64)[::-1]
    )
    block = VerticalBlock(vectors)
    assert (
        block.best(vectors[0], 5)[0].tolist()
        == np.argsort(-vectors @ vectors[0])[:5].tolist()
    )
    assert block.values_read < vectors.size / 3


def test_search_is_exact_with_many_tiles_and_duplicate_vectors(spark):
    vectors = np.random.default_rng(1).integers(-4, 5, (150, 10))
    vectors[::3] = vectors[0]
    vectors_df = make_df(spark, enumerate(vectors.tolist()), VECTOR_SCHEMA)
    with patch.object(top_k, "VALUES_PER_BLOCK", 400):
        actual = collect_rows(
            top_k_search(vectors_df, vectors_df, 3, exclude_own_id=True)
        )
    expected = [
        (query_id, rank, vec_id, scores[vec_id])
        for query_id, scores in enumerate((vectors @ vectors.T).tolist())
        for rank, vec_id in enumerate(
            sorted(set(range(150)) - {query_id}, key=lambda i: (-scores[i], i))[:3], 1
        )
    ]
    assert_same_rows(actual, expected)


def test_search_handles_edge_cases(spark):
    invalid_rows = [
        (10, None),
        (11, [1.0, None]),
        (12, [math.nan]),
        (13, [-math.inf, 1.0]),
        (None, [9.0, 9.0]),
    ]
    rows = [
        (0, [1.0, -0.3]),
        (1, [0.5]),
        (1, [0.5]),
        (2, []),
        (3, [-1.0, 1.0, 7.0]),
        *invalid_rows,
    ]
    embeddings_df = with_conflicting_columns(
        make_df(spark, rows, "vec_id bigint, embedding array<float>"), "score", "tile"
    )
    vectors_df = embeddings_df.withColumn("vector", quantize("embedding", 2))
    result_df = top_k_search(
        vectors_df.filter("vec_id = 0 OR vec_id > 9"), vectors_df, 5
    )
    assert_same_rows(
        collect_rows(result_df),
        [(0, 1, 0, 5), (0, 2, 1, 2), (0, 3, 2, 0), (0, 4, 3, -6)],
    )
    assert (
        collect_rows(top_k_search(vectors_df, make_df(spark, [], VECTOR_SCHEMA), 5))
        == []
    )


def test_raises_on_int64_score_overflow(spark):
    overflow_df = make_df(spark, [(1, [2**40])], VECTOR_SCHEMA)
    with pytest.raises(Exception, match="too long for 64-bit scores"):
        top_k_search(overflow_df, overflow_df, 1).collect()
