"""Tests for the grouped prefix join and union-find against a brute-force all-pairs comparison."""

import random
from fractions import Fraction
from itertools import combinations
from unittest.mock import patch

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from termtide.llm import buckets, queries, queries_sql, union_find
from termtide.llm.jaccard_join import (
    WordShingleConfig,
    drop_near_duplicates,
    find_similar_pairs,
    find_similarity_components,
)
from termtide.sources.scratch import Workspace
from tests.llm.samples import (
    assert_conflicting_columns_preserved,
    documents,
    mutate_text,
    find_connected_components,
    with_conflicting_columns,
    words,
)
from tests.support import assert_same_rows, everything_large, make_df, collect_rows


def get_shingles(text: str | None, width: int = 5) -> set:
    tokens = (text or "").encode().lower().split()
    return (
        {
            tuple(tokens[start : start + width])
            for start in range(max(1, len(tokens) - width + 1))
        }
        if tokens
        else set()
    )


def brute_force_similar_pairs(
    rows: list[tuple], threshold: Fraction = Fraction(4, 5)
) -> list[tuple]:
    shingle_sets = {
        doc_id: shingles for doc_id, text in rows if (shingles := get_shingles(text))
    }
    pairs = combinations(sorted(shingle_sets), 2)
    scored_pairs = (
        (
            a,
            b,
            Fraction(
                len(shingle_sets[a] & shingle_sets[b]),
                len(shingle_sets[a] | shingle_sets[b]),
            ),
        )
        for a, b in pairs
    )
    return [
        (a, b, float(similarity))
        for a, b, similarity in scored_pairs
        if similarity >= threshold
    ]


def make_near_duplicate_corpus() -> list[tuple]:
    """Build a corpus with a large cluster spanning the threshold, a similarity chain, exact duplicates and singletons."""
    base_text = " ".join(words(150, 0))
    chain_words = words(400, 1)
    texts = [mutate_text(base_text, seed % 6, seed) for seed in range(120)]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 8)]
    texts += [" ".join(words(40, seed) + chain_words[:30]) for seed in range(2, 40)]
    random.Random(0).shuffle(texts)
    return list(enumerate(texts))


def patch_small_block_sizes():
    return patch.multiple(buckets, FIRST_ROUND_BLOCK=3, FULL_BLOCK=7)


def test_components_query_matches_reference_sql(spark, corpus_dir, corpus_sql):
    result_df = queries.near_duplicate_components(spark, corpus_dir)
    assert result_df.dtypes == [
        ("doc_id", "bigint"),
        ("n_shingles", "bigint"),
        ("component_id", "bigint"),
    ]
    assert_same_rows(
        collect_rows(result_df), corpus_sql(queries_sql.SHINGLE_COMPONENTS)
    )


def test_splitting_groups_into_blocks_preserves_components(spark):
    rows = make_near_duplicate_corpus()
    expected = find_connected_components(
        dict(rows), [pair[:2] for pair in brute_force_similar_pairs(rows)]
    )
    with patch_small_block_sizes(), everything_large():
        actual = collect_rows(
            find_similarity_components(documents(spark, rows)), "doc_id", "component_id"
        )
    assert 40 < len(set(expected.values())) < 120
    assert dict(actual) == expected


def test_similar_pairs_of_distinct_texts_are_emitted_once(spark):
    rows = make_near_duplicate_corpus()
    first_id_by_text = {text: doc_id for doc_id, text in reversed(rows)}
    with patch_small_block_sizes():
        pairs_df, members_df = find_similar_pairs(documents(spark, rows))
    assert_same_rows(
        collect_rows(pairs_df),
        brute_force_similar_pairs(
            [(doc_id, text) for text, doc_id in first_id_by_text.items()]
        ),
    )
    assert_same_rows(
        collect_rows(members_df),
        [(doc_id, first_id_by_text[text]) for doc_id, text in rows],
    )


LONG_TEXT = " ".join(words(60_000, 7))
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n"),
    (4, "Two Words"),
    (5, "two\x0bwords\n"),
    (6, "É b"),
    (7, "é b"),
    (8, LONG_TEXT),
    (9, LONG_TEXT + " and more"),
    (10, "a b c d e f g h"),
    (11, "a b c d e f g h i"),
    (12, "sent twice"),
    (12, "sent twice"),
    (12, "TWO WORDS"),
    (None, "two words"),
    (None, "nameless"),
]


def test_similarity_components_handle_edge_cases(spark):
    actual = collect_rows(
        find_similarity_components(
            with_conflicting_columns(documents(spark, EDGE_CASE_ROWS), "component_id")
        )
    )
    expected_components = [1, 2, 3, 4, 4, 6, 7, 8, 8, 10, 10, 12, 12, 4, 4, None]
    assert_same_rows(
        actual,
        [
            (i, len(get_shingles(text)), c)
            for (i, text), c in zip(EDGE_CASE_ROWS, expected_components)
        ],
    )


def test_drop_near_duplicates_keeps_one_row_per_component(spark):
    deduped_df = drop_near_duplicates(
        with_conflicting_columns(documents(spark, EDGE_CASE_ROWS))
    )
    assert_same_rows(
        collect_rows(deduped_df, "doc_id"),
        [(i,) for i in (1, 2, 3, 4, 6, 7, 8, 10, 12, None)],
    )
    assert_conflicting_columns_preserved(deduped_df)


def test_rejects_invalid_threshold():
    with pytest.raises(ValueError, match="threshold"):
        WordShingleConfig(threshold=0)


def test_union_find_merges_chains_and_stars_across_tasks(spark):
    chain = random.Random(0).sample(range(1000), 120)
    edges = [
        *zip(chain, chain[1:]),
        *((2500, node) for node in range(2000, 2100)),
        (3000, 3001),
        (3001, 3000),
    ]
    expected = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    with patch.object(union_find, "LINKS_PER_TASK", 60), Workspace(spark) as workspace:
        actual = collect_rows(
            union_find.union_find(
                make_df(spark, edges, union_find.EDGE_SCHEMA), workspace
            )
        )
    assert_same_rows(
        actual, [(node, root) for node, root in expected.items() if node != root]
    )


@given(st.lists(st.tuples(st.integers(0, 30), st.integers(0, 30)), min_size=1))
def test_find_roots_returns_smallest_node_in_component(edges):
    roots = union_find.find_roots(31, *np.array(edges).T)
    assert dict(enumerate(roots.tolist())) == find_connected_components(
        range(31), edges
    )


@given(
    st.lists(
        st.sets(st.integers(-100, 100), min_size=1, max_size=150),
        min_size=2,
        max_size=6,
    )
)
def test_intersection_sizes_and_mask_are_exact(sets):
    arrays, (left, right) = [
        np.array(list(members)) for members in sets
    ], np.triu_indices(len(sets), 1)
    expected = [len(sets[a] & sets[b]) for a, b in zip(left, right)]
    assert buckets.intersection_sizes(arrays, left, right).tolist() == expected
    assert buckets.intersection_mask(arrays)[left, right].tolist() == [
        count > 0 for count in expected
    ]
