"""Tests for arrival-time TF-IDF scores against worked examples and a sequential reference implementation."""

from math import log

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from termtide import schemas
from termtide.operators.corpus import Corpus
from termtide.operators.scoring import (
    compute_arrival_scores,
    with_document_count,
    score_stamped,
    explode_term_frequencies,
)
from termtide.operators.top_terms import top_term_per_document
from tests import plain
from tests.support import (
    START_TIME,
    assert_same_rows,
    make_df,
    make_lemma_log,
    add_sequence_numbers,
    get_executed_plan,
    make_random_records,
    collect_rows,
)

THREE_DOCUMENTS = add_sequence_numbers(
    ("1", ["foo", "bar"]),
    ("2", ["baz", "baz", "qux"]),
    ("3", ["foo", "foo", "foo", "bar", "bar", "quux"]),
)


def test_worked_example(spark):
    documents_df = make_lemma_log(spark, THREE_DOCUMENTS)
    scores_df = compute_arrival_scores(documents_df)
    assert {
        (key, term): score
        for key, term, score in collect_rows(scores_df, "doc_key", "term", "tf_idf")
    } == pytest.approx(
        {
            ("1", "foo"): 0.0,
            ("1", "bar"): 0.0,
            ("2", "baz"): 0.693147,
            ("2", "qux"): 0.346574,
            ("3", "foo"): 0.405465,
            ("3", "bar"): 0.270310,
            ("3", "quux"): 0.366204,
        },
        abs=1e-6,
    )
    assert dict(collect_rows(top_term_per_document(scores_df), "doc_key", "term")) == {
        "1": "foo",
        "2": "baz",
        "3": "foo",
    }
    assert dict(
        collect_rows(with_document_count(documents_df), "doc_key", "document_count")
    ) == {"1": 1, "2": 2, "3": 3}


@pytest.mark.parametrize(
    ("later", "best"),
    [
        pytest.param(
            [("c", []), ("b", ["y"])], ("y", log(3)), id="an empty list counts"
        ),
        pytest.param(
            [("c", None), ("b", ["y"])], ("y", log(2)), id="a null list does not"
        ),
        pytest.param(
            [("b", ["y"]), ("b", ["x"]), ("b", None)],
            ("y", log(2)),
            id="a key keeps its best term",
        ),
        pytest.param(
            [("b", ["m", "n"])], ("n", log(2)), id="a tie goes to the greatest term"
        ),
        pytest.param(
            [("b", ["ｚ", "\U00010428"])],
            ("\U00010428", log(2)),
            id="greatest by code point",
        ),
    ],
)
def test_top_term(spark, later, best):
    scores_df = compute_arrival_scores(
        make_lemma_log(spark, add_sequence_numbers(("a", ["x"]), *later))
    )
    assert_same_rows(
        collect_rows(top_term_per_document(scores_df)), [("a", "x", 0.0), ("b", *best)]
    )


def test_scores_within_floating_point_error_are_tied(spark):
    scores = [(1, "key", "a", 0.1 + 0.2), (1, "key", "b", 0.3)]
    top_terms_df = top_term_per_document(
        make_df(spark, scores, "seq bigint, doc_key string, term string, tf_idf double")
    )
    assert collect_rows(top_terms_df, "term") == [("b",)]


@settings(max_examples=15, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.tuples(
            st.sampled_from("abc"),
            st.none() | st.lists(st.none() | st.text("xyé", max_size=2)),
        )
    )
)
def test_scores_match_sequential_reference_for_any_log(spark, entries):
    records = add_sequence_numbers(*entries)
    scores_df = compute_arrival_scores(make_lemma_log(spark, reversed(records)))
    assert_same_rows(
        collect_rows(scores_df, "seq", "doc_key", "term", "tf_idf"),
        plain.compute_sequential_scores(records),
    )


def test_large_lemma_list_is_counted_without_truncation(spark):
    lemmas = [f"t{i % 50_000}" for i in range(100_001)]
    counts_df = (
        explode_term_frequencies(make_lemma_log(spark, [(1, "book", lemmas)]))
        .groupBy("term_count", "tf")
        .count()
    )
    assert_same_rows(collect_rows(counts_df), [(3, 1.0, 1), (2, 2 / 3, 49_999)])


def test_term_rows_stay_in_the_jvm_and_are_never_shuffled(spark):
    plan = get_executed_plan(
        compute_arrival_scores(make_lemma_log(spark, make_random_records(40)))
    )
    assert "Python" not in plan and "SinglePartition" not in plan and "Join" not in plan
    assert plan.index("Generate inline") < plan.index("Exchange")
    assert plan.lower().count("exchange shufflepartitionidpassthrough") == 1


def test_corpus_weights_do_not_reshuffle_current_lists(spark):
    plan = get_executed_plan(
        Corpus(make_lemma_log(spark, make_random_records(40))).weights(
            by_document=False
        )
    )
    assert plan.count("Exchange") == plan.count("BroadcastExchange") == 1


def test_stale_document_counts_are_corrected_per_partition(spark):
    entries = [
        (0, "x", 1),
        (1, "x", 90),
        (0, "x", 1),
        (0, "y", 1),
        (0, "z", 5),
        (0, "y", 2),
    ]
    rows = [
        (seq, partition, START_TIME, term, "key", 1.0, count)
        for seq, (partition, term, count) in enumerate(entries)
    ]
    scores_df = score_stamped(make_df(spark, rows, schemas.STAMPED_FREQUENCY)).orderBy(
        "seq"
    )
    assert collect_rows(scores_df, "df", "effective_count") == [
        (1, 1),
        (1, 90),
        (2, 2),
        (1, 2),
        (1, 5),
        (2, 5),
    ]
