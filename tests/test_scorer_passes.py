"""Tests that the scorer avoids redundant scans of its input and scores while still handling edge-case rows."""

import pytest
from pyspark.sql.functions import col

from termtide import schemas
from termtide.jobs import scoring
from termtide.operators.scoring import compute_arrival_scores, mark_best_scores
from termtide.operators.top_terms import top_term_per_document
from termtide.sources.journal import Journal, Table
from termtide.sources.scratch import store
from tests.support import (
    START_TIME,
    assert_same_rows,
    make_df,
    make_lemma_log,
    get_executed_plan,
    make_random_records,
    collect_rows,
    shuffled,
)

# Synthetic records: null keys, lists and elements, tied terms, a duplicate row, and duplicate or null seq values.
EDGE_CASE_RECORDS = [
    (1000, None, ["x", "y"]),
    (1001, None, ["x", None, "y"]),
    (1002, "twice", ["x", "z"]),
    (1002, "twice", ["x", "z"]),
    (1003, "empty", []),
    (1004, "empty", [None]),
    (1005, "gone", None),
    (1005, "other", ["hot", "w", "w"]),
    (None, "unnumbered", ["u"]),
    (None, "unnumbered", None),
]


def make_edge_case_log(spark, records):
    return store(
        make_df(
            spark,
            [(seq, "topic", START_TIME, *rest) for seq, *rest in records],
            schemas.LEMMA_LIST,
        )
    )


def test_scores_are_read_back_only_once(spark, tmp_path):
    records = [
        (seq, f"d{seq}", [f"t{(seq + offset) % 60}" for offset in range(50)])
        for seq in range(200)
    ]
    log_df = store(make_lemma_log(spark, records))
    journal = Journal(spark, str(tmp_path))
    with shuffled(spark) as io_metrics, journal.next_batch() as batch:
        scoring.score_batch(batch, log_df)
    assert journal.read(scoring.TERM_FREQUENCIES).count() == 200 * 50
    assert 0 < io_metrics["rows_read"] < 1.5 * 200 * 50


def test_mark_best_scores_adds_one_sort_and_no_shuffle(spark):
    scores_df = compute_arrival_scores(
        make_lemma_log(spark, make_random_records(40)), subtotals=True
    )
    base_plan = get_executed_plan(scores_df)
    marked_plan = get_executed_plan(mark_best_scores(scores_df))
    assert marked_plan.count("Exchange") == base_plan.count("Exchange")
    assert marked_plan.count("Sort [") == base_plan.count("Sort [") + 1


def test_state_matches_full_recomputation_with_edge_case_rows(spark, tmp_path):
    log_df = make_edge_case_log(spark, make_random_records(60) + EDGE_CASE_RECORDS)
    journal = Journal(spark, str(tmp_path))
    with journal.next_batch() as batch:
        scoring.score_batch(batch, log_df)
    scores_df = journal.read(scoring.SCORES)
    assert_same_rows(
        collect_rows(scores_df),
        collect_rows(compute_arrival_scores(log_df), *scores_df.columns),
    )
    assert_same_rows(
        collect_rows(journal.read(scoring.TERM_COUNTS)),
        collect_rows(scoring.compute_term_count_deltas(scores_df)),
    )
    assert_same_rows(
        collect_rows(journal.read(scoring.TOP_TERMS).drop("batch")),
        collect_rows(top_term_per_document(scores_df)),
    )
    assert_same_rows(
        collect_rows(journal.read(scoring.NULL_LISTS)),
        collect_rows(log_df.filter("lemmas IS NULL").drop("lemmas")),
    )
    assert set(collect_rows(journal.read(scoring.DOCUMENT_COUNTS), "topic")) == {
        ("topic",)
    }
    assert not list(tmp_path.glob("*/working_*"))


def test_split_writes_copies_in_one_pass_and_preserves_row_order(spark, tmp_path):
    low, high, even, unused = (
        Table(name, "id bigint") for name in ("low", "high", "even", "unused")
    )
    journal = Journal(spark, str(tmp_path))
    id_col = col("id")
    conf_key = "spark.sql.maxConcurrentOutputFileWriters"
    original_max_writers = spark.conf.get(conf_key)
    with shuffled(spark) as io_metrics, journal.next_batch() as batch:
        batch.split(
            spark.range(5, 0, -1, 1),
            {low: id_col < 3},
            high,
            {even: id_col % 2 == 0, unused: id_col > 9},
        )
    actual = [
        [value for (value,) in collect_rows(journal.read(table))]
        for table in (low, high, even, unused)
    ]
    assert actual == [[2, 1], [5, 4, 3], [4, 2], []]
    assert (
        io_metrics["rows_read"] == 5
        and spark.conf.get(conf_key) == original_max_writers
    )
