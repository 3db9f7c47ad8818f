"""Tests for batch job idempotency, failure recovery and incremental processing."""

import pyarrow.parquet as pq
import pytest

from termtide import schemas
from termtide.jobs import current_lists, index, lemmas, scoring
from termtide.operators.corpus import Corpus
from termtide.operators.english import english_lemmatizer
from termtide.sources.journal import Journal
from termtide.sources.stores import FileStore
from tests import plain
from tests.support import (
    assert_same_rows,
    to_log_rows,
    everything_large,
    make_df,
    make_lemma_log,
    add_sequence_numbers,
    get_executed_plan,
    make_random_records,
    collect_rows,
    stop_at_publishing,
    write_files,
)


def test_incremental_scoring_handles_reruns_overlaps_and_failures(spark, tmp_path):
    records = make_random_records(60)
    state_path = str(tmp_path / "state")
    output_path = str(tmp_path / "out")

    def run_increment(start, end):
        scoring.score_increment(
            make_lemma_log(spark, records[start:end]), state_path, output_path
        )

    run_increment(0, 20)
    saved_counts = sorted(
        collect_rows(scoring.read_saved_counts(Journal(spark, state_path)))
    )
    run_increment(0, 20)
    assert Journal(spark, output_path).last_batch() == 1
    for failing_path in (output_path, state_path):
        with stop_at_publishing(failing_path):
            run_increment(20, 40)
        assert (
            sorted(collect_rows(scoring.read_saved_counts(Journal(spark, state_path))))
            == saved_counts
        )
    run_increment(30, 60)
    scores = collect_rows(
        Journal(spark, output_path).read(scoring.SCORES),
        "seq",
        "doc_key",
        "term",
        "tf_idf",
    )
    assert_same_rows(scores, plain.compute_sequential_scores(records))


def test_late_arriving_record_is_scored_exactly_once(spark, tmp_path):
    records = add_sequence_numbers(
        ("a", ["x"]), ("b", ["x", "y"]), ("empty", []), ("c", ["z"])
    )
    on_time_records = records[:1] + records[2:]
    for batch_records in (on_time_records, records, records):
        scoring.score_increment(
            make_lemma_log(spark, batch_records), f"{tmp_path}/state", f"{tmp_path}/out"
        )
    journal = Journal(spark, f"{tmp_path}/out")
    expected = plain.compute_sequential_scores(on_time_records + records[1:2])
    assert journal.last_batch() == 2
    assert_same_rows(
        collect_rows(journal.read(scoring.SCORES), "seq", "doc_key", "term", "tf_idf"),
        expected,
    )
    assert_same_rows(
        collect_rows(journal.read_state(scoring.TOP_TERMS).drop("batch")),
        plain.top_terms(expected),
    )


def test_upserts_are_order_independent_and_idempotent(spark, tmp_path):
    records = make_random_records(60) + [(900, "a", None)]
    for batch_records in (records[40:], records[:20], records[40:], records[20:40]):
        current_lists.apply_changes(make_lemma_log(spark, batch_records), str(tmp_path))
    latest_records = {record[1]: record for record in records}.values()
    actual = collect_rows(
        current_lists.read_current_lists(spark, str(tmp_path)),
        "seq",
        "doc_key",
        "lemmas",
    )
    assert_same_rows(
        actual, [record for record in latest_records if record[2] is not None]
    )


def test_replaced_lists_lookup_skips_unrelated_files(spark, tmp_path):
    journal = Journal(spark, str(tmp_path))
    with everything_large():
        for record in add_sequence_numbers(
            ("a", ["first"]), ("a", ["second"]), ("b", ["other"]), ("c", None)
        ):
            current_lists.apply_changes(make_lemma_log(spark, [record]), str(tmp_path))
    with journal.next_batch() as batch:
        log_df = make_lemma_log(
            spark,
            add_sequence_numbers(("a", None), ("c", ["back"]), ("d", ["new"]), first=5),
        )
        replaced_df = current_lists.get_replaced_lists(
            journal, current_lists.upsert_lists(batch, log_df)
        )
        assert collect_rows(replaced_df, "seq", "lemmas") == [(2, ["second"])]
        assert [
            path.split("/")[-3]
            for path in replaced_df.inputFiles()
            if "/batch-" in path
        ] == ["batch-00000002"]


def test_dead_letter_replay_matches_single_lenient_run(spark, tmp_path):
    texts = [
        ("ok", "cats", None),
        ("long", "long dogs", None),
        ("longer", "far too many words", None),
    ]
    texts += [
        ("found", None, "s3://bucket/found"),
        ("lost", None, "s3://bucket/lost"),
        ("none", None, None),
    ]
    texts_df = make_df(spark, to_log_rows(add_sequence_numbers(*texts)), schemas.TEXT)
    lemmatizer = english_lemmatizer(spark)
    store = FileStore(spark, str(tmp_path / "store"))
    strict_paths, lenient_paths = (
        [f"{tmp_path}/{mode}-out", f"{tmp_path}/{mode}-errors"]
        for mode in ("strict", "lenient")
    )

    def read_outputs(output_path, error_path):
        unresolved_df = lemmas.read_unresolved_dead_letters(spark, error_path).drop(
            "attempt"
        )
        return sorted(
            collect_rows(Journal(spark, output_path).read(lemmas.LEMMAS))
        ), sorted(collect_rows(unresolved_df))

    lemmas.lemmatize_log(texts_df, store, lemmatizer, *strict_paths, max_chars=5)
    write_files(tmp_path / "store", {"bucket/found": b"birds"})
    with stop_at_publishing(strict_paths[1]):
        lemmas.replay_errors(spark, store, lemmatizer, *strict_paths, max_chars=10)
    for _ in range(2):
        lemmas.replay_errors(spark, store, lemmatizer, *strict_paths, max_chars=10)
        assert [Journal(spark, path).last_batch() for path in strict_paths] == [2, 2]

    lemmas.lemmatize_log(texts_df, store, lemmatizer, *lenient_paths, max_chars=10)
    lemma_rows, unresolved_rows = read_outputs(*strict_paths)
    assert [row[-1] for row in lemma_rows] == [["cat"], ["long", "dog"], ["bird"]]
    assert (lemma_rows, unresolved_rows) == read_outputs(*lenient_paths)


def test_postings_lookup_prunes_to_one_shard(spark, tmp_path):
    records = add_sequence_numbers(
        ("b", ["x", None, "y", "x"]), ("a", list("uvwxqponmlkjihgfedcba")), ("c", ["z"])
    )
    index.build_index(Corpus(make_lemma_log(spark, records)), str(tmp_path))
    postings_df = index.read_postings(spark, str(tmp_path), "x")
    assert sorted(collect_rows(postings_df, "posting_no", "doc_key", "positions")) == [
        (1, "a", [4]),
        (2, "b", [1, 3]),
    ]
    assert "PartitionFilters: [isnotnull(shard" in get_executed_plan(
        postings_df
    ) and "EqualTo(term,x)" in get_executed_plan(postings_df)
    shards = [
        pq.read_table(path)["term"].to_pylist()
        for path in tmp_path.glob("*/postings/shard=*/*.parquet")
    ]
    assert len(shards) > 1 and all(terms == sorted(terms) for terms in shards)
