"""Test that streaming jobs neither lose nor duplicate records, regardless of where they are interrupted."""

import hashlib
import math
import os
import struct
from datetime import UTC, date, datetime

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from termtide import schemas
from termtide.jobs.flow import FILE_DEAD_LETTERS, FILE_LEMMAS
from termtide.jobs.ingest import POINTERS, IngestConfig, ingest_folder
from termtide.jobs.lemmas import DEAD_LETTERS, LEMMAS, TEXTS
from termtide.jobs.scoring import (
    DOCUMENT_COUNTS,
    NULL_LISTS,
    SCORES,
    TERM_FREQUENCIES,
    TOP_TERMS,
)
from termtide.operators.english import english_lemmatizer
from termtide.operators.payloads import OffloadConfig
from termtide.plans import streams
from termtide.plans.common_sql import top_term_per_key_sql, scoring_ctes
from termtide.sources import journal
from termtide.sources.journal import Journal
from termtide.sources.stores import FileStore
from termtide.streaming import kafka, monitors, stamped, vocabulary
from termtide.streaming.flow import start_flow
from termtide.streaming.lemmatizer import (
    start_folder_watcher,
    start_lemmatizer,
)
from termtide.streaming.loader import UNREADABLE_POINTERS, start_loader
from tests import plain
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    append_to_topic,
    make_df,
    add_sequence_numbers,
    collect_rows,
    stop_at_publishing,
    write_files,
)

SCORE_COLUMNS = "seq", "doc_key", "term", "tf_idf"


@pytest.fixture
def store(spark, tmp_path):
    objects = {"b/cats": b"cats cats dogs", "b/birds": b"birds", "b/void": b""}
    return FileStore(spark, write_files(tmp_path / "store", objects))


@pytest.fixture
def run_with_stops(spark, tmp_path):
    """Run a job on three batches, crashing it before it publishes the first and just after it publishes the second."""

    def run(start, batches, schema=schemas.LEMMA_LIST, **options):
        output = str(tmp_path / "out")
        for batch, published in zip(batches, (False, True, None), strict=True):
            topics = append_to_topic(tmp_path / "topic", batch, schema)
            if published is not None:
                with stop_at_publishing(output, published=published):
                    start(spark, topics, output=output, **options).awaitTermination()
            start(spark, topics, output=output, **options).awaitTermination()
        return Journal(spark, output)

    return run


def test_per_lane_counts_persist_across_restarts(run_with_stops):
    stamped_terms = [
        (0, "x", 1),
        (1, "x", 90),
        (0, "x", 1),
        (0, "z", 5),
        (0, "x", 2),
        (1, "y", 3),
    ]
    rows = add_sequence_numbers(
        *[("key", lane, term, 1.0, count) for lane, term, count in stamped_terms]
    )
    schema = (
        f"{schemas.ENVELOPE}, lane int, term string, tf double, document_count bigint"
    )
    output = run_with_stops(
        stamped.start_stamped_scorer, [rows[:2], rows[2:4], rows[4:]], schema
    )
    counts = collect_rows(
        output.read(stamped.REPAIRED_SCORES).orderBy("seq"), "df", "effective_count"
    )
    assert counts == [(1, 1), (1, 90), (2, 2), (1, 5), (3, 5), (1, 90)]


def test_scorer_messages_decode_to_all_four_outputs(spark, data_dir, sql):
    expected = sql(f"""
        WITH {scoring_ctes()}
        SELECT 'term-frequencies', term, seq, term, doc_key, tf, document_count, NULL::DOUBLE FROM scores
        UNION ALL SELECT 'scores', doc_key, seq, term, NULL, NULL, NULL, tf_idf FROM scores
        UNION ALL SELECT 'document-counts', '0', NULL, NULL, NULL, NULL, count(*), NULL FROM records
        UNION ALL SELECT 'most-important-term', doc_key, NULL, term, NULL, NULL, NULL, tf_idf
                  FROM ({top_term_per_key_sql("scores", "doc_key")})""")
    rows = collect_rows(streams.scorer_messages_stream(spark, data_dir))
    assert_same_rows([row[:2] + row[3:] for row in rows], expected.fetchall())
    ordered_messages = [
        (output, key, seq) for output, key, _, seq in sorted(row[:4] for row in rows)
    ]
    assert len({row[:3] for row in rows}) == len(rows) and ordered_messages == sorted(
        ordered_messages
    )


def test_independent_ingests_lose_no_records_after_restart(spark, tmp_path, store):
    for source in ("east", "west"):
        folder = write_files(
            tmp_path / source,
            {f"{file_index}.txt": source.encode() for file_index in range(3)},
        )
        ingest_folder(
            spark, IngestConfig(folder, store, "b", source), f"{tmp_path}/from-{source}"
        )
    topics = [
        POINTERS.topic(f"{tmp_path}/from-{source}") for source in ("east", "west")
    ]
    job_args = spark, topics, store, english_lemmatizer(spark), f"{tmp_path}/out"
    with stop_at_publishing(job_args[-1]):
        start_flow(*job_args).awaitTermination()
    start_flow(*job_args).awaitTermination()
    output = Journal(spark, job_args[-1])
    assert (output.read(TEXTS).count(), output.read_state(TOP_TERMS).count()) == (6, 6)

    with pytest.raises(StreamingQueryException, match="Different records have seq"):
        start_loader(
            spark, [POINTERS.topic(f"{tmp_path}/from-*")], store, f"{tmp_path}/mixed"
        ).awaitTermination()


def test_frequency_sketch_counts_each_record_once_across_restarts(
    spark, run_with_stops
):
    batches = [[(1, "a", ["x", "x", "y"])], [(2, "b", ["x"])], [(3, "a", ["x"])]]
    output = run_with_stops(vocabulary.start_frequency_sketch, batches)
    terms_df = make_df(spark, zip("xy"), "term string")
    estimates = collect_rows(vocabulary.estimate_frequencies(output, terms_df))
    assert_same_rows(estimates, [("x", 3, 3, 0.0), ("y", 3, 1, math.log(3))])


def test_loader_deduplicates_by_seq_and_keeps_late_records(run_with_stops, store):
    cats_pointer = (5, "a", "s3://b/cats")
    birds_pointer = (9, "b", "s3://b/birds")
    dangling_pointer = (7, "c", "s3://b/lost")
    batches = [
        [cats_pointer, cats_pointer, dangling_pointer],
        [birds_pointer],
        [
            cats_pointer,
            dangling_pointer,
            birds_pointer,
            (1, "late", "s3://b/void"),
            (10, "a", "s3://b/cats"),
        ],
    ]
    output = run_with_stops(
        start_loader, batches, schemas.POINTER, store=store, quarantine=True
    )
    texts = sorted(collect_rows(output.read(TEXTS), "seq", "content"))
    assert texts == [
        (1, ""),
        (5, "cats cats dogs"),
        (9, "birds"),
        (10, "cats cats dogs"),
    ]
    assert collect_rows(output.read(UNREADABLE_POINTERS), "seq", "doc_key", "uri") == [
        dangling_pointer
    ]


def test_strict_loader_fails_until_missing_object_exists(spark, tmp_path, store):
    topics = append_to_topic(
        tmp_path / "topic",
        add_sequence_numbers(("a", "s3://b/birds"), ("b", "s3://b/slow")),
        schemas.POINTER,
    )
    output = str(tmp_path / "out")
    with pytest.raises(StreamingQueryException, match="Pointer 2 names no object"):
        start_loader(spark, topics, store, output).awaitTermination()
    assert Journal(spark, output).last_batch() == 0
    write_files(tmp_path / "store", {"b/slow": b"snails"})
    start_loader(spark, topics, store, output).awaitTermination()
    assert sorted(collect_rows(Journal(spark, output).read(TEXTS), "content")) == [
        ("birds",),
        ("snails",),
    ]


BIRDS_DIGEST = hashlib.sha256(b"birds").hexdigest()


@pytest.mark.parametrize(
    ("form", "max_bytes", "table", "expected"),
    [
        ("table", 4, TEXTS, (None, f"s3://b/topic/values/{BIRDS_DIGEST}")),
    ],
)
def test_text_stage_output_formats(
    spark, tmp_path, store, form, max_bytes, table, expected
):
    topics = append_to_topic(
        tmp_path / "topic", [(1, "a", "s3://b/birds")], schemas.POINTER
    )
    output = str(tmp_path / "out")
    offload = max_bytes and OffloadConfig(store, "b", max_bytes)
    start_loader(
        spark, topics, store, output, form=form, offload=offload
    ).awaitTermination()
    assert collect_rows(
        Journal(spark, output).read(table).drop(*schemas.ENVELOPE_COLUMNS)
    ) == [expected]


def test_lemmatizer_routes_each_text_to_one_output_exactly_once(
    spark, tmp_path, run_with_stops, store
):
    texts = add_sequence_numbers(
        *[
            ("inline", "Mice", None),
            ("none", None, None),
            ("stored", None, "s3://b/birds"),
        ]
        * 3
    )
    options = {
        "store": store,
        "lemmatizer": english_lemmatizer(spark),
        "error_output": str(tmp_path / "errors"),
    }
    output = run_with_stops(
        start_lemmatizer, [texts[:3], texts[3:6], texts[6:]], schemas.TEXT, **options
    )
    assert (
        collect_rows(output.read(LEMMAS).orderBy("seq"), "lemmas")
        == [(["mouse"],), (["bird"],)] * 3
    )
    dead_letters = collect_rows(
        Journal(spark, options["error_output"]).read(DEAD_LETTERS), "seq", "reason"
    )
    assert sorted(dead_letters) == [(2, "no_value"), (5, "no_value"), (8, "no_value")]


def test_text_failing_only_on_batch_retry_is_dead_lettered(spark, tmp_path, store):
    topics = append_to_topic(
        tmp_path / "topic",
        add_sequence_numbers(("a", None, None), ("b", "longer", None)),
        schemas.TEXT,
    )
    job_args = (
        spark,
        topics,
        store,
        english_lemmatizer(spark),
        str(tmp_path / "out"),
        str(tmp_path / "errors"),
    )
    with stop_at_publishing(str(tmp_path / "out")):
        start_lemmatizer(*job_args).awaitTermination()
    start_lemmatizer(*job_args, max_chars=3).awaitTermination()
    dead_letters = collect_rows(
        Journal(spark, str(tmp_path / "errors")).read(DEAD_LETTERS), "seq", "reason"
    )
    assert sorted(dead_letters) == [(1, "no_value"), (2, "too_long")]


def test_flow_stages_stay_consistent_across_restarts(spark, run_with_stops, store):
    pointers = add_sequence_numbers(
        ("a", "s3://b/void"), ("b", "s3://b/cats"), ("c", None), ("d", "s3://b/birds")
    )
    options = {
        "store": store,
        "lemmatizer": english_lemmatizer(spark),
        "quarantine": True,
        "max_chars": 10,
    }
    output = run_with_stops(
        start_flow,
        [pointers[:1], pointers[:3], pointers[2:]],
        schemas.POINTER,
        **options,
    )
    tables = (
        TEXTS,
        UNREADABLE_POINTERS,
        DEAD_LETTERS,
        LEMMAS,
        DOCUMENT_COUNTS,
        TERM_FREQUENCIES,
    )
    seqs_per_table = [
        sorted(seq for (seq,) in collect_rows(output.read(table), "seq"))
        for table in tables
    ]
    assert seqs_per_table == [[1, 2, 4], [3], [2], [1, 4], [1, 4], [4]]
    assert_same_rows(
        collect_rows(output.read(SCORES), *SCORE_COLUMNS),
        plain.compute_sequential_scores([(1, "a", []), (4, "d", ["bird"])]),
    )


def test_folder_watcher_ingests_each_file_once(spark, tmp_path):
    output = str(tmp_path / "out")
    lemmatizer = english_lemmatizer(spark)

    def run_watcher(files):
        folder = write_files(tmp_path / "landing", files)
        start_folder_watcher(
            spark, folder, lemmatizer, output, max_chars=5
        ).awaitTermination()

    with stop_at_publishing(output):
        run_watcher({"b.txt": b"bees"})
    with stop_at_publishing(output, published=True):
        run_watcher({"_c.txt": b""})
    run_watcher({"a.txt": b"ants", "b.txt": b"later", "long.txt": b"too long"})
    run_watcher({})
    output_journal = Journal(spark, output)
    lemma_rows = sorted(collect_rows(output_journal.read(FILE_LEMMAS)))
    assert lemma_rows == [
        (1, "_c.txt", []),
        (2, "b.txt", ["bee"]),
        (3, "a.txt", ["ant"]),
    ]
    assert collect_rows(
        output_journal.read(FILE_DEAD_LETTERS), "doc_key", "input_value"
    ) == [("long.txt", "too long")]
    assert output_journal.last_batch() == 2


def test_document_update_retracts_previous_version_terms(run_with_stops):
    batches = [
        add_sequence_numbers(("a", ["old", "kept"]), ("b", ["gone"])),
        [(3, "a", ["kept", "kept"])],
        [(4, "b", None)],
    ]
    output = run_with_stops(vocabulary.start_live_vocabulary, batches)
    assert collect_rows(vocabulary.read_live_vocabulary(output)) == [
        ("kept", 1, 2, 0.0)
    ]


def test_late_record_updates_its_event_time_hour(run_with_stops):
    batches = [[(5, "a", ["x", "y"])], [(9, "b", None)], [(5, "c", [None])]]
    hourly_df = run_with_stops(monitors.start_intake_monitor, batches).read_state(
        monitors.HOURLY_INTAKE
    )
    metrics = collect_rows(
        hourly_df,
        "sent_hour",
        "messages",
        "deletions",
        "empty_lists",
        "lemma_count",
        "late",
        "batch",
    )
    assert sorted(metrics) == [(5, 2, 0, 1, 2, 1, 3), (9, 1, 1, 0, 0, 0, 2)]


def test_late_record_reranks_leaderboard_for_its_event_date(run_with_stops):
    batches = [
        [(1, "a", ["x"]), (2, "b", ["y"])],
        [(25, "c", ["y"])],
        [(3, "d", ["z"])],
    ]
    leaderboards_df = run_with_stops(
        monitors.start_daily_boards, batches, places=2
    ).read_state(monitors.LEADERBOARDS)
    expected = [
        (date(2024, 3, 1), 1, "z", math.log(4), 1),
        (date(2024, 3, 1), 2, "y", math.log(2), 1),
        (date(2024, 3, 2), 1, "y", math.log(3 / 2), 1),
    ]
    assert_same_rows(collect_rows(leaderboards_df.drop("batch")), expected)


def test_counts_expire_outside_sliding_window(run_with_stops):
    hours_per_day = 24
    batches = [
        [(0, "a", ["old", "both"])],
        [(6 * hours_per_day, "b", ["both"])],
        [(7 * hours_per_day, "c", ["old"])],
    ]
    output = run_with_stops(vocabulary.start_recent_scorer, batches)
    top_terms = collect_rows(
        output.read(vocabulary.RECENT_TOP_TERMS).orderBy("seq"),
        "document_count",
        "term",
        "tf_idf",
    )
    assert top_terms == [
        (1, "old", 0.0),
        (2, "both", 0.0),
        (2, "old", pytest.approx(0.693147, abs=1e-6)),
    ]
    retained_dates = set(
        collect_rows(output.read_latest(vocabulary.DAY_COUNTS), "stream_date")
    )
    assert retained_dates == {(date(2024, 3, 7),), (date(2024, 3, 8),)}


def test_search_alerts_are_not_duplicated_or_retracted(spark, run_with_stops):
    searches_df = make_df(spark, [(7, ["x", "y"])], schemas.SAVED_SEARCH)
    batches = [
        [(1, "a", ["x", "y"]), (2, "b", ["x"])],
        [(3, "b", ["y", "x"]), (4, "a", None)],
        [(5, "a", ["x", "y"])],
    ]
    output = run_with_stops(monitors.start_search_alerts, batches, searches=searches_df)
    assert sorted(
        collect_rows(output.read(monitors.ALERTS), "search_id", "doc_key", "seq")
    ) == [(7, "a", 1), (7, "b", 3)]


@pytest.mark.parametrize(
    ("values", "table", "expected"), [("pointers", kafka.IMPORTED_POINTERS, "v")]
)
def test_kafka_records_are_numbered_in_partition_order(
    spark, tmp_path, values, table, expected
):
    schema = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"
    sent_at = datetime(2024, 3, 10, 2, 30, 0, 1)
    output = str(tmp_path / "out")
    (tmp_path / "broker").mkdir()
    for batch_index, partition_offsets in enumerate(
        [[(0, 8), (0, 7), (1, 3)], [(1, 4)]]
    ):
        records = [
            (
                f"{partition}/{offset}".encode(),
                b"v",
                "t",
                partition,
                offset,
                sent_at.replace(tzinfo=UTC),
            )
            for partition, offset in partition_offsets
        ]
        pq.write_table(
            make_arrow_table(records, schema),
            tmp_path / "broker" / f"{batch_index}.parquet",
        )
        stream_df = spark.readStream.schema(schema).parquet(str(tmp_path / "broker"))
        kafka.start_import(stream_df, output, values).awaitTermination()
    imported_rows = sorted(collect_rows(Journal(spark, output).read(table)))
    assert imported_rows == add_sequence_numbers(
        *[("t", sent_at, key, expected) for key in ("1/3", "0/7", "0/8", "1/4")]
    )


def test_scores_are_serialized_as_avro_messages(spark, tmp_path):
    make_df(spark, [("key", "é", 1.5), ("key", "", 0.0)], schemas.SCORE).write.parquet(
        f"{tmp_path}/scores"
    )
    writer = kafka.outgoing_records(
        spark, [f"{tmp_path}/scores"], score_schema_id=258
    ).writeStream
    writer.trigger(availableNow=True).start(
        f"{tmp_path}/sent", checkpointLocation=f"{tmp_path}/c"
    ).awaitTermination()
    assert sorted(collect_rows(spark.read.parquet(f"{tmp_path}/sent"))) == [
        ("key", b"\x00\x00\x00\x01\x02\x00" + struct.pack("<d", 0.0)),
        ("key", b"\x00\x00\x00\x01\x02\x04\xc3\xa9" + struct.pack("<d", 1.5)),
    ]
