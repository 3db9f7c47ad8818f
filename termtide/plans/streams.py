"""Queries that replay a log through a streaming scorer or monitor and return its final output."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, max_by, to_date

from termtide.functions import wire
from termtide.jobs.logs import MESSAGES
from termtide.jobs.scoring import SCORES, TOP_TERMS, backfill
from termtide.operators.ordering import get_latest_rows
from termtide.partitioning import repartition_if_small
from termtide.plans.inputs import (
    read_lemma_log,
    load_lexicon_lemmatizer,
    build_live_store,
    read_stage_messages,
    run_on_replay,
    create_scratch_offload,
)
from termtide.sources.journal import Journal, Table
from termtide.sources.scratch import create_scratch_folder
from termtide.sources.tables import read_table
from termtide.streaming import monitors, publisher, scorer, stamped, vocabulary
from termtide.streaming.flow import start_flow
from termtide.streaming.lemmatizer import start_message_lemmatizer
from termtide.streaming.loader import start_loader

_SCORE_COLUMNS = ["seq", "doc_key", "term", "tf_idf"]


def score_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scores appended by the streaming scorer."""
    return (
        run_on_replay(read_lemma_log(spark, data_dir), scorer.start_scorer)
        .read(SCORES)
        .select(_SCORE_COLUMNS)
    )


def score_offloaded_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score raw lemma messages whose values may be offloaded to the object store."""
    messages = read_stage_messages(spark, data_dir, "lemmas")
    store = build_live_store(spark, data_dir)
    return (
        run_on_replay(messages, scorer.start_message_scorer, store=store)
        .read(SCORES)
        .select(_SCORE_COLUMNS)
    )


def score_stamped_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score a stream of term frequencies whose upstream document counts may be stale."""
    journal = run_on_replay(
        read_table(spark, data_dir, "term_frequency_records"),
        stamped.start_stamped_scorer,
    )
    return journal.read(stamped.REPAIRED_SCORES).drop("lane")


def scorer_messages_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the scorer's keyed messages: all frequencies and scores, plus the latest count and top term per key."""
    journal = run_on_replay(
        read_lemma_log(spark, data_dir), publisher.start_score_publisher
    )
    key, (name, measure, count) = col("key").cast("string"), wire.unframe_measure(
        col("value")
    )

    def read_latest_per_key(table: Table) -> DataFrame:
        return get_latest_rows(journal.read(table).drop("seq"), ["key"], "position")

    def with_decoded_fields(
        output_name: str, messages: DataFrame, **fields: Column
    ) -> DataFrame:
        return messages.withColumns(
            {"output": lit(output_name), "message_key": key} | fields
        )

    frequency_fields = {
        "term": key,
        "document": name,
        "tf": measure,
        "document_count": count,
    }
    count_fields = {
        "message_key": wire.from_big_endian(col("key")).cast("string"),
        "document_count": wire.from_big_endian(col("value")),
    }
    result_df = with_decoded_fields(
        "term-frequencies",
        journal.read(publisher.FREQUENCY_MESSAGES),
        **frequency_fields
    )
    for decoded_df in (
        with_decoded_fields(
            "scores", journal.read(publisher.SCORE_MESSAGES), term=name, tf_idf=measure
        ),
        with_decoded_fields(
            "document-counts",
            read_latest_per_key(publisher.COUNT_MESSAGES),
            **count_fields
        ),
        with_decoded_fields(
            "most-important-term",
            read_latest_per_key(publisher.TOP_TERM_MESSAGES),
            term=name,
            tf_idf=measure,
        ),
    ):
        result_df = result_df.unionByName(decoded_df, allowMissingColumns=True)
    return result_df.select(
        "output", "message_key", "position", "seq", *frequency_fields, "tf_idf"
    )


def skip_resends_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the stream, excluding unchanged resends from the counts."""
    return (
        run_on_replay(
            read_lemma_log(spark, data_dir), scorer.start_scorer, skip_resends=True
        )
        .read(SCORES)
        .select(_SCORE_COLUMNS)
    )


def backfill_then_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill historical scores, then cut over to streaming at the first record of the last day."""
    log_df = read_lemma_log(spark, data_dir)
    output_dir = create_scratch_folder(spark)
    first_seq_per_day = log_df.groupBy(to_date("sent_at").alias("sent_date")).agg(
        F.min("seq").alias("first_seq")
    )
    cutover_seq = first_seq_per_day.agg(max_by("first_seq", "sent_date")).first()[0]
    backfilled_df = backfill(log_df.filter(col("seq") < cutover_seq), output_dir).read(
        SCORES
    )
    streamed_df = run_on_replay(
        log_df.filter(col("seq") >= cutover_seq), scorer.start_scorer, output_dir
    ).read(SCORES, after=1)
    return backfilled_df.select(*_SCORE_COLUMNS, lit(False).alias("streamed")).union(
        streamed_df.select(*_SCORE_COLUMNS, lit(True))
    )


def pointers_to_top_terms_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-to-end streaming pipeline and return each document's top term."""
    store = build_live_store(spark, data_dir)
    lemmatizer = load_lexicon_lemmatizer(spark, data_dir)
    pointers = read_table(spark, data_dir, "pointer_records")
    journal = run_on_replay(
        pointers, start_flow, store=store, lemmatizer=lemmatizer, quarantine=True
    )
    return journal.read_state(TOP_TERMS).drop("batch")


def chained_stages_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the same top terms as the end-to-end pipeline using three jobs chained by offloaded messages."""
    texts_dir, lemmas_dir, error_dir, scores_dir = (
        create_scratch_folder(spark) for _ in range(4)
    )
    offload = create_scratch_offload(spark, max_bytes=0)
    lemmatizer = load_lexicon_lemmatizer(spark, data_dir)
    pointers = read_table(spark, data_dir, "pointer_records")
    store = build_live_store(spark, data_dir)
    run_on_replay(
        pointers,
        start_loader,
        texts_dir,
        store=store,
        form="records",
        offload=offload,
        quarantine=True,
    )
    start_message_lemmatizer(
        spark,
        [MESSAGES.topic(texts_dir)],
        offload.store,
        lemmatizer,
        lemmas_dir,
        error_dir,
        offload=offload,
    ).awaitTermination()
    scorer.start_message_scorer(
        spark, [MESSAGES.topic(lemmas_dir)], offload.store, scores_dir
    ).awaitTermination()
    return Journal(spark, scores_dir).read_state(TOP_TERMS).drop("batch")


def top_term_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest published top term for each document key."""
    return (
        run_on_replay(read_lemma_log(spark, data_dir), scorer.start_top_terms)
        .read_state(TOP_TERMS)
        .drop("batch")
    )


def document_count_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest published document count."""
    return scorer.read_document_count(
        run_on_replay(read_lemma_log(spark, data_dir), scorer.start_document_counter)
    )


def live_vocabulary_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the term counts after applying every document insert, update and delete."""
    return vocabulary.read_live_vocabulary(
        run_on_replay(read_lemma_log(spark, data_dir), vocabulary.start_live_vocabulary)
    )


def recent_tfidf_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's top term, scored over a trailing seven-day window."""
    return run_on_replay(
        read_lemma_log(spark, data_dir), vocabulary.start_recent_scorer
    ).read(vocabulary.RECENT_TOP_TERMS)


def approx_document_frequency_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each term's document frequency using a fixed-size sketch."""
    log_df = read_lemma_log(spark, data_dir)
    terms = (
        repartition_if_small(log_df).select(explode("lemmas").alias("term")).dropna()
    )
    return vocabulary.estimate_frequencies(
        run_on_replay(log_df, vocabulary.start_frequency_sketch), terms
    )


def hourly_intake_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scorer's input volume by topic and hour."""
    journal = run_on_replay(
        read_lemma_log(spark, data_dir), monitors.start_intake_monitor
    )
    return journal.read_state(monitors.HOURLY_INTAKE).drop("batch")


def daily_top_terms_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a leaderboard of each day's top twenty terms."""
    journal = run_on_replay(
        read_lemma_log(spark, data_dir), monitors.start_daily_boards
    )
    return journal.read_state(monitors.LEADERBOARDS).drop("batch")


def search_alerts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one alert per saved search and document, emitted on the first match."""
    searches = read_table(spark, data_dir, "saved_searches")
    journal = run_on_replay(
        read_lemma_log(spark, data_dir), monitors.start_search_alerts, searches=searches
    )
    return journal.read(monitors.ALERTS)
