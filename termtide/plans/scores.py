"""Batch queries on TF-IDF scores as of each record's arrival."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from termtide import schemas
from termtide.jobs.flow import DOCUMENT_TOP_TERMS, analyse_table
from termtide.jobs.lemmas import LEMMAS, lemmatize_log, replay_errors
from termtide.jobs.scoring import (
    SCORES,
    rescore_log,
    read_saved_counts,
    score_increment,
)
from termtide.operators import scoring, top_terms
from termtide.operators.lemmatizer import lemmatize_texts
from termtide.operators.validation import filter_valid
from termtide.partitioning import repartition_if_small
from termtide.plans.inputs import (
    read_lemma_log,
    load_lexicon_lemmatizer,
    load_table_store,
    read_resolved_texts,
)
from termtide.plans.lemmas import STRICT_MAX_CHARS
from termtide.sources.journal import Journal
from termtide.sources.replay import write_replay_batches
from termtide.sources.scratch import create_scratch_folder
from termtide.sources.tables import read_table, read_topics

KEYWORDS_PER_RECORD = 10


def document_top_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's top term as of its arrival, starting from the raw text."""
    documents = read_table(spark, data_dir, "documents")
    journal = analyse_table(
        documents,
        load_lexicon_lemmatizer(spark, data_dir),
        create_scratch_folder(spark),
    )
    return journal.read_latest(DOCUMENT_TOP_TERMS)


def running_document_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the running document count and size statistics for each record."""
    return scoring.compute_record_sizes(
        scoring.with_document_count(_read_lemma_lists(spark, data_dir))
    )


def term_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's max-normalised term frequencies and the document count as of its arrival."""
    frequencies = scoring.explode_term_frequencies(
        scoring.with_document_count(_read_lemma_lists(spark, data_dir))
    )
    return frequencies.select(
        "term", "seq", "doc_key", "term_count", "tf", "document_count"
    )


def arrival_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute TF-IDF scores as of each record's arrival, with the underlying counts."""
    return (
        rescore_log(read_lemma_log(spark, data_dir), create_scratch_folder(spark))
        .read_latest(SCORES)
        .drop("sent_at")
    )


def score_stamped_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score term frequencies from upstream scorers, correcting the stale document counts they carry."""
    scores = scoring.score_stamped(
        read_table(spark, data_dir, "term_frequency_records").drop("sent_at")
    )
    return scores.select("seq", "doc_key", "term", "df", "effective_count", "tf_idf")


def stamp_repair_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the staleness of upstream document counts by ``lane`` and day."""
    return scoring.summarize_stamp_repairs(
        scoring.score_stamped(read_table(spark, data_dir, "term_frequency_records"))
    )


def most_important_term(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the highest-scoring term for each document key across all its records."""
    return top_terms.top_term_per_document(
        scoring.compute_arrival_scores(_read_lemma_lists(spark, data_dir))
    )


def top_term_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history of updates to each document key's top term."""
    return top_terms.find_top_term_updates(
        scoring.compute_arrival_scores(_read_lemma_lists(spark, data_dir))
    )


def top_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's top ten terms as of its arrival."""
    keywords = top_terms.rank_record_keywords(
        scoring.compute_arrival_scores(_read_lemma_lists(spark, data_dir)),
        KEYWORDS_PER_RECORD,
    )
    return keywords.select("seq", "doc_key", "place", "term", "tf_idf")


def score_increments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the log in several incremental runs and return the saved counts."""
    state_dir = create_scratch_folder(spark)
    output_dir = create_scratch_folder(spark)
    for batch_path in write_replay_batches(read_lemma_log(spark, data_dir)):
        score_increment(
            read_topics(spark, [str(batch_path)], schemas.LEMMA_LIST),
            state_dir,
            output_dir,
        )
    return read_saved_counts(Journal(spark, state_dir))


def score_recovered_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the texts within a strict size limit, then those recovered by replaying the dead letters."""
    store = load_table_store(spark, data_dir)
    lemmatizer = load_lexicon_lemmatizer(spark, data_dir)
    lemmas_dir, error_dir, state_dir, output_dir = (
        create_scratch_folder(spark) for _ in range(4)
    )
    lemmatize_log(
        read_table(spark, data_dir, "text_records"),
        store,
        lemmatizer,
        lemmas_dir,
        error_dir,
        STRICT_MAX_CHARS,
    )
    score_increment(Journal(spark, lemmas_dir).read(LEMMAS), state_dir, output_dir)
    count_before_replay = Journal(spark, output_dir).progress().get("document_count", 0)
    replay_errors(spark, store, lemmatizer, lemmas_dir, error_dir)
    score_increment(Journal(spark, lemmas_dir).read(LEMMAS), state_dir, output_dir)
    scores = (
        Journal(spark, output_dir)
        .read(SCORES)
        .withColumn("recovered", col("document_count") > count_before_replay)
    )
    return scores.select(
        "seq", "doc_key", "term", "recovered", "document_count", "tf_idf"
    )


def score_with_frozen_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each text record against fixed corpus counts, as if it were the next to arrive."""
    corpus_counts = scoring.compute_corpus_counts(
        repartition_if_small(read_lemma_log(spark, data_dir))
    )
    records = filter_valid(
        lemmatize_texts(
            read_resolved_texts(spark, data_dir),
            load_lexicon_lemmatizer(spark, data_dir),
        )
    )
    scores = scoring.score_as_next_arrival(
        records.select("seq", "doc_key", "lemmas"), corpus_counts
    )
    return scores.select("seq", "doc_key", "term", "df", "tf_idf")


def _read_lemma_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_lemma_log(spark, data_dir).select("seq", "doc_key", "lemmas")
