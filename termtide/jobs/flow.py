"""End-to-end batch jobs that compute each document's top term from a folder or a table of texts."""

from pyspark.sql import DataFrame, SparkSession

from termtide import schemas
from termtide.jobs.ingest import IngestConfig, stage_files
from termtide.jobs.lemmas import route_dead_letters, write_document_lemmas
from termtide.operators.lemmatizer import Lemmatizer, lemmatize_texts
from termtide.operators.payloads import load_pointers
from termtide.operators.scoring import compute_arrival_scores
from termtide.operators.top_terms import top_term_per_key
from termtide.operators.validation import DEAD_LETTER_FIELDS, MAX_CHARS
from termtide.partitioning import repartition_if_small
from termtide.sources.journal import Journal, Table

FILE_DEAD_LETTERS = Table(
    "dead_letters", f"seq bigint, doc_key string, {DEAD_LETTER_FIELDS}"
)
FILE_LEMMAS = Table("lemmas", "seq bigint, doc_key string, lemmas array<string>")
FILE_SCORES = Table("scores", f"seq bigint, {schemas.SCORE}")
FILE_TOP_TERMS = Table("top_terms", schemas.SCORE)
DOCUMENT_TOP_TERMS = Table("top_terms", "doc_id bigint, term string, tf_idf double")


def analyse_folder(
    spark: SparkSession,
    config: IngestConfig,
    lemmatizer: Lemmatizer,
    output: str,
    max_chars: int = MAX_CHARS,
) -> Journal:
    """Ingest, load, lemmatize and score a folder, using file name order as the arrival order.

    Each run publishes a complete set of tables, so reruns are idempotent.
    """
    config.store.require_bucket(config.bucket)
    journal = Journal(spark, output)
    with journal.next_batch() as batch:
        texts = load_pointers(
            repartition_if_small(stage_files(batch, config)), config.store
        ).withColumnRenamed("uri", "payload_uri")
        results = lemmatize_texts(texts, lemmatizer, max_chars)
        lemmas = route_dead_letters(batch, results, FILE_LEMMAS, FILE_DEAD_LETTERS)
        scores = batch.write(FILE_SCORES, compute_arrival_scores(lemmas))
        batch.add(FILE_TOP_TERMS, top_term_per_key(scores, "seq", "doc_key"))
    return journal


def analyse_table(
    documents: DataFrame,
    lemmatizer: Lemmatizer,
    output: str,
    max_chars: int = MAX_CHARS,
) -> Journal:
    """Publish lemma lists, dead letters and top terms for a table, using ``doc_id`` as the arrival order."""
    journal = Journal(documents.sparkSession, output)
    with journal.next_batch() as batch:
        lemmas = write_document_lemmas(batch, documents, lemmatizer, max_chars)
        scores = compute_arrival_scores(lemmas.withColumnRenamed("doc_id", "seq"))
        batch.add(
            DOCUMENT_TOP_TERMS,
            top_term_per_key(scores, "seq").withColumnRenamed("seq", "doc_id"),
        )
    return journal
