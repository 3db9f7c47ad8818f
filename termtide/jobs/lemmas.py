"""Lemmatization jobs, with dead-letter routing and replay."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from termtide import schemas
from termtide.operators.lemmatizer import Lemmatizer, lemmatize_texts
from termtide.operators.ordering import get_latest_rows
from termtide.operators.payloads import resolve_texts
from termtide.operators.validation import (
    DEAD_LETTER_FIELDS,
    MAX_CHARS,
    documents_as_texts,
    filter_valid,
    validate_texts,
    with_dead_letter_fields,
)
from termtide.partitioning import repartition_if_small
from termtide.sources.journal import Batch, Journal, Table, publish
from termtide.sources.scratch import materialize
from termtide.sources.stores import ObjectStore

TEXTS = Table("texts", schemas.TEXT)
LEMMAS = Table("lemmas", schemas.LEMMA_LIST)
DEAD_LETTERS = Table(
    "dead_letters", f"{schemas.ENVELOPE}, {DEAD_LETTER_FIELDS}, attempt int"
)
DOCUMENT_LEMMAS = Table("lemmas", "doc_id bigint, lemmas array<string>")
DOCUMENT_DEAD_LETTERS = Table("dead_letters", f"doc_id bigint, {DEAD_LETTER_FIELDS}")


def route_dead_letters(
    batch: Batch, results: DataFrame, valid_table: Table, dead_letter_table: Table
) -> DataFrame:
    """Write rows with a ``reason`` as dead letters and the rest to ``valid_table``. Return the valid rows."""
    annotated_rows = with_dead_letter_fields(results).withColumn("attempt", lit(1))
    return batch.split(
        annotated_rows, {dead_letter_table: col("reason").isNotNull()}, rest=valid_table
    )


def route_to_error_stage(
    batch: Batch,
    results: DataFrame,
    valid_table: Table,
    error_journal: Journal,
    dead_letter_table: Table,
) -> DataFrame:
    """Like ``route_dead_letters``, but commit the dead letters to a separate output before the batch commits.

    Dead letters already written by an interrupted attempt at this batch aren't appended again.
    """
    valid_rows = route_dead_letters(
        batch, results, valid_table, dead_letter_table.working_copy
    )
    already_written = error_journal.read(
        dead_letter_table, after=batch.progress.get("error_batches", 0)
    )
    with error_journal.next_batch() as error_batch:
        error_batch.write(
            dead_letter_table,
            batch.read(dead_letter_table.working_copy).join(
                already_written, ["topic", "seq"], "left_anti"
            ),
        )
    batch.progress["error_batches"] = error_batch.number
    return valid_rows


def read_unresolved_dead_letters(spark: SparkSession, error_output: str) -> DataFrame:
    """Return the records in an error stage whose latest ``attempt`` failed."""
    attempts = Journal(spark, error_output).read(DEAD_LETTERS)
    return get_latest_rows(attempts, ["seq"], "attempt").filter(
        col("reason").isNotNull()
    )


def validate_and_route_texts(
    records: DataFrame, store: ObjectStore, output: str, max_chars: int = MAX_CHARS
) -> Journal:
    """Publish the valid texts, and a dead letter for each invalid one."""
    journal = Journal(records.sparkSession, output)
    with journal.next_batch() as batch:
        results = validate_texts(
            resolve_texts(repartition_if_small(records), store), max_chars
        )
        route_dead_letters(batch, results, TEXTS, DEAD_LETTERS)
    return journal


def write_document_lemmas(
    batch: Batch, documents: DataFrame, lemmatizer: Lemmatizer, max_chars: int
) -> DataFrame:
    """Write a lemma list or a dead letter for each ``(doc_id, text)`` row, and return the lemma lists."""
    results = lemmatize_texts(
        documents_as_texts(repartition_if_small(documents.select("doc_id", "text"))),
        lemmatizer,
        max_chars,
    )
    return route_dead_letters(batch, results, DOCUMENT_LEMMAS, DOCUMENT_DEAD_LETTERS)


def lemmatize_table(
    documents: DataFrame,
    lemmatizer: Lemmatizer,
    output: str,
    max_chars: int = MAX_CHARS,
) -> Journal:
    """Publish the lemma lists and dead letters for a table of documents."""
    journal = Journal(documents.sparkSession, output)
    with journal.next_batch() as batch:
        write_document_lemmas(batch, documents, lemmatizer, max_chars)
    return journal


def lemmatize_batch(
    batch: Batch,
    records: DataFrame,
    store: ObjectStore,
    lemmatizer: Lemmatizer,
    error_journal: Journal,
    max_chars: int,
) -> None:
    """Lemmatize inline or offloaded texts, writing lemma lists to the batch and failures to the error stage."""
    results = lemmatize_texts(
        resolve_texts(repartition_if_small(records), store), lemmatizer, max_chars
    )
    route_to_error_stage(batch, results, LEMMAS, error_journal, DEAD_LETTERS)


def lemmatize_log(
    records: DataFrame,
    store: ObjectStore,
    lemmatizer: Lemmatizer,
    output: str,
    error_output: str,
    max_chars: int = MAX_CHARS,
) -> None:
    """Lemmatize a table of text records in one batch, appending the results to the lemma and error stages."""
    spark = records.sparkSession
    with Journal(spark, output).next_batch() as batch:
        lemmatize_batch(
            batch, records, store, lemmatizer, Journal(spark, error_output), max_chars
        )


def replay_errors(
    spark: SparkSession,
    store: ObjectStore,
    lemmatizer: Lemmatizer,
    output: str,
    error_output: str,
    max_chars: int = MAX_CHARS,
) -> None:
    """Reprocess unresolved dead letters. Run this only while the lemmatizer is stopped.

    Recovered lists are appended to the lemma stage with their original ``seq`` before their dead letters are
    marked resolved. Replay is idempotent: it publishes nothing if no result has changed.
    """
    dead_letters = read_unresolved_dead_letters(spark, error_output)
    input_is_uri = col("reason") == "missing_object"
    records = dead_letters.select(
        *schemas.ENVELOPE_COLUMNS,
        when(~input_is_uri, col("input_value")).alias("content"),
        when(input_is_uri, col("input_value")).alias("payload_uri"),
        col("cause").alias("last_cause"),
        (col("attempt") + 1).alias("attempt"),
    )
    results = materialize(
        lemmatize_texts(
            resolve_texts(materialize(records), store), lemmatizer, max_chars
        )
    )

    published_seqs = (
        Journal(spark, output)
        .read(LEMMAS)
        .select("seq")
        .join(results.select("seq"), "seq", "left_semi")
    )
    recovered_rows = filter_valid(results).join(published_seqs, "seq", "left_anti")
    if not recovered_rows.isEmpty():
        publish(spark, output, {LEMMAS: recovered_rows})

    changed_rows = results.filter(~col("cause").eqNullSafe(col("last_cause")))
    if not changed_rows.isEmpty():
        failed_rows = with_dead_letter_fields(
            changed_rows.filter(col("reason").isNotNull())
        )
        publish(
            spark,
            error_output,
            {
                DEAD_LETTERS: failed_rows.unionByName(
                    filter_valid(changed_rows), allowMissingColumns=True
                )
            },
        )
