"""Streaming lemmatization jobs. Texts that cannot be lemmatized become dead letters instead of failing the query."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when
from pyspark.sql.streaming import StreamingQuery

from termtide import schemas
from termtide.functions import wire
from termtide.functions.text import decode_utf8
from termtide.jobs.flow import FILE_DEAD_LETTERS, FILE_LEMMAS
from termtide.jobs.lemmas import (
    LEMMAS,
    lemmatize_batch,
    route_dead_letters,
    route_to_error_stage,
)
from termtide.jobs.logs import MESSAGES
from termtide.operators.lemmatizer import Lemmatizer, lemmatize_texts
from termtide.operators.ordering import RangeSlices, with_row_number
from termtide.operators.payloads import OffloadConfig, decode_payloads, encode_payloads
from termtide.operators.validation import DEAD_LETTER_FIELDS, MAX_CHARS
from termtide.partitioning import DOCUMENTS_PER_TASK, repartition_if_small
from termtide.sources.files import TEXT_FILE_GLOB, list_files, read_files
from termtide.sources.journal import Batch, Journal, StateTable, Table
from termtide.sources.scratch import Workspace
from termtide.sources.stores import ObjectStore
from termtide.sources.tables import read_topics
from termtide.streaming.runner import deduplicate_across_batches, start_job, start_query

DEAD_LETTER_MESSAGES = Table("dead_letters", f"{schemas.MESSAGE}, {DEAD_LETTER_FIELDS}")
SEEN_FILES = StateTable("seen_files", "file_path string", lambda df: df)

_FRAMED_VALUES = Table(
    "framed_values", f"{schemas.ENVELOPE}, value binary"
).working_copy


def start_lemmatizer(
    spark: SparkSession,
    topics: Sequence[str],
    store: ObjectStore,
    lemmatizer: Lemmatizer,
    output: str,
    error_output: str,
    *,
    max_chars: int = MAX_CHARS,
    every: str | None = None,
) -> StreamingQuery:
    """Lemmatize typed text records, inline or offloaded. Each record is written to exactly one of the two outputs."""
    error_journal = Journal(spark, error_output)

    def process_batch(batch: Batch, records: DataFrame) -> None:
        lemmatize_batch(batch, records, store, lemmatizer, error_journal, max_chars)

    return start_job(
        read_topics(spark, topics, schemas.TEXT, streaming=True),
        output,
        process_batch,
        every,
    )


def start_message_lemmatizer(
    spark: SparkSession,
    topics: Sequence[str],
    store: ObjectStore,
    lemmatizer: Lemmatizer,
    output: str,
    error_output: str,
    *,
    offload: OffloadConfig | None = None,
    max_chars: int = MAX_CHARS,
    every: str | None = None,
) -> StreamingQuery:
    """Convert raw text messages to lemma messages. Messages that aren't text records are dead-lettered unchanged."""
    error_journal = Journal(spark, error_output)

    def process_batch(batch: Batch, messages: DataFrame) -> None:
        decoded = decode_payloads(
            deduplicate_across_batches(batch, messages), store
        ).drop("lemmas")
        is_non_text = col("status").isin("malformed", "lemmas")
        result_columns = {
            "reason": when(is_non_text, "not_a_text").otherwise(col("reason")),
            "cause": when(
                is_non_text, "The value doesn't decode as a text record"
            ).otherwise(col("cause")),
            "value": wire.frame_lemmas(col("lemmas")),
        }
        results = lemmatize_texts(decoded, lemmatizer, max_chars).withColumns(
            result_columns
        )
        framed = route_to_error_stage(
            batch, results, _FRAMED_VALUES, error_journal, DEAD_LETTER_MESSAGES
        )
        batch.add(MESSAGES, encode_payloads(framed, LEMMAS.name, offload))

    return start_job(
        read_topics(spark, topics, schemas.MESSAGE, streaming=True),
        output,
        process_batch,
        every,
    )


def start_folder_watcher(
    spark: SparkSession,
    folder: str,
    lemmatizer: Lemmatizer,
    output: str,
    *,
    file_filter: str = TEXT_FILE_GLOB,
    max_chars: int = MAX_CHARS,
    every: str | None = None,
) -> StreamingQuery:
    """Lemmatize each new file in a landing folder once, using its name as ``doc_key``. Files must arrive atomically.

    Spark's file source would skip empty files, old files and names that start with an underscore. Instead, a
    rate source drives polling, and each trigger compares the folder listing with the file names already committed.
    """
    journal = Journal(spark, output)

    def poll(_trigger_df: DataFrame, _batch_id: int) -> None:
        listing = list_files(spark, folder, file_filter)
        with Workspace(spark) as workspace:
            new_files = workspace.store(
                listing.join(journal.read_state(SEEN_FILES), "file_path", "left_anti")
            )
            if not new_files.isEmpty():
                ingest_files(new_files)

    def ingest_files(new_files: DataFrame) -> None:
        with journal.next_batch() as batch:
            doc_keys = batch.write(SEEN_FILES, new_files).toDF("doc_key")
            slices = RangeSlices(doc_keys, "doc_key", rows_per_slice=DOCUMENTS_PER_TASK)
            last_seq = batch.progress.get("last_seq", 0)
            batch.progress["last_seq"] = last_seq + slices.row_count
            numbered = repartition_if_small(
                with_row_number(doc_keys, slices, "seq", after=last_seq),
                slices.row_count,
            )
            files = read_files(numbered, folder, col("doc_key"))
            texts = files.withColumns(
                {"content": decode_utf8(col("body")), "payload_uri": col("doc_key")}
            )
            route_dead_letters(
                batch,
                lemmatize_texts(texts, lemmatizer, max_chars),
                FILE_LEMMAS,
                FILE_DEAD_LETTERS,
            )

    trigger_stream = (
        spark.readStream.format("rate-micro-batch").option("rowsPerBatch", 1).load()
    )
    return start_query(trigger_stream, output, poll, every)
