"""Queries on the source folder. Each first restores the folder and, if needed, the object store to disk."""

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from termtide.functions.text import decode_utf8
from termtide.functions.uris import uri_prefix
from termtide.jobs.flow import (
    FILE_DEAD_LETTERS,
    FILE_LEMMAS,
    FILE_TOP_TERMS,
    analyse_folder,
)
from termtide.jobs.ingest import IngestConfig, ingest_folder
from termtide.operators.ordering import split_by_range
from termtide.plans.inputs import (
    CORPUS_BUCKET,
    CORPUS_PREFIX,
    load_lexicon_lemmatizer,
    format_lemmas,
    with_stored_object,
)
from termtide.sources.files import scan_folder
from termtide.sources.journal import Journal
from termtide.sources.replay import REPLAY_BATCHES, restore_folder, restore_store
from termtide.sources.scratch import create_scratch_folder
from termtide.sources.tables import read_table
from termtide.streaming.lemmatizer import start_folder_watcher

TRUNCATE_CHARS = 200
NESTED_FILTERS = ("*/*/*.txt", "*/*.txt", "*.txt")


def scan_text_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the folder's text files in place as a table of documents."""
    return scan_folder(
        spark, restore_folder(read_table(spark, data_dir, "source_files"))
    )


def ingest_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the text files and return each file's pointer, upload flag, and stored object size and checksum."""
    config = _prepare_ingest(spark, data_dir)
    stored_df = with_stored_object(
        ingest_folder(spark, config, create_scratch_folder(spark)), config.store, "uri"
    )
    return stored_df.select(
        "doc_key", "uri", "uploaded", "stored_bytes", "stored_sha256"
    )


def ingest_files_shortened(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the text files with truncation enabled. New objects are truncated; existing ones are unchanged."""
    config = _prepare_ingest(spark, data_dir, shorten_to=TRUNCATE_CHARS)
    stored_df = with_stored_object(
        ingest_folder(spark, config, create_scratch_folder(spark)), config.store, "uri"
    )
    return stored_df.select(
        "uri", "uploaded", decode_utf8(col("body")).alias("content"), "stored_bytes"
    )


def ingest_nested_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest three folder levels, deepest first, and return each file's pointer and final object metadata."""
    config = _prepare_ingest(spark, data_dir)
    output_dir = create_scratch_folder(spark)
    run_dfs = [
        ingest_folder(
            spark, replace(config, file_filter=file_filter), output_dir
        ).withColumn("run_no", lit(run_no))
        for run_no, file_filter in enumerate(NESTED_FILTERS, 1)
    ]
    stored_df = with_stored_object(
        reduce(DataFrame.union, run_dfs), config.store, "uri"
    )
    return stored_df.select(
        "file_path", "run_no", "uri", "uploaded", "stored_bytes", "stored_sha256"
    )


def files_to_top_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all four pipeline stages in one batch and return each text file's top term."""
    lemmatizer = load_lexicon_lemmatizer(spark, data_dir)
    journal = analyse_folder(
        spark,
        _prepare_ingest(spark, data_dir),
        lemmatizer,
        create_scratch_folder(spark),
    )
    return journal.read_latest(FILE_TOP_TERMS)


def watch_folder_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lemmatize text files as they arrive in batches in a watched folder."""
    landing_dir = create_scratch_folder(spark)
    output_dir = create_scratch_folder(spark)
    lemmatizer = load_lexicon_lemmatizer(spark, data_dir)
    for batch_df in split_by_range(
        read_table(spark, data_dir, "source_files"),
        "modified_at",
        "file_path",
        parts=REPLAY_BATCHES,
    ):
        restore_folder(batch_df, landing_dir)
        start_folder_watcher(
            spark, landing_dir, lemmatizer, output_dir
        ).awaitTermination()
    journal = Journal(spark, output_dir)
    outcomes = journal.read(FILE_LEMMAS).unionByName(
        journal.read(FILE_DEAD_LETTERS), allowMissingColumns=True
    )
    is_dead_letter = col("reason").isNotNull().alias("dead_letter")
    return outcomes.select(
        col("doc_key").alias("file_path"), is_dead_letter, format_lemmas()
    )


def _prepare_ingest(
    spark: SparkSession, data_dir: str, shorten_to: int | None = None
) -> IngestConfig:
    source_dir = restore_folder(read_table(spark, data_dir, "source_files"))
    has_corpus_prefix = col("object_uri").startswith(
        uri_prefix(CORPUS_BUCKET, CORPUS_PREFIX)
    )
    store = restore_store(
        read_table(spark, data_dir, "stored_objects").filter(has_corpus_prefix),
        CORPUS_BUCKET,
    )
    return IngestConfig(
        source_dir, store, CORPUS_BUCKET, CORPUS_PREFIX, shorten_to=shorten_to
    )
