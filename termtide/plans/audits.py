"""Audit queries that reconcile the logs, the source folder and the object store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from termtide.operators import audits
from termtide.partitioning import repartition_if_small
from termtide.plans.inputs import (
    CORPUS_BUCKET,
    CORPUS_PREFIX,
    PAYLOAD_BUCKET,
    load_lexicon_lemmatizer,
)
from termtide.sources.tables import read_table


def pointer_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each pointer can be loaded, since a single invalid pointer fails a strict loader."""
    pointers = read_table(spark, data_dir, "pointer_records")
    return audits.check_pointers(
        pointers, read_table(spark, data_dir, "stored_objects")
    )


def folder_store_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare text files with stored objects to find changes that filename-based ingestion would never upload."""
    path = col("file_path")
    is_text_file = path.endswith(".txt") & ~path.contains("/") & ~path.startswith(".")
    files = read_table(spark, data_dir, "source_files").filter(is_text_file)
    return audits.compare_with_store(
        files,
        read_table(spark, data_dir, "stored_objects"),
        CORPUS_BUCKET,
        CORPUS_PREFIX,
    )


def orphan_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find offloaded objects that no record references."""
    logs = [
        read_table(spark, data_dir, name)
        for name in ("pointer_records", "text_records", "wire_messages")
    ]
    objects = read_table(spark, data_dir, "stored_objects")
    return audits.find_unreferenced_objects(
        objects, audits.get_referenced_uris(*logs), PAYLOAD_BUCKET
    )


def stage_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize pointer processing outcomes by topic and date."""
    pointers = read_table(spark, data_dir, "pointer_records")
    objects = read_table(spark, data_dir, "stored_objects")
    return audits.summarize_pointer_outcomes(
        pointers,
        repartition_if_small(objects),
        load_lexicon_lemmatizer(spark, data_dir),
    )
