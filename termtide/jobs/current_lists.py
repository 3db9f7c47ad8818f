"""A table of each document's current lemma list, maintained by upserts.

Lists are written once and never moved. The only state is an index that maps each key to its current version
and data file. An upsert therefore reads no stored lists, and looking up the lists that a batch replaces opens
at most one small file per list.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct, when

from termtide import schemas
from termtide.operators.ordering import get_latest_rows
from termtide.partitioning import DOCUMENTS_PER_TASK
from termtide.sources.journal import Batch, Journal, StateTable, Table

# A delete is a tombstone with a null file. It stays in the index so that an older version can't be reinserted.
_VERSION_SCHEMA = "doc_key string, seq bigint, file struct<batch: bigint, name: string>"

LIST_INDEX = StateTable(
    "list_index",
    _VERSION_SCHEMA,
    lambda versions: get_latest_rows(versions, ["doc_key"], "seq"),
)
LIST_CHANGES = Table(
    "list_changes",
    f"{schemas.LEMMA_LIST}, replaced struct<{_VERSION_SCHEMA}>",
    options={"maxRecordsPerFile": str(DOCUMENTS_PER_TASK)},
)


def upsert_lists(batch: Batch, log: DataFrame) -> DataFrame:
    """Upsert log records and return the resulting inserts, updates and deletes. Deletes have null ``lemmas``."""
    index = batch.journal.read_state(LIST_INDEX, needed=log.select("doc_key"))
    current_versions = index.select("doc_key", struct("*").alias("replaced"))
    latest_records = get_latest_rows(log, ["doc_key"], "seq").join(
        current_versions, "doc_key", "left"
    )
    is_newer = col("replaced").isNull() | (col("seq") > col("replaced.seq"))
    changes = batch.write(LIST_CHANGES, latest_records.filter(is_newer))
    file_ref = struct(
        lit(batch.number).alias("batch"), col("_metadata.file_name").alias("name")
    )
    batch.add(
        LIST_INDEX,
        changes.withColumn("file", when(col("lemmas").isNotNull(), file_ref)),
    )
    return changes


def get_replaced_lists(journal: Journal, changes: DataFrame) -> DataFrame:
    """Return the stored lists that are updated or deleted by the changes from ``upsert_lists``."""
    return _lookup_lists_by_version(journal, changes.select("replaced.*"))


def apply_changes(log: DataFrame, output: str) -> None:
    """Merge log records into the table of current lists. Batches may arrive out of order or more than once."""
    with Journal(log.sparkSession, output).next_batch() as batch:
        upsert_lists(batch, log)


def read_current_lists(spark: SparkSession, output: str) -> DataFrame:
    """Return the current lemma list for every key that isn't deleted."""
    journal = Journal(spark, output)
    return _lookup_lists_by_version(journal, journal.read_state(LIST_INDEX))


def _lookup_lists_by_version(journal: Journal, versions: DataFrame) -> DataFrame:
    """Read the lemma lists for the given versions.

    Only distinct file names are collected to the driver, which is no more than any table scan would list.
    """
    live_versions = versions.filter(col("file").isNotNull())
    candidate_rows = journal.read_files(
        LIST_CHANGES, live_versions.select("file.*").distinct().collect()
    )
    return candidate_rows.join(live_versions, ["doc_key", "seq"], "left_semi").select(
        *schemas.ENVELOPE_COLUMNS, "lemmas"
    )
