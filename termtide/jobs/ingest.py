"""Ingest: copy a folder's new files to the object store and publish a pointer for every file."""

from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    format_string,
    lit,
    raise_error,
    substring_index,
)

from termtide import schemas
from termtide.functions.text import truncate_text
from termtide.functions.uris import uri_prefix
from termtide.operators.ordering import RangeSlices, with_row_number
from termtide.partitioning import DOCUMENTS_PER_TASK
from termtide.sources.files import TEXT_FILE_GLOB, FileBody, list_files, read_files
from termtide.sources.journal import Batch, Journal, Table
from termtide.sources.stores import FileStore

POINTERS = Table("pointers", f"{schemas.POINTER}, uploaded boolean, file_path string")


@dataclass(frozen=True)
class IngestConfig:
    """Source and destination settings. If set, ``shorten_to`` truncates each new file to that many characters."""

    folder: str
    store: FileStore
    bucket: str
    prefix: str
    file_filter: str = TEXT_FILE_GLOB
    shorten_to: int | None = None
    topic: str = "pointers"


def ingest_folder(spark: SparkSession, config: IngestConfig, output: str) -> DataFrame:
    """Upload the new files, append a pointer for every matching file to ``output``, and return those pointers.

    Objects are keyed by the file's base name. Only names are compared, so a modified file isn't uploaded
    again. Pointers are published after their objects are written, and rerunning an interrupted job completes
    its uploads.
    """
    config.store.require_bucket(config.bucket)
    journal = Journal(spark, output)
    with journal.next_batch() as batch:
        stage_files(batch, config, after_seq=batch.progress.get("last_seq", 0))
    return journal.read_latest(POINTERS)


def stage_files(batch: Batch, config: IngestConfig, after_seq: int = 0) -> DataFrame:
    """Upload the new files and add a pointer for every file to the batch, numbered in file name order."""
    base_uri = uri_prefix(config.bucket, config.prefix)
    files = list_files(batch.journal.spark, config.folder, config.file_filter)
    uri = concat(lit(base_uri), substring_index("file_path", "/", -1))
    # Materialize the plan before the first upload, so that retried tasks see the same set of new files.
    probed_files = config.store.probe(files.withColumn("uri", uri), "uri")
    upload_plan = batch.stash(
        probed_files.select("file_path", "uri", (~col("is_stored")).alias("uploaded"))
    )
    if "/" in config.file_filter:
        upload_plan = batch.stash(_deduplicate_uploads(upload_plan))
    slices = RangeSlices(
        upload_plan, "uri", "file_path", rows_per_slice=DOCUMENTS_PER_TASK
    )

    to_upload = slices.gather(slices.label(upload_plan.filter("uploaded")))
    if config.shorten_to is None:
        config.store.put(
            to_upload, col("uri"), FileBody(config.folder, col("file_path"))
        )
    else:
        new_files = read_files(to_upload, config.folder, col("file_path"))
        missing_file_error = raise_error(
            format_string("The file for %s vanished before it was uploaded", "uri")
        )
        config.store.put(
            new_files,
            col("uri"),
            coalesce(truncate_text(col("body"), config.shorten_to), missing_file_error),
        )

    envelope = {
        "seq": col("seq") + after_seq,
        "topic": lit(config.topic),
        "sent_at": lit(datetime.now(UTC).replace(tzinfo=None).isoformat()).cast(
            "timestamp_ntz"
        ),
        "doc_key": col("uri"),
    }
    batch.progress["last_seq"] = after_seq + slices.row_count
    return batch.write(
        POINTERS, with_row_number(upload_plan, slices, "seq").withColumns(envelope)
    )


def _deduplicate_uploads(upload_plan: DataFrame) -> DataFrame:
    """Keep one upload per URI, choosing the file whose path sorts last.

    Files in different folders may share a name and therefore map to the same object.
    """
    selected_files = (
        upload_plan.filter("uploaded")
        .groupBy("uri")
        .agg(F.max("file_path").alias("file_path"))
    )
    upload_flags = selected_files.select("file_path", lit(True).alias("uploaded"))
    return (
        upload_plan.drop("uploaded")
        .join(upload_flags, "file_path", "left")
        .fillna(False, "uploaded")
    )
