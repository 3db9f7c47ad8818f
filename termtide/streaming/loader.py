"""Streaming loader that resolves each pointer to the full text of its object, preserving the record key."""

from collections.abc import Sequence
from typing import Literal, get_args

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from termtide import schemas
from termtide.functions import wire
from termtide.jobs.lemmas import TEXTS
from termtide.jobs.logs import MESSAGES
from termtide.operators.payloads import (
    OffloadConfig,
    load_pointers,
    offload_texts,
    encode_payloads,
)
from termtide.sources.journal import Batch, Table
from termtide.sources.stores import ObjectStore
from termtide.sources.tables import read_topics
from termtide.streaming.runner import deduplicate_across_batches, start_job

UNREADABLE_POINTERS = Table("unreadable_pointers", schemas.POINTER)

TextFormat = Literal["table", "records", "strings"]


def load_batch(
    batch: Batch,
    pointers: DataFrame,
    store: ObjectStore,
    table: Table,
    quarantine: bool,
) -> DataFrame:
    """Write and return the texts for new pointers. Raise on an unreadable pointer unless ``quarantine`` is set."""
    loaded = load_pointers(
        deduplicate_across_batches(batch, pointers), store
    ).withColumn("payload_uri", lit(None))
    texts = batch.split(
        loaded, {UNREADABLE_POINTERS: col("content").isNull()}, rest=table
    )
    if not quarantine and (pointer := batch.read(UNREADABLE_POINTERS).first()):
        raise FileNotFoundError(
            f"Pointer {pointer.seq} names no object: {pointer.uri!r}"
        )
    return texts


def start_loader(
    spark: SparkSession,
    topics: Sequence[str],
    store: ObjectStore,
    output: str,
    *,
    form: TextFormat = "table",
    offload: OffloadConfig | None = None,
    quarantine: bool = False,
    every: str | None = None,
) -> StreamingQuery:
    """Resolve the topics' pointers and write the results to the text stage.

    With ``form="table"``, the output is the typed table ``texts``. Otherwise it is ``messages``, which
    holds framed text ``records`` or raw UTF-8 ``strings``. With ``offload``, large values are written
    to the object store before the rows that reference them are committed.
    """
    if form not in get_args(TextFormat):
        raise ValueError(f"Unknown form {form!r}")

    def process_batch(batch: Batch, pointers: DataFrame) -> None:
        if form == "table" and offload is None:
            load_batch(batch, pointers, store, TEXTS, quarantine)
            return
        texts = load_batch(batch, pointers, store, TEXTS.working_copy, quarantine)
        content = col("content")
        if form == "table":
            batch.add(TEXTS, offload_texts(texts, offload))
        elif form == "strings" and offload is None:
            batch.add(MESSAGES, texts.withColumn("payload", content.cast("binary")))
        else:
            value = (
                wire.frame_text(content)
                if form == "records"
                else content.cast("binary")
            )
            batch.add(
                MESSAGES,
                encode_payloads(texts.withColumn("value", value), TEXTS.name, offload),
            )

    return start_job(
        read_topics(spark, topics, schemas.POINTER, streaming=True),
        output,
        process_batch,
        every,
    )
