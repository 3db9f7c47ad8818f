"""Kafka import and export for pipeline stages. Broker access requires Spark's Kafka connector on the classpath."""

from collections.abc import Callable, Sequence
from typing import Literal, get_args

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, unix_micros
from pyspark.sql.streaming import StreamingQuery

from termtide import schemas
from termtide.functions import wire
from termtide.functions.text import decode_utf8
from termtide.functions.times import from_epoch_micros
from termtide.jobs.logs import MESSAGES
from termtide.operators.ordering import RangeSlices, with_row_number
from termtide.partitioning import DOCUMENTS_PER_TASK
from termtide.sources.journal import Batch, Table
from termtide.sources.tables import read_topics
from termtide.streaming.publisher import in_key_order
from termtide.streaming.runner import with_trigger, start_job

IMPORTED_POINTERS = Table("pointers", schemas.POINTER)

ValueFormat = Literal["pointers", "payloads", "framed"]


def subscribe(
    spark: SparkSession, bootstrap_servers: str, topics: Sequence[str]
) -> DataFrame:
    """Read Kafka topics as a stream, starting from the earliest offsets."""
    options = {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": ",".join(topics),
        "startingOffsets": "earliest",
    }
    return spark.readStream.format("kafka").options(**options).load()


def start_import(
    records: DataFrame,
    output: str,
    value_format: ValueFormat,
    *,
    every: str | None = None,
) -> StreamingQuery:
    """Append a stream of Kafka records to a stage, assigning a ``seq`` that preserves order within each partition.

    Record values are URIs (``pointers``), ``payloads`` that may be offloaded, or raw ``framed`` values.
    """
    if value_format not in get_args(ValueFormat):
        raise ValueError(f"Unknown kind of values {value_format!r}")

    def process_batch(batch: Batch, batch_df: DataFrame) -> None:
        materialized = batch.stash(batch_df)
        slices = RangeSlices(
            materialized,
            "offset",
            "topic",
            "partition",
            rows_per_slice=DOCUMENTS_PER_TASK,
        )
        last_seq = batch.progress.get("last_seq", 0)
        batch.progress["last_seq"] = last_seq + slices.row_count
        value = col("value")
        fields = {
            "sent_at": from_epoch_micros(unix_micros("timestamp")),
            "doc_key": decode_utf8(col("key")),
            "uri": decode_utf8(value),
            "payload": (
                wire.inline_payload(value) if value_format == "framed" else value
            ),
        }
        numbered = with_row_number(
            materialized, slices, "seq", after=last_seq
        ).withColumns(fields)
        batch.add(
            IMPORTED_POINTERS if value_format == "pointers" else MESSAGES, numbered
        )

    return start_job(records, output, process_batch, every)


def outgoing_records(
    spark: SparkSession, stages: Sequence[str], score_schema_id: int | None = None
) -> DataFrame:
    """Stream the stages' messages as ``key`` and ``value`` columns, or their scores if ``score_schema_id`` is set."""
    if score_schema_id is None:
        schema, value = schemas.MESSAGE, col("payload")
    else:
        schema = schemas.SCORE
        value = wire.frame_score(col("term"), col("tf_idf"), score_schema_id)
    df = read_topics(spark, stages, schema, streaming=True)
    return df.select(col("doc_key").alias("key"), value.alias("value"))


def start_keyed_export(
    spark: SparkSession,
    stage: str,
    send: Callable[[DataFrame], None],
    checkpoint: str,
    *,
    every: str | None = None,
) -> StreamingQuery:
    """Pass each micro-batch of a stage's keyed messages to ``send``, partitioned by key and ordered within each key."""
    messages = read_topics(spark, [stage], schemas.KEYED_MESSAGE, streaming=True)
    writer = messages.writeStream.foreachBatch(
        lambda batch_df, _: send(in_key_order(batch_df).select("key", "value"))
    )
    return with_trigger(writer, every).start(checkpointLocation=checkpoint)


def make_kafka_writer(
    bootstrap_servers: str, topic: str
) -> Callable[[DataFrame], None]:
    """Return a function that writes a DataFrame with ``key`` and ``value`` columns to a Kafka topic."""
    return lambda records: records.write.save(
        format="kafka", topic=topic, **{"kafka.bootstrap.servers": bootstrap_servers}
    )


def start_export(
    records: DataFrame,
    bootstrap_servers: str,
    topic: str,
    checkpoint: str,
    *,
    every: str | None = None,
) -> StreamingQuery:
    """Write a stream of records to a Kafka topic with at-least-once delivery and no ordering guarantee."""
    options = {
        "kafka.bootstrap.servers": bootstrap_servers,
        "topic": topic,
        "checkpointLocation": checkpoint,
    }
    return with_trigger(
        records.writeStream.format("kafka").options(**options), every
    ).start()
