"""Shared helpers for streaming jobs. Each micro-batch is committed as exactly one output batch."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    first,
    format_string,
    raise_error,
    when,
    xxhash64,
)
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from termtide.partitioning import repartition_if_small
from termtide.sources.journal import Batch, Journal, Table

DELIVERED_SEQS = Table("delivered", "seq bigint")

Step = Callable[[Batch, DataFrame], None]


def with_trigger(writer: DataStreamWriter, every: str | None) -> DataStreamWriter:
    """Set a processing-time trigger such as ``"1 minute"``, or an ``availableNow`` trigger if ``every`` is None."""
    return (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )


def start_query(
    stream: DataFrame,
    output: str,
    process_batch: Callable[[DataFrame, int], None],
    every: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a ``foreachBatch`` query, checkpointing inside ``output`` so the two can't be separated or mismatched."""
    writer = stream.writeStream.foreachBatch(process_batch).outputMode(output_mode)
    return with_trigger(writer, every).start(checkpointLocation=f"{output}/_checkpoint")


def start_job(
    stream: DataFrame,
    output: str,
    process_batch: Step,
    every: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Run ``process_batch`` on each micro-batch, skipping a committed batch that Spark replays after a restart."""
    journal = Journal(stream.sparkSession, output)

    def process_idempotently(batch_df: DataFrame, batch_id: int) -> None:
        last_committed_id = journal.progress().get("micro_batch", -1)
        if batch_id > last_committed_id:
            with journal.next_batch() as batch:
                batch.progress["micro_batch"] = batch_id
                process_batch(batch, batch_df)
        elif batch_id == last_committed_id:
            # A stateful query only commits its state when the micro-batch is consumed.
            batch_df.count()
        else:
            raise RuntimeError(
                f"The checkpoint in {output} is older than the batches beside it"
            )

    return start_query(stream, output, process_idempotently, every, output_mode)


def deduplicate_across_batches(batch: Batch, df: DataFrame) -> DataFrame:
    """Deduplicate by ``seq``, both within this batch and against all previous batches.

    Only batches whose ``seq`` range may overlap this one's are read, so in-order input needs no lookup.
    Rows are never dropped for arriving late.
    """
    row_count, min_seq, max_seq = df.agg(count("*"), F.min("seq"), F.max("seq")).first()
    deduplicated = _deduplicate_by_seq(df)
    if row_count:

        def overlaps(progress: dict) -> bool:
            return progress.get("last_delivered", min_seq - 1) >= min_seq

        if overlaps(batch.progress):
            delivered_seqs = batch.journal.read(
                DELIVERED_SEQS, after=batch.journal.batches_before(overlaps)
            )
            deduplicated = deduplicated.join(
                delivered_seqs.filter(col("seq").between(min_seq, max_seq)),
                "seq",
                "left_anti",
            )
        batch.progress["last_delivered"] = max(
            max_seq, batch.progress.get("last_delivered", max_seq)
        )
    batch.add(DELIVERED_SEQS, df)
    return batch.stash(repartition_if_small(deduplicated, row_count))


def _deduplicate_by_seq(df: DataFrame) -> DataFrame:
    """Return one row per ``seq``. Conflicting rows raise an error, since dropping either would lose a record."""
    row_hash = xxhash64(*df.columns)
    value_columns = [column for column in df.columns if column != "seq"]
    error_message = format_string(
        "Different records have seq %s; give separately numbered inputs as separate topics",
        "seq",
    )
    hashes_match = (F.min(row_hash) == F.max(row_hash)).alias("alike")
    merged = df.groupBy("seq").agg(
        hashes_match, *(first(column).alias(column) for column in value_columns)
    )
    return merged.select(
        when(col("alike"), col("seq"))
        .otherwise(raise_error(error_message))
        .alias("seq"),
        *value_columns,
    )
