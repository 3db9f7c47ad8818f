"""Alternatives to cumulative document frequencies: current-corpus counts, a sliding window and a fixed-size sketch."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    datediff,
    greatest,
    lit,
    to_date,
    unix_date,
)
from pyspark.sql.streaming import StreamingQuery

from termtide.functions.terms import idf
from termtide.jobs.current_lists import get_replaced_lists, upsert_lists
from termtide.operators.ordering import with_running_aggregate
from termtide.operators.scoring import (
    CorpusCounts,
    compute_arrival_scores,
    build_arrival_slices,
    compute_group_document_frequencies,
    drop_tombstones,
    explode_term_frequencies,
)
from termtide.operators.sketches import add_to_count_min, estimate_from_count_min
from termtide.operators.top_terms import top_term_per_key
from termtide.sources.journal import Batch, Journal, StateTable, Table
from termtide.streaming.runner import start_job
from termtide.streaming.scorer import lemma_stream

HORIZON_DAYS = 7


def _merge_live_counts(changes: DataFrame) -> DataFrame:
    totals = changes.groupBy("term").agg(
        F.sum("df").alias("df"), F.sum("occurrences").alias("occurrences")
    )
    return totals.filter((col("df") != 0) | (col("occurrences") != 0))


LIVE_COUNTS_STATE = StateTable(
    "live_counts", "term string, df bigint, occurrences bigint", _merge_live_counts
)
DAY_COUNTS = Table("day_counts", "term string, stream_date date, df bigint")
RECENT_TOP_TERMS = Table(
    "top_terms",
    "seq bigint, doc_key string, stream_date date, document_count bigint, term string, tf_idf double",
)
COUNT_MIN_CELLS = Table("count_min_cells", "cell int, df bigint")


def start_live_vocabulary(
    spark: SparkSession, topics: Sequence[str], output: str, *, every: str | None = None
) -> StreamingQuery:
    """Maintain term counts for the latest version of each document, retracting the counts of replaced versions."""

    def process_batch(batch: Batch, batch_df: DataFrame) -> None:
        changes = upsert_lists(batch, batch_df)
        additions = changes.select("lemmas", lit(1).alias("sign"))
        signed_terms = explode_term_frequencies(
            additions.union(
                get_replaced_lists(batch.journal, changes).select("lemmas", lit(-1))
            )
        )
        deltas = signed_terms.withColumns(
            {"df": col("sign"), "occurrences": col("sign") * col("term_count")}
        )
        batch.add(LIVE_COUNTS_STATE, _merge_live_counts(deltas))
        document_count_delta = changes.agg(
            count("lemmas") - count("replaced.file")
        ).first()[0]
        batch.progress["document_count"] = (
            batch.progress.get("document_count", 0) + document_count_delta
        )

    return start_job(lemma_stream(spark, topics), output, process_batch, every)


def read_live_vocabulary(output: Journal) -> DataFrame:
    """Return each term in the current corpus with its ``df``, ``occurrences`` and ``idf``."""
    document_count = output.progress().get("document_count", 0)
    return output.read_state(LIVE_COUNTS_STATE).withColumn(
        "idf", idf(document_count, col("df"))
    )


def start_recent_scorer(
    spark: SparkSession,
    topics: Sequence[str],
    output: str,
    *,
    days: int = HORIZON_DAYS,
    every: str | None = None
) -> StreamingQuery:
    """Compute each record's top term over a sliding window of ``days`` days, evicting older counts.

    Stream time is the maximum ``sent_at`` seen so far, so a late record counts toward the current stream date.
    """

    def process_batch(batch: Batch, batch_df: DataFrame) -> None:
        slices = build_arrival_slices(batch_df)
        previous_date = lit(batch.progress.get("stream_date")).cast("date")
        clamped_date = greatest(to_date("sent_at"), previous_date)
        records = batch.stash(
            with_running_aggregate(
                drop_tombstones(batch_df), slices, "stream_date", F.max, clamped_date
            ).drop("topic", "sent_at")
        )

        previous_counts = batch.journal.read_latest(DAY_COUNTS)
        batch_counts = compute_group_document_frequencies(
            records, "stream_date"
        ).withColumn("arriving", col("df"))
        by_day = batch_counts.unionByName(
            previous_counts, allowMissingColumns=True
        ).groupBy("term", "stream_date")
        day_counts = batch.stash(
            by_day.agg(F.sum("df").alias("df"), F.sum("arriving").alias("arriving"))
        )
        window = (
            Window.partitionBy("term")
            .orderBy(unix_date("stream_date"))
            .rangeBetween(1 - days, 0)
        )
        baseline_counts = day_counts.withColumn(
            "df", F.sum("df").over(window) - col("arriving")
        ).filter(col("df") > 0)

        scores = compute_arrival_scores(
            records,
            CorpusCounts(terms=baseline_counts),
            slices=slices,
            per=["stream_date"],
        )
        batch.add(
            RECENT_TOP_TERMS,
            top_term_per_key(scores, "seq", "doc_key", "stream_date", "document_count"),
        )
        stream_date = records.agg(
            coalesce(F.max("stream_date"), previous_date).cast("string")
        ).first()[0]
        batch.progress["stream_date"] = stream_date
        batch.replace(
            DAY_COUNTS,
            day_counts.filter(
                datediff(lit(stream_date).cast("date"), "stream_date") < days
            ),
        )

    return start_job(lemma_stream(spark, topics), output, process_batch, every)


def start_frequency_sketch(
    spark: SparkSession, topics: Sequence[str], output: str, *, every: str | None = None
) -> StreamingQuery:
    """Track document frequencies in a count-min sketch, whose size is independent of the vocabulary size."""

    def process_batch(batch: Batch, batch_df: DataFrame) -> None:
        records = drop_tombstones(batch_df)
        batch.replace(
            COUNT_MIN_CELLS,
            add_to_count_min(batch.journal.read_latest(COUNT_MIN_CELLS), records),
        )
        batch.progress["document_count"] = (
            batch.progress.get("document_count", 0) + records.count()
        )

    return start_job(lemma_stream(spark, topics), output, process_batch, every)


def estimate_frequencies(output: Journal, terms: DataFrame) -> DataFrame:
    """Estimate the document frequency of each distinct ``term`` in ``terms`` from the count-min sketch."""
    document_count = output.progress().get("document_count", 0)
    return estimate_from_count_min(
        output.read_latest(COUNT_MIN_CELLS), document_count, terms
    )
