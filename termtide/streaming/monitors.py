"""Monitoring jobs for the lemma stream. None uses a watermark, so late rows still update their event-time window."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    hour,
    lit,
    to_date,
)
from pyspark.sql.streaming import StreamingQuery

from termtide.functions.terms import lemma_count
from termtide.jobs.scoring import BatchInput, score_and_update_counts
from termtide.operators.joins import lookup_join
from termtide.operators.ordering import (
    RangeSlices,
    get_latest_rows,
    with_running_aggregate,
    top_n_per_group,
)
from termtide.operators.search import first_matches
from termtide.operators.top_terms import score_sort_order
from termtide.sources.journal import Batch, StateTable
from termtide.streaming.runner import start_job
from termtide.streaming.scorer import lemma_stream

LATENESS_THRESHOLD = timedelta(minutes=10)
LEADERBOARD_SIZE = 20

# Summing many scores accumulates floating-point error, so totals are compared at lower precision.
_TOTAL_DECIMALS = 6
_HOURLY_GROUP_KEYS = ["topic", "sent_date", "sent_hour"]
_METRIC_COLUMNS = ["messages", "deletions", "empty_lists", "lemma_count", "late"]


def _merge_day_totals(changes: DataFrame) -> DataFrame:
    return changes.groupBy("sent_date", "term").agg(
        F.sum("total").alias("total"), F.sum("records").alias("records")
    )


HOURLY_INTAKE = StateTable(
    "hourly_intake",
    "topic string, sent_date date, sent_hour int, "
    "messages bigint, deletions bigint, empty_lists bigint, lemma_count bigint, late bigint, batch bigint",
    lambda updates: get_latest_rows(updates, _HOURLY_GROUP_KEYS, "batch"),
)
DAY_TOTALS = StateTable(
    "day_totals",
    "sent_date date, term string, total double, records bigint",
    _merge_day_totals,
)
LEADERBOARDS = StateTable(
    "boards",
    "sent_date date, place bigint, term string, total double, records bigint, batch bigint",
    lambda updates: get_latest_rows(updates, ["sent_date", "place"], "batch"),
)
ALERTS = StateTable(
    "alerts",
    "search_id bigint, doc_key string, seq bigint, score double",
    lambda alerts: alerts,
)


def start_intake_monitor(
    spark: SparkSession,
    topics: Sequence[str],
    output: str,
    *,
    late_after: timedelta = LATENESS_THRESHOLD,
    every: str | None = None,
) -> StreamingQuery:
    """Track volume, deletions, empty lemma lists and late rows per topic and hour.

    A row is late if its ``sent_at`` is more than ``late_after`` behind the maximum event time seen so far.
    """

    def process_batch(batch: Batch, batch_df: DataFrame) -> None:
        records = batch.stash(
            batch_df.select(
                "seq", "topic", "sent_at", lemma_count("lemmas").alias("length")
            )
        )
        previous_max_time = lit(batch.progress.get("clock")).cast("timestamp_ntz")
        with_max_time = with_running_aggregate(
            records,
            RangeSlices(records, "seq"),
            "clock",
            F.max,
            greatest("sent_at", previous_max_time),
        )
        by_hour = with_max_time.groupBy(
            "topic",
            to_date("sent_at").alias("sent_date"),
            hour("sent_at").alias("sent_hour"),
        )
        batch_metrics = by_hour.agg(
            count("*").alias("messages"),
            count_if(col("length").isNull()).alias("deletions"),
            count_if(col("length") == 0).alias("empty_lists"),
            coalesce(F.sum("length"), lit(0)).alias("lemma_count"),
            count_if(col("sent_at") < col("clock") - lit(late_after)).alias("late"),
        )
        previous_metrics = batch.journal.read_state(HOURLY_INTAKE).drop("batch")
        combined = batch_metrics.withColumn("batch", lit(batch.number)).unionByName(
            previous_metrics, allowMissingColumns=True
        )
        sums = [F.sum(metric).alias(metric) for metric in _METRIC_COLUMNS]
        totals = combined.groupBy(*_HOURLY_GROUP_KEYS).agg(
            *sums, F.max("batch").alias("batch")
        )
        batch.add(HOURLY_INTAKE, totals.filter(col("batch").isNotNull()))
        batch.progress["clock"] = records.agg(
            greatest(F.max("sent_at"), previous_max_time).cast("string")
        ).first()[0]

    return start_job(lemma_stream(spark, topics), output, process_batch, every)


def start_daily_boards(
    spark: SparkSession,
    topics: Sequence[str],
    output: str,
    *,
    places: int = LEADERBOARD_SIZE,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain daily leaderboards of terms by total score, recomputing the dates affected by each batch."""

    def process_batch(batch: Batch, batch_df: DataFrame) -> None:
        sent_date = to_date("sent_at").alias("sent_date")
        scores = score_and_update_counts(batch, BatchInput(batch_df)).select(
            sent_date, "term", "tf_idf", lit(1)
        )
        batch_totals = batch.write(
            DAY_TOTALS,
            _merge_day_totals(scores.toDF("sent_date", "term", "total", "records")),
        )
        affected_dates = batch_totals.select("sent_date").distinct()
        previous_totals = lookup_join(
            batch.journal.read_unmerged(DAY_TOTALS),
            affected_dates,
            "sent_date",
            salt_by="term",
        )
        totals = _merge_day_totals(previous_totals.unionByName(batch_totals))
        leaderboards = top_n_per_group(
            totals, ["sent_date"], score_sort_order("total", _TOTAL_DECIMALS), places
        )
        batch.add(LEADERBOARDS, leaderboards.withColumn("batch", lit(batch.number)))

    return start_job(lemma_stream(spark, topics), output, process_batch, every)


def start_search_alerts(
    spark: SparkSession,
    topics: Sequence[str],
    searches: DataFrame,
    output: str,
    *,
    every: str | None = None,
) -> StreamingQuery:
    """Append one alert per saved search and document, the first time a record contains all the search terms."""

    def process_batch(batch: Batch, batch_df: DataFrame) -> None:
        matches = first_matches(
            score_and_update_counts(batch, BatchInput(batch_df)), searches
        )
        existing_alerts = batch.journal.read_state(
            ALERTS, needed=batch_df.select("doc_key")
        )
        batch.add(
            ALERTS, matches.join(existing_alerts, ["search_id", "doc_key"], "left_anti")
        )

    return start_job(lemma_stream(spark, topics), output, process_batch, every)
