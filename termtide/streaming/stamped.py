"""Standalone job for the scorer's second phase: computing TF-IDF from precomputed term frequencies."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from termtide import schemas
from termtide.jobs.scoring import update_top_terms
from termtide.operators.scoring import score_stamped
from termtide.sources.journal import Batch, StateTable, Table
from termtide.sources.tables import read_topics
from termtide.streaming.runner import start_job

REPAIRED_SCORES = Table(
    "scores",
    "seq bigint, lane int, doc_key string, term string, df bigint, effective_count bigint, tf_idf double",
)
LANE_TERMS_STATE = StateTable(
    "lane_terms",
    "term string, lane int, df bigint",
    lambda changes: changes.groupBy("term", "lane").agg(F.sum("df").alias("df")),
)
LANE_COUNTS_STATE = StateTable(
    "lane_counts",
    "lane int, effective_count bigint",
    lambda changes: changes.groupBy("lane").agg(
        F.max("effective_count").alias("effective_count")
    ),
)


def start_stamped_scorer(
    spark: SparkSession, topics: Sequence[str], output: str, *, every: str | None = None
) -> StreamingQuery:
    """Publish scores and top-term updates for a stream of term frequencies, correcting stale document counts.

    Rows without a ``lane``, such as the scorer's own ``term_frequencies``, default to lane 0.
    """

    def process_batch(batch: Batch, batch_df: DataFrame) -> None:
        lane_terms = batch.journal.read_unmerged(
            LANE_TERMS_STATE, needed=batch_df.select("term")
        )
        lane_counts = batch.journal.read_unmerged(LANE_COUNTS_STATE)
        scores = batch.write(
            REPAIRED_SCORES,
            score_stamped(
                batch_df.fillna(0, "lane"), lane_terms, lane_counts, batch.stash
            ),
        )
        batch.add(
            LANE_TERMS_STATE, LANE_TERMS_STATE.merge(scores.withColumn("df", lit(1)))
        )
        batch.add(LANE_COUNTS_STATE, LANE_COUNTS_STATE.merge(scores))
        update_top_terms(batch, scores)

    return start_job(
        read_topics(spark, topics, schemas.STAMPED_FREQUENCY, streaming=True),
        output,
        process_batch,
        every,
    )
