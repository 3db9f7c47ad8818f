"""End-to-end streaming pipeline in a single query, from pointers to each document's top term."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from termtide import schemas
from termtide.jobs.lemmas import DEAD_LETTERS, LEMMAS, TEXTS, route_dead_letters
from termtide.jobs.scoring import score_batch
from termtide.operators.lemmatizer import Lemmatizer, lemmatize_texts
from termtide.operators.validation import MAX_CHARS
from termtide.partitioning import repartition_if_small
from termtide.sources.journal import Batch
from termtide.sources.stores import ObjectStore
from termtide.sources.tables import read_topics
from termtide.streaming.loader import load_batch
from termtide.streaming.runner import start_job


def start_flow(
    spark: SparkSession,
    topics: Sequence[str],
    store: ObjectStore,
    lemmatizer: Lemmatizer,
    output: str,
    *,
    quarantine: bool = False,
    max_chars: int = MAX_CHARS,
    every: str | None = None,
) -> StreamingQuery:
    """Load, lemmatize and score the documents the topics point to. Each batch commits all stages' tables together."""

    def process_batch(batch: Batch, pointers: DataFrame) -> None:
        texts = load_batch(batch, pointers, store, TEXTS, quarantine)
        lemmas = route_dead_letters(
            batch,
            lemmatize_texts(repartition_if_small(texts), lemmatizer, max_chars),
            LEMMAS,
            DEAD_LETTERS,
        )
        score_batch(batch, lemmas)

    return start_job(
        read_topics(spark, topics, schemas.POINTER, streaming=True),
        output,
        process_batch,
        every,
    )
