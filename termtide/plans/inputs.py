"""Load the tables in a data directory as job inputs."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, length, sha2
from pyspark.sql.streaming import StreamingQuery

from termtide.functions.uris import extract_key
from termtide.operators.corpus import Corpus
from termtide.operators.lemmatizer import LexiconLemmatizer
from termtide.operators.payloads import OffloadConfig, resolve_texts
from termtide.partitioning import repartition_if_small
from termtide.sources.journal import Journal
from termtide.sources.replay import create_store, replay_logs, restore_store
from termtide.sources.scratch import create_scratch_folder
from termtide.sources.stores import ObjectStore, TableStore
from termtide.sources.tables import read_table

# Object store locations for a data directory's documents and offloaded payloads.
CORPUS_BUCKET = "corpus.example"
CORPUS_PREFIX = "input_data"
PAYLOAD_BUCKET = "payloads.example"


def read_lemma_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the lemma records used as input to the scorer."""
    return read_table(spark, data_dir, "lemma_records")


def load_current_corpus(spark: SparkSession, data_dir: str) -> Corpus:
    """Return a corpus with the latest version of each document in the lemma log."""
    return Corpus(read_lemma_log(spark, data_dir))


def load_table_store(spark: SparkSession, data_dir: str) -> TableStore:
    """Return a store for reading objects from the ``stored_objects`` table."""
    return TableStore(read_table(spark, data_dir, "stored_objects"))


def build_live_store(spark: SparkSession, data_dir: str) -> ObjectStore:
    """Materialize the stored objects as files once, so each micro-batch reads only the objects it references."""
    return restore_store(read_table(spark, data_dir, "stored_objects"))


def read_resolved_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the text records and resolve offloaded payloads from the object store."""
    return resolve_texts(
        repartition_if_small(read_table(spark, data_dir, "text_records")),
        load_table_store(spark, data_dir),
    )


def read_stage_messages(spark: SparkSession, data_dir: str, stage: str) -> DataFrame:
    """Read the raw messages from all topics of the given pipeline stage."""
    return read_table(spark, data_dir, "wire_messages").filter(
        col("topic").startswith(f"{stage}-")
    )


def load_lexicon_lemmatizer(spark: SparkSession, data_dir: str) -> LexiconLemmatizer:
    """Build a lemmatizer from the data directory's stop words and lexicon."""
    return LexiconLemmatizer(
        read_table(spark, data_dir, "stop_words"),
        read_table(spark, data_dir, "lemma_lexicon"),
    )


def create_scratch_offload(spark: SparkSession, max_bytes: int) -> OffloadConfig:
    """Create a config that offloads values larger than ``max_bytes`` to a new, empty payload store."""
    return OffloadConfig(create_store(spark, PAYLOAD_BUCKET), PAYLOAD_BUCKET, max_bytes)


def run_on_replay(
    log_df: DataFrame,
    start: Callable[..., StreamingQuery],
    output: str | None = None,
    **options,
) -> Journal:
    """Replay a log through a streaming job in several micro-batches and return the output journal."""
    spark = log_df.sparkSession
    output = output or create_scratch_folder(spark)
    replay_logs(
        [log_df],
        lambda topics: start(
            spark, topics, output=output, every="0 seconds", **options
        ),
    )
    return Journal(spark, output)


def format_lemmas(lemmas_col: str = "lemmas") -> Column:
    """Join a lemma array into a space-separated string that any client can display and compare."""
    return array_join(lemmas_col, " ").alias(lemmas_col)


def with_stored_object(df: DataFrame, store: ObjectStore, uri_col: str) -> DataFrame:
    """Fetch each row's object and add ``object_key``, ``stored_bytes`` and ``stored_sha256``."""
    metadata_columns = {
        "object_key": extract_key(uri_col),
        "stored_bytes": length("body").cast("bigint"),
        "stored_sha256": sha2("body", 256),
    }
    return store.fetch(df, uri_col).withColumns(metadata_columns)
