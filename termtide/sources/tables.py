"""Readers for tables and topics with explicit schemas."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import call_function, col, lit, pmod

from termtide import schemas

# Spark ships its Avro file format under this class name; the short name needs an extra package.
AVRO = "org.apache.spark.sql.avro.AvroFileFormat"

MAX_BATCH_BYTES_CONF = "spark.termtide.maxBatchBytes"

TABLE_SCHEMAS = {
    "source_files": schemas.SOURCE_FILE,
    "stored_objects": schemas.STORED_OBJECT,
    "pointer_records": schemas.POINTER,
    "text_records": schemas.TEXT,
    "wire_messages": schemas.MESSAGE,
    "lemma_records": schemas.LEMMA_LIST,
    "term_frequency_records": schemas.STAMPED_FREQUENCY,
    "documents": schemas.DOCUMENT,
    "subject_labels": schemas.SUBJECT_LABEL,
    "stop_words": schemas.STOP_WORD,
    "lemma_lexicon": schemas.LEXICON_ENTRY,
    "saved_searches": schemas.SAVED_SEARCH,
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with the table's declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_topics(
    spark: SparkSession, topics: Sequence[str], schema: str, *, streaming: bool = False
) -> DataFrame:
    """Read and union the topics without deduplicating.

    Topics may assign ``seq`` independently, so the ``i``-th of ``n`` topics is renumbered to ``seq * n + i``. This
    preserves order within each topic, avoids collisions between topics and is deterministic for a given list.
    To preserve a sequence shared by several directories, pass them as a single glob.
    """
    topic_dfs = read_each_topic(spark, topics, schema, streaming=streaming)
    if len(topic_dfs) > 1 and "seq" in topic_dfs[0].columns:
        topic_dfs = [
            df.withColumn("seq", col("seq") * len(topic_dfs) + index)
            for index, df in enumerate(topic_dfs)
        ]
    return reduce(DataFrame.unionByName, topic_dfs)


def position_in_topic(topic_count: int) -> Column:
    """Recover a record's original ``seq`` after ``read_topics`` has unioned ``topic_count`` topics."""
    return call_function(
        "div", col("seq") - pmod("seq", lit(topic_count)), lit(topic_count)
    )


def read_each_topic(
    spark: SparkSession, topics: Sequence[str], schema: str, *, streaming: bool = False
) -> list[DataFrame]:
    """Return one DataFrame per topic, without renumbering ``seq``.

    A topic is a directory of Parquet files or a glob of such directories. A glob ending in ``.avro`` is read as Avro.
    If the session sets ``MAX_BATCH_BYTES_CONF``, streams read a backlog in batches of that size, oldest files first.
    """
    if isinstance(topics, str) or not topics:
        raise ValueError("Give the topics as a non-empty list of locations")
    reader = (spark.readStream if streaming else spark.read).schema(schema)
    if streaming and (max_bytes := spark.conf.get(MAX_BATCH_BYTES_CONF, None)):
        reader = reader.option("maxBytesPerTrigger", max_bytes)
    return [
        reader.load(topic, AVRO if topic.endswith(".avro") else "parquet")
        for topic in topics
    ]
