"""Lookup tables: the term dictionary, the current TF-IDF weights and a positional inverted index."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod

from termtide.operators.corpus import Corpus
from termtide.operators.search import postings
from termtide.operators.vocabulary import dictionary
from termtide.sources.journal import Journal, Table, publish

SHARDS = 8

DICTIONARY = Table(
    "dictionary",
    "term string, occurrences bigint, df bigint, key_count bigint, first_seq bigint, idf double, key_idf double",
)
WEIGHTS = Table(
    "weights", "doc_key string, term string, tf double, df bigint, tf_idf double"
)
POSTINGS = Table(
    "postings",
    "term string, doc_key string, posting_no bigint, df bigint, positions array<int>, weight double, shard int",
    partition_by="shard",
)


def build_dictionary(log: DataFrame, output: str) -> Journal:
    """Publish a new version of the dictionary, covering every term in the log's history."""
    return publish(log.sparkSession, output, {DICTIONARY: dictionary(log)})


def rescore_corpus(corpus: Corpus, output: str) -> Journal:
    """Publish a full refresh of the weights table for all current documents."""
    return publish(corpus.spark, output, {WEIGHTS: corpus.weights(by_document=False)})


def build_index(corpus: Corpus, output: str) -> Journal:
    """Publish the inverted index, sharded by term hash with one partition folder per shard.

    Each task writes one segment per shard: a file, sorted by term, for its own range of documents. This avoids
    shuffling the postings, stores each key only once per file, and prevents task skew from frequent terms.
    """
    journal = Journal(corpus.spark, output)
    with journal.next_batch() as batch:
        batch.progress["shards"] = SHARDS
        sharded = postings(corpus).withColumn("shard", _shard_id(col("term"), SHARDS))
        batch.add(POSTINGS, sharded.sortWithinPartitions("shard", "term", "posting_no"))
    return journal


def read_postings(spark: SparkSession, output: str, term: str) -> DataFrame:
    """Read one term's postings. Partition pruning and predicate pushdown skip irrelevant shards and pages."""
    journal = Journal(spark, output)
    shard = _shard_id(lit(term), journal.progress()["shards"])
    return (
        journal.read_latest(POSTINGS)
        .filter((col("shard") == shard) & (col("term") == term))
        .drop("shard")
    )


def _shard_id(term: Column, num_shards: int) -> Column:
    return pmod(F.hash(term), lit(num_shards))
