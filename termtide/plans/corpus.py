"""Queries on the current corpus: weights, keywords, associations and search."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col

from termtide.jobs import index
from termtide.learning.centrality import compute_term_centrality
from termtide.operators import associations, search
from termtide.operators.corpus import (
    get_current_documents,
    compare_published_top_terms,
    rank_terms_by_subject,
)
from termtide.plans.inputs import load_current_corpus, read_lemma_log
from termtide.sources.scratch import create_scratch_folder
from termtide.sources.tables import read_table

TERMS_PER_SUBJECT = 20
HITS_PER_SEARCH = 10
MIN_PAIR_COUNT = 5
MIN_SHARED_DOCUMENTS = 2


def corpus_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each current document's TF-IDF weights against the full current corpus."""
    return index.rescore_corpus(
        load_current_corpus(spark, data_dir), create_scratch_folder(spark)
    ).read_latest(index.WEIGHTS)


def top_term_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each document's published and current top terms to find stale tags."""
    return compare_published_top_terms(read_lemma_log(spark, data_dir))


def subject_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the terms with the highest mean TF-IDF weight for each subject label."""
    labels = read_table(spark, data_dir, "subject_labels")
    return rank_terms_by_subject(
        load_current_corpus(spark, data_dir), labels, TERMS_PER_SUBJECT
    )


def collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return frequent bigrams with their pointwise mutual information (PMI)."""
    return associations.frequent_pairs(
        load_current_corpus(spark, data_dir), MIN_PAIR_COUNT
    )


def related_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of terms that co-occur as keywords of the same documents."""
    return associations.find_keyword_cooccurrences(
        load_current_corpus(spark, data_dir), MIN_SHARED_DOCUMENTS
    )


def keyword_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents into connected components linked by shared keywords."""
    return associations.cluster_documents_by_keywords(
        load_current_corpus(spark, data_dir)
    )


def term_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each term's centrality in the graph of neighbouring lemmas."""
    return compute_term_centrality(load_current_corpus(spark, data_dir))


def inverted_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the positional inverted index, with each posting's positions as a comma-separated string."""
    postings = index.build_index(
        load_current_corpus(spark, data_dir), create_scratch_folder(spark)
    ).read_latest(index.POSTINGS)
    return postings.withColumn(
        "positions", array_join(col("positions").cast("array<string>"), ",")
    ).drop("shard")


def search_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten highest-scoring documents for each saved search."""
    searches = read_table(spark, data_dir, "saved_searches")
    return search.ranked_hits(
        load_current_corpus(spark, data_dir), searches, HITS_PER_SEARCH
    )


def phrase_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all current documents that match a saved search as an exact phrase."""
    documents = get_current_documents(read_lemma_log(spark, data_dir))
    return search.phrase_hits(documents, read_table(spark, data_dir, "saved_searches"))
