"""Exact and approximate vocabulary queries over the full log."""

from pyspark.sql import DataFrame, SparkSession

from termtide.jobs.index import DICTIONARY, build_dictionary
from termtide.operators import sketches
from termtide.operators.scoring import compute_arrival_scores
from termtide.operators.vocabulary import compute_daily_idf, find_trending_terms
from termtide.partitioning import repartition_if_small
from termtide.plans.inputs import read_lemma_log
from termtide.sources.scratch import create_scratch_folder

TRENDS_PER_DAY = 10
MIN_TREND_RECORDS = 3
FREQUENT_SHARE = 0.001
PERCENTILES = (25, 50, 75, 90, 99)


def vocabulary_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the term dictionary with final IDFs, computed over both records and distinct document keys."""
    return build_dictionary(
        read_lemma_log(spark, data_dir), create_scratch_folder(spark)
    ).read_latest(DICTIONARY)


def idf_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each term's document frequency and IDF by day."""
    return compute_daily_idf(repartition_if_small(read_lemma_log(spark, data_dir)))


def trending_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top ten terms by lift over the previous week."""
    return find_trending_terms(
        repartition_if_small(read_lemma_log(spark, data_dir)),
        TRENDS_PER_DAY,
        MIN_TREND_RECORDS,
    )


def approx_vocabulary_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily growth in the distinct term count, which determines the scorer's state size."""
    return sketches.estimate_vocabulary_growth(
        repartition_if_small(read_lemma_log(spark, data_dir))
    )


def approx_frequent_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which lemmas make up at least 0.1% of the corpus."""
    return sketches.estimate_frequent_terms(
        repartition_if_small(read_lemma_log(spark, data_dir)), FREQUENT_SHARE
    )


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate arrival score quantiles for each topic."""
    return sketches.estimate_score_quantiles(
        compute_arrival_scores(read_lemma_log(spark, data_dir)), "topic", PERCENTILES
    )
