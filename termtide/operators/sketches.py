"""Sketch-based estimates whose memory use is independent of vocabulary size."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    least,
    lit,
    pmod,
    posexplode_outer,
    spark_partition_id,
    when,
    xxhash64,
)

from termtide.functions.terms import idf
from termtide.operators.scoring import compute_document_frequencies, drop_tombstones
from termtide.operators.vocabulary import with_sent_date

# 2**14 registers give a standard error of 0.8%.
HLL_PRECISION = 14
# A term's error exceeds 1/100,000 of the total count with probability (100,000 / width) ** depth < 0.1%.
COUNT_MIN_WIDTH = 1 << 20
COUNT_MIN_DEPTH = 3
# A KLL sketch of this size has a rank error below 0.02% with 99% confidence.
QUANTILE_SKETCH_SIZE = 1 << 14

# Merge sketches in two stages so that no single task receives a sketch from every other task.
_MERGE_GROUPS = 64


def estimate_vocabulary_growth(log: DataFrame) -> DataFrame:
    """Return each date's record count with HyperLogLog estimates of its daily and cumulative distinct terms."""
    lemmas = with_sent_date(log).select(
        "sent_date", _merge_group(), posexplode_outer("lemmas").alias("at", "term")
    )
    partial_sketches = lemmas.groupBy("sent_date", "merge_group").agg(
        count_if(coalesce("at", lit(0)) == 0).alias("records"),
        hll_sketch_agg("term", HLL_PRECISION).alias("sketch"),
    )
    daily_sketches = partial_sketches.groupBy("sent_date").agg(
        F.sum("records").alias("records"), hll_union_agg("sketch").alias("sketch")
    )
    cumulative_sketch = hll_union_agg("sketch").over(Window.orderBy("sent_date"))
    return daily_sketches.select(
        "sent_date",
        "records",
        hll_sketch_estimate("sketch").alias("day_terms"),
        hll_sketch_estimate(cumulative_sketch).alias("total_terms"),
    )


def estimate_frequent_terms(log: DataFrame, share: float) -> DataFrame:
    """Find heavy-hitter terms with a frequent-items sketch.

    The result includes every term that makes up at least ``share`` of all lemmas, and none below ``share / 2``.
    The sketch's error is at most ``3.5 * total / sketch_size``, which here is under ``share / 4`` of the total.
    """
    sketch_size = math.ceil(16 / share)
    top_k = math.ceil(2 / share)
    lemmas = (
        drop_tombstones(log)
        .select(_merge_group(), explode("lemmas").alias("term"))
        .filter(col("term").isNotNull())
    )
    partial_sketches = lemmas.groupBy("merge_group").agg(
        expr(f"approx_top_k_accumulate(term, {sketch_size})").alias("sketch"),
        count("*").alias("total"),
    )
    # Group by a constant so that empty input yields no rows; a global aggregate over zero sketches would fail.
    merged_sketch = partial_sketches.groupBy(lit(True)).agg(
        expr(f"approx_top_k_combine(sketch, {sketch_size})").alias("sketch"),
        F.sum("total").alias("total"),
    )
    top_terms = merged_sketch.select(
        inline(expr(f"approx_top_k_estimate(sketch, {top_k})")), "total"
    )
    return top_terms.toDF("term", "estimate", "total").filter(
        col("estimate") >= 0.75 * share * col("total")
    )


def estimate_score_quantiles(
    scores: DataFrame, by: str, percentiles: Sequence[int]
) -> DataFrame:
    """Return each group's exact row count (``scores``) and its ``estimate`` of ``tf_idf`` at each ``percentile``."""
    with_merge_group = scores.select(by, _merge_group(), "tf_idf")
    partial_sketches = with_merge_group.groupBy(by, "merge_group").agg(
        count("*").alias("scores"),
        kll_sketch_agg_double("tf_idf", QUANTILE_SKETCH_SIZE).alias("sketch"),
    )
    merged_sketches = partial_sketches.groupBy(by).agg(
        F.sum("scores").alias("scores"),
        kll_merge_agg_double("sketch", QUANTILE_SKETCH_SIZE).alias("sketch"),
    )
    estimates = kll_sketch_get_quantile_double(
        "sketch", lit([percentile / 100 for percentile in percentiles])
    )
    with_estimates = merged_sketches.withColumns(
        {"percentile": lit(list(percentiles)), "estimate": estimates}
    )
    exploded = with_estimates.select(
        by, "scores", inline(arrays_zip("percentile", "estimate"))
    )
    return exploded.select(by, "percentile", "scores", "estimate")


def add_to_count_min(sketch: DataFrame, records: DataFrame) -> DataFrame:
    """Add the records' document frequencies to a count-min sketch stored as rows of ``cell`` and ``df``."""
    increments = compute_document_frequencies(records).select(
        explode(_count_min_cells("term")).alias("cell"), "df"
    )
    return sketch.unionByName(increments).groupBy("cell").agg(F.sum("df").alias("df"))


def estimate_from_count_min(
    sketch: DataFrame, document_count: int, terms: DataFrame
) -> DataFrame:
    """Return each distinct term's ``df_estimate`` (an upper bound) and ``idf_estimate`` (null for an unseen term)."""
    probes = (
        terms.select("term")
        .distinct()
        .select("term", explode(_count_min_cells("term")).alias("cell"))
    )
    corpus_size = lit(document_count).cast("bigint")
    min_count = least(F.min(coalesce("df", lit(0))), corpus_size)
    cells_by_term = probes.join(sketch, "cell", "left").groupBy("term")
    return cells_by_term.agg(
        corpus_size.alias("document_count"),
        min_count.alias("df_estimate"),
        when(min_count > 0, idf(corpus_size, min_count)).alias("idf_estimate"),
    )


def _count_min_cells(term: str) -> Column:
    buckets = [
        pmod(xxhash64(lit(row), term), lit(COUNT_MIN_WIDTH))
        for row in range(COUNT_MIN_DEPTH)
    ]
    return array(
        *[
            (row * COUNT_MIN_WIDTH + bucket).cast("int")
            for row, bucket in enumerate(buckets)
        ]
    )


def _merge_group() -> Column:
    return pmod(spark_partition_id(), lit(_MERGE_GROUPS)).alias("merge_group")
