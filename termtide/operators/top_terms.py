"""Top-scoring terms per record and document. Ties are always broken by term in descending order."""

from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit

from termtide.functions.terms import TIE_DECIMALS, term_ranking_struct, rounded_sort_key
from termtide.operators.ordering import (
    RangeSlices,
    with_running_aggregate,
    top_n_per_group,
)
from termtide.sources.scratch import materialize

_BATCHES_PER_CHUNK = 32


def score_sort_order(score_col: str, decimals: int = TIE_DECIMALS) -> list[Column]:
    """Return sort expressions that order by rounded score and then by term, both descending."""
    return [rounded_sort_key(col(score_col), decimals).desc(), desc("term")]


def top_term_per_key(scores: DataFrame, key: str, *passthrough_cols: str) -> DataFrame:
    """Return ``term``, ``tf_idf`` and ``passthrough_cols`` of each key's top score, using map-side aggregation."""
    top_terms = scores.groupBy(key).agg(
        F.max(term_ranking_struct(*passthrough_cols)).alias("best")
    )
    return top_terms.select(
        key, *[f"best.{column}" for column in (*passthrough_cols, "term", "tf_idf")]
    )


def top_term_per_document(scores: DataFrame) -> DataFrame:
    """Return the top-scoring term for each ``doc_key`` across all of its records."""
    # Aggregate by record first so that the bulk of the rows are sorted by a number instead of a long key.
    return top_term_per_key(top_term_per_key(scores, "seq", "doc_key"), "doc_key")


def rank_record_keywords(scores: DataFrame, top_n: int) -> DataFrame:
    """Return each record's ``top_n`` terms with their rank in ``place``."""
    return top_n_per_group(scores, ["seq"], score_sort_order("tf_idf"), top_n)


def find_top_term_updates(scores: DataFrame) -> DataFrame:
    """Return the records whose top term outranks all earlier ones for their key, with the ``previous_term``."""
    top_terms = materialize(top_term_per_key(scores, "seq", "doc_key"))
    with_previous = with_running_aggregate(
        top_terms,
        RangeSlices(top_terms, "seq"),
        "earlier",
        F.max,
        term_ranking_struct(),
        by=["doc_key"],
        inclusive=False,
    )
    previous_best = col("earlier")
    is_improved = previous_best.isNull() | (
        term_ranking_struct().dropFields("tf_idf") > previous_best.dropFields("tf_idf")
    )
    return with_previous.filter(is_improved).select(
        *top_terms.columns, previous_best["term"].alias("previous_term")
    )


def find_improved_top_terms(scores: DataFrame, published: DataFrame) -> DataFrame:
    """Return each key's new top term if it outranks every published one. A tie is not an improvement."""
    candidates = top_term_per_key(
        prune_dominated_scores(scores), "seq", "doc_key"
    ).withColumn("is_published", lit(False))
    combined = candidates.unionByName(
        published.withColumn("is_published", lit(True)), allowMissingColumns=True
    )
    return (
        top_term_per_key(combined, "doc_key", "is_published")
        .filter(~col("is_published"))
        .drop("is_published")
    )


def prune_dominated_scores(scores: DataFrame) -> DataFrame:
    """Drop scores below their record's maximum within each chunk of Arrow batches.

    Selecting the top term requires a sort, so pruning first keeps its input small.
    """

    def filter_chunk_maxima(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in map(pa.Table.from_batches, batched(batches, _BATCHES_PER_CHUNK)):
            unique_seqs, record_indices = np.unique(
                chunk["seq"].to_numpy(), return_inverse=True
            )
            rounded_scores = chunk["rank"].to_numpy()
            max_scores = np.full(len(unique_seqs), -np.inf)
            np.maximum.at(max_scores, record_indices, rounded_scores)
            yield from chunk.filter(
                ~(rounded_scores < max_scores[record_indices])
            ).to_batches()

    with_sort_key = scores.select(
        "seq",
        "doc_key",
        "term",
        "tf_idf",
        rounded_sort_key(col("tf_idf")).alias("rank"),
    )
    return with_sort_key.mapInArrow(filter_chunk_maxima, with_sort_key.schema).drop(
        "rank"
    )
