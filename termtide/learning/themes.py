"""Topic modelling with probabilistic latent semantic analysis (Hofmann, 1999).

A topic (``theme`` in the output) is a distribution over terms, and a document is a mixture of topics.
In each EM iteration, every block fits its documents' mixtures to the current topics and computes
expected term counts per topic, which are summed to give the next topics. Mixtures are always refitted
from scratch, so identical documents get identical mixtures.
"""

from dataclasses import replace

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, get, lit, log2, posexplode

from termtide.learning.blocks import Block, Blocks
from termtide.learning.features import with_document_keys
from termtide.learning.matrix import row_noise
from termtide.operators.corpus import Corpus
from termtide.operators.ordering import top_n_per_group
from termtide.operators.top_terms import score_sort_order
from termtide.sources.scratch import store

# Training has converged when an iteration adds less than this fraction of the total log-likelihood gain so far.
TOLERANCE = 0.01

_MIXTURE_ITERATIONS = 4
_TERM_SMOOTHING = 0.1
_MIXTURE_SMOOTHING = 0.01
# Every document has a zero entry in this sentinel column, so empty documents still get a row. Its vector stores
# the per-topic totals followed by the log-likelihood.
_TOTALS_COLUMN = 0


def fit_topic_model(
    corpus: Corpus, count: int, places: int, tolerance: float = TOLERANCE
) -> tuple[DataFrame, DataFrame]:
    """Fit ``count`` topics. Return the top ``places`` terms per topic by ``weight``, and each document's topic shares.

    The full vocabulary is used. A document's ``share`` values sum to 1, and are uniform if it has no terms.
    """
    vocab_size, entry_count = corpus.vocabulary.agg(
        F.count("*"), coalesce(F.sum("df"), lit(0))
    ).first()
    total_smoothing = _TERM_SMOOTHING * max(vocab_size, 1)

    def compute_term_distributions(block: Block, totals: np.ndarray) -> np.ndarray:
        return (totals[:, :count] + _TERM_SMOOTHING) / (
            totals[block.column_ids == _TOTALS_COLUMN, :count] + total_smoothing
        )

    def initialize_totals(block: Block, _rows: None, _totals: None) -> np.ndarray:
        random_assignments = np.eye(count)[
            row_noise(block.row_ids, count).argmax(axis=1)
        ]
        return _with_totals(block, block.transposed_times(random_assignments), 0.0)

    def run_em_step(block: Block, _rows: None, totals: np.ndarray) -> np.ndarray:
        topics = compute_term_distributions(block, totals)
        mixtures, count_ratios = _fit_topic_mixtures(block, topics)
        is_observed = block.values > 0
        log_likelihood = block.values[is_observed] @ np.log(
            block.values[is_observed] / count_ratios.values[is_observed]
        )
        return _with_totals(
            block, topics * count_ratios.transposed_times(mixtures), log_likelihood
        )

    def infer_mixtures(block: Block, _rows: None, totals: np.ndarray) -> np.ndarray:
        return _fit_topic_mixtures(block, compute_term_distributions(block, totals))[0]

    with Blocks(_entries(corpus), entry_count + corpus.size) as blocks:
        totals, topic_totals, log_likelihoods = (
            blocks.work.store(
                blocks.column_totals(initialize_totals, count + 1, None, None)
            ),
            [0.0],
            [],
        )
        while not (
            blocks.is_empty
            or len(log_likelihoods) > 1
            and log_likelihoods[-1] - log_likelihoods[-2]
            <= tolerance * abs(log_likelihoods[-1] - log_likelihoods[0])
        ):
            previous_totals, totals = totals, blocks.work.store(
                blocks.column_totals(run_em_step, count + 1, None, totals)
            )
            blocks.work.release(previous_totals)
            *topic_totals, log_likelihood = (
                totals.filter(col("id") == _TOTALS_COLUMN).collect()[0].vector
            )
            log_likelihoods.append(log_likelihood)
        mixtures = store(
            blocks.by_row(infer_mixtures, None, totals).select(
                "id", posexplode("vector")
            )
        )
        topic_term_counts = totals.select(
            "id", posexplode(F.slice("vector", 1, count)).alias("theme", "total")
        )
        weight = (col("total") + _TERM_SMOOTHING) / (
            get(lit(topic_totals), "theme") + total_smoothing
        )
        term_weights = topic_term_counts.join(
            corpus.vocabulary, col("id") == corpus.term_id("term")
        ).withColumn("weight", weight)
        top_terms = store(
            top_n_per_group(term_weights, ["theme"], score_sort_order("weight"), places)
        )

    documents = with_document_keys(mixtures.toDF("row", "theme", "share"), corpus)
    return top_terms.select("theme", "place", "term", "weight"), documents.select(
        "doc_key", "theme", "share"
    )


def _entries(corpus: Corpus) -> DataFrame:
    """Return document-term matrix entries. Counts are log-scaled so a word repeated in one document doesn't become
    a topic, and down-weighted by document frequency so common words don't dominate every topic.
    """
    rarity_weight = F.pow(1 - col("df") / (corpus.size + 1), 4)
    term_entries = corpus.weights().select(
        "seq", corpus.term_id("term"), log2(col("term_count") + 1) * rarity_weight
    )
    return term_entries.union(
        corpus.documents.select("seq", lit(_TOTALS_COLUMN), lit(0.0))
    )


def _with_totals(
    block: Block, expected_counts: np.ndarray, log_likelihood: float
) -> np.ndarray:
    vectors = np.pad(expected_counts, [(0, 0), (0, 1)])
    vectors[block.column_ids == _TOTALS_COLUMN] = [
        *expected_counts.sum(axis=0),
        log_likelihood,
    ]
    return vectors


def _fit_topic_mixtures(block: Block, topics: np.ndarray) -> tuple[np.ndarray, Block]:
    """Return the documents' topic mixtures, and the block with each count divided by its probability under them."""
    mixtures = np.full((len(block.row_ids), topics.shape[1]), 1 / topics.shape[1])

    def compute_count_ratios() -> Block:
        # Accumulate one topic at a time to avoid allocating an array of shape (entries, topics).
        probabilities = np.zeros(len(block.values))
        for proportions, topic in zip(mixtures.T, np.ascontiguousarray(topics.T)):
            probabilities += proportions.repeat(block.sizes) * topic.take(block.columns)
        return replace(
            block, values=np.divide(block.values, probabilities, out=probabilities)
        )

    for _ in range(_MIXTURE_ITERATIONS):
        mixtures = mixtures * compute_count_ratios().times(topics) + _MIXTURE_SMOOTHING
        mixtures /= mixtures.sum(axis=1, keepdims=True)
    return mixtures, compute_count_ratios()
