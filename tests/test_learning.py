"""Tests for models against dense NumPy references, using sample data and a synthetic corpus with known subjects."""

import random
from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
import pytest
from termtide.learning.themes import fit_topic_model
from termtide.operators.corpus import Corpus
from termtide.plans import corpus as corpus_queries
from termtide.plans.common_sql import CURRENT_WEIGHTS
from tests import plain
from tests.support import make_lemma_log, add_sequence_numbers, collect_rows

SUBJECTS = "abcd"


def make_corpus(spark, documents):
    return Corpus(make_lemma_log(spark, add_sequence_numbers(*documents.items())))


@pytest.fixture(scope="module")
def documents(sql):
    return dict(
        sql(
            f"WITH {CURRENT_WEIGHTS} SELECT doc_key, lemmas FROM docs ORDER BY doc_key"
        ).fetchall()
    )


@pytest.fixture(scope="module")
def planted():
    """Generate synthetic documents whose key and most of whose terms are prefixed with their subject's letter."""
    rng = random.Random(0)
    synthetic_docs = {
        f"{subject}-{i}": [
            f"{rng.choice(subject * 3 + 'z')}{rng.randrange(40)}" for _ in range(25)
        ]
        for subject in SUBJECTS
        for i in range(60)
    }
    return synthetic_docs | {"a-twin": synthetic_docs["a-0"], "empty": []}


def assert_neighbour_recall(actual, documents, min_recall):
    keys, vectors = plain.compute_unit_vectors(documents)
    cosines = vectors @ vectors.T
    index_by_key = {key: i for i, key in enumerate(keys)}
    actual_cosines = defaultdict(list)
    np.fill_diagonal(cosines, 0)
    assert len({row[:2] for row in actual}) == len(actual)
    for key, neighbour_key, cosine, rank in sorted(actual, key=lambda row: row[3]):
        assert (
            cosine
            == pytest.approx(cosines[index_by_key[key], index_by_key[neighbour_key]])
            and cosine >= 0.3
        )
        actual_cosines[key].append(cosine)
        assert rank == len(actual_cosines[key]) <= 5 and cosine == min(
            actual_cosines[key]
        )
    expected_cosines = {
        key: [cosine for cosine in np.sort(row)[-5:] if cosine >= 0.3]
        for key, row in zip(keys, cosines)
    }
    hits = sum(
        cosine >= expected_cosines[key][0] - 1e-9
        for key in actual_cosines
        for cosine in actual_cosines[key]
    )
    assert hits >= min_recall * sum(map(len, expected_cosines.values())) > 0


def assert_top_singular_vectors(actual, documents):
    keys, vectors = plain.compute_unit_vectors(documents)
    expected_values = [
        value for value in np.linalg.svd(vectors, compute_uv=False)[:8] if value > 1e-9
    ]
    cells = {(key, dimension): values for key, dimension, *values in actual}
    assert len(cells) == len(actual) == len(keys) * len(expected_values)
    table = np.array(
        [
            [cells[key, dimension + 1] for dimension in range(len(expected_values))]
            for key in keys
        ]
    )
    coordinates = table[:, :, 0]
    singular_values = table[0, :, 1]
    assert singular_values == pytest.approx(expected_values, rel=0.02)
    assert (coordinates / singular_values).T @ (
        coordinates / singular_values
    ) == pytest.approx(np.eye(len(expected_values)), abs=0.01)
    residuals = np.linalg.norm(
        vectors @ (vectors.T @ coordinates) - singular_values**2 * coordinates, axis=0
    )
    assert (residuals <= 0.05 * singular_values**3).all()


def compute_cluster_purity(assignments):
    """Return the fraction of documents whose subject is the most common one in their cluster."""
    subject_counts = defaultdict(Counter)
    for key, cluster in assignments.items():
        subject_counts[cluster][key[0]] += 1
    return sum(max(counts.values()) for counts in subject_counts.values()) / len(
        assignments
    )


def test_term_rank_matches_reference_pagerank(spark, data_dir, documents):
    edges = [
        pair
        for lemmas in documents.values()
        for pair in zip(lemmas, lemmas[1:])
        if pair[0] != pair[1]
    ]
    terms, endpoints = np.unique(
        edges + [pair[::-1] for pair in edges], return_inverse=True
    )
    sources, targets = endpoints.reshape(-1, 2).T
    weighted_degrees = np.bincount(sources)
    expected_ranks = np.zeros(len(terms))
    for _ in range(200):
        expected_ranks = 0.15 / len(terms) + 0.85 * np.bincount(
            targets, (expected_ranks / weighted_degrees)[sources]
        )
    actual = sorted(collect_rows(corpus_queries.term_rank(spark, data_dir)))
    assert [row[:2] for row in actual] == list(zip(terms, weighted_degrees))
    assert [row[2] for row in actual] == pytest.approx(expected_ranks, rel=0.001)
    assert sum(row[2] for row in actual) == pytest.approx(1, abs=1e-9)


def test_topic_model_recovers_known_subjects(spark, planted):
    topic_terms_df, doc_topics_df = fit_topic_model(
        make_corpus(spark, planted), count=8, places=5
    )
    topic_distributions = defaultdict(dict)
    for key, topic, weight in collect_rows(doc_topics_df):
        topic_distributions[key][topic] = weight
    assert topic_distributions.pop("empty") == dict.fromkeys(range(8), 1 / 8)
    assert topic_distributions["a-twin"] == pytest.approx(topic_distributions["a-0"])
    dominant_topics = {
        key: max(weights, key=weights.get)
        for key, weights in topic_distributions.items()
    }
    assert compute_cluster_purity(dominant_topics) >= 0.9
    top_terms = {
        topic: term
        for topic, rank, term, _ in collect_rows(topic_terms_df)
        if rank == 1
    }
    assert sum(
        top_terms[topic][0] == key[0] for key, topic in dominant_topics.items()
    ) >= 0.9 * len(dominant_topics)
