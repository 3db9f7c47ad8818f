"""Tests for the line quality rules and weak-label classifier, using hand-checked examples and held-out labels."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col

from termtide.llm import queries, queries_sql
from termtide.llm.quality_classifier import (
    fit_quality_model,
    filter_by_quality,
    score_quality,
)
from termtide.llm.quality_rules import QualityRules, clean_documents, evaluate_documents
from termtide.llm.weak_labels import ABSTAIN, BAD, GOOD, estimate_label_model
from tests.llm.samples import (
    assert_conflicting_columns_preserved,
    documents,
    make_prose,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, make_df, get_executed_plan, collect_rows

METRIC_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)

# Synthetic web page lines.
LINE_REJECTION_REASONS = {
    "The river rose overnight, and the bridge was closed.": None,
    'She said, "That is enough."': None,
    "The ferry runs again from Monday morning. [3]": None,
    "You will need the following:": None,
    "今天天气很好。": None,
    "It costs $5 at most, which is 20% less than before.": None,
    " \t": None,
    "Home | News | Sport | Contact us.": "navigation",
    "© 2024 Example Press. All rights reserved.": "boilerplate",
    "This site uses cookies.": "boilerplate",
    "Latest stories from our region": "punctuation",
    "Dr. Example and the case of the missing full stop": "punctuation",
    "BUY!! NOW!! CHEAP!!": "punctuation",
    "win### big$$$ today.": "punctuation",
}


def test_line_rules_return_expected_rejection_reasons(spark):
    lines_df = make_df(
        spark, [(line,) for line in LINE_REJECTION_REASONS], "line string"
    )
    assert (
        dict(
            collect_rows(
                lines_df.select("line", QualityRules().line_fault(col("line")))
            )
        )
        == LINE_REJECTION_REASONS
    )


def test_metrics_match_reference_sql_without_python_udfs_or_shuffle(
    spark, corpus_dir, corpus_sql
):
    result_df = queries.rule_verdicts(spark, corpus_dir)
    rows = collect_rows(result_df, *METRIC_COLUMNS, "kept")
    assert_same_rows([row[:-1] for row in rows], corpus_sql(queries_sql.TEXT_MEASURES))
    assert not any(
        operator in get_executed_plan(result_df)
        for operator in ("Exchange", "Python", "Arrow")
    )

    labels = dict(corpus_sql("SELECT doc_id, quality FROM labels"))
    assert not any(base_failed and kept for *_, base_failed, kept in rows)
    assert (
        np.mean(
            [
                row[-1] == labels[row[0]]
                for row in rows
                if row[0] in labels and not row[-2]
            ]
        )
        > 0.99
    )


def test_repeated_word_count_handles_overlapping_ngrams(spark):
    rng = random.Random(0)
    token_lists = [
        rng.choices("ab", k=length) for length in range(40) for _ in range(4)
    ] + [["a"] * 8, ["a"] * 9]

    def count_words_in_repeated_ngrams(tokens: list[str]) -> int:
        ngrams = [tuple(tokens[start : start + 8]) for start in range(len(tokens) - 7)]
        counts = Counter(ngrams)
        return len(
            {
                start + offset
                for start, ngram in enumerate(ngrams)
                if counts[ngram] > 1
                for offset in range(8)
            }
        )

    evaluated_df = evaluate_documents(
        documents(spark, enumerate(map(" ".join, token_lists)))
    )
    assert dict(collect_rows(evaluated_df, "doc_id", "n_repeat_words")) == dict(
        enumerate(map(count_words_in_repeated_ngrams, token_lists))
    )


def test_cleaning_keeps_document_unless_too_much_text_is_removed(spark):
    article = make_prose(3, 1)
    long_text = make_prose(3000, 2)
    menus = "\n".join(f"Home {n} | Shop {n} | Help {n}" for n in range(30))
    cases = [
        (1, None, "too_short"),
        (2, "", "too_short"),
        (3, f"Home | News\n{article}\nAll rights reserved.", None),
        (4, f"{menus}\n{article}", "lost_text"),
        (5, f"{article}\n{article}", "repetitive"),
        (6, long_text, None),
        (None, article, None),
        (None, article, None),
    ]
    input_df = with_conflicting_columns(
        documents(spark, [case[:2] for case in cases]), "Kept"
    )
    evaluated_df = evaluate_documents(input_df)
    cleaned_df = clean_documents(input_df)
    assert_same_rows(
        collect_rows(evaluated_df, "doc_id", "reason", "kept"),
        [(i, reason, reason is None) for i, _, reason in cases],
    )
    assert_same_rows(
        collect_rows(cleaned_df, "doc_id", "text"),
        [(3, article), (6, long_text), (None, article), (None, article)],
    )
    assert cleaned_df.columns == input_df.columns
    assert_conflicting_columns_preserved(evaluated_df)
    assert evaluate_documents(documents(spark, [])).count() == 0


def test_expectation_maximisation_recovers_accuracies():
    rng = np.random.default_rng(0)
    accuracy_on_good = np.array([0.99, 0.98, 0.995, 0.975])
    accuracy_on_bad = np.array([0.9, 0.6, 0.4, 0.8])
    is_good = rng.random((200_000, 1)) < 0.7
    is_correct = rng.random((200_000, 4)) < np.where(
        is_good, accuracy_on_good, accuracy_on_bad
    )
    votes = np.where(
        rng.random(is_correct.shape) < 0.2,
        ABSTAIN,
        np.where(is_correct == is_good, GOOD, BAD),
    )
    model = estimate_label_model(*np.unique(votes, axis=0, return_counts=True))
    assert model.good_share == pytest.approx(0.7, abs=0.01)
    assert model.accuracy_on_good == pytest.approx(accuracy_on_good, abs=0.01)
    assert model.accuracy_on_bad == pytest.approx(accuracy_on_bad, abs=0.02)


@pytest.fixture(scope="module")
def model(spark, corpus_dir):
    """Train a quality model on a sample of the unlabelled documents."""
    labels_df = spark.read.parquet(f"{corpus_dir}/labels.parquet")
    unlabelled_df = spark.read.parquet(f"{corpus_dir}/documents.parquet").join(
        labels_df, "doc_id", "left_anti"
    )
    return fit_quality_model(unlabelled_df, training_rows=500)


def test_classifier_is_accurate_on_held_out_documents(spark, corpus_sql, model):
    held_out_rows = corpus_sql(
        "SELECT quality::BIGINT, text FROM labels JOIN documents USING (doc_id)"
    )
    scored_df = score_quality(
        make_df(spark, held_out_rows, "label bigint, text string"), model
    )
    confusion_matrix = Counter(collect_rows(scored_df, "label", "kept"))
    assert confusion_matrix[1, True] >= 0.99 * (
        confusion_matrix[1, True] + confusion_matrix[1, False]
    )
    assert confusion_matrix[0, False] >= 0.9 * (
        confusion_matrix[0, True] + confusion_matrix[0, False]
    )


def test_classifier_handles_edge_cases(spark, model):
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, make_prose(3000, 1)),
        (None, "spam " * 50),
        (None, "spam " * 50),
    ]
    scored_df = score_quality(
        with_conflicting_columns(documents(spark, rows), "quality"), model
    )
    assert_same_rows(
        collect_rows(scored_df, "doc_id", "kept"),
        [(doc_id, doc_id == 4) for doc_id, _ in rows],
    )
    assert collect_rows(scored_df.filter("doc_id < 4"), "quality") == [(0.0,)] * 3
    assert_conflicting_columns_preserved(scored_df)


@pytest.mark.parametrize("junk", [0, 2, 400])
def test_filter_keeps_clean_documents_regardless_of_junk_ratio(spark, junk):
    clean_rows = [(seed, make_prose(1 + seed % 9, seed)) for seed in range(200)] + [
        (200, "Short and sweet.")
    ]
    junk_rows = [
        (-1 - seed, make_prose(3, seed).upper().replace(" ", "!! "))
        for seed in range(junk)
    ]
    corpus_df = documents(spark, clean_rows + junk_rows)
    assert_same_rows(
        collect_rows(filter_by_quality(corpus_df, fit_quality_model(corpus_df))),
        clean_rows,
    )
