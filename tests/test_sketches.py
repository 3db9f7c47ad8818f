"""Tests that sketch estimates stay within their error bounds relative to exact results."""

import math

from termtide.operators import sketches
from termtide.plans import streams, vocabulary
from termtide.plans.common_sql import scoring_ctes
from tests.support import make_df, collect_rows


def test_vocabulary_growth(spark, data_dir, sql):
    records = sql(
        "SELECT sent_at::DATE, lemmas FROM lemma_records WHERE lemmas IS NOT NULL"
    ).fetchall()
    estimates = sorted(
        collect_rows(vocabulary.approx_vocabulary_growth(spark, data_dir))
    )
    assert [day for day, *_ in estimates] == sorted({day for day, _ in records})
    seen_terms = set()
    for day, record_count, daily_estimate, cumulative_estimate in estimates:
        lemma_lists = [lemmas for sent_date, lemmas in records if sent_date == day]
        terms = set().union(*lemma_lists) - {None}
        seen_terms |= terms
        assert record_count == len(lemma_lists)
        assert abs(daily_estimate - len(terms)) <= max(
            0.05 * len(terms), 2 if terms else 0
        )
        assert abs(cumulative_estimate - len(seen_terms)) <= max(
            0.05 * len(seen_terms), 2
        )


def test_frequent_terms(spark, data_dir, sql):
    counts = dict(
        sql(
            f"WITH {scoring_ctes()} SELECT term, sum(term_count) FROM frequencies GROUP BY term"
        ).fetchall()
    )
    total = sum(counts.values())
    estimates = collect_rows(vocabulary.approx_frequent_terms(spark, data_dir))
    assert {term for term, *_ in estimates} >= {
        term for term, count in counts.items() if count >= 0.001 * total
    }
    for term, estimate, reported_total in estimates:
        assert reported_total == total
        assert counts[term] >= 0.0005 * total >= abs(estimate - counts[term])


def test_frequent_terms_when_cardinality_exceeds_sketch_capacity(spark):
    log_df = spark.range(400_000).selectExpr(
        "array(IF(id % 20 = 0, 'common', string(id))) AS lemmas"
    )
    ((term, estimate, total),) = collect_rows(
        sketches.estimate_frequent_terms(log_df, share=0.04)
    )
    assert (term, total) == ("common", 400_000)
    assert abs(estimate - 20_000) <= 0.01 * total


def test_score_quantiles(spark, data_dir, sql):
    sorted_scores_sql = f"WITH {scoring_ctes()} SELECT topic, list(tf_idf ORDER BY tf_idf) FROM scores GROUP BY topic"
    scores_by_topic = dict(sql(sorted_scores_sql).fetchall())
    estimates = collect_rows(vocabulary.approx_score_quantiles(spark, data_dir))
    assert len(estimates) == 5 * len(scores_by_topic)
    for topic, percentile, count, estimate in estimates:
        low, high = (
            scores_by_topic[topic][
                math.ceil(count * (percentile + tolerance) / 100) - 1
            ]
            for tolerance in (-0.1, 0.1)
        )
        assert count == len(scores_by_topic[topic])
        assert low - 1e-12 <= estimate <= high + 1e-12


def test_score_quantiles_when_input_exceeds_sketch_capacity(spark):
    scores_df = spark.range(1_000_000, numPartitions=70).selectExpr(
        "'hot' AS topic", "double(id) AS tf_idf"
    )
    estimates = collect_rows(
        sketches.estimate_score_quantiles(scores_df, "topic", [25, 50, 99])
    )
    assert [row[:3] for row in estimates] == [
        ("hot", percentile, 1_000_000) for percentile in (25, 50, 99)
    ]
    assert all(
        abs(estimate - 10_000 * percentile) <= 1_000
        for _, percentile, _, estimate in estimates
    )


def test_document_frequency_sketch(spark, data_dir, sql):
    exact_counts = dict(
        sql(
            f"WITH {scoring_ctes()} SELECT term, count(*) FROM frequencies GROUP BY term"
        ).fetchall()
    )
    ((record_count,),) = sql("SELECT count(lemmas) FROM lemma_records").fetchall()
    estimates = collect_rows(streams.approx_document_frequency_stream(spark, data_dir))
    assert sorted(term for term, *_ in estimates) == sorted(exact_counts)
    for term, document_count, doc_freq, idf in estimates:
        assert exact_counts[term] <= doc_freq <= document_count == record_count
        assert math.isclose(idf, math.log(record_count / doc_freq))
    tolerance = math.ceil(sum(exact_counts.values()) / 100_000)
    assert sum(
        doc_freq - exact_counts[term] <= tolerance for term, _, doc_freq, _ in estimates
    ) >= 0.99 * len(exact_counts)


def test_saturated_count_min_sketch_does_not_grow_or_underestimate(spark, monkeypatch):
    monkeypatch.setattr(sketches, "COUNT_MIN_WIDTH", 16)
    records_df = spark.range(500).selectExpr("array('common', string(id)) AS lemmas")
    sketch_df = sketches.add_to_count_min(
        make_df(spark, [], "cell int, df bigint"), records_df
    )
    assert sketch_df.count() == 16 * sketches.COUNT_MIN_DEPTH
    estimates_df = sketches.estimate_from_count_min(
        sketch_df, 500, make_df(spark, [("common",), ("7",)], "term string")
    )
    estimates_by_term = dict(collect_rows(estimates_df, "term", "df_estimate"))
    assert estimates_by_term["common"] == 500 and 1 <= estimates_by_term["7"] < 100
