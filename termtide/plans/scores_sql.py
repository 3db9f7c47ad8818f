"""Reference SQL for the queries on arrival scores."""

from termtide.plans.common_sql import (
    SCORE_SORT_ORDER,
    RESOLVED_TEXTS,
    top_term_per_key_sql,
    lemmatize_ctes,
    scoring_ctes,
)

DOCUMENT_TOP_TERMS = f"""
WITH texts AS (SELECT doc_id, doc_id AS seq, text AS content FROM documents),
{lemmatize_ctes("texts")}, {scoring_ctes("lemmatized")}
{top_term_per_key_sql("scores", "doc_id")}"""

RECORD_SIZES = f"""
WITH {scoring_ctes()}
SELECT seq, doc_key, document_count, coalesce(sum(term_count), 0)::BIGINT AS lemma_count,
       count(term) AS distinct_terms, coalesce(max(term_count), 0) AS max_count
FROM records LEFT JOIN frequencies USING (seq) GROUP BY ALL"""

TERM_FREQUENCIES = f"WITH {scoring_ctes()} SELECT term, seq, doc_key, term_count, tf, document_count FROM scores"

ARRIVAL_SCORES = f"WITH {scoring_ctes()} SELECT seq, doc_key, term, tf, document_count, df, idf, tf_idf FROM scores"

_REPAIRED = """
counted AS (SELECT *, row_number() OVER (PARTITION BY lane, term ORDER BY seq) AS df FROM term_frequency_records),
stamps AS (
    SELECT *, max(greatest(document_count, df)) OVER (PARTITION BY lane ORDER BY seq) AS effective_count
    FROM counted)"""

REPAIRED_SCORES = f"""
WITH {_REPAIRED} SELECT seq, doc_key, term, df, effective_count, tf * ln(effective_count / df) AS tf_idf FROM stamps"""

STAMP_REPAIRS = f"""
WITH {_REPAIRED}
SELECT lane, sent_at::DATE AS sent_date, count(*) AS frequencies,
       count(*) FILTER (effective_count > document_count) AS repaired,
       count(*) FILTER (document_count < df) AS negative_idfs_avoided,
       max(effective_count - document_count) AS max_shortfall,
       avg(effective_count - document_count) AS mean_shortfall
FROM stamps GROUP BY ALL"""

KEY_TOP_TERMS = f"WITH {scoring_ctes()} {top_term_per_key_sql('scores', 'doc_key')}"

TOP_TERM_UPDATES = f"""
WITH {scoring_ctes()},
bests AS (
    SELECT *, dense_rank() OVER (ORDER BY round(tf_idf, 9), term) AS height
    FROM ({top_term_per_key_sql("scores", "seq, doc_key")})),
updates AS (
    SELECT * FROM bests QUALIFY height > coalesce(max(height) OVER (
        PARTITION BY doc_key ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0))
SELECT seq, doc_key, term, tf_idf, lag(term) OVER (PARTITION BY doc_key ORDER BY seq) AS previous_term FROM updates"""

RECORD_KEYWORDS = f"""
WITH {scoring_ctes()}
SELECT seq, doc_key, row_number() OVER (PARTITION BY seq ORDER BY {SCORE_SORT_ORDER}) AS place, term, tf_idf
FROM scores QUALIFY place <= 10"""

FINAL_COUNTS = f"""
WITH {scoring_ctes()}
SELECT term, count(*) AS df, max(seq) AS last_seq, arg_max(tf_idf, seq) AS last_tf_idf,
       (SELECT count(*) FROM records) AS document_count
FROM scores GROUP BY term"""

NEXT_ARRIVAL_SCORES = f"""
WITH {RESOLVED_TEXTS}, {lemmatize_ctes("texts")}, {scoring_ctes("lemmatized")},
corpus AS (
    SELECT term, count(*) AS holders
    FROM (SELECT unnest(list_distinct(lemmas)) AS term FROM lemma_records) GROUP BY term)
SELECT seq, doc_key, term, coalesce(holders, 0) AS df,
       tf * ln(((SELECT count(lemmas) FROM lemma_records) + 1) / (coalesce(holders, 0) + 1)) AS tf_idf
FROM frequencies JOIN records USING (seq) LEFT JOIN corpus USING (term)"""

SCORES_WITH_LATE_ARRIVALS = f"""
WITH {RESOLVED_TEXTS}, {lemmatize_ctes("texts")},
arrivals AS (
    SELECT row_number() OVER (ORDER BY length(content) > 8192, t.seq) AS seq, t.seq AS sent_as, doc_key, lemmas,
           length(content) > 8192 AS recovered
    FROM lemmatized t),
{scoring_ctes("arrivals")}
SELECT sent_as AS seq, doc_key, term, recovered, document_count, tf_idf FROM scores"""
