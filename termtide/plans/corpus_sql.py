"""Reference SQL for the queries on the current corpus."""

from termtide.plans.common_sql import (
    SCORE_SORT_ORDER,
    CURRENT_WEIGHTS,
    top_term_per_key_sql,
    scoring_ctes,
)

_KEYWORD_PAIRS = f"""{CURRENT_WEIGHTS},
keywords AS (
    SELECT doc_key, term FROM weights WHERE tf_idf > 0
    QUALIFY row_number() OVER (PARTITION BY doc_key ORDER BY {SCORE_SORT_ORDER}) <= 5),
keyword_pairs AS (
    SELECT doc_key, a.term AS term_a, b.term AS term_b FROM keywords a JOIN keywords b USING (doc_key)
    WHERE a.term < b.term)"""

WEIGHTS = f"WITH {CURRENT_WEIGHTS} SELECT doc_key, term, tf, df, tf_idf FROM weights"

PUBLISHED_VS_CURRENT_TOP_TERMS = f"""
WITH {CURRENT_WEIGHTS}, {scoring_ctes()}
SELECT doc_key, p.term AS published_term, p.tf_idf AS published_score, c.term AS current_term,
       c.tf_idf AS current_score, list_contains(lemmas, p.term) AS still_present
FROM ({top_term_per_key_sql("scores", "doc_key")}) p
JOIN ({top_term_per_key_sql("weights", "doc_key")}) c USING (doc_key) JOIN docs USING (doc_key)"""

SUBJECT_TERMS = f"""
WITH {CURRENT_WEIGHTS},
members AS (
    SELECT doc_key, subject, count(*) OVER (PARTITION BY subject) AS documents
    FROM (SELECT DISTINCT * FROM subject_labels WHERE subject IS NOT NULL) JOIN docs USING (doc_key)),
means AS (
    SELECT subject, term, documents, sum(tf_idf) / documents AS mean_weight
    FROM members JOIN weights USING (doc_key) GROUP BY subject, term, documents)
SELECT subject, row_number() OVER (PARTITION BY subject ORDER BY round(mean_weight, 9) DESC, term DESC) AS place,
       term, mean_weight, documents
FROM means QUALIFY place <= 20"""

FREQUENT_PAIRS = f"""
WITH {CURRENT_WEIGHTS},
pairs AS (
    SELECT a.term AS first_term, b.term AS second_term, count(*) AS pair_count, count(DISTINCT a.doc_key) AS documents
    FROM places a JOIN places b ON a.doc_key = b.doc_key AND a.position + 1 = b.position GROUP BY ALL)
SELECT *, ln(pair_count * sum(pair_count) OVER () / sum(pair_count) OVER (PARTITION BY first_term)
             / sum(pair_count) OVER (PARTITION BY second_term)) AS pmi
FROM pairs QUALIFY pair_count >= 5"""

KEYWORD_COOCCURRENCES = f"""
WITH {_KEYWORD_PAIRS}, tagged AS (SELECT term, count(*) AS documents FROM keywords GROUP BY term)
SELECT term_a, term_b, shared, shared / (a.documents + b.documents - shared) AS overlap
FROM (SELECT term_a, term_b, count(*) AS shared FROM keyword_pairs GROUP BY ALL HAVING shared >= 2)
JOIN tagged a ON a.term = term_a JOIN tagged b ON b.term = term_b"""

KEYWORD_CLUSTERS = f"""
WITH RECURSIVE {_KEYWORD_PAIRS},
links AS MATERIALIZED (
    SELECT DISTINCT a.doc_key, b.doc_key AS other_key FROM keyword_pairs a JOIN keyword_pairs b USING (term_a, term_b)),
reached(doc_key, origin) AS (
    SELECT doc_key, doc_key FROM docs
    UNION SELECT other_key, origin FROM reached JOIN links USING (doc_key) WHERE origin < other_key)
SELECT doc_key, min(origin) AS group_key, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reached GROUP BY doc_key"""

POSTINGS = f"""
WITH {CURRENT_WEIGHTS},
placed AS (SELECT doc_key, term, string_agg(position, ',' ORDER BY position) AS positions FROM places GROUP BY ALL)
SELECT term, doc_key, row_number() OVER (PARTITION BY term ORDER BY doc_key) AS posting_no, df, positions,
       tf_idf AS weight
FROM weights JOIN placed USING (doc_key, term)"""

RANKED_HITS = f"""
WITH {CURRENT_WEIGHTS},
hits AS (
    SELECT search_id, doc_key, count(*) AS matched, sum(tf_idf) AS score
    FROM (SELECT search_id, unnest(list_distinct(terms)) AS term FROM saved_searches) JOIN weights USING (term)
    GROUP BY ALL)
SELECT search_id, row_number() OVER (PARTITION BY search_id ORDER BY round(score, 9) DESC, doc_key) AS place,
       doc_key, matched, score
FROM hits QUALIFY place <= 10"""

PHRASE_HITS = f"""
WITH {CURRENT_WEIGHTS},
phrases AS (SELECT search_id, list_filter(terms, lambda term: term IS NOT NULL) AS phrase FROM saved_searches)
SELECT search_id, doc_key, count(*) AS hits, min(position) AS first_position
FROM phrases JOIN places ON term = phrase[1] JOIN docs USING (doc_key)
WHERE lemmas[position:position + len(phrase) - 1] = phrase GROUP BY ALL"""
