"""Reference SQL for the final output of the streaming scorers and monitors, computed over the full log."""

from termtide.plans.common_sql import (
    CURRENT_WEIGHTS,
    LOADED_POINTERS,
    top_term_per_key_sql,
    lemmatize_ctes,
    scoring_ctes,
)

SCORES = f"WITH {scoring_ctes()} SELECT seq, doc_key, term, tf_idf FROM scores"

SCORES_WITHOUT_RESENDS = f"""
WITH versions AS (
    SELECT seq, doc_key, list_filter(lemmas, lambda lemma: lemma IS NOT NULL) AS lemmas FROM lemma_records),
changes AS (
    SELECT * FROM versions QUALIFY lemmas IS DISTINCT FROM lag(lemmas) OVER (PARTITION BY doc_key ORDER BY seq)),
{scoring_ctes("changes")}
SELECT seq, doc_key, term, tf_idf FROM scores"""

SCORES_AROUND_CUTOVER = f"""
WITH {scoring_ctes()},
last_day AS (SELECT seq FROM lemma_records QUALIFY sent_at::DATE = max(sent_at::DATE) OVER ())
SELECT seq, doc_key, term, tf_idf, seq >= (SELECT min(seq) FROM last_day) AS streamed FROM scores"""

POINTER_TOP_TERMS = f"""
WITH {LOADED_POINTERS}, {lemmatize_ctes("texts")}, {scoring_ctes("lemmatized")}
{top_term_per_key_sql("scores", "doc_key")}"""

DOCUMENT_COUNT = (
    "SELECT 0 AS count_key, count(lemmas) AS document_count FROM lemma_records"
)

LIVE_VOCABULARY = f"""
WITH {CURRENT_WEIGHTS} SELECT term, df, sum(term_count)::BIGINT AS occurrences, idf FROM weights GROUP BY ALL"""

RECENT_TOP_TERMS = f"""
WITH {scoring_ctes()},
dated AS (SELECT seq, doc_key, document_count, (max(sent_at) OVER (ORDER BY seq))::DATE AS stream_date FROM records),
held AS (SELECT seq, stream_date, term, tf, df FROM scores JOIN dated USING (seq)),
records_until AS (SELECT stream_date, max(document_count) AS expired FROM dated GROUP BY ALL),
holders_until AS (SELECT term, stream_date, max(df) AS expired FROM held GROUP BY ALL),
horizons AS (
    SELECT seq, doc_key, d.stream_date, document_count - coalesce(expired, 0) AS document_count
    FROM dated d ASOF LEFT JOIN records_until u ON d.stream_date - 7 >= u.stream_date),
recent_df AS (
    SELECT seq, h.term, tf, df - coalesce(expired, 0) AS df
    FROM held h ASOF LEFT JOIN holders_until u ON h.term = u.term AND h.stream_date - 7 >= u.stream_date),
recent AS (SELECT *, tf * ln(document_count / df) AS tf_idf FROM horizons JOIN recent_df USING (seq))
{top_term_per_key_sql("recent", "seq, doc_key, stream_date, document_count")}"""

HOURLY_INTAKE = """
WITH timed AS (
    SELECT *, max(sent_at) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS clock
    FROM lemma_records)
SELECT topic, sent_at::DATE AS sent_date, hour(sent_at)::INTEGER AS sent_hour, count(*) AS messages,
       count(*) FILTER (lemmas IS NULL) AS deletions,
       count(*) FILTER (list_count(lemmas) = 0) AS empty_lists,
       coalesce(sum(list_count(lemmas)), 0)::BIGINT AS lemma_count,
       count(*) FILTER (sent_at < clock - INTERVAL 10 MINUTE) AS late
FROM timed GROUP BY ALL"""

DAILY_LEADERBOARDS = f"""
WITH {scoring_ctes()},
totals AS (SELECT sent_at::DATE AS sent_date, term, sum(tf_idf) AS total, count(*) AS records FROM scores GROUP BY ALL)
SELECT sent_date, row_number() OVER (PARTITION BY sent_date ORDER BY round(total, 6) DESC, term DESC) AS place,
       term, total, records
FROM totals QUALIFY place <= 20"""

FIRST_MATCHES = f"""
WITH {scoring_ctes()},
sought AS (
    SELECT search_id, len(list_distinct(terms)) AS wanted, unnest(list_distinct(terms)) AS term FROM saved_searches),
matches AS (
    SELECT search_id, doc_key, seq, sum(tf_idf) AS score FROM scores JOIN sought USING (term)
    GROUP BY search_id, wanted, doc_key, seq HAVING count(*) = wanted)
SELECT * FROM matches QUALIFY seq = min(seq) OVER (PARTITION BY search_id, doc_key)"""
