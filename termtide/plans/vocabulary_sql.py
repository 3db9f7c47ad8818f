"""Reference SQL for the exact vocabulary queries."""

from termtide.plans.common_sql import scoring_ctes

_DAYS = f"""{scoring_ctes()},
days AS (SELECT sent_at::DATE AS sent_date, count(*) AS day_records FROM records GROUP BY ALL),
day_terms AS (SELECT term, sent_at::DATE AS sent_date, count(*) AS day_df FROM scores GROUP BY ALL)"""
_PREVIOUS_WEEK_WINDOW = "ORDER BY sent_date RANGE BETWEEN INTERVAL 7 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING"

DICTIONARY = f"""
WITH {scoring_ctes()}
SELECT term, sum(term_count)::BIGINT AS occurrences, count(*) AS df, count(DISTINCT doc_key) AS key_count,
       min(seq) AS first_seq, ln((SELECT count(*) FROM records) / count(*)) AS idf,
       ln((SELECT count(DISTINCT doc_key) FROM records) / count(DISTINCT doc_key)) AS key_idf
FROM scores GROUP BY term"""

DAILY_IDF = f"""
WITH {_DAYS},
sizes AS (SELECT sent_date, (sum(day_records) OVER (ORDER BY sent_date))::BIGINT AS document_count FROM days)
SELECT term, sent_date, day_df, (sum(day_df) OVER history)::BIGINT AS df, document_count,
       ln(document_count / sum(day_df) OVER history) AS idf, lead(sent_date) OVER history AS next_date
FROM day_terms JOIN sizes USING (sent_date) WINDOW history AS (PARTITION BY term ORDER BY sent_date)"""

TRENDING_TERMS = f"""
WITH {_DAYS},
weeks AS (SELECT *, sum(day_records) OVER ({_PREVIOUS_WEEK_WINDOW}) AS week_records FROM days),
week_terms AS (
    SELECT *, coalesce(sum(day_df) OVER (PARTITION BY term {_PREVIOUS_WEEK_WINDOW}), 0)::BIGINT AS week_df FROM day_terms),
lifted AS (
    SELECT *, (day_df / day_records) / ((week_df + 1) / (week_records + 1)) AS lift
    FROM week_terms JOIN weeks USING (sent_date) WHERE day_df >= 3 AND week_records > 0)
SELECT sent_date, row_number() OVER (PARTITION BY sent_date ORDER BY round(lift, 9) DESC, term DESC) AS place,
       term, day_df, week_df, lift
FROM lifted QUALIFY place <= 10"""
