"""Reference SQL for the queries on tokens and lemmas."""

from termtide.plans.common_sql import RESOLVED_TEXTS, array_join_sql, lemmatize_ctes

_RECORDS = f"{RESOLVED_TEXTS}, {lemmatize_ctes('texts')}"
_DOCUMENTS = f"texts AS (SELECT doc_id AS seq, text AS content, lang, source FROM documents), {lemmatize_ctes('texts')}"

DOCUMENT_LEMMAS = f"""
WITH {_DOCUMENTS}
SELECT seq AS doc_id, {array_join_sql("d.lemmas")} AS lemmas, len(d.lemmas) AS lemma_count
FROM lemmatized d WHERE d.lemmas IS NOT NULL"""

RECORD_OUTCOMES = f"""
WITH {_RECORDS}
SELECT seq, doc_key, {array_join_sql("r.lemmas")} AS lemmas,
       if(r.lemmas IS NULL, 'Could not process text', NULL) AS description
FROM lemmatized r"""

REPLAYED_DEAD_LETTERS = f"""
WITH {_RECORDS}
SELECT seq, doc_key, lemmas IS NOT NULL AS recovered, {array_join_sql("lemmas")} AS lemmas
FROM lemmatized WHERE content IS NULL OR length(content) > 8192"""

ANNOTATED_TOKENS = (
    f"WITH {_RECORDS} SELECT seq, token_no, token, is_alpha, is_stop, lemma FROM tokens"
)

TOKEN_COUNTS = f"""
WITH {_DOCUMENTS}
SELECT lang, source, count(DISTINCT seq) AS documents,
       count(DISTINCT seq) FILTER (failed) AS dead_letters,
       count(token) AS tokens,
       count(*) FILTER (NOT is_alpha) AS non_alphabetic,
       count(*) FILTER (is_alpha AND is_stop) AS stopped,
       count(lemma) AS kept,
       count(*) FILTER (lemma <> word) AS replaced
FROM (SELECT seq, lang, source, lemmas IS NULL AS failed FROM lemmatized) LEFT JOIN tokens USING (seq)
GROUP BY lang, source"""

UNKNOWN_WORDS = f"""
WITH {_RECORDS}
SELECT word, count(DISTINCT doc_key) AS key_count, count(*) AS occurrences, min(seq) AS first_seq
FROM tokens JOIN texts USING (seq)
WHERE is_alpha AND NOT is_stop
  AND word NOT IN (SELECT word_form FROM lemma_lexicon UNION SELECT x.lemma FROM lemma_lexicon x)
GROUP BY word HAVING key_count >= 3"""

COMMON_LEMMAS = f"""
WITH {_DOCUMENTS},
sized AS (
    SELECT lang, list_distinct(lemmas) AS terms, count(*) OVER (PARTITION BY lang) AS document_count
    FROM lemmatized WHERE lemmas IS NOT NULL)
SELECT lang, term, count(*) AS df, document_count, ln(document_count / count(*)) AS idf
FROM (SELECT lang, document_count, unnest(terms) AS term FROM sized)
GROUP BY lang, term, document_count HAVING count(*) * 10 >= document_count * 3"""
