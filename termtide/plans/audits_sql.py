"""SQL equivalents of the audit queries."""

from termtide.plans.common_sql import LOADED_POINTERS, TEXT_FILES, lemmatize_ctes

POINTER_STATUSES = """
SELECT seq, doc_key,
       nullif(regexp_extract(uri, '(?s)^s3://([^/]+)/(.+)$', 1), '') AS bucket,
       nullif(regexp_extract(uri, '(?s)^s3://([^/]+)/(.+)$', 2), '') AS object_key,
       CASE WHEN uri IS NULL THEN 'null' WHEN body IS NOT NULL THEN 'ok'
            WHEN bucket IS NOT NULL THEN 'missing' ELSE 'malformed' END AS status,
       octet_length(body) AS size_bytes, deliveries, row_number() OVER (PARTITION BY doc_key ORDER BY seq) AS send_no
FROM (SELECT *, count(*) AS deliveries FROM pointer_records GROUP BY ALL)
LEFT JOIN stored_objects ON object_uri = uri"""

FOLDER_STORE_DIFF = f"""
WITH {TEXT_FILES},
stored AS (
    SELECT object_uri AS uri, body FROM stored_objects WHERE starts_with(object_uri, 's3://corpus.example/input_data/'))
SELECT uri,
       CASE WHEN s.body IS NULL THEN 'new' WHEN f.body IS NULL THEN 'stored_only'
            WHEN f.body = s.body THEN 'same' ELSE 'changed' END AS status,
       octet_length(f.body) AS file_bytes, octet_length(s.body) AS stored_bytes
FROM text_files f FULL JOIN stored s USING (uri)"""

UNUSED_PAYLOADS = """
WITH named AS (
    SELECT encode(uri) AS name FROM pointer_records
    UNION SELECT encode(payload_uri) FROM text_records
    UNION SELECT payload[2:] FROM wire_messages WHERE starts_with(hex(payload), '01'))
SELECT object_uri, split_part(object_uri, '/', 4) AS stage, octet_length(body) AS size_bytes,
       modified_at::DATE AS modified_date
FROM stored_objects ANTI JOIN named ON name = encode(object_uri)
WHERE starts_with(object_uri, 's3://payloads.example/')"""

POINTER_OUTCOME_COUNTS = f"""
WITH {LOADED_POINTERS}, {lemmatize_ctes("texts")}
SELECT topic, sent_at::DATE AS sent_date, sum(deliveries)::BIGINT AS deliveries, count(*) AS pointers,
       count(*) FILTER (content IS NULL) AS unreadable,
       count(*) FILTER (content IS NOT NULL AND lemmas IS NULL) AS dead_letters,
       count(*) FILTER (len(lemmas) = 0) AS empty_lists,
       count(*) FILTER (len(lemmas) > 0) AS scored,
       coalesce(sum(len(list_distinct(lemmas))), 0)::BIGINT AS score_rows
FROM lemmatized GROUP BY ALL"""
