"""Reference SQL for the queries on the source folder."""

from termtide.plans.common_sql import (
    TEXT_FILES,
    top_term_per_key_sql,
    decode_utf8_sql,
    array_join_sql,
    lemmatize_ctes,
    scoring_ctes,
)

_INGESTED = f"""{TEXT_FILES},
ingested AS (
    SELECT file_path, uri, o.body IS NULL AS uploaded, coalesce(o.body, f.body) AS body
    FROM text_files f LEFT JOIN stored_objects o ON object_uri = uri)"""

FILE_CONTENTS = f"""
WITH {TEXT_FILES} SELECT file_path, octet_length(body) AS size_bytes, {decode_utf8_sql("body")} AS content FROM text_files"""

INGESTED_OBJECTS = f"""
WITH {_INGESTED}
SELECT uri AS doc_key, uri, uploaded, octet_length(body) AS stored_bytes, sha256(body) AS stored_sha256
FROM ingested"""

SHORTENED_OBJECTS = f"""
WITH {_INGESTED}, texts AS (SELECT *, {decode_utf8_sql("body")} AS text FROM ingested)
SELECT uri, uploaded, if(uploaded, substring(text, 1, 200), text) AS content,
       if(uploaded, strlen(content), octet_length(body)) AS stored_bytes
FROM texts"""

FILE_TOP_TERMS = f"""
WITH {_INGESTED},
texts AS (
    SELECT row_number() OVER (ORDER BY file_path) AS seq, uri AS doc_key, {decode_utf8_sql("body")} AS content FROM ingested),
{lemmatize_ctes("texts")}, {scoring_ctes("lemmatized")}
{top_term_per_key_sql("scores", "doc_key")}"""

FILE_LEMMAS = f"""
WITH {TEXT_FILES}, texts AS (SELECT file_path AS seq, {decode_utf8_sql("body")} AS content FROM text_files),
{lemmatize_ctes("texts")}
SELECT seq AS file_path, lemmas IS NULL AS dead_letter, {array_join_sql("lemmas")} AS lemmas FROM lemmatized"""

NESTED_OBJECTS = r"""
WITH matched AS (
    SELECT file_path, body, (4 - len(string_split(file_path, '/')))::INTEGER AS run_no,
           's3://corpus.example/input_data/' || string_split(file_path, '/')[-1] AS uri
    FROM source_files WHERE regexp_full_match(file_path, '([^./][^/]*/){0,2}[^./][^/]*\.txt')),
ingested AS (
    SELECT file_path, run_no, uri, o.body IS NULL AND row_number() OVER claims = 1 AS uploaded,
           coalesce(o.body, first_value(f.body) OVER claims) AS body
    FROM matched f LEFT JOIN stored_objects o ON object_uri = uri
    WINDOW claims AS (PARTITION BY uri ORDER BY run_no, file_path DESC))
SELECT file_path, run_no, uri, uploaded, octet_length(body) AS stored_bytes, sha256(body) AS stored_sha256
FROM ingested"""
