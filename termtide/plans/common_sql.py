"""Shared expressions and common table expressions (CTEs) for the SQL equivalents of the queries."""

from termtide.functions.text import TOKEN_PATTERN

# Patterns over hex-encoded bytes that match well-formed UTF-8 sequences and their longest valid prefixes.
_CONTINUATION_BYTE = "[89AB]."
_THREE_BYTE_START = f"(?:E0[AB].|ED[89].|E[1-9ABCEF]{_CONTINUATION_BYTE})"
_FOUR_BYTE_START = f"(?:F0[9AB].|F48.|F[123]{_CONTINUATION_BYTE})"
_WELL_FORMED = f"(?:[0-7].|(?:C[2-9A-F]|D.){_CONTINUATION_BYTE}|{_THREE_BYTE_START}{_CONTINUATION_BYTE}|{_FOUR_BYTE_START}{_CONTINUATION_BYTE}{_CONTINUATION_BYTE})+"
_UTF8_SEGMENT = (
    f"{_WELL_FORMED}|{_FOUR_BYTE_START}(?:{_CONTINUATION_BYTE})?|{_THREE_BYTE_START}|.."
)

SCORE_SORT_ORDER = "round(tf_idf, 9) DESC, term DESC"


def decode_utf8_sql(bytes_expr: str) -> str:
    """Build an expression that decodes bytes as UTF-8, replacing each malformed sequence with U+FFFD."""
    sanitized_segments = f"""list_transform(regexp_extract_all(hex({bytes_expr}), '{_UTF8_SEGMENT}'),
        lambda piece: if(regexp_full_match(piece, '{_WELL_FORMED}'), piece, 'EFBFBD'))"""
    return f"coalesce(try(decode({bytes_expr})), decode(unhex(array_to_string({sanitized_segments}, ''))))"


def array_join_sql(array_expr: str, separator: str = " ") -> str:
    """Build an expression that joins an array's non-null elements into a string; null only for a null array."""
    return f"if({array_expr} IS NULL, NULL, coalesce(array_to_string({array_expr}, '{separator}'), ''))"


def lemmatize_ctes(texts_table: str) -> str:
    """Build the ``tokens`` and ``lemmatized`` CTEs from ``seq`` and ``content``; invalid texts get null lemmas."""
    return rf"""
split AS (
    SELECT seq, unnest(found) AS token, generate_subscripts(found, 1) AS token_no
    FROM (SELECT seq, regexp_extract_all(content, '{TOKEN_PATTERN}') AS found
          FROM {texts_table} WHERE length(content) <= 1000000)),
lowered AS (
    SELECT *, lower(regexp_replace(replace(token, 'İ', 'i' || chr(775)), '([\p{{Lu}}\p{{Ll}}])Σ$', '\1ς')) AS word
    FROM split),
tokens AS (
    SELECT seq, token_no, token, word, regexp_full_match(token, '\p{{L}}+') AS is_alpha, listed IS NOT NULL AS is_stop,
           if(is_alpha AND NOT is_stop, coalesce(x.lemma, word), NULL) AS lemma
    FROM lowered
    LEFT JOIN (SELECT DISTINCT word, true AS listed FROM stop_words) USING (word)
    LEFT JOIN lemma_lexicon x ON word_form = word),
lemmatized AS (
    SELECT t.*, if(length(content) <= 1000000, coalesce(lemmas, []), NULL) AS lemmas
    FROM {texts_table} t LEFT JOIN (
        SELECT seq, list(lemma ORDER BY token_no) AS lemmas FROM tokens WHERE lemma IS NOT NULL GROUP BY seq
    ) USING (seq))"""


def scoring_ctes(log_table: str = "lemma_records") -> str:
    """Build the ``records``, ``frequencies`` and arrival ``scores`` CTEs from a table of ``seq`` and ``lemmas``."""
    return f"""
records AS (SELECT *, row_number() OVER (ORDER BY seq) AS document_count FROM {log_table} WHERE lemmas IS NOT NULL),
frequencies AS (
    SELECT seq, term, count(*) AS term_count, count(*) / max(count(*)) OVER (PARTITION BY seq) AS tf
    FROM (SELECT seq, unnest(lemmas) AS term FROM records) WHERE term IS NOT NULL GROUP BY seq, term),
scores AS (
    SELECT *, ln(document_count / df) AS idf, tf * ln(document_count / df) AS tf_idf
    FROM (SELECT *, row_number() OVER (PARTITION BY term ORDER BY seq) AS df FROM frequencies)
    JOIN records USING (seq))"""


def top_term_per_key_sql(scores_table: str, key: str) -> str:
    """Build a query that selects each key's highest-scoring term."""
    return f"""
SELECT {key}, term, tf_idf FROM {scores_table} QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY {SCORE_SORT_ORDER}) = 1"""


RESOLVED_TEXTS = f"""
texts AS (
    SELECT seq, topic, doc_key, payload_uri, coalesce(t.content, {decode_utf8_sql("body")}) AS content,
           CASE WHEN t.content IS NOT NULL THEN 'inline' WHEN body IS NOT NULL THEN 'stored'
                WHEN payload_uri IS NULL THEN 'none' ELSE 'missing' END AS origin
    FROM text_records t LEFT JOIN stored_objects ON object_uri = payload_uri)"""

LOADED_POINTERS = f"""
texts AS (
    SELECT p.*, {decode_utf8_sql("body")} AS content
    FROM (SELECT *, count(*) AS deliveries FROM pointer_records GROUP BY ALL) p
    LEFT JOIN stored_objects ON object_uri = uri)"""

TEXT_FILES = """
text_files AS (
    SELECT file_path, body, 's3://corpus.example/input_data/' || file_path AS uri FROM source_files
    WHERE ends_with(file_path, '.txt') AND NOT contains(file_path, '/') AND NOT starts_with(file_path, '.'))"""

CURRENT_WEIGHTS = """
latest AS (SELECT * FROM lemma_records QUALIFY seq = max(seq) OVER (PARTITION BY doc_key)),
docs AS (
    SELECT doc_key, seq, topic, list_filter(lemmas, lambda lemma: lemma IS NOT NULL) AS lemmas
    FROM latest WHERE lemmas IS NOT NULL),
places AS (SELECT doc_key, unnest(lemmas) AS term, generate_subscripts(lemmas, 1) AS position FROM docs),
weights AS (
    SELECT *, ln((SELECT count(*) FROM docs) / df) AS idf, tf * ln((SELECT count(*) FROM docs) / df) AS tf_idf
    FROM (SELECT doc_key, term, count(*) AS term_count, count(*) OVER (PARTITION BY term) AS df,
                 count(*) / max(count(*)) OVER (PARTITION BY doc_key) AS tf
          FROM places GROUP BY doc_key, term))"""
