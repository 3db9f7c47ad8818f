"""Explicit schemas for the records passed between pipeline stages. Schema inference is not used.

``seq`` is a record's arrival position in its log and uniquely identifies the record. ``doc_key``
identifies the document and may repeat across records. Timestamps are timezone-naive and in UTC.
"""

ENVELOPE = "seq bigint, topic string, sent_at timestamp_ntz, doc_key string"
ENVELOPE_COLUMNS = ("seq", "topic", "sent_at", "doc_key")

POINTER = f"{ENVELOPE}, uri string"
TEXT = f"{ENVELOPE}, content string, payload_uri string"
LEMMA_LIST = f"{ENVELOPE}, lemmas array<string>"
MESSAGE = f"{ENVELOPE}, payload binary"
KEYED_MESSAGE = "seq bigint, position bigint, key binary, value binary"
SCORE = "doc_key string, term string, tf_idf double"
STAMPED_FREQUENCY = "seq bigint, lane int, sent_at timestamp_ntz, term string, doc_key string, tf double, document_count bigint"

SOURCE_FILE = "file_path string, modified_at timestamp_ntz, body binary"
STORED_OBJECT = "object_uri string, modified_at timestamp_ntz, body binary"
DOCUMENT = "doc_id bigint, text string, lang string, source string"
SUBJECT_LABEL = "doc_key string, subject string"
STOP_WORD = "word string"
LEXICON_ENTRY = "word_form string, lemma string"
SAVED_SEARCH = "search_id bigint, terms array<string>"
