"""Reference SQL for the queries on logs."""

from termtide.plans.common_sql import (
    CURRENT_WEIGHTS,
    LOADED_POINTERS,
    RESOLVED_TEXTS,
    array_join_sql,
)

LOADED_TEXTS = f"WITH {LOADED_POINTERS} SELECT seq, doc_key, content FROM texts WHERE content IS NOT NULL"

TEXTS_WITH_ORIGIN = (
    f"WITH {RESOLVED_TEXTS} SELECT seq, doc_key, origin, content FROM texts"
)

ARCHIVED_RECORDS = f"""
SELECT seq, topic, doc_key, epoch_us(sent_at) AS sent_micros, len(r.lemmas) AS lemma_count,
       {array_join_sql("r.lemmas")} AS lemmas
FROM lemma_records r WHERE len(r.lemmas) = list_count(r.lemmas)"""

MERGED_LOG = """
SELECT seq, topic, doc_key, list_count(lemmas) AS lemma_count,
       row_number() OVER (ORDER BY sent_at, topic, seq) AS merged_seq
FROM lemma_records"""

CURRENT_LISTS = f"""
WITH {CURRENT_WEIGHTS}
SELECT doc_key, seq, topic, len(lemmas) AS lemma_count, {array_join_sql("lemmas")} AS lemmas FROM docs"""
