"""Reference SQL for the only document vector query with an exact result."""

from termtide.plans.common_sql import CURRENT_WEIGHTS

UNIT_VECTORS = f"""
WITH {CURRENT_WEIGHTS}
SELECT doc_key, dense_rank() OVER (ORDER BY df DESC, term) - 1 AS term_index, term,
       tf_idf / sqrt(sum(tf_idf * tf_idf) OVER (PARTITION BY doc_key)) AS unit_weight
FROM weights WHERE df >= 2 AND df * 2 <= (SELECT count(*) FROM docs)"""
