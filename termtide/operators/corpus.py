"""The current corpus: the latest version of each document, with corpus-wide TF-IDF weights.

Unlike arrival scores, these weights don't depend on arrival order, so they are the basis for search,
recommendation and machine learning.
"""

from contextlib import AbstractContextManager
from functools import cached_property
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_contains,
    array_except,
    bool_or,
    broadcast,
    col,
    collect_set,
    count_distinct,
    count_if,
    inline,
    lit,
    nullif,
    pmod,
    sqrt,
    xxhash64,
)

from termtide.functions.terms import idf, bigrams
from termtide.operators.joins import lookup_join, partial_broadcast_join
from termtide.operators.ordering import get_latest_rows, top_n_per_group
from termtide.operators.scoring import (
    compute_arrival_scores,
    compute_document_frequencies,
    drop_tombstones,
    explode_term_frequencies,
)
from termtide.operators.top_terms import (
    score_sort_order,
    top_term_per_key,
    top_term_per_document,
)
from termtide.partitioning import (
    DOCUMENTS_PER_TASK,
    TableSize,
    estimate_row_bytes,
    task_count,
)
from termtide.sources.scratch import Workspace, materialize, setting, store

KEYWORDS_PER_DOCUMENT = 5
# Never assigned to a term in any corpus.
RESERVED_TERM_ID = 0

_ROWS_PER_BUCKET = 128


def get_current_documents(log: DataFrame) -> DataFrame:
    """Return the latest row per key by ``seq``, dropping tombstones (null ``lemmas``) and null array elements."""
    latest = get_latest_rows(log.select("seq", "doc_key", "lemmas"), ["doc_key"], "seq")
    return drop_tombstones(latest).withColumn("lemmas", array_compact("lemmas"))


def _get_current_documents_by_broadcast(
    log: DataFrame, workspace: Workspace
) -> DataFrame:
    """Like ``get_current_documents``, but deduplicate using only the keys to avoid sorting or shuffling lemma arrays.

    The ``seq`` values of superseded rows are broadcast in short arrays, at eight bytes per value. Falls back to
    aggregating the full log if they are too large to broadcast or if any ``seq`` is duplicated.
    """
    bucket = pmod(xxhash64("seq"), lit(log.count() // _ROWS_PER_BUCKET + 1)).alias(
        "bucket"
    )
    latest_seqs = (
        log.groupBy("doc_key")
        .agg(F.max("seq").alias("seq"))
        .select("seq", col("seq").alias("latest"))
    )
    combined_seqs = log.select("seq").unionByName(latest_seqs, allowMissingColumns=True)
    stale_seqs = array_except(collect_set("seq"), collect_set("latest")).alias("stale")
    duplicate_flag = (
        count_if(col("latest").isNull()) > F.size(collect_set("seq"))
    ).alias("repeats")
    buckets = workspace.store(
        combined_seqs.groupBy(bucket)
        .agg(stale_seqs, duplicate_flag)
        .filter("repeats OR size(stale) > 0")
    )
    has_duplicates, size_bytes = buckets.agg(
        bool_or("repeats"), F.sum(estimate_row_bytes(buckets))
    ).first()
    if has_duplicates or not TableSize(0, size_bytes or 0).fits_broadcast:
        return get_current_documents(log)
    joined = (
        drop_tombstones(log)
        .select("seq", "doc_key", "lemmas", bucket)
        .join(broadcast(buckets), "bucket", "left")
    )
    current = joined.filter(
        col("stale").isNull() | ~array_contains("stale", col("seq"))
    )
    return current.select("doc_key", "seq", array_compact("lemmas").alias("lemmas"))


class Corpus:
    """The current documents of a lemma log. A document's ``seq`` serves as its compact ID."""

    def __init__(self, log: DataFrame):
        self.spark = log.sparkSession
        # Store as a table so that key-only reads can prune the lemmas column.
        with Workspace(self.spark) as workspace:
            self.documents = store(
                _get_current_documents_by_broadcast(log, workspace), DOCUMENTS_PER_TASK
            )

    @cached_property
    def size(self) -> int:
        """The number of documents, including empty ones."""
        return self.documents.count()

    @cached_property
    def task_count(self) -> int:
        """The number of tasks to use for corpus-wide operations."""
        return task_count(self.spark, self.size, DOCUMENTS_PER_TASK)

    def short_scans(self) -> AbstractContextManager[None]:
        """Return a context manager that splits file scans into about ``task_count`` partitions, avoiding a shuffle."""
        return setting(
            self.spark, "spark.sql.files.minPartitionNum", str(self.task_count)
        )

    @cached_property
    def vocabulary(self) -> DataFrame:
        """One row per ``term`` with its document frequency (``df``) and ``idf``."""
        return materialize(
            compute_document_frequencies(self.documents).withColumn(
                "idf", idf(self.size, col("df"))
            )
        )

    def term_id(self, term: Column | str) -> Column:
        """Hash a term to a bigint ID that is unique within the vocabulary, without a lookup join."""
        return xxhash64(lit(self._id_seed), term)

    @cached_property
    def _id_seed(self) -> int:
        def count_collisions(seed: int) -> int:
            valid_id = nullif(xxhash64(lit(seed), "term"), lit(RESERVED_TERM_ID))
            return self.vocabulary.agg(F.count("*") - count_distinct(valid_id)).first()[
                0
            ]

        return next(seed for seed in count() if not count_collisions(seed))

    def join_terms(
        self,
        rows: DataFrame,
        terms: DataFrame | None = None,
        *,
        by_document: bool = False
    ) -> DataFrame:
        """Join the corpus's (``seq``, ``term``) rows to ``terms`` on ``term``. Defaults to the vocabulary.

        Only rows with rare terms may be shuffled. With ``by_document``, those are then repartitioned by ``seq``.
        """
        options = {
            "salt_by": "seq",
            "row_counts": self.vocabulary.select("term", col("df").alias("count")),
        }
        if by_document:
            options["regroup"] = lambda shuffled: shuffled.repartition(
                self.task_count, "seq"
            )
        if terms is not None:
            return partial_broadcast_join(rows, terms, "term", **options)
        # Most terms in a large vocabulary occur in only one document, so skip their lookup and default df to 1.
        multi_doc_terms = self.vocabulary.filter(col("df") > 1).select("term", "df")
        with_doc_freq = partial_broadcast_join(
            rows, multi_doc_terms, "term", "left", **options
        ).fillna(1, "df")
        return with_doc_freq.withColumn("idf", idf(self.size, col("df")))

    def weights(
        self, terms: DataFrame | None = None, *, by_document: bool = True
    ) -> DataFrame:
        """Return one row per document and term with ``tf`` and ``tf_idf``.

        ``terms`` overrides the vocabulary and must have ``term`` and ``idf`` columns. With ``by_document``, lemma
        arrays are partitioned by ``seq`` before being exploded, so per-document operations don't shuffle term rows.
        """
        frequencies = explode_term_frequencies(
            self.documents.repartition(self.task_count, "seq")
            if by_document
            else self.documents
        )
        joined = self.join_terms(frequencies, terms, by_document=by_document)
        return joined.withColumn("tf_idf", col("tf") * col("idf"))

    def unit_weights(self, terms: DataFrame | None = None) -> DataFrame:
        """Return the positive weights, with ``unit_weight`` holding the weight L2-normalized per document."""
        l2_norm = sqrt(
            F.sum(col("tf_idf") * col("tf_idf")).over(Window.partitionBy("seq"))
        )
        return (
            self.weights(terms)
            .filter(col("idf") > 0)
            .withColumn("unit_weight", col("tf_idf") / l2_norm)
        )

    def keywords(self, top_n: int = KEYWORDS_PER_DOCUMENT) -> DataFrame:
        """Return each document's ``top_n`` terms by TF-IDF, considering only positive weights."""
        return top_n_per_group(
            self.weights().filter(col("idf") > 0),
            ["seq"],
            score_sort_order("tf_idf"),
            top_n,
        )

    def adjacent_pairs(self, *, by_document: bool = True) -> DataFrame:
        """Return one (``seq``, ``term``, ``next_term``) row per lemma bigram."""
        documents = (
            self.documents.repartition(self.task_count, "seq")
            if by_document
            else self.documents
        )
        return documents.select("seq", inline(bigrams("lemmas"))).filter(
            col("next_term").isNotNull()
        )


def compare_published_top_terms(log: DataFrame) -> DataFrame:
    """Compare each non-empty document's published top term with its top term in the current corpus."""
    corpus = Corpus(log)
    top_terms = top_term_per_document(compute_arrival_scores(log)).toDF(
        "doc_key", "published_term", "published_score"
    )
    published = store(
        top_terms.join(
            corpus.documents.select("doc_key", "seq").hint("merge"), "doc_key"
        )
    )
    # Co-partition the published terms with the documents so the lemma arrays are shuffled only once.
    documents, published_by_seq = (
        df.repartition(corpus.task_count, "seq") for df in (corpus.documents, published)
    )
    joined = documents.drop("doc_key").join(
        published_by_seq.select("seq", "published_term").hint("shuffle_hash"), "seq"
    )
    flagged = joined.select(
        "seq",
        "lemmas",
        array_contains("lemmas", col("published_term")).alias("still_present"),
    )
    weights = corpus.join_terms(
        explode_term_frequencies(flagged), by_document=True
    ).withColumn("tf_idf", col("tf") * col("idf"))
    current = top_term_per_key(weights, "seq", "still_present").select(
        "seq",
        col("term").alias("current_term"),
        col("tf_idf").alias("current_score"),
        "still_present",
    )
    return published.join(current.hint("merge"), "seq").drop("seq")


def rank_terms_by_subject(corpus: Corpus, labels: DataFrame, top_n: int) -> DataFrame:
    """Return each subject's top terms by ``mean_weight`` over its ``documents``. A document may have several subjects."""
    subjects = (
        labels.filter(col("subject").isNotNull())
        .select("doc_key", "subject")
        .distinct()
    )
    labelled_docs = materialize(
        corpus.documents.join(subjects, "doc_key").drop("doc_key")
    )
    doc_counts = labelled_docs.groupBy("subject").agg(F.count("*").alias("documents"))
    # A term's IDF is the same in every document, so it is applied after the frequencies are summed.
    tf_totals = (
        explode_term_frequencies(labelled_docs)
        .groupBy("subject", "term")
        .agg(F.sum("tf").alias("tf"))
    )
    joined = lookup_join(
        tf_totals.join(corpus.vocabulary.hint("merge"), "term"),
        doc_counts,
        "subject",
        salt_by="term",
    )
    mean_weights = joined.withColumn(
        "mean_weight", col("tf") * col("idf") / col("documents")
    )
    top_terms = top_n_per_group(
        mean_weights, ["subject"], score_sort_order("mean_weight"), top_n
    )
    return top_terms.select("subject", "place", "term", "mean_weight", "documents")
