"""Sparse feature vectors for documents."""

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    from_json,
    lit,
    sort_array,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import StructType

from termtide.learning.matrix import SparseMatrix
from termtide.operators.corpus import RESERVED_TERM_ID, Corpus
from termtide.operators.ordering import RangeSlices, with_row_number
from termtide.sources.scratch import materialize

SPARSE_VECTOR = "struct<size: int, indices: array<int>, values: array<double>>"


def build_vocabulary(
    corpus: Corpus, min_df: int = 2, max_df_fraction: float = 0.5
) -> DataFrame:
    """Filter terms by document frequency and assign a zero-based ``term_index``, most frequent first."""
    filtered_terms = corpus.vocabulary.filter(
        col("df").between(min_df, int(corpus.size * max_df_fraction))
    )
    with_sort_key = filtered_terms.withColumn("rarity", -col("df"))
    indexed_terms = with_row_number(
        with_sort_key,
        RangeSlices(with_sort_key, "rarity", "term"),
        "term_index",
        after=-1,
    )
    return materialize(indexed_terms.select("term_index", "term", "df", "idf"))


def build_sparse_vectors(entries: DataFrame, value_col: str, size: int) -> DataFrame:
    """Aggregate each document's ``term_index`` and ``value_col`` entries into a sparse ``vector`` of the given size."""
    entry = struct(
        col("term_index").cast("int").alias("index"),
        col(value_col).cast("double").alias("value"),
    )
    entries_by_doc = entries.groupBy("seq", "doc_key").agg(
        sort_array(collect_list(entry)).alias("entries")
    )
    vector = struct(
        lit(size).alias("size"),
        col("entries.index").alias("indices"),
        col("entries.value").alias("values"),
    )
    return entries_by_doc.select("doc_key", vector.alias("vector"))


def as_ml_vector(vector: Column) -> Column:
    """Convert a sparse vector struct to a Spark ML vector. A JSON round trip is the only way to do this in the JVM."""
    tagged_vector = struct(vector.withField("type", lit(0)).alias("vector"))
    return from_json(to_json(tagged_vector), StructType().add("vector", VectorUDT()))[
        "vector"
    ]


def build_document_matrix(corpus: Corpus) -> SparseMatrix:
    """Build the matrix of L2-normalized TF-IDF vectors over the full vocabulary, with ``seq`` as the row id."""
    entry_count = corpus.vocabulary.agg(F.sum("df")).first()[0] or 0
    column_id = when(col("df") > 1, corpus.term_id("term")).otherwise(RESERVED_TERM_ID)
    return SparseMatrix(
        corpus.unit_weights().select("seq", column_id, "unit_weight"),
        entry_count,
        lone=RESERVED_TERM_ID,
    )


def with_document_keys(vectors: DataFrame, corpus: Corpus) -> DataFrame:
    """Add the ``doc_key`` to each ``row`` of the document matrix."""
    return vectors.join(
        corpus.documents.select(col("seq").alias("row"), "doc_key").hint("merge"), "row"
    )
