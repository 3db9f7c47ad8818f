"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage is a function of ``(spark, docs, sf_dir)``. Its result is written as Parquet and read back as the
next stage's input, so losing an executor only recomputes part of one stage. All stages but the last preserve
the ``documents`` schema and keep ``n_chars`` in sync with the text.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, struct

from termtide.llm.columns import unpack_row
from termtide.llm.jaccard_join import drop_near_duplicates
from termtide.llm.line_dedup import dedup_lines
from termtide.llm.quality_classifier import fit_quality_model, filter_by_quality
from termtide.llm.quality_rules import clean_documents
from termtide.llm.queries import packing_manifest
from termtide.sources.scratch import Workspace, store


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Strip menus, notices and unpunctuated lines, and drop documents that fail the rules (e.g. null text)."""
    return _refresh_char_count(clean_documents(docs))


def apply_quality_classifier(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train the weak-label classifier on these documents and drop those it rejects (e.g. text with no words)."""
    return filter_by_quality(docs, fit_quality_model(docs))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate similar lines. A document is dropped only if it had lines and all of them were removed."""
    deduplicated = dedup_lines(
        docs.select(
            "doc_id", "text", struct("*").withField("text", lit("")).alias("row")
        )
    )
    retained_docs = deduplicated.filter(
        (col("n_lines") == 0) | (col("n_removed_lines") < col("n_lines"))
    )
    return _refresh_char_count(unpack_row(retained_docs, text=col("text")))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per near-duplicate cluster (Jaccard similarity >= 0.8 on 5-word shingles).

    Documents with no words are always kept.
    """
    return drop_near_duplicates(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents, treating null text as empty, and pack the chunks into 4,096-token sequences."""
    return packing_manifest(docs)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("quality_classifier", apply_quality_classifier),
    ("line_dedup", remove_repeated_lines),
    ("jaccard_join", remove_near_duplicates),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``. An empty table produces an empty result."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    previous_outputs = []
    *filter_stages, (_, last_stage) = STAGES
    with Workspace(spark) as workspace:
        for _, stage in filter_stages:
            docs = workspace.store(stage(spark, docs, sf_dir))
            workspace.release(*previous_outputs)
            previous_outputs = [docs]
        return store(last_stage(spark, docs, sf_dir))


def _refresh_char_count(docs: DataFrame) -> DataFrame:
    return (
        docs.withColumn("n_chars", length("text").cast("bigint"))
        if "n_chars" in docs.columns
        else docs
    )
