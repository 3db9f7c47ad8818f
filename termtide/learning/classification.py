"""A nearest-centroid subject classifier. The model is stored as two DataFrames, so it scales to the full vocabulary."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    inline,
    sha2,
    sqrt,
    struct,
    substring,
    when,
)

from termtide.functions.terms import rounded_sort_key
from termtide.operators.corpus import Corpus
from termtide.operators.joins import lookup_join
from termtide.sources.scratch import materialize, store

# A labelled document is held out if the hex SHA-256 of its key starts with one of these: a deterministic 25% split.
HELD_OUT_DIGITS = ["0", "1", "2", "3"]


@dataclass(frozen=True)
class SubjectModel:
    """A trained nearest-centroid model.

    ``weights`` has columns ``term``, ``idf``, ``subject`` and ``weight``.
    ``subjects`` has the number of training ``documents`` per ``subject``.
    """

    weights: DataFrame
    subjects: DataFrame


def attach_labels(corpus: Corpus, labels: DataFrame) -> DataFrame:
    """Return every document with its ``label`` (null if missing or conflicting) and a ``held_out`` flag."""
    unanimous_label = when(F.min("subject") == F.max("subject"), F.min("subject"))
    labels_by_key = labels.groupBy("doc_key").agg(unanimous_label.alias("label"))
    in_holdout_bucket = substring(sha2("doc_key", 256), 1, 1).isin(HELD_OUT_DIGITS)
    documents = corpus.documents.select("seq", "doc_key").join(
        labels_by_key, "doc_key", "left"
    )
    return materialize(
        documents.withColumn("held_out", col("label").isNotNull() & in_holdout_bucket)
    )


def train(corpus: Corpus, labelled: DataFrame) -> SubjectModel:
    """Compute each subject's centroid as the L2-normalized sum of its training documents' unit vectors."""
    training = labelled.filter(col("label").isNotNull() & ~col("held_out"))
    examples = training.select("seq", col("label").alias("subject"))
    vectors = corpus.unit_weights().join(
        examples.repartition(corpus.task_count, "seq").hint("merge"), "seq"
    )
    sums = materialize(
        vectors.groupBy("term", "idf", "subject").agg(
            F.sum("unit_weight").alias("total")
        )
    )
    norms = sums.groupBy("subject").agg(
        sqrt(F.sum(col("total") * col("total"))).alias("length")
    )
    weights = lookup_join(sums, norms, "subject", salt_by="term").select(
        "term", "idf", "subject", (col("total") / col("length")).alias("weight")
    )
    return SubjectModel(
        weights, examples.groupBy("subject").agg(count("*").alias("documents"))
    )


def predict(corpus: Corpus, model: SubjectModel) -> DataFrame:
    """Return each document's ``predicted`` subject, falling back to the majority class if it has no known terms."""
    dot_product = F.sum(col("tf_idf") * col("weight"))
    # Collapse the model to one row per term, so that the fan-out by subject happens only after any shuffle.
    weights_by_term = model.weights.groupBy("term", "idf").agg(
        collect_list(struct("subject", "weight")).alias("subjects")
    )
    matches = corpus.weights(store(weights_by_term)).select(
        "seq", "tf_idf", inline("subjects")
    )
    scores = matches.groupBy("seq", "subject").agg(dot_product.alias("score"))
    nearest_subjects = scores.groupBy("seq").agg(
        F.max(struct(rounded_sort_key(col("score")), "subject"))["subject"].alias(
            "closest"
        )
    )
    majority_class = model.subjects.agg(
        F.max(struct("documents", "subject"))["subject"]
    ).scalar()
    documents = corpus.documents.select("seq", "doc_key").join(
        nearest_subjects.hint("merge"), "seq", "left"
    )
    return documents.select(
        "seq", "doc_key", coalesce("closest", majority_class).alias("predicted")
    )


def held_out_accuracy(predictions: DataFrame) -> DataFrame:
    """Return the held-out ``accuracy`` per ``label``, plus the overall accuracy in a row with a null label."""
    is_correct = col("predicted").eqNullSafe(col("label"))
    by_label = (
        predictions.filter("held_out").withColumn("correct", is_correct).rollup("label")
    )
    return by_label.agg(
        count("*").alias("documents"),
        count_if("correct").alias("correct"),
        avg(col("correct").cast("double")).alias("accuracy"),
    )
