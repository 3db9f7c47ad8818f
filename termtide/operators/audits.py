"""Read-only audits of pointers, folders and object stores. Nothing is uploaded or deleted."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_size,
    coalesce,
    col,
    concat,
    count,
    count_if,
    length,
    lit,
    sha2,
    substring_index,
    to_date,
    when,
)

from termtide.functions import wire
from termtide.functions.text import decode_utf8
from termtide.functions.uris import (
    extract_bucket,
    extract_key,
    uri_prefix,
    strip_prefix,
)
from termtide.operators.joins import lookup_join
from termtide.operators.lemmatizer import Lemmatizer, lemmatize_texts
from termtide.operators.ordering import RangeSlices, with_row_number
from termtide.sources.scratch import materialize


def check_pointers(pointers: DataFrame, objects: DataFrame) -> DataFrame:
    """Return each distinct pointer with its ``status``: ``ok``, ``null``, ``missing`` or ``malformed``.

    ``deliveries`` counts the pointer's occurrences, and ``send_no`` is its row number within its ``doc_key``.
    """
    numbered = with_row_number(
        _deduplicate_with_counts(pointers),
        RangeSlices(pointers, "seq"),
        "send_no",
        by=["doc_key"],
    )
    object_sizes = materialize(
        objects.select(
            col("object_uri").alias("uri"), _body_size_bytes().alias("size_bytes")
        )
    )
    status = (
        when(col("uri").isNull(), "null")
        .when(col("size_bytes").isNotNull(), "ok")
        .when(extract_key("uri").isNotNull(), "missing")
        .otherwise("malformed")
    )
    joined = lookup_join(
        numbered,
        object_sizes,
        "uri",
        "left",
        salt_by="seq",
        row_counts=pointers.groupBy("uri").count(),
    )
    return joined.select(
        "seq",
        "doc_key",
        extract_bucket("uri").alias("bucket"),
        extract_key("uri").alias("object_key"),
        status.alias("status"),
        "size_bytes",
        "deliveries",
        "send_no",
    )


def compare_with_store(
    files: DataFrame, objects: DataFrame, bucket: str, prefix: str
) -> DataFrame:
    """Classify each URI under the prefix as ``new``, ``stored_only``, ``same`` or ``changed``.

    Bodies are compared by their SHA-256, so only digests are shuffled.
    """
    base_uri = uri_prefix(bucket, prefix)
    digest = sha2("body", 256)
    local = files.select(
        concat(lit(base_uri), "file_path"), _body_size_bytes(), digest
    ).toDF("uri", "file_bytes", "file_digest")
    stored = objects.filter(col("object_uri").startswith(base_uri)).select(
        "object_uri", _body_size_bytes(), digest
    )
    joined = local.join(
        stored.toDF("uri", "stored_bytes", "stored_digest"), "uri", "full"
    )
    status = (
        when(col("stored_bytes").isNull(), "new")
        .when(col("file_bytes").isNull(), "stored_only")
        .when(col("file_digest") == col("stored_digest"), "same")
        .otherwise("changed")
    )
    return joined.select("uri", status.alias("status"), "file_bytes", "stored_bytes")


def get_referenced_uris(
    pointers: DataFrame, texts: DataFrame, messages: DataFrame
) -> DataFrame:
    """Return every distinct ``object_uri`` referenced in the three logs, including by superseded records."""
    uri_dfs = [
        pointers.select("uri"),
        texts.select("payload_uri"),
        messages.select(wire.offloaded_uri(col("payload"))),
    ]
    return reduce(DataFrame.union, uri_dfs).toDF("object_uri").dropna().distinct()


def find_unreferenced_objects(
    objects: DataFrame, referenced_uris: DataFrame, bucket: str
) -> DataFrame:
    """Return the bucket's unreferenced objects, with ``stage`` taken from the first segment of the object key."""
    base_uri = uri_prefix(bucket)
    metadata = objects.filter(col("object_uri").startswith(base_uri)).select(
        "object_uri",
        substring_index(strip_prefix("object_uri", base_uri), "/", 1).alias("stage"),
        _body_size_bytes().alias("size_bytes"),
        to_date("modified_at").alias("modified_date"),
    )
    # Use an outer join: Spark would push an anti join below the projection and shuffle the bodies.
    flagged = metadata.join(
        referenced_uris.withColumn("in_use", lit(True)), "object_uri", "left"
    )
    return flagged.filter(col("in_use").isNull()).drop("in_use")


def summarize_pointer_outcomes(
    pointers: DataFrame, objects: DataFrame, lemmatizer: Lemmatizer
) -> DataFrame:
    """Count pointers per topic and date by outcome: unreadable, dead letter, empty lemma list or scored.

    Each object is lemmatized once, regardless of how many pointers reference it.
    """
    uri_counts = materialize(
        pointers.groupBy("uri").agg(
            F.min("seq").alias("seq"), count("*").alias("count")
        )
    )
    referenced = objects.withColumnRenamed("object_uri", "uri").join(uri_counts, "uri")
    texts = referenced.select(
        "seq",
        col("uri").alias("payload_uri"),
        decode_utf8(col("body")).alias("content"),
    )
    outcomes = lemmatize_texts(texts, lemmatizer).select(
        col("payload_uri").alias("uri"),
        col("reason").isNotNull().alias("failed"),
        array_size(array_distinct("lemmas")).alias("terms"),
    )
    distinct_pointers = _deduplicate_with_counts(pointers)
    joined = lookup_join(
        distinct_pointers,
        materialize(outcomes),
        "uri",
        "left",
        salt_by="seq",
        row_counts=uri_counts,
    )
    return joined.groupBy("topic", to_date("sent_at").alias("sent_date")).agg(
        F.sum("deliveries").alias("deliveries"),
        count("*").alias("pointers"),
        count_if(col("failed").isNull()).alias("unreadable"),
        count_if(col("failed")).alias("dead_letters"),
        count_if(col("terms") == 0).alias("empty_lists"),
        count_if(col("terms") > 0).alias("scored"),
        coalesce(F.sum("terms"), lit(0)).alias("score_rows"),
    )


def _deduplicate_with_counts(log: DataFrame) -> DataFrame:
    return log.groupBy(*log.columns).agg(count("*").alias("deliveries"))


def _body_size_bytes() -> Column:
    return length("body").cast("bigint")
