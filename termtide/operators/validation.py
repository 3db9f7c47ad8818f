"""Text validation and dead-letter records for texts that cannot be processed."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    format_string,
    length,
    lit,
    octet_length,
    when,
)

# Maximum text length to lemmatize, in code points, and the description set on every dead-letter record.
MAX_CHARS = 1_000_000
DEAD_LETTER_DESCRIPTION = "Could not process text"

MODEL_ERROR = "struct<error_type: string, message: string, stack_trace: string>"
DEAD_LETTER_FIELDS = f"reason string, description string, input_value string, cause string, model_error {MODEL_ERROR}"


def validate_texts(texts: DataFrame, max_chars: int = MAX_CHARS) -> DataFrame:
    """Add ``reason`` and ``cause`` to rows of ``content`` and ``payload_uri``; both are null for valid texts.

    The failure reasons are ``no_value``, ``missing_object`` and ``too_long``. Empty texts are valid.
    """
    content = col("content")
    uri = col("payload_uri")
    # Counting code points scans the whole text, so only do it when the byte length exceeds the limit.
    is_too_long = (octet_length(content) > max_chars) & (length(content) > max_chars)
    reason = (
        when(content.isNull() & uri.isNull(), "no_value")
        .when(content.isNull(), "missing_object")
        .when(is_too_long, "too_long")
    )
    cause = (
        when(
            col("reason") == "no_value",
            "The record has neither a text nor a payload URI",
        )
        .when(
            col("reason") == "missing_object",
            format_string("There is no object at %s", uri),
        )
        .when(
            col("reason") == "too_long",
            format_string(f"%s characters exceed {max_chars}", length(content)),
        )
    )
    null_error = lit(None).cast(MODEL_ERROR)
    return texts.withColumn("reason", reason).withColumns(
        {"cause": cause, "model_error": null_error}
    )


def filter_valid(validated: DataFrame) -> DataFrame:
    """Keep the rows with no failure ``reason`` and drop the validation columns."""
    return validated.filter(col("reason").isNull()).drop(
        "reason", "cause", "model_error"
    )


def with_dead_letter_fields(validated: DataFrame) -> DataFrame:
    """Add ``description`` and ``input_value``, which holds the full text or falls back to the payload URI."""
    return validated.withColumns(
        {
            "description": lit(DEAD_LETTER_DESCRIPTION),
            "input_value": coalesce("content", "payload_uri"),
        }
    )


def documents_as_texts(documents: DataFrame) -> DataFrame:
    """Convert a table of ``doc_id`` and ``text`` to text records, using ``doc_id`` as the arrival order."""
    record_cols = {"seq": col("doc_id"), "payload_uri": lit(None).cast("string")}
    return documents.withColumnRenamed("text", "content").withColumns(record_cols)
