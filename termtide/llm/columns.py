"""Shared column expressions and helpers for adding result columns to a DataFrame with an arbitrary schema.

Every operator that adds columns follows one rule: a result replaces an input column of the same name,
and all other columns pass through unchanged, regardless of their names.
"""

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    array_remove,
    coalesce,
    col,
    explode,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    sha2,
    size,
    split,
    struct,
    substring,
    unhex,
    xxhash64,
)

# A word is a sequence of characters other than ASCII whitespace.
WORD_CHARACTER = r"[^\x20\x09-\x0D]"


def null_to_empty(text: Column | str) -> Column:
    return coalesce(text, lit(""))


def split_words(text: Column) -> Column:
    """Split text into words, in order. Splitting on a single character is much faster than matching every word."""
    return array_remove(split(regexp_replace(text, r"[\x09-\x0D]", " "), " "), "")


def split_lines(text: Column) -> Column:
    return split(text, "\n")


def has_word(text: Column) -> Column:
    return text.rlike(WORD_CHARACTER)


def matched_length(text: Column, pattern: str) -> Column:
    """Return the total number of characters matched by the pattern."""
    return length(array_join(regexp_extract_all(text, lit(pattern), 0), ""))


def repeats_in(values: Column) -> Column:
    """Count the array elements that duplicate an earlier element."""
    return size(values) - size(array_distinct(values))


def array_sum(numbers: Column) -> Column:
    return aggregate(numbers, lit(0).cast("bigint"), lambda acc, x: acc + x)


def digest(text: Column) -> Column:
    """Return a 128-bit hash of the text. A 64-bit hash would collide across the billions of texts in a crawl."""
    return unhex(substring(sha2(text, 256), 1, 32))


def row_key(id_column: str, text: str) -> Column:
    """Build a non-null document join key that distinguishes different texts with the same id."""
    return struct(col(id_column).alias("id"), xxhash64(text).alias("version"))


def with_struct_fields(df: DataFrame, struct_column: Column) -> DataFrame:
    """Add the fields of a struct as columns.

    The struct goes through ``explode``, so a downstream filter on one field reads it instead of recomputing it.
    """
    temp_name = f"result_{uuid.uuid4().hex}"
    with_struct = df.withColumn(temp_name, explode(array(struct_column)))
    return with_struct.withColumns(
        {
            field: col(temp_name)[field]
            for field in with_struct.schema[temp_name].dataType.names
        }
    ).drop(temp_name)


def pack_and_left_join(
    df: DataFrame, join_key: Column, lookup_df: DataFrame
) -> DataFrame:
    """Pack each row into the struct ``row`` and left join to ``lookup_df``.

    ``lookup_df`` must be unique on its ``key`` column. Use ``unpack_row`` to restore the original columns.
    """
    packed = df.select(struct("*").alias("row"), join_key.alias("key"))
    return packed.join(lookup_df, "key", "left")


def unpack_row(packed: DataFrame, **results: Column) -> DataFrame:
    """Expand the struct ``row`` into columns. Each result replaces the column of the same name or is appended."""
    fields = packed.schema["row"].dataType.names
    columns = {name.lower(): col("row")[name].alias(name) for name in fields}
    return packed.select(
        *(
            columns | {name: result.alias(name) for name, result in results.items()}
        ).values()
    )
