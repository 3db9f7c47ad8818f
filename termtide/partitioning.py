"""Size estimates for choosing partition counts and deciding whether a table can be broadcast."""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    coalesce,
    count,
    lit,
    octet_length,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    NumericType,
    StringType,
    StructType,
)

ROWS_PER_TASK = 1_000_000
DOCUMENTS_PER_TASK = 25_000
MAX_TASKS = 200_000
BROADCAST_BYTES = 64 * 1024 * 1024

_OVERHEAD_BYTES = 16


@dataclass(frozen=True)
class TableSize:
    """A table's row count and estimated in-memory size in bytes."""

    rows: int
    bytes: int

    @property
    def fits_broadcast(self) -> bool:
        return self.bytes <= BROADCAST_BYTES


def measure_table_size(table: DataFrame) -> TableSize:
    """Scan a table to measure its size. Spark's own estimate ignores exploded arrays and can be far too low."""
    return TableSize(
        *table.agg(
            count("*"), coalesce(F.sum(estimate_row_bytes(table)), lit(0))
        ).first()
    )


def estimate_row_bytes(table: DataFrame) -> Column:
    """Return an expression that estimates each row's in-memory size in bytes."""
    return sum(
        (
            _estimate_value_bytes(table[field.name], field.dataType)
            for field in table.schema
        ),
        lit(2 * _OVERHEAD_BYTES),
    )


def task_count(spark: SparkSession, row_count: int, rows_per_task: int) -> int:
    """Return a multiple of the core count giving at most ``rows_per_task`` rows per task, capped at ``MAX_TASKS``."""
    num_cores = spark.sparkContext.defaultParallelism
    return min(
        num_cores * max(1, math.ceil(row_count / (rows_per_task * num_cores))),
        MAX_TASKS,
    )


def repartition_if_small(
    rows: DataFrame, document_count: int | None = None
) -> DataFrame:
    """Repartition a small input across all cores before expensive per-row work. Large inputs are not shuffled.

    The size of a scan is inferred from its input splits; any other input needs ``document_count``.
    """
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    num_tasks = (
        rows.rdd.getNumPartitions()
        if document_count is None
        else document_count / DOCUMENTS_PER_TASK
    )
    return rows.repartition(num_cores) if num_tasks <= num_cores else rows


def _estimate_value_bytes(value: Column, kind: DataType) -> Column:
    if isinstance(kind, StringType | BinaryType):
        size = octet_length(value)
    elif isinstance(kind, ArrayType) and isinstance(kind.elementType, NumericType):
        size = array_size(value) * 8
    elif isinstance(kind, ArrayType):
        size = aggregate(
            value,
            lit(0),
            lambda acc, element: acc + _estimate_value_bytes(element, kind.elementType),
        )
    elif isinstance(kind, StructType):
        size = sum(
            _estimate_value_bytes(value[field.name], field.dataType) for field in kind
        )
    else:
        return lit(8)
    return coalesce(size, lit(0)) + _OVERHEAD_BYTES
