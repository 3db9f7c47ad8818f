"""Running aggregates over a global ordering.

A plain window would sort an entire log, or all rows of a common term, in a single task. Instead, rows are
range-partitioned into slices of roughly equal size. Each slice is aggregated to one row per group, and
these partial aggregates are accumulated across slices to give each slice its starting offset. No task
processes more than one slice, regardless of group size.
"""

import json
from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    asc_nulls_first,
    col,
    expr,
    from_json,
    get,
    lit,
    max_by,
    percentile_approx,
    row_number,
    struct,
    when,
)
from pyspark.sql.types import ArrayType

from termtide.partitioning import ROWS_PER_TASK, task_count

SLICE = "slice"

_SAMPLES_PER_SLICE = 400
_MAX_SAMPLES = 1_000_000
_QUANTILES, _QUANTILES_PER_SLICE = 512, 8

Aggregate = Callable[[str], Column]


class RangeSlices:
    """Range partitioning over non-null sort columns, in ascending order.

    Boundaries are computed once from a bounded sample of the sort keys, so slice assignment is deterministic
    across re-evaluations and task retries. They affect only load balancing, never results.
    Callers that already scan the rows can save two passes by providing ``row_count`` and ``quantiles``
    (from ``approx_key_quantiles``).
    """

    def __init__(
        self,
        rows: DataFrame,
        *order_by: str,
        rows_per_slice: int = ROWS_PER_TASK,
        count: int | None = None,
        row_count: int | None = None,
        quantiles: Sequence[int] | None = None,
    ):
        sort_keys = rows.select(*order_by)
        self.order = order_by
        self.row_count = sort_keys.count() if row_count is None else row_count
        target_count = count or task_count(
            rows.sparkSession, self.row_count, rows_per_slice
        )
        boundaries = _compute_boundaries(
            sort_keys, self.row_count, target_count, quantiles or ()
        )
        self.count = len(boundaries) + 1
        self._number = _slice_number(sort_keys, boundaries)

    def label(self, rows: DataFrame) -> DataFrame:
        """Add the zero-based ``slice`` column."""
        return rows.withColumn(SLICE, self._number)

    def gather(self, labelled: DataFrame) -> DataFrame:
        """Repartition the rows into one partition per slice."""
        return labelled.repartitionById(self.count, SLICE)


def approx_key_quantiles(key: str) -> Column:
    """Aggregate a numeric key into evenly spaced approximate quantiles, enough for a few dozen slices."""
    percentiles = ", ".join(f"{i / _QUANTILES}D" for i in range(_QUANTILES))
    return percentile_approx(key, expr(f"array({percentiles})"))


def split_by_range(rows: DataFrame, *order_by: str, parts: int) -> list[DataFrame]:
    """Split the rows into ``parts`` consecutive sort key ranges of roughly equal size."""
    labelled = RangeSlices(rows, *order_by, count=parts).label(rows)
    return [labelled.filter(col(SLICE) == part).drop(SLICE) for part in range(parts)]


def compute_slice_offsets(
    totals: DataFrame,
    by: Sequence[str],
    value_col: str,
    agg_func: Aggregate,
    start: DataFrame | None,
) -> DataFrame:
    """For each group and slice in ``totals``, aggregate ``value_col`` over ``start`` and all preceding slices."""
    if start is not None:
        totals = totals.unionByName(start.select(*by, lit(-1).alias(SLICE), value_col))
    preceding_window = (
        Window.partitionBy(*by)
        .orderBy(SLICE)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = totals.select(
        *by, SLICE, agg_func(value_col).over(preceding_window).alias(value_col)
    )
    return offsets.filter((col(SLICE) >= 0) & col(value_col).isNotNull())


def with_running_aggregate(
    rows: DataFrame,
    slices: RangeSlices,
    output_col: str,
    agg_func: Aggregate,
    value: Column,
    *,
    by: Sequence[str] = (),
    start: DataFrame | None = None,
    inclusive: bool = True,
) -> DataFrame:
    """Add ``output_col`` with the running aggregate of ``value`` within each group.

    ``agg_func`` must be able to merge its own partial results, like ``sum``, ``min`` and ``max``. ``start``
    holds each group's initial value. If ``inclusive`` is false, the current row is excluded.
    """
    labelled = slices.label(rows).withColumns({output_col: value, "_is_row": lit(True)})
    totals = labelled.groupBy(*by, SLICE).agg(agg_func(output_col).alias(output_col))
    with_offsets = labelled.unionByName(
        compute_slice_offsets(totals, by, output_col, agg_func, start),
        allowMissingColumns=True,
    )
    window = (
        Window.partitionBy(*by, SLICE)
        .orderBy(asc_nulls_first("_is_row"), *slices.order)
        .rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1)
    )
    return (
        slices.gather(with_offsets)
        .withColumn(output_col, agg_func(output_col).over(window))
        .filter("_is_row")
        .drop(SLICE, "_is_row")
    )


def with_row_number(
    rows: DataFrame,
    slices: RangeSlices,
    output_col: str,
    *,
    by: Sequence[str] = (),
    after: int = 0,
) -> DataFrame:
    """Add ``output_col`` with consecutive row numbers within each group, starting at ``after + 1``."""
    numbered = with_running_aggregate(
        rows, slices, output_col, F.sum, lit(1).cast("bigint"), by=by
    )
    return numbered.withColumn(output_col, col(output_col) + after)


def top_n_per_group(
    rows: DataFrame, by: Sequence[str], order_by: Sequence[Column], top_n: int
) -> DataFrame:
    """Return the first ``top_n`` rows per group in the given order, with their one-based rank in ``place``.

    Spark also applies the limit before the shuffle, so large groups are not shuffled in full.
    """
    rank = row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    top_rows = rows.withColumn("place", rank).filter(col("place") <= top_n)
    return top_rows.withColumn("place", col("place").cast("bigint"))


def get_latest_rows(
    rows: DataFrame, keys: Sequence[str], version_col: str
) -> DataFrame:
    """Deduplicate a changelog to the latest row per key. Rows with the same key and version must be identical.

    Each column is aggregated separately so that Spark can prune unused columns.
    """
    latest_values = [
        max_by(column, version_col).alias(column)
        for column in rows.columns
        if column not in keys
    ]
    return rows.groupBy(*keys).agg(*latest_values)


def _compute_boundaries(
    sort_keys: DataFrame, row_count: int, slice_count: int, quantiles: Sequence[int]
) -> list[dict]:
    if row_count == 0:
        return []
    if len(quantiles) >= _QUANTILES_PER_SLICE * slice_count:
        sample = pa.table([quantiles], sort_keys.columns)
    else:
        sample_size = min(_SAMPLES_PER_SLICE * slice_count, _MAX_SAMPLES)
        sample = sort_keys.sample(min(1.0, sample_size / row_count), seed=0).toArrow()
    sorted_sample = sample.sort_by(
        [(column, "ascending") for column in sort_keys.columns]
    )
    indices = sorted(
        {len(sorted_sample) * i // slice_count for i in range(1, slice_count)} - {0}
    )
    return sorted_sample.take(indices).to_pylist() if indices else []


def _slice_number(sort_keys: DataFrame, boundaries: list[dict]) -> Column:
    """Return the number of boundaries at or below each row's sort key, using binary search."""
    if not boundaries:
        return lit(0)
    key = struct(*sort_keys.columns)
    boundary_array = from_json(
        lit(json.dumps(boundaries, default=str)), ArrayType(sort_keys.schema)
    )
    strides = [1 << bit for bit in reversed(range(len(boundaries).bit_length()))]
    return aggregate(
        lit(strides),
        lit(0),
        lambda acc, stride: when(
            key >= get(boundary_array, acc + stride - 1), acc + stride
        ).otherwise(acc),
    )
