"""Arrow rebatching utilities that keep a task's memory usage independent of input batch sizes and boundaries."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa


def split_ranges_by_weight(
    weights: np.ndarray, limit: int
) -> Iterator[tuple[int, int]]:
    """Return consecutive ``(start, stop)`` ranges whose total weight, excluding the last element, is below ``limit``."""
    prefix_sums = np.cumsum(weights) - weights
    starts = np.flatnonzero(np.diff(prefix_sums // limit, prepend=-1))
    return pairwise([*starts.tolist(), len(weights)])


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], min_rows: int
) -> Iterator[pa.RecordBatch]:
    """Coalesce the input into non-empty batches of at least ``min_rows`` rows. The last batch may be smaller."""
    buffer, row_count = [], 0
    for batch in batches:
        buffer.append(batch)
        row_count += len(batch)
        if row_count >= min_rows:
            yield pa.concat_batches(buffer)
            buffer, row_count = [], 0
    if row_count:
        yield pa.concat_batches(buffer)


def group_start_mask(keys: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each group of consecutive equal keys. ``keys`` must not be empty."""
    return np.concatenate([[True], keys[1:] != keys[:-1]])


def align_batches_to_groups(
    batches: Iterable[pa.RecordBatch],
    mark_group_starts: Callable[[pa.RecordBatch], np.ndarray],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield batches that contain only complete groups of consecutive rows, each with its group offsets.

    ``mark_group_starts`` returns a mask of the rows in a batch that start a group.
    """
    pending = []
    for input_batch in coalesce_batches(batches, 1):
        batch = pa.concat_batches([*pending, input_batch])
        offsets = np.flatnonzero(mark_group_starts(batch))
        if len(offsets) > 1:
            yield batch.slice(0, offsets[-1]), offsets
        pending = [batch.slice(offsets[-1])]
    for batch in pending:
        yield batch, np.array([0, len(batch)])


def split_lists(lists: pa.ListArray) -> list[np.ndarray]:
    """Return a NumPy view of each list. The elements must be numeric and non-null."""
    values = lists.values.to_numpy()
    return [
        values[start:stop]
        for start, stop in pairwise(lists.offsets.to_numpy().tolist())
    ]


def to_list_array(arrays: list[np.ndarray], dtype: type) -> pa.ListArray:
    """Combine NumPy arrays into an Arrow list array. This is the inverse of ``split_lists``."""
    offsets = np.cumsum([0, *map(len, arrays)], dtype=np.int32)
    return pa.ListArray.from_arrays(
        offsets,
        np.concatenate([np.empty(0, dtype), *arrays], dtype=dtype, casting="unsafe"),
    )
