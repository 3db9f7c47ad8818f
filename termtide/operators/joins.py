"""Skew-aware lookup joins for data where a few hot keys, such as common terms, account for most matches."""

from collections.abc import Callable
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    floor,
    least,
    lit,
    log2,
    pmod,
    sequence,
    xxhash64,
)

from termtide.partitioning import (
    MAX_TASKS,
    TableSize,
    measure_table_size,
    estimate_row_bytes,
)
from termtide.sources.scratch import store

ROWS_PER_SALT = 250_000

# More salts than this would only replicate a key's lookup rows further without reducing skew.
_SALTS_PER_PARTITION = 8
_TIERS_PER_DOUBLING = 16


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    key: str,
    how: str = "inner",
    *,
    salt_by: Column | str,
    row_counts: DataFrame | None = None,
) -> DataFrame:
    """Perform an inner or left join, broadcasting ``table`` if its measured size allows and salting otherwise."""
    if measure_table_size(table).fits_broadcast:
        return rows.join(broadcast(table), key, how)
    return salted_join(rows, table, key, how, salt_by=salt_by, row_counts=row_counts)


def partial_broadcast_join(
    rows: DataFrame,
    table: DataFrame,
    key: str,
    how: str = "inner",
    *,
    salt_by: Column | str,
    row_counts: DataFrame,
    regroup: Callable[[DataFrame], DataFrame] = lambda rows: rows,
) -> DataFrame:
    """Like ``lookup_join``, but for a large table, broadcast the most frequent join keys and shuffle only the rest.

    ``row_counts`` must include every key in ``rows``, and ``rows`` may be evaluated twice. ``regroup``
    repartitions the shuffled rows to match the partitioning of the broadcast-joined rows.
    """
    if measure_table_size(table).fits_broadcast:
        return rows.join(broadcast(table), key, how)
    key_counts = row_counts.select(key, col("count").alias("_wanted"))
    with_counts = store(
        key_counts.join(
            table.withColumn("_found", lit(True)).hint("merge"), key, "left"
        )
    )
    is_common = broadcast_key_filter(with_counts, key, "_wanted")
    lookup = with_counts.filter("_found") if how == "inner" else with_counts
    common_lookup, rare_lookup = (
        lookup.filter(condition).select(table.columns)
        for condition in (is_common, ~is_common)
    )
    rare_rows = rows.join(
        broadcast(with_counts.filter(is_common).select(key)), key, "left_anti"
    )
    shuffled = salted_join(
        rare_rows, rare_lookup, key, how, salt_by=salt_by, row_counts=row_counts
    )
    return rows.join(broadcast(common_lookup), key).unionByName(regroup(shuffled))


def broadcast_key_filter(table: DataFrame, key: str, count: str) -> Column:
    """Build a filter for the keys with the highest positive ``count`` that fit in a broadcast, excluding that column."""
    tier = floor(log2(count)) * _TIERS_PER_DOUBLING + pmod(
        xxhash64(key), lit(_TIERS_PER_DOUBLING)
    )
    tier_sizes = dict(
        sorted(
            table.groupBy(tier)
            .agg(F.sum(estimate_row_bytes(table.drop(count))))
            .collect(),
            reverse=True,
        )
    )
    broadcast_tiers = [
        tier_id
        for tier_id, size in zip(tier_sizes, accumulate(tier_sizes.values()))
        if TableSize(0, size).fits_broadcast
    ]
    return tier >= min(broadcast_tiers, default=max(tier_sizes, default=0) + 1)


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    key: str,
    how: str = "inner",
    *,
    salt_by: Column | str,
    row_counts: DataFrame | None = None,
    rows_per_salt: int | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """Perform an inner or left shuffle join, salting each hot key into groups of about ``rows_per_salt`` rows.

    A hot key's rows are distributed by the hash of ``salt_by`` and its ``table`` rows are replicated per salt.
    Null can also be a hot key. All other keys join as usual. Pass ``row_counts`` (each key's ``count``
    in ``rows``) to avoid an extra scan. Set ``tasks`` to fix the partition count and prevent Spark from
    coalescing partitions with small input but large output.
    """
    if row_counts is None:
        row_counts = rows.groupBy(key).count()
    num_partitions = tasks or int(
        rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    hot_keys = _find_hot_keys(
        row_counts, key, rows_per_salt or ROWS_PER_SALT, num_partitions
    )
    join_keys = [key]
    if hot_keys is not None:
        salt_count = coalesce("_salts", lit(1))

        def add_salt(df: DataFrame, salt: Column) -> DataFrame:
            with_salt_counts = df.join(
                broadcast(hot_keys), col(key).eqNullSafe(col("_hot_key")), "left"
            )
            return with_salt_counts.select(*df.columns, salt.alias("_salt"))

        rows = add_salt(rows, pmod(xxhash64(salt_by), salt_count))
        table = add_salt(table, explode(sequence(lit(0), salt_count - 1)))
        join_keys.append("_salt")
    if tasks is not None:
        rows = rows.repartition(tasks, *join_keys)
        table = table.repartition(tasks, *join_keys)
    return rows.join(table.hint("merge"), join_keys, how).drop("_salt")


def _find_hot_keys(
    row_counts: DataFrame, key: str, rows_per_salt: int, num_partitions: int
) -> DataFrame | None:
    """Find the keys that need salting, and collect them once so both sides of the join use the same set.

    To bound the result size, a hot key must account for more than ``1 / MAX_TASKS`` of the frequent keys' rows.
    """
    frequent_keys = row_counts.filter(col("count") > rows_per_salt)
    total_rows = frequent_keys.agg(F.sum("count")).first()[0]
    if total_rows is None:
        return None
    salt_count = least(
        ceil(col("count") / rows_per_salt), lit(_SALTS_PER_PARTITION * num_partitions)
    )
    hot_keys = (
        frequent_keys.filter(col("count") > total_rows / MAX_TASKS)
        .select(key, salt_count)
        .toDF("_hot_key", "_salts")
    )
    return row_counts.sparkSession.createDataFrame(hot_keys.toArrow(), hot_keys.schema)
