"""Column expressions for counting, weighting and ranking the terms of a lemma list."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_size,
    arrays_zip,
    coalesce,
    col,
    get,
    greatest,
    lit,
    log,
    rint,
    sequence,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    when,
)

TIE_DECIMALS = 9


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row even if ``func`` references it in an array lambda."""
    return aggregate(array(), value, lambda acc, _: acc, lambda acc: func(acc))


def term_counts(lemmas: Column | str) -> Column:
    """Return an array of ``(term, term_count)`` with one entry per distinct non-null lemma."""
    return bind_once(sort_array(lemmas, asc=False), _group_sorted_terms)


def term_positions(lemmas: Column | str) -> Column:
    """Return an array of ``(term, term_count, positions)`` for a list without nulls. Positions are 1-based."""
    indexed_terms = transform(
        lemmas, lambda term, i: struct(term.alias("term"), (i + 1).alias("position"))
    )

    def group_with_positions(ordered: Column) -> Column:
        def slice_positions(start: Column, length: Column) -> Column:
            return F.slice(ordered, start + 1, length)["position"].alias("positions")

        return bind_once(
            ordered["term"],
            lambda terms: _group_sorted_terms(terms, details=slice_positions),
        )

    return bind_once(sort_array(indexed_terms), group_with_positions)


def bigrams(lemmas: Column | str) -> Column:
    """Return an array of ``(term, next_term)`` for a list without nulls. The last ``next_term`` is null."""
    return arrays_zip(
        F.slice(lemmas, 1, size(lemmas)).alias("term"),
        F.slice(lemmas, 2, size(lemmas)).alias("next_term"),
    )


def lemma_count(lemmas: Column | str) -> Column:
    """Return the number of non-null lemmas, or null for a null list."""
    return array_size(array_compact(lemmas)).cast("bigint")


def idf(document_count: Column | int, document_frequency: Column) -> Column:
    """Return the inverse document frequency ``ln(N / df)``, without smoothing."""
    return log(lit(document_count) / document_frequency)


def l2_normalize(vector: Column) -> Column:
    """Scale an array of weights to unit L2 norm. Return null if all weights are zero."""
    norm = sqrt(aggregate(vector, lit(0.0), lambda acc, x: acc + x * x))
    return bind_once(
        norm, lambda norm: when(norm > 0, transform(vector, lambda x: x / norm))
    )


def rounded_sort_key(score: Column, decimals: int = TIE_DECIMALS) -> Column:
    """Return a sort key that treats scores as tied if they are equal when rounded to ``decimals`` places.

    Mathematically equal scores, like ``ln(9) / 2`` and ``ln(3)``, can differ due to floating-point error.
    """
    return rint(score * 10.0**decimals)


def term_ranking_struct(*extra_columns: str) -> Column:
    """Return a struct of ``term``, ``tf_idf`` and ``extra_columns`` that sorts by score, term, then those columns."""
    return struct(
        rounded_sort_key(col("tf_idf")).alias("rank"), "term", *extra_columns, "tf_idf"
    )


def _group_sorted_terms(
    ordered: Column, details: Callable[[Column, Column], Column] | None = None
) -> Column:
    """Run-length encode a sorted array (nulls last), returning one struct per run of equal terms."""
    positions = sequence(lit(1), greatest(size(ordered), lit(1)))
    run_ends = F.filter(
        positions, lambda pos: ~get(ordered, pos - 1).eqNullSafe(get(ordered, pos))
    )

    def encode_run(start: Column, end: Column) -> Column:
        fields = [
            get(ordered, start).alias("term"),
            (end - start).cast("bigint").alias("term_count"),
        ]
        return (
            struct(*fields, details(start, end - start)) if details else struct(*fields)
        )

    def encode_runs(ends: Column) -> Column:
        return transform(
            ends, lambda end, i: encode_run(coalesce(get(ends, i - 1), lit(0)), end)
        )

    return bind_once(run_ends, encode_runs)
