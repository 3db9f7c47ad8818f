"""Point-in-time TF-IDF, computed as of each record's arrival.

The input is a lemma log: rows with a unique ``seq`` and a ``lemmas`` array. A row with a non-null array
is a *record*, even if the array is empty or its key has appeared before. For each term in a record,

* ``tf`` is its count divided by the record's maximum term count,
* ``document_count`` is the number of records up to and including this one,
* ``df`` is the number of those records that contain the term, and
* ``tf_idf`` is ``tf * ln(document_count / df)``.

Later records never update a score, so all scores of the first record are zero.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    array_repeat,
    array_union,
    asc_nulls_first,
    avg,
    coalesce,
    col,
    concat,
    count_if,
    explode,
    greatest,
    inline,
    lead,
    lit,
    row_number,
    size,
    struct,
    to_date,
    when,
)

from termtide.functions.terms import bind_once, idf, lemma_count, term_counts
from termtide.operators.joins import lookup_join
from termtide.operators.ordering import (
    SLICE,
    RangeSlices,
    compute_slice_offsets,
    with_running_aggregate,
    with_row_number,
)
from termtide.operators.top_terms import score_sort_order
from termtide.partitioning import DOCUMENTS_PER_TASK
from termtide.sources.scratch import materialize

# Maps an array column to structs of ``term``, ``term_count`` and any extra columns for the exploded term rows.
TermCounter = Callable[[str], Column]


@dataclass(frozen=True)
class CorpusCounts:
    """Scoring state from earlier records: the document count and a table of ``term`` and ``df``."""

    document_count: int = 0
    terms: DataFrame | None = None


EMPTY_CORPUS = CorpusCounts()


def drop_tombstones(log: DataFrame) -> DataFrame:
    """Drop rows with null ``lemmas``, which mark deleted keys and are excluded from all counts."""
    return log.filter(col("lemmas").isNotNull())


def build_arrival_slices(
    log: DataFrame, row_count: int | None = None, quantiles: Sequence[int] | None = None
) -> RangeSlices:
    """Build range slices over ``seq``, sized for rows that contain full lemma arrays."""
    return RangeSlices(
        log,
        "seq",
        rows_per_slice=DOCUMENTS_PER_TASK,
        row_count=row_count,
        quantiles=quantiles,
    )


def explode_term_frequencies(
    records: DataFrame, count: TermCounter = term_counts
) -> DataFrame:
    """Explode ``lemmas`` into one row per distinct ``term`` with its ``term_count`` and ``tf``, without a shuffle."""
    passthrough_cols = [column for column in records.columns if column != "lemmas"]

    def with_max_count(counts: Column) -> Column:
        return array(
            struct(
                counts.alias("counts"),
                array_max(counts["term_count"]).alias("max_count"),
            )
        )

    with_counts = records.select(
        *passthrough_cols, inline(bind_once(count("lemmas"), with_max_count))
    )
    terms = with_counts.select(*passthrough_cols, "max_count", inline("counts"))
    return terms.withColumn("tf", col("term_count") / col("max_count")).drop(
        "max_count"
    )


def compute_record_sizes(records: DataFrame) -> DataFrame:
    """Replace ``lemmas`` with ``lemma_count``, ``distinct_terms`` and ``max_count``; all are 0 for an empty array."""
    with_counts = records.withColumn("counts", term_counts("lemmas")["term_count"])
    size_cols = {
        "lemma_count": lemma_count("lemmas"),
        "distinct_terms": size("counts").cast("bigint"),
        "max_count": coalesce(array_max("counts"), lit(0)),
    }
    return with_counts.withColumns(size_cols).drop("lemmas", "counts")


def compute_document_frequencies(records: DataFrame) -> DataFrame:
    """Return each ``term`` with ``df``, the number of records that contain it."""
    record_terms = records.select(
        explode(array_distinct("lemmas")).alias("term")
    ).filter(col("term").isNotNull())
    return record_terms.groupBy("term").agg(F.count("*").alias("df"))


def with_document_count(
    log: DataFrame, prior_count: int = 0, slices: RangeSlices | None = None
) -> DataFrame:
    """Drop tombstones and add an inclusive running ``document_count`` that continues from ``prior_count``."""
    return with_row_number(
        drop_tombstones(log),
        slices or build_arrival_slices(log),
        "document_count",
        after=prior_count,
    )


def compute_group_document_frequencies(
    records: DataFrame, *group_cols: str
) -> DataFrame:
    """Compute ``df`` per group and ``term``. An extra row with a null term holds each group's record count."""
    terms_and_null = array_union("lemmas", array(lit(None).cast("string")))
    record_terms = records.select(*group_cols, explode(terms_and_null).alias("term"))
    return record_terms.groupBy("term", *group_cols).agg(F.count("*").alias("df"))


def compute_running_counts(
    records: DataFrame,
    slices: RangeSlices,
    prior_counts: CorpusCounts = EMPTY_CORPUS,
    *,
    per: Sequence[str] = (),
    count: TermCounter = term_counts,
    subtotals: bool = False,
) -> DataFrame:
    """Return the ``explode_term_frequencies`` rows with running ``document_count`` and ``df``, in slice order.

    Counts continue from ``prior_counts`` and are computed separately for each group of the ``per`` columns.
    With ``subtotals``, the ``slice`` column is kept and a term's last row in each slice has ``slice_df``,
    the term's row count in that slice.

    Records are shuffled to their slice before being exploded, along with one seed row for each offset from
    earlier slices. All remaining work is local to the slice, so the far more numerous term rows are never shuffled.
    """
    labelled = slices.label(records)
    slice_totals = compute_group_document_frequencies(labelled, *per, SLICE)
    seeds = compute_slice_offsets(
        slice_totals, ["term", *per], "df", F.sum, prior_counts.terms
    ).select(
        *per,
        SLICE,
        array("term").alias("lemmas"),
        when(col("term").isNull(), col("df")).alias("document_count"),
        "df",
    )
    increments = labelled.withColumns({"document_count": lit(1), "df": lit(1)})
    seeded = slices.gather(increments.unionByName(seeds, allowMissingColumns=True))

    def seeds_first_window(*partition_cols: str) -> WindowSpec:
        return Window.partitionBy(*partition_cols, *per, SLICE).orderBy(
            *map(asc_nulls_first, slices.order)
        )

    def running_total(agg_expr: Column, *partition_cols: str) -> Column:
        return agg_expr.over(
            seeds_first_window(*partition_cols).rowsBetween(
                Window.unboundedPreceding, Window.currentRow
            )
        )

    numbered = seeded.withColumn(
        "document_count",
        running_total(F.sum("document_count")) + prior_counts.document_count,
    )
    order_col = col(slices.order[0])
    count_cols = {"df": running_total(F.sum("df"), "term")}
    if subtotals:
        is_last = lead(order_col).over(seeds_first_window("term")).isNull()
        count_cols["slice_df"] = when(
            is_last, running_total(F.count(order_col), "term")
        )
    with_counts = (
        explode_term_frequencies(numbered, count)
        .withColumns(count_cols)
        .filter(order_col.isNotNull())
    )
    return with_counts if subtotals else with_counts.drop(SLICE)


def compute_arrival_scores(
    log: DataFrame,
    prior_counts: CorpusCounts = EMPTY_CORPUS,
    *,
    slices: RangeSlices | None = None,
    per: Sequence[str] = (),
    record_rows: bool = False,
    subtotals: bool = False,
) -> DataFrame:
    """Return one row per record and term with ``tf``, ``document_count``, ``df``, ``idf`` and ``tf_idf``.

    With ``record_rows``, every record, even an empty one, also gets a null-term row with its ``document_count``.
    See ``compute_running_counts`` for ``subtotals``.
    """
    slices = slices or build_arrival_slices(log)
    term_counter = _term_counts_and_record if record_rows else term_counts
    return _with_tf_idf(
        compute_running_counts(
            drop_tombstones(log),
            slices,
            prior_counts,
            per=per,
            count=term_counter,
            subtotals=subtotals,
        )
    )


def mark_best_scores(scores: DataFrame) -> DataFrame:
    """Flag each record's top-scoring row as ``is_best`` and order each ``slice`` by record, using a single sort."""
    rank = row_number().over(
        Window.partitionBy("seq", SLICE).orderBy(*score_sort_order("tf_idf"))
    )
    # Recompute the weights after the sort so that they don't use sort memory.
    return _with_tf_idf(scores.withColumn("is_best", rank == 1)).sortWithinPartitions(
        "seq"
    )


def _with_tf_idf(counts: DataFrame) -> DataFrame:
    with_idf = counts.withColumn("idf", idf(col("document_count"), col("df")))
    return with_idf.withColumn("tf_idf", col("tf") * col("idf"))


def _term_counts_and_record(lemmas: str) -> Column:
    """Return the term counts plus a null-term entry for the record. Seed rows (null ``seq``) need no extra entry."""
    null_term_entry = struct(
        lit(None).cast("string").alias("term"),
        lit(None).cast("bigint").alias("term_count"),
    )
    return concat(
        term_counts(lemmas),
        array_repeat(null_term_entry, col("seq").isNotNull().cast("int")),
    )


def score_stamped(
    frequencies: DataFrame,
    prior_term_counts: DataFrame | None = None,
    prior_lane_counts: DataFrame | None = None,
    persist: Callable[[DataFrame], DataFrame] = materialize,
) -> DataFrame:
    """Score term frequencies whose ``document_count`` was assigned upstream and may be stale.

    Each ``lane`` is a separate corpus. Its ``effective_count`` is the running maximum of ``document_count``
    and ``df``, so it never decreases and IDF is never negative. Counts continue from ``prior_term_counts``
    (``df`` by term and lane) and ``prior_lane_counts`` (``effective_count`` by lane). ``persist`` materializes
    an intermediate result that is read twice.
    """
    slices = RangeSlices(frequencies, "seq")
    increment = lit(1).cast("bigint")
    with_counts = persist(
        with_running_aggregate(
            frequencies,
            slices,
            "df",
            F.sum,
            increment,
            by=["term", "lane"],
            start=prior_term_counts,
        )
    )
    count_lower_bound = greatest("document_count", "df")
    corrected = with_running_aggregate(
        with_counts,
        slices,
        "effective_count",
        F.max,
        count_lower_bound,
        by=["lane"],
        start=prior_lane_counts,
    )
    return corrected.withColumn(
        "tf_idf", col("tf") * idf(col("effective_count"), col("df"))
    )


def summarize_stamp_repairs(scores: DataFrame) -> DataFrame:
    """Summarize how many stale document counts ``score_stamped`` corrected, and by how much, per lane and date."""
    shortfall = col("effective_count") - col("document_count")
    return scores.groupBy("lane", to_date("sent_at").alias("sent_date")).agg(
        F.count("*").alias("frequencies"),
        count_if(shortfall > 0).alias("repaired"),
        count_if(col("document_count") < col("df")).alias("negative_idfs_avoided"),
        F.max(shortfall).alias("max_shortfall"),
        avg(shortfall).alias("mean_shortfall"),
    )


def compute_corpus_counts(log: DataFrame) -> CorpusCounts:
    """Compute the document count and document frequencies over the entire log."""
    records = drop_tombstones(log)
    return CorpusCounts(
        records.count(), materialize(compute_document_frequencies(records))
    )


def score_as_next_arrival(records: DataFrame, corpus: CorpusCounts) -> DataFrame:
    """Score each record independently as if it arrived next. The output ``df`` is the unchanged corpus value."""
    joined = lookup_join(
        explode_term_frequencies(records),
        corpus.terms.select("term", "df"),
        "term",
        "left",
        salt_by="seq",
    )
    with_counts = joined.withColumn("df", coalesce("df", lit(0)))
    return with_counts.withColumn(
        "tf_idf", col("tf") * idf(corpus.document_count + 1, col("df") + 1)
    )
