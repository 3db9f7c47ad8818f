"""Vocabulary statistics and daily term trends for a lemma log."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    flatten,
    inline,
    lead,
    lit,
    struct,
    to_date,
    transform,
    unix_date,
    when,
)

from termtide.functions.terms import idf
from termtide.operators.joins import lookup_join
from termtide.operators.ordering import top_n_per_group
from termtide.operators.scoring import (
    compute_group_document_frequencies,
    drop_tombstones,
)
from termtide.operators.top_terms import score_sort_order
from termtide.partitioning import DOCUMENTS_PER_TASK, task_count
from termtide.sources.scratch import materialize, store

VERSIONS_PER_ROW = 32

_COUNT_COLUMNS = ("occurrences", "df", "key_count")


def dictionary(log: DataFrame) -> DataFrame:
    """Return one row per term with its IDF over all records (``idf``) and over distinct keys (``key_idf``)."""
    records = drop_tombstones(log).select("seq", "doc_key", "lemmas")
    version_counts = store(
        records.groupBy("doc_key").agg(
            count("*").alias("count"), F.min("seq").alias("busy_key")
        )
    )
    record_count, key_count = version_counts.agg(
        coalesce(F.sum("count"), lit(0)), count("*")
    ).first()
    partial_counts = (
        _explode_term_counts(records, version_counts, record_count)
        .groupBy("term", "busy_key")
        .agg(
            *(F.sum(name).alias(name) for name in _COUNT_COLUMNS),
            F.min("seq").alias("seq")
        )
    )
    counts = partial_counts.groupBy("term").agg(
        F.sum("occurrences").alias("occurrences"),
        F.sum("df").alias("df"),
        F.sum(when(col("busy_key").isNull(), col("key_count")).otherwise(1)).alias(
            "key_count"
        ),
        F.min("seq").alias("first_seq"),
    )
    return counts.withColumns(
        {
            "idf": idf(record_count, col("df")),
            "key_idf": idf(key_count, col("key_count")),
        }
    )


def compute_daily_idf(log: DataFrame) -> DataFrame:
    """Return one row per term and date on which it occurs, with cumulative counts and IDF as of that date."""
    daily_records, daily_terms = _compute_daily_counts(log)
    corpus_sizes = daily_records.select(
        "sent_date",
        F.sum("records").over(Window.orderBy("sent_date")).alias("document_count"),
    )
    term_window = Window.partitionBy("term").orderBy("sent_date")
    running_totals = daily_terms.withColumns(
        {
            "df": F.sum("day_df").over(term_window),
            "next_date": lead("sent_date").over(term_window),
        }
    )
    joined = lookup_join(
        running_totals, materialize(corpus_sizes), "sent_date", salt_by="term"
    )
    with_idf = joined.withColumn("idf", idf(col("document_count"), col("df")))
    return with_idf.select(
        "term", "sent_date", "day_df", "df", "document_count", "idf", "next_date"
    )


def find_trending_terms(
    log: DataFrame, top_n: int, min_day_df: int, lookback_days: int = 7
) -> DataFrame:
    """Return each date's ``top_n`` terms by ``lift``.

    Lift is a term's share of that date's records divided by its smoothed share over the preceding ``lookback_days``.
    """
    daily_records, daily_terms = _compute_daily_counts(log)
    lookback_window = Window.orderBy(unix_date("sent_date")).rangeBetween(
        -lookback_days, -1
    )
    volumes = daily_records.withColumn(
        "week_records", F.sum("records").over(lookback_window)
    ).filter(col("week_records") > 0)
    lookback_doc_freq = coalesce(
        F.sum("day_df").over(lookback_window.partitionBy("term")), lit(0)
    )
    candidates = daily_terms.withColumn("week_df", lookback_doc_freq).filter(
        col("day_df") >= min_day_df
    )
    lift = (col("day_df") / col("records")) / (
        (col("week_df") + 1) / (col("week_records") + 1)
    )
    with_lift = lookup_join(
        candidates, materialize(volumes), "sent_date", salt_by="term"
    ).withColumn("lift", lift)
    top_terms = top_n_per_group(
        with_lift, ["sent_date"], score_sort_order("lift"), top_n
    )
    return top_terms.select("sent_date", "place", "term", "day_df", "week_df", "lift")


def with_sent_date(log: DataFrame) -> DataFrame:
    """Drop tombstones and add ``sent_date``, which is based on event time even for late-arriving records."""
    return drop_tombstones(log).withColumn("sent_date", to_date("sent_at"))


def _explode_term_counts(
    records: DataFrame, version_counts: DataFrame, record_count: int
) -> DataFrame:
    """Emit one row per occurrence of a ``term``, per record that contains it, and per key that ever contained it.

    Lemma arrays are shuffled before being exploded and are collected into one row per key. To avoid skew,
    the versions of a hot key stay in separate rows and share a ``busy_key``, later used to count the key once.
    """

    def build_counter_struct(
        counter_name: str, terms: Column, seq: Column | None = None
    ) -> Column:
        indicators = (
            lit(int(counter_name == column)).alias(column) for column in _COUNT_COLUMNS
        )
        return struct(
            terms.alias("terms"), lit(seq).cast("bigint").alias("seq"), *indicators
        )

    hot_keys = version_counts.filter(col("count") > VERSIONS_PER_ROW)
    flagged = lookup_join(
        records,
        hot_keys.drop("count"),
        "doc_key",
        "left",
        salt_by="seq",
        row_counts=hot_keys,
    )
    salted = flagged.withColumn("part", when(col("busy_key").isNotNull(), col("seq")))
    repartitioned = salted.repartition(
        task_count(records.sparkSession, record_count, DOCUMENTS_PER_TASK),
        "doc_key",
        "part",
    )
    grouped = repartitioned.groupBy("doc_key", "part", "busy_key").agg(
        collect_list(struct("seq", "lemmas")).alias("lists")
    )
    lemmas = flatten("lists.lemmas")
    key_counters = array(
        build_counter_struct("occurrences", lemmas),
        build_counter_struct("key_count", array_distinct(lemmas)),
    )
    record_counters = transform(
        "lists",
        lambda record: build_counter_struct(
            "df", array_distinct(record["lemmas"]), record["seq"]
        ),
    )
    counters = grouped.select("busy_key", inline(concat(key_counters, record_counters)))
    return (
        counters.withColumn("term", explode("terms"))
        .drop("terms")
        .filter(col("term").isNotNull())
    )


def _compute_daily_counts(log: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return a small table of ``records`` per date and a table of ``day_df`` per term and date."""
    counts = materialize(
        compute_group_document_frequencies(with_sent_date(log), "sent_date")
    )
    daily_records = counts.filter(col("term").isNull()).select(
        "sent_date", col("df").alias("records")
    )
    return daily_records, counts.filter(col("term").isNotNull()).withColumnRenamed(
        "df", "day_df"
    )
