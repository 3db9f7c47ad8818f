"""Incremental scoring. Scheduled runs, backfills and the continuous scorers all follow the same pattern:
score the new records against the saved counts, then add the records to those counts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit, max_by, when

from termtide import schemas
from termtide.operators.ordering import get_latest_rows, approx_key_quantiles
from termtide.operators.scoring import (
    CorpusCounts,
    compute_arrival_scores,
    build_arrival_slices,
    mark_best_scores,
)
from termtide.operators.top_terms import top_term_per_key, find_improved_top_terms
from termtide.sources.journal import Batch, Journal, StateTable, Table, publish
from termtide.sources.scratch import Workspace


def _merge_term_counts(changes: DataFrame) -> DataFrame:
    return changes.groupBy("term").agg(
        F.sum("df").alias("df"),
        F.max("last_seq").alias("last_seq"),
        max_by("last_tf_idf", "last_seq").alias("last_tf_idf"),
    )


SCORES = Table(
    "scores",
    "seq bigint, sent_at timestamp_ntz, doc_key string, term string, "
    "tf double, document_count bigint, df bigint, idf double, tf_idf double",
    # Sorting keeps a record's rows adjacent, so their repeated values compress well here and in any copy.
    sort_by=("seq",),
)
TERM_FREQUENCIES = Table(
    "term_frequencies",
    "term string, seq bigint, doc_key string, tf double, document_count bigint",
)
DOCUMENT_COUNTS = Table(
    "document_counts", "seq bigint, topic string, doc_key string, document_count bigint"
)
PROCESSED_SEQS = Table("taken_in", "seq bigint")
NULL_LISTS = Table("null_lists", schemas.ENVELOPE)
TERM_COUNTS = StateTable(
    "term_counts",
    "term string, df bigint, last_seq bigint, last_tf_idf double",
    _merge_term_counts,
)
TOP_TERMS = StateTable(
    "top_terms",
    f"{schemas.SCORE}, batch bigint",
    lambda df: get_latest_rows(df, ["doc_key"], "batch"),
)

# The small subsets of scores needed to update state: the highest per record, and the latest per term in each slice.
_BEST_SCORES = Table("best_scores", f"seq bigint, {schemas.SCORE}").working_copy
_LAST_SCORES = Table(
    "last_scores", "term string, slice_df bigint, seq bigint, tf_idf double"
).working_copy


class BatchInput:
    """The input log rows for one batch, with summary statistics computed in a single pass."""

    def __init__(self, log: DataFrame):
        self.log = log
        summary = log.agg(
            count("*"),
            count("lemmas"),
            F.min("seq"),
            F.max("seq"),
            approx_key_quantiles("seq"),
        ).first()
        self.row_count, self.record_count, self.first_seq, self.last_seq, quantiles = (
            summary
        )
        self.slices = build_arrival_slices(log, self.row_count, quantiles)


def score_with_saved_counts(
    counts_journal: Journal,
    batch: Batch,
    batch_input: BatchInput,
    *,
    record_rows: bool = False,
    subtotals: bool = False,
) -> DataFrame:
    """Score the input against the counts saved in a journal, and advance the batch's progress past the input."""
    prior_doc_count = counts_journal.progress().get("document_count", 0)
    term_counts = counts_journal.read_unmerged(
        TERM_COUNTS, needed=batch_input.log.select(explode("lemmas").alias("term"))
    )
    last_seqs = [
        seq
        for seq in (batch.progress.get("last_seq"), batch_input.last_seq)
        if seq is not None
    ]
    batch.progress.update(
        document_count=prior_doc_count + batch_input.record_count,
        last_seq=max(last_seqs, default=None),
    )
    saved_counts = CorpusCounts(prior_doc_count, term_counts)
    return compute_arrival_scores(
        batch_input.log,
        saved_counts,
        slices=batch_input.slices,
        record_rows=record_rows,
        subtotals=subtotals,
    )


def compute_term_count_deltas(
    scores: DataFrame, weight: str | None = None
) -> DataFrame:
    """Aggregate scores into deltas for the saved term counts. Each row adds 1, or its ``weight`` column if given."""
    increments = scores.select("term", weight or lit(1), "seq", "tf_idf")
    return _merge_term_counts(increments.toDF("term", "df", "last_seq", "last_tf_idf"))


def score_and_update_counts(batch: Batch, batch_input: BatchInput) -> DataFrame:
    """Score the input, update the counts in the same batch, and return the scores."""
    scores = batch.write(
        SCORES, score_with_saved_counts(batch.journal, batch, batch_input)
    )
    batch.add(TERM_COUNTS, compute_term_count_deltas(scores))
    return scores


def compute_top_term_changes(batch: Batch, scores: DataFrame) -> DataFrame:
    """Return a changelog row for each key where the new scores improve on the published top term."""
    published = batch.journal.read_unmerged(TOP_TERMS, needed=scores.select("doc_key"))
    return find_improved_top_terms(scores, published).withColumn(
        "batch", lit(batch.number)
    )


def update_top_terms(batch: Batch, scores: DataFrame) -> None:
    batch.add(TOP_TERMS, compute_top_term_changes(batch, scores))


def score_batch(
    batch: Batch, log: DataFrame, batch_input: BatchInput | None = None
) -> None:
    """Write a batch's document counts, term frequencies, scores and top terms, and quarantine null lemma lists.

    A single pass scores the records, writes their document counts and extracts the scores needed to update state.
    Only the term frequencies require rereading all scores, which is cheaper than writing two large tables at once.
    Pass a precomputed ``batch_input`` to avoid an extra scan of the log.
    """
    scored = score_with_saved_counts(
        batch.journal,
        batch,
        batch_input or BatchInput(log),
        record_rows=True,
        subtotals=True,
    )
    is_score = col("term").isNotNull()
    # Scores are published without their topic, so null it out to keep it out of the sort.
    marked = mark_best_scores(scored.withColumn("topic", when(~is_score, col("topic"))))
    rows = marked.unionByName(
        log.filter(col("lemmas").isNull()), allowMissingColumns=True
    )
    routes = {NULL_LISTS: col("document_count").isNull(), DOCUMENT_COUNTS: ~is_score}
    copies = {
        _BEST_SCORES: is_score & col("is_best"),
        _LAST_SCORES: is_score & col("slice_df").isNotNull(),
    }
    scores = batch.split(rows, routes, rest=SCORES, copies=copies)
    batch.add(
        TERM_COUNTS,
        compute_term_count_deltas(batch.read(_LAST_SCORES), weight="slice_df"),
    )
    batch.add(TERM_FREQUENCIES, scores)
    update_top_terms(batch, batch.read(_BEST_SCORES))


def filter_unscored(
    log: DataFrame,
    output: Journal,
    last_seq: int | None,
    until: int | None = None,
    batch_input: BatchInput | None = None,
) -> DataFrame:
    """Return the rows not yet processed into ``output``, whose high-water mark is ``last_seq``.

    An older row may still be unprocessed, such as a recovered dead letter. With no older rows, return ``log`` itself.
    Pass a precomputed ``batch_input`` to avoid an extra scan of the log.
    """
    if last_seq is None:
        return log
    first_seq = (
        batch_input.first_seq if batch_input else log.agg(F.min("seq")).first()[0]
    )
    if first_seq is None or first_seq > last_seq:
        return log
    return log.join(
        output.read(PROCESSED_SEQS, until=until).filter(col("seq") >= first_seq),
        "seq",
        "left_anti",
    )


def rescore_log(log: DataFrame, output: str) -> Journal:
    """Recompute the scores for the entire log and publish them as a new version of the score table."""
    return publish(log.sparkSession, output, {SCORES: compute_arrival_scores(log)})


def backfill(history: DataFrame, output: str) -> Journal:
    """Score historical records as the first output batch, from which the continuous scorer can resume.

    This operation is idempotent.
    """
    journal = Journal(history.sparkSession, output)
    if "backfilled_to" not in journal.progress():
        if journal.last_batch():
            raise ValueError(f"Cannot backfill {output}: it already holds later scores")
        with journal.next_batch() as batch:
            batch.add(PROCESSED_SEQS, history)
            score_batch(batch, history)
            batch.progress["backfilled_to"] = batch.progress["last_seq"]
    return journal


def score_increment(log: DataFrame, state_path: str, output: str) -> None:
    """Run one scheduled increment: append scores and top terms for the new rows, and update the saved counts.

    Previously scored rows are skipped, so it is safe to rerun or to pass the entire log. Late-arriving
    rows are scored as if they arrived now. The counts are derived from the published scores, so if a run
    fails between the two commits, the next run recovers them.
    """
    counts_journal = Journal(log.sparkSession, state_path)
    scores_journal = Journal(log.sparkSession, output)
    _recover_counts(counts_journal, scores_journal)
    new_rows = filter_unscored(
        log, scores_journal, scores_journal.progress().get("last_seq")
    )
    with Workspace(log.sparkSession) as workspace:
        batch_input = BatchInput(log if new_rows is log else workspace.store(new_rows))
        if batch_input.row_count:
            with scores_journal.next_batch() as batch:
                batch.add(PROCESSED_SEQS, batch_input.log)
                update_top_terms(
                    batch,
                    batch.write(
                        SCORES,
                        score_with_saved_counts(counts_journal, batch, batch_input),
                    ),
                )
                batch.progress["state_batch"] = counts_journal.last_batch() + 1
    _recover_counts(counts_journal, scores_journal)


def read_saved_counts(counts_journal: Journal) -> DataFrame:
    """Return each term's saved ``df``, ``last_seq`` and ``last_tf_idf``, with the overall ``document_count``."""
    document_count = lit(counts_journal.progress().get("document_count", 0)).cast(
        "bigint"
    )
    return counts_journal.read_state(TERM_COUNTS).withColumn(
        "document_count", document_count
    )


def read_record_outcomes(output: Journal) -> DataFrame:
    """Return each counted record with its top ``term`` and that term's ``tf_idf``, or nulls if it has no terms."""
    return output.read(DOCUMENT_COUNTS).join(
        top_term_per_key(output.read(SCORES), "seq"), "seq", "left"
    )


def _recover_counts(counts_journal: Journal, scores_journal: Journal) -> None:
    progress = scores_journal.progress()
    if progress.get("state_batch", 0) > counts_journal.last_batch():
        with counts_journal.next_batch() as batch:
            if batch.number != progress["state_batch"]:
                raise ValueError("The saved counts don't belong to these scores")
            batch.add(
                TERM_COUNTS,
                compute_term_count_deltas(scores_journal.read_latest(SCORES)),
            )
            batch.progress.update(
                document_count=progress["document_count"], last_seq=progress["last_seq"]
            )
