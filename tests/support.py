"""Helpers for building small test inputs and comparing results."""

import random
import uuid
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager, suppress
from datetime import datetime, timedelta
from pathlib import Path
from unittest.mock import patch

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from termtide import partitioning, schemas
from termtide.operators import joins
from termtide.sources import journal, stores
from termtide.sources.paths import SharedPath
from termtide.sources.tables import TABLE_SCHEMAS

START_TIME = datetime(2024, 3, 1)


def make_arrow_table(rows: Iterable[tuple], schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def make_df(spark, rows: Iterable[tuple], schema: str) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def to_log_rows(records: Iterable[tuple]) -> list[tuple]:
    """Convert ``(seq, doc_key, *values)`` records to log rows timestamped ``seq`` hours after ``START_TIME``."""
    return [
        (seq, "topic", START_TIME + timedelta(hours=seq), key, *values)
        for seq, key, *values in records
    ]


def add_sequence_numbers(*entries: tuple, first: int = 1) -> list[tuple]:
    return [(seq, *entry) for seq, entry in enumerate(entries, first)]


def make_lemma_log(spark, records: Iterable[tuple]) -> DataFrame:
    return make_df(spark, to_log_rows(records), schemas.LEMMA_LIST)


def make_random_records(count: int, seed: int = 0) -> list[tuple]:
    """Generate lemma records with gaps in ``seq``, a hot key, a hot term, deletions, empty lists and null elements."""
    rng = random.Random(seed)
    terms = ["hot"] * 6 + [None] + [f"t{i}" for i in range(12)]
    keys = ["hot"] * 5 + list("abcdefghij")
    return [
        (
            seq,
            rng.choice(keys),
            None if rng.random() < 0.1 else rng.choices(terms, k=rng.randrange(6)),
        )
        for seq in sorted(rng.sample(range(10 * count), count))
    ]


def append_to_topic(
    topic_dir: Path, records: Iterable[tuple], schema: str = schemas.LEMMA_LIST
) -> list[str]:
    """Write records to a new Parquet file in the topic directory and return the list of topic paths to read."""
    topic_dir.mkdir(exist_ok=True)
    pq.write_table(
        make_arrow_table(to_log_rows(records), schema),
        topic_dir / f"{uuid.uuid4().hex}.parquet",
    )
    return [str(topic_dir)]


def write_tables(directory: Path, **tables: Iterable[tuple]) -> str:
    """Write each named table as Parquet in the layout the built-in queries expect."""
    for name, rows in tables.items():
        pq.write_table(
            make_arrow_table(rows, TABLE_SCHEMAS[name]), directory / f"{name}.parquet"
        )
    return str(directory)


def write_files(directory: Path, files: dict[str, bytes]) -> str:
    for name, body in files.items():
        (directory / name).parent.mkdir(parents=True, exist_ok=True)
        (directory / name).write_bytes(body)
    return str(directory)


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    table = (df.select(*columns) if columns else df).toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that the rows match in any order, comparing floats to nine significant digits."""

    def split_exact_and_floats(rows: Iterable[tuple]) -> tuple[list, list]:
        split_rows = sorted(
            (
                repr([v for v in row if not isinstance(v, float)]),
                [v for v in row if isinstance(v, float)],
            )
            for row in rows
        )
        return [exact for exact, _ in split_rows], [
            value for _, floats in split_rows for value in floats
        ]

    (actual_exact, actual_floats), (expected_exact, expected_floats) = (
        split_exact_and_floats(actual),
        split_exact_and_floats(expected),
    )
    assert actual_exact == expected_exact
    assert actual_floats == pytest.approx(expected_floats, rel=1e-9, abs=1e-12)


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def shuffled(spark) -> Iterator[Counter]:
    """Yield a counter of shuffle writes (``rows``, ``bytes``) and input ``rows_read`` for the block's Spark jobs.

    The counter is only populated after the block exits.
    """
    sc, io_metrics = spark.sparkContext, Counter()
    tracker = sc.statusTracker()
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield io_metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    for stage in {
        stage
        for job in tracker.getJobIdsForGroup(job_group)
        for stage in tracker.getJobInfo(job).stageIds
    }:
        # Long sessions evict skipped stages from the status store. They shuffled nothing, so ignore them.
        with suppress(Py4JJavaError):
            stage_metrics = sc._jsc.sc().statusStore().lastStageAttempt(stage)
            io_metrics.update(
                rows=stage_metrics.shuffleWriteRecords(),
                bytes=stage_metrics.shuffleWriteBytes(),
            )
            io_metrics.update(rows_read=stage_metrics.inputRecords())


@contextmanager
def stop_at_publishing(output: str, *, published: bool = False) -> Iterator[None]:
    """Inject and expect a failure just before a batch is published to ``output``, or just after if ``published``."""
    original_rename_to = SharedPath.rename_to

    def rename_or_fail(source: SharedPath, target: SharedPath) -> None:
        should_fail = f"{output}/batch-" in str(target)
        if published or not should_fail:
            original_rename_to(source, target)
        if should_fail:
            raise OSError("stopped on purpose")

    with patch.object(SharedPath, "rename_to", rename_or_fail), pytest.raises(
        Exception, match="stopped on purpose"
    ):
        yield


@contextmanager
def everything_large() -> Iterator[None]:
    """Lower thresholds so that small inputs exercise the large-input code paths: salted joins and snapshots."""
    with (
        patch.object(partitioning, "BROADCAST_BYTES", -1),
        patch.object(joins, "ROWS_PER_SALT", 5),
        patch.object(stores, "ROWS_PER_COPY", 1),
        patch.object(journal, "BATCHES_PER_SNAPSHOT", 2),
    ):
        yield


def run_selected_queries(request, spark, data_dir: str) -> dict[Callable, Future]:
    """Run the ``query`` of each selected test that uses the requesting fixture.

    Return a future of ``(dtypes, rows)`` for each query. The queries run concurrently because a single query
    on small tables leaves most cores idle.
    """

    def run_query(query: Callable) -> tuple[list, list]:
        result_df = query(spark, data_dir)
        return result_df.dtypes, collect_rows(result_df)

    tests = [test for test in request.session.items if test.module is request.module]
    queries = [
        test.callspec.params["query"]
        for test in tests
        if request.fixturename in test.fixturenames
    ]
    with ThreadPoolExecutor(4) as pool:
        return {query: pool.submit(run_query, query) for query in queries}
