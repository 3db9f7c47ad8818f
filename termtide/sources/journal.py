"""Job output stored as numbered batches of tables, each batch published with an atomic rename.

::

    <output>/batch-00000001/scores/part-....parquet
    <output>/batch-00000001/term_counts/part-....parquet
    <output>/batch-00000001/_progress.json

A batch's results and state updates are committed atomically, and published data is never
overwritten. A job can therefore stop safely at any point, readers see only complete batches, and
downstream stages can consume ``<output>/batch-*/<table>`` as a regular file stream. Like Spark's own
streaming checkpoints, this requires storage with atomic renames and a single writer at a time.
"""

import bisect
import json
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager, nullcontext
from dataclasses import KW_ONLY, dataclass, field

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    lit,
    when,
)
from pyspark.sql.types import StructField, StructType

from termtide.partitioning import measure_table_size
from termtide.sources.paths import SharedPath
from termtide.sources.scratch import setting

BATCHES_PER_SNAPSHOT = 16
RETAINED_VERSIONS = 2
SMALL_STATE_BYTES = 64 * 1024 * 1024

_PROGRESS_FILE = "_progress.json"
_MAX_WRITERS_CONF = "spark.sql.maxConcurrentOutputFileWriters"
# A task's document keys overflow Parquet's default dictionary page, which would force plain encoding in every term row.
_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.dictionary.page.size": str(4 * 1024 * 1024),
    # Dictionary encoding is kept only if it shrinks the first page, so that page needs more rows than distinct keys.
    "parquet.page.size": str(4 * 1024 * 1024),
    "parquet.page.row.count.limit": "60000",
}


@dataclass(frozen=True)
class Table:
    """The definition of a job output table. Rows are sorted by ``sort_by`` within each partition on write."""

    name: str
    schema: str
    _: KW_ONLY
    file_format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict, hash=False)
    partition_by: str | None = None
    sort_by: tuple[str, ...] = ()
    is_published: bool = True

    @staticmethod
    def like(name: str, rows: DataFrame) -> "Table":
        """Define a table with the schema of ``rows``, making all columns nullable."""
        return Table(name, rows.schema.toNullable().toDDL())

    @property
    def working_copy(self) -> "Table":
        """A temporary table with the same schema, deleted before its batch is published."""
        return Table(f"working_{self.name}", self.schema, is_published=False)

    def topic(self, output: str) -> str:
        """Return the path glob that downstream stages use to read this table's published batches."""
        return f"{output}/batch-*/{self.name}"

    def save(self, rows: DataFrame, location: str) -> None:
        """Conform ``rows`` to this table's schema and write them to a folder that must not already exist."""
        conformed_df = rows.to(StructType.fromDDL(self.schema))
        if self.sort_by:
            conformed_df = conformed_df.sortWithinPartitions(*self.sort_by)
        options = (
            {**_PARQUET_OPTIONS, **self.options}
            if self.file_format == "parquet"
            else self.options
        )
        conformed_df.write.save(
            location, self.file_format, partitionBy=self.partition_by, **options
        )

    def load(self, spark: SparkSession, locations: list[str]) -> DataFrame:
        """Read the table from the given locations, or return an empty DataFrame if there are none."""
        if not locations:
            return spark.createDataFrame([], self.schema).filter("false")
        return spark.read.load(locations, self.file_format, self.schema)


@dataclass(frozen=True)
class StateTable(Table):
    """A state table stored as per-batch deltas.

    ``merge`` reduces any number of deltas to the current state, and must accept its own output as input.
    A snapshot is saved every ``BATCHES_PER_SNAPSHOT`` batches, so reads don't have to scan the full history.
    """

    merge: Callable[[DataFrame], DataFrame]

    @property
    def snapshot(self) -> Table:
        return Table(f"{self.name}_snapshot", self.schema)


class Journal:
    """The log of published batches in one output folder."""

    def __init__(self, spark: SparkSession, output: str):
        self.spark = spark
        self.output = SharedPath(spark, output)
        self._last_batch = 0
        self._own_versions: dict[str, list[SharedPath]] = {}

    def last_batch(self) -> int:
        """Return the latest batch number, or 0 if there are no batches. Numbering starts at 1."""
        stride = 1
        while stride:
            if (self.output / _batch_name(self._last_batch + stride)).exists():
                self._last_batch += stride
                stride *= 2
            else:
                stride //= 2
        return self._last_batch

    def progress(self, number: int | None = None) -> dict:
        """Return the job's progress metadata, such as the document count, as of a batch (the latest by default)."""
        number = self.last_batch() if number is None else number
        return (
            json.loads(
                (self.output / f"{_batch_name(number)}/{_PROGRESS_FILE}").read_text()
            )
            if number
            else {}
        )

    def batches_before(self, predicate: Callable[[dict], bool]) -> int:
        """Count the batches before the progress first satisfies ``predicate``, which must hold for all later batches."""
        batch_numbers = range(1, self.last_batch() + 1)
        return bisect.bisect_left(
            batch_numbers, True, key=lambda number: predicate(self.progress(number))
        )

    def read(self, table: Table, after: int = 0, until: int | None = None) -> DataFrame:
        """Read the rows appended to the table by batches in the range ``(after, until]`` (all batches by default)."""
        return table.load(self.spark, self._locations(table, after, until))

    def read_latest(self, table: Table) -> DataFrame:
        """Read the table from the latest batch. For a table rewritten in full, this is its current version."""
        latest_batch = self.last_batch()
        return table.load(
            self.spark, [self._location(table, latest_batch)] if latest_batch else []
        )

    def read_files(self, table: Table, files: Iterable[tuple[int, str]]) -> DataFrame:
        """Read specific data files of the table, given as (batch number, file name) pairs."""
        return table.load(
            self.spark,
            [f"{self._location(table, number)}/{name}" for number, name in files],
        )

    def read_state(
        self, state: StateTable, needed: DataFrame | None = None
    ) -> DataFrame:
        """Read the current merged state. If ``needed`` keys are given, rows for other keys may be omitted."""
        return state.merge(self.read_unmerged(state, needed))

    def read_unmerged(
        self, state: StateTable, needed: DataFrame | None = None
    ) -> DataFrame:
        """Read the latest state snapshot and subsequent deltas, for callers that merge them in their own shuffle.

        Large state is semi-joined to the ``needed`` keys if they can be broadcast, so a small batch doesn't shuffle it all.
        """
        snapshot_batch = self.progress().get(state.snapshot.name, 0)
        locations = (
            [self._location(state.snapshot, snapshot_batch)] if snapshot_batch else []
        ) + self._locations(state, after=snapshot_batch)
        state_df = state.load(self.spark, locations)
        if (
            needed is None
            or sum(SharedPath(self.spark, location).size() for location in locations)
            <= SMALL_STATE_BYTES
        ):
            return state_df
        keys_df = needed.distinct()
        return (
            state_df.join(broadcast(keys_df), keys_df.columns, "left_semi")
            if measure_table_size(keys_df).fits_broadcast
            else state_df
        )

    @contextmanager
    def next_batch(self) -> Iterator["Batch"]:
        """Stage a batch in a hidden folder and publish it if the ``with`` block exits without an error."""
        staging_path = self.output / f"_draft-{uuid.uuid4().hex}"
        batch = Batch(self, self.last_batch() + 1, staging_path)
        published_path = self.output / _batch_name(batch.number)
        try:
            yield batch
            batch.finish()
            staging_path.rename_to(published_path)
        except BaseException:
            batch.abandon()
            staging_path.remove()
            raise
        for table in batch.replaced:
            version_paths = self._own_versions.setdefault(table.name, [])
            version_paths.append(published_path / table.name)
            if len(version_paths) > RETAINED_VERSIONS:
                version_paths.pop(0).remove()

    def _location(self, table: Table, number: int) -> str:
        return f"{self.output}/{_batch_name(number)}/{table.name}"

    def _locations(
        self, table: Table, after: int, until: int | None = None
    ) -> list[str]:
        return [
            self._location(table, number)
            for number in range(after + 1, (until or self.last_batch()) + 1)
        ]


class Batch:
    """A staged batch. Its writes are not visible through the journal until it is published."""

    def __init__(self, journal: Journal, number: int, staging_path: SharedPath):
        self.journal = journal
        self.number = number
        self.progress = journal.progress(number - 1)
        self.replaced: list[Table] = []
        self._draft = staging_path
        self._written: list[Table] = []
        self._pool = ThreadPoolExecutor()
        self._background: list[Future] = []

    def write(self, table: Table, rows: DataFrame) -> DataFrame:
        """Write ``rows`` using the table's schema and return a DataFrame that reads them back."""
        table.save(rows, self._location(table))
        self._written.append(table)
        return self.read(table)

    def read(self, table: Table) -> DataFrame:
        """Read a table written by this batch. The DataFrame is valid only until the batch ends."""
        return table.load(self.journal.spark, [self._location(table)])

    def add(self, table: Table, rows: DataFrame) -> None:
        """Write a table in a background thread, concurrently with the rest of the batch."""
        write = inheritable_thread_target(self.journal.spark)(self.write)
        self._background.append(self._pool.submit(write, table, rows))

    def split(
        self,
        rows: DataFrame,
        routes: Mapping[Table, Column],
        rest: Table,
        copies: Mapping[Table, Column] | None = None,
    ) -> DataFrame:
        """Route each row to the first matching table in ``routes``. Write unmatched rows to ``rest`` and return them.

        Routing takes a single pass, so each row is routed to exactly one table even if the input is nondeterministic.
        Each row is also copied to every matching table in ``copies``. The extra rows would make sorting expensive, so
        ``copies`` disables the sort: each task keeps one file open per table and writes rows in input order.
        """
        tables = [*routes, rest, *(copies or ())]
        route = coalesce(
            *[when(condition, table.name) for table, condition in routes.items()],
            lit(rest.name),
        )
        tables_by_column: dict[StructField, list[str]] = {}
        for table in tables:
            for column in StructType.fromDDL(table.schema):
                tables_by_column.setdefault(column, []).append(table.name)
        columns = [
            when(col("route").isin(table_names), col(column.name))
            .cast(column.dataType)
            .alias(column.name)
            for column, table_names in tables_by_column.items()
        ]
        routed_path = self._draft / "routed"
        if copies:
            targets = array(
                route,
                *[when(condition, table.name) for table, condition in copies.items()],
            )
            routed_df = (
                rows.withColumn("route", explode(targets))
                .filter("route IS NOT NULL")
                .select("route", *columns)
            )
        else:
            routed_df = rows.withColumn("route", route).select("route", *columns)
            routed_df = routed_df.sortWithinPartitions("route", *rest.sort_by)
        # Spark falls back to sorting as soon as a task reaches the concurrent writer limit.
        with (
            setting(rows.sparkSession, _MAX_WRITERS_CONF, str(len(tables) + 1))
            if copies
            else nullcontext()
        ):
            routed_df.write.options(**_PARQUET_OPTIONS).parquet(
                str(routed_path), partitionBy="route"
            )
        for table in tables:
            partition_path = routed_path / f"route={table.name}"
            partition_path.make_folder()
            partition_path.rename_to(self._draft / table.name)
            self._written.append(table)
        routed_path.remove()
        return self.read(rest)

    def stash(self, rows: DataFrame) -> DataFrame:
        """Materialize an intermediate result on shared storage for several tables to reuse until the batch ends."""
        return self.write(Table.like(uuid.uuid4().hex, rows).working_copy, rows)

    def stash_and_count(self, rows: DataFrame) -> tuple[DataFrame, int]:
        """Materialize the rows with ``stash`` and count them in the same pass."""
        observation = Observation()
        return (
            self.stash(rows.observe(observation, count("*").alias("rows"))),
            observation.get["rows"],
        )

    def replace(self, table: Table, rows: DataFrame) -> None:
        """Write a full new version of a table. After publishing, expired versions written by this run are deleted."""
        self.add(table, rows)
        self.replaced.append(table)

    def finish(self) -> None:
        """Wait for all writes, delete temporary tables, then save any due snapshots and the progress metadata."""
        self._pool.shutdown()
        for future in self._background:
            future.result()
        for table in list(self._written):
            if not table.is_published:
                (self._draft / table.name).remove()
            elif isinstance(table, StateTable):
                self._save_snapshot_if_due(table)
        (self._draft / _PROGRESS_FILE).write_text(json.dumps(self.progress))

    def abandon(self) -> None:
        """Cancel pending writes and wait for in-flight writes to finish."""
        self._pool.shutdown(cancel_futures=True)

    def _save_snapshot_if_due(self, state: StateTable) -> None:
        if (
            self.number - self.progress.get(state.snapshot.name, 0)
            >= BATCHES_PER_SNAPSHOT
        ):
            self.write(
                state.snapshot,
                state.merge(
                    self.journal.read_unmerged(state).unionByName(self.read(state))
                ),
            )
            self.progress[state.snapshot.name] = self.number
            self.replaced.append(state.snapshot)

    def _location(self, table: Table) -> str:
        return f"{self._draft}/{table.name}"


def publish(
    spark: SparkSession, output: str, tables: Mapping[Table, DataFrame]
) -> Journal:
    """Publish the tables atomically as the next batch in ``output``."""
    journal = Journal(spark, output)
    with journal.next_batch() as batch:
        for table, df in tables.items():
            batch.add(table, df)
    return journal


def _batch_name(number: int) -> str:
    return f"batch-{number:08d}"
