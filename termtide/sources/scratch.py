"""Scratch storage in the cluster's shared checkpoint folder, where data survives executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from termtide.sources.paths import SharedPath

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the configured checkpoint folder (``spark.checkpoint.dir``). Only local mode may leave it unset."""
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if folder is None:
        if context.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="termtide-")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(folder)
    return folder


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize the DataFrame and truncate its lineage with a reliable checkpoint."""
    get_checkpoint_folder(rows.sparkSession)
    return rows.checkpoint()


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty shared folder that is deleted when the Spark application exits."""
    folder = (
        SharedPath(spark, get_checkpoint_folder(spark)) / f"termtide-{uuid.uuid4().hex}"
    )
    folder.make_folder()
    folder.remove_when_application_ends()
    return str(folder)


def store(rows: DataFrame, max_records_per_file: int = 0) -> DataFrame:
    """Materialize the DataFrame as a Parquet table that is deleted when the application exits.

    Unlike a checkpoint, the table is compressed and supports column pruning.
    """
    return Workspace(rows.sparkSession).store(rows, max_records_per_file)


class Workspace:
    """A scratch folder for one computation's intermediate tables, deleted when the ``with`` block exits."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self._folder = SharedPath(spark, create_scratch_folder(spark))
        self._tables: dict[DataFrame, SharedPath] = {}

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_) -> None:
        self._folder.remove()

    def store(self, rows: DataFrame, max_records_per_file: int = 0) -> DataFrame:
        """Write the DataFrame to Parquet and read it back, truncating its lineage and freeing its shuffle files."""
        path = self._folder / uuid.uuid4().hex
        with setting(rows.sparkSession, _SHUFFLE_CLEANUP_CONF, "true"):
            rows.write.option("maxRecordsPerFile", max_records_per_file).parquet(
                str(path), compression="zstd"
            )
        table = self.spark.read.schema(rows.schema).parquet(str(path))
        self._tables[table] = path
        return table

    def release(self, *tables: DataFrame) -> None:
        """Delete stored tables that are no longer needed, such as the result of a previous iteration."""
        for table in tables:
            self._tables.pop(table).remove()


@contextmanager
def setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Override a session config value for the duration of a ``with`` block."""
    previous_value = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(key)
        elif previous_value != value:
            spark.conf.set(key, previous_value)
