"""Recreate sources from exported tables: replay logs as streams, and restore folders and object stores."""

from collections.abc import Callable, Sequence
from itertools import zip_longest

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, sha1
from pyspark.sql.streaming import StreamingQuery

from termtide.operators.ordering import SLICE, RangeSlices
from termtide.partitioning import repartition_if_small
from termtide.sources.files import write_files
from termtide.sources.paths import SharedPath
from termtide.sources.scratch import create_scratch_folder
from termtide.sources.stores import FileStore, HashedStore

REPLAY_BATCHES = 3


def write_replay_batches(
    log_df: DataFrame, num_batches: int = REPLAY_BATCHES
) -> list[SharedPath]:
    """Write a log as consecutive ``seq`` ranges of roughly equal size, and return their folders in order."""
    folder = (
        SharedPath(log_df.sparkSession, create_scratch_folder(log_df.sparkSession))
        / "waves"
    )
    slices = RangeSlices(log_df, "seq", count=num_batches)
    # Spark may read even gigabytes as just one split per core, and such a log already has enough parallelism.
    has_enough_partitions = (
        log_df.rdd.getNumPartitions()
        > log_df.sparkSession.sparkContext.defaultParallelism / 2
    )
    slices.label(
        log_df if has_enough_partitions else repartition_if_small(log_df)
    ).write.parquet(str(folder), partitionBy=SLICE)
    return [
        batch_path
        for number in range(slices.count)
        if (batch_path := folder / f"{SLICE}={number}").exists()
    ]


def replay_logs(
    log_dfs: Sequence[DataFrame],
    start_query: Callable[[list[str]], StreamingQuery],
    num_batches: int = REPLAY_BATCHES,
) -> None:
    """Start a streaming query with one topic per log, replay one batch from each log at a time, then stop the query."""
    topics = [
        SharedPath(log_df.sparkSession, create_scratch_folder(log_df.sparkSession))
        for log_df in log_dfs
    ]
    pending_batches = [write_replay_batches(log_df, num_batches) for log_df in log_dfs]
    query = start_query([f"{topic}/wave-*" for topic in topics])
    try:
        for number, batch_paths in enumerate(zip_longest(*pending_batches)):
            for topic, batch_path in zip(topics, batch_paths):
                if batch_path:
                    batch_path.rename_to(topic / f"wave-{number}")
            query.processAllAvailable()
    finally:
        query.stop()


def restore_topics(log_df: DataFrame) -> list[str]:
    """Write a log partitioned by ``topic`` and return the partition folders, or one empty folder for an empty log."""
    folder = (
        SharedPath(log_df.sparkSession, create_scratch_folder(log_df.sparkSession))
        / "topics"
    )
    repartition_if_small(log_df).withColumn("input", sha1("topic")).write.parquet(
        str(folder), partitionBy="input"
    )
    return folder.sub_folders() or [str(folder)]


def restore_folder(files_df: DataFrame, folder: str | None = None) -> str:
    """Write rows of ``file_path`` and ``body`` as files in ``folder`` (a new one by default) and return its path."""
    folder = folder or create_scratch_folder(files_df.sparkSession)
    write_files(repartition_if_small(files_df), folder, col("file_path"), col("body"))
    return folder


def create_store(spark: SparkSession, *buckets: str) -> FileStore:
    """Create a temporary object store with the given empty buckets."""
    root = SharedPath(spark, create_scratch_folder(spark))
    for bucket in buckets:
        (root / bucket).make_folder()
    return HashedStore(spark, str(root))


def restore_store(objects_df: DataFrame, *buckets: str) -> FileStore:
    """Create an object store from rows of ``object_uri`` and ``body``. The given buckets are created even if empty."""
    store = create_store(objects_df.sparkSession, *buckets)
    store.put(repartition_if_small(objects_df), col("object_uri"), col("body"))
    return store
