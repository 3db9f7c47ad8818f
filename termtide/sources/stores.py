"""Object stores for documents and oversized values, addressed as ``s3://<bucket>/<key>``."""

import posixpath
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, lit, overlay, sha2, when

from termtide.functions.uris import SCHEME, extract_key, strip_prefix
from termtide.operators.joins import salted_join
from termtide.partitioning import DOCUMENTS_PER_TASK, measure_table_size, task_count
from termtide.sources import files

# Every joined row carries a full object body, so the row threshold for salting a hot key is low.
ROWS_PER_COPY = 100


class ObjectStore(Protocol):
    def fetch(self, rows: DataFrame, uri: str) -> DataFrame:
        """Add a ``body`` column with the bytes of the object exactly matching column ``uri``, or null if none does."""


class FileStore:
    """An object store backed by S3 (root ``s3://``) or by any shared folder with one subfolder per bucket.

    Tasks read and write individual objects, so cost scales with the number of input rows rather than the store's size.
    """

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self.root = files.qualify_path(spark, root)

    def require_bucket(self, bucket: str) -> None:
        """Raise if the bucket doesn't exist. Jobs call this before writing so that a typo can't create a new bucket."""
        if not files.is_folder(posixpath.join(self.root, bucket)):
            raise FileNotFoundError(f"There is no bucket {bucket} in {self.root}")

    def probe(self, rows: DataFrame, uri: str) -> DataFrame:
        """Add an ``is_stored`` column indicating whether the object referenced by column ``uri`` exists."""
        return files.with_is_stored(rows, self.root, self._place(col(uri)))

    def fetch(self, rows: DataFrame, uri: str) -> DataFrame:
        return files.read_files(rows, self.root, self._place(col(uri)))

    def put(self, rows: DataFrame, uri: Column, body: Column | files.FileBody) -> int:
        """Write each row's body to its URI, skipping existing objects, and return the number of objects written."""
        return files.write_files(rows, self.root, self._place(uri), body)

    def _place(self, uri: Column) -> Column:
        return when(extract_key(uri).isNotNull(), strip_prefix(uri, SCHEME))


class HashedStore(FileStore):
    """A folder-backed store that names each file by the SHA-256 hash of its URI.

    It supports any valid object key, including keys that can't be used as file paths: folder markers,
    keys containing ``//`` or ``..``, and conflicting pairs such as ``a`` and ``a/b``.
    """

    def _place(self, uri: Column) -> Column:
        return overlay(sha2(uri, 256), lit("/"), 3, 0)


class TableStore:
    """An object store backed by an exported table of ``object_uri`` and ``body``. Objects are fetched with a join."""

    def __init__(self, objects_df: DataFrame):
        self._objects = objects_df

    def fetch(self, rows: DataFrame, uri: str) -> DataFrame:
        """Add ``body`` with a salted left join. ``rows`` needs a ``seq`` column to spread hot keys across tasks."""
        with_uri_df = rows.filter(col(uri).isNotNull())
        null_uri_df = rows.filter(col(uri).isNull())
        objects_df = self._objects.select(col("object_uri").alias(uri), "body")
        keys_size = measure_table_size(with_uri_df.select(uri))
        if keys_size.fits_broadcast:
            objects_df = objects_df.join(
                broadcast(with_uri_df.select(uri)), uri, "left_semi"
            )
        num_partitions = task_count(
            rows.sparkSession, keys_size.rows, DOCUMENTS_PER_TASK
        )
        joined_df = salted_join(
            with_uri_df,
            objects_df,
            uri,
            "left",
            salt_by="seq",
            rows_per_salt=ROWS_PER_COPY,
            tasks=num_partitions,
        )
        return null_uri_df.unionByName(joined_df, allowMissingColumns=True)
