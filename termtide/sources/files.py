"""List, read and write whole files from Spark tasks.

Spark's built-in file sources skip empty files and names that start with an underscore, and can't read
paths from a column. Document I/O must support all three cases, so it uses Arrow's file systems
instead. A location is a path or a URI such as ``file:/...``, ``hdfs://...`` or ``s3://...``.
"""

import errno
import fnmatch
import os
import posixpath
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from itertools import islice

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, format_string, length, lit, raise_error, when
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import BinaryType, BooleanType, StructField, StructType

from termtide.functions.text import decode_utf8
from termtide.partitioning import DOCUMENTS_PER_TASK, task_count
from termtide.sources.paths import SharedPath
from termtide.sources.scratch import setting, store

TEXT_FILE_GLOB = "*.txt"

_NAMES_PER_BATCH = 10_000
_FILES_PER_BATCH = 128
_BYTES_PER_BATCH = 1024 * 1024
_MAX_CONCURRENT_REQUESTS = 16
_ATOMIC_WRITE_FILESYSTEMS = ("s3", "gcs")


@dataclass(frozen=True)
class FileBody:
    """A lazy reference to the contents of the file at each row's ``path``, relative to ``folder``.

    Each file is read at write time, so its contents are never buffered in batches or passed through Spark.
    """

    folder: str
    path: Column


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the location with a URI scheme, resolving a bare path against Spark's default file system."""
    return location if "://" in location else str(SharedPath(spark, location))


def is_folder(location: str) -> bool:
    """Return whether a folder or bucket exists at a fully qualified location."""
    system, path = _open(location)
    return system.get_file_info(path).type == fs.FileType.Directory


def list_files(spark: SparkSession, folder: str, glob_pattern: str) -> DataFrame:
    """List the relative ``file_path`` of each file under ``folder`` matching a glob such as ``*.txt`` or ``*/*.txt``.

    As in a shell, globs are case-sensitive, ``*`` doesn't match a slash, and a leading dot must be matched explicitly.
    The subfolders at each depth are distributed across tasks. A single folder can only be listed sequentially,
    so all of its entry names, but no file contents, pass through one task.
    """
    root = qualify_path(spark, folder)
    patterns = glob_pattern.split("/")

    def make_lister(pattern: str, match_files: bool) -> Callable:
        def matches(name: str) -> bool:
            return fnmatch.fnmatchcase(name, pattern) and (
                pattern.startswith(".") or not name.startswith(".")
            )

        def list_children(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            system, base = _open(root)
            paths = (
                posixpath.join(parent, name)
                for batch in batches
                for parent in batch["file_path"].to_pylist()
                for name in filter(
                    matches,
                    _list_entries(system, posixpath.join(base, parent), match_files),
                )
            )
            while page := list(islice(paths, _NAMES_PER_BATCH)):
                yield pa.record_batch({"file_path": page})

        return list_children

    paths_df = spark.range(1, numPartitions=1).select(lit("").alias("file_path"))
    for depth, pattern in enumerate(patterns, 1):
        matched_df = paths_df.mapInArrow(
            make_lister(pattern, depth == len(patterns)), "file_path string"
        )
        paths_df = matched_df.repartition(
            spark.sparkContext.defaultParallelism, "file_path"
        )
    return paths_df


def read_files(df: DataFrame, root: str, path: Column) -> DataFrame:
    """Add a ``body`` column with the bytes of the file at ``path`` under ``root``, or null if it doesn't exist."""
    return _map_files(
        df, root, path, StructField("body", BinaryType()), _read_file_or_none
    )


def with_is_stored(df: DataFrame, root: str, path: Column) -> DataFrame:
    """Add an ``is_stored`` column indicating whether a file exists at ``path`` under ``root``."""
    return _map_files(df, root, path, StructField("is_stored", BooleanType()), _is_file)


def write_files(df: DataFrame, root: str, path: Column, body: Column | FileBody) -> int:
    """Write each row as a file under ``root`` and return the number of files written.

    Existing files are skipped and new files are written atomically, so tasks are safe to retry.
    """
    root = qualify_path(df.sparkSession, root)
    source_folder = (
        qualify_path(df.sparkSession, body.folder)
        if isinstance(body, FileBody)
        else None
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, base = _open(root)
        read_body = (
            partial(_read_listed_file, *_open(source_folder))
            if source_folder
            else bytes
        )

        def write_file(name: pa.Scalar, content: pa.Scalar) -> bool:
            return _write_if_absent(
                system, posixpath.join(base, name.as_py()), read_body(content.as_py())
            )

        with _concurrent_mapper(system) as map_fn:
            for batch in batches:
                yield pa.record_batch(
                    {
                        "written": [
                            sum(map_fn(write_file, batch["path"], batch["content"]))
                        ]
                    }
                )

    contents_df = df.select(
        _require_canonical_path(path).alias("path"),
        (_require_canonical_path(body.path) if source_folder else body).alias(
            "content"
        ),
    )
    # Default Arrow batches can hold thousands of file bodies, and workers retain the memory of their largest batches.
    with setting(
        df.sparkSession,
        "spark.sql.execution.arrow.maxBytesPerBatch",
        str(_BYTES_PER_BATCH),
    ):
        return (
            contents_df.mapInArrow(write_partition, "written bigint")
            .agg(F.sum("written"))
            .first()[0]
            or 0
        )


def scan_folder(
    spark: SparkSession, folder: str, glob_pattern: str = TEXT_FILE_GLOB
) -> DataFrame:
    """Read a folder's matching files into a DataFrame of ``file_path``, ``size_bytes`` and ``content``."""
    paths_df = store(list_files(spark, folder, glob_pattern))
    num_partitions = task_count(spark, paths_df.count(), DOCUMENTS_PER_TASK)
    files_df = read_files(
        paths_df.repartition(num_partitions, "file_path"), folder, col("file_path")
    )
    return files_df.where(col("body").isNotNull()).select(
        "file_path",
        length("body").cast("bigint").alias("size_bytes"),
        decode_utf8(col("body")).alias("content"),
    )


def _is_canonical_path(path: Column) -> Column:
    """Check that a relative path is in canonical form and cannot escape its root."""
    return ~path.rlike(r"(\A|/)\.{0,2}(/|\z)|\x00")


def _require_canonical_path(path: Column) -> Column:
    invalid_path_error = raise_error(
        format_string("Not a plain relative path: %s", path)
    )
    return when(_is_canonical_path(path), path).otherwise(invalid_path_error)


def _open(location: str) -> tuple[fs.FileSystem, str]:
    scheme, _, path = location.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + path.lstrip("/")
    if scheme in ("s3", "s3a"):
        return fs.S3FileSystem(), path.lstrip("/")
    return fs.FileSystem.from_uri(location)


@contextmanager
def _concurrent_mapper(system: fs.FileSystem) -> Iterator[Callable]:
    """Yield a ``map`` function, backed by a thread pool on remote file systems to hide I/O latency."""
    if isinstance(system, fs.LocalFileSystem):
        yield map
    else:
        with ThreadPoolExecutor(_MAX_CONCURRENT_REQUESTS) as pool:
            yield pool.map


def _map_files(
    df: DataFrame, root: str, path: Column, result_field: StructField, file_fn: Callable
) -> DataFrame:
    """Add a column with the result of ``file_fn`` for each row's path. Adjacent rows with the same path share a call."""
    root, arrow_type = qualify_path(df.sparkSession, root), to_arrow_type(
        result_field.dataType
    )

    def with_results(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, base = _open(root)
        with _concurrent_mapper(system) as map_fn:
            for batch in batches:
                remaining = pa.table(batch).drop_columns("_path")
                for results in _iter_result_batches(
                    batch["_path"].to_pylist(),
                    partial(map_fn, partial(file_fn, system, base)),
                ):
                    yield from remaining.slice(0, len(results)).append_column(
                        result_field.name, pa.array(results, arrow_type)
                    ).to_batches()
                    remaining = remaining.slice(len(results))

    validated_df = df.withColumn("_path", when(_is_canonical_path(path), path))
    return validated_df.mapInArrow(with_results, StructType([*df.schema, result_field]))


def _iter_result_batches(
    names: list[str | None], fetch_results: Callable
) -> Iterator[list]:
    """Yield the result for each name in batches, flushing as soon as a batch reaches the file count or byte limit."""
    cache, batch, batch_bytes = {}, [], 0
    for i, name in enumerate(names):
        if name not in cache:
            uncached = [
                next_name
                for next_name in dict.fromkeys(names[i : i + _MAX_CONCURRENT_REQUESTS])
                if next_name not in cache
            ]
            cache.update(zip(uncached, fetch_results(uncached)))
        batch.append(cache[name])
        batch_bytes += len(batch[-1]) if isinstance(batch[-1], bytes) else 0
        if (
            batch_bytes >= _BYTES_PER_BATCH
            or len(batch) == _FILES_PER_BATCH
            or i + 1 == len(names)
        ):
            yield batch
            cache = {
                next_name: cache[next_name]
                for next_name in names[i + 1 : i + _MAX_CONCURRENT_REQUESTS]
                if next_name in cache
            }
            batch, batch_bytes = [], 0


def _list_entries(
    system: fs.FileSystem, folder: str, match_files: bool
) -> Iterator[str]:
    """Yield file names if ``match_files`` is set, otherwise subfolder names. Arrow loads remote listings eagerly."""
    if isinstance(system, fs.LocalFileSystem):
        with os.scandir(folder) as entries:
            yield from (
                entry.name
                for entry in entries
                if (entry.is_file() if match_files else entry.is_dir())
            )
    else:
        entries = system.get_file_info(fs.FileSelector(folder))
        yield from (
            entry.base_name for entry in entries if entry.is_file == match_files
        )


def _is_file(system: fs.FileSystem, base: str, name: str | None) -> bool:
    return name is not None and system.get_file_info(posixpath.join(base, name)).is_file


def _read_file_or_none(
    system: fs.FileSystem, base: str, name: str | None
) -> bytes | None:
    if name is None:
        return None
    path = posixpath.join(base, name)
    try:
        with system.open_input_file(path) as file:
            return file.read()
    except OSError as error:
        if error.errno == errno.ENAMETOOLONG or not system.get_file_info(path).is_file:
            return None
        raise


def _read_listed_file(system: fs.FileSystem, base: str, name: str) -> bytes:
    if (body := _read_file_or_none(system, base, name)) is None:
        raise FileNotFoundError(f"The file {name} vanished before it was uploaded")
    return body


def _write_if_absent(system: fs.FileSystem, path: str, body: bytes) -> bool:
    if system.get_file_info(path).is_file:
        return False
    write_path = path
    if system.type_name not in _ATOMIC_WRITE_FILESYSTEMS:
        folder = posixpath.dirname(path)
        system.create_dir(folder)
        write_path = f"{folder}/.{uuid.uuid4().hex}.draft"
    with system.open_output_stream(write_path, compression=None) as file:
        file.write(body)
    if write_path != path:
        system.move(write_path, path)
    return True
