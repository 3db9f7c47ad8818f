"""Tests that Arrow batch sizes stay bounded regardless of how many files a task reads or writes."""

from unittest.mock import patch

import pyarrow as pa
from pyspark.sql.functions import col

from termtide.sources import files
from tests.support import make_df, write_files


def test_write_files_limits_arrow_batch_size(spark, tmp_path):
    files_df = spark.range(100, numPartitions=1).selectExpr(
        "string(id) AS path", "binary(rpad(id, 100000, '.')) AS body"
    )
    original_map_in_arrow = type(files_df).mapInArrow
    original_max_bytes = spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch")
    oversized_batch_count = spark.sparkContext.accumulator(0)

    def track_oversized_batches(batches):
        for batch in batches:
            oversized_batch_count.add(int(batch.nbytes > 2_000_000))
            yield batch

    def map_in_arrow_spy(df, write_batches, schema):
        return original_map_in_arrow(
            df, lambda batches: write_batches(track_oversized_batches(batches)), schema
        )

    with patch.object(type(files_df), "mapInArrow", map_in_arrow_spy):
        assert (
            files.write_files(files_df, str(tmp_path), files_df.path, files_df.body)
            == 100
        )
    assert oversized_batch_count.value == 0
    assert (tmp_path / "99").read_bytes() == b"99".ljust(100_000, b".")
    assert (
        spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch")
        == original_max_bytes
    )


def test_read_files_limits_arrow_batch_size(spark, tmp_path):
    bodies = {f"{i}.txt": bytes([i]) * 100_000 for i in range(100)} | {"empty.txt": b""}
    names = [*bodies, "missing.txt", None, *["7.txt"] * 200, "empty.txt"]
    names_df = make_df(spark, [], "name string")
    with patch.object(
        type(names_df),
        "mapInArrow",
        autospec=True,
        side_effect=type(names_df).mapInArrow,
    ) as map_in_arrow_spy:
        files.read_files(
            names_df, write_files(tmp_path / "source", bodies), col("name")
        )
    input_df, read_batches, _ = map_in_arrow_spy.call_args.args
    batches = list(
        read_batches(iter([pa.record_batch([names, names], input_df.columns)]))
    )
    assert pa.Table.from_batches(batches).to_pylist() == [
        {"name": name, "body": bodies.get(name)} for name in names
    ]
    assert max(batch.nbytes for batch in batches) < 2_000_000
