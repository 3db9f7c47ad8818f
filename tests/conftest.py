"""Shared fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from termtide.session import session_builder
from termtide.sources.tables import TABLE_SCHEMAS
from tests.odd_rows import EDGE_CASE_ROWS

pytest.register_assert_rewrite("tests.support")


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.default.parallelism": "4",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "10g",
        # The session runs thousands of queries and many streams, so avoid retaining their plans and class loaders.
        "spark.sql.ui.retainedExecutions": "10",
        "spark.ui.retainedJobs": "100",
        "spark.ui.retainedStages": "100",
        "spark.sql.artifact.isolation.enabled": "false",
        # Tests are too short to benefit from the optimizing JIT compiler, which would only compete for CPU.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        # The data spans this time zone's DST transition on 10 March 2024, which must not affect any result.
        "spark.sql.session.timeZone": "America/New_York",
    }
    # Retry failed tasks, as a cluster would.
    session = (
        session_builder("tests").master("local[*,2]").config(map=settings).getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def samples() -> Path:
    """Return the directory containing the sample data at three scale factors."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(samples, tmp_path_factory) -> str:
    """Return a temporary directory containing the smallest sample tables with edge-case rows appended."""
    output_dir = tmp_path_factory.mktemp("data")
    for name in TABLE_SCHEMAS:
        table = pq.read_table(samples / "sf0.001" / f"{name}.parquet")
        edge_cases = [
            dict(zip(table.column_names, row)) for row in EDGE_CASE_ROWS[name]
        ]
        pq.write_table(
            pa.concat_tables([table, pa.Table.from_pylist(edge_cases, table.schema)]),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


@pytest.fixture(scope="session")
def sql(data_dir):
    """Yield a function that runs a DuckDB statement against the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        yield connection.sql
