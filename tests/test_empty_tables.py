"""Tests that every query handles empty input tables."""

import pyarrow.parquet as pq
import pytest

from termtide.plans.catalog import QUERIES
from termtide.plans.streams import document_count_stream
from termtide.sources.tables import TABLE_SCHEMAS
from tests.support import run_selected_queries


@pytest.fixture(scope="module")
def results(request, spark, samples, tmp_path_factory):
    empty_data_dir = tmp_path_factory.mktemp("empty")
    for name in TABLE_SCHEMAS:
        schema = pq.read_schema(samples / "sf0.001" / f"{name}.parquet")
        pq.write_table(schema.empty_table(), empty_data_dir / f"{name}.parquet")
    return run_selected_queries(request, spark, str(empty_data_dir))


@pytest.mark.parametrize("query", QUERIES.values())
def test_empty_tables_produce_empty_result(query, results):
    _, rows = results[query].result()
    assert rows == ([(0, 0)] if query is document_count_stream else [])
