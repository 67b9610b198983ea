from __future__ import annotations

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from orbitscreen.llm import queries, queries_sql
from orbitscreen.sources.inputs import input_path
from tests.compare import assert_same_rows


def run_sql(sql: str, data_dir: str, **table_overrides: pa.Table) -> list[dict]:
    tables = {
        name: pq.read_table(input_path(data_dir, name))
        for name in ("documents", "benchmark", "embeddings")
    }
    with duckdb.connect() as connection:
        for name, table in (tables | table_overrides).items():
            connection.register(name, table)
        return connection.sql(sql).to_arrow_table().to_pylist()


@pytest.mark.parametrize(
    "name", ["benchmark_contamination", "document_duplicates", "embedding_duplicates"]
)
def test_query_matches_reference_sql(spark, sample_dir, name):
    assert_same_rows(
        getattr(queries, name)(spark, sample_dir),
        run_sql(getattr(queries_sql, name.upper()), sample_dir),
    )
