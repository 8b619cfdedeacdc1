"""Run reference SQL in DuckDB to compute the expected result of a corpus query."""

import duckdb

from tests.llm.corpora import sort_rows


def run_reference_sql(sql, folder):
    connection = duckdb.connect()
    for name in ("documents", "conversations", "benchmark"):
        connection.read_parquet(str(folder / f"{name}.parquet")).create_view(name)
    return sort_rows(connection.sql(sql).fetchall())
