"""Helpers for building test inputs and comparing results."""

import json
import math
from datetime import date, datetime, timedelta, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from punchcard import FrameTables
from punchcard.sources.schemas import (
    BIGINT,
    DOUBLE,
    INT,
    SCHEMAS,
    STRING,
    TIMESTAMP,
    columns,
)

ALL_SCHEMAS = SCHEMAS | {
    "customer": columns(
        c_custkey=BIGINT, c_name=STRING, c_acctbal=DOUBLE, c_mktsegment=STRING
    ),
    "orders": columns(
        o_orderkey=BIGINT, o_custkey=BIGINT, o_totalprice=DOUBLE, o_orderdate=TIMESTAMP
    ),
    "lineitem": columns(
        l_linenumber=INT,
        l_orderkey=BIGINT,
        l_suppkey=BIGINT,
        l_extendedprice=DOUBLE,
        l_tax=DOUBLE,
    ),
    "supplier": columns(s_suppkey=BIGINT, s_name=STRING, s_nationkey=INT),
    "nation": columns(n_nationkey=INT, n_name=STRING, n_regionkey=INT),
    "region": columns(r_regionkey=INT, r_name=STRING),
    "part": columns(p_partkey=BIGINT),
}

FEED_START = datetime(2026, 4, 2, tzinfo=timezone.utc)

day = date.fromisoformat


def records(column_names, *rows):
    """Build a list of dicts from space-separated column names and row tuples."""
    return [dict(zip(column_names.split(), row, strict=True)) for row in rows]


def make_arrow_table(table_name, rows):
    """Build an Arrow table with its declared schema, filling missing columns with nulls."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(ALL_SCHEMAS[table_name]))


def make_df(spark, table_name, rows):
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), ALL_SCHEMAS[table_name]
    )


def make_tables(spark, **rows_by_table):
    """Create a DataFrame for every table, empty unless rows are provided."""
    return FrameTables(
        spark,
        {
            name: make_df(spark, name, rows_by_table.get(name, []))
            for name in ALL_SCHEMAS
        },
    )


def write_folder(folder, **rows_by_table):
    """Write every table as a Parquet directory, empty unless rows are provided."""
    for name in ALL_SCHEMAS:
        append_rows(folder, name, rows_by_table.get(name, []))
    return Path(folder)


def append_rows(folder, table_name, rows):
    """Append rows to a table as a new Parquet file."""
    table_dir = Path(folder) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    # Write to a temporary path, then rename, so a running stream never reads a partial file.
    temp_path = table_dir / "_unfinished"
    pq.write_table(make_arrow_table(table_name, rows), temp_path)
    temp_path.rename(table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet")


def make_change(seq, op, table, payload=None, **ids):
    """Build a change feed row committed ``seq`` seconds after ``FEED_START``."""
    return {
        "change_seq": seq,
        "table_name": table,
        "op": op,
        "payload": (
            json.dumps(payload, default=str) if isinstance(payload, dict) else payload
        ),
        "committed_at": FEED_START + timedelta(seconds=seq),
        **ids,
    }


def to_sorted_tuples(table):
    """Return the rows of a DataFrame or Arrow table as sorted tuples, nulls last."""
    table = table if isinstance(table, pa.Table) else table.toArrow()
    return sorted(
        zip(*(column.to_pylist() for column in table.columns)), key=_row_sort_key
    )


def _row_sort_key(row):
    non_floats = [
        (value is None, value) for value in row if not isinstance(value, float)
    ]
    non_float_keys = [
        (is_null, type(value).__name__, value) for is_null, value in non_floats
    ]
    return non_float_keys, [value for value in row if isinstance(value, float)]


def collect_by_key(df, key, *value_cols):
    """Collect a DataFrame into a dict indexed by the unique column ``key``.

    Values are scalars for one value column, tuples for several, or full row dicts for none.
    """
    rows = df.toArrow().to_pylist()
    assert len({row[key] for row in rows}) == len(rows)
    if len(value_cols) == 1:
        return {row[key]: row[value_cols[0]] for row in rows}
    return {
        row[key]: tuple(row[name] for name in value_cols) if value_cols else row
        for row in rows
    }


def connect_duckdb(folder):
    """Open a DuckDB connection with a view for each table in ``folder``."""
    connection = duckdb.connect()
    connection.sql("SET TimeZone = 'UTC'")
    for name in ALL_SCHEMAS:
        path = Path(folder) / f"{name}.parquet"
        files = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(files)).create_view(name)
    return connection


def assert_same_rows(actual, expected, label=""):
    """Assert that rows match in any order, comparing doubles with a tolerance of 1e-10."""
    actual = to_sorted_tuples(actual)
    expected = to_sorted_tuples(expected)
    assert len(actual) == len(
        expected
    ), f"{label}: {len(actual)} rows instead of {len(expected)}"
    for row, expected_row in zip(actual, expected):
        assert all(
            map(_values_match, row, expected_row)
        ), f"{label}: {row} instead of {expected_row}"


def _values_match(value, wanted):
    if isinstance(value, float) and isinstance(wanted, float):
        return math.isclose(value, wanted, rel_tol=1e-10, abs_tol=1e-10)
    return value == wanted


def assert_matches_sql(df, sql, folder):
    """Assert that ``df`` has the same columns, types and rows as the DuckDB result of ``sql``."""
    actual = df.toArrow()
    expected = connect_duckdb(folder).sql(sql).to_arrow_table()
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual, expected, Path(folder).name)


def get_physical_plan(df):
    """Return the physical plan as text. After an action, this is the final executed plan."""
    return df._jdf.queryExecution().executedPlan().toString()


def run_with_task_log(spark, log_dir, action):
    """Run ``action`` and return its result with per-task metrics from the Spark event log."""
    jvm, context = spark._jvm, spark._jsc.sc()
    conf = context.getConf().set("spark.eventLog.compress", "false")
    log_dir.mkdir()
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "measured", jvm.scala.Option.empty(), jvm.java.net.URI(log_dir.as_uri()), conf
    )
    context.listenerBus().waitUntilEmpty()
    listener.start()
    context.addSparkListener(listener)
    try:
        result = action()
        context.listenerBus().waitUntilEmpty()
    finally:
        context.removeSparkListener(listener)
        listener.stop()
    lines = [
        line
        for file in log_dir.rglob("events_*")
        for line in file.read_text().splitlines()
    ]
    task_metrics = [
        event["Task Metrics"]
        for event in map(json.loads, lines)
        if "Task Metrics" in event
    ]
    return result, task_metrics


def run_with_task_metrics(spark, log_dir, action):
    """Run ``action`` and return its result with the logged counts of rows read and shuffled."""
    result, task_metrics = run_with_task_log(spark, log_dir, action)
    rows_read = sum(task["Input Metrics"]["Records Read"] for task in task_metrics)
    rows_shuffled = sum(
        task["Shuffle Write Metrics"]["Shuffle Records Written"]
        for task in task_metrics
    )
    return result, rows_read, rows_shuffled
