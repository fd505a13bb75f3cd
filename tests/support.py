"""Test helpers for building small inputs and comparing results."""

from contextlib import contextmanager
from datetime import datetime, timedelta, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from linkloom import schemas
from linkloom.core.frames import create_local_df
from linkloom.core.partitions import LARGE_INPUT_SETTING

LARGE_INPUT_CONFIG = {
    LARGE_INPUT_SETTING: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def at(iso_string, seconds=0):
    """Parse an ISO 8601 string as a UTC datetime and offset it by ``seconds``."""
    return datetime.fromisoformat(iso_string).replace(tzinfo=timezone.utc) + timedelta(
        seconds=seconds
    )


def make_revision(user_id, page_id, seconds=0, **overrides):
    """Build a revision row whose defaults pass the revision filters, then apply ``overrides``."""
    row = {
        "user_id": user_id,
        "user_name": f"Editor{user_id}",
        "page_id": page_id,
        "page_title": f"Page {page_id}",
        "minor": False,
        "comment": None,
        "bytes": 100,
        "ts": at("2016-01-01", seconds),
    }
    return tuple({**row, **overrides}.values())


def edge_table(spark, edges):
    return create_local_df(spark, edges, schemas.EDGES)


def rows(df):
    """Collect all rows of a DataFrame as a sorted list of tuples."""
    return _sorted_tuples(df.toArrow())


def sort_rows(records):
    """Sort tuples in the same order as :func:`rows`: ascending, nulls first."""
    return sorted(records, key=_sort_key)


def read_column(data_dir, table, column):
    return pq.read_table(Path(data_dir, f"{table}.parquet"))[column].to_pylist()


def write_lines(path, lines):
    Path(path).write_text(
        "".join(line + "\n" for line in lines), encoding="utf-8", newline=""
    )
    return str(path)


def read_output_lines(folder):
    contents = [
        part_file.read_bytes().decode() for part_file in Path(folder).glob("part-*")
    ]
    return sorted(line for text in contents for line in text.split("\n")[:-1])


def physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def settings(spark, values):
    """Temporarily set Spark session config values, restoring the originals on exit."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def run_sql(data_dir, sql):
    """Run a DuckDB query over the Parquet tables in ``data_dir`` and return the sorted rows."""
    with _connect_duckdb(data_dir) as conn:
        return _sorted_tuples(conn.sql(sql).to_arrow_table())


def assert_matches_sql(df, data_dir, sql):
    """Assert that ``df`` has the same column names, types and rows as the DuckDB query result."""
    actual = df if isinstance(df, pa.Table) else df.toArrow()
    with _connect_duckdb(data_dir) as conn:
        relation = conn.sql(sql)
        assert actual.column_names == relation.columns
        assert conn.from_arrow(actual).types == relation.types
        expected = _sorted_tuples(relation.to_arrow_table())
    expected_approx = [
        tuple(
            pytest.approx(value) if isinstance(value, float) else value for value in row
        )
        for row in expected
    ]
    assert _sorted_tuples(actual) == expected_approx


def _connect_duckdb(data_dir):
    conn = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        conn.read_parquet(str(path)).create_view(path.stem)
    return conn


def _sorted_tuples(table):
    return sort_rows(zip(*(column.to_pylist() for column in table.columns)))


def _sort_key(value):
    if isinstance(value, (tuple, list)):
        return 1, [_sort_key(item) for item in value]
    return (0, 0) if value is None else (1, value)
