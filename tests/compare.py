"""Order-insensitive comparison of query results with DuckDB results."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import duckdb
from pyspark.sql import DataFrame

SOURCE_TABLES = (
    "channels",
    "leads_funnel",
    "web_orders",
    "leads_funnel_refresh",
    "web_orders_refresh",
)


def duckdb_rows(source_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` over views of the extracts; return column names and rows."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in SOURCE_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{source_dir}/{name}.parquet')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _norm(value):
    if value is None:
        return (0, "")
    if isinstance(value, float):
        return (1, float(f"{value:.9g}"))
    if isinstance(value, Decimal):
        return (1, Decimal(value).normalize())
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return (1, value)
    return (1, value)


def normalized(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in row) for row in rows), key=repr)


def assert_same_rows(df: DataFrame, source_dir: str, sql: str) -> None:
    """The DataFrame holds the same multiset of rows, with the same column
    names in the same order, as the SQL over the extracts."""
    columns, expected = duckdb_rows(source_dir, sql)
    assert df.columns == list(columns), (df.columns, columns)
    actual = normalized(tuple(row) for row in df.collect())
    expected = normalized(expected)
    assert len(actual) == len(expected), (len(actual), len(expected))
    if actual != expected:
        missing = [r for r in expected if r not in set(actual)][:5]
        extra = [r for r in actual if r not in set(expected)][:5]
        raise AssertionError(f"rows differ; expected but missing: {missing}; unexpected: {extra}")
