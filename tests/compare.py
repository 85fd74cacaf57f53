"""Order-insensitive comparison of a Spark result with a DuckDB statement."""

from __future__ import annotations

import math
from collections import Counter
from datetime import date, datetime

import duckdb

from plain_cells import add_plain_tables

TABLES = ("ad_tracker_history", "make", "model", "km_class", "hp_class", "transmission_type",
          "fuel_type")


def duckdb_with_tables(location: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{location}/{name}.parquet')")
    add_plain_tables(con, location)
    return con


def _norm(value):
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 6)
    if isinstance(value, datetime):
        return value.replace(tzinfo=None)
    if isinstance(value, date):
        return value
    return value


def normalized_rows(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def spark_rows(df) -> Counter:
    return normalized_rows(tuple(r) for r in df.collect())


def duckdb_rows(con, sql: str) -> Counter:
    return normalized_rows(con.execute(sql).fetchall())


def difference(spark_df, con, sql: str) -> tuple[int, int, list]:
    """(rows only in Spark, rows only in DuckDB, a few examples of each)."""
    left, right = spark_rows(spark_df), duckdb_rows(con, sql)
    only_left, only_right = left - right, right - left
    examples = list(only_left.items())[:3] + list(only_right.items())[:3]
    return sum(only_left.values()), sum(only_right.values()), examples
