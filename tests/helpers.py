"""Comparison helpers for the tests."""

from __future__ import annotations

import glob
import os

import duckdb
from pyspark.sql import DataFrame


def rows(df: DataFrame) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def _key(row: tuple) -> tuple:
    return tuple((v is None, repr(v)) for v in row)


def same_rows(actual: list[tuple], expected: list[tuple]) -> bool:
    """Multiset equality; NULLs compare equal."""
    return sorted(actual, key=_key) == sorted(expected, key=_key)


def duckdb_tables(root: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every Parquet table under ``root`` as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(f"{root}/*.parquet"):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def arrow_rows(table) -> list[tuple]:
    return [tuple(r.values()) for r in table.to_pylist()]
