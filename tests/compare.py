"""Helpers to compare a Spark result with the same query in DuckDB."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ("placement_lines", "palette_colors", "loaded_files")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(
            f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')"
        )
    return con


def _norm(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, 9)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value)
    return value


def _key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def normalize(rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in row) for row in rows]
    return sorted(out, key=_key)


def spark_rows(df) -> list[tuple]:
    return normalize(tuple(r) for r in df.collect())


def duck_rows(con, sql: str) -> list[tuple]:
    return normalize(con.execute(sql).fetchall())


def assert_same(df, con, sql: str) -> None:
    got = spark_rows(df)
    want = duck_rows(con, sql)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"{g} != {w}"
