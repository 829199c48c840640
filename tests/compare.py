"""Comparing a Spark result with a DuckDB result as multisets of normalised rows."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import os
from collections import Counter

import duckdb


def data_root() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1 (from TEST_DATA_DIR)."""
    return os.environ["TEST_DATA_DIR"]


def normalise(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return v.normalize() if v == v.to_integral_value() else v.normalize()
    if isinstance(v, (dt.date, dt.datetime)):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(normalise(x) for x in v)
    return v


def rows_of(records) -> Counter:
    return Counter(tuple(normalise(x) for x in r) for r in records)


def duckdb_rows(sql: str, folder: str):
    con = duckdb.connect()
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def diff(spark_df, sql: str, folder: str, show: int = 5) -> str:
    """Empty string when equal, else a short description of the difference."""
    cols, expected = duckdb_rows(sql, folder)
    if list(cols) != list(spark_df.columns):
        return f"columns differ: spark {spark_df.columns} sql {cols}"
    got = rows_of(tuple(r) for r in spark_df.collect())
    want = rows_of(expected)
    if got == want:
        return ""
    extra = list((got - want).items())[:show]
    missing = list((want - got).items())[:show]
    return f"spark rows {sum(got.values())}, sql rows {sum(want.values())}\n only spark: {extra}\n only sql: {missing}"
