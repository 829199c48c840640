"""Intermediate tables in the session's shared work folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from almoner.session import fresh_folder


def staged(df: DataFrame, purpose: str, compression: str = "snappy") -> DataFrame:
    """Write ``df`` once to a new shared folder and read it back.

    A lost executor then costs a re-read instead of a recomputation, and the
    planner knows the table's size.
    """
    path = fresh_folder(df.sparkSession, purpose)
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)
