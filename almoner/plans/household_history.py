"""Which gift officer looked after each household and when, kept over successive refreshes.

The extracts say who is assigned today, not since when.  Each refresh is compared
with the assignments still open after the one before: unchanged ones stay open,
the others end on its day.  A refresh writes only the rows it closed and those now
open, and counts once its manifest is written, so a stopped one leaves no trace.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from almoner.operators.common import side_by_side

ROW = "household_id string, valid_from date, valid_to date, staff_id string, purpose_cd string"
MANIFEST = "_manifest"


def applied_refreshes(spark: SparkSession, target: str) -> list[tuple[_dt.date, str]]:
    """Day and folder of every complete refresh under ``target``, in order; one entry per refresh."""
    try:
        rows = spark.read.schema("day date, folder string").json(f"{target}/refreshes/*/{MANIFEST}").collect()
    except AnalysisException:
        # Nothing applied yet.
        return []
    return sorted((r.day, r.folder) for r in rows)


def _rows(spark: SparkSession, folder: str, is_open: bool) -> DataFrame:
    """The intervals that one refresh left open, or those that it closed."""
    rows = spark.read.schema(f"{ROW}, is_open boolean").parquet(folder)
    return rows.where(F.col("is_open") == is_open).drop("is_open")


def apply_refresh(assignments: DataFrame, day: _dt.date, target: str) -> None:
    """Bring the history under ``target`` up to date with the household assignments of ``day``.

    Applying the last day again changes nothing.  Days must come in order, since
    later intervals would otherwise have to be cut again.
    """
    spark = assignments.sparkSession
    done = applied_refreshes(spark, target)
    if any(day == d for d, _ in done):
        return
    if done and day < done[-1][0]:
        raise ValueError(f"{day} is before the last refresh, {done[-1][0]}")
    before = _rows(spark, done[-1][1], True) if done else spark.createDataFrame([], ROW)
    current = assignments.select("household_id", F.lit(day).alias("valid_from"), "staff_id", "purpose_cd")
    pairs = side_by_side(before.select(current.columns), current, ["household_id"])
    same = F.col("old.staff_id").eqNullSafe(F.col("new.staff_id")) & F.col("old.purpose_cd").eqNullSafe(F.col("new.purpose_cd"))
    stays = F.col("old").isNotNull() & F.col("new").isNotNull() & same

    def row(side: str, valid_to: F.Column, is_open: bool) -> F.Column:
        return F.struct(
            F.col(f"{side}.valid_from"), valid_to.cast("date").alias("valid_to"), F.col(f"{side}.staff_id"),
            F.col(f"{side}.purpose_cd"), F.lit(is_open).alias("is_open"),
        )

    never = F.lit(None)
    rows = F.array(
        F.when(stays, row("old", never, True)),
        F.when(~stays & F.col("old").isNotNull(), row("old", F.lit(day), False)),
        F.when(~stays & F.col("new").isNotNull(), row("new", never, True)),
    )
    folder = f"{target}/refreshes/{day:%Y%m%d}-{uuid.uuid4().hex[:8]}"
    pairs.select("household_id", F.inline(F.array_compact(rows))).write.partitionBy("is_open").parquet(folder)
    spark.createDataFrame([(day, folder)], "day date, folder string").coalesce(1).write.json(f"{folder}/{MANIFEST}")


def household_history(spark: SparkSession, target: str) -> DataFrame:
    """All intervals so far; ``valid_to`` is the first day no longer included, NULL while open."""
    done = applied_refreshes(spark, target)
    if not done:
        return spark.createDataFrame([], ROW)
    parts = [_rows(spark, folder, False) for _, folder in done] + [_rows(spark, done[-1][1], True)]
    return reduce(DataFrame.unionByName, parts)
