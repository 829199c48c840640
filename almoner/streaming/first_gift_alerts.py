"""Each household's first gift, kept current while gift, credit and split rows arrive.

Gift rows, credit rows and split rows are three file streams that may arrive
in any order: a credit can land before its gift, a gift years older than a
household's current first gift can land late, and a late full-credit row can
move a gift to another household.  The first gift is therefore not a running
minimum; it can move earlier, move later or disappear.

The three streams are one streaming query (a typed union tagged by source
table), and each micro-batch does the following, all as DataFrame jobs:

* It stores its rows in the ``arrived`` tables, one partition per
  micro-batch, overwritten if the micro-batch is replayed.
* It reads back every row that has arrived for the gifts it touched (a
  semi-join on the gift key; the touched keys are broadcast only when their
  count is within the configured bound) and derives those gifts' lines with
  the same credit, eligibility and split operators as the batch build.
* It folds them into two versioned tables: one row per gift with a dated line
  (``gifts``: gift key, household, date) and one row per household
  (``firsts``).  Only households that had or now have a touched gift are
  recomputed.

A version is read only once its commit marker exists, and a replayed
micro-batch rebuilds its version from the one before, so a restart neither
loses nor repeats a row.  Every micro-batch also writes its changes to
``alerts``: a household's first gift that is new, corrected (earlier or
later than before) or retracted.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from almoner.config import DEFAULT, Config
from almoner.operators.common import bounded_broadcast, merged
from almoner.operators.gifts import GIFT_KEY, credited_gifts, first_gifts, household_gift_lines
from almoner.sources.schemas import SCHEMAS
from almoner.streaming.posted_totals import table_stream

# Columns of each streamed table that decide a gift's line and household.
STREAMED_COLUMNS = {
    "gift_details": ("gift_dt", "adjustment_flg", "business_unit", "institution", "gift_amt_entry"),
    "gift_recognition": ("recognition_pct", "sa_id_type", "recognition_type", "emplid", "ext_org_id"),
    "gift_designations": ("designation", "designation_pct", "des_pct_amt", "intv_cd", "motivation_cd", "av_inst_type"),
}

GIFTS_SCHEMA = "session_no bigint, gift_no bigint, household_id string, gift_dt date"
FIRSTS_SCHEMA = "household_id string, first_gift_dt date, first_gift_no bigint"
COMMIT_MARKER = "_committed"


def arrived_schema(name: str) -> T.StructType:
    """Stored columns of a streamed table: gift key, its deciding columns, the micro-batch."""
    fields = {f.name: f for f in SCHEMAS[name].fields}
    return T.StructType(
        [T.StructField("session_no", T.LongType()), T.StructField("gift_no", T.LongType())]
        + [fields[c] for c in STREAMED_COLUMNS[name]]
        + [T.StructField("batch_id", T.LongType())]
    )


def tagged_rows(streams: dict[str, DataFrame]) -> DataFrame:
    """The streamed tables as one stream: gift key, source table and every table's columns."""
    parts = [
        df.select(
            F.col("session_no").cast("bigint").alias("session_no"),
            F.col("gift_no").cast("bigint").alias("gift_no"),
            F.lit(name).alias("source"),
            *STREAMED_COLUMNS[name],
        )
        for name, df in streams.items()
    ]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p, allowMissingColumns=True)
    # Rows without a full gift key belong to no gift.
    return union.where(F.col("session_no").isNotNull() & F.col("gift_no").isNotNull())


def of_source(rows: DataFrame, name: str) -> DataFrame:
    """The rows of one source table with that table's columns."""
    return rows.where(F.col("source") == F.lit(name)).select(*GIFT_KEY, *STREAMED_COLUMNS[name])


def gift_first_lines(
    details: DataFrame,
    credits: DataFrame,
    splits: DataFrame,
    households: DataFrame,
    accounts: DataFrame,
    cfg: Config = DEFAULT,
) -> DataFrame:
    """Per gift: its household and earliest line date, NULL when undated (same rules as the batch build)."""
    credited = credited_gifts(details, credits, households, cfg)
    lines = household_gift_lines(credited, splits, accounts, cfg)
    return lines.groupBy(*GIFT_KEY, "household_id").agg(F.min("gift_dt").alias("gift_dt"))


def fold(prev_gifts: DataFrame, touched: DataFrame, recomputed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The gift table with the touched gifts replaced, and the households to recompute."""
    kept = prev_gifts.join(merged(touched), GIFT_KEY, "left_anti")
    gifts = kept.unionByName(recomputed.select(*prev_gifts.columns))
    affected = (
        prev_gifts.join(merged(touched), GIFT_KEY, "left_semi")
        .select("household_id")
        .unionByName(recomputed.select("household_id"))
        .distinct()
    )
    return gifts, affected


def by_household(df: DataFrame, households: DataFrame, how: str) -> DataFrame:
    """Semi or anti join on ``household_id``, null-safe: a NULL household is a group of its own."""
    keys = households.select(F.col("household_id").alias("_k"))
    return df.join(merged(keys), df["household_id"].eqNullSafe(keys["_k"]), how)


def refold_firsts(prev_firsts: DataFrame, gifts: DataFrame, affected: DataFrame) -> DataFrame:
    """Firsts of unaffected households kept, affected ones recomputed from their gifts."""
    kept = by_household(prev_firsts, affected, "left_anti")
    fresh = first_gifts(by_household(gifts, affected, "left_semi"))
    return kept.unionByName(fresh.select(*prev_firsts.columns))


def changes(prev_firsts: DataFrame, firsts: DataFrame, affected: DataFrame, batch_id: int) -> DataFrame:
    """Households whose first gift appeared, moved or disappeared in this micro-batch."""
    # Presence flags, not the ids, tell the sides apart: the household id itself may be NULL.
    old = by_household(prev_firsts, affected, "left_semi").select(
        F.col("household_id").alias("_old_household"),
        F.col("first_gift_dt").alias("previous_gift_dt"),
        F.col("first_gift_no").alias("previous_gift_no"),
        F.lit(True).alias("_had"),
    )
    new = by_household(firsts, affected, "left_semi").withColumn("_has", F.lit(True))
    j = new.join(merged(old), new["household_id"].eqNullSafe(old["_old_household"]), "full")
    had, has = F.col("_had").isNotNull(), F.col("_has").isNotNull()
    same = F.col("first_gift_dt").eqNullSafe(F.col("previous_gift_dt")) & F.col("first_gift_no").eqNullSafe(
        F.col("previous_gift_no")
    )
    change = F.when(~had, "new").when(~has, "retracted").otherwise("corrected")
    return j.where(~(had & has & same)).select(
        F.when(has, F.col("household_id")).otherwise(F.col("_old_household")).alias("household_id"),
        "first_gift_dt",
        "first_gift_no",
        "previous_gift_dt",
        "previous_gift_no",
        change.alias("change"),
        F.lit(batch_id).cast("bigint").alias("batch_id"),
    )


class FirstGiftState:
    """The versioned ``gifts`` and ``firsts`` tables and the ``alerts`` under one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def version(self, batch_id: int) -> str:
        return f"{self.folder}/versions/{batch_id:012d}"

    def committed_before(self, batch_id: int) -> int | None:
        """The newest committed micro-batch before ``batch_id``."""
        try:
            marks = self.spark.read.schema("batch_id bigint").json(f"{self.folder}/versions/*/{COMMIT_MARKER}")
            row = marks.where(F.col("batch_id") < batch_id).agg(F.max("batch_id").alias("b")).first()
        except AnalysisException:
            # Nothing committed yet.
            return None
        return None if row is None or row["b"] is None else int(row["b"])

    def read(self, part: str, batch_id: int | None, schema: str) -> DataFrame:
        if batch_id is None:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(f"{self.version(batch_id)}/{part}")

    def latest(self) -> int | None:
        return self.committed_before(2**62)

    def firsts(self) -> DataFrame:
        return self.read("firsts", self.latest(), FIRSTS_SCHEMA)

    def alerts(self) -> DataFrame:
        try:
            return self.spark.read.parquet(f"{self.folder}/alerts")
        except AnalysisException:
            # No micro-batch has run.
            return self.spark.createDataFrame(
                [],
                FIRSTS_SCHEMA + ", previous_gift_dt date, previous_gift_no bigint, change string, batch_id bigint",
            )

    def arrived(self, name: str, up_to: int) -> DataFrame:
        """Every stored row of table ``name`` from micro-batches up to ``up_to``."""
        schema = arrived_schema(name)
        rows = self.spark.read.schema(schema).parquet(f"{self.folder}/arrived/{name}")
        return rows.where(F.col("batch_id") <= up_to).drop("batch_id")

    def apply(self, batch: DataFrame, batch_id: int, households: DataFrame, accounts: DataFrame, cfg: Config) -> None:
        """Fold one micro-batch of tagged rows into version ``batch_id`` and commit it."""
        out = self.version(batch_id)
        batch.write.mode("overwrite").parquet(f"{out}/batch")
        mine = self.spark.read.schema(batch.schema).parquet(f"{out}/batch")
        for name in STREAMED_COLUMNS:
            of_source(mine, name).write.mode("overwrite").parquet(f"{self.folder}/arrived/{name}/batch_id={batch_id}")
        touched = mine.select(*GIFT_KEY).distinct()
        keys = bounded_broadcast(touched, cfg.broadcast_row_limit, source=mine)

        def history(name: str) -> DataFrame:
            return self.arrived(name, batch_id).join(keys, GIFT_KEY, "left_semi")

        recomputed = gift_first_lines(
            history("gift_details"), history("gift_recognition"), history("gift_designations"), households, accounts, cfg
        )
        prev = self.committed_before(batch_id)
        prev_gifts = self.read("gifts", prev, GIFTS_SCHEMA)
        prev_firsts = self.read("firsts", prev, FIRSTS_SCHEMA)

        # Stored once: both the gift table and the affected households read it.
        recomputed.write.mode("overwrite").parquet(f"{out}/recomputed")
        recomputed = self.spark.read.schema(GIFTS_SCHEMA).parquet(f"{out}/recomputed")
        gifts, affected = fold(prev_gifts, touched, recomputed)
        gifts.write.mode("overwrite").parquet(f"{out}/gifts")
        gifts = self.spark.read.schema(GIFTS_SCHEMA).parquet(f"{out}/gifts")
        affected.write.mode("overwrite").parquet(f"{out}/affected")
        affected = self.spark.read.schema("household_id string").parquet(f"{out}/affected")

        refold_firsts(prev_firsts, gifts, affected).write.mode("overwrite").parquet(f"{out}/firsts")
        firsts = self.spark.read.schema(FIRSTS_SCHEMA).parquet(f"{out}/firsts")
        changes(prev_firsts, firsts, affected, batch_id).write.mode("overwrite").parquet(
            f"{self.folder}/alerts/batch_id={batch_id}"
        )
        self.spark.createDataFrame([(batch_id,)], "batch_id bigint").coalesce(1).write.mode("overwrite").json(
            f"{out}/{COMMIT_MARKER}"
        )


def run_first_gift_alerts(
    spark: SparkSession,
    location: str,
    households: DataFrame,
    accounts: DataFrame,
    checkpoint: str,
    state: str,
    cfg: Config = DEFAULT,
    max_files_per_trigger: int | None = None,
) -> FirstGiftState:
    """Process every gift, credit and split file available now under ``location``.

    ``households`` (person to household) and ``accounts`` are static.  The
    households are written once per run under ``state`` so that every
    micro-batch reads a stored table instead of forming households again.
    """
    store = FirstGiftState(spark, state)
    static = f"{store.folder}/households/run-{uuid.uuid4().hex}"
    households.select("emplid", "household_id").write.parquet(static)
    people = spark.read.parquet(static)

    streams = {name: table_stream(spark, location, name, max_files_per_trigger) for name in STREAMED_COLUMNS}

    def write(batch: DataFrame, batch_id: int) -> None:
        store.apply(batch, batch_id, people, accounts, cfg)

    query = (
        tagged_rows(streams)
        .writeStream.outputMode("append")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(write)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return store
