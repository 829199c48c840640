"""How many households answer both of two appeals, from stored summaries per appeal and fiscal year.

A summary is a theta sketch of the households that answered.  Sketches of several
years merge and any two intersect without the gifts behind them, so a new year is
added by reading that year alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from almoner.functions.parties import has_value
from almoner.sources.sinks import current_run, new_run_folder, publish, replace_table

# Log2 of the hashes kept per sketch; the standard error is then 0.8 %, and exact up to 16,384 households.
SKETCH_SIZE = 14
SUMMARY = "appeal string, households binary"


def summarise_appeals(fact: DataFrame) -> DataFrame:
    """One sketch of answering households per appeal; rows without a household count for nobody."""
    answered = fact.where(has_value(F.col("motivation_cd")))
    return answered.groupBy(F.col("motivation_cd").alias("appeal")).agg(
        F.theta_sketch_agg("household_id", F.lit(SKETCH_SIZE)).alias("households")
    )


def store_appeal_year(fact: DataFrame, fiscal_year: int, target: str) -> None:
    """Store the summaries of one fiscal year under ``target``, in place of earlier ones of that year.

    ``fact`` holds the year's rows.  The other years are neither read nor written.
    """
    run = new_run_folder(f"{target}/{fiscal_year}")
    replace_table(summarise_appeals(fact), f"{run}/appeals")
    publish(fact.sparkSession, run, ["appeals"])


def appeal_overlap(spark: SparkSession, target: str, fiscal_years: list[int]) -> DataFrame:
    """Every pair of appeals with the estimated households of each and of both, over the given years."""
    runs = [run for year in fiscal_years if (run := current_run(spark, f"{target}/{year}"))]
    stored = spark.read.schema(SUMMARY).parquet(*[f"{run}/appeals" for run in runs]) if runs else spark.createDataFrame([], SUMMARY)
    merged = stored.groupBy("appeal").agg(F.theta_union_agg("households", F.lit(SKETCH_SIZE)).alias("households"))
    a = merged.select(F.col("appeal").alias("appeal_a"), F.col("households").alias("_a"))
    b = merged.select(F.col("appeal").alias("appeal_b"), F.col("households").alias("_b"))
    # All pairs are wanted; the number of appeals does not grow with the gifts.
    return a.join(b, F.col("appeal_a") < F.col("appeal_b")).select(
        "appeal_a",
        "appeal_b",
        F.theta_sketch_estimate("_a").alias("households_a"),
        F.theta_sketch_estimate("_b").alias("households_b"),
        F.theta_sketch_estimate(F.theta_intersection("_a", "_b")).alias("households_both"),
    )
