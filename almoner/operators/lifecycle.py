"""Household giving lifecycle per fiscal year.

History is aggregated once to one row per household with its set of giving
years (bounded by the calendar span, never by the number of gifts); the five
target years are then produced by exploding a sequence taken from the
one-row anchor, instead of repeating the aggregation per year.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from almoner.config import DEFAULT, Config
from almoner.functions.fiscal import fiscal_label, fiscal_year, lifecycle_id
from almoner.operators.common import merged
from almoner.operators.gifts import GIFT_KEY, strict_split_gifts


def strictly_eligible(gifts: DataFrame, splits: DataFrame, accounts: DataFrame, cfg: Config = DEFAULT) -> DataFrame:
    """Eligible gifts up to ``as_of`` that have a strict split; each once, however many it has."""
    return gifts.where(F.col("gift_dt") <= F.lit(cfg.as_of)).join(
        merged(strict_split_gifts(splits, accounts, cfg)), GIFT_KEY, "left_semi"
    )


def giving_history(gifts: DataFrame, cfg: Config = DEFAULT) -> DataFrame:
    """One row per household and fiscal year with one of the :func:`strictly_eligible` ``gifts``."""
    per_year = (
        gifts.withColumn("fiscal_year", fiscal_year(F.col("gift_dt"), cfg.fy_start_month))
        .groupBy("household_id", "fiscal_year")
        .agg(F.count(F.lit(1)).alias("gifts"))
    )
    # At most one row per fiscal year remains per household, so this window
    # partition is small even for the largest donor.
    first = F.min("fiscal_year").over(Window.partitionBy("household_id"))
    return per_year.withColumn("first_fy", first)


def target_years(anchor: DataFrame, cfg: Config = DEFAULT) -> DataFrame:
    """The snapshot years A-4 .. A as rows of ``target_fy``; none when the anchor is NULL."""
    span = cfg.snapshot_years - 1
    return anchor.where(F.col("anchor_fy").isNotNull()).select(
        F.explode(F.sequence(F.col("anchor_fy") - span, F.col("anchor_fy"))).alias("target_fy")
    )


def lookback_features(history: DataFrame, anchor: DataFrame, cfg: Config = DEFAULT) -> DataFrame:
    """Per household and target year: first FY and whether it gave one, two and three to five years before."""
    per_household = history.groupBy("household_id").agg(
        F.min("fiscal_year").alias("first_fy"), F.collect_set("fiscal_year").alias("_years")
    )
    # The anchor is one row and the sequence holds snapshot_years values.
    years = F.broadcast(target_years(anchor, cfg))
    t = F.col("target_fy")
    ys = F.col("_years")
    return per_household.crossJoin(years).select(
        "household_id",
        "target_fy",
        "first_fy",
        F.array_contains(ys, t - 1).alias("gave_t1"),
        F.array_contains(ys, t - 2).alias("gave_t2"),
        F.exists(ys, lambda y: y.between(t - 5, t - 3)).alias("gave_t3_t5"),
    )


def classify_lifecycle(first_fy: Column, t: Column, gave_t1: Column, gave_t2: Column, gave_t3_t5: Column) -> Column:
    """The eight lifecycle statuses; the first matching rule wins."""
    return (
        F.when(first_fy == t, "New Donor")
        .when(first_fy == t - 1, "New Last Year")
        .when(gave_t1 & ~gave_t2, "Reactivated Last Year")
        .when(gave_t1 & gave_t2, "Key Multi-Year")
        .when(~gave_t1 & gave_t2, "Recently Lapsed")
        .when(gave_t3_t5, "Lapsed")
        .when(first_fy < t - 5, "Long Lapsed")
        .otherwise("No Giving History")
    )


def status_order(status: Column, cfg: Config = DEFAULT) -> Column:
    """Display rank of a status; any other value ranks 9."""
    rank = None
    for name, r in cfg.status_order:
        rank = F.when(status == F.lit(name), r) if rank is None else rank.when(status == F.lit(name), r)
    return rank.otherwise(9)


def household_deceased(persons: DataFrame, cfg: Config = DEFAULT) -> DataFrame:
    """Per household: whether every member has died, and the FY of the last death."""
    death_fy = fiscal_year(F.col("dt_of_death"), cfg.fy_start_month)
    agg = persons.groupBy("household_id").agg(
        (F.count(F.lit(1)) == F.count("dt_of_death")).alias("all_deceased"),
        F.max(death_fy).alias("_last_fy"),
    )
    return agg.select(
        "household_id", "all_deceased", F.when(F.col("all_deceased"), F.col("_last_fy")).alias("last_death_fy")
    )


LIFECYCLE_COLUMNS = ("household_id", "fiscal_year", "lifecycle_status", "household_deceased", "lifecycle_id", "sort_order")


def lifecycle_status(history: DataFrame, anchor: DataFrame, persons: DataFrame, cfg: Config = DEFAULT) -> DataFrame:
    """Status of every giving household at the start of each of the five snapshot years."""
    features = lookback_features(history, anchor, cfg)
    deceased = household_deceased(persons, cfg).select(
        F.col("household_id").alias("_dc_household"), "last_death_fy"
    )
    df = features.join(merged(deceased), features["household_id"] == deceased["_dc_household"], "left")
    t = F.col("target_fy")
    status = classify_lifecycle(F.col("first_fy"), t, F.col("gave_t1"), F.col("gave_t2"), F.col("gave_t3_t5"))
    return df.select(
        "household_id",
        fiscal_label(t).alias("fiscal_year"),
        status.alias("lifecycle_status"),
        F.when(F.col("last_death_fy") < t, "Yes").otherwise("No").alias("household_deceased"),
        lifecycle_id(F.col("household_id"), t).alias("lifecycle_id"),
    ).withColumn("sort_order", status_order(F.col("lifecycle_status"), cfg))


def lifecycle_status_counts(lifecycle: DataFrame) -> DataFrame:
    """Households per fiscal year label and status."""
    return lifecycle.groupBy("fiscal_year", "lifecycle_status", "sort_order").agg(
        F.count(F.lit(1)).alias("households")
    ).select("fiscal_year", "lifecycle_status", F.col("sort_order").cast("int"), "households")
