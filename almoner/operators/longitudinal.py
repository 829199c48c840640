"""Households followed over many fiscal years: survival, paths, restated statuses, lasting value.

A household's history is first reduced to its set of giving years, which the
calendar bounds however many gifts it made.  Every year's status is then an
expression over that set, so a report over many years reads the gifts once.
A NULL household id is one household throughout.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from almoner.config import DEFAULT, Config
from almoner.functions.fiscal import fiscal_label, fiscal_year
from almoner.functions.parties import has_value
from almoner.operators.common import merged
from almoner.operators.gifts import GIFT_KEY, strict_split_gifts
from almoner.operators.lifecycle import classify_lifecycle, target_years
from almoner.operators.reports import LAPSED

MONEY = "decimal(28,2)"


def status_of_years(years: Column, t: Column) -> Column:
    """Lifecycle status at the start of fiscal year ``t`` of a household that gave in ``years``."""
    return classify_lifecycle(
        F.array_min(years),
        t,
        F.array_contains(years, t - 1),
        F.array_contains(years, t - 2),
        F.exists(years, lambda y: y.between(t - 5, t - 3)),
    )


def giving_years(history: DataFrame) -> DataFrame:
    """Per household its giving years as an array, ``_years``."""
    return history.groupBy("household_id").agg(F.collect_set("fiscal_year").alias("_years"))


def _anchor_year(anchor: DataFrame) -> DataFrame:
    """The anchor's one row, or none when it has no year."""
    return F.broadcast(anchor.where(F.col("anchor_fy").isNotNull()).select("anchor_fy"))


def _same_household(left: DataFrame, right: DataFrame, how: str = "left") -> DataFrame:
    """Join on the household id, where NULL matches NULL; ``right`` calls it ``_household``."""
    return left.join(merged(right), left["household_id"].eqNullSafe(right["_household"]), how).drop("_household")


def _keyed(df: DataFrame, *columns: str) -> DataFrame:
    return df.select(F.col("household_id").alias("_household"), *columns)


# --- statuses as known then and now ----------------------------------------------------


def known_giving_years(
    credited: DataFrame, sessions: DataFrame, splits: DataFrame, accounts: DataFrame, cfg: Config = DEFAULT
) -> DataFrame:
    """Giving history on two clocks: per household and gift year, the fiscal year that first knew of it.

    ``known_fy`` is the fiscal year of the earliest post date among the year's
    gifts, NULL when none has one.  The year counts from then on, so any closed
    year can be replayed as it looked at its end without reading the gifts again.
    """
    gifts = credited.where(F.col("gift_dt") <= F.lit(cfg.as_of)).join(
        merged(strict_split_gifts(splits, accounts, cfg)), GIFT_KEY, "left_semi"
    )
    dated = gifts.join(merged(sessions.select("session_no", "av_post_dt")), "session_no", "left")
    return dated.groupBy("household_id", fiscal_year(F.col("gift_dt"), cfg.fy_start_month).alias("fiscal_year")).agg(
        fiscal_year(F.min("av_post_dt"), cfg.fy_start_month).alias("known_fy")
    )


def lifecycle_restatements(known: DataFrame, anchor: DataFrame, cfg: Config = DEFAULT) -> DataFrame:
    """Households per closed fiscal year by the status known at its end and the status today."""
    per_household = known.groupBy("household_id").agg(F.collect_list(F.struct("fiscal_year", "known_fy")).alias("_known"))
    closed = target_years(anchor, cfg).join(_anchor_year(anchor), F.col("target_fy") < F.col("anchor_fy"))
    t = F.col("target_fy")
    then = F.filter("_known", lambda x: x["known_fy"] <= t)
    statuses = per_household.crossJoin(F.broadcast(closed)).select(
        fiscal_label(t).alias("fiscal_year"),
        status_of_years(then["fiscal_year"], t).alias("status_then"),
        status_of_years(F.col("_known")["fiscal_year"], t).alias("status_now"),
    )
    return statuses.groupBy("fiscal_year", "status_then", "status_now").agg(F.count(F.lit(1)).alias("households"))


# --- reactivation ------------------------------------------------------------------------


def reactivation_by_cohort_and_staff(
    history: DataFrame, anchor: DataFrame, assignments: DataFrame, cfg: Config = DEFAULT
) -> DataFrame:
    """Share of lapsed households that give during the year, by first year and by today's gift officer."""
    t = F.col("target_fy")
    years = giving_years(history).crossJoin(F.broadcast(target_years(anchor, cfg)))
    lapsed = years.where(status_of_years(F.col("_years"), t).isin(*LAPSED)).select(
        "household_id", t, F.array_min("_years").alias("cohort"), F.array_contains("_years", t).alias("_gave")
    )
    df = _same_household(lapsed, _keyed(assignments, "staff_id"))
    groups = F.array(
        F.struct(F.lit("cohort").alias("dimension"), F.lpad(F.col("cohort").cast("string"), 4, "0").alias("value")),
        F.struct(F.lit("staff").alias("dimension"), F.col("staff_id").alias("value")),
    )
    # Counted per officer and cohort first: what is repeated per dimension is that small table.
    counted = df.groupBy("target_fy", "cohort", "staff_id").agg(
        F.count(F.lit(1)).alias("_n"), F.count_if("_gave").alias("_back")
    )
    out = counted.select("target_fy", F.explode(groups).alias("_g"), "_n", "_back")
    out = out.groupBy(fiscal_label(t).alias("fiscal_year"), F.col("_g.dimension"), F.col("_g.value")).agg(
        F.sum("_n").alias("households"), F.sum("_back").alias("reactivated")
    )
    return out.withColumn("reactivation_rate", F.col("reactivated").cast("double") / F.col("households"))


# --- survival and paths --------------------------------------------------------------------


def household_source(persons: DataFrame) -> DataFrame:
    """Per household the source code of its first member, by id, that has one."""
    first = F.min(F.struct(F.col("source_code").isNull(), F.col("emplid"), F.col("source_code")))
    return persons.groupBy("household_id").agg(first["source_code"].alias("source_code"))


def donor_survival(history: DataFrame, anchor: DataFrame, sources: DataFrame) -> DataFrame:
    """Product-limit estimate of giving without a break, per acquisition source and years since the first gift.

    A household leaves the estimate at its first year without a gift.  One that
    has not stopped by the last full year counts as at risk until then and no
    longer, so recent households neither lengthen nor shorten the curve.
    """
    years = F.col("_years")
    first = F.array_min(years)
    run = F.array_min(F.filter(F.transform(years, lambda y: y + 1), lambda y: ~F.array_contains(years, y))) - first
    df = giving_years(history).crossJoin(_anchor_year(anchor))
    df = df.select("household_id", run.alias("_run"), (F.col("anchor_fy") - 1 - first).alias("_seen")).where("_seen >= 1")
    df = _same_household(df, _keyed(sources, "source_code"))
    # One row per source and length of run and observation; years are added to that table only.
    df = df.groupBy("source_code", "_run", "_seen").agg(F.count(F.lit(1)).alias("_n"))
    df = df.withColumn("years_after", F.explode(F.sequence(F.lit(1), F.least("_run", "_seen"))))
    df = df.groupBy("source_code", "years_after").agg(
        F.sum("_n").alias("at_risk"),
        F.sum(F.when(F.col("_run") == F.col("years_after"), F.col("_n")).otherwise(0)).alias("lapsed"),
    )
    so_far = Window.partitionBy("source_code").orderBy("years_after").rowsBetween(Window.unboundedPreceding, 0)
    kept = F.collect_list(1 - F.col("lapsed") / F.col("at_risk")).over(so_far)
    return df.select(
        "source_code", "years_after", "at_risk", "lapsed",
        F.aggregate(kept, F.lit(1.0), lambda product, x: product * x).alias("survival_rate"),
    )


def giving_paths(history: DataFrame, anchor: DataFrame, min_share: float = 0.01, min_steps: int = 3) -> DataFrame:
    """Runs of lifecycle statuses that at least ``min_share`` of all households went through.

    Years with the same status count as one step.  Households with the same
    whole history are counted together before it is cut into its parts.
    """
    df = giving_years(history).crossJoin(_anchor_year(anchor)).where(F.array_min("_years") <= F.col("anchor_fy"))
    span = F.sequence(F.array_min("_years"), F.col("anchor_fy"))
    df = df.select(F.transform(span, lambda t: status_of_years(F.col("_years"), t)).alias("_s"))
    steps = F.filter("_s", lambda x, i: (i == 0) | (x != F.get(F.col("_s"), i - 1)))
    whole = df.groupBy(steps.alias("_steps")).agg(F.count(F.lit(1)).alias("_n"))
    total = whole.agg(F.sum("_n").alias("_all"))
    n = F.size("_steps")
    starts = F.sequence(F.lit(1), n - min_steps + 1)
    parts = F.flatten(
        F.transform(
            starts,
            lambda i: F.transform(F.sequence(F.lit(min_steps), n - i + 1), lambda k: F.slice("_steps", i, k)),
        )
    )
    cut = whole.where(n >= min_steps).select(F.explode(F.array_distinct(parts)).alias("_part"), "_n")
    counted = cut.groupBy("_part").agg(F.sum("_n").alias("households")).crossJoin(F.broadcast(total))
    share = F.col("households") / F.col("_all")
    return counted.where(share >= min_share).select(
        F.array_join("_part", " > ").alias("path"), F.size("_part").alias("steps"), "households", share.alias("share")
    )


# --- lasting value of acquisition channels -----------------------------------------------------


def acquisition_source(lines: DataFrame, tx: DataFrame, cfg: Config = DEFAULT) -> DataFrame:
    """Per household its first fiscal year and the gift source of its first gift.

    Gifts of several batches can share the first date and number; the smallest
    source of any of them counts.  Households without a dated gift are left out.
    """
    dated = lines.where(F.col("gift_dt").isNotNull())
    gifts = dated.groupBy("household_id", "gift_dt", "gift_no").agg(F.collect_set("session_no").alias("_sessions"))
    first = gifts.groupBy("household_id").agg(F.min(F.struct("gift_dt", "gift_no", "_sessions")).alias("_first"))
    keys = first.select(
        "household_id",
        fiscal_year(F.col("_first.gift_dt"), cfg.fy_start_month).alias("cohort_fy"),
        F.col("_first.gift_no").alias("gift_no"),
        F.explode("_first._sessions").alias("session_no"),
    )
    named = tx.where(has_value(F.col("gift_source"))).select(*GIFT_KEY, "gift_source")
    return keys.join(merged(named), GIFT_KEY, "left").groupBy("household_id", "cohort_fy").agg(
        F.min("gift_source").alias("gift_source")
    )


def acquisition_source_value(lines: DataFrame, tx: DataFrame, anchor: DataFrame, cfg: Config = DEFAULT) -> DataFrame:
    """Total giving up to n years after the first gift, per first year and gift source.

    Every cohort has a row for every n up to the anchor year, whether or not
    anything was given in it.
    """
    cohorts = acquisition_source(lines, tx, cfg)
    yearly = (
        lines.where(F.col("gift_dt").isNotNull())
        .groupBy("household_id", fiscal_year(F.col("gift_dt"), cfg.fy_start_month).alias("_fy"))
        .agg(F.sum("designation_amt").alias("_amount"))
    )
    given = _same_household(yearly, _keyed(cohorts, "cohort_fy", "gift_source"), "inner")
    given = given.groupBy("cohort_fy", "gift_source", (F.col("_fy") - F.col("cohort_fy")).alias("years_after")).agg(
        F.sum("_amount").alias("_amount")
    )
    grid = cohorts.groupBy("cohort_fy", "gift_source").agg(F.count(F.lit(1)).alias("households"))
    grid = grid.crossJoin(_anchor_year(anchor)).where(F.col("cohort_fy") <= F.col("anchor_fy"))
    grid = grid.withColumn("years_after", F.explode(F.sequence(F.lit(0), F.col("anchor_fy") - F.col("cohort_fy"))))
    match = (
        (grid["cohort_fy"] == given["cohort_fy"])
        & grid["gift_source"].eqNullSafe(given["gift_source"])
        & (grid["years_after"] == given["years_after"])
    )
    df = grid.join(given, match, "left").select(grid["cohort_fy"], grid["gift_source"], grid["years_after"], "households", "_amount")
    so_far = Window.partitionBy("cohort_fy", "gift_source").orderBy("years_after").rowsBetween(Window.unboundedPreceding, 0)
    amount = F.coalesce(F.sum("_amount").over(so_far), F.lit(0)).cast(MONEY)
    return df.select("cohort_fy", "gift_source", "years_after", "households", amount.alias("amount")).withColumn(
        "amount_per_household", F.col("amount").cast("double") / F.col("households")
    )


def program_crossover_by_fy(mix: DataFrame) -> DataFrame:
    """Households by program category in one fiscal year and the next, from their yearly program mix."""
    w = Window.partitionBy("household_id").orderBy("fiscal_year")
    # After the yearly aggregation a household has one row per year, so its partition stays small.
    df = mix.withColumns(
        {
            "_prior_fy": F.lag("fiscal_year").over(w),
            "prior_category": F.lag("donor_category").over(w),
            "_prior": F.lag("total_amt").over(w),
        }
    ).where(F.col("_prior_fy") == F.col("fiscal_year") - 1)
    return df.groupBy("fiscal_year", "prior_category", "donor_category").agg(
        F.count(F.lit(1)).alias("households"),
        F.coalesce(F.sum("_prior"), F.lit(0)).cast(MONEY).alias("prior_amount"),
        F.coalesce(F.sum("total_amt"), F.lit(0)).cast(MONEY).alias("amount"),
    )
