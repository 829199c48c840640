"""Looking ahead from a cutoff date: expected giving and level upgrades in a coming fiscal year.

A coming year is forecast from what is dated up to the cutoff.  The model behind
it comes from two years earlier, seen from a cutoff two years before, whose target
year was over by then.  Forecast and model thus stand at the same point of the
fiscal year, and neither sees anything after its cutoff.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from almoner.config import DEFAULT, Config
from almoner.functions.fiscal import fiscal_year
from almoner.operators.common import merged
from almoner.session import shared_work_dir

MONEY = "decimal(28,2)"
# Weight of each of the last three years before the cutoff, and of a yearly share of everything before.
RECENT = (0.5, 0.3, 0.2)
OLDER = 0.1
# A segment's own ratio counts in full only with many times this much giving behind it.
PRIOR_HOUSEHOLDS = 20.0


def cutoffs(anchor: DataFrame, *ahead: int) -> DataFrame:
    """(target_fy, cutoff) for target years ``ahead`` of the anchor year; none without an anchor.

    The coming year is 1 ahead and is seen from the anchor date; other years are
    seen from the same day as many years away.
    """
    rows = F.array(
        *[
            F.struct(
                (F.col("anchor_fy") + n).alias("target_fy"),
                F.add_months("anchor_date", 12 * (n - 1)).alias("cutoff"),
            )
            for n in ahead
        ]
    )
    return anchor.where(F.col("anchor_fy").isNotNull()).select(F.inline(rows))


def giving_at_cutoff(lines: DataFrame, targets: DataFrame, cfg: Config = DEFAULT) -> DataFrame:
    """Per household and target year: its giving up to the cutoff, and the target year's as ``actual``.

    Households without a gift up to the cutoff have no row.  Gifts are added up
    per day first, so only that is repeated for the few targets.
    """
    fy = fiscal_year(F.col("gift_dt"), cfg.fy_start_month)
    daily = lines.where(F.col("gift_dt").isNotNull()).groupBy("household_id", "gift_dt").agg(
        F.sum("designation_amt").alias("_amt")
    )
    # A household has few days with gifts. Brought together here, they are not
    # shuffled again once they are repeated per target year.
    daily = daily.repartition("household_id")
    seen = F.col("gift_dt") <= F.col("cutoff")
    ago = F.floor(F.months_between("cutoff", "gift_dt") / 12)
    recent = {f"year_{i}": F.sum(F.when(seen & (ago == i), F.col("_amt"))) for i in range(3)}
    yearly = daily.crossJoin(F.broadcast(targets)).groupBy("household_id", "target_fy", "cutoff", fy.alias("_fy")).agg(
        F.sum(F.when(seen, F.col("_amt"))).alias("_total"),
        F.sum(F.when(seen & (F.year("gift_dt") >= cfg.level_min_year), F.col("_amt"))).alias("_level"),
        F.sum("_amt").alias("_whole"),
        F.min(F.when(seen, F.col("gift_dt"))).alias("_first"),
        F.max(F.when(seen, F.col("gift_dt"))).alias("_last"),
        *[c.alias(k) for k, c in recent.items()],
    )
    out = yearly.groupBy("household_id", "target_fy", "cutoff").agg(
        F.sum("_total").alias("total"),
        F.max("_level").alias("best_fy_amount"),
        F.count("_first").alias("years_given"),
        F.min("_first").alias("_first"),
        F.max("_last").alias("_last"),
        F.coalesce(F.sum(F.when(F.col("_fy") == F.col("target_fy"), F.col("_whole"))), F.lit(0)).cast(MONEY).alias("actual"),
        *[F.sum(k).alias(k) for k in recent],
    ).where(F.col("_last").isNotNull())
    positive = lambda c: F.greatest(F.coalesce(F.col(c), F.lit(0)).cast("double"), F.lit(0.0))
    return out.select(
        "household_id", "target_fy", "cutoff", "actual", "best_fy_amount",
        *[positive(c).alias(c) for c in ("total", *recent)],
        F.col("years_given").cast("double").alias("years_given"),
        (F.datediff("cutoff", "_first") / 365.25).alias("tenure"),
        (F.datediff("cutoff", "_last") / 365.25).alias("idle"),
    )


# --- expected giving -----------------------------------------------------------------------


def giving_forecast(lines: DataFrame, anchor: DataFrame, cfg: Config = DEFAULT) -> DataFrame:
    """Expected giving of every household in the coming fiscal year and, as a back-test, in the last full one.

    A household's usual yearly giving, weighted towards the last three years, is
    multiplied by what households of its kind gave per unit of theirs in the
    model's year.  Kinds are formed by time since the last gift, years with gifts
    and size.
    """
    known = giving_at_cutoff(lines, cutoffs(anchor, 1, -1, -3), cfg)
    usual = sum(w * F.col(f"year_{i}") for i, w in enumerate(RECENT)) + OLDER * F.col("total") / (F.col("tenure") + 1)
    kind = [
        F.least(F.floor("idle"), F.lit(5)).alias("_idle"),
        F.least(F.col("years_given").cast("long"), F.lit(4)).alias("_years"),
        F.floor(F.log10(1 + F.col("_usual"))).alias("_size"),
    ]
    known = known.withColumn("_usual", usual).select("*", *kind)
    by = ["target_fy", "_idle", "_years", "_size"]
    models = known.groupBy(*by).agg(F.sum(F.greatest("actual", F.lit(0)).cast("double")).alias("_gave"), F.sum("_usual").alias("_had"))
    overall = known.groupBy("target_fy").agg(
        (F.sum(F.greatest("actual", F.lit(0)).cast("double")) / F.greatest(F.sum("_usual"), F.lit(1.0))).alias("_ratio"),
        F.avg("_usual").alias("_mean"),
    )
    later = (F.col("target_fy") + 2).alias("target_fy")
    models, overall = models.select(later, *by[1:], "_gave", "_had"), overall.select(later, "_ratio", "_mean")
    # Both have a bounded number of rows: kinds and years.
    df = known.join(F.broadcast(overall), "target_fy").join(F.broadcast(models), by, "left")
    prior = PRIOR_HOUSEHOLDS * (F.col("_mean") + 1)
    ratio = (F.coalesce("_gave", F.lit(0.0)) + prior * F.col("_ratio")) / (F.coalesce("_had", F.lit(0.0)) + prior)
    return df.crossJoin(F.broadcast(anchor.select("anchor_fy"))).select(
        "household_id",
        F.col("target_fy").cast("int").alias("fiscal_year"),
        (F.col("_usual") * ratio).alias("forecast"),
        F.when(F.col("target_fy") < F.col("anchor_fy"), F.col("actual")).alias("actual"),
    )


# --- level upgrades --------------------------------------------------------------------------


UPGRADE_FEATURES = ["log_best", "log_year_0", "log_year_1", "log_year_2", "years_given", "tenure", "idle", "mid_level", "monthly_partner"]


def _rank(amount: Column, cfg: Config) -> Column:
    return F.when(amount >= cfg.major_level, 2).when(amount >= cfg.mid_level, 1).otherwise(0)


def upgrade_frame(
    lines: DataFrame, targets: DataFrame, households: DataFrame, involvements: DataFrame, cfg: Config = DEFAULT
) -> DataFrame:
    """Recent General and Mid-level givers at each cutoff, and whether the target year lifted their level.

    Monthly partners are those of the cutoff date.
    """
    df = giving_at_cutoff(lines, targets, cfg).where((F.col("idle") < 1) & (_rank(F.col("best_fy_amount"), cfg) < 2))
    valid = (F.col("start_dt") <= F.col("cutoff")) & (F.col("end_dt").isNull() | (F.col("end_dt") > F.col("cutoff")))
    partners = (
        involvements.where(F.col("invlv_cd") == cfg.monthly_partner_code)
        .crossJoin(F.broadcast(targets)).where(valid).join(merged(households), "emplid")
        .select(F.col("household_id").alias("_p"), F.col("target_fy").alias("_p_fy")).distinct()
    )
    df = df.join(merged(partners), (df["household_id"] == partners["_p"]) & (df["target_fy"] == partners["_p_fy"]), "left")
    rank = _rank(F.col("best_fy_amount"), cfg)
    log = lambda c: F.log1p(F.greatest(F.coalesce(F.col(c), F.lit(0)).cast("double"), F.lit(0.0)))
    return df.select(
        "household_id", "target_fy", "years_given", "tenure", "idle",
        log("best_fy_amount").alias("log_best"),
        *[log(f"year_{i}").alias(f"log_year_{i}") for i in range(3)],
        (rank == 1).cast("double").alias("mid_level"),
        F.col("_p").isNotNull().cast("double").alias("monthly_partner"),
        F.col("year_0").cast(MONEY).alias("last_year_amount"),
        (_rank(F.col("actual"), cfg) > rank).alias("label"),
    )


def upgrade_propensity(
    lines: DataFrame, anchor: DataFrame, households: DataFrame, involvements: DataFrame, cfg: Config = DEFAULT
) -> DataFrame:
    """Chance that a General or Mid-level household reaches a higher giving level in the coming fiscal year.

    Learned from the last two full years that can be seen from the same point of
    their fiscal year.  Without an anchor, or without any earlier household to
    learn from, there are no rows.
    """
    shared_work_dir(lines.sparkSession)
    frame = upgrade_frame(lines, cutoffs(anchor, 1, -1, -2), households, involvements, cfg)
    coming = F.broadcast(anchor.select((F.col("anchor_fy") + 1).alias("_coming")))
    data = frame.crossJoin(coming).withColumn("_y", F.col("label").cast("double")).checkpoint()
    past, now = data.where("target_fy < _coming"), data.where("target_fy = _coming")
    columns = [
        "household_id",
        F.col("_coming").cast("int").alias("fiscal_year"),
        F.when(F.col("mid_level") == 1, "Mid-level").otherwise("General").alias("current_level"),
        "last_year_amount",
    ]
    if past.isEmpty():
        return now.where("false").select(*columns, F.lit(0.0).alias("probability"))
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=UPGRADE_FEATURES, outputCol="_raw"),
            StandardScaler(inputCol="_raw", outputCol="_x"),
            LogisticRegression(featuresCol="_x", labelCol="_y", maxIter=50, regParam=0.01),
        ]
    )
    scored = pipeline.fit(past).transform(now)
    return scored.select(*columns, vector_to_array("probability")[1].alias("probability"))
