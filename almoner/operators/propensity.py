"""Propensity scores for retention outreach, with Spark ML.

Features are household aggregates built with DataFrame aggregations; the
model is a distributed logistic regression.  Scores are cross-fitted: the
households are split into folds by a hash of their id, and each fold is
scored by a model fitted on the other folds, so no household's own label is
ever seen by the model that scores it.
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


def fold_of(key: Column, folds: int, seed: int = 11) -> Column:
    return F.pmod(F.xxhash64(F.lit(seed), key), F.lit(folds)).cast("int")


def cross_fitted_scores(
    df: DataFrame, features: list[str], label: str, key: str = "household_id", folds: int = 5, seed: int = 11
) -> DataFrame:
    """Add ``probability``: each fold scored by a model fitted on the other folds.

    Rows of ``df`` must carry non-NULL numeric ``features`` and a boolean ``label``.
    A fold that has no other household to learn from scores one half.
    """
    shared_work_dir(df.sparkSession)
    # The features are read once per fold for fitting and once for scoring:
    # materialise them in the shared checkpoint folder first.
    data = df.withColumns({"_fold": fold_of(F.col(key), folds, seed), "_y": F.col(label).cast("double")}).checkpoint()
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=features, outputCol="_raw"),
            StandardScaler(inputCol="_raw", outputCol="_x"),
            LogisticRegression(featuresCol="_x", labelCol="_y", maxIter=50, regParam=0.01),
        ]
    )
    scored = None
    for k in range(folds):
        others, part = data.where(F.col("_fold") != k), data.where(F.col("_fold") == k)
        if others.isEmpty():
            part = part.withColumn("probability", F.lit(0.5))
        else:
            part = pipeline.fit(others).transform(part).withColumn("probability", vector_to_array("probability")[1])
            part = part.drop("_raw", "_x", "rawPrediction", "prediction")
        scored = part if scored is None else scored.unionByName(part)
    return scored.drop("_fold", "_y")


def _money(c: str) -> Column:
    return F.log1p(F.greatest(F.coalesce(F.col(c), F.lit(0)).cast("double"), F.lit(0.0)))


def household_attributes(households: DataFrame, people: DataFrame, involvements: DataFrame, cfg: Config = DEFAULT) -> DataFrame:
    """Per household of CRM persons: members, mean age, and open program flags."""
    months = F.months_between(F.lit(cfg.as_of), F.col("birthdate"), roundOff=False)
    people = people.select("emplid", (months / 12).alias("_age"), F.col("dt_of_death").isNotNull().alias("_dead"))
    flags = involvements.where(F.col("end_dt").isNull()).groupBy("emplid").agg(
        F.bool_or(F.col("invlv_cd") == cfg.monthly_partner_code).alias("_mpp"),
        F.bool_or(F.col("invlv_cd") == cfg.autogiver_code).alias("_agd"),
        F.count(F.lit(1)).alias("_open_involvements"),
    )
    df = households.join(merged(people), "emplid", "left").join(merged(flags), "emplid", "left")
    return df.groupBy("household_id").agg(
        F.count(F.lit(1)).alias("members"),
        F.avg("_age").alias("mean_age"),
        F.max(F.col("_dead").cast("int")).alias("any_deceased"),
        F.max(F.coalesce(F.col("_mpp"), F.lit(False)).cast("int")).alias("monthly_partner"),
        F.max(F.coalesce(F.col("_agd"), F.lit(False)).cast("int")).alias("autogiver"),
        F.sum(F.coalesce(F.col("_open_involvements"), F.lit(0))).alias("open_involvements"),
    )


ATTRIBUTE_FEATURES = ["members", "age_known", "mean_age_filled", "any_deceased", "monthly_partner", "autogiver", "open_involvements"]


def _with_attributes(df: DataFrame, attrs: DataFrame) -> DataFrame:
    a = attrs.withColumnRenamed("household_id", "_a_household")
    out = df.join(merged(a), df["household_id"] == a["_a_household"], "left").drop("_a_household")
    return out.withColumns(
        {
            "members": F.coalesce(F.col("members"), F.lit(0)).cast("double"),
            "age_known": F.col("mean_age").isNotNull().cast("double"),
            "mean_age_filled": F.coalesce(F.col("mean_age"), F.lit(0.0)),
            "any_deceased": F.coalesce(F.col("any_deceased"), F.lit(0)).cast("double"),
            "monthly_partner": F.coalesce(F.col("monthly_partner"), F.lit(0)).cast("double"),
            "autogiver": F.coalesce(F.col("autogiver"), F.lit(0)).cast("double"),
            "open_involvements": F.coalesce(F.col("open_involvements"), F.lit(0)).cast("double"),
        }
    )


def giving_features(gifts: DataFrame, cfg: Config = DEFAULT) -> DataFrame:
    """Households that gave in fiscal year ``_last``, whether they gave in the next, and their features.

    ``gifts`` has household_id, gift_dt, fiscal_year, gift_amt and a broadcast
    ``_last`` column holding the last fiscal year that features may see.  Of the
    year after it only ``label`` is taken, in the same pass over the gifts.
    """
    per_year = gifts.where(F.col("fiscal_year") <= F.col("_last") + 1).groupBy("household_id", "fiscal_year", "_last").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("gift_amt").alias("_amt"), F.max("gift_dt").alias("_latest")
    )
    following = F.col("fiscal_year") > F.col("_last")
    # The columns of the year after are NULL from here on, and every feature skips them.
    per_year = per_year.select(
        "household_id", "_last", following.alias("_following"),
        *[F.when(~following, F.col(c)).alias(c) for c in ("fiscal_year", "_n", "_amt", "_latest")],
    )
    ago = F.col("_last") - F.col("fiscal_year")
    households = per_year.groupBy("household_id", "_last").agg(
        F.bool_or(ago == 0).alias("_gave"),
        F.bool_or("_following").alias("label"),
        F.count("fiscal_year").cast("double").alias("years_given"),
        (F.col("_last") - F.min("fiscal_year")).cast("double").alias("tenure_years"),
        F.max((ago == 1).cast("int")).cast("double").alias("gave_1_before"),
        F.max((ago == 2).cast("int")).cast("double").alias("gave_2_before"),
        F.max(ago.between(3, 5).cast("int")).cast("double").alias("gave_3_to_5_before"),
        F.sum(F.when(ago <= 4, 1).otherwise(0)).cast("double").alias("years_in_last_5"),
        F.sum(F.when(ago == 0, F.col("_n")).otherwise(0)).cast("double").alias("gifts_last_year"),
        F.log1p(F.sum("_n").cast("double")).alias("log_gifts"),
        F.log1p(F.greatest(F.sum(F.when(ago == 0, F.col("_amt")).otherwise(0)).cast("double"), F.lit(0.0))).alias(
            "log_amount_last_year"
        ),
        F.log1p(F.greatest(F.sum(F.when(ago == 1, F.col("_amt")).otherwise(0)).cast("double"), F.lit(0.0))).alias(
            "log_amount_year_before"
        ),
        F.log1p(F.greatest(F.max("_amt").cast("double"), F.lit(0.0))).alias("log_best_year"),
        F.datediff(F.make_date(F.col("_last"), F.lit(cfg.fy_start_month), F.lit(1)), F.max("_latest"))
        .cast("double")
        .alias("days_since_last_gift"),
    )
    return households.where("_gave").drop("_gave", "_last")


GIVING_FEATURES = [
    "years_given",
    "tenure_years",
    "gave_1_before",
    "gave_2_before",
    "gave_3_to_5_before",
    "years_in_last_5",
    "gifts_last_year",
    "log_gifts",
    "log_amount_last_year",
    "log_amount_year_before",
    "log_best_year",
    "days_since_last_gift",
]


def retention_propensity(
    gifts: DataFrame, anchor: DataFrame, attrs: DataFrame, cfg: Config = DEFAULT, folds: int = 5
) -> DataFrame:
    """Score last-but-one year's donors on giving again in the year after.

    ``gifts`` are strictly eligible gifts with their household.  The population is
    the households with one in FY A-2 (A the anchor year); the label is one in FY
    A-1.  Features see only gifts of FY
    A-2 and earlier, plus person and involvement attributes.
    """
    a = F.broadcast(anchor.where(F.col("anchor_fy").isNotNull()).select((F.col("anchor_fy") - 2).alias("_last")))
    # Without an anchor year the population, and so the result, is empty.
    dated = gifts.withColumn("fiscal_year", fiscal_year(F.col("gift_dt"), cfg.fy_start_month))
    df = giving_features(dated.crossJoin(a), cfg)
    # Gifts without a household are one row, but not the giving of one household.
    known = F.col("household_id").isNotNull()
    df = df.withColumns({c: F.when(known, F.col(c)) for c in GIVING_FEATURES})
    df = _with_attributes(df, attrs).fillna(0.0, subset=GIVING_FEATURES)
    scored = cross_fitted_scores(df, GIVING_FEATURES + ATTRIBUTE_FEATURES, "label", folds=folds)
    return scored.select("household_id", "probability", "label")
