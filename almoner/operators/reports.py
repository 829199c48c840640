"""Reports on top of the warehouse tables: acquisition, retention, growth,
lifecycle movement, appeals, channels, funds, portfolios and segments.

Amounts are the fact's ``designation_amt``; gift and household counts are
distinct ``gift_id`` and ``household_id``.  Reports that join a person
attribute to gifts aggregate the gifts per donor first, so a donor with a
huge number of gifts arrives at the join as one row per year.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from almoner.config import DEFAULT, Config
from almoner.functions.fiscal import fiscal_quarter, fiscal_year, label_fy
from almoner.functions.parties import has_value
from almoner.operators.common import global_position, merged, ntile_of_position
from almoner.operators.gifts import GIFT_KEY

LAPSED = ("Recently Lapsed", "Lapsed", "Long Lapsed")
MONEY = "decimal(28,2)"


def _fy(cfg: Config) -> Column:
    return fiscal_year(F.col("gift_dt"), cfg.fy_start_month)


def _amount(c: str = "designation_amt") -> Column:
    return F.sum(c).cast(MONEY)


def _rate(num: Column, den: Column) -> Column:
    return F.try_divide(num.cast("double"), den.cast("double"))


# --- acquisition and retention -------------------------------------------------


def acquisition_cohorts(fact: DataFrame, cfg: Config = DEFAULT) -> DataFrame:
    """New households and their first-gift amounts per fiscal year and quarter."""
    first = fact.where(F.col("first_time_gift") == "Yes")
    return first.groupBy(
        _fy(cfg).alias("fiscal_year"), fiscal_quarter(F.col("gift_dt"), cfg.fy_start_month).alias("fiscal_quarter")
    ).agg(
        F.count_distinct("household_id").alias("new_households"),
        F.count_distinct("gift_id").alias("first_gifts"),
        _amount().alias("first_gift_amount"),
    )


def cohort_retention(history: DataFrame, anchor: DataFrame) -> DataFrame:
    """Share of each first-year cohort giving again n fiscal years later, up to the anchor year."""
    a = F.broadcast(anchor.where(F.col("anchor_fy").isNotNull()).select("anchor_fy"))
    # history has one row per (household, fiscal year): counting rows counts households.
    retained = history.groupBy(
        F.col("first_fy").alias("cohort_fy"), (F.col("fiscal_year") - F.col("first_fy")).alias("years_after")
    ).agg(F.count(F.lit(1)).alias("retained_households"))
    cohorts = retained.where(F.col("years_after") == 0).select(
        "cohort_fy", F.col("retained_households").alias("cohort_households")
    )
    grid = cohorts.crossJoin(a).where(F.col("cohort_fy") <= F.col("anchor_fy"))
    grid = grid.select(
        "cohort_fy",
        "cohort_households",
        F.explode(F.sequence(F.lit(0), F.col("anchor_fy") - F.col("cohort_fy"))).alias("years_after"),
    )
    out = grid.join(retained, ["cohort_fy", "years_after"], "left")
    retained_n = F.coalesce(F.col("retained_households"), F.lit(0)).cast("bigint")
    return out.select(
        F.col("cohort_fy").cast("int"),
        F.col("years_after").cast("int"),
        F.col("cohort_households").cast("bigint"),
        retained_n.alias("retained_households"),
        _rate(retained_n, F.col("cohort_households")).alias("retention_rate"),
    )


def first_year_retention_by_staff(history: DataFrame, anchor: DataFrame, assignments: DataFrame) -> DataFrame:
    """First-year retention of each cohort, split by the households' current gift officer."""
    per_household = history.groupBy("household_id").agg(
        F.min("first_fy").alias("cohort_fy"),
        F.bool_or(F.col("fiscal_year") == F.col("first_fy") + 1).alias("_retained"),
    )
    a = F.broadcast(anchor.where(F.col("anchor_fy").isNotNull()).select("anchor_fy"))
    per_household = per_household.crossJoin(a).where(F.col("cohort_fy") + 1 <= F.col("anchor_fy"))
    staff = assignments.select(F.col("household_id").alias("_a_household"), "staff_id")
    # Null-safe: a NULL household id is a group of its own on both sides.
    joined = per_household.join(merged(staff), per_household["household_id"].eqNullSafe(staff["_a_household"]), "left")
    agg = joined.groupBy("staff_id", "cohort_fy").agg(
        F.count(F.lit(1)).alias("cohort_households"),
        F.count_if(F.col("_retained")).alias("retained_households"),
    )
    return agg.select(
        "staff_id",
        F.col("cohort_fy").cast("int"),
        "cohort_households",
        "retained_households",
        _rate(F.col("retained_households"), F.col("cohort_households")).alias("retention_rate"),
    )


# --- household by fiscal year ---------------------------------------------------------


def household_fy_totals(fact: DataFrame, cfg: Config = DEFAULT) -> DataFrame:
    """Each household's gifts, designated amount and gift amount per fiscal year of the fact."""
    per_gift = fact.groupBy("household_id", _fy(cfg).alias("fiscal_year"), "gift_id").agg(
        F.sum("designation_amt").alias("_amt"),
        F.max("total_gift_amount").alias("_gift_amt"),
        F.bool_or(F.col("first_time_gift") == "Yes").alias("_first"),
    )
    return per_gift.groupBy("household_id", "fiscal_year").agg(
        F.count(F.lit(1)).alias("gifts"),
        F.coalesce(F.sum("_amt"), F.lit(0)).cast(MONEY).alias("amount"),
        F.sum("_gift_amt").cast(MONEY).alias("gift_amount"),
        F.bool_or("_first").alias("has_first_gift"),
    ).withColumn("fiscal_year", F.col("fiscal_year").cast("int"))


def multi_year_growth(fact: DataFrame, cfg: Config = DEFAULT) -> DataFrame:
    """Each household's fiscal-year total against the year before."""
    totals = fact.groupBy("household_id", _fy(cfg).alias("fiscal_year")).agg(
        F.coalesce(F.sum("designation_amt"), F.lit(0)).cast(MONEY).alias("fy_total")
    )
    # After the aggregation a household has at most one row per fiscal year.
    w = Window.partitionBy("household_id").orderBy("fiscal_year")
    prev_fy = F.lag("fiscal_year").over(w)
    prev_total = F.lag("fy_total").over(w)
    df = totals.withColumn(
        "prior_total", F.when(prev_fy == F.col("fiscal_year") - 1, prev_total).cast(MONEY)
    )
    movement = (
        F.when(F.col("prior_total").isNull(), "No Prior Year")
        .when(F.col("fy_total") > F.col("prior_total"), "Upgrade")
        .when(F.col("fy_total") == F.col("prior_total"), "Same")
        .otherwise("Downgrade")
    )
    return df.select(
        "household_id", F.col("fiscal_year").cast("int"), "fy_total", "prior_total", movement.alias("movement")
    )


def top_households_by_fy(totals: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` largest households of each fiscal year by amount.

    Filtering on the rank lets Spark keep only the leading ``k`` rows of each
    year in every task before the shuffle, so a year's households never meet
    in one task.
    """
    w = Window.partitionBy("fiscal_year").orderBy(F.col("amount").desc(), F.col("household_id").asc_nulls_last())
    ranked = totals.withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= k).select("fiscal_year", "rank", "household_id", "amount")


def rfm_segments(fact: DataFrame, anchor: DataFrame) -> DataFrame:
    """Recency, frequency and monetary quintile scores of every household of the fact."""
    per_household = fact.where(F.col("household_id").isNotNull()).groupBy("household_id").agg(
        F.max("gift_dt").alias("_last"),
        F.count_distinct("gift_id").alias("frequency"),
        F.coalesce(F.sum("designation_amt"), F.lit(0)).cast(MONEY).alias("monetary"),
    )
    a = F.broadcast(anchor.select("anchor_date"))
    df = per_household.crossJoin(a).withColumn("recency_days", F.datediff("anchor_date", "_last"))
    df = df.select("household_id", "recency_days", "frequency", "monetary")
    df = global_position(df, [F.col("recency_days").asc(), F.col("household_id").asc()], "_r_pos")
    df = global_position(df, [F.col("frequency").desc(), F.col("household_id").asc()], "_f_pos")
    df = global_position(df, [F.col("monetary").desc(), F.col("household_id").asc()], "_m_pos")
    # Counted from the positioned rows, which are read back from the checkpoint.
    total = F.broadcast(df.agg(F.count(F.lit(1)).alias("_n")))
    df = df.crossJoin(total)
    r = 6 - ntile_of_position(F.col("_r_pos"), F.col("_n"), 5)
    f = 6 - ntile_of_position(F.col("_f_pos"), F.col("_n"), 5)
    m = 6 - ntile_of_position(F.col("_m_pos"), F.col("_n"), 5)
    out = df.select(
        "household_id",
        F.col("recency_days").cast("int"),
        "frequency",
        "monetary",
        r.alias("r_score"),
        f.alias("f_score"),
        m.alias("m_score"),
    )
    return out.withColumn("rfm", F.concat(F.col("r_score").cast("string"), F.col("f_score").cast("string"), F.col("m_score").cast("string")))


# --- lifecycle reports ------------------------------------------------------------------


def reactivation_rates(lifecycle: DataFrame, history: DataFrame) -> DataFrame:
    """Share of households in each lapsed status at the start of a year that give during it."""
    lapsed = lifecycle.where(F.col("lifecycle_status").isin(*LAPSED)).withColumn("_t", label_fy(F.col("fiscal_year")))
    gave = history.select(F.col("household_id").alias("_h_household"), F.col("fiscal_year").alias("_h_fy")).withColumn(
        "_gave", F.lit(True)
    )
    joined = lapsed.join(
        merged(gave), lapsed["household_id"].eqNullSafe(gave["_h_household"]) & (lapsed["_t"] == gave["_h_fy"]), "left"
    )
    agg = joined.groupBy("fiscal_year", "lifecycle_status").agg(
        F.count(F.lit(1)).alias("households"), F.count_if(F.coalesce(F.col("_gave"), F.lit(False))).alias("reactivated")
    )
    return agg.withColumn("reactivation_rate", _rate(F.col("reactivated"), F.col("households")))


def lapsed_reactivation_by_channel(fact_rows: DataFrame, lifecycle: DataFrame) -> DataFrame:
    """Lapsed households that give again in a year, by the gift source of their first gift that year.

    A household counts for a fiscal year when it starts the year in a lapsed
    status and has a posted gift of the fact dated in that year.  Its
    reactivating gift is the earliest of those gifts (date, then gift
    number, then batch); the gift's smallest gift source names the channel,
    NULL when it has none.  The fact is reduced to one row per gift and then
    per household and year (partial aggregations) before it meets the
    lifecycle rows on ``lifecycle_id``.
    """
    per_gift = fact_rows.groupBy("lifecycle_id", "session_no", "gift_no").agg(
        F.min("gift_dt").alias("gift_dt"),
        F.sum("designation_amt").alias("amount"),
        F.min("gift_source").alias("gift_source"),
    )
    per_year = per_gift.groupBy("lifecycle_id").agg(
        F.min(F.struct("gift_dt", "gift_no", "session_no", "gift_source", "amount")).alias("_first"),
        F.sum("amount").alias("_fy_amount"),
    )
    lapsed = lifecycle.where(F.col("lifecycle_status").isin(*LAPSED)).select(
        "lifecycle_id", "fiscal_year", "lifecycle_status"
    )
    joined = lapsed.join(merged(per_year), "lifecycle_id", "inner")
    return joined.groupBy("fiscal_year", "lifecycle_status", F.col("_first.gift_source").alias("gift_source")).agg(
        F.count(F.lit(1)).alias("households"),
        F.sum("_first.amount").cast(MONEY).alias("reactivating_amount"),
        F.sum("_fy_amount").cast(MONEY).alias("fy_amount"),
    )


def lifecycle_transitions(lifecycle: DataFrame) -> DataFrame:
    """Households per fiscal year, prior-year status and status."""
    df = lifecycle.withColumn("_t", label_fy(F.col("fiscal_year")))
    # Each household has five rows, so its window partition is tiny.
    w = Window.partitionBy("household_id").orderBy("_t")
    df = df.withColumns({"_prev_t": F.lag("_t").over(w), "prior_status": F.lag("lifecycle_status").over(w)})
    df = df.where(F.col("_prev_t") == F.col("_t") - 1)
    return df.groupBy("fiscal_year", "prior_status", "lifecycle_status").agg(F.count(F.lit(1)).alias("households"))


def appeal_performance(fact: DataFrame, lifecycle: DataFrame) -> DataFrame:
    """Gifts, households and amount by gift source, designation, motivation and status, plus a total."""
    status = lifecycle.select(F.col("lifecycle_id").alias("_l_id"), "lifecycle_status")
    df = fact.join(merged(status), fact["lifecycle_id"] == status["_l_id"], "left")
    dims = F.array(
        F.struct(F.lit("gift_source").alias("dimension"), F.col("gift_source").alias("value")),
        F.struct(F.lit("designation").alias("dimension"), F.col("designation").alias("value")),
        F.struct(F.lit("motivation_cd").alias("dimension"), F.col("motivation_cd").alias("value")),
        F.struct(F.lit("lifecycle_status").alias("dimension"), F.col("lifecycle_status").alias("value")),
        F.struct(F.lit("all").alias("dimension"), F.lit(None).cast("string").alias("value")),
    )
    exploded = df.select(F.explode(dims).alias("_d"), "gift_id", "lifecycle_id", "household_id", "designation_amt").select(
        "_d.dimension", "_d.value", "gift_id", "lifecycle_id", "household_id", "designation_amt"
    )
    # A gift lies in one household's year, so the gifts of the years add up; and the rows of
    # a year are already together, so only these sums are dealt out to count households.
    per_year = exploded.groupBy("lifecycle_id", "household_id", "dimension", "value").agg(
        F.count_distinct("gift_id").alias("gifts"), F.sum("designation_amt").alias("_amt")
    )
    per_household = per_year.groupBy("household_id", "dimension", "value").agg(
        F.sum("gifts").alias("gifts"), F.sum("_amt").alias("_amt")
    )
    return per_household.groupBy("dimension", "value").agg(
        F.sum("gifts").alias("gifts"), F.count("household_id").alias("households"), _amount("_amt").alias("amount")
    )


# --- portfolios and segments --------------------------------------------------------------


def portfolio_outcomes(
    assignments: DataFrame, lifecycle: DataFrame, growth: DataFrame, history: DataFrame
) -> DataFrame:
    """Per officer and lifecycle year: households, amount, upgrades, lapses and reactivations."""
    # Household joins are null-safe: a NULL household id is a group of its own.
    staff = assignments.select("household_id", "staff_id")
    life = lifecycle.select(
        F.col("household_id").alias("_l_household"), "fiscal_year", "lifecycle_status"
    ).withColumn("_t", label_fy(F.col("fiscal_year")))
    df = staff.join(merged(life), staff["household_id"].eqNullSafe(life["_l_household"]), "inner").drop("_l_household")
    g = growth.select(
        F.col("household_id").alias("_g_household"), F.col("fiscal_year").alias("_g_fy"), "fy_total", "movement"
    )
    df = df.join(merged(g), df["household_id"].eqNullSafe(g["_g_household"]) & (df["_t"] == g["_g_fy"]), "left")
    gave = history.select(F.col("household_id").alias("_h_household"), F.col("fiscal_year").alias("_h_fy")).withColumn(
        "_gave", F.lit(True)
    )
    df = df.join(merged(gave), df["household_id"].eqNullSafe(gave["_h_household"]) & (df["_t"] == gave["_h_fy"]), "left")
    lapsed = F.col("lifecycle_status").isin(*LAPSED)
    return df.groupBy("staff_id", "fiscal_year").agg(
        F.count(F.lit(1)).alias("households"),
        F.coalesce(F.sum("fy_total"), F.lit(0)).cast(MONEY).alias("amount"),
        F.count_if(F.col("movement") == "Upgrade").alias("upgrades"),
        F.count_if(F.col("lifecycle_status") == "Recently Lapsed").alias("lapses"),
        F.count_if(lapsed & F.coalesce(F.col("_gave"), F.lit(False))).alias("reactivations"),
    )


def portfolio_candidates(info: DataFrame, assignments: DataFrame) -> DataFrame:
    """Major and mid-level households with no assigned gift officer."""
    assigned = assignments.select(F.col("household_id").alias("_a_household"))
    big = info.where(F.col("giving_level").isin("Major", "Mid-level"))
    # Null-safe: a household id missing on both sides is the same group.
    unassigned = big.join(merged(assigned), big["household_id"].eqNullSafe(assigned["_a_household"]), "left_anti")
    return unassigned.select(
        "household_id", "giving_level", "donor_category", "constituent_type"
    )


def household_segments(info: DataFrame, roster: DataFrame) -> DataFrame:
    """Households and people by donor category, giving level and monthly-partner flag, with subtotals."""
    members = roster.select(F.col("household_id").alias("_r_household"), "member_count")
    df = info.join(merged(members), info["household_id"] == members["_r_household"], "left")
    return df.rollup("donor_category", "giving_level", "monthly_partner").agg(
        F.count(F.lit(1)).alias("households"),
        F.coalesce(F.sum("member_count"), F.lit(0)).cast("bigint").alias("people"),
    )


def monthly_partner_giving(totals: DataFrame, info: DataFrame) -> DataFrame:
    """Giving of monthly-partner households against all others, per fiscal year."""
    flags = info.select(F.col("household_id").alias("_i_household"), "monthly_partner")
    df = totals.join(merged(flags), totals["household_id"].eqNullSafe(flags["_i_household"]), "left")
    df = df.withColumn("monthly_partner", F.coalesce(F.col("monthly_partner"), F.lit("No")))
    agg = df.groupBy("fiscal_year", "monthly_partner").agg(
        F.count(F.lit(1)).alias("households"),
        F.sum("gifts").cast("bigint").alias("gifts"),
        _amount("amount").alias("amount"),
    )
    return agg.withColumn("avg_amount", _rate(F.col("amount"), F.col("households")))


# --- channels, funds, places, ages --------------------------------------------------------


def channel_performance(fact: DataFrame, cfg: Config = DEFAULT) -> DataFrame:
    """Giving by gift source and station group per fiscal year."""
    agg = fact.groupBy(_fy(cfg).alias("fiscal_year"), "gift_source", "station_group").agg(
        F.count_distinct("gift_id").alias("gifts"),
        F.count_distinct("household_id").alias("households"),
        _amount().alias("amount"),
    )
    return agg.withColumn("avg_per_gift", _rate(F.col("amount"), F.col("gifts")))


def fund_totals_by_fy(fact: DataFrame, accounts: DataFrame, cfg: Config = DEFAULT) -> DataFrame:
    """Designated giving per fund and fiscal year, with the fund's program type."""
    agg = fact.groupBy("designation", _fy(cfg).alias("fiscal_year")).agg(
        F.count_distinct("gift_id").alias("gifts"), _amount().alias("amount")
    )
    acct = accounts.select(F.col("designation").alias("_a_designation"), F.col("av_inst_type").alias("account_inst_type"))
    out = agg.join(acct, agg["designation"] == acct["_a_designation"], "left")
    return out.select("designation", "fiscal_year", "account_inst_type", "gifts", "amount")


def _per_donor_year(fact: DataFrame, cfg: Config) -> DataFrame:
    """Fact reduced to one row per donor and fiscal year (a gift has exactly one donor)."""
    return fact.groupBy("donor_id", _fy(cfg).alias("fiscal_year")).agg(
        F.count_distinct("gift_id").alias("_gifts"), F.sum("designation_amt").alias("_amt")
    )


def _by_person_attribute(fact: DataFrame, persons: DataFrame, attribute: Column, name: str, cfg: Config) -> DataFrame:
    per_donor = _per_donor_year(fact, cfg)
    people = persons.select(F.col("emplid").alias("_p_emplid"), attribute.alias(name))
    df = per_donor.join(merged(people), per_donor["donor_id"] == people["_p_emplid"], "left")
    return df


def territory_giving(fact: DataFrame, persons: DataFrame, cfg: Config = DEFAULT) -> DataFrame:
    """Giving per territory of the donor's resolved postal code and fiscal year."""
    df = _by_person_attribute(fact, persons, F.col("territory"), "territory", cfg)
    return df.groupBy("territory", "fiscal_year").agg(
        F.sum("_gifts").cast("bigint").alias("gifts"),
        F.count("donor_id").alias("donors"),
        _amount("_amt").alias("amount"),
    )


def age_band(age: Column) -> Column:
    return (
        F.when(age.isNull(), "unknown")
        .when(age < 35, "under 35")
        .when(age < 50, "35-49")
        .when(age < 65, "50-64")
        .when(age < 80, "65-79")
        .otherwise("80+")
    )


def age_band_giving(fact: DataFrame, persons: DataFrame, cfg: Config = DEFAULT) -> DataFrame:
    """Giving per donor age band (age at ``as_of``) and fiscal year."""
    df = _by_person_attribute(fact, persons, F.col("age"), "_age", cfg)
    return df.groupBy(age_band(F.col("_age")).alias("age_band"), "fiscal_year").agg(
        F.sum("_gifts").cast("bigint").alias("gifts"),
        F.count("donor_id").alias("donors"),
        _amount("_amt").alias("amount"),
    )


def double_count_reduction(fact: DataFrame, cfg: Config = DEFAULT) -> DataFrame:
    """Donors counted as persons against donors counted as households, per fiscal year."""
    agg = fact.groupBy(_fy(cfg).alias("fiscal_year")).agg(
        F.count_distinct("donor_id").alias("donors"), F.count_distinct("household_id").alias("households")
    )
    return agg.withColumn("removed", F.col("donors") - F.col("households"))


def intermediary_reassignment(fact: DataFrame, recognition: DataFrame) -> DataFrame:
    """Person-credited gifts of the fact per intermediary organisation on the gift's credits."""
    gifts = fact.where(F.col("sa_id_type") == "P").select(
        *GIFT_KEY, "household_id", F.col("total_gift_amount").alias("_amount")
    ).dropDuplicates(GIFT_KEY)
    orgs = recognition.where((F.col("sa_id_type") == "O") & has_value(F.col("ext_org_id"))).select(
        *GIFT_KEY, "ext_org_id"
    )
    routed = gifts.join(merged(orgs), GIFT_KEY, "inner").dropDuplicates(["ext_org_id", *GIFT_KEY])
    return routed.groupBy("ext_org_id").agg(
        F.count(F.lit(1)).alias("gifts"),
        F.count_distinct("household_id").alias("households"),
        _amount("_amount").alias("amount"),
    )


# --- source audits -------------------------------------------------------------------------


def split_reconciliation(gifts: DataFrame, splits: DataFrame) -> DataFrame:
    """Gifts whose fund splits do not add up to the gift amount or to 100 percent."""
    sums = splits.groupBy(*GIFT_KEY).agg(
        F.coalesce(F.sum("des_pct_amt"), F.lit(0)).cast(MONEY).alias("split_total"),
        F.coalesce(F.sum("designation_pct"), F.lit(0)).cast("decimal(15,2)").alias("pct_total"),
        F.bool_or(F.col("des_pct_amt").isNull() | F.col("designation_pct").isNull()).alias("has_null"),
    )
    df = gifts.select(*GIFT_KEY, "gift_amt").join(merged(sums), GIFT_KEY, "inner")
    df = df.withColumn("difference", (F.col("gift_amt") - F.col("split_total")).cast(MONEY))
    return df.where((F.col("difference") != 0) | (F.col("pct_total") != 100) | F.col("has_null")).select(
        *GIFT_KEY, "gift_amt", "split_total", "pct_total", "difference", "has_null"
    )


def late_entries(posted: DataFrame, cfg: Config = DEFAULT) -> DataFrame:
    """Posted gifts whose posting fiscal year is after their gift fiscal year."""
    df = posted.withColumns(
        {
            "gift_fy": fiscal_year(F.col("gift_dt"), cfg.fy_start_month),
            "post_fy": fiscal_year(F.col("av_post_dt"), cfg.fy_start_month),
        }
    ).where(F.col("post_fy") > F.col("gift_fy"))
    return df.groupBy("gift_fy", "post_fy").agg(
        F.count(F.lit(1)).alias("gifts"),
        _amount("gift_amt").alias("amount"),
        F.max(F.datediff("av_post_dt", "gift_dt")).alias("max_lag_days"),
    )


# --- approximate and sampled ----------------------------------------------------------------


def _approx_distinct(c: str, rsd: float) -> Column:
    """Estimated number of distinct non-NULL values, with a relative standard deviation of at most ``rsd``.

    The sketch is one binary value.  ``approx_count_distinct`` keeps its registers as columns of the
    plan, and at this accuracy their tens of thousands take most of the driver's memory.
    """
    lg_k = min(max(math.ceil(2 * math.log2(1.04 / rsd)), 4), 21)
    # Hashed, as sketches skip empty strings.
    value = F.when(F.col(c).isNotNull(), F.xxhash64(c))
    return F.hll_sketch_estimate(F.hll_sketch_agg(value, lg_k))


def approx_distinct_households_by_fy(fact: DataFrame, cfg: Config = DEFAULT, rsd: float = 0.004) -> DataFrame:
    """HyperLogLog estimates of distinct households and donors per fiscal year."""
    return fact.groupBy(_fy(cfg).alias("fiscal_year")).agg(
        _approx_distinct("household_id", rsd).alias("households"),
        _approx_distinct("donor_id", rsd).alias("donors"),
    )


def approx_gift_amount_quantiles(fact: DataFrame, cfg: Config = DEFAULT, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile gift amounts per fiscal year, each gift once."""
    gifts = fact.select("gift_id", _fy(cfg).alias("fiscal_year"), "total_gift_amount").dropDuplicates(["gift_id"])
    q = F.percentile_approx("total_gift_amount", [0.5, 0.9, 0.99], accuracy)
    agg = gifts.groupBy("fiscal_year").agg(F.count(F.lit(1)).alias("gifts"), q.alias("_q"))
    return agg.select(
        "fiscal_year",
        "gifts",
        F.col("_q")[0].cast("decimal(18,2)").alias("p50"),
        F.col("_q")[1].cast("decimal(18,2)").alias("p90"),
        F.col("_q")[2].cast("decimal(18,2)").alias("p99"),
    )


def household_sample_by_status(lifecycle: DataFrame, anchor: DataFrame, fraction: float = 0.1, seed: int = 17) -> DataFrame:
    """Independent per-household sample of the anchor year's lifecycle rows.

    The draw is a hash of the seed and the household id, so the sample does
    not depend on partitioning and a seed always repeats it.
    """
    a = F.broadcast(anchor.where(F.col("anchor_fy").isNotNull()).select("anchor_fy"))
    current = lifecycle.crossJoin(a).where(label_fy(F.col("fiscal_year")) == F.col("anchor_fy"))
    buckets = 1_000_000
    draw = F.pmod(F.xxhash64(F.lit(seed), F.col("household_id")), F.lit(buckets))
    return current.where(draw < int(fraction * buckets)).select("household_id", "lifecycle_status", "sort_order")
