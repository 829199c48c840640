"""Household profile: program mix, donor category, giving level, flags, postal and source.

The gift side is reduced in two aggregations: first to (household, fiscal
year), which also carries the program sums and id-type flags, then to the
household.  The person side (postal, source code, program flags) is one
aggregation of the person table by household.  Both land on the household
key, so the final joins are co-partitioned.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from almoner.config import DEFAULT, Config
from almoner.functions.fiscal import fiscal_year
from almoner.functions.parties import concat_present
from almoner.operators.common import merged


def _program_flags(cfg: Config) -> tuple[Column, Column, Column]:
    acct = F.col("account_inst_type")
    publication = acct.isin(*cfg.publication_types)
    radio = acct.isin(*cfg.radio_types)
    institute = F.col("designation").isNotNull() & ~F.coalesce(publication | radio, F.lit(False))
    return F.coalesce(publication, F.lit(False)), F.coalesce(radio, F.lit(False)), institute


def _amount_when(flag: Column) -> Column:
    return F.when(flag, F.col("designation_amt")).otherwise(F.lit(0).cast("decimal(18,2)"))


def program_mix(lines: DataFrame, cfg: Config = DEFAULT) -> DataFrame:
    """Per household: total designated amount and the publication, radio and institute parts."""
    pub, radio, inst = _program_flags(cfg)
    return lines.groupBy("household_id").agg(
        F.sum("designation_amt").alias("total_amt"),
        F.sum(_amount_when(pub)).alias("publication_amt"),
        F.sum(_amount_when(radio)).alias("radio_amt"),
        F.sum(_amount_when(inst)).alias("institute_amt"),
    )


def program_mix_by_fy(lines: DataFrame, cfg: Config = DEFAULT) -> DataFrame:
    """Per household and fiscal year: designated amount, its program parts and that year's category.

    The same lines and program rules as the whole-history mix, split by the
    fiscal year of the gift date, so a household's move between programs
    shows year by year.  Lines without a gift date have no fiscal year and
    are left out.
    """
    pub, radio, inst = _program_flags(cfg)
    fy = fiscal_year(F.col("gift_dt"), cfg.fy_start_month).cast("int")
    mix = (
        lines.where(F.col("gift_dt").isNotNull())
        .groupBy("household_id", fy.alias("fiscal_year"))
        .agg(
            F.sum("designation_amt").cast("decimal(28,2)").alias("total_amt"),
            F.sum(_amount_when(pub)).cast("decimal(28,2)").alias("publication_amt"),
            F.sum(_amount_when(radio)).cast("decimal(28,2)").alias("radio_amt"),
            F.sum(_amount_when(inst)).cast("decimal(28,2)").alias("institute_amt"),
        )
    )
    return mix.withColumn(
        "donor_category",
        donor_category(F.col("total_amt"), F.col("publication_amt"), F.col("radio_amt"), F.col("institute_amt")),
    )


def donor_category(total: Column, publication: Column, radio: Column, institute: Column) -> Column:
    """Single-program when one program holds the total, else the strictly largest combination."""
    return (
        F.when(total == publication, "Publication Only")
        .when(total == radio, "Radio Only")
        .when(total == institute, "Institute Only")
        .when((publication > radio) & (publication > institute), "Combo Publication")
        .when((radio > publication) & (radio > institute), "Combo Radio")
        .otherwise("Combo Institute")
    )


def giving_level(best: Column, cfg: Config = DEFAULT) -> Column:
    return (
        F.when(best >= cfg.major_level, "Major").when(best >= cfg.mid_level, "Mid-level").otherwise("General")
    )


def household_gift_profile(lines: DataFrame, cfg: Config = DEFAULT) -> DataFrame:
    """One row per household of the gift lines: program sums, best fiscal year, id-type flags."""
    pub, radio, inst = _program_flags(cfg)
    amt = F.col("designation_amt")
    counts_for_level = F.year("gift_dt") >= cfg.level_min_year
    per_year = lines.groupBy(
        "household_id", fiscal_year(F.col("gift_dt"), cfg.fy_start_month).alias("_fy")
    ).agg(
        F.sum(amt).alias("_total"),
        F.sum(_amount_when(pub)).alias("_pub"),
        F.sum(_amount_when(radio)).alias("_radio"),
        F.sum(_amount_when(inst)).alias("_inst"),
        F.sum(F.when(counts_for_level, amt)).alias("_level_amt"),
        F.bool_or(F.coalesce(F.col("sa_id_type") == "P", F.lit(False))).alias("_person"),
        F.bool_or(
            F.coalesce((F.col("sa_id_type") == "O") & (F.col("split_inst_type") == cfg.underwriter_type), F.lit(False))
        ).alias("_underwriter"),
    )
    return per_year.groupBy("household_id").agg(
        F.sum("_total").alias("total_amt"),
        F.sum("_pub").alias("publication_amt"),
        F.sum("_radio").alias("radio_amt"),
        F.sum("_inst").alias("institute_amt"),
        F.max("_level_amt").alias("best_fy_amount"),
        F.bool_or("_person").alias("has_person"),
        F.bool_or("_underwriter").alias("has_underwriter"),
    )


def member_flags(persons: DataFrame, involvements: DataFrame, cfg: Config = DEFAULT) -> DataFrame:
    """Per person: open monthly-partner and autogiver involvements, in any category."""
    open_rows = involvements.where(
        F.col("end_dt").isNull() & F.col("invlv_cd").isin(cfg.monthly_partner_code, cfg.autogiver_code)
    )
    flags = open_rows.groupBy(F.col("emplid").alias("_fl_emplid")).agg(
        F.bool_or(F.col("invlv_cd") == cfg.monthly_partner_code).alias("_mpp"),
        F.bool_or(F.col("invlv_cd") == cfg.autogiver_code).alias("_agd"),
    )
    return persons.join(merged(flags), persons["emplid"] == flags["_fl_emplid"], "left").drop("_fl_emplid")


def household_members_profile(persons: DataFrame, involvements: DataFrame, cfg: Config = DEFAULT) -> DataFrame:
    """Per household of CRM persons: program flags and the postal and source code of one member.

    Postal and source code come from the member with a value, lowest id
    first, chosen independently of each other.
    """
    df = member_flags(persons, involvements, cfg)
    agg = df.groupBy("household_id").agg(
        F.min(F.struct(F.col("postal").isNull(), F.col("emplid"), F.col("postal"))).alias("_postal"),
        F.min(F.struct(F.col("source_code").isNull(), F.col("emplid"), F.col("source_code"))).alias("_source"),
        F.coalesce(F.bool_or("_mpp"), F.lit(False)).alias("_mpp"),
        F.coalesce(F.bool_or("_agd"), F.lit(False)).alias("_agd"),
    )
    return agg.select(
        "household_id",
        F.col("_postal.postal").alias("member_postal"),
        F.col("_source.source_code").alias("source_code"),
        F.when(F.col("_mpp"), "Yes").otherwise("No").alias("monthly_partner"),
        F.when(F.col("_agd"), "Yes").otherwise("No").alias("autogiver"),
    )


def program_flags(persons: DataFrame, involvements: DataFrame, cfg: Config = DEFAULT) -> DataFrame:
    """Per household of CRM persons: monthly partner and autogiver, 'Yes' or 'No'."""
    return household_members_profile(persons, involvements, cfg).select("household_id", "monthly_partner", "autogiver")


def organisation_postal(org_addresses: DataFrame) -> DataFrame:
    """Per organisation: the first five characters of its smallest postal code."""
    return (
        org_addresses.where(F.col("postal").isNotNull())
        .groupBy("ext_org_id")
        .agg(F.substring(F.min("postal"), 1, 5).alias("org_postal"))
    )


HOUSEHOLD_INFO_COLUMNS = (
    "household_id",
    "constituent_type",
    "donor_category",
    "giving_level",
    "monthly_partner",
    "autogiver",
    "postal",
    "source_code",
)


def household_info(
    lines: DataFrame,
    persons: DataFrame,
    involvements: DataFrame,
    org_addresses: DataFrame,
    cfg: Config = DEFAULT,
) -> DataFrame:
    """Profile of every household that has an eligible gift line."""
    gifts = household_gift_profile(lines, cfg)
    members = household_members_profile(persons, involvements, cfg).withColumnRenamed("household_id", "_m_household")
    orgs = organisation_postal(org_addresses)
    df = gifts.join(merged(members), gifts["household_id"] == members["_m_household"], "left")
    df = df.join(merged(orgs), df["household_id"] == orgs["ext_org_id"], "left")
    constituent = (
        F.when(F.col("has_person"), "Person")
        .when(F.col("has_underwriter"), "Radio Underwriter")
        .otherwise("Organization")
    )
    return df.select(
        "household_id",
        constituent.alias("constituent_type"),
        donor_category(
            F.col("total_amt"), F.col("publication_amt"), F.col("radio_amt"), F.col("institute_amt")
        ).alias("donor_category"),
        giving_level(F.col("best_fy_amount"), cfg).alias("giving_level"),
        F.coalesce(F.col("monthly_partner"), F.lit("No")).alias("monthly_partner"),
        F.coalesce(F.col("autogiver"), F.lit("No")).alias("autogiver"),
        concat_present(F.col("member_postal"), F.col("org_postal")).alias("postal"),
        "source_code",
    )


def monthly_partner_years(households: DataFrame, involvements: DataFrame, years: DataFrame, cfg: Config = DEFAULT) -> DataFrame:
    """(household_id, target_fy) of households with a monthly partner when the fiscal year began.

    An involvement counts from its start date on and until its end date, so the
    flag is what was true then, not what is open today.
    """
    start = _year_start(F.col("target_fy"), cfg)
    partners = involvements.where(F.col("invlv_cd") == cfg.monthly_partner_code).select("emplid", "start_dt", "end_dt")
    valid = (F.col("start_dt") < start) & (F.col("end_dt").isNull() | (F.col("end_dt") >= start))
    return (
        partners.crossJoin(F.broadcast(years)).where(valid)
        .join(merged(households.select("emplid", "household_id")), "emplid")
        .select("household_id", "target_fy").distinct()
    )


def _year_start(fy: Column, cfg: Config) -> Column:
    """First day of a fiscal year."""
    return F.make_date(fy if cfg.fy_start_month == 1 else fy - 1, F.lit(cfg.fy_start_month), F.lit(1))


def household_year_features(
    lines: DataFrame, anchor: DataFrame, households: DataFrame, involvements: DataFrame, cfg: Config = DEFAULT
) -> DataFrame:
    """What was true of each household when a past fiscal year began, and what it gave in that year.

    One row per household and year from four before the anchor year to the last
    full one, for households with an earlier gift.  The lines are reduced once to
    one row per household and fiscal year; each target year adds up the rows
    before it, so no feature can see the year that it is to predict.
    """
    pub, radio, inst = _program_flags(cfg)
    amt = F.col("designation_amt")
    sums = {
        "_total": amt,
        "_pub": _amount_when(pub),
        "_radio": _amount_when(radio),
        "_inst": _amount_when(inst),
        "_level": F.when(F.year("gift_dt") >= cfg.level_min_year, amt),
    }
    # Per gift first, so that a gift with several splits counts once.
    per_gift = lines.where(F.col("gift_dt").isNotNull()).groupBy("household_id", "session_no", "gift_no", "gift_dt").agg(
        *[F.sum(c).alias(k) for k, c in sums.items()]
    )
    yearly = per_gift.groupBy("household_id", fiscal_year(F.col("gift_dt"), cfg.fy_start_month).alias("_fy")).agg(
        F.count(F.lit(1)).alias("_gifts"), F.max("gift_dt").alias("_last"), *[F.sum(k).alias(k) for k in sums]
    )
    # A household has few years: dealt out once, its rows are added up for every target year where they are.
    yearly = yearly.repartition("household_id")
    known = anchor.where(F.col("anchor_fy").isNotNull())
    years = known.select(
        F.explode(F.sequence(F.col("anchor_fy") - cfg.history_years, F.col("anchor_fy") - 1)).alias("target_fy")
    )
    t, fy = F.col("target_fy"), F.col("_fy")
    before = lambda c: F.when(fy < t, F.col(c))
    money = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("decimal(28,2)")
    df = yearly.crossJoin(F.broadcast(years)).where(fy <= t).groupBy("household_id", "target_fy").agg(
        F.sum(before("_gifts")).alias("gifts"),
        F.count_if(fy < t).cast("int").alias("years_given"),
        F.max(before("_last")).alias("_last"),
        money(before("_total")).alias("amount"),
        money(F.when(fy == t - 1, F.col("_total"))).alias("last_year_amount"),
        *[F.sum(before(k)).alias(k) for k in ("_total", "_pub", "_radio", "_inst")],
        F.max(before("_level")).alias("_best"),
        F.bool_or(fy == t).alias("gave"),
        money(F.when(fy == t, F.col("_total"))).alias("year_amount"),
    ).where("years_given > 0")
    # One row per household here too, so that the years do not have to be dealt out again.
    partners = monthly_partner_years(households, involvements, years, cfg).groupBy(
        F.col("household_id").alias("_p_household")
    ).agg(F.collect_set("target_fy").alias("_p_years"))
    df = df.join(merged(partners), df["household_id"] == partners["_p_household"], "left")
    return df.select(
        "household_id",
        t.cast("int").alias("fiscal_year"),
        "gifts",
        "years_given",
        F.datediff(_year_start(t, cfg), F.col("_last")).alias("days_since_last"),
        "amount",
        "last_year_amount",
        donor_category(F.col("_total"), F.col("_pub"), F.col("_radio"), F.col("_inst")).alias("donor_category"),
        giving_level(F.col("_best"), cfg).alias("giving_level"),
        F.when(F.array_contains("_p_years", t), "Yes").otherwise("No").alias("monthly_partner"),
        "gave",
        "year_amount",
    )
