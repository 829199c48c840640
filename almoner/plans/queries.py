"""Runnable queries: each reads the raw extracts under ``location`` and returns a DataFrame.

Every function takes ``(spark, location)`` and an optional :class:`Config`.
The result is lazy; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from almoner.config import DEFAULT, Config
from almoner.functions.fiscal import fiscal_label, fiscal_quarter, fiscal_year
from almoner.operators import assignments as A
from almoner.operators import components as C
from almoner.operators import gifts as G
from almoner.operators import households as H
from almoner.operators import lifecycle as L
from almoner.operators import longitudinal as Lo
from almoner.operators import outlook as Ou
from almoner.operators import persons as P
from almoner.operators import propensity as Pr
from almoner.operators import reports as R
from almoner.plans import appeal_overlap as _appeals
from almoner.plans.warehouse import Warehouse
from almoner.session import fresh_folder, standing_folder
from almoner.streaming import first_gift_alerts as _first_gift_alerts
from almoner.streaming import posted_totals as _posted_totals
from almoner.sources import loader


def _wh(spark: SparkSession, location: str, cfg: Config) -> Warehouse:
    return Warehouse(loader.load_sources(spark, location), cfg)


# --- sources ---------------------------------------------------------------------


def load_sources(spark: SparkSession, location: str, cfg: Config = DEFAULT) -> DataFrame:
    """Rows read and empty strings turned into NULL, per raw extract."""
    return loader.load_report(spark, location)


# --- people ------------------------------------------------------------------------


def person_summary(spark: SparkSession, location: str, cfg: Config = DEFAULT) -> DataFrame:
    return _wh(spark, location, cfg).persons


def resolve_address(spark: SparkSession, location: str, cfg: Config = DEFAULT) -> DataFrame:
    people = loader.load_table(spark, location, "crm_personal_data")
    return P.resolve_address(people).select("emplid", "state", "postal", "country")


def assign_territory(spark: SparkSession, location: str, cfg: Config = DEFAULT) -> DataFrame:
    people = P.resolve_address(loader.load_table(spark, location, "crm_personal_data"))
    zips = loader.load_table(spark, location, "zip_territories")
    return P.assign_territory(people, zips, cfg).select("emplid", "postal", "territory")


def person_age(spark: SparkSession, location: str, cfg: Config = DEFAULT) -> DataFrame:
    people = loader.load_table(spark, location, "crm_personal_data")
    return P.person_age(people, cfg).select("emplid", "birthdate", "age")


def link_spouses(spark: SparkSession, location: str, cfg: Config = DEFAULT) -> DataFrame:
    people = loader.load_table(spark, location, "crm_personal_data").select("emplid")
    rel = loader.load_table(spark, location, "crm_relationships")
    return P.link_spouses(people, rel, cfg).select("emplid", "spouse_emplid")


def form_households(spark: SparkSession, location: str, cfg: Config = DEFAULT) -> DataFrame:
    people = loader.load_table(spark, location, "crm_personal_data")
    rel = loader.load_table(spark, location, "crm_relationships")
    return P.households(people, rel, cfg).select("emplid", "spouse_emplid", "household_id")


def constituent_type_list(spark: SparkSession, location: str, cfg: Config = DEFAULT) -> DataFrame:
    people = loader.load_table(spark, location, "crm_personal_data")
    return P.constituent_type_list(people).select("emplid", F.col("constituent_type_codes").alias("constituent_types"))


def service_indicator_list(spark: SparkSession, location: str, cfg: Config = DEFAULT) -> DataFrame:
    people = loader.load_table(spark, location, "crm_personal_data")
    return P.service_indicator_list(people).select(
        "emplid", F.col("service_indicator_codes").alias("service_indicators")
    )


def involvement_code_list(spark: SparkSession, location: str, cfg: Config = DEFAULT) -> DataFrame:
    people = loader.load_table(spark, location, "crm_personal_data").select("emplid")
    inv = loader.load_table(spark, location, "crm_involvements")
    return P.involvement_code_list(people, inv, cfg).select("emplid", "involvement_codes")


def household_roster(spark: SparkSession, location: str, cfg: Config = DEFAULT) -> DataFrame:
    return _wh(spark, location, cfg).roster


def household_deceased(spark: SparkSession, location: str, cfg: Config = DEFAULT) -> DataFrame:
    return L.household_deceased(_wh(spark, location, cfg).deceased_source, cfg)


def spouse_link_audit(spark: SparkSession, location: str, cfg: Config = DEFAULT) -> DataFrame:
    people = loader.load_table(spark, location, "crm_personal_data")
    rel = loader.load_table(spark, location, "crm_relationships")
    return P.spouse_link_audit(people, rel, cfg)


def relationship_components(spark: SparkSession, location: str, cfg: Config = DEFAULT) -> DataFrame:
    people = loader.load_table(spark, location, "crm_personal_data")
    rel = loader.load_table(spark, location, "crm_relationships")
    return C.relationship_components(people, rel)


def program_flags(spark: SparkSession, location: str, cfg: Config = DEFAULT) -> DataFrame:
    wh = _wh(spark, location, cfg)
    return H.program_flags(wh.member_attributes, wh.src.crm_involvements, cfg)


# --- gifts ----------------------------------------------------------------------------


def fiscal_calendar(spark: SparkSession, location: str, cfg: Config = DEFAULT) -> DataFrame:
    gifts = loader.load_table(spark, location, "gift_details")
    fy = fiscal_year(F.col("gift_dt"), cfg.fy_start_month)
    return gifts.select(
        "session_no",
        "gift_no",
        "gift_dt",
        fy.alias("fiscal_year"),
        fiscal_label(fy).alias("fiscal_label"),
        fiscal_quarter(F.col("gift_dt"), cfg.fy_start_month).alias("fiscal_quarter"),
    )


def fiscal_anchor(spark: SparkSession, location: str, cfg: Config = DEFAULT) -> DataFrame:
    return _wh(spark, location, cfg).anchor


def reporting_window(spark: SparkSession, location: str, cfg: Config = DEFAULT) -> DataFrame:
    return _wh(spark, location, cfg).window


def primary_recognition(spark: SparkSession, location: str, cfg: Config = DEFAULT) -> DataFrame:
    return _wh(spark, location, cfg).primary


def gift_household_attribution(spark: SparkSession, location: str, cfg: Config = DEFAULT) -> DataFrame:
    wh = _wh(spark, location, cfg)
    return G.gift_household_attribution(wh.src.gift_details, wh.credits)


def eligible_gifts(spark: SparkSession, location: str, cfg: Config = DEFAULT) -> DataFrame:
    src = loader.load_sources(spark, location)
    return G.eligible_gifts(src.where("gift_details", G.eligibility(cfg)), cfg)


_LINE_COLUMNS = (
    "session_no",
    "gift_no",
    "designation",
    "designation_pct",
    "des_pct_amt",
    "intv_cd",
    "motivation_cd",
    "split_inst_type",
    "account_inst_type",
    "av_fasb_type",
)


def designation_lines(spark: SparkSession, location: str, cfg: Config = DEFAULT) -> DataFrame:
    src = loader.load_sources(spark, location)
    gifts = src.gift_details.select(*G.GIFT_KEY)
    return G.designation_lines(gifts, src.gift_designations, src.account_master, cfg).select(*_LINE_COLUMNS)


def strict_designation_lines(spark: SparkSession, location: str, cfg: Config = DEFAULT) -> DataFrame:
    src = loader.load_sources(spark, location)
    gifts = src.gift_details.select(*G.GIFT_KEY)
    return G.designation_lines(gifts, src.gift_designations, src.account_master, cfg, strict=True).select(
        *_LINE_COLUMNS
    )


def posted_gifts(spark: SparkSession, location: str, cfg: Config = DEFAULT) -> DataFrame:
    src = loader.load_sources(spark, location)
    return G.posted_gifts(src.gift_details, src.gift_sessions, cfg).select(
        "session_no", "gift_no", "gift_dt", "gift_amt", "av_post_dt"
    )


def enrich_channel(spark: SparkSession, location: str, cfg: Config = DEFAULT) -> DataFrame:
    src = loader.load_sources(spark, location)
    return G.enrich_channel(src.gift_details.select(*G.GIFT_KEY), src.tx_data)


def household_gift_lines(spark: SparkSession, location: str, cfg: Config = DEFAULT) -> DataFrame:
    return _wh(spark, location, cfg).lines.select(
        "household_id",
        "session_no",
        "gift_no",
        "gift_dt",
        "sa_id_type",
        "designation",
        "split_inst_type",
        "designation_amt",
    )


def first_gifts(spark: SparkSession, location: str, cfg: Config = DEFAULT) -> DataFrame:
    return _wh(spark, location, cfg).firsts


# --- lifecycle -------------------------------------------------------------------------------


def giving_history(spark: SparkSession, location: str, cfg: Config = DEFAULT) -> DataFrame:
    return _wh(spark, location, cfg).history.select(
        "household_id", F.col("fiscal_year").cast("int"), "gifts", F.col("first_fy").cast("int")
    )


def lookback_features(spark: SparkSession, location: str, cfg: Config = DEFAULT) -> DataFrame:
    wh = _wh(spark, location, cfg)
    return L.lookback_features(wh.history, wh.anchor, cfg).select(
        "household_id", F.col("target_fy").cast("int"), F.col("first_fy").cast("int"), "gave_t1", "gave_t2", "gave_t3_t5"
    )


def lifecycle_status(spark: SparkSession, location: str, cfg: Config = DEFAULT) -> DataFrame:
    return _wh(spark, location, cfg).lifecycle.select(*L.LIFECYCLE_COLUMNS)


def lifecycle_status_counts(spark: SparkSession, location: str, cfg: Config = DEFAULT) -> DataFrame:
    return L.lifecycle_status_counts(_wh(spark, location, cfg).lifecycle)


# --- household profile -------------------------------------------------------------------------


def program_mix(spark: SparkSession, location: str, cfg: Config = DEFAULT) -> DataFrame:
    return H.program_mix(_wh(spark, location, cfg).lines, cfg)


def donor_category(spark: SparkSession, location: str, cfg: Config = DEFAULT) -> DataFrame:
    mix = H.program_mix(_wh(spark, location, cfg).lines, cfg)
    return mix.select(
        "household_id",
        H.donor_category(
            F.col("total_amt"), F.col("publication_amt"), F.col("radio_amt"), F.col("institute_amt")
        ).alias("donor_category"),
    )


def household_fy_totals_by_program(spark: SparkSession, location: str, cfg: Config = DEFAULT) -> DataFrame:
    """Each household's giving per fiscal year split into publication, radio and institute funds."""
    return H.program_mix_by_fy(_wh(spark, location, cfg).lines, cfg)


def giving_level(spark: SparkSession, location: str, cfg: Config = DEFAULT) -> DataFrame:
    profile = H.household_gift_profile(_wh(spark, location, cfg).lines, cfg)
    return profile.select(
        "household_id",
        F.col("best_fy_amount").cast("decimal(28,2)"),
        H.giving_level(F.col("best_fy_amount"), cfg).alias("giving_level"),
    )


def household_info(spark: SparkSession, location: str, cfg: Config = DEFAULT) -> DataFrame:
    return _wh(spark, location, cfg).info.select(*H.HOUSEHOLD_INFO_COLUMNS)


# --- assignments ----------------------------------------------------------------------------------


def active_assignments(spark: SparkSession, location: str, cfg: Config = DEFAULT) -> DataFrame:
    return _wh(spark, location, cfg).active_assignments


def household_assignments(spark: SparkSession, location: str, cfg: Config = DEFAULT) -> DataFrame:
    return A.household_assignments(_wh(spark, location, cfg).active_assignments)


# --- the gift fact and its reports ------------------------------------------------------------------


def gift_household_lifecycle(spark: SparkSession, location: str, cfg: Config = DEFAULT) -> DataFrame:
    return _wh(spark, location, cfg).fact


def acquisition_cohorts(spark: SparkSession, location: str, cfg: Config = DEFAULT) -> DataFrame:
    return R.acquisition_cohorts(_wh(spark, location, cfg).fact, cfg)


def cohort_retention(spark: SparkSession, location: str, cfg: Config = DEFAULT) -> DataFrame:
    wh = _wh(spark, location, cfg)
    return R.cohort_retention(wh.history, wh.anchor)


def first_year_retention_by_staff(spark: SparkSession, location: str, cfg: Config = DEFAULT) -> DataFrame:
    wh = _wh(spark, location, cfg)
    return R.first_year_retention_by_staff(wh.history, wh.anchor, wh.assignments)


def multi_year_growth(spark: SparkSession, location: str, cfg: Config = DEFAULT) -> DataFrame:
    return _wh(spark, location, cfg).growth


def reactivation_rates(spark: SparkSession, location: str, cfg: Config = DEFAULT) -> DataFrame:
    wh = _wh(spark, location, cfg)
    return R.reactivation_rates(wh.lifecycle, wh.history)


def lapsed_reactivation_by_channel(spark: SparkSession, location: str, cfg: Config = DEFAULT) -> DataFrame:
    """Reactivated lapsed households by the gift source of their reactivating gift."""
    wh = _wh(spark, location, cfg)
    return R.lapsed_reactivation_by_channel(wh.fact_rows, wh.lifecycle)


def lifecycle_transitions(spark: SparkSession, location: str, cfg: Config = DEFAULT) -> DataFrame:
    return R.lifecycle_transitions(_wh(spark, location, cfg).lifecycle)


def appeal_performance(spark: SparkSession, location: str, cfg: Config = DEFAULT) -> DataFrame:
    wh = _wh(spark, location, cfg)
    return R.appeal_performance(wh.fact, wh.lifecycle)


def portfolio_outcomes(spark: SparkSession, location: str, cfg: Config = DEFAULT) -> DataFrame:
    wh = _wh(spark, location, cfg)
    return R.portfolio_outcomes(wh.assignments, wh.lifecycle, wh.growth, wh.history)


def portfolio_candidates(spark: SparkSession, location: str, cfg: Config = DEFAULT) -> DataFrame:
    wh = _wh(spark, location, cfg)
    return R.portfolio_candidates(wh.info, wh.assignments)


def household_segments(spark: SparkSession, location: str, cfg: Config = DEFAULT) -> DataFrame:
    wh = _wh(spark, location, cfg)
    return R.household_segments(wh.info, wh.roster)


def household_fy_totals(spark: SparkSession, location: str, cfg: Config = DEFAULT) -> DataFrame:
    return _wh(spark, location, cfg).fy_totals


def channel_performance(spark: SparkSession, location: str, cfg: Config = DEFAULT) -> DataFrame:
    return R.channel_performance(_wh(spark, location, cfg).fact, cfg)


def fund_totals_by_fy(spark: SparkSession, location: str, cfg: Config = DEFAULT) -> DataFrame:
    wh = _wh(spark, location, cfg)
    return R.fund_totals_by_fy(wh.fact, wh.src.account_master, cfg)


def territory_giving(spark: SparkSession, location: str, cfg: Config = DEFAULT) -> DataFrame:
    wh = _wh(spark, location, cfg)
    people = P.assign_territory(P.resolve_address(wh.src.crm_personal_data), wh.src.zip_territories, cfg)
    return R.territory_giving(wh.fact, people, cfg)


def age_band_giving(spark: SparkSession, location: str, cfg: Config = DEFAULT) -> DataFrame:
    wh = _wh(spark, location, cfg)
    return R.age_band_giving(wh.fact, P.person_age(wh.src.crm_personal_data, cfg), cfg)


def top_households_by_fy(spark: SparkSession, location: str, cfg: Config = DEFAULT) -> DataFrame:
    return R.top_households_by_fy(_wh(spark, location, cfg).fy_totals)


def intermediary_reassignment(spark: SparkSession, location: str, cfg: Config = DEFAULT) -> DataFrame:
    wh = _wh(spark, location, cfg)
    return R.intermediary_reassignment(wh.fact_rows, wh.src.gift_recognition)


def double_count_reduction(spark: SparkSession, location: str, cfg: Config = DEFAULT) -> DataFrame:
    return R.double_count_reduction(_wh(spark, location, cfg).fact, cfg)


def monthly_partner_giving(spark: SparkSession, location: str, cfg: Config = DEFAULT) -> DataFrame:
    wh = _wh(spark, location, cfg)
    return R.monthly_partner_giving(wh.fy_totals, wh.info)


def rfm_segments(spark: SparkSession, location: str, cfg: Config = DEFAULT) -> DataFrame:
    wh = _wh(spark, location, cfg)
    return R.rfm_segments(wh.fact, wh.anchor)


def split_reconciliation(spark: SparkSession, location: str, cfg: Config = DEFAULT) -> DataFrame:
    src = loader.load_sources(spark, location)
    return R.split_reconciliation(src.gift_details, src.gift_designations)


def late_entries(spark: SparkSession, location: str, cfg: Config = DEFAULT) -> DataFrame:
    src = loader.load_sources(spark, location)
    return R.late_entries(G.posted_gifts(src.gift_details, src.gift_sessions, cfg), cfg)


def approx_distinct_households_by_fy(spark: SparkSession, location: str, cfg: Config = DEFAULT) -> DataFrame:
    return R.approx_distinct_households_by_fy(_wh(spark, location, cfg).fact, cfg)


def approx_gift_amount_quantiles(spark: SparkSession, location: str, cfg: Config = DEFAULT) -> DataFrame:
    return R.approx_gift_amount_quantiles(_wh(spark, location, cfg).fact, cfg)


def household_sample_by_status(spark: SparkSession, location: str, cfg: Config = DEFAULT) -> DataFrame:
    wh = _wh(spark, location, cfg)
    return R.household_sample_by_status(wh.lifecycle, wh.anchor)


# --- households over the years ----------------------------------------------------------------------------


def household_year_features(spark: SparkSession, location: str, cfg: Config = DEFAULT) -> DataFrame:
    """What was known of each household when each of the last full fiscal years began, and what it then gave."""
    wh = _wh(spark, location, cfg)
    return H.household_year_features(wh.lines, wh.anchor, wh.households, wh.src.crm_involvements, cfg)


def lifecycle_restatements(spark: SparkSession, location: str, cfg: Config = DEFAULT) -> DataFrame:
    """Statuses of closed fiscal years as known at their end against today's, after late-posted gifts."""
    wh = _wh(spark, location, cfg)
    src = wh.src
    known = Lo.known_giving_years(wh.credited, src.gift_sessions, src.gift_designations, src.account_master, cfg)
    return Lo.lifecycle_restatements(known, wh.anchor, cfg)


def acquisition_source_value(spark: SparkSession, location: str, cfg: Config = DEFAULT) -> DataFrame:
    """Total giving n years after the first gift, by the gift source that won the household."""
    wh = _wh(spark, location, cfg)
    return Lo.acquisition_source_value(wh.lines, wh.src.tx_data, wh.anchor, cfg)


def program_crossover_by_fy(spark: SparkSession, location: str, cfg: Config = DEFAULT) -> DataFrame:
    """Households moving between publication, radio and institute giving from one fiscal year to the next."""
    return Lo.program_crossover_by_fy(H.program_mix_by_fy(_wh(spark, location, cfg).lines, cfg))


def reactivation_by_cohort_and_staff(spark: SparkSession, location: str, cfg: Config = DEFAULT) -> DataFrame:
    """Share of lapsed households won back during the year, by acquisition cohort and by gift officer."""
    wh = _wh(spark, location, cfg)
    return Lo.reactivation_by_cohort_and_staff(wh.history, wh.anchor, wh.assignments, cfg)


def donor_survival(spark: SparkSession, location: str, cfg: Config = DEFAULT) -> DataFrame:
    """How long new households keep giving without a break, by acquisition source."""
    wh = _wh(spark, location, cfg)
    return Lo.donor_survival(wh.history, wh.anchor, Lo.household_source(wh.member_attributes))


def giving_paths(spark: SparkSession, location: str, cfg: Config = DEFAULT) -> DataFrame:
    """The lifecycle paths that households most often take."""
    wh = _wh(spark, location, cfg)
    return Lo.giving_paths(wh.history, wh.anchor)


def appeal_overlap(spark: SparkSession, location: str, cfg: Config = DEFAULT) -> DataFrame:
    """Households that answered both of two appeals, from summaries stored per fiscal year of the fact."""
    base = fresh_folder(spark, "appeals")
    fy = fiscal_year(F.col("gift_dt"), cfg.fy_start_month)
    rows = _wh(spark, location, cfg).fact.select("household_id", "motivation_cd", fy.alias("fiscal_year"))
    rows.write.partitionBy("fiscal_year").parquet(f"{base}/fact")
    fact = spark.read.schema("household_id string, motivation_cd string, fiscal_year int").parquet(f"{base}/fact")
    # The reporting window spans a handful of years.
    years = sorted(r.fiscal_year for r in fact.select("fiscal_year").distinct().collect())
    for year in years:
        _appeals.store_appeal_year(fact.where(F.col("fiscal_year") == year), year, f"{base}/summaries")
    return _appeals.appeal_overlap(spark, f"{base}/summaries", years)


# --- refresh and streams ------------------------------------------------------------------------------


def streaming_posted_daily_totals(spark: SparkSession, location: str, cfg: Config = DEFAULT) -> DataFrame:
    """Stream the gift rows under ``location`` to running totals per post date; returns the final totals."""
    base = fresh_folder(spark, "posted-daily-totals")
    sessions = loader.load_table(spark, location, "gift_sessions")
    return _posted_totals.run_posted_daily_totals(
        spark, location, sessions, f"{base}/checkpoint", f"{base}/totals", cfg
    )


def streaming_first_gift_alerts(spark: SparkSession, location: str, cfg: Config = DEFAULT) -> DataFrame:
    """Stream gift, credit and split rows under ``location`` into each household's first gift.

    Returns the first gifts once every available row is read; the alerts of
    each micro-batch stay under the run folder next to them.
    """
    base = fresh_folder(spark, "first-gift-alerts")
    wh = _wh(spark, location, cfg)
    store = _first_gift_alerts.run_first_gift_alerts(
        spark, location, wh.households, wh.src.account_master, f"{base}/checkpoint", f"{base}/state", cfg
    )
    return store.firsts()


# --- propensity models ----------------------------------------------------------------------------------


def retention_propensity(spark: SparkSession, location: str, cfg: Config = DEFAULT) -> DataFrame:
    """Cross-fitted chance that last-but-one year's donors gave again the year after."""
    wh = _wh(spark, location, cfg)
    attrs = Pr.household_attributes(wh.households, wh.src.crm_personal_data, wh.src.crm_involvements, cfg)
    return Pr.retention_propensity(wh.history_gifts, wh.anchor, attrs, cfg)


def upgrade_propensity(spark: SparkSession, location: str, cfg: Config = DEFAULT) -> DataFrame:
    """Chance that a General or Mid-level household reaches a higher giving level in the coming fiscal year."""
    wh = _wh(spark, location, cfg)
    return Ou.upgrade_propensity(wh.lines, wh.anchor, wh.households, wh.src.crm_involvements, cfg)


def giving_forecast(spark: SparkSession, location: str, cfg: Config = DEFAULT) -> DataFrame:
    """What each household is expected to give in the coming fiscal year, with a back-test on the last full one."""
    wh = _wh(spark, location, cfg)
    return Ou.giving_forecast(wh.lines, wh.anchor, cfg)
