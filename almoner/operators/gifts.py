"""Gifts: credit, eligibility, fund splits, posting, channel and the data's own clock.

Every table keyed by gift shares the key ``(session_no, gift_no)``, so the
credit, split and channel joins are planned as one co-partitioned stage per
input: each side is shuffled once on the gift key and the joins reuse that
partitioning.  The two small dimensions (accounts, the one-row anchor) are
broadcast behind a size check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from almoner.config import DEFAULT, Config
from almoner.functions.fiscal import fiscal_year
from almoner.functions.parties import BLANK, donor_id
from almoner.operators.common import attach_person_household, bounded_broadcast, merged

GIFT_KEY = ["session_no", "gift_no"]


# --- fiscal clock ----------------------------------------------------------


def fiscal_anchor(gifts: DataFrame, sessions: DataFrame, cfg: Config = DEFAULT) -> DataFrame:
    """One row: the latest gift date up to ``as_of`` in a batch with a post date, and its FY.

    Gifts are reduced to one latest date per batch before they meet the
    batches, so the join sees one row per session instead of one per gift.
    """
    per_session = (
        gifts.where(F.col("gift_dt") <= F.lit(cfg.as_of))
        .groupBy("session_no")
        .agg(F.max("gift_dt").alias("_latest"))
    )
    dated = sessions.where(F.col("av_post_dt").isNotNull()).select("session_no")
    # An inner join: a semi join would be moved below the grouping, to the gifts.
    latest = per_session.join(merged(dated), "session_no", "inner")
    return latest.agg(F.max("_latest").alias("anchor_date")).select(
        "anchor_date", fiscal_year(F.col("anchor_date"), cfg.fy_start_month).alias("anchor_fy")
    )


def reporting_window(anchor: DataFrame, cfg: Config = DEFAULT) -> DataFrame:
    """One row: ``anchor_date`` and ``window_start``, the first gift date of the fact.

    The base is the start of the anchor's fiscal year once the grace period
    after the start has passed, else the start of the year before; the window
    then reaches back ``history_years`` fiscal years.
    """
    d = F.col("anchor_date")
    start_this_year = F.make_date(F.year(d), F.lit(cfg.fy_start_month), F.lit(1))
    start_last_year = F.make_date(F.year(d) - 1, F.lit(cfg.fy_start_month), F.lit(1))
    base = F.when(d >= F.date_add(start_this_year, cfg.rollover_grace_days), start_this_year).otherwise(
        start_last_year
    )
    return anchor.select("anchor_date", F.add_months(base, -12 * cfg.history_years).alias("window_start"))


# --- credit ----------------------------------------------------------------


def primary_recognition(recognition: DataFrame) -> DataFrame:
    """The one credited row per gift that receives the whole gift.

    Full credit first, then id type descending with NULL first (so NULL, P,
    O), then recognition type, person id and organisation id ascending with
    NULL last.  The percentage itself breaks any remaining tie.
    """
    order = Window.partitionBy(*GIFT_KEY).orderBy(
        F.when(F.col("recognition_pct") == 100, 0).otherwise(1),
        F.col("sa_id_type").desc_nulls_first(),
        F.col("recognition_type").asc_nulls_last(),
        F.col("emplid").asc_nulls_last(),
        F.col("ext_org_id").asc_nulls_last(),
        F.col("recognition_pct").asc_nulls_last(),
    )
    ranked = recognition.withColumn("_rank", F.row_number().over(order))
    return ranked.where(F.col("_rank") == 1).drop("_rank")


def attribute_credits(primary: DataFrame, households: DataFrame) -> DataFrame:
    """Add ``donor_id`` and ``household_id`` to primary credits.

    The household is the CRM person's household when the credited person id
    is a CRM person, and otherwise the donor id.
    """
    with_donor = primary.withColumn("donor_id", donor_id(F.col("emplid"), F.col("ext_org_id")))
    # Spread by gift where there is one, so that columns nobody asked for are not read for it.
    gift = [c for c in GIFT_KEY if c in primary.columns]
    joined = attach_person_household(with_donor, "emplid", households, spread_by=gift)
    return joined.withColumn("household_id", F.coalesce(F.col("person_household"), F.col("donor_id"))).drop(
        "person_household"
    )


def gift_household_attribution(gifts: DataFrame, credits: DataFrame) -> DataFrame:
    """Gifts that have a primary credit, with its donor, household and id type."""
    attributed = credits.select(*GIFT_KEY, "donor_id", "household_id", "sa_id_type")
    return gifts.select(*GIFT_KEY).join(merged(attributed), GIFT_KEY, "inner")


# --- eligibility, splits, posting, channel -----------------------------------


def eligibility(cfg: Config = DEFAULT) -> F.Column:
    """Unadjusted, our unit and institution, positive entered amount (NULL fails each test)."""
    return (
        (F.col("adjustment_flg") == F.lit("N"))
        & (F.col("business_unit") == F.lit(cfg.business_unit))
        & (F.col("institution") == F.lit(cfg.institution))
        & (F.col("gift_amt_entry") > 0)
    )


def eligible_gifts(gifts: DataFrame, cfg: Config = DEFAULT) -> DataFrame:
    """Unadjusted gifts of our unit and institution with a positive entered amount."""
    return gifts.where(eligibility(cfg))


def _accounts(accounts: DataFrame, cfg: Config) -> DataFrame:
    renamed = accounts.select(
        F.col("designation").alias("_acct_designation"),
        F.col("av_inst_type").alias("account_inst_type"),
        "av_fasb_type",
    )
    return bounded_broadcast(renamed, cfg.broadcast_row_limit, source=accounts)


def split_columns(splits: DataFrame) -> DataFrame:
    return splits.select(
        *GIFT_KEY,
        "designation",
        "designation_pct",
        "des_pct_amt",
        "intv_cd",
        "motivation_cd",
        F.col("av_inst_type").alias("split_inst_type"),
    )


def designation_lines(
    gifts: DataFrame, splits: DataFrame, accounts: DataFrame, cfg: Config = DEFAULT, strict: bool = False
) -> DataFrame:
    """Gifts expanded to their fund splits, each with its account.

    Lenient: a gift with no split keeps one row of NULL split columns, and
    splits with no account or a NULL FASB type are kept.  Strict: only splits
    whose account exists with a non-NULL type.  Both then drop excluded
    FASB types.
    """
    acct = _accounts(accounts, cfg)
    s = split_columns(splits)
    if strict:
        lines = gifts.join(merged(s), GIFT_KEY, "inner")
        lines = lines.join(acct, lines["designation"] == acct["_acct_designation"], "inner")
        keep = F.col("av_fasb_type").isNotNull() & ~F.col("av_fasb_type").isin(*cfg.excluded_fasb_types)
    else:
        lines = gifts.join(merged(s), GIFT_KEY, "left")
        lines = lines.join(acct, lines["designation"] == acct["_acct_designation"], "left")
        keep = F.col("av_fasb_type").isNull() | ~F.col("av_fasb_type").isin(*cfg.excluded_fasb_types)
    return lines.where(keep).drop("_acct_designation")


def strict_split_gifts(splits: DataFrame, accounts: DataFrame, cfg: Config = DEFAULT) -> DataFrame:
    """Gift keys that have at least one split with a known, non-excluded account."""
    acct = _accounts(accounts, cfg).where(
        F.col("av_fasb_type").isNotNull() & ~F.col("av_fasb_type").isin(*cfg.excluded_fasb_types)
    )
    return splits.join(acct, splits["designation"] == acct["_acct_designation"], "left_semi").select(*GIFT_KEY)


def distinct_per_gift(rows: DataFrame) -> DataFrame:
    """Rows of a gift-keyed table without repeats, already dealt out by gift for the join that follows."""
    return rows.repartition(*GIFT_KEY).dropDuplicates()


def posted(cfg: Config = DEFAULT) -> F.Column:
    """A posted batch: the posted status and a post date."""
    return (F.col("sess_status") == F.lit(cfg.posted_status)) & F.col("av_post_dt").isNotNull()


def posted_sessions(sessions: DataFrame, cfg: Config = DEFAULT) -> DataFrame:
    return sessions.where(posted(cfg)).select("session_no", "av_post_dt")


def posted_gifts(gifts: DataFrame, sessions: DataFrame, cfg: Config = DEFAULT) -> DataFrame:
    """Gifts in posted batches, with the batch post date."""
    return gifts.join(merged(posted_sessions(sessions, cfg)), "session_no", "inner")


def channel_rows(tx: DataFrame) -> DataFrame:
    """Channel columns of each tx row; a blank primary station becomes NULL."""
    return tx.select(
        *GIFT_KEY,
        "gift_source",
        "station_group",
        F.when(F.col("primary_station") == F.lit(BLANK), None)
        .otherwise(F.col("primary_station"))
        .alias("primary_station"),
    )


def enrich_channel(gifts: DataFrame, tx: DataFrame) -> DataFrame:
    """Each gift with each of its channel rows; a gift without one gets NULL channel columns."""
    return gifts.join(merged(channel_rows(tx)), GIFT_KEY, "left")


# --- household-attributed gifts ---------------------------------------------


def credited_gifts(
    gifts: DataFrame, recognition: DataFrame, households: DataFrame, cfg: Config = DEFAULT
) -> DataFrame:
    """Eligible gifts that have a primary credit, with donor, household and id type."""
    credits = attribute_credits(primary_recognition(recognition), households)
    attributed = credits.select(*GIFT_KEY, "donor_id", "household_id", "sa_id_type")
    return eligible_gifts(gifts, cfg).join(merged(attributed), GIFT_KEY, "inner")


def household_gift_lines(credited: DataFrame, splits: DataFrame, accounts: DataFrame, cfg: Config = DEFAULT) -> DataFrame:
    """All-time eligible credited gifts with their lenient fund splits."""
    return designation_lines(credited, splits, accounts, cfg, strict=False)


def first_gifts(lines: DataFrame) -> DataFrame:
    """Each household's earliest line by date, then smallest gift number; undated lines come last."""
    return _first_columns(lines.groupBy("household_id").agg(_earliest().alias("_first")))


def first_gifts_of_credits(lines: DataFrame, households: DataFrame) -> DataFrame:
    """The :func:`first_gifts` of lines with their credited person and organisation but no household yet.

    Lines are reduced to the first one of each credited party, so the household is
    looked up once per party and not for every gift.
    """
    parties = lines.groupBy("emplid", "ext_org_id").agg(_earliest().alias("_first"))
    credited = attribute_credits(parties, households)
    return _first_columns(credited.groupBy("household_id").agg(F.min("_first").alias("_first")))


def _earliest() -> F.Column:
    return F.min(F.struct(F.col("gift_dt").isNull().alias("_undated"), "gift_dt", "gift_no"))


def _first_columns(first: DataFrame) -> DataFrame:
    return first.select(
        "household_id",
        F.col("_first.gift_dt").alias("first_gift_dt"),
        F.col("_first.gift_no").alias("first_gift_no"),
    )


def gift_id(session_no: F.Column, gift_no: F.Column) -> F.Column:
    return F.concat(session_no.cast("string"), F.lit("-"), gift_no.cast("string"))
