"""The posted gift by designation fact over the reporting window.

Output rows are distinct.  Rather than shuffling the wide result once more
for a DISTINCT, repeats are removed where they arise: identical split rows
and identical channel rows of the same gift.  Gift keys are unique in the
gift table and each gift has one primary credit, so every remaining output
row is distinct by construction.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from almoner.config import DEFAULT, Config
from almoner.functions.fiscal import fiscal_year, lifecycle_id
from almoner.operators.common import merged
from almoner.operators.gifts import GIFT_KEY, channel_rows, designation_lines, distinct_per_gift, gift_id, posted_sessions

FACT_COLUMNS = (
    "gift_id",
    "donor_id",
    "household_id",
    "lifecycle_id",
    "sa_id_type",
    "total_gift_amount",
    "gift_type",
    "pledge_gift_no",
    "gift_dt",
    "av_post_dt",
    "tender_type",
    "gift_source",
    "designation",
    "intv_cd",
    "designation_pct",
    "designation_amt",
    "motivation_cd",
    "designation_type",
    "av_fasb_type",
    "station_group",
    "primary_station",
    "first_time_gift",
)


def windowed_posted_gifts(gifts: DataFrame, sessions: DataFrame, window: DataFrame, cfg: Config = DEFAULT) -> DataFrame:
    """Gifts of posted batches dated on or after the window start; older ones are dropped before any shuffle."""
    # The window is a single row.
    start = F.broadcast(window.select("window_start"))
    recent = gifts.crossJoin(start).where(F.col("gift_dt") >= F.col("window_start")).drop("window_start")
    return recent.join(merged(posted_sessions(sessions, cfg)), "session_no", "inner")


def fact_rows(
    credited: DataFrame,
    sessions: DataFrame,
    splits: DataFrame,
    accounts: DataFrame,
    tx: DataFrame,
    window: DataFrame,
    firsts: DataFrame,
    cfg: Config = DEFAULT,
) -> DataFrame:
    """Fact rows of credited gifts: :func:`fact_lines` of the posted ones in the window."""
    gifts = windowed_posted_gifts(credited, sessions, window, cfg)
    return fact_lines(gifts, splits, accounts, tx, firsts, cfg)


def fact_lines(
    gifts: DataFrame,
    splits: DataFrame,
    accounts: DataFrame,
    tx: DataFrame,
    firsts: DataFrame,
    cfg: Config = DEFAULT,
) -> DataFrame:
    """Fact rows: one per posted, credited gift, split and channel row, without repeats.

    Besides the published columns the rows keep the gift key
    (``session_no``, ``gift_no``) for reports that go back to the credits.
    """
    # Matched on the whole first gift, so the gifts of a household with very many
    # are spread by date and number and only few of them meet a row; and before
    # gifts meet their splits, as there are more and wider lines than gifts.
    f = firsts.withColumnRenamed("household_id", "_f_household")
    is_first = (
        (gifts["household_id"] == f["_f_household"])
        & (gifts["gift_dt"] == f["first_gift_dt"])
        & (gifts["gift_no"] == f["first_gift_no"])
    )
    gifts = gifts.join(merged(f), is_first, "left").drop("first_gift_dt", "first_gift_no")
    lines = designation_lines(gifts, distinct_per_gift(splits), accounts, cfg, strict=False)
    lines = lines.join(merged(distinct_per_gift(channel_rows(tx))), GIFT_KEY, "left")
    return lines.select(
        gift_id(F.col("session_no"), F.col("gift_no")).alias("gift_id"),
        "donor_id",
        "household_id",
        lifecycle_id(F.col("household_id"), fiscal_year(F.col("gift_dt"), cfg.fy_start_month)).alias("lifecycle_id"),
        "sa_id_type",
        F.col("gift_amt").alias("total_gift_amount"),
        "gift_type",
        "pledge_gift_no",
        "gift_dt",
        "av_post_dt",
        "tender_type",
        "gift_source",
        "designation",
        "intv_cd",
        "designation_pct",
        F.col("des_pct_amt").alias("designation_amt"),
        "motivation_cd",
        F.col("split_inst_type").alias("designation_type"),
        "av_fasb_type",
        "station_group",
        "primary_station",
        F.when(F.col("_f_household").isNotNull(), "Yes").otherwise("No").alias("first_time_gift"),
        "session_no",
        "gift_no",
    )


def gift_household_lifecycle(fact: DataFrame) -> DataFrame:
    """The published fact columns of :func:`fact_rows`."""
    return fact.select(*FACT_COLUMNS)
