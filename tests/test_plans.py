"""Physical plans: no Python on the data, no cartesian products, filters and pruning reach the scans."""

from __future__ import annotations

import contextlib
import io

import pytest
from pyspark.sql import functions as F

from almoner.operators import gifts as G
from almoner.operators import households as H
from almoner.operators import outlook as Ou
from almoner.operators import propensity as Pr
from almoner.operators import reports as R
from almoner.operators.common import likely_in
from almoner.plans import queries as Q
from almoner.plans.warehouse import Warehouse
from almoner.sources.loader import load_sources
from builders import account, credit, gift, person, session, sources, split

BUILDS = [
    "person_summary",
    "household_assignments",
    "household_info",
    "lifecycle_status",
    "gift_household_lifecycle",
    "lifecycle_status_counts",
    "appeal_performance",
    "household_segments",
    "portfolio_outcomes",
    "territory_giving",
]


def plan(df, mode: str = "formatted") -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode)
    return buf.getvalue()


@pytest.mark.parametrize("name", BUILDS)
def test_no_python_and_no_cartesian(spark, sf0001, name):
    text = plan(getattr(Q, name)(spark, sf0001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "CartesianProduct"):
        assert node not in text, (name, node)


def test_eligibility_filter_reaches_the_gift_scan(spark, sf0001):
    text = plan(Q.eligible_gifts(spark, sf0001))
    pushed = [line for line in text.splitlines() if "PushedFilters" in line]
    assert any("adjustment_flg" in line and "gift_amt_entry" in line for line in pushed), pushed


def test_scans_read_only_the_columns_used(spark, sf0001):
    text = plan(Q.fiscal_anchor(spark, sf0001))
    schemas = [line for line in text.splitlines() if "ReadSchema" in line]
    gift_scans = [s for s in schemas if "gift_dt" in s]
    assert gift_scans and all("gift_amt" not in s and "tender_type" not in s for s in gift_scans), schemas


def test_only_one_row_sides_are_cross_joined(spark, sf0001):
    text = plan(Q.gift_household_lifecycle(spark, sf0001), "extended")
    physical = text.split("== Physical Plan ==")[1]
    assert physical.count("BroadcastNestedLoopJoin") <= 1


def test_tables_that_grow_are_never_broadcast(spark):
    # However small these tables are, only the accounts and single rows may be sent to every task.
    src = sources(
        spark,
        crm_personal_data=[person("A")],
        gift_details=[gift(1, 1, "2026-08-01", 50)],
        gift_sessions=[session(1, "2026-08-02")],
        gift_recognition=[credit(1, 1, "A")],
        gift_designations=[split(1, 1, "F1", 50)],
        account_master=[account("F1")],
    )
    wh = Warehouse(src)
    reports = {
        "fact": wh.fact,
        "info": wh.info,
        "lifecycle": wh.lifecycle,
        "portfolio_outcomes": R.portfolio_outcomes(wh.assignments, wh.lifecycle, wh.growth, wh.history),
        "monthly_partner_giving": R.monthly_partner_giving(wh.fy_totals, wh.info),
    }
    for name, df in reports.items():
        hashed = [line for line in plan(df, "simple").splitlines() if "BroadcastHashJoin" in line]
        assert all("[designation#" in line for line in hashed), (name, hashed)


def test_giving_repeated_per_target_year_is_not_shuffled(spark):
    wh = Warehouse(sources(spark, gift_details=[gift(1, 1, "2026-08-01", 50)]))
    text = plan(Ou.giving_at_cutoff(wh.lines, Ou.cutoffs(wh.anchor, 1, -1)), "simple")
    assert not [line for line in text.splitlines() if "Exchange hashpartitioning" in line and "target_fy" in line]


def test_gifts_before_the_window_are_dropped_before_any_shuffle(spark):
    wh = Warehouse(sources(spark, gift_details=[gift(1, 1, "2026-08-01", 50)]))
    lines = plan(wh.fact, "simple").splitlines()
    at = next(i for i, line in enumerate(lines) if "BroadcastNestedLoopJoin" in line)
    below = lines[at + 1 : next(i for i in range(at, len(lines)) if "Scan" in lines[i])]
    assert not [line for line in below if "Exchange" in line], below


def test_households_are_looked_up_once_per_party_for_first_gifts(spark, sf0001):
    wh = Warehouse(load_sources(spark, sf0001))
    want = sorted(map(str, G.first_gifts(wh.lines).collect()))
    assert want and sorted(map(str, wh.firsts.collect())) == want
    lines = plan(Warehouse(wh.src).firsts, "simple").splitlines()
    lookup = next(i for i, line in enumerate(lines) if "Exchange hashpartitioning" in line and "_salt#" in line)
    # The first gifts have been picked when the lookup deals them out by person.
    assert "_first#" in lines[lookup + 1], lines[lookup + 1]


def test_features_of_past_years_are_added_up_without_another_shuffle(spark):
    wh = Warehouse(sources(spark, gift_details=[gift(1, 1, "2026-08-01", 50)]))
    text = plan(H.household_year_features(wh.lines, wh.anchor, wh.households, wh.src.crm_involvements), "simple")
    by_year = [line for line in text.splitlines() if "Exchange hashpartitioning" in line and "target_fy" in line]
    assert not by_year, by_year


def dealt_by_gift(text: str) -> list[str]:
    return [line for line in text.splitlines() if "Exchange hashpartitioning(session_no#" in line and "gift_no#" in line]


@pytest.mark.parametrize("table", ["history", "info"])
def test_credits_do_not_return_to_their_gifts_with_a_household(spark, sf0001, table):
    # Gifts, credits and splits; the household is added when they have met.
    dealt = dealt_by_gift(plan(getattr(Warehouse(load_sources(spark, sf0001)), table), "simple"))
    assert len(dealt) == 3, dealt


def test_rows_of_members_pass_and_most_others_do_not(spark):
    rows = spark.range(100_000).select((F.col("id") * 7_919 - 1_000_000).alias("session_no"), "id")
    members = rows.where("id % 50 = 0").select("session_no")
    kept = {r.id for r in likely_in(rows, "session_no", members).collect()}
    assert set(range(0, 100_000, 50)) <= kept and len(kept) < 2_100
    assert likely_in(rows, "session_no", members.limit(0)).isEmpty()


def test_appeals_deal_out_sums_and_not_each_gift(spark, sf0001):
    text = plan(Q.appeal_performance(spark, sf0001), "simple")
    by_gift = [line for line in text.splitlines() if "Exchange hashpartitioning" in line and "gift_id#" in line]
    assert not by_gift, by_gift


def test_retention_reads_the_credits_once(spark, sf0001, monkeypatch):
    frames = []
    monkeypatch.setattr(Pr, "cross_fitted_scores", lambda df, *a, **k: frames.append(df) or df.withColumn("probability", F.lit(0.5)))
    Q.retention_propensity(spark, sf0001)
    scans = [line for line in plan(frames[0], "simple").splitlines() if "FileScan" in line and "gift_recognition" in line]
    assert len(scans) == 1, scans
