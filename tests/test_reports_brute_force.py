"""Reports without a SQL statement, checked against plain Python over the same inputs.

Each test collects the report's inputs (small test tables), recomputes the
report row by row in Python, and compares.  The approximate reports are
checked against the exact answer within their stated error.
"""

from __future__ import annotations

import datetime
import math
import os
from collections import defaultdict
from decimal import Decimal

import pytest

from almoner.config import DEFAULT
from almoner.functions.fiscal import fiscal_year
from almoner.operators import persons as P
from almoner.operators import reports as R
from almoner.plans import queries as Q
from almoner.plans.warehouse import Warehouse
from almoner.sources import loader

FOLDERS = ["sf0.001", "odd"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def _wh(spark, folder: str) -> Warehouse:
    return Warehouse(loader.load_sources(spark, os.path.join(data_root(), folder)))


def _fy(d) -> int | None:
    return None if d is None else d.year + (1 if d.month >= DEFAULT.fy_start_month else 0)


@pytest.mark.parametrize("folder", FOLDERS)
def test_first_year_retention_by_staff(spark, folder):
    wh = _wh(spark, folder)
    anchor_fy = wh.anchor.first()["anchor_fy"]
    years = defaultdict(set)
    first = {}
    for r in wh.history.collect():
        years[r["household_id"]].add(r["fiscal_year"])
        first[r["household_id"]] = min(first.get(r["household_id"], r["first_fy"]), r["first_fy"])
    staff = {r["household_id"]: r["staff_id"] for r in wh.assignments.collect()}
    want = defaultdict(lambda: [0, 0])
    if anchor_fy is not None:
        for h, cohort in first.items():
            if cohort + 1 <= anchor_fy:
                cell = want[(staff.get(h), cohort)]
                cell[0] += 1
                cell[1] += (cohort + 1) in years[h]
    got = {
        (r["staff_id"], r["cohort_fy"]): [r["cohort_households"], r["retained_households"]]
        for r in Q.first_year_retention_by_staff(spark, os.path.join(data_root(), folder)).collect()
    }
    assert got == dict(want)


@pytest.mark.parametrize("folder", FOLDERS)
def test_monthly_partner_giving(spark, folder):
    wh = _wh(spark, folder)
    flag = {r["household_id"]: r["monthly_partner"] for r in wh.info.collect()}
    want = defaultdict(lambda: [0, 0, Decimal(0)])
    for r in wh.fy_totals.collect():
        cell = want[(r["fiscal_year"], flag.get(r["household_id"]) or "No")]
        cell[0] += 1
        cell[1] += r["gifts"]
        cell[2] += r["amount"]
    got = {
        (r["fiscal_year"], r["monthly_partner"]): [r["households"], r["gifts"], r["amount"]]
        for r in R.monthly_partner_giving(wh.fy_totals, wh.info).collect()
    }
    assert got == dict(want)


@pytest.mark.parametrize("folder", FOLDERS)
def test_spouse_link_audit(spark, folder):
    location = os.path.join(data_root(), folder)
    people = loader.load_table(spark, location, "crm_personal_data")
    rel = loader.load_table(spark, location, "crm_relationships")
    ids = {r["emplid"] for r in people.select("emplid").collect()}
    links = defaultdict(set)
    for r in rel.collect():
        if r["eff_status"] == "A" and r["people_relation"] in DEFAULT.spouse_relations:
            links[r["emplid"]].update({r["emplid_related"]} - {None})
    want = {}
    for person, spouses in links.items():
        if person not in ids:
            continue
        chosen = min(spouses, default=None)
        reciprocal = person in links.get(chosen, set())
        in_crm = chosen in ids
        if len(spouses) > 1 or not reciprocal or not in_crm:
            want[person] = (len(spouses), chosen, reciprocal, in_crm)
    got = {
        r["emplid"]: (r["spouse_rows"], r["chosen_spouse"], r["reciprocal"], r["spouse_in_crm"])
        for r in P.spouse_link_audit(people, rel).collect()
    }
    assert got == want


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_approx_distinct_households_within_error(spark, folder):
    wh = _wh(spark, folder)
    households, donors = defaultdict(set), defaultdict(set)
    for r in wh.fact.select("gift_dt", "household_id", "donor_id").collect():
        fy = _fy(r["gift_dt"])
        if r["household_id"] is not None:
            households[fy].add(r["household_id"])
        if r["donor_id"] is not None:
            donors[fy].add(r["donor_id"])
    got = {r["fiscal_year"]: r for r in R.approx_distinct_households_by_fy(wh.fact).collect()}
    assert set(got) == set(households) | set(donors)
    for fy, r in got.items():
        for est, exact in ((r["households"], len(households[fy])), (r["donors"], len(donors[fy]))):
            # rsd 0.01: allow five standard errors, and at least one.
            assert abs(est - exact) <= max(1, 0.05 * exact), (fy, est, exact)


def test_approx_distinct_households_stay_few_columns_in_the_plan(spark):
    day = datetime.date(2026, 1, 5)
    rows = [(day, f"H{i % 700}", f"D{i % 900}") for i in range(1800)] + [(day, None, ""), (None, None, None)]
    fact = spark.createDataFrame(rows, "gift_dt date, household_id string, donor_id string")
    counts = R.approx_distinct_households_by_fy(fact)
    got = {r["fiscal_year"]: (r["households"], r["donors"]) for r in counts.collect()}
    assert got[None] == (0, 0)
    assert abs(got[2026][0] - 700) <= 7 and abs(got[2026][1] - 901) <= 9

    def widest(node):
        children = node.children()
        return max([node.output().size(), *[widest(children.apply(i)) for i in range(children.size())]])

    assert widest(counts._jdf.queryExecution().sparkPlan()) < 20


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_approx_gift_amount_quantiles_within_rank_error(spark, folder):
    wh = _wh(spark, folder)
    amounts = defaultdict(dict)
    for r in wh.fact.select("gift_id", "gift_dt", "total_gift_amount").collect():
        amounts[_fy(r["gift_dt"])].setdefault(r["gift_id"], r["total_gift_amount"])
    got = {r["fiscal_year"]: r for r in R.approx_gift_amount_quantiles(wh.fact).collect()}
    assert set(got) == set(amounts)
    for fy, r in got.items():
        values = sorted(v for v in amounts[fy].values() if v is not None)
        assert r["gifts"] == len(amounts[fy])
        n = len(values)
        slack = math.ceil(n / 10000) + 1
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = r[name]
            # Rank of the returned value must sit at the quantile's rank, within the sketch's error.
            lo = sum(x < v for x in values)
            hi = sum(x <= v for x in values)
            target = math.ceil(q * n)
            assert lo - slack <= target <= hi + slack, (fy, name, v, lo, hi, target)


@pytest.mark.parametrize("folder", FOLDERS)
def test_household_sample_is_a_seeded_subset_of_the_anchor_year(spark, folder):
    wh = _wh(spark, folder)
    anchor_fy = wh.anchor.first()["anchor_fy"]
    current = {
        r["household_id"]: (r["lifecycle_status"], r["sort_order"])
        for r in wh.lifecycle.collect()
        if anchor_fy is not None and int(r["fiscal_year"][:4]) + 1 == anchor_fy
    }
    sample = [tuple(r) for r in R.household_sample_by_status(wh.lifecycle, wh.anchor).collect()]
    again = [tuple(r) for r in R.household_sample_by_status(wh.lifecycle, wh.anchor).collect()]
    assert sorted(sample, key=repr) == sorted(again, key=repr)
    for h, status, order in sample:
        assert current[h] == (status, order)
    everyone = R.household_sample_by_status(wh.lifecycle, wh.anchor, fraction=1.0).count()
    assert everyone == len(current)
    nobody = R.household_sample_by_status(wh.lifecycle, wh.anchor, fraction=0.0).count()
    assert nobody == 0


def test_fiscal_year_matches_the_python_rule(spark):
    import datetime as dt

    days = [dt.date(2020, 6, 30), dt.date(2020, 7, 1), dt.date(1999, 12, 31), dt.date(2000, 1, 1)]
    df = spark.createDataFrame([(d,) for d in days], "d date")
    got = [r[0] for r in df.select(fiscal_year(df["d"], DEFAULT.fy_start_month)).collect()]
    assert got == [_fy(d) for d in days]


@pytest.mark.parametrize("folder", FOLDERS)
def test_portfolio_outcomes(spark, folder):
    wh = _wh(spark, folder)
    staff = {r["household_id"]: r["staff_id"] for r in wh.assignments.collect()}
    growth = {(r["household_id"], r["fiscal_year"]): r for r in wh.growth.collect()}
    gave = {(r["household_id"], r["fiscal_year"]) for r in wh.history.collect()}
    lapsed = {"Recently Lapsed", "Lapsed", "Long Lapsed"}
    want = defaultdict(lambda: [0, Decimal(0), 0, 0, 0])
    for r in wh.lifecycle.collect():
        h = r["household_id"]
        if h not in staff:
            continue
        t = int(r["fiscal_year"][:4]) + 1
        cell = want[(staff[h], r["fiscal_year"])]
        g = growth.get((h, t))
        cell[0] += 1
        cell[1] += g["fy_total"] if g is not None and g["fy_total"] is not None else 0
        cell[2] += g is not None and g["movement"] == "Upgrade"
        cell[3] += r["lifecycle_status"] == "Recently Lapsed"
        cell[4] += r["lifecycle_status"] in lapsed and (h, t) in gave
    got = {
        (r["staff_id"], r["fiscal_year"]): [r["households"], r["amount"], r["upgrades"], r["lapses"], r["reactivations"]]
        for r in R.portfolio_outcomes(wh.assignments, wh.lifecycle, wh.growth, wh.history).collect()
    }
    assert got == dict(want)
