"""Reports over many fiscal years, worked out by hand on small histories."""

from __future__ import annotations

import datetime as dt

import pytest

from almoner.operators import duplicates, longitudinal as Lo, reports as R
from almoner.plans import appeal_overlap as appeals
from almoner.session import shared_work_dir
from almoner.sources.schemas import SCHEMAS


@pytest.fixture(scope="module")
def anchor(spark):
    return spark.createDataFrame([(dt.date(2027, 1, 10), 2027)], "anchor_date date, anchor_fy int")


def history(spark, years: dict):
    rows = [(h, y) for h, ys in years.items() for y in ys]
    return spark.createDataFrame(rows, "household_id string, fiscal_year int")


def test_a_late_posted_gift_restates_a_closed_year(spark, anchor):
    # Gave in FY 2023 and, known only from FY 2025 on, in FY 2024; the second household was never posted.
    known = spark.createDataFrame([("a", 2023, 2023), ("a", 2024, 2025), (None, 2022, None)], "household_id string, fiscal_year int, known_fy int")
    got = {tuple(r) for r in Lo.lifecycle_restatements(known, anchor).collect()}
    none = "No Giving History"
    assert got == {
        ("2022-23", "New Donor", "New Donor", 1), ("2022-23", none, "New Last Year", 1),
        ("2023-24", "New Last Year", "New Last Year", 1), ("2023-24", none, "Recently Lapsed", 1),
        ("2024-25", "Key Multi-Year", "Key Multi-Year", 1), ("2024-25", none, "Lapsed", 1),
        ("2025-26", "Recently Lapsed", "Recently Lapsed", 1), ("2025-26", none, "Lapsed", 1),
    }


def test_survival_counts_the_unfinished_until_the_last_full_year(spark, anchor):
    years = {"a": [2020, 2021, 2022], "b": [2024, 2025, 2026], "c": [2024, 2026], "d": [2026], "e": [2025, 2026, 2027]}
    sources = spark.createDataFrame([(h, "WEB") for h in years], "household_id string, source_code string")
    got = {r.years_after: (r.at_risk, r.lapsed, round(r.survival_rate, 6)) for r in Lo.donor_survival(history(spark, years), anchor, sources).collect()}
    # One of four stops after a year, none of the two seen longer after the next, and one of one after three.
    assert got == {1: (4, 1, 0.75), 2: (2, 0, 0.75), 3: (1, 1, 0.0)}


def test_paths_count_each_household_once(spark, anchor):
    years = {"a": [2020, 2022, 2024], "b": [2027], None: [2025]}
    got = {r.path: (r.steps, r.households, round(r.share, 3)) for r in Lo.giving_paths(history(spark, years), anchor, min_share=0.5).collect()}
    assert got == {"New Donor > New Last Year > Recently Lapsed": (3, 2, 0.667)}
    every = Lo.giving_paths(history(spark, years), anchor, min_share=0.0).collect()
    again = [r for r in every if r.path == "Recently Lapsed > Reactivated Last Year > Recently Lapsed"]
    assert [r.households for r in again] == [1] and max(r.steps for r in every) == 8


def test_candidates_and_segments(spark):
    info = spark.createDataFrame(
        [("a", "Person", "Radio Only", "Major", "No"), ("b", "Person", "Radio Only", "Mid-level", "Yes"),
         ("c", "Person", "Combo Radio", "General", "No"), (None, "Organization", "Radio Only", "Major", "No"),
         ("d", "Organization", "Radio Only", "Major", "No")],
        "household_id string, constituent_type string, donor_category string, giving_level string, monthly_partner string",
    )
    staff = spark.createDataFrame([("a", "S1"), (None, "S2")], "household_id string, staff_id string")
    assert {r.household_id for r in R.portfolio_candidates(info, staff).collect()} == {"b", "d"}
    roster = spark.createDataFrame([("a", 2), ("b", 1), ("x", 9)], "household_id string, member_count long")
    got = {tuple(r)[:3]: tuple(r)[3:] for r in R.household_segments(info, roster).collect()}
    assert got == {
        (None, None, None): (5, 3), ("Radio Only", None, None): (4, 3), ("Combo Radio", None, None): (1, 0),
        ("Radio Only", "Major", None): (3, 2), ("Radio Only", "Mid-level", None): (1, 1), ("Combo Radio", "General", None): (1, 0),
        ("Radio Only", "Major", "No"): (3, 2), ("Radio Only", "Mid-level", "Yes"): (1, 1), ("Combo Radio", "General", "No"): (1, 0),
    }


def test_a_new_year_of_appeals_is_added_alone(spark, tmp_path):
    target = str(tmp_path)
    year = lambda rows: spark.createDataFrame(rows, "motivation_cd string, household_id string")
    appeals.store_appeal_year(year([("A", "1"), ("A", "2"), ("B", "2"), (" ", "1"), (None, "1")]), 2025, target)
    before = appeals.appeal_overlap(spark, target, [2025]).collect()
    appeals.store_appeal_year(year([("B", "1"), ("C", None), ("B", "3")]), 2026, target)
    assert [tuple(r) for r in before] == [("A", "B", 2, 1, 1)]
    got = {tuple(r) for r in appeals.appeal_overlap(spark, target, [2025, 2026]).collect()}
    assert got == {("A", "B", 2, 3, 2), ("A", "C", 2, 0, 0), ("B", "C", 3, 0, 0)}


def test_a_crowded_address_never_expands_into_all_pairs(spark):
    """Made-up residents of one home: 60 with birth dates of their own and 40 equal records."""
    rows = [{"emplid": f"{i:03}", "address1": "1 Home Rd", "postal": "12345", "sex": "F",
             "birthdate": dt.date(1940, 1, 1) + dt.timedelta(days=400 * i if i < 60 else 7)} for i in range(100)]
    schema = SCHEMAS["crm_personal_data"]
    people = spark.createDataFrame([tuple(r.get(f) for f in schema.fieldNames()) for r in rows], schema)
    pairs = {(r.a.emplid, r.b.emplid) for r in duplicates.candidate_pairs(duplicates.comparable(people), limit=10).collect()}
    assert {("060", f"{i:03}") for i in range(61, 100)} <= pairs and len(pairs) < 200


def test_a_cluster_needs_a_shared_folder():
    class Session:
        """A session on a cluster without a checkpoint folder, as far as the check looks."""

        conf = {}
        sparkContext = type("Context", (), {"master": "spark://host:7077"})

    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_work_dir(Session())
