"""Every non-empty set of giving years in a ten-year span, against a plain statement of the rules."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Window
from pyspark.sql import functions as F

from almoner.operators import lifecycle as L

YEARS = list(range(2016, 2026))
ANCHOR = 2025


def expected(years: set[int], t: int) -> str:
    first = min(years)
    if first == t:
        return "New Donor"
    if first == t - 1:
        return "New Last Year"
    g1, g2 = (t - 1) in years, (t - 2) in years
    if g1 and not g2:
        return "Reactivated Last Year"
    if g1 and g2:
        return "Key Multi-Year"
    if g2 and not g1:
        return "Recently Lapsed"
    if any(t - 5 <= y <= t - 3 for y in years):
        return "Lapsed"
    if first < t - 5:
        return "Long Lapsed"
    return "No Giving History"


def test_all_year_sets(spark):
    rows = []
    sets = {}
    for mask in range(1, 1 << len(YEARS)):
        years = {y for i, y in enumerate(YEARS) if mask >> i & 1}
        sets[str(mask)] = years
        rows += [(str(mask), y) for y in years]
    history = spark.createDataFrame(rows, "household_id string, fiscal_year int").withColumn("gifts", F.lit(1))
    history = history.withColumn("first_fy", F.min("fiscal_year").over(Window.partitionBy("household_id")))
    anchor = spark.createDataFrame([(dt.date(ANCHOR - 1, 12, 1), ANCHOR)], "anchor_date date, anchor_fy int")
    persons = spark.createDataFrame([], "household_id string, dt_of_death date")
    got = L.lifecycle_status(history, anchor, persons).collect()
    assert len(got) == 5 * len(sets)
    for r in got:
        t = int(r.fiscal_year[:4]) + 1
        assert r.lifecycle_status == expected(sets[r.household_id], t), (sets[r.household_id], t)
        assert r.household_deceased == "No"
        assert r.lifecycle_id == f"{r.household_id}-{t % 100:02d}"


def test_hand_worked_rows(spark):
    """Anchor FY 2025: statuses for FY 2021 to 2025 of a few giving patterns."""
    cases = {
        "a": ({2025}, ["No Giving History"] * 4 + ["New Donor"]),
        "b": ({2024}, ["No Giving History"] * 3 + ["New Donor", "New Last Year"]),
        "c": ({2021, 2022, 2023, 2024}, ["New Donor", "New Last Year", "Key Multi-Year", "Key Multi-Year", "Key Multi-Year"]),
        "d": ({2020, 2024}, ["New Last Year", "Recently Lapsed", "Lapsed", "Lapsed", "Reactivated Last Year"]),
        "e": ({2017}, ["Lapsed", "Lapsed", "Long Lapsed", "Long Lapsed", "Long Lapsed"]),
        "f": ({2010, 2025}, ["Long Lapsed"] * 5),
    }
    for key, (years, statuses) in cases.items():
        assert [expected(years, t) for t in range(2021, 2026)] == statuses, key
