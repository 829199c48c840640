"""Officer intervals over successive refreshes."""

from __future__ import annotations

import datetime as dt

import pytest

from almoner.plans.household_history import applied_refreshes, apply_refresh, household_history

DAYS = [dt.date(2024, 7, 1), dt.date(2025, 7, 1), dt.date(2026, 7, 1), dt.date(2027, 1, 10)]
# Household, officer and purpose as each refresh saw them.
SEEN = [
    [("a", "S1", "MAJ"), ("b", "S1", "MID"), (None, "S2", "PG")],
    [("a", "S1", "MAJ"), ("b", "S2", "MID"), ("c", None, "GEN")],
    [("a", "S1", "MGP"), ("c", None, "GEN")],
    [("a", "S1", "MGP"), ("b", "S2", "MID"), ("c", None, "GEN"), (None, "S2", "PG")],
]


def test_intervals_replay_every_refresh(spark, tmp_path):
    target = str(tmp_path)
    assert household_history(spark, target).collect() == []
    for day, rows in zip(DAYS, SEEN):
        seen = spark.createDataFrame(rows, "household_id string, staff_id string, purpose_cd string")
        apply_refresh(seen, day, target)
        apply_refresh(seen, day, target)
    assert len(applied_refreshes(spark, target)) == len(DAYS)
    got = [tuple(r) for r in household_history(spark, target).collect()]
    d = DAYS
    assert sorted(got, key=str) == sorted([
        ("a", d[0], d[2], "S1", "MAJ"), ("a", d[2], None, "S1", "MGP"),
        ("b", d[0], d[1], "S1", "MID"), ("b", d[1], d[2], "S2", "MID"), ("b", d[3], None, "S2", "MID"),
        ("c", d[1], None, None, "GEN"), (None, d[0], d[1], "S2", "PG"), (None, d[3], None, "S2", "PG"),
    ], key=str)
    for day, rows in zip(DAYS, SEEN):
        then = {(h, s, p) for h, since, until, s, p in got if since <= day and (until is None or until > day)}
        assert then == set(rows)


def test_refreshes_come_in_order(spark, tmp_path):
    rows = spark.createDataFrame(SEEN[0], "household_id string, staff_id string, purpose_cd string")
    apply_refresh(rows, DAYS[1], str(tmp_path))
    with pytest.raises(ValueError):
        apply_refresh(rows, DAYS[0], str(tmp_path))
