"""Worked cases on tiny tables: each checks one rule of the warehouse model end to end."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from almoner.config import Config
from almoner.functions.fiscal import fiscal_label, fiscal_year, lifecycle_id
from almoner.operators import households as H
from almoner.operators import lifecycle as L
from almoner.operators import persons as P
from almoner.plans.warehouse import Warehouse
from builders import D, account, credit, gift, money, person, session, sources, split, table

CFG = Config(as_of=D("2027-01-10"))


def by(df, key: str) -> dict:
    return {r[key]: r.asDict() for r in df.collect()}


# --- people --------------------------------------------------------------------------


def test_address_fallback_only_behind_blank_line_and_blank_field(spark):
    people = table(
        spark,
        "crm_personal_data",
        [
            person("1", address1=" ", postal=" ", postal_other="60601-1234"),
            person("2", address1=" ", postal=None, postal_other="60601-1234"),
            person("3", address1="2 Elm", postal=" ", postal_other="60601-1234"),
            person("4", address1=None, postal=" ", postal_other="60601-1234"),
        ],
    )
    out = by(P.resolve_address(people), "emplid")
    assert out["1"]["postal"] == "60601"
    assert out["2"]["postal"] is None
    assert out["3"]["postal"] == " "
    assert out["4"]["postal"] == " "


def test_territory_lookup_fails_on_repeated_matched_zip(spark):
    people = P.resolve_address(table(spark, "crm_personal_data", [person("1", postal="60601-0001")]))
    zips = table(spark, "zip_territories", [{"zip": "60601", "territory_code": 1}, {"zip": "60601", "territory_code": 2}])
    with pytest.raises(Exception, match="more than one row"):
        P.assign_territory(people, zips).collect()


def test_territory_repeated_zip_that_nobody_matches_is_harmless(spark):
    people = P.resolve_address(table(spark, "crm_personal_data", [person("1", postal="60601-0001")]))
    zips = table(
        spark,
        "zip_territories",
        [{"zip": "60601", "territory_code": 7}, {"zip": "99999", "territory_code": 1}, {"zip": "99999", "territory_code": 2}],
    )
    assert P.assign_territory(people, zips).collect()[0]["territory"] == 7


@pytest.mark.parametrize("as_of,age", [("2024-06-30", 24), ("2024-07-01", 25)])
def test_age_rounds_to_nearest_year(spark, as_of, age):
    people = table(spark, "crm_personal_data", [person("1", birthdate=D("2000-01-01")), person("2")])
    out = by(P.person_age(people, Config(as_of=D(as_of))), "emplid")
    assert out["1"]["age"] == age
    assert out["2"]["age"] is None


def test_households_are_one_hop_and_ordered(spark):
    ids = ["A1", "B1", "C1", "D1", "E1", "F1", "G1"]
    people = table(spark, "crm_personal_data", [person(i) for i in ids])
    rel = table(
        spark,
        "crm_relationships",
        [
            {"emplid": "A1", "emplid_related": "B1", "eff_status": "A", "people_relation": "SP"},
            {"emplid": "B1", "emplid_related": "A1", "eff_status": "A", "people_relation": "WI"},
            {"emplid": "C1", "emplid_related": "D1", "eff_status": "A", "people_relation": "LP"},
            {"emplid": "E1", "emplid_related": " ", "eff_status": "A", "people_relation": "SP"},
            {"emplid": "F1", "emplid_related": "G1", "eff_status": "I", "people_relation": "SP"},
            {"emplid": "G1", "emplid_related": "F1", "eff_status": "A", "people_relation": "sp"},
        ],
    )
    out = by(P.households(people, rel), "emplid")
    assert out["A1"]["household_id"] == out["B1"]["household_id"] == "A1-B1"
    assert out["C1"]["household_id"] == "C1-D1"
    assert out["D1"]["household_id"] == "D1"
    assert out["E1"]["household_id"] == "E1"
    assert out["E1"]["spouse_emplid"] == " "
    assert out["F1"]["household_id"] == "F1"
    assert out["G1"]["household_id"] == "G1"


def test_two_active_spouses_pick_the_smallest(spark):
    people = table(spark, "crm_personal_data", [person("A1")])
    rel = table(
        spark,
        "crm_relationships",
        [
            {"emplid": "A1", "emplid_related": "C1", "eff_status": "A", "people_relation": "SP"},
            {"emplid": "A1", "emplid_related": "B1", "eff_status": "A", "people_relation": "SP"},
            {"emplid": "A1", "emplid_related": "B1", "eff_status": "A", "people_relation": "SP"},
        ],
    )
    assert P.link_spouses(people, rel).collect()[0]["spouse_emplid"] == "B1"


def test_constituent_types_keep_past_flags_other_than_n(spark):
    types = [
        {"cnst_type": "DN", "cnst_type_past_flg": "Y"},
        {"cnst_type": "AL", "cnst_type_past_flg": "Y"},
        {"cnst_type": "FR", "cnst_type_past_flg": "N"},
        {"cnst_type": "XX", "cnst_type_past_flg": None},
        None,
    ]
    five = [{"cnst_type": c, "cnst_type_past_flg": "Y"} for c in ["EE", "DD", "CC", "BB", "AA"]]
    people = table(
        spark,
        "crm_personal_data",
        [person("1", constituent_types=types), person("2", constituent_types=five), person("3", constituent_types=[])],
    )
    out = by(P.constituent_type_list(people), "emplid")
    assert out["1"]["constituent_type_codes"] == "AL,DN"
    assert out["2"]["constituent_type_codes"] == "AA,BB,CC,DD,EE"
    assert out["3"]["constituent_type_codes"] is None


def test_service_indicators_follow_the_source_end_date_rule(spark):
    inds = [
        {"srvc_ind_cd": "B", "srvc_ind_active_dt": D("2020-01-01"), "scc_si_end_dt": None},
        {"srvc_ind_cd": "B", "srvc_ind_active_dt": D("2020-01-01"), "scc_si_end_dt": None},
        {"srvc_ind_cd": "A", "srvc_ind_active_dt": D("2020-01-01"), "scc_si_end_dt": D("2019-01-01")},
        {"srvc_ind_cd": "C", "srvc_ind_active_dt": D("2020-01-01"), "scc_si_end_dt": D("2028-01-01")},
    ]
    people = table(spark, "crm_personal_data", [person("1", service_indicators=inds), person("2")])
    out = by(P.service_indicator_list(people), "emplid")
    assert out["1"]["service_indicator_codes"] == "A,B,B"
    assert out["2"]["service_indicator_codes"] is None


def test_involvement_codes_count_every_stewardship_row(spark):
    people = table(spark, "crm_personal_data", [person("1"), person("2")])
    row = {"emplid": "1", "invlv_ctgy_cd": "STEW", "start_dt": D("2020-01-01")}
    inv = table(
        spark,
        "crm_involvements",
        [
            {**row, "invlv_cd": "VOL", "end_dt": None},
            {**row, "invlv_cd": "VOL", "end_dt": None},
            {**row, "invlv_cd": "BRD", "end_dt": D("2019-01-01")},
            {**row, "invlv_cd": "EVT", "end_dt": D("2028-01-01")},
            {**row, "invlv_cd": "ALM", "invlv_ctgy_cd": "stew", "end_dt": None},
            {"emplid": "9", "invlv_cd": "VOL", "invlv_ctgy_cd": "STEW"},
        ],
    )
    out = by(P.involvement_code_list(people, inv), "emplid")
    assert out["1"]["involvement_codes"] == "BRD,VOL,VOL"
    assert out["2"]["involvement_codes"] is None


# --- fiscal calendar and clock -------------------------------------------------------------


def test_fiscal_year_and_label(spark):
    df = spark.createDataFrame([(D("1999-06-30"),), (D("1999-07-01"),)], "d date")
    fy = fiscal_year(F.col("d"))
    rows = df.select(fy.alias("fy"), fiscal_label(fy).alias("label")).collect()
    assert [(r.fy, r.label) for r in rows] == [(1999, "1998-99"), (2000, "1999-00")]


@pytest.mark.parametrize(
    "latest,anchor_fy,window_start",
    [("2023-08-31", 2024, "2019-07-01"), ("2024-07-19", 2025, "2019-07-01"), ("2024-07-20", 2025, "2020-07-01")],
)
def test_anchor_and_window(spark, latest, anchor_fy, window_start):
    src = sources(
        spark,
        gift_details=[gift(1, 1, latest, 10), gift(2, 1, "2030-01-01", 10), gift(3, 1, "2026-01-01", 10)],
        gift_sessions=[session(1, "2024-09-01", "O"), session(2, "2030-02-01"), session(3, None)],
    )
    wh = Warehouse(src, CFG)
    row = wh.window.crossJoin(wh.anchor.select("anchor_fy")).collect()[0]
    assert row["anchor_date"] == D(latest)
    assert row["anchor_fy"] == anchor_fy
    assert row["window_start"] == D(window_start)


def test_no_posted_gift_gives_no_lifecycle_and_no_fact(spark):
    src = sources(
        spark,
        crm_personal_data=[person("1")],
        gift_details=[gift(1, 1, "2020-01-01", 10)],
        gift_recognition=[credit(1, 1, "1")],
        gift_designations=[split(1, 1, "F1", 10)],
        account_master=[account("F1")],
        gift_sessions=[session(1, None)],
    )
    wh = Warehouse(src, CFG)
    assert wh.anchor.collect()[0]["anchor_date"] is None
    assert wh.lifecycle.count() == 0
    assert wh.fact.count() == 0
    assert wh.history.count() == 1


# --- credit -------------------------------------------------------------------------------------


def test_primary_credit_ranking(spark):
    src = sources(
        spark,
        gift_recognition=[
            credit(1, 1, "P1"),
            credit(1, 1, ext_org_id="O1"),
            credit(2, 1, "P1", recognition_pct=money(50)),
            credit(2, 1, ext_org_id="O1"),
            credit(3, 1, "P1"),
            credit(3, 1, "P2", sa_id_type=None),
            credit(3, 1, "P2", sa_id_type=None),
        ],
    )
    out = {(r.session_no, r.gift_no): r for r in Warehouse(src, CFG).primary.collect()}
    assert out[(1, 1)].emplid == "P1"
    assert out[(2, 1)].ext_org_id == "O1"
    assert out[(3, 1)].emplid == "P2" and out[(3, 1)].sa_id_type is None
    assert len(out) == 3


def test_routed_gift_goes_to_the_person_and_spouses_share_household(spark):
    src = sources(
        spark,
        crm_personal_data=[person("P1"), person("P2")],
        crm_relationships=[
            {"emplid": "P1", "emplid_related": "P2", "eff_status": "A", "people_relation": "SP"},
            {"emplid": "P2", "emplid_related": "P1", "eff_status": "A", "people_relation": "SP"},
        ],
        gift_details=[gift(1, 1, "2020-01-01", 10), gift(1, 2, "2020-01-01", 10), gift(1, 3, "2020-01-01", 10)],
        gift_recognition=[
            credit(1, 1, ext_org_id="7000000001"),
            credit(1, 1, "P1", recognition_type="S"),
            credit(1, 2, "P2"),
            credit(1, 3, "X9"),
        ],
    )
    wh = Warehouse(src, CFG)
    out = {r.gift_no: r for r in wh.credited.collect()}
    assert out[1].donor_id == "P1" and out[1].household_id == "P1-P2"
    assert out[2].household_id == "P1-P2"
    assert out[3].household_id == "X9"


# --- eligibility and the five tables ----------------------------------------------------------------


def _world(spark, **extra):
    """One household, persons P1 and P2, and a few gifts; posted batches 1-3."""
    rows = dict(
        crm_personal_data=[person("P1"), person("P2"), person("P3")],
        account_master=[account("F1", "TW"), account("F4", "ED", "4"), account("R1", "RU"), account("I1", "ED")],
        gift_sessions=[session(1, "2025-01-02"), session(2, "2025-02-02"), session(3, "2025-03-02"), session(9, None, "O")],
    )
    rows.update(extra)
    return Warehouse(sources(spark, **rows), CFG)


def test_unsplit_gift_is_profiled_and_in_the_fact_but_not_in_lifecycle(spark):
    wh = _world(spark, gift_details=[gift(1, 1, "2024-12-01", 50)], gift_recognition=[credit(1, 1, "P1")])
    assert [r.household_id for r in wh.info.collect()] == ["P1"]
    assert wh.fact.count() == 1
    assert wh.lifecycle.count() == 0


def test_unposted_only_gift_is_in_profile_and_lifecycle_not_fact(spark):
    wh = _world(
        spark,
        gift_details=[gift(9, 1, "2024-12-01", 50), gift(1, 1, "2024-12-01", 5)],
        gift_recognition=[credit(9, 1, "P1"), credit(1, 1, "P3")],
        gift_designations=[split(9, 1, "I1", 50), split(1, 1, "I1", 5)],
    )
    assert {r.household_id for r in wh.info.collect()} == {"P1", "P3"}
    assert {r.household_id for r in wh.lifecycle.collect()} == {"P1", "P3"}
    assert {r.household_id for r in wh.fact.collect()} == {"P3"}


def test_excluded_account_type_drops_only_that_split(spark):
    wh = _world(
        spark,
        gift_details=[gift(1, 1, "2024-12-01", 20), gift(1, 2, "2024-12-01", 10)],
        gift_recognition=[credit(1, 1, "P1"), credit(1, 2, "P2")],
        gift_designations=[split(1, 1, "F4", 10, 50), split(1, 1, "I1", 10, 50), split(1, 2, "F4", 10)],
    )
    fact = wh.fact.collect()
    assert [(r.gift_id, r.designation) for r in fact] == [("1-1", "I1")]


def test_first_gift_ignores_session_and_posting(spark):
    wh = _world(
        spark,
        gift_details=[
            gift(1, 1, "2024-11-01", 10),
            gift(2, 1, "2024-11-01", 10),
            gift(9, 1, "2024-10-01", 10),
            gift(3, 2, "2024-12-01", 10),
        ],
        gift_recognition=[credit(1, 1, "P1"), credit(2, 1, "P1"), credit(9, 1, "P2"), credit(3, 2, "P2")],
    )
    flags = {r.gift_id: r.first_time_gift for r in wh.fact.collect()}
    assert flags == {"1-1": "Yes", "2-1": "Yes", "3-2": "No"}


def test_splits_repeat_total_and_identical_splits_merge(spark):
    wh = _world(
        spark,
        gift_details=[gift(1, 1, "2024-12-01", 100), gift(1, 2, "2024-12-01", 100)],
        gift_recognition=[credit(1, 1, "P1"), credit(1, 2, "P2")],
        gift_designations=[
            split(1, 1, "I1", 60, 60),
            split(1, 1, "F1", 40, 40),
            split(1, 2, "I1", 50, 50),
            split(1, 2, "I1", 50, 50),
        ],
        tx_data=[
            {"session_no": 1, "gift_no": 1, "gift_source": "MAIL", "station_group": "G1", "primary_station": " "},
            {"session_no": 1, "gift_no": 1, "gift_source": "MAIL", "station_group": "G1", "primary_station": None},
        ],
    )
    fact = wh.fact.collect()
    one = [r for r in fact if r.gift_id == "1-1"]
    two = [r for r in fact if r.gift_id == "1-2"]
    assert sorted(r.designation_amt for r in one) == [money(40), money(60)]
    assert all(r.total_gift_amount == money(100) for r in one)
    assert all(r.primary_station is None for r in one)
    assert [r.designation_amt for r in two] == [money(50)]


def test_deceased_household_by_last_death_year(spark):
    src = sources(
        spark,
        crm_personal_data=[person("P1", dt_of_death=D("2022-06-30")), person("P2", dt_of_death=D("2023-07-01"))],
        crm_relationships=[
            {"emplid": "P1", "emplid_related": "P2", "eff_status": "A", "people_relation": "SP"},
            {"emplid": "P2", "emplid_related": "P1", "eff_status": "A", "people_relation": "SP"},
        ],
    )
    wh = Warehouse(src, CFG)
    row = L.household_deceased(wh.deceased_source).collect()[0]
    assert row.household_id == "P1-P2" and row.all_deceased and row.last_death_fy == 2024


def test_lifecycle_id_two_digit_year(spark):
    df = spark.createDataFrame([("A-B", 2000), (None, 2026)], "h string, fy int")
    assert [r[0] for r in df.select(lifecycle_id(F.col("h"), F.col("fy"))).collect()] == ["A-B-00", "-26"]


# --- household profile -------------------------------------------------------------------------------


@pytest.mark.parametrize(
    "mix,category",
    [
        ((10, 0, 0), "Publication Only"),
        ((0, 10, 0), "Radio Only"),
        ((0, 0, 10), "Institute Only"),
        ((6, 3, 1), "Combo Publication"),
        ((3, 6, 1), "Combo Radio"),
        ((5, 5, 0), "Combo Institute"),
        ((0, 0, 0), "Publication Only"),
        (None, "Combo Institute"),
    ],
)
def test_donor_category(spark, mix, category):
    if mix is None:
        row = (None, money(0), money(0), money(0))
    else:
        row = (money(sum(mix)), money(mix[0]), money(mix[1]), money(mix[2]))
    df = spark.createDataFrame([row], "t decimal(28,2), p decimal(28,2), r decimal(28,2), i decimal(28,2)")
    got = df.select(H.donor_category(F.col("t"), F.col("p"), F.col("r"), F.col("i"))).collect()[0][0]
    assert got == category


def test_giving_level_uses_best_fiscal_year_from_calendar_1996(spark):
    wh = _world(
        spark,
        gift_details=[
            gift(1, 1, "2023-06-30", 600),
            gift(1, 2, "2023-07-01", 600),
            gift(1, 3, "1995-12-31", 20000),
            gift(1, 4, "2020-01-01", 999.99),
            gift(1, 5, "2020-01-01", 1000),
            gift(1, 6, "2020-01-01", 10000),
        ],
        gift_recognition=[
            credit(1, 1, "P1"),
            credit(1, 2, "P1"),
            credit(1, 3, "P2"),
            credit(1, 4, "A4"),
            credit(1, 5, "A5"),
            credit(1, 6, "A6"),
        ],
        gift_designations=[split(1, g, "I1", a) for g, a in [(1, 600), (2, 600), (3, 20000), (4, 999.99), (5, 1000), (6, 10000)]],
    )
    levels = {r.household_id: r.giving_level for r in wh.info.collect()}
    assert levels == {"P1": "General", "P2": "General", "A4": "General", "A5": "Mid-level", "A6": "Major"}


def test_constituent_type_and_program_flags(spark):
    wh = _world(
        spark,
        crm_personal_data=[person("P1"), person("P2")],
        crm_relationships=[
            {"emplid": "P1", "emplid_related": "P2", "eff_status": "A", "people_relation": "SP"},
            {"emplid": "P2", "emplid_related": "P1", "eff_status": "A", "people_relation": "SP"},
        ],
        crm_involvements=[
            {"emplid": "P2", "invlv_cd": "MPP", "invlv_ctgy_cd": "OTHR", "start_dt": D("2020-01-01")},
            {"emplid": "P1", "invlv_cd": "AGD", "invlv_ctgy_cd": "STEW", "start_dt": D("2020-01-01"), "end_dt": D("2028-01-01")},
        ],
        gift_details=[gift(1, 1, "2024-12-01", 10), gift(1, 2, "2024-12-01", 10), gift(1, 3, "2024-12-01", 10)],
        gift_recognition=[credit(1, 1, "P1"), credit(1, 2, ext_org_id="O1"), credit(1, 3, ext_org_id="O2")],
        gift_designations=[
            split(1, 1, "I1", 10),
            split(1, 2, "R1", 10, av_inst_type="RU"),
            split(1, 3, "R1", 10, av_inst_type="MR"),
        ],
    )
    info = by(wh.info, "household_id")
    assert info["P1-P2"]["constituent_type"] == "Person"
    assert info["P1-P2"]["monthly_partner"] == "Yes"
    assert info["P1-P2"]["autogiver"] == "No"
    assert info["O1"]["constituent_type"] == "Radio Underwriter"
    assert info["O2"]["constituent_type"] == "Organization"
    assert info["O1"]["monthly_partner"] == "No"


def test_household_postal_and_source(spark):
    wh = _world(
        spark,
        crm_personal_data=[
            person("P1", postal=None, source_code=None),
            person("P2", postal="60601-0001", source_code="WEB"),
            person("P3", postal=" "),
            person("P4", postal="60602"),
        ],
        crm_relationships=[
            {"emplid": "P1", "emplid_related": "P2", "eff_status": "A", "people_relation": "SP"},
            {"emplid": "P2", "emplid_related": "P1", "eff_status": "A", "people_relation": "SP"},
            {"emplid": "P3", "emplid_related": "P4", "eff_status": "A", "people_relation": "SP"},
            {"emplid": "P4", "emplid_related": "P3", "eff_status": "A", "people_relation": "SP"},
        ],
        org_addresses=[{"ext_org_id": "O1", "postal": "10001-0002"}, {"ext_org_id": "O1", "postal": "60601-0001"}],
        gift_details=[gift(1, g, "2024-12-01", 10) for g in range(1, 5)],
        gift_recognition=[credit(1, 1, "P1"), credit(1, 2, "P3"), credit(1, 3, ext_org_id="O1"), credit(1, 4, ext_org_id="O2")],
    )
    info = by(wh.info, "household_id")
    assert info["P1-P2"]["postal"] == "60601" and info["P1-P2"]["source_code"] == "WEB"
    assert info["P3-P4"]["postal"] == " "
    assert info["O1"]["postal"] == "10001"
    assert info["O2"]["postal"] is None


# --- assignments ---------------------------------------------------------------------------------------


def test_assignments_fallback_and_priority(spark):
    rows = [
        {"emplid": "X9", "ext_org_id": " ", "staff_id": "R5", "purpose_cd": "MAJ"},
        {"emplid": "P1", "ext_org_id": " ", "staff_id": "R3", "purpose_cd": "MAJ"},
        {"emplid": "P1", "ext_org_id": " ", "staff_id": "R4", "purpose_cd": "GEN"},
        {"emplid": "P2", "ext_org_id": " ", "staff_id": "R2", "purpose_cd": "MID"},
        {"emplid": "P2", "ext_org_id": " ", "staff_id": "R1", "purpose_cd": "MID"},
        {"emplid": "P3", "ext_org_id": " ", "staff_id": "R1", "purpose_cd": "maj "},
        {"emplid": "P3", "ext_org_id": " ", "staff_id": "R1", "purpose_cd": "MAJ", "end_dt": D("2020-01-01")},
        {"emplid": " ", "ext_org_id": "O1", "staff_id": "R6", "purpose_cd": "PG"},
    ]
    src = sources(spark, crm_personal_data=[person("P1"), person("P2"), person("P3")], crm_staff_assignments=rows)
    out = by(Warehouse(src, CFG).assignments, "household_id")
    assert out["X9"]["staff_id"] == "R5"
    assert out["P1"]["purpose_cd"] == "GEN"
    assert out["P2"]["staff_id"] == "R1"
    assert out["O1"]["staff_id"] == "R6"
    assert "P3" not in out
    strict = by(Warehouse(src, Config(as_of=CFG.as_of, assignment_person_fallback=False)).assignments, "household_id")
    assert strict[" "]["staff_id"] == "R5"
    assert strict["O1"]["staff_id"] == "R6"
    assert "X9" not in strict
