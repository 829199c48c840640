"""Streamed first gifts: corrected, moved and retracted as rows arrive, equal to the batch result at the end."""

from __future__ import annotations

from pyspark.sql import functions as F

from almoner.config import DEFAULT
from almoner.operators import gifts as G
from almoner.plans import queries as Q
from almoner.plans.warehouse import Warehouse
from almoner.sources import loader
from almoner.streaming.first_gift_alerts import STREAMED_COLUMNS, FirstGiftState, run_first_gift_alerts
from builders import D, credit, gift, money, person, sources, split, table
from compare import rows_of

STREAMED = tuple(STREAMED_COLUMNS)


def land(spark, landing: str, **rows: list[dict]) -> None:
    """Append one file per given table to the landing folder (every streamed table exists from the start)."""
    for name in STREAMED:
        given = rows.get(name)
        if given is None:
            continue
        table(spark, name, given).coalesce(1).write.mode("append").parquet(loader.table_path(landing, name))


def batch_firsts(spark, landing: str, households, accounts):
    """The batch definition over everything landed so far."""
    t = {name: loader.load_table(spark, landing, name) for name in STREAMED}
    credited = G.credited_gifts(t["gift_details"], t["gift_recognition"], households)
    return G.first_gifts(G.household_gift_lines(credited, t["gift_designations"], accounts))


def by_household(df) -> dict:
    return {r["household_id"]: (r["first_gift_dt"], r["first_gift_no"]) for r in df.collect()}


def test_hand_case_corrections_moves_and_retractions(spark, tmp_path):
    # Made-up people, gifts and accounts for the test.
    src = sources(
        spark,
        crm_personal_data=[person("A1"), person("B1"), person("C1")],
        account_master=[
            {"designation": "OK", "av_inst_type": "ED", "av_fasb_type": "1"},
            {"designation": "XX", "av_inst_type": "ED", "av_fasb_type": "4"},
        ],
    )
    wh = Warehouse(src)
    households = wh.households
    home = {r["emplid"]: r["household_id"] for r in households.collect()}
    a, b, c = home["A1"], home["B1"], home["C1"]
    accounts = src.account_master
    landing, checkpoint, state = str(tmp_path / "landing"), str(tmp_path / "ck"), str(tmp_path / "state")

    def run():
        return run_first_gift_alerts(spark, landing, households, accounts, checkpoint, state)

    # 1: two gifts of A (the older one with half credit only) and C's only gift.
    land(
        spark,
        landing,
        gift_details=[gift(1, 1, "2020-05-01", 10), gift(1, 2, "2021-01-01", 20), gift(3, 1, "2022-02-02", 5)],
        gift_recognition=[
            credit(1, 1, "A1", recognition_pct=money(50)),
            credit(1, 2, "A1"),
            credit(3, 1, "C1"),
        ],
        gift_designations=[split(1, 2, "OK", 20)],
    )
    store = run()
    assert by_household(store.firsts()) == {a: (D("2020-05-01"), 1), c: (D("2022-02-02"), 1)}

    # 2: a full credit of gift 1-1 to B arrives late and moves the gift to B.
    land(spark, landing, gift_recognition=[credit(1, 1, "B1")])
    run()
    assert by_household(store.firsts()) == {
        a: (D("2021-01-01"), 2),
        b: (D("2020-05-01"), 1),
        c: (D("2022-02-02"), 1),
    }

    # 3: the credit of an older gift of A arrives before the gift itself: nothing changes yet.
    land(spark, landing, gift_recognition=[credit(2, 7, "A1")])
    run()
    assert by_household(store.firsts())[a] == (D("2021-01-01"), 2)

    # 4: the older gift arrives: A's first gift moves earlier.
    land(spark, landing, gift_details=[gift(2, 7, "2019-03-03", 15)])
    run()
    assert by_household(store.firsts())[a] == (D("2019-03-03"), 7)

    # 5: splits to an excluded account remove the lines of gift 2-7 and of C's only gift.
    land(spark, landing, gift_designations=[split(2, 7, "XX", 15), split(3, 1, "XX", 5)])
    run()
    final = store.firsts()
    assert by_household(final) == {a: (D("2021-01-01"), 2), b: (D("2020-05-01"), 1)}
    assert rows_of(map(tuple, final.collect())) == rows_of(
        map(tuple, batch_firsts(spark, landing, households, accounts).collect())
    )

    alerts = {(r["batch_id"], r["household_id"]): r for r in store.alerts().collect()}
    changes = sorted((k[0], k[1], r["change"]) for k, r in alerts.items())
    assert changes == [
        (0, a, "new"),
        (0, c, "new"),
        (1, a, "corrected"),
        (1, b, "new"),
        (3, a, "corrected"),
        (4, a, "corrected"),
        (4, c, "retracted"),
    ]
    assert alerts[(1, a)]["previous_gift_dt"] == D("2020-05-01")
    assert alerts[(4, c)]["first_gift_dt"] is None

    # A restart with nothing new starts no micro-batch and changes nothing.
    run()
    assert rows_of(map(tuple, store.firsts().collect())) == rows_of(map(tuple, final.collect()))
    assert store.alerts().count() == len(alerts)


def test_replayed_micro_batch_gives_the_same_version(spark, tmp_path):
    # Made-up person and gifts for the test.
    src = sources(spark, crm_personal_data=[person("A1")])
    households, accounts = Warehouse(src).households, src.account_master
    store = FirstGiftState(spark, str(tmp_path / "state"))
    rows = [
        (1, 1, "gift_details", D("2020-01-01"), "N", "ORG", "ORG", money(10)),
        (1, 1, "gift_recognition", None, None, None, None, None),
    ]
    batch = spark.createDataFrame(
        rows,
        "session_no bigint, gift_no bigint, source string, gift_dt date, adjustment_flg string, "
        "business_unit string, institution string, gift_amt_entry decimal(18,2)",
    ).select(
        "*",
        F.lit(100).cast("decimal(5,2)").alias("recognition_pct"),
        F.lit("P").alias("sa_id_type"),
        F.lit("H").alias("recognition_type"),
        F.lit("A1").alias("emplid"),
        F.lit(None).cast("string").alias("ext_org_id"),
        *[F.lit(None).cast("string").alias(c) for c in ("designation", "intv_cd", "motivation_cd", "av_inst_type")],
        F.lit(None).cast("decimal(5,2)").alias("designation_pct"),
        F.lit(None).cast("decimal(18,2)").alias("des_pct_amt"),
    )
    store.apply(batch, 0, households, accounts, DEFAULT)
    first = rows_of(map(tuple, store.firsts().collect()))
    # The same micro-batch again, as after a failure before the checkpoint recorded it.
    store.apply(batch, 0, households, accounts, DEFAULT)
    assert rows_of(map(tuple, store.firsts().collect())) == first
    assert store.alerts().count() == 1
    assert len(first) == 1


def test_late_and_shuffled_arrivals_equal_the_batch_first_gifts(spark, sf001, tmp_path):
    landing, checkpoint, state = str(tmp_path / "landing"), str(tmp_path / "ck"), str(tmp_path / "state")
    raw = {name: spark.read.parquet(loader.table_path(sf001, name)) for name in STREAMED}
    # Later gifts land first; the older half, the rest of the credits and all splits land after a restart.
    cut = raw["gift_details"].agg(F.percentile_approx("gift_dt", 0.5).alias("m")).first()["m"]
    late_gifts = raw["gift_details"].where(F.col("gift_dt") >= F.lit(cut))
    early_gifts = raw["gift_details"].where(~(F.col("gift_dt") >= F.lit(cut)) | F.col("gift_dt").isNull())
    credits_a, credits_b = raw["gift_recognition"].randomSplit([0.6, 0.4], seed=11)
    late_gifts.repartition(2).write.parquet(loader.table_path(landing, "gift_details"))
    credits_a.repartition(2).write.parquet(loader.table_path(landing, "gift_recognition"))
    raw["gift_designations"].limit(0).write.parquet(loader.table_path(landing, "gift_designations"))

    wh = Warehouse(loader.load_sources(spark, sf001))
    households, accounts = wh.households, wh.src.account_master

    def run():
        return run_first_gift_alerts(spark, landing, households, accounts, checkpoint, state)

    store = run()
    first_pass = by_household(store.firsts())
    early_gifts.repartition(2).write.mode("append").parquet(loader.table_path(landing, "gift_details"))
    credits_b.repartition(2).write.mode("append").parquet(loader.table_path(landing, "gift_recognition"))
    raw["gift_designations"].repartition(2).write.mode("append").parquet(loader.table_path(landing, "gift_designations"))
    run()

    got = rows_of(map(tuple, store.firsts().collect()))
    want = rows_of(map(tuple, Q.first_gifts(spark, sf001).collect()))
    assert got == want
    final = by_household(store.firsts())
    moved_earlier = [h for h, v in first_pass.items() if h in final and final[h] < v]
    assert moved_earlier
    # The alerts are a complete change log: replayed in order they rebuild the final table.
    replayed: dict = {}
    for r in sorted(store.alerts().collect(), key=lambda r: r["batch_id"]):
        if r["change"] == "retracted":
            replayed.pop(r["household_id"])
        else:
            replayed[r["household_id"]] = (r["first_gift_dt"], r["first_gift_no"])
    assert replayed == final
