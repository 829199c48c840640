"""Streaming totals: every gift row counts once, whatever the arrival order, batches or restarts."""

from __future__ import annotations

from pyspark.sql import functions as F

from almoner.sources import loader
from almoner.streaming.posted_totals import posted_daily_totals, run_posted_daily_totals
from builders import gift, session, table
from compare import rows_of


def test_two_arrivals_with_a_restart_equal_the_batch_totals(spark, sf001, tmp_path):
    landing = tmp_path / "landing"
    gifts = spark.read.parquet(f"{sf001}/gift_details.parquet")
    shuffled = gifts.withColumn("_r", F.rand(7)).orderBy("_r").drop("_r")
    first, second = shuffled.randomSplit([0.5, 0.5], seed=3)
    sessions = loader.load_table(spark, sf001, "gift_sessions")
    checkpoint, target = str(tmp_path / "checkpoint"), str(tmp_path / "totals")

    first.repartition(3).write.parquet(str(landing / "gift_details.parquet"))
    run_posted_daily_totals(spark, str(landing), sessions, checkpoint, target).collect()
    # The query stops and starts again; new files arrive in between.
    second.repartition(4).write.mode("append").parquet(str(landing / "gift_details.parquet"))
    got = run_posted_daily_totals(spark, str(landing), sessions, checkpoint, target)
    # A third start with nothing new changes nothing.
    again = run_posted_daily_totals(spark, str(landing), sessions, checkpoint, target)

    want = posted_daily_totals(loader.load_table(spark, sf001, "gift_details"), sessions)
    assert rows_of(tuple(r) for r in got.collect()) == rows_of(tuple(r) for r in want.collect())
    assert rows_of(tuple(r) for r in again.collect()) == rows_of(tuple(r) for r in want.collect())


def test_many_small_files_share_a_micro_batch(spark, tmp_path):
    gifts = table(spark, "gift_details", [gift(1, n, "2026-08-01", 10) for n in range(12)])
    gifts.repartition(6).write.parquet(str(tmp_path / "landing" / "gift_details.parquet"))
    sessions = table(spark, "gift_sessions", [session(1, "2026-08-02")])
    got = run_posted_daily_totals(spark, str(tmp_path / "landing"), sessions, str(tmp_path / "checkpoint"), str(tmp_path / "totals"))
    assert [(r.gifts, r.amount) for r in got.collect()] == [(12, 120)]
    commits = [f.name for f in (tmp_path / "checkpoint" / "commits").iterdir() if f.name.isdigit()]
    assert len(commits) == 1
