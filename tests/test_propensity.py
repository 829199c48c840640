"""Propensity models: exact labels, scores in range, and accuracy on households held out."""

from __future__ import annotations

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from almoner.config import DEFAULT
from almoner.operators import outlook as Ou
from almoner.plans import queries as Q
from almoner.plans.warehouse import Warehouse
from almoner.sources import loader


def auc(df) -> float:
    ev = BinaryClassificationEvaluator(rawPredictionCol="probability", labelCol="_y")
    return ev.evaluate(df.withColumn("_y", F.col("label").cast("double")))


def test_retention_labels_are_exact_and_scores_held_out(spark, sf001):
    scores = Q.retention_propensity(spark, sf001).cache()
    wh = Warehouse(loader.load_sources(spark, sf001))
    a = wh.anchor.first()["anchor_fy"]
    years = {}
    for r in wh.history.select("household_id", "fiscal_year").collect():
        years.setdefault(r.household_id, set()).add(r.fiscal_year)
    population = {h for h, ys in years.items() if a - 2 in ys}
    rows = scores.collect()
    assert {r.household_id for r in rows} == population
    assert all((a - 1 in years[r.household_id]) == r.label for r in rows)
    assert all(0.0 <= r.probability <= 1.0 for r in rows)
    assert auc(scores) >= 0.65


def test_without_an_anchor_there_are_no_scores(spark, sf0001):
    cfg = DEFAULT.with_as_of("1990-01-01")
    assert Q.retention_propensity(spark, sf0001, cfg).collect() == []
    assert Q.upgrade_propensity(spark, sf0001, cfg).collect() == []
    assert Q.giving_forecast(spark, sf0001, cfg).collect() == []


def test_upgrade_model_beats_chance_on_a_later_year(spark, sf001):
    """Seen from two years ago, the scores rank the households that did move up in the last full year."""
    wh = Warehouse(loader.load_sources(spark, sf001))
    a = wh.anchor.first()
    earlier = spark.createDataFrame([(a.anchor_date.replace(year=a.anchor_date.year - 2), a.anchor_fy - 2)], "anchor_date date, anchor_fy int")
    targets = Ou.cutoffs(earlier, 1)
    assert targets.first().target_fy == a.anchor_fy - 1
    truth = Ou.upgrade_frame(wh.lines, targets, wh.households, wh.src.crm_involvements).select("household_id", "label")
    scores = Ou.upgrade_propensity(wh.lines, earlier, wh.households, wh.src.crm_involvements).join(truth, "household_id")
    assert truth.where("label").count() > 0 and auc(scores) > 0.6
    out = Q.upgrade_propensity(spark, sf001).collect()
    assert out and all(0.0 <= r.probability <= 1.0 for r in out)
    assert {r.current_level for r in out} <= {"General", "Mid-level"} and {r.fiscal_year for r in out} == {a.anchor_fy + 1}


def test_forecasts_use_nothing_after_their_cutoff(spark, sf001):
    wh = Warehouse(loader.load_sources(spark, sf001))
    a = wh.anchor.first()
    lines = wh.lines.select("household_id", "gift_dt", "designation_amt")
    cutoff = a.anchor_date.replace(year=a.anchor_date.year - 2)
    past = lambda df: {r.household_id: r.forecast for r in df.collect() if r.fiscal_year == a.anchor_fy - 1}
    whole = Ou.giving_forecast(lines, wh.anchor).cache()
    cut = past(Ou.giving_forecast(lines.where(F.col("gift_dt") <= F.lit(cutoff)), wh.anchor))
    assert past(whole).keys() == cut.keys() and all(abs(v - cut[h]) < 1e-6 for h, v in past(whole).items())
    back = sorted((r for r in whole.collect() if r.fiscal_year == a.anchor_fy - 1), key=lambda r: -r.forecast)
    assert float(sum(r.actual for r in back[: len(back) // 10])) > 0.5 * float(sum(r.actual for r in back))
    assert all(r.actual is None and r.forecast >= 0 for r in whole.collect() if r.fiscal_year == a.anchor_fy + 1)
