"""CRM records that are probably the same person entered twice.

Records are compared when they share two of residence, postal code and birth date.
How much an agreement tells is learned from the pairs themselves by
expectation-maximisation, separately for each way of sharing: two records at one
address are often spouses, who differ in sex and birth date, so the address itself
proves nothing there.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from almoner.functions.parties import has_value

# Entered where the birth date is not known.
UNKNOWN_BIRTHDATE = dt.date(1900, 1, 1)
# What a pair shares to be compared at all.
SHARED = {"home": ("address", "postal"), "postal and birth": ("postal", "birth"), "address and birth": ("address", "birth")}
# A group of more records is divided by what its duplicates would also share.
GROUP_LIMIT = 20
FINER = ("sex", "mar_status", "source_code", "day_of_year")
FIELDS = ("address", "postal", "birth", "sex", "mar_status", "source_code", "state", "codes")
# Edits by which two spellings of one address differ at most.
ADDRESS_EDITS = 2
LEVELS = 4


def comparable(people: DataFrame) -> DataFrame:
    """One row per person with the fields to compare; blank and unknown values are NULL."""
    text = lambda c: F.when(has_value(F.col(c)) & (F.trim(c) != ""), F.upper(F.trim(c)))
    birth = F.when(F.col("birthdate") != F.lit(UNKNOWN_BIRTHDATE), F.col("birthdate"))
    codes = F.struct("constituent_types", "service_indicators")
    listed = (F.coalesce(F.size("constituent_types"), F.lit(0)) > 0) | (F.coalesce(F.size("service_indicators"), F.lit(0)) > 0)
    return people.select(
        "emplid",
        text("address1").alias("address"),
        F.substring(text("postal"), 1, 5).alias("postal"),
        birth.alias("birth"),
        F.date_format(birth, "MMdd").alias("day_of_year"),
        *[text(c).alias(c) for c in ("sex", "mar_status", "source_code", "state")],
        F.when(listed, F.xxhash64(codes)).alias("codes"),
    )


def candidate_pairs(records: DataFrame, limit: int = GROUP_LIMIT) -> DataFrame:
    """(shared, a, b) of record pairs to compare, as structs with the smaller id in ``a``.

    In a group of more than ``limit`` records only those that also agree in the
    finer fields are compared with each other.  If they too are more than
    ``limit``, each is compared with the first of them, so no group ever
    expands into all its pairs.
    """
    row = F.struct(*records.columns)
    entries = [
        records.where(F.col(x).isNotNull() & F.col(y).isNotNull()).select(
            F.lit(name).alias("shared"), F.struct(F.col(x).cast("string").alias("x"), F.col(y).cast("string").alias("y")).alias("key"),
            F.struct(*FINER).alias("finer"), row.alias("r"),
        )
        for name, (x, y) in SHARED.items()
    ]
    entries = reduce(DataFrame.unionByName, entries)
    first = F.min("r.emplid").alias("first")
    by = ["shared", "key"]
    fine = entries.groupBy(*by, "finer").agg(F.count(F.lit(1)).alias("n_fine"), first)
    sizes = fine.groupBy(*by).agg(F.sum("n_fine").alias("n"), F.collect_list(F.struct("finer", "n_fine", "first")).alias("parts"))
    # Only the groups' keys and counts meet their records again; single records drop out here.
    sizes = sizes.where("n > 1").select(*by, "n", F.inline("parts"))
    grouped = entries.join(sizes, [*by, "finer"])
    key = F.struct("shared", "key", F.when(F.col("n") > limit, F.col("finer")).alias("finer"))
    crowded = (F.col("n") > limit) & (F.col("n_fine") > limit)
    grouped = grouped.select(key.alias("k"), "r", crowded.alias("crowded"), (F.col("r.emplid") == F.col("first")).alias("is_first"))
    left = grouped.where("not crowded or is_first").select("k", F.col("r").alias("a"))
    right = grouped.select("k", F.col("r").alias("b"))
    return left.join(right, "k").where("a.emplid < b.emplid").select("k.shared", "a", "b")


def agreement(a: str, b: str) -> list[Column]:
    """Per field 0 where a side is missing, 1 for different, and 2 or 3 for close or equal values."""

    def level(field: str, *close: Column) -> Column:
        x, y = F.col(f"{a}.{field}"), F.col(f"{b}.{field}")
        out = F.when(x.isNull() | y.isNull(), 0).when(x == y, 3)
        for c in close:
            out = out.when(c, 2)
        return out.otherwise(1).cast("tinyint")

    near_address = F.levenshtein(F.col(f"{a}.address"), F.col(f"{b}.address"), ADDRESS_EDITS) >= 0
    parts = [f(F.col(f"{a}.birth")) == f(F.col(f"{b}.birth")) for f in (F.year, F.month, F.dayofmonth)]
    near_birth = sum(p.cast("int") for p in parts) == 2
    close = {"address": [near_address], "birth": [near_birth]}
    return [level(f, *close.get(f, [])) for f in FIELDS]


def match_probabilities(levels: np.ndarray, counts: np.ndarray, steps: int = 200) -> np.ndarray:
    """Probability per pattern of agreement levels that its pairs are one person.

    A mixture of matches and others is fitted, each field independent within
    either.  A missing field tells nothing.
    """
    seen = levels[:, :, None] == np.arange(1, LEVELS)
    match, other = np.tile([0.1, 0.2, 0.7], (levels.shape[1], 1)), np.tile([0.7, 0.1, 0.2], (levels.shape[1], 1))
    share, p = 0.5, np.full(len(levels), 0.5)
    for _ in range(steps):
        odds = np.log(share / (1 - share)) + (seen * (np.log(match) - np.log(other))).sum((1, 2))
        p = 1 / (1 + np.exp(-np.clip(odds, -500, 500)))
        share = (p @ counts + 1) / (counts.sum() + 2)
        for side, weight in ((match, p * counts), (other, (1 - p) * counts)):
            # A few imagined pairs keep unseen levels possible.
            total = np.einsum("i,ijk->jk", weight, seen) + 0.5
            side[:] = total / total.sum(1, keepdims=True)
    return p


def possible_duplicate_persons(people: DataFrame, min_probability: float = 0.5) -> DataFrame:
    """Pairs of records judged to be one person, ``emplid_a`` below ``emplid_b``, with the probability.

    The ids are no evidence.  Only the counts of agreement patterns, whose number
    is fixed by the fields and levels, leave the cluster.
    """
    pairs = candidate_pairs(comparable(people))
    pattern = F.concat_ws("", *[c.cast("string") for c in agreement("a", "b")])
    pairs = pairs.select("shared", F.col("a.emplid").alias("emplid_a"), F.col("b.emplid").alias("emplid_b"), pattern.alias("pattern"))
    counted = pairs.groupBy("shared", "pattern").count().collect()
    learned = []
    for shared in SHARED:
        rows = [r for r in counted if r.shared == shared]
        if rows:
            levels = np.array([[int(c) for c in r.pattern] for r in rows])
            p = match_probabilities(levels, np.array([float(r["count"]) for r in rows]))
            learned += [(shared, r.pattern, float(x)) for r, x in zip(rows, p)]
    table = people.sparkSession.createDataFrame(learned, "shared string, pattern string, p double")
    scored = pairs.join(F.broadcast(table), ["shared", "pattern"]).groupBy("emplid_a", "emplid_b").agg(
        F.max("p").alias("match_probability")
    )
    return scored.where(F.col("match_probability") >= min_probability)
