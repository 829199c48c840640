"""Join helpers shared by the operators."""

from __future__ import annotations

import weakref

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from almoner.functions.parties import BLANK, has_value
from almoner.session import shared_work_dir


_SIZE_CHECKS: "weakref.WeakKeyDictionary[DataFrame, dict[int, bool]]" = weakref.WeakKeyDictionary()


def holds_at_most(df: DataFrame, max_rows: int) -> bool:
    """Whether ``df`` has at most ``max_rows`` rows; reads at most ``max_rows + 1``.

    The answer is remembered for the DataFrame object, so a dimension used by
    several steps of one plan is counted once.
    """
    seen = _SIZE_CHECKS.setdefault(df, {})
    if max_rows not in seen:
        seen[max_rows] = df.limit(max_rows + 1).count() <= max_rows
    return seen[max_rows]


def bounded_broadcast(df: DataFrame, max_rows: int, source: DataFrame | None = None) -> DataFrame:
    """Broadcast ``df`` only when it provably holds at most ``max_rows`` rows.

    ``source`` is the table ``df`` was projected or filtered from, when that
    is the one to count.  Above the bound the plain DataFrame is returned and
    the planner (with adaptive execution) picks a shuffled join.
    """
    if holds_at_most(source if source is not None else df, max_rows):
        return F.broadcast(df)
    return df


def merged(df: DataFrame) -> DataFrame:
    """Join side that grows with the data (gifts, persons, households): sorted and merged, never broadcast.

    The planner goes by the size of the compressed columns.  Some million gift keys are
    a few MB in their files but half a GB as a hash table, in the driver and every executor.
    """
    return df.hint("merge")


def likely_in(df: DataFrame, key: str, members: DataFrame, cells: int = 1 << 25) -> DataFrame:
    """``df`` without most rows whose ``key`` is not in ``members``, before a join drops the rest.

    Keys are hashed to ``cells`` bits, kept as bitmaps of 4 KB (4 MB in all, however many
    members there are).  No row of a member is lost; others pass when their bit is shared.
    """
    per_map = 8 * 4096
    bit = F.pmod(F.xxhash64(F.col(key)), F.lit(cells)) + 1
    bucket, position = F.bitmap_bucket_number(bit), F.bitmap_bit_position(bit)
    maps = members.groupBy(bucket.alias("_bucket")).agg(F.bitmap_construct_agg(position).alias("_bits"))
    by_bucket = maps.agg(F.map_from_entries(F.collect_list(F.struct("_bucket", "_bits"))).alias("_maps"))
    buckets = F.sequence(F.lit(1).cast("bigint"), F.lit(-(-cells // per_map)).cast("bigint"))
    in_order = by_bucket.select(F.transform(buckets, lambda b: F.try_element_at("_maps", b))).scalar()
    bits = F.element_at(in_order, bucket.cast("int"))
    byte = F.conv(F.hex(F.substring(bits, (position / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return df.where(F.floor(byte / F.pow(F.lit(2), position % 8)) % 2 == 1)


def attach_person_household(
    df: DataFrame, emplid: str, persons: DataFrame, out: str = "person_household", salts: int = 64,
    spread_by: list[str] | None = None,
) -> DataFrame:
    """Add the household of the row's person id, NULL when it is not a CRM person.

    ``persons`` has one row per ``emplid`` with its ``household_id``.
    Organisation rows all share the blank or a NULL person id, so a plain
    join would send them to one task.  Those rows get a salt drawn from a
    hash of the ``spread_by`` columns (all, if none are given) and are spread over ``salts`` tasks; the at most
    one person whose id is blank is repeated once per salt on the other side,
    so the lookup stays exact.  Rows with a real person id keep salt 0.
    """
    spread = F.pmod(F.xxhash64(*[F.col(c) for c in spread_by or df.columns]), F.lit(salts))
    left = df.withColumn("_salt", F.when(has_value(F.col(emplid)), F.lit(0)).otherwise(spread))
    people = persons.select(F.col("emplid").alias("_ps_emplid"), F.col("household_id").alias(out))
    regular = people.where(F.col("_ps_emplid") != F.lit(BLANK)).withColumn("_ps_salt", F.lit(0))
    blank = people.where(F.col("_ps_emplid") == F.lit(BLANK)).withColumn(
        "_ps_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1)))
    )
    right = regular.unionByName(blank)
    cond = (left[emplid] == right["_ps_emplid"]) & (left["_salt"] == right["_ps_salt"])
    return left.join(merged(right), cond, "left").drop("_salt", "_ps_emplid", "_ps_salt")


def global_position(df: DataFrame, order: list, out: str = "position") -> DataFrame:
    """Add the 1-based position of each row in a total order, computed in parallel.

    The rows are range-partitioned and sorted; ``monotonically_increasing_id``
    then encodes (partition, row within partition), and one row per partition
    of counts gives each partition its offset.  No task ever holds more than
    its own range, unlike a window without a partition clause.  This runs a
    job (the checkpoint) when called.
    """
    shared_work_dir(df.sparkSession)
    # The sorted rows are read twice (partition counts, then positions), so they
    # are materialised once in the shared checkpoint folder; this also keeps the
    # plan of chained calls from growing.
    ordered = df.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id()).checkpoint()
    ordered = ordered.withColumns(
        {"_part": F.shiftright(F.col("_mid"), 33), "_row": F.col("_mid").bitwiseAND(F.lit((1 << 33) - 1))}
    )
    counts = ordered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: the offset table is bounded by the partition count.
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_offset"),
    )
    joined = ordered.join(F.broadcast(offsets), "_part", "left")
    pos = F.coalesce(F.col("_offset"), F.lit(0)) + F.col("_row") + 1
    return joined.withColumn(out, pos).drop("_mid", "_part", "_row", "_offset")


def ntile_of_position(position: F.Column, n: F.Column, tiles: int) -> F.Column:
    """Tile (1..tiles) of a 1-based position among ``n`` rows; earlier tiles are one larger."""
    q = (n / tiles).cast("long")
    r = n % tiles
    big = r * (q + 1)
    return (
        F.when(position <= big, ((position - 1) / (q + 1)).cast("long") + 1)
        .otherwise(r + ((position - big - 1) / F.greatest(q, F.lit(1))).cast("long") + 1)
        .cast("int")
    )


def side_by_side(old: DataFrame, new: DataFrame, keys: list[str]) -> DataFrame:
    """One row per key of either table with its other columns as structs ``old`` and ``new``.

    A side without the key is NULL, and NULL keys match.  Both tables go through
    one aggregation, so neither needs to fit anywhere nor to be joined.
    """
    rest = [c for c in new.columns if c not in keys]
    row = F.struct(F.lit(True).alias("_present"), *rest)
    empty = F.lit(None)
    sides = old.select(*keys, row.alias("old"), empty.alias("new")).unionByName(
        new.select(*keys, empty.alias("old"), row.alias("new"))
    )
    return sides.groupBy(*keys).agg(F.max("old").alias("old"), F.max("new").alias("new"))
