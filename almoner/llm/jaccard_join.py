"""Exact Jaccard similarity join of documents on their word shingles.

Jaccard distance is a metric.  The pivots are the single-shingle sets: a
document of n shingles lies at distance 1 - 1/n from each of its own shingles
and at distance 1 from all others, so its Voronoi region is that of its first
shingle in one global order.  Documents near a border are replicated: two sets
at distance r or less differ in so few shingles that both have their first
common shingle among the first ``n - ceil((1 - r) n) + 1``.  Whole documents as
first pivots would not separate anything, as unrelated texts are all at
distance 1.

Inside a region documents do share text, so there its first document is the
pivot of a second division.  Each member is compared with it; what links is one
group, and a large group of copies never expands into all its pairs.  Members of
different groups meet only where their distances to the pivot allow a link by
the triangle inequality and they share enough of their replicated shingles.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from almoner.llm.shingles import shingle_sets
from almoner.llm.staging import staged
from almoner.operators.components import connected_components

WORDS = 5
MIN_PERCENT = 75
LOAD_CELLS = 1 << 18
SLICE_ROWS = 256
PAIRS_PER_BLOCK = 10_000


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for lo in range(0, whole.num_rows, SLICE_ROWS):
            yield whole.slice(lo, SLICE_ROWS)


def _crowding(docs: DataFrame, words: int) -> np.ndarray:
    """How crowded the shingles of each hash cell are, from 0 for ordinary to 63.

    Counts cover all documents; their number of cells is fixed.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        load = np.zeros(LOAD_CELLS, np.int64)
        for part in _slices(batches):
            found = shingle_sets(part.column("text"), words)
            load += np.bincount((np.concatenate(found) % np.uint64(LOAD_CELLS)).astype(np.int64), minlength=LOAD_CELLS)
        used = np.flatnonzero(load)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(load[used])], ["cell", "n"])

    load = np.zeros(LOAD_CELLS, np.int64)
    for cell, n in docs.select("text").mapInArrow(count, "cell long, n long").groupBy("cell").agg(F.sum("n")).collect():
        load[cell] = n
    # Cells of ordinary load count as equal; the hash itself then orders them.
    return np.clip(np.log2(np.maximum(load, 1) / max(load.mean(), 1.0)) * 4, 0, 63).astype(np.uint64)


def _signatures(docs: DataFrame, words: int, min_percent: int) -> DataFrame:
    """Per document ``doc_id``, ``n_shingles``, a digest of its set, its regions and its text.

    The global order puts crowded shingles last, so a passage that many
    documents share opens a region only for documents that consist of it.  A
    copy of a text that the same task has seen stands back: it has no regions
    and no text, and gets its group by the digest.
    """
    shared = docs.sparkSession.sparkContext.broadcast(_crowding(docs, words))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = set()
        for part in _slices(batches):
            found = shingle_sets(part.column("text"), words)
            nodes = [xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in found]
            regions = []
            for s, node in zip(found, nodes):
                if node is None or node in seen:
                    regions.append(None)
                    continue
                seen.add(node)
                keep = len(s) - -(-min_percent * len(s) // 100) + 1
                place = (shared.value[(s % np.uint64(LOAD_CELLS)).astype(np.int64)] << np.uint64(58)) | (s >> np.uint64(6))
                regions.append(np.partition(place, keep - 1)[:keep].view(np.int64))
            first = pa.array([None if r is None else i for i, r in enumerate(regions)], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("doc_id"),
                    pa.array([len(s) for s in found], pa.int64()),
                    pa.array(nodes, pa.binary()),
                    pa.array(regions, pa.list_(pa.int64())),
                    part.column("text").take(first),
                ],
                ["doc_id", "n_shingles", "node", "regions", "text"],
            )

    return (
        docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
        .mapInArrow(run, "doc_id long, n_shingles long, node binary, regions array<long>, text string")
        .withColumn("id", F.monotonically_increasing_id())
    )


def _overlaps(pairs: DataFrame, texts: DataFrame, words: int) -> DataFrame:
    """``pairs`` (a, b) with the number of shingles that both texts have, ``common``.

    Pairs are dealt over blocks of bounded size, and each block gets the texts
    of its pairs once.
    """
    blocks = pairs.count() // PAIRS_PER_BLOCK + pairs.sparkSession.sparkContext.defaultParallelism
    pairs = pairs.select("a", "b", F.pmod(F.xxhash64("a", "b"), F.lit(blocks)).alias("block"))
    ends = pairs.select(F.col("block").alias("text_block"), F.explode(F.array("a", "b")).alias("id")).distinct()

    def compare(pairs: pa.Table, texts: pa.Table) -> pa.Table:
        found = [s for part in _slices(texts.to_batches()) for s in shingle_sets(part.column("text"), words)]
        sets = dict(zip(texts.column("id").to_pylist(), found))
        common = []
        for a, b in zip(pairs.column("a").to_pylist(), pairs.column("b").to_pylist()):
            x, y = sorted((sets[a], sets[b]), key=len)
            common.append(int((y[np.minimum(np.searchsorted(y, x), len(y) - 1)] == x).sum()))
        return pa.table({"a": pairs.column("a"), "b": pairs.column("b"), "common": pa.array(common, pa.int64())})

    return pairs.groupBy("block").cogroup(ends.join(texts, "id").groupBy("text_block")).applyInArrow(compare, "a long, b long, common long")


def _similar(common: Column, n: Column, m: Column, min_percent: int) -> Column:
    """Whether sets of ``n`` and ``m`` members with ``common`` shared ones reach the similarity."""
    return (100 + min_percent) * common >= min_percent * (n + m)


def _promising(mixed: DataFrame, min_percent: int) -> DataFrame:
    """``mixed`` without members that share too few regions to link with any size found there.

    Adds ``shared``, the number of regions in which a text has others to meet.  The
    edited copies of a text that lie too far from all others mostly end here.
    """
    shared, region = F.count("*").over(Window.partitionBy("id")), Window.partitionBy("region")
    possible = lambda m: _similar(F.col("shared") + F.greatest("n", m) * min_percent / 100, F.col("n"), F.col(m), min_percent)
    ranged = mixed.withColumn("shared", shared).withColumns(
        {
            "low": F.greatest(F.min("n").over(region), F.col("n") * min_percent / 100),
            "high": F.least(F.max("n").over(region), F.col("n") * 100 / min_percent),
        }
    )
    return ranged.where(possible("low") | possible("high")).drop("low", "high").withColumn("shared", shared)


def similar_pairs(signatures: DataFrame, words: int, min_percent: int) -> DataFrame:
    """Links (a, b) between different texts that join all texts which any chain of links joins."""
    texts = signatures.where("regions is not null").select("id", "text")
    members = signatures.select("id", F.col("n_shingles").alias("n"), F.explode("regions").alias("region"))
    w = Window.partitionBy("region")
    regions = staged(
        members.withColumns({"pivot": F.min("id").over(w), "_last": F.max("id").over(w)}).where("pivot != _last").drop("_last"),
        "jaccard-regions",
    )
    sizes = signatures.select(F.col("id").alias("pivot"), F.col("n_shingles").alias("pivot_n"))
    star = regions.where("id != pivot").select("id", "n", "pivot").distinct().join(sizes, "pivot")
    star = staged(star.where(_similar(F.least("n", "pivot_n"), F.col("n"), F.col("pivot_n"), min_percent)), "jaccard-star")
    distances = staged(
        _overlaps(star.select(F.col("id").alias("a"), F.col("pivot").alias("b")), texts, words)
        .select(F.col("a").alias("id"), F.col("b").alias("pivot"), "common").join(star, ["id", "pivot"]),
        "jaccard-distances",
    )
    links = distances.where(_similar(F.col("common"), F.col("n"), F.col("pivot_n"), min_percent)).select(F.col("id").alias("a"), F.col("pivot").alias("b"))
    linked = links.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    groups = connected_components(linked, links).select("id", F.col("component_id").alias("grp"))
    placed = (
        regions.join(groups, "id", "left").withColumn("grp", F.coalesce("grp", "id"))
        .join(distances.select("id", "pivot", "common"), ["id", "pivot"], "left")
        .withColumn("common", F.when(F.col("id") == F.col("pivot"), F.col("n")).otherwise(F.col("common")))
        .withColumns({"_lo": F.min("grp").over(w), "_hi": F.max("grp").over(w)}).where("_lo != _hi")
    )
    # The pivot has met all members, so it takes no further part.
    mixed = _promising(placed.where("id != pivot").select("region", "id", "n", "grp", "common"), min_percent)
    mixed = staged(mixed, "jaccard-mixed")
    other = mixed.select("region", *[F.col(c).alias(f"{c}_b") for c in ("id", "n", "grp", "common", "shared")])
    # Both share at most the lesser part of the pivot and the lesser part of what is outside it.
    within = F.least("common", "common_b") + F.least(F.col("n") - F.col("common"), F.col("n_b") - F.col("common_b"))
    reach = F.when(F.col("common").isNotNull() & F.col("common_b").isNotNull(), within).otherwise(F.least("n", "n_b"))
    # Beyond the replicated shingles of one of them, two sets share at most the rest of that one.
    rest = lambda n: F.ceil(F.col(n) * min_percent / 100) - 1
    enough = lambda shared: _similar(shared + F.greatest(rest("n"), rest("n_b")), F.col("n"), F.col("n_b"), min_percent)
    near = _similar(reach, F.col("n"), F.col("n_b"), min_percent)
    meets = (F.col("grp") < F.col("grp_b")) & near & enough(F.least("shared", "shared_b"))
    rivals = (
        mixed.join(other, "region").where(meets)
        .groupBy(F.col("id").alias("a"), F.col("id_b").alias("b"), "n", "n_b").agg(F.count("*").alias("shared"))
        .where(enough(F.col("shared")))
    )
    rivals = staged(rivals.select("a", "b", "n", "n_b"), "jaccard-rivals")
    more = _overlaps(rivals, texts, words).join(rivals, ["a", "b"]).where(_similar(F.col("common"), F.col("n"), F.col("n_b"), min_percent))
    return links.union(more.select("a", "b"))


def jaccard_components(docs: DataFrame, words: int = WORDS, min_percent: int = MIN_PERCENT) -> DataFrame:
    """Per document: ``doc_id``, ``n_shingles`` and ``component_id``, the smallest linked doc_id.

    Documents link when their shingle sets have a Jaccard similarity of
    ``min_percent`` or more.  A null or wordless text has no shingles and
    links with nothing.  Repeated rows stay repeated; equal sets link even
    where a doc_id is null.  Other columns are ignored.  ``docs`` is read twice.
    """
    signatures = staged(_signatures(docs, words, min_percent), "jaccard-signatures", "zstd")
    links = staged(similar_pairs(signatures, words, min_percent), "jaccard-links")
    linked = links.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    groups = connected_components(linked, links).select("id", "component_id")
    rows = signatures.select("id", "doc_id", "n_shingles", "node")
    # Copies of a text in different tasks are linked, so any of them names its group.
    tops = rows.join(groups, "id").groupBy("node").agg(F.min("component_id").alias("top"))
    # A text without links still shares its group with its exact copies.
    rows = rows.join(tops, "node", "left").withColumn("lone", F.when(F.col("top").isNull(), F.col("node")))
    smallest = rows.where("node is not null").groupBy(F.col("top").alias("_top"), F.col("lone").alias("_lone")).agg(F.min("doc_id").alias("smallest"))
    same = F.col("top").eqNullSafe(F.col("_top")) & F.col("lone").eqNullSafe(F.col("_lone"))
    return rows.join(smallest, same, "left").select("doc_id", "n_shingles", F.coalesce("smallest", "doc_id").alias("component_id"))


def keep_one_per_component(docs: DataFrame) -> DataFrame:
    """The documents without near duplicates: of each component the smallest doc_id stays.

    Of rows that repeat a doc_id one stays; rows without a doc_id all stay.
    """
    dropped = jaccard_components(docs).where("doc_id != component_id").select("doc_id").distinct()
    known = docs.where("doc_id is not null").join(dropped, "doc_id", "left_anti").dropDuplicates(["doc_id"])
    return known.select(docs.columns).unionByName(docs.where("doc_id is null"))
