"""Exact top-k search by inner product with MaxScore pruning.

A query's dimensions are its terms.  Those that together cannot reach the k-th
best score found so far are not essential: they are added only for vectors that
could still get past that score.  Queries are scored in blocks, by matrix
products.  Shards of the vectors are searched on their own and their best
results merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SHARD_ROWS = 50_000
LEAST_SHARD_ROWS = 4_000
BLOCK_ROWS = 50_000
# Queries and vectors of one matrix product.
TILE_QUERIES, TILE_VECTORS = 512, 4_096


def _matrix(lists: pa.ChunkedArray, width: int) -> np.ndarray:
    """The lists as rows, padded with zeros to ``width``."""
    lists = lists.combine_chunks()
    lengths = lists.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(lists), width))
    out[np.arange(width) < lengths[:, None]] = lists.flatten().to_numpy(zero_copy_only=False)
    return out


def max_score(
    queries: np.ndarray, own: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query row, vector id and score of the ``k`` best vectors of each query.

    ``own`` holds the queries' ids, whose vectors are left out.  The vectors come
    in rising order of ``ids``, so that one which only ties with the k-th best so far loses.
    """
    width, floor = queries.shape[1], np.full(len(queries), -np.inf, queries.dtype)
    best = np.empty(0, np.int64), np.empty(0, ids.dtype), np.empty(0, queries.dtype)
    for start in range(0, len(vectors), TILE_VECTORS):
        tile, tile_ids = vectors[start : start + TILE_VECTORS], ids[start : start + TILE_VECTORS]
        reach = np.abs(queries) * np.abs(tile).max(0)
        order = np.argsort(reach.sum(0))
        spare = (reach[:, order].cumsum(1) <= floor[:, None]).sum(1).min()
        rest, essential = order[:spare], order[spare:]
        scores = queries[:, essential] @ tile[:, essential].T
        if spare:
            may = (scores > (floor - reach[:, rest].sum(1))[:, None]).any(0)
            if may.sum() < len(may) / 2:
                tile, tile_ids, scores = tile[may], tile_ids[may], scores[:, may]
            scores += queries[:, rest] @ tile[:, rest].T
        first, last = np.searchsorted(tile_ids, own), np.searchsorted(tile_ids, own, "right")
        for q in np.flatnonzero(last > first):
            scores[q, first[q] : last[q]] = -np.inf
        better = scores > floor[:, None]
        if scores.shape[1] > k and better.sum() > 4 * k * len(queries):
            better &= scores >= np.partition(scores, -k, axis=1)[:, -k, None]
        row, column = np.divmod(np.flatnonzero(better), len(tile_ids) or 1)
        row, vec_id, score = (np.concatenate(x) for x in zip(best, (row, tile_ids[column], scores[row, column])))
        order = np.lexsort((vec_id, -score, row))
        place = np.arange(len(row)) - np.searchsorted(row[order], row[order])
        best = row, vec_id, score = tuple(x[order[place < k]] for x in (row, vec_id, score))
        full = place[place < k] == k - 1
        floor[row[full]] = score[full]
    return best


def top_inner_products(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` highest integer inner products of each query with all other vectors.

    Both tables hold ``vec_id`` and ``embedding``; a component x counts as
    floor(64 x).  Vectors that are null or hold a null or non-finite component,
    and rows without an id, take no part.  Shorter vectors count as padded with
    zeros.  Ties go to the smaller vec_id.
    """
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))

    def usable(df: DataFrame) -> DataFrame:
        ok = F.col("vec_id").isNotNull() & F.forall("embedding", lambda x: F.coalesce(finite(x), F.lit(False)))
        return df.where(ok).select("vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * 64).cast("double")).alias("v"))

    vectors, queries = usable(vectors), usable(queries)
    rows = vectors.count()
    # A small table is still dealt out to all cores.
    shards = max(rows // SHARD_ROWS, min(rows // LEAST_SHARD_ROWS, vectors.sparkSession.sparkContext.defaultParallelism)) + 1
    blocks = queries.count() // BLOCK_ROWS + 1
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    spread = lambda n: F.pmod(F.xxhash64("vec_id", "v"), F.lit(n)).cast("int")
    left = vectors.withColumn("shard", spread(shards)).withColumn("block", every(blocks))
    right = queries.withColumn("block", spread(blocks)).withColumn("shard", every(shards))

    def tiles(x: pa.Table, q: pa.Table) -> Iterator[pa.Table]:
        width = max(max(t["v"].combine_chunks().value_lengths().to_numpy(zero_copy_only=False)) for t in (x, q))
        x = x.sort_by("vec_id")
        table, ids = _matrix(x["v"], width), x["vec_id"].to_numpy()
        asked, own = _matrix(q["v"], width), q["vec_id"].to_numpy()
        if np.abs(table).max(initial=0) * np.abs(asked).max(initial=0) * width < 2**24:
            # Sums of whole numbers of this size are exact in single precision.
            table, asked = table.astype(np.float32), asked.astype(np.float32)
        for start in range(0, len(asked), TILE_QUERIES):
            part = slice(start, start + TILE_QUERIES)
            row, vec_id, score = max_score(asked[part], own[part], table, ids, k)
            yield pa.table({"query_id": own[part][row], "vec_id": vec_id, "score": score.astype(np.int64)})

    def search(x: pa.Table, q: pa.Table) -> pa.Table:
        nothing = pa.table({c: pa.array([], pa.int64()) for c in ("query_id", "vec_id", "score")})
        return pa.concat_tables([nothing, *(tiles(x, q) if len(x) and len(q) else ())])

    found = left.groupBy("shard", "block").cogroup(right.groupBy("shard", "block")).applyInArrow(
        search, "query_id long, vec_id long, score long"
    )
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
