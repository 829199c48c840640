"""Removal of repeated passages by content-defined chunks.

Chunks end where a gear rolling hash over the last bytes is the smallest far and
wide.  A border thus depends on nearby bytes only, and a copied passage is cut
alike in every text.  Chunks are compared by digest, and all but the first
occurrence of a chunk are removed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

REACH = 24
# Shorter repeats are set phrases rather than copied passages, unless they are a whole text.
MIN_PASSAGE = 120
SEEN_CHUNKS = 1 << 17
GEAR = np.random.default_rng(7).integers(0, 1 << 16, 256).astype(np.uint16)


def _smallest(h: np.ndarray, size: int) -> np.ndarray:
    """The minimum of each ``size`` neighbouring values."""
    width = 1
    while 2 * width <= size:
        h, width = np.minimum(h[:-width], h[width:]), 2 * width
    return np.minimum(h[: len(h) - (size - width)], h[size - width :])


def chunk_ends(data: bytes) -> list[int]:
    """End offsets of the chunks of ``data``; none splits a UTF-8 character.

    Only a text of under ``REACH`` bytes gives a chunk that short.
    """
    ends, last = [], 0
    if len(data) > 2 * REACH:
        b = np.frombuffer(data, np.uint8)
        gear, h = GEAR[b], np.zeros(len(b), np.uint16)
        for i in range(16):
            h[i:] += gear[: len(b) - i] << np.uint16(i)
        h = h.astype(np.uint32)
        h[:-1][(b[1:] & 0xC0) == 0x80] = 1 << 16
        middle = h[REACH:-REACH]
        cut = (middle == _smallest(h, 2 * REACH + 1)) & (middle < 1 << 16)
        # Equal hashes within reach come from text that repeats at once, which is cut from its start on.
        for end in (np.flatnonzero(cut) + REACH + 1).tolist():
            if end - last > REACH:
                ends.append(end)
                last = end
    if last < len(data):
        ends.append(len(data))
    return ends


def _chunks(docs: DataFrame) -> DataFrame:
    """The chunks of every text; one that its task has met at an earlier place has no digest.

    So of a passage that very many texts hold, few chunks have to meet.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = {}
        for whole in batches:
            for lo in range(0, whole.num_rows, 64):
                part, rows = whole.slice(lo, 64), []
                for doc, text in zip(part.column("doc_id").to_pylist(), part.column("text").to_pylist()):
                    data, start = (text or "").encode("utf-8", "replace"), 0
                    for end in chunk_ends(data):
                        digest, place = xxhash.xxh3_128_digest(data[start:end]), (doc, start)
                        if seen.setdefault(digest, place) < place:
                            digest = None
                        else:
                            seen[digest] = place
                        rows.append((doc, start, end, digest))
                        start = end
                if len(seen) > SEEN_CHUNKS:
                    seen.clear()
                cols = list(zip(*rows)) or [(), (), (), ()]
                types = [pa.int64(), pa.int64(), pa.int64(), pa.binary()]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(cols, types)], ["doc_id", "start", "end", "digest"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, start long, end long, digest binary")


def _passages(chunks: str, min_bytes: int) -> Column:
    """Neighbouring chunks of a sorted array as one, where they are ``min_bytes`` long or the whole text."""
    all_chunks = F.col(chunks)
    starts = F.filter(chunks, lambda c, i: (i == 0) | (F.get(all_chunks, i - 1)["end"] != c["start"]))["start"]
    ends = F.filter(chunks, lambda c, i: F.coalesce(F.get(all_chunks, i + 1)["start"] != c["end"], F.lit(True)))["end"]
    runs = F.zip_with(starts, ends, lambda s, e: F.struct(s.alias("start"), e.alias("end")))
    whole = lambda r: (r["start"] == 0) & (r["end"] == F.octet_length("text"))
    return F.filter(runs, lambda r: (r["end"] - r["start"] >= min_bytes) | whole(r))


def drop_repeated_chunks(docs: DataFrame, min_passage: int = MIN_PASSAGE) -> DataFrame:
    """Per document: ``doc_id``, ``text`` without repeated passages, ``n_bytes`` and ``n_removed``.

    A passage is a run of neighbouring chunks that each occur earlier (by doc_id,
    then place), of ``min_passage`` bytes or more; a text that repeats from end to
    end goes whatever its length.  A short text is one chunk, and the end of a text
    is one too.  Rows that repeat a doc_id count as one document; rows without
    a doc_id are left as they are; a null text stays null with 0 bytes.
    """
    place = F.struct("doc_id", "start")
    # Chunks without a digest are settled, so they are spread out.
    settled = F.when(F.col("digest").isNull(), F.xxhash64("doc_id", "start"))
    gone = (
        _chunks(docs.where("doc_id is not null"))
        .withColumn("first", F.min(place).over(Window.partitionBy("digest", settled)))
        .where(F.col("digest").isNull() | (place != F.col("first")))
        .groupBy("doc_id").agg(F.sort_array(F.collect_set(F.struct("start", "end"))).alias("gone"))
    )
    data = F.col("text").cast("binary")
    # The kept text is what lies between the removed chunks.
    edges = F.concat(F.array(F.lit(0).cast("long")), F.transform("gone", lambda g: g["end"]))
    kept = F.transform(
        edges, lambda e, i: F.substring(data, (e + 1).cast("int"), (F.coalesce(F.get("gone", i)["start"], F.octet_length("text").cast("long")) - e).cast("int")).cast("string")
    )
    removed = F.aggregate("gone", F.lit(0).cast("long"), lambda a, g: a + g["end"] - g["start"])
    found = docs.select("doc_id", "text").join(gone, "doc_id", "left")
    return found.withColumn("gone", _passages("gone", min_passage)).select(
        "doc_id",
        F.when(F.col("gone").isNull(), F.col("text")).otherwise(F.array_join(kept, "")).alias("text"),
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        F.coalesce(removed, F.lit(0)).alias("n_removed"),
    )
