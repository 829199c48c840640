"""Removal of every byte that lies in a string which also starts earlier.

A prefix polynomial hash per text gives the hash of any of its substrings in
one step.  Suffixes need telling apart only up to ``length`` bytes, so instead
of one sorted array of all suffixes, Spark groups them by the hash of that
prefix.  To avoid a row per byte, the smallest gram in each string of
``length`` bytes is its anchor, and neighbouring strings with one anchor form
a segment.  Equal segments are settled whole; only where different segments
share an anchor are their strings compared one by one.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from almoner.llm.staging import staged

LENGTH = 100
SPREAD = 64
BLOCK = 1 << 18
BATCH_ROWS = 1 << 15
BASE = 0x9E3779B97F4A7C15


@cache
def _powers(base: int) -> np.ndarray:
    """Powers of an odd ``base`` modulo 2^64, enough for one block and its overlap."""
    steps = np.full(2 * BLOCK, base, np.uint64)
    steps[0] = 1
    return np.cumprod(steps)


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


class PrefixHash:
    """Hashes of the substrings of one block of bytes."""

    def __init__(self, data: np.ndarray):
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _powers(BASE)[: len(data)], out=self.sums[1:])

    def all(self, length: int) -> np.ndarray:
        """Hashes of every substring of ``length`` bytes, by start."""
        n = len(self.sums) - length
        return _mixed((self.sums[length:] - self.sums[:n]) * _powers(pow(BASE, -1, 1 << 64))[:n])

    def at(self, start: np.ndarray, length: np.ndarray) -> np.ndarray:
        return _mixed((self.sums[start + length] - self.sums[start]) * _powers(pow(BASE, -1, 1 << 64))[start])


def segments(data: bytes, length: int = LENGTH) -> list[tuple[np.ndarray, ...]]:
    """Per block: start, number of strings, anchor hash and content hash of each segment."""
    whole, out = np.frombuffer(data, np.uint8), []
    spread = min(SPREAD, 1 << (length // 2).bit_length() - 1)
    gram = length - spread + 1
    for lo in range(0, len(whole) - length + 1, BLOCK):
        part = PrefixHash(whole[lo : lo + BLOCK + length - 1])
        value = part.all(gram)
        place, step = np.arange(len(value)), 1
        # Doubling leaves the first smallest gram of each ``spread`` neighbours.
        while step < spread:
            left = value[:-step] <= value[step:]
            place = np.where(left, place[:-step], place[step:])
            value = np.where(left, value[:-step], value[step:])
            step *= 2
        start = np.flatnonzero(np.diff(place, prepend=-1))
        count = np.diff(start, append=len(place))
        out.append((start + lo, count, value[start], part.at(start, count + length - 1)))
    return out


FIELDS = ["doc_id", "start", "count", "anchor", "content"]
ROWS = "doc_id long, start int, count int, anchor long, content long"


def _batch(doc: int | None, *columns: np.ndarray) -> pa.RecordBatch:
    start, count, anchor, content = columns
    ids = pa.repeat(pa.scalar(doc, pa.int64()), len(start))
    return pa.RecordBatch.from_arrays(
        [ids, pa.array(start, pa.int32()), pa.array(count, pa.int32()), pa.array(anchor.view(np.int64)), pa.array(content.view(np.int64))], FIELDS
    )


def _joined(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in fewer batches, as one for each short text would cost more than its rows."""
    held, rows = [], 0
    for part in parts:
        held.append(part)
        rows += part.num_rows
        if rows >= BATCH_ROWS:
            yield from pa.Table.from_batches(held).combine_chunks().to_batches()
            held, rows = [], 0
    if held:
        yield from pa.Table.from_batches(held).combine_chunks().to_batches()


def _segment_table(texts: DataFrame, length: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for doc, text in zip(whole.column("doc_id"), whole.column("text")):
                for columns in segments((text.as_py() or "").encode("utf-8", "replace"), length):
                    yield _batch(doc.as_py(), *columns)

    return texts.mapInArrow(lambda batches: _joined(run(batches)), ROWS)


def _string_table(texts: DataFrame, length: int) -> DataFrame:
    """Each single string of the segments listed in ``parts``, as a segment of its own."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for doc, text, parts in zip(*(whole.column(c) for c in ("doc_id", "text", "parts"))):
                data = np.frombuffer((text.as_py() or "").encode("utf-8", "replace"), np.uint8)
                starts = np.concatenate([np.arange(p["start"], p["start"] + p["count"]) for p in parts.as_py()])
                for lo in np.unique(starts // BLOCK) * BLOCK:
                    at = starts[(starts >= lo) & (starts < lo + BLOCK)] - lo
                    part = PrefixHash(data[lo : lo + BLOCK + length - 1])
                    half, full = part.at(at, np.full(len(at), length // 2)), part.at(at, np.full(len(at), length))
                    yield _batch(doc.as_py(), at + lo, np.ones(len(at)), half, full)

    return texts.mapInArrow(lambda batches: _joined(run(batches)), ROWS)


def _is_later() -> Column:
    """Whether a row's content has an earlier place."""
    place = F.struct("doc_id", "start", "count")
    return place != F.min(place).over(Window.partitionBy("anchor", "content"))


def _per_document(texts: DataFrame, parts: DataFrame, how: str) -> DataFrame:
    """``texts`` with the list ``parts`` of their (start, count); no longer than the text itself."""
    listed = parts.groupBy(F.col("doc_id").alias("_d")).agg(F.collect_set(F.struct("start", "count")).alias("parts"))
    return texts.join(listed, F.col("doc_id").eqNullSafe(F.col("_d")), how).drop("_d")


def _cut(texts: DataFrame, length: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for lo in range(0, whole.num_rows, 64):
                rows, out = whole.slice(lo, 64), []
                for doc, text, parts in zip(*(rows.column(c).to_pylist() for c in ("doc_id", "text", "parts"))):
                    data, spans = (text or "").encode("utf-8", "replace"), []
                    for start, end in sorted((p["start"], p["start"] + p["count"] + length - 1) for p in parts or []):
                        if spans and start <= spans[-1]["end"]:
                            spans[-1]["end"] = max(spans[-1]["end"], end)
                        else:
                            spans.append({"start": start, "end": end})
                    edges = [0, *(e for s in spans for e in (s["start"], s["end"])), len(data)]
                    out.append((doc, len(data), spans, b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2]))))
                types = [pa.int64(), pa.int64(), pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])), pa.binary()]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)], ["doc_id", "n_bytes", "removed", "kept"])

    return texts.mapInArrow(run, "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary")


def drop_repeated_strings(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Per document: ``doc_id``, ``n_bytes``, the ``removed`` spans and the ``kept`` bytes.

    A byte goes when a string of ``length`` bytes around it also starts
    earlier, in a smaller doc_id or before it in the same text.  Null texts are
    empty.  A doc_id names one text: rows that repeat it are taken as copies and
    each get the result.  Other columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    anchor = Window.partitionBy("anchor")
    mixed = F.min("content").over(anchor) != F.max("content").over(anchor)
    # Every segment meets its anchor once; what is neither repeated nor to be compared further ends there.
    parts = staged(
        _segment_table(texts, length).withColumns({"mixed": mixed, "later": _is_later()})
        .where("mixed or later").select("doc_id", "start", "count", "later"),
        "segments",
    )
    strings = _string_table(_per_document(texts, parts.where("not later"), "inner"), length)
    again = strings.withColumn("later", _is_later())
    gone = parts.unionByName(again.select(parts.columns)).where("later").drop("later")
    return _cut(_per_document(texts, gone, "left"), length)
