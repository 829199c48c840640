"""Packing of tokenised documents into fixed-length sequences as a cutting-stock problem.

Documents are cut into full sequences and one remainder each.  The remainders'
length histogram is packed by column generation (Gilmore and Gomory): a linear
program chooses how often each pattern of lengths is used, and a knapsack
program finds the pattern that would improve it most.  Only the histogram, of
fixed size, is solved centrally; documents are ranked within their length
class and take the pattern slots in that order.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache
from typing import TYPE_CHECKING

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from almoner.llm.staging import staged

if TYPE_CHECKING:
    from tokenizers import Tokenizer

LENGTH = 2048
UNIT = 16
END_ID = 1
# Letters and digits, or what starts with another character, with the white space before it.
# Tokenizers do not take the separators 1C to 1F for white space.
WORD = re.compile(r"[^\S\x1c-\x1f]*(?:[^\W_]+|[\S\x1c-\x1f]+)|[^\S\x1c-\x1f]+")
KNOWN_WORDS = 1 << 20
KNOWN_CHARS = 32
PIECES = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, size int, part int, nth long"
)


def best_pattern(values: np.ndarray, capacity: int) -> tuple[float, np.ndarray]:
    """The most valuable multiset of sizes 1..len(values) that fits, by dynamic programming."""
    best = np.zeros(capacity + 1)
    last = np.zeros(capacity + 1, int)
    for room in range(1, capacity + 1):
        sizes = np.arange(1, min(room, len(values)) + 1)
        gain = best[room - sizes] + values[sizes - 1]
        i = int(gain.argmax())
        best[room], last[room] = (gain[i], sizes[i]) if gain[i] > best[room - 1] else (best[room - 1], 0)
    pattern, room = np.zeros(len(values), int), capacity
    while room > 0:
        if last[room]:
            pattern[last[room] - 1] += 1
        room -= last[room] or 1
    return float(best[capacity]), pattern


def solve_patterns(demand: np.ndarray, capacity: int, rounds: int = 1500) -> list[tuple[int, np.ndarray]]:
    """(uses, pattern) pairs that hold ``demand[i]`` pieces of size i + 1 exactly once each."""
    m = len(demand)
    # Slightly uneven amounts keep the exchange of patterns from going round in circles.
    amounts = demand + np.linspace(1e-4, 2e-4, m)
    basis = np.diag([capacity // (i + 1) for i in range(m)]).astype(float)
    for _ in range(rounds):
        inverse = np.linalg.inv(basis)
        amount = inverse @ amounts
        value, pattern = best_pattern(np.maximum(inverse.sum(0), 0), capacity)
        if value <= 1 + 1e-6:
            break
        direction = inverse @ pattern
        ratio = np.where(direction > 1e-9, np.maximum(amount, 0) / np.where(direction > 1e-9, direction, 1), np.inf)
        basis[:, int(ratio.argmin())] = pattern
    left = demand.astype(np.int64).copy()
    plan = []
    for uses, column in zip(np.linalg.inv(basis) @ demand, basis.T.round().astype(np.int64)):
        used = column > 0
        n = int(min(max(np.floor(uses + 1e-6), 0), (left[used] // column[used]).min()))
        if n:
            plan.append((n, column))
            left -= n * column
    # What rounding left over, at most a few sequences per length: largest first.
    while left.any():
        pattern, room = np.zeros(m, np.int64), capacity
        for i in range(m - 1, -1, -1):
            pattern[i] = min(left[i], room // (i + 1))
            room -= pattern[i] * (i + 1)
        n = int((left[pattern > 0] // pattern[pattern > 0]).min())
        plan.append((n, pattern))
        left -= n * pattern
    return plan


class WordCoder:
    """Token ids of whole texts, looking up words that came before.

    No token of a byte-level vocabulary goes on from a word into the white space
    or punctuation after it, so words are coded one by one with the same result.
    A tokenizer that changes texts or puts a space before them gets them whole.
    """

    def __init__(self, tokenizer: Tokenizer):
        from tokenizers.pre_tokenizers import ByteLevel

        splitter = tokenizer.pre_tokenizer
        self.by_word = tokenizer.normalizer is None and isinstance(splitter, ByteLevel) and splitter.use_regex and not splitter.add_prefix_space
        self.tokenizer = tokenizer
        self.known: dict[str, bytes] = {}

    def ids(self, texts: list[str]) -> list[np.ndarray]:
        words = [WORD.findall(t) if self.by_word else [t] for t in texts]
        new = [w for w in set().union(*words) if w not in self.known]
        for word, coded in zip(new, self.tokenizer.encode_batch_fast(new, add_special_tokens=False)):
            self.known[word] = array("I", coded.ids).tobytes()
        out = [np.frombuffer(b"".join(map(self.known.__getitem__, w)), np.uint32) for w in words]
        if len(self.known) > KNOWN_WORDS:
            self.known.clear()
        for word in new:
            if len(word) > KNOWN_CHARS:
                self.known.pop(word, None)
        return out


@lru_cache(maxsize=1)
def _coder(tokenizer_file: str, changed: int) -> WordCoder:
    """The coder of a vocabulary as last ``changed``, kept from one task of a worker to its next."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    return WordCoder(Tokenizer.from_file(tokenizer_file))


def token_pieces(docs: DataFrame, tokenizer_file: str, length: int = LENGTH) -> DataFrame:
    """Every document's token ids, cut into pieces of at most ``length``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _coder(tokenizer_file, os.stat(tokenizer_file).st_mtime_ns)
        part, seen = TaskContext.get().partitionId(), np.zeros(length // UNIT + 1, np.int64)
        for whole in batches:
            for lo in range(0, whole.num_rows, 64):
                rows = whole.slice(lo, 64)
                out = []
                texts = [t or "" for t in rows.column("text").to_pylist()]
                for doc, coded in zip(rows.column("doc_id").to_pylist(), coder.ids(texts)):
                    ids = np.append(coded, END_ID).astype("<u4")
                    for start in range(0, len(ids), length):
                        piece = ids[start : start + length]
                        size = -(-len(piece) // UNIT)
                        out.append((doc, start, len(piece), zlib.crc32(piece.tobytes()), len(ids), size, part, int(seen[size])))
                        seen[size] += 1
                names = [f.split()[0] for f in PIECES.split(", ")]
                types = [pa.int32() if f.endswith(" int") else pa.int64() for f in PIECES.split(", ")]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)], names)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, PIECES)


def pack(docs: DataFrame, tokenizer_file: str, length: int = LENGTH) -> DataFrame:
    """One row per piece with the sequence that holds it and its offset there.

    A null or empty text is its end token alone.  Repeated rows are packed as
    often as they occur; an empty table gives no rows; other columns are ignored.
    """
    spark = docs.sparkSession
    pieces = staged(token_pieces(docs, tokenizer_file, length), "token-pieces")
    counts = pieces.groupBy("size", "part").agg(F.count("*").alias("n"))
    before = F.coalesce(F.sum("n").over(Window.partitionBy("size").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ranked = pieces.join(counts.select("size", "part", before.alias("before")), ["size", "part"]).withColumn(
        "rank", F.col("before") + F.col("nth")
    )
    demand = np.zeros(length // UNIT, np.int64)
    for size, n in pieces.groupBy("size").count().collect():
        demand[size - 1] = n
    slots, sequence, filled = [], 0, np.zeros(len(demand), np.int64)
    for uses, pattern in solve_patterns(demand, length // UNIT):
        for i in np.flatnonzero(pattern):
            slots.append((int(i) + 1, int(filled[i]), int(filled[i] + uses * pattern[i]), int(pattern[i]), sequence))
            filled[i] += uses * pattern[i]
        sequence += uses
    table = spark.createDataFrame(slots, "size int, lo long, hi long, per long, first long")
    # At most a few thousand slots: patterns and lengths are both bounded.
    placed = ranked.join(F.broadcast(table), "size").where("rank >= lo and rank < hi")
    placed = placed.withColumn("sequence_id", F.expr("first + (rank - lo) div per"))
    w = Window.partitionBy("sequence_id").orderBy(F.desc("size"), "rank").rowsBetween(Window.unboundedPreceding, -1)
    return placed.select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id",
        F.coalesce(F.sum("length").over(w), F.lit(0)).cast("long").alias("offset"),
    )
