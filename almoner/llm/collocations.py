"""Phrases whose words occur together far more often than apart, per language.

All phrases up to a few words are counted with suffix subtrees.  Every position
of the text starts a suffix, cut to the longest phrase.  Suffixes are dealt into
groups by their first words, so that each group fits a memory budget: a word with
too many suffixes is split by its second word, and so on.  Each group's subtree is
built on its own, from the sorted suffixes; a phrase's count is the total of the
leaves below its node.  Only nodes above a split are added up between groups.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from almoner.llm.staging import staged

MIN_COUNT = 100
MAX_WORDS = 5
TOP = 2000
# Suffixes in one group; about 100 bytes each while a subtree is built.
GROUP_SUFFIXES = 500_000
# Hash cells by which word prefixes are counted before they are grouped.
CELLS = 1 << 20
# Finer cells for pairs of neighbouring words, in regions that are counted apart.
PAIR_BITS = 24
REGIONS = 256
BLOCK_BYTES = 2 << 20
FLUSH = 1 << 22
# Distinct suffixes that a task adds up before it sends them.
HELD_SUFFIXES = 1_000_000
BREAK = b"\xff"
_TABLE = bytes.maketrans(
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t.,;:!?\n\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz " + BREAK * 10
)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, np.ndarray, pa.Array]]:
    """(lang, word numbers, distinct words) of blocks of texts; -1 separates pieces."""

    def coded(lang: str, texts: list[bytes]) -> tuple[str, np.ndarray, pa.Array]:
        # The break byte occurs in no UTF-8 text, so no word can pass for it.
        words = (b" \xff ".join([b"", *texts, b""])).translate(_TABLE).replace(BREAK, b" \xff ").split()
        encoded = pa.array(words, pa.binary()).dictionary_encode()
        at, distinct = encoded.indices.to_numpy().astype(np.int64), encoded.dictionary
        return lang, np.where(at == at[0], -1, at), distinct

    for batch in batches:
        held: dict[str, list[bytes]] = {}
        size: dict[str, int] = {}
        for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text")):
            held.setdefault(lang, []).append((text.as_py() or "").encode())
            size[lang] = size.get(lang, 0) + len(held[lang][-1])
            if size[lang] >= BLOCK_BYTES:
                yield coded(lang, held.pop(lang))
                size[lang] = 0
        for lang, texts in held.items():
            yield coded(lang, texts)


def _word_cells(lang: str, words: pa.Array) -> np.ndarray:
    seed = xxhash.xxh3_64_intdigest(lang.encode()) & 0xFFFFFFFF
    return np.fromiter((xxhash.xxh3_64_intdigest(w, seed) % CELLS for w in words.to_pylist()), np.int64, len(words))


def word_counts(texts: DataFrame) -> DataFrame:
    """(lang, word, cell, n): occurrences of every word, and the hash cell it is counted in."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, at, words in _blocks(batches):
            n = np.bincount(at[at >= 0], minlength=len(words))
            used = np.flatnonzero(n)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([lang] * len(used), pa.string()),
                    words.take(pa.array(used)).cast(pa.string()),
                    pa.array(_word_cells(lang, words)[used]),
                    pa.array(n[used]),
                ],
                ["lang", "word", "cell", "n"],
            )

    counted = texts.mapInArrow(run, "lang string, word string, cell long, n long")
    return counted.groupBy("lang", "word", "cell").agg(F.sum("n").alias("n"))


def _mixed(prefix: np.ndarray, word: np.ndarray) -> np.ndarray:
    """Cell of a prefix made longer by one word, of ``PAIR_BITS`` bits."""
    mixed = (prefix.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + word.astype(np.uint64)) * np.uint64(0xD6E8FEB86659FD93)
    return (mixed >> np.uint64(64 - PAIR_BITS)).astype(np.int64)


@dataclass(frozen=True)
class Frequent:
    """Word and pair cells that may hold something frequent; no frequent phrase reaches across others."""

    words: np.ndarray
    pairs: np.ndarray

    def word_cells(self, at: np.ndarray, cells: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions of possibly frequent words as word numbers, -1 elsewhere, and their cells."""
        at = np.where((at >= 0) & self.words[cells[at]], at, -1)
        return at, np.where(at < 0, CELLS, cells[at])


def _suffixes(at: np.ndarray, cells: np.ndarray, frequent: Frequent, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Word numbers of every suffix, -1 past its end, and the cell of each of its prefixes."""
    at, cell = frequent.word_cells(at, cells)
    follows = np.append((at[:-1] >= 0) & (at[1:] >= 0) & frequent.pairs[_mixed(cell[:-1], cell[1:])], False)
    # Single words are counted already, so a suffix has two words or more.
    first = np.flatnonzero(follows)
    at, cell, follows = (np.append(x, np.full(depth, end)) for x, end in ((at, -1), (cell, CELLS), (follows, False)))
    suffix, prefix = np.empty((len(first), depth), np.int64), np.empty((len(first), depth), np.int64)
    suffix[:, 0], prefix[:, 0], goes_on = at[first], cell[first], np.ones(len(first), bool)
    for i in range(1, depth):
        goes_on &= follows[first + i - 1].astype(bool)
        suffix[:, i] = np.where(goes_on, at[first + i], -1)
        prefix[:, i] = _mixed(prefix[:, i - 1], np.where(goes_on, cell[first + i], CELLS)) % CELLS
    return suffix, prefix


def frequent_pairs(texts: DataFrame, words: np.ndarray, min_count: int) -> np.ndarray:
    """Which pair cells are met ``min_count`` times or more, given the possibly frequent ``words``.

    Tasks send every cell that they met once with its count, packed by region; a
    region's counts are added up as they stream in.
    """
    frequent = Frequent(words, np.ones(1, bool))
    shared, size = texts.sparkSession.sparkContext.broadcast(frequent), (1 << PAIR_BITS) // REGIONS

    def packed(held: list[np.ndarray]) -> pa.RecordBatch:
        cells, n = np.unique(np.concatenate(held), return_counts=True)
        cut = np.searchsorted(cells, np.arange(REGIONS + 1) * size)
        low, n = (cells % size).astype(np.uint16), n.astype(np.uint32)
        spans = [(r, cut[r], cut[r + 1]) for r in range(REGIONS) if cut[r] < cut[r + 1]]
        parts = [pa.array([x[lo:hi].tobytes() for _, lo, hi in spans], pa.binary()) for x in (low, n)]
        return pa.RecordBatch.from_arrays([pa.array([r for r, _, _ in spans], pa.int32()), *parts], ["region", "cells", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, total = [], 0
        for lang, at, known in _blocks(batches):
            at, cell = shared.value.word_cells(at, _word_cells(lang, known))
            here = np.flatnonzero(at >= 0)
            held.append(_mixed(cell[here], np.append(cell, CELLS)[here + 1]))
            total += len(here)
            if total >= FLUSH:
                yield packed(held)
                held, total = [], 0
        if total:
            yield packed(held)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[int, np.ndarray] = {}
        for batch in batches:
            for region, low, n in zip(*(c.to_pylist() for c in batch.columns)):
                total = seen.setdefault(region, np.zeros(size, np.int64))
                total[np.frombuffer(low, np.uint16)] += np.frombuffer(n, np.uint32)
        for region, total in seen.items():
            often = np.packbits(total >= min_count).tobytes()
            yield pa.RecordBatch.from_arrays([pa.array([region], pa.int32()), pa.array([often], pa.binary())], ["region", "often"])

    pairs = np.zeros((REGIONS, size), bool)
    counted = texts.mapInArrow(count, "region int, cells binary, n binary")
    for region, often in counted.repartition("region").mapInArrow(add, "region int, often binary").collect():
        pairs[region] = np.unpackbits(np.frombuffer(often, np.uint8))
    return pairs.ravel()


def _grouped(loads: np.ndarray, budget: int, first: int) -> np.ndarray:
    """Group number of each cell, neighbours together up to the budget; -1 where one cell exceeds it."""
    fits = np.where(loads > budget, 0, loads)
    return np.where(loads > budget, -1, first + np.cumsum(fits) // budget)


def _place(prefix: np.ndarray, levels: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Group of each suffix (-1: its prefixes so far are all too large) and the prefix length that decided it."""
    group, level = np.full(len(prefix), -1), np.zeros(len(prefix), np.int64)
    for i, groups in enumerate(levels):
        open_ = group == -1
        group[open_], level[open_] = groups[prefix[open_, i]], i + 1
    return group, level


def prefix_groups(
    texts: DataFrame, words: DataFrame, depth: int, min_count: int, budget: int
) -> tuple[Frequent, list[np.ndarray]]:
    """Where frequent phrases can be, and per prefix length the group of each hash cell.

    Longer prefixes have groups only where shorter ones are too large.  What is
    sent here is one number or bit per cell, whatever the corpus.
    """
    spark = texts.sparkSession

    def loads(counted: DataFrame) -> np.ndarray:
        rows, out = counted.groupBy("cell").agg(F.sum("n").alias("n")).toPandas(), np.zeros(CELLS, np.int64)
        out[rows["cell"].astype(int)] = rows["n"]
        return out

    by_word = loads(words.where(F.col("n") >= min_count))
    frequent = Frequent(by_word > 0, frequent_pairs(texts, by_word > 0, min_count))
    levels = [_grouped(by_word, budget, 0)]
    while len(levels) < depth and (levels[-1] == -1).any():
        shared, i = spark.sparkContext.broadcast((frequent, levels)), len(levels)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros(CELLS, np.int64)
            for lang, at, known in _blocks(batches):
                suffix, prefix = _suffixes(at, _word_cells(lang, known), shared.value[0], i + 1)
                # An ended suffix is a single leaf, so only longer ones fill a group.
                total += np.bincount(prefix[(_place(prefix, shared.value[1])[0] == -1) & (suffix[:, i] >= 0), i], minlength=CELLS)
            used = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["cell", "n"])

        counted = loads(texts.mapInArrow(run, "cell long, n long"))
        levels.append(_grouped(counted, budget, int(max(levels[-1].max(), 0)) + 1))
    # At full length a suffix is a single leaf, however often it occurs.
    levels[-1] = np.where(levels[-1] == -1, int(max(levels[-1].max(), 0)) + 1 + np.arange(CELLS) % 1024, levels[-1])
    return frequent, levels


def _joined(words: pa.Array, suffix: np.ndarray) -> pa.Array:
    columns = [words.take(pa.array(c, mask=c < 0)) for c in suffix.T]
    return pc.binary_join_element_wise(*columns, pa.scalar(b" ", words.type), null_handling="skip")


def _subtree(table: pa.Table, depth: int, min_count: int) -> pa.Table:
    """Counts of the phrases in one group: leaf totals of the subtree over its sorted suffixes.

    A phrase shorter than its suffixes' ``level`` may continue in other groups, so
    it is kept whatever its count.
    """
    table = table.combine_chunks()
    lists = pc.split_pattern(table.column("suffix").combine_chunks().cast(pa.binary()), b" ")
    encoded = lists.flatten().dictionary_encode()
    lengths = pc.list_value_length(lists).to_numpy()
    ids = np.full((len(lengths), depth), -1, np.int64)
    ids[np.arange(depth) < lengths[:, None]] = encoded.indices.to_numpy()
    langs = table.column("lang").combine_chunks().dictionary_encode()
    lang, level, n = langs.indices.to_numpy(), table.column("level").to_numpy(), table.column("n").to_numpy()
    order = np.lexsort([*ids.T[::-1], lang])
    ids, lang, level, n = ids[order], lang[order], level[order], n[order]
    new = np.append(True, lang[1:] != lang[:-1])
    new[1:] |= ids[1:, 0] != ids[:-1, 0]
    out = []
    for i in range(1, depth):
        new[1:] |= ids[1:, i] != ids[:-1, i]
        starts = np.flatnonzero(new)
        totals = np.add.reduceat(n, starts)
        keep = (ids[starts, i] >= 0) & ((totals >= min_count) | (i + 1 < level[starts]))
        at = starts[keep]
        phrase = _joined(encoded.dictionary, ids[at, : i + 1]).cast(pa.string())
        out.append(pa.table([langs.dictionary.take(pa.array(lang[at])), phrase, pa.array(totals[keep])], ["lang", "phrase", "n"]))
    return pa.concat_tables(out)


def phrase_counts(
    texts: DataFrame, words: DataFrame, depth: int = MAX_WORDS, min_count: int = MIN_COUNT, budget: int = GROUP_SUFFIXES
) -> DataFrame:
    """(lang, phrase, n) of every phrase of up to ``depth`` words that occurs ``min_count`` times or more."""
    shared = texts.sparkSession.sparkContext.broadcast(prefix_groups(texts, words, depth, min_count, budget))

    by = ["lang", "group", "level", "suffix"]

    def combined(held: list[pa.Table]) -> pa.Table:
        return pa.concat_tables(held).group_by(by).aggregate([("n", "sum")]).rename_columns([*by, "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent, levels = shared.value
        held: list[pa.Table] = []
        for lang, at, known in _blocks(batches):
            suffix, prefix = _suffixes(at, _word_cells(lang, known), frequent, depth)
            group, level = _place(prefix, levels)
            columns = [pa.array([lang], pa.string()).take(pa.array(np.zeros(len(group), int))), pa.array(group), pa.array(level)]
            rows = pa.table([*columns, _joined(known, suffix).cast(pa.string()), pa.array(np.ones(len(group), int))], [*by, "n"])
            held.append(combined([rows]))
            if sum(map(len, held)) >= HELD_SUFFIXES:
                held = [combined(held)]
                # What hardly repeats is sent on instead of being held.
                if len(held[0]) >= HELD_SUFFIXES // 2:
                    yield from held.pop().to_batches(1 << 16)
        if held:
            yield from combined(held).to_batches(1 << 16)

    suffixes = texts.mapInArrow(run, "lang string, `group` long, level long, suffix string, n long")
    counted = suffixes.groupBy("group").applyInArrow(lambda t: _subtree(t, depth, min_count), "lang string, phrase string, n long")
    longer = counted.groupBy("lang", "phrase").agg(F.sum("n").alias("n"))
    return longer.unionByName(words.select("lang", F.col("word").alias("phrase"), "n")).where(F.col("n") >= min_count)


def scored_phrases(counts: DataFrame, totals: DataFrame, percent: int = 100) -> DataFrame:
    """Phrases of two words or more with their weakest cut, without those that a longer phrase explains.

    A cut into parts with counts l and r scores floor(1000 * a * n / (l * r)), in
    exact decimal arithmetic.  A phrase goes when a longer one around it occurs at
    least ``percent`` percent as often; it is then enough to look one word further,
    as every phrase in between is no rarer than the longer one.
    """
    phrases = counts.withColumn("w", F.split("phrase", " "))
    size = F.size("w")
    longer = phrases.where(size > 2).select(
        "lang", F.explode(F.array(F.slice("w", F.lit(1), size - 1), F.slice("w", F.lit(2), size - 1))).alias("w"), F.col("n").alias("longer")
    )
    around = longer.groupBy("lang", F.array_join("w", " ").alias("phrase")).agg(F.max("longer").alias("longer"))
    kept = phrases.where(size > 1).join(around, ["lang", "phrase"], "left").where(
        F.col("longer").isNull() | (100 * F.col("longer") < percent * F.col("n"))
    )
    cuts = kept.select("lang", "phrase", F.col("n").alias("a"), "w", F.explode(F.sequence(F.lit(1), size - 1)).alias("k")).select(
        "lang", "phrase", "a", "k",
        F.array_join(F.slice("w", F.lit(1), F.col("k")), " ").alias("left"),
        F.array_join(F.slice("w", F.col("k") + 1, size - F.col("k")), " ").alias("right"),
    )
    left = counts.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l"))
    right = counts.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r"))
    whole = {c: F.col(c).cast("decimal(38,0)") for c in ("a", "n", "l", "r")}
    score = F.expr("(1000 * _a * _n) div (_l * _r)")
    scored = cuts.join(left, ["lang", "left"]).join(right, ["lang", "right"]).join(totals, "lang")
    scored = scored.withColumns({f"_{c}": v for c, v in whole.items()}).withColumn("score", score)
    best = scored.groupBy("lang", "phrase").agg(F.min(F.struct("score", "k", "a", "l", "r", "n")).alias("b"))
    return best.select("lang", "phrase", "b.a", "b.l", "b.r", "b.n", "b.score")


def collocations(
    docs: DataFrame, top: int = TOP, min_count: int = MIN_COUNT, depth: int = MAX_WORDS, budget: int = GROUP_SUFFIXES
) -> DataFrame:
    """Each language's ``top`` phrases of 2 to ``depth`` words by score.

    Letters A to Z count as lower case; a phrase never reaches across punctuation
    or a line end.  A null text is empty, a null language is ``und``, repeated rows
    count as often as they occur, and other columns are ignored.  An empty table
    gives no rows.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    words = staged(word_counts(texts), "word-counts")
    totals = words.groupBy("lang").agg(F.sum("n").alias("n"))
    counts = staged(phrase_counts(texts, words, depth, min_count, budget), "phrase-counts")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = scored_phrases(counts, totals).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score")
