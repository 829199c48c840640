"""Removal of lines that repeat an earlier line, exactly or up to a few edits.

A line within ``EDITS`` edits of another shares at least one of its
``EDITS + 1`` segments with it unchanged, at nearly the same place.  Segments
are indexed by line length; each line probes the lengths it could match, and
what meets is verified with a banded edit distance.

Short lines differ by a few edits without being variants of each other, so they
count as repeated only when equal.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from almoner.llm.staging import staged

EDITS = 2
MIN_CHARS = 40


def _segment(length: Column, i: int, edits: int) -> tuple[Column, Column]:
    """0-based start and size of segment ``i`` of a line of ``length`` characters."""
    start = F.floor(length * i / (edits + 1)).cast("int")
    return start, (F.floor(length * (i + 1) / (edits + 1)).cast("int") - start)


def _keys(lines: DataFrame, edits: int, probing: bool) -> DataFrame:
    """(id, key): index keys of each line's own segments, or every key that it probes."""
    n = F.length("line")
    keys = []
    for shorter in range(edits + 1 if probing else 1):
        length = n - shorter
        for i in range(edits + 1):
            start, size = _segment(length, i, edits)
            # An edit before segment i moves it by one place; after i edits, or
            # with too few edits left for the rest, the segment cannot match.
            shifts = range(-i, edits + 1) if probing else [0]
            for shift in shifts:
                if probing and (abs(shift) > i or abs(shift - shorter) > edits - i):
                    continue
                piece = F.substring("line", start + shift + 1, size)
                keys.append(F.xxhash64(length, F.lit(i), piece))
    return lines.select("id", F.explode(F.array_distinct(F.array(*keys))).alias("key"))


def similar_lines(lines: DataFrame, edits: int = EDITS) -> DataFrame:
    """Pairs (a, b) of ids of different ``lines`` (id, line) within ``edits`` edits."""
    index = _keys(lines, edits, probing=False).withColumnRenamed("id", "a")
    probe = _keys(lines, edits, probing=True).withColumnRenamed("id", "b")
    pairs = staged(index.join(probe, "key").where("a != b").select("a", "b").distinct(), "line-pairs")
    left = lines.select(F.col("id").alias("a"), F.col("line").alias("x"))
    right = lines.select(F.col("id").alias("b"), F.col("line").alias("y"))
    return pairs.join(left, "a").join(right, "b").where(F.levenshtein("x", "y", edits) >= 0).select("a", "b")


def repeated_lines(docs: DataFrame, edits: int = EDITS, min_chars: int = MIN_CHARS) -> DataFrame:
    """(doc_id, at) of every line that repeats an earlier one; earlier is by doc_id, then place.

    Equal lines of any length count, and from ``min_chars`` characters on also
    those within ``edits`` edits.  Blank lines hold nothing that could repeat, and
    white space around a line, such as the first half of a CRLF, is no part of it.
    """
    lines = docs.where("doc_id is not null").select("doc_id", F.posexplode(F.split("text", "\n")).alias("at", "line"))
    lines = lines.select("doc_id", "at", F.trim("line", F.lit(" \t\r\x0b\x0c")).alias("line")).where("line != ''")
    place = F.struct("doc_id", "at")
    # Occurrences meet their line again by digest, so its text moves only once.
    digest = F.unhex(F.md5("line"))
    firsts = staged(
        lines.groupBy("line").agg(F.min(place).alias("first"), F.max(place).alias("last"))
        .withColumns({"id": F.monotonically_increasing_id(), "digest": digest}),
        "distinct-lines",
    )
    long = firsts.where(F.length("line") >= min_chars)
    order = long.select("id", "first")
    pairs = staged(similar_lines(long.select("id", "line"), edits), "similar-lines")
    both = pairs.union(pairs.select("b", "a"))
    later = (
        both.join(order.select(F.col("id").alias("a"), F.col("first").alias("fa")), "a")
        .join(order.select(F.col("id").alias("b"), F.col("first").alias("fb")), "b")
        .where("fa > fb").select(F.col("a").alias("id")).distinct().withColumn("whole", F.lit(True))
    )
    marked = firsts.join(later, "id", "left").where("whole or first != last").select("digest", "first", "whole")
    return (
        lines.select("doc_id", "at", digest.alias("digest")).join(marked, "digest")
        .where(F.coalesce("whole", F.lit(False)) | (place != F.col("first")))
        .select("doc_id", "at").distinct()
    )


def drop_repeated_lines(docs: DataFrame, edits: int = EDITS, min_chars: int = MIN_CHARS) -> DataFrame:
    """``docs`` with ``text`` freed of repeated lines, and ``n_lines`` and ``n_removed``.

    Lines under ``min_chars`` characters go only when equal to an earlier one.
    Blank lines stay, as do all lines of rows without a doc_id.  Rows that
    repeat a doc_id count as one document.  A null text stays null with 0
    lines; columns named like the new ones are replaced.
    """
    # One short list of line numbers per document, so no longer than its text.
    gone = repeated_lines(docs, edits, min_chars).groupBy("doc_id").agg(F.collect_set("at").alias("_gone"))
    lines = F.split("text", "\n")
    kept = F.filter(lines, lambda _, i: ~F.array_contains("_gone", i))
    joined = docs.drop("n_lines", "n_removed").join(gone, "doc_id", "left")
    out = joined.withColumns(
        {
            "n_lines": F.when(F.col("text").isNull(), 0).otherwise(F.size(lines)).cast("long"),
            "n_removed": F.when(F.col("_gone").isNull() | F.col("text").isNull(), 0).otherwise(F.size(lines) - F.size(kept)).cast("long"),
            "text": F.when(F.col("_gone").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n")),
        }
    )
    return out.select(*[c for c in docs.columns if c not in ("n_lines", "n_removed")], "n_lines", "n_removed")
