"""Benchmark decontamination by winnowed word fingerprints.

Every 5-word gram is hashed, and of each six neighbouring hashes the smallest
is kept.  Two texts that share ten words in a row share such a minimum at the
same place, so joining the kept hashes finds every shared window; each hit is
then extended word by word.  Only built-in functions touch the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from almoner.llm.staging import staged
from almoner.operators.common import holds_at_most

WINDOW = 10
GRAM = 5
SPAN = WINDOW - GRAM + 1
MAX_BROADCAST = 500_000
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words_of(text: Column) -> Column:
    """Lower-case words of ASCII letters, digits and all characters beyond ASCII; null has none."""
    plain = F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER)
    return F.filter(F.split(plain, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), lambda w: w != "")


def _grams(words: str, size: int) -> Column:
    """Hashes of all runs of ``size`` words; empty when there are fewer words."""
    n = F.size(words) - (size - 1)
    at = lambda i, k: F.get(F.col(words), i + k)
    return F.when(
        n > 0, F.transform(F.sequence(F.lit(0), n - 1), lambda i: F.xxhash64(*[at(i, k) for k in range(size)]))
    ).otherwise(F.array().cast("array<bigint>"))


def _winnowed(docs: DataFrame, grams: str) -> DataFrame:
    """Add ``marks``: the (hash, position) minimum of each ``SPAN`` neighbouring grams, the first of equals."""
    n = F.size(grams) - (SPAN - 1)
    pick = lambda i: F.least(
        *[F.struct(F.get(F.col(grams), i + k).alias("h"), (i + k).cast("int").alias("p")) for k in range(SPAN)]
    )
    minima = F.when(n > 0, F.transform(F.sequence(F.lit(0), n - 1), pick))
    # Positions only grow, so a repeated minimum stands next to its first mention.
    fresh = lambda m, i: (i == 0) | (m["p"] != F.get("minima", i - 1)["p"])
    return docs.withColumn("minima", minima).withColumn("marks", F.filter("minima", fresh)).drop("minima")


def _marks(texts: DataFrame, name: str) -> DataFrame:
    """One row per kept hash ``h`` with its position ``p`` and the words around it.

    The words are cut out before the rows are spread, as every row would
    otherwise carry its whole text.
    """
    lead = SPAN - 1
    missing = lambda p: F.greatest(F.lit(lead) - p, F.lit(0))
    near = lambda p: F.concat(
        F.array_repeat(F.lit(None).cast("string"), missing(p)),
        F.slice("words", F.greatest(p - lead, F.lit(0)) + 1, F.lit(lead + WINDOW) - missing(p)),
    )
    marked = _winnowed(texts.withColumn("grams", _grams("words", GRAM)), "grams")
    placed = F.transform("marks", lambda m: F.struct(m["h"].alias("h"), m["p"].alias("p"), near(m["p"]).alias(name)))
    ids = [c for c in texts.columns if c != "words"]
    return marked.select(*ids, F.explode_outer(placed).alias("m")).select(*ids, "m.*").where("h is not null")


def _hits(docs: DataFrame, items: DataFrame) -> DataFrame:
    """(doc_id, key, item_id, start, length) of every benchmark window found in a document."""
    marks = _marks(docs, "around")
    index = _marks(items.where(F.size("words") >= WINDOW), "around_item").drop("p")
    found = marks.join(F.broadcast(index) if holds_at_most(index, MAX_BROADCAST) else index, "h")
    same = lambda o: F.forall(
        F.sequence(o, o + (WINDOW - 1)), lambda k: F.coalesce(F.get("around", k) == F.get("around_item", k), F.lit(False))
    )
    starts = F.filter(F.sequence(F.lit(0), F.lit(SPAN - 1)), same)
    return found.select("doc_id", "key", "item_id", "p", F.explode_outer(starts).alias("o")).where("o is not null").select(
        "doc_id", "key", "item_id", (F.col("p") + F.col("o") - (SPAN - 1)).alias("start"), F.lit(WINDOW).alias("length")
    )


def _short_hits(docs: DataFrame, items: DataFrame, size: int) -> DataFrame:
    """The same for items of exactly ``size`` words, fewer than a window."""
    index = items.where(F.size("words") == size).select("item_id", F.xxhash64(*[F.get("words", F.lit(k)) for k in range(size)]).alias("h"))
    if holds_at_most(index, MAX_BROADCAST):
        index = F.broadcast(index)
    grams = docs.withColumn("grams", _grams("words", size)).select("doc_id", "key", F.posexplode_outer("grams").alias("start", "h"))
    return grams.join(index, "h").select("doc_id", "key", "item_id", "start", F.lit(size).alias("length"))


def contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per document, how many of its words lie in a benchmark window, and of which items.

    A window is ten consecutive words of an item, or a whole shorter item.
    Null texts and items have no words.  Repeated rows each get their result;
    items sharing an item_id count once.  Other columns are ignored.
    """
    # Written once: each item length reads the words again.
    text = staged(docs.select("doc_id", F.xxhash64("text").alias("key"), words_of(F.col("text")).alias("words")), "document-words")
    items = staged(benchmark.select("item_id", words_of(F.col("text")).alias("words")), "benchmark-words")
    hits = _hits(text, items)
    short = [r[0] for r in items.where(F.size("words").between(1, WINDOW - 1)).select(F.size("words")).distinct().collect()]
    for size in sorted(short):
        hits = hits.unionByName(_short_hits(text, items, size))
    hits = staged(hits.distinct(), "benchmark-hits")
    covered = hits.select(
        "doc_id", "key", F.explode(F.sequence("start", F.col("start") + F.col("length") - 1)).alias("at")
    ).distinct().groupBy("doc_id", "key").agg(F.count("*").alias("n_hit"))
    named = hits.select("doc_id", "key", F.col("item_id").cast("string").alias("item")).distinct().groupBy("doc_id", "key").agg(
        F.sort_array(F.collect_list("item")).alias("items")
    )
    found = covered.withColumnsRenamed({"doc_id": "_d", "key": "_k"}).join(
        named, F.col("_d").eqNullSafe(F.col("doc_id")) & (F.col("_k") == F.col("key"))
    ).select("_d", "_k", "n_hit", "items")
    base = text.select("doc_id", "key", F.size("words").cast("long").alias("n_words"))
    joined = base.join(found, F.col("_d").eqNullSafe(F.col("doc_id")) & (F.col("_k") == F.col("key")), "left")
    items_found = F.coalesce("items", F.array().cast("array<string>"))
    return joined.select(
        "doc_id",
        "n_words",
        F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.size(items_found).cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", items_found), 256).alias("items_sha256"),
        (F.coalesce("n_hit", F.lit(0)) > 0).alias("contaminated"),
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark window; rows without a doc_id stay."""
    bad = contamination(docs, benchmark).where("contaminated").select("doc_id").distinct()
    return docs.join(bad, "doc_id", "left_anti").select(docs.columns)
