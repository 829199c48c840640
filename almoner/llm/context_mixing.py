"""Language-model score of documents by logistic mixing of hashed-context bit predictors.

A word is coded as the bits of its hash code and then chosen among the words that
share the code, by their counts.  Each bit is predicted from the code bits before
it in three contexts: none, the previous word, and the previous two.  The
predictions are added as log odds with weights that a gate selects by how often
the contexts were seen.  The weights start from a fit over the corpus and go on
adapting inside each document, always from text already scored, so the
probabilities are those of a decoder that reads along.

Contexts are counted over the whole corpus, then hashed into tables of fixed size
that every task can hold.  Word counts of any number stay in Spark.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from almoner.llm.staging import staged

CODE_BITS = 12
REGIONS = 1024
REGION_SLOTS = 4096
ORDERS = 2
GATES = 16
# Tokens of a document that are scored between two updates of its weights.
ROUND = 64
# One training document in so many fits the first weights instead of the context counts.
WEIGHT_SHARE = 16
# Words at least this often (as a share of all tokens) are sent to every task: at most as many.
FREQUENT = 200_000
BLOCK_BYTES = 4 << 20
FLUSH = 1 << 23
# How firmly the first weights hold against a document's own evidence.
FIRMNESS = 200.0
END = b"\n"


@dataclass(frozen=True)
class Tables:
    """What scoring needs of the corpus, all of fixed or bounded size."""

    # Log odds (16ths) times 4 plus a class of how often it was seen, per order and slot.
    contexts: np.ndarray
    # Log odds of each code bit without context, by code prefix.
    plain: np.ndarray
    # Tokens plus distinct words plus one, per code.
    code_totals: np.ndarray
    frequent: dict[bytes, int]
    weights: np.ndarray


def word_key(word: bytes) -> bytes:
    """The word, or a digest in place of a long one; no word can start with the marking byte."""
    return word if len(word) <= 32 else b"\xff" + xxhash.xxh3_128_digest(word)


@dataclass
class Block:
    """Consecutive rows of a batch with their tokens, each document closed by an end token."""

    rows: pa.RecordBatch
    at: np.ndarray
    doc: np.ndarray
    place: np.ndarray
    words: list[bytes]
    hashes: np.ndarray

    @property
    def codes(self) -> np.ndarray:
        return (self.hashes[self.at] & np.uint64((1 << CODE_BITS) - 1)).astype(np.int32)

    def contexts(self) -> np.ndarray:
        """Hash of the previous word and of the previous two, per token; 30 bits each."""
        h = self.hashes[self.at]
        end = np.uint64(xxhash.xxh3_64_intdigest(END))
        one = np.where(self.place < 1, end, np.roll(h, 1))
        two = np.where(self.place < 2, end, np.roll(h, 2))
        pair = (two * np.uint64(0x9E3779B97F4A7C15) + one) * np.uint64(0xD6E8FEB86659FD93)
        return np.stack([one >> np.uint64(34), pair >> np.uint64(34)]).astype(np.uint32)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Block]:
    def block(rows: pa.RecordBatch, texts: list[list[bytes]]) -> Block:
        lengths = np.array([len(t) for t in texts])
        encoded = pa.array([w for t in texts for w in t], pa.binary()).dictionary_encode()
        words = encoded.dictionary.to_pylist()
        return Block(
            rows,
            encoded.indices.to_numpy(),
            np.repeat(np.arange(len(texts)), lengths),
            np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths),
            words,
            np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)),
        )

    for batch in batches:
        texts, first, size = [], 0, 0
        for i, text in enumerate(batch.column("text")):
            raw = (text.as_py() or "").encode().lower()
            texts.append([*raw.split(), END])
            size += len(raw)
            if size >= BLOCK_BYTES or i + 1 == batch.num_rows:
                yield block(batch.slice(first, i + 1 - first), texts)
                texts, first, size = [], i + 1, 0


def word_counts(texts: DataFrame) -> DataFrame:
    """(word, code, n) over all texts, end tokens included."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in _blocks(batches):
            n = np.bincount(b.at, minlength=len(b.words))
            code = (b.hashes & np.uint64((1 << CODE_BITS) - 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays([pa.array(map(word_key, b.words), pa.binary()), pa.array(code), pa.array(n)], ["word", "code", "n"])

    return texts.mapInArrow(run, "word binary, code int, n long").groupBy("word", "code").agg(F.sum("n").alias("n"))


def _nodes(code: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per code and bit: the prefix before the bit, marked by a leading one, and the bit."""
    depth = np.arange(CODE_BITS, dtype=np.int32)
    nodes = (1 << depth) | (code[:, None] >> (CODE_BITS - depth))
    return nodes, (code[:, None] >> (CODE_BITS - 1 - depth)) & 1


def _slots(context: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    """Slot inside the context's region for each code prefix."""
    mixed = (context[:, None] ^ (nodes.astype(np.uint32) * np.uint32(0x9E3779B1))) * np.uint32(0x85EBCA6B)
    return ((mixed ^ (mixed >> np.uint32(15))) * np.uint32(0xC2B2AE35)) >> np.uint32(20)


def context_tables(texts: DataFrame) -> np.ndarray:
    """Log odds and confidence of every slot, from all (context, code) pairs of the corpus.

    Tasks send each distinct pair once with its count, packed by region; a region's
    counts are added up as they stream in, so its task holds only the region's slots.
    """

    def packed(keys: list[np.ndarray], order: int) -> pa.RecordBatch:
        pairs, n = np.unique(np.concatenate(keys), return_counts=True)
        # region (10 bits), rest of the context (20 bits), code (12 bits)
        cut = np.searchsorted(pairs >> np.uint64(32), np.arange(REGIONS + 1))
        low, n = pairs.astype(np.uint32), n.astype(np.uint32)
        spans = [(r, cut[r], cut[r + 1]) for r in range(REGIONS) if cut[r] < cut[r + 1]]
        return pa.RecordBatch.from_arrays(
            [
                pa.array([order * REGIONS + r for r, _, _ in spans], pa.int32()),
                pa.array([low[lo:hi].tobytes() for _, lo, hi in spans], pa.binary()),
                pa.array([n[lo:hi].tobytes() for _, lo, hi in spans], pa.binary()),
            ],
            ["region", "pairs", "n"],
        )

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[list[np.ndarray]] = [[] for _ in range(ORDERS)]
        size = 0
        for b in _blocks(batches):
            code = b.codes.astype(np.uint64)
            for keys, context in zip(held, b.contexts()):
                keys.append((context.astype(np.uint64) << np.uint64(CODE_BITS)) | code)
            size += len(code)
            if size >= FLUSH:
                yield from (packed(keys, i) for i, keys in enumerate(held))
                held, size = [[] for _ in range(ORDERS)], 0
        if size:
            yield from (packed(keys, i) for i, keys in enumerate(held))

    def tables(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[int, np.ndarray] = {}
        for batch in batches:
            for region, low, n in zip(*(c.to_pylist() for c in batch.columns)):
                low, n = np.frombuffer(low, np.uint32), np.frombuffer(n, np.uint32)
                nodes, bits = _nodes((low & np.uint32((1 << CODE_BITS) - 1)).astype(np.int32))
                slots = _slots(low >> np.uint32(CODE_BITS), nodes).astype(np.int64) * 2 + bits
                added = np.bincount(slots.ravel(), np.repeat(n, CODE_BITS), 2 * REGION_SLOTS)
                seen[region] = seen.get(region, 0) + added
        for region, counts in seen.items():
            zeros, ones = counts[::2], counts[1::2]
            odds = np.clip(np.rint(16 * np.log((ones + 0.4) / (zeros + 0.4))), -255, 255)
            sure = np.digitize(zeros + ones, [1, 3, 16])
            yield pa.RecordBatch.from_arrays(
                [pa.array([region], pa.int32()), pa.array([(odds * 4 + sure).astype(np.int16).tobytes()], pa.binary())], ["region", "slots"]
            )

    counted = texts.mapInArrow(pairs, "region int, pairs binary, n binary")
    out = np.zeros((ORDERS * REGIONS, REGION_SLOTS), np.int16)
    for region, slots in counted.repartition("region").mapInArrow(tables, "region int, slots binary").collect():
        out[region] = np.frombuffer(slots, np.int16)
    return out.reshape(ORDERS, -1)


def code_log_probability(b: Block, t: Tables, weights: np.ndarray, firmness: np.ndarray, shared: bool) -> np.ndarray:
    """Natural log probability of each document's codes; ``weights`` adapt in place.

    ``weights`` and ``firmness`` are (documents, gates, inputs), or have one entry
    for all documents when ``shared``.
    """
    codes, contexts = b.codes, b.contexts()
    total = np.zeros(b.rows.num_rows)
    rounds = b.place // ROUND
    order = np.argsort(rounds, kind="stable")
    ends = np.cumsum(np.bincount(rounds))
    flat, held = weights.reshape(-1, ORDERS + 1), firmness.reshape(-1, ORDERS + 1)
    one = np.float32(1)
    for lo, hi in zip(np.append(0, ends), ends):
        now = order[lo:hi]
        nodes, bits = _nodes(codes[now])
        inputs, gate = [t.plain.take(nodes)], np.zeros(nodes.shape, np.int64)
        for table, context in zip(t.contexts, contexts):
            c = context[now]
            region = (c >> np.uint32(20)).astype(np.int64) * REGION_SLOTS
            value = table.take(region[:, None] + _slots(c & np.uint32((1 << 20) - 1), nodes))
            inputs.append((value >> 2).astype(np.float32) / 16)
            gate = gate * 4 + (value & 3)
        doc = b.doc[now]
        if not shared:
            gate += doc[:, None] * GATES
        now_weights = flat.astype(np.float32)
        odds = sum(now_weights[:, i].take(gate) * x for i, x in enumerate(inputs))
        p = one / (one + np.exp(-np.clip(odds, -15, 15)))
        total += np.bincount(doc, np.log(np.where(bits, p, one - p)).sum(1, dtype=float), len(total))
        miss, spread, where = bits.astype(np.float32) - p, p * (one - p), gate.ravel()
        for i, x in enumerate(inputs):
            held[:, i] += np.bincount(where, (x * x * spread).ravel(), len(held))
            flat[:, i] += 0.5 * np.bincount(where, (x * miss).ravel(), len(flat)) / held[:, i]
    return total


def fit_weights(texts: DataFrame, tables: Tables) -> np.ndarray:
    """First mixing weights: each task adapts them along its texts, and the results are averaged by evidence."""
    shared = texts.sparkSession.sparkContext.broadcast(tables)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = shared.value.weights[None].copy()
        firmness = np.ones_like(weights)
        for b in _blocks(batches):
            code_log_probability(b, shared.value, weights, firmness, shared=True)
        at = pa.array(range(weights.size), pa.int32())
        yield pa.RecordBatch.from_arrays([at, pa.array((weights * firmness).ravel()), pa.array(firmness.ravel())], ["at", "w", "f"])

    fitted = texts.mapInArrow(run, "at int, w double, f double").groupBy("at").agg((F.sum("w") / F.sum("f")).alias("w"))
    out = tables.weights.copy()
    for at, w in fitted.collect():
        out.flat[at] = w
    return out


def learn(texts: DataFrame, counts: DataFrame) -> Tables:
    """Tables from the training ``texts`` and their word ``counts``."""
    codes = np.zeros((2, 1 << CODE_BITS))
    for code, n, distinct in counts.groupBy("code").agg(F.sum("n"), F.count("*")).collect():
        codes[:, code] = n, distinct
    nodes = np.zeros(2 << CODE_BITS)
    nodes[1 << CODE_BITS :] = codes[0]
    for i in range((1 << CODE_BITS) - 1, 0, -1):
        nodes[i] = nodes[2 * i] + nodes[2 * i + 1]
    plain = np.zeros(1 << CODE_BITS, np.float32)
    plain[1:] = np.log((nodes[3::2] + 0.4) / (nodes[2::2] + 0.4))
    frequent = counts.where(F.col("n") * FREQUENT >= F.lit(int(codes[0].sum()))).select("word", "n").collect()
    held_back = F.pmod(F.xxhash64("text"), F.lit(WEIGHT_SHARE)) == 0
    start = np.tile(np.array([0.6] + [0.3] * ORDERS), (GATES, 1))
    tables = Tables(
        context_tables(texts.where(~held_back)), plain, codes.sum(0) + 1, {bytes(w): n for w, n in frequent}, start
    )
    return Tables(tables.contexts, plain, tables.code_totals, tables.frequent, fit_weights(texts.where(held_back), tables))


def _scored(docs: DataFrame, tables: Tables) -> DataFrame:
    """Per row what its task can tell alone, and its infrequent words, still to be looked up."""
    shared = docs.sparkSession.sparkContext.broadcast(tables)
    rare_type = pa.list_(pa.struct([("word", pa.binary()), ("times", pa.int64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        t = shared.value
        for b in _blocks(batches):
            rows = b.rows.num_rows
            weights = np.tile(t.weights, (rows, 1, 1))
            score = code_log_probability(b, t, weights, np.full_like(weights, FIRMNESS), shared=False) / np.log(10)
            score -= np.bincount(b.doc, np.log10(t.code_totals)[b.codes], rows)
            keys = [word_key(w) for w in b.words]
            known = np.array([t.frequent.get(k, 0) for k in keys])[b.at]
            pairs, times = np.unique((b.doc * len(keys) + b.at)[known == 0], return_counts=True)
            cut = np.searchsorted(pairs, np.arange(rows + 1) * len(keys))
            found = pa.StructArray.from_arrays([pa.array([keys[i] for i in pairs % len(keys)], pa.binary()), pa.array(times)], ["word", "times"])
            yield pa.RecordBatch.from_arrays(
                [
                    b.rows.column("doc_id"),
                    b.rows.column("held_out"),
                    b.rows.column("n_bytes"),
                    pa.array(np.bincount(b.doc, minlength=rows)),
                    pa.array(np.bincount(b.doc, known > 0, rows).astype(np.int64)),
                    pa.array(np.bincount(b.doc, np.log10(known + 1.0), rows)),
                    pa.array(score),
                    pa.ListArray.from_arrays(pa.array(cut, pa.int32()), found).cast(rare_type),
                ],
                ["doc_id", "held_out", "n_bytes", "n_tokens", "known", "weight", "mixed", "rare"],
            )

    schema = (
        "doc_id long, held_out boolean, n_bytes long, n_tokens long, known long, weight double, mixed double, "
        "rare array<struct<word: binary, times: long>>"
    )
    return docs.mapInArrow(run, schema).withColumn("row", F.monotonically_increasing_id())


def score_documents(docs: DataFrame, held_out: str) -> DataFrame:
    """Log10 probability of every text, by a model that never saw those that the SQL condition ``held_out`` picks.

    Letters A to Z count as lower case; a text is its words and an end token, so a
    null or empty text is the end token alone.  ``base_score`` is that of single
    words by their counts plus one; ``score`` that of the mixed contexts, over the
    same words and one unknown word per code.  ``bits_per_byte`` divides the latter by the text's
    length.  Repeated rows are scored as often as they occur; an empty table gives
    no rows; other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text", F.coalesce(F.expr(held_out), F.lit(False)).alias("held_out"))
    docs = docs.withColumn("n_bytes", F.octet_length("text").cast("long"))
    training = docs.where(~F.col("held_out")).select("text")
    counts = staged(word_counts(training), "word-counts")
    tables = learn(training, counts)
    scored = staged(_scored(docs, tables), "scored-documents")
    # Frequent words are settled already, so no word left is in more than a small share of the rows.
    rare = scored.select("row", F.explode("rare").alias("r")).select("row", "r.word", "r.times")
    found = rare.join(counts.select("word", "n"), "word").groupBy("row").agg(
        F.sum("times").alias("more"), F.sum(F.col("times") * F.log10(F.col("n") + 1)).alias("extra")
    )
    size = counts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("train_tokens"), F.count("*").alias("distinct"))
    out = scored.drop("rare").join(found, "row", "left").crossJoin(F.broadcast(size))
    weight = F.col("weight") + F.coalesce("extra", F.lit(0.0))
    return out.select(
        "doc_id", "held_out", "n_tokens",
        (F.col("known") + F.coalesce("more", F.lit(0))).alias("n_known"),
        "train_tokens",
        (weight - F.col("n_tokens") * F.log10(F.col("train_tokens") + F.col("distinct") + 1)).alias("base_score"),
        (F.col("mixed") + weight).alias("score"),
        F.try_divide(-(F.col("mixed") + weight), F.col("n_bytes") * F.log10(F.lit(2.0))).alias("bits_per_byte"),
    )
