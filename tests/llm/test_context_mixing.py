"""Language-model scores: exact word counts, held-out gain, and probabilities that add up."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa

from almoner.llm import context_mixing

HELD_OUT = "doc_id % 4 = 0"


def tokens(text):
    return [*re.findall(rb"[^ \t\n\x0b\x0c\r]+", (text or "").encode().lower()), b"\n"]


def made_texts(n):
    rng = np.random.default_rng(2)
    follows = {w: rng.choice(["red", "green", "blue", "cyan", "grey", "Pink"], 2, replace=False) for w in ["red", "green", "blue", "cyan", "grey", "Pink"]}
    for _ in range(n):
        words = ["red"]
        while len(words) < 80:
            words.append(str(rng.choice(follows[words[-1]])))
        yield " ".join(words)


def test_word_counts_are_exact_and_contexts_help_on_unseen_texts(spark):
    long_word = "w" * 500
    texts = [*made_texts(200), None, "", " \n ", long_word, long_word, "éa unseen", "red " * 30_000]
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(0, texts[0], "y")]
    got = context_mixing.score_documents(spark.createDataFrame(rows, "doc_id long, text string, n_tokens string"), HELD_OUT).collect()
    counts = Counter(w for i, t, _ in rows if i % 4 for w in tokens(t))
    total = sum(counts.values())
    assert sorted(r.doc_id for r in got) == sorted(i for i, _, _ in rows)
    for r in got:
        words = tokens(texts[r.doc_id])
        base = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in words)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words), sum(w in counts for w in words), total)
        assert math.isclose(r.base_score, base, rel_tol=1e-9) and r.score < 0
    unseen = [r for r in got if r.held_out and r.doc_id < 200]
    assert sum(r.score for r in unseen) > 0.8 * sum(r.base_score for r in unseen)


def test_the_probabilities_of_all_codes_add_up_to_one():
    rng = np.random.default_rng(3)
    tables = context_mixing.Tables(
        rng.integers(-400, 400, (2, context_mixing.REGIONS * context_mixing.REGION_SLOTS)).astype(np.int16),
        rng.normal(size=1 << context_mixing.CODE_BITS).astype(np.float32), np.ones(1), {}, rng.normal(size=(16, 3)) / 4,
    )
    words = {}
    for i in range(200_000):
        word = b"w%d" % i
        words.setdefault(context_mixing.xxhash.xxh3_64_intdigest(word) % (1 << context_mixing.CODE_BITS), word)
    assert len(words) == 1 << context_mixing.CODE_BITS
    batch = pa.RecordBatch.from_pydict({"text": [f"same start {w.decode()}" for w in words.values()]})
    total = 0.0
    for b in context_mixing._blocks(iter([batch])):
        third, contexts = b.place == 2, b.contexts()
        upto = context_mixing.Block(b.rows, b.at[third], b.doc[third], b.place[third], b.words, b.hashes)
        upto.contexts = lambda: contexts[:, third]
        weights = np.tile(tables.weights, (b.rows.num_rows, 1, 1))
        total += np.exp(context_mixing.code_log_probability(upto, tables, weights, np.ones_like(weights), False)).sum()
    assert math.isclose(total, 1.0, rel_tol=1e-4)


def test_tables_without_training_texts(spark):
    docs = spark.createDataFrame([(4, "a b"), (8, None)], "doc_id long, text string")
    got = {r.doc_id: (r.n_known, r.train_tokens, r.base_score) for r in context_mixing.score_documents(docs, HELD_OUT).collect()}
    assert got == {4: (0, 0, 0.0), 8: (0, 0, 0.0)}
    assert context_mixing.score_documents(docs.limit(0), HELD_OUT).count() == 0
