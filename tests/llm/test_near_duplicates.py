"""Near-duplicate groups against a comparison of all pairs, on texts made up here."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa

from almoner.llm import jaccard_join, shingles


def word_shingles(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    k = min(5, len(words))
    return {tuple(words[i : i + k]) for i in range(len(words) - k + 1)} if words else set()


def edited_copies(rng):
    """Groups of texts with few to many changed, added or lost words, and passages that many share."""
    vocabulary = [f"w{i}" for i in range(3000)]
    passage = list(rng.choice(vocabulary, 40))
    texts = [None, "", " \t ", "One two", "one  TWO", "x" * (shingles.BLOCK + 9) + " a b c d e f"]
    for group in range(12):
        base = list(rng.choice(vocabulary, rng.integers(20, 160)))
        for _ in range(12):
            words = list(base)
            for at in rng.integers(0, len(words), rng.integers(0, 1 + len(words) // 14)):
                words[at] = rng.choice(vocabulary)
            texts.append(" ".join(words[rng.integers(0, 4) :] + (passage if group % 3 == 0 else [])))
    return texts + texts[6:30]


def test_components_equal_those_of_all_pairs(spark):
    texts = edited_copies(np.random.default_rng(11))
    sets = [word_shingles(t) for t in texts]
    top = list(range(len(texts)))
    for i, x in enumerate(sets):
        for j in range(i):
            both = len(x & sets[j])
            if x and 100 * both >= 75 * (len(x) + len(sets[j]) - both) and top[i] != top[j]:
                low, high = sorted((top[i], top[j]))
                top = [low if t == high else t for t in top]
    rows = [(i, t, "made up") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, region string").repartition(5)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.jaccard_components(docs).collect()}
    assert got == {i: (len(s), top[i]) for i, s in enumerate(sets)}


def test_shingles_of_slices_and_long_words():
    texts = ["a b c d e f", "A b\tc\nd E f", None, "", "ab ba ab", "x" * (shingles.BLOCK + 5) + " y"]
    whole = shingles.shingle_sets(pa.array(texts), 5)
    assert [len(s) for s in whole] == [2, 2, 0, 0, 1, 1]
    assert (whole[0] == whole[1]).all()
    part = shingles.shingle_sets(pa.array(texts).slice(1, 4), 5)
    assert all((a == b).all() for a, b in zip(part, whole[1:5]))
