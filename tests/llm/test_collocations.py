"""Phrase mining against a plain count of every phrase."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from almoner.llm.collocations import collocations


def plain_collocations(rows, top, min_count, depth=5):
    found, words, out = defaultdict(Counter), Counter(), []
    for lang, text in rows:
        lang = "und" if lang is None else lang
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", text):
            w = re.findall("[^ \t]+", piece)
            words[lang] += len(w)
            found[lang].update(tuple(w[i : i + k]) for i in range(len(w)) for k in range(1, depth + 1) if i + k <= len(w))
    for lang, counts in found.items():
        often = {p: a for p, a in counts.items() if a >= min_count}
        inside = {p[i:j] for p, a in often.items() for i in range(len(p)) for j in range(i + 1, len(p) + 1)
                  if j - i < len(p) and a >= often[p[i:j]]}
        scored = []
        for p in often:
            if len(p) > 1 and p not in inside:
                score, k = min((1000 * often[p] * words[lang] // (often[p[:k]] * often[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -often[p], " ".join(p).encode(), often[p[:k]], often[p[k:]]))
        for i, (s, a, p, l, r) in enumerate(sorted(scored)[:top]):
            out.append((lang, i + 1, p.decode(), -a, l, r, words[lang], -s))
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(8)
    words = ["the", "of", "New", "YORK", "ünder", "cat", "sat", "a\xa0b", "x."]
    texts = [" ".join(rng.choice(words, rng.integers(1, 40), p=[0.4, 0.2, 0.1, 0.1, 0.05, 0.05, 0.04, 0.03, 0.03])) for _ in range(120)]
    made = [("en" if i % 3 else None, t) for i, t in enumerate(texts)]
    return made + made[:5] + [("en", None), ("en", ""), ("en", " \t\n.,"), ("fr", "new york\tnew  york, New York" * 2000), ("fr", "one")]


@pytest.mark.parametrize("budget", [1_000_000, 50, 3])
def test_equal_to_a_plain_count_whatever_the_groups(spark, rows, budget):
    docs = spark.createDataFrame([(*r, 1, 2) for r in rows], "lang string, text string, n long, phrase long")
    got = sorted(tuple(r) for r in collocations(docs, top=40, min_count=4, budget=budget).collect())
    assert got == plain_collocations(rows, 40, 4)


def test_an_empty_table_gives_no_rows(spark):
    assert collocations(spark.createDataFrame([], "lang string, text string")).collect() == []
