"""Licence notices in documents, found by a trained paragraph classifier.

A logistic regression over word n-grams gives every paragraph a licence family
or none.  It learns from notices built here and from paragraphs of the corpus
itself, and its probabilities are calibrated on rows kept out of the fit.

A notice may be a small part of its paragraph, so only a stretch of it is
judged: words that name a family, or that stand in a row in the texts of one
family alone.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from almoner.llm.license_texts import TAGS, TEXTS, TITLES

PLAIN_PARAGRAPHS = 3000
CONFIRM = 0.5
# So many words in a row tell a licence text from prose, even in a line of a wrapped text.
IN_A_ROW = 6
NONE = "none"
SCHEMA = "doc_id long, n_paragraphs long, licences array<struct<paragraph: long, family: string, score: double, overlap: double>>"

# How notices begin, and the names of each family as they are commonly written.
OPENINGS = [
    "Licensed under", "Released under", "Distributed under", "Available under the terms of",
    "This work is licensed under", "This program is free software released under", "See the file for the text of", "",
]
NAMES = {
    "AGPL": ["GNU Affero General Public License, version 3", "AGPL-3.0"],
    "Apache": ["Apache License, Version 2.0", "Apache-2.0 license"],
    "BSD": ["BSD 3-Clause License", "BSD 2-Clause License", "BSD license"],
    "CC-BY": ["Creative Commons Attribution 4.0 International License", "CC BY 4.0"],
    "CC-BY-NC": ["Creative Commons Attribution-NonCommercial 4.0 International License", "CC BY-NC 4.0"],
    "CC-BY-SA": ["Creative Commons Attribution-ShareAlike 4.0 International License", "CC BY-SA 4.0"],
    "CC0": ["CC0 1.0 Universal Public Domain Dedication", "CC0 1.0"],
    "GPL": ["GNU General Public License, version 3", "GNU General Public License, version 2", "GPL-3.0", "GPLv2"],
    "ISC": ["ISC License"],
    "LGPL": ["GNU Lesser General Public License, version 3", "LGPL-3.0"],
    "MIT": ["MIT License", "MIT license terms"],
    "MPL": ["Mozilla Public License, version 2.0", "MPL-2.0"],
}


def words_of(text: str) -> list[str]:
    return re.findall(r"\w+", text.lower().replace("licence", "license"))


def grams(words: list[str]) -> set[str]:
    """The distinct words and word pairs of a stretch of text."""
    return {*words, *map(" ".join, zip(words, words[1:]))}


def rows_of(words: list[str]) -> Iterator[tuple[str, ...]]:
    """All runs of ``IN_A_ROW`` words."""
    return zip(*(words[i:] for i in range(IN_A_ROW)))


class Classifier:
    """Multinomial logistic regression on the n-grams that occur in licence notices."""

    def __init__(self, plain: list[str]):
        self.families = [NONE, *NAMES]
        texts = [(f, words_of(t)) for f, parts in TEXTS.items() for t in parts]
        self._learn_marks(texts)
        notices = [(f, words_of(f"{o} {the}{n}.")) for f, names in NAMES.items() for n in names for o in OPENINGS for the in ("", "the ")]
        notices += [(f, list(t)) for t, f in self.names.items()] + texts
        # Wrapped texts show a line at a time; lines that several families share teach nothing.
        lines = [(f, w[i : i + 2 * IN_A_ROW]) for f, w in texts for i in range(0, len(w), IN_A_ROW)]
        notices += [(f, w) for f, w in lines if f in self.stretches(w)]
        found = [(f, grams(w)) for f, w in notices]
        self.held = {f: set().union(*(g for k, g in found if k == f)) for f in NAMES}
        self.cells = {g: i for i, g in enumerate(sorted(set().union(*self.held.values())))}
        rows = found + [(NONE, grams(w)) for w in map(words_of, plain) if w and not self.stretches(w)]
        x = np.stack([self.vector(g) for _, g in rows])
        y = np.array([self.families.index(f) for f, _ in rows])
        fitted = np.arange(len(rows)) % 5 != 0
        self.weights, self.scale = self._fit(x[fitted], y[fitted]), 1.0
        self.scale = min(np.geomspace(0.25, 4, 17), key=lambda s: self._loss(x[~fitted] @ self.weights * s, y[~fitted]))

    def _learn_marks(self, texts: list[tuple[str, list[str]]]) -> None:
        """Set ``names``, the word sequences that name a family, and ``rows``, those only its texts hold."""
        leads = ["SPDX-License-Identifier:", *(f"{v} under {the}" for v in ("licensed", "released", "distributed", "available") for the in ("", "the ", "the terms of ", "the terms of the "))]
        self.names = {tuple(words_of(t)): f for f, titles in TITLES.items() for t in titles}
        self.names |= {tuple(words_of(f"{lead} {t}")): f for f, tags in TAGS.items() for t in tags for lead in leads}
        self.sizes = {first: sorted({len(n) for n in self.names if n[0] == first}, reverse=True) for first in {n[0] for n in self.names}}
        owners: dict[tuple[str, ...], set[str]] = {}
        for family, words in texts:
            for row in rows_of(words):
                owners.setdefault(row, set()).add(family)
        self.rows = {row: min(of) for row, of in owners.items() if len(of) == 1}

    def stretches(self, words: list[str]) -> dict[str, tuple[int, int]]:
        """Per family that ``words`` name or quote, start and end of the longest such stretch."""
        marks = []
        if not self.sizes.keys().isdisjoint(words):
            for i, word in enumerate(words):
                named = (n for n in self.sizes.get(word, ()) if tuple(words[i : i + n]) in self.names)
                if n := next(named, 0):
                    marks.append((self.names[tuple(words[i : i + n])], i, i + n))
        if not self.rows.keys().isdisjoint(rows_of(words)):
            marks += [(self.rows[row], i, i + IN_A_ROW) for i, row in enumerate(rows_of(words)) if row in self.rows]
        best, last = {}, {}
        for family, start, end in sorted(marks, key=lambda m: m[1:]):
            lo, hi = last.get(family, (start, start))
            last[family] = (lo, max(hi, end)) if start <= hi + IN_A_ROW else (start, end)
            best[family] = max(best.get(family, (0, 0)), last[family], key=lambda s: s[1] - s[0])
        return best

    @staticmethod
    def _chances(z: np.ndarray) -> np.ndarray:
        e = np.exp(z - z.max(-1, keepdims=True))
        return e / e.sum(-1, keepdims=True)

    def _loss(self, z: np.ndarray, y: np.ndarray) -> float:
        return float(-np.log(self._chances(z)[np.arange(len(y)), y] + 1e-12).mean())

    def _fit(self, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        target = np.eye(len(self.families), dtype=np.float32)[y]
        share = 1 / np.maximum(target.sum(0), 1)[y][:, None] / len(self.families)
        weights = np.zeros((x.shape[1], len(self.families)), np.float32)
        for _ in range(400):
            weights -= 20 * (x.T @ ((self._chances(x @ weights) - target) * share) + 1e-5 * weights)
        return weights

    def vector(self, found: set[str]) -> np.ndarray:
        """Unit-length presence vector; n-grams foreign to all notices weigh in its last two places."""
        out = np.zeros(len(self.cells) + 2, np.float32)
        known = [self.cells[g] for g in found if g in self.cells]
        out[known] = 1
        out[-2] = np.sqrt(len(found) - len(known))
        out /= max(np.sqrt(len(found)), 1)
        out[-1] = 1
        return out

    def overlap(self, found: set[str], family: str) -> float:
        return len(found & self.held[family]) / len(found)

    def licences(self, paragraph: str) -> list[dict]:
        """The families that a paragraph names, each with its probability and its share of the stretch that names it."""
        words, out = words_of(paragraph), []
        for family, (start, end) in self.stretches(words).items():
            found = grams(words[start:end])
            chances = self._chances(self.vector(found) @ self.weights * self.scale)
            score, overlap = float(chances[self.families.index(family)]), self.overlap(found, family)
            if score > chances[0] and overlap >= CONFIRM:
                out.append({"family": family, "score": score, "overlap": overlap})
        return out


def scan_licences(docs: DataFrame) -> DataFrame:
    """Per document: ``doc_id``, ``n_paragraphs`` and the ``licences`` that its paragraphs name.

    A paragraph is a line with text; it may name several families.  At most ``PLAIN_PARAGRAPHS`` paragraphs of
    the corpus, picked by hash, serve as examples without a licence; every
    paragraph is classified.  Null and empty texts have none.  Repeated rows
    each get their result; other columns are ignored.
    """
    lines = docs.select(F.explode(F.split("text", "\n")).alias("line")).where("trim(line) != ''")
    plain = lines.orderBy(F.xxhash64("line"), "line").limit(PLAIN_PARAGRAPHS).collect()
    shared = docs.sparkSession.sparkContext.broadcast(Classifier([r.line for r in plain]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = [pa.int64(), pa.int64(), pa.list_(pa.struct(
            [("paragraph", pa.int64()), ("family", pa.string()), ("score", pa.float64()), ("overlap", pa.float64())]
        ))]
        for whole in batches:
            out = []
            for doc, text in zip(whole.column("doc_id").to_pylist(), whole.column("text")):
                paragraphs = [p for p in (text.as_py() or "").split("\n") if p.strip()]
                named = [{"paragraph": i, **found} for i, p in enumerate(paragraphs) for found in shared.value.licences(p)]
                out.append((doc, len(paragraphs), named))
            columns = list(zip(*out)) or [(), (), ()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)], ["doc_id", "n_paragraphs", "licences"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, SCHEMA)
