"""Language identification with a string kernel.

Two texts are as similar as the character n-grams (one to three characters)
that both contain, whatever their counts.  The kernel is taken against a fixed
number of landmark texts (Nystroem's approximation), and one ridge regression
per language is solved on it.  Scoring a batch is two matrix products.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

CELLS = 1 << 13
LANDMARKS = 160
ROWS_PER_LANGUAGE = 400
RIDGE = 0.1
UNKNOWN = "und"


def presence(texts: list[str]) -> np.ndarray:
    """One unit vector per text over hashed n-grams of one to three characters."""
    out = np.zeros((len(texts), CELLS), np.float32)
    for row, text in zip(out, texts):
        c = np.frombuffer(text.lower().encode("utf-32-le", "replace"), np.uint32)
        h = c * np.uint32(2654435761)
        row[h >> np.uint32(19)] = 1
        for i in (1, 2):
            h = (h[:-1] ^ np.uint32(i)) * np.uint32(2246822519) + c[i:] * np.uint32(3266489917)
            row[(h ^ (h >> np.uint32(15))) * np.uint32(668265263) >> np.uint32(19)] = 1
    return out / np.maximum(np.sqrt(out.sum(1, keepdims=True)), 1)


def has_letter(text: str | None) -> bool:
    return text is not None and any(map(str.isalpha, text))


def fit(texts: list[str], langs: list[str]) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Languages, landmark vectors and the weights of one regression per language."""
    names = sorted(set(langs))
    x = presence(texts)
    marks = x[np.random.default_rng(0).permutation(len(x))[:LANDMARKS]]
    values, vectors = np.linalg.eigh((marks @ marks.T).astype(np.float64))
    good = values > 1e-6 * values.max()
    root = vectors[:, good] / np.sqrt(values[good])
    z = (x @ marks.T) @ root
    target = np.where(np.array(langs)[:, None] == np.array(names), 1.0, -1.0)
    weight = 1.0 / (target > 0).sum(0)[np.argmax(target, 1)]
    a = (z * weight[:, None]).T @ z + RIDGE / len(x) * np.eye(z.shape[1])
    return names, marks, (root @ np.linalg.solve(a, (z * weight[:, None]).T @ target)).astype(np.float32)


def identify_language(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` for each row; columns of these names are replaced.

    ``labelled`` (text, lang) is learned from, at most ``ROWS_PER_LANGUAGE``
    rows of each language.  A null text, or one without a letter, is "und"
    with score 0; so is every text when nothing is labelled.
    """
    usable = labelled.select("text", "lang").where(r"lang is not null and text rlike '\\p{L}'")
    # One text for each hash cell, so no task ranks all texts of a common language.
    cell = F.pmod(F.xxhash64("text"), F.lit(ROWS_PER_LANGUAGE)).alias("cell")
    sample = usable.groupBy("lang", cell).agg(F.min_by("text", F.xxhash64("text", F.lit(1))).alias("text")).collect()
    sample.sort(key=lambda r: (r["lang"], r["cell"]))
    model = fit([r["text"] for r in sample], [r["lang"] for r in sample]) if sample else None
    shared = docs.sparkSession.sparkContext.broadcast(model)

    kept = docs.drop("lang_pred", "score")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for lo in range(0, whole.num_rows, 256):
                part = whole.slice(lo, 256)
                texts = part.column("text").to_pylist()
                known = np.array([has_letter(t) for t in texts], bool)
                pred = np.full(len(texts), UNKNOWN, object)
                score = np.zeros(len(texts))
                if shared.value and known.any():
                    names, marks, weights = shared.value
                    f = (presence([t for t, k in zip(texts, known) if k]) @ marks.T) @ weights
                    pred[known] = np.array(names, object)[f.argmax(1)]
                    score[known] = np.clip((f.max(1) + 1) / 2, 0, 1)
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(pred, pa.string()), pa.array(score)],
                    [*part.schema.names, "lang_pred", "score"],
                )

    schema = T.StructType([*kept.schema.fields]).add("lang_pred", "string").add("score", "double")
    return kept.mapInArrow(run, schema)


def held_out(doc_id: str = "doc_id") -> F.Column:
    """Whether a document is kept out of training: a fifth of all ids."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(False))


def predicted_languages(docs: DataFrame) -> DataFrame:
    """Every document's predicted language, learned from the labelled four fifths."""
    learn = docs.where(F.col("doc_id").isNotNull() & ~held_out())
    out = identify_language(docs.select("doc_id", "text"), learn)
    return out.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def drop_unidentified(docs: DataFrame) -> DataFrame:
    """The documents whose text has a recognisable language; any text with a letter when none is labelled."""
    learn = docs.where(F.col("doc_id").isNotNull() & ~held_out())
    return identify_language(docs, learn).where((F.col("lang_pred") != UNKNOWN) | F.col("text").rlike(r"\p{L}")).select(docs.columns)
