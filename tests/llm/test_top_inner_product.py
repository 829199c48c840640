"""The block search against a sort of all products."""

from __future__ import annotations

import numpy as np
import pytest

from almoner.llm import top_inner_product


@pytest.mark.parametrize("width, spread, tail", [(64, 8.0, 8.0), (3, 1.0, 1.0), (64, 8.0, 0.2)])
def test_a_block_of_queries_finds_what_sorting_all_products_finds(monkeypatch, width, spread, tail):
    monkeypatch.setattr(top_inner_product, "TILE_VECTORS", 100)
    rng = np.random.default_rng(width)
    # A weak tail of dimensions is left to the vectors that may still win; three narrow dimensions give many ties.
    scale = np.where(np.arange(width) < 8, spread, tail)
    vectors = np.round(rng.normal(size=(900, width)) * scale)
    ids = np.sort(rng.choice(5000, 900, replace=False))
    asked = np.arange(0, 900, 20)
    row, vec_id, score = top_inner_product.max_score(vectors[asked], ids[asked], vectors, ids, 20)
    products = vectors[asked] @ vectors.T
    products[np.arange(len(asked)), asked] = -np.inf
    want = [(q, ids[v], products[q, v]) for q in range(len(asked)) for v in np.lexsort((ids, -products[q]))[:20]]
    assert list(zip(row, vec_id, score)) == want
