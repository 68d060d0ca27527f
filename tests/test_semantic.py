"""Nearest embeddings against brute force, over several blocks."""

import numpy as np
import pytest

from gondola.operators.semantic import semantic_equivalents


@pytest.mark.parametrize("block", [7, 1000])
def test_nearest_embeddings_equal_brute_force(spark, block):
    draw = np.random.default_rng(1)
    vectors = draw.standard_normal((40, 384))
    vectors[1], vectors[2] = vectors[0] * 3, vectors[0]
    rows = [(f"p{i:02d}", 1 if i % 4 else 2, v.tolist()) for i, v in enumerate(vectors)]
    bad = [None, [0.0] * 384, [float("nan")] * 384, [1.0] * 3, [None, *[1.0] * 383], [float("inf")] * 384]
    rows += [(f"x{i}", 1, v) for i, v in enumerate(bad)] + [("none", None, [1.0] * 384), ("alone", 3, [1.0] * 384)]
    catalog = spark.createDataFrame(rows, "product_id string, category_id int, embedding array<float>")
    units = vectors.astype(np.float32).astype(float)
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    wanted = set()
    for a in range(40):
        near = sorted((-round(float(units[a] @ units[b]), 6), b) for b in range(40) if a != b and (a % 4 == 0) == (b % 4 == 0))
        wanted |= {(f"p{a:02d}", f"p{b:02d}", -s, rank) for rank, (s, b) in enumerate(near[:5], 1)}
    got = {(r["product_id_a"], r["product_id_b"], r["similarity"], r["rank"]) for r in semantic_equivalents(catalog, 5, block).collect()}
    assert got == wanted
