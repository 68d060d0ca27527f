"""Embeddings: per-row encoder results, kept vectors, equal texts."""

import numpy as np
from gondola.operators import embed as E


def test_equal_texts_give_equal_vectors():
    encoder = E.HashingEncoder()
    assert np.array_equal(encoder("LEITE 1L"), encoder("LEITE 1L"))
    assert not np.array_equal(encoder("LEITE 1L"), encoder("LEITE 2L"))
    assert abs(float(np.linalg.norm(encoder("ARROZ 5KG"))) - 1.0) < 1e-5


def test_batches_give_the_same_vectors(spark):
    catalog = spark.createDataFrame([(str(i), f"ARROZ {i}KG", None) for i in range(50)] + [("none", None, None)],
                                    "product_id string, name string, embedding array<float>").repartition(3)

    def load():
        encoder = E.HashingEncoder()

        def encode(texts):
            assert len(texts) <= 8
            return np.stack([encoder(t) for t in texts])

        return encode

    one_by_one = {r[0]: r[1] for r in E.embed_products(catalog).collect()}
    assert {r[0]: r[1] for r in E.embed_products(catalog, load, batch_size=8).collect()} == one_by_one
    assert len(one_by_one) == 51 and one_by_one["none"] is None
