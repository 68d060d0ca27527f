"""Name embeddings with a caller-supplied sentence encoder.

The encoder is built by a factory where it runs, so a model is loaded once per
task, not per row. An encoder that takes many texts at a time, as neural models
do, is built once per Python worker and gets batches of a stated size.
"""

from __future__ import annotations

import hashlib
import sys
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.ml.functions import predict_batch_udf
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gondola import schemas
from gondola.functions import text

# Functions of this module run inside Python workers; pickle them by value
# so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


DIMENSIONS = 384

Encoder = Callable[[str], "np.ndarray"]
# One vector per text, in their order.
BatchEncoder = Callable[[Sequence[str]], "np.ndarray"]


class HashingEncoder:
    """Feature-hashing encoder over character trigrams, L2-normalised.

    A light, deterministic encoder for deployments without a neural model;
    any callable from text to a fixed-length float vector can replace it.
    """

    def __init__(self, dimensions: int = DIMENSIONS):
        self.dimensions = dimensions

    def __call__(self, value: str) -> np.ndarray:
        vec = np.zeros(self.dimensions, dtype=np.float32)
        padded = f"  {value} "
        for i in range(len(padded) - 2):
            digest = hashlib.blake2b(padded[i:i + 3].encode("utf-8"), digest_size=8).digest()
            h = int.from_bytes(digest, "little")
            vec[h % self.dimensions] += 1.0 if (h >> 63) else -1.0
        norm = float(np.linalg.norm(vec))
        return vec / norm if norm else vec


def embedding_texts(catalog: DataFrame) -> DataFrame:
    return catalog.select("product_id", text.embedding_text(F.col("name")).alias("text"))


def embed_products(
    catalog: DataFrame,
    encoder_factory: Callable[[], Encoder | BatchEncoder] = HashingEncoder,
    batch_size: int | None = None,
) -> DataFrame:
    """(product_id, embedding): new vectors for products lacking one.

    Products that already have an embedding keep it; only the others go
    through Python. With ``batch_size`` the factory builds a
    :data:`BatchEncoder`, which is called with at most so many texts. A product
    without a name has no vector.
    """
    pending = catalog.where(F.col("embedding").isNull()).select(
        "product_id", text.embedding_text(F.col("name")).alias("text")
    )

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = encoder_factory()
        for batch in batches:
            vectors = [
                None if t is None else np.asarray(encoder(t), dtype=np.float32).tolist()
                for t in batch["text"]
            ]
            yield pd.DataFrame({"product_id": batch["product_id"], "embedding": vectors})

    if batch_size is None:
        encoded = pending.mapInPandas(encode, "product_id string, embedding array<float>")
    else:
        vector = predict_batch_udf(encoder_factory, return_type=schemas.EMBEDDING, batch_size=batch_size)
        named = F.col("text").isNotNull()
        encoded = pending.where(named).select("product_id", vector("text").alias("embedding")).unionByName(
            pending.where(~named).select("product_id", F.lit(None).cast(schemas.EMBEDDING).alias("embedding")))
    kept = catalog.where(F.col("embedding").isNotNull()).select(
        "product_id", F.col("embedding").cast(schemas.EMBEDDING)
    )
    return kept.unionByName(encoded)


def with_embeddings(catalog: DataFrame, vectors: DataFrame) -> DataFrame:
    """The catalogue with vectors written back by product id."""
    v = vectors.select("product_id", F.col("embedding").alias("_vec"))
    out = catalog.join(v, "product_id", "left").withColumn(
        "embedding", F.coalesce(F.col("_vec"), F.col("embedding"))
    )
    return out.select(*schemas.CATALOG_COLUMNS)
