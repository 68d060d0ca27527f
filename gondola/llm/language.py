"""Language identification with string kernels.

Two texts are as alike as the character n-grams (one to three long) that both
contain, whatever their counts. The kernel is approximated by its values
against landmark texts (Nystroem), and one ridge regression per language
learns to tell it from the rest. Texts are scored in batches by matrix
products.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

UNKNOWN = "und"
# Labelled texts to learn from, at most so many of each language, and how many
# of all of them serve as landmarks. Both bound what reaches Spark's driver.
TEXTS_PER_LANGUAGE = 400
LANDMARKS = 256
RIDGE = 0.1
# n-grams are numbered by a hash of this many bits.
GRAM_BITS = 14
GRAMS = 1 << GRAM_BITS
# Every learned text also counts once with a passage of this many characters,
# so that short texts are known too.
PASSAGE = 60


def letter_codes() -> np.ndarray:
    """Lower-case code of each letter of the basic plane, 0 for other signs."""
    codes = np.zeros(1 << 16, dtype=np.uint32)
    for i in range(1 << 16):
        if (c := chr(i)).isalpha():
            codes[i] = ord(low) if len(low := c.lower()) == 1 else i
    return codes


def letters_of(text: str, codes: np.ndarray) -> np.ndarray:
    """The letters of a text, with one 0 between words and at both ends."""
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype="<u4")
    letters = codes[np.minimum(points, 0xFFFF)]
    for point in np.unique(points[points > 0xFFFF]):
        letters[points == point] = point if chr(point).isalpha() else 0
    letters = np.concatenate([[0], letters, [0]]).astype(np.uint32)
    return letters[np.concatenate([[True], (letters[1:] | letters[:-1]) != 0])]


def mark_grams(letters: np.ndarray, present: np.ndarray) -> None:
    """Set the places of all n-grams of one to three characters."""
    gram = letters * np.uint32(0x9E3779B1)
    for n in range(3):
        if n:
            gram = (gram[:-1] ^ np.uint32(n)) * np.uint32(0x85EBCA6B) + letters[n:] * np.uint32(0x9E3779B1)
        present[(gram ^ (gram >> 15)) * np.uint32(0xC2B2AE35) >> np.uint32(32 - GRAM_BITS)] = 1


def gram_table(texts: list[str | None], codes: np.ndarray) -> np.ndarray:
    """One row per text of length one: its n-grams; zeros without letters."""
    table = np.zeros((len(texts), GRAMS), dtype=np.float32)
    for row, text in zip(table, texts):
        if text and len(letters := letters_of(text, codes)) > 1 and letters.any():
            mark_grams(letters, row)
            row /= np.sqrt(row.sum())
    return table


@dataclass
class Model:
    """Languages, and the weight of every n-gram for each of them."""

    languages: list[str]
    weights: np.ndarray

    def predict(self, texts: list[str | None], codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Language and score of each text; ``und`` and 0 without letters."""
        table = gram_table(texts, codes)
        known = table.any(axis=1) & bool(self.languages)
        if not self.languages:
            return np.full(len(texts), UNKNOWN, dtype=object), np.zeros(len(texts))
        scores = table @ self.weights
        best = scores.argmax(axis=1)
        score = np.clip((scores.max(axis=1).astype(float) + 1) / 2, 0, 1)
        return np.where(known, np.array(self.languages, dtype=object)[best], UNKNOWN), np.where(known, score, 0.0)


def unit_rows(bits: np.ndarray) -> np.ndarray:
    """Packed n-gram sets as rows of length one."""
    table = np.unpackbits(bits, axis=1).astype(np.float32)
    table /= np.sqrt(table.sum(axis=1, keepdims=True))
    return table


def train(bits: np.ndarray, labels: list[str]) -> Model:
    """Ridge regressions over the kernel's values against the landmarks.

    ``bits`` has one packed n-gram set per row and is unpacked a few rows at a
    time. Scoring a text takes its products with the landmarks and then with
    the regressions; the two matrices are multiplied once, here.
    """
    languages = sorted(set(labels))
    if not languages:
        return Model([], np.zeros((GRAMS, 0), dtype=np.float32))
    marks = unit_rows(bits[np.random.default_rng(7).permutation(len(bits))[:LANDMARKS]])
    kernel = np.concatenate([unit_rows(bits[i:i + LANDMARKS]) @ marks.T for i in range(0, len(bits), LANDMARKS)])
    values, vectors = np.linalg.eigh((marks @ marks.T).astype(np.float64))
    good = values > 1e-6 * values.max()
    whiten = vectors[:, good] / np.sqrt(values[good])
    mapped = kernel @ whiten
    wanted = np.where(np.array(labels)[:, None] == np.array(languages), 1.0, -1.0)
    # Every language weighs the same, however many texts it has.
    weight = 1 / (wanted > 0).sum(axis=0)[[languages.index(label) for label in labels]][:, None]
    normal = mapped.T @ (mapped * weight) + RIDGE / LANDMARKS * np.eye(mapped.shape[1])
    solved = np.linalg.solve(normal, mapped.T @ (wanted * weight))
    return Model(languages, (marks.T @ (whiten @ solved)).astype(np.float32))


def fit(docs: DataFrame, per_language: int = TEXTS_PER_LANGUAGE) -> Model:
    """Learn from the documents that have a ``lang``; null texts teach nothing.

    Learns from at most ``per_language`` documents of each language, chosen by
    a hash of ``doc_id``. Without any labelled text the model knows no language.
    """
    labelled = docs.where("lang IS NOT NULL AND text IS NOT NULL")
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = (
        labelled.select("doc_id", "lang").withColumn("place", F.row_number().over(order))
        .where(F.col("place") <= per_language).select("doc_id", "lang").distinct()
    )

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        codes = letter_codes()
        for batch in batches:
            for text, lang in zip(batch["text"], batch["lang"]):
                middle = text[len(text) // 2:][:PASSAGE]
                bits = np.packbits(gram_table([text, middle], codes) > 0, axis=1)
                yield pd.DataFrame({"lang": lang, "grams": [row.tobytes() for row in bits if row.any()]})

    rows = (
        labelled.select("doc_id", "lang", "text").join(F.broadcast(chosen), ["doc_id", "lang"], "left_semi")
        .mapInPandas(run, "lang string, grams binary").collect()
    )
    rows.sort(key=lambda r: (r["lang"], bytes(r["grams"])))
    bits = np.frombuffer(b"".join(r["grams"] for r in rows), dtype=np.uint8).reshape(-1, GRAMS // 8)
    return train(bits, [r["lang"] for r in rows])


def identify(docs: DataFrame, model: Model) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1), from the text alone.

    Null texts and texts without a letter get ``und`` and 0.
    """

    @F.pandas_udf("lang_pred string, score double")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        codes = letter_codes()
        for texts in batches:
            languages, scores = model.predict(list(texts), codes)
            yield pd.DataFrame({"lang_pred": languages, "score": scores})

    others = [c for c in docs.columns if c not in ("lang_pred", "score", "identified")]
    return docs.select(*others, run(F.col("text")).alias("identified")).select(*others, "identified.*")
