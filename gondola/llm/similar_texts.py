"""Joining texts that share most of their word shingles.

MinHash bands propose candidates. Within a group of candidates, signatures are
compared a few values at a time, and a pair is dropped as soon as the
probability that it reaches the threshold, given the matches so far, falls
below a tolerance. What remains is verified on the full shingle sets.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from math import comb

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gondola.llm.bloom import possible_hits
from gondola.llm.components import label_groups, local_roots
from gondola.operators.components import components
from gondola.session import keep

WORDS = 5
THRESHOLD = 0.8
# 25 bands of 5 values miss a pair at the threshold once in 20,000 times.
BANDS, BAND_VALUES = 25, 5
VALUES = BANDS * BAND_VALUES
# Values compared before pairs are dropped again, and the probability below
# which they are.
STEP = 25
TOLERANCE = 1e-4
# A group of candidates is compared in blocks of so many texts or characters.
BLOCK_TEXTS, BLOCK_CHARS = 1024, 4_000_000
REMEMBERED = 500_000

WORD = re.compile(r"\w+")
ODD = np.random.default_rng(11).integers(1 << 62, size=(2, VALUES), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
MIX = np.uint64(0x9E3779B97F4A7C15)


class WordHashes(dict):
    def __missing__(self, word: str) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        self[word] = value = xxhash.xxh64_intdigest(word)
        return value


def shingles(text: str, hashes: WordHashes) -> np.ndarray:
    """Sorted 64-bit hashes of all runs of five words, whatever their case.

    A shorter text is one shingle; a text without words has none.
    """
    words = WORD.findall(text.lower())
    values = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    if not len(values):
        return values
    runs = max(1, len(values) - WORDS + 1)
    mixed = np.full(runs, len(values) if len(values) < WORDS else WORDS, dtype=np.uint64)
    for i in range(min(WORDS, len(values))):
        mixed = (mixed ^ values[i:i + runs]) * MIX
        mixed ^= mixed >> np.uint64(29)
    return np.unique(mixed)


def signature(found: np.ndarray) -> np.ndarray:
    """The smallest value of the shingles under each of the hash functions."""
    smallest = np.full(VALUES, (1 << 32) - 1, dtype=np.uint64)
    for start in range(0, len(found), 512):
        part = found[start:start + 512, None] * ODD[0] + ODD[1]
        np.minimum(smallest, (part >> np.uint64(32)).min(axis=0), out=smallest)
    return smallest.astype(np.uint32)


def band_keys(values: np.ndarray) -> np.ndarray:
    keys = np.arange(BANDS, dtype=np.uint64)
    for column in values.reshape(BANDS, BAND_VALUES).T:
        keys = (keys ^ column) * MIX
        keys ^= keys >> np.uint64(31)
    return keys.astype(np.int64)


def fewest_matches(compared: int, threshold: float = THRESHOLD, tolerance: float = TOLERANCE) -> int:
    """The fewest matches that leave a pair a chance to reach the threshold.

    Every likeness is equally probable before the first comparison, so the
    chance is the upper tail of a beta distribution, written as binomials.
    """
    n = compared + 1
    below = 0.0
    for matches in range(compared + 1):
        below += comb(n, matches) * threshold**matches * (1 - threshold) ** (n - matches)
        if below >= tolerance:
            return matches
    return compared


def common_shingles(sets: list[np.ndarray]) -> np.ndarray:
    """Sizes of the intersections of all pairs of sets."""
    rows = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, columns, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = counts[columns] > 1
    order = np.argsort(columns[shared], kind="stable")
    rows = rows[shared][order]
    columns = np.unique(columns[shared][order], return_inverse=True)[1]
    common = np.zeros((len(sets), len(sets)), dtype=np.float32)
    width = 4096
    for start in range(0, int(columns[-1]) + 1 if len(columns) else 0, width):
        at = slice(*np.searchsorted(columns, [start, start + width]))
        part = np.zeros((len(sets), width), dtype=np.float32)
        part[rows[at], columns[at] - start] = 1
        common += part @ part.T
    return common


def linked_texts(signatures: np.ndarray, sets: list[np.ndarray], left: np.ndarray | None = None) -> np.ndarray:
    """Symmetric matrix of the pairs at or above the threshold.

    ``left`` marks the first of two blocks, of which only pairs across are
    compared, none if one is empty; without it all pairs are.
    """
    across = ~np.eye(len(sets), dtype=bool) if left is None else left[:, None] != left
    matches = np.zeros(across.shape, dtype=np.uint8)
    for done in range(0, VALUES, STEP):
        for column in signatures[:, done:done + STEP].T:
            matches += column[:, None] == column
        across &= matches >= fewest_matches(done + STEP)
        if not across.any():
            return across
    rest = np.flatnonzero(across.any(axis=0))
    common = common_shingles([sets[i] for i in rest])
    sizes = np.array([len(sets[i]) for i in rest])
    across[np.ix_(rest, rest)] &= common >= THRESHOLD * (sizes[:, None] + sizes - common) - 1e-3
    return across


def sketch(docs: DataFrame) -> DataFrame:
    """The band keys of each text; ``docs`` has id, key and text."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = WordHashes()
        for batch in batches:
            found = [shingles(t or "", hashes) for t in batch["text"]]
            bands = [band_keys(signature(s)) if len(s) else [] for s in found]
            yield pd.DataFrame({"id": batch["id"], "key": batch["key"], "n_chars": batch["text"].str.len().fillna(0), "bands": bands}).astype({"id": "Int64", "n_chars": "int64"})

    return docs.mapInPandas(run, "id long, key binary, n_chars long, bands array<long>")


def compare_candidates(texts: DataFrame) -> DataFrame:
    """Links within each ``candidates`` group of (key, text), in blocks.

    A large group is cut into blocks, and each pair of blocks is compared by a
    task of its own. A text's links are counted, never listed.
    """

    def prepare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = WordHashes()
        for batch in batches:
            found = [shingles(t, hashes) for t in batch["text"]]
            yield batch.drop(columns="text").assign(
                signature=[signature(s).tobytes() for s in found], shingles=[s.tobytes() for s in found])

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("key", ignore_index=True)
        signatures = np.frombuffer(b"".join(group["signature"]), dtype=np.uint32).reshape(-1, VALUES)
        sets = [np.frombuffer(s, dtype=np.uint64) for s in group["shingles"]]
        two = group["first"].iloc[0] != group["second"].iloc[0]
        left = (group["block"] == group["first"]).to_numpy() if two else None
        linked = linked_texts(signatures, sets, left)
        out = pd.DataFrame({"key": group["key"], "n_links": linked.sum(axis=1), "root": group["key"].to_numpy()[local_roots(linked)]})
        return out[out["n_links"] > 0]

    prepared = texts.mapInPandas(prepare, "candidates binary, key binary, blocks int, block int, signature binary, shingles binary")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    pairs = prepared.withColumn("other", other).withColumns({"first": F.least("block", "other"), "second": F.greatest("block", "other")})
    return (
        pairs.select("candidates", "first", "second", "block", "key", "signature", "shingles")
        .groupBy("candidates", "first", "second").applyInPandas(compare, "key binary, n_links long, root binary")
    )


def join_similar(docs: DataFrame) -> DataFrame:
    """Group documents whose texts share at least 0.8 of their shingles.

    One row per row of ``docs`` (doc_id, text): ``group_id``, the smallest
    doc_id among those linked directly or through others, ``n_links``, the
    number of different texts linked directly, the text's ``text_key``, and
    ``first``, true for the text that the group is named after. Equal texts
    are one text. Null and empty texts stand alone, with a null key.
    """
    text = F.when(F.col("text") != "", F.col("text"))
    keyed = docs.select(F.col("doc_id").cast("long").alias("id"), F.unhex(F.md5(text)).alias("key"), text.alias("text"))
    sketches = keep(sketch(keyed), "sketches")

    # Texts that agree in a whole band are candidates, as are those they lead to.
    bands = sketches.select(F.explode("bands").alias("band"), "key").distinct()
    firsts = bands.groupBy("band").agg(F.min("key").alias("root"), F.count("*").alias("n")).where("n > 1").drop("n")
    groups = keep(components(bands.join(firsts, "band").select(F.col("key").alias("node"), "root")), "candidates")

    # One document stands for each text; large groups are cut into blocks.
    texts = sketches.groupBy("key").agg(F.min("id").alias("id"), F.max("n_chars").alias("n_chars"))
    texts = texts.join(groups.select(F.col("node").alias("key"), F.col("root").alias("candidates")), "key")
    sizes = texts.groupBy("candidates").agg(
        F.greatest(F.ceil(F.count("*") / BLOCK_TEXTS), F.ceil(F.sum("n_chars") / BLOCK_CHARS)).cast("int").alias("blocks"))
    chosen = keep(texts.join(sizes, "candidates").select(
        "key", "id", "candidates", "blocks", F.pmod(F.xxhash64("key"), "blocks").cast("int").alias("block")), "chosen")
    wanted = possible_hits(keyed.where("key IS NOT NULL"), chosen.select("key"))
    full = wanted.join(chosen.withColumnRenamed("id", "chosen_id"), "key").where(F.col("id").eqNullSafe(F.col("chosen_id")))
    links = compare_candidates(full.dropDuplicates(["key"]).select("candidates", "key", "blocks", "block", "text"))
    first = F.col("id").eqNullSafe(F.col("group_id")) & F.col("key").eqNullSafe(F.col("group_key"))
    return label_groups(sketches.select("id", "key"), links).select(
        F.col("id").alias("doc_id"), "group_id", "n_links", F.lower(F.hex("key")).alias("text_key"), first.alias("first"))


def drop_similar(docs: DataFrame) -> DataFrame:
    """The documents without those that repeat another: one of each group stays.

    The one with the smallest doc_id stays, whole and with all its columns; of
    rows that agree in doc_id and text, one. Null and empty texts all stay.
    """
    kept = join_similar(docs.select("doc_id", "text")).where("first AND text_key IS NOT NULL")
    kept = keep(kept.select(F.col("doc_id").alias("kept_id"), F.col("text_key").alias("kept_key")).distinct(), "kept-texts")
    rows = docs.select(F.struct(*(docs[c] for c in docs.columns)).alias("doc"))
    empty = F.coalesce(F.col("doc.text"), F.lit("")) == ""
    same = F.col("doc.doc_id").cast("long").eqNullSafe(F.col("kept_id")) & (F.md5(F.col("doc.text")) == F.col("kept_key"))
    found = rows.where(~empty).join(kept, same).dropDuplicates(["kept_id", "kept_key"])
    return found.select("doc.*").unionByName(rows.where(empty).select("doc.*"))
