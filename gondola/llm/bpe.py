"""Byte-pair encoding and decoding with a vocabulary of word ends.

The vocabulary file is a public ``tokenizer.json``: lower-cased words, split
from their neighbours, are spelled as bytes and merged by rank, the last part
of a word carrying the suffix ``</w>``. Ids travel as packed little-endian
unsigned 32-bit integers, four bytes each.
"""

from __future__ import annotations

import heapq
import json
import unicodedata
from array import array
from collections.abc import Iterator

import pandas as pd
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

# What counts as one word: English contractions, letter runs, single digits
# and runs of other signs; white space only separates.
WORD = r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+"
WORD_END = "</w>"
# Words up to this many bytes are merged in a plain array.
SHORT_WORD = 256
# Words remembered per task before the memory is cleared.
REMEMBERED = 400_000
NO_MERGE = 1 << 30


def byte_letters() -> list[str]:
    """The printable character that stands for each byte in vocabulary files.

    Printable Latin-1 bytes stand for themselves, the others for the
    characters from 256 on, in order.
    """
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b if b in shown else next(others)) for b in range(256)]


class Encoder(dict):
    """Packed ids per word, filled as words are first met."""

    def __init__(self, path: str):
        super().__init__()
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        ids = spec["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.tokens = {**{i: t for t, i in ids.items()}, **{i: t for t, i in self.special.items()}}
        letters = byte_letters()
        self.inner = [ids[c] for c in letters]
        self.final = [ids[c + WORD_END] for c in letters]
        self.rank: dict[tuple[int, int], int] = {}
        self.merged: list[int] = []
        for rank, pair in enumerate(spec["model"]["merges"]):
            left, right = pair if isinstance(pair, list) else pair.split(" ")
            self.rank.setdefault((ids[left], ids[right]), rank)
            self.merged.append(ids[left + right])
        self.words = regex.compile(WORD)
        self.specials = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")

    def __missing__(self, word: str) -> bytes:
        spelled = word.encode("utf-8")
        parts = [*(self.inner[b] for b in spelled[:-1]), self.final[spelled[-1]]]
        merge = self.merge_short if len(parts) <= SHORT_WORD else self.merge_long
        packed = array("I", merge(parts)).tobytes()
        if len(self) >= REMEMBERED:
            self.clear()
        if len(word) <= SHORT_WORD:
            self[word] = packed
        return packed

    def merge_short(self, parts: list[int]) -> list[int]:
        """Merge by scanning one contiguous array of neighbour ranks."""
        rank = self.rank.get
        ranks = [rank(pair, NO_MERGE) for pair in zip(parts, parts[1:])]
        while ranks and (lowest := min(ranks)) < NO_MERGE:
            at = ranks.index(lowest)
            parts[at] = self.merged[lowest]
            del parts[at + 1], ranks[at]
            if at:
                ranks[at - 1] = rank((parts[at - 1], parts[at]), NO_MERGE)
            if at < len(ranks):
                ranks[at] = rank((parts[at], parts[at + 1]), NO_MERGE)
        return parts

    def merge_long(self, parts: list[int]) -> list[int]:
        """The same merges in the same order from a heap, for very long words."""
        end = len(parts)
        after, before = list(range(1, end + 1)), list(range(-1, end - 1))
        heap = [(r, i) for i, pair in enumerate(zip(parts, parts[1:])) if (r := self.rank.get(pair)) is not None]
        heapq.heapify(heap)
        while heap:
            rank, at = heapq.heappop(heap)
            right = after[at]
            if parts[at] < 0 or right == end or self.rank.get((parts[at], parts[right])) != rank:
                continue
            parts[at], parts[right] = self.merged[rank], -1
            after[at] = after[right]
            if after[at] < end:
                before[after[at]] = at
            for left in (before[at], at):
                if left >= 0 and after[left] < end:
                    if (r := self.rank.get((parts[left], parts[after[left]]))) is not None:
                        heapq.heappush(heap, (r, left))
        return [p for p in parts if p >= 0]

    def encode(self, text: str) -> bytes:
        """Packed ids of a whole text; special tokens spelled out count as such."""
        pieces = self.specials.split(text) if "<|" in text else [text]
        return b"".join(
            array("I", [self.special[piece]]).tobytes() if odd % 2 else self.encode_plain(piece)
            for odd, piece in enumerate(pieces)
        )

    def encode_plain(self, text: str) -> bytes:
        # A capital sigma has one lower-case form here, whatever follows it.
        lowered = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
        return b"".join(map(self.__getitem__, self.words.findall(lowered)))

    def decode(self, packed: bytes) -> str:
        """The tokens of packed ids, joined by spaces; unknown ids are left out."""
        return " ".join([t for i in memoryview(packed).cast("I") if (t := self.tokens.get(i)) is not None])


def encode(text: Column, vocabulary: str) -> Column:
    """Packed token ids of each text; null counts as empty.

    ``vocabulary`` names a file that every executor can open.
    """

    @F.pandas_udf("binary")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = Encoder(vocabulary)
        for texts in batches:
            yield pd.Series([encoder.encode(t or "") for t in texts], dtype=object)

    return run(text)


def decode(ids: Column, vocabulary: str) -> Column:
    """The text that packed token ids spell; null counts as no ids."""

    @F.pandas_udf("string")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = Encoder(vocabulary)
        for packed in batches:
            yield pd.Series([encoder.decode(p or b"") for p in packed], dtype=object)

    return run(ids)
