"""Packing tokenised documents into sequences of a fixed length.

The plan is made over the histogram of piece lengths, not over pieces: best
fit, longest first, places whole runs of equally long pieces at once. Pieces
then take the planned places by their rank among pieces of the same length.
What reaches Spark's driver is bounded by the sequence length alone.
"""

from __future__ import annotations

import base64
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gondola.llm.numbering import number_within
from gondola.session import keep

SEQUENCE = 2048
SEPARATOR = 0
# Pieces of one length that are placed together.
SLAB = 1 << 16
END_OF_TEXT = "<|endoftext|>"
# The split of the public 50k byte-level vocabulary, with possessive runs so
# that very long runs of one kind of character need no backtracking.
SPLIT = r"'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"

LONG_SPACE = regex.compile(r"\s{1000,}")

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
RUNS = "length long, first_rank long, last_rank long, per_sequence long, first_sequence long, first_offset long"


def byte_encoding(path: str) -> tiktoken.Encoding:
    """The byte-level encoding whose ranks a ``.tiktoken`` file lists."""
    with open(path, "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    return tiktoken.Encoding(
        "bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: len(ranks)}
    )


def token_ids(encoding: tiktoken.Encoding, text: str) -> np.ndarray:
    """Ids of a whole text; a special token spelled out counts as such."""
    try:
        return encoding.encode_to_numpy(text, allowed_special="all")
    except ValueError:
        # The split gives up inside very long white space. Such a run is one
        # word, but for a last character that belongs to what follows.
        parts, done = [], 0
        for run in LONG_SPACE.finditer(text):
            last = run.end() if run.end() == len(text) else run.end() - 1
            for part in (text[done:run.start()], text[run.start():last]):
                parts.append(encoding.encode_to_numpy(part, allowed_special="all"))
            done = last
        return np.concatenate([*parts, encoding.encode_to_numpy(text[done:], allowed_special="all")])


def cut_pieces(docs: DataFrame, vocabulary: str, sequence: int = SEQUENCE) -> DataFrame:
    """Tokenise whole texts, close each with the separator, cut the long ones.

    One row per piece with its place in the document and a checksum of its
    ids. Only documents longer than a sequence are cut, into full pieces and a
    first one that may be shorter. A null text is empty
    and gives one piece that holds the separator alone.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoding = byte_encoding(vocabulary)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = np.append(token_ids(encoding, text or ""), SEPARATOR)
                ids = ids.astype("<u4")
                # Full pieces from the end: only the first may be shorter.
                ends = range(len(ids) % sequence or sequence, len(ids) + 1, sequence)
                for piece, end in enumerate(ends):
                    part = ids[max(0, end - sequence):end] if piece else ids[:end]
                    rows.append((doc_id, piece, end - len(part), len(part), zlib.crc32(part.tobytes())))
            out = pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"])
            yield out.astype({"doc_id": "Int64"})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(run, PIECES)


def plan_runs(counts: dict[int, int], sequence: int = SEQUENCE) -> list[tuple[int, ...]]:
    """Best fit over a histogram: runs of places for pieces of each length.

    Lengths are placed from the longest to the shortest, each piece where the
    least room remains that still holds it. Sequences with equal room are
    handled together, so the work depends on the number of lengths.
    """
    runs: list[tuple[int, ...]] = []
    rooms: list[int] = []  # sorted amounts of room left
    open_at: dict[int, list[tuple[int, int]]] = {}  # room: (first sequence, how many)
    opened = 0

    def leave(room: int, first: int, many: int) -> None:
        if room and many:
            if room not in open_at:
                insort(rooms, room)
            open_at.setdefault(room, []).append((first, many))

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            at = bisect_left(rooms, length)
            if at < len(rooms):
                room = rooms[at]
                first, many = open_at[room].pop()
                if not open_at[room]:
                    del open_at[room], rooms[at]
            else:
                room, first = sequence, opened
                many = -(-left // (sequence // length))
                opened += many
            each = room // length
            full = min(many, left // each)
            over = min(each - 1, left - full * each) if full < many else 0
            for n, start, per in ((full, first, each), (bool(over), first + full, over)):
                if n:
                    runs.append((length, rank, rank + n * per - 1, per, start, sequence - room))
                    leave(room - per * length, start, n)
                    rank, left = rank + n * per, left - n * per
            used = full + bool(over)
            leave(room, first + used, many - used)
    return runs


def pack(pieces: DataFrame, sequence: int = SEQUENCE) -> DataFrame:
    """Give every piece a ``sequence_id`` and its ``offset`` there.

    ``pieces`` needs ``doc_id``, ``piece`` and ``length``; other columns pass
    through. It is read several times: pass a stored table. Sequences are
    filled without gaps from offset 0.
    """
    spark = pieces.sparkSession
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    # At most one row per pair of lengths, whatever the number of pieces. Runs are
    # cut where slabs of ranks end, so that pieces of a frequent length meet only
    # the runs of their slab, in whatever way Spark joins them.
    slabs = F.sequence(F.floor(F.col("first_rank") / SLAB), F.floor(F.col("last_rank") / SLAB))
    runs = spark.createDataFrame(plan_runs(counts, sequence), RUNS).withColumn("slab", F.explode(slabs))
    ranked = number_within(pieces, ["length"], ["doc_id", "piece"], "length_rank").alias("p")
    step = F.col("length_rank") - F.col("first_rank")
    return (
        ranked.join(runs.alias("r"), (F.col("p.length") == F.col("r.length"))
                    & (F.floor(F.col("length_rank") / SLAB) == F.col("slab"))
                    & F.col("length_rank").between(F.col("first_rank"), F.col("last_rank")))
        .select(
            *(F.col(f"p.{c}") for c in pieces.columns),
            (F.col("first_sequence") + F.floor(step / F.col("per_sequence"))).alias("sequence_id"),
            (F.col("first_offset") + step % F.col("per_sequence") * F.col("p.length")).alias("offset"),
        )
    )


def pack_documents(docs: DataFrame, vocabulary: str, sequence: int = SEQUENCE) -> DataFrame:
    """Tokenise, cut and pack: one row per piece of every document."""
    return pack(keep(cut_pieces(docs, vocabulary, sequence), "pieces"), sequence)
