"""Removing long strings that stand earlier in the corpus.

Every string of 100 bytes that starts earlier as well is found, wherever it
begins. As in prefix doubling, strings are ranked by pairs of ranks: the rank of
a string of 2k bytes comes from those of its two halves, k bytes apart. Spark
groups ranks with their positions, and positions whose rank is unique drop out.

Ranks are hashes, so they need no global renumbering, and only one position in
some 36 is ranked to begin with: the place of the smallest 32-byte rank within
each string of 100 bytes. Neighbouring strings share that place and form a run;
equal strings lie equally far before theirs. Runs that equal an earlier run are
settled as a whole. Only where runs share their place but not all of their text,
at the edges of copied passages, are they cut into blocks and then into single
strings.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gondola.llm.bloom import possible_hits
from gondola.session import keep

LENGTH = 100
# Bytes of the strings whose ranks choose the places, and how many of them
# begin within a string of LENGTH bytes.
PLACE = 32
PLACES = LENGTH - PLACE + 1
# Strings per block when a run is cut.
BLOCK = 8
# Strings ranked at a time, so that memory does not grow with a text.
CHUNK = 1 << 20
TILE = 1 << 14
# Bits of the fixed table (8 MB) that tells most unique ranks apart.
FILTER_WORDS = 1 << 20

MIX = np.uint64(0x9E3779B97F4A7C15)
PAIR = np.uint64(0xD6E8FEB86659FD93)

RUNS = "core long, whole long, doc long, version int, start long, n int"
SLICES = f"{RUNS}, lead int, slice binary"


def pair_ranks(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    ranks = first * PAIR
    ranks += second
    ranks *= MIX
    ranks ^= ranks >> np.uint64(32)
    return ranks


def doubled_ranks(data: np.ndarray) -> np.ndarray:
    """Ranks of all strings of PLACE bytes."""
    ranks = data.astype(np.uint64)
    ranks += np.uint64(1)
    ranks *= MIX
    offset = 1
    while offset < PLACE:
        ranks = pair_ranks(ranks[:-offset], ranks[offset:])
        offset *= 2
    return ranks


def smallest_within(ranks: np.ndarray) -> np.ndarray:
    """The smallest of each PLACES neighbouring ranks."""
    width = 1
    while width * 2 <= PLACES:
        ranks = np.minimum(ranks[:-width], ranks[width:])
        width *= 2
    rest = PLACES - width
    return np.minimum(ranks[:-rest], ranks[rest:]) if rest else ranks


def rank_places(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ranks of all strings of PLACE bytes, and the smallest within each of LENGTH bytes.

    They are computed in tiles that fit a processor's cache.
    """
    ranks = np.empty(len(data) - PLACE + 1, np.uint64)
    smallest = np.empty(len(data) - LENGTH + 1, np.uint64)
    for low in range(0, len(smallest), TILE):
        tile = doubled_ranks(data[low:low + TILE + LENGTH - 1])
        ranks[low:low + len(tile)] = tile
        smallest[low:low + TILE] = smallest_within(tile)
    return ranks, smallest


def find_runs(data: np.ndarray, whole_texts: np.ndarray) -> tuple[np.ndarray, ...]:
    """Runs of strings that share the place of their smallest rank.

    ``data`` holds texts one after the other, ``whole_texts`` is true where a
    string of LENGTH bytes does not leave its text. Returns start, number of
    strings, rank at the place, rank of the run's whole text, and how far the
    place lies behind the start.
    """
    ranks, smallest = rank_places(data)
    begins = np.ones(len(smallest), dtype=bool)
    # A new place: a smaller rank came in, or the old place fell out.
    begins[1:] = (smallest[1:] != smallest[:-1]) | (ranks[:len(smallest) - 1] == smallest[:-1])
    begins[1:] |= ~whole_texts[:-1]
    starts = np.flatnonzero(begins)
    n = np.diff(starts, append=len(smallest))
    # Strings that leave their text lie behind the last run of each text.
    inside = np.concatenate([[0], np.cumsum(whole_texts)])
    n = inside[starts + n] - inside[starts]
    starts, n = starts[n > 0], n[n > 0]
    core = smallest[starts]
    # 64 bytes from the start, the middle and the end cover up to 192 bytes.
    last = n + LENGTH - 1 - 2 * PLACE
    first, middle, end = (pair_ranks(ranks[at], ranks[at + PLACE]) for at in (starts, starts + last // 2, starts + last))
    whole = pair_ranks(pair_ranks(first, end), middle + n.astype(np.uint64))
    return starts, n, core, whole, ranks


def inside_texts(offsets: np.ndarray, n: int) -> np.ndarray:
    """Which of the first ``n`` strings of LENGTH bytes end in the text they start in."""
    inside = np.ones(n, dtype=bool)
    for end in offsets[(offsets > 0) & (offsets < n + LENGTH)]:
        inside[max(0, end - LENGTH + 1):end] = False
    return inside


def leads(starts: np.ndarray, core: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """How far behind its start each run has its place."""
    steps = np.arange(PLACES)
    found = [np.argmax(ranks[starts[i:i + 8192, None] + steps] == core[i:i + 8192, None], axis=1) for i in range(0, len(starts), 8192)]
    return np.concatenate([np.zeros(0, np.int64), *found])


def runs_of(docs: DataFrame, known: np.ndarray | None = None, by: str = "core", slices: bool = False) -> DataFrame:
    """The runs of all texts; with ``known``, those whose rank ``by`` may be in it.

    With ``slices``, each run comes with its place and its text.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text = batch.column("text").cast(pa.large_binary())
            offsets = np.frombuffer(text.buffers()[1], np.int64)[text.offset:text.offset + len(text) + 1]
            if not len(text) or offsets[-1] == offsets[0]:
                continue
            data = np.frombuffer(text.buffers()[2], np.uint8)[:offsets[-1]]
            doc, version = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("doc", "version"))
            for low in range(int(offsets[0]), len(data) - LENGTH + 1, CHUNK):
                part = data[low:low + CHUNK + LENGTH - 1]
                starts, n, core, whole, ranks = find_runs(part, inside_texts(offsets - low, len(part) - LENGTH + 1))
                if known is not None:
                    listed = may_hold(known, core if by == "core" else whole)
                    starts, n, core, whole = starts[listed], n[listed], core[listed], whole[listed]
                owner = np.searchsorted(offsets, low + starts, side="right") - 1
                columns = [core.view(np.int64), whole.view(np.int64), doc[owner], version[owner],
                           low + starts - offsets[owner], n.astype(np.int32)]
                names = ["core", "whole", "doc", "version", "start", "n"]
                if slices:
                    columns += [leads(starts, core, ranks).astype(np.int32),
                                pa.array([part[s:e].tobytes() for s, e in zip(starts, starts + n + LENGTH - 1)], pa.binary())]
                    names += ["lead", "slice"]
                yield pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in columns], names)

    return docs.select("doc", "version", "text").mapInArrow(run, SLICES if slices else RUNS)


def listed_ranks(ranks: DataFrame) -> np.ndarray:
    """A bit per listed ``rank`` in a table of fixed size.

    Ranks are hashes already, so their own bits choose the place. The more are
    listed, the more others pass too; what passes is compared exactly.
    """
    word = F.col("rank").bitwiseAND(FILTER_WORDS - 1)
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.shiftright("rank", 40).bitwiseAND(63).cast("int"))
    found = ranks.groupBy(word.alias("word")).agg(F.bit_or(bit).alias("bits")).toPandas()
    table = np.zeros(FILTER_WORDS, np.int64)
    table[found["word"].to_numpy(np.int64)] = found["bits"].to_numpy(np.int64)
    return table


def may_hold(table: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    bits = table.view(np.uint64)[(ranks & np.uint64(FILTER_WORDS - 1)).astype(np.int64)]
    return (bits >> (ranks >> np.uint64(40) & np.uint64(63)) & np.uint64(1)).astype(bool)


def settle(runs: DataFrame, label: str) -> tuple[DataFrame, DataFrame]:
    """Runs that equal an earlier one, and those that must be cut to tell.

    The first of equal runs stays; it is cut if another run shares its core but
    not its text. ``runs`` is read several times: pass a stored table.
    """
    place = F.struct("doc", "version", "start")
    firsts = keep(runs.groupBy("core", "whole").agg(F.min(place).alias("first"), F.count("*").alias("copies")), f"{label}-firsts")
    copied = firsts.where("copies > 1").select("core", "whole", "first")
    repeated = matching(runs, copied, ["core", "whole"]).join(copied, ["core", "whole"]).where(place > F.col("first"))
    shared = firsts.groupBy("core").agg(F.count("*").alias("texts")).where("texts > 1").select("core")
    shared = keep(shared, f"{label}-shared")
    unclear = matching(firsts, shared, ["core"]).join(shared, "core", "left_semi").select("core", "whole", "first.*")
    return repeated.select("doc", "version", "start", "n"), unclear


def matching(rows: DataFrame, others: DataFrame, on: list[str]) -> DataFrame:
    """The rows that may have a partner, so that the rest need no shuffle."""
    key = F.xxhash64(*on).alias("key")
    return possible_hits(rows.select("*", key), others.select(key)).drop("key")


def ranked(slice_: Column, offset: Column, length: Column) -> Column:
    return F.xxhash64(F.substr(slice_, (offset + 1).cast("int"), length.cast("int")))


def cut_blocks(runs: DataFrame) -> DataFrame:
    """Blocks of up to BLOCK strings, counted from the run's place backwards.

    Their core is the text that all strings of a full block have in common, so
    equal strings are in blocks with equal cores, wherever their runs end.
    """
    last = F.col("lead") - F.col("n") + 1
    blocks = runs.withColumn("block", F.explode(F.sequence(F.floor(last / BLOCK), F.floor(F.col("lead") / BLOCK))))
    near, far = F.greatest(F.col("block") * BLOCK, last), F.least(F.col("block") * BLOCK + BLOCK - 1, F.col("lead"))
    offset, n = F.col("lead") - far, far - near + 1
    return blocks.select(
        ranked(F.col("slice"), F.col("lead") - F.col("block") * BLOCK, F.lit(LENGTH - BLOCK + 1)).alias("core"),
        ranked(F.col("slice"), offset, n + LENGTH - 1).alias("whole"),
        "doc", "version", (F.col("start") + offset).alias("start"), n.cast("int").alias("n"), F.col("start").alias("run"),
    )


def cut_strings(runs: DataFrame, blocks: DataFrame) -> DataFrame:
    """The single strings of the blocks that must be told apart."""
    texts = runs.select("doc", "version", F.col("start").alias("run"), "slice")
    strings = blocks.join(texts, ["doc", "version", "run"]).withColumn("at", F.explode(F.sequence(F.col("start"), F.col("start") + F.col("n") - 1)))
    rank = ranked(F.col("slice"), F.col("at") - F.col("run"), F.lit(LENGTH))
    return strings.select(rank.alias("core"), F.lit(0).cast("long").alias("whole"), "doc", "version", F.col("at").alias("start"), F.lit(1).alias("n"))


def repeated_runs(docs: DataFrame) -> DataFrame:
    """doc, version, start and n of strings that start earlier as well.

    A row stands for the n strings of LENGTH bytes that begin at start and the
    bytes after it.
    """
    ranks = runs_of(docs).groupBy(F.col("core").alias("rank")).agg(F.count("*").alias("n")).where("n > 1").select("rank")
    runs = keep(runs_of(docs, listed_ranks(ranks)), "runs")
    repeated, unclear = settle(runs, "runs")
    unclear = keep(unclear, "unclear-runs")

    slices = runs_of(docs, listed_ranks(unclear.select(F.col("whole").alias("rank"))), "whole", slices=True)
    slices = matching(slices, unclear, ["doc", "version", "start"])
    edges = keep(slices.join(unclear.select("doc", "version", "start"), ["doc", "version", "start"], "left_semi"), "edges")
    blocks = keep(cut_blocks(edges), "blocks")
    of_blocks, unclear = settle(blocks, "blocks")
    at = ["doc", "version", "start"]
    unclear = keep(unclear.select(at), "unclear-blocks")
    unclear = matching(blocks, unclear, at).join(unclear, at, "left_semi")
    of_strings, _ = settle(keep(cut_strings(edges, unclear), "strings"), "strings")
    return repeated.unionByName(of_blocks).unionByName(of_strings)


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Texts without the bytes of strings that stand earlier in the corpus.

    One row per row of ``docs`` (doc_id, text): ``n_bytes`` of its text in UTF-8,
    ``n_removed``, ``n_spans``, the number of unbroken removed stretches, and
    ``kept``, the remaining bytes; a cut may fall within a character. A string
    is removed if an equal one starts in a document of smaller doc_id or earlier
    in the same one. Strings of LENGTH bytes overlap and never cross documents.
    Null texts are empty. Null ids come first; different texts with one id are
    ordered by a hash; rows that repeat a whole row get that row's result.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63))).alias("doc"),
                       F.hash(text).alias("version"), text.alias("text"))
    found = repeated_runs(rows.where(F.octet_length("text") >= LENGTH))
    found = keep(found.groupBy("doc", "version").agg(F.collect_list(F.struct("start", "n")).alias("runs")), "repeats")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text, runs in zip(batch.column("text"), batch.column("runs")):
                data = np.frombuffer(text.as_py().encode(), np.uint8)
                edges = np.zeros(len(data) + 1, np.int64)
                if runs.is_valid:
                    start, n = (runs.values.field(i).to_numpy() for i in (0, 1))
                    np.add.at(edges, start, 1)
                    np.add.at(edges, start + n + LENGTH - 1, -1)
                gone = np.cumsum(edges)[:-1] > 0
                spans = np.count_nonzero(np.diff(gone.astype(np.int8), prepend=0) == 1)
                out.append((len(data), np.count_nonzero(gone), spans, data[~gone].tobytes()))
            columns = [pa.array(c, t) for c, t in zip(zip(*out), [pa.int64()] * 3 + [pa.binary()])]
            if out:
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    # Texts without repeats are not shuffled to learn that.
    key = F.xxhash64("doc", "version").alias("key")
    rows, keys = rows.select("*", key), found.select(key)
    joined = possible_hits(rows, keys).join(found, ["doc", "version"], "left").select("doc_id", "text", "runs")
    others = possible_hits(rows, keys, others=True).select("doc_id", "text", F.lit(None).cast("array<struct<start: bigint, n: int>>").alias("runs"))
    joined = joined.unionByName(others)
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return joined.mapInArrow(cut, f"doc_id {id_type}, n_bytes long, n_removed long, n_spans long, kept binary")
