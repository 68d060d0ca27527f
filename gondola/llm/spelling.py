"""Grouping the spelling variants of the words of a corpus.

Two words are near if one letter inserted, deleted or replaced turns one into the
other. The single error leaves one half of a word whole, so near words are found
by two searches over an FM-index: match the first half exactly and extend over
the second, allowing one error, or match the second half and extend over the
first. Each search moves in one direction only, along the words or against
them, and each direction has an index of its own. Words that share the two
letters at a search's exact end are indexed together, so the vocabulary may be of
any size.
"""

from __future__ import annotations

import string

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gondola.session import keep

LETTERS = r"[A-Za-zÀ-ÿ]"
SHORTEST, RAREST = 5, 3
# The shortest half of a word of five letters has two.
EDGE = 2
# Words indexed together, and words searched for at a time.
INDEXED, SEARCHED = 100_000, 4096

PAIRS = "backwards boolean, word string, near string, near_n long"


class WordIndex:
    """Suffix-rank intervals over words that are delimited from each other.

    A word is read from its first letter on: the interval of a beginning holds
    the ranks of all words that have it. ``follow`` narrows intervals by the next
    letter. Letters are small numbers, 0 is the delimiter.
    """

    def __init__(self, letters: np.ndarray, lengths: np.ndarray):
        """``letters`` holds all words, each behind a delimiter."""
        starts = np.cumsum(lengths + 1) - lengths - 1
        owner = np.repeat(np.arange(len(lengths)), lengths + 1)
        depth = np.arange(len(letters)) - starts[owner]
        # Ranks of the letters read backwards to the delimiter, by doubling.
        ranks, width, distinct = letters.astype(np.int64), 1, 0
        while True:
            before = np.where(depth >= width, ranks[np.arange(len(ranks)) - width], 0)
            values, ranks = np.unique(ranks * (len(ranks) + 1 + ranks.max(initial=0)) + before, return_inverse=True)
            if len(values) == distinct:
                break
            distinct, width = len(values), width * 2
        order = np.argsort(ranks, kind="stable")
        self.size, self.words = len(letters), len(lengths)
        self.owner = owner[order]
        self.next_letter = np.append(letters, 0)[order + 1]
        # All (next letter, rank) in order: a search in it is the step of the index.
        self.steps = np.sort(self.next_letter * np.int64(self.size) + np.arange(self.size))

    def follow(self, low: np.ndarray, high: np.ndarray, letter: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        base = letter * np.int64(self.size)
        return np.searchsorted(self.steps, base + low), np.searchsorted(self.steps, base + high)

    def letters_after(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All letters that go on from each interval: (interval, letter)."""
        # Intervals of one depth are equal or apart, so each is listed once.
        first, inverse = np.unique(low, return_index=True)[1], np.unique(low, return_inverse=True)[1]
        sizes = (high - low)[first]
        which = np.repeat(np.arange(len(first)), sizes)
        ranks = np.arange(len(which)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + low[first][which]
        width = int(self.next_letter.max(initial=0)) + 1
        found = np.unique(which * width + self.next_letter[ranks])
        which, letter = found // width, found % width
        which, letter = which[letter > 0], letter[letter > 0]
        bounds = np.searchsorted(which, np.arange(len(first) + 1))
        counts = np.diff(bounds)[inverse]
        intervals = np.repeat(np.arange(len(low)), counts)
        within = np.arange(len(intervals)) - np.repeat(np.cumsum(counts) - counts, counts)
        return intervals, letter[bounds[inverse][intervals] + within]

    def complete(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The words that end with these intervals: (interval, word)."""
        at, end = self.follow(low, high, np.zeros(len(low), np.int64))
        which = np.flatnonzero(end > at)
        return which, self.owner[self.steps[at[which]]]


def one_error(index: WordIndex, letters: np.ndarray, starts: np.ndarray, lengths: np.ndarray, exact: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (searched word, indexed word) with one error behind the exact part."""
    query, low = np.arange(len(lengths)), np.zeros(len(lengths), np.int64)
    high = np.full(len(lengths), index.words)
    # Beginnings with one error: searched word, letters of it read, interval.
    wrong: list[tuple[np.ndarray, ...]] = []
    read = 0
    while len(query):
        behind = read >= exact[query]
        q, lo, hi = query[behind], low[behind], high[behind]
        which, letter = index.letters_after(lo, hi)
        lo_next, hi_next = index.follow(lo[which], hi[which], letter)
        wrong.append((q[which], np.full(len(which), read), lo_next, hi_next))  # a letter more
        left = read < lengths[q]
        wrong.append((q[left], np.full(left.sum(), read + 1), lo[left], hi[left]))  # a letter less
        other = left[which]
        other[other] = letters[starts[q[which][other]] + read] != letter[other]
        wrong.append((q[which][other], np.full(other.sum(), read + 1), lo_next[other], hi_next[other]))
        more = read < lengths[query]
        query, low, high = query[more], low[more], high[more]
        low, high = index.follow(low, high, letters[starts[query] + read])
        some = high > low
        query, low, high = query[some], low[some], high[some]
        read += 1

    # Read on without further errors; most of these beginnings end at once.
    found = [(query, query)]
    q, at, low, high = (np.concatenate(part) for part in zip(*wrong))
    while len(q):
        done = at == lengths[q]
        which, word = index.complete(low[done], high[done])
        found.append((q[done][which], word))
        q, at, low, high = q[~done], at[~done], low[~done], high[~done]
        low, high = index.follow(low, high, letters[starts[q] + at])
        some = high > low
        q, at, low, high = q[some], at[some] + 1, low[some], high[some]
    return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of near words: ``word``, ``near`` and ``near_n``.

    ``words`` has word and n, without repeats. Each word is indexed and searched
    for twice, forwards and backwards.
    """
    both = words.select("n", F.inline(F.array(
        F.struct(F.lit(False).alias("backwards"), F.col("word").alias("letters")),
        F.struct(F.lit(True).alias("backwards"), F.reverse("word").alias("letters")),
    ))).withColumn("edge", F.substring("letters", 1, EDGE))
    # Many words with one edge: an index for each part of them, searched for all.
    sizes = both.groupBy("backwards", "edge").agg(F.ceil(F.count("*") / INDEXED).cast("int").alias("parts"))
    dealt = both.join(sizes, ["backwards", "edge"]).withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    dealt = dealt.withColumn("indexed", F.pmod(F.xxhash64("letters"), F.col("parts")) == F.col("part"))

    def search(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("letters", ignore_index=True)
        lengths = group["letters"].str.len().to_numpy(np.int64)
        points = np.frombuffer("".join("\0" + w for w in group["letters"]).encode("utf-32-le"), np.uint32)
        letters = np.unique(points, return_inverse=True)[1]
        starts = np.cumsum(lengths + 1) - lengths
        indexed = group["indexed"].to_numpy()
        index = WordIndex(letters[np.repeat(indexed, lengths + 1)], lengths[indexed])
        backwards = bool(group["backwards"].iloc[0])
        exact = lengths - lengths // 2 if backwards else lengths // 2
        out = []
        for at in range(0, len(group), SEARCHED):
            part = slice(at, at + SEARCHED)
            word, near = one_error(index, letters, starts[part], lengths[part], exact[part])
            out.append(np.unique(np.stack([word + at, near]), axis=1))
        word, near = np.concatenate(out, axis=1)
        listed = group[indexed]
        return pd.DataFrame({
            "backwards": backwards, "word": group["letters"].to_numpy()[word],
            "near": listed["letters"].to_numpy()[near], "near_n": listed["n"].to_numpy()[near],
        })

    pairs = dealt.select("backwards", "edge", "part", "letters", "n", "indexed").groupBy("backwards", "edge", "part").applyInPandas(search, PAIRS)
    ahead = [F.when(F.col("backwards"), F.reverse(c)).otherwise(F.col(c)).alias(c) for c in ("word", "near")]
    return pairs.select(*ahead, "near_n").dropDuplicates(["word", "near"])


def count_words(docs: DataFrame) -> DataFrame:
    """``word`` and its number of occurrences ``n`` over all texts.

    Words are unbroken runs of letters; only A to Z are lower-cased. Short and
    rare ones are left out. Null texts have no words.
    """
    runs = F.regexp_extract_all("text", F.lit(f"{LETTERS}{{{SHORTEST},}}+"), F.lit(0))
    words = docs.select(F.explode(runs).alias("word"))
    lowered = F.translate("word", string.ascii_uppercase, string.ascii_lowercase)
    return words.groupBy(lowered.alias("word")).agg(F.count("*").alias("n")).where(F.col("n") >= RAREST)


def last_forms(forms: DataFrame) -> DataFrame:
    """The ``root`` that the forms of each word lead to, by doubling steps.

    ``forms`` has word and form. A form is at least twice as frequent as its
    word, so the way is short and never comes back.
    """
    roots = keep(forms.select("word", F.col("form").alias("root")), "forms")
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = keep(roots.join(onward, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "forms")
        if roots.where("moved").isEmpty():
            return roots.select("word", "root")
        roots = roots.select("word", "root")


def group_variants(docs: DataFrame) -> DataFrame:
    """Every word of the texts with the more frequent word it is a variant of.

    ``form`` is the most frequent near word, the first in code-point order if
    several are, provided that it is at least twice as frequent as the word;
    else null. ``root`` is where following the forms ends, the word itself
    without any. ``n``, ``n_near`` and ``form_n`` are the word's occurrences, its
    number of near words, and the form's occurrences.
    """
    words = keep(count_words(docs), "words")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best")
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best)
    is_form = -F.col("best.less") >= 2 * F.col("n")
    found = keep(words.join(near, "word", "left").select(
        "word", F.when(is_form, F.col("best.near")).alias("form"), "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(is_form, -F.col("best.less")).alias("form_n"),
    ), "near-words")
    roots = last_forms(found.where("form IS NOT NULL"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
