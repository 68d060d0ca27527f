"""Document fingerprints from chains of words that follow common words.

Common words ("the", "de", "und") are spread over running text and rare in
menus and lists. Each run of them, with the two content words that follow,
makes one signature; the set of a text's signatures is its fingerprint, and
two fingerprints are alike as their sets are.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gondola.session import keep

# Common words of English, French, Spanish and German.
ANCHORS = [
    "the", "of", "and", "to", "in", "is", "that", "for", "it", "was", "on", "are", "as", "with",
    "le", "la", "les", "de", "des", "et", "un", "une", "du", "que", "qui", "dans", "pour", "est",
    "el", "los", "las", "y", "en", "por", "con", "para", "del", "se", "no",
    "der", "die", "das", "und", "den", "von", "zu", "mit", "ist", "ein", "eine", "nicht", "auf",
]
# A common word between spaces; words are grouped by their first letter, so
# that most others are told apart by it.
ANCHOR = " (?:{})(?= )".format("|".join(
    f"{first}(?:{'|'.join(a[1:] for a in ANCHORS if a[0] == first)})" for first in sorted({a[0] for a in ANCHORS})
))
# Lists and tables have no common words: there one word in so many, chosen by
# its hash, begins a chain as well. Texts that have no chain otherwise begin one
# at every word.
ONE_IN = 4
# About so many documents are ordered together.
BLOCK_DOCS = 1024


def add_signatures(docs: DataFrame, text: str, name: str) -> DataFrame:
    """Add ``name``: the sorted distinct 32-bit signatures of column ``text``.

    A text without words, or of one word, gives the checksum of the whole text,
    so every text has a fingerprint and equal texts have equal ones. Each step
    is a column of its own, so that Spark computes it once.
    """
    units = f"{name}_units"
    words = F.concat(F.lit(" "), F.ltrim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]++", " ")))
    # "Out of the old house" becomes "out", "of_ the_ old", "house".
    joined = F.split(F.trim(F.regexp_replace(words, ANCHOR, "$0_")), " (?<!_ )")

    def chains(begins: Callable[[Column], Column]) -> Column:
        def chain(unit: Column, after: Column) -> Column:
            return F.when(after.isNotNull() & begins(unit), F.hash(unit, F.substring_index(after, "_ ", -1)))

        found = F.array_compact(F.zip_with(units, F.slice(units, 2, F.size(units)), chain))
        return F.sort_array(F.array_distinct(found))

    some = chains(lambda unit: F.contains(unit, F.lit("_")) | (F.pmod(F.hash(unit), F.lit(ONE_IN)) == 0))
    return (
        docs.withColumn(units, joined).withColumn(name, some)
        .withColumn(name, F.when(F.size(name) > 0, F.col(name)).otherwise(chains(lambda unit: F.lit(True))))
        .withColumn(name, F.when(F.size(name) > 0, F.col(name)).otherwise(F.array(F.hash(text))))
        .drop(units)
    )


def likeness(a: Column, b: Column, least: float = 0.0) -> Column:
    """Jaccard likeness of two signature sets, 0 where it must be below ``least``.

    Sets whose sizes alone rule ``least`` out are not compared.
    """
    small, large = F.least(F.size(a), F.size(b)), F.greatest(F.size(a), F.size(b))
    common = F.size(F.array_intersect(a, b))
    return F.when(small < least * large, 0.0).otherwise(common / (small + large - common))


def length_class(found: Column, least: float) -> Column:
    """Partition by set size: sets at least ``least`` alike are in one or neighbouring classes."""
    return F.floor(F.log(F.size(found).cast("double")) / F.log(F.lit(1 / least))).cast("int")


def as_text(found: Column) -> Column:
    """A fingerprint as a string: eight hexadecimal digits per signature."""
    return F.lower(F.array_join(F.transform(found, lambda s: F.lpad(F.hex(s.cast("long").bitwiseAND(0xFFFFFFFF)), 8, "0")), ""))


def add_next(docs: DataFrame) -> DataFrame:
    """Add ``next_text`` and ``next_found``: text and signatures of the following document.

    Documents follow each other by ascending ``doc_id``; after the last comes
    the first. They are ordered within blocks of ids, and each block is handed
    the first document of the one after it, so no task orders the whole table.
    Repeated ids are ordered by text; null ids come first, null texts are
    empty. Adds the signatures as ``found``, too.
    """
    docs = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 62))).alias("id"), "doc_id",
                       F.coalesce("text", F.lit("")).alias("text"))
    # Blocks of ids as wide as BLOCK_DOCS evenly spread documents take.
    ids = docs.where("doc_id IS NOT NULL").agg(F.min("id").alias("low"), F.max("id").alias("high"), F.count("*").alias("n")).first()
    width = max(1.0, (float(ids["high"] or 0) - float(ids["low"] or 0)) / max(1, ids["n"]) * BLOCK_DOCS)
    block = F.floor(F.col("id") / F.lit(width))
    # One narrow row per block.
    all_blocks = Window.orderBy("block")
    firsts = docs.groupBy(block.alias("block")).agg(F.min("id").alias("first_id"))
    first_of_all = F.first("first_id").over(all_blocks)
    handed = keep(firsts.select("block", F.coalesce(F.lead("first_id").over(all_blocks), first_of_all).alias("id")), "next-blocks")
    own = docs.select(block.alias("block"), F.lit(False).alias("handed"), "id", "doc_id", "text")
    lent = docs.join(handed, "id").select("block", F.lit(True).alias("handed"), "id", "doc_id", "text")
    in_block = Window.partitionBy("block").orderBy("handed", "id", "text")
    seen = add_signatures(own.unionByName(lent), "text", "found")
    return (
        seen.withColumns({"next_text": F.lead("text").over(in_block), "next_found": F.lead("found").over(in_block)})
        .where(~F.col("handed")).drop("block", "handed", "id")
    )


def compare_neighbours(docs: DataFrame) -> DataFrame:
    """Fingerprint every text, and the text with its last quarter exchanged.

    The quarter is replaced by the beginning of the next document. Likeness is
    given to the edited text and to the next document.
    """
    n = F.char_length("text")
    quarter = F.floor(n / 4).cast("int")
    edited = F.concat(F.substr("text", F.lit(1), n - quarter), F.substr("next_text", F.lit(1), quarter))
    return add_signatures(add_next(docs).withColumn("edited", edited), "edited", "edited_found").select(
        "doc_id",
        n.cast("long").alias("n_chars"),
        F.sha2("edited", 256).alias("edited_sha256"),
        as_text(F.col("found")).alias("fingerprint"),
        as_text(F.col("edited_found")).alias("edited_fingerprint"),
        likeness(F.col("found"), F.col("edited_found")).alias("near_edited"),
        likeness(F.col("found"), F.col("next_found")).alias("near_next"),
        length_class(F.col("found"), 0.8).alias("length_class"),
    )
