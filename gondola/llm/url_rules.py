"""Judging URLs by a list of allowed and blocked hosts and paths.

Every listed entry is a canonical URL prefix, ``host + path``. A URL is
looked up under each of its parent domains and each listed path length. A
blocked Bloom filter of the list, small enough to broadcast whatever the list
holds, lets only possible hits through to an exact hash join.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gondola.llm.bloom import possible_hits

RULES = "host string, path string, verdict string"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty without ``://``."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substr(url, at + 3)).otherwise(F.lit(""))
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.translate(host, ascii_uppercase, ascii_lowercase), path


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to each page's ``url``.

    ``rules`` has host, path (empty, or from a slash on) and verdict. A rule
    fits its host and all subdomains when the URL's path starts with the
    rule's; the longest fitting rule decides, ``block`` before ``allow`` when
    one entry is listed with both. URLs without a rule, and null or malformed
    ones, get ``default`` and a null rule.
    """
    host, path = host_and_path(F.col("url"))
    others = [c for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    pages = pages.select(*others, F.coalesce(host, F.lit("")).alias("host"), F.coalesce(path, F.lit("")).alias("path"))
    listed = rules.groupBy(F.concat("host", "path").alias("key")).agg(F.max("verdict").alias("verdict"))
    # As many values as listed paths have lengths.
    lengths = sorted(r[0] for r in rules.select(F.length("path")).distinct().collect()) or [0]

    labels = F.split("host", r"\.")
    parents = F.transform(
        F.sequence(F.lit(1), F.size(labels)),
        lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."),
    )
    prefixes = F.filter(F.array(*map(F.lit, lengths)), lambda n: n <= F.length("path"))
    probes = (
        pages.select("host", "path").distinct()
        .withColumn("parent", F.explode(parents))
        .withColumn("n", F.explode(prefixes))
        .select("host", "path", F.concat("parent", F.expr("substring(path, 1, n)")).alias("key"))
    )
    best = (
        possible_hits(probes, listed.select("key")).join(listed, "key")
        .groupBy("host", "path")
        .agg(F.max(F.struct(F.length("key").alias("n"), "key", "verdict")).alias("best"))
    )
    return pages.join(best, ["host", "path"], "left").select(
        *others, "host", "path", F.col("best.key").alias("rule"),
        F.coalesce("best.verdict", F.lit(default)).alias("verdict"),
    )
