"""The text operators applied to the tables of a lake folder.

Each job is a function of (spark, folder). It runs over the whole table and
returns one row per document, page, vector or piece, mostly ids and digests,
which compare cheaply between runs.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gondola.llm import (
    bpe,
    language,
    main_text,
    near_vectors,
    packing,
    personal_data,
    repeats,
    sharding,
    similar_texts,
    spots,
    url_rules,
)
from gondola.llm.tables import read_table

# Hosts and paths that web pages are judged by.
PAGE_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]


def vocabulary(name: str) -> str:
    """Path of a public vocabulary file in the folder TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encode_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and digests of each document's ids and decoded text."""
    path = vocabulary("word_bpe_49k.json")
    docs = read_table(spark, folder, "documents").select("doc_id", bpe.encode(F.col("text"), path).alias("ids"))
    return docs.withColumn("decoded", bpe.decode(F.col("ids"), path)).select(
        "doc_id",
        F.floor(F.octet_length("ids") / 4).alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def fingerprint_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint every document and an edited copy, with their likeness."""
    return spots.compare_neighbours(read_table(spark, folder, "documents"))


def join_similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Group the documents that share at least 0.8 of their word shingles."""
    return similar_texts.join_similar(read_table(spark, folder, "documents"))


def extract_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    pages = main_text.main_text(read_table(spark, folder, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Divide all documents into 16 shards with near equal bytes."""
    return sharding.shard_documents(read_table(spark, folder, "documents"), 16).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language; a fifth of them is never learned from."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    fold = F.crc32(F.col("doc_id").cast("string")) % 5
    model = language.fit(docs.where(fold != 0))
    docs = docs.select("doc_id", "text", F.coalesce(fold == 0, F.lit(False)).alias("held_out"))
    return language.identify(docs, model).drop("text")


def find_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of each document: counts of the base kinds and all spans."""
    docs = read_table(spark, folder, "documents").select("doc_id", personal_data.personal_spans(F.col("text")).alias("found"))

    def count(kind: str):
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return docs.select(
        "doc_id", *map(count, personal_data.BASE_KINDS),
        F.sha2(personal_data.joined(F.col("found"), personal_data.BASE_KINDS), 256).alias("base_sha256"),
        personal_data.joined(F.col("found")).alias("spans"),
        F.array_join(F.transform("found", lambda s: s["score"].cast("string")), ",").alias("scores"),
    )


def pack_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Place every document in token sequences of at most 2048 ids."""
    docs = read_table(spark, folder, "documents")
    return packing.pack_documents(docs, vocabulary("byte_bpe_50k.tiktoken"))


def judge_page_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page by its URL."""
    rules = spark.createDataFrame(PAGE_RULES, url_rules.RULES)
    pages = read_table(spark, folder, "pages").select("page_id", "url")
    return url_rules.judge_urls(pages, rules).select("page_id", "host", "path", "rule", "verdict")


def group_near_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Group embeddings whose cosine is at least 0.95; the first of each is kept."""
    found = near_vectors.group_near_vectors(read_table(spark, folder, "embeddings"))
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def remove_repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the long strings that stand earlier in the corpus."""
    kept = repeats.remove_repeats(read_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
