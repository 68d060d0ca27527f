"""From raw documents to packed training sequences.

Documents without a recognisable language and near copies go, personal data is
masked, and what remains is packed into token sequences. Every stage is a
function of (spark, docs, folder); its result is stored and read again as the
next one's documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gondola.llm import jobs, language, packing, personal_data, similar_texts
from gondola.llm.tables import prepare, read_table
from gondola.session import keep


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents whose language cannot be told: null texts, or no letters.

    The model learns from the documents that state their language; if none
    does, every document goes.
    """
    prepare(spark)
    found = language.identify(docs.select(F.struct(*(docs[c] for c in docs.columns)).alias("doc"), "text"), language.fit(docs))
    return found.where(F.col("lang_pred") != language.UNKNOWN).select("doc.*")


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of equal or similar texts."""
    prepare(spark)
    return similar_texts.drop_similar(docs)


def mask_private(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data in the texts by its kind; lengths follow."""
    prepare(spark)
    masked = docs.withColumn("text", personal_data.mask_personal_data(F.col("text")))
    return masked.withColumn("n_chars", F.char_length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place the documents in token sequences of at most 2048 ids."""
    prepare(spark)
    return packing.pack_documents(docs, jobs.vocabulary("byte_bpe_50k.tiktoken"))


STAGES = [
    ("known languages", keep_known_languages),
    ("one of similar texts", keep_one_of_similar),
    ("personal data masked", mask_private),
    ("packed sequences", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a lake folder."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES[:-1]:
        docs = keep(stage(spark, docs, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)
