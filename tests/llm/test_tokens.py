"""Encoding against the tokenizers library, packing against its own laws."""

import os
import zlib
from array import array

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from gondola.llm import bpe, packing

WORDS = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
BYTES = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k")
TEXTS = [
    "", " ", "\n\t", "The quick brown fox isn't here; 2025!", "ΟΔΥΣΣΕΥΣ ΣΑΣ", "café déjà-vu", "日本語のテキスト",
    "a<|endoftext|>b <|startoftext|>", "x" * 3000, "thequickbrown" * 200, "=" * 700, "a  b   \n\n c ", None,
]


@pytest.fixture(scope="module")
def encoder():
    return bpe.Encoder(WORDS)


@pytest.fixture(scope="module")
def reference():
    return Tokenizer.from_file(WORDS)


@settings(max_examples=300, deadline=None)
@given(st.text(alphabet=st.sampled_from("abcdeéñΣςİß'strell 0129\n\t<|>!?-中文"), max_size=80))
def test_encoding_equals_the_tokenizers_library(encoder, reference, text):
    ids = reference.encode(text, add_special_tokens=False).ids
    packed = encoder.encode(text)
    assert list(array("I", packed)) == ids
    assert encoder.decode(packed) == reference.decode(ids, skip_special_tokens=False)


def test_long_words_merge_as_short_ones_do(encoder):
    for word in ("internationalisation" * 5, "aaaaaaaaab" * 9, "=-" * 60):
        spelled = word.encode()
        parts = [*(encoder.inner[b] for b in spelled[:-1]), encoder.final[spelled[-1]]]
        assert encoder.merge_long(list(parts)) == encoder.merge_short(list(parts))


def test_columns_round_trip(spark, reference):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    ids = docs.withColumn("ids", bpe.encode(F.col("text"), WORDS))
    for row in ids.withColumn("decoded", bpe.decode(F.col("ids"), WORDS)).collect():
        expected = reference.encode(row["text"] or "", add_special_tokens=False).ids
        assert list(array("I", bytes(row["ids"]))) == expected
        assert row["decoded"] == reference.decode(expected, skip_special_tokens=False)


def test_packed_pieces_hold_every_id_without_gaps(spark):
    rows = [(i, t) for i, t in enumerate(TEXTS * 3)] + [(7, "again"), (7, "again"), (None, "no id")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("length", F.lit("clash"))
    pieces = packing.pack_documents(docs, BYTES + ".tiktoken", 64).collect()
    tokenizer = Tokenizer.from_file(BYTES + ".json")
    wanted = []
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        cuts = [0, *range(len(ids) % 64 or 64, len(ids) + 1, 64)]  # only the first piece may be shorter
        wanted += [(doc_id, n, at, end - at, zlib.crc32(array("I", ids[at:end]).tobytes()))
                   for n, (at, end) in enumerate(zip(cuts, cuts[1:]))]
    key = lambda r: tuple(-1 if v is None else v for v in r)
    assert sorted((tuple(p)[:5] for p in pieces), key=key) == sorted(wanted, key=key)
    sequences = {}
    for p in pieces:
        sequences.setdefault(p["sequence_id"], []).append((p["offset"], p["length"]))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 64
    assert len(sequences) <= -(-sum(w[3] for w in wanted) // 64) + 1


def test_plan_is_best_fit(spark):
    # Three of 6 and three of 4 fill three sequences of 10; five of 3 need two more.
    runs = packing.plan_runs({6: 3, 4: 3, 3: 5}, 10)
    used = {first + i for _, low, high, per, first, _ in runs for i in range(-(-(high - low + 1) // per))}
    assert len(used) == 5
    assert packing.plan_runs({}, 10) == []


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert packing.pack_documents(docs, BYTES + ".tiktoken").count() == 0


def test_very_long_white_space(spark):
    encoding = packing.byte_encoding(BYTES + ".tiktoken")
    text = "a b" + " " * 1_200_000 + "x"
    ids = packing.token_ids(encoding, text)
    assert encoding.decode(ids.tolist()) == text
    assert ids[-1] == encoding.encode(" x")[0]
