"""Fingerprints, sharding, language and personal data on small made-up rows."""

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from gondola.llm import language, personal_data, sharding, spots

ODD_TEXTS = [None, "", " ", "!!", "one", "The end", "the the the", "of the house " * 4000]


def found_signatures(spark, texts):
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").where("text IS NOT NULL")
    return {r["doc_id"]: r["found"] for r in spots.add_signatures(rows, "text", "found").collect()}


def test_signatures_follow_common_words(spark):
    found = found_signatures(spark, [
        "Out of the old house came a man with the dog barking",
        "out  of the OLD, house! ran one cat with the dog barking",
        "!!", "??",
    ])
    # Both have "of the old house" and "with the dog barking".
    assert len(set(found[0]) & set(found[1])) == 2
    assert found[2] != found[3] and len(found[2]) == 1


def test_lists_stay_like_their_edited_copies(spark):
    rows = [f"item{i} | value{i}" for i in range(100)]
    prose = " ".join(f"the man{i} of house{i}" for i in range(12))
    found = found_signatures(spark, [" ".join(rows), " ".join(rows[:75]) + prose, prose])
    alike = [len(set(found[0]) & set(f)) / len(set(found[0]) | set(f)) for f in (found[1], found[2])]
    assert alike[0] > 0.25 and alike[1] == 0


def test_short_lists_are_like_slightly_longer_ones(spark):
    rows = []
    for i in range(0, 80, 2):
        words = [f"item{i}x{n}" for n in range(33)]
        rows += [(i, " ".join(words)), (i + 1, " ".join(words[:31]))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    alike = [r["near_next"] for r in spots.compare_neighbours(docs).where("doc_id % 2 = 0").collect()]
    assert sum(alike) / len(alike) > 0.8


def test_likeness_follows_from_the_fingerprints(spark):
    draw = random.Random(7)
    words = ["the", "of", "and", *(f"word{i}" for i in range(30))]
    texts = [" ".join(draw.choices(words, k=k)) for k in range(60)]
    rows = spots.compare_neighbours(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()

    def alike(a, b):
        a, b = ({f[i:i + 8] for i in range(0, len(f), 8)} for f in (a, b))
        return pytest.approx(len(a & b) / len(a | b))

    for row, after in zip(rows, [*rows[1:], rows[0]]):
        assert row["near_next"] == alike(row["fingerprint"], after["fingerprint"])
        assert row["near_edited"] == alike(row["fingerprint"], row["edited_fingerprint"])


def test_next_document_and_edited_text(spark):
    rows = [(5, "abcdefgh"), (2000, "the cat sat on the mat"), (2000, "zz"), (9000, None), (None, "nul"), *((i, t) for i, t in enumerate(ODD_TEXTS, 9001))]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("found", F.lit(1))
    ordered = sorted(((-1 if i is None else i), t or "") for i, t in rows)
    result = spots.compare_neighbours(docs)
    got = sorted((-1 if r["doc_id"] is None else r["doc_id"], r["edited_sha256"]) for r in result.collect())
    wanted = []
    for at, (i, text) in enumerate(ordered):
        after, quarter = ordered[(at + 1) % len(ordered)][1], len(text) // 4
        wanted.append((i, hashlib.sha256((text[:len(text) - quarter] + after[:quarter]).encode()).hexdigest()))
    assert got == sorted(wanted)
    assert result.where("near_edited NOT BETWEEN 0 AND 1 OR near_next NOT BETWEEN 0 AND 1 OR fingerprint = ''").count() == 0
    assert spots.compare_neighbours(docs.limit(0)).count() == 0


def test_likeness_is_jaccard(spark):
    sets = spark.createDataFrame([([1, 2, 3, 4], [3, 4, 5]), ([1], [1]), ([1], [2])], "a array<int>, b array<int>")
    assert [r[0] for r in sets.select(spots.likeness(F.col("a"), F.col("b"))).collect()] == [0.4, 1.0, 0.0]
    assert [r[0] for r in sets.select(spots.likeness(F.col("a"), F.col("b"), 0.8)).collect()] == [0.0, 1.0, 0.0]


def test_shards_have_near_equal_bytes_and_gapless_slots(spark):
    draw = random.Random(3)
    # A third of the rows are copies from one source.
    rows = [(i, "copy" * 20 if i % 3 == 0 else "x" * draw.randint(0, 300), None if i % 7 == 0 else "en",
             "hot" if i % 3 == 0 else f"s{i % 11}") for i in range(6000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").withColumn("shard", F.lit("clash"))
    shards = {}
    for r in sharding.shard_documents(docs, 16).collect():
        shards.setdefault(r["shard"], []).append((r["slot"], r["size"]))
    assert set(shards) == set(range(16))
    sizes = [sum(size for _, size in rows) for rows in shards.values()]
    assert max(sizes) < 1.03 * min(sizes)
    assert all(sorted(slot for slot, _ in rows) == list(range(len(rows))) for rows in shards.values())


@pytest.mark.parametrize("rows", [[], [(1, None, None, None)], [(1, "a", None, None)] * 5, [(None, "", "x", "y"), (2, "b", "x", "y")]])
def test_few_or_equal_rows_are_sharded(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    assert sharding.shard_documents(docs, 16).where("shard BETWEEN 0 AND 15").count() == len(rows)


# Made-up sentences in two languages for training and held-out texts.
ENGLISH = "the man went with his dog to that old house where they had been living for years and would then sleep".split()
GERMAN = "der mann ging mit seinem hund zu dem alten haus wo sie seit jahren gewohnt hatten und wollte dann schlafen".split()


def test_languages_are_told_apart(spark):
    draw = random.Random(5)
    rows = [(i, " ".join(draw.choices(words, k=draw.randint(4, 40))), lang)
            for i in range(300) for lang, words in (("en", ENGLISH), ("de", GERMAN))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.fit(docs.where("doc_id < 200"), 50)
    held_out = docs.where("doc_id >= 200").withColumn("score", F.lit("clash"))
    assert language.identify(held_out, model).where("lang = lang_pred").count() >= 0.98 * held_out.count()
    odd = spark.createDataFrame([(0, None), (1, ""), (2, "12 !"), (3, "𝔡𝔢𝔯"), (4, "The dog " * 9000)], "doc_id long, text string")
    found = {r["doc_id"]: r for r in language.identify(odd, model).collect()}
    assert [found[i]["lang_pred"] for i in range(3)] == ["und"] * 3 and found[4]["lang_pred"] == "en"
    assert all(0 <= r["score"] <= 1 for r in found.values())


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "some text", None), (2, None, "en")], "doc_id long, text string, lang string")
    found = language.identify(docs, language.fit(docs)).collect()
    assert {r["lang_pred"] for r in found} == {"und"}


def every_match(text):
    """Base kinds as plain patterns state them, each match tried once."""
    patterns = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+",
        "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }
    for kind, pattern in patterns.items():
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            if {"email": lambda: True, "ip": lambda: all(int(p) < 256 for p in m[0].split(".")),
                "card": lambda: 12 <= len(digits) <= 19 and personal_data.luhn(digits),
                "phone": lambda: 9 <= len(digits) <= 15}[kind]():
                yield m.start(), kind, m.end()


def test_base_kinds_match_plain_patterns():
    draw = random.Random(9)
    # Invented strings of the characters that addresses and numbers are made of.
    for _ in range(20_000):
        text = "".join(draw.choices("a@b.c_%+1234567890.. -()@@", k=draw.randint(0, 60)))
        found = [(s.start, personal_data.KINDS[s.kind], s.end) for s in personal_data.find_spans(text)]
        assert sorted(f for f in found if f[1] in personal_data.BASE_KINDS) == sorted(every_match(text))


def test_checks_and_context_decide():
    kinds = lambda text: [(personal_data.KINDS[s.kind], s.score) for s in personal_data.find_spans(text)]
    # Invented numbers; the account is the published sample of its format.
    assert kinds("IBAN GB82 WEST 1234 5698 7654 32") == [("iban", 1.0)]
    assert kinds("GB83 WEST 1234 5698 7654 32") == []
    assert kinds("part 123-45-6789") == [] and kinds("ssn 123-45-6789") == [("ssn", 0.6)]
    assert kinds("card 4111 1111 1111 1111") == [("card", 1.0)] and kinds("4111 1111 1111 1112") == []


def test_accounts_end_before_other_capitals():
    # Published samples of the format, among invented words.
    text = "PAY GB82 WEST 1234 5698 7654 32 AND DE89 3704 0044 0532 0130 00 NOW, AB12 CODE GB82WEST12345698765432"
    assert [text[start:end] for start, end in personal_data.accounts(text)] == [
        "GB82 WEST 1234 5698 7654 32", "DE89 3704 0044 0532 0130 00", "GB82WEST12345698765432"]
    assert not list(personal_data.accounts("AB12 " + "CODE 1234 " * 2000))


def test_masking_changes_only_personal_data(spark):
    # Invented addresses and numbers.
    texts = ["write to a.b@mail.example.org or +1 (555) 555-0100.", "clean text", None, "", "9" * 100_000, "@" * 50_000]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    masked = {r[0]: r[1] for r in docs.select("doc_id", personal_data.mask_personal_data(F.col("text"))).collect()}
    assert masked[0] == "write to [EMAIL] or [PHONE]."
    assert [masked[i] for i in range(1, 6)] == texts[1:]
    spans = docs.where("doc_id = 0").select(personal_data.joined(personal_data.personal_spans(F.col("text")))).first()[0]
    assert spans == "email:9:29,phone:33:50"
