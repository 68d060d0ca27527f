"""Removal of repeated strings against a plain search over small made-up texts."""

import random

from gondola.llm import repeats

LENGTH = repeats.LENGTH


def plain_removal(rows):
    """(n_bytes, n_removed, n_spans, kept) per row, by remembering every string."""
    seen, out = set(), []
    for _, text in rows:
        data = (text or "").encode()
        gone = [False] * len(data)
        for start in range(len(data) - LENGTH + 1):
            string = data[start:start + LENGTH]
            if string in seen:
                gone[start:start + LENGTH] = [True] * LENGTH
            seen.add(string)
        spans = sum(g and not before for before, g in zip([False, *gone], gone))
        out.append((len(data), sum(gone), spans, bytes(b for b, g in zip(data, gone) if not g)))
    return out


def removed(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    found = repeats.remove_repeats(docs).orderBy("doc_id").collect()
    return [(r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["kept"])) for r in found]


def test_equals_a_plain_search(spark):
    rng = random.Random(4)
    words = ["".join(rng.choices("abcdeé", k=rng.randint(1, 9))) for _ in range(60)]

    def prose(n):
        return " ".join(rng.choices(words, k=n))

    passages = [prose(rng.randint(15, 60)) for _ in range(6)]
    texts = [None, "", "short", "a" * 99, "a" * 100, "a" * 101, "ab" * 400, "ba" * 300, "-" * 1500, "日本語" * 90, passages[0]]
    for _ in range(120):
        parts = [prose(rng.randint(0, 40)) + rng.choice(passages)[rng.randint(0, 60):] for _ in range(rng.randint(1, 4))]
        texts.append(" ".join(parts))
    for text in rng.sample(texts[11:], 40):  # near copies: one character differs
        at = rng.randrange(len(text))
        texts.append(text[:at] + "X" + text[at + 1:])
    texts += texts[20:30]
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    assert removed(spark, rows) == plain_removal(rows)


def test_long_texts_are_searched_across_chunks(spark, monkeypatch):
    monkeypatch.setattr(repeats, "CHUNK", 257)
    rng = random.Random(5)
    text = "".join(rng.choices("abcdefgh ", k=3000))
    rows = [(1, text), (2, text[700:1900] + text[:1000]), (3, text)]
    assert removed(spark, rows) == plain_removal(rows)


def test_empty_tables_repeated_rows_and_other_columns(spark):
    assert removed(spark, []) == []
    text = "x" + "the same words again " * 4 + "and some others besides, to fill it up"
    docs = spark.createDataFrame([(7, text, 1, "a"), (7, text, 1, "a"), (None, text, 2, "b")], "doc_id long, text string, runs int, doc string")
    found = {(r["doc_id"], r["n_removed"]) for r in repeats.remove_repeats(docs).collect()}
    assert found == {(None, 0), (7, len(text))}
