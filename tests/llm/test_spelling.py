"""Spelling variants against a plain search over made-up words."""

import random
import re
from collections import Counter

from gondola.llm import spelling


def near(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    short, long = sorted((a, b), key=len)
    start = next((i for i, (x, y) in enumerate(zip(short, long)) if x != y), len(short))
    return short[start + (len(a) == len(b)):] == long[start + 1:]


def plain_groups(texts):
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    counts = Counter(w.translate(lower) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    words = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    forms, rows = {}, {}
    for word, n in words.items():
        others = sorted((-words[o], o) for o in words if near(word, o))
        forms[word] = others[0][1] if others and -others[0][0] >= 2 * n else None
        rows[word] = (forms[word], n, len(others), words.get(forms[word]))
    for word in words:
        root = word
        while forms[root]:
            root = forms[root]
        rows[word] += (root,)
    return rows


def groups(spark, texts):
    docs = spark.createDataFrame([(t, 1) for t in texts], "text string, n int")
    return {r["word"]: (r["form"], r["n"], r["n_near"], r["form_n"], r["root"]) for r in spelling.group_variants(docs).collect()}


def made_up_texts():
    rng = random.Random(2)
    words = ["".join(rng.choices("abÀß", k=rng.randint(4, 6))) for _ in range(260)]
    words += ["x" * 3000, "x" * 2999, "aaaaa", "aaaaaa", "aaaaaaa", "Abcde", "ABCDE", "àbcde"]
    texts = [None, "", "!!", "l'été abcde-abcde", *words, *words]
    return texts + [" ".join(rng.choices(words, weights=[i**3 for i in range(len(words))], k=120)) for _ in range(60)]


def test_equals_a_plain_search(spark):
    texts = made_up_texts()
    wanted = plain_groups(texts)
    assert len(wanted) > 100 and sum(r[0] is not None for r in wanted.values()) > 20
    assert groups(spark, texts) == wanted


def test_words_with_one_beginning_are_indexed_in_parts(spark, monkeypatch):
    monkeypatch.setattr(spelling, "INDEXED", 3)
    monkeypatch.setattr(spelling, "SEARCHED", 5)
    texts = made_up_texts()
    assert groups(spark, texts) == plain_groups(texts)


def test_texts_without_words(spark):
    assert groups(spark, []) == groups(spark, [None, "", "a b c 1234567"]) == {}
