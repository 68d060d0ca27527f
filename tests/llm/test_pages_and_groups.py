"""URL rules, main text, similar texts, near vectors and the pipeline."""

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from gondola.llm import main_text, near_vectors, similar_texts, url_rules


def test_longest_rule_decides(spark):
    rules = spark.createDataFrame([
        ("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/es/ok", "allow"), ("bad.net", "", "block"),
    ], url_rules.RULES)
    wanted = {
        "http://a.org": ("a.org", "", None, "allow"),
        "https://WWW.Example.ORG/es/1?q#f": ("www.example.org", "/es/1", "example.org/es/", "block"),
        "https://example.org/es/okay": ("example.org", "/es/okay", "example.org/es/ok", "allow"),
        "https://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "ftp://x.bad.net#top": ("x.bad.net", "", "bad.net", "block"),
        "no scheme": ("", "", None, "allow"), "": ("", "", None, "allow"), None: ("", "", None, "allow"),
        "http://" + "a." * 300 + "org/" + "x" * 50_000: ("a." * 300 + "org", "/" + "x" * 50_000, "org/", "allow"),
    }
    pages = spark.createDataFrame([(u,) for u in [*wanted, None]], "url string").withColumn("verdict", F.lit("clash"))
    judged = url_rules.judge_urls(pages, rules).collect()
    assert len(judged) == len(wanted) + 1
    for r in judged:
        assert (r["host"], r["path"], r["rule"], r["verdict"]) == wanted[r["url"]]
    assert url_rules.judge_urls(pages, rules.limit(0)).where("rule IS NULL AND verdict = 'allow'").count() == len(judged)


def test_main_text_leaves_out_what_pages_share(spark):
    page = (
        '<html><head><title>T</title><style>p{}</style></head><body><header><h2>Site</h2></header>'
        '<nav><ul><li>Menu</ul></nav><div class="x1">Call us today</div><article><h1>Title {n}</h1>'
        '<p>First <b>bold</b>&amp;\n more {n}<p>Second {n}<br>line<script>var a="</p>";</script></article>'
        '<div id="comments"><p>Nice {n}</p></div><form>Name <input></form><footer>&copy;</footer></body></html>'
    )
    rows = [(n, f"http://a.example.com/{n}", page.replace("{n}", f"n{n}")) for n in range(40)]
    rows += [(100, None, None), (101, "http://b.example.com", ""), (102, "x", "plain text"), (103, "http://c.example.com", "<p" + " a" * 50_000), (104, None, "<div>" * 5000 + "deep")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("text", F.lit("clash"))
    found = {r["page_id"]: r["text"] for r in main_text.main_text(pages).collect()}
    assert found[3] == "Title n3 First bold& more n3 Second n3 line"
    assert [found[i] for i in range(100, 105)] == ["", "", "plain text", "", "deep"]
    assert main_text.main_text(pages.limit(0)).count() == 0


def test_copied_pages_keep_their_text(spark):
    page = "<body><article><h1>Title {n}</h1><p>First {n}</p><p>Second {n}</p></article></body>"
    rows = [(n, "http://copies.example.com", page.replace("{n}", "same")) for n in range(100)]
    rows += [(n, "http://mixed.example.com", page.replace("{n}", f"n{max(n, 380)}")) for n in range(200, 400)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {r["page_id"]: r["text"] for r in main_text.main_text(pages).collect()}
    assert found[0] == "Title same First same Second same"
    assert found[200] == "Title n380 First n380 Second n380" and found[399] == "Title n399 First n399 Second n399"


def test_notices_on_few_pages_of_a_large_site_go(spark):
    page = "<body>{notice}<article><h1>Title {n}</h1><p>First {n}</p></article></body>"
    notice = '<div class="recall">Please return your kettle</div>'
    rows = [(n, "http://large.example.com", page.replace("{n}", f"n{n}").replace("{notice}", notice if n < 12 else "")) for n in range(400)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    assert {r["text"] for r in main_text.main_text(pages).collect()} == {f"Title n{n} First n{n}" for n in range(400)}


def main_texts(spark, pages):
    rows = [(i, url, page) for i, (url, page) in enumerate(pages)]
    found = main_text.main_text(spark.createDataFrame(rows, "page_id long, url string, html string"))
    return [r["text"] for r in found.orderBy("page_id").collect()]


@pytest.mark.parametrize("page", [
    "<html><head><title>T</title><body><article><h1>Title {n}</h1><p>Text {n}</article>",
    "<head><title>T</title><p>Title {n}<p>Text {n}",
    '<div class="content has-sidebar"><article><h1>Title {n}</h1><p>Text {n}</article></div>',
    '<div class="content has-sidebar"><h1>Title {n}</h1><p>Text {n}</div><div class="sidebar">Old {n}</div>',
    '<article><h1 class="entry-header">Title {n}</h1><p>Text <span class="search-term">{n}</span></article>',
    "<div>Call us</div><main><h1>Title {n}</h1><p>Text {n}</p></main>",
])
def test_names_of_elements_never_cost_the_article(spark, page):
    pages = [(f"http://a{n % 2}.example.com", page.replace("{n}", f"n{n}")) for n in range(3)]
    assert main_texts(spark, pages) == [f"Title n{n} Text n{n}" for n in range(3)]


@pytest.mark.parametrize("size", [2, 9, 12])
def test_sites_of_any_size_follow_one_rule(spark, size):
    page = "<div>Our shop is closed</div><div><h2>Summary</h2><p>Story of {n}, told at length</p></div>"
    pages = [("http://a.example.com", page.replace("{n}", f"n{n}")) for n in range(size)]
    assert main_texts(spark, pages) == [f"Summary Story of n{n}, told at length" for n in range(size)]


def shingle_sets(texts):
    hashes = similar_texts.WordHashes()
    return [set(similar_texts.shingles(t or "", hashes).tolist()) for t in texts]


@pytest.fixture(scope="module")
def made_up_texts():
    draw = random.Random(2)
    word = lambda: "".join(draw.choices("abcdefgh", k=4))
    texts = []
    for _ in range(40):
        base = [word() for _ in range(draw.randint(3, 150))]
        for _ in range(draw.randint(1, 6)):
            copy = list(base)
            for _ in range(draw.randint(0, 4)):
                copy[draw.randrange(len(copy))] = word()
            texts.append(" ".join(copy))
    return [*texts, *texts[:5], None, None, "", "!!", "!!", "??", "short", "Short"]


def test_similar_texts_equal_brute_force(spark, made_up_texts, monkeypatch):
    monkeypatch.setattr(similar_texts, "BLOCK_TEXTS", 3)  # groups span several blocks
    sets = shingle_sets(made_up_texts)
    docs = spark.createDataFrame(list(enumerate(made_up_texts)), "doc_id long, text string")
    found = {r["doc_id"]: r for r in similar_texts.join_similar(docs).collect()}
    group = list(range(len(sets)))
    links = [set() for _ in sets]
    for a in range(len(sets)):
        for b in range(a):
            same = made_up_texts[a] == made_up_texts[b] and made_up_texts[a]
            near = sets[a] and sets[b] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])
            if same or near:
                group = [group[b] if g == group[a] else g for g in group]
                if not same:
                    links[a].add(made_up_texts[b])
                    links[b].add(made_up_texts[a])
    first = {g: min(i for i, other in enumerate(group) if other == g) for g in group}
    assert {i: r["group_id"] for i, r in found.items()} == {i: first[g] for i, g in enumerate(group)}
    assert {i: r["n_links"] for i, r in found.items()} == {i: len(n) for i, n in enumerate(links)}


@pytest.mark.parametrize("block", [0, 1])
def test_links_count_once_beside_an_empty_block(spark, block):
    text = " ".join(f"w{i}" for i in range(100))
    rows = [(b"group", key, 2, block, t) for key, t in ((b"a", text), (b"b", text + " more"))]
    texts = spark.createDataFrame(rows, "candidates binary, key binary, blocks int, block int, text string")
    links = similar_texts.compare_candidates(texts).groupBy("key").agg(F.sum("n_links").alias("n")).collect()
    assert [r["n"] for r in links] == [1, 1]


def test_one_of_similar_texts_stays_whole(spark, made_up_texts):
    rows = [*enumerate(made_up_texts), (0, made_up_texts[0]), (None, made_up_texts[0]), (999, "alone " * 9)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumns({"key": F.lit("k"), "kept_id": F.lit(1)})
    left = similar_texts.drop_similar(docs)
    assert left.columns == docs.columns
    groups = similar_texts.join_similar(docs).where("text_key IS NOT NULL").select("group_id").distinct().count()
    assert left.where("text <> ''").count() == groups
    assert left.where("text IS NULL OR text = ''").count() == 3
    assert similar_texts.drop_similar(docs.limit(0)).count() == 0


def test_pruning_keeps_pairs_at_the_threshold():
    for compared in range(25, 126, 25):
        assert similar_texts.fewest_matches(compared) < 0.8 * compared
    assert similar_texts.fewest_matches(125) > 60


def test_near_vectors_equal_brute_force(spark):
    draw = np.random.default_rng(4)
    centres = draw.standard_normal((60, 16))
    vectors = [(centres[i % 60] + 0.12 * draw.standard_normal(16)).tolist() for i in range(600)]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [float("inf")] + [1.0] * 15, [1.0, 2.0], [2.0, 4.0], vectors[0], vectors[0]]
    rows = list(enumerate(vectors + odd))
    found = near_vectors.group_near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), passes=12, window=150)
    found = {r["vec_id"]: r for r in found.collect()}
    units = np.array([*vectors, vectors[0], vectors[0]])
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    linked = units @ units.T >= 0.95
    np.fill_diagonal(linked, False)
    ids = [*range(600), 607, 608]
    counts = np.array([found[i]["n_links"] for i in ids])
    assert (counts <= linked.sum(axis=1)).all() and counts.sum() >= 0.99 * linked.sum()
    assert found[607]["component_id"] == found[0]["component_id"] == found[608]["component_id"]
    assert all(found[i]["n_links"] == 0 and found[i]["component_id"] == i for i in range(600, 605))
    assert found[606]["component_id"] == 605


def test_links_of_a_group_larger_than_the_windows(spark, monkeypatch):
    monkeypatch.setattr(near_vectors, "BLOCK_VECTORS", 300)
    draw = np.random.default_rng(6)
    vectors = draw.standard_normal(32) + 0.2 * draw.standard_normal((1500, 32))
    rows = [(i, v.tolist()) for i, v in enumerate([*vectors, vectors[0]])]
    found = near_vectors.group_near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), window=50)
    found = {r["vec_id"]: r for r in found.collect()}
    units = np.array([v for _, v in rows])
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    linked = (units @ units.T >= 0.95).sum(axis=1) - 1
    assert linked.mean() > 500
    assert [found[i]["n_links"] for i in range(len(rows))] == linked.tolist()


def test_pipeline_on_odd_documents(spark, tmp_path):
    # Made-up documents; the address and number are invented.
    text = "the man went with his dog to that old house where they had been living for years and would sleep"
    rows = [(1, text, "en", "a", 10), (2, text, "en", "b", 10), (3, text + " well", None, None, None),
            (4, None, "en", "a", 0), (5, "123 !", "en", "a", 5), (6, "write to x@mail.example.org about this other thing", "en", "a", 3),
            (6, "write to x@mail.example.org about this other thing", "en", "a", 3)]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    docs = spark.createDataFrame(rows, schema)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    known = corpus_pipeline.keep_known_languages(spark, docs, "")
    assert known.columns == docs.columns and known.count() == 5
    single = corpus_pipeline.keep_one_of_similar(spark, known, "")
    assert sorted(r["doc_id"] for r in single.collect()) == [1, 6]
    masked = {r["doc_id"]: r for r in corpus_pipeline.mask_private(spark, single, "").collect()}
    assert masked[1]["text"] == text and masked[6]["text"] == "write to [EMAIL] about this other thing"
    assert masked[6]["n_chars"] == len(masked[6]["text"])
    assert sorted(r["doc_id"] for r in corpus_pipeline.run(spark, str(tmp_path)).collect()) == [1, 6]
    assert os.path.isdir(tmp_path / "documents.parquet")
    empty = spark.createDataFrame([], schema)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, empty, "").count() == 0
