"""Operators on web pages and vectors, on small invented rows."""

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from regforge.llm import nearest
from regforge.llm.addresses import judge
from regforge.llm.pages import UNSEEN, extract_pages, learn, main_text
from regforge.llm.warc import read_archives, with_revisits, write_archives

PAGE = """<html><head><title>t</title></head><body><header><h1>Site</h1></header><nav><a href="/">Home</a></nav>
<div id="cookie-notice">We use cookies on this site</div><div class="text"><h2>A  title</h2><p>Some words &amp; <i>more</i>
words that go on.</p><div class="ad">Buy now</div><ul><li>first item</li><li>second one</li></ul></div>
<div class="comments"><p>I liked this page a lot</p></div><script>var t = "</p>";</script><footer>2020</footer></body></html>"""


def test_main_text_leaves_menus_adverts_and_comments():
    assert main_text(PAGE, UNSEEN) == "A title\nSome words & more words that go on.\nfirst item\nsecond one"


@pytest.mark.parametrize("source, text", [(None, ""), ("", ""), ("<p>", ""), ("a < b", "a < b"), ("<nav>x</nav>", ""), ("<!-- a", "")])
def test_main_text_of_odd_pages(source, text):
    assert main_text(source, UNSEEN) == text


@pytest.mark.parametrize("wrapper", ['form action="./"', 'div class="content-sidebar-wrap"', 'div class="site right-sidebar"'])
@pytest.mark.parametrize("inner", ["article", "main", "div"])
def test_main_text_within_a_wrapper_with_a_telling_name(wrapper, inner):
    head, body = PAGE.split("<body>")
    body = body.replace('<div class="text">', f"<{inner}>").replace('</ul></div>', f"</ul></{inner}>").replace("</body></html>", "")
    source = f"{head}<body><{wrapper}>{body}</{wrapper.split()[0]}></body></html>"
    assert main_text(source, UNSEEN) == main_text(PAGE, UNSEEN)


@pytest.mark.parametrize("title", ['<header class="entry-header"><h2>A  title</h2></header>', '<div class="section-header"><h2>A  title</h2></div>', '<p class="notice-text">A title</p>'])
def test_titles_and_notes_within_an_article_stay(title):
    source = PAGE.replace('<div class="text"><h2>A  title</h2>', f"<article>{title}").replace("</ul></div>", "</ul></article>")
    assert main_text(source, UNSEEN) == main_text(PAGE, UNSEEN)


def test_formulas_stay_in_their_line():
    source = PAGE.replace("that go on.", "that go on with <math><mi>x</mi><mo>+</mo><mn>1</mn></math>.")
    assert "words that go on with x+1." in main_text(source, UNSEEN)


def test_comments_that_are_articles_stay_out():
    source = PAGE.replace('<div class="text">', "<article>").replace("</ul></div>", "</ul></article>").replace("<p>I liked this page a lot</p>", "<article>I liked this page</article>" * 9)
    assert main_text(source, UNSEEN) == main_text(PAGE, UNSEEN)


def test_pages_keep_their_other_columns(spark):
    pages = spark.createDataFrame([(1, PAGE, "x"), (2, None, "y")], "page_id long, html string, text string")
    assert {r["page_id"]: r["text"].count("\n") for r in extract_pages(pages).collect()} == {1: 3, 2: 0}
    assert extract_pages(pages.limit(0)).count() == 0


def test_weights_come_from_the_few_pages_that_mark_their_article(spark):
    rows = [("<div>some words</div>",)] * 3000 + [("<ARTICLE><p>some words</p></ARTICLE><div>others</div>",)] * 20
    weights = learn(spark.createDataFrame(rows, "html string"), 20, "html")
    assert weights["p"] == 3 and weights["div"] < 0


def test_archives_round_trip(spark, tmp_path):
    long = "é" * 2000
    rows = [(1, "http://a/\r\nb", long), (2, None, long), (3, "u", "short"), (4, "u", "short"), (5, "u", None), (None, "u", "z")]
    write_archives(with_revisits(spark.createDataFrame(rows, "page_id long, url string, html string")), str(tmp_path / "w"))
    back = {r["record_id"]: r for r in read_archives(spark, str(tmp_path / "w")).collect()}
    assert len(back) == 6
    first, second = back["<urn:page:1>"], back["<urn:page:2>"]
    assert (first["record_type"], first["refers_to"], first["payload"], first["payload_bytes"]) == ("revisit", "<urn:page:2>", None, 4000)
    assert second["payload"].decode() == long and first["payload_digest"] == hashlib.sha1(long.encode()).hexdigest()
    assert back["<urn:page:5>"]["payload"] == b"" and back["<urn:page:3>"]["record_type"] == "response"
    none = spark.createDataFrame([], "page_id long, url string, html string")
    write_archives(with_revisits(none), str(tmp_path / "none"))
    assert read_archives(spark, str(tmp_path / "none")).count() == 0
    wanted = read_archives(spark, str(tmp_path / "w"), payload=False).where("record_type = 'revisit'")
    assert [r["record_id"] for r in wanted.collect()] == ["<urn:page:1>"]


def test_longest_rule_wins_and_the_model_judges_the_rest(spark):
    urls = {
        "http://A.com/x?y": ("a.com", "/x", "com/", "allow"),
        "http://www.example.com/en/1": ("www.example.com", "/en/1", "www.example.com/en/", "allow"),
        "http://m.example.com/en/1#t": ("m.example.com", "/en/1", "example.com/en/", "block"),
        "http://b.net/es/": ("b.net", "/es/", "net/es/", "block"),
        "http://a.com": ("a.com", "", None, None),
        "nothing": ("", "", None, None),
    }
    judged = judge(spark.createDataFrame([(u, 7) for u in [*urls, None]], "url string, _text int"))
    got = {r["url"]: r for r in judged.collect()}
    assert all(r["_text"] == 7 for r in got.values()) and judge(judged.limit(0)).count() == 0
    for url, (host, path, rule, verdict) in urls.items():
        r = got[url]
        assert (r["host"], r["path"], r["rule"]) == (host, path, rule) and r["verdict"] == (verdict or r["verdict"])
    assert got[None]["host"] == "" and got[None]["verdict"] in ("allow", "block")


def test_model_tells_addresses_apart_that_no_rule_names(spark):
    rows = [(f"http://h{i}.com/news/story-{i}",) for i in range(60)] + [(f"http://h{i}.net/es/casino-{i}",) for i in range(60)]
    rows += [(f"http://k{i}.org/news/story-{i}",) for i in range(20)] + [(f"http://k{i}.org/casino-{i}",) for i in range(20)]
    judged = judge(spark.createDataFrame(rows, "url string")).where("rule is null").collect()
    assert len(judged) == 40 and sum((r["verdict"] == "allow") == ("news" in r["path"]) for r in judged) >= 38


def test_top_k_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(nearest, "PAGE", 64)
    x = np.random.default_rng(1).normal(size=(300, 8))
    x[50:90] = x[50]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(900, None), (920, [1.0, None]), (940, [float("nan")] * 8), (None, [1.0] * 8)]
    got = nearest.top_k(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 20 == 0, k=5).collect()
    whole = np.floor(64 * x).astype(int)
    want = set()
    for q in range(0, 300, 20):
        scores = whole @ whole[q]
        best = [i for i in np.lexsort((np.arange(300), -scores)) if i != q][:5]
        want |= {(q, rank + 1, int(i), int(scores[i])) for rank, i in enumerate(best)}
    assert set(map(tuple, got)) == want and len(got) == len(want)


def test_repeated_queries_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(nearest, "PAGE", 64)
    x = np.random.default_rng(2).normal(size=(300, 8))
    ids = [*range(300), 20, 20, 40, 41]
    rows = [(i, x[i].tolist()) for i in ids]
    got = nearest.top_k(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 20 == 0, k=5).collect()
    whole = np.floor(64 * x).astype(int)
    want = []
    for q in range(0, 300, 20):
        best = sorted((-int(whole[i] @ whole[q]), i) for i in ids if i != q)[:5]
        want += [(q, rank + 1, i, -score) for rank, (score, i) in enumerate(best)]
    assert sorted(map(tuple, got)) == want


def test_queries_are_not_broadcast_once_per_page(spark, monkeypatch):
    monkeypatch.setattr(nearest, "PAGE", 16)
    monkeypatch.setattr(nearest, "SHARES", 3)
    rng = np.random.default_rng(5)
    x = rng.normal(size=(200, 4))
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    found = nearest.top_k(rows, F.col("vec_id") % 20 == 0, k=5)
    whole = np.floor(64 * x).astype(int)
    want = []
    for q in range(0, 200, 20):
        scores = whole @ whole[q]
        order = [i for i in np.lexsort((np.arange(200), -scores)) if i != q][:5]
        want += [(q, r + 1, i, scores[i]) for r, i in enumerate(order)]
    assert sorted(tuple(r) for r in found.collect()) == want
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin [share" in plan and "BroadcastHashJoin" not in plan
