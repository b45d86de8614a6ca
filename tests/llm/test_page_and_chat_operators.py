"""Vectors, urls, page texts, archives and transcripts on small made-up tables."""

import base64
import hashlib
import math
import time

import numpy as np
import pytest
import zstandard
from pyspark.sql import functions as F

from tidemark.llm import jobs, transcripts, warc
from tidemark.llm.impact_search import top_inner_products
from tidemark.llm.main_text import main_text, main_text_of
from tidemark.llm.url_reputation import host_reputation, judge_urls


@pytest.mark.parametrize("blocks", [(8192, 2048), (40, 3)])
def test_search_equals_brute_force(spark, monkeypatch, blocks):
    monkeypatch.setattr("tidemark.llm.impact_search.VECTOR_BLOCK", blocks[0])
    monkeypatch.setattr("tidemark.llm.impact_search.QUERY_BLOCK", blocks[1])
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(150, 12)).astype(np.float32)
    vectors[40:90] = vectors[40]  # one vector holds a third of the rows
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)]
    rows += [(200, None, "x"), (201, [1.0, None], "x"), (202, [math.nan] * 12, "x"), (203, [math.inf] * 12, "x")]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, score string")
    got = top_inner_products(table, F.col("vec_id") % 10 == 0).collect()
    whole = np.floor(vectors.astype(float) * 256).astype(int)
    want = set()
    for q in range(0, 150, 10):
        score = whole @ whole[q]
        best = sorted((-int(score[i]), i) for i in range(150) if i != q)[:5]
        want |= {(q, rank + 1, i, -s) for rank, (s, i) in enumerate(best)}
    assert {(r.query_id, r["rank"], r.vec_id, r.score) for r in got} == want and len(got) == len(want)
    assert top_inner_products(table.limit(0), F.lit(True)).count() == 0


def test_few_vectors_give_all_others(spark):
    table = spark.createDataFrame([(0, [1.0]), (1, [0.0]), (2, [])], "vec_id long, embedding array<double>")
    got = top_inner_products(table, F.col("vec_id") == 0).collect()
    assert [(r["rank"], r.vec_id, r.score) for r in sorted(got)] == [(1, 1, 0), (2, 2, 0)]


RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def pages(spark, urls):
    return spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id long, url string, n string")


def test_longest_rule_wins(spark):
    urls = {"http://A.Example.NET/en/x?y": ("a.example.net", "/en/x", "example.net/en/", "allow"),
            "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
            "http://example.net": ("example.net", "", None, "allow"),
            "http://badexample.com/de/": ("badexample.com", "/de/", None, "allow"),
            "https://example.com/de/#a": ("example.com", "/de/", "example.com/de/", "block"),
            "no scheme/net/": ("", "", None, "allow"), None: ("", "", None, "allow"), "": ("", "", None, "allow")}
    none = spark.createDataFrame([], "page_id long, bad boolean")
    got = {r.page_id: r for r in judge_urls(pages(spark, list(urls)), none, RULES).collect()}
    assert [(got[i].host, got[i].path, got[i].rule, got[i].verdict) for i in range(len(urls))] == list(urls.values())
    assert judge_urls(pages(spark, []), none, RULES).count() == 0


def test_hosts_shrink_towards_their_domain(spark):
    # Made-up hosts: bad.test with many bad pages, good.test with many good ones.
    urls = ["http://a.bad.test/"] * 40 + ["http://a.good.test/"] * 40 + ["http://b.bad.test/", "http://b.good.test/"]
    bad = spark.createDataFrame([(i, i < 40) for i in range(80)] + [(0, True)], "page_id long, bad boolean")
    share = {r.host: r for r in host_reputation(pages(spark, urls), bad).collect()}
    assert share["a.bad.test"].n == 40 and share["a.bad.test"].bad == 40
    assert share["a.bad.test"].bad_share > share["b.bad.test"].bad_share > 0.5 > share["b.good.test"].bad_share
    assert share["b.bad.test"].bad_at_least < share["a.bad.test"].bad_at_least < share["a.bad.test"].bad_share
    verdict = {r.host: r.verdict for r in judge_urls(pages(spark, urls), bad, {}).collect()}
    assert (verdict["a.bad.test"], verdict["a.good.test"]) == ("block", "allow")


def test_hosts_are_judged_by_the_text_of_their_pages(spark, tmp_path):
    # Made-up texts and hosts; the pages share their ids with documents of the other kind.
    good, bad = "Rivers carry {} stones to the sea", "Buy {} CHEAP!! pills### now###"
    tables = {
        "documents": spark.createDataFrame([(i, (good if i < 40 else bad).format(i)) for i in range(80)],
                                           "doc_id long, text string"),
        "labels": spark.createDataFrame([(i, int(i < 40), 0) for i in range(80)],
                                        "doc_id long, quality int, toxic int"),
        "pages": spark.createDataFrame(
            [(i, f"http://a.{'pills' if i < 40 else 'rivers'}.test/",
              f"<nav>Buy pills###</nav><p class='pills'>{(bad if i < 40 else good).format(i)}</p>") for i in range(80)],
            "page_id long, url string, html string")}
    for name, table in tables.items():
        table.write.parquet(str(tmp_path / f"{name}.parquet"))
    got = jobs.url_verdicts(spark, str(tmp_path)).collect()
    assert len(got) == 80
    assert {(r.host, r.verdict) for r in got} == {("a.pills.test", "block"), ("a.rivers.test", "allow")}


def test_main_text_leaves_the_rest_of_the_page_out():
    page = """<html><head><title>T</title><style>p{}</style></head><body><header><h1>Site</h1></header>
      <nav><a href=/>Home</a></nav><div class="cookie-notice">We use cookies</div><script>var a="</p>";</script>
      <div id=content><h2>Fish &amp; chips</h2><p>A long first <b>paragraph</b>,<br> with a
      <a href=x>link</a> in it.<p>Second<!-- gone --> one.<ul><li>x<li>y</ul><form>Name <input></form></div>
      <div class="sidebar"><p>Other</div><section id="comments"><p>I disagree</section><footer>&copy; me"""
    assert main_text(page) == ("Fish & chips\n\nA long first paragraph, with a link in it.\n\n"
                               "Second one.\n\nx\n\ny")
    article = "<body><div>" + "<a href=x>more news today</a>" * 9 + "</div><article><h1>H</h1><p>t</article>"
    assert main_text(article) == "H\n\nt"


@pytest.mark.parametrize("around", [
    'div style="overflow:hidden"', 'div aria-hidden="false"', 'div class="content has-sidebar"',
    'article class="post no-comments"', "form", 'div class="widget"'])
def test_main_text_survives_the_attributes_around_it(around):
    text = "A sentence of the article. " * 9
    page = f'<body><div class="site-footer">me</div><{around}><p>{text}</p><p hidden>no</p></{around.split()[0]}>'
    assert main_text(page) == text.strip()


def test_comments_longer_than_their_article_stay_out():
    page = f"<article><p>Short.</p></article><div class=comments><p>{'I disagree. ' * 50}</p></div>"
    assert main_text(page) == "Short."


@pytest.mark.parametrize("part", ["section id=comments", "div class=cookie-notice", "footer", "aside", "div class='related posts'"])
def test_marked_parts_never_win_over_unmarked_text(part):
    other = f"<{part}><p>{'Much longer than the article is. ' * 50}</p></{part.split()[0]}>"
    assert main_text(f"<body><div><h1>Fish</h1><p>A short article.</p></div>{other}</body>") == "Fish\n\nA short article."
    assert main_text(f"<body><form><div><p>A short article.</p></div>{other}</form></body>") == "A short article."
    assert main_text(f"<body><div></div>{other}</body>").startswith("Much longer")


def test_all_articles_side_by_side_stay():
    page = f"<body><nav>x</nav><article><p>{'One. ' * 90}</p></article><article><p>Two.</p></article></body>"
    assert main_text(page) == f"{('One. ' * 90).strip()}\n\nTwo."


@pytest.mark.parametrize("markup", ["<x>", "<b>", "<div>", "<p>", "<li>", "<nav>", "<td>", "<a href='", "<!--", "</i>", "<b></i>",
                                    "<div class=menu>"])
def test_long_pages_take_linear_time(markup):
    start = time.process_time()
    main_text(markup * (400_000 // len(markup)) + "</i>" * 50_000 + "text")
    assert time.process_time() - start < 12  # comparing each tag with all open ones would take minutes


def test_short_parts_beside_the_densest_element_stay():
    body = "".join(f"<p>{c * 300}</p>" for c in "abcdefghij")
    menu = "<div>" + "<a href=x>more news today</a> " * 9 + "</div>"
    page = f"<body>{menu}<div><h1>Title</h1><p>Short opening.</p><div>{body}</div><div><h2>Last</h2><p>End.</p></div></div>"
    assert main_text(page).split("\n\n") == ["Title", "Short opening.", *(c * 300 for c in "abcdefghij"), "Last", "End."]


def test_main_text_of_odd_pages(spark):
    odd = [None, "", "plain  text", "<", "<p", "a < b", "<![if x]>a<p>b", "<div " * 500, "<b>" * 3000 + "x", "</p></div>"]
    got = spark.createDataFrame(list(enumerate(odd)), "i int, html string").select("i", main_text_of("html").alias("t"))
    text = {r.i: r.t for r in got.collect()}
    assert [text[i] for i in (0, 1, 2, 5, 6, 8, 9)] == ["", "", "plain text", "a < b", "a\n\nb", "x", ""]


def test_archives_return_what_was_written(spark, tmp_path):
    long = "é" * 300_000
    rows = [(3, "http://a/ b\n", "same"), (1, None, "same"), (2, "http://c", None), (4, "http://d", ""),
            (5, "http://e", long), (1, None, "same"), (6, "http://f", "P*M\x18\0\0\0\0\r\n\r\n")]
    table = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("sha1", F.lit(1))
    warc.write_archives(table, str(tmp_path / "a"))
    got = warc.read_archives(spark, str(tmp_path / "a")).collect()
    assert len(got) == len(rows)
    for r in got:
        payload = (next(h for i, _, h in rows if i == r.page_id) or "").encode()
        assert r.payload_bytes == len(payload)
        assert r.payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert r.payload == (None if r.record_type == "revisit" else payload)
    assert {r.page_id: r.refers_to for r in got if r.record_type == "revisit"} == {3: 1, 4: 2}
    warc.write_archives(table.limit(0), str(tmp_path / "b"))
    assert warc.read_archives(spark, str(tmp_path / "b")).count() == 0


def test_an_archive_is_plain_zstandard():
    records = [f"record {i} of the archive, much like the others".encode() for i in range(300)]
    frames = list(warc.frames(iter(records), 4096, 1000))
    archive = frames[0] + b"".join(warc.SEPARATOR.encode() + f for f in frames[1:])
    assert list(warc.records(archive)) == records
    known = zstandard.ZstdCompressionDict(frames[0][8:])
    assert zstandard.ZstdDecompressor(dict_data=known).decompress(frames[7]) == records[6]


def test_turns_of_transcripts(spark):
    # Made-up chats; the second answer of the transcript below has no marker.
    labelled = [[("User: Why is that?", "user", True), ("", "user", False), ("Assistant: Because.", "assistant", True),
                 ("It is so.", "assistant", False), ("", "assistant", False), ("And why?", "user", True),
                 ("", "user", False), ("Like this.", "assistant", True)]] * 20
    table = spark.createDataFrame([(x,) for x in labelled], "lines array<struct<line:string,role:string,opens:boolean>>")
    model = transcripts.learn(table)
    chat = "### Human: How?\n\nAI: So.\nNote: more <|user|> text\n\n[Customer] What now?\n\nThat."
    want = [("user", "How?"), ("assistant", "So.\nNote: more <|user|> text"), ("user", "What now?"), ("assistant", "That.")]
    rows = spark.createDataFrame([(1, chat), (2, None), (3, " \n ")], "i int, t string")
    got = {r.i: r.found for r in rows.select("i", transcripts.parsed_turns("t", model).alias("found")).collect()}
    assert [(t.role, t.text) for t in got[1].turns] == want
    assert got[1].chat.startswith("<|user|>\nHow?\n<|end|>\n<|assistant|>\nSo.\nNote: more < |user|> text\n<|end|>")
    assert [(got[i].turns, got[i].chat) for i in (2, 3)] == [([], "")] * 2
    # Form feeds and Unicode line separators are part of the text.
    assert transcripts.turns_of("User: a\fb\u2028c\r\nd", model) == [{"role": "user", "text": "a\fb\u2028c\nd"}]
    assert transcripts.turns_of("User: hi\nBot: yes", transcripts.learn(table.limit(0))) == [
        {"role": "user", "text": "hi"}, {"role": "assistant", "text": "yes"}]
