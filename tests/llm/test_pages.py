"""Page operators on small pages made up for the tests."""

import base64
import hashlib
import time
from uuid import uuid4

import pytest

from tidemark.llm import html_text, url_reputation, warc
from tidemark.llm.shared import shared_folder

PAGE = """<html><head><title>Site</title><style>p{}</style></head><body><header>Site</header>
<nav><a href="/a">Home</a></nav><div class="content"><h2>A title</h2>
<p>First paragraph,  long enough to count as   text of the <a href="/x">article</a> on this page.<div class="ad-box">Buy &lt;now&gt;</div>
<form>Name <input></form><p>Short &amp; sweet.<br>Next<script>if (a < b) "</p>"</script></p></div>
<section id="comments"><p>I liked this article a lot, thank you so much for writing it.</p></section><footer>&copy; me</footer>"""


@pytest.fixture(scope="module")
def pages(spark):
    rows = [
        (3, "https://www.Example.com/en/1?q=1#top", PAGE, "x"), (1, "http://a.example.net/es/", PAGE, "x"), (2, None, None, "x"),
        (4, "http://a.example.net/es/", "", "x"), (5, "no address", "<p>" * 5000, "x"), (5, "no address", "<p>" * 5000, "x"), (None, "ftp://b.org", "é", None),
    ]
    return spark.createDataFrame(rows, "page_id long, url string, html string, text string")


def test_article_text(pages):
    text = "A title\nFirst paragraph, long enough to count as text of the article on this page.\nShort & sweet. Next"
    assert html_text.main_text(PAGE) == text
    assert html_text.main_text("<article><header><h1>T</h1></header><p>B <span class=ad>x</span>c</article><p>" + "other " * 99) == "T\nB c"
    found = html_text.extract_text(pages)
    assert [c for c in found.columns if c == "text"] == ["text"]
    assert sorted((r["page_id"] or 0, r["n_chars"]) for r in found.collect()) == [(0, 1), (1, len(text)), (2, 0), (3, len(text)), (4, 0), (5, 0), (5, 0)]
    assert html_text.extract_text(pages.where("false")).count() == 0


def test_words_in_tags_do_not_hide_an_article():
    story = "<h1>A title</h1>" + "<p>A paragraph that is long enough to count as text of the story on this page.</p>" * 3
    text = html_text.main_text(story)
    assert text.count("\n") == 3
    more = "<div class='sidebar'>Elsewhere on this site</div><p>" + "More text. " * 60
    for tag in ("div style='overflow:hidden'", "div data-role=hidden title='role=search'", "div class='content has-sidebar'", "div id=no-comments"):
        assert html_text.main_text(f"<{tag}>{story}</div>{more}").startswith(f"{text}\nMore text.")
    for tag in ("div class=modal", "div hidden", "form"):
        assert html_text.main_text(f"<{tag}><article>{story}</article></{tag.split()[0]}>") == text
        assert html_text.main_text(f"<{tag}>{story}</{tag.split()[0]}><p>Bye").startswith(text)
    comments = "<div class=comments><article class=comment><p>I liked this, thank you so much for writing it.</article></div>"
    assert html_text.main_text(story + comments) == text


def test_a_story_beside_article_cards():
    story = "".join(f"<p>Paragraph {i} of a story that is long enough to count as text on this page.</p>" for i in range(4))
    cards = "".join(f"<article><h3>Card {i}</h3><p>Read more</p></article>" for i in range(5))
    text = html_text.main_text(story)
    assert text.count("\n") == 3
    for page in (f"<div>{story}</div>{cards}", f"{cards}<div><h1>A title</h1>{story}</div>", f"<div>{story}</div><article><p>Read more</article>"):
        assert html_text.main_text(page).removeprefix("A title\n") == text
    assert html_text.main_text(f"<article>{story}</article><p>Written by a person who also wrote other things, some of them on this page.") == text


def test_faulty_markup_loses_no_text():
    story = "".join(f"<p>Paragraph {i} of a story that is long enough to count as text on this page.</p>" for i in range(4))
    text = html_text.main_text(story)
    for tag in ("<p class=it's>", "<p title=\"a\"\">", "<p title='a > b'>", "<p a = \"x\" b>", "<p \">", "<p a=>"):
        assert html_text.main_text(f"<article>{tag}It's the first line.</p>{story}It's done</article>") == f"It's the first line.\n{text}\nIt's done"
    linked = story.replace("<p>Paragraph 2", "<p><a href=/report>Read the whole report</a></p><p>Paragraph 2")
    assert "\nRead the whole report\n" in html_text.main_text(linked)
    assert html_text.main_text(f"<ul><li><a href=/>Home</a><li><a href=/b>News</a></ul>{story}") == text


@pytest.mark.parametrize(
    "page", ["<a {n}\"", "{n}<div>", "<div>{n}</b>", "<a href={n}'", "<script {n}\"", "<!--{n}", "<p a={n}=", "<svg>{n}<svg>", "<{n}a", "<a b='{n}\""]
)
def test_time_grows_with_the_page(page):
    part = page.replace("{n}", "")
    seconds = []
    for n in (10_000, 40_000):
        begin = time.process_time()
        html_text.main_text("<div>" * n + part * n if "</b>" in page else part * n)
        seconds.append(time.process_time() - begin)
    assert seconds[1] < 12 * seconds[0] + 0.5


def test_archive_round_trip(spark, pages):
    folder = f"{shared_folder(spark)}/captures-{uuid4().hex}"
    warc.write_archive(pages, folder)
    found = warc.read_captures(spark, folder, pages).collect()
    html = {r["page_id"]: (r["html"] or "").encode() for r in pages.collect()}
    assert len(found) == pages.count()
    for r in found:
        data = html[r["page_id"]]
        assert (r["payload_bytes"], r["payload_digest"]) == (len(data), base64.b32encode(hashlib.sha1(data).digest()).decode())
        assert r["payload"] == (data if r["record_type"] == "response" else None)
    kinds = sorted((r["page_id"] or 0, r["record_type"], r["refers_to"]) for r in found)
    assert kinds[:5] == [(0, "response", None), (1, "response", None), (2, "response", None), (3, "revisit", 1), (4, "revisit", 2)]
    assert [k[1:] for k in kinds[5:]] == [("response", None), ("revisit", 5)]
    one = spark.createDataFrame([("https://a.example.NET/es/#x",), ("http://nowhere.org/",)], "url string")
    assert sorted(r["page_id"] for r in warc.read_captures(spark, folder, one).collect()) == [1, 4]


def test_small_payloads_are_stored_each(spark, pages):
    folder = f"{shared_folder(spark)}/captures-{uuid4().hex}"
    warc.write_archive(pages.where("page_id in (2, 4)"), folder, least_bytes=1)
    assert {r["record_type"] for r in warc.read_captures(spark, folder, pages).collect()} == {"response"}


def test_rules_and_reputation(spark, pages):
    rules = [("allow", "com", "/"), ("block", "example.com", "/en/"), ("allow", "www.example.com", "/en/"), ("block", "net", "/es/")]
    labelled = [(f"http://{host}/{i}", int(i < bad)) for host, bad in (("x.bad.org", 30), ("y.fine.org", 1), ("few.fine.org", 0)) for i in range(40)]
    labelled += [("http://new.mixed.io/1", 1), (None, 1), ("http://z.org/", None)]
    outcomes = spark.createDataFrame(labelled, "url string, bad int")
    urls = spark.createDataFrame([(10, "http://x.bad.org/a"), (11, "http://few.fine.org/a"), (12, "http://new.mixed.io/2"), (13, "x://notnet/es/")], "page_id long, url string")
    judged = url_reputation.judge_urls(pages.select("page_id", "url").union(urls), outcomes, rules).collect()
    found = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in judged}
    assert len(judged) == 11
    assert found[3] == ("www.example.com", "/en/1", "www.example.com/en/", "allow")
    assert found[1] == ("a.example.net", "/es/", "net/es/", "block")
    assert found[2] == found[5] == ("", "", None, "allow")
    assert found[13][:3] == ("notnet", "/es/", None)
    assert (found[10][3], found[11][3], found[12][3]) == ("block", "allow", "allow")
    assert url_reputation.judge_urls(pages, outcomes.where("false"), []).where("verdict = 'block'").count() == 0
