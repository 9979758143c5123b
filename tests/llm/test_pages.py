from __future__ import annotations

import uuid

import pytest

from stockroom.llm import main_text, warc
from stockroom.session import checkpoint_dir

# A made-up page with the usual surroundings of an article.
PAGE = """<html><head><title>T</title><script>var a="</p>";</script></head><body class="with-sidebar">
<header><h1>Site</h1></header><nav><ul><li><a>Home</a></li></ul></nav>
<div class="cookie-banner"><p>We use cookies, as all do. Accept them, please, all of them.</p></div>
<div><div class="content"><h2>Title &amp; more</h2><p><b>First,   a sentence.<br>It goes on, and on.<p>Short.</p>
<ul><li>one<li>two</ul><p>Last &#233;, with marks. Good.</p></div><div class="sidebar"><p>Side, text. More.</p></div>
<section id="comments"><p>I agree, really. Nice, nice.</p></section></div><form>Sign up</form><footer>(c)</footer></body>"""


def test_main_text_is_the_article(spark):
    expected = "Title & more\nFirst, a sentence. It goes on, and on.\nShort.\none\ntwo\nLast é, with marks. Good."
    rows = [(1, PAGE), (2, None), (3, ""), (4, "<p>only"), (5, "<nav>menu</nav>"), (6, "<div" * 50), (7, "plain text")]
    found = main_text.extract(spark.createDataFrame(rows, "page_id long, html string")).orderBy("page_id").collect()
    assert [r["text"] for r in found][:5] == [expected, "", "", "only", ""]
    assert found[6]["text"] == "plain text"


LONG = "A long sentence, with marks, that goes on and on, as articles do. " * 30


def test_articles_are_kept_whole():
    inner = f"<article><h1>Title</h1><p>Lead</p><div class='body'><p>{LONG}</p><p>{LONG}</p></div></article>"
    whole = ["Title", "Lead", LONG.strip(), LONG.strip()]
    assert main_text.main_text(f"<body><div>Menu</div>{inner}</body>").split("\n") == whole
    # One section holds far more than nine tenths of the text.
    short = f"<section><h2>Short</h2><p>{LONG[:300]}</p></section>"
    sections = f"<nav>Menu</nav><div><section><p>{LONG * 9}</p></section>{short}</div>"
    assert main_text.main_text(sections).split("\n") == [(LONG * 9).strip(), "Short", LONG[:300].strip()]


def test_marks_around_an_article_do_not_drop_it():
    surroundings = f"<div class='sidebar'><p>Side, text.</p></div><div id='comments'><p>{LONG}</p><p>{LONG}</p></div>"
    for name in ("content has-sidebar", "post comments-open"):
        for tag in ("article", "main"):
            page = f"<p>Stray line.</p><div class='{name}'><{tag}><h1>Title</h1><p>{LONG}</p></{tag}></div>"
            assert LONG.strip() in main_text.main_text(page)
        page = f"<p>Stray line.</p><div class='{name}'><h1>Title</h1><p>{LONG}</p><div class='share'>Share</div></div>"
        found = main_text.main_text(page).split("\n")
        assert found[-2:] == ["Title", LONG.strip()]
    page = f"<article><h1>Title</h1><p>{LONG}</p></article>{surroundings}"
    assert main_text.main_text(page).split("\n") == ["Title", LONG.strip()]


def test_heads_may_lack_their_tags():
    pixel = "<noscript><img src='x'>No script</noscript>"
    for head in ("<head><title>T</title>", "<title>T</title>", f"<head>{pixel}<title>T</title><meta charset='utf-8'>"):
        for body in ("<body>", ""):
            for start, end in (("<p>", "</p>"), ("<article><p>", "</article>"), ("", "")):
                page = f"<html>{head}{body}{start}{LONG}{end}</html>"
                assert main_text.main_text(page) == LONG.strip()


def test_pages_may_leave_any_number_of_tags_open():
    for tag in ("<div>", "<b>", "<article>", "<p><b>"):
        # Steps that grew with the square of the depth would take minutes here.
        assert len(main_text.main_text(f"{tag}Some, text. " * 50_000)) > 500_000


def test_archives_give_back_every_page(spark):
    pages = [(1, "http://a/ä", "<p>" + "x" * 5000), (2, None, None), (3, "http://b", ""), (4, "c", "é\r\n\r\n\n"), (5, "d", "é\r\n\r\n\n")]
    path = f"{checkpoint_dir(spark)}/archives-{uuid.uuid4().hex}"
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string").repartition(2), path)
    found = {r["page_id"]: r for r in warc.read_archives(spark, path).collect()}
    refers = {2: 3, 4: 5}
    assert {i: r["refers_to"] for i, r in found.items() if r["record_type"] == "revisit"} == refers
    for page, url, html in pages:
        payload = (html or "").encode()
        record = found[page]
        assert (record["url"], record["payload_bytes"]) == (url, len(payload))
        assert record["payload_digest"] == warc.payload_digest(payload)
        assert page in refers or bytes(record["payload"]) == payload


def test_damaged_records_are_refused():
    good = warc.record(1, "u", b"text", None, "2024-01-01T00:00:00Z")
    assert warc.parse(good)["payload"] == b"text"
    for bad in (good[:-1], good.replace(b"text\r\n\r\n", b"TEXT\r\n\r\n"), good.replace(b"WARC/1.1", b"WARC/9.9")):
        with pytest.raises(ValueError):
            warc.parse(bad)
