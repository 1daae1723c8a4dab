"""Corpus operators on long, broken and unusual texts; all of them made up for the tests."""

import base64
import time

import pytest

from runwright.llm import decontaminate, main_text, personal, secrets

ITEM = "red green blue black white brown pink grey gold cyan lime navy teal plum rose mint sand wine snow coal"


def test_secret_scan_of_nested_headers_and_long_runs():
    find = secrets.secret_finder()
    nested = base64.urlsafe_b64encode(('{"a":' + "[" * 100_000).encode()).decode().rstrip("=")
    assert find(f"{nested}.eyJhIjoxfQ.abc") == []
    start = time.process_time()
    assert find("eyJ" * 350_000) == [] and find("eyJa.eyJa " * 100_000) == []
    assert time.process_time() - start < 5
    head = base64.urlsafe_b64encode(b'{"alg":"none"}').decode().rstrip("=")
    assert [s[0] for s in find(f"x {head}.eyJhIjoxfQ.abc y {head}.eyJhIjoxfQ.abc")] == ["web_token"] * 2


def test_personal_data_in_long_texts(spark):
    addresses = [f"10.0.{k % 256}.{k % 7}" for k in range(20_000)]
    docs = spark.createDataFrame([(1, "7" * 1_000_000), (2, " ".join(addresses)), (3, "1.2.3.4.5 12.13.14.15")], "doc_id long, text string")
    start = time.time()
    found = {r.doc_id: r.base for r in personal.find_personal_data(docs).collect()}
    assert time.time() - start < 60
    assert found[1] == [] and len(found[2]) == 20_000
    assert (found[2][-1].start, found[2][-1].end) == (len(" ".join(addresses[:-1])) + 1, len(" ".join(addresses)))
    assert [(s.start, s.end) for s in found[3]] == [(0, 7), (10, 21)]


def test_leaks_of_documents_with_the_same_or_no_key(spark):
    words = ITEM.split()
    docs = spark.createDataFrame([(7, " ".join(words[:9])), (7, " ".join(words[11:])), (None, " ".join(words[:9])), (None, ITEM)],
                                 "doc_id long, text string")
    items = spark.createDataFrame([(1, ITEM)], "item_id long, text string")
    assert [(r.doc_id, r.cover) for r in decontaminate.find_leaks(docs, items).collect()] == [(None, 1.0)]


ARTICLE = "<p>First paragraph, with clauses, that is long enough to count as text.</p>" * 4


@pytest.mark.parametrize("opening,closing", [
    ('<div class="content has-sidebar">', "</div>"), ('<div id="page" class="no-sidebar">', "</div>"),
    ('<div class="layout with-banner">', "</div>"), ('<form action="/">', "</form>"), ('<main><div class="has-comments">', "</div></main>")])
@pytest.mark.parametrize("tag", ["article", "div"])
def test_pages_named_after_their_layout(opening, closing, tag):
    side = '<div class="sidebar"><p>Other posts, more posts, and so on.</p></div><div id="comments"><p>Reader, says, things.</p></div>'
    page = f"<html><body>{opening}<{tag}>{ARTICLE}</{tag}>{side}{closing}</body></html>"
    assert main_text.main_text(page).split("\n") == ["First paragraph, with clauses, that is long enough to count as text."] * 4


def test_broken_pages():
    assert main_text.main_text(f"<article><![foo]>{ARTICLE}<![CDATA[ x > y ]]><![if IE]></article><![") .count("\n") == 3
    for part in ("<div>a", "<b><p>a</p>", "<div></i>a", "<a>a"):
        start = time.process_time()
        assert main_text.main_text(part * 10_000).count("a") == 10_000
        assert time.process_time() - start < 2, part
