"""Addresses in links, written in other ways than the pages' own; the pages are made up for the test."""

import pytest

from cardsentry.llm.url_filter import judge_urls, without_dots


def test_written_forms_of_one_address_are_joined(spark):
    link = '<link rel="canonical" href="{}">'
    rows = [(1, "http://b.com/de/1", link.format("http://a.net/x?a=1&amp;b=2")), (2, "http://a.net/x?a=1&b=2", None), (3, "http://b.com/de/u/v", link.format("../../y")), (4, "http://b.com/y", None)]
    got = judge_urls(spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()
    assert {r.page_id: r.verdict for r in got} == dict.fromkeys(range(1, 5), "block")


@pytest.mark.parametrize("url, plain", [("http://a/b/../c", "http://a/c"), ("http://a/../../c?x=../y", "http://a/c?x=../y"), ("http://a/b/./c/..", "http://a/b/"), ("http://a", "http://a"), (None, None)])
def test_dots_in_paths(url, plain):
    assert without_dots(url) == plain
