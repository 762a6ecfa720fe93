"""Patterns of page templates: inference, matching, and texts read by them.  All pages are made up for the tests."""

import random
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from cardsentry.llm.html_text import extract_text, infer_wrappers, main_text, tokens, wrapped_text
from cardsentry.llm.patterns import Matcher, aligned, folded, shown

streams = st.lists(st.sampled_from("abcd"), max_size=12)


def expression(pattern) -> str:
    """The same pattern for Python's own matcher."""
    return "".join(x if isinstance(x, str) else f"(?:{expression(x[1])}){x[0]}" for x in pattern)


@settings(max_examples=300, deadline=None)
@given(streams, streams, streams)
def test_a_pattern_fits_what_a_regular_expression_fits(a, b, c):
    pattern = aligned(folded(tuple(a)), folded(tuple(b)))
    matcher = Matcher(pattern)
    for stream in (a, b, c, a + b):
        positions = matcher.positions(stream)
        assert (positions is not None) == bool(re.fullmatch(expression(pattern), "".join(stream)))
        if positions is not None:
            assert [matcher.tokens[at] for at in positions] == stream


@settings(max_examples=300, deadline=None)
@given(streams, streams)
def test_an_aligned_pattern_fits_both_pages(a, b):
    matcher = Matcher(aligned(folded(tuple(a)), folded(tuple(b))))
    assert matcher.positions(a) is not None and matcher.positions(b) is not None


def test_differences_become_optional_and_repeated_groups():
    page = "<h1>T</h1>{}<ul>{}</ul>"
    pages = [page.format("", "<li>a<li>b"), page.format("<img src=x><div>d</div>", "<li>a</li><li>b</li><li>c</li>"), page.format("", "<li>a")]
    (wrapper,) = infer_wrappers(pages)
    assert shown(wrapper.pattern) == "h1 #text /h1 (div #text /div)? ul (li #text)+ /ul"


def test_nested_groups_match_in_bounded_time():
    pattern = ("+", ("a",))
    for _ in range(30):
        pattern = ("+", (("?", (pattern,)), ("?", ("a",))))
    assert Matcher((pattern, "b")).positions(["a"] * 300) is None


def test_the_slot_decides_not_the_path():
    """The notice and the text stand in the same kind of element; only their places in the template differ."""
    pages = [f"<div><p>Story {i} of the day</p></div><hr><div><p>All rights reserved</p></div>" for i in range(8)]
    wrappers = infer_wrappers(pages)
    odd = "<div><p>All rights reserved</p></div><hr><div><p>All rights reserved</p></div>"
    assert [main_text(p, wrappers) for p in pages] == [f"Story {i} of the day" for i in range(8)]
    assert main_text(odd, wrappers) == "All rights reserved"
    assert main_text(pages[0]) == "Story 0 of the day\nAll rights reserved"


def test_unlike_templates_get_wrappers_of_their_own():
    one = "<article><h1>A {0}</h1><p>Text {0}</p></article>"
    other = "<table><tr><td>k<td>{0}<tr><td>k<td>{0}</table><pre>Text {0}</pre>"
    wrappers = infer_wrappers([x.format(i) for i in range(3) for x in (one, other)])
    assert len(wrappers) == 2
    assert wrapped_text(list(tokens("<section>new</section>")), wrappers) is None


def test_a_rare_template_is_learned_from_the_pages_that_fit_no_wrapper(spark):
    """Its notice can only be told from the text once several of its pages are seen together."""
    usual = "<article><h1>Title</h1><p>Text {0}</p></article>"
    rare = "<section><h2>On {0}</h2><div>Story {0}</div><div>Send us your story</div></section>"
    rows = [(i, "http://a.example/x", usual.format(i)) for i in range(3000)] + [(i, "http://a.example/y", rare.format(i)) for i in range(3000, 3006)]
    random.Random(1).shuffle(rows)
    got = {r.page_id: r.text for r in extract_text(spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()}
    assert len(got) == 3006 and got[5] == "Title\nText 5"
    assert [got[i] for i in range(3000, 3006)] == [f"On {i}\nStory {i}" for i in range(3000, 3006)]


def test_no_pages(spark):
    assert extract_text(spark.createDataFrame([], "page_id bigint, url string, html string, text string, host string")).count() == 0
