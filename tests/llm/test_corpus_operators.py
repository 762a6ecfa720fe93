"""The corpus operators against plain versions, on small texts made up for the tests."""

import hashlib
import itertools
import math
import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from cardsentry.llm.components import connected_components
from cardsentry.llm.decontamination import benchmark_overlaps
from cardsentry.llm.html_text import extract_text, infer_wrappers, main_text
from cardsentry.llm.language_id import identify_languages, learn_languages
from cardsentry.llm.language_model import score_texts
from cardsentry.llm.near_duplicates import near_duplicates
from cardsentry.llm.packing import best_fit, pack_documents
from cardsentry.llm.quality import learn_neighbours, score_quality
from cardsentry.llm.repeated_text import remove_repeated_text
from cardsentry.llm.url_filter import judge_urls

WORDS = [f"{a}{b}" for a in ("ba", "ko", "lu", "mi", "ser", "ton", "vi", "za") for b in ("der", "fo", "gan", "ne", "ris", "tu", "wo", "xa", "é", "ß")]
ODD = [None, "", "  \n ", "x", "a b", " ", "12 34 !!"]


def prose(seed, n):
    return " ".join(random.Random(seed).choices(WORDS, k=n))


@pytest.fixture(scope="module")
def texts():
    rng, base = random.Random(1), [prose(i, 120) for i in range(12)]
    near = []
    for i in range(10):  # copies of one text with one word in sixty replaced
        words = base[0].split()
        for _ in range(2):
            words[rng.randrange(len(words))] = "changed"
        near.append(" ".join(words))
    shared = [f"{prose(50 + i, 30)} {base[3][:300]} {prose(70 + i, 30)}" for i in range(4)]
    return [*ODD, *base, *near, *shared, base[1], base[1], "again " * 300, prose(99, 6000)]


@pytest.fixture(scope="module")
def documents(spark, texts):
    # Columns with the names of results must not disturb them.
    rows = [(i, t, "de", i) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, score string, node bigint")


def test_near_duplicates_equal_all_pairs(documents, texts):
    def shingles(text):
        w = re.findall("[^\x20\x09-\x0d]+", (text or "").lower())
        return {tuple(w[i : i + 3]) for i in range(len(w) - 2)} if len(w) > 2 else {tuple(w)} if w else set()

    sets, part = [shingles(t) for t in texts], list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
            low, high = sorted((part[a], part[b]))
            part = [low if p == high else p for p in part]
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates(documents, shingle_words=3, percent=85).collect()}
    assert got == {i: (len(s), part[i], part[i] == i) for i, s in enumerate(sets)}


def test_links_inside_a_large_group_of_one_template(spark):
    rng, template, texts = random.Random(4), [f"w{i}" for i in range(300)], []

    def changed(words, places, name):
        return [f"{name}x{i}" if i in places else w for i, w in enumerate(words)]

    for i in range(600):  # two relatives that are closer to each other than to most of the group
        one = changed(template, rng.sample(range(0, 300, 4), 7), f"a{i}")
        texts += [one, changed(one, rng.sample(range(2, 300, 4), 7), f"b{i}")]
    number = {}
    has = np.zeros((len(texts), 60000), np.float32)
    for i, words in enumerate(texts):
        has[i, [number.setdefault(s, len(number)) for s in zip(words, words[1:], words[2:])]] = 1
    common, part = has @ has.T, np.arange(len(texts))
    for a, b in np.argwhere(100 * common >= 85 * (2 * 298 - common)):
        part[np.isin(part, (part[a], part[b]))] = min(part[a], part[b])
    table = spark.createDataFrame([(i, " ".join(words)) for i, words in enumerate(texts)], "doc_id bigint, text string")
    got = {r.doc_id: r.component_id for r in near_duplicates(table, shingle_words=3, percent=85).collect()}
    assert got == dict(enumerate(part.tolist()))


def test_repeated_text_equals_a_scan_of_all_strings(documents, texts):
    seen, expected = set(), {}
    for i, text in enumerate(texts):
        data = (text or "").encode()
        gone = np.zeros(len(data), dtype=bool)
        for at in range(len(data) - 99):
            if data[at : at + 100] in seen:
                gone[at : at + 100] = True
            seen.add(data[at : at + 100])
        expected[i] = (len(data), int(gone.sum()), bytes(np.frombuffer(data, np.uint8)[~gone]))
    got = {r.doc_id: (r.n_bytes, sum(s.end - s.start for s in r.removed), bytes(r.kept)) for r in remove_repeated_text(documents).collect()}
    assert got == expected


def test_packing_is_an_exact_round_trip(documents, texts):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    model = Tokenizer.from_file(path)
    pieces, windows = {}, {}
    for r in pack_documents(documents, path, window=256).collect():
        pieces.setdefault(r.doc_id, []).append((r.start, np.frombuffer(r.ids, "<u4").tolist()))
        windows.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for i, text in enumerate(texts):
        ids = [x for _, part in sorted(pieces[i]) for x in part]
        assert ids == model.encode(text or "", add_special_tokens=False).ids + [1]
    for parts in windows.values():
        ends = [0, *itertools.accumulate(n for _, n in sorted(parts))]
        assert [at for at, _ in sorted(parts)] == ends[:-1] and ends[-1] <= 256


def test_at_most_one_window_has_room_left():
    lengths = [random.Random(3).randrange(1, 700) for _ in range(500)]
    used = [sum(p.length for p in w) for w in best_fit(lengths, 256)]
    assert sum(used) == sum(lengths) and sum(n < 256 for n in used) <= 1


def test_word_counts_of_the_language_model(documents, texts):
    words = {i: re.findall("[^\x20\x09-\x0d]+", (t or "")) + [None] for i, t in enumerate(texts)}
    learned = [i for i in words if zlib.crc32(str(i).encode()) % 3]
    seen = [w for i in learned for w in words[i]]
    count = {w: seen.count(w) for w in set(seen)}
    rows = score_texts(documents, F.crc32(F.col("doc_id").cast("string")) % 3 != 0, states=2, rounds=2, most_symbols=20, most_known=40).collect()
    assert len(rows) == len(texts)
    for r in rows:
        base = sum(math.log10((count.get(w, 0) + 0.1) / (len(seen) + 0.1 * (len(count) + 1))) for w in words[r.doc_id])
        assert r.base_score == pytest.approx(base) and r.n_tokens == len(words[r.doc_id]) and r.train_tokens == len(seen)
        assert r.n_known == sum(w in count for w in words[r.doc_id]) and r.score < 0


def test_languages_and_spans(spark):
    one, two = "the house stands near the old river and the bridge ", "дом стоит у старой реки и моста "
    train = spark.createDataFrame([(one * 5, "en"), (two * 5, "ru"), (None, "en"), ("x", None)], "text string, lang string")
    rows = spark.createDataFrame([(1, one), (2, two), (3, one * 2 + two), (4, None), (5, "12 !!"), (6, "")], "doc_id bigint, text string")
    got = {r.doc_id: r for r in identify_languages(rows, learn_languages(train)).collect()}
    assert [got[i].lang_pred for i in range(1, 7)] == ["en", "ru", "en", "und", "und", "und"]
    assert [s.lang for s in got[3].spans] == ["en", "ru"] and got[3].spans[1].start == len(one) * 2


def test_quality_votes(spark):
    rows = [(i, prose(i, 40) if i % 2 else prose(i, 40).upper().replace(" ", "!! "), i % 2) for i in range(60)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, label int")
    got = {r.doc_id: r.score for r in score_quality(table.unionByName(spark.createDataFrame([(99, None, None)], table.schema)), learn_neighbours(table.where("doc_id < 40"))).collect()}
    assert all((got[i] >= 0.7) == bool(i % 2) for i in range(40, 60)) and 0 <= got[99] <= 1


def test_passages_with_replaced_words_are_found(spark):
    item = prose(5, 30)
    worn = " ".join("other" if i % 7 == 3 else w for i, w in enumerate(item.split()))
    docs = spark.createDataFrame([(1, f"{prose(8, 50)} {worn} {prose(9, 50)}"), (2, prose(10, 100)), (3, None), (4, item)], "doc_id bigint, text string")
    items = spark.createDataFrame([(7, item), (8, None), (9, "")], "item_id bigint, text string")
    assert {(r.doc_id, r.item_id) for r in benchmark_overlaps(docs, items).collect()} == {(1, 7), (4, 7)}
    assert benchmark_overlaps(docs, items.limit(0)).count() == 0


def test_article_text_without_its_surroundings(spark):
    page = "<html><body><nav><ul><li>Menu</li><li>More</li></ul></nav><article><h1>Title {0}</h1><p>One &amp; <b>two</b>\n {0}</p><div class='comments'>Nice</div></article><footer>End</footer>"
    rows = [(i, "http://a.example/x", page.format(i)) for i in range(4)] + [(8, None, None), (9, "http://a.example/y", "")]
    got = {r.page_id: r.text for r in extract_text(spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()}
    assert got == {**{i: f"Title {i}\nOne & two {i}" for i in range(4)}, 8: "", 9: ""}


def test_pages_with_and_without_an_article_on_one_host(spark):
    pages = ["<article><p>Text {0}</p></article>", "<div class='content'><p>Text {0}</p></div>"]
    rows = [(i, "http://a.example/x", pages[i % 2].format(i)) for i in range(40)]
    got = {r.page_id: r.text for r in extract_text(spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()}
    assert got == {i: f"Text {i}" for i in range(40)}


@pytest.mark.parametrize("page", [
    "<body class='has-sidebar'><div><p>Text</p></div></body>",
    "<body class='sidebar'><div><p>Text</p></div></body>",
    "<div class='content no-comments'><p>Text</p></div>",
    "<article class='post share-enabled'><p>Text</p></article><div class='share'>Send</div>",
    "<div class='post'><p>Text</p></div><article><h3>Another story</h3></article>",
    *(f"<div class='post'><p>Text</p></div><div class='{name}'><p>Something else</p></div>" for name in ("comment-list", "cookie-banner", "site-footer", "main-nav", "ad-slot", "related_posts")),
    "<div class='widget'><article><p>Text</p><div class='ad'>Buy</div></article></div><p>More</p>",
])
def test_class_names_around_an_article_do_not_hide_it(page):
    assert main_text(page) == "Text"


def test_teasers_of_other_articles_are_left_out():
    teaser = "<article><h3>More</h3><p>Some</p></article>"
    for around in ("{}", "<div class='related-posts'>{}</div>", "<aside>{}</aside>"):
        assert main_text("<div class='post'><p>The text of this page</p></div>" + around.format(teaser)) == "The text of this page"


def test_notices_in_the_same_slot_as_the_text_are_left_out():
    pages = [f"<div><p>We use cookies</p><p>Text {i}</p></div>" for i in range(6)]
    assert [main_text(p, infer_wrappers(pages)) for p in pages] == [f"Text {i}" for i in range(6)]


def test_blocked_addresses_pass_their_verdict_to_aliases(spark):
    link = '<link rel="canonical" href="{}">'
    rows = [(1, "http://a.net/x", link.format("http://b.com/de/1")), (2, "http://c.net/x", link.format("http://a.net/x")), (3, "http://d.net/x", None), (4, "http://E.org/x?q#f", ""), (5, None, None), (6, "none", None)]
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()}
    assert [got[i][3] for i in range(1, 7)] == ["block", "block", "allow", "allow", "allow", "allow"]
    assert got[4] == ("e.org", "/x", "org/", "allow") and got[5][:3] == ("", "", None)


def test_components_of_a_long_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(1, 40)] + [(100, i) for i in range(101, 150)] + [(7, 7), (None, 3)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a bigint, b bigint")).collect()}
    assert got == {**{i: 1 for i in range(1, 41)}, **{i: 100 for i in range(100, 150)}}


def test_empty_tables_give_no_rows(spark):
    none = spark.createDataFrame([], "doc_id bigint, text string")
    assert near_duplicates(none).count() == remove_repeated_text(none).count() == score_texts(none, F.lit(True), rounds=1).count() == 0
