"""Queries over the corpus tables against plain versions in Python."""

import hashlib
import os
import re
import zlib
from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest

from cardsentry.llm.decontamination import contaminated_documents
from cardsentry.llm.language_id import document_languages
from cardsentry.llm.packing import packed_documents
from cardsentry.llm.quality import document_quality
from cardsentry.llm.repeated_text import documents_without_repeats
from cardsentry.llm.url_filter import RULES, page_url_verdicts

WORD = re.compile(rb"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def documents(sf001):
    return {r["doc_id"]: r for r in pq.read_table(f"{sf001}/documents.parquet").to_pylist()}


def share(pairs):
    pairs = list(pairs)
    assert pairs
    return sum(a == b for a, b in pairs) / len(pairs)


def test_languages_of_held_out_documents(spark, sf001, documents):
    got = {r.doc_id: r for r in document_languages(spark, sf001).collect()}
    assert got.keys() == documents.keys()
    for i, r in got.items():
        assert r.held_out == (zlib.crc32(str(i).encode()) % 3 == 1) and 0 <= r.score <= 1
        assert (r.lang_pred == "und") == (not any(c.isalpha() for c in documents[i]["text"] or ""))
    assert share((r.lang_pred, documents[i]["lang"]) for i, r in got.items() if r.held_out and documents[i]["lang"] and r.lang_pred != "und") > 0.95


def test_quality_of_held_out_documents(spark, sf001, documents):
    labels = {r["doc_id"]: r["quality"] for r in pq.read_table(f"{sf001}/labels.parquet").to_pylist()}
    got = {r.doc_id: r for r in document_quality(spark, sf001).collect()}
    assert got.keys() == documents.keys()
    for i, r in got.items():
        assert r.held_out == (zlib.crc32(str(i).encode()) % 4 == 2) and 0 <= r.score <= 1 and r.predicted == (r.score >= 0.7)
    assert share((r.predicted, labels[i]) for i, r in got.items() if r.held_out and labels.get(i) is not None) > 0.9


def test_repeated_spans_and_checksums(spark, sf001, documents):
    seen, expected = set(), {}
    for i in sorted(documents):
        data = (documents[i]["text"] or "").encode()
        gone = np.zeros(len(data) + 1, dtype=bool)
        for at in range(len(data) - 99):
            string = hashlib.blake2b(data[at : at + 100], digest_size=16).digest()
            if string in seen:
                gone[at : at + 100] = True
            seen.add(string)
        kept = np.frombuffer(data, np.uint8)[~gone[:-1]].tobytes()
        spans = int((np.diff(gone.astype(int), prepend=0) == 1).sum())
        expected[i] = (len(data), int(gone.sum()), spans, hashlib.sha256(kept).hexdigest())
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in documents_without_repeats(spark, sf001).collect()} == expected


def test_pieces_hold_all_tokens(spark, sf001, documents):
    from tokenizers import Tokenizer

    model = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    pieces = defaultdict(list)
    for r in packed_documents(spark, sf001).collect():
        pieces[r.doc_id].append(r)
    assert pieces.keys() == documents.keys()
    for i, parts in pieces.items():
        ids = np.array(model.encode(documents[i]["text"] or "", add_special_tokens=False).ids + [1], dtype="<u4")
        at = 0
        for r in sorted(parts, key=lambda r: r.start):
            assert (r.start, r.doc_tokens, r.ids_crc32) == (at, len(ids), zlib.crc32(ids[at : at + r.length].tobytes()))
            at += r.length
        assert at == len(ids)


def test_documents_with_whole_benchmark_items_are_found(spark, sf001, documents):
    """Every document that holds all words of an item in order, and none without eight words of one."""
    items = [WORD.findall((r["text"] or "").encode().lower()) for r in pq.read_table(f"{sf001}/benchmark.parquet").to_pylist()]
    four = {tuple(words[k : k + 4]) for words in items for k in range(len(words) - 3)}
    found = {r.doc_id for r in contaminated_documents(spark, sf001).select("doc_id").distinct().collect()}
    assert found
    for i, r in documents.items():
        words = WORD.findall((r["text"] or "").encode().lower())
        text = b" " + b" ".join(words) + b" "
        if any(len(item) >= 8 and b" " + b" ".join(item) + b" " in text for item in items):
            assert i in found
        elif i in found:  # four of five words agree, so some four in a row do
            assert any(tuple(words[k : k + 4]) in four for k in range(len(words) - 3))


def test_rules_for_addresses(spark, sf001):
    def plain(url):
        if url is None or "://" not in url:
            return "", "", None, None
        rest = re.split(r"[?#]", url.split("://", 1)[1])[0]
        host, slash, path = rest.partition("/")
        host = re.sub("[A-Z]", lambda c: c[0].lower(), host)
        fits = [r for r in RULES if (host == r.host or host.endswith("." + r.host)) and (slash + path).startswith(r.path)]
        best = max(fits, key=lambda r: len(r.host + r.path), default=None)
        return host, slash + path, best and best.host + best.path, best and best.verdict

    pages = {r["page_id"]: r["url"] for r in pq.read_table(f"{sf001}/pages.parquet", columns=["page_id", "url"]).to_pylist()}
    got = {r.page_id: r for r in page_url_verdicts(spark, sf001).collect()}
    assert got.keys() == pages.keys()
    for i, r in got.items():
        host, path, rule, verdict = plain(pages[i])
        assert (r.host, r.path, r.rule) == (host, path, rule)
        assert r.verdict == verdict if rule else r.verdict in ("allow", "block")
