"""Drawing by importance against a plain version; the texts are made up for the test."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

from cardsentry.llm.resampling import resample, runs_pattern, word_runs

WORDS = "river house BRIDGE old-new stone3 été 東京 walk, run. (sing)".split()
ODD = [None, "", " .,! ", "one", "Two words", "a\x00b\tc\nd", "repeat " * 400, "É é"]


def plain_runs(text, most=3):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", lower)
    return len(words), [" ".join(words[i : i + k]) for k in range(1, most + 1) for i in range(len(words) - k + 1)]


def texts(n, seed):
    rng = random.Random(seed)
    return [" ".join(rng.choices(WORDS, k=rng.randrange(60))) for _ in range(n)]


def test_every_run_of_words_is_found_once():
    for most in (1, 2, 3, 4):
        for text in [*ODD, *texts(20, 1)]:
            n, runs = word_runs((text or "").encode(), runs_pattern(most))
            assert (n, Counter(r.decode() for r in runs)) == (plain_runs(text, most)[0], Counter(plain_runs(text, most)[1]))


def test_weights_scores_and_ranks(spark):
    rows = [*enumerate([*ODD, *texts(300, 2)]), (5, "again " * 30), (5, "again " * 30), (None, "no id " * 20)]
    target = ["river house river house", "東京 walk", None]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id bigint, text string, score string, rank int").repartition(5)
    got = resample(docs, spark.createDataFrame([(t,) for t in target], "text string"), percent=20).collect()

    def counts(all_texts):
        return Counter(zlib.crc32(r.encode()) % 10000 for t in all_texts for r in plain_runs(t)[1])

    s, t = counts(x for _, x in rows), counts(target)
    s_all, t_all = sum(s.values()) + 10000, sum(t.values()) + 10000
    gain = [math.floor(1000 * math.log((t[b] + 1) * s_all / ((s[b] + 1) * t_all))) for b in range(10000)]
    want = []
    for i, text in rows:
        n, runs = plain_runs(text)
        noise = int(hashlib.sha256(f"42:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[zlib.crc32(r.encode()) % 10000] for r in runs)
        want.append((i, n, len(runs), weight, weight + math.floor(-1000 * math.log(-math.log((noise + 0.5) / 4294967296)))))
    able = sorted((w for w in want if w[1] >= 20), key=lambda w: (-w[4], w[0] is not None, w[0]))
    drawn = [w[0] for w in able[: len(able) * 20 // 100]]
    assert Counter((r.doc_id, r.n_features, r.weight, r.score) for r in got) == Counter((w[0], *w[2:]) for w in want)
    assert [r.doc_id for r in sorted((r for r in got if r.rank), key=lambda r: r.rank)] == drawn and len(drawn) > 30


def test_empty_tables_are_no_obstacle(spark):
    none, some = spark.createDataFrame([], "doc_id bigint, text string"), spark.createDataFrame([(1, "a b")], "doc_id bigint, text string")
    assert resample(none, some).count() == 0
    assert [(r.n_features, r["rank"]) for r in resample(some, none).collect()] == [(3, None)]
