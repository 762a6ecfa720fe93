"""Language identification by spans, for texts that may mix languages.

Each word gets a score per language from its byte trigrams, learned from labelled
texts.  Its script narrows the candidates first: a language takes part only if it
uses that script.  A Viterbi search over the words, with a penalty for each change
of language, labels spans; the language with the most letters wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardsentry.llm.hmm import by_length
from cardsentry.llm.words import LOWER, split_words, text_chunks

UNKNOWN = "und"
BUCKETS = 1 << 15
SWITCH = 12.0  # log-score lost at each change of language
LEAST_SHARE = 0.01  # of a language's letters, for it to use a script

# First bytes of UTF-8 sequences by script: 0 none, 1 Latin, 2 Greek, 3 Cyrillic, 4 Hebrew,
# 5 Arabic, 6 South and South-East Asian, 7 Chinese and Japanese, 8 Korean.
SCRIPT = np.zeros(256, dtype=np.int8)
for _first, _last, _script in ((0x41, 0x5A, 1), (0x61, 0x7A, 1), (0xC3, 0xCA, 1), (0xCD, 0xCF, 2), (0xD0, 0xD4, 3), (0xD6, 0xD7, 4), (0xD8, 0xDB, 5), (0xE0, 0xE1, 6), (0xE3, 0xE9, 7), (0xEA, 0xED, 8)):
    SCRIPT[_first : _last + 1] = _script
SCRIPTS = 9


class LanguageModel(NamedTuple):
    languages: list[str]
    trigrams: np.ndarray  # BUCKETS x languages, log probabilities
    scripts: np.ndarray  # SCRIPTS x languages, whether a language uses a script


def folded(data: np.ndarray) -> np.ndarray:
    """Lower-case A-Z and the accented capitals of Latin-1."""
    low = LOWER[data]
    capital = np.zeros(len(data), dtype=bool)
    capital[1:] = (data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] <= 0x9E) & (data[1:] != 0x97)
    low[capital] += 0x20
    return low


def trigram_buckets(data: np.ndarray) -> np.ndarray:
    """A bucket for each byte with its two neighbours; anything but letters and continuation bytes counts as a gap."""
    low = np.where((SCRIPT[data] > 0) | (data >= 0x80), folded(data), 0x20).astype(np.uint32)
    around = np.concatenate([[np.uint32(0x20)], low, [np.uint32(0x20)]]).astype(np.uint32)
    joined = (around[:-2] << np.uint32(16)) | (around[1:-1] << np.uint32(8)) | around[2:]
    return (joined * np.uint32(0x9E3779B1)) >> np.uint32(32 - 15)


def learn_languages(texts: DataFrame) -> LanguageModel:
    """Count trigrams and scripts over all rows of (text, lang); rows without either are skipped."""
    texts = texts.where("text is not null and lang is not null").select(F.col("text").cast("string"), F.col("lang").cast("string"))
    languages = [r[0] for r in texts.select("lang").distinct().orderBy("lang").collect()]
    width = BUCKETS + SCRIPTS

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(languages) * width, dtype=np.int64)
        for batch in batches:
            tongue = np.array([languages.index(x) for x in batch.column(1).to_pylist()], dtype=np.int64)
            for at, data, offsets in text_chunks(batch.column(0)):
                where = np.repeat(tongue[at : at + len(offsets) - 1], np.diff(offsets)) * width
                letter = (SCRIPT[data] > 0) | (data >= 0x80)
                total += np.bincount((where + trigram_buckets(data))[letter], minlength=len(total))
                total += np.bincount(where + BUCKETS + SCRIPT[data], minlength=len(total))
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["at", "n"])

    table = np.zeros((len(languages), width))
    rows = texts.mapInArrow(run, "at bigint, n bigint").groupBy("at").agg(F.sum("n").alias("n")).toPandas()
    table.reshape(-1)[rows["at"].to_numpy(dtype=np.int64)] = rows["n"].to_numpy()
    seen, scripts = table[:, :BUCKETS] + 0.5, table[:, BUCKETS:]
    scripts[:, 0] = 0
    use = scripts >= LEAST_SHARE * np.maximum(scripts.sum(axis=1, keepdims=True), 1)
    return LanguageModel(languages, np.log(seen / seen.sum(axis=1, keepdims=True)).T.astype(np.float32), use.T)


def word_scores(model: LanguageModel, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Log-score of each word in each language; languages that don't use its script lose."""
    script = SCRIPT[data]
    letter = ((script > 0) | (data >= 0x80))[:, None]
    flat = np.stack([start, end], axis=1).reshape(-1)
    cut = flat[:-1] if len(flat) and flat[-1] == len(data) else flat
    scores = np.add.reduceat(np.where(letter, model.trigrams[trigram_buckets(data)], np.float32(0)), cut, axis=0)[::2]
    main = np.maximum.reduceat(script, cut)[::2]
    allowed = model.scripts[main]
    return np.where(allowed | ~allowed.any(axis=1, keepdims=True), scores, scores - np.float32(1e4))


def best_labels(scores: np.ndarray, first: np.ndarray, lengths: np.ndarray, switch: float = SWITCH) -> np.ndarray:
    """Viterbi labels of all words; sequences are processed side by side."""
    labels = np.zeros(len(scores), dtype=np.int64)
    order, active = by_length(lengths)
    first = first[order]
    stay = np.zeros(scores.shape, dtype=bool)
    best_before = np.zeros(len(scores), dtype=np.int32)
    value = None
    last = np.zeros(len(order), dtype=np.int64)
    for t, n in enumerate(active.tolist()):
        at = first[:n] + t
        if t:
            value = value[:n]
            top = value.argmax(axis=1)
            most = value[np.arange(n), top][:, None] - switch
            stay[at], best_before[at] = value >= most, top
            value = np.maximum(value, most) + scores[at]
        else:
            value = scores[at]
        value = value - value.max(axis=1, keepdims=True)
        ended = slice(int(active[t + 1]) if t + 1 < len(active) else 0, n)
        last[ended] = value[ended].argmax(axis=1)
    for t in range(len(active) - 1, -1, -1):
        at = first[: int(active[t])] + t
        here = last[: len(at)]
        labels[at] = here
        last[: len(at)] = np.where(stay[at, here], here, best_before[at])
    return labels


def identify_languages(documents: DataFrame, model: LanguageModel, *, carry: Column | None = None) -> DataFrame:
    """doc_id, lang_pred, score and spans of every document, from its whole text alone.

    ``spans`` lists the byte ranges of each run of words in one language.  ``score``
    is the share of the text's letters in ``lang_pred``.  Texts that are null or
    have no letter get ``und``, a score of 0 and no spans, as does everything when
    no language was learned.
    """
    sent = documents.sparkSession.sparkContext.broadcast(model)
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"), (F.lit(None).cast("int") if carry is None else carry).alias("carried"))
    names_out = ["doc_id", "lang_pred", "score", "spans", "carried"]
    kind = pa.struct([("start", pa.int64()), ("end", pa.int64()), ("lang", pa.string())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = sent.value
        names, k = pa.array([*model.languages, UNKNOWN]), len(model.languages)
        for batch in batches:
            for at, data, offsets in text_chunks(batch.column(1)):
                rows = len(offsets) - 1
                words = split_words(data, offsets)
                ids, texts, carried = (batch.column(i).slice(at, rows) for i in range(3))
                if not k or not len(words.row):
                    none = pa.ListArray.from_arrays(pa.array(np.zeros(rows + 1, dtype=np.int32)), pa.array([], kind))
                    yield pa.RecordBatch.from_arrays([ids, pa.array([UNKNOWN] * rows), pa.array(np.zeros(rows)), none, carried], names=names_out)
                    continue
                lengths = np.bincount(words.row, minlength=rows)
                labels = best_labels(word_scores(model, data, words.start, words.end), np.cumsum(lengths) - lengths, lengths)
                letters = np.append(0, np.cumsum(SCRIPT[data] > 0))
                size = letters[words.end] - letters[words.start]
                weight = np.bincount(words.row * k + labels, weights=size, minlength=rows * k).reshape(rows, k)
                plain = np.append(0, np.cumsum((SCRIPT[data] == 1) & (data < 0x80)))
                lettered = plain[offsets[1:]] > plain[offsets[:-1]]
                for i in np.flatnonzero(~lettered & (lengths > 0)):
                    lettered[i] = any(c.isalpha() for c in texts[int(i)].as_py())
                best = np.where(lettered, weight.argmax(axis=1), k)
                score = np.where(lettered, weight.max(axis=1) / np.maximum(weight.sum(axis=1), 1), 0.0)
                turn = np.flatnonzero((np.diff(words.row, prepend=-1) != 0) | (np.diff(labels, prepend=-1) != 0))
                turn = turn[lettered[words.row[turn]]]
                stop = np.append(turn[1:], len(labels)) - 1
                stop = np.minimum(stop, (np.cumsum(lengths) - 1)[words.row[turn]])
                begin = offsets[words.row[turn]]
                spans = pa.StructArray.from_arrays([pa.array(words.start[turn] - begin), pa.array(words.end[stop] - begin), names.take(pa.array(labels[turn]))], fields=list(kind))
                ends = np.append(0, np.cumsum(np.bincount(words.row[turn], minlength=rows))).astype(np.int32)
                yield pa.RecordBatch.from_arrays([ids, names.take(pa.array(best)), pa.array(score), pa.ListArray.from_arrays(pa.array(ends), spans), carried], names=names_out)

    schema = T.StructType.fromDDL("doc_id bigint, lang_pred string, score double, spans array<struct<start:bigint,end:bigint,lang:string>>")
    out = rows.mapInArrow(run, schema.add("carried", rows.schema["carried"].dataType))
    return out if carry is not None else out.drop("carried")


def held_out(doc_id: Column) -> Column:
    """A third of the documents, by a checksum of their id, is kept out of training."""
    return F.crc32(doc_id.cast("string")) % 3 == 1


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main language of every document."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    model = learn_languages(documents.where(~held_out(F.col("doc_id"))))
    return identify_languages(documents, model).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
