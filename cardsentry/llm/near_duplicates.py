"""Near-duplicate documents by a chosen-path set-similarity join.

A document is the set of its word shingles.  In each of several independent
trees, documents branch recursively: the node a document is in selects one of
its minwise tokens, and documents that agree on it go on to the same child.  Two
sets of similarity s stay together at each step with probability s.  Nodes of few
documents are compared exhaustively; larger ones branch on.

In a large node, documents are also compared with the one that shares most tokens
with all others, which finds the original that a large group of copies was made from.
Nodes that are still large at the last branching add a few pivots drawn at random.  So
the work grows with the number of documents, not with the pairs in a group.

That leaves the documents of large nodes that no pivot has joined.  There, all documents
outside the node's largest component are compared with the whole node, by counting common
shingles as matrix products.  Where too many are outside, the node branches on first, by
so many tokens that a pair at the threshold is expected to stay together in one child.

Most links only repeat what others already say.  A first pass confirms one link per
document; a second one only those between documents not yet in the same component.
Sketches of one bit for each of 256 minwise hashes rule out most pairs; every link is
confirmed on the full shingle sets, made again from the whole texts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsentry.llm.components import connected_components
from cardsentry.llm.tables import landed
from cardsentry.llm.words import mix, shingles, split_words, text_chunks

TOKENS = 64  # minwise tokens of a document that branch the trees
SKETCH = ["s1", "s2", "s3", "s4"]  # 64 bits each, one of every minwise hash
TREES = 16
DEPTH = 5
SMALL_NODE = 16
DRAWN_PIVOTS = 12
BLOCK = 1024  # documents of a large node that are compared with each other at once

_ROWS_PER_CHUNK = 4096


def shingle_keys(texts: pa.Array, size: int) -> Iterator[tuple[int, int, np.ndarray]]:
    """(first row, rows, keys): distinct shingles of a chunk, sorted; a key's top 12 bits are its row."""
    for at in range(0, len(texts), _ROWS_PER_CHUNK):
        for first, data, offsets in text_chunks(texts.slice(at, _ROWS_PER_CHUNK)):
            row, hashes = shingles(split_words(data, offsets), len(offsets) - 1, size)
            keys = np.sort((row.astype(np.uint64) << np.uint64(52)) | (hashes >> np.uint64(12)))
            yield at + first, len(offsets) - 1, keys[np.append(True, keys[1:] != keys[:-1])] if len(keys) else keys


def minwise(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The minwise hashes (documents x 64 per sketch word) of consecutive runs of shingle hashes."""
    draw, n = np.random.default_rng(64), 64 * len(SKETCH)
    flip, scale = draw.integers(0, 2**32, n, dtype=np.uint32), draw.integers(0, 2**31, n, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
    short = (values >> np.uint64(8)).astype(np.uint32)
    return np.stack([np.minimum.reduceat((short ^ f) * s, starts) for f, s in zip(flip, scale)], axis=1)


def tree_paths(tokens: np.ndarray) -> np.ndarray:
    """Node ids (documents x TREES x DEPTH); the id of a node selects the token that branches it."""
    rows = np.arange(len(tokens))[:, None]
    node = np.broadcast_to(mix(np.arange(1, TREES + 1, dtype=np.uint64)), (len(tokens), TREES))
    levels = []
    for _ in range(DEPTH):
        chosen = tokens[rows, (node % np.uint64(TOKENS)).astype(np.int64)]
        node = mix(node ^ (chosen.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15))
        levels.append(node)
    return np.stack(levels, axis=2)


def sketches(tokens: np.ndarray) -> np.ndarray:
    """One bit of every minwise hash, as 64-bit words."""
    bits = ((tokens * np.uint32(0x85EBCA6B)) >> np.uint32(31)).astype(np.uint64).reshape(len(tokens), len(SKETCH), 64)
    return np.bitwise_or.reduce(bits << np.arange(64, dtype=np.uint64), axis=2)


def document_sets(documents: DataFrame, size: int) -> DataFrame:
    """doc_id, set size, fingerprint of the set, its sketch and its paths down all trees."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, rows, keys in shingle_keys(batch.column(1), size):
                row = (keys >> np.uint64(52)).astype(np.int64)
                count = np.bincount(row, minlength=rows)
                some = np.flatnonzero(count)
                hashes = keys << np.uint64(12)
                print_a, print_b, sketch = np.zeros(rows, np.uint64), np.zeros(rows, np.uint64), np.zeros((rows, len(SKETCH)), np.uint64)
                paths = np.zeros((rows, TREES, DEPTH), np.uint64)
                if len(some):
                    starts = (np.cumsum(count) - count)[some]
                    print_a[some] = np.add.reduceat(mix(hashes), starts)
                    print_b[some] = np.add.reduceat(mix(hashes ^ np.uint64(0x5BF03635)), starts)
                    tokens = minwise(hashes, starts)
                    sketch[some], paths[some] = sketches(tokens), tree_paths(tokens[:, :TOKENS])
                flat = pa.array(paths.reshape(-1).view(np.int64))
                deep = pa.ListArray.from_arrays(pa.array(np.arange(0, len(flat) + 1, DEPTH, dtype=np.int32)), flat)
                deep = pa.ListArray.from_arrays(pa.array(np.arange(0, len(deep) + 1, TREES, dtype=np.int32)), deep)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, rows), pa.array(count.astype(np.int64)), *(pa.array(np.ascontiguousarray(x).view(np.int64)) for x in (print_a, print_b, *sketch.T)), deep], names=["doc_id", "n_shingles", "print_a", "print_b", *SKETCH, "paths"])

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, f"doc_id bigint, n_shingles bigint, print_a bigint, print_b bigint, {', '.join(f'{s} bigint' for s in SKETCH)}, paths array<array<bigint>>")


def alike(percent: int, other: str) -> Column:
    """Whether a row's sketch and the one with prefix ``other`` may come from sets of ``percent`` similarity: at most four deviations off."""
    n, chance = 64 * len(SKETCH), 0.5 * (1 - percent / 100)  # that the bits of a minwise hash differ
    most = math.ceil(n * chance + 4 * math.sqrt(n * chance * (1 - chance)))
    return sum((F.bit_count(F.col(s).bitwiseXOR(F.col(other + s))) for s in SKETCH), F.lit(0)) <= most


def candidate_pairs(sets: DataFrame, percent: int) -> tuple[DataFrame, DataFrame]:
    """Pairs (a, b) with a < b met in small nodes or with a pivot, and the rows (doc, node) of the nodes that stay large.

    a_weight and b_weight are how much each document shares with all others.
    """

    def met(rows: DataFrame, other: str) -> DataFrame:
        first = F.col("doc") < F.col(f"{other}_doc")
        ends = {"a": first, "b": ~first}
        ids = [F.when(own, F.col("doc")).otherwise(F.col(f"{other}_doc")).alias(end) for end, own in ends.items()]
        weights = [F.when(own, F.col("weight")).otherwise(F.col(f"{other}_weight")).alias(f"{end}_weight") for end, own in ends.items()]
        return rows.where((F.col("doc") != F.col(f"{other}_doc")) & alike(percent, f"{other}_")).select(*ids, *weights)

    rows = sets.select("doc", *SKETCH, F.explode("paths").alias("path")).withColumn("node", F.col("path")[0])
    sizes = rows.groupBy("node").agg(F.count("*").alias("n")).where("n > 1")
    rows = landed(rows.join(sizes, "node"), "near_duplicates")
    rows = rows.drop("n").join(rows.groupBy("doc").agg(F.sum("n").alias("weight")), "doc")
    pairs = None
    for level in range(DEPTH):
        rows = rows.withColumn("node", F.col("path")[level])
        central = F.shiftleft("weight", 20) + F.pmod(F.xxhash64("doc"), F.lit(1 << 20))
        drawn = range(DRAWN_PIVOTS if level == DEPTH - 1 else 0)
        orders = {"central": central} | {f"drawn{k}": F.xxhash64("doc", "node", F.lit(k)) for k in drawn}
        pivots = [F.max_by(c, order).alias(f"{name}_{c}") for name, order in orders.items() for c in ("doc", *SKETCH, "weight")]
        nodes = rows.groupBy("node").agg(F.count("*").alias("n"), *pivots).where("n > 1")
        shared = landed(rows.join(nodes, "node"), "near_duplicates")
        small = shared.where(F.col("n") <= SMALL_NODE)
        other = small.select("node", *(F.col(c).alias(f"o_{c}") for c in ("doc", *SKETCH, "weight")))
        here = met(small.join(other, "node").where("doc < o_doc"), "o")
        large = shared.where(F.col("n") > SMALL_NODE)
        for name in orders:
            here = here.unionByName(met(large, name))
        pairs = here if pairs is None else pairs.unionByName(here)
        rows = large.select("doc", *SKETCH, "path", "weight")
    return landed(pairs.distinct(), "near_duplicates"), large.select("doc", "node")


def full_sets(documents: DataFrame, size: int) -> DataFrame:
    """doc, the hashes of its distinct shingles (64 bits each) and its minwise tokens."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, rows, keys in shingle_keys(batch.column(1), size):
                ends = np.searchsorted(keys >> np.uint64(52), np.arange(rows + 1, dtype=np.uint64))
                some = np.flatnonzero(np.diff(ends))
                hashes, tokens = keys << np.uint64(12), np.zeros((rows, TOKENS), np.uint32)
                if len(some):
                    tokens[some] = minwise(hashes, ends[some])[:, :TOKENS]
                lists = pa.ListArray.from_arrays(pa.array(np.arange(0, rows * TOKENS + 1, TOKENS, dtype=np.int32)), pa.array(tokens.reshape(-1).view(np.int32)))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, rows), pa.array([hashes[i:j].tobytes() for i, j in zip(ends, ends[1:])], pa.binary()), lists], names=["doc", "hashes", "tokens"])

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, "doc bigint, hashes binary, tokens array<int>")


def joining_links(sets: list[np.ndarray], component: np.ndarray, asks: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links that join components, after comparing the sets numbered in ``asks`` with all sets."""
    sizes = np.array([len(s) for s in sets])
    row = np.repeat(np.arange(len(sets)), sizes)
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = count[column] > 1
    row, column = row[shared], (np.cumsum(count > 1) - 1)[column[shared]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    common, width = np.zeros((len(asks), len(sets)), np.float32), 4096
    for at in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        i, j = np.searchsorted(column, [at, at + width])
        has = np.zeros((len(sets), width), np.float32)
        has[row[i:j], column[i:j] - at] = 1
        common += has[asks] @ has.T
    links, component = [], component.copy()
    for own, n in zip(asks, common.astype(np.int64)):
        near = np.flatnonzero((100 * n >= percent * (sizes[own] + sizes - n)) & (component != component[own]))
        joined, at = np.unique(component[near], return_index=True)
        links += [(int(own), int(other)) for other in near[at]]
        component[np.isin(component, joined)] = component[own]
    return links


def links_in_large_nodes(rows: DataFrame, components: DataFrame, documents: DataFrame, size: int, percent: int) -> DataFrame:
    """(node, component) of ``components``, joined by all links within the nodes of ``rows`` (doc, node)."""

    def run(table: pa.Table) -> pa.Table:
        doc, component, asks = (table.column(c).to_numpy() for c in ("doc", "component", "asks"))
        found = joining_links([np.frombuffer(x, np.uint64) for x in table.column("hashes").to_pylist()], component, np.flatnonzero(asks), percent)
        ends = doc[np.array(found, np.int64).reshape(-1, 2)]
        return pa.table({"a": ends.min(axis=1), "b": ends.max(axis=1)})

    sets = None
    while True:
        known = rows.join(components.withColumnRenamed("node", "doc"), "doc", "left").withColumn("component", F.coalesce("component", "doc"))
        parts = known.groupBy("node", "component").agg(F.count("*").alias("n"))
        nodes = parts.groupBy("node").agg(F.sum("n").alias("n"), F.max("n").alias("most"), F.max_by("component", F.struct("n", "component")).alias("largest")).where("n > most")
        rows = landed(known.join(nodes, "node"), "near_duplicates")
        if rows.isEmpty():
            return components
        if sets is None:
            sets = landed(full_sets(documents.join(rows.select(F.col("doc").alias("doc_id")).distinct(), "doc_id", "left_semi").dropDuplicates(["doc_id"]), size), "near_duplicates")
        # Until few enough are outside the largest component, some drawn pivots ask for them.
        few = F.col("n") - F.col("most") <= BLOCK
        asks = F.when(few, F.col("component") != F.col("largest")).otherwise(F.pmod(F.xxhash64("doc", "node"), F.col("n")) < DRAWN_PIVOTS)
        blocks = F.ceil(F.col("n") / BLOCK).cast("int")
        block = F.when(F.col("asks"), F.sequence(F.lit(0), blocks - 1)).otherwise(F.array(F.pmod(F.xxhash64("doc"), blocks).cast("int")))
        dealt = rows.withColumn("asks", asks).select("doc", "node", "component", "asks", F.explode(block).alias("block"))
        links = landed(dealt.join(sets.select("doc", "hashes"), "doc").groupBy("node", "block").applyInArrow(run, "a bigint, b bigint"), "near_duplicates")
        components = landed(connected_components(components.select(F.col("node").alias("a"), F.col("component").alias("b")).unionByName(links)), "near_duplicates")
        draw = F.pmod(F.xxhash64("node", F.lit("children")), F.lit(1 << 20)) / (1 << 20)
        child = F.explode(F.sequence(F.lit(1), F.floor(F.lit(100 / percent) + draw).cast("int"))).alias("child")
        rows = rows.where(~few).select("doc", "node", child).join(sets.select("doc", "tokens"), "doc")
        chosen = F.pmod(F.xxhash64("node", "child"), F.lit(TOKENS)).cast("int")
        rows = rows.select("doc", F.xxhash64("node", "child", F.col("tokens")[chosen]).alias("node"))


def confirmed(pairs: DataFrame, documents: DataFrame, size: int, percent: int) -> DataFrame:
    """Keep the pairs (a, b) whose full shingle sets have at least ``percent`` similarity."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                both = pa.concat_arrays([part.column(2), part.column(3)])
                keys = np.concatenate([k + (np.uint64(first) << np.uint64(52)) for first, _, k in shingle_keys(both, size)])
                n = part.num_rows
                row = (keys >> np.uint64(52)).astype(np.int64)
                total = np.bincount(row % n, minlength=n)
                folded = np.sort((keys & np.uint64(2**52 - 1)) | ((row % n).astype(np.uint64) << np.uint64(52)))
                twice = folded[1:][folded[1:] == folded[:-1]]
                common = np.bincount((twice >> np.uint64(52)).astype(np.int64), minlength=n)
                yield part.select([0, 1]).filter(pa.array(100 * common >= percent * (total - common)))

    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    left, right = (texts.select(F.col("doc_id").alias(k), F.col("text").alias(f"text_{k}")) for k in "ab")
    return pairs.join(left, "a").join(right, "b").select("a", "b", "text_a", "text_b").mapInArrow(run, "a bigint, b bigint")


def near_duplicates(documents: DataFrame, *, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """doc_id, n_shingles, component_id and kept for every document.

    Documents are linked when their sets of ``shingle_words``-word shingles share
    at least ``percent`` of their union; a component takes the smallest doc_id
    reachable over links, and ``kept`` marks that document.  Null, empty and blank
    texts have an empty set and stay alone; a text shorter than a shingle is one
    shingle.  Other columns are ignored.  Rows that repeat a doc_id with the same
    text give equal rows.
    """
    sets = landed(document_sets(documents, shingle_words), "near_duplicates")
    same = ["n_shingles", "print_a", "print_b"]
    first = sets.where("n_shingles > 0").groupBy(*same).agg(F.min("doc_id").alias("doc"))
    distinct = sets.join(first, same).where("doc_id = doc").dropDuplicates(["doc"]).select("doc", *SKETCH, "paths")
    pairs, large = candidate_pairs(distinct, percent)

    ways = [pairs.select(F.col(own).alias("doc"), F.col(its).alias("other"), F.col(f"{its}_weight").alias("weight")) for own, its in ("ab", "ba")]
    best = ways[0].unionByName(ways[1]).groupBy("doc").agg(F.max_by("other", F.struct("weight", "other")).alias("other"))
    best = landed(best.select(F.least("doc", "other").alias("a"), F.greatest("doc", "other").alias("b")).distinct(), "near_duplicates")
    links = landed(confirmed(best, documents, shingle_words, percent), "near_duplicates")
    found = landed(connected_components(links), "near_duplicates")
    part = {k: found.select(F.col("node").alias(k), F.col("component").alias(f"{k}_component")) for k in "ab"}
    apart = pairs.select("a", "b").join(part["a"], "a", "left").join(part["b"], "b", "left").where(F.coalesce("a_component", "a") != F.coalesce("b_component", "b")).select("a", "b")
    more = landed(confirmed(apart.join(best, ["a", "b"], "left_anti"), documents, shingle_words, percent), "near_duplicates")
    final = landed(connected_components(found.select(F.col("node").alias("a"), F.col("component").alias("b")).unionByName(more)), "near_duplicates")
    final = links_in_large_nodes(large, final, documents, shingle_words, percent).withColumnRenamed("node", "doc")

    heads = first.join(final, "doc", "left").select(*same, F.coalesce("component", "doc").alias("component_id"))
    return sets.select("doc_id", *same).join(heads, same, "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")).withColumn("kept", F.col("doc_id") == F.col("component_id"))


def near_duplicate_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Components of documents that share at least 85 % of their three-word shingles."""
    return near_duplicates(spark.read.parquet(f"{tables_dir}/documents.parquet"), shingle_words=3, percent=85)
