"""Near-duplicate texts by weighted MinHash of 5-word shingles.

Each text is a bag of shingles with their counts. Every unit of a shingle's
count owns a Poisson process of points over time; points fall into the
registers of a signature, which keep their earliest one. Counts are covered by
intervals that double in length, (0,1], (1,2], (2,4], ..., and a point of an
interval counts for a text if it lies below the text's own count. So two texts
agree in a register with a probability equal to their weighted Jaccard
similarity. Texts that agree in a whole band of registers share a bucket, and
pairs from the buckets are verified on their shingles.

A bucket is never paired off in a join. Its members are first compared with one
of them. Where that leaves several classes, the texts outside the largest are
compared with all others of the bucket, a block of texts with a block of texts
in one task."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .batches import lists, portions, spread
from .tables import saved
from .words import Words, mixed

SHINGLE = 5  # words
BANDS, ROWS = 20, 4  # a pair at similarity 0.8 shares a band with probability 0.99997
SIMILAR = 0.8
BLOCK = 2 << 20  # bytes of text, on average, on each side of a comparison in one task

_STEP = np.uint64(0x9E3779B97F4A7C15)


def shingle_counts(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number, shingle hash and count, sorted. A text of fewer than five
    words is one shingle; one without words has none."""
    words = Words(data, offsets)
    sizes = np.diff(words.first)
    text = np.repeat(np.arange(len(sizes)), sizes)
    texts, hashes = [], []
    for length in range(1, SHINGLE + 1):
        at = words.runs(length)
        at = at[np.minimum(sizes, SHINGLE)[text[at]] == length]
        texts.append(text[at])
        hashes.append(words.grams(length)[at])
    texts, hashes = np.concatenate(texts), np.concatenate(hashes)
    order = np.lexsort((hashes, texts))
    texts, hashes = texts[order], hashes[order]
    new = np.flatnonzero(np.concatenate([[True], (texts[1:] != texts[:-1]) | (hashes[1:] != hashes[:-1])])[:len(texts)])
    return texts[new], hashes[new], np.diff(np.concatenate([new, [len(texts)]]))


def signatures(texts: np.ndarray, hashes: np.ndarray, counts: np.ndarray, n: int, registers: int = BANDS * ROWS) -> np.ndarray:
    """Earliest points of ``n`` bags, a row of registers each; infinite for
    an empty bag."""
    first = np.full(n * registers, np.inf)
    # a row for each interval of each shingle: (low, low + length]
    levels = np.where(counts > 1, np.ceil(np.log2(np.maximum(counts, 1))).astype(np.int64), 0) + 1
    entry = np.repeat(np.arange(len(texts)), levels)
    level = np.arange(len(entry)) - np.repeat(np.cumsum(levels) - levels, levels)
    low = np.where(level, 2.0 ** (level - 1), 0.0)
    length = np.maximum(low, 1.0)
    text, count = texts[entry], counts[entry]
    with np.errstate(over="ignore"):
        state = mixed(hashes[entry] + (level.astype(np.uint64) + np.uint64(1)) * _STEP)
        time = np.zeros(len(entry))
        while len(state):
            state = state + _STEP
            one, two = mixed(state), mixed(state ^ np.uint64(0xA5A5A5A5A5A5A5A5))
            time = time - np.log(((one >> np.uint64(11)).astype(np.float64) + 1) / 2.0 ** 53) / (registers * length)
            register = ((two & np.uint64(0xFFFFFFFF)) * np.uint64(registers) >> np.uint64(32)).astype(np.int64)
            inside = low + length * (two >> np.uint64(32)).astype(np.float64) / 2.0 ** 32 < count
            np.minimum.at(first, text[inside] * registers + register[inside], time[inside])
            last = first.reshape(n, registers).max(axis=1)  # no later point can matter to the text
            alive = time < last[text]
            state, time, text, count, low, length = (x[alive] for x in (state, time, text, count, low, length))
    return first.reshape(n, registers)


def _bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lo, hi, data, offsets in portions(batch["text"]):
            texts, hashes, counts = shingle_counts(data, offsets)
            first = signatures(texts, hashes, counts, hi - lo)
            value = np.zeros((hi - lo, BANDS), np.uint64)
            with np.errstate(over="ignore"):
                for i in range(ROWS):
                    value = mixed(value * _STEP + first.view(np.uint64)[:, i::ROWS] + np.arange(BANDS, dtype=np.uint64))
            filled = np.isfinite(first[:, 0])
            yield pa.RecordBatch.from_arrays([
                batch["id"][lo:hi], batch["node"][lo:hi], batch["size"][lo:hi],
                lists(value[filled].ravel().view(np.int64), np.concatenate([[0], np.cumsum(filled * BANDS)]), pa.int64())],
                ["id", "node", "size", "buckets"])


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links (a, b) between similar texts, among rows that are sorted by block
    with its pivots in front of the texts they are compared with. Pivots that
    are known to be linked count as one, so a block gives no more links than it
    has texts."""
    block, pivots, parts, ready = None, [], [], False
    for batch in batches:
        for lo, hi, data, offsets in portions(batch["text"]):
            texts, all_hashes, all_counts = shingle_counts(data, offsets)
            at = np.searchsorted(texts, np.arange(hi - lo + 1))
            a, b = [], []
            for i, (own_block, pivot, node) in enumerate(zip(*(batch[c][lo:hi].to_pylist() for c in ("block", "pivot", "node")))):
                own, n = all_hashes[at[i]:at[i + 1]], all_counts[at[i]:at[i + 1]]
                if own_block != block:
                    block, pivots, parts, ready = own_block, [], [], False
                if pivot:
                    pivots.append(node)
                    parts.append((own, n))
                    continue
                if not pivots:  # few long pivots leave some blocks without any
                    continue
                if not ready:
                    hashes, counts = (np.concatenate([part[k] for part in parts]) for k in (0, 1))
                    order = np.argsort(hashes, kind="stable")
                    owner = np.repeat(np.arange(len(parts)), [len(part[0]) for part in parts])[order]
                    totals = np.array([part[1].sum() for part in parts])
                    hashes, counts, parts, ready = hashes[order], counts[order], [], True
                    linked = np.arange(len(pivots))
                first = np.searchsorted(hashes, own)
                found = np.searchsorted(hashes, own, "right") - first
                shared = spread(first, found)
                both = np.bincount(owner[shared], np.minimum(counts[shared], np.repeat(n, found)), len(pivots))
                similar = np.unique(linked[(both > 0) & (both >= SIMILAR * (totals + n.sum() - both))])
                if len(similar):
                    a += [pivots[k] for k in similar]
                    b += [node] * len(similar)
                    linked[np.isin(linked, similar)] = similar[0]
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.binary()), pa.array(b, pa.binary())], ["a", "b"])


def _links(pivots: DataFrame, others: DataFrame, texts: DataFrame) -> DataFrame:
    """Links (a, b) between similar texts of one ``unit``. ``pivots`` and
    ``others`` have the columns unit, node and size (bytes); large units are
    cut into blocks on both sides, and every pivot meets every other text."""
    blocks = F.ceil(F.sum("size") / BLOCK).cast("int")
    sizes = (pivots.groupBy("unit").agg(F.greatest(blocks, F.lit(1)).alias("rows"))
             .join(others.groupBy("unit").agg(F.greatest(blocks, F.lit(1)).alias("columns")), "unit"))
    row, column = F.expr("pmod(xxhash64(node), rows)"), F.expr("pmod(xxhash64(node), columns)")
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n).cast("long") - 1))
    dealt = (pivots.join(sizes, "unit").select("unit", row.alias("row"), every("columns").alias("column"), F.lit(True).alias("pivot"), "node")
             .unionByName(others.join(sizes, "unit").select("unit", every("rows").alias("row"), column.alias("column"), F.lit(False).alias("pivot"), "node")))
    return (dealt.select(F.xxhash64("unit", "row", "column").alias("block"), "pivot", "node").join(texts, "node")
            .repartition("block").sortWithinPartitions("block", F.desc("pivot"))
            .mapInArrow(_compare, "a binary, b binary").where("a != b"))


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the least node) of every node of an undirected
    graph with edges (a, b). Neighbours are linked to the least of them, from
    the larger and from the smaller side by turns, until all are linked to
    their root. No node's neighbours are ever gathered."""
    least = lambda df: df.groupBy("a").agg(F.min("b").alias("m"))
    ordered = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct()
    edges, before = saved(ordered, "links"), None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = (both.join(least(both), "a").where("b > a").select(F.col("b").alias("a"), F.least("a", "m").alias("b")))
        large = large.distinct()
        small = large.join(least(large), "a")
        edges = saved(small.select("a", F.col("m").alias("b"))
                      .unionByName(small.where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))).distinct(), "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    roots = edges.select(F.col("b").alias("node")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(roots.withColumn("root", F.col("node")))


def duplicate_classes(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``id_column``, ``node`` (the digest of the text), ``class_id`` (the
    least id of the class) and ``first`` (whether the row is the one that
    gives the class its id) of every row.

    Texts are in one class if they are equal, or linked by texts of which each
    has a similarity of 0.8 or more with the next: the sum of the lesser over
    that of the greater counts of their 5-word shingles. Words are compared in
    lower case. A null text is an empty one, and texts without words equal only
    exact copies. Null ids count only where a class has no others, repeated
    rows each give a row, other columns are left out, and an empty table gives
    an empty one."""
    text = F.coalesce(F.col(text_column), F.lit(""))
    rows = docs.select(F.col(id_column).alias("id"), F.unhex(F.md5(text)).alias("node"), text.alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    signed = saved(rows.withColumn("size", F.octet_length("text")).mapInArrow(
        _bands, f"id {kind}, node binary, size int, buckets array<long>"), "signatures")
    members = (signed.groupBy("node").agg(F.first("size").alias("size"), F.first("buckets").alias("buckets"))
               .select("node", "size", F.explode("buckets").alias("bucket")))
    shared = members.groupBy("bucket").agg(F.count("*").alias("n"), F.min(F.struct("node", "size")).alias("first")).where("n > 1")
    members = saved(members.join(shared, "bucket").where("node != first.node"), "buckets")
    in_buckets = members.select("node").unionByName(members.select("first.node")).distinct()
    texts = saved(rows.select("node", "text").join(in_buckets, "node", "left_semi").dropDuplicates(["node"]), "candidate-texts")

    # each bucket's least text with the others; buckets with the same one are one unit
    pivots = members.select(F.col("first.node").alias("unit"), "first.*").distinct()
    links = saved(_links(pivots, members.select(F.col("first.node").alias("unit"), "node", "size").distinct(), texts), "links")
    # then, where these others are in several classes, those outside the largest with all
    placed = saved(members.select("bucket", "node", "size").join(components(links), "node", "left")
                   .select(F.col("bucket").alias("unit"), "node", "size", F.coalesce("root", "node").alias("root")), "placed")
    largest = (placed.groupBy("unit", "root").agg(F.count("*").alias("n"))
               .groupBy("unit").agg(F.max(F.struct("n", "root")).alias("largest"), F.count("*").alias("classes")).where("classes > 1"))
    mixed_units = placed.join(largest, "unit")
    links = links.unionByName(_links(mixed_units.where("root != largest.root").select("unit", "node", "size"),
                                     mixed_units.select("unit", "node", "size"), texts))
    classes = saved(components(links), "classes")
    placed = signed.select("id", "node").join(classes, "node", "left").withColumn("root", F.coalesce("root", "node"))
    own = F.struct(F.col("id").isNull().alias("missing"), "id", "node")
    least = placed.groupBy("root").agg(F.min(own).alias("least"))
    return placed.join(least, "root").select(F.col("id").alias(id_column), "node", F.col("least.id").alias("class_id"),
                                             (own.eqNullSafe(F.col("least"))).alias("first"))


def keep_one(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The rows of ``docs`` that give their class its id, one for each class,
    with all columns."""
    digest = F.unhex(F.md5(F.coalesce(F.col(text_column), F.lit(""))))
    key = lambda node: F.xxhash64(id_column, node)
    first = (duplicate_classes(docs, id_column, text_column).where("first").select(key("node").alias("key"), "node"))
    return (docs.select(F.struct("*").alias("row"), key(digest).alias("key"), digest.alias("node"))
            .join(first, ["key", "node"], "left_semi").dropDuplicates(["key", "node"]).select("row.*"))
