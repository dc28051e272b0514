"""Find benchmark passages in documents by winnowed fingerprints.

Texts are compared by windows of ten words. A window's fingerprint is the
least hash of its 5-word grams, so equal windows have equal fingerprints and
neighbouring windows mostly share theirs. Documents are scanned against a bit
table of the benchmark's fingerprints, whose size is fixed; only windows that
it lets through are joined with the benchmark's windows, by fingerprint and
text, and the windows found grow together into the words that are hit."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .batches import lists, portions
from .tables import saved
from .words import Words

WINDOW, GRAM = 10, 5  # words
FILTER_BITS = 24  # the bit table has 2**24 bits, two MB


def fingerprints(words: Words, length: int) -> np.ndarray:
    """Of every window of ``length`` words: the least hash of its 5-word
    grams, or of a shorter item's window the hash itself."""
    if length < WINDOW:
        return words.grams(length)
    grams = words.grams(GRAM)
    n = max(0, len(grams) - (WINDOW - GRAM))
    least = grams[:n]
    for i in range(1, WINDOW - GRAM + 1):
        least = np.minimum(least, grams[i:i + n])
    return least


def _item_windows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lo, _, data, offsets in portions(batch["text"]):
            words = Words(data, offsets)
            sizes = np.diff(words.first)
            for length in range(1, WINDOW + 1):
                prints = fingerprints(words, length).view(np.int64)
                text = np.repeat(np.arange(len(sizes)), sizes)
                at = words.runs(length)
                at = at[np.minimum(sizes, WINDOW)[text[at]] == length]  # a shorter item is one window
                if len(at):
                    yield pa.RecordBatch.from_arrays([
                        batch["item"].take(pa.array(lo + text[at])), pa.array(np.full(len(at), length), pa.int32()),
                        pa.array(prints[at]), pa.array([words.text(i, length) for i in at.tolist()], pa.string())],
                        ["item", "length", "fingerprint", "window"])


def find_passages(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                  item_column: str = "item_id", item_text_column: str = "text") -> DataFrame:
    """``id_column``, ``n_words``, ``n_hit`` (words inside a benchmark window)
    and ``items`` (sorted ids, as strings, of the benchmark items that have
    such a window) of every document.

    A window is ten consecutive words; a shorter item with any word is one
    window. Null and empty texts have no words. Repeated rows each give a
    row, benchmark items without an id are found but not listed, other
    columns are left out, and an empty benchmark hits nothing."""
    kind = benchmark.schema[item_column].dataType.simpleString()
    windows = saved(benchmark.select(F.col(item_column).alias("item"), F.col(item_text_column).alias("text"))
                    .mapInArrow(_item_windows, f"item {kind}, length int, fingerprint long, window string")
                    .groupBy("length", "fingerprint", "window").agg(F.collect_set(F.col("item").cast("string")).alias("items")),
                    "benchmark-windows")
    lengths = [r[0] for r in windows.select("length").distinct().collect()]  # ten at most
    # 64 bits a row: at most 2**18 rows, whatever the benchmark's size
    bit = F.shiftrightunsigned("fingerprint", 64 - FILTER_BITS)
    table = np.zeros(1 << (FILTER_BITS - 6), np.int64)
    for word, bits in (windows.groupBy(F.shiftright(bit, 6).alias("word"))
                       .agg(F.bit_or(F.expr(f"shiftleft(1L, cast(shiftrightunsigned(fingerprint, {64 - FILTER_BITS}) & 63 as int))"))).collect()):
        table[word] = bits

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = table.view(np.uint64)
        for batch in batches:
            for lo, hi, data, offsets in portions(batch["text"]):
                words = Words(data, offsets)
                found = []
                for length in lengths:
                    prints = fingerprints(words, length)
                    at = words.runs(length)
                    where = prints[at] >> np.uint64(64 - FILTER_BITS)
                    at = at[(known[where >> np.uint64(6)] >> (where & np.uint64(63))) & np.uint64(1) == 1]
                    found += [(i, length, int(p)) for i, p in zip(at.tolist(), prints[at].view(np.int64).tolist())]
                found.sort()
                at = np.searchsorted(np.array([i for i, _, _ in found], np.int64), words.first)
                text = np.searchsorted(words.first, np.array([i for i, _, _ in found], np.int64), "right") - 1
                yield pa.RecordBatch.from_arrays([
                    batch["row"][lo:hi], batch["id"][lo:hi], pa.array(np.diff(words.first), pa.int64()),
                    lists(np.array([i for i, _, _ in found], np.int64) - words.first[text], at, pa.int64()),
                    lists(np.array([n for _, n, _ in found], np.int32), at, pa.int32()),
                    lists(np.array([p for _, _, p in found], np.int64), at, pa.int64()),
                    pa.ListArray.from_arrays(pa.array(at.astype(np.int32)), pa.array([words.text(i, n) for i, n, _ in found], pa.string()))],
                    ["row", "id", "n_words", "at", "length", "fingerprint", "window"])

    kind = docs.schema[id_column].dataType.simpleString()
    scanned = saved(docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_column).alias("id"), F.col(text_column).alias("text"))
                    .mapInArrow(scan, f"row long, id {kind}, n_words long, at array<long>, length array<int>, "
                                      "fingerprint array<long>, window array<string>"), "scanned-documents")
    candidates = (scanned.select("row", F.explode(F.arrays_zip("at", "length", "fingerprint", "window")).alias("x"))
                  .select("row", "x.*"))
    # Words covered by overlapping windows count once.
    covered = F.aggregate(
        F.sort_array(F.collect_list(F.struct("at", "length"))),
        F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("end")),
        lambda a, x: F.struct((a["n"] + F.greatest(F.lit(0), x["at"] + x["length"] - F.greatest(a["end"], x["at"]))).alias("n"),
                              F.greatest(a["end"], x["at"] + x["length"]).alias("end")))["n"]
    hits = (candidates.join(windows, ["length", "fingerprint", "window"]).groupBy("row")
            .agg(covered.alias("n_hit"), F.sort_array(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items")))
    return (scanned.select("row", "id", "n_words").join(hits, "row", "left")
            .select(F.col("id").alias(id_column), "n_words", F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
                    F.coalesce("items", F.array().cast("array<string>")).alias("items")))
