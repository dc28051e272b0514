"""Spelling variants: words that differ by one letter, and the common form of
each.

Words are paths in a trie, and read backwards in a second one. A word and a
place in it give a pair of numbers: the node that its letters in front of the
place lead to, and the node of those behind it. Two words differ by one replaced
letter exactly if they have the same pair when one letter is skipped in both, and
by one letter more or less if skipping one in the longer word gives a pair that
the shorter word has between two letters. So the words near each other meet in a
dictionary of pairs of integers. All words of a pair are alike but for one letter,
so no pair has more words than there are letters.

A node's number is a 64-bit fingerprint of its path, which every task computes
by itself."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .batches import portions, spread
from .tables import saved
from .words import LOWER, mixed

LETTERS, TIMES = 7, 2  # of a word, at least
RATIO = 10  # a form is at least so many times as common as its variants

_LETTER = np.zeros(256, bool)
_LETTER[[*range(65, 91), *range(97, 123)]] = True
_LATIN = 0xC3  # leads the two bytes of the letters from U+00C0 to U+00FF, and no others
_B = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64


def letter_runs(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last byte of the maximal runs of A-Z, a-z and U+00C0 to
    U+00FF in UTF-8 texts."""
    inside = _LETTER[data] | (data == _LATIN)
    inside[1:] |= data[:-1] == _LATIN
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    before, after = np.concatenate([[False], inside]), np.concatenate([inside, [False]])
    return np.flatnonzero(after & (~before | edge)), np.flatnonzero(before & (~after | edge))


def count_words(docs: DataFrame, text_column: str = "text", letters: int = LETTERS, times: int = TIMES) -> DataFrame:
    """``word`` and ``n`` of the letter runs of all texts, with A-Z in lower
    case, that have ``letters`` code points and occur ``times`` times at least.
    A null text has none."""
    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, data, offsets in portions(batch["text"]):
                starts, ends = letter_runs(data, offsets)
                long = ends - starts >= letters
                bounds = np.stack([starts[long], ends[long]], 1).ravel().astype(np.int32)  # words and what lies between them by turns
                if len(bounds):
                    found = pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, pa.py_buffer(bounds), pa.py_buffer(LOWER[data])])
                    found = pc.value_counts(found.take(pa.array(np.arange(0, len(bounds), 2))))
                    yield pa.RecordBatch.from_arrays([found.field("values").cast(pa.string()), found.field("counts")], ["word", "n"])

    return (docs.select(F.coalesce(F.col(text_column), F.lit("")).alias("text")).mapInArrow(counts, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")).where((F.col("n") >= times) & (F.char_length("word") >= letters)))


def _pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The pairs of every word: ``whole`` between two letters, and otherwise
    with one letter skipped. Skipping any of several equal letters in a row
    gives the same rest; ``first`` marks the first of them."""
    for batch in batches:
        for lo, hi, data, offsets in portions(batch["word"], 1 << 20):
            head = data & 0xC0 != 0x80
            at = np.concatenate([[0], np.cumsum(head)])[offsets]
            letter = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4").astype(np.uint64)
            sizes = np.diff(at)
            with np.errstate(over="ignore"):
                powers, back = np.full(len(letter) + 1, _B, np.uint64), np.full(len(letter) + 1, pow(_B, -1, 1 << 64), np.uint64)
                powers[0] = back[0] = 1
                back = np.cumprod(back)
                sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mixed(letter + np.uint64(_B)) * np.cumprod(powers)[:-1])])
                # every place in every word, its end included
                word = np.repeat(np.arange(hi - lo), sizes + 1)
                place = spread(at[:-1], sizes + 1)
                start, end = at[:-1][word], at[1:][word]
                prefix = mixed((sums[place] - sums[start]) * back[start] + (place - start).astype(np.uint64))
                suffix = mixed((sums[end] - sums[place]) * back[place] + (end - place).astype(np.uint64))
            skip = np.flatnonzero(place < end)
            first = np.concatenate([[True], letter[1:] != letter[:-1]])[:len(letter)][place[skip]] | (place[skip] == start[skip])
            rank = batch["rank"][lo:hi].to_numpy()[word]
            for prefixes, suffixes, ranks, whole, firsts in (
                    (prefix, suffix, rank, True, np.zeros(len(place), bool)), (prefix[skip], suffix[skip + 1], rank[skip], False, first)):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(prefixes.view(np.int64)), pa.array(suffixes.view(np.int64)), pa.array(ranks),
                     pa.array(np.full(len(ranks), whole)), pa.array(firsts)], ["prefix", "suffix", "rank", "whole", "first"])


def group_variants(words: DataFrame) -> DataFrame:
    """``word``, ``n``, ``n_near``, ``form``, ``form_n`` and ``root`` for a
    table of distinct words and their counts ``n``.

    ``n_near`` counts the words at a distance of exactly one inserted, deleted
    or replaced code point. The most common of them (the first in code-point
    order, if several are) is the word's form if it is ten times as common;
    otherwise the form is null. ``root`` is where following forms ends, the
    word itself if it has none. Null words are left out, an empty word is near
    those of one letter, and an empty table gives an empty one."""
    # Of two words the more common one has the smaller rank.
    words = saved(words.where("word is not null").select("word", F.col("n").cast("long").alias("n"))
                  .orderBy(F.desc("n"), "word").withColumn("rank", F.monotonically_increasing_id()), "ranked-words")
    pair = Window.partitionBy("prefix", "suffix")
    met = (words.select("word", "rank").mapInArrow(_pairs, "prefix long, suffix long, rank long, whole boolean, first boolean")
           .withColumns({"wholes": F.count_if("whole").over(pair), "skips": F.count_if(~F.col("whole")).over(pair),
                         "firsts": F.count_if("first").over(pair), "best": F.min("rank").over(pair)}))
    near = (F.when(F.col("whole"), F.col("firsts"))
            .otherwise(F.col("skips") - 1 + F.when(F.col("first"), F.col("wholes")).otherwise(0)))
    # A word that is the most common one of a pair finds no form there.
    nearest = (met.where("skips + wholes > 1").groupBy("rank").agg(
        F.sum(near).alias("n_near"), F.min(F.when(F.col("best") < F.col("rank"), F.col("best"))).alias("best")))
    forms = words.select(F.col("rank").alias("best"), F.col("word").alias("form"), F.col("n").alias("form_n"))
    found = saved(words.join(nearest, "rank", "left").join(forms, "best", "left")
                  .withColumn("fits", F.coalesce(F.col("form_n") >= RATIO * F.col("n"), F.lit(False)))
                  .select("word", "n", "rank", F.coalesce("n_near", F.lit(0)).alias("n_near"),
                          *[F.when(F.col("fits"), F.col(c)).alias(c) for c in ("form", "form_n", "best")]), "forms")

    # Each round doubles the number of forms followed; n grows tenfold with each, so the largest n bounds them.
    ends, followed, most = found.where("best is not null").select("rank", F.col("best").alias("end")), 1, words.agg(F.max("n")).first()[0] or 0
    while RATIO ** (followed + 1) <= most:
        ends = saved(ends.join(ends.select(F.col("rank").alias("end"), F.col("end").alias("next")), "end", "left")
                     .select("rank", F.coalesce("next", "end").alias("end")), "roots")
        followed *= 2
    roots = ends.join(words.select(F.col("rank").alias("end"), F.col("word").alias("root")), "end").select("rank", "root")
    return found.join(roots, "rank", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
