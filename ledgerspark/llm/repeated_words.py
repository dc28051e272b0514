"""Remove word sequences that an earlier document has already.

A word goes if a window of 13 words around it also starts in a document with a
smaller id. Most windows occur once, so a count-min sketch sorts them out first:

1. Texts are dealt into chunks. Each chunk's sketch has one count for each of
   its distinct windows; it is sent as the list of counted cells, split into
   segments by hash. The sketches of all chunks are added up segment by segment.
   A window's estimate, its least count over the rows of the sketch, is never too
   low, so a window that two chunks share is estimated as repeated.
2. Only windows estimated as repeated are sent by their full hashes (96 bits) and
   grouped exactly, with the least document of each chunk that has them.
3. Each chunk learns which of its windows an earlier document of another chunk
   has, looks for earlier documents of its own, and removes the words.

A window weighs one cell in a chunk however often it occurs there, and answers
are one bit a window. All steps read the texts from one shuffle."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .batches import nullable, spread, text_buffer
from .tables import numbered
from .words import mixed

WINDOW = 13  # words
CHUNK_BYTES = 8 << 20  # of text that a task handles at once; one longer text is a chunk's largest part
SEGMENT_BYTES = 8 << 20  # of text whose windows share a segment of the sketch
BLOCK = 1 << 20  # bytes whose words are hashed at once
ROWS = 3  # of the sketch
LOAD = 2  # cells of a row for each counted window, at least

_WHITE = np.zeros(256, bool)
_WHITE[[9, 10, 11, 12, 13, 32]] = True
_B, _C = 0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F  # odd, so they have inverses modulo 2**64


def _powers(base: int, n: int) -> np.ndarray:
    """1, base, base ** 2, ... modulo 2 ** 64."""
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    with np.errstate(over="ignore"):
        return np.cumprod(out)


def _word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of each word's bytes, a block of words at a time."""
    out = np.zeros(len(starts), np.uint64)
    cuts = np.unique(np.searchsorted(starts, np.arange(0, len(data) + BLOCK, BLOCK)))
    longest = max((int(ends[b - 1] - starts[a]) for a, b in zip(cuts[:-1], cuts[1:])), default=0)
    ahead, back = _powers(_B, longest), _powers(pow(_B, -1, 1 << 64), longest)
    with np.errstate(over="ignore"):
        for a, b in zip(cuts[:-1], cuts[1:]):
            lo = starts[a]
            block = data[lo:ends[b - 1]].astype(np.uint64) + np.uint64(1)
            sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(block * ahead[:len(block)])])
            out[a:b] = mixed((sums[ends[a:b] - lo] - sums[starts[a:b] - lo]) * back[starts[a:b] - lo])
    return out


def _rolling(words: np.ndarray, length: int, base: int) -> np.ndarray:
    """Hashes of all runs of ``length`` words."""
    n = max(0, len(words) - length + 1)
    with np.errstate(over="ignore"):
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * _powers(base, len(words)))])
        return mixed((sums[length:] - sums[:n]) * _powers(pow(base, -1, 1 << 64), n)) if n else np.zeros(0, np.uint64)


@dataclass
class Windows:
    """The words of a chunk's texts (first and last byte, and the first word of
    each text) and its distinct windows, by segment and first occurrence."""
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    at: np.ndarray  # first word of every window
    number: np.ndarray  # of the distinct window that each window is
    key: np.ndarray  # 64 bits of each distinct window
    more: np.ndarray  # 32 other bits
    text: np.ndarray  # the first text that has it
    segment: np.ndarray

    def by_segment(self, *values: np.ndarray, kept: np.ndarray | None = None) -> list[list]:
        """The segments that have windows, and for each list of values the
        bytes of every segment; ``kept`` leaves windows out, not segments."""
        edges = np.flatnonzero(np.concatenate([[True], self.segment[1:] != self.segment[:-1], [True]])) if len(self.key) else np.zeros(1, int)
        segments = self.segment[edges[:-1]].tolist()
        cut = edges if kept is None else np.concatenate([[0], np.cumsum(kept)])[edges]
        return [segments, *([v[a:b].tobytes() for a, b in zip(cut[:-1], cut[1:])] for v in values)]

    def flags(self, answers: pa.Table, column: str) -> np.ndarray:
        """One flag for each distinct window from the packed ones of all segments."""
        packed = dict(zip(answers["segment"].to_pylist(), answers[column].to_pylist()))
        edges = np.flatnonzero(np.concatenate([[True], self.segment[1:] != self.segment[:-1], [True]])) if len(self.key) else np.zeros(1, int)
        return np.concatenate([np.zeros(0, bool), *(
            np.unpackbits(np.frombuffer(packed[int(self.segment[a])], np.uint8), count=b - a).astype(bool) for a, b in zip(edges[:-1], edges[1:]))])


def windows(data: np.ndarray, offsets: np.ndarray, length: int, segments: int) -> Windows:
    """Words are runs of bytes other than ASCII white space."""
    inside = ~_WHITE[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    starts = np.flatnonzero(inside & (np.concatenate([[True], ~inside[:-1]])[:len(data)] | edge[:-1]))
    ends = np.flatnonzero(inside & (np.concatenate([~inside[1:], [True]])[:len(data)] | edge[1:])) + 1
    first = np.searchsorted(starts, offsets)
    hashes = _word_hashes(data, starts, ends)
    sizes = np.diff(first)
    fits = np.maximum(sizes - length + 1, 0)
    at, text = spread(first[:-1], fits), np.repeat(np.arange(len(sizes)), fits)
    every = _rolling(hashes, length, _B)[at]
    order = np.argsort(every)
    new = np.concatenate([[True], every[order][1:] != every[order][:-1]])[:len(at)]
    where = np.minimum.reduceat(order, np.flatnonzero(new)) if len(at) else at  # first window of each run of equal ones
    number = np.empty_like(order)
    number[order] = np.cumsum(new) - 1
    key, more = every[where], (_rolling(mixed(hashes), length, _C)[at[where]] >> np.uint64(32)).astype(np.uint32)
    segment = ((key >> np.uint64(32)) % np.uint64(segments)).astype(np.int64)
    order = np.argsort(segment << 32 | where)
    place = np.empty_like(order)
    place[order] = np.arange(len(order))
    return Windows(starts, ends, first, at, place[number], key[order], more[order], text[where][order], segment[order])


def estimated_counts(values: np.ndarray) -> np.ndarray:
    """The count-min estimate of how often each 32-bit value occurs."""
    bits = max(8, int(LOAD * len(values)).bit_length())
    estimate = None
    for row in range(ROWS):
        with np.errstate(over="ignore"):
            cell = (mixed(values + np.uint64((row + 1) * _C & 0xFFFFFFFFFFFFFFFF)) >> np.uint64(64 - bits)).astype(np.int64)
        counts = np.bincount(cell)[cell]
        estimate = counts if estimate is None else np.minimum(estimate, counts)
    return estimate


def _differences(numbers: np.ndarray) -> np.ndarray:
    """Steps between ascending numbers, low bytes first, which compress well."""
    return np.diff(numbers, prepend=0).astype("<i8").view(np.uint8).reshape(-1, 8).T


def _ascending(packed: bytes) -> np.ndarray:
    return np.cumsum(np.ascontiguousarray(np.frombuffer(packed, np.uint8).reshape(8, -1).T).view("<i8").ravel())


def remove_repeated_words(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", length: int = WINDOW,
                          carry: Sequence[str] = ()) -> DataFrame:
    """``id_column``, the columns in ``carry``, ``n_words``, ``n_removed`` and ``kept`` (the remaining words,
    joined by one space) of every document. Windows are judged on the input,
    not on what is left.

    A null text has no words, and texts of fewer than ``length`` words stay as
    they are. Rows that repeat an id are documents of their own, in the order
    of their texts; null ids come first. Other columns are left out, and an
    empty table gives an empty one."""
    texts = numbered(docs, id_column, text_column, carry)
    total = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    chunks, segments = total // CHUNK_BYTES + 1, total // SEGMENT_BYTES + 1
    dealt = texts.withColumn("chunk", F.expr(f"cast(pmod(xxhash64(number), {chunks}) as int)")).groupBy("chunk")

    def read(table: pa.Table) -> tuple[pa.Table, np.ndarray, np.ndarray, Windows]:
        table = table.sort_by("number").combine_chunks()
        data, offsets = text_buffer(table["text"].chunk(0))
        return table, data, offsets, windows(data, offsets, length, segments)

    def sketch(table: pa.Table) -> pa.Table:
        chunk = table["chunk"][0].as_py()
        found = read(table)[-1]
        names, cells = found.by_segment(found.key.astype(np.uint32))
        return pa.table({"segment": pa.array(names, pa.int32()), "chunk": pa.array([chunk] * len(names), pa.int32()), "cells": pa.array(cells, pa.binary())})

    def add_up(table: pa.Table) -> pa.Table:
        cells = table["cells"].to_pylist()
        ends = np.cumsum([len(c) // 4 for c in cells])
        repeated = estimated_counts(np.frombuffer(b"".join(cells), "<u4").astype(np.uint64)) > 1
        flags = [np.packbits(repeated[a:b]).tobytes() for a, b in zip([0, *ends[:-1]], ends)]
        return pa.table([table["chunk"], table["segment"], pa.array(flags, pa.binary())], ["chunk", "segment", "repeated"])

    def candidates(left: pa.Table, right: pa.Table) -> pa.Table:
        chunk = left["chunk"][0].as_py()
        table, _, _, found = read(left)
        repeated = found.flags(right, "repeated")
        names, keys, more = found.by_segment(found.key[repeated], found.more[repeated], kept=repeated)
        edges = np.cumsum([0, *(len(k) // 8 for k in keys)])
        numbers = table["number"].to_numpy()[found.text[repeated]]
        packed = dict(zip(right["segment"].to_pylist(), right["repeated"].to_pylist()))
        return pa.table({
            "segment": pa.array(names, pa.int32()), "chunk": pa.array([chunk] * len(names), pa.int32()),
            "repeated": pa.array([packed[s] for s in names], pa.binary()), "keys": pa.array(keys, pa.binary()), "more": pa.array(more, pa.binary()),
            "numbers": pa.array([_differences(numbers[a:b]).tobytes() for a, b in zip(edges[:-1], edges[1:])], pa.binary())})

    def compare(table: pa.Table) -> pa.Table:
        key, more = (np.frombuffer(b"".join(table[c].to_pylist()), kind) for c, kind in (("keys", "<u8"), ("more", "<u4")))
        number = np.concatenate([_ascending(n) for n in table["numbers"].to_pylist()])
        order = np.lexsort((number, more, key))
        new = np.flatnonzero(np.concatenate([[True], (key[order][1:] != key[order][:-1]) | (more[order][1:] != more[order][:-1])])[:len(key)])
        earlier = np.zeros(len(key), bool)
        earlier[order] = number[order] > np.repeat(number[order][new], np.diff(np.concatenate([new, [len(key)]])))
        flags, at = [], 0
        for packed in table["repeated"].to_pylist():  # the answer to the candidates takes their places among all windows
            flag = np.unpackbits(np.frombuffer(packed, np.uint8)).astype(bool)
            n = int(flag.sum())
            flag[flag], at = earlier[at:at + n], at + n
            flags.append(np.packbits(flag).tobytes())
        return pa.table([table["chunk"], table["segment"], pa.array(flags, pa.binary())], ["chunk", "segment", "earlier"])

    def remove(left: pa.Table, right: pa.Table) -> pa.Table:
        table, data, offsets, found = read(left)
        own_text = np.searchsorted(found.first, found.at, "right") - 1
        gone_windows = found.at[found.flags(right, "earlier")[found.number] | (own_text > found.text[found.number])]
        n = len(found.starts)
        change = np.bincount(gone_windows, minlength=n + 1) - np.bincount(gone_windows + length, minlength=n + 1)
        gone = np.cumsum(change)[:n] > 0
        # each remaining word with one byte behind it, which becomes a space
        sizes = found.ends[~gone] - found.starts[~gone] + 1
        to = np.concatenate([[0], np.cumsum(sizes)])
        rest = np.concatenate([data, np.zeros(1, np.uint8)])[spread(found.starts[~gone], sizes)]
        rest[to[1:] - 1] = 32
        words = np.concatenate([[0], np.cumsum(~gone)])[found.first]
        rest = rest.tobytes()
        kept = [rest[a:max(a, b - 1)].decode() for a, b in zip(to[words[:-1]].tolist(), to[words[1:]].tolist())]
        n_words = np.diff(found.first)
        return pa.table([nullable(table["row"]), pa.array(n_words, pa.int64()), pa.array(n_words - np.diff(words), pa.int64()), pa.array(kept, pa.string())],
                        ["row", "n_words", "n_removed", "kept"])

    repeated = dealt.applyInArrow(sketch, "segment int, chunk int, cells binary").groupBy("segment").applyInArrow(
        add_up, "chunk int, segment int, repeated binary")
    earlier = (dealt.cogroup(repeated.groupBy("chunk"))
               .applyInArrow(candidates, "segment int, chunk int, repeated binary, keys binary, more binary, numbers binary")
               .groupBy("segment").applyInArrow(compare, "chunk int, segment int, earlier binary"))
    row = texts.schema["row"].dataType.simpleString()
    return (dealt.cogroup(earlier.groupBy("chunk"))
            .applyInArrow(remove, f"row {row}, n_words long, n_removed long, kept string").select("row.*", "n_words", "n_removed", "kept"))
