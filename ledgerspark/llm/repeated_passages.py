"""Remove passages that an earlier document has already.

A byte goes if some string of 50 bytes around it also starts in a document
with a smaller id. To bring equal strings together without shuffling every
position, each 50-byte window is represented by an anchor, the 16 bytes in it
with the least hash: equal windows have equal anchors at equal places.
Neighbouring windows share their anchor, and together are its context.

1. A context that an earlier document has as a whole is a copy.
2. Of the others, those whose anchor occurs in other contexts too are compared
   by the bytes: their suffixes are sorted by the first 50 bytes, and a suffix
   goes if the least document among those with equal ones is a smaller one.

Neither the longest previous factors nor the previous and next suffixes of
smaller documents are computed: whether a factor has 50 bytes or more is all
that counts, and the least document of each run of equal beginnings tells it.

Tasks exchange packed arrays. Before a shuffle, the copies within a portion of
the texts fall together, so a passage that many documents share weighs little;
an anchor with very many contexts is split by window."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .batches import lists, nullable, portions, spread, text_buffer
from .tables import numbered, saved
from .words import mixed

MATCH, GRAM = 50, 16  # bytes
PORTION = 2 << 20
GROUP_BYTES = 8 << 20  # of text for each group that a task handles at once
MANY = 20_000  # contexts of one anchor from which it is split by window

_B = 0xB5026F5AA96619E9  # odd, so it has an inverse modulo 2**64
# Spans of texts: each number stands for the next ``runs`` spans. ``key`` tells contexts apart, or where they meet.
_SPANS = "target int, number array<long>, runs array<int>, start array<int>, length array<tinyint>, key array<long>, anchor array<int>"
_PIECES = "target int, number array<long>, start array<int>, length array<tinyint>, bytes binary"


def _sliding_minimum(x: np.ndarray, size: int) -> np.ndarray:
    span = 1
    while span * 2 <= size:
        x, span = np.minimum(x[:-span], x[span:]), span * 2
    return np.minimum(x[:len(x) - (size - span)], x[size - span:])


def contexts(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Text, first byte and length of each context, the hash of its anchor and
    that of all its bytes."""
    n = len(data)
    if n < MATCH:
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),) * 2
    padded = np.concatenate([data, np.zeros(GRAM, np.uint8)])
    eight = np.ndarray((n + 8,), "<u8", padded, 0, (1,)).copy()  # the 8 bytes from each position on
    with np.errstate(over="ignore"):
        hashes = mixed(mixed(eight[:n]) * np.uint64(_B) + eight[8:])
        at = np.arange(n, dtype=np.uint64)
        least = _sliding_minimum(hashes >> np.uint64(32) << np.uint64(32) | at, MATCH - GRAM + 1) & np.uint64(0xFFFFFFFF)
        # windows that lie in one text; each change of anchor starts a context
        sizes = np.maximum(np.diff(offsets) - MATCH + 1, 0)
        windows = spread(offsets[:-1], sizes)
        text = np.repeat(np.arange(len(sizes)), sizes)
        anchor = least[windows].astype(np.int64)
        new = np.flatnonzero(np.concatenate([[True], (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1])])[:len(windows)])
        start, end = windows[new], windows[np.concatenate([new[1:], [len(windows)]]) - 1] + MATCH if len(new) else windows
        powers, back = np.full(n + 1, _B, np.uint64), np.full(n + 1, pow(_B, -1, 1 << 64), np.uint64)
        powers[0] = back[0] = 1
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((data.astype(np.uint64) + np.uint64(1)) * np.cumprod(powers)[:-1])])
        whole = mixed((sums[end] - sums[start]) * np.cumprod(back)[start] + (end - start).astype(np.uint64))
    return text[new], start, end - start, hashes[anchor[new]], whole


def earlier_matches(text: np.ndarray, suffixes: np.ndarray, owners: np.ndarray) -> np.ndarray:
    """Which suffixes (positions with 50 bytes or more ahead) have a longest
    previous factor of at least 50 bytes: a match that starts with a smaller
    owner. Ranks by the first 8 bytes are doubled to 16 and 32, and two ranks
    of 32 that overlap give the order by 50."""
    padded = np.concatenate([text, np.zeros(64, np.uint8)])
    rank = np.ndarray((len(text) + 56,), ">u8", padded, 0, (1,)).astype(np.uint64)
    _, rank = np.unique(rank, return_inverse=True)
    for step in (8, 16):
        rank = rank[:-step] * len(padded) + rank[step:]
        _, rank = np.unique(rank, return_inverse=True)
    key = rank[suffixes] * len(padded) + rank[suffixes + MATCH - 32]
    order = np.argsort(key)
    key = key[order]
    run = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]])[:len(key)])
    found = np.zeros(len(suffixes), bool)
    if len(run):
        # within a run of equal beginnings the nearest smaller owner exists unless the owner is the least
        least = np.repeat(np.minimum.reduceat(owners[order], run), np.diff(np.concatenate([run, [len(key)]])))
        found[order] = owners[order] > least
    return found


def _copies(number: np.ndarray, *keys: np.ndarray) -> np.ndarray:
    """Which items have the same keys as one of a smaller number."""
    order = np.lexsort((number, *keys))
    new = np.zeros(len(number), bool)
    new[:1] = True
    for key in keys:
        new[1:] |= key[order][1:] != key[order][:-1]
    first, own = np.flatnonzero(new), number[order]
    copy = np.zeros(len(number), bool)
    copy[order] = own > np.repeat(own[first], np.diff(np.concatenate([first, [len(own)]])))
    return copy


def _packed(target: np.ndarray, columns: list[np.ndarray], kinds: list[pa.DataType]) -> tuple[np.ndarray, list[pa.Array], np.ndarray]:
    """One row of lists for each target, and the order of their items."""
    order = np.argsort(target, kind="stable")
    target = target[order]
    first = np.flatnonzero(np.concatenate([[True], target[1:] != target[:-1]])[:len(target)])
    at = np.concatenate([first, [len(target)]])
    return target[first], [lists(c[order], at, k) for c, k in zip(columns, kinds)], order


def _spans(target, number, start, length, key=None, anchor=None) -> pa.Table:
    targets, packed, order = _packed(target, [start, length], [pa.int32(), pa.int8()])
    at, number = packed[0].offsets.to_numpy(), number[order]
    edge = np.zeros(len(number) + 1, bool)
    edge[at] = True
    run = np.flatnonzero((edge[:-1] | np.concatenate([[True], number[1:] != number[:-1]])[:len(number)]))
    rows = np.searchsorted(run, at)
    columns = [lists(number[run], rows, pa.int64()), lists(np.diff(np.concatenate([run, [len(number)]])), rows, pa.int32()), *packed]
    for values, kind in ((key, pa.int64()), (anchor, pa.int32())):
        columns.append(pa.nulls(len(targets), pa.list_(kind)) if values is None else lists(values[order], at, kind))
    return pa.table([pa.array(targets, pa.int32()), *columns], ["target", "number", "runs", "start", "length", "key", "anchor"])


def _flat(table: pa.Table, *names: str) -> list[np.ndarray]:
    """The items of list columns, numbers repeated for each of their spans."""
    flat = lambda name: np.concatenate([np.zeros(0, np.int64), *(c.flatten().to_numpy(zero_copy_only=False) for c in table[name].chunks)]).astype(np.int64)
    return [np.repeat(flat(n), flat("runs")) if n == "number" and "runs" in table.column_names else flat(n) for n in names]


def remove_repeats(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                   whole_characters: bool = False, carry: Sequence[str] = ()) -> DataFrame:
    """``id_column``, the columns in ``carry``, ``n_bytes``, ``removed`` (first byte and length of the
    removed runs) and ``kept`` (the remaining bytes) of every document.

    With ``whole_characters`` a character stays unless all its bytes go, so
    that ``kept`` is UTF-8. A null text is an empty one, and texts under 50
    bytes stay as they are. Rows that repeat an id are documents of their own,
    in the order of their texts; null ids come first. Other columns are left
    out, and an empty table gives an empty one."""
    texts = numbered(docs, id_column, text_column, carry)
    total = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    groups = total // GROUP_BYTES + 1

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi, data, offsets in portions(batch["text"], PORTION):
                if len(data) < MATCH:
                    continue
                text, start, length, anchor, whole = contexts(data, offsets)
                number, start = batch["number"][lo:hi].to_numpy()[text], start - offsets[text]
                bucket = (anchor % np.uint64(groups)).astype(np.int64)
                key, anchor = whole.view(np.int64), (anchor >> np.uint64(32)).astype(np.uint32).view(np.int32)
                # later copies within the portion are settled here
                copy = _copies(number, key, anchor)
                yield from _spans(bucket[~copy], number[~copy], start[~copy], length[~copy], key[~copy], anchor[~copy]).to_batches()
                yield from _spans(groups + number[copy] % groups, number[copy], start[copy], length[copy]).to_batches()

    def settle(table: pa.Table) -> pa.Table:
        number, start, length, key, anchor = _flat(table, "number", "start", "length", "key", "anchor")
        if table["target"][0].as_py() >= groups:
            return _spans(number % groups, number, start, length)
        order = np.lexsort((key, anchor))
        key, anchor, number, start, length = key[order], anchor[order], number[order], start[order], length[order]
        copy = _copies(number, key, anchor)
        first = np.flatnonzero(np.concatenate([[True], (key[1:] != key[:-1]) | (anchor[1:] != anchor[:-1])])[:len(key)])
        group = np.flatnonzero(np.concatenate([[True], anchor[1:] != anchor[:-1]])[:len(key)])
        sizes = np.diff(np.concatenate([group, [len(key)]]))
        distinct = np.add.reduceat(np.isin(np.arange(len(key)), first), group)
        several = (distinct > 1) & (np.minimum.reduceat(number, group) != np.maximum.reduceat(number, group))
        # the anchor tells where contexts meet; -1 has them split by window
        meet = np.repeat(np.where(distinct > MANY, -1, (anchor[group] & 0xFFFFFFFF) * groups + table["target"][0].as_py()), sizes)
        open_ = np.repeat(several, sizes) & ~copy
        return pa.concat_tables([
            _spans(number[copy] % groups, number[copy], start[copy], length[copy]),
            _spans(number[open_] % groups, number[open_], start[open_], length[open_], meet[open_])])

    def fetch(left: pa.Table, right: pa.Table) -> pa.Table:
        number, start, length, meet = _flat(right, "number", "start", "length", "key")
        if not len(number) or not len(left):
            return pa.table([pa.array([], f.type) for f in pieces], schema=pieces)
        data, offsets = text_buffer(left["text"].combine_chunks() if left["text"].num_chunks != 1 else left["text"].chunk(0))
        own = left["number"].to_numpy()
        by = np.argsort(own)
        at = offsets[by[np.searchsorted(own[by], number)]] + start
        split = np.flatnonzero(meet < 0)
        if len(split):  # single windows meet by their own bytes, each once for its first document here
            n = length[split] - MATCH + 1
            which = np.repeat(split, n)
            shift = spread(np.zeros(len(n), np.int64), n)
            window = np.lib.stride_tricks.sliding_window_view(data, MATCH)[at[which] + shift]
            with np.errstate(over="ignore"):
                value = np.zeros(len(window), np.uint64)
                for i in range(MATCH):
                    value = mixed(value * np.uint64(_B) + window[:, i].astype(np.uint64) + np.uint64(1))
            copy = _copies(number[which], value)
            keep = meet >= 0
            # copies are settled: a piece without bytes passes on as it is
            settled = number[which][copy], (start[which] + shift)[copy]
            number, start = np.concatenate([number[keep], number[which][~copy]]), np.concatenate([start[keep], (start[which] + shift)[~copy]])
            at = np.concatenate([at[keep], (at[which] + shift)[~copy]])
            length = np.concatenate([length[keep], np.full(int((~copy).sum()), MATCH)])
            meet = np.concatenate([meet[keep], (value[~copy] >> np.uint64(1)).astype(np.int64)])
        with np.errstate(over="ignore"):
            target = (mixed(meet.astype(np.uint64)) % np.uint64(4 * groups)).astype(np.int64)
        targets, packed, order = _packed(target, [number, start, length], [pa.int64(), pa.int32(), pa.int8()])
        sizes, at = length[order], at[order]
        ends = packed[0].offsets.to_numpy()
        flat = data[spread(at, sizes)]
        cut = np.concatenate([[0], np.cumsum(sizes)])[ends]
        out = pa.table([pa.array(targets, pa.int32()), *packed,
                        pa.array([flat[a:b].tobytes() for a, b in zip(cut[:-1], cut[1:])], pa.binary())], schema=pieces)
        if len(split) and len(settled[0]):
            t, p, _ = _packed(4 * groups + settled[0] % groups, [*settled, np.full(len(settled[0]), MATCH)], [pa.int64(), pa.int32(), pa.int8()])
            out = pa.concat_tables([out, pa.table([pa.array(t, pa.int32()), *p, pa.array([b""] * len(t), pa.binary())], schema=pieces)])
        return out

    def compare(table: pa.Table) -> pa.Table:
        number, start, length = _flat(table, "number", "start", "length")
        if table["target"][0].as_py() >= 4 * groups:
            return _spans(number % groups, number, start, length)
        text = np.frombuffer(b"".join(table["bytes"].to_pylist()), np.uint8)
        n = length - MATCH + 1
        piece = np.repeat(np.arange(len(n)), n)
        shift = spread(np.zeros(len(n), np.int64), n)
        found = earlier_matches(text, (np.cumsum(length) - length)[piece] + shift, number[piece])
        piece, shift = piece[found], shift[found]
        return _spans(number[piece] % groups, number[piece], start[piece] + shift, np.full(len(piece), MATCH))

    def remove(left: pa.Table, right: pa.Table) -> pa.Table:
        if not len(left):  # no text has such a number
            return pa.table({})
        data, offsets = text_buffer(left["text"].combine_chunks() if left["text"].num_chunks != 1 else left["text"].chunk(0))
        number, start, length = _flat(right, "number", "start", "length")
        own = left["number"].to_numpy()
        by = np.argsort(own)
        at = offsets[by[np.searchsorted(own[by], number)]] + start if len(number) else start
        gone = np.cumsum(np.bincount(at, minlength=len(data) + 1) - np.bincount(at + length, minlength=len(data) + 1))[:-1] > 0
        if whole_characters and len(data):
            head = np.flatnonzero(data & 0xC0 != 0x80)
            gone = np.repeat(np.logical_and.reduceat(gone, head), np.diff(np.concatenate([head, [len(data)]])))
        edge = np.zeros(len(data) + 1, bool)
        edge[offsets] = True
        before = np.concatenate([[False], gone])
        after = np.concatenate([gone, [False]])
        first = np.flatnonzero(after & (~before | edge))
        last = np.flatnonzero(before & (~after | edge))
        runs = np.searchsorted(first, offsets)
        text = np.searchsorted(offsets, first, "right") - 1
        removed = pa.ListArray.from_arrays(pa.array(runs.astype(np.int32)), pa.StructArray.from_arrays(
            [pa.array(first - offsets[text], pa.int64()), pa.array(last - first, pa.int64())], ["start", "length"]))
        kept = np.concatenate([[0], np.cumsum(~gone)])[offsets]
        rest = data[~gone]
        return pa.table([nullable(left["row"]), pa.array(np.diff(offsets), pa.int64()), removed,
                         pa.array([rest[a:b].tobytes() for a, b in zip(kept[:-1], kept[1:])], pa.binary())], output)

    pieces = pa.schema([("target", pa.int32()), ("number", pa.list_(pa.int64())), ("start", pa.list_(pa.int32())),
                        ("length", pa.list_(pa.int8())), ("bytes", pa.binary())])
    row = texts.schema["row"].dataType
    output = ["row", "n_bytes", "removed", "kept"]
    by_group = texts.withColumn("target", F.expr(f"cast(pmod(number, {groups}) as int)"))
    settled = saved(texts.select("number", "text").mapInArrow(find, _SPANS).groupBy("target").applyInArrow(settle, _SPANS), "settled-contexts")
    compared = (by_group.groupBy("target").cogroup(settled.where("key is not null").groupBy("target")).applyInArrow(fetch, _PIECES)
                .groupBy("target").applyInArrow(compare, _SPANS))
    copies = settled.where("key is null").unionByName(compared)
    return (by_group.groupBy("target").cogroup(copies.groupBy("target"))
            .applyInArrow(remove, f"row {row.simpleString()}, n_bytes long, removed array<struct<start long, length long>>, kept binary")
            .select("row.*", "n_bytes", "removed", "kept"))
