"""Arrow text columns as flat byte buffers, so that tasks work on whole
batches with numpy instead of one text at a time."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

PORTION = 4 << 20  # bytes of text worked on at once; bounds a task's temporary arrays


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and its n + 1 row offsets. Null is
    an empty text."""
    if column.null_count:
        column = column.fill_null("")
    _, offsets, data = column.buffers()
    if offsets is None or not len(column):
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    at = np.frombuffer(offsets, np.int32)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    data = np.zeros(0, np.uint8) if data is None else np.frombuffer(data, np.uint8)
    return data[at[0]:at[-1]], at - at[0]


def portions(column: pa.Array, size: int = PORTION) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Consecutive rows ``lo`` to ``hi`` of the column with about ``size``
    bytes of text (one longer text is a portion of its own), as
    (lo, hi, bytes, offsets)."""
    data, offsets = text_buffer(column)
    lo = 0
    while lo < len(column):
        hi = max(lo + 1, int(np.searchsorted(offsets, offsets[lo] + size, "right")) - 1)
        yield lo, hi, data[offsets[lo]:offsets[hi]], offsets[lo:hi + 1] - offsets[lo]
        lo = hi


def lists(values: np.ndarray, offsets: np.ndarray, kind: pa.DataType) -> pa.Array:
    """An Arrow list column from flat values and n + 1 offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(values, kind))


def spread(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The indices start, start + 1, ... of every range, one after another."""
    total = int(lengths.sum())
    before = np.cumsum(lengths) - lengths
    return np.repeat(starts - before, lengths) + np.arange(total)


def nullable(column: pa.ChunkedArray) -> pa.ChunkedArray:
    """The column with all fields inside its type nullable, as in the schema
    that a task's result is declared with."""
    def loose(kind: pa.DataType) -> pa.DataType:
        if pa.types.is_struct(kind):
            return pa.struct([pa.field(f.name, loose(f.type)) for f in kind])
        if pa.types.is_list(kind):
            return pa.list_(pa.field(kind.value_field.name, loose(kind.value_type)))
        if pa.types.is_map(kind):
            return pa.map_(kind.key_type, pa.field(kind.item_field.name, loose(kind.item_type)))
        return kind

    return column.cast(loose(column.type))
