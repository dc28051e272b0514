"""Byte-pair encoding and decoding of whole texts.

Texts of usual length are encoded where they are read. A long text is cut
into parts of equal length, wherever that falls, which Spark deals out to
many tasks; their ids are then joined two by two, like the leaves of a tree.
Around each join a window of text is encoded anew and grows until it has a
token in common with the ids on either side. Every pair of neighbouring
tokens then comes from a real encoding, which is what makes the joined ids
those of the whole text.

Ids are kept packed, as little-endian unsigned 32-bit integers in a binary
column."""

from __future__ import annotations

import functools
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .batches import portions, spread, text_buffer
from .pieces import json_pieces, json_tokenizer

PART_CHARS = 32_768
WINDOW = 16  # tokens on either side of a join that are encoded anew at first


def packed(ids: np.ndarray, at: np.ndarray) -> list[bytes]:
    """The ids of each text as little-endian unsigned 32-bit integers."""
    flat = ids.astype("<u4")
    return [flat[a:b].tobytes() for a, b in zip(at[:-1], at[1:])]


@functools.lru_cache(2)
def token_bytes(content: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bytes of all tokens in a row, with each token's start and length.
    Byte-level vocabularies write a printable byte as its own character and
    the others, in order, as the characters from 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(printable)]
    byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    tokenizer = json_tokenizer(content)
    added = {i: t.content for i, t in tokenizer.get_added_tokens_decoder().items()}
    texts = [b""] * (1 + max(tokenizer.get_vocab().values(), default=-1))
    for token, i in tokenizer.get_vocab().items():
        texts[i] = added[i].encode() if i in added else bytes(byte_of[c] for c in token)
    lengths = np.array([len(t) for t in texts], np.int64)
    return np.frombuffer(b"".join(texts), np.uint8), np.cumsum(lengths) - lengths, lengths


def decoded_texts(content: bytes, ids: Iterable[bytes | None]) -> pa.Array:
    """The texts of packed ids."""
    flat, starts, lengths = token_bytes(content)
    out = []
    for packed_ids in ids:
        own = np.frombuffer(packed_ids or b"", "<u4").astype(np.int64)
        out.append(flat[spread(starts[own], lengths[own])].tobytes().decode(errors="replace"))
    return pa.array(out, pa.string())


def join_ids(content: bytes, text: bytes, cut: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The ids of ``text`` from those of its two sides, split at byte ``cut``."""
    if not len(left) or not len(right):
        return np.concatenate([left, right])
    lengths = token_bytes(content)[2]
    ends = np.cumsum(lengths[left])  # of the left side's tokens
    starts = cut + np.cumsum(lengths[right]) - lengths[right]  # of the right side's
    width = WINDOW
    while True:
        first, last = max(len(left) - width, 0), min(width, len(right))
        a = int(ends[first - 1]) if first else 0
        b = int(starts[last]) if last < len(right) else len(text)
        while a and text[a] & 0xC0 == 0x80:  # a token may end inside a character
            first -= 1
            a = int(ends[first - 1]) if first else 0
        while b < len(text) and text[b] & 0xC0 == 0x80:
            last += 1
            b = int(starts[last]) if last < len(right) else len(text)
        ids = np.array(json_tokenizer(content).encode(text[a:b].decode(), add_special_tokens=False).ids, np.int64)
        to = a + np.cumsum(lengths[ids])
        spans = dict(zip(zip((to - lengths[ids]).tolist(), to.tolist()), range(len(ids))))
        # whole tokens that the window shares with each side, not touching its outer ends
        before = [(i, spans[s]) for i, s in enumerate(zip((ends - lengths[left])[first:].tolist(), ends[first:].tolist()), first) if s in spans and s[0] > a]
        after = [(i, spans[s]) for i, s in enumerate(zip(starts[:last].tolist(), (starts + lengths[right])[:last].tolist())) if s in spans and s[1] < b]
        if (a == 0 or before) and (b == len(text) or after):
            i, x = before[len(before) // 2] if a else (0, 0)
            j, y = after[len(after) // 2] if b < len(text) else (len(right), len(ids))
            return np.concatenate([left[:i], ids[x:y], right[j:]])
        width *= 2


def join_parts(content: bytes, parts: list[tuple[bytes, np.ndarray]]) -> np.ndarray:
    """The ids of a text from those of its parts, joined two by two."""
    while len(parts) > 1:
        pairs = zip(parts[::2], parts[1::2])
        joined = [(a + b, join_ids(content, a + b, len(a), x, y)) for (a, x), (b, y) in pairs]
        parts = joined + parts[len(joined) * 2:]
    return parts[0][1]


def encode(docs: DataFrame, content: bytes, id_column: str = "doc_id", text_column: str = "text",
           part_chars: int = PART_CHARS, decoded: bool = False) -> DataFrame:
    """``id_column`` and ``ids`` (packed) of every row, as the ``tokenizers``
    library encodes the whole text with the byte-level tokenizer file
    ``content``, without added special tokens. With ``decoded`` the same tasks
    add the ``text`` that the ids decode to, so that no second set of Python
    workers is needed for it.

    A null or empty text has no ids. Repeated rows each give a row, other
    columns are left out, and an empty table gives an empty one."""
    text = F.coalesce(F.col(text_column), F.lit(""))
    rows = docs.select(F.col(id_column).alias("id"), text.alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    result = f"id {kind}, ids binary" + ", text string" * decoded

    def columns(ids: list[bytes]) -> dict[str, pa.Array]:
        return {"ids": pa.array(ids, pa.binary())} | ({"text": decoded_texts(content, ids)} if decoded else {})

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = json_pieces(content)
        for batch in batches:
            for lo, hi, data, offsets in portions(batch["text"]):
                yield pa.RecordBatch.from_pydict({"id": batch["id"][lo:hi]} | columns(packed(*encoder.ids(data, offsets))))

    def in_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = json_pieces(content)
        for batch in batches:
            ids = pa.array(packed(*encoder.ids(*text_buffer(batch["text"]))), pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns, ids], [*batch.schema.names, "ids"])

    def joined(table: pa.Table) -> pa.Table:
        table = table.sort_by("part")
        parts = [(t.encode(), np.frombuffer(i, "<u4").astype(np.int64))
                 for t, i in zip(table["text"].to_pylist(), table["ids"].to_pylist())]
        ids = join_parts(content, parts).astype("<u4").tobytes()
        return pa.table({"id": table["id"][:1]} | columns([ids]))

    short = rows.where(F.length("text") <= part_chars).mapInArrow(whole, result)
    cut = F.transform(F.sequence(F.lit(0), F.floor((F.length("text") - 1) / part_chars).cast("int")),
                      lambda i: F.substring("text", i * part_chars + 1, F.lit(part_chars)))
    long = (rows.where(F.length("text") > part_chars).withColumn("row", F.monotonically_increasing_id())
            .select("row", "id", F.posexplode(cut).alias("part", "text"))
            .repartition("row", "part")
            .mapInArrow(in_parts, f"row long, id {kind}, part int, text string, ids binary")
            .groupBy("row").applyInArrow(joined, result))
    return short.unionByName(long).withColumnRenamed("id", id_column)


def decode(encoded: DataFrame, content: bytes, id_column: str = "doc_id") -> DataFrame:
    """``id_column``, ``ids`` and the decoded ``text`` of packed ids, special
    tokens included. Bytes that are no UTF-8 become replacement characters;
    null ids give an empty text."""
    kind = encoded.schema[id_column].dataType.simpleString()

    def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns, decoded_texts(content, (x.as_py() for x in batch["ids"]))], ["id", "ids", "text"])

    return (encoded.select(F.col(id_column).alias("id"), "ids")
            .mapInArrow(texts, f"id {kind}, ids binary, text string").withColumnRenamed("id", id_column))
