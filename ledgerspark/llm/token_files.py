"""Token files: ids of documents in canonical length-limited Huffman codes.

A folder holds two Parquet tables. ``codes`` has the code length of every
token id; canonical codes follow from the lengths. ``blocks`` has runs of
whole documents, in ascending order of their ids: (part, block) orders the
rows, ``before`` counts the tokens of the part in front of a block, ``bits``
is the coded stream, and ``checkpoints`` holds the bit offset of every 256th
token. A block is decoded without any other, from all its checkpoints at
once by table look-up."""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .batches import lists, portions, spread
from .bpe import packed
from .pieces import json_pieces, json_tokenizer
from .tables import saved

TABLE = 16  # bits by which a first table of 65,536 entries decodes most tokens
LONGEST = 24  # bits of a code at most; only vocabularies of over 65,536 used ids have codes of over 16
STRIDE = 256  # tokens between checkpoints


def code_lengths(counts: np.ndarray) -> np.ndarray:
    """Lengths of an optimal prefix code by package-merge; 0 for symbols that
    do not occur. The limit is 16 bits, or three more than it takes to number
    the symbols."""
    used = np.flatnonzero(counts)
    longest = TABLE if len(used) <= 1 << TABLE else min(LONGEST, int(len(used) - 1).bit_length() + 3)
    out = np.zeros(len(counts), np.int64)
    if len(used) < 2:
        out[used] = 1
        return out
    if len(used) > 1 << longest:
        raise ValueError(f"{len(used)} symbols do not fit codes of {longest} bits")
    order = used[np.argsort(counts[used], kind="stable")]
    weights = counts[order].astype(np.float64)
    packages, single = np.zeros(0), []
    for _ in range(longest):
        merged = np.concatenate([weights, packages])
        by = np.argsort(merged, kind="stable")
        single.append(by < len(weights))
        merged = merged[by][:len(by) // 2 * 2]
        packages = merged[::2] + merged[1::2]
    take = 2 * len(order) - 2
    for level in reversed(single):
        n = int(level[:take].sum())
        out[order[:n]] += 1
        take = 2 * (take - n)
    return out


def canonical_codes(lengths: np.ndarray) -> np.ndarray:
    """Codes in order of (length, symbol), each one more than the last."""
    codes = np.zeros(len(lengths), np.int64)
    used = np.flatnonzero(lengths)
    order = used[np.lexsort((used, lengths[used]))]
    spare = LONGEST - lengths[order]
    codes[order] = (np.cumsum(1 << spare) - (1 << spare)) >> spare
    return codes


def pack(ids: np.ndarray, codes: np.ndarray, lengths: np.ndarray) -> tuple[bytes, np.ndarray]:
    """The coded stream of ids, and the bit offset of every 256th of them."""
    size = lengths[ids]
    at = np.cumsum(size) - size
    value = codes[ids] << (56 - size - (at & 31))  # 32 bits of its word and 24 of the next
    word, n = at >> 5, int(size.sum() // 32) + 2
    # each bit is set once, so sums of parts are exact and equal their union
    words = np.bincount(word, value >> 24, n) + np.bincount(word + 1, (value & 0xFFFFFF) << 8, n)
    return words.astype(">u4").tobytes(), at[::STRIDE]


@functools.lru_cache(2)
def _decoding_tables(lengths: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, int, int]:
    """Symbol and code length for every value of the next 16 bits; the symbol
    for every value of ``longest`` bits from ``first`` on, where the codes of
    over 16 bits begin; and these two numbers."""
    size = np.frombuffer(lengths, np.uint8).astype(np.int64)
    used = np.flatnonzero(size)
    order = used[np.lexsort((used, size[used]))]
    longest = max(TABLE, int(size.max(initial=0)))
    short = order[size[order] <= TABLE]
    table = np.repeat(short, 1 << (TABLE - size[short]))
    first = len(table) << (longest - TABLE)
    sizes = np.concatenate([size[table], np.zeros((1 << TABLE) - len(table), np.int64)])
    table = np.concatenate([table, np.zeros((1 << TABLE) - len(table), np.int64)])
    long = order[len(short):]
    return table, sizes, np.repeat(long, 1 << (longest - size[long])), longest, first


def unpack(bits: bytes, checkpoints: np.ndarray, n: int, lengths: bytes) -> np.ndarray:
    """The ``n`` ids of a coded stream: all checkpoints go on together."""
    symbols, sizes, more, longest, first = _decoding_tables(lengths)
    every = np.frombuffer(lengths, np.uint8).astype(np.int64)
    stream = np.concatenate([np.frombuffer(bits, np.uint8), np.zeros(4, np.uint8)]).astype(np.int64)
    ahead = (stream[:-3] << 24) | (stream[1:-2] << 16) | (stream[2:-1] << 8) | stream[3:]
    at = checkpoints.astype(np.int64)
    out = np.zeros((STRIDE, len(at)), np.uint32)
    for i in range(STRIDE):
        if i == n - (len(at) - 1) * STRIDE:  # the last run is shorter
            at = at[:-1]
        if not len(at):
            break
        next_bits = ahead[at >> 3]
        value = (next_bits >> (32 - TABLE - (at & 7))) & ((1 << TABLE) - 1)
        symbol, size = symbols[value], sizes[value]
        if longest > TABLE and not size.all():
            long = np.flatnonzero(size == 0)
            symbol[long] = more[((next_bits[long] >> (32 - longest - (at[long] & 7))) & ((1 << longest) - 1)) - first]
            size[long] = every[symbol[long]]
        out[i, :len(at)] = symbol
        at = at + size
    return out.T.ravel()[:n]


def write_token_files(docs: DataFrame, tokenizer: bytes, path: str, end_id: int, id_column: str = "doc_id",
                      text_column: str = "text") -> None:
    """Encode all texts with a ``tokenizers`` file, put ``end_id`` after each
    and write them to the new folder ``path``, in ascending order of
    ``id_column`` (a long; null first, rows of one id by a hash of their texts).

    A null text is an empty one: its end id alone. Other columns are left
    out. An empty table gives files without blocks."""
    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))

    vocabulary = json_tokenizer(tokenizer).get_vocab()
    kind = np.min_scalar_type(max([end_id, *vocabulary.values()])).newbyteorder("<")

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, number, before = json_pieces(tokenizer), TaskContext.get().partitionId(), 0, 0
        for batch in batches:
            for lo, hi, data, offsets in portions(batch["text"]):
                ids, at = encoder.ids(data, offsets)
                n = np.diff(at) + 1
                ends = np.cumsum(n)
                with_ends = np.full(ends[-1], end_id, kind)
                with_ends[spread(ends - n, n - 1)] = ids
                yield pa.RecordBatch.from_arrays([
                    pa.array([part], pa.int32()), pa.array([number], pa.int64()), pa.array([before], pa.int64()),
                    pa.array([batch["id"][lo:hi].to_pylist()], pa.list_(pa.int64())),
                    lists(n, np.array([0, len(n)]), pa.int32()), pa.array([with_ends.tobytes()], pa.binary())],
                    ["part", "block", "before", "ids", "lengths", "tokens"])
                number, before = number + 1, before + int(ends[-1])

    # The codes need the counts of all tokens first, so the blocks are kept in between.
    spark = docs.sparkSession
    order = ["id", F.xxhash64("text")]
    plain = "part int, block long, before long, ids array<long>, lengths array<int>"
    blocks = saved(rows.repartitionByRange(max(1, int(spark.conf.get("spark.sql.shuffle.partitions"))), *order)
                   .sortWithinPartitions(*order).mapInArrow(encoded, f"{plain}, tokens binary"), "plain-blocks")

    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            for tokens in batch["tokens"]:
                more = np.bincount(np.frombuffer(tokens.as_buffer(), kind), minlength=len(total))
                more[:len(total)] += total
                total = more
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int64()), pa.array(total[used], pa.int64())], ["token", "n"])

    # One row for each id of the vocabulary at most.
    counted = blocks.select("tokens").mapInArrow(totals, "token long, n long").groupBy("token").agg(F.sum("n")).collect()
    counts = np.zeros(1 + max((t for t, _ in counted), default=0), np.int64)
    for token, n in counted:
        counts[token] = n
    lengths = code_lengths(counts)
    codes = canonical_codes(lengths)
    spark.createDataFrame([(int(i), int(lengths[i])) for i in np.flatnonzero(lengths)],
                          "token int, length int").coalesce(1).write.parquet(f"{path}/codes")

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, tokens in enumerate(batch["tokens"]):
                bits, checkpoints = pack(np.frombuffer(tokens.as_buffer(), kind), codes, lengths)
                yield pa.RecordBatch.from_arrays(
                    [*batch.slice(i, 1).columns[:-1], pa.array([bits], pa.binary()),
                     lists(checkpoints, np.array([0, len(checkpoints)]), pa.int64())],
                    [*batch.schema.names[:-1], "bits", "checkpoints"])

    (blocks.mapInArrow(coded, f"{plain}, bits binary, checkpoints array<long>")
     .write.option("compression", "uncompressed").parquet(f"{path}/blocks"))


def read_token_files(spark: SparkSession, path: str, id_column: str = "doc_id") -> DataFrame:
    """``id_column``, ``start`` (ids of all documents before it) and ``ids``
    (packed, with the end id) of every document in the files."""
    codes = spark.read.parquet(f"{path}/codes").collect()  # one row for each id of the vocabulary at most
    sizes = np.zeros(1 + max((r["token"] for r in codes), default=0), np.uint8)
    for r in codes:
        sizes[r["token"]] = r["length"]
    lengths = sizes.tobytes()
    blocks = spark.read.parquet(f"{path}/blocks")
    # The tokens in front of each part: a row for each partition of the writing job.
    parts = (blocks.select("part", (F.col("before") + F.aggregate("lengths", F.lit(0).cast("long"), lambda a, x: a + x)).alias("n"))
             .groupBy("part").agg(F.max("n").alias("n"))
             .select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("earlier")))

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                n = np.array(row["lengths"], np.int64)
                at = np.concatenate([[0], np.cumsum(n)])
                ids = unpack(row["bits"], np.array(row["checkpoints"]), int(at[-1]), lengths)
                yield pa.RecordBatch.from_arrays([
                    pa.array(row["ids"], pa.int64()), pa.array(row["start"] + at[:-1], pa.int64()),
                    pa.array(packed(ids, at), pa.binary())], ["id", "start", "ids"])

    return (blocks.join(F.broadcast(parts), "part")
            .select((F.col("earlier") + F.col("before")).alias("start"), "ids", "lengths", "bits", "checkpoints")
            .mapInArrow(documents, "id long, start long, ids binary").withColumnRenamed("id", id_column))
