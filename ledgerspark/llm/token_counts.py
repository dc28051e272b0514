"""Token counts by way of a cache that is keyed by content.

A text's digest and the digest of the tokenizer file name its count. Only
texts that the cache lacks are encoded, each distinct one once, and their
counts are appended to the cache for later runs."""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .batches import portions
from .pieces import PieceEncoder

CACHE = "digest string, tokenizer string, n_tokens long"


@functools.lru_cache(2)
def _sentence_pieces(model: bytes):
    import sentencepiece

    processor = sentencepiece.SentencePieceProcessor(model_proto=model)
    word = processor.encode("a")
    # White space that no piece of the vocabulary has behind another character; a space is written as U+2581.
    inside = {b for p in map(processor.id_to_piece, range(processor.get_piece_size()))
              for a, b in zip(p, p[1:]) if a not in "\t\n\v\f\r\u2581"}
    spaces = "".join(c for c in "\t\n\v\f\r " if c.replace(" ", "\u2581") not in inside).encode()

    def ids(pieces: list[bytes]) -> list[list[int]]:
        # A piece from inside a text follows a word, so it gets one in front, whose ids are dropped again.
        return [x[len(word):] for x in processor.encode([b"a" + p for p in pieces], num_threads=1)]

    return processor, PieceEncoder(ids, punctuation=False, spaces=spaces)


def whole_counts(model: bytes, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Token counts of texts. Each text's first word is counted by the
    library as the start of a text, the rest by distinct pieces."""
    processor, pieces = _sentence_pieces(model)
    raw = data.tobytes()
    heads, rests, at = [], [], [0]
    for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        cut = raw.find(b" ", a, b)
        # white space at the front, or in front of the cut, could join with what follows
        if cut <= a or not 33 <= raw[cut - 1] < 127:
            cut = b
        heads.append(raw[a:cut])
        rests.append(raw[cut:b])
        at.append(at[-1] + b - cut)
    first = [len(x) for x in processor.encode(heads, num_threads=1)] if heads else []
    return np.array(first, np.int64) + pieces.counts(np.frombuffer(b"".join(rests), np.uint8), np.array(at))


def read_cache(spark: SparkSession, path: str, tokenizer: str) -> DataFrame:
    """Digests and counts that the cache holds for a tokenizer; a folder
    without any is an empty cache. Counts stored twice by runs at the same
    time are equal and count once."""
    try:
        cache = spark.read.schema(CACHE).parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        cache = spark.createDataFrame([], CACHE)
    return cache.where(F.col("tokenizer") == tokenizer).groupBy("digest").agg(F.min("n_tokens").alias("n_tokens"))


def count_tokens(docs: DataFrame, model: bytes, cache: str, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """``id_column``, ``n_bytes`` (of the UTF-8 text) and ``n_tokens`` of every
    row under the sentencepiece model ``model``, without begin and end
    tokens. ``cache`` is a folder that all executors reach.

    A null text counts as an empty one, repeated rows each give a row, other
    columns are left out, and an empty table gives an empty one."""
    spark = docs.sparkSession
    tokenizer = hashlib.sha256(model).hexdigest()
    text = F.coalesce(F.col(text_column), F.lit(""))
    keyed = docs.select(F.col(id_column), text.alias("text"), F.sha2(text, 256).alias("digest"))

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi, data, offsets in portions(batch["text"]):
                yield pa.RecordBatch.from_arrays(
                    [batch["digest"][lo:hi], pa.array(whole_counts(model, data, offsets), pa.int64())],
                    ["digest", "n_tokens"])

    # The copies of a text fall together before the shuffle, so a very common text is no heavier than others.
    misses = (keyed.groupBy("digest").agg(F.first("text").alias("text"))
              .join(read_cache(spark, cache, tokenizer), "digest", "left_anti"))
    (misses.mapInArrow(counts, "digest string, n_tokens long")
     .select("digest", F.lit(tokenizer).alias("tokenizer"), "n_tokens").write.mode("append").parquet(cache))
    return (keyed.select(id_column, F.octet_length("text").cast("long").alias("n_bytes"), "digest")
            .join(read_cache(spark, cache, tokenizer), "digest").drop("digest"))
