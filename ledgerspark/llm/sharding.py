"""Byte-limited shards by extendible hashing.

A row's bucket is named by the first bits of its key's hash. The directory
starts with one bucket; only a bucket over the byte limit is split on its
next bit. Rows of one key share all bits of its hash, so a key that is over
the limit by itself goes on splitting by the bits of a hash of the row, until
no bucket over the limit has several texts."""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import saved

SHARD_BYTES = 64 << 20
SPARE_BITS = 8  # beyond those that evenly filled buckets need


def _split(rows: DataFrame, limit: int, bits: int) -> DataFrame:
    """``rows`` (shard, hash, n_bytes, ...) with ``shard`` made longer by those
    of the first ``bits`` bits of the hash that its bucket needs,
    ``shard_bytes``, and ``shard_texts``, the number of rows with bytes."""
    rows = rows.withColumn("leaf", F.shiftrightunsigned("hash", 64 - bits))
    leaves = rows.groupBy("shard", "leaf").agg(F.sum("n_bytes").alias("n_bytes"), F.count_if(F.col("n_bytes") > 0).alias("texts"))
    paths = leaves.select("shard", "leaf", "n_bytes", "texts", F.explode(F.sequence(F.lit(0), F.lit(bits))).alias("depth"))
    paths = paths.withColumn("bucket", F.expr(f"shiftrightunsigned(leaf, {bits} - depth)"))
    fitting = (paths.groupBy("shard", "depth", "bucket").agg(F.sum("n_bytes").alias("shard_bytes"), F.sum("texts").alias("shard_texts"))
               .where((F.col("shard_bytes") <= limit) | (F.col("depth") == bits)))
    # The shallowest bucket that fits is the one where splitting stopped.
    directory = (paths.drop("n_bytes", "texts").join(fitting, ["shard", "depth", "bucket"])
                 .groupBy("shard", "leaf").agg(F.min(F.struct("depth", "shard_bytes", "shard_texts")).alias("at")))
    prefix = F.expr(f"substring(lpad(bin(leaf), {bits}, '0'), 1, at.depth)")
    return (rows.join(directory, ["shard", "leaf"])
            .withColumns({"shard": F.concat("shard", prefix), "shard_bytes": F.col("at.shard_bytes"), "shard_texts": F.col("at.shard_texts")})
            .drop("leaf", "at"))


def assign_shards(docs: DataFrame, limit: int = SHARD_BYTES, key_column: str = "doc_id",
                  text_column: str = "text") -> DataFrame:
    """``key_column``, ``n_bytes`` (of the UTF-8 text), ``shard`` and
    ``shard_bytes`` of every row; no shard has more than ``limit`` bytes.

    ``shard`` has the hash bits of the bucket ('' if all rows fit into one),
    after a '-' those of single rows where the key's don't suffice. A text over the
    limit stands in a shard that is too large for that reason only. A null
    text has no bytes, null keys are one key, repeated rows each give a row,
    other columns are left out, and an empty table gives an empty one."""
    rows = saved(docs.select(F.col(key_column).alias("key"), F.monotonically_increasing_id().alias("row"),
                             F.coalesce(F.octet_length(text_column), F.lit(0)).cast("long").alias("n_bytes")), "row-sizes")
    total = rows.agg(F.sum("n_bytes")).first()[0] or 0
    bits = min(62, max(0, math.ceil(math.log2(max(1, total / limit)))) + SPARE_BITS)
    over = (F.col("shard_bytes") > limit) & (F.col("shard_texts") > 1)
    split, settled = saved(_split(rows.withColumns({"hash": F.xxhash64("key"), "shard": F.lit("")}), limit, bits), "shards"), []
    rest = split.where(over).withColumns({"hash": F.xxhash64("row"), "shard": F.concat("shard", F.lit("-"))})
    while not rest.isEmpty():  # ends, as no two rows have the same 64 bits
        settled.append(split.where(~over))
        split = saved(_split(rest.drop("shard_bytes", "shard_texts"), limit, bits), "shards")
        rest = split.where(over).withColumn("hash", F.shiftleft("hash", bits))
    return reduce(DataFrame.unionByName, [*settled, split]).select(F.col("key").alias(key_column), "n_bytes", "shard", "shard_bytes")
