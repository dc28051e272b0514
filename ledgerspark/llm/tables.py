"""Written intermediates of the operators."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def shared_folder(spark: SparkSession, name: str) -> str:
    """A new folder that all executors reach, below ``spark.checkpoint.dir``.
    Where that is unset, as in tests on one machine, the session gets a
    temporary checkpoint folder first."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="checkpoints-"))
        root = spark.sparkContext.getCheckpointDir()
    return f"{root.rstrip('/')}/{name}-{uuid.uuid4().hex}"


def saved(df: DataFrame, name: str) -> DataFrame:
    """The rows of ``df``, written once as Parquet and read from there, so
    that later steps neither repeat the work nor depend on the executors
    that did it."""
    path = shared_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def numbered(docs: DataFrame, id_column: str, text_column: str, carry: Sequence[str]) -> DataFrame:
    """``row`` (the id and the carried columns), ``text`` and ``number``, a
    long that is unique and orders the rows by id: the id itself where that
    serves."""
    rows = docs.select(F.struct(id_column, *carry).alias("row"), F.coalesce(F.col(text_column), F.lit("")).alias("text"),
                       F.col(id_column).alias("id"))
    if isinstance(rows.schema["id"].dataType, T.IntegralType):
        repeated = rows.groupBy("id").agg(F.count("*").alias("n")).where("n > 1 or id is null")
        if repeated.isEmpty():
            return rows.select("row", "text", F.col("id").cast("long").alias("number"))
    return saved(rows.repartitionByRange("id", "text").sortWithinPartitions("id", "text")
                 .select("row", "text", F.monotonically_increasing_id().alias("number")), "numbered-texts")
