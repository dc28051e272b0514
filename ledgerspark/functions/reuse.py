"""Materialise an intermediate result that a job reads more than once.

Spark recomputes a DataFrame for every branch of a plan that uses it; for
the journal-line merge that means repeating the largest shuffle. ``reuse``
writes the (already pruned and filtered) result once as Parquet under the
session's checkpoint folder, a shared folder on a cluster, and returns a
DataFrame reading it back, which also cuts the lineage. Without a
configured checkpoint folder the DataFrame is returned unchanged and simply
recomputed."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame


def reuse(df: DataFrame, name: str = "part") -> DataFrame:
    spark = df.sparkSession
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        return df
    path = f"{root.rstrip('/')}/ledgerspark-{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.parquet(path)


def cut(df: DataFrame) -> DataFrame:
    """Cut the lineage of an iterative job's intermediate with a reliable
    checkpoint in the session's checkpoint folder; without one configured
    the lineage is kept (the iterations are few and bounded)."""
    spark = df.sparkSession
    if spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir():
        return df.checkpoint()
    return df
