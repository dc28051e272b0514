"""Bulk report export: write any report as Parquet, CSV or JSON, split
into one folder per value of the ``by`` columns, rows sorted inside each
file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def export_report(df: DataFrame, path: str, by: list[str] | None = None, sort: list[str] | None = None,
                  fmt: str = "parquet") -> str:
    """Write ``df`` to ``path`` (which must not exist yet), one folder per
    ``by`` value. With ``sort``, rows are range-partitioned on ``by`` then
    ``sort`` and sorted inside each task: a partner's rows come out in
    order, and a partner with very many rows is split over several
    consecutive files instead of one task. Without ``sort`` the rows are
    written where they are, each task into the folders of the values it
    holds."""
    out = df
    if sort:
        keys = [*(by or []), *sort]
        out = out.repartitionByRange(*keys).sortWithinPartitions(*keys)
    writer = out.write.mode("errorifexists")
    if by:
        writer = writer.partitionBy(*by)
    if fmt == "csv":
        writer = writer.option("header", "true")
    writer.format(fmt).save(path)
    return path


def read_report(spark: SparkSession, path: str, columns: list[str], fmt: str = "parquet") -> DataFrame:
    """Read an exported report back with its columns in their original
    order (partition columns come last on disk)."""
    return spark.read.format(fmt).load(path).select(*columns)
