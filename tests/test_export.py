"""Bulk export: one folder per partner, each partner's rows in date and
entry order across its files, also for a partner holding most rows."""

import glob
import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from ledgerspark.sources.export import export_report


def test_export_keeps_each_partner_sorted(spark, scratch):
    df = spark.range(0, 4000).select(
        F.when(F.col("id") % 10 < 7, F.lit(1)).otherwise(F.col("id") % 7 + 2).alias("partner_id"),
        F.date_add(F.lit("2024-01-01").cast("date"), ((F.col("id") * 7919) % 300).cast("int")).alias("date"),
        ((F.col("id") * 104729) % 100000).alias("move_id"))
    path = export_report(df.repartition(16), os.path.join(scratch, "out"), by=["partner_id"], sort=["date", "move_id"])
    folders = glob.glob(path + "/partner_id=*")
    assert len(folders) == 8
    total = 0
    for d in folders:
        rows = []
        for f in sorted(glob.glob(d + "/*.parquet")):
            t = pq.read_table(f).to_pandas()
            rows += list(zip(t["date"], t["move_id"]))
        assert rows == sorted(rows)
        total += len(rows)
    assert total == 4000
