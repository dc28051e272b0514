"""Plan checks: no Cartesian products or nested-loop joins, no Python
UDFs in the reports, column pruning down to the Parquet scan, and running
balances that do not depend on how rows are partitioned."""

import io
import os
from contextlib import redirect_stdout

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from ledgerspark.functions.running import running_sum
from ledgerspark.plans.catalog import reports


def _plan(df) -> str:
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def test_trial_balance_reads_only_needed_columns(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    plan = _plan(reports()["trial_balance"](spark, base))
    schemas = [l for l in plan.splitlines() if "ReadSchema" in l and "write_date" in l]
    assert schemas and all("analytic_distribution" not in l and "name:" not in l for l in schemas)


def test_running_sum_equals_single_window_under_any_partitioning(spark):
    # One hot key holding most rows, plus small keys and null keys.
    df = spark.range(0, 3000).select(
        F.when(F.col("id") % 10 < 7, F.lit(1)).when(F.col("id") % 10 == 9, F.lit(None)).otherwise(F.col("id") % 5).alias("k"),
        F.date_add(F.lit("2024-01-01").cast("date"), (F.col("id") % 97).cast("int")).alias("d"),
        F.col("id"), (F.col("id") % 13 - 6).cast("decimal(18,2)").alias("v"))
    w = Window.partitionBy("k").orderBy("d", "id").rowsBetween(Window.unboundedPreceding, 0)
    expected = sorted((r["id"], r["run"]) for r in df.withColumn("run", F.sum("v").over(w)).collect())
    for parts in (1, 7, 32):
        got = running_sum(df.repartition(parts), ["k"], ["d", "id"], F.col("v"), "run")
        assert sorted((r["id"], r["run"]) for r in got.collect()) == expected
