"""Fixed asset reports."""

from __future__ import annotations

from pyspark.sql import functions as F

from ..functions.reuse import reuse
from ..operators import assets as fa
from . import params as P
from .common import Tables, new_run_dir


def _assets(t):
    """Assets from bills, written once: schedules and entries both read them."""
    return reuse(fa.assets_from_bills(t.journal_lines, t.products), "assets")


def assets_from_bills(spark, base_dir):
    t = Tables(spark, base_dir)
    return fa.assets_from_bills(t.journal_lines, t.products)


def depreciation_linear(spark, base_dir):
    t = Tables(spark, base_dir)
    return fa.depreciate_linear(fa.assets_from_bills(t.journal_lines, t.products))


def depreciation_degressive(spark, base_dir):
    t = Tables(spark, base_dir)
    return fa.depreciate_degressive(fa.assets_from_bills(t.journal_lines, t.products))


def depreciation_entries(spark, base_dir):
    t = Tables(spark, base_dir)
    assets = _assets(t)
    return fa.depreciation_entries(fa.depreciation_schedule(assets), assets, t.accounts, P.AS_OF)


def asset_analysis(spark, base_dir):
    t = Tables(spark, base_dir)
    assets = _assets(t)
    return fa.asset_analysis(fa.depreciation_schedule(assets), assets, P.AS_OF)


def asset_note(spark, base_dir):
    """Fixed-asset note of the annual accounts after changes of useful life per
    category. Writes the changed schedule, and the assets whose change would
    leave no instalment."""
    t = Tables(spark, base_dir)
    assets = _assets(t)
    changes = spark.createDataFrame(P.ASSET_CHANGES, "categ_id long, change_date date, method_number int, method_end date")
    of_asset = (assets.select("asset_id", "product_id").join(F.broadcast(t.products.select(F.col("id").alias("product_id"), "categ_id")), "product_id")
                .join(F.broadcast(changes), "categ_id").drop("product_id", "categ_id"))
    schedule = reuse(fa.depreciation_schedule(assets), "schedule")
    planned = reuse(fa.planned_changes(schedule, assets, of_asset), "asset_changes")
    out = new_run_dir(spark, "asset_note")
    fa.replan(schedule, planned).write.parquet(f"{out}/schedule")
    planned.filter("count < 1").select("asset_id", "last_seq", "rest", "next_date").write.parquet(f"{out}/unchanged")
    return fa.asset_note(assets, spark.read.parquet(f"{out}/schedule"), t.products, P.NOTE_YEARS)
