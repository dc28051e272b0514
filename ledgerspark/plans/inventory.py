"""Inventory reports."""

from __future__ import annotations

from pyspark.sql import functions as F

from ..functions.reuse import reuse
from ..operators import inventory as inv
from . import params as P
from .common import Tables, new_run_dir


def stock_movement(spark, base_dir):
    return inv.stock_movement(Tables(spark, base_dir).stock_moves, P.STOCK_START, P.STOCK_END)


def fsn_classification(spark, base_dir):
    return inv.fsn_classification(Tables(spark, base_dir).stock_moves, P.STOCK_START, P.STOCK_END)


def xyz_classification(spark, base_dir):
    return inv.xyz_classification(Tables(spark, base_dir).stock_moves)


def fsn_xyz_report(spark, base_dir):
    return inv.fsn_xyz_report(Tables(spark, base_dir).stock_moves, P.STOCK_START, P.STOCK_END)


def stock_aging(spark, base_dir):
    t = Tables(spark, base_dir)
    return inv.stock_aging(t.stock_moves, t.products, P.STOCK_END)


def stock_age_buckets(spark, base_dir):
    return inv.stock_age_buckets(Tables(spark, base_dir).stock_moves, P.AS_OF, P.AGE_BUCKET_DAYS)


def stock_out_risk(spark, base_dir):
    t = Tables(spark, base_dir)
    return inv.stock_out_risk(t.stock_moves, t.products, P.DATE_FROM, P.DATE_TO, P.HORIZON_DAYS)


def overstock(spark, base_dir):
    t = Tables(spark, base_dir)
    return inv.overstock(t.stock_moves, t.products, P.DATE_FROM, P.DATE_TO, P.HORIZON_DAYS)


def last_purchase(spark, base_dir):
    return inv.last_purchase(Tables(spark, base_dir).stock_moves, P.STOCK_START, P.STOCK_END)


def stock_availability(spark, base_dir):
    t = Tables(spark, base_dir)
    return inv.stock_availability(t.job_lines, t.jobs, t.stock_moves, t.products)


def requisition_split(spark, base_dir):
    """Requisitions derived from open job lines, split into stock moves and
    purchase orders per vendor."""
    t = Tables(spark, base_dir)
    lines = inv.requisition_lines(t.job_lines, t.jobs, t.stock_moves, t.products)
    return inv.split_requisitions(lines, inv.vendor_prices(t.stock_moves), t.products)


def parts_supply(spark, base_dir):
    """Parts for open job cards: stock moves, one purchase order per company
    and vendor, and lines without a vendor are written apart; returns all needs."""
    t = Tables(spark, base_dir)
    supply = reuse(inv.parts_supply(t.job_lines, t.jobs, t.stock_moves, t.products, t.desk_lines, P.AS_OF), "parts_supply")
    out = new_run_dir(spark, "parts_supply")
    supply.filter("from_stock > 0").select("job_line_id", "job_id", "company_id", "product_id", "from_stock").write.parquet(f"{out}/stock_moves")
    ordered = supply.filter("to_order > 0")
    (ordered.filter("vendor_id is not null").repartition("company_id", "vendor_id", "product_id").sortWithinPartitions("company_id", "vendor_id")
     .withColumn("order_key", F.concat_ws("-", F.lit("PO"), "company_id", "vendor_id")).write.parquet(f"{out}/purchase_order_lines"))
    ordered.filter("vendor_id is null").write.parquet(f"{out}/without_vendor")
    return supply
