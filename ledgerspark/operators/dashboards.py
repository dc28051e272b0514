"""Dashboard tiles and charts, and approximate KPIs.

All tiles on the journal lines are computed in one aggregation: each
tile's filter becomes a conditional aggregate, so the table is scanned
once however many tiles a dashboard has. Filters are Spark SQL predicates;
one that does not parse raises an error instead of silently becoming "no
filter".
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.labels import magnitude_label
from ..functions.money import money
from ..functions.periods import as_date
from ..sources.tables import current_lines


@dataclass(frozen=True)
class Tile:
    tile_id: str
    aggregate: str            # sum, avg or count
    column: str | None        # measured column (None for count)
    predicate: str            # Spark SQL predicate over journal line columns
    columns: tuple = ()       # columns the predicate reads (all when empty)


def _predicate(text: str):
    """Parse a tile filter now, so a bad filter fails before any job runs."""
    return F.expr(text)


def kpi_tiles(journal_lines, tiles: list[Tile], date_from, date_to, companies: list[int]) -> DataFrame:
    """One row per tile and company: the tile's aggregate over current lines
    passing its filter with ``create_date`` in the range (null becomes 0),
    and a short label such as ``12.35K``."""
    if not tiles:
        raise ValueError("no tiles given")
    for t in tiles:
        if t.aggregate not in ("sum", "avg", "count"):
            raise ValueError(f"unknown aggregate {t.aggregate!r} in tile {t.tile_id}")
    preds = {t.tile_id: _predicate(t.predicate) for t in tiles}
    needed = set()
    for t in tiles:
        if not t.columns:
            needed = None
            break
        needed.update(t.columns)
        if t.column:
            needed.add(t.column)
    cols = None if needed is None else sorted(needed | {"create_date", "company_id"})
    cur = current_lines(journal_lines, cols)
    rows = cur.filter(F.to_date("create_date").between(as_date(date_from), as_date(date_to)) &
                      F.col("company_id").isin(*companies))
    aggs = []
    for t in tiles:
        cond = F.coalesce(preds[t.tile_id], F.lit(False))
        if t.aggregate == "count":
            a = F.count(F.when(cond, 1))
        elif t.aggregate == "sum":
            a = F.sum(F.when(cond, F.col(t.column)))
        else:
            a = F.avg(F.when(cond, F.col(t.column)))
        aggs.append(F.coalesce(a.cast("decimal(38,6)"), F.lit(0).cast("decimal(38,6)")).alias(t.tile_id))
    per_company = rows.groupBy("company_id").agg(*aggs)
    spark = journal_lines.sparkSession
    comps = spark.createDataFrame([(c,) for c in companies], "company_id bigint")
    full = comps.join(per_company, "company_id", "left")
    stacked = full.select("company_id", F.explode(F.array(*[
        F.struct(F.lit(t.tile_id).alias("tile_id"), F.coalesce(F.col(t.tile_id), F.lit(0).cast("decimal(38,6)")).alias("value"))
        for t in tiles])).alias("t"))
    out = stacked.select(F.col("t.tile_id").alias("tile_id"), "company_id", F.col("t.value").alias("value"))
    return out.withColumn("label", magnitude_label(F.col("value")))


def chart_series(journal_lines, products, date_from, date_to) -> DataFrame:
    """Invoiced revenue per company and product category; lines without a
    known product are dropped (inner join on the product table)."""
    cur = current_lines(journal_lines, ["state", "move_type", "display_type", "create_date", "company_id", "product_id",
                                        "debit", "credit"])
    lines = cur.filter((F.col("state") == "posted") & (F.col("move_type") == "out_invoice") &
                       (F.col("display_type") == "product") &
                       F.to_date("create_date").between(as_date(date_from), as_date(date_to)))
    p = F.broadcast(products.select(F.col("id").alias("product_id"), "category_name"))
    j = lines.join(p, "product_id")
    return j.groupBy("company_id", "category_name").agg(money(F.sum(F.col("credit") - F.col("debit"))).alias("revenue"),
                                                        F.count(F.lit(1)).alias("line_count"))


def approx_active_customers(journal_lines, lg_config_k: int = 12) -> DataFrame:
    """Approximate distinct invoiced customers per company and month, from
    mergeable HLL sketches (Apache DataSketches, ``2^lg_config_k``
    buckets, about 1.6% error at 12). Sketches are built per task and
    merged, so a hot month never gathers its customers in one place; small
    groups are kept as exact coupon lists, so counts below a few hundred
    are exact."""
    cur = current_lines(journal_lines, ["state", "move_type", "display_type", "company_id", "partner_id", "date"])
    lines = cur.filter((F.col("state") == "posted") & (F.col("move_type") == "out_invoice") &
                       (F.col("display_type") == "product"))
    return lines.groupBy("company_id", F.trunc("date", "month").alias("month")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("partner_id", lg_config_k)).alias("customers"))


def approx_days_to_pay(journal_lines, matches, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of days from invoice date to
    full settlement per company, over invoices whose payment matches all
    carry a full reconciliation."""
    cur = current_lines(journal_lines, ["state", "move_type", "display_type", "company_id", "date"])
    pt = cur.filter((F.col("state") == "posted") & (F.col("move_type") == "out_invoice") &
                    (F.col("display_type") == "payment_term"))
    m = matches.groupBy(F.col("debit_move_id").alias("id")).agg(
        F.max("max_date").alias("settled_on"), F.bool_and(F.col("full_reconcile_id").isNotNull()).alias("full"))
    j = pt.join(m, "id").filter("full").withColumn("days", F.datediff("settled_on", "date"))
    return j.groupBy("company_id").agg(
        F.count(F.lit(1)).alias("settled"),
        F.percentile_approx("days", 0.5, accuracy).cast("int").alias("p50"),
        F.percentile_approx("days", 0.9, accuracy).cast("int").alias("p90"))
