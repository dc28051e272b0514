"""Inventory reports over stock moves: movement by location usage, FSN
(fast, slow, non-moving) and XYZ (stock value share) classes, ageing,
stock-out risk, overstock, last purchase, availability for job lines and
purchase requisition splitting.

Quantities flow into or out of *internal* locations; a move between two
internal locations counts as both. Per-product aggregates are computed in
one pass; the company-level cumulative shares run over products, which is
the fixed-size product table, never over moves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.money import MONEY, QTY, money, qty
from ..functions.periods import as_date, as_timestamp
from ..functions.running import running_sum
from ..sources.tables import unique_rows

PENDING = ["waiting", "confirmed", "assigned"]
# Flow columns: (name, source usage, destination usage).
FLOWS = [
    ("sales", "internal", "customer"), ("sales_return", "customer", "internal"),
    ("purchase", "supplier", "internal"), ("purchase_return", "internal", "supplier"),
    ("internal_in", "internal", "internal"), ("internal_out", "internal", "internal"),
    ("adjustment_in", "inventory", "internal"), ("adjustment_out", "internal", "inventory"),
    ("production_in", "production", "internal"), ("production_out", "internal", "production"),
    ("transit_in", "transit", "internal"), ("transit_out", "internal", "transit"),
]


def signed_qty() -> F.Column:
    """Quantity into internal locations minus quantity out of them."""
    q = F.col("quantity")
    into = F.when(F.col("location_dest_usage") == "internal", q).otherwise(0)
    out = F.when(F.col("location_usage") == "internal", q).otherwise(0)
    return into - out


def _flow(src: str, dst: str) -> F.Column:
    return (F.col("location_usage") == src) & (F.col("location_dest_usage") == dst)


def done_moves(stock_moves: DataFrame) -> DataFrame:
    return unique_rows(stock_moves).filter(F.col("state") == "done")


def stock_movement(stock_moves, start, end) -> DataFrame:
    """Per company and product: opening (before ``start``), closing (up to
    ``end``) and twelve flows over ``[start, end]`` by location usage."""
    s, e = as_timestamp(start), as_timestamp(end)
    m = done_moves(stock_moves).filter(F.col("date") <= e)
    inp = F.col("date") >= s
    agg = m.groupBy("company_id", "product_id").agg(
        F.sum(F.when(F.col("date") < s, signed_qty())).alias("opening"),
        *[F.sum(F.when(inp & _flow(a, b), F.col("quantity"))).alias(n) for n, a, b in FLOWS],
        F.sum(signed_qty()).alias("closing"))
    cols = ["opening", *[n for n, _, _ in FLOWS], "closing"]
    return agg.select("company_id", "product_id", *[qty(F.coalesce(c, F.lit(0))).alias(c) for c in cols])


def turnover_columns(o: F.Column, c: F.Column, sales: F.Column) -> tuple[F.Column, F.Column]:
    """``turnover = round(sales / mean(opening, closing), 2)``: 0 without
    sales, null when the mean is 0."""
    avg = (o + c) / F.lit(2)
    t = F.when(sales == 0, F.lit(0)).otherwise(F.round(F.try_divide(sales, avg), 2))
    return avg, t


def fsn_class(turnover: F.Column, labels=("Fast", "Slow", "Non Moving")) -> F.Column:
    return F.when(turnover > 3, labels[0]).when(turnover.between(1, 3), labels[1]).otherwise(labels[2])


def fsn_metrics(stock_moves, start, end, dates: bool = False) -> DataFrame:
    """Opening, closing, sales, average and turnover per company and
    product. ``start``/``end`` are timestamps (or whole dates with
    ``dates=True``); the opening includes the start instant."""
    if dates:
        t, s, e = F.to_date("date"), as_date(start), as_date(end)
    else:
        t, s, e = F.col("date"), as_timestamp(start), as_timestamp(end)
    m = done_moves(stock_moves).filter(t <= e)
    agg = m.groupBy("company_id", "product_id").agg(
        F.coalesce(F.sum(F.when(t <= s, signed_qty())), F.lit(0)).alias("opening"),
        F.coalesce(F.sum(signed_qty()), F.lit(0)).alias("closing"),
        F.coalesce(F.sum(F.when((t >= s) & _flow("internal", "customer"), F.col("quantity"))), F.lit(0)).alias("sales"))
    avg, turn = turnover_columns(F.col("opening"), F.col("closing"), F.col("sales"))
    return agg.withColumn("average", avg).withColumn("turnover", turn)


def fsn_classification(stock_moves, start, end) -> DataFrame:
    f = fsn_metrics(stock_moves, start, end)
    return f.select("company_id", "product_id", *[qty(c).alias(c) for c in ["opening", "closing", "sales", "average", "turnover"]],
                    fsn_class(F.col("turnover")).alias("fsn"))


def stock_values(stock_moves) -> DataFrame:
    """Remaining stock value per company and product (positive only)."""
    v = done_moves(stock_moves).groupBy("company_id", "product_id").agg(
        F.sum(F.coalesce("remaining_value", F.lit(0))).alias("value"))
    return v.filter(F.col("value") > 0)


def xyz_class(cum: F.Column) -> F.Column:
    return F.when(cum < 70, "X").when(cum <= 90, "Y").otherwise("Z")


def xyz_classification(stock_moves) -> DataFrame:
    """Share of each product in its company's remaining stock value,
    accumulated in descending value order with shares already rounded
    (row by row, ties do not share): X below 70, Y to 90, Z above."""
    v = stock_values(stock_moves)
    wc = Window.partitionBy("company_id")
    v = v.withColumn("share", F.round(F.lit(100) * F.col("value") / F.sum("value").over(wc), 2).cast(MONEY))
    w = Window.partitionBy("company_id").orderBy(F.desc("value"), "product_id").rowsBetween(Window.unboundedPreceding, 0)
    v = v.withColumn("cumulative_share", F.sum("share").over(w).cast(MONEY))
    return v.select("company_id", "product_id", money("value").alias("value"), "share", "cumulative_share",
                    xyz_class(F.col("cumulative_share")).alias("xyz"))


def fsn_xyz_report(stock_moves, start, end) -> DataFrame:
    """Two-letter class per product: F, S or N by turnover and X, Y or Z by
    cumulative value share, where equal values share one cumulative share.
    Turnover inputs and stock value come from one aggregation over the
    done moves; the cumulative share runs over products of a company."""
    s, e = as_timestamp(start), as_timestamp(end)
    t = F.col("date")
    agg = done_moves(stock_moves).groupBy("company_id", "product_id").agg(
        F.coalesce(F.sum(F.when(t <= s, signed_qty())), F.lit(0)).alias("opening"),
        F.coalesce(F.sum(F.when(t <= e, signed_qty())), F.lit(0)).alias("closing"),
        F.coalesce(F.sum(F.when((t >= s) & (t <= e) & _flow("internal", "customer"), F.col("quantity"))), F.lit(0)).alias("sales"),
        F.sum(F.coalesce("remaining_value", F.lit(0))).alias("value"))
    _, turn = turnover_columns(F.col("opening"), F.col("closing"), F.col("sales"))
    v = agg.filter(F.col("value") > 0).withColumn("turnover", turn)
    wc = Window.partitionBy("company_id")
    v = v.withColumn("_share", (F.lit(100) * F.col("value")).cast("double") / F.sum("value").over(wc).cast("double"))
    w = Window.partitionBy("company_id").orderBy(F.desc("value")).rangeBetween(Window.unboundedPreceding, 0)
    v = v.withColumn("cumulative_share", F.sum("_share").over(w))
    fsn = fsn_class(F.col("turnover"), ("F", "S", "N"))
    xyz = xyz_class(F.col("cumulative_share"))
    return v.select("company_id", "product_id", qty("turnover").alias("turnover"), fsn.alias("fsn"),
                    money("value").alias("value"), "cumulative_share", xyz.alias("xyz"), F.concat(fsn, xyz).alias("class"))


def stock_aging(stock_moves, products, as_of) -> DataFrame:
    """Per company and product at ``as_of``: quantity, value at standard
    cost, days since the first done move and shares of the company totals."""
    a = as_timestamp(as_of)
    m = done_moves(stock_moves).filter(F.col("date") <= a)
    agg = m.groupBy("company_id", "product_id").agg(F.sum(signed_qty()).alias("qty"), F.min("date").alias("first"))
    p = F.broadcast(products.select(F.col("id").alias("product_id"), "standard_price"))
    j = agg.join(p, "product_id", "left").withColumn("value", F.round(F.col("qty") * F.col("standard_price"), 2))
    wc = Window.partitionBy("company_id")
    share = lambda c: F.when(F.sum(c).over(wc) == 0, F.lit(None)).otherwise(
        F.round(F.try_divide(F.lit(100) * F.col(c), F.sum(c).over(wc)), 2)).cast("double")
    return j.select("company_id", "product_id", qty("qty").alias("qty"), money("value").alias("value"),
                    F.datediff(F.to_date(a), F.to_date("first")).cast("int").alias("age_days"),
                    share("qty").alias("qty_share"), share("value").alias("value_share"))


def stock_age_buckets(stock_moves, as_of, n_days: int) -> DataFrame:
    """Remaining quantity and value of incoming layers in four ``n_days``
    buckets and an open fifth; age 0 is in the totals only."""
    a = as_date(as_of)
    m = done_moves(stock_moves).filter(F.col("remaining_qty").isNotNull() & (F.to_date("date") <= a))
    age = F.datediff(a, F.to_date("date"))
    b = F.when(age <= 0, F.lit(0)).otherwise(F.least(F.lit(5), F.ceil(age / F.lit(n_days)))).cast("int")
    rv = F.coalesce("remaining_value", F.lit(0))
    m = m.withColumn("_b", b)
    agg = m.groupBy("company_id", "product_id").agg(
        F.sum("remaining_qty").alias("qty_total"), F.sum(rv).alias("value_total"),
        *[F.coalesce(F.sum(F.when(F.col("_b") == i, F.col("remaining_qty"))), F.lit(0)).alias(f"q{i}") for i in range(1, 6)],
        *[F.coalesce(F.sum(F.when(F.col("_b") == i, rv)), F.lit(0)).alias(f"v{i}") for i in range(1, 6)])
    return agg.select("company_id", "product_id", qty("qty_total").alias("qty_total"), money("value_total").alias("value_total"),
                      *[qty(f"q{i}").alias(f"q{i}") for i in range(1, 6)], *[money(f"v{i}").alias(f"v{i}") for i in range(1, 6)])


def demand_metrics(stock_moves, products, start, end) -> DataFrame:
    """Per company and product with any move: on-hand stock at ``end``,
    pending in and out, virtual stock, average daily sales (``ads``, 0.001
    when there are none) and the FSN class over the same dates, all from
    one aggregation over the moves."""
    s, e = as_date(start), as_date(end)
    m = unique_rows(stock_moves)
    d = F.to_date("date")
    done = F.col("state") == "done"
    pending = F.col("state").isin(*PENDING)
    z = lambda c: F.coalesce(c, F.lit(0))
    agg = m.groupBy("company_id", "product_id").agg(
        z(F.sum(F.when(done & (d <= e), signed_qty()))).alias("on_hand"),
        z(F.sum(F.when(pending & (F.col("location_dest_usage") == "internal"), F.col("quantity")))).alias("pending_in"),
        z(F.sum(F.when(pending & (F.col("location_usage") == "internal"), F.col("quantity")))).alias("pending_out"),
        z(F.sum(F.when(~F.col("state").isin("cancel", "draft") & d.between(s, e) & _flow("internal", "customer"),
                       F.col("quantity")))).alias("sales"),
        z(F.sum(F.when(done & (d <= s), signed_qty()))).alias("_open"),
        z(F.sum(F.when(done & d.between(s, e) & _flow("internal", "customer"), F.col("quantity")))).alias("_done_sales"),
        F.count(F.when(done & (d <= e), 1)).alias("_n_done"))
    days = F.datediff(e, s) + 1
    ads = F.round(F.col("sales") / days, 2)
    _, turn = turnover_columns(F.col("_open"), F.col("on_hand"), F.col("_done_sales"))
    agg = agg.withColumn("virtual", F.col("on_hand") + F.col("pending_in") - F.col("pending_out")).withColumn(
        "ads", F.when(ads == 0, F.lit(0.001).cast("decimal(18,4)")).otherwise(ads).cast(QTY)).withColumn(
        "turnover", F.when(F.col("_n_done") > 0, turn))
    p = F.broadcast(products.select(F.col("id").alias("product_id"), "standard_price"))
    return agg.join(p, "product_id", "left").withColumn("fsn", fsn_class(F.col("turnover")))


def stock_out_risk(stock_moves, products, start, end, horizon: int) -> DataFrame:
    """Products that run out within ``horizon`` days of average sales."""
    d = demand_metrics(stock_moves, products, start, end)
    short = F.greatest(F.lit(horizon).cast("double") - (F.col("virtual") / F.col("ads")).cast("double"), F.lit(0.0))
    d = d.withColumn("short_days", short).withColumn("short_qty", qty(F.col("short_days") * F.col("ads").cast("double")))
    out = d.filter(F.col("short_days") > 0)
    return out.select("company_id", "product_id", qty("virtual").alias("virtual"), "ads", "short_days", "short_qty",
                      money(F.col("short_qty") * F.col("standard_price")).alias("short_value"), "fsn")


def overstock(stock_moves, products, start, end, horizon: int) -> DataFrame:
    """Stock beyond ``horizon`` days of average sales (may be negative)."""
    d = demand_metrics(stock_moves, products, start, end)
    excess = F.round(F.col("virtual") - F.col("ads") * F.lit(horizon), 0).cast(QTY)
    d = d.withColumn("excess", excess)
    return d.select("company_id", "product_id", qty("virtual").alias("virtual"), "ads", "excess",
                    money(F.col("excess") * F.col("standard_price")).alias("excess_value"),
                    (F.col("virtual") / F.col("ads")).cast("double").alias("cover_days"), "fsn")


def last_purchase(stock_moves, start, end) -> DataFrame:
    """Latest done receipt from a supplier per company and product over all
    time (ties: greatest id), returned only when it falls in the period."""
    m = done_moves(stock_moves).filter(_flow("supplier", "internal"))
    latest = m.groupBy("company_id", "product_id").agg(F.max_by(
        F.struct(F.col("id").alias("move_id"), "date", "partner_id", "quantity", "price_unit"),
        F.struct("date", "id")).alias("r"))
    out = latest.select("company_id", "product_id", "r.*")
    return out.filter(F.col("date").between(as_timestamp(start), as_timestamp(end)))


def on_hand(stock_moves) -> DataFrame:
    return done_moves(stock_moves).groupBy("company_id", "product_id").agg(F.sum(signed_qty()).alias("on_hand"))


def stock_availability(job_lines, jobs, stock_moves, products) -> DataFrame:
    """On-hand quantity of every job line's product in the job's company;
    billing is blocked for storable non-vehicle products with none."""
    lines = job_lines.filter(F.col("product_id").isNotNull()).select(
        F.col("id").alias("job_line_id"), "job_id", "product_id")
    lines = lines.join(jobs.select(F.col("id").alias("job_id"), "company_id"), "job_id", "left")
    p = F.broadcast(products.select(F.col("id").alias("product_id"), "is_storable", "is_vehicle"))
    j = lines.join(on_hand(stock_moves), ["company_id", "product_id"], "left").join(p, "product_id", "left")
    oh = F.coalesce("on_hand", F.lit(0))
    blocked = (oh <= 0) & F.coalesce("is_storable", F.lit(False)) & ~F.coalesce("is_vehicle", F.lit(False))
    return j.select("job_line_id", "job_id", "product_id", qty(oh).alias("on_hand"), blocked.alias("blocked"))


def hand_out(needs: DataFrame, stock: DataFrame, order: list[str]) -> DataFrame:
    """``needs`` (company_id, product_id, quantity and the columns of
    ``order``, see ``running_sum``) with ``from_stock``: each gets what those
    before it have left of ``on_hand``, up to its quantity."""
    run = running_sum(needs, ["company_id", "product_id"], order, "quantity", "_asked")
    left = F.greatest(F.coalesce("on_hand", F.lit(0)), F.lit(0)) - (F.col("_asked") - F.col("quantity"))
    return (run.join(stock, ["company_id", "product_id"], "left")
            .withColumn("from_stock", qty(F.greatest(F.lit(0), F.least("quantity", left)))).drop("_asked", "on_hand"))


def open_needs(job_lines, jobs, stock_moves, products) -> DataFrame:
    """Parts that open job cards still need, with what the stock gives each,
    in the order in which the jobs were created."""
    lines = job_lines.filter((F.col("line_state") == "memo") & ~F.col("invoiced") & (F.col("quantity") > 0)).select(
        F.col("id").alias("job_line_id"), "job_id", "product_id", "quantity")
    cards = jobs.filter(F.col("state") != "completed").select(F.col("id").alias("job_id"), "company_id", "created_at")
    parts = F.broadcast(products.filter("is_storable").select(F.col("id").alias("product_id")))
    needs = lines.join(cards, "job_id").join(parts, "product_id").withColumn("_day", F.to_date("created_at"))
    return hand_out(needs, on_hand(stock_moves), ["_day", "created_at", "job_id", "job_line_id"]).drop("_day")


def parts_supply(job_lines, jobs, stock_moves, products, desk_lines, as_of) -> DataFrame:
    """Every open need with the part of it that comes from stock and the part
    to order, from the vendor that is cheapest for that quantity on ``as_of``
    (of equal prices the lowest id), or at standard price without a vendor."""
    day = as_date(as_of)
    offers = desk_lines.filter(
        (F.col("kind") == "vendor_price") & F.col("partner_id").isNotNull() & (F.col("price_unit") > 0)
        & F.coalesce(F.col("valid_from") <= day, F.lit(True)) & F.coalesce(F.col("valid_to") >= day, F.lit(True)))
    # One best offer for each quantity from which prices hold.
    offers = (offers.groupBy("product_id", "quantity").agg(F.min(F.struct("price_unit", "partner_id")).alias("best"))
              .groupBy("product_id").agg(F.collect_list(F.struct("quantity", "best")).alias("_offers")))
    prices = products.select(F.col("id").alias("product_id"), "standard_price")
    needs = (open_needs(job_lines, jobs, stock_moves, products).withColumn("to_order", qty(F.col("quantity") - F.col("from_stock")))
             .join(prices.join(offers, "product_id", "left"), "product_id"))
    best = F.array_min(F.transform(F.filter("_offers", lambda o: o["quantity"] <= F.col("to_order")), lambda o: o["best"]))
    needs = needs.withColumn("_best", F.when(F.col("to_order") > 0, best))
    return needs.select("job_line_id", "job_id", "company_id", "product_id", "quantity", "from_stock", "to_order",
                        F.col("_best.partner_id").alias("vendor_id"),
                        F.when(F.col("to_order") > 0, F.coalesce("_best.price_unit", "standard_price")).alias("price_unit"))


def requisition_lines(job_lines, jobs, stock_moves, products) -> DataFrame:
    """Material requisitions of open job cards: what the stock gives a line is
    an internal one, the rest a purchase, so a line may have both."""
    needs = open_needs(job_lines, jobs, stock_moves, products)
    parts = F.array(F.struct(F.lit("internal").alias("kind"), F.col("from_stock").alias("part")),
                    F.struct(F.lit("purchase").alias("kind"), qty(F.col("quantity") - F.col("from_stock")).alias("part")))
    return (needs.select(F.col("job_line_id").alias("requisition_line_id"), "job_id", "company_id", "product_id", F.inline(parts))
            .filter("part > 0").withColumnRenamed("part", "quantity"))


def vendor_prices(stock_moves) -> DataFrame:
    """Latest receipt price of each product per company and vendor."""
    m = done_moves(stock_moves).filter(_flow("supplier", "internal") & F.col("partner_id").isNotNull())
    return m.groupBy("company_id", "product_id", F.col("partner_id").alias("vendor_id")).agg(
        F.max_by("price_unit", F.struct("date", "id")).alias("vendor_price"), F.max("date").alias("_last"))


def split_requisitions(lines: DataFrame, prices: DataFrame, products: DataFrame) -> DataFrame:
    """Internal lines become stock moves; purchase lines become one order
    per company and vendor (the product's most recent vendor), priced at
    the vendor price, else standard cost, else 0."""
    vendor = prices.groupBy("company_id", "product_id").agg(
        F.max_by(F.struct("vendor_id", "vendor_price"), "_last").alias("v"))
    p = F.broadcast(products.select(F.col("id").alias("product_id"), "standard_price"))
    j = lines.join(vendor, ["company_id", "product_id"], "left").join(p, "product_id", "left")
    is_po = F.col("kind") == "purchase"
    vendor_id = F.when(is_po, F.col("v.vendor_id"))
    price = F.when(is_po, F.coalesce(F.col("v.vendor_price"), F.col("standard_price"), F.lit(0))).otherwise(F.col("standard_price"))
    order_key = F.when(is_po, F.concat_ws("-", F.lit("PO"), F.col("company_id").cast("string"),
                                          F.coalesce(vendor_id.cast("string"), F.lit("none"))))
    return j.select("requisition_line_id", "job_id", "company_id", "product_id", "quantity", "kind",
                    F.when(is_po, "purchase_order").otherwise("stock_move").alias("document_type"),
                    vendor_id.alias("vendor_id"), order_key.alias("order_key"), qty(price).alias("price_unit"),
                    money(F.col("quantity") * price).alias("amount"))
