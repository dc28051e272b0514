"""Workshop job cards: line pricing with included and excluded taxes,
department totals, margins from linked invoices and bills, status, work in
progress, vehicle visits and customer codes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.money import money
from ..functions.periods import as_date
from ..functions.running import running_sum
from ..sources.tables import current_lines

# The eleven job departments, in display order.
DEPARTMENTS = ["labour", "parts", "material", "lubricant", "sublets", "tyre", "consumable", "bodyshop_labour",
               "bodyshop_parts", "paint_materials", "car_care"]
# Department groups of the job profit-and-loss report.
PL_GROUPS = {
    "labour": ["labour", "bodyshop_labour"],
    "parts": ["parts", "bodyshop_parts", "tyre"],
    "material": ["material", "lubricant", "consumable", "paint_materials", "car_care"],
    "sublet": ["sublets"],
}


def normalize_department(col="department") -> F.Column:
    """One spelling per department: ``paint_material`` reads as
    ``paint_materials``; a missing department is ``none``."""
    c = F.col(col)
    return F.when(c.isNull(), "none").when(c == "paint_material", "paint_materials").otherwise(c)


def net_amount() -> F.Column:
    """Unrounded net of a job line: quantity x price less the percent discount."""
    return F.col("quantity") * F.col("price_unit") * (F.lit(1) - F.col("discount") / F.lit(100))


def line_rates(job_lines: DataFrame, taxes: DataFrame) -> DataFrame:
    """Per job line: ``inc`` (sum of price-included rates) and ``oth`` (sum
    of other percent rates) of its known taxes. Each line's tax ids are
    exploded and summed back per line; lines without taxes get 0."""
    t = F.broadcast(taxes.select(F.col("id").alias("tax_id"), "amount", "amount_type", "price_include"))
    ex = job_lines.select(F.col("id").alias("job_line_id"), F.explode("tax_ids").alias("tax_id")).join(t, "tax_id")
    rates = ex.groupBy("job_line_id").agg(
        F.sum(F.when(F.col("price_include"), F.col("amount"))).alias("inc"),
        F.sum(F.when(~F.col("price_include") & (F.col("amount_type") == "percent"), F.col("amount"))).alias("oth"))
    return rates


def priced_lines(job_lines: DataFrame, taxes: DataFrame) -> DataFrame:
    """Job lines with unrounded ``net``, ``base`` (net without included
    taxes), ``tax`` and ``total``."""
    rates = line_rates(job_lines, taxes)
    j = job_lines.withColumnRenamed("id", "job_line_id").join(rates, "job_line_id", "left")
    inc, oth = F.coalesce("inc", F.lit(0)), F.coalesce("oth", F.lit(0))
    j = j.withColumn("net", net_amount().cast("decimal(38,10)"))
    j = j.withColumn("base", (F.col("net") / (F.lit(1) + inc / F.lit(100))).cast("decimal(38,10)"))
    j = j.withColumn("tax", ((F.col("net") - F.col("base")) + F.col("base") * oth / F.lit(100)).cast("decimal(38,10)"))
    return j.withColumn("total", F.col("base") + F.col("tax"))


def job_line_pricing(job_lines, taxes) -> DataFrame:
    p = priced_lines(job_lines, taxes)
    return p.select("job_line_id", "job_id", *[money(c).alias(c) for c in ["net", "base", "tax", "total"]])


def job_department_totals(job_lines, taxes) -> DataFrame:
    """Per job: gross, discount, subtotal, VAT and total plus the net of
    each department (0 when none), rounded after summing."""
    p = priced_lines(job_lines, taxes).withColumn("dept", normalize_department())
    agg = p.groupBy("job_id").agg(
        F.sum(F.col("quantity") * F.col("price_unit")).alias("gross"), F.sum("net").alias("_net"),
        F.sum("base").alias("subtotal"), F.sum("tax").alias("vat"), F.sum("total").alias("total"),
        *[F.coalesce(F.sum(F.when(F.col("dept") == d, F.col("net"))), F.lit(0)).alias(d) for d in DEPARTMENTS])
    return agg.select("job_id", money("gross").alias("gross"), money(F.col("gross") - F.col("_net")).alias("discount"),
                      money("subtotal").alias("subtotal"), money("vat").alias("vat"), money("total").alias("total"),
                      *[money(d).alias(d) for d in DEPARTMENTS])


def job_margin(journal_lines, jobs) -> DataFrame:
    """Per job: customer invoice amounts (credit - debit) less vendor bill
    amounts (debit - credit) of product lines linked to the job, draft and
    posted; refunds lower revenue or cost through their sign."""
    cur = current_lines(journal_lines, ["display_type", "state", "job_id", "move_type", "debit", "credit"])
    lines = cur.filter((F.col("display_type") == "product") & F.col("state").isin("draft", "posted") &
                       F.col("job_id").isNotNull())
    agg = lines.groupBy("job_id").agg(
        F.coalesce(F.sum(F.when(F.col("move_type").isin("out_invoice", "out_refund"), F.col("credit") - F.col("debit"))),
                   F.lit(0)).alias("revenue"),
        F.coalesce(F.sum(F.when(F.col("move_type").isin("in_invoice", "in_refund"), F.col("debit") - F.col("credit"))),
                   F.lit(0)).alias("cost"))
    j = agg.join(jobs.select(F.col("id").alias("job_id"), "partner_id", "company_id"), "job_id", "left")
    return j.select("job_id", "partner_id", "company_id", money("revenue").alias("revenue"), money("cost").alias("cost"),
                    money(F.col("revenue") - F.col("cost")).alias("margin"))


def work_in_progress(jobs, date_from, date_to, as_of) -> DataFrame:
    """Jobs created in the period and not completed, with days open."""
    d = F.to_date("created_at")
    j = jobs.filter((F.col("state") != "completed") & d.between(as_date(date_from), as_date(date_to)))
    return j.select(F.col("id").alias("job_id"), "name", "partner_id", "state", "created_at",
                    F.datediff(as_date(as_of), d).cast("int").alias("days_open"))


def job_profit_and_loss(jobs, job_lines, margins: DataFrame, date_from, date_to) -> DataFrame:
    """Per job created in the period: labour, parts, material and sublet
    revenue from its lines, cost from linked vendor bills, and profit."""
    j = jobs.filter(F.to_date("created_at").between(as_date(date_from), as_date(date_to))).select(F.col("id").alias("job_id"))
    lines = job_lines.filter(F.col("line_state") != "x_state").withColumn("dept", normalize_department())
    sums = lines.groupBy("job_id").agg(
        *[F.coalesce(F.sum(F.when(F.col("dept").isin(*ds), net_amount())), F.lit(0)).alias(g) for g, ds in PL_GROUPS.items()],
        F.sum(net_amount()).alias("revenue"))
    out = j.join(sums, "job_id", "left").join(margins.select("job_id", "cost"), "job_id", "left")
    z = lambda c: F.coalesce(F.col(c), F.lit(0))
    return out.select("job_id", *[money(z(g)).alias(g) for g in PL_GROUPS], money(z("revenue")).alias("revenue"),
                      money(z("cost")).alias("cost"), money(z("revenue") - z("cost")).alias("profit"))


def job_status(jobs, job_lines, journal_lines) -> DataFrame:
    """Per job: line counts by state, invoiced lines, number of customer
    invoices linked to the job, and whether every line is invoiced."""
    lines = job_lines.groupBy("job_id").agg(
        F.count(F.lit(1)).alias("line_count"), F.count(F.when(F.col("line_state") == "complete", 1)).alias("complete_count"),
        F.count(F.when(F.col("invoiced"), 1)).alias("invoiced_count"))
    cur = current_lines(journal_lines, ["move_type", "state", "job_id", "move_id"])
    inv = (cur.filter((F.col("move_type") == "out_invoice") & (F.col("state") != "cancel") & F.col("job_id").isNotNull())
           .groupBy("job_id").agg(F.countDistinct("move_id").alias("invoice_count")))
    j = jobs.select(F.col("id").alias("job_id")).join(lines, "job_id", "left").join(inv, "job_id", "left")
    z = lambda c: F.coalesce(F.col(c), F.lit(0)).cast("bigint")
    return j.select("job_id", z("line_count").alias("line_count"), z("complete_count").alias("complete_count"),
                    z("invoiced_count").alias("invoiced_count"), z("invoice_count").alias("invoice_count"),
                    ((z("line_count") > 0) & (z("invoiced_count") == z("line_count"))).alias("fully_invoiced"))


def plate_key(col="vehicle_plate") -> F.Column:
    """Normalised plate: upper case with all white space removed."""
    return F.upper(F.regexp_replace(F.col(col), r"\s+", ""))


def vehicle_visits(jobs) -> DataFrame:
    """Job cards grouped into vehicles by normalised plate: visits, first
    and last visit, customers and VINs seen."""
    j = jobs.withColumn("plate_key", plate_key()).filter(F.col("plate_key").isNotNull() & (F.col("plate_key") != ""))
    return j.groupBy("plate_key").agg(
        F.count(F.lit(1)).alias("job_count"), F.min("created_at").alias("first_visit"), F.max("created_at").alias("last_visit"),
        F.array_sort(F.collect_set("partner_id")).alias("partners"), F.array_sort(F.collect_set("vin_sn")).alias("vins"))


def customer_codes(partners) -> DataFrame:
    """Give retail (``RT``) and fleet (``FL``) customers without a code the
    next numbers of their type after the greatest existing ``RT<digits>``
    or ``FL<digits>`` code, padded to at least three digits (never cut).

    Numbering follows partner id. It is a running count per prefix, split
    into id slices so no single task numbers a whole customer type."""
    code = F.col("customer_code")
    pattern = r"^(RT|FL)([0-9]+)$"
    existing = partners.filter(code.rlike(pattern)).select(
        F.regexp_extract(code, pattern, 1).alias("prefix"),
        F.regexp_extract(code, pattern, 2).cast("decimal(38,0)").alias("num"))
    starts = existing.groupBy("prefix").agg(F.max("num").alias("start"))
    prefix = F.when(F.col("customer_type") == "retail", "RT").when(F.col("customer_type") == "fleet", "FL")
    todo = (partners.filter(F.col("customer_type").isin("retail", "fleet") & (code.isNull() | (code == "")))
            .withColumn("prefix", prefix).withColumn("_slice", F.floor(F.col("id") / F.lit(65536))))
    numbered = running_sum(todo, ["prefix"], ["_slice", "id"], F.lit(1), "_k")
    n = numbered.join(F.broadcast(starts), "prefix", "left").withColumn(
        "n", (F.coalesce("start", F.lit(0)) + F.col("_k")).cast("decimal(38,0)"))
    digits = F.col("n").cast("string")
    padded = F.when(F.length(digits) < 3, F.lpad(digits, 3, "0")).otherwise(digits)
    return n.select(F.col("id").alias("partner_id"), "customer_type", F.concat("prefix", padded).alias("customer_code"))


def labour_hours(timer_events: DataFrame, assigned: DataFrame | None = None) -> DataFrame:
    """Worked hours per timesheet from start, pause, resume and end events:
    the sum of its spells of work, each from a start or resume to the next
    pause or end, once it has ended, else 0. ``assigned`` (``timesheet_id,
    assigned_hours``) adds the planned hours alongside."""
    w = Window.partitionBy("timesheet_id").orderBy("ts", "event_id")
    ev = timer_events.withColumn("_next_ts", F.lead("ts").over(w)).withColumn("_next_action", F.lead("action").over(w))
    hours = (F.unix_micros("_next_ts") - F.unix_micros("ts")) / 3.6e9
    work = F.when(F.col("action").isin("start", "resume") & F.col("_next_ts").isNotNull(), hours)
    pause = F.when((F.col("action") == "pause") & F.col("_next_action").isin("resume", "end"), hours)
    out = ev.groupBy("timesheet_id").agg(
        F.min(F.when(F.col("action") == "start", F.col("ts"))).alias("start_ts"),
        F.max(F.when(F.col("action") == "end", F.col("ts"))).alias("end_ts"),
        F.coalesce(F.sum(pause), F.lit(0.0)).alias("pause_hours"), F.coalesce(F.sum(work), F.lit(0.0)).alias("_work"))
    ended = F.col("start_ts").isNotNull() & (F.col("end_ts") >= F.col("start_ts"))
    out = out.select("timesheet_id", "start_ts", "end_ts", "pause_hours", F.when(ended, F.col("_work")).otherwise(0.0).alias("hours"))
    if assigned is not None:
        out = out.join(assigned, "timesheet_id", "left")
    return out


# Departments whose lines move stock out of the workshop when billed.
STOCK_DEPARTMENTS = ["parts", "bodyshop_parts", "tyre", "lubricant", "material", "consumable", "paint_materials", "car_care"]


def bill_jobs(jobs: DataFrame, job_lines: DataFrame, products: DataFrame) -> DataFrame:
    """Documents for billing complete, not yet invoiced job lines: one
    customer invoice per job, addressed to the insurer for claims and to
    the customer otherwise; stock lines (and vehicles) also give a stock
    move; sublets also give a vendor bill line. One row per document line
    with a ``document_type`` and a deterministic ``document_key``."""
    j = jobs.select(F.col("id").alias("job_id"), "company_id", "partner_id", "insurer_id", "is_claim")
    lines = job_lines.filter((F.col("line_state") == "complete") & ~F.col("invoiced")).withColumn("dept", normalize_department())
    p = F.broadcast(products.select(F.col("id").alias("product_id"), "is_vehicle", "is_storable"))
    x = lines.join(j, "job_id").join(p, "product_id", "left")
    bill_to = F.when(F.col("is_claim") & F.col("insurer_id").isNotNull(), F.col("insurer_id")).otherwise(F.col("partner_id"))
    sub = money(net_amount())
    jid, lid = F.col("job_id").cast("string"), F.col("id").cast("string")
    docs = F.array(
        F.struct(F.lit("customer_invoice").alias("document_type"), F.concat(F.lit("INV-JOB-"), jid).alias("document_key"),
                 bill_to.alias("partner_id"), sub.alias("amount")),
        F.when(F.col("dept").isin(*STOCK_DEPARTMENTS) | F.coalesce("is_vehicle", F.lit(False)),
               F.struct(F.lit("stock_move").alias("document_type"), F.concat(F.lit("SM-JL-"), lid).alias("document_key"),
                        F.lit(None).cast("bigint").alias("partner_id"), F.lit(None).cast("decimal(18,2)").alias("amount"))),
        F.when(F.col("dept") == "sublets",
               F.struct(F.lit("vendor_bill").alias("document_type"), F.concat(F.lit("BILL-JOB-"), jid).alias("document_key"),
                        F.lit(None).cast("bigint").alias("partner_id"), sub.alias("amount"))))
    out = x.select("job_id", F.col("id").alias("job_line_id"), "company_id", "product_id", "dept", "quantity", "price_unit",
                   "discount", F.explode(F.filter(docs, lambda d: d.isNotNull())).alias("d"))
    return out.select(F.col("d.document_type").alias("document_type"), F.col("d.document_key").alias("document_key"),
                      "job_id", "job_line_id", "company_id", F.col("d.partner_id").alias("partner_id"), "product_id",
                      F.col("dept").alias("department"), "quantity", "price_unit", "discount", F.col("d.amount").alias("amount"))


def jobs_from_estimates(jobs: DataFrame, job_lines: DataFrame) -> DataFrame:
    """Estimate lines (lines still quoted, ``memo``, on jobs not yet
    completed) turned into job lines; labour lines also give a timesheet
    with assigned hours equal to the quoted quantity."""
    open_jobs = jobs.filter(F.col("state") != "completed").select(F.col("id").alias("job_id"))
    est = job_lines.filter(F.col("line_state") == "memo").join(open_jobs, "job_id").withColumn("dept", normalize_department())
    lid = F.col("id").cast("string")
    docs = F.array(
        F.struct(F.lit("job_line").alias("document_type"), F.concat(F.lit("JL-EST-"), lid).alias("document_key"),
                 F.lit(None).cast("decimal(18,4)").alias("assigned_hours")),
        F.when(F.col("dept").isin("labour", "bodyshop_labour"),
               F.struct(F.lit("timesheet").alias("document_type"), F.concat(F.lit("TS-EST-"), lid).alias("document_key"),
                        F.col("quantity").alias("assigned_hours"))))
    out = est.select("job_id", F.col("id").alias("estimate_line_id"), F.col("dept").alias("department"), "product_id",
                     "quantity", "price_unit", "discount", F.explode(F.filter(docs, lambda d: d.isNotNull())).alias("d"))
    return out.select(F.col("d.document_type").alias("document_type"), F.col("d.document_key").alias("document_key"),
                      "job_id", "estimate_line_id", "department", "product_id", "quantity", "price_unit", "discount",
                      F.col("d.assigned_hours").alias("assigned_hours"))


def vehicle_catalog(stock_book: DataFrame) -> DataFrame:
    """Vehicle products from stock-book rows (``row_id, vin, model,
    landing_price, quantity``): code ``VEH-`` plus the first eight VIN
    characters in upper case, cost = landing price; rows whose VIN appears
    more than once or whose quantity is not 1 are flagged."""
    vin = F.upper(F.regexp_replace(F.col("vin"), r"\s+", ""))
    b = stock_book.withColumn("_vin", vin)
    counts = b.groupBy("_vin").agg(F.count(F.lit(1)).alias("_n"))
    j = b.join(counts, "_vin", "left")
    return j.select("row_id", F.col("_vin").alias("vin"), F.concat(F.lit("VEH-"), F.substring("_vin", 1, 8)).alias("default_code"),
                    "model", F.col("landing_price").alias("standard_price"), "quantity",
                    (F.col("_vin").isNotNull() & (F.col("_n") > 1)).alias("repeated_vin"),
                    (F.col("quantity") != 1).alias("odd_quantity"))


def contract_usage(vehicles: DataFrame) -> DataFrame:
    """Per service contract of a vehicle: how many jobs and invoices used it,
    the services billed so far, and those of them that are chosen again now.
    A contract keeps its uses, so all of it is worked out in its own row."""
    c = vehicles.select(F.col("id").alias("vehicle_id"), "partner_id", F.explode("contracts").alias("c"))
    uses = F.coalesce("c.uses", F.array())
    different = lambda key: F.size(F.array_distinct(F.filter(F.transform(uses, lambda u: u[key]), lambda x: x.isNotNull()))).cast("long")
    billed = F.flatten(F.transform(uses, lambda u: F.coalesce(u["service_ids"], F.array())))
    used = F.array_sort(F.array_distinct(billed))
    return c.select(F.col("c.id").alias("contract_id"), "vehicle_id", "partner_id", different("job_id").alias("job_count"),
                    different("move_id").alias("invoice_count"), used.alias("used_services"),
                    F.array_intersect(used, F.coalesce("c.service_ids", F.array())).alias("services_chosen_again"))


def enrich_jobs(jobs: DataFrame, vehicles: DataFrame, check_ins: DataFrame, partners: DataFrame) -> DataFrame:
    """Vehicle, latest service contract and customer of every job card.

    The vehicle is found by plate (case and white space aside), else by the
    exact VIN. Its contract with the greatest id decides the status:
    ``incontract`` when open, else ``outcontract``. The customer is the
    partner with the phone given at the desk (``check_ins``: id, job_id,
    phone; the first one counts), and without a phone the vehicle's owner.
    Of several vehicles or partners the lowest id is taken."""
    filled = lambda c: F.when(c != "", c)
    plate = lambda c: filled(F.upper(F.regexp_replace(c, r"\s+", "")))
    last = F.array_max(F.transform("contracts", lambda c: F.struct(c["id"].alias("id"), c["state"].alias("state"))))
    v = vehicles.select(plate(F.col("plate")).alias("_plate"), filled(F.col("vin_sn")).alias("_vin"),
                        F.struct(F.col("id").alias("vehicle_id"), "partner_id", last.alias("contract")).alias("_v"))
    first = lambda key, name: v.filter(F.col(key).isNotNull()).groupBy(key).agg(F.min_by("_v", "_v.vehicle_id").alias(name))
    phones = (check_ins.filter(F.col("job_id").isNotNull() & (F.col("phone") != "")).groupBy("job_id")
              .agg(F.min_by("phone", "id").alias("phone")))
    by_phone = partners.filter(F.col("phone") != "").groupBy("phone").agg(F.min("id").alias("_customer"))
    customers = phones.join(by_phone, "phone", "left")
    j = (jobs.select(F.col("id").alias("job_id"), plate(F.col("vehicle_plate")).alias("_plate"), filled(F.col("vin_sn")).alias("_vin"))
         .join(first("_plate", "_by_plate"), "_plate", "left").join(first("_vin", "_by_vin"), "_vin", "left")
         .withColumn("_v", F.coalesce("_by_plate", "_by_vin")).join(customers, "job_id", "left"))
    contract = F.col("_v.contract")
    return j.select("job_id", F.col("_v.vehicle_id").alias("vehicle_id"), contract["id"].alias("contract_id"),
                    F.when(contract["id"].isNotNull(), F.when(contract["state"] == "open", "incontract").otherwise("outcontract")).alias("contract_status"),
                    F.when(F.col("phone").isNotNull(), F.col("_customer")).otherwise(F.col("_v.partner_id")).alias("customer_id"))
