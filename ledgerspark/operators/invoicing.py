"""Invoice checks and settlement: discounts, insurance excess,
consolidated invoices across companies and settlement payment proposals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.money import balance, money
from ..functions.periods import as_date
from ..sources.tables import current_lines
from .receivables import match_offsets


def invoice_discount_check(journal_lines) -> DataFrame:
    """Recompute product-line subtotals: a fixed discount is per unit and
    comes before tax; a percent discount scales the line. A line carrying
    both is an error (``both_discounts``, no subtotal). ``mismatch`` flags
    a recomputed subtotal that differs from the booked amount."""
    cur = current_lines(journal_lines, ["move_id", "display_type", "quantity", "price_unit", "discount",
                                        "discount_fixed", "debit", "credit"])
    lines = cur.filter((F.col("display_type") == "product") & F.col("quantity").isNotNull() &
                       F.col("price_unit").isNotNull())
    pct, fixed = F.coalesce("discount", F.lit(0)), F.coalesce("discount_fixed", F.lit(0))
    both = (pct != 0) & (fixed != 0)
    sub = (F.when(both, F.lit(None))
           .when(fixed != 0, F.round(F.col("quantity") * (F.col("price_unit") - fixed), 2))
           .otherwise(F.round(F.col("quantity") * F.col("price_unit") * (F.lit(1) - pct / F.lit(100)), 2)))
    stored = money(F.abs(balance()))
    return lines.select("id", "move_id", money(sub).alias("subtotal"), stored.alias("stored")).select(
        "id", "move_id", "subtotal", "stored",
        (F.col("subtotal").isNotNull() & (F.col("subtotal") != F.col("stored"))).alias("mismatch"),
        F.when(F.col("subtotal").isNull(), F.lit("both_discounts")).alias("error"))


def line_subtotal() -> F.Column:
    """Job line subtotal: quantity x price less the percent discount, rounded."""
    return F.round(F.col("quantity") * F.col("price_unit") * (F.lit(1) - F.col("discount") / F.lit(100)), 2)


def insurance_excess(jobs: DataFrame, job_lines: DataFrame) -> DataFrame:
    """Amount due from the insurer per claim job: the job's line subtotals
    (cancelled ``x_state`` lines left out) less the customer's excess."""
    claims = jobs.filter(F.col("is_claim")).select(F.col("id").alias("job_id"), "insurer_id", "excess_amount")
    sub = (job_lines.filter(F.col("line_state") != "x_state").groupBy("job_id")
           .agg(F.sum(line_subtotal()).alias("subtotal")))
    j = claims.join(sub, "job_id", "left")
    s, e = F.coalesce("subtotal", F.lit(0)), F.coalesce("excess_amount", F.lit(0))
    return j.select("job_id", "insurer_id", money(s).alias("subtotal"), money(e).alias("excess"),
                    money(s - e).alias("insurer_due"))


def _open_customer_invoices(journal_lines, matches, date_from=None, date_to=None):
    """Posted customer invoices, one row per invoice: its payment-term line
    (partner, company, currency, residual over all matches) with the
    untaxed and tax amounts of its other lines, from one aggregation."""
    cur = current_lines(journal_lines, ["move_id", "move_type", "state", "display_type", "partner_id", "company_id",
                                        "currency", "date", "debit", "credit"])
    inv = cur.filter((F.col("move_type") == "out_invoice") & (F.col("state") == "posted"))
    if date_from is not None:
        inv = inv.filter(F.col("date").between(as_date(date_from), as_date(date_to)))
    is_pt = F.col("display_type") == "payment_term"
    moves = inv.groupBy("move_id").agg(
        F.max_by(F.struct(F.col("id").alias("pt_id"), "partner_id", "company_id", "currency",
                          balance().alias("pt_balance")), F.when(is_pt, F.col("id"))).alias("pt"),
        F.sum(F.when(F.col("display_type") == "product", F.col("credit") - F.col("debit"))).alias("untaxed"),
        F.sum(F.when(F.col("display_type") == "tax", F.col("credit") - F.col("debit"))).alias("tax"))
    moves = moves.filter(F.col("pt").isNotNull()).select("move_id", "pt.*", "untaxed", "tax")
    off = match_offsets(matches).withColumnRenamed("id", "pt_id")
    j = moves.join(off, "pt_id", "left")
    return j.withColumn("residual", money(F.col("pt_balance") + F.coalesce("matched", F.lit(0)))).drop("matched", "matched_currency")


def consolidated_invoices(journal_lines, matches, date_from, date_to) -> DataFrame:
    """Per partner: that partner's posted, unpaid customer invoices of the
    period across all companies, merged into one total (untaxed, tax,
    residual and the companies involved)."""
    open_inv = _open_customer_invoices(journal_lines, matches, date_from, date_to).filter(F.col("residual") != 0)
    agg = open_inv.groupBy("partner_id").agg(
        F.countDistinct("move_id").alias("invoice_count"), F.sum(F.coalesce("untaxed", F.lit(0))).alias("untaxed"),
        F.sum(F.coalesce("tax", F.lit(0))).alias("tax"), F.sum("residual").alias("residual"),
        F.array_sort(F.collect_set("company_id")).alias("companies"))
    return agg.select("partner_id", "invoice_count", money("untaxed").alias("untaxed"), money("tax").alias("tax"),
                      money("residual").alias("residual"), "companies")


def settlement_payments(journal_lines, matches) -> DataFrame:
    """One inbound payment proposal per posted customer invoice with an open
    residual; the key ``PAY-<move id>`` makes reruns idempotent."""
    open_pt = _open_customer_invoices(journal_lines, matches).filter(F.col("residual") > 0)
    return open_pt.select(F.concat(F.lit("PAY-"), F.col("move_id").cast("string")).alias("payment_key"), "move_id",
                          "partner_id", "company_id", "currency", F.col("residual").alias("amount"))


def deferred_revenue(journal_lines, products, deferrals, as_of) -> DataFrame:
    """Instalments in which the revenue of invoice lines is recognised.

    ``deferrals`` has (categ_id, number of instalments, months between them)
    per product category. The first instalment falls on the first day of the
    invoice's month, and the last one takes the rounding remainder. ``due``
    tells those up to ``as_of``."""
    terms = F.create_map(*[x for categ, number, months in deferrals for x in (
        F.lit(categ).cast("bigint"), F.struct(F.lit(number).alias("number"), F.lit(months).alias("months")))])
    sold = F.broadcast(products.select(F.col("id").alias("product_id"), F.try_element_at(terms, F.col("categ_id")).alias("terms"))
                       .filter(F.col("terms").isNotNull()))
    cur = current_lines(journal_lines, ["state", "move_type", "display_type", "company_id", "account_id", "product_id",
                                        "invoice_date", "date", "debit", "credit"])
    lines = cur.filter((F.col("state") == "posted") & (F.col("move_type") == "out_invoice") &
                       (F.col("display_type") == "product") & (F.col("credit") > F.col("debit"))).join(sold, "product_id")
    n, k, value = F.col("terms.number"), F.col("instalment"), money(-balance())
    each = money(value / n)
    period = F.add_months(F.trunc(F.coalesce("invoice_date", "date"), "month"), (k - 1) * F.col("terms.months"))
    return lines.withColumn("instalment", F.explode(F.sequence(F.lit(1), n))).select(
        F.col("id").alias("line_id"), "instalment", "company_id", "account_id", period.alias("period"),
        money(F.when(k == n, value - each * (n - 1)).otherwise(each)).alias("amount"),
        money(F.when(k == n, 0).otherwise(value - each * k)).alias("remaining"), (period <= as_date(as_of)).alias("due"))


def deferred_revenue_entries(instalments: DataFrame, accounts: DataFrame) -> DataFrame:
    """Two balanced rows per due instalment: debit the company's first
    current-liability account, where the revenue waits, and credit the
    income account of the invoice line. ``entry_key`` is stable across runs."""
    waiting = F.broadcast(accounts.filter(F.col("account_type") == "liability_current").groupBy("company_id")
                          .agg(F.min("id").alias("_deferred")))
    zero = F.lit(0).cast("decimal(18,2)")
    rows = F.array(
        F.struct(F.lit("debit").alias("side"), F.col("_deferred").alias("account_id"), F.col("amount").alias("debit"), zero.alias("credit")),
        F.struct(F.lit("credit").alias("side"), F.col("account_id"), zero.alias("debit"), F.col("amount").alias("credit")))
    return instalments.filter("due").join(waiting, "company_id", "left").select(
        F.concat_ws("/", "line_id", "instalment").alias("entry_key"), "company_id", F.col("period").alias("date"), F.inline(rows))
