"""Tax reports: VAT by tax and by tag, tax summary, comparisons, VAT
return, per-document VAT transactions and settlement entries.

Taxes are a fixed-size table, so tax lookups are broadcast joins; the
journal lines are exploded by their tax ids in-row. De-duplicating a line's
taxes (``(line id, tax)``) needs no shuffle because the current lines are
already hash-partitioned by line id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.money import balance, money
from ..functions.periods import as_date, shift_range
from ..functions.reuse import reuse
from ..sources.tables import current_lines


def _in(date_from, date_to):
    return F.col("date").between(as_date(date_from), as_date(date_to))


def effective_taxes(taxes: DataFrame) -> DataFrame:
    """``(tax_id, eff_tax_id)``: a group tax stands for each of its children,
    any other tax for itself."""
    groups = taxes.filter(F.col("amount_type") == "group").select(F.col("id").alias("tax_id"))
    children = taxes.filter(F.col("parent_id").isNotNull()).select(
        F.col("parent_id").alias("tax_id"), F.col("id").alias("eff_tax_id"))
    via_group = groups.join(children, "tax_id")
    direct = taxes.filter(F.col("amount_type") != "group").select(F.col("id").alias("tax_id"),
                                                                   F.col("id").alias("eff_tax_id"))
    return direct.unionByName(via_group)


def _net_and_tax(lines: DataFrame, taxes: DataFrame, expand_groups: bool) -> DataFrame:
    """Net (base lines, once per tax) and tax (tax lines) per tax in one
    pass: each line explodes into its base roles (one per tax id) and its
    tax role. Group taxes are replaced by their children through a
    broadcast map of the (fixed-size) tax table; a line's repeated taxes
    are dropped per line id, which needs no shuffle because the current
    lines are already partitioned by id."""
    roles = F.concat(F.transform(F.coalesce("tax_ids", F.array().cast("array<bigint>")),
                                 lambda t: F.struct(t.alias("tax_id"), F.lit(True).alias("base"))),
                     F.when(F.col("tax_line_id").isNotNull(),
                            F.array(F.struct(F.col("tax_line_id").alias("tax_id"), F.lit(False).alias("base"))))
                     .otherwise(F.array().cast("array<struct<tax_id:bigint,base:boolean>>")))
    ex = lines.select("id", balance().alias("bal"), F.explode(roles).alias("r")).select(
        "id", "bal", F.col("r.tax_id").alias("tax_id"), F.col("r.base").alias("base"))
    if expand_groups:
        eff = F.broadcast(effective_taxes(taxes).withColumn("base", F.lit(True)))
        ex = ex.join(eff, ["tax_id", "base"], "left").select(
            "id", "bal", "base", F.coalesce("eff_tax_id", "tax_id").alias("tax_id"))
        ex = ex.filter(~F.col("base") | F.col("tax_id").isNotNull())
    ex = ex.dropDuplicates(["id", "tax_id", "base"])
    return ex.groupBy("tax_id").agg(
        F.coalesce(F.sum(F.when(F.col("base"), F.col("bal"))), F.lit(0)).alias("net"),
        F.coalesce(F.sum(F.when(~F.col("base"), F.col("bal"))), F.lit(0)).alias("tax"))


def _exigible_lines(journal_lines, date_from, date_to) -> DataFrame:
    cur = current_lines(journal_lines, ["state", "date", "tax_exigible", "tax_line_id", "tax_ids", "debit", "credit",
                                        "move_id", "move_name", "partner_id", "display_type", "account_id"])
    return cur.filter((F.col("state") == "posted") & F.col("tax_exigible") & _in(date_from, date_to))


def vat_report(journal_lines, taxes, date_from, date_to) -> DataFrame:
    """Signed net (base lines, once per tax; a group tax counts for each of
    its children) and signed tax (tax lines) per tax; group taxes get no
    row. Sales come out negative."""
    agg = _net_and_tax(_exigible_lines(journal_lines, date_from, date_to), taxes, True)
    t = F.broadcast(taxes.filter(F.col("amount_type") != "group").select(
        "company_id", F.col("id").alias("tax_id"), F.col("name").alias("tax_name")))
    return agg.join(t, "tax_id").select("company_id", "tax_id", "tax_name", money("net").alias("net"),
                                        money("tax").alias("tax"))


def vat_by_tag(vat: DataFrame, taxes: DataFrame) -> DataFrame:
    """Each tax's net and tax counted in full under every one of its tags;
    untagged taxes are left out."""
    tags = F.broadcast(taxes.select(F.col("id").alias("tax_id"), F.explode("tag_ids").alias("tag_id")))
    return vat.join(tags, "tax_id").groupBy("tag_id").agg(money(F.sum("net")).alias("net"),
                                                          money(F.sum("tax")).alias("tax"))


def tax_summary(journal_lines, taxes, date_from, date_to) -> DataFrame:
    """Absolute net and tax per tax with its use (sale or purchase; a child
    takes its parent's); rows with zero tax are dropped."""
    cur = current_lines(journal_lines, ["state", "date", "tax_line_id", "tax_ids", "debit", "credit"])
    lines = cur.filter((F.col("state") == "posted") & _in(date_from, date_to))
    agg = _net_and_tax(lines, taxes, True)
    parent = taxes.select(F.col("id").alias("parent_id"), F.col("type_tax_use").alias("parent_use"))
    t = taxes.filter(F.col("amount_type") != "group").join(F.broadcast(parent), "parent_id", "left").select(
        F.col("id").alias("tax_id"),
        F.when(F.col("parent_id").isNotNull(), F.col("parent_use")).otherwise(F.col("type_tax_use")).alias("use"))
    out = agg.join(F.broadcast(t), "tax_id").select("tax_id", "use", money(F.abs("net")).alias("net"),
                                                    money(F.abs("tax")).alias("tax"))
    return out.filter(F.col("tax") != 0)


def tax_comparison(journal_lines, taxes, date_from, date_to, n: int, unit: str) -> DataFrame:
    """Net (debit + credit of base lines, so refunds raise it) and computed
    tax = round(net x rate / 100, 2) per percent tax over the period and
    ``n`` earlier ones; zeros where a period has no line."""
    periods = [(k, *shift_range(date_from, date_to, k, unit)) for k in range(n + 1)]
    parr = F.array(*[F.struct(F.lit(k).alias("k"), as_date(s).alias("s"), as_date(e).alias("e")) for k, s, e in periods])
    cur = current_lines(journal_lines, ["state", "date", "tax_ids", "debit", "credit"])
    lines = cur.filter(F.col("state") == "posted").select(
        "id", "date", (F.col("debit") + F.col("credit")).alias("amt"), F.array_distinct("tax_ids").alias("tax_ids"),
        F.filter(parr, lambda p: F.col("date").between(p["s"], p["e"])).alias("ps"))
    lines = lines.filter(F.size("ps") > 0)
    ex = lines.select("amt", "tax_ids", F.explode("ps").alias("p")).select(
        "amt", "p", F.explode("tax_ids").alias("tax_id"))
    pct = F.broadcast(taxes.filter(F.col("amount_type") == "percent").select(F.col("id").alias("tax_id"), "amount"))
    per = ex.join(pct, "tax_id").groupBy("tax_id", F.col("p.k").alias("period_index")).agg(F.sum("amt").alias("net"))
    grid = per.select("tax_id").distinct().select("tax_id", F.explode(F.array(*[F.lit(k) for k, _, _ in periods])).alias("period_index"))
    full = grid.join(per, ["tax_id", "period_index"], "left").join(pct, "tax_id")
    net = F.coalesce("net", F.lit(0))
    return full.select("tax_id", F.col("period_index").cast("int"), money(net).alias("net"),
                       money(net * F.col("amount") / F.lit(100)).alias("tax"))


def vat_transactions(journal_lines, partners, date_from, date_to) -> DataFrame:
    """One row per document and tax with partner, partner tax number, net
    and tax; several lines of one document and tax are summed."""
    cur = reuse(current_lines(journal_lines, ["state", "move_id", "move_name", "date", "partner_id", "display_type",
                                              "tax_exigible", "tax_line_id", "tax_ids", "debit", "credit"])
                .filter(F.col("state") == "posted"), "posted_lines")
    lines = cur.filter(F.col("tax_exigible") & _in(date_from, date_to))
    roles = F.concat(F.transform(F.array_distinct(F.coalesce("tax_ids", F.array().cast("array<bigint>"))),
                                 lambda t: F.struct(t.alias("tax_id"), F.lit(True).alias("base"))),
                     F.when(F.col("tax_line_id").isNotNull(),
                            F.array(F.struct(F.col("tax_line_id").alias("tax_id"), F.lit(False).alias("base"))))
                     .otherwise(F.array().cast("array<struct<tax_id:bigint,base:boolean>>")))
    ex = lines.select("move_id", balance().alias("bal"), F.explode(roles).alias("r"))
    b = F.col("r.base")
    agg = ex.groupBy("move_id", F.col("r.tax_id").alias("tax_id")).agg(
        money(F.coalesce(F.sum(F.when(b, F.col("bal"))), F.lit(0))).alias("net"),
        money(F.coalesce(F.sum(F.when(~b, F.col("bal"))), F.lit(0))).alias("tax"))
    moves = cur.groupBy("move_id").agg(
        F.max("move_name").alias("move_name"), F.max("date").alias("date"),
        F.coalesce(F.min(F.when(F.col("display_type") == "payment_term", F.col("partner_id"))),
                   F.min("partner_id")).alias("partner_id"))
    out = agg.join(moves, "move_id", "left").join(
        partners.select(F.col("id").alias("partner_id"), "vat"), "partner_id", "left")
    return out.select("move_id", "tax_id", "move_name", "date", "partner_id", "vat", "net", "tax")


def vat_return(journal_lines, taxes, accounts, date_from, date_to) -> DataFrame:
    """VAT return per company: sales tax, purchase tax, payable = sales -
    purchase; settlements (payments, refunds, adjustments and other manual
    entries on VAT accounts) and balance = settlements - payable. The VAT
    accounts' opening balance is shown but not added in."""
    cur = current_lines(journal_lines, ["state", "date", "company_id", "account_id", "tax_line_id", "move_type",
                                        "debit", "credit"])
    lines = cur.filter((F.col("state") == "posted") & (F.col("date") <= as_date(date_to)))
    # The children of a group tax have no use of their own.
    parent = taxes.select(F.col("id").alias("parent_id"), F.col("type_tax_use").alias("parent_use"))
    use = F.broadcast(taxes.join(F.broadcast(parent), "parent_id", "left").select(
        F.col("id").alias("tax_line_id"), F.coalesce("parent_use", "type_tax_use").alias("use")))
    vat_acc = F.broadcast(accounts.filter(F.col("is_vat")).select(F.col("id").alias("account_id"), F.lit(True).alias("is_vat")))
    j = lines.join(use, "tax_line_id", "left").join(vat_acc, "account_id", "left")
    inp = _in(date_from, date_to)
    b = balance()
    agg = j.groupBy("company_id").agg(
        F.sum(F.when(inp & (F.col("use") == "sale"), -b)).alias("sales_tax"),
        F.sum(F.when(inp & (F.col("use") == "purchase"), b)).alias("purchase_tax"),
        F.sum(F.when(inp & F.col("is_vat") & F.col("tax_line_id").isNull() & (F.col("move_type") == "entry"), b)).alias("settlements"),
        F.sum(F.when((F.col("date") < as_date(date_from)) & F.col("is_vat"), b)).alias("vat_opening"))
    z = lambda c: F.coalesce(F.col(c), F.lit(0))
    return agg.select("company_id", money(z("sales_tax")).alias("sales_tax"), money(z("purchase_tax")).alias("purchase_tax"),
                      money(z("sales_tax") - z("purchase_tax")).alias("payable"),
                      money(z("settlements")).alias("settlements"),
                      money(z("settlements") - (z("sales_tax") - z("purchase_tax"))).alias("balance"),
                      money(z("vat_opening")).alias("vat_opening"))


def vat_settlement_entries(requests: DataFrame) -> DataFrame:
    """Two balanced lines per VAT payment, refund or adjustment request
    (``request_id, company_id, kind, date, amount, vat_account_id,
    counter_account_id``): a payment debits the VAT account and credits the
    counterpart, a refund the reverse, an adjustment follows the sign."""
    amt = F.abs("amount")
    vat_debit = (F.col("kind") == "payment") | ((F.col("kind") == "adjustment") & (F.col("amount") > 0))
    lines = F.array(
        F.struct(F.lit(1).alias("seq"), F.col("vat_account_id").alias("account_id"),
                 F.when(vat_debit, amt).otherwise(0).alias("debit"), F.when(~vat_debit, amt).otherwise(0).alias("credit")),
        F.struct(F.lit(2).alias("seq"), F.col("counter_account_id").alias("account_id"),
                 F.when(~vat_debit, amt).otherwise(0).alias("debit"), F.when(vat_debit, amt).otherwise(0).alias("credit")))
    out = requests.select(F.concat(F.lit("VAT-"), F.col("request_id").cast("string")).alias("entry_key"), "request_id",
                          "company_id", "kind", "date", F.inline(lines))
    return out.select("entry_key", "request_id", "company_id", "kind", "date", F.col("seq").cast("int"), "account_id",
                      money("debit").alias("debit"), money("credit").alias("credit"))


def settlement_requests(vat_ret: DataFrame, accounts: DataFrame, date) -> DataFrame:
    """A payment (or refund) request per company for its VAT payable, on
    its first VAT account against its first cash account."""
    vat_acc = accounts.filter(F.col("is_vat")).groupBy("company_id").agg(F.min_by("id", "code").alias("vat_account_id"))
    cash = accounts.filter(F.col("account_type") == "asset_cash").groupBy("company_id").agg(
        F.min_by("id", "code").alias("counter_account_id"))
    r = vat_ret.filter(F.col("payable") != 0).join(vat_acc, "company_id").join(cash, "company_id")
    return r.select(F.col("company_id").alias("request_id"), "company_id",
                    F.when(F.col("payable") > 0, "payment").otherwise("refund").alias("kind"),
                    as_date(date).alias("date"), F.abs("payable").alias("amount"), "vat_account_id", "counter_account_id")
