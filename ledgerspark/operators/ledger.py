"""Ledger and financial statements.

Every report starts from the current journal lines (latest version per
line) and aggregates once over them. The chart of accounts is a fixed-size
table, so it is broadcast; the journal lines are never broadcast. Running
balances use :func:`ledgerspark.functions.running.running_sum`, which keeps
a huge account spread over many tasks.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.money import balance, money
from ..functions.periods import as_date, shift_range
from ..functions.reuse import reuse
from ..functions.running import running_sum
from ..sources.tables import current_lines, posted_lines

RECEIVABLE, PAYABLE = "asset_receivable", "liability_payable"
PL_TYPES = ["income", "income_other", "expense", "expense_depreciation", "expense_direct_cost"]


def _acc(accounts: DataFrame, *cols: str | Column) -> DataFrame:
    return F.broadcast(accounts.select(F.col("id").alias("account_id"), *cols))


def _opening_expr(date_from, fy_start) -> F.Column:
    """Opening balance rule: carry-forward accounts count everything before
    ``date_from``; accounts that restart each fiscal year count only lines
    from ``fy_start``."""
    d = F.col("date")
    keep = (d < as_date(date_from)) & (F.col("include_initial_balance") | (d >= as_date(fy_start)))
    return F.when(keep, balance())


def _in(date_from, date_to) -> F.Column:
    return F.col("date").between(as_date(date_from), as_date(date_to))


def _zero(c) -> F.Column:
    return F.coalesce(F.col(c) if isinstance(c, str) else c, F.lit(0))


def account_balances(journal_lines, accounts, date_from, date_to, fy_start) -> DataFrame:
    """Per account: opening, debit, credit and the profit-and-loss balance
    before the fiscal year (for the unaffected-earnings transfer), in one
    aggregation over lines up to ``date_to``."""
    lines = posted_lines(journal_lines, ["date", "debit", "credit"]).filter(F.col("date") <= as_date(date_to))
    lines = lines.join(_acc(accounts, "include_initial_balance"), "account_id")
    return lines.groupBy("account_id").agg(
        F.sum(_opening_expr(date_from, fy_start)).alias("opening"),
        F.sum(F.when(_in(date_from, date_to), F.col("debit"))).alias("debit"),
        F.sum(F.when(_in(date_from, date_to), F.col("credit"))).alias("credit"),
        F.sum(F.when((F.col("date") < as_date(fy_start)) & ~F.col("include_initial_balance"), balance()))
        .alias("pl_before_fy"))


def trial_balance_all(journal_lines, accounts, date_from, date_to, fy_start) -> DataFrame:
    """Trial balance of every account before hiding zero rows, with the
    profit and loss before the fiscal year moved to each company's
    unaffected-earnings account. One aggregation over the lines; the
    transfer is a window over the (small) per-account result."""
    bal = account_balances(journal_lines, accounts, date_from, date_to, fy_start)
    acc = accounts.select(F.col("id").alias("account_id"), "company_id", "code", "account_type")
    tb = acc.join(bal, "account_id", "left")
    ue = F.sum(_zero("pl_before_fy")).over(Window.partitionBy("company_id"))
    opening = _zero("opening") + F.when(F.col("account_type") == "equity_unaffected", ue).otherwise(0)
    tb = tb.select("company_id", "account_id", "code", opening.alias("opening"), _zero("debit").alias("debit"),
                   _zero("credit").alias("credit"))
    period = F.col("debit") - F.col("credit")
    return tb.select("company_id", "account_id", "code", money("opening").alias("opening"),
                     money("debit").alias("debit"), money("credit").alias("credit"),
                     money(period).alias("period_balance"), money(F.col("opening") + period).alias("closing"))


def trial_balance(journal_lines, accounts, date_from, date_to, fy_start) -> DataFrame:
    """Per account: opening, debit, credit, period balance and closing, with
    prior-year profit moved to the unaffected-earnings account. An account
    is hidden only when opening, debit, credit and closing are all 0."""
    tb = trial_balance_all(journal_lines, accounts, date_from, date_to, fy_start)
    return tb.filter("opening != 0 or debit != 0 or credit != 0 or closing != 0")


def opening_balances(journal_lines, accounts, date_from, fy_start) -> DataFrame:
    """Opening balance per account at ``date_from`` (no unaffected-earnings
    transfer); accounts with at least one counted line."""
    lines = posted_lines(journal_lines, ["date", "debit", "credit"]).filter(F.col("date") < as_date(date_from))
    lines = lines.join(_acc(accounts, "include_initial_balance", "company_id"), "account_id")
    counted = lines.filter(F.col("include_initial_balance") | (F.col("date") >= as_date(fy_start)))
    return counted.groupBy("company_id", "account_id").agg(money(F.sum(balance())).alias("opening"))


def unaffected_earnings(journal_lines, accounts, fy_start) -> DataFrame:
    """Profit and loss accumulated before ``fy_start`` per company, on its
    unaffected-earnings account."""
    lines = posted_lines(journal_lines, ["date", "debit", "credit"]).filter(F.col("date") < as_date(fy_start))
    lines = lines.join(_acc(accounts, "include_initial_balance", "company_id"), "account_id")
    per_company = (lines.filter(~F.col("include_initial_balance"))
                   .groupBy("company_id").agg(F.sum(balance()).alias("amount")))
    ue = accounts.filter(F.col("account_type") == "equity_unaffected").select(
        "company_id", F.col("id").alias("account_id"))
    return ue.join(per_company, "company_id", "left").select(
        "company_id", "account_id", money(_zero("amount")).alias("amount"))


def partner_trial_balance(journal_lines, accounts, date_from, date_to) -> DataFrame:
    """Trial balance per receivable or payable account and partner; these
    accounts carry forward, so the opening has no fiscal-year cut."""
    lines = posted_lines(journal_lines, ["company_id", "partner_id", "date", "debit", "credit"]).filter(
        F.col("date") <= as_date(date_to))
    acc = accounts.filter(F.col("account_type").isin(RECEIVABLE, PAYABLE)).select(F.col("id").alias("account_id"))
    lines = lines.join(F.broadcast(acc), "account_id")
    agg = lines.groupBy("company_id", "account_id", "partner_id").agg(
        F.sum(F.when(F.col("date") < as_date(date_from), balance())).alias("opening"),
        F.sum(F.when(_in(date_from, date_to), F.col("debit"))).alias("debit"),
        F.sum(F.when(_in(date_from, date_to), F.col("credit"))).alias("credit"))
    o, dr, cr = _zero("opening"), _zero("debit"), _zero("credit")
    out = agg.select("company_id", "account_id", "partner_id", money(o).alias("opening"), money(dr).alias("debit"),
                     money(cr).alias("credit"), money(dr - cr).alias("period_balance"),
                     money(o + dr - cr).alias("closing"))
    return out.filter("opening != 0 or debit != 0 or credit != 0 or closing != 0")


def analytic_links_of(lines: DataFrame) -> DataFrame:
    """One row per (line id, analytic account id) from the analytic
    distribution map. A key may join several ids with commas; parts that
    are not whole numbers are ignored; percentages of one id are added."""
    kv = lines.filter(F.col("analytic_distribution").isNotNull()).select(
        "id", F.explode("analytic_distribution").alias("k", "pct"))
    parts = kv.select("id", "pct", F.explode(F.split("k", ",")).alias("part")).withColumn("part", F.trim("part"))
    parts = parts.filter(F.col("part").rlike("^[0-9]+$"))
    return parts.groupBy("id", F.col("part").cast("bigint").alias("analytic_account_id")).agg(
        money(F.sum("pct")).alias("percentage"))


def analytic_links(journal_lines) -> DataFrame:
    return analytic_links_of(current_lines(journal_lines, ["analytic_distribution"]))


def analytic_trial_balance(journal_lines, accounts, date_from, date_to, fy_start) -> DataFrame:
    """Trial balance per analytic account (a line counts in full under each
    linked account) with a grand-total row."""
    lines = posted_lines(journal_lines, ["date", "debit", "credit", "analytic_distribution"]).filter(
        F.col("date") <= as_date(date_to))
    links = analytic_links_of(lines.filter(F.col("analytic_distribution").isNotNull())).select("id", "analytic_account_id")
    # Links keep the line id, so both sides are partitioned by it already.
    lines = lines.drop("analytic_distribution").join(_acc(accounts, "include_initial_balance"), "account_id")
    linked = lines.join(links, "id")
    agg = linked.groupBy("analytic_account_id").agg(
        F.sum(_opening_expr(date_from, fy_start)).alias("opening"),
        F.sum(F.when(_in(date_from, date_to), F.col("debit"))).alias("debit"),
        F.sum(F.when(_in(date_from, date_to), F.col("credit"))).alias("credit"))
    o, dr, cr = _zero("opening"), _zero("debit"), _zero("credit")
    rows = agg.select("analytic_account_id", o.alias("opening"), dr.alias("debit"), cr.alias("credit"),
                      (o + dr - cr).alias("closing")).filter(
        "opening != 0 or debit != 0 or credit != 0 or closing != 0")
    total = rows.agg(*[F.sum(c).alias(c) for c in ["opening", "debit", "credit", "closing"]]).select(
        F.lit(None).cast("bigint").alias("analytic_account_id"), F.lit(True).alias("is_total"),
        *[_zero(c).alias(c) for c in ["opening", "debit", "credit", "closing"]])
    rows = rows.select("analytic_account_id", F.lit(False).alias("is_total"), "opening", "debit", "credit", "closing")
    out = rows.unionByName(total)
    return out.select("analytic_account_id", "is_total",
                      *[money(c).alias(c) for c in ["opening", "debit", "credit", "closing"]])


def account_group_rollup(journal_lines, accounts, date_from, date_to, fy_start, depths=(1, 2, 3)) -> DataFrame:
    """Trial-balance totals rolled up to account groups made of the first
    1, 2 and 3 code digits within each company (level = length - 1)."""
    tb = trial_balance_all(journal_lines, accounts, date_from, date_to, fy_start)
    prefixes = F.array(*[F.substring("code", 1, n) for n in depths])
    ex = tb.select("company_id", "opening", "debit", "credit", "closing",
                   F.explode(F.array_distinct(prefixes)).alias("prefix"))
    agg = ex.groupBy("company_id", "prefix").agg(*[F.sum(c).alias(c) for c in ["opening", "debit", "credit", "closing"]])
    out = agg.select("company_id", "prefix", (F.length("prefix") - 1).cast("int").alias("level"),
                     *[money(c).alias(c) for c in ["opening", "debit", "credit", "closing"]])
    return out.filter("opening != 0 or debit != 0 or credit != 0 or closing != 0")


def account_totals(journal_lines, accounts, date_from, date_to, show: str = "all") -> DataFrame:
    """Debit, credit and balance per account over a period, no opening;
    ``show`` is ``all``, ``movement`` or ``not_zero``."""
    lines = posted_lines(journal_lines, ["date", "debit", "credit"]).filter(_in(date_from, date_to))
    agg = lines.groupBy("account_id").agg(F.sum("debit").alias("debit"), F.sum("credit").alias("credit"),
                                          F.count(F.lit(1)).alias("n"))
    acc = accounts.select("company_id", F.col("id").alias("account_id"), "code", "name")
    j = acc.join(agg, "account_id", "left")
    out = j.select("company_id", "account_id", "code", "name", money(_zero("debit")).alias("debit"),
                   money(_zero("credit")).alias("credit"), money(_zero("debit") - _zero("credit")).alias("balance"),
                   _zero("n").alias("_n"))
    if show == "movement":
        out = out.filter(F.col("_n") > 0)
    elif show == "not_zero":
        out = out.filter(F.col("balance") != 0)
    return out.drop("_n")


def comparative_trial_balance(journal_lines, accounts, date_from, date_to, n: int, unit: str) -> DataFrame:
    """Debit and credit per account for the period and ``n`` earlier ones of
    equal unit, with an opening before the earliest start and a one-sided
    closing. Each line is matched to its periods inside the row (lines
    before the earliest start go to an opening slot), so one aggregation
    does it all."""
    periods = [(k, *shift_range(date_from, date_to, k, unit)) for k in range(n + 1)]
    earliest = min(p[1] for p in periods)
    parr = F.array(*[F.struct(F.lit(k).alias("k"), as_date(s).alias("s"), as_date(e).alias("e"))
                     for k, s, e in periods])
    lines = posted_lines(journal_lines, ["date", "debit", "credit"]).filter(F.col("date") <= as_date(date_to))
    slots = F.when(F.col("date") < as_date(earliest), F.array(F.lit(-1))).otherwise(F.array()).cast("array<int>")
    hits = lines.select("account_id", "debit", "credit", F.explode_outer(F.concat(
        slots, F.transform(F.filter(parr, lambda p: F.col("date").between(p["s"], p["e"])), lambda p: p["k"]))).alias("k"))
    agg = hits.groupBy("account_id", "k").agg(F.sum("debit").alias("debit"), F.sum("credit").alias("credit"))
    per = agg.groupBy("account_id").agg(
        F.sum(F.when(F.col("k") == -1, F.col("debit") - F.col("credit"))).alias("opening"),
        F.map_from_entries(F.collect_list(F.when(F.col("k") >= 0, F.struct("k", F.struct("debit", "credit"))))).alias("m"))
    grid = per.select("account_id", _zero("opening").alias("opening"), "m", F.explode(parr).alias("p"))
    v = F.try_element_at("m", F.col("p.k"))
    full = grid.select("account_id", F.col("p.k").alias("period_index"), F.col("p.s").alias("period_start"),
                       F.col("p.e").alias("period_end"), _zero(v["debit"]).alias("debit"), _zero(v["credit"]).alias("credit"),
                       "opening", "m")
    total = F.col("opening") + F.aggregate(F.map_values("m"), F.lit(0).cast("decimal(38,2)"),
                                           lambda acc, x: acc + x["debit"] - x["credit"])
    out = full.select("account_id", "period_index", "period_start", "period_end", money("debit").alias("debit"),
                      money("credit").alias("credit"), money("opening").alias("opening"), total.alias("_t"))
    return out.select("account_id", F.col("period_index").cast("int"), "period_start", "period_end", "debit", "credit", "opening",
                      money(F.when(F.col("_t") > 0, F.col("_t")).otherwise(0)).alias("closing_debit"),
                      money(F.when(F.col("_t") < 0, -F.col("_t")).otherwise(0)).alias("closing_credit"))


def general_ledger(journal_lines, accounts, date_from, date_to, fy_start, extra=("move_name", "partner_id", "name")) -> DataFrame:
    """Every posted line of the period per account with a running balance
    that starts at the account's opening balance (order: date, entry, id)."""
    cols = ["company_id", "date", "move_id", "debit", "credit", *extra]
    lines = posted_lines(journal_lines, cols).filter(F.col("date") <= as_date(date_to))
    lines = reuse(lines.join(_acc(accounts, "include_initial_balance"), "account_id"), "ledger_lines")
    opening = lines.groupBy("account_id").agg(F.sum(_opening_expr(date_from, fy_start)).alias("initial_balance"))
    period = lines.filter(_in(date_from, date_to))
    run = running_sum(period, ["account_id"], ["date", "move_id", "id"], balance(), "_run", materialize=False)
    out = run.join(opening, "account_id", "left")
    return out.select("id", "account_id", "company_id", "date", "move_id", *extra, "debit", "credit",
                      money(_zero("initial_balance")).alias("initial_balance"),
                      money(_zero("initial_balance") + F.col("_run")).alias("cumul_balance"))


def partner_grouped_ledger(journal_lines, accounts, date_from, date_to, fy_start) -> DataFrame:
    """General ledger restarted for each partner within each account."""
    lines = posted_lines(journal_lines, ["partner_id", "date", "move_id", "debit", "credit"]).filter(
        F.col("date") <= as_date(date_to))
    lines = reuse(lines.join(_acc(accounts, "include_initial_balance"), "account_id"), "ledger_lines")
    opening = lines.groupBy("account_id", "partner_id").agg(
        F.sum(_opening_expr(date_from, fy_start)).alias("initial_balance"))
    period = lines.filter(_in(date_from, date_to))
    run = running_sum(period, ["account_id", "partner_id"], ["date", "move_id", "id"], balance(), "_run", materialize=False)
    out = run.join(opening.withColumnRenamed("account_id", "_a").withColumnRenamed("partner_id", "_p"),
                   (F.col("account_id") == F.col("_a")) & F.col("partner_id").eqNullSafe(F.col("_p")), "left")
    return out.select("id", "account_id", "partner_id", "date", "move_id", "debit", "credit",
                      money(_zero("initial_balance")).alias("initial_balance"),
                      money(_zero("initial_balance") + F.col("_run")).alias("cumul_balance"))


def tax_grouped_ledger(journal_lines, date_from, date_to) -> DataFrame:
    """Ledger restarted per tax: tax lines under their tax, base lines once
    per tax applied, other lines under a missing tax (null)."""
    lines = posted_lines(journal_lines, ["date", "move_id", "debit", "credit", "tax_line_id", "tax_ids"]).filter(
        _in(date_from, date_to))
    taxes = (F.when(F.col("tax_line_id").isNotNull(), F.array("tax_line_id"))
             .when(F.size(F.coalesce("tax_ids", F.array())) > 0, F.array_distinct("tax_ids"))
             .otherwise(F.array(F.lit(None).cast("bigint"))))
    ex = lines.select("id", "account_id", "date", "move_id", "debit", "credit", F.explode(taxes).alias("tax_id"))
    run = running_sum(ex, ["account_id", "tax_id"], ["date", "move_id", "id"], balance(), "_run")
    return run.select("id", "tax_id", "account_id", "date", "move_id", "debit", "credit",
                      money("_run").alias("cumul_balance"))


def centralized_ledger(journal_lines, accounts, date_from, date_to) -> DataFrame:
    """One line per journal and calendar month (years never merge) for
    accounts flagged centralized, dated at the month end or ``date_to``."""
    lines = posted_lines(journal_lines, ["journal_id", "date", "debit", "credit"]).filter(_in(date_from, date_to))
    acc = accounts.filter(F.col("centralized")).select(F.col("id").alias("account_id"))
    lines = lines.join(F.broadcast(acc), "account_id")
    agg = lines.groupBy("account_id", "journal_id", F.year("date").alias("year"), F.month("date").alias("month")).agg(
        money(F.sum("debit")).alias("debit"), money(F.sum("credit")).alias("credit"))
    last = F.last_day(F.make_date("year", "month", F.lit(1)))
    return agg.select("account_id", "journal_id", "year", "month", F.least(last, as_date(date_to)).alias("date"),
                      "debit", "credit")


def ledger_pages(ledger: DataFrame, size: int = 2000) -> DataFrame:
    """Pages of ``size`` lines per account of a general ledger, with the
    balance brought forward and the account's page count."""
    num = running_sum(ledger, ["account_id"], ["date", "move_id", "id"], F.lit(1), "_k")
    num = num.withColumn("page", F.ceil(F.col("_k") / F.lit(size)).cast("int"))
    pages = num.groupBy("account_id", "page").agg(
        F.min_by("id", "_k").alias("first_line_id"), F.max_by("id", "_k").alias("last_line_id"),
        F.count(F.lit(1)).cast("int").alias("line_count"), F.sum(balance()).alias("_bal"),
        F.first("initial_balance").alias("_init"))
    w = Window.partitionBy("account_id").orderBy("page").rowsBetween(Window.unboundedPreceding, -1)
    wa = Window.partitionBy("account_id")
    return pages.select("account_id", "page", "first_line_id", "last_line_id", "line_count",
                        money(F.col("_init") + _zero(F.sum("_bal").over(w))).alias("brought_forward"),
                        F.max("page").over(wa).cast("int").alias("page_count"))


def partner_ledger(journal_lines, accounts, date_from, date_to) -> DataFrame:
    """Receivable and payable lines per partner with a running balance from
    zero (all the partner's accounts together) and the partner's totals."""
    lines = posted_lines(journal_lines, ["partner_id", "date", "move_id", "move_name", "debit", "credit"]).filter(
        _in(date_from, date_to) & F.col("partner_id").isNotNull())
    acc = accounts.filter(F.col("account_type").isin(RECEIVABLE, PAYABLE)).select(F.col("id").alias("account_id"))
    lines = reuse(lines.join(F.broadcast(acc), "account_id"), "partner_lines")
    run = running_sum(lines, ["partner_id"], ["date", "move_id", "id"], balance(), "_run", materialize=False)
    tot = lines.groupBy("partner_id").agg(F.sum("debit").alias("partner_debit"), F.sum("credit").alias("partner_credit"))
    out = run.join(tot, "partner_id")
    return out.select("id", "partner_id", "account_id", "date", "move_name", "debit", "credit",
                      money("_run").alias("progress"), money("partner_debit").alias("partner_debit"),
                      money("partner_credit").alias("partner_credit"),
                      money(F.col("partner_debit") - F.col("partner_credit")).alias("partner_balance"))


def _states(states: str) -> list[str]:
    return ["posted"] if states == "posted" else ["draft", "posted"]


def journal_ledger(journal_lines, date_from, date_to, states: str = "posted") -> DataFrame:
    """Entries per journal with debit and credit per entry and per journal,
    in one rollup over (journal, entry)."""
    cur = current_lines(journal_lines, ["journal_id", "move_id", "move_name", "state", "date", "display_type",
                                        "debit", "credit"])
    lines = cur.filter(F.col("state").isin(*_states(states)) & _in(date_from, date_to) &
                       (F.col("display_type") != "line_section"))
    r = lines.rollup("journal_id", "move_id").agg(
        F.max("move_name").alias("move_name"), F.min("date").alias("date"), F.sum("debit").alias("debit"),
        F.sum("credit").alias("credit"), F.grouping_id().alias("_g")).filter(F.col("_g") < 3)
    move = F.col("_g") == 0
    return r.select("journal_id", F.when(move, "move").otherwise("journal").alias("level"),
                    F.when(move, F.col("move_id")).alias("move_id"), F.when(move, F.col("move_name")).alias("move_name"),
                    F.when(move, F.col("date")).alias("date"), money("debit").alias("debit"), money("credit").alias("credit"))


def journal_tax_summary(journal_lines, date_from, date_to, states: str = "posted") -> DataFrame:
    """Base and tax debit, credit and balance per journal and tax for
    exigible lines; a base line with two taxes counts under both. Each line
    explodes into its base and tax roles in one pass."""
    cur = current_lines(journal_lines, ["journal_id", "state", "date", "tax_exigible", "tax_line_id", "tax_ids",
                                        "debit", "credit"])
    lines = cur.filter(F.col("state").isin(*_states(states)) & _in(date_from, date_to) & F.col("tax_exigible"))
    roles = F.concat(F.transform(F.array_distinct(F.coalesce("tax_ids", F.array().cast("array<bigint>"))),
                                 lambda t: F.struct(t.alias("tax_id"), F.lit(True).alias("base"))),
                     F.when(F.col("tax_line_id").isNotNull(),
                            F.array(F.struct(F.col("tax_line_id").alias("tax_id"), F.lit(False).alias("base"))))
                     .otherwise(F.array().cast("array<struct<tax_id:bigint,base:boolean>>")))
    ex = lines.select("journal_id", "debit", "credit", F.explode(roles).alias("r"))
    b = F.col("r.base")
    agg = ex.groupBy("journal_id", F.col("r.tax_id").alias("tax_id")).agg(
        _zero(F.sum(F.when(b, F.col("debit")))).alias("bd"), _zero(F.sum(F.when(b, F.col("credit")))).alias("bc"),
        _zero(F.sum(F.when(~b, F.col("debit")))).alias("td"), _zero(F.sum(F.when(~b, F.col("credit")))).alias("tc"))
    return agg.select("journal_id", "tax_id", money("bd").alias("base_debit"), money("bc").alias("base_credit"),
                      money(F.col("bd") - F.col("bc")).alias("base_balance"), money("td").alias("tax_debit"),
                      money("tc").alias("tax_credit"), money(F.col("td") - F.col("tc")).alias("tax_balance"))


def liquidity_book(journal_lines, accounts, kind: str, date_from, date_to) -> DataFrame:
    """Cash book (``kind='cash'``) or bank book (``'bank'``): lines of those
    journals on cash accounts with the opening and a running balance."""
    lines = posted_lines(journal_lines, ["journal_type", "journal_id", "partner_id", "date", "move_id", "debit",
                                         "credit"]).filter((F.col("journal_type") == kind) &
                                                           (F.col("date") <= as_date(date_to)))
    acc = accounts.filter(F.col("account_type") == "asset_cash").select(F.col("id").alias("account_id"))
    lines = reuse(lines.join(F.broadcast(acc), "account_id"), "cash_lines")
    opening = lines.groupBy("account_id").agg(F.sum(F.when(F.col("date") < as_date(date_from), balance())).alias("opening"))
    run = running_sum(lines.filter(_in(date_from, date_to)), ["account_id"], ["date", "move_id", "id"], balance(), "_run",
                      materialize=False)
    out = run.join(opening, "account_id", "left")
    return out.select("id", "account_id", "journal_id", "date", "partner_id", "debit", "credit",
                      money(_zero("opening")).alias("opening"), money(_zero("opening") + F.col("_run")).alias("balance"))


def day_book(journal_lines, date_from, date_to) -> DataFrame:
    """Line count, debit, credit and balance per company and day; days
    without lines are left out."""
    lines = posted_lines(journal_lines, ["company_id", "date", "debit", "credit"]).filter(_in(date_from, date_to))
    agg = lines.groupBy("company_id", "date").agg(F.count(F.lit(1)).alias("line_count"),
                                                  F.sum("debit").alias("debit"), F.sum("credit").alias("credit"))
    return agg.select("company_id", "date", "line_count", money("debit").alias("debit"),
                      money("credit").alias("credit"), money(F.col("debit") - F.col("credit")).alias("balance"))


def _type_sum(types: list[str]) -> F.Column:
    return _zero(F.sum(F.when(F.col("account_type").isin(*types), balance())))


def profit_and_loss(journal_lines, accounts, date_from, date_to) -> DataFrame:
    """Monthly income, expense and profit per company from account types;
    every month of the range appears, zeros when there are no lines."""
    lines = posted_lines(journal_lines, ["date", "debit", "credit"]).filter(_in(date_from, date_to))
    lines = lines.join(_acc(accounts, "company_id", "account_type"), "account_id")
    agg = lines.groupBy("company_id", F.trunc("date", "month").alias("period")).agg(
        (-_type_sum(["income", "income_other"]) - _type_sum(["expense_direct_cost"])).alias("income"),
        _type_sum(["expense", "expense_depreciation"]).alias("expense"))
    months = F.sequence(F.trunc(as_date(date_from), "month"), F.trunc(as_date(date_to), "month"), F.expr("interval 1 month"))
    grid = accounts.select("company_id").distinct().select("company_id", F.explode(months).alias("period"))
    out = grid.join(agg, ["company_id", "period"], "left")
    return out.select("company_id", "period", money(_zero("income")).alias("income"),
                      money(_zero("expense")).alias("expense"),
                      money(_zero("income") - _zero("expense")).alias("profit"))


def balance_sheet(journal_lines, accounts, as_of) -> DataFrame:
    """Current and total assets and liabilities and equity (including
    unaffected earnings and profit) per company, cumulative to ``as_of``."""
    lines = posted_lines(journal_lines, ["date", "debit", "credit"]).filter(F.col("date") <= as_date(as_of))
    lines = lines.join(_acc(accounts, "company_id", "account_type"), "account_id")
    agg = lines.groupBy("company_id").agg(
        _type_sum([RECEIVABLE, "asset_cash", "asset_current", "asset_prepayments"]).alias("ca"),
        _type_sum(["asset_non_current", "asset_fixed"]).alias("nca"),
        (-_type_sum(["liability_current", PAYABLE, "liability_credit_card"])).alias("cl"),
        _type_sum(["liability_non_current"]).alias("ncl"),
        _type_sum(["equity", "equity_unaffected"]).alias("eq"),
        _type_sum(PL_TYPES).alias("pl"))
    return agg.select("company_id", money("ca").alias("current_assets"),
                      money(F.col("ca") + F.col("nca")).alias("total_assets"),
                      money("cl").alias("current_liabilities"),
                      money(F.col("cl") - F.col("ncl")).alias("total_liabilities"),
                      money(-F.col("eq") - F.col("pl")).alias("equity"))


# Default cash-flow sections by account type: operating covers working
# capital and results, investing the long-lived assets, financing the
# long-term liabilities and equity.
CASH_FLOW_SECTIONS = {
    "operating": [RECEIVABLE, PAYABLE, "asset_current", "asset_prepayments", "liability_current",
                  "liability_credit_card", *PL_TYPES],
    "investing": ["asset_non_current", "asset_fixed"],
    "financing": ["liability_non_current", "equity"],
}


def cash_flow_statement(journal_lines, accounts, date_from, date_to, sections=None) -> DataFrame:
    """Operating, investing and financing cash flows per company: what the
    entries with a cash line book on their other accounts, seen from the cash
    side. So the net flows of a company add up to the change in its cash.
    Account types without a section count as operating."""
    spark = journal_lines.sparkSession
    sections = sections or CASH_FLOW_SECTIONS
    mapping = spark.createDataFrame([(t, s) for s, ts in sections.items() for t in ts], "account_type string, section string")
    acc = accounts.join(F.broadcast(mapping), "account_type", "left").select(
        F.col("id").alias("account_id"), "company_id", (F.col("account_type") == "asset_cash").alias("_cash"),
        F.coalesce("section", F.lit("operating")).alias("section"))
    lines = posted_lines(journal_lines, ["date", "move_id", "debit", "credit"]).filter(_in(date_from, date_to))
    # The cash lines' side of each entry, per section: one row per entry and section before entries are matched.
    per_move = lines.join(F.broadcast(acc), "account_id").groupBy("move_id", "company_id", "section", "_cash").agg(
        F.sum("credit").alias("cash_in"), (-F.sum("debit")).alias("cash_out"))
    moved = per_move.filter("_cash").select("move_id").distinct()
    agg = per_move.filter(~F.col("_cash")).join(moved, "move_id", "left_semi").groupBy("company_id", "section").agg(
        F.sum("cash_in").alias("cash_in"), F.sum("cash_out").alias("cash_out"))
    return agg.select("company_id", "section", money("cash_in").alias("cash_in"), money("cash_out").alias("cash_out"),
                      money(F.col("cash_in") + F.col("cash_out")).alias("net"))


def period_assignment(journal_lines, fy_month: int = 1) -> DataFrame:
    """Calendar month, calendar quarter and fiscal-year start of every
    current line."""
    cur = current_lines(journal_lines, ["date"])
    d = F.col("date")
    this_year = F.make_date(F.year(d), F.lit(fy_month), F.lit(1))
    fy = F.when(this_year <= d, this_year).otherwise(F.add_months(this_year, -12))
    return cur.select("id", "date", F.trunc(d, "month").alias("month_start"), F.trunc(d, "quarter").alias("quarter_start"),
                      fy.alias("fy_start"))


def close_blockers(journal_lines, lock_dates: dict) -> DataFrame:
    """Draft entries dated on or before their company's lock date."""
    spark = journal_lines.sparkSession
    locks = spark.createDataFrame(list(lock_dates.items()), "company_id bigint, lock_date date")
    cur = current_lines(journal_lines, ["company_id", "move_id", "move_name", "state", "date"])
    moves = cur.groupBy("move_id").agg(F.max("company_id").alias("company_id"), F.max("move_name").alias("move_name"),
                                       F.max("date").alias("date"), F.count(F.lit(1)).alias("line_count"),
                                       F.bool_and(F.col("state") == "draft").alias("draft"))
    out = moves.filter("draft").join(F.broadcast(locks), "company_id").filter(F.col("date") <= F.col("lock_date"))
    return out.select("company_id", "move_id", "move_name", "date", "line_count")


# --- layout-based financial statements ------------------------------------------

def layout_closure(layout: list[dict]) -> list[tuple]:
    """Resolve a statement layout into ``(node_id, kind, key, multiplicity)``
    rows, where ``kind`` is ``type`` or ``account`` and ``key`` the account
    type or account id a node sums. A node sums account types
    (``account_types``), listed accounts (``account_ids``), another node
    (``ref``) or its children (``children``). References form a graph, so
    a node reached twice counts twice (multiplicity); a cycle is an error.
    The layout is a small report definition, resolved here once."""
    nodes = {n["id"]: n for n in layout}
    children = {}
    for n in layout:
        if n.get("parent") is not None:
            children.setdefault(n["parent"], []).append(n["id"])
    memo: dict = {}

    def resolve(nid, path=()):
        if nid in path:
            raise ValueError(f"statement layout has a cycle through node {nid}")
        if nid in memo:
            return memo[nid]
        n, out = nodes[nid], {}
        add = lambda k, m: out.__setitem__(k, out.get(k, 0) + m)
        if n["kind"] == "account_types":
            for t in n["account_types"]:
                add(("type", t), 1)
        elif n["kind"] == "accounts":
            for a in n["account_ids"]:
                add(("account", str(a)), 1)
        elif n["kind"] == "ref":
            for k, m in resolve(n["ref"], path + (nid,)).items():
                add(k, m)
        else:
            for c in children.get(nid, []):
                for k, m in resolve(c, path + (nid,)).items():
                    add(k, m)
        memo[nid] = out
        return out

    return [(nid, kind, key, m) for nid in nodes for (kind, key), m in resolve(nid).items()]


# Default layout: balance sheet and profit and loss by account type.
DEFAULT_LAYOUT = [
    dict(id=1, parent=None, name="Balance Sheet", kind="children", sign=1, level=0),
    dict(id=2, parent=1, name="Assets", kind="account_types", sign=1, level=1,
         account_types=["asset_receivable", "asset_cash", "asset_current", "asset_non_current", "asset_prepayments", "asset_fixed"]),
    dict(id=3, parent=1, name="Liabilities", kind="account_types", sign=-1, level=1,
         account_types=["liability_payable", "liability_credit_card", "liability_current", "liability_non_current"]),
    dict(id=4, parent=1, name="Equity", kind="children", sign=-1, level=1),
    dict(id=5, parent=4, name="Capital and reserves", kind="account_types", sign=-1, level=2,
         account_types=["equity", "equity_unaffected"]),
    dict(id=6, parent=4, name="Current year result", kind="ref", ref=10, sign=-1, level=2),
    dict(id=10, parent=None, name="Profit and Loss", kind="children", sign=-1, level=0),
    dict(id=11, parent=10, name="Income", kind="account_types", sign=-1, level=1, account_types=["income", "income_other"]),
    dict(id=12, parent=10, name="Cost of revenue", kind="account_types", sign=-1, level=1, account_types=["expense_direct_cost"]),
    dict(id=13, parent=10, name="Expenses", kind="account_types", sign=-1, level=1,
         account_types=["expense", "expense_depreciation"]),
]


def statement_accounts(journal_lines, accounts, layout: list[dict], date_from, date_to, compare=None) -> DataFrame:
    """The accounts under every node of a statement layout, with the node's
    display sign; the accounts of a node add up to it. An account that a node
    reaches twice counts twice. Accounts that restart each fiscal year show
    their movements of the period (and of a comparison period), the others
    their balance at its end; accounts with neither amount are left out."""
    spark = journal_lines.sparkSession
    signs = {n["id"]: (n["name"], n.get("level", 0), n.get("sign", 1)) for n in layout}
    members = spark.createDataFrame([(nid, *signs[nid], kind, key, m) for nid, kind, key, m in layout_closure(layout)],
                                    "node_id long, name string, level int, sign int, kind string, key string, mult int")
    lines = posted_lines(journal_lines, ["date", "debit", "credit"]).filter(
        F.col("date") <= as_date(max(date_to, compare[1]) if compare else date_to))
    sums = []
    for name, period in (("bal", (date_from, date_to)), ("cmp", compare)):
        moved = F.sum(F.when(_in(*period), balance())) if period else F.lit(None)
        held = F.sum(F.when(F.col("date") <= as_date(period[1]), balance())) if period else F.lit(None)
        sums += [moved.alias(f"{name}_moved"), held.alias(f"{name}_held")]
    acc = lines.groupBy("account_id").agg(*sums).join(
        _acc(accounts, "company_id", "code", F.col("name").alias("account_name"), "account_type", "include_initial_balance"), "account_id")
    shown = lambda n: F.coalesce(F.when(F.col("include_initial_balance"), F.col(f"{n}_held")).otherwise(F.col(f"{n}_moved")), F.lit(0))
    keys = F.map_from_arrays(F.array(F.lit("type"), F.lit("account")), F.array("account_type", F.col("account_id").cast("string")))
    keyed = acc.select("company_id", "account_id", "code", "account_name", shown("bal").alias("bal"), shown("cmp").alias("cmp"),
                       F.explode(keys).alias("kind", "key")).filter("bal <> 0 or cmp <> 0").join(F.broadcast(members), ["kind", "key"])
    total = lambda n: money(F.sum(F.col(n) * F.col("mult") * F.col("sign")))
    return keyed.groupBy("company_id", "node_id", "name", "level", "account_id", "code", "account_name").agg(
        total("bal").alias("balance"), total("cmp").alias("comparison"))


def financial_statement(journal_lines, accounts, layout: list[dict], date_from, date_to, compare=None) -> DataFrame:
    """Statement lines of a layout tree per company, shown with each node's
    display sign; parents sum their children's raw balances. Every node is
    the sum of its ``statement_accounts``, 0 without any."""
    nodes = statement_accounts(journal_lines, accounts, layout, date_from, date_to, compare).groupBy("company_id", "node_id").agg(
        F.sum("balance").alias("balance"), F.sum("comparison").alias("comparison"))
    entry = lambda n: F.struct(F.lit(n["id"]).cast("long").alias("node_id"), F.lit(n["name"]).alias("name"), F.lit(n.get("level", 0)).alias("level"))
    grid = accounts.select("company_id").distinct().select("company_id", F.inline(F.array(*map(entry, layout))))
    return grid.join(nodes, ["company_id", "node_id"], "left").select(
        "company_id", "node_id", "name", "level", *[money(F.coalesce(c, F.lit(0))).alias(c) for c in ("balance", "comparison")])


# --- currencies ------------------------------------------------------------------------

def company_currencies(lines) -> DataFrame:
    """Each company's own currency: the currency of its lines whose
    currency amount equals their balance (most such lines wins). ``lines``
    are current journal lines."""
    same = lines.filter((F.col("amount_currency") == balance()) & (balance() != 0))
    counts = same.groupBy("company_id", "currency").agg(F.count(F.lit(1)).alias("n"))
    return counts.groupBy("company_id").agg(F.max_by("currency", F.struct("n", "currency")).alias("company_currency"))


def implied_rates(lines) -> DataFrame:
    """Daily rates implied by booked foreign-currency lines: units of the
    company currency per unit of the line currency
    (``from_currency, to_currency, date, rate``). ``lines`` are current
    journal lines with state, company, currency, date and amounts."""
    cc = company_currencies(lines)
    fx = lines.filter((F.col("state") == "posted") & (F.col("amount_currency") != 0)).join(F.broadcast(cc), "company_id")
    fx = fx.filter((F.col("currency") != F.col("company_currency")) &
                   (F.signum(balance()) == F.signum("amount_currency")))
    # Weighted by size: total company amount over total currency amount,
    # rounded half up to 8 places in exact integer arithmetic on cents
    # (decimal division would round twice).
    agg = fx.groupBy(F.col("currency").alias("from_currency"), F.col("company_currency").alias("to_currency"), "date").agg(
        (F.sum(F.abs(balance())) * 100).cast("decimal(38,0)").alias("_a"),
        (F.sum(F.abs("amount_currency")) * 100).cast("decimal(38,0)").alias("_b"))
    agg = agg.filter(F.col("_b") > 0).withColumn(
        "rate", (F.expr("(_a * 200000000 + _b) div (2 * _b)").cast("decimal(18,0)") * F.lit(0.00000001).cast("decimal(9,8)"))
        .cast("decimal(18,8)"))
    return agg.filter(F.col("rate") > 0).drop("_a", "_b")


def daily_rates(rates: DataFrame) -> DataFrame:
    """Every day from a pair's first rate to the last day of all ``rates`` with
    the latest rate on or before it (the highest, if a day has several). The
    grid has one row per currency pair and calendar day, so its size is
    bounded by the calendar, not by the ledger."""
    w = Window.partitionBy("from_currency", "to_currency").orderBy("date")
    last = rates.select(F.max("date")).scalar()
    spans = rates.groupBy("from_currency", "to_currency", "date").agg(F.max("rate").alias("rate")).withColumn(
        "_to", F.coalesce(F.date_sub(F.lead("date").over(w), 1), last))
    return spans.select("from_currency", "to_currency", "rate",
                        F.explode(F.sequence("date", "_to")).alias("date"))


def rate_histories(rates: DataFrame, to_currency: str) -> DataFrame:
    """One row per currency: its first day with a rate into ``to_currency`` and
    the rates of all days since. A direct rate is used when there is one, else
    the lowest triangulation through one intermediate currency."""
    grid = daily_rates(rates)
    direct = grid.filter(F.col("to_currency") == to_currency).select("from_currency", "date", F.col("rate").alias("_direct"))
    onward = direct.select(F.col("from_currency").alias("to_currency"), "date", F.col("_direct").alias("_onward"))
    through = grid.join(onward, ["to_currency", "date"]).groupBy("from_currency", "date").agg(
        F.min(F.col("rate") * F.col("_onward")).alias("_through"))
    day = F.struct("date", F.coalesce("_direct", "_through").cast("decimal(18,8)").alias("rate"))
    return direct.join(through, ["from_currency", "date"], "full").groupBy("from_currency").agg(
        F.min("date").alias("first_day"), F.sort_array(F.collect_list(day))["rate"].alias("rates"))


def convert_currency(df: DataFrame, rates: DataFrame, to_currency: str, amount="amount_currency", currency="currency",
                     date="date") -> DataFrame:
    """Add ``rate`` and ``converted``: ``amount`` in ``to_currency`` at the
    latest rate on or before ``date``, null before the first one; amounts
    already in ``to_currency`` use rate 1. Each row picks its day from the
    packed history of its currency. Histories are broadcast (8 bytes for each
    currency and calendar day), so the rows of ``df`` are not shuffled."""
    packed = rate_histories(rates, to_currency).select(
        F.col("from_currency").alias("_cur"), F.col("first_day").alias("_first"), F.col("rates").alias("_rates"))
    day = F.least(F.datediff(date, "_first"), F.size("_rates") - 1)
    rate = F.when(F.col(currency) == to_currency, F.lit(1)).when(day >= 0, F.get("_rates", day)).cast("decimal(18,8)")
    return (df.join(F.broadcast(packed), df[currency] == packed["_cur"], "left").withColumn("rate", rate)
            .withColumn("converted", money(F.col(amount) * F.col("rate"))).drop("_cur", "_first", "_rates"))


# --- report scope -----------------------------------------------------------------------

@dataclass(frozen=True)
class Scope:
    """What a ledger report covers. Date modes: ``range`` (date_from to
    date_to), ``before`` (strictly before date_from) and ``range_with_history``
    (the range plus all earlier lines of accounts that carry forward).
    Empty tuples mean no restriction; ``cash_basis_journal`` keeps only that
    journal's lines (cash-basis reports)."""
    date_from: object = None
    date_to: object = None
    date_mode: str = "range"
    states: tuple = ("posted",)
    companies: tuple = ()
    journals: tuple = ()
    accounts: tuple = ()
    account_tags: tuple = ()
    analytic_accounts: tuple = ()
    partners: tuple = ()
    partner_categories: tuple = ()
    reconciled_after: object = None
    cash_basis_journal: int | None = None


def filter_lines(lines: DataFrame, accounts: DataFrame, scope: Scope, partners: DataFrame | None = None,
                 account_tags: DataFrame | None = None, matches: DataFrame | None = None) -> DataFrame:
    """Current lines restricted to a report scope. Every restriction is a
    column predicate or a semi-join against a small table, so it is pushed
    down and never multiplies lines. ``account_tags`` is ``(account_id,
    tag_id)``; with ``reconciled_after`` only lines with a match after that
    date, or none at all, are kept."""
    out = lines.filter(F.col("state").isin(*scope.states)) if scope.states else lines
    if scope.cash_basis_journal is not None:
        out = out.filter(F.col("journal_id") == scope.cash_basis_journal)
    for col, values in (("company_id", scope.companies), ("journal_id", scope.journals),
                        ("account_id", scope.accounts), ("partner_id", scope.partners)):
        if values:
            out = out.filter(F.col(col).isin(*values))
    d = F.col("date")
    if scope.date_mode == "before" and scope.date_from is not None:
        out = out.filter(d < as_date(scope.date_from))
    elif scope.date_from is not None or scope.date_to is not None:
        lo = as_date(scope.date_from) if scope.date_from is not None else None
        hi = as_date(scope.date_to) if scope.date_to is not None else None
        in_range = (d >= lo if lo is not None else F.lit(True)) & (d <= hi if hi is not None else F.lit(True))
        if scope.date_mode == "range_with_history":
            carry = accounts.filter(F.col("include_initial_balance")).select(F.col("id").alias("_carry_id"))
            out = out.join(F.broadcast(carry), out["account_id"] == F.col("_carry_id"), "left")
            keep = in_range | (F.col("_carry_id").isNotNull() & (d <= hi if hi is not None else F.lit(True)))
            out = out.filter(keep).drop("_carry_id")
        else:
            out = out.filter(in_range)
    if scope.account_tags and account_tags is not None:
        tagged = account_tags.filter(F.col("tag_id").isin(*scope.account_tags)).select("account_id").distinct()
        out = out.join(F.broadcast(tagged), "account_id", "left_semi")
    if scope.analytic_accounts:
        keys = F.map_keys(F.coalesce("analytic_distribution", F.create_map().cast("map<string,decimal(18,2)>")))
        ids = F.flatten(F.transform(keys, lambda k: F.transform(F.split(k, ","), lambda p: F.trim(p))))
        out = out.filter(F.arrays_overlap(ids, F.array(*[F.lit(str(a)) for a in scope.analytic_accounts])))
    if scope.partner_categories and partners is not None:
        cats = F.array(*[F.lit(c).cast("bigint") for c in scope.partner_categories])
        keep = partners.filter(F.arrays_overlap("category_ids", cats)).select(F.col("id").alias("partner_id"))
        out = out.join(keep, "partner_id", "left_semi")
    if scope.reconciled_after is not None and matches is not None:
        late = matches.filter(F.col("max_date") > as_date(scope.reconciled_after))
        touched = late.select(F.col("debit_move_id").alias("id")).unionByName(late.select(F.col("credit_move_id").alias("id")))
        any_match = matches.select(F.col("debit_move_id").alias("id")).unionByName(matches.select(F.col("credit_move_id").alias("id")))
        out = out.join(any_match.distinct().join(touched.distinct(), "id", "left_anti"), "id", "left_anti")
    return out


def requested_lines(journal_lines, accounts, partners, requests: DataFrame, extra=()) -> DataFrame:
    """The lines that each saved ledger request takes, up to its last day,
    with ``request_id`` and ``date_from``.

    ``requests``: request_id, company_id, date_from, date_to, with_drafts,
    and the lists journal_ids, account_ids, partner_ids,
    partner_category_ids and analytic_ids; an empty list does not filter.
    A line meets the requests of its company only. Accounts that restart each
    year open on 1 January."""
    cur = current_lines(journal_lines, ["state", "company_id", "display_type", "account_id", "journal_id", "partner_id", "date",
                                        "debit", "credit", "analytic_distribution", *extra])
    keys = F.map_keys(F.coalesce("analytic_distribution", F.create_map().cast("map<string,decimal(18,2)>")))
    ids = F.flatten(F.transform(keys, lambda k: F.transform(F.split(k, ","), lambda p: F.trim(p).try_cast("bigint"))))
    lines = cur.filter(F.col("state").isin("posted", "draft") & (F.col("display_type") != "line_section")).withColumn("_analytic", ids)
    lines = lines.join(F.broadcast(accounts.select(F.col("id").alias("account_id"), "include_initial_balance")), "account_id")
    # Only partners in a requested category matter, so their table stays small.
    wanted = requests.select(F.explode("partner_category_ids").alias("category")).distinct()
    tagged = (partners.select(F.col("id").alias("partner_id"), F.explode("category_ids").alias("category"))
              .join(F.broadcast(wanted), "category").groupBy("partner_id").agg(F.collect_set("category").alias("_categories")))
    lines = lines.join(tagged, "partner_id", "left")
    r = requests.withColumnRenamed("company_id", "_company")
    one_of = lambda values, c: (F.size(values) == 0) | F.coalesce(F.array_contains(values, F.col(c)), F.lit(False))
    shared = lambda values, c: (F.size(values) == 0) | F.coalesce(F.arrays_overlap(values, c), F.lit(False))
    counted = ((F.col("date") <= F.col("date_to")) & (F.col("include_initial_balance") | (F.col("date") >= F.trunc("date_from", "year"))))
    return lines.join(F.broadcast(r), (
        (F.col("company_id") == F.col("_company")) & counted & ((F.col("state") == "posted") | F.col("with_drafts"))
        & one_of("journal_ids", "journal_id") & one_of("account_ids", "account_id") & one_of("partner_ids", "partner_id")
        & shared("partner_category_ids", "_categories") & shared("analytic_ids", "_analytic")))


def ledger_requests(journal_lines, accounts, partners, requests: DataFrame) -> DataFrame:
    """Account totals of many saved ledger requests (see ``requested_lines``)
    in one pass over the lines, summed before the shuffle."""
    hits = requested_lines(journal_lines, accounts, partners, requests)
    inside = F.col("date") >= F.col("date_from")
    total = lambda when, c: F.coalesce(F.sum(F.when(when, c)), F.lit(0))
    sums = hits.groupBy("request_id", "account_id").agg(
        money(total(~inside, balance())).alias("opening"), money(total(inside, F.col("debit"))).alias("debit"),
        money(total(inside, F.col("credit"))).alias("credit"))
    return sums.withColumn("closing", money(F.col("opening") + F.col("debit") - F.col("credit")))


def ledger_request_lines(journal_lines, accounts, partners, requests: DataFrame) -> DataFrame:
    """The general ledger of every saved request (see ``requested_lines``):
    its lines from ``date_from`` on, with a running balance per request and
    account that starts at the opening of the same filtered lines."""
    lines = requested_lines(journal_lines, accounts, partners, requests, ["move_id", "move_name", "name"])
    lines = reuse(lines.select("request_id", "date_from", "id", "account_id", "date", "move_id", "move_name", "partner_id", "name", "debit", "credit"),
                  "request_lines")
    before = F.col("date") < F.col("date_from")
    opening = lines.filter(before).groupBy("request_id", "account_id").agg(F.sum(balance()).alias("_opening"))
    run = running_sum(lines.filter(~before), ["request_id", "account_id"], ["date", "move_id", "id"], balance(), "_run", materialize=False)
    return run.join(opening, ["request_id", "account_id"], "left").select(
        "request_id", F.col("id").alias("line_id"), "account_id", "date", "move_id", "move_name", "partner_id", "name", "debit", "credit",
        money(_zero("_opening")).alias("opening"), money(_zero("_opening") + F.col("_run")).alias("cumul_balance"))


# --- changes after closing --------------------------------------------------------------

def closed_period_changes(journal_lines, close_days: int) -> DataFrame:
    """Account totals of months that changed after they were closed, as known
    at closing and now. A month closes ``close_days`` days after the first day
    of the next one, at midnight UTC.

    Each version of a line tells by itself whether it was the latest at the
    closing of its month: it was written before, and the next one was not."""
    versions = journal_lines.select("id", "write_date", "state", "company_id", "account_id", "date", "debit", "credit")
    month = F.trunc("date", "month")
    closing = F.timestamp_seconds((F.unix_date(F.add_months(month, 1)) + close_days).cast("long") * 86400)
    following = F.lead("write_date").over(Window.partitionBy("id").orderBy("write_date"))
    seen = versions.withColumn("next", following).filter((F.col("state") == "posted") & F.col("account_id").isNotNull()).withColumns({
        "month": month, "now": F.col("next").isNull(),
        "closed": (F.col("write_date") < closing) & (F.col("next").isNull() | (F.col("next") >= closing))})
    total = lambda when, c: money(_zero(F.sum(F.when(F.col(when), F.col(c)))))
    out = seen.filter("now or closed").groupBy("company_id", "account_id", "month").agg(
        total("closed", "debit").alias("debit_closed"), total("closed", "credit").alias("credit_closed"),
        total("now", "debit").alias("debit_now"), total("now", "credit").alias("credit_now"),
        F.count_if("closed").alias("lines_closed"), F.count_if("now").alias("lines_now"))
    return out.filter("debit_closed != debit_now or credit_closed != credit_now")
