"""Receivables, payables and collections: residuals at a date, open items,
ageing, dunning, follow-up and credit checks.

Residuals come from partial reconciliations (``matches``): a match lowers
the open amount of its debit line and raises that of its credit line. The
matches are unpivoted to signed rows and pre-aggregated per line before
they meet the lines, so the join is one row per line on both sides and
both sides are hash-partitioned by line id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.aging import BUCKET_COLUMNS, bucket_sums, standard_bucket
from ..functions.money import MONEY, balance, money
from ..functions.periods import as_date
from ..sources.tables import current_lines

RECEIVABLE = "asset_receivable"
PAYABLE = "liability_payable"


def match_offsets(matches: DataFrame, as_of=None) -> DataFrame:
    """Per journal line id: ``matched`` (signed change of the company-currency
    residual) and ``matched_currency`` (same in line currency), from matches
    with ``max_date <= as_of`` (all matches when ``as_of`` is None)."""
    m = matches if as_of is None else matches.filter(F.col("max_date") <= as_date(as_of))
    debit_side = m.select(F.col("debit_move_id").alias("id"), (-F.col("amount")).alias("a"),
                          (-F.col("debit_amount_currency")).alias("ac"))
    credit_side = m.select(F.col("credit_move_id").alias("id"), F.col("amount").alias("a"),
                           F.col("credit_amount_currency").alias("ac"))
    return (debit_side.unionByName(credit_side).groupBy("id")
            .agg(F.sum("a").alias("matched"), F.sum("ac").alias("matched_currency")))


def with_residual(lines: DataFrame, matches: DataFrame, as_of=None) -> DataFrame:
    """Add ``residual`` and ``residual_currency`` to lines (keyed by ``id``)."""
    off = match_offsets(matches, as_of)
    out = lines.join(off, "id", "left")
    return (out.withColumn("residual", money(balance() + F.coalesce("matched", F.lit(0))))
            .withColumn("residual_currency",
                        money(F.col("amount_currency") + F.coalesce("matched_currency", F.lit(0))))
            .drop("matched", "matched_currency"))


def typed_lines(journal_lines: DataFrame, accounts: DataFrame, types: list[str], columns: list[str],
                as_of=None, states=("posted",)) -> DataFrame:
    """Current lines in ``states`` on accounts of the given types, dated up to
    ``as_of``. The account filter is a join to the (fixed-size) chart of
    accounts, broadcast because it does not grow with the ledger."""
    cols = list(dict.fromkeys(["state", "account_id", "date", *columns]))
    cur = current_lines(journal_lines, cols).filter(F.col("state").isin(*states))
    if as_of is not None:
        cur = cur.filter(F.col("date") <= as_date(as_of))
    acc = accounts.filter(F.col("account_type").isin(*types)).select(
        F.col("id").alias("account_id"), F.col("account_type"))
    return cur.join(F.broadcast(acc), "account_id", "inner")


def residual_as_of(journal_lines: DataFrame, matches: DataFrame, accounts: DataFrame, as_of) -> DataFrame:
    """Open amount of every posted receivable and payable line at ``as_of``,
    in company and line currency; settled lines are kept with 0."""
    lines = typed_lines(journal_lines, accounts, [RECEIVABLE, PAYABLE],
                        ["partner_id", "debit", "credit", "amount_currency"], as_of)
    res = with_residual(lines, matches, as_of)
    return res.select("id", "account_id", "partner_id", "residual", "residual_currency")


def open_receivables(journal_lines, matches, accounts, as_of, extra=()) -> DataFrame:
    """Posted receivable lines at ``as_of`` with a non-zero residual."""
    lines = typed_lines(journal_lines, accounts, [RECEIVABLE],
                        ["company_id", "partner_id", "due_date", "debit", "credit", "amount_currency", *extra],
                        as_of)
    return with_residual(lines, matches, as_of).filter(F.col("residual") != 0)


def aged_receivables(journal_lines, matches, accounts, as_of) -> DataFrame:
    """Aged receivable balance per company, account and partner at ``as_of``:
    current (not due or no due date), 1-30, 31-60, 61-90, 91-120 and older
    days overdue. A missing partner is its own group."""
    items = open_receivables(journal_lines, matches, accounts, as_of)
    days = F.datediff(as_date(as_of), F.col("due_date"))
    items = items.withColumn("_bucket", standard_bucket(days))
    agg = items.groupBy("company_id", "account_id", "partner_id").agg(
        F.sum("residual").alias("residual"), *bucket_sums(F.col("_bucket"), F.col("residual")))
    return agg.select("company_id", "account_id", "partner_id",
                      *[money(c).alias(c) for c in ["residual", *BUCKET_COLUMNS]])


def open_items(journal_lines, matches, accounts, as_of) -> DataFrame:
    """Open receivable and payable items at ``as_of`` with the original
    amount, residual and a ``ref - name`` label, plus partner and account
    subtotal rows (``level`` = line, partner, account), all from one
    rollup over (account, partner, line)."""
    lines = typed_lines(journal_lines, accounts, [RECEIVABLE, PAYABLE],
                        ["partner_id", "due_date", "move_name", "ref", "name", "debit", "credit",
                         "amount_currency"], as_of)
    res = with_residual(lines, matches, as_of).filter(F.col("residual") != 0)
    ref, name = F.col("ref"), F.col("name")
    label = (F.when(ref.isNotNull() & name.isNotNull() & (ref != name), F.concat_ws(" - ", ref, name))
             .otherwise(F.coalesce(ref, name)))
    items = res.select("id", "account_id", "partner_id", "date", "due_date", "move_name", label.alias("label"),
                       balance().alias("original"), "residual")
    r = items.rollup("account_id", "partner_id", "id").agg(
        F.first("date").alias("date"), F.first("due_date").alias("due_date"), F.first("move_name").alias("move_name"),
        F.first("label").alias("label"), F.sum("original").alias("original"), F.sum("residual").alias("residual"),
        F.grouping_id().alias("_g")).filter(F.col("_g") < 7)
    line, partner = F.col("_g") == 0, F.col("_g") == 1
    return r.select(F.when(line, "line").when(partner, "partner").otherwise("account").alias("level"),
                    F.when(line, F.col("id")).alias("id"), "account_id",
                    F.when(line | partner, F.col("partner_id")).alias("partner_id"),
                    *[F.when(line, F.col(c)).alias(c) for c in ["date", "due_date", "move_name", "label"]],
                    money("original").alias("original"), money("residual").alias("residual"))


def aged_custom_buckets(journal_lines, matches, accounts, as_of, limits: list[int]) -> DataFrame:
    """Aged receivables in user-chosen day limits: bucket i holds overdue
    days in ``(limits[i-1], limits[i]]``; not yet due, undated and items
    past the last limit fall in none. Invalid limits yield no rows. The
    bucket is a CASE over the limits inside each row, so no join is made."""
    valid = bool(limits) and all(x > 0 for x in limits) and all(a < b for a, b in zip(limits, limits[1:]))
    items = open_receivables(journal_lines, matches, accounts, as_of)
    if not valid:
        return items.filter(F.lit(False)).select("company_id", "account_id", "partner_id", F.lit(None).cast("int").alias("upper_limit"),
                                     F.col("residual").alias("amount"))
    days = F.datediff(as_date(as_of), F.col("due_date"))
    upper = F.when(days <= 0, F.lit(None))
    for lim in limits:
        upper = upper.when(days <= lim, F.lit(lim))
    items = items.withColumn("upper_limit", upper.cast("int")).filter(F.col("upper_limit").isNotNull())
    agg = items.groupBy("company_id", "account_id", "partner_id", "upper_limit").agg(money(F.sum("residual")).alias("amount"))
    return agg.filter(F.col("amount") != 0)


def aged_shares(aged: DataFrame) -> DataFrame:
    """Share of each ageing bucket in its account's total, as
    ``abs(round(100 * bucket / total, 2))``; all 0 when ``abs(total) <= 0.01``."""
    sums = aged.groupBy("company_id", "account_id").agg(
        F.sum("residual").alias("total"), *[F.sum(c).alias(c) for c in BUCKET_COLUMNS])
    tot = F.col("total")
    shares = [F.when(F.abs(tot) <= F.lit(0.01), F.lit(0)).otherwise(
        F.abs(F.round(F.lit(100) * F.col(c) / tot, 2))).cast(MONEY).alias(c) for c in BUCKET_COLUMNS]
    return sums.select("company_id", "account_id", money("total").alias("total"), *shares)


def aged_by_period(journal_lines, matches, accounts, as_of, period_length: int,
                   account_type: str = RECEIVABLE) -> DataFrame:
    """Not-due column and five periods of ``period_length`` days (the last
    open-ended) per company and partner; a missing due date falls back to
    the line date. Partners whose sums are all 0 are dropped."""
    lines = typed_lines(journal_lines, accounts, [account_type],
                        ["company_id", "partner_id", "due_date", "debit", "credit", "amount_currency"], as_of)
    lines = lines.filter(F.col("partner_id").isNotNull())
    res = with_residual(lines, matches, as_of)
    days = F.datediff(as_date(as_of), F.coalesce("due_date", "date"))
    period = F.when(days <= 0, F.lit("not_due")).otherwise(
        F.concat(F.lit("p"), F.least(F.lit(5), F.ceil(days / F.lit(period_length))).cast("string")))
    names = ["not_due", "p1", "p2", "p3", "p4", "p5"]
    agg = res.withColumn("_p", period).groupBy("company_id", "partner_id").agg(
        *bucket_sums(F.col("_p"), F.col("residual"), names))
    out = agg.select("company_id", "partner_id", *[money(c).alias(c) for c in names],
                     money(sum(F.col(c) for c in names)).alias("total"))
    return out.filter(" or ".join(f"{c} != 0" for c in names))


def aged_gross(journal_lines, matches, accounts, as_of, side: str = "receivable") -> DataFrame:
    """Ageing of not fully reconciled lines on their gross debit (receivable)
    or credit (payable), ignoring part payments."""
    acc_type, amount = (RECEIVABLE, "debit") if side == "receivable" else (PAYABLE, "credit")
    lines = typed_lines(journal_lines, accounts, [acc_type],
                        ["company_id", "partner_id", "due_date", "debit", "credit", "amount_currency"], as_of)
    lines = lines.filter(F.col(amount) > 0)
    res = with_residual(lines, matches, None).filter(F.col("residual") != 0)
    b = standard_bucket(F.datediff(as_date(as_of), F.col("due_date")))
    agg = res.withColumn("_b", b).groupBy("company_id", "partner_id").agg(
        *bucket_sums(F.col("_b"), F.col(amount)), F.sum(amount).alias("total"))
    return agg.select("company_id", "partner_id", *[money(c).alias(c) for c in [*BUCKET_COLUMNS, "total"]])


def partner_dues(journal_lines, matches, accounts, partners, as_of, min_due=None) -> DataFrame:
    """Amount due, overdue and the earliest open due date per partner; every
    partner appears. ``min_due`` keeps partners owing at least that much."""
    lines = typed_lines(journal_lines, accounts, [RECEIVABLE],
                        ["partner_id", "due_date", "debit", "credit", "amount_currency"], as_of)
    res = with_residual(lines.filter(F.col("partner_id").isNotNull()), matches, as_of)
    agg = res.groupBy("partner_id").agg(
        F.sum("residual").alias("amount_due"),
        F.sum(F.when(F.col("due_date") <= as_date(as_of), F.col("residual"))).alias("amount_overdue"),
        F.min(F.when(F.col("residual") != 0, F.col("due_date"))).alias("earliest_due"))
    out = partners.select(F.col("id").alias("partner_id")).join(agg, "partner_id", "left").select(
        "partner_id", money(F.coalesce("amount_due", F.lit(0))).alias("amount_due"),
        money(F.coalesce("amount_overdue", F.lit(0))).alias("amount_overdue"), "earliest_due")
    if min_due is not None:
        out = out.filter(F.col("amount_due") >= F.lit(min_due))
    return out


def _levels_table(spark, levels: list[tuple[int, int]]) -> DataFrame:
    return spark.createDataFrame(sorted(levels, key=lambda x: x[1]), "level_id bigint, delay int")


def dunning_levels(journal_lines, matches, accounts, as_of, levels: list[tuple[int, int]]) -> DataFrame:
    """Proposed follow-up level per open receivable debit line: lines start
    below the first level and move up one level, to the first one, once
    ``coalesce(due_date, date) <= as_of - delay``; otherwise null."""
    lines = typed_lines(journal_lines, accounts, [RECEIVABLE],
                        ["company_id", "partner_id", "due_date", "debit", "credit", "amount_currency"], as_of)
    res = with_residual(lines.filter(F.col("debit") > 0), matches, as_of).filter(F.col("residual") != 0)
    first = sorted(levels, key=lambda x: x[1])[0] if levels else None
    if first is None:
        lvl = F.lit(None).cast("bigint")
    else:
        lvl = F.when(F.coalesce("due_date", "date") <= F.date_sub(as_date(as_of), first[1]),
                     F.lit(first[0]).cast("bigint"))
    return res.select("id", "partner_id", "company_id", lvl.alias("level_id"), "date", "residual")


def dunning_summary(journal_lines, matches, accounts, as_of, levels: list[tuple[int, int]]) -> DataFrame:
    """Per partner and company: first and last open entry date, highest
    proposed level and the open balance of open receivable debit lines."""
    spark = journal_lines.sparkSession
    dl = dunning_levels(journal_lines, matches, accounts, as_of, levels).filter(F.col("partner_id").isNotNull())
    lv = F.broadcast(_levels_table(spark, levels))
    joined = dl.join(lv, "level_id", "left")
    agg = joined.groupBy("partner_id", "company_id").agg(
        F.min("date").alias("first_date"), F.max("date").alias("last_date"),
        F.max_by("level_id", F.when(F.col("level_id").isNotNull(), F.col("delay"))).alias("max_level_id"),
        money(F.sum("residual")).alias("balance"))
    return agg


def followup_status(journal_lines, matches, accounts, as_of, min_delay: int) -> DataFrame:
    """Follow-up status per partner: ``with_overdue_invoices`` while the
    reminder (earliest due + smallest delay) is ahead and something is
    overdue, ``in_need_of_action`` once it has arrived and money is owed,
    else ``no_action_needed``."""
    items = open_receivables(journal_lines, matches, accounts, as_of).filter(
        F.col("partner_id").isNotNull() & F.col("due_date").isNotNull())
    a = as_date(as_of)
    agg = items.groupBy("partner_id").agg(
        F.min("due_date").alias("earliest_due"), F.sum("residual").alias("owed"),
        F.bool_or(F.col("due_date") < a).alias("_overdue"))
    reminder = F.date_add(F.col("earliest_due"), min_delay)
    status = (F.when(F.col("_overdue") & (reminder > a), "with_overdue_invoices")
              .when((F.col("owed") > 0) & (reminder <= a), "in_need_of_action")
              .otherwise("no_action_needed"))
    return agg.select("partner_id", "earliest_due", reminder.alias("reminder"),
                      money("owed").alias("owed"), status.alias("status"))


def overdue_by_currency(journal_lines, matches, accounts, as_of) -> DataFrame:
    """Overdue and undated receivables per partner and line currency; totals
    are never mixed across currencies."""
    lines = typed_lines(journal_lines, accounts, [RECEIVABLE],
                        ["partner_id", "due_date", "currency", "debit", "credit", "amount_currency"], as_of)
    lines = lines.filter(F.col("partner_id").isNotNull() &
                         (F.col("due_date").isNull() | (F.col("due_date") <= as_date(as_of))))
    res = with_residual(lines, matches, as_of)
    agg = res.groupBy("partner_id", "currency").agg(money(F.sum("residual_currency")).alias("amount"))
    return agg.filter(F.col("amount") != 0)


def credit_exposure(journal_lines, matches, accounts, partners, as_of) -> DataFrame:
    """Credit status of partners with an active limit: due = receivable
    minus payable residuals, against warning and blocking thresholds (a
    threshold of 0 is off)."""
    lines = typed_lines(journal_lines, accounts, [RECEIVABLE, PAYABLE],
                        ["partner_id", "debit", "credit", "amount_currency"], as_of)
    res = with_residual(lines.filter(F.col("partner_id").isNotNull()), matches, as_of)
    due = res.groupBy("partner_id").agg(F.sum("residual").alias("due"))
    p = partners.filter(F.col("credit_limit_active")).select(
        F.col("id").alias("partner_id"), "credit_warning", "credit_blocking")
    j = p.join(due, "partner_id", "left").withColumn("due", money(F.coalesce("due", F.lit(0))))
    status = (F.when((F.col("credit_blocking") > 0) & (F.col("due") >= F.col("credit_blocking")), "blocked")
              .when((F.col("credit_warning") > 0) & (F.col("due") >= F.col("credit_warning")), "warning")
              .otherwise("ok"))
    return j.select("partner_id", "due", status.alias("status"))


def statement_moves(journal_lines, matches, side: str, date_from, date_to) -> DataFrame:
    """Customer or supplier statement rows: one per invoice or refund (its
    payment-term line) in the period; invoices in debit, refunds in credit,
    residual over all matches and paid = total - residual."""
    if side == "customer":
        types, states = ["out_invoice", "out_refund"], ["draft", "posted"]
        refund = "out_refund"
    else:
        types, states = ["in_invoice", "in_refund"], ["posted"]
        refund = "in_refund"
    cur = current_lines(journal_lines, ["move_id", "move_name", "move_type", "state", "display_type", "partner_id",
                                        "date", "due_date", "debit", "credit", "amount_currency"])
    pt = cur.filter(F.col("move_type").isin(*types) & F.col("state").isin(*states) &
                    (F.col("display_type") == "payment_term") &
                    F.col("date").between(as_date(date_from), as_date(date_to)))
    res = with_residual(pt, matches, None)
    total = F.abs(balance())
    is_refund = F.col("move_type") == refund
    return res.select("partner_id", "move_id", "move_name", "move_type", "date", "due_date",
                      money(F.when(~is_refund, total).otherwise(0)).alias("debit"),
                      money(F.when(is_refund, total).otherwise(0)).alias("credit"),
                      money(F.abs("residual")).alias("residual"),
                      money(total - F.abs("residual")).alias("paid"))


def followup_lines(journal_lines, matches, accounts, run_dates, levels, reached: DataFrame | None = None) -> DataFrame:
    """Every open receivable line in every follow-up run, with its reminder
    ``level`` after the run (0: none yet) and whether it ``moved``.

    A run raises an open line by one level when it has been due for that
    level's delay. ``levels``: (level_id, delay_days, ...) by rising delay.
    ``reached`` (id, level) has the levels from which the first run goes on.
    All runs are worked out inside the line's own row."""
    def by_run(sign, key):
        sums = [F.sum(F.when(F.col("max_date") <= as_date(d), sign * F.col("amount"))) for d in run_dates]
        return matches.groupBy(F.col(key).alias("id")).agg(F.array(*[F.coalesce(x, F.lit(0)) for x in sums]).alias(f"_{key}"))

    lines = typed_lines(journal_lines, accounts, [RECEIVABLE], ["company_id", "partner_id", "due_date", "debit", "credit"], run_dates[-1])
    lines = lines.filter((F.col("debit") > 0) & F.col("partner_id").isNotNull())
    for sign, key in ((-1, "debit_move_id"), (1, "credit_move_id")):
        lines = lines.join(by_run(F.lit(sign), key), "id", "left")
    lines = lines.withColumn("_reached", F.lit(0)) if reached is None else lines.join(
        reached.select("id", F.col("level").alias("_reached")), "id", "left")
    part = lambda key, i: F.coalesce(F.col(f"_{key}")[i], F.lit(0))
    runs = F.array(*[F.struct(as_date(d).alias("run_date"), money(balance() + part("debit_move_id", i) + part("credit_move_id", i)).alias("residual"))
                     for i, d in enumerate(run_dates)])
    delays = F.array(*[F.lit(x[1]) for x in levels])
    kind = "array<struct<run_date date, residual decimal(18,2), level int, moved boolean>>"

    def step(done, run):
        level = F.coalesce(F.try_element_at(done, F.lit(-1))["level"], F.col("_reached"), F.lit(0))
        due = F.coalesce("due_date", "date") <= F.date_sub(run["run_date"], F.get(delays, level))
        moved = F.coalesce((run["residual"] != 0) & (F.col("date") <= run["run_date"]) & due, F.lit(False))
        return F.concat(done, F.array(F.struct(run["run_date"], run["residual"], (level + moved.cast("int")).alias("level"),
                                               moved.alias("moved"))).cast(kind))

    return (lines.select("id", "company_id", "partner_id", "date", "due_date", F.inline(F.aggregate(runs, F.array().cast(kind), step)))
            .filter((F.col("residual") != 0) & (F.col("date") <= F.col("run_date"))))


def followup_runs(lines: DataFrame, partners: DataFrame, levels) -> DataFrame:
    """One row per run and customer with a line that moved: the highest level
    of the customer's open lines and what it asks for. ``lines`` come from
    ``followup_lines``; ``levels``: (level_id, delay_days, send_email,
    send_letter, manual_action)."""
    ladder = F.array(*[F.struct(F.lit(i).cast("bigint").alias("level_id"), F.lit(e).alias("send_email"), F.lit(l).alias("send_letter"),
                                F.lit(m).alias("manual_action")) for i, _, e, l, m in levels])
    runs = (lines.groupBy("run_date", "company_id", "partner_id")
            .agg(F.count_if("moved").alias("moved_lines"), F.max("level").alias("_level"), money(F.sum("residual")).alias("balance"))
            .filter("moved_lines > 0").withColumn("_a", F.get(ladder, F.col("_level") - 1)))
    no_address = F.coalesce(F.trim("email"), F.lit("")) == ""
    return (runs.join(partners.select(F.col("id").alias("partner_id"), "email"), "partner_id", "left")
            .select("run_date", "company_id", "partner_id", "moved_lines", "_a.*", (F.col("_a.send_email") & no_address).alias("email_missing"), "balance"))
