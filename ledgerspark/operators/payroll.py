"""Payroll: applicable rules, a whole pay run evaluated as columns,
category and register totals, payroll entries, payslip history, loans and
salary advances.

Salary rules are configuration: a small table of Spark SQL expressions.
Spark's driver reads that table once and turns each rule into columns; the
executors then evaluate all rules for all payslips in one projection
chain. Expressions can read ``wage``, the worked-day columns (``work100_days``,
``work100_hours``, ``<leave type>_days``), inputs (``input_<CODE>``), earlier
rules by code and category totals (``cat_<CODE>``); a name not computed
(yet) reads as 0.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.money import MONEY, money
from ..functions.reuse import cut
from ..functions.periods import as_date

RULE_COLUMNS = ["rule_id", "structure_id", "code", "name", "sequence", "category", "parent_rule_id", "condition_kind",
                "condition_expr", "range_min", "range_max", "amount_kind", "amount_fixed", "amount_base",
                "amount_percentage", "amount_expr", "quantity_expr", "rate", "register_id", "debit_account_id",
                "credit_account_id", "input_codes"]


def _closure(pairs: list[tuple]) -> list[tuple]:
    """``(node, ancestor)`` for each node and all its ancestors, from
    ``(node, parent)`` configuration rows; a cycle is an error."""
    parent = dict(pairs)
    out = []
    for node in parent:
        seen, cur = set(), node
        while cur is not None:
            if cur in seen:
                raise ValueError(f"cycle in configuration at {cur}")
            seen.add(cur)
            out.append((node, cur))
            cur = parent.get(cur)
    return out


def applicable_rules(assignments: DataFrame, structures: DataFrame, rules: DataFrame) -> DataFrame:
    """Rules of each employee's structure and its ancestors, with the
    children of those rules, in sequence order, with their input codes.
    ``assignments`` maps ``employee_id`` to ``structure_id``. Structures and
    rules are small configuration tables, resolved once on Spark's driver; the
    result is joined to the (large) assignments."""
    spark = assignments.sparkSession
    st = [(r["structure_id"], r["parent_id"]) for r in structures.select("structure_id", "parent_id").collect()]
    conf = [r.asDict() for r in rules.select(*RULE_COLUMNS).collect()]
    children = {}
    for r in conf:
        if r["parent_rule_id"] is not None:
            children.setdefault(r["parent_rule_id"], []).append(r["rule_id"])
    by_structure = {}
    for r in conf:
        by_structure.setdefault(r["structure_id"], []).append(r["rule_id"])
    rows = []
    for structure, ancestor in _closure(st):
        todo = list(by_structure.get(ancestor, []))
        while todo:
            rid = todo.pop()
            rows.append((structure, rid))
            todo.extend(children.get(rid, []))
    own = spark.createDataFrame(sorted(set(rows)), "structure_id bigint, rule_id bigint").join(
        rules.drop("structure_id"), "rule_id")
    return assignments.join(F.broadcast(own), "structure_id").select(
        "employee_id", "structure_id", "rule_id", "code", "sequence", "category", "parent_rule_id",
        F.coalesce("input_codes", F.array().cast("array<string>")).alias("input_codes"))


def _names(rules: list[dict]) -> tuple[set, set]:
    return {r["code"] for r in rules}, {r["category"] for r in rules if r["category"]}


# Worked-day codes turned into ``<code>_days`` and ``<code>_hours`` columns.
WORKED_CODES = ["WORK100", "annual", "sick", "unpaid", "compensatory"]


def compute_payslips(slips: DataFrame, applicable: DataFrame, rules: DataFrame, worked: DataFrame,
                     inputs: DataFrame | None = None, worked_codes: list[str] = WORKED_CODES,
                     checkpoint_every: int = 40) -> DataFrame:
    """Evaluate salary rules for a whole pay run.

    ``slips``: slip_id, employee_id, contract_id, structure_id, wage,
    date_from, date_to, credit_note. ``applicable``: employee_id, rule_id
    (from :func:`applicable_rules`). ``worked``: slip_id (or employee_id, for
    a run with one slip each), code, days, hours. ``inputs``: slip_id, code,
    amount. A run may span any number of periods.

    Rules run in sequence order. A rule applies to a slip when it is
    applicable to the employee, its parent rule (if any) applied, and its
    condition holds (always, ``range_min <= condition_expr <= range_max``, or
    a boolean expression). Amount is fixed, a percentage of ``amount_base``,
    or an expression; total = amount x quantity x rate / 100. A repeated
    code replaces the earlier value. Returns one row per slip and applied
    rule."""
    conf = sorted((r.asDict() for r in rules.select(*RULE_COLUMNS).collect()), key=lambda r: (r["sequence"], r["rule_id"]))
    codes, cats = _names(conf)
    input_codes = sorted({c for r in conf for c in (r["input_codes"] or [])})
    z = lambda c: F.coalesce(c, F.lit(0))
    known = F.col("code").isin(*worked_codes)
    worked = worked.withColumn("code", F.when(known, F.col("code")).otherwise(
        F.raise_error(F.concat(F.lit("no salary rule knows the leave type "), F.coalesce("code", F.lit("null"))))))
    key = "slip_id" if "slip_id" in worked.columns else "employee_id"
    wd = worked.groupBy(key).agg(
        *[z(F.sum(F.when(F.col("code") == c, F.col("days")))).alias(f"{c.lower()}_days") for c in worked_codes],
        *[z(F.sum(F.when(F.col("code") == c, F.col("hours")))).alias(f"{c.lower()}_hours") for c in worked_codes])
    df = slips.join(wd, key, "left")
    if inputs is not None and input_codes:
        inp = inputs.groupBy("slip_id").agg(*[z(F.sum(F.when(F.col("code") == c, F.col("amount")))).alias(f"input_{c}")
                                             for c in input_codes])
        df = df.join(inp, "slip_id", "left")
    app = applicable.groupBy("employee_id").agg(F.collect_set("rule_id").alias("_rules"))
    df = df.join(app, "employee_id", "left")
    fill = [f"{c.lower()}_{k}" for c in worked_codes for k in ("days", "hours")] + [f"input_{c}" for c in input_codes]
    df = df.select(*[c for c in df.columns if c not in fill],
                   *[z(F.col(c)).alias(c) if c in df.columns else F.lit(0).alias(c) for c in fill],
                   *[F.lit(0).cast("decimal(38,6)").alias(c) for c in sorted(codes)],
                   *[F.lit(0).cast("decimal(38,6)").alias(f"cat_{c}") for c in sorted(cats)])
    by_id = {r["rule_id"]: r for r in conf}
    for i, r in enumerate(conf):
        rid = r["rule_id"]
        cond = F.array_contains(F.coalesce("_rules", F.array()), F.lit(rid))
        if r["parent_rule_id"] is not None and r["parent_rule_id"] in by_id:
            cond = cond & F.col(f"_ok_{r['parent_rule_id']}")
        if r["condition_kind"] == "range":
            v = F.expr(r["condition_expr"])
            cond = cond & (v >= F.lit(r["range_min"])) & (v <= F.lit(r["range_max"]))
        elif r["condition_kind"] == "expr":
            cond = cond & F.coalesce(F.expr(r["condition_expr"]), F.lit(False))
        if r["amount_kind"] == "fixed":
            amount = F.lit(r["amount_fixed"])
        elif r["amount_kind"] == "percentage":
            amount = F.expr(r["amount_base"]) * F.lit(r["amount_percentage"]) / F.lit(100)
        else:
            amount = F.expr(r["amount_expr"])
        qty = F.expr(r["quantity_expr"] or "1")
        rate = F.lit(r["rate"] if r["rate"] is not None else 100)
        total = (amount * qty * rate / F.lit(100)).cast("decimal(38,6)")
        code, cat = r["code"], r["category"]
        new = {f"_ok_{rid}": F.coalesce(cond, F.lit(False)), f"_amt_{rid}": F.when(cond, amount.cast("decimal(38,6)")),
               f"_qty_{rid}": F.when(cond, qty.cast("decimal(38,6)")), f"_tot_{rid}": F.when(cond, total),
               code: F.when(cond, total).otherwise(F.col(code))}
        if cat:
            new[f"cat_{cat}"] = F.col(f"cat_{cat}") + F.when(cond, total - F.col(code)).otherwise(0)
        df = df.withColumns(new)
        if checkpoint_every and (i + 1) % checkpoint_every == 0:
            df = cut(df)
    lines = F.array(*[F.struct(F.lit(r["rule_id"]).cast("bigint").alias("rule_id"), F.lit(r["code"]).alias("code"),
                               F.lit(r["category"]).alias("category"), F.lit(r["sequence"]).cast("int").alias("sequence"),
                               F.col(f"_ok_{r['rule_id']}").alias("ok"), F.col(f"_amt_{r['rule_id']}").alias("amount"),
                               F.col(f"_qty_{r['rule_id']}").alias("quantity"),
                               F.lit(r["rate"] if r["rate"] is not None else 100).cast("decimal(18,4)").alias("rate"),
                               F.col(f"_tot_{r['rule_id']}").alias("total")) for r in conf])
    out = df.select("slip_id", "employee_id", "date_from", "date_to", "credit_note", F.inline(lines)).filter("ok")
    return out.select("slip_id", "employee_id", "date_from", "date_to", "credit_note", "rule_id", "code", "category",
                      "sequence", money("amount").alias("amount"), F.col("quantity").cast("decimal(18,4)").alias("quantity"),
                      "rate", money("total").alias("total"))


def category_closure(categories: list[tuple]) -> list[tuple]:
    """``(category, ancestor)`` pairs (each category is its own ancestor)
    from ``(code, parent_code)`` configuration rows; cycles are errors."""
    return _closure(categories)


def payslip_categories(lines: DataFrame, categories: list[tuple]) -> DataFrame:
    """Payslip totals per category, each carried to all its ancestors."""
    spark = lines.sparkSession
    clo = spark.createDataFrame(category_closure(categories), "category string, ancestor string")
    j = lines.join(F.broadcast(clo), "category")
    return j.groupBy("slip_id", "employee_id", F.col("ancestor").alias("category")).agg(money(F.sum("total")).alias("total"))


def contribution_register(lines: DataFrame, rules: DataFrame, date_from, date_to) -> DataFrame:
    """Lines of done payslips in the period per contribution register, with
    per-slip and per-register totals (``level`` line, slip, register)."""
    reg = F.broadcast(rules.filter(F.col("register_id").isNotNull()).select("rule_id", "register_id"))
    l = lines.filter((F.col("date_from") >= as_date(date_from)) & (F.col("date_to") <= as_date(date_to))).join(reg, "rule_id")
    detail = l.select(F.lit("line").alias("level"), "register_id", "slip_id", "employee_id", "code", "total")
    tot = l.rollup("register_id", "slip_id").agg(F.sum("total").alias("total"), F.grouping_id().alias("_g")).filter("_g < 3")
    tot = tot.select(F.when(F.col("_g") == 0, "slip").otherwise("register").alias("level"), "register_id",
                     F.when(F.col("_g") == 0, F.col("slip_id")).alias("slip_id"), F.lit(None).cast("bigint").alias("employee_id"),
                     F.lit(None).cast("string").alias("code"), money("total").alias("total"))
    return detail.unionByName(tot)


def payroll_entries(lines: DataFrame, rules: DataFrame, adjustment_account_id: int) -> DataFrame:
    """Journal lines per payslip: each rule total (rounded) debits its debit
    account and credits its credit account; a negative total swaps sides,
    a credit note flips the sign, and one adjustment line balances the slip."""
    acc = F.broadcast(rules.select("rule_id", "debit_account_id", "credit_account_id"))
    l = lines.join(acc, "rule_id").withColumn(
        "_amt", money(F.when(F.col("credit_note"), -F.col("total")).otherwise(F.col("total"))))
    l = l.filter(F.col("_amt") != 0)
    pos = F.col("_amt") > 0
    sides = F.array(
        F.when(F.col("debit_account_id").isNotNull(), F.struct(
            F.col("debit_account_id").alias("account_id"), F.when(pos, F.col("_amt")).otherwise(0).alias("debit"),
            F.when(~pos, -F.col("_amt")).otherwise(0).alias("credit"))),
        F.when(F.col("credit_account_id").isNotNull(), F.struct(
            F.col("credit_account_id").alias("account_id"), F.when(~pos, -F.col("_amt")).otherwise(0).alias("debit"),
            F.when(pos, F.col("_amt")).otherwise(0).alias("credit"))))
    rows = l.select("slip_id", "code", F.explode(F.filter(sides, lambda s: s.isNotNull())).alias("s")).select(
        "slip_id", "code", "s.account_id", money("s.debit").alias("debit"), money("s.credit").alias("credit"))
    diff = rows.groupBy("slip_id").agg((F.sum("debit") - F.sum("credit")).alias("_d")).filter(F.col("_d") != 0)
    adj = diff.select("slip_id", F.lit("ADJUSTMENT").alias("code"), F.lit(adjustment_account_id).cast("bigint").alias("account_id"),
                      money(F.when(F.col("_d") < 0, -F.col("_d")).otherwise(0)).alias("debit"),
                      money(F.when(F.col("_d") > 0, F.col("_d")).otherwise(0)).alias("credit"))
    out = rows.unionByName(adj)
    return out.select(F.concat(F.lit("SLIP/"), F.col("slip_id").cast("string")).alias("entry_key"), "slip_id", "code",
                      "account_id", "debit", "credit")


def payslip_history(slips: DataFrame, lines: DataFrame, worked: DataFrame, inputs: DataFrame, date_from, date_to) -> DataFrame:
    """What the payslips inside a period add up to for each employee: rule
    totals, inputs, days and hours (``measure``: total, input, days, hours) by
    code, with the number of slips that have them. Credit notes count
    negative. All arguments but the dates are those of ``compute_payslips``
    and its result, for finished payslips."""
    amount = lambda measure, c: F.struct(F.lit(measure).alias("measure"), F.col(c).cast("decimal(18,4)").alias("amount"))
    each = (lines.select("slip_id", "code", F.inline(F.array(amount("total", "total"))))
            .unionByName(inputs.select("slip_id", "code", F.inline(F.array(amount("input", "amount")))))
            .unionByName(worked.select("slip_id", "code", F.inline(F.array(amount("days", "days"), amount("hours", "hours"))))))
    within = slips.filter((F.col("date_from") >= as_date(date_from)) & (F.col("date_to") <= as_date(date_to))).select(
        "slip_id", "employee_id", F.when(F.col("credit_note"), -1).otherwise(1).alias("sign"))
    per_slip = each.groupBy("slip_id", "measure", "code").agg(F.sum("amount").alias("amount"))
    return per_slip.join(within, "slip_id").groupBy("employee_id", "measure", "code").agg(
        F.sum(F.col("amount") * F.col("sign")).cast("decimal(18,4)").alias("amount"), F.count(F.lit(1)).alias("slips"))


# --- loans and advances ---------------------------------------------------------------

def loan_schedule(loans: DataFrame, as_of) -> DataFrame:
    """Equal monthly instalments without interest, the last taking the
    remainder; each date is one month after the previous one, so a month
    end drifts (31 January, 28 February, 28 March). Instalments due by
    ``as_of`` count as paid. ``new_while_outstanding`` flags a loan taken
    while an earlier loan of the employee still had a balance."""
    inst = F.round(F.col("amount") / F.col("installments"), 2)
    fold = F.aggregate(F.sequence(F.lit(2), F.greatest(F.col("installments"), F.lit(2))), F.array(F.col("start_date")),
                       lambda acc, i: F.when(i <= F.col("installments"),
                                             F.array_append(acc, F.add_months(F.element_at(acc, -1), 1))).otherwise(acc))
    s = loans.withColumn("_inst", inst).select("*", F.posexplode(fold).alias("pos", "date"))
    k = F.col("pos") + 1
    amount = F.when(k == F.col("installments"), F.col("amount") - F.col("_inst") * (F.col("installments") - 1)).otherwise(F.col("_inst"))
    s = s.withColumn("seq", k.cast("int")).withColumn("installment", money(amount))
    s = s.withColumn("paid", F.col("date") <= as_date(as_of))
    return s.select("loan_id", "employee_id", "seq", "date", "installment", "paid")


def loan_status(loans: DataFrame, schedule: DataFrame) -> DataFrame:
    """Per loan: paid amount, balance and whether it was taken while an
    earlier loan of the same employee was outstanding."""
    paid = schedule.groupBy("loan_id").agg(F.sum(F.when(F.col("paid"), F.col("installment"))).alias("paid"),
                                           F.max("date").alias("last_date"))
    l = loans.join(paid, "loan_id", "left").withColumn("paid", money(F.coalesce("paid", F.lit(0))))
    w = Window.partitionBy("employee_id").orderBy("start_date", "loan_id").rowsBetween(Window.unboundedPreceding, -1)
    l = l.withColumn("_prev_last", F.max("last_date").over(w))
    return l.select("loan_id", "employee_id", "amount", "installments", "start_date", "paid",
                    money(F.col("amount") - F.col("paid")).alias("balance"),
                    F.coalesce(F.col("_prev_last") >= F.col("start_date"), F.lit(False)).alias("new_while_outstanding"))


def company_accounts(entries: DataFrame, companies: DataFrame, accounts: DataFrame, roles: dict[int, tuple[str, int]]) -> DataFrame:
    """``entries`` whose ``account_id`` names a role, booked to the accounts
    of each company. ``companies`` tells the company of each entry
    (``entry_key, company_id``); ``roles`` give an account type and the place of
    the account among that type's accounts, in order of their codes."""
    spark = entries.sparkSession
    wanted = spark.createDataFrame([(r, t, n) for r, (t, n) in roles.items()], "role bigint, account_type string, place int")
    place = F.row_number().over(Window.partitionBy("company_id", "account_type").orderBy("code", "id"))  # a chart of accounts is small
    acc = accounts.select("id", "company_id", "account_type", place.alias("place")).join(F.broadcast(wanted), ["account_type", "place"])
    acc = acc.select("company_id", F.col("role").alias("account_id"), F.col("id").alias("_account"))
    booked = entries.join(companies, "entry_key").join(F.broadcast(acc), ["company_id", "account_id"], "left")
    account = F.coalesce("_account", F.raise_error(F.lit("a company lacks an account for payroll")).cast("bigint"))
    return booked.withColumn("account_id", account).select(*entries.columns, "company_id")


def loan_entries(loans: DataFrame, loan_account_id: int, bank_account_id: int) -> DataFrame:
    """A balanced entry per approved loan: debit the employee loan account,
    credit the bank."""
    a = loans.filter(F.col("state") == "approved")
    rows = F.array(F.struct(F.lit("debit").alias("side"), F.lit(loan_account_id).cast("bigint").alias("account_id"),
                            F.col("amount").alias("debit"), F.lit(0).cast(MONEY).alias("credit")),
                   F.struct(F.lit("credit").alias("side"), F.lit(bank_account_id).cast("bigint").alias("account_id"),
                            F.lit(0).cast(MONEY).alias("debit"), F.col("amount").alias("credit")))
    return a.select(F.concat(F.lit("LOAN/"), F.col("loan_id").cast("string")).alias("entry_key"), "loan_id", "employee_id",
                    F.col("start_date").alias("date"), F.inline(rows))


def payroll_deductions(slips: DataFrame, schedule: DataFrame, advances: DataFrame) -> DataFrame:
    """Payslip inputs: unpaid loan instalments falling in the slip's period
    become ``LO`` (summed, per loan), approved advances of the slip's year
    and month become ``SAR``."""
    s = slips.select("slip_id", "employee_id", "date_from", "date_to")
    lo = schedule.filter(~F.col("paid")).join(s, "employee_id").filter(F.col("date").between(F.col("date_from"), F.col("date_to")))
    lo = lo.groupBy("slip_id").agg(F.sum("installment").alias("amount")).select("slip_id", F.lit("LO").alias("code"), "amount")
    adv = advances.filter(F.col("state") == "approved").join(s, "employee_id").filter(
        (F.year("date") == F.year("date_from")) & (F.month("date") == F.month("date_from")))
    sar = adv.groupBy("slip_id").agg(F.sum("amount").alias("amount")).select("slip_id", F.lit("SAR").alias("code"), "amount")
    return lo.unionByName(sar).select("slip_id", "code", money("amount").alias("amount"))


def advance_checks(advances: DataFrame, employees: DataFrame, slips: DataFrame, min_days_after_slip: int = 0) -> DataFrame:
    """Every reason to reject a salary advance request: no address (work
    e-mail) or no open contract, a second request in the same month, a
    zero amount, an amount over the wage (unless allowed), a month already
    paid, or too soon after the last payslip."""
    e = employees.select(F.col("id").alias("employee_id"), "work_email", "contract_id", "contract_state", "wage")
    w = Window.partitionBy("employee_id", F.year("date"), F.month("date")).orderBy("date", "advance_id")
    a = advances.withColumn("_n", F.row_number().over(w)).join(e, "employee_id", "left")
    paid = slips.groupBy("employee_id", F.year("date_from").alias("_y"), F.month("date_from").alias("_m")).agg(
        F.max("date_to").alias("_slip_end"))  # a month may have two slips
    a = a.join(paid, (a["employee_id"] == paid["employee_id"]) & (F.year(a["date"]) == paid["_y"]) &
               (F.month(a["date"]) == paid["_m"]), "left").drop(paid["employee_id"])
    last = slips.groupBy("employee_id").agg(F.max("date_to").alias("_last_slip"))
    a = a.join(last, "employee_id", "left")
    reasons = F.array(
        F.when(F.col("work_email").isNull(), F.lit("no_address")),
        F.when(F.col("contract_id").isNull() | (F.col("contract_state") != "open"), F.lit("no_contract")),
        F.when(F.col("_n") > 1, F.lit("second_advance_in_month")),
        F.when(F.col("amount") <= 0, F.lit("zero_amount")),
        F.when((F.col("amount") > F.col("wage")) & ~F.coalesce("exceed_allowed", F.lit(False)), F.lit("over_wage")),
        F.when(F.col("_slip_end").isNotNull(), F.lit("month_already_paid")),
        F.when(F.col("_last_slip").isNotNull() & (F.datediff("date", "_last_slip") < min_days_after_slip), F.lit("too_soon")))
    r = F.filter(reasons, lambda x: x.isNotNull())
    return a.select("advance_id", "employee_id", "date", "amount", r.alias("reasons"), (F.size(r) == 0).alias("valid"))
