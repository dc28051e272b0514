"""Fixed assets: assets from vendor bills, linear and degressive
depreciation schedules, revisions, depreciation entries and analysis.

Schedules are generated inside each asset row: ``sequence`` gives the
instalment numbers, and degressive amounts come from an ``aggregate`` fold
that rounds each step before the next (so the rounding of one instalment
feeds the following one exactly). No shuffle is needed to build a schedule.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.money import MONEY, money
from ..functions.periods import as_date
from ..sources.tables import current_lines

# Accounts of depreciation entries, by code: expense and accumulated depreciation.
DEPRECIATION_EXPENSE_CODE = "681000"
ACCUMULATED_DEPRECIATION_CODE = "159000"


def assets_from_bills(journal_lines, products) -> DataFrame:
    """One asset per posted vendor-bill product line whose product carries
    asset settings; value = debit - credit, lines with value <= 0 skipped."""
    cur = current_lines(journal_lines, ["move_type", "state", "display_type", "company_id", "product_id", "date",
                                        "debit", "credit"])
    bills = cur.filter((F.col("move_type") == "in_invoice") & (F.col("state") == "posted") &
                       (F.col("display_type") == "product"))
    p = F.broadcast(products.filter(F.col("asset_method").isNotNull()).select(
        F.col("id").alias("product_id"), F.col("asset_method").alias("method"),
        F.col("asset_method_number").alias("number"), F.col("asset_method_period").alias("period"),
        F.coalesce("asset_prorata", F.lit(False)).alias("prorata"), F.col("asset_factor").alias("factor")))
    a = bills.join(p, "product_id").withColumn("value", money(F.col("debit") - F.col("credit")))
    return a.filter(F.col("value") > 0).select(F.col("id").alias("asset_id"), "company_id", "product_id",
                                               F.col("date").alias("acquired"), "value", "method", "number", "period",
                                               "prorata", "factor")


def _instalment_date(seq: F.Column) -> F.Column:
    """Month end ``(seq - 1) * period`` months after the acquisition month."""
    return F.last_day(F.add_months(F.trunc("acquired", "month"), (seq - 1) * F.col("period")))


def depreciate_linear(assets: DataFrame) -> DataFrame:
    """Equal rounded instalments, the last taking the remainder. With pro
    rata there is one more instalment and the first is scaled by the days
    from acquisition to the first date over the days of its period."""
    a = assets.filter(F.col("method") == "linear").withColumn("base", F.col("value"))
    inst = F.round(F.col("base") / F.col("number"), 2)
    first_date = F.last_day("acquired")
    period_start = F.add_months(F.trunc("acquired", "month"), -(F.col("period") - 1))
    days_held = F.datediff(first_date, F.col("acquired")) + 1
    days_period = F.datediff(first_date, period_start) + 1
    a = a.withColumn("_inst", inst).withColumn(
        "_first", F.when(F.col("prorata"), F.round(F.col("_inst") * days_held / days_period, 2))
        .otherwise(F.col("_inst"))).withColumn(
        "_n", F.col("number") + F.when(F.col("prorata"), 1).otherwise(0))
    s = a.select("*", F.explode(F.sequence(F.lit(1), F.col("_n"))).alias("seq"))
    k = F.col("seq")
    cum_before = F.when(k == 1, F.lit(0)).otherwise(F.col("_first") + (k - 2) * F.col("_inst"))
    amount = (F.when(k == F.col("_n"), F.col("base") - cum_before).when(k == 1, F.col("_first"))
              .otherwise(F.col("_inst")))
    s = s.withColumn("amount", money(amount)).withColumn("remaining", money(F.col("base") - cum_before - F.col("amount")))
    s = s.filter(F.col("amount") != 0)
    return s.select("asset_id", k.cast("int").alias("seq"), _instalment_date(k).alias("date"), "amount", "remaining")


def depreciate_degressive(assets: DataFrame) -> DataFrame:
    """Each instalment is ``round(residual * factor, 2)`` of the residual
    left by the previous rounded step; the last clears the rest."""
    a = assets.filter(F.col("method") == "degressive")
    step = "struct<amount: decimal(18,2), remaining: decimal(18,2)>"
    init = F.struct(F.col("value").cast(MONEY).alias("r"), F.array().cast(f"array<{step}>").alias("steps"))

    def add_step(acc, i):
        amt = F.round(acc["r"] * F.col("factor"), 2).cast(MONEY)
        rest = (acc["r"] - amt).cast(MONEY)
        nxt = F.struct(rest.alias("r"), F.array_append(acc["steps"], F.struct(amt.alias("amount"), rest.alias("remaining"))).alias("steps"))
        return F.when(i <= F.col("number") - 1, nxt).otherwise(acc)

    fold = F.aggregate(F.sequence(F.lit(1), F.greatest(F.col("number") - 1, F.lit(1))), init, add_step)
    last = F.struct(F.col("_f.r").alias("amount"), F.lit(0).cast(MONEY).alias("remaining"))
    a = a.withColumn("_f", fold)
    s = a.select("asset_id", "acquired", "period", F.posexplode(F.array_append(F.col("_f.steps"), last)).alias("pos", "st"))
    k = F.col("pos") + 1
    return s.select("asset_id", k.cast("int").alias("seq"), _instalment_date(k).alias("date"),
                    F.col("st.amount").alias("amount"), F.col("st.remaining").alias("remaining"))


def depreciation_schedule(assets: DataFrame) -> DataFrame:
    """Both methods together."""
    return depreciate_linear(assets).unionByName(depreciate_degressive(assets))


def depreciation_entries(schedule: DataFrame, assets: DataFrame, accounts: DataFrame, as_of) -> DataFrame:
    """Two balanced rows per schedule line due by ``as_of``: debit the
    company's depreciation expense account, credit accumulated
    depreciation. ``entry_key = asset_id/seq`` is stable across runs."""
    due = schedule.filter(F.col("date") <= as_date(as_of)).join(assets.select("asset_id", "company_id"), "asset_id")
    acc = accounts.filter(F.col("code").isin(DEPRECIATION_EXPENSE_CODE, ACCUMULATED_DEPRECIATION_CODE)).groupBy(
        "company_id").agg(F.min(F.when(F.col("code") == DEPRECIATION_EXPENSE_CODE, F.col("id"))).alias("exp_acc"),
                          F.min(F.when(F.col("code") == ACCUMULATED_DEPRECIATION_CODE, F.col("id"))).alias("acc_acc"))
    j = due.join(F.broadcast(acc), "company_id", "left")
    rows = F.array(
        F.struct(F.lit("debit").alias("side"), F.col("exp_acc").alias("account_id"), F.col("amount").alias("debit"),
                 F.lit(0).cast(MONEY).alias("credit")),
        F.struct(F.lit("credit").alias("side"), F.col("acc_acc").alias("account_id"), F.lit(0).cast(MONEY).alias("debit"),
                 F.col("amount").alias("credit")))
    out = j.select(F.concat_ws("/", F.col("asset_id").cast("string"), F.col("seq").cast("string")).alias("entry_key"),
                   "asset_id", "date", F.inline(rows))
    return out.select("entry_key", "side", "asset_id", "date", "account_id", "debit", "credit")


def asset_analysis(schedule: DataFrame, assets: DataFrame, as_of) -> DataFrame:
    """Per asset: gross value, posted and unposted amounts and counts
    (lines dated by ``as_of`` count as posted) and the residual."""
    posted = F.col("date") <= as_date(as_of)
    agg = schedule.groupBy("asset_id").agg(
        F.coalesce(F.sum(F.when(posted, F.col("amount"))), F.lit(0)).alias("posted_amount"),
        F.coalesce(F.sum(F.when(~posted, F.col("amount"))), F.lit(0)).alias("unposted_amount"),
        F.count(F.when(posted, 1)).cast("int").alias("posted_count"),
        F.count(F.when(~posted, 1)).cast("int").alias("unposted_count"))
    j = assets.select("asset_id", F.col("value").alias("gross")).join(agg, "asset_id")
    return j.select("asset_id", "gross", money("posted_amount").alias("posted_amount"),
                    money("unposted_amount").alias("unposted_amount"), "posted_count", "unposted_count",
                    money(F.col("gross") - F.col("posted_amount")).alias("residual"))


def _instalments(rest: F.Column, count: F.Column) -> F.Column:
    """``rest`` in ``count`` further instalments by the asset's own method:
    equal parts, or ``factor`` of what is left each time; each is rounded, and
    the last clears the rest."""
    kind = "array<struct<amount: decimal(18,2), remaining: decimal(18,2)>>"

    def step(done, i):
        left = F.coalesce(F.try_element_at(done, F.lit(-1))["remaining"], rest)
        part = F.when(F.col("method") == "degressive", left * F.col("factor")).otherwise(rest / count)
        amount = F.when(i == count, left).otherwise(money(part))
        return F.concat(done, F.array(F.struct(money(amount).alias("amount"), money(left - amount).alias("remaining"))).cast(kind))

    return F.aggregate(F.sequence(F.lit(1), F.greatest(count, F.lit(1))), F.array().cast(kind), step)


def _dates_until(first: F.Column, period: F.Column, end: F.Column) -> F.Column:
    """How many month ends, ``period`` months apart from ``first`` on, fall by ``end``."""
    most = F.greatest(F.ceil(F.months_between(end, first) / period), F.lit(0)).cast("int") + 1
    return F.size(F.filter(F.sequence(F.lit(0), most), lambda i: F.last_day(F.add_months(first, i * period)) <= end))


def planned_changes(schedule: DataFrame, assets: DataFrame, changes: DataFrame) -> DataFrame:
    """What a change (asset_id, change_date, and either ``method_number``, the
    instalments in all, or ``method_end``) leaves of each asset that it meets
    half-way: ``last_seq``, ``rest``, ``next_date``, and ``count`` further
    instalments. With a count under 1 the old plan stays."""
    s = schedule.join(changes.select("asset_id", "change_date"), "asset_id")
    met = s.groupBy("asset_id").agg(
        F.max(F.when(F.col("date") <= F.col("change_date"), F.struct("seq", "remaining"))).alias("_kept"),
        F.min(F.when(F.col("date") > F.col("change_date"), F.col("date"))).alias("next_date")).filter("_kept IS NOT NULL AND next_date IS NOT NULL")
    p = met.join(assets.select("asset_id", "method", "period", "prorata", "factor"), "asset_id").join(changes, "asset_id")
    extra = ((F.col("method") == "linear") & F.col("prorata")).cast("int")
    month = F.trunc("next_date", "month")
    count = F.coalesce(F.col("method_number") + extra - F.col("_kept.seq"), _dates_until(month, F.col("period"), F.col("method_end")))
    return p.select("asset_id", "method", "period", "factor", F.col("_kept.seq").alias("last_seq"), F.col("_kept.remaining").alias("rest"),
                    "next_date", count.cast("int").alias("count"))


def replan(schedule: DataFrame, planned: DataFrame) -> DataFrame:
    """The schedule after the changes of ``planned_changes``: instalments up to
    the change stay, the next keeps its date, the others follow at month ends."""
    p = planned.filter("count > 0")
    kept = schedule.join(p.select("asset_id", "last_seq"), "asset_id", "left").filter("last_seq IS NULL OR seq <= last_seq").drop("last_seq")
    new = p.select("*", F.posexplode(_instalments(F.col("rest"), F.col("count"))).alias("i", "part"))
    return kept.unionByName(new.select(
        "asset_id", (F.col("last_seq") + F.col("i") + 1).cast("int").alias("seq"),
        F.last_day(F.add_months(F.trunc("next_date", "month"), F.col("i") * F.col("period"))).alias("date"), "part.amount", "part.remaining"))


def asset_note(assets: DataFrame, schedule: DataFrame, products: DataFrame, years) -> DataFrame:
    """Cost and depreciation of fixed assets per company, product category and
    calendar year: before it, in it and until its end."""
    category = F.broadcast(products.select(F.col("id").alias("product_id"), "categ_id"))
    placed = assets.join(category, "product_id").select("asset_id", "company_id", "categ_id", F.year("acquired").alias("y"), "value")
    zero = F.lit(0).cast(MONEY)
    cost = placed.groupBy("company_id", "categ_id", "y").agg(F.sum("value").alias("cost")).withColumn("charge", zero)
    charge = (schedule.join(placed.select("asset_id", "company_id", "categ_id"), "asset_id")
              .groupBy("company_id", "categ_id", F.year("date").alias("y")).agg(F.sum("amount").alias("charge")).withColumn("cost", zero))
    both = cost.unionByName(charge).select("*", F.explode(F.array(*[F.lit(y) for y in years])).alias("year"))
    total = lambda when, c: money(F.sum(F.when(when, F.col(c)).otherwise(0)))
    before, within, by_end = F.col("y") < F.col("year"), F.col("y") == F.col("year"), F.col("y") <= F.col("year")
    out = both.groupBy("company_id", "categ_id", "year").agg(
        total(before, "cost").alias("cost_opening"), total(within, "cost").alias("additions"), total(by_end, "cost").alias("cost_closing"),
        total(before, "charge").alias("depreciation_opening"), total(within, "charge").alias("charge"), total(by_end, "charge").alias("depreciation_closing"))
    return out.filter("cost_closing > 0").withColumn("net", money(F.col("cost_closing") - F.col("depreciation_closing")))


def revise_assets(schedule: DataFrame, assets: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply asset changes ``(asset_id, kind, change_date, new_number,
    new_period)``. Lines dated by the change date are kept (they have been
    posted). ``kind='modify'``: the residual is re-planned by the asset's own
    method over ``new_number`` further instalments every ``new_period``
    months after the change month, the last taking the remainder. ``kind='dispose'``:
    one line for the whole residual at the change date. Assets without a
    change keep their schedule."""
    c = changes.select("asset_id", "kind", "change_date", "new_number", "new_period")
    s = schedule.join(c, "asset_id", "left")
    kept = s.filter(F.col("kind").isNull() | (F.col("date") <= F.col("change_date"))).select(
        "asset_id", "seq", "date", "amount", "remaining", F.lit("kept").alias("origin"))
    posted = (s.filter(F.col("kind").isNotNull() & (F.col("date") <= F.col("change_date")))
              .groupBy("asset_id").agg(F.sum("amount").alias("posted"), F.max("seq").alias("last_seq")))
    base = (c.join(assets.select("asset_id", "value", "method", "factor"), "asset_id").join(posted, "asset_id", "left")
            .withColumn("residual", F.col("value") - F.coalesce("posted", F.lit(0)))
            .withColumn("last_seq", F.coalesce("last_seq", F.lit(0))))
    dispose = base.filter(F.col("kind") == "dispose").select(
        "asset_id", (F.col("last_seq") + 1).cast("int").alias("seq"), F.col("change_date").alias("date"),
        money("residual").alias("amount"), money(F.lit(0)).alias("remaining"), F.lit("disposal").alias("origin"))
    mod = base.filter((F.col("kind") == "modify") & (F.col("new_number") > 0))
    m = mod.select("*", F.posexplode(_instalments(F.col("residual"), F.col("new_number"))).alias("i", "part"))
    replanned = m.select("asset_id", (F.col("last_seq") + F.col("i") + 1).cast("int").alias("seq"),
                         F.last_day(F.add_months(F.col("change_date"), (F.col("i") + 1) * F.col("new_period"))).alias("date"),
                         "part.amount", "part.remaining", F.lit("replanned").alias("origin"))
    return kept.unionByName(dispose).unionByName(replanned)
