"""Periods and schedules: overlapping date ranges, period generation,
recurring schedules and budgets."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.money import money
from ..functions.periods import as_date
from ..sources.tables import posted_lines


def overlapping_periods(ranges: DataFrame, keys: list[str], start="date_start", end="date_end", id_col="id",
                        allow_col: str | None = None) -> DataFrame:
    """Inverted ranges (start after end) and inclusive overlaps within each
    key (for example company and range type), unless ``allow_col`` says
    overlaps are allowed. Ranges are swept in start order: a range overlaps
    an earlier one when it starts on or before the latest end seen so far,
    and ``overlaps_with`` names the range holding that end. One row per
    offending range, never all pairs."""
    w = Window.partitionBy(*keys).orderBy(start, id_col).rowsBetween(Window.unboundedPreceding, -1)
    r = ranges.withColumn("_prev_end", F.max(end).over(w)).withColumn(
        "_prev_id", F.max_by(id_col, F.struct(end, id_col)).over(w))
    allowed = F.coalesce(F.col(allow_col), F.lit(False)) if allow_col else F.lit(False)
    inverted = F.col(start) > F.col(end)
    overlap = ~allowed & F.col("_prev_end").isNotNull() & (F.col(start) <= F.col("_prev_end"))
    issue = F.when(inverted, "inverted").when(overlap, "overlap")
    out = r.withColumn("issue", issue).filter(F.col("issue").isNotNull())
    return out.select(id_col, *keys, start, end, "issue",
                      F.when(F.col("issue") == "overlap", F.col("_prev_id")).alias("overlaps_with"))


def budget_actuals(budget_lines: DataFrame, journal_lines: DataFrame, analytic_links: DataFrame) -> DataFrame:
    """Actual amount of each budget line within its dates: the analytic
    amount (credit - debit of linked lines, times the link percentage)
    when the line has an analytic account, else credit - debit on its
    accounts. Lines are first summed per account (or analytic account) and
    day, so the range join meets a calendar-sized table, never the raw
    journal lines.

    ``budget_lines``: budget_line_id, budget_id, company_id,
    analytic_account_id, account_ids, date_from, date_to, paid_date,
    planned."""
    lines = posted_lines(journal_lines, ["date", "debit", "credit"])
    per_acc_day = lines.groupBy("account_id", "date").agg(F.sum(F.col("credit") - F.col("debit")).alias("amt"))
    linked = lines.join(analytic_links, "id").groupBy("analytic_account_id", "date").agg(
        F.sum((F.col("credit") - F.col("debit")) * F.col("percentage") / F.lit(100)).alias("amt"))
    by_acc = (budget_lines.filter(F.col("analytic_account_id").isNull())
              .select("budget_line_id", "date_from", "date_to", F.explode("account_ids").alias("account_id"))
              .join(per_acc_day, "account_id")
              .filter(F.col("date").between(F.col("date_from"), F.col("date_to")))
              .groupBy("budget_line_id").agg(F.sum("amt").alias("actual")))
    by_an = (budget_lines.filter(F.col("analytic_account_id").isNotNull())
             .select("budget_line_id", "date_from", "date_to", "analytic_account_id")
             .join(linked, "analytic_account_id")
             .filter(F.col("date").between(F.col("date_from"), F.col("date_to")))
             .groupBy("budget_line_id").agg(F.sum("amt").alias("actual")))
    act = by_acc.unionByName(by_an)
    return budget_lines.join(act, "budget_line_id", "left").withColumn("actual", money(F.coalesce("actual", F.lit(0))))


def budget_progress(actuals: DataFrame, as_of, inclusive_days: bool = False) -> DataFrame:
    """Expected amount by elapsed time (all or nothing once a paid date is
    set), achievement in percent and over-budget flags per budget line, plus
    one row per budget using the ratio of sums (``level`` line or budget)."""
    a = as_date(as_of)
    extra = 1 if inclusive_days else 0
    length = F.datediff("date_to", "date_from") + F.lit(extra)
    elapsed = F.least(F.greatest(F.datediff(a, "date_from") + F.lit(extra), F.lit(0)), length)
    by_time = F.col("planned") * F.try_divide(elapsed, length)
    expected = F.when(F.col("paid_date").isNotNull(), F.when(F.col("paid_date") <= a, F.col("planned")).otherwise(0)).otherwise(by_time)
    l = actuals.withColumn("expected", money(F.coalesce(expected, F.lit(0))))

    def finish(df, level):
        ach = F.round(F.try_divide(F.col("actual") * F.lit(100), F.col("expected")), 2).cast("double")
        over = F.when(F.col("planned") >= 0, F.col("actual") > F.col("planned")).otherwise(F.col("actual") < F.col("planned"))
        return df.select(F.lit(level).alias("level"), "budget_id", "budget_line_id", "planned", "expected", "actual",
                         ach.alias("achievement_pct"), over.alias("over_budget"))

    lines = finish(l, "line")
    budgets = l.groupBy("budget_id").agg(*[money(F.sum(c)).alias(c) for c in ["planned", "expected", "actual"]]).withColumn(
        "budget_line_id", F.lit(None).cast("bigint"))
    return lines.unionByName(finish(budgets, "budget"))


def recurring_schedule(templates: DataFrame) -> DataFrame:
    """Occurrence dates of recurring templates from ``date_start`` every
    ``interval_count`` days, weeks, months or years, strictly before
    ``date_end``. Month and year steps are applied to the previous date, so
    a month end drifts (31 January, 28 February, 28 March), as the
    schedules this reproduces do. Generated inside each template row.

    ``templates``: template_id, date_start, date_end, interval_unit,
    interval_count, and any other columns (passed through)."""
    unit, n = F.col("interval_unit"), F.col("interval_count")
    days = F.when(unit == "days", n).when(unit == "weeks", n * 7)
    months = F.when(unit == "months", n).when(unit == "years", n * 12)
    span = F.datediff("date_end", "date_start")
    count = F.when(days.isNotNull(), F.ceil(span / days)).otherwise(F.ceil((F.months_between("date_end", "date_start") + 1) / months) + 1)
    count = F.greatest(F.coalesce(count, F.lit(0)), F.lit(0)).cast("int")
    fixed = F.transform(F.sequence(F.lit(0), F.greatest(count - 1, F.lit(0))), lambda k: F.date_add("date_start", k * days))
    drift = F.aggregate(F.sequence(F.lit(1), F.greatest(count, F.lit(1))), F.array(F.col("date_start")),
                        lambda acc, i: F.when(i < count, F.array_append(acc, F.add_months(F.element_at(acc, -1), months)))
                        .otherwise(acc))
    dates = F.when(days.isNotNull(), fixed).otherwise(drift)
    t = templates.filter(F.col("date_start") < F.col("date_end")).withColumn("_dates", dates)
    s = t.select("*", F.posexplode("_dates").alias("_pos", "date")).filter(F.col("date") < F.col("date_end"))
    return s.withColumn("occurrence", (F.col("_pos") + 1).cast("int")).drop("_dates", "_pos")


def due_recurring_entries(schedule: DataFrame, existing_keys: DataFrame, as_of) -> DataFrame:
    """Balanced two-line entries for occurrences due by ``as_of`` whose key
    ``template_id/date`` has not been posted (``existing_keys.entry_key``)."""
    due = schedule.filter(F.col("date") <= as_date(as_of)).withColumn(
        "entry_key", F.concat_ws("/", F.col("template_id").cast("string"), F.date_format("date", "yyyy-MM-dd")))
    new = due.join(existing_keys.select("entry_key").distinct(), "entry_key", "left_anti")
    rows = F.array(F.struct(F.lit("debit").alias("side"), F.col("debit_account_id").alias("account_id"),
                            F.col("amount").alias("debit"), F.lit(0).cast("decimal(18,2)").alias("credit")),
                   F.struct(F.lit("credit").alias("side"), F.col("credit_account_id").alias("account_id"),
                            F.lit(0).cast("decimal(18,2)").alias("debit"), F.col("amount").alias("credit")))
    return new.select("entry_key", "template_id", "company_id", "partner_id", "date", F.inline(rows))


def generate_periods(period_types: DataFrame) -> DataFrame:
    """Adjacent date ranges per period type (``type_id, prefix, date_start,
    unit, step, count, date_end, index_start, pad``): ranges of ``step``
    days, weeks, months or years from ``date_start``, up to ``count`` ranges
    or until ``date_end``; each ends the day before the next begins; a
    month step is clamped to the month end (31 January + 1 month is 29 or
    28 February), and names are the prefix plus the index, padded to ``pad``
    digits or, where that is null, to those of the last index."""
    unit, step = F.col("unit"), F.col("step")
    months = F.when(unit == "months", step).when(unit == "years", step * 12)
    days = F.when(unit == "days", step).when(unit == "weeks", step * 7)
    bound = F.coalesce(F.col("count"), F.when(days.isNotNull(), F.ceil((F.datediff("date_end", "date_start") + 1) / days))
                       .otherwise(F.ceil((F.months_between("date_end", "date_start") + 1) / months))).cast("int")
    k = F.sequence(F.lit(0), F.greatest(bound, F.lit(1)))
    start_of = lambda i: F.when(days.isNotNull(), F.date_add("date_start", i * days)).otherwise(
        _add_months_clamped(F.col("date_start"), i * months))
    starts = F.transform(k, lambda i: start_of(i))
    t = period_types.withColumn("_starts", starts)
    kept = F.filter(F.slice("_starts", 1, F.size("_starts") - 1), lambda d: F.col("date_end").isNull() | (d <= F.col("date_end")))
    t = t.withColumn("pad", F.coalesce("pad", F.length((F.size(kept) + F.col("index_start") - 1).cast("string"))))
    s = t.select("*", F.posexplode(F.slice("_starts", 1, F.size("_starts") - 1)).alias("_i", "date_from")).withColumn(
        "date_to", F.date_sub(F.element_at("_starts", F.col("_i") + 2), 1))
    if "date_end" in period_types.columns:
        s = s.filter(F.col("date_end").isNull() | (F.col("date_from") <= F.col("date_end")))
    idx = F.col("index_start") + F.col("_i")
    name = F.concat(F.col("prefix"), F.lpad(idx.cast("string"), F.greatest(F.col("pad"), F.length(idx.cast("string"))), "0"))
    return s.select("type_id", name.alias("name"), idx.cast("int").alias("index"), "date_from", "date_to")


def _add_months_clamped(d, n):
    """``d`` plus ``n`` months from the original day, clamped to the month
    end (no drift across repeated steps)."""
    target = F.add_months(F.trunc(d, "month"), n)
    return F.least(F.date_add(target, F.dayofmonth(d) - 1), F.last_day(target))
