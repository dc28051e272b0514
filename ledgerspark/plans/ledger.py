"""Ledger, journal and financial statement reports."""

from __future__ import annotations

from pyspark.sql import functions as F

from ..operators import account_groups as groups
from ..operators import ledger as gl
from ..operators.schedules import generate_periods
from ..sources.feed import CurrentLinesTable
from ..functions.reuse import reuse
from ..sources.tables import current_lines
from . import params as P
from .common import Tables, new_run_dir


def journal_lines_snapshot(spark, base_dir):
    """Merge the journal-line feed into a new current lines table (with a
    quarantine table of invalid rows) and return the current table."""
    t = Tables(spark, base_dir)
    table = CurrentLinesTable(spark, new_run_dir(spark, "journal_lines_current"))
    return table.apply(t.journal_lines, t.accounts)


def trial_balance(spark, base_dir):
    t = Tables(spark, base_dir)
    return gl.trial_balance(t.journal_lines, t.accounts, P.DATE_FROM, P.DATE_TO, P.FY_START)


def general_ledger(spark, base_dir):
    t = Tables(spark, base_dir)
    return gl.general_ledger(t.journal_lines, t.accounts, P.DATE_FROM, P.DATE_TO, P.FY_START)


def opening_balances(spark, base_dir):
    t = Tables(spark, base_dir)
    return gl.opening_balances(t.journal_lines, t.accounts, P.DATE_FROM, P.FY_START)


def unaffected_earnings(spark, base_dir):
    t = Tables(spark, base_dir)
    return gl.unaffected_earnings(t.journal_lines, t.accounts, P.FY_START)


def partner_trial_balance(spark, base_dir):
    t = Tables(spark, base_dir)
    return gl.partner_trial_balance(t.journal_lines, t.accounts, P.DATE_FROM, P.DATE_TO)


def analytic_links(spark, base_dir):
    return gl.analytic_links(Tables(spark, base_dir).journal_lines)


def analytic_trial_balance(spark, base_dir):
    t = Tables(spark, base_dir)
    return gl.analytic_trial_balance(t.journal_lines, t.accounts, P.DATE_FROM, P.DATE_TO, P.FY_START)


def account_group_rollup(spark, base_dir):
    t = Tables(spark, base_dir)
    return gl.account_group_rollup(t.journal_lines, t.accounts, P.DATE_FROM, P.DATE_TO, P.FY_START)


def account_totals(spark, base_dir):
    t = Tables(spark, base_dir)
    return gl.account_totals(t.journal_lines, t.accounts, P.DATE_FROM, P.DATE_TO, "movement")


def comparative_trial_balance(spark, base_dir):
    t = Tables(spark, base_dir)
    return gl.comparative_trial_balance(t.journal_lines, t.accounts, P.DATE_FROM, P.DATE_TO, P.COMPARE_PERIODS, "year")


def partner_grouped_ledger(spark, base_dir):
    t = Tables(spark, base_dir)
    return gl.partner_grouped_ledger(t.journal_lines, t.accounts, P.DATE_FROM, P.DATE_TO, P.FY_START)


def tax_grouped_ledger(spark, base_dir):
    return gl.tax_grouped_ledger(Tables(spark, base_dir).journal_lines, P.DATE_FROM, P.DATE_TO)


def centralized_ledger(spark, base_dir):
    t = Tables(spark, base_dir)
    return gl.centralized_ledger(t.journal_lines, t.accounts, P.DATE_FROM, P.DATE_TO)


def ledger_pages(spark, base_dir):
    return gl.ledger_pages(general_ledger(spark, base_dir), P.LEDGER_PAGE_SIZE)


def partner_ledger(spark, base_dir):
    t = Tables(spark, base_dir)
    return gl.partner_ledger(t.journal_lines, t.accounts, P.DATE_FROM, P.DATE_TO)


def journal_ledger(spark, base_dir):
    return gl.journal_ledger(Tables(spark, base_dir).journal_lines, P.DATE_FROM, P.DATE_TO, "all")


def journal_tax_summary(spark, base_dir):
    return gl.journal_tax_summary(Tables(spark, base_dir).journal_lines, P.DATE_FROM, P.DATE_TO, "posted")


def liquidity_book(spark, base_dir):
    t = Tables(spark, base_dir)
    return gl.liquidity_book(t.journal_lines, t.accounts, "bank", P.DATE_FROM, P.DATE_TO)


def day_book(spark, base_dir):
    return gl.day_book(Tables(spark, base_dir).journal_lines, P.DATE_FROM, P.DATE_TO)


def profit_and_loss(spark, base_dir):
    t = Tables(spark, base_dir)
    return gl.profit_and_loss(t.journal_lines, t.accounts, P.DATE_FROM, P.DATE_TO)


def balance_sheet(spark, base_dir):
    t = Tables(spark, base_dir)
    return gl.balance_sheet(t.journal_lines, t.accounts, P.AS_OF)


def cash_flow_statement(spark, base_dir):
    t = Tables(spark, base_dir)
    return gl.cash_flow_statement(t.journal_lines, t.accounts, P.DATE_FROM, P.DATE_TO)


def period_assignment(spark, base_dir):
    return gl.period_assignment(Tables(spark, base_dir).journal_lines, P.FY_MONTH)


def close_blockers(spark, base_dir):
    return gl.close_blockers(Tables(spark, base_dir).journal_lines, P.LOCK_DATES)


def financial_statement(spark, base_dir):
    """Balance sheet and profit-and-loss layout for the period, compared
    with the same period a year earlier."""
    t = Tables(spark, base_dir)
    cmp = P.compare_periods()[1][1:]
    return gl.financial_statement(t.journal_lines, t.accounts, gl.DEFAULT_LAYOUT, P.DATE_FROM, P.DATE_TO, cmp)


def statement_accounts(spark, base_dir):
    """The accounts under every line of the financial statement."""
    t = Tables(spark, base_dir)
    cmp = P.compare_periods()[1][1:]
    return gl.statement_accounts(t.journal_lines, t.accounts, gl.DEFAULT_LAYOUT, P.DATE_FROM, P.DATE_TO, cmp)


def currency_conversion(spark, base_dir):
    """Every posted line's currency amount in the reporting currency, at
    the latest rate implied by booked foreign-currency lines on or before
    the line's date."""
    t = Tables(spark, base_dir)
    cur = reuse(current_lines(t.journal_lines, ["state", "company_id", "date", "currency", "debit", "credit",
                                                "amount_currency"]), "current_lines")
    lines = cur.filter(F.col("state") == "posted")
    out = gl.convert_currency(lines, reuse(gl.implied_rates(cur), "rates"), P.REPORTING_CURRENCY)
    return out.select("id", "company_id", "date", "currency", "amount_currency", "rate",
                      F.col("converted").alias("amount_reporting"))


def ledger_requests(spark, base_dir):
    t = Tables(spark, base_dir)
    return gl.ledger_requests(t.journal_lines, t.accounts, t.partners, spark.createDataFrame(P.LEDGER_REQUESTS, P.LEDGER_REQUEST_COLUMNS))


def period_generation(spark, base_dir):
    """Named, adjacent date ranges of every period type for each company."""
    types = F.array(*[F.struct(*[F.lit(v).cast(k).alias(n) for v, (n, k) in zip(row, P.PERIOD_TYPE_COLUMNS)]) for row in P.PERIOD_TYPES])
    each = Tables(spark, base_dir).accounts.select("company_id").distinct().select("company_id", F.inline(types))
    ranges = generate_periods(each.withColumns({
        "type_id": F.struct("company_id", "prefix"), "index_start": F.lit(1), "pad": F.lit(None).cast("int")}))
    return ranges.select("type_id.company_id", F.col("type_id.prefix").alias("name_prefix"), F.col("index").alias("n"), "name",
                         F.col("date_from").alias("date_start"), F.col("date_to").alias("date_end"))


def ledger_request_lines(spark, base_dir):
    """The lines of every saved ledger request, with running balances."""
    t = Tables(spark, base_dir)
    return gl.ledger_request_lines(t.journal_lines, t.accounts, t.partners, spark.createDataFrame(P.LEDGER_REQUESTS, P.LEDGER_REQUEST_COLUMNS))


def closed_period_changes(spark, base_dir):
    """Closed months whose account totals changed afterwards."""
    return gl.closed_period_changes(Tables(spark, base_dir).journal_lines, P.CLOSE_DAYS)


def account_group_tree(spark, base_dir):
    """Trial balance over the accountant's own groups."""
    t = Tables(spark, base_dir)
    return groups.account_group_tree(t.journal_lines, t.accounts, P.ACCOUNT_GROUPS, P.DATE_FROM, P.DATE_TO, P.FY_START)
