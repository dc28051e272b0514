"""Reports against the ledgers and rules that they must agree with."""

import datetime as dt

from pyspark.sql import functions as F

from ledgerspark.operators import ledger, payroll
from ledgerspark.plans.common import Tables
from ledgerspark.sources.tables import current_lines
from ledgerspark.streaming import jobs

from .conftest import D, accounts, data_dir, journal_lines


def test_cash_flow_is_the_change_in_cash(spark):
    t = Tables(spark, data_dir("sf0.001"))
    flows = {r[0]: r[1] for r in ledger.cash_flow_statement(t.journal_lines, t.accounts, "2024-01-01", "2024-06-30")
             .groupBy("company_id").agg(F.sum("net")).collect()}
    cash = t.accounts.filter("account_type = 'asset_cash'").select(F.col("id").alias("account_id"), "company_id")
    lines = current_lines(t.journal_lines, ["state", "date", "account_id", "debit", "credit"]).filter(
        "state = 'posted' and date between '2024-01-01' and '2024-06-30'")
    change = {r[0]: r[1] for r in lines.join(cash, "account_id").groupBy("company_id").agg(F.sum(F.expr("debit - credit"))).collect()}
    assert flows == change and flows


def test_statement_shows_balances_at_the_end_and_results_of_the_period(spark):
    lines = journal_lines(spark, [dict(account_id=1, date="2023-05-01", debit=100), dict(account_id=2, date="2023-05-01", credit=100),
                                  dict(account_id=1, date="2024-02-01", debit=7), dict(account_id=2, date="2024-02-01", credit=7)])
    layout = [{"id": 1, "name": "Assets", "kind": "account_types", "account_types": ["asset_cash"]}, {"id": 2, "name": "Income", "kind": "account_types", "account_types": ["income"], "sign": -1}]
    out = ledger.financial_statement(lines, accounts(spark, [(1, "1", "asset_cash"), (2, "7", "income")]), layout,
                                     dt.date(2024, 1, 1), dt.date(2024, 12, 31))
    assert {r["name"]: r["balance"] for r in out.collect()} == {"Assets": D(107), "Income": D(7)}


def test_accounts_of_a_statement_line_add_up_to_it(spark):
    lines = journal_lines(spark, [dict(account_id=1, date="2024-02-01", debit=9), dict(account_id=2, date="2024-02-01", credit=5),
                                  dict(account_id=3, date="2024-02-01", credit=4), dict(account_id=3, date="2023-02-01", credit=2)])
    layout = [{"id": 1, "name": "Twice", "kind": "children", "sign": -1},
              {"id": 2, "parent": 1, "name": "Income", "kind": "account_types", "account_types": ["income"], "sign": -1},
              {"id": 3, "parent": 1, "name": "Sales", "kind": "accounts", "account_ids": [3], "sign": -1},
              {"id": 4, "name": "Loans", "kind": "account_types", "account_types": ["liability_non_current"]}]
    args = (lines, accounts(spark, [(1, "1", "asset_cash"), (2, "70", "income"), (3, "71", "income")]), layout,
            dt.date(2024, 1, 1), dt.date(2024, 12, 31), (dt.date(2023, 1, 1), dt.date(2023, 12, 31)))
    detail = {(r["node_id"], r["code"]): (r["balance"], r["comparison"]) for r in ledger.statement_accounts(*args).collect()}
    assert detail == {(1, "70"): (D(5), D(0)), (1, "71"): (D(8), D(4)), (2, "70"): (D(5), D(0)), (2, "71"): (D(4), D(2)), (3, "71"): (D(4), D(2))}
    nodes = {r["node_id"]: (r["balance"], r["comparison"]) for r in ledger.financial_statement(*args).collect()}
    assert nodes == {1: (D(13), D(4)), 2: (D(9), D(2)), 3: (D(4), D(2)), 4: (D(0), D(0))}


def test_late_files_reach_their_windows(spark, tmp_path):
    days = ["2024-03-01", "2018-03-01", "2024-03-01"]  # the second file is six years late
    for i, day in enumerate(days):
        rows = journal_lines(spark, [dict(id=i + 1, date=day, debit=5, write_date=dt.datetime.fromisoformat(day + "T10:00:00"))])
        rows.write.mode("append").parquet(str(tmp_path / "feed"))
        table = jobs.stream_kpis(spark, str(tmp_path / "feed"), str(tmp_path / "out"))
    got = {str(r["window_start"]): r["rows"] for r in jobs.current_windows(spark, table).collect()}
    assert got == {"2024-03-01": 2, "2018-03-01": 1}


def test_entries_are_booked_to_each_company(spark):
    entries = spark.createDataFrame([("A", 1, D(5)), ("B", 1, D(6))], "entry_key string, account_id bigint, debit decimal(18,2)")
    companies = spark.createDataFrame([("A", 1), ("B", 2)], "entry_key string, company_id bigint")
    chart = accounts(spark, [(10, "60", "expense", 1), (11, "61", "expense", 1), (20, "60", "expense", 2)])
    booked = payroll.company_accounts(entries, companies, chart, {1: ("expense", 1)})
    assert {r["entry_key"]: r["account_id"] for r in booked.collect()} == {"A": 10, "B": 20}


def test_paid_instalments_are_not_deducted_again(spark):
    slips = spark.createDataFrame([(1, 7, dt.date(2024, 6, 1), dt.date(2024, 6, 30))], "slip_id long, employee_id long, date_from date, date_to date")
    plan = spark.createDataFrame([(7, dt.date(2024, 6, 3), D(10), True), (7, dt.date(2024, 6, 20), D(12), False)],
                                 "employee_id long, date date, installment decimal(18,2), paid boolean")
    none = spark.createDataFrame([], "employee_id long, date date, amount decimal(18,2), state string")
    assert [tuple(r) for r in payroll.payroll_deductions(slips, plan, none).collect()] == [(1, "LO", D(12))]
