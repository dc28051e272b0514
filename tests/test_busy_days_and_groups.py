"""Running balances of one busy day, account groups, stock handed out once,
and months that changed after closing."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerspark.functions import running
from ledgerspark.operators import account_groups as groups
from ledgerspark.operators import inventory as inv
from ledgerspark.operators import ledger as gl

from .conftest import D, accounts, journal_lines, rows_of


def test_busy_day_spreads_over_slices(spark, monkeypatch):
    monkeypatch.setattr(running, "RANGE_BITS", 3)
    rows = [dict(id=i, move_id=(i * 37) % 100 - 20, account_id=1, date="2024-03-01" if i % 10 else "2024-03-02", debit=i % 7, credit=i % 3) for i in range(1, 300)]
    got = gl.general_ledger(journal_lines(spark, rows), accounts(spark, [(1, "121000", "asset_receivable")]), "2024-01-01", "2024-12-31", "2024-01-01")
    total, expected = 0, {}
    for r in sorted(rows, key=lambda r: (r["date"], r["move_id"], r["id"])):
        total += r["debit"] - r["credit"]
        expected[r["id"]] = D(total)
    assert {r["id"]: r["cumul_balance"] for r in got.collect()} == expected
    # the day's lines are in windows of eight entry ids each, so no task has to sort all of them
    assert "_rs_range" in got._jdf.queryExecution().optimizedPlan().toString()


def test_groups_have_paths_and_add_up(spark):
    tree = [(1, None, "Assets", "1"), (2, 1, "Cash", "10"), (3, 2, "Till", "1012"), (4, None, "Other", "9"), (5, 1, "Also cash", "10")]
    lines = journal_lines(spark, [dict(account_id=1, date="2024-02-01", debit=5), dict(account_id=2, date="2024-02-01", debit=7),
                                  dict(account_id=3, date="2024-02-01", credit=12)])
    acc = accounts(spark, [(1, "101000", "asset_cash"), (2, "101200", "asset_cash"), (3, "601000", "expense")])
    got = groups.account_group_tree(lines, acc, tree, "2024-01-01", "2024-12-31", "2024-01-01")
    rows = {(r["group_id"], r["account_id"]): (r["level"], r["name_path"], r["code_path"], r["closing"]) for r in got.collect()}
    assert rows == {
        (1, None): (0, "Assets", "1", D(12)), (2, None): (1, "Assets/Cash", "1/10", D(12)), (3, None): (2, "Assets/Cash/Till", "1/10/1012", D(7)),
        (2, 1): (2, "Assets/Cash", "1/10", D(5)), (3, 2): (3, "Assets/Cash/Till", "1/10/1012", D(7)), (None, 3): (0, None, None, D(-12))}
    with pytest.raises(ValueError, match="below itself"):
        groups.group_paths([(1, 2, "a", "1"), (2, 1, "b", "2")])
    with pytest.raises(ValueError, match="unknown parent"):
        groups.group_paths([(1, 7, "a", "1")])


def test_stock_is_handed_out_once(spark):
    needs = spark.createDataFrame([(i, 1, 1, D(4), i) for i in range(1, 5)] + [(9, 2, 1, D(1), 1)],
                                  "line long, company_id long, product_id long, quantity decimal(18,4), place long")
    stock = spark.createDataFrame([(1, 1, D(10)), (2, 1, D(-3))], "company_id long, product_id long, on_hand decimal(18,4)")
    got = rows_of(inv.hand_out(needs, stock, ["place", "line"]), "line", "from_stock")
    assert got == [(1, D(4)), (2, D(4)), (3, D(2)), (4, D(0)), (9, D(0))]


def test_finished_lines_ask_for_nothing(spark):
    lines = spark.createDataFrame([(1, 1, "memo", False), (2, 1, "complete", False), (3, 1, "memo", True), (4, 2, "memo", False), (5, 1, "x_state", False)],
                                  "id long, job_id long, line_state string, invoiced boolean").withColumns(
        {"product_id": F.lit(7).cast("long"), "quantity": F.lit(3).cast("decimal(18,4)")})
    jobs = spark.createDataFrame([(1, 1, "draft", dt.datetime(2024, 1, 1)), (2, 1, "completed", dt.datetime(2024, 1, 1))],
                                 "id long, company_id long, state string, created_at timestamp")
    moves = spark.createDataFrame([(1, 1, 7, "done", D(2), "supplier", "internal")],
                                  "id long, company_id long, product_id long, state string, quantity decimal(18,4), location_usage string, location_dest_usage string")
    products = spark.createDataFrame([(7, True)], "id long, is_storable boolean")
    got = rows_of(inv.requisition_lines(lines, jobs, moves, products), "requisition_line_id", "kind", "quantity")
    assert got == [(1, "internal", D(2)), (1, "purchase", D(1))]


def test_changes_after_closing(spark):
    at = lambda *x: dt.datetime(2024, *x)
    base = dict(account_id=1, date="2024-01-15")
    rows = [
        dict(base, id=1, debit=5, write_date=at(1, 20)),  # unchanged
        dict(base, id=2, debit=7, write_date=at(1, 20)), dict(base, id=2, debit=7, state="cancel", write_date=at(3, 1)),  # cancelled later
        dict(base, id=3, account_id=2, debit=1, write_date=at(1, 20)), dict(base, id=3, account_id=2, debit=2, write_date=at(2, 10)),  # before closing
        dict(base, id=4, account_id=3, credit=9, write_date=at(2, 11)),  # at the instant of closing, so after it
    ]
    rows.append(rows[1])  # delivered twice
    got = gl.closed_period_changes(journal_lines(spark, rows), 10)
    assert rows_of(got, "account_id", "debit_closed", "debit_now", "credit_closed", "credit_now", "lines_closed", "lines_now") == [
        (1, D(12), D(5), D(0), D(0), 2, 1), (3, D(0), D(0), D(0), D(9), 0, 1)]
