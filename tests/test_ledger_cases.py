"""Trial balance, unaffected earnings, journals and ledgers on small
hand-built entries, including the year-boundary cases of the reports."""

import datetime as dt

from ledgerspark.operators import ledger as gl

from .conftest import D, accounts, journal_lines, rows_of

ACC = [(1, "121000", "asset_receivable"), (2, "400000", "income"), (3, "999999", "equity_unaffected")]


def _entry(date, debit_acc, credit_acc, amount, move):
    return [dict(move_id=move, account_id=debit_acc, date=date, debit=amount),
            dict(move_id=move, account_id=credit_acc, date=date, credit=amount)]


def test_trial_balance_across_a_year_boundary(spark):
    acc = accounts(spark, ACC)
    lines = _entry("2015-12-31", 1, 2, 1000, 1)
    tb = gl.trial_balance(journal_lines(spark, lines), acc, "2016-01-01", "2016-12-31", "2016-01-01")
    got = {r["account_id"]: r for r in tb.collect()}
    assert got[1]["opening"] == D(1000) and got[1]["closing"] == D(1000)
    assert 2 not in got                       # income restarts and is all zero: hidden
    assert got[3]["opening"] == D(-1000) and got[3]["closing"] == D(-1000)

    lines += _entry("2016-01-01", 2, 1, 1000, 2)  # the reverse entry in the new year
    tb = gl.trial_balance(journal_lines(spark, lines), acc, "2016-01-01", "2016-12-31", "2016-01-01")
    got = {r["account_id"]: r for r in tb.collect()}
    assert got[1]["credit"] == D(1000) and got[1]["closing"] == D(0)
    assert got[2]["opening"] == D(0) and got[2]["debit"] == D(1000) and got[2]["closing"] == D(1000)

    lines += _entry("2016-12-31", 2, 1, 1000, 3)  # and again at year end
    tb = gl.trial_balance(journal_lines(spark, lines), acc, "2016-01-01", "2016-12-31", "2016-01-01")
    got = {r["account_id"]: r for r in tb.collect()}
    assert got[1]["closing"] == D(-1000) and got[2]["closing"] == D(2000)


def test_unaffected_earnings_of_prior_year_profit(spark):
    acc = accounts(spark, ACC)
    lines = journal_lines(spark, _entry("2015-12-31", 1, 2, 1000, 1))
    ue = gl.unaffected_earnings(lines, acc, "2016-01-01").collect()
    assert [(r["account_id"], r["amount"]) for r in ue] == [(3, D(-1000))]


def test_journal_ledger_draft_and_posted(spark):
    rows = []
    for i, (date, state) in enumerate([("2024-03-01", "draft"), ("2024-04-01", "draft"), ("2023-05-01", "draft")]):
        rows += [dict(move_id=i + 1, account_id=1, date=date, debit=100, state=state),
                 dict(move_id=i + 1, account_id=2, date=date, credit=100, state=state)]
    jl = journal_lines(spark, rows)
    all_states = gl.journal_ledger(jl, "2024-01-01", "2024-12-31", "all").filter("level = 'journal'").collect()
    assert all_states[0]["debit"] == D(200)
    assert gl.journal_ledger(jl, "2024-01-01", "2024-12-31", "posted").count() == 0


def test_journal_tax_summary_counts_a_two_tax_base_under_both(spark):
    rows = [dict(move_id=1, account_id=2, date="2024-01-10", credit=100, tax_ids=[15]),
            dict(move_id=1, account_id=5, date="2024-01-10", credit=15, tax_line_id=15, display_type="tax"),
            dict(move_id=1, account_id=1, date="2024-01-10", debit=115, display_type="payment_term"),
            dict(move_id=2, account_id=2, date="2024-01-10", credit=100, tax_ids=[15, 20]),
            dict(move_id=2, account_id=5, date="2024-01-10", credit=15, tax_line_id=15, display_type="tax"),
            dict(move_id=2, account_id=5, date="2024-01-10", credit=20, tax_line_id=20, display_type="tax"),
            dict(move_id=2, account_id=1, date="2024-01-10", debit=135, display_type="payment_term")]
    out = gl.journal_tax_summary(journal_lines(spark, rows), "2024-01-01", "2024-12-31")
    got = {r["tax_id"]: (r["base_credit"], r["tax_credit"]) for r in out.collect()}
    assert got == {15: (D(200), D(30)), 20: (D(100), D(20))}


def test_general_ledger_runs_from_opening_and_ends_at_closing(spark):
    acc = accounts(spark, ACC)
    rows = _entry("2015-06-01", 1, 2, 500, 1) + _entry("2016-02-01", 1, 2, 70, 2) + _entry("2016-02-01", 2, 1, 20, 3)
    jl = journal_lines(spark, rows)
    g = gl.general_ledger(jl, acc, "2016-01-01", "2016-12-31", "2016-01-01").filter("account_id = 1")
    assert rows_of(g, "move_id", "initial_balance", "cumul_balance") == [(2, D(500), D(570)), (3, D(500), D(550))]
    tb = {r["account_id"]: r["closing"] for r in gl.trial_balance(jl, acc, "2016-01-01", "2016-12-31", "2016-01-01").collect()}
    assert tb[1] == D(550)


def test_centralized_ledger_keeps_years_apart(spark):
    acc = accounts(spark, [(1, "121000", "asset_receivable"), (2, "400000", "income")])
    acc = acc.withColumn("centralized", acc["id"] == 2)
    rows = _entry("2023-01-15", 1, 2, 10, 1) + _entry("2024-01-20", 1, 2, 30, 2)
    out = gl.centralized_ledger(journal_lines(spark, rows), acc, "2023-01-01", "2024-01-25")
    assert rows_of(out, "year", "month", "date", "credit") == [
        (2023, 1, dt.date(2023, 1, 31), D(10)), (2024, 1, dt.date(2024, 1, 25), D(30))]
