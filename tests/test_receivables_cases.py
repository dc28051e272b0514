"""Residuals at past dates and ageing buckets on hand-built lines."""

import datetime as dt

from pyspark.sql import functions as F

from ledgerspark.operators import receivables as ar
from ledgerspark.sources.schemas import SCHEMAS

from .conftest import D, accounts, journal_lines, rows_of

ACC = [(1, "121000", "asset_receivable"), (2, "400000", "income"), (3, "512000", "asset_cash")]


def _matches(spark, rows):
    out = [(i, deb, cred, D(a), D(a), D(a), dt.date.fromisoformat(d), full, 1, dt.datetime(2024, 1, 1))
           for i, (deb, cred, a, d, full) in enumerate(rows, start=1)]
    return spark.createDataFrame(out, SCHEMAS["matches"])


def test_residual_at_past_dates(spark):
    jl = journal_lines(spark, [dict(id=1, account_id=1, date="2024-01-01", debit=100, partner_id=7),
                               dict(id=2, account_id=3, date="2024-01-10", credit=30, partner_id=7),
                               dict(id=3, account_id=3, date="2024-03-10", credit=70, partner_id=7)])
    m = _matches(spark, [(1, 2, 30, "2024-01-10", None), (1, 3, 70, "2024-03-10", 9)])
    acc = accounts(spark, ACC)
    jan = {r["id"]: r["residual"] for r in ar.residual_as_of(jl, m, acc, "2024-01-31").collect()}
    mar = {r["id"]: r["residual"] for r in ar.residual_as_of(jl, m, acc, "2024-03-10").collect()}
    assert jan[1] == D(70) and mar[1] == D(0)


def test_ageing_bucket_edges(spark):
    as_of = dt.date(2024, 6, 30)
    rows = []
    for i, days in enumerate([0, 1, 30, 31, 120, 121, None], start=1):
        due = None if days is None else as_of - dt.timedelta(days=days)
        rows.append(dict(id=i, account_id=1, partner_id=i, date="2024-01-01", due_date=due, debit=10))
    aged = ar.aged_receivables(journal_lines(spark, rows), _matches(spark, []), accounts(spark, ACC), as_of)
    got = {}
    for r in aged.collect():
        got[r["partner_id"]] = [c for c in ["current", "age_1_30", "age_31_60", "age_61_90", "age_91_120", "older"] if r[c] != 0]
        assert r["residual"] == D(10)
    assert got == {1: ["current"], 2: ["age_1_30"], 3: ["age_1_30"], 4: ["age_31_60"], 5: ["age_91_120"],
                   6: ["older"], 7: ["current"]}


def test_missing_partner_is_its_own_group(spark):
    rows = [dict(id=1, account_id=1, date="2024-01-01", debit=10), dict(id=2, account_id=1, date="2024-01-01", debit=5)]
    aged = ar.aged_receivables(journal_lines(spark, rows), _matches(spark, []), accounts(spark, ACC), "2024-06-30")
    assert rows_of(aged, "partner_id", "residual") == [(None, D(15))]


def test_latest_version_of_a_line_wins(spark):
    base = dict(id=1, account_id=1, date="2024-01-01", debit=10, partner_id=1)
    rows = [dict(base, state="draft", write_date=dt.datetime(2024, 1, 1)),
            dict(base, state="posted", write_date=dt.datetime(2024, 1, 2)),
            dict(base, state="posted", write_date=dt.datetime(2024, 1, 2))]   # delivered twice
    jl = journal_lines(spark, rows).withColumn("id", F.lit(1).cast("bigint"))
    res = ar.residual_as_of(jl, _matches(spark, []), accounts(spark, ACC), "2024-06-30")
    assert rows_of(res, "id", "residual") == [(1, D(10))]


def test_dunning_moves_up_one_level_only(spark):
    rows = [dict(id=1, account_id=1, partner_id=1, date="2024-01-01", due_date="2024-01-01", debit=10),
            dict(id=2, account_id=1, partner_id=1, date="2024-06-25", due_date="2024-06-25", debit=10)]
    out = ar.dunning_levels(journal_lines(spark, rows), _matches(spark, []), accounts(spark, ACC), "2024-06-30",
                            [(1, 15), (2, 30), (3, 60)])
    assert rows_of(out, "id", "level_id") == [(1, 1), (2, None)]


def test_aged_by_period_falls_back_to_the_line_date(spark):
    as_of = dt.date(2024, 6, 30)
    rows = [dict(id=1, account_id=1, partner_id=1, date="2024-06-30", debit=5),                      # not due
            dict(id=2, account_id=1, partner_id=1, date="2024-05-01", debit=7),                      # 60 days by line date
            dict(id=3, account_id=1, partner_id=1, date="2024-01-01", due_date="2024-02-29", debit=11)]  # 122 days
    out = ar.aged_by_period(journal_lines(spark, rows), _matches(spark, []), accounts(spark, ACC), as_of, 30).collect()[0]
    assert (out["not_due"], out["p2"], out["p5"], out["total"]) == (D(5), D(7), D(11), D(23))
