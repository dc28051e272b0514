"""Approximate KPIs against exact answers on the sf0.1 tables: distinct
customers within 5% (exact below 100), percentiles within 1% of rank."""

import os

from pyspark.sql import functions as F

from ledgerspark.operators import dashboards as db
from ledgerspark.plans.common import Tables
from ledgerspark.sources.tables import current_lines


def test_distinct_customers_within_bounds(spark):
    t = Tables(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1"))
    approx = {(r["company_id"], r["month"]): r["customers"] for r in db.approx_active_customers(t.journal_lines).collect()}
    cur = current_lines(t.journal_lines, ["state", "move_type", "display_type", "company_id", "partner_id", "date"])
    exact = (cur.filter("state = 'posted' AND move_type = 'out_invoice' AND display_type = 'product'")
             .groupBy("company_id", F.trunc("date", "month").alias("month")).agg(F.countDistinct("partner_id").alias("n")))
    rows = exact.collect()
    assert len(rows) == len(approx)
    for r in rows:
        got = approx[(r["company_id"], r["month"])]
        assert got == r["n"] if r["n"] < 100 else abs(got - r["n"]) <= 0.05 * r["n"]


def test_days_to_pay_percentiles_within_rank(spark):
    t = Tables(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1"))
    approx = {r["company_id"]: r for r in db.approx_days_to_pay(t.journal_lines, t.matches).collect()}
    cur = current_lines(t.journal_lines, ["state", "move_type", "display_type", "company_id", "date"])
    pt = cur.filter("state = 'posted' AND move_type = 'out_invoice' AND display_type = 'payment_term'")
    m = t.matches.groupBy(F.col("debit_move_id").alias("id")).agg(
        F.max("max_date").alias("d"), F.bool_and(F.col("full_reconcile_id").isNotNull()).alias("full"))
    days = pt.join(m, "id").filter("full").select("company_id", F.datediff("d", "date").alias("days"))
    per = {}
    for r in days.collect():
        per.setdefault(r["company_id"], []).append(r["days"])
    for company, values in per.items():
        values.sort()
        n = len(values)
        a = approx[company]
        assert a["settled"] == n
        for q, got in ((0.5, a["p50"]), (0.9, a["p90"])):
            lo = sum(v < got for v in values)
            hi = sum(v <= got for v in values)
            target = q * n
            assert lo - 0.01 * n <= target <= hi + 0.01 * n
