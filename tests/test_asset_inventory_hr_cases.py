"""Depreciation, stock classes, absence and management chains on
hand-built rows."""

import datetime as dt

from pyspark.sql import functions as F

from ledgerspark.operators import assets as fa
from ledgerspark.operators import hr
from ledgerspark.operators import inventory as inv
from ledgerspark.sources.schemas import SCHEMAS

from .conftest import D


def _assets(spark, rows):
    schema = ("asset_id bigint, company_id bigint, product_id bigint, acquired date, value decimal(18,2), method string, "
              "number int, period int, prorata boolean, factor decimal(18,4)")
    return spark.createDataFrame(rows, schema)


def test_linear_last_instalment_takes_the_remainder(spark):
    a = _assets(spark, [(1, 1, 1, dt.date(2024, 1, 15), D(1000), "linear", 3, 1, False, None)])
    s = fa.depreciate_linear(a).orderBy("seq").collect()
    assert [r["amount"] for r in s] == [D("333.33"), D("333.33"), D("333.34")]
    assert [r["date"] for r in s] == [dt.date(2024, 1, 31), dt.date(2024, 2, 29), dt.date(2024, 3, 31)]
    assert s[-1]["remaining"] == D(0)


def test_linear_pro_rata_adds_an_instalment(spark):
    a = _assets(spark, [(1, 1, 1, dt.date(2024, 1, 17), D(1200), "linear", 12, 1, True, None)])
    s = fa.depreciate_linear(a).orderBy("seq").collect()
    assert len(s) == 13
    assert s[0]["amount"] == D("48.39")            # 100 x 15 / 31 days (17 to 31 January)
    assert sum(r["amount"] for r in s) == D(1200)


def test_degressive_rounds_each_step(spark):
    a = _assets(spark, [(1, 1, 1, dt.date(2024, 1, 15), D(1000), "degressive", 3, 12, False, D("0.3"))])
    s = fa.depreciate_degressive(a).orderBy("seq").collect()
    assert [r["amount"] for r in s] == [D(300), D(210), D(490)]
    assert [r["remaining"] for r in s] == [D(700), D(490), D(0)]


def _moves(spark, rows):
    out = []
    for i, (product, src, dst, qty, when, value) in enumerate(rows, start=1):
        out.append((i, f"M{i}", product, 1, 1, 2, src, dst, 1, when, "done", D(qty), D(1), None,
                    None if value is None else D(value), None, None))
    return spark.createDataFrame(out, SCHEMAS["stock_moves"])


def test_fsn_classes_at_the_edges(spark):
    t0 = dt.datetime(2024, 1, 1)
    rows = []
    # product p: opening stock 100 at the start, sales s during the period, refilled so closing is 100
    for p, sales in [(1, 301), (2, 300), (3, 100), (4, 99)]:
        rows += [(p, "supplier", "internal", 100, t0, None), (p, "internal", "customer", sales, t0 + dt.timedelta(days=5), None),
                 (p, "supplier", "internal", sales, t0 + dt.timedelta(days=6), None)]
    rows += [(5, "supplier", "internal", 10, t0 + dt.timedelta(days=1), None)]
    f = inv.fsn_classification(_moves(spark, rows), t0, dt.datetime(2024, 12, 31))
    got = {r["product_id"]: (r["turnover"], r["fsn"]) for r in f.collect()}
    assert got[1] == (D("3.01"), "Fast") and got[2] == (D("3.00"), "Slow") and got[3] == (D("1.00"), "Slow")
    assert got[4] == (D("0.99"), "Non Moving") and got[5][1] == "Non Moving"


def test_xyz_classes(spark):
    t0 = dt.datetime(2024, 1, 1)
    rows = [(p, "supplier", "internal", 1, t0, v) for p, v in [(1, 60), (2, 30), (3, 10)]]
    x = inv.xyz_classification(_moves(spark, rows))
    assert {r["product_id"]: r["xyz"] for r in x.collect()} == {1: "X", 2: "Y", 3: "Z"}


def _employees(spark, rows):
    out = []
    for eid, parent in rows:
        out.append((eid, f"E{eid}", None, 1, 1, "Workshop", parent, None, None, dt.date(2020, 1, 1), None, True, eid,
                    "open", D(1000), dt.date(2020, 1, 1), None, 30, None, None))
    return spark.createDataFrame(out, SCHEMAS["employees"])


def test_bradford_factor(spark):
    emp = _employees(spark, [(1, None), (2, None)])
    lv = spark.createDataFrame([
        (i, 1, "sick", "validate", dt.datetime(2024, 1, d), dt.datetime(2024, 1, d + 1), D(n), None, dt.datetime(2024, 1, 1))
        for i, (d, n) in enumerate([(1, 3), (10, 3), (20, 4)], start=1)], SCHEMAS["leaves"])
    got = {r["employee_id"]: (r["spells"], r["factor"]) for r in hr.bradford_factor(emp, lv, dt.datetime(2024, 6, 30)).collect()}
    assert got == {1: (3, D(90)), 2: (0, None)}


def test_manager_chain_matches_a_walk_and_stops_at_cycles(spark):
    edges = [(1, 2), (2, 3), (3, 4), (4, 2), (5, 1), (6, None), (7, 99)]
    emp = _employees(spark, edges)
    got = {(r["employee_id"], r["manager_id"]): r["depth"] for r in hr.manager_chain(emp).collect()}
    parent = {e: p for e, p in edges if p in {x for x, _ in edges}}
    expected = {}
    for e in parent:
        seen, cur, depth = set(), parent.get(e), 1
        while cur is not None and cur not in seen:
            expected.setdefault((e, cur), depth)
            seen.add(cur)
            cur, depth = parent.get(cur), depth + 1
    assert got == expected


def test_stock_movement_flows(spark):
    t = lambda d: dt.datetime(2024, 1, d)
    rows = [(1, "supplier", "internal", 10, t(1), None), (1, "internal", "customer", 3, t(5), None),
            (1, "customer", "internal", 1, t(6), None), (1, "internal", "internal", 2, t(7), None),
            (1, "internal", "inventory", 1, t(8), None), (1, "internal", "customer", 4, t(20), None)]
    out = inv.stock_movement(_moves(spark, rows), dt.datetime(2024, 1, 2), dt.datetime(2024, 1, 10)).collect()[0]
    assert (out["opening"], out["sales"], out["sales_return"], out["internal_in"], out["internal_out"],
            out["adjustment_out"], out["closing"]) == (D(10), D(3), D(1), D(2), D(2), D(1), D(7))


def test_currency_conversion_as_of_and_through_a_third_currency(spark):
    from ledgerspark.operators import ledger as gl
    rates = spark.createDataFrame([("USD", "EUR", dt.date(2024, 1, 1), D("0.9")), ("USD", "EUR", dt.date(2024, 1, 10), D("0.8")),
                                   ("GBP", "USD", dt.date(2024, 1, 5), D("1.25"))],
                                  "from_currency string, to_currency string, date date, rate decimal(18,8)")
    lines = spark.createDataFrame([(1, dt.date(2023, 12, 31), "USD", D(100)), (2, dt.date(2024, 1, 9), "USD", D(100)),
                                   (3, dt.date(2024, 1, 10), "USD", D(100)), (4, dt.date(2024, 1, 12), "GBP", D(100)),
                                   (5, dt.date(2024, 1, 3), "GBP", D(100)), (6, dt.date(2024, 1, 3), "EUR", D(100))],
                                  "id bigint, date date, currency string, amount_currency decimal(18,2)")
    got = {r["id"]: r["converted"] for r in gl.convert_currency(lines, rates, "EUR").collect()}
    assert got == {1: None, 2: D(90), 3: D(80), 4: D(100), 5: None, 6: D(100)}
    twice = rates.union(rates)  # delivered twice
    assert {r["id"]: r["converted"] for r in gl.convert_currency(lines, twice, "EUR").collect()} == got


def test_requisition_split_prices_and_orders(spark):
    lines = spark.createDataFrame([(1, 100, 1, 10, D(2), "internal"), (2, 100, 1, 11, D(3), "purchase"),
                                   (3, 101, 1, 12, D(1), "purchase"), (4, 101, 1, 13, D(5), "purchase")],
                                  "requisition_line_id bigint, job_id bigint, company_id bigint, product_id bigint, "
                                  "quantity decimal(18,4), kind string")
    prices = spark.createDataFrame([(1, 11, 900, D(7), dt.datetime(2024, 1, 1)), (1, 11, 901, D(9), dt.datetime(2024, 3, 1)),
                                    (1, 12, 900, None, dt.datetime(2024, 2, 1))],
                                   "company_id bigint, product_id bigint, vendor_id bigint, vendor_price decimal(18,4), _last timestamp")
    products = spark.createDataFrame([(p, None, {"en_US": f"P{p}"}, 1, "Parts", "parts", "consu", True, False, True, D(c), D(c * 2),
                                       None, None, None, None, None) for p, c in [(10, 4), (11, 5), (12, 6)]], SCHEMAS["products"])
    got = {r["requisition_line_id"]: (r["document_type"], r["vendor_id"], r["order_key"], r["price_unit"])
           for r in inv.split_requisitions(lines, prices, products).collect()}
    assert got == {1: ("stock_move", None, None, D(4)), 2: ("purchase_order", 901, "PO-1-901", D(9)),
                   3: ("purchase_order", 900, "PO-1-900", D(6)), 4: ("purchase_order", None, "PO-1-none", D(0))}


def test_attrition_ignores_future_joiners(spark):
    emp = _employees(spark, [(1, None), (2, None), (3, None)])
    emp = emp.withColumn("joining_date", F.when(F.col("id") == 3, F.lit("2024-08-01").cast("date")).otherwise(F.col("joining_date")))
    emp = emp.withColumn("resign_date", F.when(F.col("id") == 2, F.lit("2024-06-10").cast("date")))
    rows = {r["month"]: r for r in hr.attrition_rate(emp, dt.date(2024, 6, 30)).collect()}
    june = rows[dt.date(2024, 6, 1)]
    assert (june["opening"], june["closing"], june["leavers"]) == (2, 1, 1)
    assert abs(june["rate"] - 100.0 / 1.5) < 1e-9
