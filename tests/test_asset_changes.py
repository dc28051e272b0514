"""Changed depreciation plans and the fixed-asset note, against a plain version."""

import datetime as dt
from decimal import ROUND_HALF_UP, Decimal

from ledgerspark.operators import assets as fa

from .conftest import D

CENT = Decimal("0.01")
# id, method, value, instalments, months between them, pro rata, factor, change: date, instalments in all, last date
ASSETS = [
    (1, "linear", 1000, 10, 1, False, None, "2023-03-31", 6, None),
    (2, "linear", 1000, 10, 1, True, None, "2023-03-31", 6, None),
    (3, "degressive", 1000, 5, 3, False, "0.3", "2023-05-01", 8, None),
    (4, "degressive", 777, 6, 1, False, "0.4", "2023-02-28", None, "2023-09-29"),
    (5, "linear", 100, 4, 12, False, None, "2024-01-10", None, "2024-01-15"),  # no instalment would be left
    (6, "linear", 100, 3, 1, False, None, "2025-01-01", 9, None),  # nothing after the change
    (7, "linear", 100, 3, 1, False, None, "2022-01-01", 9, None),  # nothing before it
    (8, "linear", 1000, 10, 1, False, None, "2023-03-31", 2, None),  # fewer than there are
]


def month_end(year, month):
    return dt.date(year + month // 12, month % 12 + 1, 1) - dt.timedelta(1)


def expected(asset, rows):
    i, method, value, _, period, prorata, factor, change, number, end = asset
    change, end = dt.date.fromisoformat(change), end and dt.date.fromisoformat(end)
    kept, later = [r for r in rows if r[1] <= change], [r for r in rows if r[1] > change]
    if not kept or not later:
        return rows
    dates, at = [], later[0][1]
    while len(dates) < 50:
        dates.append(at)
        at = month_end(at.year, at.month - 1 + period + 1)
    dates = [d for d in dates if d <= end] if end else dates[:max(0, number + (method == "linear" and prorata) - len(kept))]
    left = whole = Decimal(value) - sum(r[2] for r in kept)
    new = []
    for k, day in enumerate(dates):
        part = left * Decimal(factor) if method == "degressive" else whole / len(dates)
        amount = left if k == len(dates) - 1 else part.quantize(CENT, ROUND_HALF_UP)
        left -= amount
        new.append((len(kept) + k + 1, day, amount))
    return kept + new if new else rows


def test_changed_plans_keep_their_method(spark):
    rows = [(a[0], 1, a[0] % 2, dt.date(2023, 1, 10), D(a[2]), a[1], a[3], a[4], a[5], a[6] and D(a[6])) for a in ASSETS]
    assets = spark.createDataFrame(rows, "asset_id long, company_id long, product_id long, acquired date, value decimal(18,2), method string, "
                                         "number int, period int, prorata boolean, factor decimal(18,4)")
    day = lambda s: s and dt.date.fromisoformat(s)
    changes = spark.createDataFrame([(a[0], day(a[7]), a[8], day(a[9])) for a in ASSETS], "asset_id long, change_date date, method_number int, method_end date")
    schedule = fa.depreciation_schedule(assets)
    planned = fa.planned_changes(schedule, assets, changes)
    new = fa.replan(schedule, planned)
    by_asset = lambda df: {a[0]: sorted((r["seq"], r["date"], r["amount"]) for r in df.collect() if r["asset_id"] == a[0]) for a in ASSETS}
    old, got = by_asset(schedule), by_asset(new)
    for a in ASSETS:
        assert got[a[0]] == expected(a, old[a[0]]), a
        assert sum(r[2] for r in got[a[0]]) == a[2]
    assert {r["asset_id"] for r in planned.filter("count < 1").collect()} == {5, 8}

    products = spark.createDataFrame([(0, 7), (1, 7)], "id long, categ_id long")
    for r in fa.asset_note(assets, new, products, [2022, 2023, 2024]).collect():
        charged = lambda test: sum(x[2] for rows in got.values() for x in rows if test(x[1].year))
        assert r["year"] > 2022 and r["cost_closing"] == sum(a[2] for a in ASSETS)
        assert (r["depreciation_opening"], r["charge"]) == (charged(lambda y: y < r["year"]), charged(lambda y: y == r["year"]))
        assert r["net"] == r["cost_closing"] - r["depreciation_opening"] - r["charge"] and r["additions"] == (r["cost_closing"] if r["year"] == 2023 else 0)
