"""VAT by tax and tag, discounts and job line pricing on hand-built rows."""

from ledgerspark.operators import invoicing as inv
from ledgerspark.operators import tax
from ledgerspark.operators import workshop as ws
from ledgerspark.sources.schemas import SCHEMAS

from .conftest import D, journal_lines


def _taxes(spark):
    rows = [(10, 1, "Sales 10%", D(10), "percent", "sale", False, None, [1, 2], False, 5, True),
            (20, 1, "Sales 20%", D(20), "percent", "sale", False, None, [2, 3], False, 5, True),
            (30, 1, "Levy group", D(0), "group", "sale", False, None, [], False, 5, True),
            (31, 1, "Levy A 5%", D(5), "percent", "none", False, 30, [4], False, 5, True),
            (40, 1, "Included 5%", D(5), "percent", "sale", True, None, [], False, 5, True)]
    return spark.createDataFrame(rows, SCHEMAS["taxes"])


def _sales(spark):
    return journal_lines(spark, [
        dict(move_id=1, account_id=2, date="2024-02-01", credit=100, tax_ids=[10]),
        dict(move_id=1, account_id=5, date="2024-02-01", credit=10, tax_line_id=10, display_type="tax"),
        dict(move_id=2, account_id=2, date="2024-02-01", credit=250, tax_ids=[20]),
        dict(move_id=2, account_id=5, date="2024-02-01", credit=50, tax_line_id=20, display_type="tax")])


def test_vat_report_and_tags(spark):
    vat = tax.vat_report(_sales(spark), _taxes(spark), "2024-01-01", "2024-12-31")
    assert {r["tax_id"]: (r["net"], r["tax"]) for r in vat.collect()} == {10: (D(-100), D(-10)), 20: (D(-250), D(-50))}
    tags = tax.vat_by_tag(vat, _taxes(spark))
    assert {r["tag_id"]: (r["net"], r["tax"]) for r in tags.collect()} == {
        1: (D(-100), D(-10)), 2: (D(-350), D(-60)), 3: (D(-250), D(-50))}


def test_group_tax_counts_for_its_children_once(spark):
    lines = journal_lines(spark, [dict(move_id=1, account_id=2, date="2024-02-01", credit=100, tax_ids=[30, 31])])
    vat = tax.vat_report(lines, _taxes(spark), "2024-01-01", "2024-12-31")
    assert [(r["tax_id"], r["net"]) for r in vat.collect()] == [(31, D(-100))]


def test_fixed_and_percent_discounts(spark):
    lines = journal_lines(spark, [
        dict(quantity=1, price_unit=200, discount_fixed=57, credit=143),
        dict(quantity=1, price_unit=200, discount=50, credit=100),
        dict(quantity=1, price_unit=200, discount=50, discount_fixed=57, credit=100),
        dict(quantity=3, price_unit=10, credit=31)])
    got = {r["id"]: (r["subtotal"], r["mismatch"], r["error"]) for r in inv.invoice_discount_check(lines).collect()}
    assert got == {1: (D("143.00"), False, None), 2: (D("100.00"), False, None), 3: (None, False, "both_discounts"),
                   4: (D("30.00"), True, None)}


def test_price_included_tax_is_taken_out_of_the_price(spark):
    rows = [(1, 1, "labour", None, None, D(2), D(105), D(0), [40], "complete", False, None)]
    lines = spark.createDataFrame(rows, SCHEMAS["job_lines"])
    r = ws.job_line_pricing(lines, _taxes(spark)).collect()[0]
    assert (r["base"], r["tax"], r["total"]) == (D(200), D(10), D(210))


def test_vehicle_catalog_codes_and_flags(spark):
    # Stock-book rows made up for the test: a repeated VIN in another case and a quantity of 2.
    rows = [(1, "wvw zzz1jz3w386752", "Van", D(1000), D(1)), (2, "WVWZZZ1JZ3W386752", "Van", D(1000), D(1)),
            (3, "JH4KA8260MC012345", "Coupe", D(2000), D(2))]
    book = spark.createDataFrame(rows, "row_id bigint, vin string, model string, landing_price decimal(18,4), quantity decimal(18,4)")
    got = {r["row_id"]: (r["default_code"], r["repeated_vin"], r["odd_quantity"]) for r in ws.vehicle_catalog(book).collect()}
    assert got == {1: ("VEH-WVWZZZ1J", True, False), 2: ("VEH-WVWZZZ1J", True, False), 3: ("VEH-JH4KA826", False, True)}


def test_customer_codes_continue_numbering_past_999(spark):
    import datetime as dt
    rows = [(1, "A", True, "retail", "RT999", None, None, None, None, [], False, D(0), D(0), True, dt.datetime(2024, 1, 1)),
            (2, "B", True, "retail", None, None, None, None, None, [], False, D(0), D(0), True, dt.datetime(2024, 1, 1)),
            (3, "C", True, "fleet", "", None, None, None, None, [], False, D(0), D(0), True, dt.datetime(2024, 1, 1)),
            (4, "D", True, "fleet", "FLX12", None, None, None, None, [], False, D(0), D(0), True, dt.datetime(2024, 1, 1)),
            (5, "E", True, "retail", None, None, None, None, None, [], False, D(0), D(0), True, dt.datetime(2024, 1, 1))]
    partners = spark.createDataFrame(rows, SCHEMAS["partners"])
    got = {r["partner_id"]: r["customer_code"] for r in ws.customer_codes(partners).collect()}
    assert got == {2: "RT1000", 3: "FL001", 5: "RT1001"}
