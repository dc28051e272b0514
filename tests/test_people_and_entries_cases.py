"""Hand-worked cases of payslip histories, people reports and of the entries
that payroll, VAT and billing jobs post. All records are made up."""

import datetime as dt

from pyspark.sql import functions as F

from ledgerspark.operators import hr, tax, workshop
from ledgerspark.operators import payroll as py
from ledgerspark.sources.schemas import SCHEMAS
from ledgerspark.sources.statements import bank_line_status

from .conftest import D, accounts, day, journal_lines, rows_of


def table(spark, name, rows):
    """A table from partial dicts; other columns are null."""
    schema = SCHEMAS[name]
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)


def employees(spark, rows):
    base = dict(company_id=1, contract_state="open", active=True, wage=D(1000), contract_start=day("2020-01-01"), notice_days=30)
    return table(spark, "employees", [{**base, "contract_id": r["id"], **r} for r in rows])


def leave(i, employee, kind, start, end, days=1, state="validate"):
    return dict(id=i, employee_id=employee, leave_type=kind, state=state, date_from=dt.datetime.fromisoformat(start),
                date_to=dt.datetime.fromisoformat(end), number_of_days=D(days))


def test_birthdays_of_leap_days(spark):
    e = employees(spark, [dict(id=1, birthday=day("2000-02-29")), dict(id=2, birthday=day("1990-01-10")), dict(id=3)])
    none = table(spark, "leaves", [])
    at = lambda d: {r["employee_id"]: str(r["next_birthday"]) for r in hr.employee_activity(e, none, d).collect()}
    assert at("2024-02-01") == {1: "2024-02-29", 2: "2025-01-10", 3: "None"}
    assert at("2023-02-01") == {1: "2023-02-28", 2: "2024-01-10", 3: "None"}
    assert at("2023-03-01") == {1: "2024-02-29", 2: "2024-01-10", 3: "None"}


def test_leave_counts_of_an_employee(spark):
    lv = table(spark, "leaves", [leave(1, 1, "annual", "2024-02-05", "2024-02-06", 2), leave(2, 1, "sick", "2023-05-01", "2023-05-01"),
                                 leave(3, 1, "annual", "2024-08-01", "2024-08-01", state="confirm")])
    r = hr.employee_activity(employees(spark, [dict(id=1, birthday=day("1990-07-15"))]), lv, "2024-06-30").first()
    assert (r["leave_requests"], r["leave_pending"], r["leave_days_this_year"], str(r["last_leave_end"])) == (3, 1, D(2), "2024-02-06")
    assert (r["days_to_birthday"], r["upcoming_birthday"]) == (15, True)


def test_worked_days_ignore_leaves_that_end_before_they_start(spark):
    lv = table(spark, "leaves", [leave(1, 1, "sick", "2024-06-05", "2024-06-03", 3), leave(2, 1, "annual", "2024-06-10", "2024-06-11", 2)])
    got = rows_of(hr.worked_days(employees(spark, [dict(id=1)]), lv, "2024-06-01", "2024-06-30"), "employee_id", "code", "days", "hours")
    assert got == [(1, "WORK100", D(18), D(144)), (1, "annual", D(2), D(16))]


def test_payslip_history_adds_up_slips_of_several_months(spark):
    slips = spark.createDataFrame([(i, 1, day(a), day(b), note) for i, a, b, note in [
        (1, "2024-01-01", "2024-01-31", False), (2, "2024-02-01", "2024-02-29", False), (3, "2024-02-01", "2024-02-29", True),
        (4, "2024-06-15", "2024-07-14", False)]], "slip_id long, employee_id long, date_from date, date_to date, credit_note boolean")
    worked = hr.slip_days(slips, table(spark, "leaves", [leave(1, 1, "sick", "2024-01-31", "2024-02-01", 2)]))
    lines = spark.createDataFrame([(1, "NET", D(100)), (2, "NET", D(90)), (3, "NET", D(30)), (4, "NET", D(7))],
                                  "slip_id long, code string, total decimal(18,2)")
    inputs = spark.createDataFrame([(2, "LO", D(5))], "slip_id long, code string, amount decimal(18,2)")
    got = rows_of(py.payslip_history(slips, lines, worked, inputs, "2024-01-01", "2024-06-30"), "measure", "code", "amount", "slips")
    assert got == [("days", "WORK100", D(22), 3), ("days", "sick", D(1), 3), ("hours", "WORK100", D(176), 3), ("hours", "sick", D(8), 3),
                   ("input", "LO", D(5), 1), ("total", "NET", D(160), 3)]


RULES = "rule_id long, register_id long, debit_account_id long, credit_account_id long"


def _slip_lines(spark):
    rows = [(1, 1, False, 1, "BASIC", D(100)), (1, 1, False, 2, "SOCIAL", D(-8)), (2, 2, True, 1, "BASIC", D(50))]
    return spark.createDataFrame([(s, e, day("2024-06-01"), day("2024-06-30"), n, r, c, t) for s, e, n, r, c, t in rows],
                                 "slip_id long, employee_id long, date_from date, date_to date, credit_note boolean, rule_id long, "
                                 "code string, total decimal(18,2)")


def test_contribution_register_totals(spark):
    rules = spark.createDataFrame([(1, None, 10, 20), (2, 7, 10, 20)], RULES)
    got = py.contribution_register(_slip_lines(spark), rules, "2024-06-01", "2024-06-30").collect()
    assert {(r["level"], r["register_id"], r["slip_id"], r["total"]) for r in got} == {
        ("line", 7, 1, D(-8)), ("slip", 7, 1, D(-8)), ("register", 7, None, D(-8))}


def test_payroll_entries_swap_sides_and_balance(spark):
    rules = spark.createDataFrame([(1, None, 10, None), (2, None, 20, 30)], RULES)
    got = rows_of(py.payroll_entries(_slip_lines(spark), rules, 99), "slip_id", "code", "account_id", "debit", "credit")
    assert got == [(1, "ADJUSTMENT", 99, D(0), D(100)), (1, "BASIC", 10, D(100), D(0)), (1, "SOCIAL", 20, D(0), D(8)),
                   (1, "SOCIAL", 30, D(8), D(0)), (2, "ADJUSTMENT", 99, D(50), D(0)), (2, "BASIC", 10, D(0), D(50))]


def test_loans_and_advances(spark):
    loans = spark.createDataFrame([(1, 5, D(900), day("2024-01-31"), "approved"), (2, 5, D(1), day("2024-01-31"), "draft")],
                                  "loan_id long, employee_id long, amount decimal(18,2), start_date date, state string")
    assert rows_of(py.loan_entries(loans, 40, 50), "entry_key", "account_id", "debit", "credit") == [
        ("LOAN/1", 40, D(900), D(0)), ("LOAN/1", 50, D(0), D(900))]
    e = employees(spark, [dict(id=1, work_email="one@example.org"), dict(id=2, contract_state="close")])
    asked = spark.createDataFrame([(i, e, day(d), D(a), False) for i, e, d, a in [
        (1, 1, "2024-05-02", 300), (2, 1, "2024-05-20", 2000), (3, 1, "2024-06-03", 300), (4, 2, "2024-05-02", 0)]],
        "advance_id long, employee_id long, date date, amount decimal(18,2), exceed_allowed boolean")
    slips = spark.createDataFrame([(1, day("2024-06-01"), day("2024-06-30"))], "employee_id long, date_from date, date_to date")
    got = {r["advance_id"]: (set(r["reasons"]) - {"too_soon"}, r["valid"]) for r in py.advance_checks(asked, e, slips).collect()}
    assert got[2][0] == {"second_advance_in_month", "over_wage"} and got[3][0] == {"month_already_paid"}
    assert got[1][0] == set() and got[4] == ({"no_address", "no_contract", "zero_amount"}, False)


def test_staff_changes(spark):
    e = employees(spark, [dict(id=1), dict(id=2), dict(id=3, contract_end=day("2024-03-01"))])
    changes = spark.createDataFrame([(1, 1, "resignation", day("2024-06-10"), None), (2, 2, "resignation", day("2024-05-31"), None),
                                     (3, 3, "transfer", day("2024-06-01"), 2), (4, 1, "transfer", day("2024-06-01"), 3)],
                                    "change_id long, employee_id long, kind string, date date, target_company_id long")
    got = {r["change_id"]: (str(r["effective_date"]), str(r["contract_end"]), r["active_after"], r["new_company_id"])
           for r in hr.apply_staff_changes(e, changes, "2024-06-30").collect()}
    assert got == {1: ("2024-07-10", "None", True, None), 2: ("2024-06-30", "None", False, None),
                   3: ("2024-06-01", "2024-03-01", True, 2), 4: ("2024-06-01", "2024-05-31", True, 3)}


def test_announcements_reach_by_every_route(spark):
    e = employees(spark, [dict(id=1, department_id=1, job_title="Painter"), dict(id=2, department_id=2), dict(id=3, department_id=1, active=False)])
    rows = [(1, "approved", "2024-06-01", None, True, [], [], []), (2, "approved", "2024-06-01", "2024-06-30", False, [1, 3], [1], ["Painter"]),
            (3, "approved", "2024-05-01", "2024-06-29", True, [], [], []), (4, "draft", "2024-06-01", None, True, [], [], [])]
    live = spark.createDataFrame([(i, s, day(a), b and day(b), *rest) for i, s, a, b, *rest in rows],
                                 "announcement_id long, state string, date_start date, date_end date, is_general boolean, "
                                 "employee_ids array<long>, department_ids array<long>, job_titles array<string>")
    assert rows_of(hr.announcement_audience(live, e, "2024-06-30"), "announcement_id", "employee_id", "route") == [
        (1, 1, "general"), (1, 2, "general"), (2, 1, "department"), (2, 1, "employee"), (2, 1, "job")]


def test_appraisals_and_reminders(spark):
    appraisals = spark.createDataFrame([(1, 9, [("manager", 2), ("colleague", 3), ("colleague", 4)])],
                                       "appraisal_id long, employee_id long, reviewers array<struct<role:string,reviewer_id:long>>")
    answers = spark.createDataFrame([(1, 2, True, True), (1, 3, True, False)], "appraisal_id long, reviewer_id long, sent boolean, done boolean")
    r = hr.appraisal_progress(appraisals, answers).first()
    assert (r["manager_reviewers"], r["self_reviewers"], r["colleague_reviewers"], r["surveys_sent"], r["surveys_done"]) == (1, 0, 2, 2, 1)
    e = employees(spark, [dict(id=1, contract_end=day("2024-07-05")), dict(id=2, contract_end=day("2024-06-30")), dict(id=3)])
    rules = spark.createDataFrame([(1, "soon", "contract_end", "before", 7, None), (2, "today", "contract_end", "today", None, None),
                                   (3, "old", "contract_end", "today", None, day("2024-06-01"))],
                                  "reminder_id long, name string, field string, mode string, days_before int, expiry_date date")
    rules = rules.withColumns({c: F.lit(None).cast("date") for c in ("date_from", "date_to")})
    assert rows_of(hr.active_reminders(rules, e, "2024-06-30"), "reminder_id", "employee_id") == [(1, 1), (1, 2), (2, 2)]


def test_vat_return_and_settlement(spark):
    taxes = table(spark, "taxes", [dict(id=1, company_id=1, type_tax_use="sale"), dict(id=2, company_id=1, type_tax_use="purchase"),
                                   dict(id=3, company_id=1, type_tax_use="none", parent_id=1)])
    chart = accounts(spark, [(1, "25", "liability_current"), (2, "10", "asset_cash")]).withColumn("is_vat", F.col("id") == 1)
    lines = journal_lines(spark, [dict(account_id=1, date="2024-02-01", credit=30, tax_line_id=1), dict(account_id=1, date="2024-02-01", credit=5, tax_line_id=3),
                                  dict(account_id=1, date="2024-02-02", debit=12, tax_line_id=2), dict(account_id=1, date="2024-03-01", debit=20),
                                  dict(account_id=1, date="2023-12-01", credit=4, tax_line_id=1)])
    ret = tax.vat_return(lines, taxes, chart, "2024-01-01", "2024-06-30")
    assert [tuple(r) for r in ret.collect()] == [(1, D(35), D(12), D(23), D(20), D(-3), D(-4))]
    entries = tax.vat_settlement_entries(tax.settlement_requests(ret, chart, "2024-06-30"))
    assert rows_of(entries, "kind", "account_id", "debit", "credit") == [("payment", 1, D(23), D(0)), ("payment", 2, D(0), D(23))]


def test_bank_lines_are_reconciled_once(spark):
    files = table(spark, "statement_files", [dict(file_id=1, journal_id=1)])
    lines = spark.createDataFrame([(1, n, day("2024-02-01"), D(a), None, reason) for n, a, reason in
                                   [(1, 50, None), (2, 50, None), (3, 7, "missing_name")]],
                                  "file_id long, line_no int, date date, amount decimal(18,2), partner_id long, reject_reason string")
    booked = journal_lines(spark, [dict(account_id=2, date="2024-02-01", debit=50)])
    got = rows_of(bank_line_status(lines, files, booked, accounts(spark, [(2, "10", "asset_cash")])), "line_no", "status")
    assert got == [(1, "reconciled"), (2, "valid"), (3, "invalid")]


def test_documents_for_billing_and_estimates(spark):
    jobs = table(spark, "jobs", [dict(id=1, company_id=1, partner_id=5, insurer_id=6, is_claim=True, state="in_progress")])
    line = lambda i, dept, state="complete", invoiced=False: dict(id=i, job_id=1, department=dept, product_id=1, quantity=D(2), price_unit=D(10),
                                                                  discount=D(0), line_state=state, invoiced=invoiced)
    lines = table(spark, "job_lines", [line(1, "parts"), line(2, "sublets"), line(3, "labour", "memo"), line(4, "parts", invoiced=True)])
    products = table(spark, "products", [dict(id=1, is_vehicle=False, is_storable=True)])
    assert rows_of(workshop.bill_jobs(jobs, lines, products), "job_line_id", "document_type", "document_key") == [
        (1, "customer_invoice", "INV-JOB-1"), (1, "stock_move", "SM-JL-1"), (2, "customer_invoice", "INV-JOB-1"), (2, "vendor_bill", "BILL-JOB-1")]
    assert {r["partner_id"] for r in workshop.bill_jobs(jobs, lines, products).filter("document_type = 'customer_invoice'").collect()} == {6}
    assert rows_of(workshop.jobs_from_estimates(jobs, lines), "document_key", "quantity") == [("JL-EST-3", D(2)), ("TS-EST-3", D(2))]
