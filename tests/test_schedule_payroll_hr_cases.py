"""Recurring schedules, budgets, payroll rules, loans and HR helpers on
small hand-built inputs."""

import datetime as dt

from pyspark.sql import functions as F

from ledgerspark.functions.labels import magnitude_label
from ledgerspark.operators import hr
from ledgerspark.operators import payroll as py
from ledgerspark.operators import schedules as sc
from ledgerspark.sources.schemas import SCHEMAS

from .conftest import D

TEMPLATE = "template_id bigint, company_id bigint, partner_id bigint, date_start date, date_end date, interval_unit string, interval_count int"


def test_monthly_schedule_keeps_the_month_end_drift(spark):
    t = spark.createDataFrame([(1, 1, 1, dt.date(2023, 1, 31), dt.date(2023, 5, 1), "months", 1)], TEMPLATE)
    dates = [r["date"] for r in sc.recurring_schedule(t).orderBy("date").collect()]
    assert dates == [dt.date(2023, 1, 31), dt.date(2023, 2, 28), dt.date(2023, 3, 28), dt.date(2023, 4, 28)]


def test_schedule_steps_stop_strictly_before_the_end(spark):
    t = spark.createDataFrame([(1, 1, 1, dt.date(2024, 1, 1), dt.date(2024, 1, 29), "weeks", 2),
                               (2, 1, 1, dt.date(2024, 1, 1), dt.date(2024, 1, 31), "days", 10),
                               (3, 1, 1, dt.date(2020, 2, 29), dt.date(2023, 3, 1), "years", 1)], TEMPLATE)
    got = {}
    for r in sc.recurring_schedule(t).collect():
        got.setdefault(r["template_id"], []).append(r["date"])
    assert sorted(got[1]) == [dt.date(2024, 1, 1), dt.date(2024, 1, 15)]
    assert sorted(got[2]) == [dt.date(2024, 1, 1), dt.date(2024, 1, 11), dt.date(2024, 1, 21)]
    assert sorted(got[3]) == [dt.date(2020, 2, 29), dt.date(2021, 2, 28), dt.date(2022, 2, 28), dt.date(2023, 2, 28)]


def test_due_entries_skip_posted_keys(spark):
    t = spark.createDataFrame([(7, 1, 1, dt.date(2024, 1, 31), dt.date(2024, 12, 31), "months", 1)], TEMPLATE).withColumn(
        "amount", F.lit(D(10))).withColumn("debit_account_id", F.lit(1).cast("bigint")).withColumn("credit_account_id", F.lit(2).cast("bigint"))
    posted = spark.createDataFrame([("7/2024-01-31",)], "entry_key string")
    out = sc.due_recurring_entries(sc.recurring_schedule(t), posted, dt.date(2024, 3, 31)).collect()
    assert sorted({r["entry_key"] for r in out}) == ["7/2024-02-29", "7/2024-03-29"]
    assert sum(r["debit"] for r in out) == sum(r["credit"] for r in out) == D(20)


def test_magnitude_labels(spark):
    vals = [D("0"), D("999.995"), D("12345.678"), D("-2500000"), D("1000")]
    df = spark.createDataFrame([(v,) for v in vals], "v decimal(38,6)")
    assert [r["l"] for r in df.select(magnitude_label(F.col("v")).alias("l")).collect()] == [
        "0.00", "1000.00", "12.35K", "-2.50M", "1.00K"]


def test_pay_run_rules_see_earlier_rules_and_categories(spark):
    rules = spark.createDataFrame([
        (1, 1, "BASIC", "Basic", 1, "BASIC", None, "always", None, None, None, "expr", None, None, None, "wage", None, 100.0, None, 10, 20, []),
        (2, 1, "BONUS", "Bonus", 2, "ALW", None, "range", "BASIC", 0.0, 2000.0, "fixed", 100.0, None, None, None, None, 100.0, None, 10, 20, []),
        (3, 1, "BONUS_EXTRA", "Extra", 3, "ALW", 2, "always", None, None, None, "fixed", 10.0, None, None, None, None, 100.0, None, 10, 20, []),
        (4, 1, "TAX", "Tax", 4, "DED", None, "always", None, None, None, "percentage", None, "cat_BASIC + cat_ALW", -10.0, None, None, 100.0, 7, 20, 30, []),
        (5, 1, "LOAN", "Loan", 5, "DED", None, "expr", "input_LO > 0", None, None, "expr", None, None, None, "-input_LO", None, 100.0, None, 20, 40, ["LO"]),
        (6, 1, "NET", "Net", 9, "NET", None, "always", None, None, None, "expr", None, None, None, "cat_BASIC + cat_ALW + cat_DED", None, 100.0, None, None, None, [])],
        "rule_id bigint, structure_id bigint, code string, name string, sequence int, category string, parent_rule_id bigint, "
        "condition_kind string, condition_expr string, range_min double, range_max double, amount_kind string, amount_fixed double, "
        "amount_base string, amount_percentage double, amount_expr string, quantity_expr string, rate double, register_id bigint, "
        "debit_account_id bigint, credit_account_id bigint, input_codes array<string>")
    structures = spark.createDataFrame([(1, "BASE", None)], "structure_id bigint, code string, parent_id bigint")
    assign = spark.createDataFrame([(1, 1), (2, 1)], "employee_id bigint, structure_id bigint")
    app = py.applicable_rules(assign, structures, rules)
    slips = spark.createDataFrame([(11, 1, 1, 1, D(1500), dt.date(2024, 6, 1), dt.date(2024, 6, 30), False),
                                   (12, 2, 2, 1, D(3000), dt.date(2024, 6, 1), dt.date(2024, 6, 30), False)],
                                  "slip_id bigint, employee_id bigint, contract_id bigint, structure_id bigint, wage decimal(18,2), "
                                  "date_from date, date_to date, credit_note boolean")
    worked = spark.createDataFrame([(1, "WORK100", D(20), D(160))], "employee_id bigint, code string, days decimal(18,4), hours decimal(18,4)")
    inputs = spark.createDataFrame([(11, "LO", D(50))], "slip_id bigint, code string, amount decimal(18,2)")
    lines = py.compute_payslips(slips, app, rules, worked, inputs)
    got = {(r["slip_id"], r["code"]): r["total"] for r in lines.collect()}
    assert got == {(11, "BASIC"): D(1500), (11, "BONUS"): D(100), (11, "BONUS_EXTRA"): D(10), (11, "TAX"): D(-161),
                   (11, "LOAN"): D(-50), (11, "NET"): D(1399),
                   (12, "BASIC"): D(3000), (12, "TAX"): D(-300), (12, "NET"): D(2700)}
    entries = py.payroll_entries(lines, rules, 99).collect()
    for slip in (11, 12):
        rows = [r for r in entries if r["slip_id"] == slip]
        assert sum(r["debit"] for r in rows) == sum(r["credit"] for r in rows)
    cats = {(r["slip_id"], r["category"]): r["total"] for r in py.payslip_categories(
        lines, [("BASIC", "GROSS"), ("ALW", "GROSS"), ("GROSS", None), ("DED", None), ("NET", None)]).collect()}
    assert cats[(11, "GROSS")] == D(1610)


def test_loan_instalments_drift_and_last_takes_remainder(spark):
    loans = spark.createDataFrame([(1, 5, D(1000), 3, dt.date(2024, 1, 31), "approved")],
                                  "loan_id bigint, employee_id bigint, amount decimal(18,2), installments int, start_date date, state string")
    s = py.loan_schedule(loans, dt.date(2024, 2, 29)).orderBy("seq").collect()
    assert [r["date"] for r in s] == [dt.date(2024, 1, 31), dt.date(2024, 2, 29), dt.date(2024, 3, 29)]
    assert [r["installment"] for r in s] == [D("333.33"), D("333.33"), D("333.34")]
    st = py.loan_status(loans, py.loan_schedule(loans, dt.date(2024, 2, 29))).collect()[0]
    assert (st["paid"], st["balance"]) == (D("666.66"), D("333.34"))


def test_leave_requests_from_mail(spark):
    emp = spark.createDataFrame([(1, "Ana", "Ana.Lu@staff.example", 1, None, "Workshop", None, None, None, dt.date(2020, 1, 1), None,
                                  True, 1, "open", D(1), dt.date(2020, 1, 1), None, 30, None, None)], SCHEMAS["employees"])
    # Mails made up for the test: a one-day request, a range, a wrong subject and an outside sender.
    mails = spark.createDataFrame([
        (1, "Leave request - sick", "ana.lu@STAFF.example", "<p>Off on <b>03/06/2024</b></p>"),
        (2, "LEAVE REQUEST", "Ana.Lu@staff.example", "from 10/06/2024 to 14/06/2024, back on 17/06/2024"),
        (3, "Lunch", "ana.lu@staff.example", "12/06/2024"),
        (4, "Leave request", "someone@elsewhere.example", "12/06/2024"),
        (5, "Leave request", "ana.lu@staff.example", "I am ill")], "mail_id bigint, subject string, sender string, body string")
    out = {r["mail_id"]: (r["employee_id"], r["date_from"], r["number_of_days"])
           for r in hr.leave_requests_from_mail(mails, emp, "Leave Request", "staff.example").collect()}
    assert out == {1: (1, dt.date(2024, 6, 3), 1), 2: (1, dt.date(2024, 6, 10), 5), 5: (1, None, None)}


def test_overlapping_periods_without_pairs(spark):
    ranges = spark.createDataFrame([
        (1, 1, dt.date(2015, 1, 1), dt.date(2015, 12, 31)), (2, 1, dt.date(2015, 1, 1), dt.date(2016, 12, 31)),
        (3, 1, dt.date(2017, 1, 1), dt.date(2017, 12, 31)), (4, 2, dt.date(2018, 5, 1), dt.date(2018, 4, 1)),
        (5, 2, dt.date(2019, 1, 1), dt.date(2019, 1, 31))], "id bigint, company_id bigint, date_start date, date_end date")
    got = {r["id"]: (r["issue"], r["overlaps_with"]) for r in sc.overlapping_periods(ranges, ["company_id"]).collect()}
    assert got == {2: ("overlap", 1), 4: ("inverted", None)}


def test_budget_actuals_and_progress(spark):
    from .conftest import journal_lines
    jl = journal_lines(spark, [
        dict(id=1, account_id=7, date="2024-01-10", credit=100),
        dict(id=2, account_id=7, date="2024-04-10", credit=50),                     # outside the first quarter
        dict(id=3, account_id=8, date="2024-02-01", debit=40, analytic_distribution={"5": D(50), "6,5": D(50)}),
        dict(id=4, account_id=7, date="2024-02-01", credit=10, state="draft")])     # drafts do not count
    links = spark.createDataFrame([(3, 5, D(100)), (3, 6, D(50))], "id bigint, analytic_account_id bigint, percentage decimal(18,2)")
    lines = spark.createDataFrame([
        (1, 10, 1, None, [7], dt.date(2024, 1, 1), dt.date(2024, 3, 31), None, D(200)),
        (2, 10, 1, 5, [], dt.date(2024, 1, 1), dt.date(2024, 3, 31), None, D(-80)),
        (3, 11, 1, None, [7], dt.date(2024, 1, 1), dt.date(2024, 12, 31), dt.date(2024, 2, 1), D(120))],
        "budget_line_id bigint, budget_id bigint, company_id bigint, analytic_account_id bigint, account_ids array<bigint>, "
        "date_from date, date_to date, paid_date date, planned decimal(18,2)")
    act = {r["budget_line_id"]: r["actual"] for r in sc.budget_actuals(lines, jl, links).collect()}
    assert act == {1: D(100), 2: D(-40), 3: D(150)}
    prog = {(r["level"], r["budget_line_id"], r["budget_id"]): r for r in sc.budget_progress(sc.budget_actuals(lines, jl, links),
                                                                                            dt.date(2024, 2, 15)).collect()}
    line1 = prog[("line", 1, 10)]
    assert line1["expected"] == D("100.00") and line1["achievement_pct"] == 100.0 and not line1["over_budget"]
    assert prog[("line", 3, 11)]["expected"] == D(120) and prog[("line", 3, 11)]["over_budget"]
    assert prog[("line", 2, 10)]["over_budget"] is False
    assert prog[("budget", None, 10)]["planned"] == D(120)
