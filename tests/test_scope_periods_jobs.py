"""Report scopes, periods, job enrichment, reminders, follow-ups and deferred revenue on small rows."""

import datetime as dt

from ledgerspark.operators import hr
from ledgerspark.operators import invoicing as inv
from ledgerspark.operators import ledger as gl
from ledgerspark.operators import receivables as ar
from ledgerspark.operators import schedules as sc
from ledgerspark.operators import workshop as ws
from ledgerspark.sources.schemas import SCHEMAS
from ledgerspark.streaming.jobs import EntryPoster

from .conftest import D, accounts, journal_lines

PT = ("type_id bigint, prefix string, date_start date, unit string, step int, count int, date_end date, "
      "index_start int, pad int")


def test_period_generation_four_quarters_and_month_ends(spark):
    types = spark.createDataFrame([(1, "Q", dt.date(1943, 1, 1), "months", 3, 4, None, 1, 2),
                                   (2, "M", dt.date(2024, 1, 31), "months", 1, 3, None, 1, 3),
                                   (3, "W", dt.date(2024, 1, 1), "days", 10, None, dt.date(2024, 1, 31), 9, 2)], PT)
    got = {}
    for r in sc.generate_periods(types).collect():
        got.setdefault(r["type_id"], []).append((r["name"], r["date_from"], r["date_to"]))
    q = sorted(got[1])
    assert len(q) == 4 and q[3] == ("Q04", dt.date(1943, 10, 1), dt.date(1943, 12, 31))
    assert sorted(got[2]) == [("M001", dt.date(2024, 1, 31), dt.date(2024, 2, 28)),
                              ("M002", dt.date(2024, 2, 29), dt.date(2024, 3, 30)),
                              ("M003", dt.date(2024, 3, 31), dt.date(2024, 4, 29))]
    assert [n for n, _, _ in sorted(got[3])] == ["W09", "W10", "W11", "W12"]


def test_scope_date_modes_and_filters(spark):
    acc = accounts(spark, [(1, "121000", "asset_receivable"), (2, "400000", "income")])
    jl = journal_lines(spark, [dict(id=1, account_id=1, date="2023-05-01", debit=1), dict(id=2, account_id=2, date="2023-05-01", credit=1),
                               dict(id=3, account_id=1, date="2024-02-01", debit=2, journal_id=7, partner_id=5),
                               dict(id=4, account_id=2, date="2024-02-01", credit=2, journal_id=7, state="draft"),
                               dict(id=5, account_id=2, date="2024-03-01", credit=3, analytic_distribution={"11,12": D(100)})])
    ids = lambda scope: sorted(r["id"] for r in gl.filter_lines(jl, acc, scope).collect())
    assert ids(gl.Scope("2024-01-01", "2024-12-31")) == [3, 5]
    assert ids(gl.Scope("2024-01-01", "2024-12-31", "range_with_history")) == [1, 3, 5]
    assert ids(gl.Scope("2024-01-01", None, "before")) == [1, 2]
    assert ids(gl.Scope(states=("draft", "posted"), journals=(7,))) == [3, 4]
    assert ids(gl.Scope(analytic_accounts=(12,))) == [5]
    assert ids(gl.Scope(partners=(5,))) == [3]


def test_enrich_jobs_by_plate_then_vin_and_contract_status(spark):
    at = dt.datetime(2024, 1, 1)
    jobs = spark.createDataFrame([(i, f"J{i}", 1, 1, None, False, None, plate, vin, None, "draft", None, at, None)
                                  for i, plate, vin in [(1, " ab 12 cd", None), (2, None, "VIN9"), (3, "ZZ", None), (4, " ", "vin9")]],
                                 SCHEMAS["jobs"])
    contract = lambda i, state: (i, state, None, None, [], [])
    rest = (None,) * 7
    vehicles = spark.createDataFrame([(10, False, "AB12CD", "VIN1", None, 7, [contract(101, "open"), contract(100, "closed")], *rest),
                                      (11, True, "ab12 cd", "VIN1", None, 8, None, *rest),
                                      (20, False, "XY99", "VIN9", None, 9, [contract(200, "closed")], *rest),
                                      (30, False, "", "", None, 6, [], *rest)], SCHEMAS["vehicles"])
    # phone numbers made up for the test
    calls = spark.createDataFrame([(5, 2, "555-2"), (4, 2, "555-1"), (3, 2, ""), (6, 3, "555-9")], "id bigint, job_id bigint, phone string")
    partners = spark.createDataFrame([(41, "555-1"), (40, "555-1"), (42, "555-2")], "id bigint, phone string")
    got = {r["job_id"]: tuple(r)[1:] for r in ws.enrich_jobs(jobs, vehicles, calls, partners).collect()}
    assert got == {1: (10, 101, "incontract", 7), 2: (20, 200, "outcontract", 40), 3: (None, None, None, None), 4: (None, None, None, None)}


def test_periods_pad_names_to_the_number_of_ranges(spark):
    types = spark.createDataFrame([(1, "M", dt.date(2024, 1, 1), "months", 1, None, dt.date(2024, 10, 1), 1, None),
                                   (2, "Y", dt.date(2024, 1, 1), "years", 1, None, dt.date(2026, 12, 31), 1, None)], PT)
    names = sorted(r["name"] for r in sc.generate_periods(types).collect())
    assert names == [f"M{i:02}" for i in range(1, 11)] + ["Y1", "Y2", "Y3"]


def test_document_reminders_by_mode(spark):
    day = dt.date
    people = spark.createDataFrame([(1, "a@example.org", day(2024, 3, 10), day(2024, 3, 4)), (2, None, None, None)],
                                   "id bigint, work_email string, id_card_expiry date, passport_expiry date")
    due = lambda *rules: [(r["kind"], r["day"].day, r["days_left"]) for r in
                          hr.document_reminders(people, day(2024, 3, 1), day(2024, 3, 12), rules).orderBy("kind", "day").collect()]
    assert due(("id_card", "single", 5)) == [("id_card", 10, 0)]
    assert due(("id_card", "multi", 3), ("passport", None, None)) == [("id_card", 7, 3), ("id_card", 10, 0)]
    assert due(("id_card", "multi", None)) == [("id_card", 10, 0)]
    assert due(("id_card", "everyday", 1)) == [("id_card", 9, 1), ("id_card", 10, 0), ("id_card", 11, -1), ("id_card", 12, -2)]
    assert due(("passport", "everyday_after", 1)) == [("passport", d, 4 - d) for d in range(1, 6)]
    assert due(("id_card", None, 30)) == [("id_card", 3, 7)]


def test_followups_raise_one_level_a_run(spark):
    acc = accounts(spark, [(1, "121000", "asset_receivable")])
    line = lambda i, debit, due, partner=5: dict(id=i, account_id=1, date="2024-01-01", due_date=due, debit=debit, partner_id=partner)
    jl = journal_lines(spark, [line(1, 100, "2024-01-01"), line(2, 50, "2024-03-01"), line(3, 70, "2024-01-01", 6), line(4, 9, None, None)])
    matches = spark.createDataFrame([(1, 3, 99, D(70), D(70), D(70), dt.date(2024, 2, 15), None, 1, None)], SCHEMAS["matches"])
    partners = spark.createDataFrame([(5, " "), (6, "b@example.org")], "id bigint, email string")
    levels = [(7, 10, True, False, False), (8, 20, True, True, True)]
    runs = [dt.date(2024, 2, 1), dt.date(2024, 3, 1), dt.date(2024, 3, 12), dt.date(2024, 3, 13)]

    def result(dates):
        lines = ar.followup_lines(jl, matches, acc, dates, levels)
        return sorted(tuple(r) for r in ar.followup_runs(lines, partners, levels).collect())

    expected = [(runs[0], 1, 5, 1, 7, True, False, False, True, D("150.00")), (runs[0], 1, 6, 1, 7, True, False, False, False, D("70.00")),
                (runs[1], 1, 5, 1, 8, True, True, True, True, D("150.00")), (runs[2], 1, 5, 1, 8, True, True, True, True, D("150.00"))]
    assert result(runs) == expected
    assert result(runs[:2]) == expected[:3]  # later runs change nothing


def test_deferred_entries_balance_and_are_posted_once(spark, scratch):
    acc = accounts(spark, [(1, "400000", "income"), (2, "230000", "liability_current")])
    products = spark.createDataFrame([(3, 8), (4, 9)], "id bigint, categ_id bigint")
    sale = dict(account_id=1, move_type="out_invoice", date="2024-01-31", credit=100)
    jl = journal_lines(spark, [dict(sale, id=1, product_id=3), dict(sale, id=2, product_id=4)])
    plan = inv.deferred_revenue(jl, products, [(8, 3, 1)], dt.date(2024, 2, 1))
    rows = sorted((r["instalment"], r["period"], r["amount"], r["remaining"], r["due"]) for r in plan.collect())
    assert rows == [(1, dt.date(2024, 1, 1), D("33.33"), D("66.67"), True), (2, dt.date(2024, 2, 1), D("33.33"), D("33.34"), True),
                    (3, dt.date(2024, 3, 1), D("33.34"), D("0.00"), False)]
    poster = EntryPoster(spark, f"{scratch}/entries")
    for _ in range(2):
        poster.post(inv.deferred_revenue_entries(plan, acc))
    posted = [(r["account_id"], r["debit"], r["credit"]) for r in poster.posted().collect()]
    assert sorted(posted) == [(1, D("0.00"), D("33.33"))] * 2 + [(2, D("33.33"), D("0.00"))] * 2


def test_contract_usage_counts_each_job_and_invoice_once(spark):
    use = lambda job, move, *services: (job, move, list(services))
    contracts = [(1, "open", None, None, [7, 9], [use(5, None), use(5, None), use(None, 8, 9, 9, 3), use(None, 6, 3)]), (2, "open", None, None, [4], [])]
    vehicles = spark.createDataFrame([(10, False, None, None, None, 7, contracts, *[None] * 7), (11, False, None, None, None, 7, None, *[None] * 7)],
                                     SCHEMAS["vehicles"])
    assert sorted(tuple(r) for r in ws.contract_usage(vehicles).collect()) == [(1, 10, 7, 1, 2, [3, 9], [9]), (2, 10, 7, 0, 0, [], [])]
