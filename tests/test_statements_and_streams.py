"""Bank statement parsing on small files written in the three layouts,
and streams that must equal their batch twins, also after a restart."""

import datetime as dt
import os

from pyspark.sql import functions as F

from ledgerspark.operators import assets as fa
from ledgerspark.sources.schemas import SCHEMAS
from ledgerspark.sources.statements import import_statements
from ledgerspark.streaming import jobs as st

from .conftest import D

# Statement files made up for the test, with odd rows: a blank date, a
# blank amount, a short line, an unknown and an ambiguous partner.
CSV = ("Account name,Amount,Amount in Currency,Date,Partner,Running Balance\n"
       "ST/1,10.50,,2024-01-05,Alpha Garage,0\n"
       "\n"
       "ST/1,-3.00,,,Beta Fleet,1\n"
       "ST/1,,,2024-01-06,Alpha Garage,2\n"
       "ST/1,7.00,2024-01-07\n"
       "ST/1,1.00,,2024-01-08,Nobody Known,3\n"
       "ST/1,2.00,,2024-01-09,Twin Name,4\n"
       "ST/1,4.00,,2024-01-09,,5\n")
OFX = ("<OFX><BANKACCTFROM><BANKID>BANK-7</BANKID></BANKACCTFROM><BANKTRANLIST>\n"
       "<STMTTRN>\n<TRNTYPE>CREDIT</TRNTYPE>\n<DTPOSTED>20240110</DTPOSTED>\n<TRNAMT>25.00</TRNAMT>\n<NAME>Beta Fleet</NAME>\n</STMTTRN>\n"
       "<STMTTRN>\n<TRNTYPE>FEE</TRNTYPE>\n<DTPOSTED>20240111</DTPOSTED>\n<TRNAMT>-1.00</TRNAMT>\n<NAME>Bank</NAME>\n</STMTTRN>\n"
       "<STMTTRN>\n<TRNTYPE>DEBIT</TRNTYPE>\n<DTPOSTED>20240112</DTPOSTED>\n<TRNAMT>0.00</TRNAMT>\n<NAME>Beta Fleet</NAME>\n</STMTTRN>\n"
       "<STMTTRN>\n<TRNTYPE>DEBIT</TRNTYPE>\n<DTPOSTED>20240113</DTPOSTED>\n<TRNAMT>-8.25</TRNAMT>\n<NAME>beta fleet</NAME>\n</STMTTRN>\n"
       "</BANKTRANLIST></OFX>\n")
QIF = "!Type:Bank\nD14/01/2024\nT12.00\nPAlpha Garage\n^\n!Type:Bank\nD\nT0\nPSomeone\n^\n!Type:Bank\nD15/01/2024\nT3.10\nP\n^\n"


def _files(spark, rows):
    out = [(fid, f"f{fid}", fmt, 1, 9, dt.datetime(2024, 2, 1, fid), text) for fid, fmt, text in rows]
    return spark.createDataFrame(out, SCHEMAS["statement_files"])


def _partners(spark):
    rows = [(1, "Alpha Garage"), (2, "Beta Fleet"), (3, "Twin Name"), (4, "Twin Name")]
    out = [(i, n, True, None, None, None, None, None, None, [], False, D(0), D(0), True, dt.datetime(2024, 1, 1))
           for i, n in rows]
    return spark.createDataFrame(out, SCHEMAS["partners"])


def test_statement_files_in_three_layouts(spark):
    files = _files(spark, [(1, "csv", CSV), (2, "ofx", OFX), (3, "qif", QIF), (1, "csv", CSV)])
    got = {(r["file_id"], r["line_no"]): r for r in import_statements(files, _partners(spark), "2024-06-30").collect()}
    reasons = {k: r["reject_reason"] for k, r in got.items()}
    assert reasons == {(1, 1): None, (1, 2): None, (1, 3): "missing_amount", (1, 4): "bad_format",
                       (1, 5): "unknown_partner", (1, 6): "ambiguous_partner", (1, 7): None,
                       (2, 1): None, (2, 2): "unknown_partner",
                       (3, 1): None, (3, 2): "missing_amount", (3, 3): "missing_name"}
    assert got[(1, 1)]["amount"] == D("10.50") and got[(1, 1)]["partner_id"] == 1
    assert got[(1, 2)]["date"] == dt.date(2024, 6, 30)          # blank date takes the import date
    assert got[(1, 7)]["partner_id"] is None                      # blank partner: no partner, no reject
    assert got[(2, 1)]["statement_name"] == "BANK-7" and got[(2, 1)]["date"] == dt.date(2024, 1, 10)
    assert got[(3, 1)]["statement_name"] == "Alpha Garage" and got[(3, 1)]["amount"] == D("12.00")


def test_statement_stream_equals_batch_after_restart(spark, scratch):
    src = os.path.join(scratch, "incoming")
    first = _files(spark, [(1, "csv", CSV), (2, "ofx", OFX)])
    second = _files(spark, [(3, "qif", QIF), (1, "csv", CSV)])   # file 1 sent again
    first.write.parquet(os.path.join(src, "part1"))
    out = os.path.join(scratch, "stream")
    partners = _partners(spark)
    table = st.stream_statements(spark, src + "/*", partners, "2024-06-30", out)
    second.write.parquet(os.path.join(src, "part2"))
    st.stream_statements(spark, src + "/*", partners, "2024-06-30", out)     # restart on the same progress
    st.stream_statements(spark, src + "/*", partners, "2024-06-30", out)     # nothing new
    streamed = sorted(tuple(r) for r in st.statement_lines(spark, table).collect())
    batch = sorted(tuple(r) for r in import_statements(first.unionByName(second), partners, "2024-06-30").collect())
    assert streamed == batch


def test_kpi_stream_equals_batch_counts(spark, scratch):
    from .conftest import journal_lines
    rows = [dict(id=i, company_id=1 + i % 2, account_id=1, date="2024-01-01", debit=i,
                 write_date=dt.datetime(2024, 1, 1 + i % 3, 10)) for i in range(1, 30)]
    jl = journal_lines(spark, rows)
    src = os.path.join(scratch, "feed")
    jl.write.parquet(os.path.join(src, "a"))
    jl.limit(5).write.parquet(os.path.join(src, "b"))              # exact repeats of some versions
    table = st.stream_kpis(spark, src + "/*", os.path.join(scratch, "k"))
    got = sorted(tuple(r) for r in st.current_windows(spark, table).collect())
    exp = jl.groupBy("company_id", F.to_date("write_date").alias("window_start")).agg(
        F.count(F.lit(1)).alias("rows"), F.sum("debit").cast("decimal(18,2)").alias("debit"),
        F.sum("credit").cast("decimal(18,2)").alias("credit"))
    assert got == sorted(tuple(r) for r in exp.collect())


def test_posting_twice_posts_nothing_new(spark, scratch):
    assets = spark.createDataFrame([(1, 1, 1, dt.date(2024, 1, 15), D(900), "linear", 3, 1, False, None)],
                                   "asset_id bigint, company_id bigint, product_id bigint, acquired date, value decimal(18,2), "
                                   "method string, number int, period int, prorata boolean, factor decimal(18,4)")
    accounts = spark.createDataFrame([(10, 1, "681000", "Depreciation", "expense_depreciation", False, False, False, False, None, False),
                                      (11, 1, "159000", "Accumulated", "asset_fixed", False, True, False, False, None, False)],
                                     SCHEMAS["accounts"])
    sched = fa.depreciation_schedule(assets)
    poster = st.EntryPoster(spark, os.path.join(scratch, "posted"))
    for as_of in ["2024-01-31", "2024-02-29", "2024-02-29", "2024-12-31"]:
        poster.post(fa.depreciation_entries(sched, assets, accounts, as_of))
    got = sorted((r["entry_key"], r["side"], r["debit"], r["credit"]) for r in poster.posted().collect())
    assert len(got) == 6 and len(set((k, s) for k, s, _, _ in got)) == 6
    assert sum(d for _, _, d, _ in got) == sum(c for _, _, _, c in got) == D(900)


def test_labour_timer_stream_equals_batch(spark, scratch):
    from ledgerspark.operators.workshop import labour_hours
    t = lambda h, m: dt.datetime(2024, 3, 1, h, m)
    ev = spark.createDataFrame([
        (1, 1, t(8, 0), "start"), (2, 1, t(10, 0), "pause"), (3, 1, t(10, 30), "resume"), (4, 1, t(12, 0), "end"),
        (5, 2, t(9, 0), "start"), (6, 2, t(9, 45), "pause"), (7, 2, t(11, 0), "end"),
        (8, 3, t(13, 0), "start"),
        # two separate spells of an hour each
        (9, 4, t(8, 0), "start"), (10, 4, t(9, 0), "end"), (11, 4, t(15, 0), "start"), (12, 4, t(16, 0), "end")], "event_id bigint, timesheet_id bigint, ts timestamp, action string")
    src = os.path.join(scratch, "timers")
    ev.filter("event_id % 2 = 0").write.parquet(os.path.join(src, "a"))
    ev.filter("event_id % 2 = 1").write.parquet(os.path.join(src, "b"))
    table = st.stream_labour_hours(spark, src + "/*", "event_id bigint, timesheet_id bigint, ts timestamp, action string",
                                   os.path.join(scratch, "h"))
    streamed = {r["timesheet_id"]: round(r["hours"], 6) for r in st.current_hours(spark, table).collect()}
    batch = {r["timesheet_id"]: round(r["hours"], 6) for r in labour_hours(ev).collect()}
    assert streamed == {1: 3.5, 2: 0.75, 4: 2.0}
    assert batch == {1: 3.5, 2: 0.75, 3: 0.0, 4: 2.0}
