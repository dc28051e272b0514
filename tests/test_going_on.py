"""Jobs that go on from what earlier runs or batches left."""

import datetime as dt
import glob
import os

from pyspark.sql import functions as F
from ledgerspark.plans import tax
from ledgerspark.plans.common import Tables, lasting_dir
from ledgerspark.streaming import jobs as st

from .conftest import D, data_dir, journal_lines, rows_of


def test_deferred_revenue_is_posted_once(spark):
    base = data_dir("odd")
    table = f"{lasting_dir(spark, base, 'deferred_revenue')}/entries"
    first = tax.deferred_revenue(spark, base)
    posted = spark.read.parquet(table).count()
    assert posted == 2 * first.filter("due").count() > 0
    tax.deferred_revenue(spark, base)
    assert spark.read.parquet(table).count() == posted


def test_balances_follow_corrections_in_any_order(spark, scratch):
    at = lambda n: dt.datetime(2024, 5, n)
    line = dict(account_id=1, partner_id=3, date="2024-01-15")
    batches = [
        [dict(line, id=1, debit=5, write_date=at(1)), dict(line, id=2, debit=7, write_date=at(5)), dict(line, id=3, credit=1, write_date=at(2))],
        [dict(line, id=1, account_id=2, debit=5, write_date=at(3)), dict(line, id=2, debit=9, write_date=at(4))],  # moved; older than known
        [dict(line, id=3, credit=1, state="cancel", write_date=at(6)), dict(line, id=2, debit=7, write_date=at(5)),  # cancelled; delivered again
         dict(line, id=4, partner_id=None, date="2024-02-29", write_date=at(1))],
    ]
    for i, rows in enumerate(batches):
        journal_lines(spark, rows).coalesce(1).write.parquet(f"{scratch}/feed/{i}")
        table = st.stream_account_balances(spark, f"{scratch}/feed/*", f"{scratch}/out", max_files_per_trigger=1)
    assert sorted(map(str, (tuple(r) for r in st.current_balances(spark, table).select("account_id", "partner_id", "lines", "debit", "credit").collect()))) == sorted(
        map(str, [(1, 3, 1, D("7.00"), D("0.00")), (2, 3, 1, D("5.00"), D("0.00")), (1, None, 1, D("0.00"), D("0.00"))]))


def test_a_repeated_batch_changes_nothing(spark, scratch):
    line = dict(account_id=1, partner_id=3, date="2024-01-15", debit=5)
    journal_lines(spark, [dict(line, id=i) for i in range(20)]).write.parquet(f"{scratch}/feed/0")
    table = st.stream_account_balances(spark, f"{scratch}/feed/*", f"{scratch}/out")
    windows = st.stream_kpis(spark, f"{scratch}/feed/*", f"{scratch}/kpi")
    before = [spark.read.parquet(x).collect() for x in (table, windows)]
    # progress kept in a new folder: the same rows come once more as batch 0, as after a crash
    for f in glob.glob(f"{scratch}/*/_progress"):
        os.rename(f, f"{f}-lost")
    st.stream_account_balances(spark, f"{scratch}/feed/*", f"{scratch}/out")
    st.stream_kpis(spark, f"{scratch}/feed/*", f"{scratch}/kpi")
    assert all(spark.read.parquet(x).count() == 2 * len(rows) for x, rows in zip((table, windows), before))
    assert rows_of(st.current_balances(spark, table), "lines", "debit") == [(20, D(100))]
    assert [r["rows"] for r in st.current_windows(spark, windows).collect()] == [20]
