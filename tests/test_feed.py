"""The current-lines table: latest version per id, independent of how the
feed is split or ordered, unchanged by a rerun, invalid rows quarantined."""

import datetime as dt
import io
import os
from contextlib import redirect_stdout

from pyspark.sql import functions as F

from ledgerspark.sources.feed import CurrentLinesTable, snapshot

from .conftest import accounts, journal_lines


def _feed(spark):
    t = lambda d: dt.datetime(2024, 1, d, 12)
    rows = [
        dict(id=1, move_id=1, account_id=1, date="2024-01-01", debit=100, state="draft", move_name="/", write_date=t(1)),
        dict(id=2, move_id=1, account_id=2, date="2024-01-01", credit=100, state="draft", move_name="/", write_date=t(1)),
        dict(id=1, move_id=1, account_id=1, date="2024-01-01", debit=100, move_name="INV/1", write_date=t(2)),
        dict(id=2, move_id=1, account_id=2, date="2024-01-01", credit=100, move_name="INV/1", write_date=t(2)),
        dict(id=2, move_id=1, account_id=2, date="2024-01-01", credit=100, move_name="INV/1", write_date=t(2)),  # copy
        dict(id=3, move_id=2, account_id=1, date="2024-01-02", debit=50, credit=5, write_date=t(3)),            # both sides
        dict(id=4, move_id=2, account_id=99, date="2024-01-02", credit=45, write_date=t(3)),                    # unknown account
        dict(id=5, move_id=3, account_id=None, date="2024-01-03", write_date=t(3)),                             # no account
        dict(id=6, move_id=4, account_id=1, date="2024-01-04", debit=10, write_date=t(4)),                      # unbalanced
    ]
    return journal_lines(spark, rows)


def test_snapshot_reasons_and_latest_version(spark):
    acc = accounts(spark, [(1, "121000", "asset_receivable"), (2, "400000", "income")])
    got = {r["id"]: (r["state"], r["move_name"], r["reject_reason"]) for r in snapshot(_feed(spark), acc).collect()}
    assert got[1] == ("posted", "INV/1", None) and got[2] == ("posted", "INV/1", None)
    assert got[3][2] == "both_sides" and got[4][2] == "unknown_account" and got[5][2] == "missing_account"
    assert got[6][2] == "unbalanced_move"


def test_batches_in_any_split_and_order_give_the_same_table(spark, scratch):
    acc = accounts(spark, [(1, "121000", "asset_receivable"), (2, "400000", "income")])
    feed = _feed(spark)
    whole = sorted(tuple(r) for r in snapshot(feed, acc).collect())
    late, early = feed.filter(F.col("write_date") >= F.lit("2024-01-02").cast("timestamp")), feed.filter(
        F.col("write_date") < F.lit("2024-01-02").cast("timestamp"))
    table = CurrentLinesTable(spark, os.path.join(scratch, "current"))
    table.apply(late, acc)           # newer versions first
    table.apply(early, acc)          # an older batch never replaces them
    table.apply(early, acc)          # a rerun after a stop changes nothing
    assert sorted(tuple(r) for r in table.current().collect()) == whole
    quarantine = spark.read.parquet(os.path.join(scratch, "current", "quarantine"))
    latest = quarantine.agg(F.max("version")).first()[0]
    assert {r["id"] for r in quarantine.filter(F.col("version") == latest).collect()} == {3, 4, 5, 6}


def test_reports_on_the_snapshot_equal_reports_on_the_feed(spark, scratch):
    from ledgerspark.operators import ledger as gl
    from ledgerspark.plans.common import Tables
    t = Tables(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"))
    table = CurrentLinesTable(spark, os.path.join(scratch, "snap"))
    current = table.apply(t.journal_lines, t.accounts)
    args = ("2024-01-01", "2024-06-30", "2024-01-01")
    on_feed = sorted(tuple(r) for r in gl.trial_balance(t.journal_lines, t.accounts, *args).collect())
    on_snapshot = sorted(tuple(r) for r in gl.trial_balance(current, t.accounts, *args).collect())
    assert on_feed == on_snapshot
    buf = io.StringIO()
    with redirect_stdout(buf):
        gl.trial_balance(current, t.accounts, *args).explain()
    assert "max_by" not in buf.getvalue()


def test_a_small_batch_rewrites_only_its_buckets(spark, scratch):
    acc = accounts(spark, [(1, "121000", "asset_receivable"), (2, "400000", "income")])
    t = lambda d: dt.datetime(2024, 1, d, 12)
    pair = lambda i, move, amount, d: [dict(id=2 * i, move_id=move, account_id=1, date="2024-01-01", debit=amount, write_date=t(d)),
                                       dict(id=2 * i + 1, move_id=move, account_id=2, date="2024-01-01", credit=amount, write_date=t(d))]
    first = journal_lines(spark, [r for i in range(60) for r in pair(i, i, 10, 1)])
    table = CurrentLinesTable(spark, os.path.join(scratch, "current"), buckets=8)
    before = set(table.apply(first, acc).inputFiles())
    # One line leaves move 3 for move 4: neither balances any more, also the lines that no batch has.
    second = journal_lines(spark, [dict(id=7, move_id=4, account_id=2, date="2024-01-01", credit=10, write_date=t(2))])
    after = table.apply(second, acc)
    assert len(before) >= 8 and len(before & set(after.inputFiles())) >= 6
    assert {r["id"] for r in after.filter("not valid").collect()} == {6, 7, 8, 9}
    whole = snapshot(first.unionByName(second), acc)
    assert sorted(map(str, after.collect())) == sorted(map(str, whole.collect()))
    # A changed chart of accounts concerns every line.
    table.apply(second, acc.filter("id = 1"))
    assert {r["reject_reason"] for r in table.current().filter("account_id = 2").collect()} == {"unknown_account"}


def test_an_empty_first_batch_gives_an_empty_table(spark, scratch):
    table = CurrentLinesTable(spark, os.path.join(scratch, "current"))
    assert table.current() is None
    acc = accounts(spark, [(1, "121000", "asset_receivable")])
    assert table.apply(journal_lines(spark, []), acc).count() == 0
    assert table.apply(_feed(spark), acc).count() == 6
