"""Streaming and incremental jobs. Each writes its tables under a fresh
run folder of the output root and returns the final table."""

from __future__ import annotations

import datetime as dt

from ..operators import assets as fa
from ..operators import receivables as ar
from ..streaming import jobs as st
from . import params as P
from .common import Tables, new_run_dir

# Dates of the incremental depreciation runs (the last one twice: a rerun
# must post nothing new).
POSTING_DATES = [dt.date(2022, 12, 31), dt.date(2023, 6, 30), dt.date(2023, 12, 31), P.AS_OF, P.AS_OF]


def _source(base_dir: str, name: str) -> str:
    """Stream source path of a table. The file source takes directories or
    globs; the one-character class makes a glob that matches exactly the
    table, whether it is stored as a single file or a folder."""
    return f"{base_dir.rstrip('/')}/{name}.parque[t]"


def bank_statement_stream(spark, base_dir):
    t = Tables(spark, base_dir)
    table = st.stream_statements(spark, _source(base_dir, "statement_files"), t.partners, P.AS_OF,
                                 new_run_dir(spark, "statement_stream"))
    return st.statement_lines(spark, table)


def kpi_stream(spark, base_dir):
    table = st.stream_kpis(spark, _source(base_dir, "journal_lines"), new_run_dir(spark, "kpi_stream"))
    return st.current_windows(spark, table)


def account_balances_stream(spark, base_dir):
    """Monthly balances per account and partner from the streamed feed."""
    table = st.stream_account_balances(spark, _source(base_dir, "journal_lines"), new_run_dir(spark, "account_balances"))
    return st.current_balances(spark, table)


def credit_alert_stream(spark, base_dir):
    t = Tables(spark, base_dir)
    exposure = ar.credit_exposure(t.journal_lines, t.matches, t.accounts, t.partners, P.AS_OF)
    table = st.stream_credit_alerts(spark, _source(base_dir, "jobs"), exposure, new_run_dir(spark, "credit_alerts"))
    return spark.read.parquet(table)


def depreciation_entries_stream(spark, base_dir):
    """Post due depreciation entries run after run as the date advances."""
    t = Tables(spark, base_dir)
    assets = fa.assets_from_bills(t.journal_lines, t.products)
    schedule = fa.depreciation_schedule(assets)
    poster = st.EntryPoster(spark, f"{new_run_dir(spark, 'depreciation_posting')}/entries")
    for as_of in POSTING_DATES:
        poster.post(fa.depreciation_entries(schedule, assets, t.accounts, as_of))
    return poster.posted().select("entry_key", "side", "asset_id", "date", "account_id", "debit", "credit")
