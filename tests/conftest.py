import datetime as dt
import decimal
import os
import tempfile

import pytest

from ledgerspark.session import local_session
from ledgerspark.sources.schemas import SCHEMAS


def data_dir(sf: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    s = local_session(shuffle_partitions=8, extra={"spark.sql.warehouse.dir": f"{scratch}/wh"})
    s.sparkContext.setCheckpointDir(f"{scratch}/ckpt")
    yield s


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def D(x) -> decimal.Decimal:
    return decimal.Decimal(str(x))


def day(s: str) -> dt.date:
    return dt.date.fromisoformat(s)


_LINE_DEFAULTS = dict(move_name="MISC/1", move_type="entry", state="posted", company_id=1, journal_id=1,
                      journal_type="general", account_id=None, partner_id=None, product_id=None, job_id=None,
                      date=None, invoice_date=None, due_date=None, display_type="product", name=None, ref=None,
                      debit=0, credit=0, currency="EUR", amount_currency=None, quantity=None, price_unit=None,
                      discount=None, discount_fixed=None, tax_line_id=None, tax_ids=[], tax_exigible=True,
                      analytic_distribution=None, create_date=None, write_date=None)


def journal_lines(spark, rows: list[dict]):
    """Journal lines from partial dicts; unspecified columns take defaults."""
    out = []
    for i, r in enumerate(rows, start=1):
        full = {"id": i, "move_id": i, **_LINE_DEFAULTS, **r}
        full["date"] = day(full["date"]) if isinstance(full["date"], str) else full["date"]
        if isinstance(full.get("due_date"), str):
            full["due_date"] = day(full["due_date"])
        full["debit"], full["credit"] = D(full["debit"]), D(full["credit"])
        if full["amount_currency"] is None:
            full["amount_currency"] = full["debit"] - full["credit"]
        else:
            full["amount_currency"] = D(full["amount_currency"])
        for k in ("quantity", "price_unit", "discount", "discount_fixed"):
            if full[k] is not None:
                full[k] = D(full[k])
        ts = dt.datetime.combine(full["date"], dt.time(12)) if full["date"] else dt.datetime(2020, 1, 1)
        full["create_date"] = full["create_date"] or ts
        full["write_date"] = full["write_date"] or ts
        out.append(tuple(full[f.name] for f in SCHEMAS["journal_lines"].fields))
    return spark.createDataFrame(out, SCHEMAS["journal_lines"])


def accounts(spark, rows: list[tuple]):
    """(id, code, account_type[, company_id]) rows; income, expense and
    off-balance types restart each fiscal year."""
    restart = {"income", "income_other", "expense", "expense_depreciation", "expense_direct_cost", "off_balance"}
    out = []
    for r in rows:
        aid, code, typ = r[:3]
        company = r[3] if len(r) > 3 else 1
        out.append((aid, company, code, f"Account {code}", typ, typ in ("asset_receivable", "liability_payable"),
                    typ not in restart, False, False, None, False))
    return spark.createDataFrame(out, SCHEMAS["accounts"])


def rows_of(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())
