"""Every report that has a plain-SQL statement beside its job gives the
same rows as DuckDB running that SQL over the same tables: the regular
sf0.01 tables and the small odd copy with nulls, repeated rows and
repeated keys."""

import os

import pytest

from ledgerspark.plans.catalog import reports
from ledgerspark.plans.common import check_sql

from .sqlcheck import compare, duck

# Streams are checked against their batch twins in test_streams.
CHECKED = sorted(n for n in reports() if check_sql(n) is not None and not n.endswith("_stream"))


@pytest.fixture(scope="module")
def cons():
    base = os.environ["TEST_DATA_DIR"]
    return {sf: duck(os.path.join(base, sf)) for sf in ("sf0.01", "odd") if os.path.isdir(os.path.join(base, sf))}


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", CHECKED)
def test_report_equals_sql(spark, cons, name, sf):
    if sf not in cons:
        pytest.skip(f"no {sf} tables here")
    base = os.path.join(os.environ["TEST_DATA_DIR"], sf)
    ok, msg = compare(reports()[name](spark, base), cons[sf], check_sql(name))
    assert ok, msg
