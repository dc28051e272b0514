"""Default report parameters: the reporting date, period and fiscal year
used when a job is run without explicit arguments. Every operator takes
these as arguments; nothing reads the clock."""

import datetime as dt

AS_OF = dt.date(2024, 6, 30)
DATE_FROM = dt.date(2024, 1, 1)
DATE_TO = dt.date(2024, 6, 30)
FY_START = dt.date(2024, 1, 1)
FY_MONTH = 1
PAY_FROM = dt.date(2024, 6, 1)
PAY_TO = dt.date(2024, 6, 30)
STOCK_START = dt.datetime(2024, 1, 1, 0, 0, 0)
STOCK_END = dt.datetime(2024, 6, 30, 23, 59, 59)
HORIZON_DAYS = 30
AGE_BUCKET_DAYS = 30
AGE_LIMITS = [15, 45, 90, 180]
PERIOD_LENGTH = 30
DUNNING_LEVELS = [(1, 15), (2, 30), (3, 60)]
COMPARE_PERIODS = 2
LEDGER_PAGE_SIZE = 2000
LANG = "fr_FR"
REPORTING_CURRENCY = "EUR"
HOURS_PER_DAY = 8
LOCK_DATES = {1: dt.date(2023, 12, 31), 2: dt.date(2023, 12, 31), 3: dt.date(2024, 3, 31)}

REMINDER_RULES = [("id_card", "everyday_after", 14), ("passport", "multi", 180)]
DEFERRALS = [(1, 12, 1), (2, 3, 1), (3, 7, 2)]  # product category, instalments, months between them
FOLLOWUP_DATES = [dt.date(2024, m, 1) for m in range(1, 7)]
FOLLOWUP_LEVELS = [(1, 15, True, False, False), (2, 30, True, True, False), (3, 60, False, True, True)]
CLOSE_DAYS = 10
NOTE_YEARS = [2022, 2023, 2024]
ASSET_CHANGES = [  # product category, date, instalments in all or last date
    (12, dt.date(2023, 12, 31), None, dt.date(2026, 6, 30)),
]
ACCOUNT_GROUPS = [  # group, parent, name, code prefix
    (1, None, "Balance sheet", "BS"), (2, None, "Profit and loss", "PL"), (10, 1, "Current assets", "1"), (11, 1, "Fixed assets", "15"),
    (12, 11, "Depreciation", "159"), (20, 1, "Liabilities", "2"), (21, 20, "Payables", "21"), (30, 1, "Equity", "3"),
    (40, 2, "Income", "4"), (60, 2, "Operating expenses", "6"), (61, 60, "Depreciation expense", "68"), (62, 60, "Other expenses", "69"), (63, 60, "Others", "69"),
]
LEDGER_REQUEST_COLUMNS = ("request_id bigint, company_id bigint, date_from date, date_to date, with_drafts boolean, journal_ids array<bigint>, "
                          "account_ids array<bigint>, partner_ids array<bigint>, partner_category_ids array<bigint>, analytic_ids array<bigint>")
LEDGER_REQUESTS = [
    (1, 1, DATE_FROM, DATE_TO, False, [], [], [], [], []),
    (2, 1, DATE_FROM, DATE_TO, True, [], [], [1, 2], [], []),
    (3, 2, dt.date(2023, 4, 1), dt.date(2023, 12, 31), False, [], [], [], [1, 2], []),
    (4, 3, DATE_FROM, DATE_TO, True, [], [], [], [], [5, 6, 23]),
]
PERIOD_TYPE_COLUMNS = [("prefix", "string"), ("date_start", "date"), ("unit", "string"), ("step", "int"), ("count", "int"), ("date_end", "date")]
PERIOD_TYPES = [
    ("FY", dt.date(2020, 1, 1), "years", 1, None, dt.date(2026, 12, 31)),
    ("Q", dt.date(2022, 1, 1), "months", 3, 12, None),
    ("M", dt.date(2022, 1, 1), "months", 1, None, dt.date(2024, 12, 31)),
    ("Pay", dt.date(2022, 1, 3), "weeks", 2, None, dt.date(2024, 12, 31)),
    ("Cut", dt.date(2022, 1, 31), "months", 1, None, dt.date(2023, 6, 30)),
]


def sql_params() -> dict:
    """The same parameters as SQL literals, for the plain-SQL checks."""
    d = lambda v: f"DATE '{v.isoformat()}'"
    ts = lambda v: f"TIMESTAMP '{v.isoformat(sep=' ')}'"
    ids = lambda v: f"CAST({v} AS BIGINT[])"
    text = lambda v: "NULL" if v is None else f"'{v}'"
    return {
        "close_days": str(CLOSE_DAYS),
        "account_groups": ", ".join(f"({g}, {'NULL' if p is None else p}, {text(n)}, {text(c)})" for g, p, n, c in ACCOUNT_GROUPS),
        "ledger_requests": ", ".join(
            f"({i}, {c}, {d(lo)}, {d(hi)}, {drafts}, {', '.join(map(ids, lists))})" for i, c, lo, hi, drafts, *lists in LEDGER_REQUESTS),
        "deferrals": ", ".join(map(str, DEFERRALS)),
        "as_of": d(AS_OF), "date_from": d(DATE_FROM), "date_to": d(DATE_TO), "fy_start": d(FY_START),
        "stock_start": ts(STOCK_START), "stock_end": ts(STOCK_END), "horizon": str(HORIZON_DAYS),
        "age_days": str(AGE_BUCKET_DAYS), "period_length": str(PERIOD_LENGTH), "fy_month": str(FY_MONTH),
        "first_level_id": str(DUNNING_LEVELS[0][0]), "first_level_delay": str(DUNNING_LEVELS[0][1]),
        "min_delay": str(min(x[1] for x in DUNNING_LEVELS)), "lang": f"'{LANG}'",
        "hours_per_day": str(HOURS_PER_DAY), "pay_from": d(PAY_FROM), "pay_to": d(PAY_TO), "page_size": str(LEDGER_PAGE_SIZE),
        "cmp_periods": ", ".join(f"({k}, {d(s)}, {d(e)})" for k, s, e in compare_periods()),
        "lock_dates": ", ".join(f"({c}, {d(v)})" for c, v in LOCK_DATES.items()),
        "age_limits": ", ".join(f"({lo}, {hi})" for lo, hi in zip([0, *AGE_LIMITS], AGE_LIMITS)),
    }


def compare_periods(unit: str = "year"):
    """The report period and its ``COMPARE_PERIODS`` predecessors."""
    from ..functions.periods import shift_range
    return [(k, *shift_range(DATE_FROM, DATE_TO, k, unit)) for k in range(COMPARE_PERIODS + 1)]
