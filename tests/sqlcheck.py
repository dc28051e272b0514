"""Compare a Spark result with the same report written in plain SQL and run
by DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb
import numpy as np
import pandas as pd

TABLES = ["accounts", "taxes", "products", "partners", "journal_lines", "matches", "statement_files",
          "stock_moves", "jobs", "job_lines", "employees", "leaves", "vehicles", "desk_lines"]


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base_dir}/{t}.parquet')")
    return con


def _norm(v):
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (bool, np.bool_)):
        return bool(v)
    if isinstance(v, (decimal.Decimal, float, np.floating, int, np.integer)):
        return round(float(v), 4) + 0.0
    if isinstance(v, (pd.Timestamp, dt.datetime)):
        if isinstance(v, pd.Timestamp):
            v = v.to_pydatetime()
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.date().isoformat() if v.time() == dt.time(0) else v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple, np.ndarray)):
        if len(v) and all(isinstance(x, dict) and set(x) == {"key", "value"} for x in v):
            return _norm({x["key"]: x["value"] for x in v})   # map entries, later keys win
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if v is pd.NA:
        return None
    return v


def rows(pdf: pd.DataFrame) -> list[tuple]:
    out = [tuple(_norm(v) for v in rec) for rec in pdf.astype(object).itertuples(index=False)]
    return sorted(out, key=repr)


def compare(spark_df, con: duckdb.DuckDBPyConnection, sql: str) -> tuple[bool, str]:
    got_pdf = spark_df.toPandas()
    exp_pdf = con.execute(sql).fetch_df()
    if list(got_pdf.columns) != list(exp_pdf.columns):
        return False, f"columns differ: {list(got_pdf.columns)} vs {list(exp_pdf.columns)}"
    got, exp = rows(got_pdf), rows(exp_pdf)
    if got == exp:
        return True, f"{len(got)} rows equal"
    gs, es = set(got), set(exp)
    only_g = [r for r in got if r not in es][:3]
    only_e = [r for r in exp if r not in gs][:3]
    return False, f"{len(got)} vs {len(exp)} rows; only spark: {only_g}; only sql: {only_e}"
