"""Command line: ``python -m ledgerspark list`` or
``python -m ledgerspark run REPORT TABLES_DIR [OUT_DIR] [--format parquet|csv|json]``."""

from __future__ import annotations

import argparse

from .plans.catalog import reports
from .session import local_session


def main(argv=None) -> None:
    p = argparse.ArgumentParser(prog="ledgerspark")
    sub = p.add_subparsers(dest="cmd", required=True)
    sub.add_parser("list")
    r = sub.add_parser("run")
    r.add_argument("report")
    r.add_argument("tables_dir")
    r.add_argument("out_dir", nargs="?")
    r.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    r.add_argument("--show", type=int, default=20)
    a = p.parse_args(argv)
    jobs = reports()
    if a.cmd == "list":
        for name in sorted(jobs):
            print(name)
        return
    spark = local_session()
    df = jobs[a.report](spark, a.tables_dir)
    if a.out_dir:
        df.write.format(a.format).mode("errorifexists").save(a.out_dir)
    else:
        df.show(a.show, truncate=False)


if __name__ == "__main__":
    main()
