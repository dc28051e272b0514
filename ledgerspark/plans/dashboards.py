"""Dashboards, bank statements and catalogue jobs."""

from __future__ import annotations

from pyspark.sql import functions as F

from ..operators import dashboards as db
from ..sources.export import export_report, read_report
from ..sources.statements import LINE_COLUMNS, import_statements
from ..sources.statements import bank_line_status as status
from ..sources.tables import product_labels as resolve_labels
from . import params as P
from .common import Tables, new_run_dir

# Default dashboard: invoiced revenue, average invoice line, draft lines
# waiting for posting and purchases booked.
DEFAULT_TILES = [
    db.Tile("invoiced_revenue", "sum", "credit",
            "move_type = 'out_invoice' AND display_type = 'product' AND state = 'posted'",
            ("move_type", "display_type", "state")),
    db.Tile("avg_invoice_line", "avg", "credit", "move_type = 'out_invoice' AND display_type = 'product'",
            ("move_type", "display_type")),
    db.Tile("draft_lines", "count", None, "state = 'draft'", ("state",)),
    db.Tile("purchases", "sum", "debit", "move_type = 'in_invoice' AND display_type = 'product' AND state = 'posted'",
            ("move_type", "display_type", "state")),
]
COMPANIES = [1, 2, 3]


def kpi_tiles(spark, base_dir):
    return db.kpi_tiles(Tables(spark, base_dir).journal_lines, DEFAULT_TILES, P.DATE_FROM, P.DATE_TO, COMPANIES)


def chart_series(spark, base_dir):
    t = Tables(spark, base_dir)
    return db.chart_series(t.journal_lines, t.products, P.DATE_FROM, P.DATE_TO)


def approx_active_customers(spark, base_dir):
    return db.approx_active_customers(Tables(spark, base_dir).journal_lines)


def approx_days_to_pay(spark, base_dir):
    t = Tables(spark, base_dir)
    return db.approx_days_to_pay(t.journal_lines, t.matches)


def product_labels(spark, base_dir):
    return resolve_labels(Tables(spark, base_dir).products, P.LANG)


def bank_statement_import(spark, base_dir):
    """Parse all uploaded statement files; accepted lines go to the
    statement lines table, rejected ones with their reason to a quarantine
    table. Returns every line with its reason (null when accepted)."""
    t = Tables(spark, base_dir)
    lines = import_statements(t.statement_files, t.partners, P.AS_OF)
    run = new_run_dir(spark, "statement_import")
    export_report(lines.filter(F.col("reject_reason").isNull()), f"{run}/statement_lines")
    export_report(lines.filter(F.col("reject_reason").isNotNull()), f"{run}/quarantine")
    accepted = read_report(spark, f"{run}/statement_lines", LINE_COLUMNS)
    return accepted.unionByName(read_report(spark, f"{run}/quarantine", LINE_COLUMNS))


def bank_line_status(spark, base_dir):
    t = Tables(spark, base_dir)
    lines = import_statements(t.statement_files, t.partners, P.AS_OF)
    return status(lines, t.statement_files, t.journal_lines, t.accounts)
