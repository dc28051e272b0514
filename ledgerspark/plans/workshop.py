"""Workshop job-card reports."""

from __future__ import annotations

from ..operators import workshop as ws
from . import params as P
from .common import Tables


def job_line_pricing(spark, base_dir):
    t = Tables(spark, base_dir)
    return ws.job_line_pricing(t.job_lines, t.taxes)


def job_department_totals(spark, base_dir):
    t = Tables(spark, base_dir)
    return ws.job_department_totals(t.job_lines, t.taxes)


def job_margin(spark, base_dir):
    t = Tables(spark, base_dir)
    return ws.job_margin(t.journal_lines, t.jobs)


def work_in_progress(spark, base_dir):
    return ws.work_in_progress(Tables(spark, base_dir).jobs, P.DATE_FROM, P.DATE_TO, P.AS_OF)


def job_profit_and_loss(spark, base_dir):
    t = Tables(spark, base_dir)
    return ws.job_profit_and_loss(t.jobs, t.job_lines, ws.job_margin(t.journal_lines, t.jobs), P.DATE_FROM, P.DATE_TO)


def job_status(spark, base_dir):
    t = Tables(spark, base_dir)
    return ws.job_status(t.jobs, t.job_lines, t.journal_lines)


def vehicle_visits(spark, base_dir):
    return ws.vehicle_visits(Tables(spark, base_dir).jobs)


def customer_codes(spark, base_dir):
    return ws.customer_codes(Tables(spark, base_dir).partners)


def job_billing(spark, base_dir):
    t = Tables(spark, base_dir)
    return ws.bill_jobs(t.jobs, t.job_lines, t.products)


def jobs_from_estimates(spark, base_dir):
    t = Tables(spark, base_dir)
    return ws.jobs_from_estimates(t.jobs, t.job_lines)


def job_enrichment(spark, base_dir):
    t = Tables(spark, base_dir)
    return ws.enrich_jobs(t.jobs, t.vehicles, t.desk_lines.filter("kind = 'check_in'"), t.partners)


def contract_usage(spark, base_dir):
    return ws.contract_usage(Tables(spark, base_dir).vehicles)


def vehicle_catalog(spark, base_dir):
    """Product codes of the vehicles in the stock book."""
    stock = Tables(spark, base_dir).vehicles.filter("in_stock")
    return ws.vehicle_catalog(stock.selectExpr("id AS row_id", "vin_sn AS vin", "model", "landing_price", "quantity"))
