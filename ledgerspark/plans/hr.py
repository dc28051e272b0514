"""Workforce reports."""

from __future__ import annotations

from pyspark.sql import functions as F

from ..operators import hr
from ..operators.schedules import overlapping_periods
from . import params as P
from .common import Tables


def active_contracts(spark, base_dir):
    return hr.active_contracts(Tables(spark, base_dir).employees, P.PAY_FROM, P.PAY_TO)


def worked_days(spark, base_dir):
    t = Tables(spark, base_dir)
    return hr.worked_days(t.employees, t.leaves, P.PAY_FROM, P.PAY_TO, P.HOURS_PER_DAY)


def bradford_factor(spark, base_dir):
    t = Tables(spark, base_dir)
    return hr.bradford_factor(t.employees, t.leaves, P.STOCK_END)


def leave_by_month(spark, base_dir):
    t = Tables(spark, base_dir)
    return hr.leave_by_month(t.employees, t.leaves, P.AS_OF)


def join_resign_trend(spark, base_dir):
    return hr.join_resign_trend(Tables(spark, base_dir).employees, P.AS_OF)


def attrition_rate(spark, base_dir):
    return hr.attrition_rate(Tables(spark, base_dir).employees, P.AS_OF)


def workforce_snapshot(spark, base_dir):
    t = Tables(spark, base_dir)
    return hr.workforce_snapshot(t.employees, t.leaves, P.AS_OF)


def expiry_alerts(spark, base_dir):
    return hr.expiry_alerts(Tables(spark, base_dir).employees, P.AS_OF)


def document_reminders(spark, base_dir):
    return hr.document_reminders(Tables(spark, base_dir).employees, P.DATE_FROM, P.DATE_TO, P.REMINDER_RULES)


def manager_chain(spark, base_dir):
    return hr.manager_chain(Tables(spark, base_dir).employees)


def employee_activity(spark, base_dir):
    t = Tables(spark, base_dir)
    return hr.employee_activity(t.employees, t.leaves, P.AS_OF)


def period_overlaps(spark, base_dir):
    """Leave requests (not refused) of one employee whose dates are
    inverted or overlap an earlier request of the same employee."""
    t = Tables(spark, base_dir)
    ranges = t.leaves.filter(F.col("state") != "refuse").select(
        "id", "employee_id", F.to_date("date_from").alias("date_start"), F.to_date("date_to").alias("date_end"))
    return overlapping_periods(ranges, ["employee_id"])
