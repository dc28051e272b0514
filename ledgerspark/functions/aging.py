"""Ageing buckets by days overdue."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Standard ageing columns and their inclusive day ranges (lower, upper).
STANDARD_BUCKETS = [
    ("age_1_30", 1, 30),
    ("age_31_60", 31, 60),
    ("age_61_90", 61, 90),
    ("age_91_120", 91, 120),
]
BUCKET_COLUMNS = ["current", "age_1_30", "age_31_60", "age_61_90", "age_91_120", "older"]


def standard_bucket(days: Column) -> Column:
    """Name of the standard bucket: ``current`` for no due date or not yet
    due, then 1-30, 31-60, 61-90, 91-120 and ``older``."""
    expr = F.when(days.isNull() | (days <= 0), F.lit("current"))
    for name, lo, hi in STANDARD_BUCKETS:
        expr = expr.when(days.between(lo, hi), F.lit(name))
    return expr.otherwise(F.lit("older"))


def bucket_sums(bucket: Column, amount: Column, names=BUCKET_COLUMNS) -> list[Column]:
    """One conditional sum per bucket name (0 when empty)."""
    return [F.coalesce(F.sum(F.when(bucket == n, amount)), F.lit(0)).alias(n) for n in names]
