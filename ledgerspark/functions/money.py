"""Exact decimal money. Spark rounds decimals half up (away from zero),
which is the rounding ERP currencies use."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
QTY = T.DecimalType(18, 4)


def money(col) -> Column:
    """Round half up to cents and type as decimal(18,2)."""
    return F.round(_c(col), 2).cast(MONEY)


def qty(col) -> Column:
    """Round half up to four places and type as decimal(18,4)."""
    return F.round(_c(col), 4).cast(QTY)


def zero_money() -> Column:
    return F.lit(0).cast(MONEY)


def balance() -> Column:
    """Signed balance of a journal line: debit minus credit."""
    return F.col("debit") - F.col("credit")


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col
