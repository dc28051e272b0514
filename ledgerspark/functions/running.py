"""Running totals that stay parallel when one key is huge.

A running balance over ``partitionBy(account).orderBy(date, ...)`` puts an
entire account into one task; a control account can hold a third of all
lines, and one day of it most of those. Here the window runs within
``(key, slice)``, where a slice is a value of the leading order column (a date)
and a range of the second one (entry ids). The totals of earlier slices, a
small ``(key, slice)`` aggregate, are added as an offset. The result equals the
single-window running sum because slices follow the order.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .reuse import reuse

RANGE_BITS = 14  # ids that are equal but for their last 14 bits share a slice


def running_sum(df: DataFrame, keys: list[str], order: list[str], value: Column | str, out: str,
                slice_col: str | None = None, materialize: bool = True) -> DataFrame:
    """Add ``out`` = cumulative sum of ``value`` per ``keys`` in ``order``
    (rows up to and including the current one). ``order`` must start with
    ``slice_col`` (default: its first column) and end with a unique id; a
    whole number that comes second is cut into ranges.
    The input feeds two branches (rows and slice totals); it is written
    once unless ``materialize`` is False (the caller already did)."""
    slice_col = slice_col or order[0]
    val = F.col(value) if isinstance(value, str) else value
    ranged = len(order) > 2 and isinstance(df.schema[order[1]].dataType, T.IntegralType)
    base = df.withColumns({"_rs_v": val, "_rs_range": F.shiftright(order[1], RANGE_BITS) if ranged else F.lit(0)})
    if materialize:
        base = reuse(base, "running")
    slices = [slice_col, "_rs_range"]
    w_in = (Window.partitionBy(*keys, *slices).orderBy(*order)
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    within = base.withColumn("_rs_in", F.sum("_rs_v").over(w_in))
    totals = base.groupBy(*keys, *slices).agg(F.sum("_rs_v").alias("_rs_t"))
    w_prev = (Window.partitionBy(*keys).orderBy(*slices)
              .rowsBetween(Window.unboundedPreceding, -1))
    offsets = totals.select(*[F.col(k).alias(f"_rs_{k}") for k in [*keys, *slices]],
                            F.coalesce(F.sum("_rs_t").over(w_prev), F.lit(0)).alias("_rs_off"))
    cond = reduce(lambda a, b: a & b,
                  [within[k].eqNullSafe(offsets[f"_rs_{k}"]) for k in [*keys, *slices]])
    joined = within.join(offsets, cond, "inner")
    return (joined.withColumn(out, F.col("_rs_in") + F.col("_rs_off"))
            .drop("_rs_v", "_rs_in", "_rs_off", "_rs_range", *[f"_rs_{k}" for k in [*keys, *slices]]))
