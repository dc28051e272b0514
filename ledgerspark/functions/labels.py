"""Short magnitude labels for dashboard numbers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Suffixes for powers of 1000, from 1000^0 to 1000^5.
SUFFIXES = ["", "K", "M", "G", "T", "P"]


def magnitude_label(value: Column) -> Column:
    """``value`` scaled by the largest power of 1000 not above its absolute
    value (none for 0), rounded half up to two places, printed with exactly
    two decimals and a suffix."""
    a = F.abs(value)
    k = F.lit(0)
    for i in range(1, len(SUFFIXES)):
        k = F.when(a >= F.lit(1000 ** i), F.lit(i)).otherwise(k)
    scaled = F.round((value / F.pow(F.lit(1000), k).cast("decimal(38,0)")).cast("decimal(38,6)"), 2)
    suffix = F.element_at(F.array(*[F.lit(s) for s in SUFFIXES]), k + 1)
    return F.concat(scaled.cast("decimal(38,2)").cast("string"), suffix)
