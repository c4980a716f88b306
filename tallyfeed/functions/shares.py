"""Percent shares and their labels.

The percentage is computed in double precision and multiplies before it
divides, so 23 of 40 gives 57.5 and rounds to 58. A zero or missing grand
total gives a null share instead of NaN or a division error.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def percent(part: Column, whole: Column) -> Column:
    """part * 100 / whole as double; null when whole is 0 or either is null."""
    return F.try_divide(part.cast("double") * F.lit(100.0), F.nullif(whole.cast("double"), F.lit(0.0)))


def share_label(name: Column, pct: Column) -> Column:
    """``name(NN%)`` with the percentage rounded half up; null when pct is null."""
    whole = F.round(pct, 0).cast("long").cast("string")
    return F.when(pct.isNotNull(), F.concat(name, F.lit("("), whole, F.lit("%)")))
