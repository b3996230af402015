"""Numeric expressions with the application's rounding rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def rounded_percent(part: Column, whole: Column) -> Column:
    """``floor(part / whole * 100 + 0.5)`` on doubles, 0 when ``whole`` is 0.

    The order of operations matters: 23 of 40 gives 57, not 58.
    """
    ratio = part.cast("double") / F.when(whole != 0, whole.cast("double"))
    return F.coalesce(F.floor(ratio * 100.0 + 0.5), F.lit(0)).cast("bigint")


def round_half_away(x: Column, digits: int = 1) -> Column:
    """Decimal rounding with halves away from zero (Spark's HALF_UP)."""
    return F.round(x, digits)
