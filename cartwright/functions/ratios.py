"""Fractional division that gives NULL instead of raising or returning infinity."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def safe_ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """``numerator / denominator`` as a double; NULL when the divisor is 0 or NULL.

    ``try_divide`` keeps the NULL-on-zero behaviour of non-ANSI Spark even when the
    session runs with ANSI mode on.
    """
    num = F.col(numerator) if isinstance(numerator, str) else numerator
    den = F.col(denominator) if isinstance(denominator, str) else denominator
    return F.try_divide(num.cast("double"), den.cast("double"))
