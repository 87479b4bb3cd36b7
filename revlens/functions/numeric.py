"""Numeric helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_even(c: Column | str, places: int) -> Column:
    """Scale, round half to even, unscale: the way pandas rounds means
    (0.0625 gives 0.062 at 3 places)."""
    scale = float(10 ** places)
    return F.rint(_col(c) * F.lit(scale)) / F.lit(scale)


def ratio(num: Column, den: Column, default: Column | None = None) -> Column:
    """num / den as a double; `default` (null if not given) when den is 0."""
    out = F.try_divide(num.cast("double"), den.cast("double"))
    if default is not None:
        out = F.when(den == 0, default).otherwise(out)
    return out
