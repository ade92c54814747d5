"""Closed-form finance expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def impermanent_loss(k: Column, rho: Column | float = 0.0) -> Column:
    """Loss of a 50/50 pool position against holding, for price ratio ``k`` and fee ``rho``.

    il = ((2 - rho) * sqrt(k) - rho * k) / ((k + 1) * (1 - rho)) - 1; with rho = 0 this
    is 2 * sqrt(k) / (k + 1) - 1, never positive, zero at k = 1 and equal at k and 1/k.
    """
    r = rho if isinstance(rho, Column) else F.lit(float(rho))
    num = (F.lit(2.0) - r) * F.sqrt(k) - r * k
    den = (k + F.lit(1.0)) * (F.lit(1.0) - r)
    return F.try_divide(num, den) - F.lit(1.0)
