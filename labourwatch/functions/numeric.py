"""Percentages and rounding with decimal semantics."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def safe_pct(part, whole, dtype: str = "decimal(8,2)") -> Column:
    """round(100 * part / whole, 2) in decimal arithmetic (half away from zero);
    NULL when ``whole`` is NULL or 0."""
    p = _col(part).cast("decimal(20,0)")
    w = _col(whole).cast("decimal(20,0)")
    return F.when(w.isNull() | (w == 0), F.lit(None)).otherwise(
        F.round(F.try_divide(p * F.lit(100), w), 2)).cast(dtype)


def pct_or_zero(part, whole, dtype: str = "decimal(5,2)") -> Column:
    """As ``safe_pct`` but 0 when the base is 0."""
    return F.coalesce(safe_pct(part, whole, dtype), F.lit(0).cast(dtype))


def change_pct(value, prev, dtype: str = "decimal(8,2)") -> Column:
    """100 * (value - prev) / prev rounded half away from zero; NULL when prev is NULL or 0."""
    return safe_pct(_col(value).cast("bigint") - _col(prev).cast("bigint"), prev, dtype)


def money_cents(amount) -> Column:
    """decimal(14,2) money -> exact integer cents."""
    return (_col(amount) * F.lit(100)).cast("bigint")


def cents_to_money(value) -> Column:
    """Interpolated cents (double) -> decimal(14,2), rounded half up.

    The interpolation is done in binary floating point, so first round to 4
    places to drop representation noise, then round half up to whole cents."""
    v = F.round(_col(value), 4).cast("decimal(30,4)")
    return (F.round(v, 0) / F.lit(100)).cast("decimal(14,2)")
