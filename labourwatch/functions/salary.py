"""Salary parsing: first number of a text, ordered range and midpoint."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(14,2)"
NUMBER_PATTERN = r"-?[0-9]+([.][0-9]+)?"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_salary(text) -> Column:
    """First number in the text as decimal(14,2), rounded half away from zero.
    No number, a negative value or a value too large for decimal(14,2) gives NULL;
    zero is kept."""
    token = F.regexp_extract(F.coalesce(_col(text), F.lit("")), NUMBER_PATTERN, 0)
    wide = F.when(token != "", token).try_cast("decimal(38,12)")
    rounded = F.round(wide, 2)
    return F.when(wide >= 0, rounded.try_cast(MONEY))


def salary_bounds(lo, hi) -> tuple[Column, Column, Column]:
    """(salary_from, salary_to, salary_mid) from two parsed bounds."""
    a, b = _col(lo), _col(hi)
    both = a.isNotNull() & b.isNotNull()
    s_from = F.when(both, F.least(a, b)).otherwise(a)
    s_to = F.when(both, F.greatest(a, b)).otherwise(b)
    mid = F.when(both, F.round((a + b) / F.lit(2), 2)).otherwise(F.coalesce(a, b))
    return s_from.cast(MONEY), s_to.cast(MONEY), mid.cast(MONEY)


def salary_raw_json(salary_min, salary_max, salary_text, currency) -> Column:
    """JSON object of the raw salary texts; NULL members are left out."""
    return F.to_json(F.struct(_col(salary_min).alias("salary_min"), _col(salary_max).alias("salary_max"),
                              _col(salary_text).alias("salary_text"), _col(currency).alias("currency")))
