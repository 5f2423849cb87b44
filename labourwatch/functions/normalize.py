"""Normalisation rules for the vacancy documents.

Each function maps raw payload texts to the normalised value used in the
current-state table and the marts. They are plain Column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN = "UNKNOWN"
UNKNOWN_EMPLOYER_PREFIX = "UNKNOWN_EMPLOYER:"

# Currency spellings (after removing non-alphanumerics and upper-casing) that
# map to a code; any other non-empty spelling is kept as cleaned.
CURRENCY_SYNONYMS = {
    "RUB": ["RUB", "RUR", "РУБ", "РУБЛЬ", "РУБЛЕЙ"],
    "USD": ["USD", "ДОЛЛАР", "ДОЛЛАРОВ"],
    "EUR": ["EUR", "ЕВРО"],
}


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _blank_to_null(c: Column) -> Column:
    """NULL for NULL or exactly '' (no trimming)."""
    return F.when(c != "", c)


def normalize_currency(currency, currency_code=None) -> Column:
    """Currency spelling -> code. Letters of any script and decimal digits are kept."""
    src = _col(currency)
    if currency_code is not None:
        src = F.coalesce(src, _col(currency_code))
    cleaned = F.upper(F.regexp_replace(F.coalesce(src, F.lit("")), r"[^\p{L}\p{Nd}]", ""))
    out = F.when(cleaned == "", F.lit(UNKNOWN))
    for code, spellings in CURRENCY_SYNONYMS.items():
        out = out.when(cleaned.isin(spellings), F.lit(code))
    return out.otherwise(cleaned)


def normalize_region_text(text) -> Column:
    """Region text -> two-digit code, upper-case name or UNKNOWN."""
    s = F.trim(F.coalesce(_col(text), F.lit("")))
    return (F.when(s == "", F.lit(UNKNOWN))
            .when(s.rlike(r"^[0-9]{2,}\z"), F.substring(s, 1, 2))
            .otherwise(F.upper(s)))


def region_source(*candidates) -> Column:
    """First non-NULL of the candidate region texts."""
    return F.coalesce(*[_col(c) for c in candidates])


def profession_stg(specialisation, job_name) -> Column:
    """Current-state profession: first non-empty of specialisation, job name; trimmed."""
    pick = F.coalesce(_blank_to_null(_col(specialisation)), _blank_to_null(_col(job_name)), F.lit(""))
    t = F.trim(pick)
    return F.when(t == "", F.lit(UNKNOWN)).otherwise(t)


def profession_mart(specialisation, job_name) -> Column:
    """Mart profession: first non-NULL of specialisation, job name; trimmed.
    An empty specialisation gives UNKNOWN here (it does not fall back)."""
    t = F.trim(F.coalesce(_col(specialisation), _col(job_name), F.lit("")))
    return F.when(t == "", F.lit(UNKNOWN)).otherwise(t)


def employer_key(inn, companycode, company_id, vacancy_id) -> Column:
    """First non-empty company identifier, else a per-vacancy sentinel."""
    return F.coalesce(_blank_to_null(_col(inn)), _blank_to_null(_col(companycode)),
                      _blank_to_null(_col(company_id)),
                      F.concat(F.lit(UNKNOWN_EMPLOYER_PREFIX), _col(vacancy_id)))


def is_unknown_employer(key) -> Column:
    return _col(key).startswith(UNKNOWN_EMPLOYER_PREFIX)


def status_key(status) -> Column:
    """Lookup key of a raw status: lower-case, spaces trimmed; absent means 'unknown'."""
    return F.lower(F.trim(F.coalesce(_col(status), F.lit("unknown"))))
