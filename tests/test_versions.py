"""Per-row rules over the version log against DuckDB reference SQL, plus worked cases."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from labourwatch.functions import normalize as N
from labourwatch.functions import salary as S
from labourwatch.functions import timecols as T
from labourwatch.operators import versions as V
from labourwatch.sources.tables import read_table


def test_salary_cases(spark):
    df = spark.createDataFrame([("от 31157",), ("50 000",), ("-5",), ("0",), ("abc",), (None,),
                                ("12345678901234567",), ("12000.505",)], "t string")
    got = [r[0] for r in df.select(S.parse_salary(F.col("t"))).collect()]
    assert got == [Decimal("31157.00"), Decimal("50.00"), None, Decimal("0.00"), None, None, None,
                   Decimal("12000.51")]
    pair = spark.createDataFrame([(Decimal("80000"), Decimal("35000")), (None, Decimal("100"))],
                                 "a decimal(14,2), b decimal(14,2)")
    f, t, m = S.salary_bounds(F.col("a"), F.col("b"))
    rows = pair.select(f, t, m).collect()
    assert tuple(rows[0]) == (Decimal("35000.00"), Decimal("80000.00"), Decimal("57500.00"))
    assert tuple(rows[1]) == (None, Decimal("100.00"), Decimal("100.00"))


def test_currency_region_profession_cases(spark):
    cur = spark.createDataFrame([("«руб.»",), ("евро",), ("kzt",), (None,), ("US$",)], "c string")
    assert [r[0] for r in cur.select(N.normalize_currency(F.col("c"))).collect()] == ["RUB", "EUR", "KZT", "UNKNOWN", "US"]
    reg = spark.createDataFrame([("6600000000000",), (" north ",), ("7",), ("   ",)], "r string")
    assert [r[0] for r in reg.select(N.normalize_region_text(F.col("r"))).collect()] == ["66", "NORTH", "7", "UNKNOWN"]
    prof = spark.createDataFrame([("", "Baker")], "s string, j string")
    row = prof.select(N.profession_stg(F.col("s"), F.col("j")), N.profession_mart(F.col("s"), F.col("j"))).first()
    assert tuple(row) == ("Baker", "UNKNOWN")


def test_time_cases(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 1, 20, 59, 59, tzinfo=dt.timezone.utc),),
                                (dt.datetime(2024, 1, 1, 21, 0, 0, tzinfo=dt.timezone.utc),)], "ts timestamp")
    assert [r[0] for r in df.select(T.local_date(F.col("ts"))).collect()] == [dt.date(2024, 1, 1), dt.date(2024, 1, 2)]
    texts = spark.createDataFrame([("2026-02-20T13:34:06+0300",), ("2026-02-20T13:34:06+03:00",), ("2026-02-20T10:34:06Z",),
                                   ("2026-02-20T13:34:06.5+0300",), ("2026-02-20T13:34:06",), (" 2026-02-20T10:34:06Z",),
                                   ("20.02.2026 13:34",)], "t string")
    got = [r[0] for r in texts.select(T.utc_wall_clock(T.parse_source_time(F.col("t")))).collect()]
    want = dt.datetime(2026, 2, 20, 10, 34, 6)
    assert got == [want, want, want, None, None, None, None]
    api = spark.createDataFrame([("2026-02-20T00:00:00+00:00",), ("2026-02-20T03:00:00.123+03:00",),
                                 (" 2026-02-20T01:02:03 ",), ("garbage",), ("  ",)], "t string")
    assert [r[0] for r in api.select(T.format_api_time(F.col("t"))).collect()] == [
        "2026-02-20T00:00:00Z", "2026-02-20T00:00:00Z", "2026-02-20T01:02:03", "garbage", "  "]


def test_salary_texts_are_searched_once_per_row(spark, sf0001):
    versions, status_map = (read_table(spark, sf0001, name) for name in ("vacancy_versions", "status_map"))
    spark.conf.set("spark.sql.debug.maxToStringFields", "1000")
    try:
        for made in (V.mart_versions(versions, status_map), V.stg_normalize(versions, status_map)):
            plan = made._jdf.queryExecution().optimizedPlan().toString()
            # Two salaries, each with a few mentions of its number.
            assert 2 <= plan.count("regexp_extract(") <= 12
    finally:
        spark.conf.unset("spark.sql.debug.maxToStringFields")
