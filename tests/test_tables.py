"""Tables that change together: all changes of a job appear at once, or none. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from labourwatch.sinks.tables import Tables


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_changes_appear_with_the_commit(spark, tmp_path):
    frame = lambda *values: spark.createDataFrame([(v,) for v in values], "v int")
    tables = Tables(spark, str(tmp_path))
    assert tables.append("log", frame(1, 2), "a") == 2
    assert tables.replace("state", frame(9)) == 1
    assert not Tables(spark, str(tmp_path)).has("log")
    tables.commit()
    tables.append("log", frame(3), "b")
    tables.append("log", frame(2), "a")
    tables.replace("state", tables.read("state").select((F.col("v") + 1).alias("v")))
    other = Tables(spark, str(tmp_path))
    assert rows(other.read("log")) == [(1,), (2,)] and rows(other.read("state")) == [(9,)]
    tables.commit()
    other.append("log", frame(4), "c")
    with pytest.raises(RuntimeError):
        other.commit()
    now = Tables(spark, str(tmp_path))
    assert rows(now.read("log")) == [(2,), (3,)] and rows(now.read("state")) == [(10,)]


def test_days_outside_the_range_stay(spark, tmp_path):
    day = lambda n: dt.date(2026, 2, n)
    frame = lambda *values: spark.createDataFrame(values, "dt date, k string, v int")
    tables = Tables(spark, str(tmp_path))
    assert tables.replace_days("m", frame((day(1), "a", 1), (day(2), "a", 2), (day(2), "b", 3), (day(3), "a", 4)), "2026-02-01", "2026-02-03") == 4
    assert tables.replace_days("m", frame((day(3), "z", 9), (day(7), "late", 1)), "2026-02-02", "2026-02-03") == 1
    tables.commit()
    stored = Tables(spark, str(tmp_path))
    assert rows(stored.read("m")) == [(day(1), "a", 1), (day(3), "z", 9)]
    # The files hold the table's own columns and rows, so others can read them as they are.
    assert rows(spark.read.parquet(*stored.parts["m"].values())) == rows(stored.read("m"))
    assert rows(stored.read_days("m", day(2), day(9))) == [(day(3), "z", 9)]
    assert stored.replace_days("m", frame(), "2026-01-01", "2026-12-31") == 0
    stored.commit()
    assert rows(Tables(spark, str(tmp_path)).read("m")) == []


def test_a_stopped_job_finds_its_finished_writes(spark, tmp_path):
    computed = spark.sparkContext.accumulator(0)

    def seen(value):
        computed.add(1)
        return value
    frame = spark.createDataFrame([(1,)], "v int").select(F.udf(seen, "int")("v").alias("v"))
    Tables(spark, str(tmp_path), job="nightly").append("log", frame, "a")
    assert computed.value == 1
    again = Tables(spark, str(tmp_path), job="nightly")
    assert again.append("log", frame, "a") == 1 and computed.value == 1
    again.commit()
    later = Tables(spark, str(tmp_path), job="nightly")
    later.append("log", frame, "a")
    assert computed.value == 2


def test_new_columns_and_stored_tables(spark, sf0001, tmp_path):
    tables = Tables(spark, str(tmp_path), sf0001)
    before = tables.read("status_map").count()
    tables.append("status_map", spark.createDataFrame([("x", "UNKNOWN", 5)], "status_raw_norm string, status_norm string, note int"), "more")
    tables.commit()
    now = Tables(spark, str(tmp_path), sf0001).read("status_map")
    assert now.count() == before + 1
    assert now.where("note = 5").first().asDict() == {"status_raw_norm": "x", "status_norm": "UNKNOWN", "is_active": None, "note": 5}
    with pytest.raises(KeyError):
        tables.read("quarantine")
