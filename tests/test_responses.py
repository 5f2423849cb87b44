"""Reads of recorded answers, compared with a plain reader that asks for one page after the other."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from labourwatch.operators import responses as R
from labourwatch.plans import fetch
from labourwatch.sources.api import count_items
from labourwatch.sources.pages import unwrap_items

BOUNDARY = "http_500_boundary_after_data"
SCHEMA = ("response_uid long, recording string, source_system string, region_code string, window_from timestamp, window_to timestamp, "
          "page_no int, attempt_no int, recorded_at timestamp, http_status int, error_kind string, body string")
START = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def plain_reads(rows):
    """(pages, items, requests, stop, failed) per window, asking page by page."""
    recorded = {}
    for r in sorted(rows, key=lambda r: r["response_uid"]):
        key = (r["recording"], r["source_system"], r["region_code"], r["window_from"], r["window_to"])
        recorded.setdefault(key, {}).setdefault((r["page_no"], r["attempt_no"]), r)
    return {key: _read(answers) for key, answers in recorded.items()}


def _read(answers):
    pages = items = requests = 0
    for page in range(1, 10_000):
        for attempt in range(1, 6):
            r = answers.get((page, attempt))
            if r is None:
                return pages, items, requests, None, True
            requests += 1
            status = r["http_status"]
            if status is not None and status not in (429, 500, 502, 503, 504):
                break
        else:
            return (pages, items, requests, BOUNDARY, False) if status == 500 and items else (pages, items, requests, None, True)
        n = count_items(r["body"]) if status < 400 else None
        if n is None:
            return pages, items, requests, None, True
        pages, items = pages + 1, items + n
        if n < 100:
            return pages, items, requests, "short_page" if n else "empty_page", False


def plain_slices(rows):
    reads, out = plain_reads(rows), {}

    def split(source, low, high):
        read = reads.get((*source, low, high), (0, 0, 0, None, True))
        if read[3] == BOUNDARY and (high - low).total_seconds() >= 2:
            middle = dt.datetime.fromtimestamp((low.timestamp() + high.timestamp()) // 2)
            split(source, low, middle)
            split(source, middle, high)
        else:
            out[(*source, low, high)] = (read[0], read[1], read[3], read[4])
    for *source, low, high in list(reads):
        if high - low == dt.timedelta(days=1):
            split(source, low, high)
    return out


def body(items, extra=()):
    return json.dumps({"results": {"vacancies": [{"id": str(n)} for n in range(items)] + list(extra)}})


def odd_rows():
    """Made-up recordings: (region, first hour, hours, page, attempt, status, body)."""
    full, cut = body(100), body(5)[:-3]
    told = [
        ("A", 0, 24, 1, 1, 200, full), ("A", 0, 24, 2, 1, 500, None), ("A", 0, 24, 2, 2, 200, body(3, [None, 1, "x", []])), ("A", 0, 24, 3, 1, 200, full),
        ("B", 0, 24, 1, 1, 200, full), *[("B", 0, 24, 2, n, 500, "<html>") for n in range(1, 6)],
        ("B", 0, 12, 1, 1, 200, body(0, [None])), ("B", 12, 12, 1, 1, 200, full), *[("B", 12, 12, 2, n, 500, None) for n in range(1, 6)],
        ("C", 0, 24, 1, 1, 404, None), ("D", 0, 24, 1, 1, 200, cut), ("E", 0, 24, 1, 1, 200, "[1]"), ("F", 0, 24, 1, 1, 200, '{"results": 3}'),
        *[("G", 0, 24, 1, n, 500, None) for n in range(1, 6)], ("H", 0, 24, 1, 1, None, None), ("H", 0, 24, 1, 3, 200, full),
        ("I", 0, 24, 1, 1, 200, full), ("I", 0, 24, 3, 1, 200, full), ("J", 0, 24, 2, 1, 200, full), ("K", 0, 12, 1, 1, 200, body(7)),
        ("L", 0, 24, 1, 1, 200, full), *[("L", 0, 24, 2, n, 503, None) for n in range(1, 6)],
        ("M", 0, 24, 1, 1, 200, body(2)), ("M", 0, 24, 1, 1, 500, None), ("N", 0, 24, 1, 1, 200, None), ("O", 0, 24, 1, 1, 200, body(250)), ("O", 0, 24, 2, 1, 200, body(1)),
    ]
    hour = lambda n: START + dt.timedelta(hours=n)
    return [(uid, "r", "s", region, hour(first), hour(first + hours), page, attempt, START, status, None, text)
            for uid, (region, first, hours, page, attempt, status, text) in enumerate(told)]


@pytest.fixture(params=["odd", "stored"])
def responses(request, spark, sf001):
    if request.param == "odd":
        return spark.createDataFrame(odd_rows(), SCHEMA)
    return spark.read.parquet(f"{sf001}/recorded_responses.parquet")


def test_reads_equal_a_plain_reader(responses):
    found = R.window_reads(R.page_reads(R.answers(responses))).collect()
    assert {tuple(r[:5]): tuple(r[5:]) for r in found} == plain_reads(responses.collect())


def test_slices_equal_plain_splitting(responses, tmp_path):
    responses.write.parquet(str(tmp_path / "recorded_responses.parquet"))
    landing = str(tmp_path / "landed")
    found = fetch.sliced_region_fetch(responses.sparkSession, str(tmp_path), landing).collect()
    assert {tuple(r[:5]): tuple(r[5:]) for r in found} == plain_slices(responses.collect())

    days = {(r["region_code"], r["slice_from"]) for r in found}
    for r in found:
        # Every slice ends where the next one of its day begins, or with the day.
        assert (r["region_code"], r["slice_to"]) in days or not any(
            o["region_code"] == r["region_code"] and o["slice_from"] < r["slice_to"] < o["slice_to"] for o in found)
    landed = responses.sparkSession.read.parquet(landing)
    assert landed.count() == sum(r["pages_read"] for r in found)
    assert unwrap_items(landed).count() == sum(r["items_read"] for r in found)


def test_attempts_of_the_reader(spark, sf001):
    attempts = fetch.fetch_region_pages(spark, sf001)
    per_window = attempts.groupBy(*R.WINDOW).agg(F.count("*").alias("n"), F.max("stop_reason").alias("stop")).collect()
    want = plain_reads(spark.read.parquet(f"{sf001}/recorded_responses.parquet").collect())
    assert per_window
    for r in per_window:
        assert (r["n"], r["stop"]) == (want[tuple(r[:5])][2], want[tuple(r[:5])][3])
