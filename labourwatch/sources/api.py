"""Distributed paged read of the remote vacancy API.

A Python data source: one input partition per (region, window), so regions are
read in parallel by the executors while the pages of one region are read in
order (the stop rules depend on the previous page). The output has one row per
HTTP attempt, with the body of successful attempts; ``fetch_diagnostics`` and
the ingest jobs work on these rows like on landed pages and the attempt log.

The transport is injectable: the option ``transport`` names a factory
``"module:function"`` that receives the reader options and returns a callable
``get(url, timeout_sec) -> (status, body, error_kind)``. The default factory
performs real HTTP GET requests.
"""

from __future__ import annotations

import datetime as _dt
import importlib
import json
import random
import time
import urllib.error
import urllib.request

from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

ATTEMPT_SCHEMA = ("run_id string, source_system string, region_code string, page_no int, attempt_no int, "
                  "started_at timestamp, elapsed_ms int, http_status int, error_kind string, items_returned int, "
                  "request_url string, body string, stop_reason string")

PAGE_LIMIT = 100
MAX_ATTEMPTS = 5
RETRYABLE = {429, 500, 502, 503, 504}


def http_transport(options: dict):
    """Real HTTP GET (no retries here; the reader retries)."""
    def get(url: str, timeout_sec: float):
        try:
            with urllib.request.urlopen(url, timeout=timeout_sec) as resp:
                return resp.status, resp.read().decode("utf-8", "replace"), None
        except urllib.error.HTTPError as e:
            return e.code, None, None
        except TimeoutError:
            return None, None, "timeout"
        except (urllib.error.URLError, ConnectionError, OSError):
            return None, None, "connection"
    return get


def _load(spec: str):
    module, func = spec.split(":")
    return getattr(importlib.import_module(module), func)


def backoff_seconds(attempt_no: int, base: float) -> float:
    """min(30, base * 2^(n-1)) plus up to 0.3 s of jitter."""
    return min(30.0, base * 2 ** (attempt_no - 1)) + random.uniform(0, 0.3)


def count_items(body: str | None):
    """Number of objects in results.vacancies, 0 without such a list, or None when the body is no JSON object."""
    try:
        doc = json.loads(body)
    except (TypeError, ValueError):
        return None
    if not isinstance(doc, dict):
        return None
    results = doc.get("results")
    items = results.get("vacancies") if isinstance(results, dict) else None
    return sum(isinstance(item, dict) for item in items) if isinstance(items, list) else 0


class RegionWindow(InputPartition):
    def __init__(self, spec: dict):
        self.spec = spec


class VacancyApiReader(DataSourceReader):
    def __init__(self, options: dict):
        self.options = dict(options)
        self.windows = json.loads(options["windows"])

    def partitions(self):
        return [RegionWindow(w) for w in self.windows]

    def read(self, partition):
        o = self.options
        spec = partition.spec
        get = _load(o.get("transport", "labourwatch.sources.api:http_transport"))(o)
        limit = int(o.get("limit", PAGE_LIMIT))
        # Without limits a window is read to its end.
        max_pages, max_items = float(o.get("max_pages", "inf")), float(o.get("max_items", "inf"))
        timeout, base = float(o.get("timeout_sec", 30)), float(o.get("backoff_base_sec", 0.5))
        url0 = (f"{o['base_url'].rstrip('/')}/api/v1/vacancies/region/{spec['region_code']}"
                f"?limit={limit}&modifiedFrom={spec['window_from']}&modifiedTo={spec['window_to']}")
        page_no, total, stop, last = 1, 0, None, None
        # The limits are checked before every request; a stop caused by them is
        # recorded on the last attempt made.
        if max_pages < 1 or max_items < 1:
            return
        while stop is None:
            # The API counts pages from 0, not items.
            url = f"{url0}&offset={page_no - 1}"
            items = None
            for attempt in range(1, MAX_ATTEMPTS + 1):
                started = _dt.datetime.now(_dt.timezone.utc)
                t0 = time.monotonic()
                status, body, kind = get(url, timeout)
                elapsed = int((time.monotonic() - t0) * 1000)
                if status is not None and status < 400:
                    items = count_items(body)
                    if items is None:
                        kind = "parse"
                last = [spec["run_id"], spec["source_system"], spec["region_code"], page_no, attempt, started,
                        elapsed, status, kind, items, url, body if items is not None else None, None]
                if items is not None:
                    break
                retryable = kind in ("timeout", "connection") or status in RETRYABLE
                if not retryable or attempt == MAX_ATTEMPTS:
                    break
                yield tuple(last)
                last = None
                time.sleep(backoff_seconds(attempt, base))
            if items is None:
                failed_status = last[7] if last else None
                stop = "http_500_boundary_after_data" if failed_status == 500 and total > 0 else "fatal_error"
            else:
                total += items
                if items == 0:
                    stop = "empty_page"
                elif items < limit:
                    stop = "short_page"
                elif page_no + 1 > max_pages:
                    stop = "max_pages_reached"
                elif total >= max_items:
                    stop = "max_items_reached"
            if last is not None:
                last[12] = stop
                yield tuple(last)
            page_no += 1


class VacancyApiDataSource(DataSource):
    """``spark.read.format("vacancy_api")``; options: base_url, windows (JSON list
    of {run_id, source_system, region_code, window_from, window_to}), transport,
    limit, max_pages, max_items, timeout_sec, backoff_base_sec."""

    @classmethod
    def name(cls):
        return "vacancy_api"

    def schema(self):
        return ATTEMPT_SCHEMA

    def reader(self, schema):
        return VacancyApiReader(self.options)


def read_region_pages(spark, windows: list[dict], base_url: str, transport: str | None = None, **limits):
    """One row per HTTP attempt for each planned (region, window)."""
    spark.dataSource.register(VacancyApiDataSource)
    reader = spark.read.format("vacancy_api").option("base_url", base_url).option("windows", json.dumps(windows))
    if transport:
        reader = reader.option("transport", transport)
    for k, v in limits.items():
        reader = reader.option(k, str(v))
    return reader.load()
