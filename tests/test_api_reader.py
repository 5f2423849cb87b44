"""The paged API reader's stop and retry rules, with a scripted transport
(made-up responses for the test; no network)."""

from __future__ import annotations

import json
from urllib.parse import parse_qs, urlparse

from labourwatch.sources.api import read_region_pages


def _body(n):
    return json.dumps({"meta": {}, "results": {"vacancies": [{"id": str(i)} for i in range(n)]}})


def scripted_transport(options):
    """Per region, the answers for each page; a list answers successive attempts."""
    script = {
        "A": {1: [(200, 100)], 2: [(200, 100)], 3: [(200, 37)]},
        "B": {1: [(200, 100)], 2: [(500, None)] * 5},
        "C": {1: [(404, None)]},
        "D": {1: [(429, None), (200, 0)]},
        "E": {1: [(200, 100)], 2: [(200, 100)], 3: [(200, 100)]},
        "F": {1: [(200, "not json")]},
    }
    calls: dict[tuple, int] = {}

    def get(url, timeout_sec):
        u = urlparse(url)
        region = u.path.rsplit("/", 1)[1]
        q = parse_qs(u.query)
        page = int(q["offset"][0]) + 1
        n = calls.get((region, page), 0)
        calls[(region, page)] = n + 1
        answers = script[region].get(page, [(200, 0)])
        status, items = answers[min(n, len(answers) - 1)]
        if status >= 400:
            return status, None, None
        return status, items if isinstance(items, str) else _body(items), None
    return get


def test_stop_rules(spark):
    windows = [{"run_id": f"r{g}", "source_system": "s", "region_code": g, "window_from": "2026-01-01T00:00:00Z",
                "window_to": "2026-01-02T00:00:00Z"} for g in "ABCDEF"]
    rows = read_region_pages(spark, windows, "https://example.invalid",
                             transport="tests.test_api_reader:scripted_transport",
                             backoff_base_sec=0, max_pages=2).collect()
    by = {}
    for r in rows:
        by.setdefault(r["region_code"], []).append(r)
    stop = {g: [r["stop_reason"] for r in rs if r["stop_reason"]] for g, rs in by.items()}
    assert stop["A"] == ["max_pages_reached"]
    assert stop["B"] == ["http_500_boundary_after_data"]
    assert len([r for r in by["B"] if r["page_no"] == 2]) == 5
    assert stop["C"] == ["fatal_error"] and len(by["C"]) == 1
    assert stop["D"] == ["empty_page"] and [r["http_status"] for r in by["D"]] == [429, 200]
    assert len(by["E"]) == 2 and stop["E"] == ["max_pages_reached"]
    assert stop["F"] == ["fatal_error"] and by["F"][0]["error_kind"] == "parse"


def test_short_page(spark):
    windows = [{"run_id": "rA", "source_system": "s", "region_code": "A", "window_from": "2026-01-01T00:00:00Z",
                "window_to": "2026-01-02T00:00:00Z"}]
    rows = read_region_pages(spark, windows, "https://example.invalid",
                             transport="tests.test_api_reader:scripted_transport").collect()
    assert [r["items_returned"] for r in sorted(rows, key=lambda r: r["page_no"])] == [100, 100, 37]
    assert [r["stop_reason"] for r in rows if r["stop_reason"]] == ["short_page"]
