"""The chart tables hold what the views show, under readable names."""

from __future__ import annotations

import datetime as dt

import pytest

from labourwatch.plans import business, dashboards
from labourwatch.sinks.tables import Tables


def test_charts(spark, sf0001, tmp_path):
    counts = {(r["dashboard"], r["chart"]): r["row_count"] for r in dashboards.dashboard_refresh(spark, sf0001, root=str(tmp_path)).collect()}
    tables = Tables(spark, str(tmp_path))
    assert len(counts) == 12 and counts["business", "kpi_cards"] == 1 and counts["business", "dynamics_daily"] == 30
    assert all(tables.read(f"chart_{name}").count() == n for (_, name), n in counts.items())
    first, end = dt.date(2026, 1, 24), dt.date(2026, 2, 23)
    for name in ("dynamics_daily", "top_employers"):
        shown = tables.read(f"chart_{name}")
        names = dashboards.BUSINESS_CHARTS[name]
        view = getattr(business, name)(spark, sf0001).where(f"dt >= '{first}' AND dt < '{end}'").select(*names)
        assert shown.columns == list(names.values())
        assert sorted(map(tuple, shown.collect())) == sorted(map(tuple, view.collect()))


def test_a_missing_column_is_an_error(spark):
    with pytest.raises(ValueError, match="top_regions lacks the columns rank_no"):
        dashboards.business_chart("top_regions", spark.createDataFrame([], "dt date, region_norm string, active_vacancies int, active_share_pct int"),
                                  dt.date(2026, 1, 1), dt.date(2026, 2, 1))
