"""The tables behind the charts of the business and the health dashboard, refreshed together."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.timecols import BUSINESS_TZ
from ..operators import business as B
from ..operators import marts as M
from ..operators.snapshot import daily_snapshot_with_transitions
from ..session import fresh_folder, stored
from ..sinks.tables import Tables
from . import business as BZ
from . import health as H
from .common import DEFAULT_AS_OF

PERIOD_DAYS = 30

#: Columns of the business charts, with the names that readers see.
_DAY = {"dt": "Day"}
_RANKED = _DAY | {"rank_no": "Rank"}
_ACTIVE = {"active_vacancies": "Active vacancies", "active_share_pct": "Share of active vacancies, %"}
BUSINESS_CHARTS = {
    "kpi_cards": _DAY | {
        "active_vacancies_today": "Active vacancies", "new_vacancies_today": "New vacancies", "closed_vacancies_today": "Closed vacancies",
        "net_change_today": "Net change", "salary_coverage_pct_today": "Vacancies with pay, %", "median_salary_mid_today": "Median pay",
        "p25_salary_mid_today": "Lower quartile of pay", "p75_salary_mid_today": "Upper quartile of pay",
        "active_change_pct_dod": "Change of active vacancies, %", "active_drop_severity": "Severity", "checked_at": "Checked at"},
    "dynamics_daily": _DAY | {
        "active_cnt": "Active vacancies", "new_cnt": "New vacancies", "closed_cnt": "Closed vacancies", "net_change": "Net change",
        "active_cnt_prev": "Active vacancies the day before", "active_change_pct": "Change of active vacancies, %", "active_drop_severity": "Severity"},
    "salary_daily": _DAY | {
        "active_cnt": "Active vacancies", "active_with_salary_cnt": "Active vacancies with pay", "salary_coverage_pct": "Vacancies with pay, %",
        "p25_salary_mid": "Lower quartile of pay", "median_salary_mid": "Median pay", "p75_salary_mid": "Upper quartile of pay"},
    "top_regions": _RANKED | {"region_norm": "Region"} | _ACTIVE,
    "top_professions": _RANKED | {"profession_norm": "Profession"} | _ACTIVE,
    "top_employers": _RANKED | {
        "employer_key": "Employer", "region_norm": "Region", "unknown_employer_flag": "Employer unknown",
        "new_vacancies": "New vacancies", "closed_vacancies": "Closed vacancies"} | _ACTIVE,
}


def chart_rows(name: str) -> int:
    """How many rows a chart shows at most."""
    return 1000 if name.endswith("_daily") else 100 if name == "last_runs" else 50


def business_chart(name: str, frame: DataFrame, first: _dt.date, end: _dt.date) -> DataFrame:
    """The newest rows of a chart from the first day up to the day before end, under display names."""
    names = BUSINESS_CHARTS[name]
    missing = [c for c in names if c not in frame.columns]
    if missing:
        raise ValueError(f"the chart {name} lacks the columns {', '.join(missing)}")
    order = [F.col("dt").desc(), *([F.col("rank_no")] if "rank_no" in names else [])]
    shown = frame.where((F.col("dt") >= F.lit(first)) & (F.col("dt") < F.lit(end))).orderBy(*order).limit(chart_rows(name))
    return shown.select(*[F.col(c).alias(title) for c, title in names.items()])


def dashboard_refresh(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF, root: str | None = None,
                      tz: str = BUSINESS_TZ) -> DataFrame:
    """Write one table per chart (chart_<name>), all with one commit, and return how many rows each of them has.

    The business charts read one stored snapshot of the shown period."""
    tables = Tables(spark, root or fresh_folder(spark, "dashboards"), data_dir)
    end = BZ._as_of_date(as_of, tz)
    first = end - _dt.timedelta(days=PERIOD_DAYS)
    mv, start, last, empty = BZ.span(spark, tables, tz)
    # One day more than shown, so that the first shown day has its previous day's counts.
    snap = None if empty else BZ.snapshot_days(spark, tables, min(first - _dt.timedelta(days=1), last), last, tz, (mv, start, last, empty))[0]
    recent = (None if snap is None else stored(snap, "recent-days"), last)
    days = daily_snapshot_with_transitions(mv.limit(0), "1970-01-01", "1970-01-01") if snap is None else recent[0]
    business = {
        "kpi_cards": BZ.kpi_frame(spark, BZ.kpi_values(spark, tables, as_of, tz, recent)),
        "dynamics_daily": B.dynamics_daily(M.market_daily_kpis(days, tz)), "salary_daily": B.salary_daily(days),
        "top_regions": BZ.top_regions(spark, tables, tz=tz, recent=recent), "top_professions": BZ.top_professions(spark, tables, tz=tz, recent=recent),
        "top_employers": BZ.top_employers(spark, tables, tz=tz, recent=recent)}
    charts = [("business", name, business_chart(name, frame, first, end)) for name, frame in business.items()]
    health = {
        "status_cards": H.status_cards(spark, tables, as_of, tz), "freshness": H.freshness(spark, tables, as_of),
        "volumes_daily": H.volumes_daily(spark, tables, tz).orderBy(F.col("dt").desc()),
        "dq_daily": BZ.dq_daily(spark, tables, tz).orderBy(F.col("dt").desc()), "dq_current": H.dq_current(spark, tables, as_of, tz),
        "last_runs": H.last_runs(spark, tables)}
    charts += [("health", name, frame.limit(chart_rows(name))) for name, frame in health.items()]
    counts = [(dashboard, name, tables.replace(f"chart_{name}", frame)) for dashboard, name, frame in charts]
    tables.commit()
    return spark.createDataFrame(counts, "dashboard string, chart string, row_count bigint")
