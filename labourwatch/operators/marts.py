"""Market and employer marts, refresh bounds and the quality-gate inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.normalize import is_unknown_employer
from ..functions.numeric import cents_to_money, money_cents, pct_or_zero
from ..functions.timecols import BUSINESS_TZ
from .percentiles import percentiles_of_counts

MARKET_COLUMNS = ["dt", "region_norm", "profession_norm", "vacancies_total", "active_vacancies",
                  "new_vacancies", "closed_vacancies", "salary_coverage_pct", "salary_median",
                  "salary_p75", "salary_p90", "timezone_name"]
EMPLOYER_COLUMNS = ["dt", "employer_key", "region_norm", "unknown_employer_flag", "vacancies_total",
                    "active_vacancies", "new_vacancies", "closed_vacancies", "timezone_name"]

COUNTS = ["vacancies_total", "active_vacancies", "new_vacancies", "closed_vacancies"]
MARKET_KEYS = ["dt", "region_norm", "profession_norm"]
EMPLOYER_KEYS = ["dt", "employer_key", "region_norm"]


def _counts():
    active = F.coalesce(F.col("is_active"), F.lit(False))
    return [
        F.count(F.lit(1)).cast("int").alias("vacancies_total"),
        F.count_if(active).cast("int").alias("active_vacancies"),
        F.count_if(F.col("first_seen_dt") == F.col("dt")).cast("int").alias("new_vacancies"),
        F.count_if(F.col("is_closed")).cast("int").alias("closed_vacancies"),
    ]


def market_amounts(snapshot_tr: DataFrame) -> DataFrame:
    """Per (dt, region, profession) and pay of active rows in cents: the four counts, and the rows with that pay.

    Everything in it is additive, and the market mart follows from it alone (``market_of_amounts``).
    ``snapshot_tr`` is the snapshot with transitions (is_closed)."""
    active = F.coalesce(F.col("is_active"), F.lit(False))
    cents = F.when(active & F.col("salary_mid").isNotNull(), money_cents(F.col("salary_mid")))
    return snapshot_tr.withColumn("cents", cents).groupBy(*MARKET_KEYS, "cents").agg(*_counts(), F.count("cents").cast("int").alias("paid"))


def market_of_amounts(amounts: DataFrame, tz_name: str = BUSINESS_TZ) -> DataFrame:
    """Per (dt, region, profession): counts, salary coverage of active rows and
    exact median / p75 / p90 of active salary midpoints (currencies mixed)."""
    agg = percentiles_of_counts(amounts, MARKET_KEYS, [0.5, 0.75, 0.9], [*COUNTS, "paid"])
    return agg.select(
        *MARKET_KEYS, *[F.col(c).cast("int").alias(c) for c in COUNTS],
        pct_or_zero(F.col("paid"), F.col("active_vacancies"), "decimal(5,2)").alias("salary_coverage_pct"),
        *[cents_to_money(F.col("quantiles")[k]).alias(name) for k, name in enumerate(("salary_median", "salary_p75", "salary_p90"))],
        F.lit(tz_name).alias("timezone_name"))


def market_daily_kpis(snapshot_tr: DataFrame, tz_name: str = BUSINESS_TZ) -> DataFrame:
    """The market mart of a snapshot with transitions."""
    return market_of_amounts(market_amounts(snapshot_tr), tz_name)


def employer_counts(snapshot_tr: DataFrame) -> DataFrame:
    """Per (dt, employer, region): the four counts, which are additive."""
    return snapshot_tr.groupBy(*EMPLOYER_KEYS).agg(*_counts())


def employer_of_counts(counts: DataFrame, tz_name: str = BUSINESS_TZ) -> DataFrame:
    """The employer mart: the four counts with the unknown-employer flag."""
    return counts.select(*EMPLOYER_KEYS, is_unknown_employer(F.col("employer_key")).alias("unknown_employer_flag"),
                         *COUNTS, F.lit(tz_name).alias("timezone_name"))


def employer_activity(snapshot_tr: DataFrame, tz_name: str = BUSINESS_TZ) -> DataFrame:
    """The employer mart of a snapshot with transitions."""
    return employer_of_counts(employer_counts(snapshot_tr), tz_name)


def event_day_bounds(mart_versions: DataFrame) -> DataFrame:
    """One row: the earliest and latest event day of the versions."""
    return mart_versions.agg(F.min("event_dt").alias("min_dt"), F.max("event_dt").alias("max_dt"))


def resolve_bounds(mart_versions: DataFrame, date_from=None, date_to=None):
    """Resolve NULL bounds to the data's first / last event day. Returns
    (from_dt, to_dt, is_empty) as Python values; one small aggregate job."""
    import datetime as dt

    def as_date(v):
        return dt.date.fromisoformat(v) if isinstance(v, str) else v

    f, t = as_date(date_from), as_date(date_to)
    if f is None or t is None:
        row = event_day_bounds(mart_versions).first()
        f = f if f is not None else row["min_dt"]
        t = t if t is not None else row["max_dt"]
    empty = f is None or t is None or f > t
    return f, t, empty


def refresh_bounds_frame(mart_versions: DataFrame, cases) -> DataFrame:
    """Resolve several (date_from, date_to) cases with one aggregate over the log:
    case_no, from_dt, to_dt, is_empty. Only the one-row aggregate reaches the driver."""
    import datetime as dt

    spark = mart_versions.sparkSession
    b = event_day_bounds(mart_versions).first()
    rows = []
    for i, (f, t) in enumerate(cases, start=1):
        f = dt.date.fromisoformat(f) if isinstance(f, str) else f
        t = dt.date.fromisoformat(t) if isinstance(t, str) else t
        f = b["min_dt"] if f is None else f
        t = b["max_dt"] if t is None else t
        rows.append((i, f, t, f is None or t is None or f > t))
    return spark.createDataFrame(rows, "case_no int, from_dt date, to_dt date, is_empty boolean")


def mart_dq_inputs(market: DataFrame) -> DataFrame:
    """One row: rows in UNKNOWN region or profession buckets and the unweighted
    mean salary coverage (0 when the mart is empty)."""
    return market.agg(
        F.count_if((F.col("region_norm") == "UNKNOWN") | (F.col("profession_norm") == "UNKNOWN")).alias("unknown_bucket_rows"),
        F.coalesce(F.avg(F.col("salary_coverage_pct").cast("double")), F.lit(0.0)).alias("avg_salary_coverage_pct"))


def first_closures(intervals: DataFrame) -> DataFrame:
    """Per vacancy: the first day it closed (active the day before, not active on
    the day), with the region and profession of the closing version. Taken on
    the validity intervals, so no day is exploded."""
    closing = intervals.filter(F.coalesce(F.col("prev_active_at_start"), F.lit(False))
                               & ~F.coalesce(F.col("is_active"), F.lit(False)))
    return (closing.groupBy("vacancy_id")
                   .agg(F.min_by(F.struct("valid_from", "region_norm", "profession_norm", "first_seen_dt"),
                                 F.col("valid_from")).alias("_c"))
                   .select("vacancy_id", F.col("_c.valid_from").alias("closed_dt"), "_c.region_norm",
                           "_c.profession_norm", "_c.first_seen_dt"))


def time_to_close(closures: DataFrame) -> DataFrame:
    """Per region and profession: vacancies closed and the exact median and 90th
    percentile of days from first appearance to first closure."""
    days = F.datediff(F.col("closed_dt"), F.col("first_seen_dt"))
    return (closures.groupBy("region_norm", "profession_norm")
                    .agg(F.count(F.lit(1)).cast("bigint").alias("vacancies_closed"),
                         F.percentile(days, F.array(F.lit(0.5), F.lit(0.9))).alias("_q"))
                    .select("region_norm", "profession_norm", "vacancies_closed",
                            F.col("_q")[0].alias("median_days_to_close"),
                            F.col("_q")[1].alias("p90_days_to_close")))
