"""Business views over the snapshot and the marts: salary, data quality,
dynamics, top-10 lists and one-row cards."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.numeric import cents_to_money, change_pct, money_cents, safe_pct
from ..session import stored
from .percentiles import percentiles_of_counts

DYNAMICS_COLUMNS = ["dt", "active_cnt", "new_cnt", "closed_cnt", "net_change", "active_cnt_prev",
                    "active_change_pct", "active_drop_severity"]


def salary_daily(snapshot: DataFrame) -> DataFrame:
    """Per day over active rows: counts, coverage and exact p25 / median / p75.
    Days without an active row are absent."""
    cents = F.when(F.col("salary_mid").isNotNull(), money_cents(F.col("salary_mid")))
    amounts = snapshot.filter(F.col("is_active")).groupBy("dt", cents.alias("cents")).agg(
        F.count(F.lit(1)).alias("active_cnt"), F.count("salary_mid").alias("paid"))
    agg = percentiles_of_counts(amounts, ["dt"], [0.25, 0.5, 0.75], ["active_cnt", "paid"])
    return agg.select("dt", F.col("active_cnt").cast("int").alias("active_cnt"), F.col("paid").cast("int").alias("active_with_salary_cnt"),
                      safe_pct(F.col("paid"), F.col("active_cnt")).alias("salary_coverage_pct"),
                      *[cents_to_money(F.col("quantiles")[k]).alias(f"{name}_salary_mid") for k, name in enumerate(("p25", "median", "p75"))])


def dq_daily(snapshot: DataFrame) -> DataFrame:
    """Per day: unknown region / profession shares and active rows without salary."""
    active = F.coalesce(F.col("is_active"), F.lit(False))
    agg = snapshot.groupBy("dt").agg(
        F.count(F.lit(1)).cast("int").alias("total_rows"),
        F.count_if(F.col("region_norm") == "UNKNOWN").cast("int").alias("unknown_region_rows"),
        F.count_if(F.col("profession_norm") == "UNKNOWN").cast("int").alias("unknown_profession_rows"),
        F.count_if(active).cast("int").alias("active_rows"),
        F.count_if(active & F.col("salary_mid").isNull()).cast("int").alias("active_without_salary_rows"))
    return agg.select("*",
                      safe_pct("unknown_region_rows", "total_rows").alias("unknown_region_pct"),
                      safe_pct("unknown_profession_rows", "total_rows").alias("unknown_profession_pct"),
                      safe_pct("active_without_salary_rows", "active_rows").alias("active_without_salary_pct"),
                      (F.col("total_rows") == 0).alias("critical_emptiness"))


def drop_severity(pct, prev) -> F.Column:
    """'n/a' without a base; 'error' at -40 % or worse; 'warning' at -25 % or worse."""
    return (F.when(prev.isNull() | (prev == 0), F.lit("n/a"))
            .when(pct <= -40, F.lit("error"))
            .when(pct <= -25, F.lit("warning"))
            .otherwise(F.lit("ok")))


def dynamics_daily(market: DataFrame) -> DataFrame:
    """Per present day: active, new, closed, net and the change of active against
    the previous present day. One row per day, so the ordered window is small."""
    daily = market.groupBy("dt").agg(
        F.sum("active_vacancies").cast("int").alias("active_cnt"),
        F.sum("new_vacancies").cast("int").alias("new_cnt"),
        F.sum("closed_vacancies").cast("int").alias("closed_cnt"))
    w = Window.orderBy("dt")
    out = (daily.withColumn("net_change", (F.col("new_cnt") - F.col("closed_cnt")).cast("int"))
                .withColumn("active_cnt_prev", F.lag("active_cnt").over(w)))
    out = out.withColumn("active_change_pct", change_pct(F.col("active_cnt"), F.col("active_cnt_prev")))
    return out.withColumn("active_drop_severity",
                          drop_severity(F.col("active_change_pct"), F.col("active_cnt_prev"))).select(*DYNAMICS_COLUMNS)


def top_k(day_rows: DataFrame, keys: list[str], measures: dict, rank_measure: str, k: int = 10,
          flag: str | None = None, share_name: str = "active_share_pct") -> DataFrame:
    """Group one day's rows by ``keys``, sum ``measures``, add the share of the
    day's total of ``rank_measure`` (taken before the cut) and keep the top k by
    the measure descending, then the keys ascending (binary order)."""
    aggs = [F.sum(src).cast("int").alias(name) for name, src in measures.items()]
    if flag:
        aggs.append(F.bool_or(flag).alias(flag))
    # The total and the cut both read these rows.
    grouped = stored(day_rows.groupBy("dt", *keys).agg(*aggs), "ranking")
    total = grouped.agg(F.sum(rank_measure).alias("t")).first()["t"] or 0
    order = [F.col(rank_measure).desc()] + [F.col(c).asc() for c in keys]
    top = grouped.orderBy(*order).limit(k)
    ranked = top.withColumn("rank_no", F.row_number().over(Window.orderBy(*order)).cast("int"))
    share = safe_pct(F.col(rank_measure), F.lit(int(total)))
    return ranked.withColumn(share_name, share)


def recent_exceptions(dynamics: DataFrame, report_status: str, n: int = 7) -> DataFrame:
    """A report-status row above the ``n`` newest days of dynamics (newest first),
    each with a comment by severity; rows numbered 1..n+1."""
    spark = dynamics.sparkSession
    days = dynamics.orderBy(F.col("dt").desc()).limit(n).select(
        "dt", "active_cnt", "active_cnt_prev", "active_change_pct",
        F.col("active_drop_severity").alias("severity"))
    comment = (F.when(F.col("severity") == "error", F.lit("Active vacancies dropped by 40% or more"))
                .when(F.col("severity") == "warning", F.lit("Active vacancies dropped by 25% or more"))
                .otherwise(F.lit("OK")))
    days = days.withColumn("comment", comment).withColumn("_order", F.lit(1))
    reason = ("Marts hold data for the report" if report_status == "ok"
              else "Marts are empty: no data for the report")
    head = spark.createDataFrame([(report_status, reason, 0)], "severity string, comment string, _order int")
    both = head.unionByName(days, allowMissingColumns=True)
    w = Window.orderBy(F.col("_order"), F.col("dt").desc())
    return both.withColumn("row_no", F.row_number().over(w).cast("int")).select(
        "row_no", "dt", "active_cnt", "active_cnt_prev", "active_change_pct", "severity", "comment")
