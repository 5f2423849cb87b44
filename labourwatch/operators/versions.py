"""Operators over the version log: field extraction, normalisation, event time,
latest version and first appearance."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import normalize as N
from ..functions import salary as S
from ..functions.payload import field, parse_payload
from ..functions.timecols import BUSINESS_TZ, event_ts, local_date, parse_source_time
from .dims import status_lookup


def with_doc(df: DataFrame) -> DataFrame:
    return df.withColumn("doc", parse_payload("payload"))


def payload_fields(versions: DataFrame) -> DataFrame:
    """The payload paths the jobs read, as text, one row per log row."""
    d = with_doc(versions)
    return d.select("id",
                    field("doc", "status").alias("status"),
                    field("doc", "job-name").alias("job_name"),
                    field("doc", "category.specialisation").alias("specialisation"),
                    field("doc", "company.inn").alias("company_inn"),
                    field("doc", "salary_min").alias("salary_min"),
                    field("doc", "currency").alias("currency"))


def with_event_time(df: DataFrame, tz: str = BUSINESS_TZ) -> DataFrame:
    return (df.withColumn("event_ts", event_ts("source_modified_at", "ingested_at"))
              .withColumn("event_dt", local_date(F.col("event_ts"), tz)))


def salary_columns(doc: str = "doc"):
    lo = S.parse_salary(field(doc, "salary_min"))
    hi = S.parse_salary(field(doc, "salary_max"))
    return S.salary_bounds(lo, hi)


def with_salary_bounds(df: DataFrame) -> DataFrame:
    """Add the two parsed salaries (_lo, _hi) in a step of their own: the columns made of them name them many times,
    and Spark would search the texts anew for each."""
    return df.withColumns({"_lo": S.parse_salary(field("doc", "salary_min")), "_hi": S.parse_salary(field("doc", "salary_max"))})


def currency_column(doc: str = "doc"):
    return N.normalize_currency(field(doc, "currency"), field(doc, "currencyCode"))


def region_norm_column(doc: str = "doc", raw_col: str = "region_code_raw"):
    return N.normalize_region_text(N.region_source(F.col(raw_col), field(doc, "region.region_code"),
                                                   field(doc, "region.name")))


def employer_key_column(doc: str = "doc", vacancy_col: str = "vacancy_id"):
    return N.employer_key(field(doc, "company.inn"), field(doc, "company.companycode"),
                          field(doc, "company.id"), F.col(vacancy_col))


def mart_versions(versions: DataFrame, status_map: DataFrame, tz: str = BUSINESS_TZ, **more: Column) -> DataFrame:
    """Each log row normalised for the marts: event time and day, employer, region,
    mart profession, active flag, salary midpoint and currency.

    more: further columns, made of the log's own and the parsed document (doc)."""
    d = with_salary_bounds(with_event_time(with_doc(versions), tz))
    s_from, s_to, s_mid = S.salary_bounds("_lo", "_hi")
    d = d.select(
        "id", "vacancy_id", "event_ts", "event_dt", "ingested_at", "run_id",
        employer_key_column().alias("employer_key"),
        region_norm_column().alias("region_norm"),
        N.profession_mart(field("doc", "category.specialisation"), field("doc", "job-name")).alias("profession_norm"),
        field("doc", "status").alias("status_raw"),
        s_mid.alias("salary_mid"),
        currency_column().alias("currency"),
        *[column.alias(name) for name, column in more.items()],
    )
    return status_lookup(d, status_map).drop("status_norm", "status_raw")


def stg_normalize(versions: DataFrame, status_map: DataFrame) -> DataFrame:
    """Each log row as typed current-state columns."""
    d = with_salary_bounds(with_doc(versions))
    s_from, s_to, s_mid = S.salary_bounds("_lo", "_hi")
    region_raw = F.coalesce(F.col("region_code_raw"), field("doc", "region.region_code"),
                            field("doc", "region.name"), F.lit(N.UNKNOWN))
    status = field("doc", "status")
    job = field("doc", "job-name")
    d = d.select(
        "id", "vacancy_id", "source_system", "run_id", "ingested_at",
        region_raw.alias("region_raw"),
        N.normalize_region_text(region_raw).alias("region_norm"),
        F.when(status.isNull() | (status == ""), F.lit(N.UNKNOWN)).otherwise(status).alias("status_raw"),
        N.profession_stg(field("doc", "category.specialisation"), job).alias("profession_norm"),
        F.when(job != "", job).alias("title"),
        employer_key_column().alias("employer_key"),
        field("doc", "company.name").alias("employer"),
        s_from.alias("salary_from"), s_to.alias("salary_to"), s_mid.alias("salary_mid"),
        currency_column().alias("currency"),
        S.salary_raw_json(field("doc", "salary_min"), field("doc", "salary_max"), field("doc", "salary"),
                          F.coalesce(field("doc", "currency"), field("doc", "currencyCode"))).alias("salary_raw"),
        F.trim(F.coalesce(F.when(field("doc", "category.specialisation") != "", field("doc", "category.specialisation")), job)).alias("profession_raw"),
        event_ts("source_modified_at", "ingested_at").alias("source_modified_at"),
    )
    return status_lookup(d, status_map)


def latest_version(versions: DataFrame, partition: str = "vacancy_id") -> DataFrame:
    """The latest stored version of each vacancy across source systems: greatest
    event time, then ingested_at, then id. Copies of a row are identical, so the
    choice is stable. A grouped max_by (partial aggregation) rather than a
    window, so a vacancy with very many versions is reduced map-side."""
    order = F.struct(event_ts("source_modified_at", "ingested_at"), F.col("ingested_at"), F.col("id"))
    rest = [c for c in versions.columns if c != partition]
    return (versions.groupBy(partition).agg(F.max_by(F.struct(*rest), order).alias("_latest"))
                    .select(partition, "_latest.*"))


def first_seen(versions: DataFrame, tz: str = BUSINESS_TZ) -> DataFrame:
    """Earliest event day per vacancy over its whole history (partial aggregation)."""
    return (versions.select("vacancy_id", local_date(event_ts("source_modified_at", "ingested_at"), tz).alias("event_dt"))
                    .groupBy("vacancy_id").agg(F.min("event_dt").alias("first_seen_dt")))


def change_window_filter(versions: DataFrame, window_from=None, window_to=None, region: str | None = None,
                         run_id: str | None = None) -> DataFrame:
    """Rows with source_modified_at inside [window_from, window_to], optionally one
    region (compared normalised) and one run. The time bounds reach the Parquet scan."""
    out = versions
    if window_from is not None:
        out = out.filter(F.col("source_modified_at") >= window_from)
    if window_to is not None:
        out = out.filter(F.col("source_modified_at") <= window_to)
    if run_id is not None:
        out = out.filter(F.col("run_id") == run_id)
    if region is not None:
        d = with_doc(out)
        out = d.filter(region_norm_column() == N.normalize_region_text(F.lit(region))).drop("doc")
    return out


def parse_item_time(text_col: str = "date_modify"):
    return parse_source_time(F.col(text_col))
