"""Time helpers that do not depend on the session time zone.

Instants are TIMESTAMP (UTC). Business days are calendar dates in a named zone
(Europe/Moscow by default). Conversions go through TIMESTAMP_NTZ wall clocks so
the result is the same whatever ``spark.sql.session.timeZone`` is.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

BUSINESS_TZ = "Europe/Moscow"



def _epoch_ntz() -> Column:
    return F.lit(_dt.datetime(1970, 1, 1)).cast("timestamp_ntz")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def instant(text: str | _dt.datetime | None) -> Column:
    """Literal instant from an ISO text such as '2026-02-23T06:00:00Z'."""
    if text is None:
        return F.lit(None).cast("timestamp")
    if isinstance(text, str):
        value = _dt.datetime.fromisoformat(text.replace("Z", "+00:00"))
    else:
        value = text
    if value.tzinfo is None:
        value = value.replace(tzinfo=_dt.timezone.utc)
    return F.lit(value.astimezone(_dt.timezone.utc)).cast("timestamp")


def parse_instant(text: str) -> _dt.datetime:
    value = _dt.datetime.fromisoformat(text.replace("Z", "+00:00"))
    if value.tzinfo is None:
        value = value.replace(tzinfo=_dt.timezone.utc)
    return value


def day(value: str | _dt.date | None) -> Column:
    """Literal DATE."""
    if value is None:
        return F.lit(None).cast("date")
    if isinstance(value, str):
        value = _dt.date.fromisoformat(value)
    return F.lit(value).cast("date")


def utc_wall_clock(ts) -> Column:
    """TIMESTAMP -> TIMESTAMP_NTZ holding the UTC wall clock."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(_col(ts)), _epoch_ntz())


def local_wall_clock(ts, tz: str = BUSINESS_TZ) -> Column:
    """TIMESTAMP -> TIMESTAMP_NTZ holding the wall clock in zone ``tz``."""
    return F.convert_timezone(F.lit("UTC"), F.lit(tz), utc_wall_clock(ts))


def local_date(ts, tz: str = BUSINESS_TZ) -> Column:
    """Calendar date of an instant in zone ``tz``."""
    return F.to_date(local_wall_clock(ts, tz))


def local_midnight_utc(d, tz: str = BUSINESS_TZ, plus_micros: int = 0) -> Column:
    """Instant of local 00:00 (plus an offset in microseconds) of date ``d`` in ``tz``."""
    wall = F.timestamp_add("MICROSECOND", F.lit(plus_micros), _col(d).cast("timestamp_ntz"))
    utc_wall = F.convert_timezone(F.lit(tz), F.lit("UTC"), wall)
    return F.timestamp_micros(F.timestamp_diff("MICROSECOND", _epoch_ntz(), utc_wall))


def event_ts(source_ts="source_modified_at", ingest_ts="ingested_at") -> Column:
    """Event time: the source modification time, falling back to ingest time."""
    return F.coalesce(_col(source_ts), _col(ingest_ts))


def event_day(source_ts="source_modified_at", ingest_ts="ingested_at", tz: str = BUSINESS_TZ) -> Column:
    return local_date(event_ts(source_ts, ingest_ts), tz)


# A sent modification time is accepted only in this exact layout: date, 'T',
# time to the second, then an offset (+HHMM, -HHMM, +HH:MM, -HH:MM) or 'Z'.
SOURCE_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(Z|[+-][0-9]{2}:?[0-9]{2})$"


def parse_source_time(text) -> Column:
    """Strictly parse a sent modification time into a UTC instant, else NULL."""
    t = _col(text)
    colon = F.try_to_timestamp(t, F.lit("yyyy-MM-dd'T'HH:mm:ssXXX"))
    plain = F.try_to_timestamp(t, F.lit("yyyy-MM-dd'T'HH:mm:ssXX"))
    return F.when(t.rlike(SOURCE_TIME_PATTERN), F.coalesce(colon, plain))


_ISO_ZONED = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]+)?)?(Z|z|[+-][0-9]{2}(:?[0-9]{2})?)$"
_ISO_LOCAL = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]+)?)?)?$"


def format_api_time(text) -> Column:
    """Rewrite a time text into the UTC form 'YYYY-MM-DDTHH:MM:SSZ' the API expects.

    Zoned ISO texts are converted to UTC with fractions dropped; zoneless ISO
    texts come back trimmed; anything else comes back unchanged.
    """
    raw = _col(text)
    s = F.trim(raw)
    zoned = F.try_to_timestamp(F.regexp_replace(s, r"[zZ]$", "+00:00"),
                               F.lit("yyyy-MM-dd'T'HH:mm[:ss][.SSSSSSSSS][XXX][XX][X]"))
    zoned_sp = F.try_to_timestamp(F.regexp_replace(s, r"[zZ]$", "+00:00"),
                                  F.lit("yyyy-MM-dd HH:mm[:ss][.SSSSSSSSS][XXX][XX][X]"))
    inst = F.coalesce(zoned, zoned_sp)
    utc_text = F.date_format(utc_wall_clock(inst), "yyyy-MM-dd'T'HH:mm:ss'Z'")
    local_ok = F.coalesce(
        F.try_to_timestamp(s, F.lit("yyyy-MM-dd'T'HH:mm[:ss][.SSSSSSSSS]")),
        F.try_to_timestamp(s, F.lit("yyyy-MM-dd HH:mm[:ss][.SSSSSSSSS]")),
        F.try_to_timestamp(s, F.lit("yyyy-MM-dd")))
    return (F.when(s == "", raw)
            .when(s.rlike(_ISO_ZONED) & inst.isNotNull(), utc_text)
            .when(s.rlike(_ISO_LOCAL) & local_ok.isNotNull(), s)
            .otherwise(raw))


def micros_between(start, end) -> Column:
    return F.unix_micros(_col(end)) - F.unix_micros(_col(start))


def whole_minutes_between(start, end) -> Column:
    """Whole minutes from ``start`` to ``end``, rounded down."""
    return F.floor(micros_between(start, end) / F.lit(60_000_000)).cast("int")


def whole_seconds_between(start, end) -> Column:
    """Whole seconds from ``start`` to ``end``, rounded down."""
    return F.floor(micros_between(start, end) / F.lit(1_000_000)).cast("int")
