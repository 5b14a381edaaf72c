"""Time expressions that do not depend on the session time zone.

Dates and hours are computed from epoch microseconds, so a job gives the same UTC
days whatever ``spark.sql.session.timeZone`` the cluster runs with.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000
# A capture file is named PREFIX-MILLIS-N, optionally below folders.
FILE_MILLIS = r"\A.+-([0-9]+)-[0-9]+\z"
# Date, time and zone. Without one of them the day or the session's zone would decide.
INSTANT = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?(Z|[+-][0-9]{2}:[0-9]{2})\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / MICROS_PER_DAY).cast("int"))


def utc_hour(ts: Column | str) -> Column:
    """Timestamp truncated to its UTC hour."""
    return F.timestamp_micros(
        F.floor(F.unix_micros(_col(ts)) / MICROS_PER_HOUR) * F.lit(MICROS_PER_HOUR)
    )


def iso_weekday(ts: Column | str) -> Column:
    """Day of week of the UTC date, Monday 1 to Sunday 7."""
    return (F.weekday(utc_date(ts)) + 1).cast("int")


def iso_instant(s: Column | str) -> Column:
    """An ISO-8601 instant such as '2026-03-02T03:25:03.370Z'; null when unreadable, or
    without a full date, a time to the second and a zone."""
    return F.when(_col(s).rlike(INSTANT), F.try_to_timestamp(_col(s)))


def base_name(path: Column | str) -> Column:
    return F.regexp_extract(_col(path), r"([^/]*)\z", 1)


def file_time(path: Column | str) -> Column:
    """Capture time encoded in a file name PREFIX-MILLIS-N; null for other names."""
    millis = F.nullif(F.regexp_extract(base_name(path), FILE_MILLIS, 1), F.lit(""))
    return F.timestamp_millis(millis.try_cast("bigint"))


def seconds_between(later: Column | str, earlier: Column | str) -> Column:
    """Whole seconds from ``earlier`` to ``later``, rounded down."""
    diff = F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))
    return F.floor(diff / F.lit(1_000_000)).cast("bigint")
