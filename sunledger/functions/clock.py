"""UTC arithmetic on timestamps.

Spark's ``to_date``, ``hour``, ``date_trunc`` and interval addition all depend on the session time
zone. These helpers use epoch time instead, so they return the same result in any session.
"""

from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)
MICROSECOND = timedelta(microseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
QUARTER_HOUR = timedelta(minutes=15)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
WEEK = timedelta(weeks=1)


def period_number(timestamp: Column | str, period: timedelta) -> Column:
    """Return the number of full periods from the epoch to ``timestamp``. ``period`` must be in whole seconds."""
    return F.floor(F.unix_seconds(timestamp) / (period // SECOND))


def floor_time(timestamp: Column | str, period: timedelta) -> Column:
    """Truncate ``timestamp`` to the start of its period."""
    return F.timestamp_seconds(period_number(timestamp, period) * (period // SECOND))


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp column."""
    return F.date_from_unix_date(period_number(timestamp, DAY).cast("int"))


def utc_date(timestamp: datetime) -> date:
    """Return the UTC date of a Python datetime; the scalar equivalent of ``utc_day``."""
    return timestamp.astimezone(timezone.utc).date()


def utc_hour(timestamp: Column | str) -> Column:
    """Return the UTC hour of day (0 to 23) of a timestamp column."""
    return F.pmod(period_number(timestamp, HOUR), F.lit(24)).cast("int")


def day_start(day: Column | str) -> Column:
    """Return the timestamp of midnight UTC at the start of ``day``."""
    return F.timestamp_seconds(F.unix_date(day).cast("long") * (DAY // SECOND))


def add_duration(timestamp: Column | str, duration: timedelta) -> Column:
    """Add an exact duration, which may be negative, to ``timestamp``."""
    return F.timestamp_micros(F.unix_micros(timestamp) + duration // MICROSECOND)


def elapsed(start: Column | str, end: Column | str, unit: timedelta) -> Column:
    """Return the elapsed time from ``start`` to ``end`` as a fractional number of units."""
    return (F.unix_micros(end) - F.unix_micros(start)) / (unit // MICROSECOND)


def valid_timezone_or_null(spark: SparkSession, column: str) -> Column:
    """Return the column value if it exactly matches an IANA Area/Location time zone ID, otherwise null.

    The valid IDs come from Spark's JVM, which raises an error for unknown time zones.
    """
    java = spark.sparkContext._jvm.java
    zone_ids = java.lang.String.join(
        " ", java.time.ZoneId.getAvailableZoneIds()
    ).split()
    zones_sql = ", ".join(
        f"'{zone}'"
        for zone in sorted(zone_ids)
        if "/" in zone and not zone.startswith("SystemV/")
    )
    return F.expr(f"if({column} IN ({zones_sql}), {column}, NULL)")
