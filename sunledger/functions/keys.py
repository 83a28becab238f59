"""Surrogate keys for the star schema.

Each key is the MD5 hash of its canonically formatted fields, so fact tables can derive foreign keys
without a dimension lookup and other engines can reproduce them. The expressions are SQL strings
because they are stored in the catalog as part of the silver view definition.
"""

COORDINATE_DECIMALS = 6
NULL_PLACEHOLDER = "_null_"


def round_coordinate_sql(coordinate: str) -> str:
    """Return SQL that rounds a coordinate to key precision (about ten centimetres).

    ``round`` does a decimal conversion per row, so it is skipped for values that are already rounded.
    """
    scale = f"1e{COORDINATE_DECIMALS}"
    is_rounded = f"rint({coordinate} * {scale}) / {scale} = {coordinate}"
    return f"if({is_rounded}, {coordinate}, round({coordinate}, {COORDINATE_DECIMALS}))"


def format_coordinate_sql(coordinate: str) -> str:
    """Return SQL that formats a coordinate in fixed-point notation with exactly six decimal places."""
    return f"CAST(CAST({coordinate} AS DECIMAL(18, {COORDINATE_DECIMALS})) AS STRING)"


def format_timestamp_sql(timestamp: str) -> str:
    """Return SQL that formats a timestamp as UTC ``yyyy-MM-dd HH:mm:ss.SSSSSS``, regardless of session time zone."""
    utc_ntz = f"timestampadd(SECOND, unix_seconds({timestamp}), TIMESTAMP_NTZ '1970-01-01 00:00:00')"
    micros = f"lpad(CAST(pmod(unix_micros({timestamp}), 1000000) AS STRING), 6, '0')"
    return f"concat(CAST({utc_ntz} AS STRING), '.', {micros})"


def surrogate_key(*exprs: str) -> str:
    """Return SQL for the hex MD5 of string expressions joined by ``-``. A placeholder preserves null positions."""
    parts = ", ".join(f"coalesce({expr}, '{NULL_PLACEHOLDER}')" for expr in exprs)
    return f"md5(concat_ws('-', {parts}))"


_TIME_SQL = format_timestamp_sql("timestamp_utc")
_LOCATION_SQL = (format_coordinate_sql("latitude"), format_coordinate_sql("longitude"))

TIME_KEY = f"{surrogate_key(_TIME_SQL)} AS time_key"
LOCATION_KEY = f"{surrogate_key(*_LOCATION_SQL)} AS location_key"
HOURLY_KEY = f"{surrogate_key(_TIME_SQL, *_LOCATION_SQL)} AS meteo_hourly_key"
