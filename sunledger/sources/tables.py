"""Warehouse table definitions: layer, columns, key and partitioning."""

from collections.abc import Mapping
from dataclasses import dataclass, replace
from typing import Literal

LAYERS = ("bronze", "silver", "gold")
# Metadata column for the table version that wrote the row. Only present in files that may contain revisions.
WRITTEN_IN = "written_in"

# Maps each weather variable used by the models to its wide-format column name.
METRIC_OF_VARIABLE = {
    "sunshine_duration": "sunshine_duration_s",
    "shortwave_radiation": "shortwave_radiation_wm2",
    "direct_radiation": "direct_radiation_wm2",
    "cloud_cover": "cloud_cover_pct",
}
METRICS = tuple(METRIC_OF_VARIABLE.values())


@dataclass(frozen=True)
class TableSpec:
    """The definition of a table with one row per ``key``.

    The table is partitioned by the UTC ``period`` of ``day_column``, which must never change for a key.
    Without that column, each write rewrites the whole table. The ``order`` columns determine which write is newer,
    and ``insert_only`` columns keep their original value on update. ``series`` is the subset of the key used as
    the shuffle key within a day; it defaults to all key columns except ``day_column``.

    With ``appends``, the table is append-only: each batch adds files instead of rewriting partitions. Rows are
    merged on read, taking the latest per key by ``order`` and then by write version. A null ``present`` column in
    that row marks the key as deleted (a tombstone). With neither ``order`` nor ``present``, only new keys may be
    appended.
    """

    layer: str
    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...]
    day_column: str | None = None
    period: Literal["day", "month"] = "day"
    order: tuple[str, ...] = ()
    insert_only: tuple[str, ...] = ()
    appends: bool = False
    present: str | None = None
    series: tuple[str, ...] = ()

    @property
    def has_revisions(self) -> bool:
        """Whether the data files may contain multiple rows per key."""
        return self.appends and bool(self.order or self.present)

    @property
    def file_schema(self) -> str:
        """The physical schema of the data files as a DDL string."""
        return (
            f"{self.schema}, {WRITTEN_IN} bigint" if self.has_revisions else self.schema
        )

    @property
    def partition_column(self) -> str | None:
        """The name of the partition column exposed to SQL users, which holds the start date of a row's period."""
        return f"utc_{self.period}" if self.day_column else None

    @property
    def schema(self) -> str:
        """The table schema as a DDL string."""
        return ", ".join(
            f"{name} {data_type}" for name, data_type in self.columns.items()
        )


def _columns(*ddl: str) -> dict[str, str]:
    return dict(column.split() for line in ddl for column in line.split(","))


SILVER_WEATHER_VIEW = "stg_meteo_hourly"

# Lineage columns identifying a value's source call or reading. They break ties between writes with equal timestamps.
WRITE_MARKS = ("fetch_id", "ingest_seq")

BRONZE_WEATHER = TableSpec(
    "bronze",
    "meteo_raw",
    _columns(
        "id bigint, timestamp_utc timestamp, latitude double, longitude double, variable_name string",
        "value double, unit string, ingested_at timestamp, fetch_id bigint, ingest_seq bigint",
    ),
    key=("timestamp_utc", "latitude", "longitude", "variable_name"),
    day_column="timestamp_utc",
    order=("ingested_at", *WRITE_MARKS),
    insert_only=("id",),
    series=("latitude", "longitude"),
)

_FEED_COLUMNS = _columns(
    "site_id bigint, device_id bigint, timestamp_utc timestamp, metric string",
    "value double, ingested_at timestamp, ingest_seq bigint",
)
FEED_ORDER = ("ingested_at", "ingest_seq")

# For fetched values, ``fetch_id`` identifies the call and ``ingest_seq`` is the position in the response.
BRONZE_TELEMETRY = TableSpec(
    "bronze",
    "telemetry_raw",
    {**_FEED_COLUMNS, "fetch_id": "bigint"},
    key=("timestamp_utc", "device_id", "site_id", "metric"),
    day_column="timestamp_utc",
    order=("ingested_at", *WRITE_MARKS),
    appends=True,
    series=("site_id", "device_id"),
)

PAYLOAD_QUARANTINE = TableSpec(
    "bronze",
    "payload_quarantine",
    _columns(
        "fetch_id bigint, latitude double, longitude double, fetched_at timestamp",
        "http_status int, payload string, reason string",
    ),
    key=("fetch_id",),
    day_column="fetched_at",
    period="month",
)

PLANT_ANSWER_QUARANTINE = replace(
    PAYLOAD_QUARANTINE,
    name="plant_answer_quarantine",
    columns=_columns(
        "fetch_id bigint, site_id bigint, device_id bigint, date_day date, fetched_at timestamp",
        "payload string, reason string",
    ),
)

READING_QUARANTINE = TableSpec(
    "bronze",
    "reading_quarantine",
    _columns(
        "ingest_seq bigint, batch_id bigint, timestamp_utc timestamp, latitude double, longitude double",
        "variable_name string, value double, unit string, ingested_at timestamp, reason string",
    ),
    key=("batch_id", "ingest_seq"),
    day_column="ingested_at",
    period="month",
)

# Streamed readings buffered until their arrival hour ends.
PENDING_READINGS = TableSpec(
    "bronze",
    "pending_readings",
    {
        name: data_type
        for name, data_type in READING_QUARANTINE.columns.items()
        if name != "reason"
    },
    key=READING_QUARANTINE.key,
)

TELEMETRY_QUARANTINE = TableSpec(
    "bronze",
    "telemetry_quarantine",
    {**_FEED_COLUMNS, "reason": "string"},
    key=("ingest_seq",),
    day_column="ingested_at",
    period="month",
)

SITE_QUARTER_HOURS = TableSpec(
    "silver",
    "site_quarter_hours",
    _columns(
        "site_id bigint, slot_start timestamp",
        "pv_power_w double, load_power_w double, battery_soc_pct double, n_devices bigint",
    ),
    key=("site_id", "slot_start"),
    day_column="slot_start",
    appends=True,
    present="n_devices",
)

DIM_LOCATION = TableSpec(
    "gold",
    "dim_location",
    _columns("location_key string, latitude double, longitude double"),
    key=("location_key",),
)

DIM_TIME = TableSpec(
    "gold",
    "dim_time",
    _columns(
        "time_key string, timestamp_utc timestamp, date_day date, hour_of_day int",
        "day_of_week int, month int, season string, is_daytime boolean",
    ),
    key=("time_key",),
)

FACT_WEATHER = TableSpec(
    "gold",
    "fct_meteo_hourly",
    _columns(
        "meteo_hourly_key string, time_key string, location_key string, timestamp_utc timestamp"
    )
    | dict.fromkeys(METRICS, "double"),
    key=("meteo_hourly_key",),
    day_column="timestamp_utc",
)

CHECK_REPORT = TableSpec(
    "gold",
    "check_report",
    _columns(
        "table_name string, column_name string, check_name string, failures bigint, passed boolean"
    ),
    key=("table_name", "column_name", "check_name"),
)

DAILY_PRODUCTION = TableSpec(
    "gold",
    "daily_production",
    _columns(
        "site_id bigint, date_day date, actual_kwh double, n_samples bigint, last_sample_at timestamp"
    ),
    key=("site_id", "date_day"),
    day_column="date_day",
    period="month",
)

PRODUCTION_FORECAST = TableSpec(
    "gold",
    "production_forecast",
    _columns(
        "site_id bigint, date_day date, forecast_kwh double, n_pairs int, method string"
    ),
    key=("site_id", "date_day"),
    day_column="date_day",
    period="month",
)

LEARNED_FORECAST = TableSpec(
    "gold",
    "learned_forecast",
    _columns("site_id bigint, date_day date, actual_kwh double, forecast_kwh double"),
    key=("site_id", "date_day"),
    day_column="date_day",
    period="month",
)

PRODUCTION_SCORES = TableSpec(
    "gold",
    "production_scores",
    _columns(
        "site_id bigint, date_day date, radiation_kwh_m2 double, actual_kwh double",
        "forecast_kwh double, error_kwh double, checks_passed boolean",
    ),
    key=("site_id", "date_day"),
    day_column="date_day",
    period="month",
)

# Forecasts as originally issued. Later weather and telemetry never change them.
FORECAST_ISSUES = TableSpec(
    "gold",
    "forecast_issues",
    _columns(
        "site_id bigint, date_day date, issued_at timestamp, forecast_kwh double, n_pairs int, method string"
    ),
    key=("site_id", "date_day", "issued_at"),
    day_column="date_day",
    period="month",
    appends=True,
)

ISSUE_SCORES = TableSpec(
    "gold",
    "issue_scores",
    FORECAST_ISSUES.columns
    | _columns(
        "actual_kwh double, error_kwh double, error_pct double, mae_30d_kwh double"
    ),
    key=("site_id", "date_day"),
    day_column="date_day",
    period="month",
)

SITE_KPIS = TableSpec(
    "gold",
    "site_kpis",
    _columns(
        "site_id bigint, site_name string, n_days bigint, mae_kwh double, band string",
        "last_error_kwh double, last_error_pct double, tomorrow_kwh double",
    ),
    key=("site_id",),
)

PRODUCTION_WEATHER = TableSpec(
    "gold",
    "production_weather",
    _columns(
        "site_id bigint, hour_start timestamp, production_kwh double, n_samples bigint",
        "shortwave_radiation_wm2 double, cloud_cover_pct double",
    ),
    key=("site_id", "hour_start"),
    day_column="hour_start",
    appends=True,
    present="n_samples",
)

FORECAST_ALERTS = TableSpec(
    "gold",
    "forecast_alerts",
    _columns(
        "site_id bigint, date_day date, actual_kwh double, forecast_kwh double, error_kwh double, band string"
    ),
    key=("site_id", "date_day"),
    day_column="date_day",
    period="month",
)

# Power readings that arrived before their day's cutoff. Alerts are computed from these rows.
ON_TIME_POWER = replace(
    BRONZE_TELEMETRY,
    layer="silver",
    name="on_time_power",
    columns=_FEED_COLUMNS,
    order=FEED_ORDER,
)

# Distinct timestamps reported by each site, with the version of this table that first added them.
REPORTED_TIMES = TableSpec(
    "silver",
    "reported_times",
    _columns("site_id bigint, timestamp_utc timestamp, added_in bigint"),
    key=("timestamp_utc", "site_id"),
    day_column="timestamp_utc",
    appends=True,
)

REPORTING_SESSIONS = TableSpec(
    "gold",
    "reporting_sessions",
    _columns(
        "site_id bigint, session_start timestamp, session_end timestamp, n_timestamps bigint"
    ),
    key=("site_id", "session_start"),
    day_column="session_start",
    period="month",
    appends=True,
    present="n_timestamps",
)

# Deduplicated weather service calls, without their payloads.
WEATHER_CALLS = TableSpec(
    "silver",
    "weather_calls",
    _columns(
        "fetch_id bigint, fetched_at timestamp, landed_at timestamp, attempt int, http_status int"
    ),
    key=("fetch_id",),
    day_column="fetched_at",
)

FETCH_HEALTH = TableSpec(
    "gold",
    "fetch_health",
    _columns(
        "hour_start timestamp, n_calls bigint, n_ok bigint, n_rate_limited bigint",
        "n_no_answer bigint, n_other_errors bigint, n_retries bigint, n_late bigint",
    ),
    key=("hour_start",),
)

FEED_HEALTH = TableSpec(
    "gold",
    "feed_health",
    _columns(
        "hour_start timestamp, n_rows bigint, n_unkeyed bigint",
        "n_null_values bigint, n_delayed bigint, max_delay_s double",
    ),
    key=("hour_start",),
)

ALL = tuple(spec for spec in list(globals().values()) if isinstance(spec, TableSpec))
