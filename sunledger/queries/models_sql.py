"""DuckDB reference SQL for the queries in ``queries.models``."""

from sunledger.queries import shared_sql as shared
from sunledger.queries.ingestion_sql import BRONZE_AFTER_FETCH, FETCHED_POINTS
from sunledger.queries.shared_sql import (
    METRIC_COLUMNS,
    LOCATION_TEXT,
    SEASON,
    TIME_TEXT,
    hourly_fact_sql,
    silver,
    bronze_after_upsert_sql,
)

_GRAIN = "timestamp_utc, latitude, longitude"
_CALENDAR_COLUMNS = f"""
    timestamp_utc::DATE AS date_day, hour(timestamp_utc)::INT AS hour_of_day,
    dayofweek(timestamp_utc)::INT AS day_of_week,
    month(timestamp_utc)::INT AS month, {SEASON} AS season, hour(timestamp_utc) BETWEEN 6 AND 20 AS is_daytime"""

# Silver snapshots before and after loading the pending readings, and the result of an incremental merge.
_SNAPSHOT_CTES = f"""
    earlier AS {silver()},
    later AS {silver(bronze_after_upsert_sql())},
    marks AS (SELECT max(timestamp_utc) AS mark, max(timestamp_utc) - INTERVAL 24 HOURS AS cutoff FROM earlier),
    slice AS (SELECT later.* FROM later, marks WHERE cutoff IS NULL OR timestamp_utc > cutoff),
    merged AS (SELECT * FROM slice UNION ALL SELECT * FROM earlier ANTI JOIN slice USING ({_GRAIN})),
    linked AS (
        SELECT *, timestamp_utc NOT IN (SELECT timestamp_utc FROM later) AS missing_time,
            [latitude, longitude] NOT IN (SELECT [latitude, longitude] FROM later) AS missing_location
        FROM merged)"""

STAGE_HOURLY = f"SELECT md5({TIME_TEXT} || '-' || {LOCATION_TEXT}) AS meteo_hourly_key, * FROM {silver()}"

DIM_LOCATION = f"SELECT DISTINCT md5({LOCATION_TEXT}) AS location_key, latitude, longitude FROM {silver()}"

DIM_TIME = f"SELECT DISTINCT md5({TIME_TEXT}) AS time_key, timestamp_utc, {_CALENDAR_COLUMNS} FROM {silver()}"

STAR_JOIN = f"SELECT {_GRAIN}, {_CALENDAR_COLUMNS}, {METRIC_COLUMNS} FROM {silver()}"

FACT_HOURLY = hourly_fact_sql(silver())

LOOKBACK_FILTER = f"WITH {_SNAPSHOT_CTES} {hourly_fact_sql('earlier, marks WHERE timestamp_utc > cutoff')}"

TRANSFORM_JOB = FACT_HOURLY

TRANSFORM_INCREMENTAL_JOB = f"WITH {_SNAPSHOT_CTES} {hourly_fact_sql('merged')}"

FULL_REFRESH_JOB = hourly_fact_sql(silver(bronze_after_upsert_sql()))

# The twenty checks with a constant 0 pass by construction; the others depend on the data.
QUALITY_CHECK_JOB = f"""
    WITH {_SNAPSHOT_CTES},
    report(table_name, check_name, column_names, failures) AS (VALUES
        ('stg_meteo_hourly', 'unique', ['meteo_hourly_key'], 0),
        ('stg_meteo_hourly', 'not_null', ['meteo_hourly_key', 'timestamp_utc', 'latitude', 'longitude'], 0),
        ('dim_location', 'unique', ['location_key'], 0),
        ('dim_location', 'not_null', ['location_key', 'latitude', 'longitude'], 0),
        ('dim_time', 'unique', ['time_key', 'timestamp_utc'], 0),
        ('dim_time', 'not_null', ['time_key', 'timestamp_utc', 'hour_of_day'], 0),
        ('dim_time', 'between', ['hour_of_day'], 0),
        ('dim_time', 'accepted_values', ['season'], 0),
        ('fct_meteo_hourly', 'unique', ['meteo_hourly_key'], 0),
        ('fct_meteo_hourly', 'not_null', ['meteo_hourly_key', 'time_key', 'location_key'], 0),
        ('fct_meteo_hourly', 'relationships', ['time_key'], (SELECT count(*) FROM linked WHERE missing_time)),
        ('fct_meteo_hourly', 'relationships', ['location_key'], (SELECT count(*) FROM linked WHERE missing_location)),
        ('fct_meteo_hourly', 'between', ['cloud_cover_pct'],
            (SELECT count(*) FROM merged WHERE cloud_cover_pct NOT BETWEEN 0 AND 100)))
    SELECT table_name, unnest(column_names) AS column_name, check_name, failures::BIGINT AS failures,
        failures = 0 AS passed
    FROM report"""

FACT_ORPHANS = f"""
    WITH {_SNAPSHOT_CTES}
    SELECT md5({TIME_TEXT} || '-' || {LOCATION_TEXT}) AS meteo_hourly_key, timestamp_utc,
        md5({LOCATION_TEXT}) AS location_key,
        missing_time, missing_location
    FROM linked WHERE missing_time OR missing_location"""

LOOKBACK_MISSED_CHANGES = f"""
    WITH {_SNAPSHOT_CTES},
    differing AS (
        SELECT *, 'withdrawn' AS side FROM (SELECT * FROM earlier EXCEPT SELECT * FROM later)
        UNION ALL SELECT *, 'missing' FROM (SELECT * FROM later EXCEPT SELECT * FROM earlier))
    SELECT {_GRAIN}, if(count(*) = 2, 'stale', min(side)) AS difference,
        (epoch_us(mark) - epoch_us(timestamp_utc)) / 3.6e9 AS hours_behind
    FROM differing, marks WHERE timestamp_utc <= cutoff GROUP BY ALL"""

LOOKBACK_COVERAGE = f"""
    WITH {_SNAPSHOT_CTES},
    judged AS (
        SELECT timestamp_utc, true AS is_changed FROM (SELECT * FROM later EXCEPT SELECT * FROM earlier)
        UNION ALL SELECT timestamp_utc, false FROM (SELECT * FROM later INTERSECT SELECT * FROM earlier)),
    trials AS (
        SELECT *, mark IS NULL OR timestamp_utc > mark - to_hours(lookback_hours) AS is_taken
        FROM judged, marks, (VALUES (24), (48), (72), (168)) lookbacks(lookback_hours))
    SELECT lookback_hours, count(*) FILTER (is_taken) AS n_rewritten,
        count(*) FILTER (is_changed AND is_taken) AS n_caught, count(*) FILTER (is_changed AND NOT is_taken) AS n_missed
    FROM trials GROUP BY lookback_hours"""


def _forecast_scores_sql(bronze: str, actuals: str, extra_columns: str = "") -> str:
    return f"""
    WITH hourly AS {silver(bronze)},
    gate AS (SELECT count(*) = 0 AS checks_passed FROM hourly WHERE cloud_cover_pct NOT BETWEEN 0 AND 100),
    radiation AS (
        SELECT site_id, timestamp_utc::DATE AS date_day, sum(shortwave_radiation_wm2) / 1000 AS radiation_kwh_m2
        FROM hourly JOIN {shared.round_coordinates_sql("sites")} USING (latitude, longitude)
        WHERE shortwave_radiation_wm2 IS NOT NULL GROUP BY ALL),
    site_days AS (SELECT * FROM radiation LEFT JOIN {actuals} USING (site_id, date_day))
    SELECT site_id, date_day, radiation_kwh_m2, actual_kwh, {extra_columns}
        if(checks_passed, f.forecast_kwh, NULL) AS forecast_kwh,
        if(checks_passed, actual_kwh - f.forecast_kwh, NULL) AS error_kwh, checks_passed
    FROM {shared.radiation_forecasts_sql("(SELECT * FROM site_days)")} f, gate"""


MEDALLION_JOB = _forecast_scores_sql(shared.BRONZE_AFTER_PAYLOADS, shared.ACTUALS)

_ACTUALS_AFTER_FETCH = f"""(
    SELECT site_id, timestamp_utc::DATE AS date_day, sum(value) / 4000 AS actual_kwh, count(call_id) AS n_fetched
    FROM (
        SELECT * FROM (
            SELECT * FROM {shared.latest_revisions_sql()}
            UNION ALL BY NAME SELECT *, fetched_at AS ingested_at FROM {FETCHED_POINTS})
        QUALIFY row_number() OVER (
            PARTITION BY site_id, device_id, timestamp_utc, metric
            ORDER BY ingested_at DESC, call_id DESC NULLS LAST, position DESC) = 1)
    WHERE metric = 'pv_power_w' AND value IS NOT NULL GROUP BY ALL)"""

FETCH_TO_FORECAST_JOB = _forecast_scores_sql(
    BRONZE_AFTER_FETCH, _ACTUALS_AFTER_FETCH, "coalesce(n_fetched, 0) AS n_fetched,"
)

SMOKE_TEST_JOB = f"""
    WITH bronze AS {bronze_after_upsert_sql(stored="(SELECT * FROM meteo_raw WHERE false)")},
    hourly AS {silver("bronze")},
    forecast_days AS (
        SELECT DISTINCT site_id, timestamp_utc::DATE
        FROM hourly JOIN {shared.round_coordinates_sql("sites")} USING (latitude, longitude)
        WHERE shortwave_radiation_wm2 IS NOT NULL)
    SELECT 'bronze' AS layer, 'meteo_raw' AS table_name, count(*) AS n_rows FROM meteo_raw
    UNION ALL SELECT 'bronze', 'smoke_test_meteo_raw', count(*) FROM bronze
    UNION ALL SELECT 'bronze', 'smoke_test_telemetry_raw', count(*) FROM {shared.latest_revisions_sql()}
    UNION ALL SELECT 'silver', 'smoke_test_stg_meteo_hourly', count(*) FROM hourly
    UNION ALL SELECT 'gold', 'smoke_test_fct_meteo_hourly', count(*) FROM hourly
    UNION ALL SELECT 'gold', 'smoke_test_dim_time', count(DISTINCT timestamp_utc) FROM hourly
    UNION ALL SELECT 'gold', 'smoke_test_dim_location', count(DISTINCT (latitude, longitude)) FROM hourly
    UNION ALL SELECT 'gold', 'smoke_test_production_forecast',
        if(EXISTS (SELECT 1 FROM hourly WHERE cloud_cover_pct NOT BETWEEN 0 AND 100), NULL,
            (SELECT count(*) FROM forecast_days))"""

DATABASE_TRANSFER_JOB = f"SELECT * FROM {silver(extra='count(*) AS n_readings, max(ingested_at) AS last_ingested_at')}"
