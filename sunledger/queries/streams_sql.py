"""DuckDB reference SQL for the final output tables of ``queries.streams``."""

from sunledger.queries import shared_sql as shared
from sunledger.queries.shared_sql import WEATHER_KEY, newest

STREAM_BRONZE_UPSERT = f"SELECT {WEATHER_KEY}, value, unit, fetched_at AS ingested_at, fetch_id FROM {newest()}"

# Rebuild a bronze snapshot as of the end of each hour. The fact table never deletes rows and always merges the
# latest ones, so its high-water mark before a given hour is the max timestamp across all earlier silver snapshots.
STREAM_GOLD_REFRESH = f"""
    WITH writes AS (
        SELECT *, '-infinity'::TIMESTAMPTZ AS written FROM meteo_raw
        UNION ALL BY NAME SELECT *, date_trunc('hour', ingested_at) AS written FROM {shared.ACCEPTED_READINGS}),
    states AS (
        SELECT * FROM writes JOIN (SELECT DISTINCT written AS as_of FROM writes) ON written <= as_of
        QUALIFY row_number() OVER (
            PARTITION BY as_of, {WEATHER_KEY} ORDER BY ingested_at DESC, ingest_seq DESC NULLS LAST) = 1),
    hourly AS {shared.silver("states", extra="as_of")},
    cutoffs AS (
        SELECT as_of, max(max(timestamp_utc)) OVER (ORDER BY as_of ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
            - INTERVAL 24 HOURS AS cutoff
        FROM hourly GROUP BY as_of),
    merged AS (
        SELECT * FROM hourly JOIN cutoffs USING (as_of) WHERE cutoff IS NULL OR timestamp_utc > cutoff
        QUALIFY as_of = max(as_of) OVER (PARTITION BY timestamp_utc, latitude, longitude))
    {shared.hourly_fact_sql("merged")}"""

STREAM_FETCH_HEALTH = """
    SELECT date_trunc('hour', fetched_at) AS hour_start, count(*) AS n_calls,
        count(*) FILTER (http_status = 200) AS n_ok,
        count(*) FILTER (http_status = 429) AS n_rate_limited, count(*) FILTER (http_status IS NULL) AS n_no_answer,
        n_calls - n_ok - n_rate_limited - n_no_answer AS n_other_errors, count(*) FILTER (attempt > 1) AS n_retries,
        count(*) FILTER (landed_at > fetched_at + INTERVAL 1 HOUR) AS n_late
    FROM (SELECT DISTINCT * FROM meteo_payloads) GROUP BY hour_start"""

STREAM_TELEMETRY_SILVER = f"""
    SELECT site_id, time_bucket(INTERVAL 15 MINUTES, timestamp_utc) AS slot_start,
        sum(value) FILTER (metric = 'pv_power_w') AS pv_power_w,
        sum(value) FILTER (metric = 'load_power_w') AS load_power_w,
        avg(value) FILTER (metric = 'battery_soc_pct') AS battery_soc_pct, count(DISTINCT device_id) AS n_devices
    FROM {shared.SAMPLES} WHERE metric IN ('pv_power_w', 'load_power_w', 'battery_soc_pct') GROUP BY ALL"""

STREAM_DAILY_PRODUCTION = f"""
    SELECT site_id, date_day, sum(value) / 4000 AS actual_kwh, count(*) AS n_samples,
        max(timestamp_utc) AS last_sample_at
    FROM {shared.POWER} GROUP BY ALL"""

STREAM_PRODUCTION_WEATHER = f"""
    SELECT site_id, hour_start, kwh AS production_kwh, n_samples,
        max(value) FILTER (variable_name = 'shortwave_radiation') AS shortwave_radiation_wm2,
        max(value) FILTER (variable_name = 'cloud_cover') AS cloud_cover_pct
    FROM {shared.HOURLY_ACTUALS} JOIN sites USING (site_id) JOIN {newest()} USING (latitude, longitude)
    WHERE timestamp_utc = hour_start GROUP BY ALL HAVING shortwave_radiation_wm2 IS NOT NULL"""

STREAM_FORECAST_ALERTS = f"""
    SELECT *, actual_kwh - forecast_kwh AS error_kwh, {shared.band("error_kwh")} AS band
    FROM {shared.actuals("ingested_at < date_trunc('day', timestamp_utc) + INTERVAL 30 HOURS")}
        JOIN {shared.FORECASTS} USING (site_id, date_day)
    WHERE abs(error_kwh) >= 1
        AND date_day::TIMESTAMPTZ + INTERVAL 30 HOURS <= (SELECT max(ingested_at) FROM plant_telemetry)"""

STREAM_REPORTING_SESSIONS = """
    WITH times AS (
        SELECT *, lag(timestamp_utc) OVER (PARTITION BY site_id ORDER BY timestamp_utc) AS previous,
            timestamp_utc > previous + INTERVAL 40 MINUTES AS opens
        FROM (SELECT DISTINCT site_id, timestamp_utc FROM plant_telemetry WHERE timestamp_utc IS NOT NULL)),
    numbered AS (
        SELECT *, count(*) FILTER (opens) OVER (PARTITION BY site_id ORDER BY timestamp_utc) AS session
        FROM times)
    SELECT site_id, min(timestamp_utc) AS session_start, max(timestamp_utc) AS session_end, count(*) AS n_timestamps
    FROM numbered GROUP BY site_id, session"""

STREAM_FEED_HEALTH = """
    SELECT date_trunc('hour', ingested_at) AS hour_start, count(*) AS n_rows,
        count(*) FILTER (device_id IS NULL OR timestamp_utc IS NULL OR metric IS NULL) AS n_unkeyed,
        count(*) - count(value) AS n_null_values,
        count(*) FILTER (ingested_at > timestamp_utc + INTERVAL 1 HOUR) AS n_delayed,
        max(epoch_us(ingested_at) - epoch_us(timestamp_utc)) / 1e6 AS max_delay_s
    FROM plant_telemetry GROUP BY hour_start"""
