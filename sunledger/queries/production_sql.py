"""DuckDB reference SQL for the queries in ``queries.production``."""

from sunledger.queries import shared_sql as shared
from sunledger.queries.shared_sql import (
    ACTUALS,
    POWER,
    SAMPLES,
    SITE_DAYS,
    SITE_WEATHER,
    TODAY,
)

DAILY_PRODUCTION = f"""
    SELECT site_id, date_day, sum(value) / 4000 AS actual_kwh, count(*) AS n_samples,
        count(DISTINCT device_id) AS n_devices
    FROM {POWER} GROUP BY ALL"""

DAILY_PRODUCTION_INCREMENTAL = f"""
    SELECT site_id, date_day, a.actual_kwh AS previous_kwh, b.actual_kwh,
        CASE WHEN a.actual_kwh IS NULL THEN 'added' WHEN b.actual_kwh IS NULL THEN 'removed'
            WHEN abs(a.actual_kwh - b.actual_kwh) > 1e-6 THEN 'restated' ELSE 'unchanged' END AS status
    FROM {shared.actuals(f"ingested_at::DATE < {TODAY}")} a FULL JOIN {ACTUALS} b USING (site_id, date_day)"""

DAILY_PRODUCTION_LOCAL = f"""
    WITH zones AS (
        SELECT site_id, timezone FROM sites
        WHERE timezone IN (SELECT name FROM pg_timezone_names() WHERE name LIKE '%/%' AND name NOT LIKE 'SystemV/%'))
    SELECT site_id, timezone(coalesce(timezone, 'UTC'), timestamp_utc)::DATE AS local_day,
        coalesce(timezone, 'UTC') AS zone_name, sum(value) / 4000 AS actual_kwh, count(*) AS n_samples
    FROM {POWER} LEFT JOIN zones USING (site_id) GROUP BY ALL"""

PRODUCTION_ROLLUP = f"""
    SELECT ['site_month', 'site', 'month', 'fleet'][grouping(site_id, month_start) + 1] AS grain, site_id, month_start,
        sum(actual_kwh) AS total_kwh, count(*) AS n_site_days, avg(actual_kwh) AS mean_daily_kwh,
        max(actual_kwh) AS best_daily_kwh
    FROM (SELECT *, date_trunc('month', date_day)::DATE AS month_start FROM {ACTUALS})
    GROUP BY CUBE (site_id, month_start) HAVING count(*) > 0"""

LATEST_DEVICE_VALUES = f"""
    SELECT site_id, device_id, metric, timestamp_utc, value FROM {SAMPLES}
    QUALIFY timestamp_utc = max(timestamp_utc) OVER (PARTITION BY site_id, device_id, metric)"""

DAILY_ENERGY_BALANCE = f"""
    SELECT site_id, date_day, sum(value) FILTER (metric = 'pv_power_w') / 4000 AS production_kwh,
        sum(value) FILTER (metric = 'load_power_w') / 4000 AS load_kwh, production_kwh - load_kwh AS net_kwh,
        min(value) FILTER (metric = 'battery_soc_pct') AS min_soc_pct,
        avg((value >= 99)::INT) FILTER (metric = 'battery_soc_pct') AS full_share
    FROM {SAMPLES} WHERE metric IN ('pv_power_w', 'load_power_w', 'battery_soc_pct') GROUP BY site_id, date_day"""

LOW_BATTERY_EPISODES = f"""
    WITH charge AS (
        SELECT *, min(timestamp_utc) FILTER (value >= 30)
            OVER (PARTITION BY site_id, device_id ORDER BY timestamp_utc DESC) AS recovered_at
        FROM {SAMPLES} WHERE metric = 'battery_soc_pct'),
    dips AS (
        SELECT *, min(timestamp_utc) FILTER (value < 20) OVER (PARTITION BY site_id, device_id, recovered_at)
            AS started_at
        FROM charge WHERE value < 30)
    SELECT site_id, device_id, started_at, recovered_at, count(*) AS n_samples, min(value) AS min_soc_pct
    FROM dips WHERE timestamp_utc >= started_at GROUP BY ALL"""

WEATHER_IMPACT = f"""
    WITH levels AS (UNPIVOT {SITE_WEATHER} ON COLUMNS(* EXCLUDE (site_id, date_day)) INTO NAME feature VALUE level)
    SELECT site_id, feature,
        if(least(max(level) - min(level), max(actual_kwh) - min(actual_kwh)) > 1e-9, corr(actual_kwh, level), NULL)
            AS r,
        CASE WHEN max(level) - min(level) <= 1e-9 THEN NULL WHEN max(actual_kwh) - min(actual_kwh) <= 1e-9 THEN 0
            ELSE regr_slope(actual_kwh, level) END AS slope,
        count(*) AS n_days
    FROM levels JOIN {ACTUALS} USING (site_id, date_day) GROUP BY site_id, feature"""

TELEMETRY_WEATHER_ASOF = f"""
    SELECT p.site_id, device_id, p.timestamp_utc, p.value AS power_w,
        max(w.timestamp_utc) FILTER (variable_name = 'shortwave_radiation') AS radiation_at,
        arg_max(w.value, w.timestamp_utc) FILTER (variable_name = 'shortwave_radiation') AS shortwave_radiation_wm2,
        arg_max(w.value, w.timestamp_utc) FILTER (variable_name = 'cloud_cover') AS cloud_cover_pct
    FROM {POWER} p LEFT JOIN (
        SELECT *, timestamp_utc + INTERVAL 3 HOURS AS expires_at,
            unnest([timestamp_utc::DATE, timestamp_utc::DATE + 1]) AS date_day
        FROM meteo_raw JOIN sites USING (latitude, longitude) WHERE value IS NOT NULL) w
        ON w.site_id = p.site_id AND w.date_day = p.date_day AND p.timestamp_utc BETWEEN w.timestamp_utc AND expires_at
    GROUP BY ALL"""

PRODUCTION_BY_CLOUD_COVER = f"""
    WITH bands AS (
        SELECT h.site_id, least(floor(value / 20) * 20, 80)::INT AS cloud_band, count(*) AS n_hours,
            avg(kwh) AS mean_kwh
        FROM {shared.HOURLY_ACTUALS} h JOIN sites USING (site_id) JOIN meteo_raw USING (latitude, longitude)
        WHERE timestamp_utc = hour_start AND variable_name = 'cloud_cover' AND value BETWEEN 0 AND 100
            AND hour(hour_start) BETWEEN 6 AND 20
        GROUP BY ALL)
    SELECT b.*, b.mean_kwh / c.mean_kwh AS share_of_clear
    FROM bands b LEFT JOIN bands c ON c.site_id = b.site_id AND c.cloud_band = 0 AND c.mean_kwh > 0"""

PERFORMANCE_RATIO = f"""
    SELECT site_id, device_id, date_trunc('month', date_day)::DATE AS month_start, count(*) AS n_days,
        sum(watts) / 4000 AS energy_kwh, sum(shortwave_kwh_m2) AS radiation_kwh_m2,
        energy_kwh / (rated_w / 1000) AS yield_kwh_per_kw,
        if(radiation_kwh_m2 > 0, yield_kwh_per_kw / radiation_kwh_m2, NULL) AS performance_ratio
    FROM {shared.RATED_DEVICE_DAYS} JOIN {SITE_WEATHER} USING (site_id, date_day) WHERE shortwave_kwh_m2 IS NOT NULL
    GROUP BY site_id, device_id, month_start, rated_w"""

PRODUCTION_ANOMALIES = f"""
    WITH ratios AS (
        SELECT site_id, date_day, actual_kwh / radiation_kwh_m2 AS ratio FROM {SITE_DAYS}
        WHERE actual_kwh IS NOT NULL AND radiation_kwh_m2 >= 0.2),
    usual AS (
        SELECT site_id, median(ratio) AS median_ratio, 1.4826 * mad(ratio) AS spread FROM ratios
        GROUP BY site_id HAVING count(*) >= 10 AND spread > 1e-9)
    SELECT site_id, date_day, ratio, median_ratio, (ratio - median_ratio) / spread AS score
    FROM ratios JOIN usual USING (site_id) WHERE abs(score) > 3.5"""

NEIGHBOUR_YIELD_COMPARISON = f"""
    WITH yields AS (SELECT * FROM {shared.YIELDS} JOIN sites USING (site_id) WHERE latitude + longitude IS NOT NULL)
    SELECT a.site_id, a.date_day, a.yield_kwh_per_kw, count(b.site_id) AS n_peers,
        median(b.yield_kwh_per_kw) AS peer_median,
        if(n_peers >= 3, a.yield_kwh_per_kw < peer_median / 2, NULL) AS is_low
    FROM yields a
        LEFT JOIN yields b ON a.date_day = b.date_day AND a.site_id <> b.site_id AND {shared.distance_km_sql("a", "b")} <= 25
    GROUP BY a.site_id, a.date_day, a.yield_kwh_per_kw"""
