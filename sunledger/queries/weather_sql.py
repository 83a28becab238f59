"""DuckDB SQL equivalents of the queries in ``queries.weather``."""

from sunledger.queries.shared_sql import (
    FEATURE_COLUMNS,
    FETCHED_READINGS,
    LOCATION_TEXT,
    SEASON,
    WEATHER_KEY,
    distance_km_sql,
    newest,
    round_coordinates_sql,
)

_LOCATIONS = (
    "(SELECT DISTINCT latitude, longitude FROM meteo_raw WHERE value IS NOT NULL)"
)

_CONSECUTIVE_READINGS = """(
    SELECT *, lead(timestamp_utc) OVER series AS next_at, lead(value) OVER series AS next_value,
        (epoch_us(next_at) - epoch_us(timestamp_utc)) / 3.6e9 AS hours
    FROM meteo_raw SEMI JOIN meteo_variables USING (variable_name) WHERE value IS NOT NULL
    WINDOW series AS (PARTITION BY latitude, longitude, variable_name ORDER BY timestamp_utc))"""

_LATEST_READINGS_PER_FETCH = f"""(
    SELECT * FROM {FETCHED_READINGS} QUALIFY position = max(position) OVER (PARTITION BY {WEATHER_KEY}, fetch_id))"""

DAILY_WEATHER_FEATURES = f"""
    SELECT md5({LOCATION_TEXT}) AS location_key, timestamp_utc::DATE AS date_day, {FEATURE_COLUMNS},
        count(DISTINCT timestamp_utc) AS n_hours
    FROM {round_coordinates_sql("meteo_raw")} WHERE value IS NOT NULL GROUP BY ALL"""

DAYTIME_WEATHER_SUMMARY = f"""
    SELECT latitude, longitude, timestamp_utc::DATE AS date_day, {FEATURE_COLUMNS},
        count(DISTINCT timestamp_utc) AS n_hours
    FROM (SELECT {WEATHER_KEY}, max(value) AS value FROM {round_coordinates_sql("meteo_raw")} GROUP BY ALL)
    WHERE value IS NOT NULL AND hour(timestamp_utc) BETWEEN 6 AND 20 GROUP BY ALL"""

SEASONAL_WEATHER_PROFILE = f"""
    WITH readings AS (
        SELECT latitude, longitude, {SEASON} AS of_season, hour(timestamp_utc)::INT AS of_hour,
            if(variable_name = 'shortwave_radiation', value, NULL) AS radiation,
            if(variable_name = 'cloud_cover', value, NULL) AS cover
        FROM meteo_raw WHERE coalesce(radiation, cover) IS NOT NULL)
    SELECT latitude, longitude, coalesce(of_season, 'all') AS season, coalesce(of_hour, -1) AS hour_of_day,
        avg(radiation) AS mean_shortwave_wm2, max(radiation) AS max_shortwave_wm2, avg(cover) AS mean_cloud_cover_pct,
        count(radiation) AS n_shortwave
    FROM readings GROUP BY latitude, longitude, ROLLUP (of_season, of_hour)"""

WEATHER_GAPS = f"""
    SELECT s.latitude, s.longitude, s.variable_name, s.timestamp_utc AS last_before, next_at AS first_after,
        ceil(hours)::BIGINT - 1 AS missing_hours, count(n.id) AS n_null_rows
    FROM {_CONSECUTIVE_READINGS} s LEFT JOIN meteo_raw n
        ON (n.latitude, n.longitude, n.variable_name) = (s.latitude, s.longitude, s.variable_name)
        AND n.value IS NULL AND n.timestamp_utc > s.timestamp_utc AND n.timestamp_utc < next_at
    WHERE hours > 1 GROUP BY ALL"""

WEATHER_BACKFILL_PLAN = f"""
    WITH askers AS (SELECT * FROM sites QUALIFY site_id = min(site_id) OVER (PARTITION BY latitude, longitude)),
    holes AS (
        SELECT *, if(timezone <> 'UTC', 14, 0) AS margin, (SELECT epoch_us(max(ingested_at)) FROM meteo_raw) AS now
        FROM ({WEATHER_GAPS}) LEFT JOIN askers USING (latitude, longitude))
    SELECT site_id, latitude, longitude, coalesce(timezone, 'UTC') AS timezone,
        greatest(0, max(ceil((now - epoch_us(last_before)) / 3.6e9) + margin))::INT AS past_hours,
        greatest(0, max(ceil((epoch_us(first_after) - now) / 3.6e9) + margin))::INT AS forecast_hours,
        sum(missing_hours)::BIGINT AS missing_values
    FROM holes GROUP BY ALL"""

WEATHER_GAP_FILL = f"""
    SELECT timestamp_utc + to_hours(step) AS timestamp_utc, latitude, longitude, variable_name,
        if(step = 0, value, value + (next_value - value) * step / hours) AS value, step > 0 AS is_filled
    FROM {_CONSECUTIVE_READINGS}, range(6) steps(step) WHERE step = 0 OR (step < hours AND hours <= 6)"""

WEATHER_REVISION_HISTORY = f"""
    WITH marked AS (
        SELECT *, row_number() OVER series = 1 OR value IS DISTINCT FROM lag(value) OVER series AS changes
        FROM {_LATEST_READINGS_PER_FETCH} WINDOW series AS (PARTITION BY {WEATHER_KEY} ORDER BY fetched_at, fetch_id)),
    numbered AS (
        SELECT *, (count(*) FILTER (changes) OVER (PARTITION BY {WEATHER_KEY} ORDER BY fetched_at, fetch_id))::INT
            AS version
        FROM marked)
    SELECT {WEATHER_KEY}, version, value, min(fetched_at) AS valid_from,
        lead(min(fetched_at)) OVER (PARTITION BY {WEATHER_KEY} ORDER BY version) AS valid_to, count(*) AS n_fetches
    FROM numbered GROUP BY {WEATHER_KEY}, version, value"""

DAY_AHEAD_WEATHER = f"""
    SELECT latitude, longitude, timestamp_utc::DATE AS date_day, {FEATURE_COLUMNS},
        count(DISTINCT timestamp_utc) AS n_hours, max(fetched_at) AS known_at
    FROM {newest(f"(SELECT * FROM {FETCHED_READINGS} WHERE fetched_at::DATE < timestamp_utc::DATE)")}
    WHERE value IS NOT NULL GROUP BY ALL"""

WEATHER_SKILL_BY_LEAD = f"""
    WITH readings AS (SELECT * FROM {_LATEST_READINGS_PER_FETCH} SEMI JOIN meteo_variables USING (variable_name)),
    errors AS (
        SELECT variable_name, ceil((epoch_us(timestamp_utc) - epoch_us(r.fetched_at)) / 3.6e9)::INT AS lead_hours,
            r.value - f.value AS miss
        FROM readings r JOIN {newest("readings")} f USING ({WEATHER_KEY})
        WHERE f.fetched_at >= timestamp_utc AND r.fetched_at < timestamp_utc AND miss IS NOT NULL)
    SELECT variable_name, lead_hours, count(*) AS n_forecasts, avg(abs(miss)) AS mae, sqrt(avg(miss * miss)) AS rmse,
        avg(miss) AS bias
    FROM errors GROUP BY ALL"""

LOW_SUN_SPELLS = """
    WITH measured AS (
        SELECT latitude, longitude, timestamp_utc::DATE AS date_day, sum(value) AS total FROM meteo_raw
        WHERE variable_name = 'shortwave_radiation' GROUP BY ALL HAVING count(value) >= 20),
    dull AS (SELECT * FROM measured QUALIFY total < 0.75 * median(total) OVER (PARTITION BY latitude, longitude)),
    spells AS (
        SELECT *, date_day - (row_number() OVER (PARTITION BY latitude, longitude ORDER BY date_day))::INT AS spell
        FROM dull)
    SELECT latitude, longitude, min(date_day) AS first_day, max(date_day) AS last_day, count(*)::INT AS n_days,
        sum(total) / 1000 AS radiation_kwh_m2
    FROM spells GROUP BY latitude, longitude, spell HAVING count(*) >= 2"""

NEAREST_WEATHER_LOCATIONS = f"""
    WITH pairs AS (
        SELECT site_id, w.latitude, w.longitude, {distance_km_sql("s", "w")} AS distance_km FROM sites s, {_LOCATIONS} w
        WHERE s.latitude + s.longitude IS NOT NULL AND distance_km <= 50)
    SELECT site_id,
        (row_number() OVER (PARTITION BY site_id ORDER BY round(distance_km, 9), latitude, longitude))::INT AS nearness,
        latitude, longitude, distance_km
    FROM pairs QUALIFY nearness <= 3"""

WEATHER_REGIONS = f"""
    WITH RECURSIVE links AS (
        SELECT [a.latitude, a.longitude] AS here, [b.latitude, b.longitude] AS there
        FROM {_LOCATIONS} a, {_LOCATIONS} b WHERE {distance_km_sql("a", "b")} <= 10),
    reach AS (
        SELECT * FROM links
        UNION SELECT reach.here, links.there FROM reach JOIN links ON links.here = reach.there)
    SELECT here[1] AS latitude, here[2] AS longitude, min(there)[1] AS region_latitude,
        min(there)[2] AS region_longitude,
        count(*) AS n_locations
    FROM reach GROUP BY here"""
