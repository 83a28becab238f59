"""Building blocks of the DuckDB statements. They expect the inputs as views and the time zone UTC.

The statements are written for plainness, with self-joins and recursion where the library takes care
to scale, so that agreement between the two says something.
"""

WEATHER_KEY = "timestamp_utc, latitude, longitude, variable_name"
METRIC_COLUMNS = "sunshine_duration_s, shortwave_radiation_wm2, direct_radiation_wm2, cloud_cover_pct"
TODAY = "(SELECT max(ingested_at)::DATE FROM plant_telemetry)"

FEATURE_COLUMNS = """
    sum(value) FILTER (variable_name = 'sunshine_duration') / 3600 AS sunshine_hours,
    sum(value) FILTER (variable_name = 'shortwave_radiation') / 1000 AS shortwave_kwh_m2,
    sum(value) FILTER (variable_name = 'direct_radiation') / 1000 AS direct_kwh_m2,
    avg(value) FILTER (variable_name = 'cloud_cover') AS mean_cloud_cover_pct"""

SEASON = """CASE
    WHEN month(timestamp_utc) IN (12, 1, 2) THEN 'winter' WHEN month(timestamp_utc) <= 5 THEN 'spring'
    WHEN month(timestamp_utc) <= 8 THEN 'summer' ELSE 'autumn' END"""

TIME_TEXT = "strftime(timestamp_utc, '%Y-%m-%d %H:%M:%S.%f')"
LOCATION_TEXT = "printf('%.6f-%.6f', latitude + 0.0, longitude + 0.0)"


def band(error: str) -> str:
    """The dashboard colour of an error."""
    return f"""CASE
        WHEN abs({error}) < 1 THEN 'green' WHEN abs({error}) < 2 THEN 'orange' WHEN abs({error}) >= 2 THEN 'red' END"""


def distance_km_sql(a: str, b: str) -> str:
    """The great-circle distance in km between the coordinates of two aliases."""
    return f"""(2 * 6371 * asin(sqrt(least(1, pow(sin(radians({b}.latitude - {a}.latitude) / 2), 2)
        + cos(radians({a}.latitude)) * cos(radians({b}.latitude))
        * pow(sin(radians({b}.longitude - {a}.longitude) / 2), 2)))))"""


def latest_revisions_sql(condition: str = "true") -> str:
    """The last telemetry row per key, among those that meet a condition."""
    return f"""(
        SELECT site_id, device_id, timestamp_utc, metric, value, ingested_at, ingest_seq FROM plant_telemetry
        WHERE device_id IS NOT NULL AND timestamp_utc IS NOT NULL AND metric IS NOT NULL AND {condition}
        QUALIFY row_number() OVER (
            PARTITION BY site_id, device_id, timestamp_utc, metric ORDER BY ingested_at DESC, ingest_seq DESC) = 1)"""


def actuals(condition: str = "true") -> str:
    """Daily production from the telemetry rows that meet a condition."""
    return f"""(
        SELECT site_id, timestamp_utc::DATE AS date_day, sum(value) / 4000 AS actual_kwh
        FROM {latest_revisions_sql(condition)} WHERE metric = 'pv_power_w' AND value IS NOT NULL GROUP BY ALL)"""


SAMPLES = f"(SELECT *, timestamp_utc::DATE AS date_day FROM {latest_revisions_sql()} WHERE value IS NOT NULL)"
POWER = f"(SELECT * FROM {SAMPLES} WHERE metric = 'pv_power_w')"
ACTUALS = actuals()

HOURLY_ACTUALS = f"""(
    SELECT site_id, date_trunc('hour', timestamp_utc) AS hour_start, sum(value) / 4000 AS kwh, count(*) AS n_samples
    FROM {POWER} GROUP BY ALL)"""

RATED_DEVICE_DAYS = f"""(
    SELECT p.site_id, device_id, date_day, rated_w, sum(value) AS watts
    FROM {POWER} p JOIN devices USING (device_id) WHERE rated_w > 0 GROUP BY ALL)"""

YIELDS = f"""(
    SELECT site_id, date_day, sum(watts) / 4 / sum(rated_w) AS yield_kwh_per_kw
    FROM {RATED_DEVICE_DAYS} GROUP BY ALL)"""

SITE_WEATHER = f"""(
    SELECT site_id, timestamp_utc::DATE AS date_day, {FEATURE_COLUMNS}
    FROM meteo_raw JOIN sites USING (latitude, longitude) GROUP BY ALL)"""

SITE_DAYS = f"""(
    SELECT site_id, date_day, shortwave_kwh_m2 AS radiation_kwh_m2, actual_kwh
    FROM {SITE_WEATHER} LEFT JOIN {ACTUALS} USING (site_id, date_day) WHERE shortwave_kwh_m2 IS NOT NULL)"""

FORECASTS = """(
    SELECT site_id, date_day, issued_kwh AS forecast_kwh FROM issued_forecasts
    WHERE issued_kwh IS NOT NULL AND issued_at < date_day::TIMESTAMPTZ
    QUALIFY row_number() OVER (PARTITION BY site_id, date_day ORDER BY issued_at DESC, forecast_id DESC) = 1)"""

ERRORS = f"(SELECT *, actual_kwh - forecast_kwh AS error_kwh FROM {ACTUALS} JOIN {FORECASTS} USING (site_id, date_day))"


def radiation_forecasts_sql(
    site_days: str = SITE_DAYS, history_days: int = 14, version: str = "site_id"
) -> str:
    """Site-days with the line fitted to their preceding days, and its forecast."""
    return f"""(
        WITH days AS {site_days},
        fits AS (
            SELECT d.*, count(h.site_id)::INT AS n_pairs, avg(h.actual_kwh) AS mean_kwh,
                count(h.site_id) >= 3 AND max(h.radiation_kwh_m2) - min(h.radiation_kwh_m2) > 1e-9 AS has_line,
                regr_slope(h.actual_kwh, h.radiation_kwh_m2) AS slope,
                regr_intercept(h.actual_kwh, h.radiation_kwh_m2) AS intercept
            FROM days d LEFT JOIN days h ON h.site_id = d.site_id AND h.actual_kwh IS NOT NULL
                AND h.{version} = d.{version} AND d.date_day - h.date_day BETWEEN 1 AND {history_days}
            GROUP BY ALL)
        SELECT *, CASE WHEN has_line THEN 'regression' WHEN n_pairs > 0 THEN 'mean' ELSE 'none' END AS method,
            if(n_pairs > 0, greatest(0, if(has_line, intercept + slope * radiation_kwh_m2, mean_kwh)), NULL)
                AS forecast_kwh
        FROM fits)"""


# Common table expressions that end in ``usable`` (calls) and ``fetched`` (their readings).
DECODED_PAYLOAD_CTES = r"""
    calls AS (
        SELECT DISTINCT *, if(http_status = 200 AND json_valid(payload), payload, 'null')::JSON AS body
        FROM meteo_payloads),
    shaped AS (
        SELECT * FROM calls WHERE json_type(body) = 'OBJECT'
            AND coalesce(json_type(body, '$.hourly'), 'OBJECT') = 'OBJECT'
            AND coalesce(json_type(body, '$.hourly_units'), 'OBJECT') = 'OBJECT'),
    members AS (
        SELECT fetch_id, unnest(json_keys(body, '$.hourly')) AS name, unnest(json_extract(body, '$.hourly.*')) AS items
        FROM shaped),
    units AS (
        SELECT fetch_id, unnest(json_keys(body, '$.hourly_units')) AS name,
            unnest(json_extract_string(body, '$.hourly_units.*')) AS unit
        FROM shaped),
    entries AS (
        SELECT fetch_id, name, unnest(range(json_array_length(items)::INT))::INT AS position,
            unnest(json_extract_string(items, '$[*]')) AS text
        FROM members WHERE json_type(items) = 'ARRAY'),
    times AS (
        SELECT fetch_id, position, part.zone = '' AS is_naive,
            TRY_CAST(part.day || ' ' || coalesce(nullif(part.clock, ''), '00:00')
                || coalesce(nullif(part.seconds, ''), ':00') || part.zone AS TIMESTAMPTZ) AS timestamp_utc
        FROM (
            SELECT *, regexp_extract(
                text, '^(\d{4}-\d\d-\d\d)(?:[T ]((?:[01]\d|2[0-3]):\d\d)(:\d\d(?:\.\d+)?)?(Z|[+-]\d\d:\d\d)?)?$',
                ['day', 'clock', 'seconds', 'zone']) AS part
            FROM entries WHERE name = 'time')),
    pairs AS (
        SELECT *, TRY_CAST(text AS DOUBLE) AS value FROM entries JOIN times USING (fetch_id, position)
        WHERE name <> 'time'),
    usable AS (
        SELECT fetch_id, fetched_at, latitude, longitude,
            coalesce(TRY_CAST(body ->> '$.utc_offset_seconds' AS INT), 0) AS utc_offset_seconds
        FROM shaped
        WHERE fetch_id NOT IN (SELECT fetch_id FROM members WHERE json_type(items) IS DISTINCT FROM 'ARRAY')
            AND fetch_id NOT IN (
                SELECT fetch_id FROM pairs
                WHERE timestamp_utc IS NULL OR (text IS NOT NULL AND isfinite(value) IS NOT TRUE))),
    fetched AS (
        SELECT fetch_id, name AS variable_name, position, timestamp_utc, latitude, longitude, value,
            coalesce(unit, 'unknown') AS unit, fetched_at, if(is_naive, utc_offset_seconds, 0) AS shift_seconds
        FROM pairs JOIN usable USING (fetch_id) LEFT JOIN units USING (fetch_id, name))"""

FETCHED_READINGS = f"(WITH {DECODED_PAYLOAD_CTES} SELECT * FROM fetched)"


def newest(readings: str = FETCHED_READINGS) -> str:
    """The last fetched of some readings per time, location and variable."""
    return f"""(
        SELECT * FROM {readings}
        QUALIFY row_number() OVER (
            PARTITION BY {WEATHER_KEY} ORDER BY fetched_at DESC, fetch_id DESC, position DESC) = 1)"""


ACCEPTED_READINGS = """(
    SELECT DISTINCT * FROM meteo_readings WHERE batch_id NOT IN (
        SELECT batch_id FROM meteo_readings
        WHERE timestamp_utc IS NULL OR latitude IS NULL OR longitude IS NULL OR variable_name IS NULL
            OR unit IS NULL))"""


def bronze_after_upsert_sql(
    writes: str = ACCEPTED_READINGS, stored: str = "meteo_raw"
) -> str:
    """Bronze weather without ids, after writes that have ``ingested_at`` and ``ingest_seq``."""
    return f"""(
        SELECT {WEATHER_KEY}, value, unit, ingested_at
        FROM (SELECT * FROM {stored} UNION ALL BY NAME SELECT * FROM {writes})
        QUALIFY row_number() OVER (
            PARTITION BY {WEATHER_KEY} ORDER BY ingested_at DESC, ingest_seq DESC NULLS LAST) = 1)"""


BRONZE_AFTER_PAYLOADS = bronze_after_upsert_sql(
    f"(SELECT *, fetched_at AS ingested_at, 0 AS ingest_seq FROM {newest()})"
)


def round_coordinates_sql(rows: str) -> str:
    """Rows with their coordinates at six decimals."""
    return f"(SELECT * REPLACE (round(latitude, 6) AS latitude, round(longitude, 6) AS longitude) FROM {rows})"


def silver(bronze: str = "meteo_raw", extra: str = "") -> str:
    """Hourly wide rows of a bronze table, without their key."""
    return f"""(
        SELECT timestamp_utc, latitude, longitude,
            max(value) FILTER (variable_name = 'sunshine_duration') AS sunshine_duration_s,
            max(value) FILTER (variable_name = 'shortwave_radiation') AS shortwave_radiation_wm2,
            max(value) FILTER (variable_name = 'direct_radiation') AS direct_radiation_wm2,
            max(value) FILTER (variable_name = 'cloud_cover') AS cloud_cover_pct, {extra}
        FROM {round_coordinates_sql(bronze)} WHERE value IS NOT NULL GROUP BY ALL)"""


def hourly_fact_sql(hourly: str) -> str:
    """The fact rows of hourly wide rows."""
    return f"""
        SELECT md5({TIME_TEXT} || '-' || {LOCATION_TEXT}) AS meteo_hourly_key, md5({TIME_TEXT}) AS time_key,
            md5({LOCATION_TEXT}) AS location_key, timestamp_utc, {METRIC_COLUMNS}
        FROM {hourly}"""
