"""DuckDB reference SQL for ``queries.ingestion``."""

from sunledger.queries.shared_sql import (
    ACCEPTED_READINGS,
    DECODED_PAYLOAD_CTES,
    FETCHED_READINGS,
    WEATHER_KEY,
    newest,
    latest_revisions_sql,
    bronze_after_upsert_sql,
)

WEATHER_FETCH_JOB = """
    WITH last_hour AS (
        SELECT * FROM (SELECT DISTINCT * FROM meteo_payloads)
        QUALIFY fetched_at >= date_trunc('hour', max(fetched_at) OVER (PARTITION BY latitude, longitude))),
    turns AS (
        SELECT *, row_number() OVER (PARTITION BY latitude, longitude ORDER BY fetched_at, fetch_id) AS turn
        FROM last_hour),
    successes AS (
        SELECT * FROM turns WHERE turn <= 3 AND http_status = 200
        QUALIFY turn = min(turn) OVER (PARTITION BY latitude, longitude))
    SELECT site_id, coalesce(timezone, 'UTC') AS timezone,
        coalesce(past_hours, 24) AS past_hours, coalesce(forecast_hours, 24) AS forecast_hours,
        CASE WHEN latitude + longitude IS NULL THEN 'config_error' WHEN turn IS NULL THEN 'fetch_failed'
            ELSE 'fetched' END AS outcome,
        if(outcome = 'config_error', 0, coalesce(turn, 3))::INT AS attempts, fetch_id, payload
    FROM sites LEFT JOIN successes USING (latitude, longitude)"""

_FETCH_JOB_READINGS = f"(SELECT * FROM {FETCHED_READINGS} SEMI JOIN ({WEATHER_FETCH_JOB}) USING (fetch_id))"

# These two queries omit the id column because new rows may be assigned arbitrary ids.
BRONZE_AFTER_FETCH = bronze_after_upsert_sql(
    f"(SELECT *, fetched_at AS ingested_at, 0 AS ingest_seq FROM {newest(_FETCH_JOB_READINGS)})"
)
BRONZE_AFTER_PLAIN_READINGS = bronze_after_upsert_sql(f"""(
    SELECT * REPLACE (
        greatest((SELECT max(ingested_at) FROM meteo_raw), (SELECT max(ingested_at) FROM meteo_readings))
            + INTERVAL 1 HOUR AS ingested_at)
    FROM {ACCEPTED_READINGS})""")

# Every plant service request, joined to its first successful logged call and attempt number, if any.
_PLANT_REQUESTS = """(
    WITH turns AS (
        SELECT *, row_number() OVER (PARTITION BY site_id, device_id, date_day ORDER BY fetched_at, call_id) AS turn
        FROM (SELECT DISTINCT * FROM plant_payloads)),
    successes AS (
        SELECT * FROM turns WHERE turn <= 3 AND http_status = 200
        QUALIFY turn = min(turn) OVER (PARTITION BY site_id, device_id, date_day))
    SELECT * FROM devices SEMI JOIN sites USING (site_id) CROSS JOIN (SELECT DISTINCT date_day FROM plant_payloads)
        LEFT JOIN successes USING (site_id, device_id, date_day))"""

FETCHED_POINTS = f"""(
    WITH answers AS (SELECT *, if(json_valid(payload), payload, 'null')::JSON AS body FROM {_PLANT_REQUESTS}),
    series AS (
        SELECT * EXCLUDE (payload, body), unnest(json_keys(body, '$.series')) AS metric,
            unnest(json_extract(body, '$.series.*')) AS items
        FROM answers),
    items AS (
        SELECT * EXCLUDE (items), unnest(range(json_array_length(items)::INT)) AS position,
            unnest(json_extract(items, '$[*]')) AS item
        FROM series),
    points AS (SELECT *, TRY_CAST(item ->> 0 AS DOUBLE) AS seconds, TRY_CAST(item ->> 1 AS DOUBLE) AS value FROM items)
    SELECT site_id, device_id, TRY(to_timestamp(seconds)) AS timestamp_utc, metric, value, fetched_at, call_id, position
    FROM points
    WHERE call_id NOT IN (SELECT call_id FROM series WHERE json_type(items) IS DISTINCT FROM 'ARRAY')
        AND call_id NOT IN (
            SELECT call_id FROM points
            WHERE (json_array_length(item) = 2 AND seconds = floor(seconds) AND isfinite(seconds)
                AND ((item ->> 1) IS NULL OR isfinite(value))) IS NOT TRUE))"""

TELEMETRY_FETCH_JOB = f"""
    WITH counts AS (
        SELECT site_id, count(date_day) AS n_requests, count(turn) AS n_answered,
            (coalesce(sum(turn), 0) + 3 * (n_requests - n_answered))::BIGINT AS attempts,
            coalesce(sum(strlen(payload)), 0)::BIGINT AS landed_bytes
        FROM (SELECT site_id FROM sites UNION SELECT site_id FROM devices) LEFT JOIN {_PLANT_REQUESTS} USING (site_id)
        GROUP BY site_id)
    SELECT site_id, CASE
            WHEN site_id NOT IN (SELECT site_id FROM sites) THEN 'config_error' WHEN n_requests = 0 THEN 'idle'
            WHEN n_answered = n_requests THEN 'fetched' WHEN n_answered = 0 THEN 'fetch_failed' ELSE 'partial'
        END AS outcome, * EXCLUDE (site_id)
    FROM counts"""

TELEMETRY_INGEST_JOB = f"SELECT * FROM {latest_revisions_sql()}"

PAYLOAD_TRIAGE = f"""
    WITH {DECODED_PAYLOAD_CTES},
    sizes AS (
        SELECT fetch_id,
            (SELECT count(*) FROM times t WHERE t.fetch_id = u.fetch_id)::INT AS n_times,
            (SELECT count(*) FROM members m WHERE m.fetch_id = u.fetch_id AND name <> 'time')::INT AS n_variables,
            (SELECT count(*) FROM pairs p WHERE p.fetch_id = u.fetch_id) AS n_readings,
            (SELECT count(*) FROM pairs p WHERE p.fetch_id = u.fetch_id AND value IS NULL) AS n_null_values
        FROM usable u)
    SELECT fetch_id,
        CASE WHEN http_status IS NULL THEN 'no_answer' WHEN http_status <> 200 THEN 'http_error'
            WHEN n_readings IS NULL THEN 'malformed' WHEN n_readings = 0 THEN 'empty' ELSE 'ok' END AS outcome,
        n_times, n_variables, n_readings, n_null_values
    FROM calls LEFT JOIN sizes USING (fetch_id)"""

PAYLOAD_SCAN = f"""
    WITH {DECODED_PAYLOAD_CTES},
    covered AS (
        SELECT fetch_id, string_agg(DISTINCT name, ',' ORDER BY name) AS variables,
            min(timestamp_utc) AS first_time, max(timestamp_utc) AS last_time, utc_offset_seconds
        FROM pairs JOIN usable USING (fetch_id) GROUP BY ALL)
    SELECT fetch_id, CASE
            WHEN http_status IS NULL THEN 'no_answer'
            WHEN http_status <> 200 THEN 'http_error'
            WHEN fetch_id NOT IN (SELECT fetch_id FROM shaped) THEN 'bad_structure'
            WHEN fetch_id IN (SELECT fetch_id FROM members WHERE json_type(items) <> 'ARRAY') THEN 'bad_structure'
            WHEN fetch_id IN (SELECT fetch_id FROM pairs WHERE timestamp_utc IS NULL) THEN 'bad_time'
            WHEN fetch_id NOT IN (SELECT fetch_id FROM usable) THEN 'bad_value'
        END AS reason, covered.* EXCLUDE (fetch_id)
    FROM calls LEFT JOIN covered USING (fetch_id)"""

FLATTEN_HOURLY = f"SELECT * EXCLUDE (fetched_at, shift_seconds) FROM {FETCHED_READINGS}"

_UTC_READINGS = f"(SELECT * REPLACE (timestamp_utc - to_seconds(shift_seconds) AS timestamp_utc) FROM {FETCHED_READINGS})"
LOCAL_TIME_REPAIR = (
    f"SELECT {WEATHER_KEY}, value, unit, shift_seconds FROM {newest(_UTC_READINGS)}"
)

READING_BATCH_VALIDATION = """
    WITH marked AS (
        SELECT batch_id, list_filter([
            if(timestamp_utc IS NULL, 'timestamp_utc', NULL), if(latitude IS NULL, 'latitude', NULL),
            if(longitude IS NULL, 'longitude', NULL), if(variable_name IS NULL, 'variable_name', NULL),
            if(unit IS NULL, 'unit', NULL)], lambda name: name IS NOT NULL) AS lacking
        FROM meteo_readings)
    SELECT batch_id, count(*) AS n_rows, count(*) FILTER (len(lacking) > 0) AS n_invalid,
        nullif(array_to_string(list_sort(list_distinct(flatten(list(lacking)))), ','), '') AS null_columns,
        n_invalid = 0 AS accepted, if(n_invalid = 0, n_rows, 0) AS rows_written
    FROM marked GROUP BY batch_id"""

LATEST_PER_KEY = f"""
    SELECT {WEATHER_KEY}, ingested_at, ingest_seq, value, unit FROM {ACCEPTED_READINGS}
    QUALIFY row_number() OVER (PARTITION BY {WEATHER_KEY} ORDER BY ingested_at DESC, ingest_seq DESC) = 1"""

UPSERT_AUDIT = f"""
    WITH writes AS (
        SELECT r.*, s.id IS NOT NULL AS is_stored, s.value AS stored_value,
            coalesce(s.ingested_at > r.ingested_at, false) AS is_outdated
        FROM {ACCEPTED_READINGS} r LEFT JOIN meteo_raw s USING ({WEATHER_KEY})),
    effects AS (
        SELECT batch_id, CASE
            WHEN is_outdated THEN 'outdated'
            WHEN row_number() OVER series = 1 AND NOT is_stored THEN 'inserted'
            WHEN value IS NOT DISTINCT FROM lag(value, 1, stored_value) OVER series THEN 'unchanged'
            WHEN value IS NULL THEN 'nulled' ELSE 'revised' END AS effect
        FROM writes WINDOW series AS (PARTITION BY {WEATHER_KEY}, is_outdated ORDER BY ingested_at, ingest_seq))
    SELECT batch_id, count(*) FILTER (effect = 'inserted') AS n_inserted,
        count(*) FILTER (effect = 'outdated') AS n_outdated,
        count(*) FILTER (effect = 'unchanged') AS n_unchanged, count(*) FILTER (effect = 'nulled') AS n_nulled,
        count(*) FILTER (effect = 'revised') AS n_revised
    FROM effects GROUP BY batch_id"""
