"""DuckDB reference SQL for the queries in ``queries.quality``."""

from sunledger.queries.shared_sql import POWER, TODAY


def _violation_counts_sql(
    value_alias: str, rules: list[tuple[str, str, str, str]], having: str = "true"
) -> str:
    """Build SQL that counts violating rows for each (table, column, group-by column, violation condition) rule."""
    return " UNION ALL ".join(
        f"""SELECT '{table}' AS table_name, '{column}' AS column_name, {group_column} AS {value_alias}, count(*) AS n_rows
            FROM {table} WHERE {condition} GROUP BY {group_column} HAVING {having}"""
        for table, column, group_column, condition in rules
    )


CHECK_UNIQUE = _violation_counts_sql(
    "repeated_value",
    [
        (table, column, column, f"{column} IS NOT NULL")
        for table, column in [
            ("meteo_payloads", "fetch_id"),
            ("meteo_readings", "ingest_seq"),
            ("meteo_raw", "id"),
            ("plant_telemetry", "ingest_seq"),
        ]
    ],
    having="count(*) > 1",
)

CHECK_NOT_NULL = _violation_counts_sql(
    "row_id",
    [
        (table, column, id_column, f"{column} IS NULL")
        for table, id_column, required_columns in [
            (
                "meteo_readings",
                "ingest_seq",
                ["timestamp_utc", "latitude", "longitude", "variable_name", "unit"],
            ),
            ("plant_telemetry", "ingest_seq", ["device_id", "timestamp_utc", "metric"]),
            ("sites", "site_id", ["latitude", "longitude"]),
        ]
        for column in required_columns
    ],
)

CHECK_ACCEPTED_VALUES = _violation_counts_sql(
    "bad_value",
    [
        (table, column, column, f"{column} NOT IN ({accepted_values})")
        for table, column, accepted_values in [
            ("meteo_raw", "variable_name", "SELECT variable_name FROM meteo_variables"),
            ("meteo_raw", "unit", "SELECT unit FROM meteo_variables"),
            (
                "plant_telemetry",
                "metric",
                "'pv_power_w', 'load_power_w', 'battery_soc_pct', 'battery_voltage_v'",
            ),
        ]
    ],
)

CHECK_RELATIONSHIPS = _violation_counts_sql(
    "missing_value",
    [
        (
            table,
            column,
            column,
            f"{column} IS NOT NULL AND {column} NOT IN (SELECT {column} FROM {parent_table})",
        )
        for table, column, parent_table in [
            ("plant_telemetry", "site_id", "sites"),
            ("issued_forecasts", "site_id", "sites"),
            ("devices", "site_id", "sites"),
            ("plant_telemetry", "device_id", "devices"),
        ]
    ],
)

CHECK_BETWEEN = """
    SELECT id, timestamp_utc, latitude, longitude, variable_name, value,
        CASE WHEN value < min_value THEN 'below' WHEN value > max_value THEN 'above' END AS side,
        if(side = 'below', min_value, max_value) AS limit_value
    FROM meteo_raw JOIN meteo_variables USING (variable_name) WHERE side IS NOT NULL"""

FEED_FRESHNESS = """
    WITH clock AS (SELECT max(ingested_at) AS now FROM plant_telemetry),
    latest AS (
        SELECT site_id, now,
            (SELECT max(timestamp_utc) FROM plant_telemetry t WHERE t.site_id = s.site_id AND timestamp_utc <= now)
                AS last_sample_at,
            max(w.ingested_at) AS last_weather_load_at,
            max(w.timestamp_utc) FILTER (w.value IS NOT NULL) AS weather_until
        FROM clock, sites s LEFT JOIN meteo_raw w USING (latitude, longitude) GROUP BY site_id, now)
    SELECT site_id, last_sample_at, coalesce(last_sample_at < now - INTERVAL 60 MINUTES, true) AS telemetry_stale,
        last_weather_load_at, weather_until, weather_until IS NULL OR weather_until < now AS weather_stale
    FROM latest"""

FETCH_FAILURE_STREAKS = """
    WITH calls AS (
        SELECT *, count(*) FILTER (http_status = 200) OVER in_order AS successes,
            lead(fetched_at) OVER in_order AS next_at
        FROM (SELECT DISTINCT * FROM meteo_payloads)
        WINDOW in_order AS (PARTITION BY latitude, longitude ORDER BY fetched_at, fetch_id))
    SELECT first(fetch_id ORDER BY fetched_at, fetch_id) AS first_fetch_id, latitude, longitude,
        min(fetched_at) AS started_at, max(fetched_at) AS ended_at, count(*) AS n_calls,
        bool_or(attempt >= 3) AS retries_exhausted, last(next_at ORDER BY fetched_at, fetch_id) AS recovered_at
    FROM calls WHERE http_status IS DISTINCT FROM 200 GROUP BY latitude, longitude, successes"""

TELEMETRY_COMPLETENESS = f"""
    WITH days AS (
        SELECT device_id, {TODAY} - age::INT AS date_day, site_id FROM devices, range(1, 31) ages(age)
        WHERE device_type = 'solar_charger'),
    posts AS (
        SELECT device_id, date_day, hour(timestamp_utc) * 4 + minute(timestamp_utc) // 15 AS slot FROM {POWER}
        UNION SELECT device_id, date_day, 96 FROM days),
    gaps AS (
        SELECT *, slot - 1 - lag(slot, 1, -1) OVER (PARTITION BY device_id, date_day ORDER BY slot) AS gap
        FROM posts)
    SELECT device_id, date_day, site_id, (count(*) - 1)::INT AS n_slots, (count(*) - 1) / 96 AS completeness,
        max(gap)::INT AS longest_gap_slots
    FROM days JOIN gaps USING (device_id, date_day) GROUP BY ALL"""

STUCK_SENSOR_RUNS = f"""
    WITH numbered AS (
        SELECT *, row_number() OVER (PARTITION BY site_id, device_id ORDER BY timestamp_utc)
            - row_number() OVER (PARTITION BY site_id, device_id, value ORDER BY timestamp_utc) AS run
        FROM {POWER})
    SELECT site_id, device_id, min(timestamp_utc) AS run_start, max(timestamp_utc) AS run_end, count(*) AS n_samples,
        value AS power_w
    FROM numbered WHERE value <> 0 GROUP BY site_id, device_id, value, run HAVING count(*) >= 8"""
