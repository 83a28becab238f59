"""DuckDB reference SQL for ``queries.forecasting``."""

from sunledger.queries import weather_sql
from sunledger.queries.shared_sql import (
    ACTUALS,
    ERRORS,
    FETCHED_READINGS,
    FORECASTS,
    SAMPLES,
    SITE_WEATHER,
    TODAY,
    band,
    radiation_forecasts_sql,
)

NEXT_DAY_FORECAST_JOB = f"SELECT site_id, date_day, forecast_kwh, n_pairs, method FROM {radiation_forecasts_sql()}"

_SITE_DAYS_AS_OF_ISSUE = f"""(
    WITH issues AS (
        SELECT DISTINCT ingested_at::DATE::TIMESTAMPTZ + INTERVAL '23:30:00' AS issued_at FROM plant_telemetry),
    weather AS (
        SELECT * FROM issues JOIN (
            SELECT *, ingested_at AS fetched_at, ingested_at AS landed_at FROM meteo_raw
            UNION ALL BY NAME
            SELECT * FROM {FETCHED_READINGS} NATURAL JOIN (SELECT DISTINCT fetch_id, landed_at FROM meteo_payloads)
        ) ON landed_at < issued_at
        WHERE variable_name = 'shortwave_radiation'
        QUALIFY row_number() OVER (
            PARTITION BY issued_at, timestamp_utc, latitude, longitude
            ORDER BY fetched_at DESC, fetch_id DESC NULLS LAST, position DESC) = 1),
    power AS (
        SELECT * FROM issues JOIN plant_telemetry ON ingested_at < issued_at
        WHERE metric = 'pv_power_w' AND device_id IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY issued_at, site_id, device_id, timestamp_utc ORDER BY ingested_at DESC, ingest_seq DESC) = 1)
    SELECT * FROM (
        SELECT issued_at, site_id, timestamp_utc::DATE AS date_day, sum(value) / 1000 AS radiation_kwh_m2
        FROM weather JOIN sites USING (latitude, longitude) WHERE value IS NOT NULL GROUP BY ALL
    ) NATURAL LEFT JOIN (
        SELECT issued_at, site_id, timestamp_utc::DATE AS date_day, sum(value) / 4000 AS actual_kwh
        FROM power GROUP BY ALL))"""

FORECAST_ISSUE_JOB = f"""
    WITH issued AS (
        SELECT site_id, date_day, issued_at, forecast_kwh, n_pairs, method
        FROM {radiation_forecasts_sql(_SITE_DAYS_AS_OF_ISSUE, version="issued_at")} WHERE date_day = issued_at::DATE + 1),
    scored AS (
        SELECT *, actual_kwh - forecast_kwh AS error_kwh, 100 * error_kwh / nullif(actual_kwh, 0) AS error_pct
        FROM issued LEFT JOIN {ACTUALS} USING (site_id, date_day))
    SELECT d.*, avg(abs(h.error_kwh)) AS mae_30d_kwh
    FROM scored d LEFT JOIN scored h ON h.site_id = d.site_id AND d.date_day - h.date_day BETWEEN 1 AND 30
    GROUP BY ALL"""

BATTERY_OUTLOOK = f"""
    WITH RECURSIVE
    recent AS (SELECT *, hour(timestamp_utc) AS hour FROM {SAMPLES} WHERE {TODAY} - date_day BETWEEN 0 AND 6),
    loads AS (
        SELECT site_id, hour, sum(kwh) AS kwh FROM (
            SELECT site_id, device_id, hour, avg(value) / 1000 AS kwh FROM recent WHERE metric = 'load_power_w'
            GROUP BY ALL)
        GROUP BY ALL),
    sun AS (
        SELECT site_id, hour, sum(value) AS watts FROM recent WHERE metric = 'pv_power_w' AND value > 0 GROUP BY ALL),
    banks AS (
        SELECT * FROM batteries
        NATURAL LEFT JOIN (SELECT site_id, forecast_kwh FROM {FORECASTS} WHERE date_day = {TODAY} + 1)
        NATURAL LEFT JOIN (SELECT site_id, sum(kwh) AS load_kwh FROM loads GROUP BY ALL)
        NATURAL LEFT JOIN (SELECT site_id, sum(watts) AS all_watts FROM sun GROUP BY ALL)
        NATURAL LEFT JOIN (
            SELECT site_id, last(value ORDER BY timestamp_utc, device_id) AS start_soc_pct
            FROM {SAMPLES} WHERE metric = 'battery_soc_pct' GROUP BY ALL)),
    course(site_id, hour, charge) AS (
        SELECT site_id, 0, start_soc_pct FROM banks
        WHERE capacity_kwh > 0 AND forecast_kwh + load_kwh + start_soc_pct IS NOT NULL
        UNION ALL
        SELECT site_id, hour + 1, least(100, greatest(0, charge
            + 100 * (forecast_kwh * coalesce(coalesce(watts, 0) / all_watts, 1 / 24) - coalesce(kwh, 0))
                / capacity_kwh))
        FROM course JOIN banks USING (site_id) LEFT JOIN loads USING (site_id, hour) LEFT JOIN sun USING (site_id, hour)
        WHERE hour < 24)
    SELECT site_id, forecast_kwh, load_kwh, start_soc_pct, min(charge) AS min_soc_pct,
        arg_max(charge, hour) AS end_soc_pct, (min(hour) FILTER (charge < 20) - 1)::INT AS first_low_hour,
        min(charge) < 20 AS runs_low
    FROM banks LEFT JOIN (SELECT * FROM course WHERE hour > 0) USING (site_id) GROUP BY ALL"""

KPI_DASHBOARD_JOB = f"""
    WITH scored AS (SELECT * FROM {ERRORS} WHERE {TODAY} - date_day BETWEEN 1 AND 30),
    tomorrow AS (SELECT site_id, forecast_kwh AS tomorrow_kwh FROM {FORECASTS} WHERE date_day = {TODAY} + 1)
    SELECT site_id, site_name, count(error_kwh) AS n_days, avg(abs(error_kwh)) AS mae_kwh, {band("mae_kwh")} AS band,
        arg_max(error_kwh, date_day) AS last_error_kwh,
        arg_max(100 * error_kwh / actual_kwh, date_day) FILTER (actual_kwh <> 0) AS last_error_pct, tomorrow_kwh
    FROM sites LEFT JOIN scored USING (site_id) LEFT JOIN tomorrow USING (site_id)
    GROUP BY site_id, site_name, tomorrow_kwh"""

DAILY_FORECAST_ERROR = f"""
    SELECT *, 100 * error_kwh / nullif(actual_kwh, 0) AS error_pct, {band("error_kwh")} AS band FROM {ERRORS}"""

FORECAST_MAE = f"""
    SELECT site_id, count(*) AS n_days, avg(abs(error_kwh)) AS mae_kwh, avg(error_kwh) AS bias_kwh,
        if(avg(actual_kwh) > 0, 100 * mae_kwh / avg(actual_kwh), NULL) AS mae_pct, {band("mae_kwh")} AS band
    FROM {ERRORS} GROUP BY site_id"""

ACTUAL_VS_FORECAST = f"""
    SELECT * FROM {ACTUALS} FULL JOIN {FORECASTS} USING (site_id, date_day)
    WHERE {TODAY} - date_day BETWEEN 0 AND 30"""

ROLLING_MAE = f"""
    WITH errors AS {ERRORS}
    SELECT d.site_id, d.date_day, avg(abs(h.error_kwh)) FILTER (d.date_day - h.date_day < 7) AS mae_7d_kwh,
        (count(*) FILTER (d.date_day - h.date_day < 7))::INT AS n_days_7d, avg(abs(h.error_kwh)) AS mae_30d_kwh,
        count(*)::INT AS n_days_30d
    FROM errors d JOIN errors h ON h.site_id = d.site_id AND d.date_day - h.date_day BETWEEN 0 AND 29 GROUP BY ALL"""

WORST_FORECAST_DAYS = f"""
    SELECT site_id, (row_number() OVER (PARTITION BY site_id ORDER BY abs(error_kwh) DESC, date_day))::INT AS miss_rank,
        date_day, error_kwh, mean_cloud_cover_pct
    FROM {ERRORS} LEFT JOIN {SITE_WEATHER} USING (site_id, date_day) QUALIFY miss_rank <= 5"""

FORECAST_INTERVALS = f"""
    WITH ranges AS (
        SELECT f.site_id, f.date_day, f.forecast_kwh, count(error_kwh)::INT AS n_errors,
            if(n_errors >= 10, greatest(0, f.forecast_kwh + quantile_cont(error_kwh, 0.1)), NULL) AS lower_kwh,
            if(n_errors >= 10, greatest(0, f.forecast_kwh + quantile_cont(error_kwh, 0.9)), NULL) AS upper_kwh
        FROM {FORECASTS} f LEFT JOIN {ERRORS} h ON h.site_id = f.site_id AND f.date_day - h.date_day BETWEEN 1 AND 30
        GROUP BY f.site_id, f.date_day, f.forecast_kwh)
    SELECT ranges.*, actual_kwh BETWEEN lower_kwh - 1e-9 AND upper_kwh + 1e-9 AS covered
    FROM ranges LEFT JOIN {ACTUALS} USING (site_id, date_day)"""

FORECAST_BIAS_CORRECTION = f"""
    WITH RECURSIVE days AS (
        SELECT *, row_number() OVER (PARTITION BY site_id ORDER BY date_day) AS step
        FROM {FORECASTS} LEFT JOIN {ACTUALS} USING (site_id, date_day)),
    biases AS (
        SELECT site_id, step, 0::DOUBLE AS bias_kwh FROM days WHERE step = 1
        UNION ALL
        SELECT site_id, step + 1, coalesce(0.8 * bias_kwh + 0.2 * (actual_kwh - forecast_kwh), bias_kwh)
        FROM biases JOIN days USING (site_id, step))
    SELECT site_id, date_day, forecast_kwh, bias_kwh, greatest(0, forecast_kwh + bias_kwh) AS corrected_kwh
    FROM days JOIN biases USING (site_id, step)"""

FORECAST_BACKTEST = f"""
    WITH misses AS (
        SELECT f.site_id, f.actual_kwh - f.forecast_kwh AS radiation,
            f.actual_kwh - max(h.actual_kwh) FILTER (f.date_day - h.date_day = 1) AS persistence,
            f.actual_kwh - avg(h.actual_kwh) AS mean_14d
        FROM {radiation_forecasts_sql()} f
            JOIN {ACTUALS} h ON h.site_id = f.site_id AND f.date_day - h.date_day BETWEEN 1 AND 14
        GROUP BY f.site_id, f.date_day, f.actual_kwh, f.forecast_kwh HAVING radiation + persistence IS NOT NULL),
    scores AS (
        SELECT site_id, method, count(*) AS n_days, avg(abs(miss)) AS mae_kwh, sqrt(avg(miss * miss)) AS rmse_kwh
        FROM (UNPIVOT misses ON radiation, persistence, mean_14d INTO NAME method VALUE miss) GROUP BY ALL)
    SELECT *, mae_kwh <= min(mae_kwh) OVER (PARTITION BY site_id) + 1e-9 AS is_best FROM scores"""

FORECASTER_COMPARISON = f"""
    SELECT site_id, count(*) AS n_days, avg(abs(actual_kwh - own.forecast_kwh)) AS own_mae_kwh,
        avg(abs(actual_kwh - outside.forecast_kwh)) AS outside_mae_kwh,
        avg(abs(actual_kwh - (own.forecast_kwh + outside.forecast_kwh) / 2)) AS averaged_mae_kwh
    FROM {radiation_forecasts_sql()} own JOIN {FORECASTS} outside USING (site_id, date_day)
    WHERE actual_kwh + own.forecast_kwh IS NOT NULL GROUP BY site_id"""

_FORECASTS_BY_WINDOW = " UNION ALL ".join(
    f"SELECT *, {days} AS window_days FROM {radiation_forecasts_sql(history_days=days)}"
    for days in (7, 14, 21, 28)
)
FORECAST_WINDOW_TUNING = f"""
    WITH scored AS (
        SELECT * FROM ({_FORECASTS_BY_WINDOW})
        QUALIFY count(actual_kwh - forecast_kwh) OVER (PARTITION BY site_id, date_day) = 4),
    scores AS (
        SELECT site_id, window_days, count(*) AS n_days, avg(abs(actual_kwh - forecast_kwh)) AS mae_kwh
        FROM scored GROUP BY ALL),
    best AS (SELECT * FROM scores QUALIFY mae_kwh <= min(mae_kwh) OVER (PARTITION BY site_id) + 1e-9)
    SELECT *, window_days = (SELECT min(window_days) FROM best WHERE best.site_id = scores.site_id) AS is_chosen
    FROM scores"""

DAY_AHEAD_BACKTEST = f"""
    SELECT site_id, count(*) AS n_days, avg(abs(actual_kwh - forecast_kwh)) AS hindsight_mae_kwh,
        avg(abs(actual_kwh - greatest(0, if(has_line, intercept + slope * shortwave_kwh_m2, mean_kwh))))
            AS day_ahead_mae_kwh
    FROM {radiation_forecasts_sql()} JOIN sites USING (site_id)
        JOIN ({weather_sql.DAY_AHEAD_WEATHER}) USING (latitude, longitude, date_day)
    WHERE actual_kwh + forecast_kwh + shortwave_kwh_m2 IS NOT NULL GROUP BY site_id"""
