"""Next-day state of charge (SoC) forecasts for off-grid batteries."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sunledger.functions.clock import utc_hour
from sunledger.plans.telemetry import (
    BATTERY_CHARGE,
    DEVICE_KEY,
    LOAD_POWER,
    PV_POWER,
    get_current_samples,
    filter_measured_between,
    get_metric_samples,
)

_HOURS_PER_DAY = 24


def forecast_battery_charge(
    batteries: DataFrame,
    feed: DataFrame,
    forecasts: DataFrame,
    today: date | None,
    lookback_days: int = 7,
    low_soc_pct: float = 20,
) -> DataFrame:
    """Simulate each battery's SoC for tomorrow and find the first UTC hour that ends below ``low_soc_pct``.

    Starting from the last reported SoC, each hour adds its share of tomorrow's forecast (based on recent
    production), subtracts its recent mean load, and clamps the SoC to 0-100. The simulated values are null
    unless there is a forecast, an initial SoC, recent load data and a positive capacity.
    """
    next_day_forecasts = forecasts.where(
        F.col("date_day") == F.date_add(F.lit(today), 1)
    ).select("site_id", "forecast_kwh")
    latest_soc = F.max_by("value", F.struct("timestamp_utc", "device_id")).alias(
        "start_soc_pct"
    )
    initial_soc = (
        get_metric_samples(feed, BATTERY_CHARGE).groupBy("site_id").agg(latest_soc)
    )
    hourly_profiles = _build_hourly_profiles(
        get_current_samples(
            filter_measured_between(feed, today, 1 - lookback_days, 0),
            [LOAD_POWER, PV_POWER],
        )
    )

    def append_next_soc(soc_values: Column, hour: Column) -> Column:
        pv_share = F.coalesce(
            F.zeroifnull(F.col("sun")[hour]) / F.col("all_sun"),
            F.lit(1 / _HOURS_PER_DAY),
        )
        net_kwh = F.col("forecast_kwh") * pv_share - F.zeroifnull(F.col("loads")[hour])
        next_soc = F.element_at(soc_values, -1) + 100 * net_kwh / F.col("capacity_kwh")
        return F.array_append(
            soc_values, F.least(F.greatest(next_soc, F.lit(0.0)), F.lit(100.0))
        )

    soc_series = F.aggregate(
        F.sequence(F.lit(0), F.lit(_HOURS_PER_DAY - 1)),
        F.array("start_soc_pct"),
        append_next_soc,
    )
    has_required_inputs = F.expr(
        "capacity_kwh > 0 AND forecast_kwh + start_soc_pct + load_kwh IS NOT NULL"
    )
    first_low_position = (
        f"array_position(transform(charges, charge -> charge < {low_soc_pct}), true)"
    )
    return (
        batteries.join(next_day_forecasts, "site_id", "left")
        .join(initial_soc, "site_id", "left")
        .join(hourly_profiles, "site_id", "left")
        .withColumn(
            "charges",
            F.when(has_required_inputs, F.slice(soc_series, 2, _HOURS_PER_DAY)),
        )
        .selectExpr(
            "site_id",
            "forecast_kwh",
            "load_kwh",
            "start_soc_pct",
            "array_min(charges) AS min_soc_pct",
            "element_at(charges, -1) AS end_soc_pct",
            f"int(nullif({first_low_position}, 0) - 1) AS first_low_hour",
            f"array_min(charges) < {low_soc_pct} AS runs_low",
        )
    )


def _build_hourly_profiles(samples: DataFrame) -> DataFrame:
    """Build per-site maps from hour of day to load (``loads``, kWh) and PV power (``sun``, W), plus their totals."""

    def build_hourly_map(name: str) -> Column:
        return F.map_from_entries(F.collect_list(F.struct("hour", name)))

    per_device = samples.groupBy(
        *DEVICE_KEY, utc_hour("timestamp_utc").alias("hour")
    ).agg(
        F.expr(f"avg(value) FILTER (WHERE metric = '{LOAD_POWER}') / 1000 AS load"),
        F.expr(f"sum(value) FILTER (WHERE metric = '{PV_POWER}' AND value > 0) AS sun"),
    )
    per_hour = per_device.groupBy("site_id", "hour").agg(
        F.sum("load").alias("load"), F.sum("sun").alias("sun")
    )
    return per_hour.groupBy("site_id").agg(
        build_hourly_map("load").alias("loads"),
        F.sum("load").alias("load_kwh"),
        build_hourly_map("sun").alias("sun"),
        F.sum("sun").alias("all_sun"),
    )
