"""Compute energy from power samples. Each sample is a 15-minute mean; gaps are never filled."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sunledger.functions.clock import HOUR, floor_time, valid_timezone_or_null, utc_day
from sunledger.operators.spread import task_key
from sunledger.plans.telemetry import BATTERY_CHARGE, DEVICE_KEY, LOAD_POWER, PV_POWER

SITE_DAY = ["site_id", "date_day"]
SITE_HOUR = ["site_id", "hour_start"]
# 4000 W sustained over one 15-minute sample equals 1 kWh.
WATT_SAMPLES_PER_KWH = 4000
FULL_BATTERY_PCT = 99


def energy_kwh(watts: Column | str = "value") -> Column:
    """Return an aggregate expression that converts power samples to kilowatt-hours."""
    return F.sum(watts) / WATT_SAMPLES_PER_KWH


def with_day(df: DataFrame) -> DataFrame:
    """Add ``date_day``, the UTC day of ``timestamp_utc``."""
    return df.withColumn("date_day", utc_day("timestamp_utc"))


def with_hour(df: DataFrame) -> DataFrame:
    """Add ``hour_start``, the UTC hour of ``timestamp_utc``."""
    return df.withColumn("hour_start", floor_time("timestamp_utc", HOUR))


def aggregate_daily_totals(power: DataFrame) -> DataFrame:
    """Compute ``actual_kwh``, ``n_samples`` and ``last_sample_at`` per site and UTC day."""
    return (
        with_day(power)
        .groupBy(*SITE_DAY)
        .agg(
            energy_kwh().alias("actual_kwh"),
            F.count("*").alias("n_samples"),
            F.max("timestamp_utc").alias("last_sample_at"),
        )
    )


def aggregate_daily_actuals(power: DataFrame) -> DataFrame:
    """Compute ``actual_kwh`` per site and UTC day."""
    return aggregate_daily_totals(power).select(*SITE_DAY, "actual_kwh")


def with_fetched_count(site_days: DataFrame, bronze: DataFrame) -> DataFrame:
    """Add ``n_fetched``, the number of stored power samples per site and day that came from the plant API."""
    fetched = bronze.where(
        f"metric = '{PV_POWER}' AND value IS NOT NULL AND fetch_id IS NOT NULL"
    )
    counts = with_day(fetched).groupBy(*SITE_DAY).agg(F.count("*").alias("n_fetched"))
    return site_days.join(counts, SITE_DAY, "left").fillna(0, "n_fetched")


def aggregate_hourly_actuals(power: DataFrame) -> DataFrame:
    """Compute ``actual_kwh`` and ``n_samples`` per site and UTC hour."""
    site_hours = with_hour(power).groupBy(*task_key(power, SITE_HOUR))
    return site_hours.agg(
        energy_kwh().alias("actual_kwh"), F.count("*").alias("n_samples")
    )


def aggregate_device_days(power: DataFrame) -> DataFrame:
    """Compute the sample sum (``watts``) and sample count per site, device and UTC day."""
    return (
        with_day(power)
        .groupBy(*DEVICE_KEY, "date_day")
        .agg(F.sum("value").alias("watts"), F.count("*").alias("n_samples"))
    )


def daily_production(power: DataFrame) -> DataFrame:
    """Compute energy, sample count and device count per site and UTC day."""
    return (
        aggregate_device_days(power)
        .groupBy(*SITE_DAY)
        .agg(
            energy_kwh("watts").alias("actual_kwh"),
            F.sum("n_samples").alias("n_samples"),
            F.count("*").alias("n_devices"),
        )
    )


def aggregate_rated_device_days(power: DataFrame, devices: DataFrame) -> DataFrame:
    """Return ``aggregate_device_days`` for registered devices that have a panel rating, with their ``rated_w``."""
    return aggregate_device_days(power).join(
        devices.where("rated_w > 0").select("device_id", "rated_w"), "device_id"
    )


def compute_daily_yields(power: DataFrame, devices: DataFrame) -> DataFrame:
    """Compute energy per installed kilowatt by site and day. Only reporting devices count toward capacity."""
    watt_hours = F.sum("watts") / (WATT_SAMPLES_PER_KWH // 1000)
    return (
        aggregate_rated_device_days(power, devices)
        .groupBy(*SITE_DAY)
        .agg((watt_hours / F.sum("rated_w")).alias("yield_kwh_per_kw"))
    )


def aggregate_local_daily_production(power: DataFrame, sites: DataFrame) -> DataFrame:
    """Compute energy per site and local calendar day. Sites without a valid time zone fall back to UTC."""
    # Pre-aggregate across devices so that a site with thousands of them does not skew the join.
    site_power = power.groupBy("timestamp_utc", "site_id").agg(
        F.sum("value").alias("watts"), F.count("*").alias("n_samples")
    )
    timezones = sites.select(
        "site_id",
        valid_timezone_or_null(sites.sparkSession, "timezone").alias("zone_name"),
    )
    return (
        site_power.join(timezones, "site_id", "left")
        .fillna("UTC", "zone_name")
        .groupBy(
            "site_id",
            utc_day(F.from_utc_timestamp("timestamp_utc", F.col("zone_name"))).alias(
                "local_day"
            ),
            "zone_name",
        )
        .agg(
            energy_kwh("watts").alias("actual_kwh"),
            F.sum("n_samples").alias("n_samples"),
        )
    )


def rollup(actuals: DataFrame) -> DataFrame:
    """Aggregate daily actuals at the site-month, site, month and fleet grains."""
    grain = F.get(
        F.lit(["site_month", "site", "month", "fleet"]), F.grouping_id().cast("int")
    )
    totals = (
        actuals.withColumn("month_start", F.trunc("date_day", "month"))
        .cube("site_id", "month_start")
        .agg(
            grain.alias("grain"),
            F.sum("actual_kwh").alias("total_kwh"),
            F.count("*").alias("n_site_days"),
            F.avg("actual_kwh").alias("mean_daily_kwh"),
            F.max("actual_kwh").alias("best_daily_kwh"),
        )
    )
    return totals.select("grain", *totals.drop("grain").columns)


def find_restatements(
    previous: DataFrame, current: DataFrame, tolerance_kwh: float = 1e-6
) -> DataFrame:
    """Compare two daily production snapshots, labeling each row added, removed, restated or unchanged."""
    status = (
        F.when(F.isnull("previous_kwh"), "added")
        .when(F.isnull("actual_kwh"), "removed")
        .when(
            F.abs(F.col("actual_kwh") - F.col("previous_kwh")) > tolerance_kwh,
            "restated",
        )
        .otherwise("unchanged")
    )
    before = previous.select(*SITE_DAY, F.col("actual_kwh").alias("previous_kwh"))
    return before.join(
        current.select(*SITE_DAY, "actual_kwh"), SITE_DAY, "full"
    ).withColumn("status", status)


def compute_energy_balance(samples: DataFrame) -> DataFrame:
    """Compute production versus load, minimum state of charge and share of time at full charge per site and day.

    An off-grid site curtails production when its battery is full, so that share explains days on
    which it produced less than the weather allowed.
    """

    def metric_value(metric: str) -> Column:
        return F.when(F.col("metric") == metric, F.col("value"))

    produced = energy_kwh(metric_value(PV_POWER))
    consumed = energy_kwh(metric_value(LOAD_POWER))
    return (
        with_day(samples)
        .groupBy(*SITE_DAY)
        .agg(
            produced.alias("production_kwh"),
            consumed.alias("load_kwh"),
            (produced - consumed).alias("net_kwh"),
            F.min(metric_value(BATTERY_CHARGE)).alias("min_soc_pct"),
            F.avg(
                (metric_value(BATTERY_CHARGE) >= FULL_BATTERY_PCT).cast("double")
            ).alias("full_share"),
        )
    )


def estimate_power_quantiles(power: DataFrame, accuracy: int = 2000) -> DataFrame:
    """Estimate p50, p90 and p99 of positive charger power per site, with a rank error of 1/``accuracy``."""
    return (
        power.where("value > 0")
        .groupBy("site_id")
        .agg(
            F.count("*").alias("n_samples"),
            F.percentile_approx("value", [0.5, 0.9, 0.99], accuracy).alias("watts"),
        )
        .selectExpr(
            "site_id",
            "n_samples",
            "watts[0] AS p50_w",
            "watts[1] AS p90_w",
            "watts[2] AS p99_w",
        )
    )
