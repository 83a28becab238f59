"""An hourly production model for off-grid load planning."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sunledger.functions.clock import HOUR, period_number, utc_day, utc_hour
from sunledger.functions.geo import LOCATION_COLUMNS
from sunledger.learning.blend import HOLDOUT_DAYS, fit_blend, apply_blend
from sunledger.plans.impact import join_hourly_production_with_weather
from sunledger.plans.production import SITE_HOUR
from sunledger.plans.weather import RADIATION, pivot_hourly_weather
from sunledger.session import checkpoint

MIN_TRAINING_HOURS = 120
# Hours below this radiation, in W/m², give unreliable estimates of yield per unit of radiation.
_MIN_INFORMATIVE_RADIATION = 10

_ESTIMATES = {
    "typical": "coalesce(typical_kwh, 0)",
    "by_radiation": "coalesce(yield_per_radiation * shortwave_radiation_wm2, typical_kwh, 0)",
    # Robust to weather that was requested in local time and stored with timestamps offset by hours.
    "by_brightness": "coalesce(yield_per_brightness * brightness, typical_kwh, 0)",
}


def build_site_hour_features(
    power_df: DataFrame, bronze_df: DataFrame, sites: DataFrame
) -> DataFrame:
    """Join each site's hourly production with radiation and its centred 24-hour rolling mean, ``brightness``.

    Brightness comes from the weather series alone, so it does not depend on which hours a site reported.
    """
    rolling_window = (
        Window.partitionBy(*LOCATION_COLUMNS)
        .orderBy(period_number("timestamp_utc", HOUR))
        .rangeBetween(-12, 11)
    )
    brightness = F.avg("shortwave_radiation_wm2").over(rolling_window)
    return join_hourly_production_with_weather(
        power_df,
        pivot_hourly_weather(bronze_df, [RADIATION]).withColumn(
            "brightness", brightness
        ),
        sites,
    )


def build_hourly_examples(site_hours_df: DataFrame, today: date | None) -> DataFrame:
    """Build hourly examples before today for sites with enough history. Site statistics use only training hours.

    Each site's yield is estimated per hour of day, which captures orientation, shading and battery curtailment.
    """
    age_days = F.date_diff(F.lit(today), utc_day("hour_start"))
    training_kwh = F.when(F.col("is_training"), F.col("actual_kwh"))
    site_window = Window.partitionBy("site_id")
    site_hour_window = Window.partitionBy("site_id", utc_hour("hour_start"))
    yields = {
        f"yield_per_{name}": F.median(
            F.when(irradiance > _MIN_INFORMATIVE_RADIATION, training_kwh / irradiance)
        ).over(site_hour_window)
        for name, irradiance in (
            ("radiation", F.col("shortwave_radiation_wm2")),
            ("brightness", F.col("brightness")),
        )
    }
    return (
        site_hours_df.withColumn("is_training", age_days > HOLDOUT_DAYS)
        .withColumns(
            {
                "n_training_hours": F.count(training_kwh).over(site_window),
                "scale_kwh": F.avg(training_kwh).over(site_window),
            }
        )
        .where(
            (age_days > 0)
            & F.expr(f"n_training_hours >= {MIN_TRAINING_HOURS} AND scale_kwh > 0")
        )
        .withColumns(
            {"typical_kwh": F.median(training_kwh).over(site_hour_window), **yields}
        )
        .withColumns(
            {name: F.expr(estimate_sql) for name, estimate_sql in _ESTIMATES.items()}
        )
        .select(*SITE_HOUR, "actual_kwh", "scale_kwh", "is_training", *_ESTIMATES)
    )


def forecast_holdout(site_hours_df: DataFrame, today: date | None) -> DataFrame:
    """Train on data before the holdout week and return hourly forecasts for that week."""
    examples_df = checkpoint(build_hourly_examples(site_hours_df, today))
    if examples_df.isEmpty():
        return examples_df.selectExpr(
            *SITE_HOUR, "actual_kwh", "actual_kwh AS forecast_kwh"
        )
    model = fit_blend(examples_df.where("is_training"), list(_ESTIMATES))
    return apply_blend(model, examples_df.where("NOT is_training")).select(
        *SITE_HOUR, "actual_kwh", "forecast_kwh"
    )
