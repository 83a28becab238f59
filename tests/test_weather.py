"""Tests for weather analyses against hand-calculated results."""

from pyspark.sql import functions as F

from sunledger.plans import weather
from sunledger.sources import inputs
from tests.odd_fleet import VARIABLES
from tests.rows import assert_rows_equal, at, make_df


def make_stored_weather(spark, variable, *readings):
    """Build a stored weather DataFrame from (latitude, hour, value) tuples."""
    rows = [
        (i, at(hour), lat, 0.0, variable, value, "u", at(0))
        for i, (lat, hour, value) in enumerate(readings)
    ]
    return make_df(spark, inputs.STORED_WEATHER.schema, rows)


def test_backfill_plan_covers_every_gap_in_site_timezone(spark):
    hours_by_latitude = {1.0: [-3000, -2997], 2.0: [-5, -3, -2, 20], 3.0: [10, 14]}
    readings = [
        (lat, hour, 5.0) for lat, hours in hours_by_latitude.items() for hour in hours
    ]
    sites = [
        (1, "", 1.0, 0.0, None, 24, 24),
        (2, "", 2.0, 0.0, "auto", 24, 24),
        (3, "", 2.0, 0.0, "UTC", 24, 24),
    ]
    variables_df = make_df(spark, inputs.VARIABLES.schema, VARIABLES)
    gaps_df = weather.find_gaps(
        make_stored_weather(spark, "cloud_cover", *readings), variables_df
    )
    assert_rows_equal(
        weather.build_backfill_plan(
            gaps_df, make_df(spark, inputs.SITES.schema, sites), F.lit(at(0))
        ).drop("longitude"),
        [
            (1, 1.0, "UTC", 3000, 0, 2),
            (2, 2.0, "auto", 19, 34, 22),
            (None, 3.0, "UTC", 0, 14, 3),
        ],
    )


def test_daytime_summary_deduplicates_by_location_key(spark):
    readings = [
        (1.0000001, 12, 300.0),
        (1.0000002, 12, 500.0),
        (1.0, 20, 250.0),
        (1.0, 21, 999.0),
    ]
    summary_df = weather.aggregate_daytime_features(
        make_stored_weather(spark, weather.RADIATION, *readings)
    )
    assert_rows_equal(
        summary_df.select("latitude", "shortwave_kwh_m2", "n_hours"), [(1.0, 0.75, 2)]
    )
