"""Tests for the radiation-based forecast and accuracy metrics, using worked examples."""

import pytest
from sunledger.plans import accuracy, forecast, production, telemetry
from tests.rows import assert_rows_equal, at, make_df, make_power_feed, collect_tuples


def day(offset):
    return at(days=offset).date()


def site_days(spark, *rows):
    schema = "site_id bigint, date_day date, radiation_kwh_m2 double, actual_kwh double"
    return make_df(
        spark,
        schema,
        [(1, day(offset), radiation, actual) for offset, radiation, actual in rows],
    )


def make_daily_df(spark, column, values):
    return make_df(
        spark,
        f"site_id bigint, date_day date, {column} double",
        [(1, day(n), value) for n, value in enumerate(values)],
    )


def test_daily_production_at_one_kilowatt_is_24_kwh(spark):
    telemetry_df = make_power_feed(
        spark, *((slot, slot / 4, 1000.0, 24) for slot in range(96))
    )
    assert_rows_equal(
        production.daily_production(
            telemetry.get_metric_samples(telemetry_df, telemetry.PV_POWER)
        ),
        [(1, day(0), 24.0, 96, 1)],
    )


def test_forecast_method_selection_zero_floor_and_lookback_window(spark):
    daily_df = site_days(
        spark,
        (0, 1.0, 1.0),
        (1, 2.0, 4.0),
        (2, 3.0, 7.0),
        (3, 0.0, None),
        (4, 5.0, 999.0),
        (18, 1.0, None),
        (19, 1.0, None),
    )
    assert collect_tuples(
        forecast.with_forecast(daily_df).orderBy("date_day"),
        "forecast_kwh",
        "n_pairs",
        "method",
    ) == [
        (None, 0, "none"),
        (1.0, 1, "mean"),
        (2.5, 2, "mean"),
        (0.0, 3, "regression"),
        (pytest.approx(13.0), 3, "regression"),
        (999.0, 1, "mean"),
        (None, 0, "none"),
    ]


def test_constant_radiation_falls_back_to_mean(spark):
    daily_df = site_days(
        spark, (0, 0.1, 1.0), (1, 0.1, 2.0), (2, 0.1 + 1e-12, 6.0), (3, 9.0, None)
    )
    assert collect_tuples(
        forecast.with_forecast(daily_df).where("actual_kwh IS NULL"),
        "forecast_kwh",
        "method",
    ) == [(3.0, "mean")]


def test_daily_errors_and_site_accuracy_metrics(spark):
    errors_df = accuracy.compute_daily_errors(
        make_daily_df(spark, "actual_kwh", [10.0, 0.0, 5.0]),
        make_daily_df(spark, "forecast_kwh", [8.0, 1.0, None]),
    )
    assert_rows_equal(
        errors_df.select("error_kwh", "error_pct", "band"),
        [(2.0, 20.0, "red"), (-1.0, None, "orange")],
    )
    assert_rows_equal(
        accuracy.compute_site_metrics(errors_df), [(1, 2, 1.5, 0.5, 30.0, "orange")]
    )
