"""Tests for subsequent runs of the hourly flow and the battery forecast, using synthetic data for one site."""

from dataclasses import replace

import pytest
from sunledger.plans import battery
from sunledger.sources import inputs
from tests.rows import at, make_df, collect_tuples


def test_battery_discharges_overnight_and_charges_at_noon(spark):
    samples = [
        (10, at(12), "pv_power_w", 500.0),
        (11, at(2), "load_power_w", 1000.0),
        (11, at(2, days=-1), "load_power_w", 3000.0),
        (11, at(2, days=-7), "load_power_w", 9000.0),
        (12, at(5), "load_power_w", 4000.0),
        (12, at(20), "load_power_w", 500.0),
        (11, at(days=-30), "battery_soc_pct", 50.0),
    ]
    telemetry_df = make_df(
        spark,
        inputs.TELEMETRY.schema,
        [(n, 1, *sample, at(23)) for n, sample in enumerate(samples)],
    )
    forecasts_df = make_df(
        spark,
        "site_id bigint, date_day date, forecast_kwh double",
        [(1, at(24).date(), 12.0)],
    )
    batteries_df = make_df(spark, inputs.BATTERIES.schema, [(1, 10.0), (2, 10.0)])
    assert sorted(
        collect_tuples(
            battery.forecast_battery_charge(
                batteries_df, telemetry_df, forecasts_df, at(0).date()
            )
        )
    ) == [
        (1, 12.0, 6.5, 50.0, 0.0, 95.0, 5, True),
        (2, *[None] * 7),
    ]
