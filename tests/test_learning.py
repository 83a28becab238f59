"""Tests for the fleet models: holdout accuracy, optimality and absence of target leakage."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from sunledger.learning import daily, fleet_line, hourly, low_yield, profiles
from sunledger.learning.blend import fit_blend, apply_blend
from sunledger.plans import weather
from sunledger.queries import production
from sunledger.queries import shared_sql as shared
from sunledger.queries.dataset import Dataset
from sunledger.sources import inputs
from tests import odd_fleet
from tests.compare import connect
from tests.rows import DEFAULT_LOCATION, assert_rows_equal, at, make_df, collect_tuples

FEATURES = list(weather.DAILY_FEATURES)

DAILY_EXAMPLES_SQL = f"""
    WITH days AS (SELECT *, {shared.TODAY} - date_day AS age FROM {shared.SITE_DAYS}),
    history AS (
        SELECT site_id, avg(actual_kwh) AS scale, avg(radiation_kwh_m2) AS light FROM days
        WHERE age > 7 AND actual_kwh IS NOT NULL GROUP BY site_id HAVING count(*) >= 7 AND scale > 0 AND light > 0)
    SELECT site_id, date_day, actual_kwh, age, scale, radiation_kwh_m2 * scale / light AS baseline
    FROM days JOIN history USING (site_id) WHERE age <= 7"""

HOURLY_EXAMPLES_SQL = f"""
    WITH hours AS (
        SELECT site_id, hour_start, kwh AS actual_kwh, today - hour_start::DATE AS age, if(age > 7, kwh, NULL) AS known
        FROM {shared.TODAY} clock(today),
            {shared.HOURLY_ACTUALS} JOIN sites USING (site_id) JOIN meteo_raw USING (latitude, longitude)
        WHERE timestamp_utc = hour_start AND variable_name = 'shortwave_radiation' AND value IS NOT NULL)
    SELECT site_id, hour_start, actual_kwh, age, avg(known) OVER site AS scale,
        coalesce(avg(known) OVER (PARTITION BY site_id, hour(hour_start)), 0) AS baseline
    FROM hours WINDOW site AS (PARTITION BY site_id)
    QUALIFY age BETWEEN 1 AND 7 AND count(known) OVER site >= 120 AND scale > 0"""

LOW_DAYS_SQL = f"""
    WITH days AS (SELECT * FROM {shared.SITE_DAYS} WHERE actual_kwh IS NOT NULL)
    SELECT d.site_id, d.date_day, d.actual_kwh < 0.7 * avg(h.actual_kwh) AS is_low
    FROM days d JOIN days h ON h.site_id = d.site_id AND d.date_day - h.date_day BETWEEN 1 AND 14
    WHERE {shared.TODAY} - d.date_day BETWEEN 1 AND 7
    GROUP BY d.site_id, d.date_day, d.actual_kwh HAVING count(*) >= 3 AND avg(h.actual_kwh) > 0"""


@pytest.fixture(params=["medium_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_features_do_not_leak_holdout_production(spark, odd_dir):
    dataset = Dataset(spark, odd_dir)
    today = dataset.today()
    site_hours = hourly.build_site_hour_features(
        dataset.power(), dataset.bronze, dataset.sites
    )
    cases = [
        (
            lambda df: daily.build_daily_examples(df, today),
            dataset.site_days(),
            f"date_day >= DATE '{today}' - 7",
        ),
        (
            lambda df: hourly.build_hourly_examples(df, today),
            site_hours,
            f"unix_seconds(hour_start) >= unix_date(DATE '{today}' - 7) * 86400",
        ),
        (
            lambda df: low_yield.build_low_yield_examples(df).selectExpr(
                "site_id", "date_day", "explode(features)"
            ),
            dataset.site_days(),
            f"date_day >= '{today}'",
        ),
    ]
    for build_examples, input_df, is_holdout in cases:
        perturbed_df = input_df.withColumn(
            "actual_kwh", F.expr(f"if({is_holdout}, actual_kwh * 7 + 1, actual_kwh)")
        )
        before, after = (
            sorted(collect_tuples(build_examples(df).drop("actual_kwh")))
            for df in (input_df, perturbed_df)
        )
        assert [row[:2] for row in before] == [row[:2] for row in after]
        np.testing.assert_allclose(
            [row[2:] for row in before], [row[2:] for row in after], atol=1e-12
        )


def test_hourly_forecasts_are_unaffected_by_missing_holdout_hours(spark, odd_dir):
    dataset = Dataset(spark, odd_dir)
    today = dataset.today()
    epoch_seconds = F.unix_seconds("timestamp_utc")
    is_holdout_night = (
        epoch_seconds >= F.expr(f"unix_date(DATE '{today}' - 7) * 86400")
    ) & (epoch_seconds % 86400 < 6 * 3600)

    def collect_forecasts(power_df):
        forecast_df = hourly.forecast_holdout(
            hourly.build_site_hour_features(power_df, dataset.bronze, dataset.sites),
            today,
        )
        return {(site, hour): kwh for site, hour, _, kwh in collect_tuples(forecast_df)}

    full = collect_forecasts(dataset.power())
    filtered = collect_forecasts(dataset.power().where(~is_holdout_night))
    assert 0 < len(filtered) < len(full)
    assert filtered == pytest.approx(
        {site_hour: full[site_hour] for site_hour in filtered}, abs=1e-6
    )


@pytest.mark.parametrize(
    "levels",
    [[2.0] * 9, [float(level) for level in range(9)]],
    ids=["constant", "exact"],
)
def test_blend_handles_perfect_fit(spark, levels):
    examples = make_df(
        spark,
        "actual_kwh double, a double, b double, c double, scale_kwh double",
        [(x, x, x, 0.0, 2.0) for x in levels],
    )
    forecasts = apply_blend(fit_blend(examples, ["a", "b", "c"]), examples)
    assert [
        kwh for (kwh,) in collect_tuples(forecasts, "forecast_kwh")
    ] == pytest.approx(levels, abs=0.05)


def test_fleet_regression_with_constant_and_collinear_features(spark):
    training_df = make_df(
        spark,
        "a double, b double, c double, y double",
        [(x / 10, x / 5, 0.1, 3.0 + x) for x in range(7)],
    )
    terms = fleet_line.fit_regression_terms(training_df, ["a", "b", "c"], "y")
    assert terms.first().rmse == pytest.approx(0, abs=1e-9)


def test_robust_fits_have_zero_loss_gradient(spark, data_dir):
    sql = f"""
        SELECT site_id, list([radiation_kwh_m2, actual_kwh]) FROM {shared.SITE_DAYS} WHERE actual_kwh IS NOT NULL
        GROUP BY site_id HAVING count(*) >= 5 AND max(radiation_kwh_m2) - min(radiation_kwh_m2) > 1e-9"""
    samples_by_site = dict(connect(data_dir).sql(sql).fetchall())
    fits = production.robust_radiation_fit(spark, data_dir).collect()
    assert {fit.site_id: fit.n_days for fit in fits} == {
        site: len(samples) for site, samples in samples_by_site.items()
    }
    for fit in fits:
        radiation, actual = np.array(samples_by_site[fit.site_id]).T
        clipped_residuals = (actual - fit.intercept - fit.slope * radiation).clip(-1, 1)
        assert [
            clipped_residuals.mean(),
            (clipped_residuals * radiation).mean(),
        ] == pytest.approx([0, 0], abs=1e-8)


@pytest.mark.parametrize(
    ("peaks", "labels"), [([9, 9], [0, 0]), ([13, 9, 13, 13], [0, 1, 0, 0])]
)
def test_cluster_count_does_not_exceed_distinct_profiles(spark, peaks, labels):
    rows = [
        (site, [float(hour == peak) for hour in range(24)])
        for site, peak in enumerate(peaks)
    ]
    clustered_df = profiles.cluster_profiles(
        make_df(spark, "site_id bigint, profile array<double>", rows)
    )
    assert_rows_equal(
        clustered_df.drop("profile"),
        [(site, label, 0.0) for site, label in enumerate(labels)],
    )


def test_clustering_raises_when_not_converged(spark, monkeypatch):
    rows = list(
        enumerate(np.random.default_rng(1).dirichlet([1] * 24, size=300).tolist())
    )
    monkeypatch.setattr(profiles, "_FIRST_PASSES", 1)
    monkeypatch.setattr(profiles, "_MAX_STARTS", 1)
    with pytest.raises(RuntimeError, match="no stable split"):
        profiles.cluster_profiles(
            make_df(spark, "site_id bigint, profile array<double>", rows)
        )


@pytest.fixture(scope="module")
def constant_dir(tmp_path_factory):
    """Write a synthetic single-site dataset with constant power and weather, so there is no signal to learn."""
    hours = range(24 * 16)
    readings = [
        (at(hour), *DEFAULT_LOCATION, name, 100.0, unit, at(0))
        for hour in hours
        for name, unit, *_ in odd_fleet.VARIABLES
    ]
    tables = {
        inputs.SITES.name: [(1, "only", *DEFAULT_LOCATION, None, None, None)],
        inputs.DEVICES.name: [(10, 1, "solar_charger", 1000.0)],
        inputs.STORED_WEATHER.name: [
            (row_id, *reading) for row_id, reading in enumerate(readings)
        ],
        inputs.TELEMETRY.name: [
            (hour, 1, 10, at(hour), "pv_power_w", 400.0, at(hour)) for hour in hours
        ],
    }
    return odd_fleet.write(tmp_path_factory.mktemp("constant"), tables)
