"""Tests that validate approximate queries against exact counts and ranks."""

import numpy as np
import pytest

from sunledger.queries import production, quality
from sunledger.queries.shared_sql import POWER
from tests.compare import connect


def assert_quantiles(values, estimates, probabilities, rank_error):
    values = np.array(values)
    assert list(estimates) == sorted(estimates)
    for probability, estimate in zip(probabilities, estimates):
        assert estimate in values
        assert (values < estimate).sum() <= (probability + rank_error) * len(values) + 1
        assert (values <= estimate).sum() >= (probability - rank_error) * len(
            values
        ) - 1


@pytest.fixture(params=["medium_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_power_quantiles(spark, data_dir):
    power_by_site = dict(
        connect(data_dir)
        .sql(f"SELECT site_id, list(value) FROM {POWER} WHERE value > 0 GROUP BY ALL")
        .fetchall()
    )
    rows = production.approx_power_quantiles(spark, data_dir).collect()
    assert {row.site_id: row.n_samples for row in rows} == {
        site: len(values) for site, values in power_by_site.items()
    }
    for row in rows:
        assert_quantiles(power_by_site[row.site_id], row[2:], (0.5, 0.9, 0.99), 0.005)


def test_arrival_delays(spark, data_dir):
    query = """
        SELECT coalesce(ingested_at::DATE::VARCHAR, 'all'),
            list((epoch_us(ingested_at) - epoch_us(timestamp_utc)) / 1e6)
        FROM plant_telemetry WHERE timestamp_utc IS NOT NULL GROUP BY ROLLUP (ingested_at::DATE)"""
    delays_by_day = dict(connect(data_dir).sql(query).fetchall())
    rows = quality.approx_arrival_delay(spark, data_dir).collect()
    assert {row.arrival_day: (row.n_rows, row.max_delay_s) for row in rows} == {
        day: (len(delays), max(delays)) for day, delays in delays_by_day.items()
    }
    for row in rows:
        assert_quantiles(
            delays_by_day[row.arrival_day], row[2:5], (0.5, 0.95, 0.99), 0.002
        )


def test_feed_cardinality(spark, data_dir):
    query = """
        WITH feed AS (
            SELECT ingested_at::DATE AS day, site_id, device_id, (site_id, device_id, timestamp_utc, metric) AS key
            FROM plant_telemetry WHERE device_id IS NOT NULL AND timestamp_utc IS NOT NULL AND metric IS NOT NULL)
        SELECT last_day, count(*) FILTER (day = last_day), count(DISTINCT site_id) FILTER (day = last_day),
            count(DISTINCT device_id) FILTER (day = last_day), count(DISTINCT key) FILTER (day = last_day),
            count(DISTINCT device_id), count(DISTINCT key)
        FROM feed JOIN (SELECT DISTINCT day AS last_day FROM feed) ON day BETWEEN last_day - 6 AND last_day
        GROUP BY last_day ORDER BY last_day"""
    estimated = sorted(quality.approx_feed_cardinality(spark, data_dir).collect())
    for row, exact in zip(
        estimated, connect(data_dir).sql(query).fetchall(), strict=True
    ):
        assert row[:2] == exact[:2]
        assert row[2:] == pytest.approx(exact[2:], rel=0.05, abs=2)
