"""Queries on solar production and the impact of weather on it."""

from pyspark.sql import DataFrame, SparkSession

from sunledger.jobs.production import load_production
from sunledger.plans import impact, neighbours, production, telemetry
from sunledger.queries.dataset import Dataset
from sunledger.sources.tables import DAILY_PRODUCTION
from sunledger.sources.warehouse import Warehouse


def daily_production(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate solar production by site and UTC day."""
    return production.daily_production(Dataset(spark, data_dir).power())


def daily_production_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load historical daily production, apply today's batch incrementally, and compare the two snapshots."""
    warehouse = Warehouse.scratch(spark)
    snapshots = []
    for batch_df in telemetry.split_history_and_today(Dataset(spark, data_dir).feed):
        load_production(warehouse, batch_df)
        snapshots.append(warehouse.read(DAILY_PRODUCTION))
    return production.find_restatements(*snapshots)


def daily_production_local(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate production by site and local calendar day, accounting for DST transitions."""
    dataset = Dataset(spark, data_dir)
    return production.aggregate_local_daily_production(dataset.power(), dataset.sites)


def production_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate production by site and month, with site and month subtotals and a fleet total."""
    return production.rollup(Dataset(spark, data_dir).actuals())


def latest_device_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest non-null value of each telemetry series, for status tiles."""
    return telemetry.get_latest_values(
        telemetry.get_current_samples(Dataset(spark, data_dir).feed)
    )


def daily_energy_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each site's daily production with its consumption, and summarise battery state of charge."""
    return production.compute_energy_balance(
        telemetry.get_current_samples(
            Dataset(spark, data_dir).feed, telemetry.ENERGY_METRICS
        )
    )


def low_battery_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods that start when a battery's charge drops below 20% and end when it recovers to 30%."""
    return telemetry.low_battery_episodes(
        telemetry.get_metric_samples(
            Dataset(spark, data_dir).feed, telemetry.BATTERY_CHARGE
        )
    )


def approx_power_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of typical and peak charger power per site, for equipment sizing."""
    return production.estimate_power_quantiles(Dataset(spark, data_dir).power())


def weather_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each daily weather feature with production, per site."""
    dataset = Dataset(spark, data_dir)
    return impact.compute_feature_correlations(
        dataset.actuals(), dataset.site_weather()
    )


def telemetry_weather_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each power sample to the most recent radiation and cloud cover at its site."""
    dataset = Dataset(spark, data_dir)
    return impact.join_weather_asof(dataset.power(), dataset.bronze, dataset.sites)


def production_by_cloud_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean hourly daytime production by site and cloud cover band."""
    dataset = Dataset(spark, data_dir)
    return impact.aggregate_output_by_cloud_cover(
        dataset.power(), dataset.bronze, dataset.sites
    )


def performance_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each charger's monthly ratio of actual to theoretical output, given rated power and radiation."""
    dataset = Dataset(spark, data_dir)
    return impact.compute_performance_ratios(
        dataset.power(), dataset.devices, dataset.site_radiation()
    )


def production_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the days on which a site's production-to-radiation ratio is an outlier."""
    dataset = Dataset(spark, data_dir)
    return impact.detect_anomalies(dataset.actuals(), dataset.site_radiation())


def robust_radiation_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a per-site linear regression of production on radiation that is robust to spikes and outages."""
    dataset = Dataset(spark, data_dir)
    return impact.fit_robust_regressions(dataset.actuals(), dataset.site_radiation())


def neighbour_yield_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each site's daily yield with the median of the other sites within 25 km."""
    dataset = Dataset(spark, data_dir)
    return neighbours.compare_yields_with_peers(dataset.yields(), dataset.sites)
