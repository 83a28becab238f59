"""Spatial proximity analyses for sites and weather locations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sunledger.functions.geo import LOCATION_COLUMNS
from sunledger.operators.joins import hot_key_join
from sunledger.operators.spatial import (
    ORIGIN_COLUMNS,
    find_connected_regions,
    find_nearest_locations,
    with_peer_median,
)


def _get_site_coordinates(sites: DataFrame) -> DataFrame:
    return sites.select("site_id", *LOCATION_COLUMNS).dropna()


def get_weather_locations(bronze_weather: DataFrame) -> DataFrame:
    """Return the distinct, unrounded coordinates that have at least one non-null reading."""
    return (
        bronze_weather.where("value IS NOT NULL").select(*LOCATION_COLUMNS).distinct()
    )


def nearest_locations(
    sites: DataFrame, locations: DataFrame, k: int = 3, radius_km: float = 50.0
) -> DataFrame:
    """Find each site's ``k`` nearest weather locations, including its own, as fallbacks for missing weather data."""
    nearest = find_nearest_locations(
        _get_site_coordinates(sites), locations, k, radius_km
    )
    return hot_key_join(
        _get_site_coordinates(sites).toDF("site_id", *ORIGIN_COLUMNS),
        nearest,
        ORIGIN_COLUMNS,
        None,
        ["site_id"],
    ).drop(*ORIGIN_COLUMNS)


def cluster_into_regions(locations: DataFrame, max_link_km: float = 10.0) -> DataFrame:
    """Group nearby locations into connected components, each identified by its southernmost, then westernmost, member."""
    members = find_connected_regions(locations, max_link_km)
    region_summaries = members.groupBy("region").agg(
        F.min(F.struct(*LOCATION_COLUMNS)).alias("first"),
        F.count("*").alias("n_locations"),
    )
    return hot_key_join(
        members, region_summaries, ["region"], "n_locations", LOCATION_COLUMNS
    ).selectExpr(
        *LOCATION_COLUMNS,
        "first.latitude AS region_latitude",
        "first.longitude AS region_longitude",
        "n_locations"
    )


def compare_yields_with_peers(
    yields: DataFrame,
    sites: DataFrame,
    radius_km: float = 25.0,
    low_yield_ratio: float = 0.5,
    min_peers: int = 3,
) -> DataFrame:
    """Compare each site's daily yield with its neighbours' median. They share weather, so a shortfall indicates a fault."""
    peer_comparison = with_peer_median(
        yields.join(_get_site_coordinates(sites), "site_id"),
        "date_day",
        "yield_kwh_per_kw",
        radius_km,
    )
    is_low = F.when(
        F.col("n_peers") >= min_peers,
        F.col("yield_kwh_per_kw") < low_yield_ratio * F.col("peer_median"),
    )
    return peer_comparison.select(
        "site_id",
        "date_day",
        "yield_kwh_per_kw",
        "n_peers",
        "peer_median",
        is_low.alias("is_low"),
    )
