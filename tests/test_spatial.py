"""Tests comparing neighbour searches with all-pairs references, using a small leaf size to force deep trees."""

import math
from random import Random
from statistics import median

import pytest

from sunledger.operators.spatial import (
    CellTree,
    find_connected_regions,
    find_nearest_locations,
    with_peer_median,
)
from tests.rows import assert_rows_equal, make_df, collect_tuples

LOCATION_SCHEMA = "latitude double, longitude double"
LEAF_SIZE = 4


def generate_clustered_points(seed, points_per_cluster):
    """Generate four clusters: antimeridian-crossing, polar, wide and sparse, and dense (a few hundred metres)."""
    rng = Random(seed)
    clusters = [
        (-17, 180, 0.2, 0.2),
        (89.85, 0, 0.15, 180),
        (45, 7, 0.5, 0.5),
        (45.1, 7.1, 0.004, 0.004),
    ]
    return [
        (
            latitude + rng.uniform(-lat_spread, lat_spread),
            (longitude + rng.uniform(-lon_spread, lon_spread) + 180) % 360 - 180,
        )
        for latitude, longitude, lat_spread, lon_spread in clusters
        for _ in range(points_per_cluster)
    ]


def great_circle_km(a, b):
    def to_unit_vector(latitude, longitude):
        lat_rad = math.radians(latitude)
        lon_rad = math.radians(longitude)
        return (
            math.cos(lat_rad) * math.cos(lon_rad),
            math.cos(lat_rad) * math.sin(lon_rad),
            math.sin(lat_rad),
        )

    return 2 * 6371 * math.asin(math.dist(to_unit_vector(*a), to_unit_vector(*b)) / 2)


def test_nearest_locations(spark):
    locations = [*generate_clustered_points(1, 40), (0.0, 0.25), (0.0, -0.25)]
    origins = [
        *generate_clustered_points(2, 15),
        *locations[::20],
        (0.0, 0.0),
        (-60.0, 0.0),
    ]
    expected = [
        (*origin, rank, *location)
        for origin in origins
        for rank, location in enumerate(
            sorted(
                locations, key=lambda other: (great_circle_km(origin, other), other)
            )[:3],
            start=1,
        )
        if great_circle_km(origin, location) <= 30
    ]
    actual_df = find_nearest_locations(
        make_df(spark, LOCATION_SCHEMA, origins * 2),
        make_df(spark, LOCATION_SCHEMA, locations),
        3,
        30.0,
        LEAF_SIZE,
    )
    assert_rows_equal(actual_df.drop("distance_km"), expected)


def test_connected_regions(spark):
    locations = generate_clustered_points(3, 40) + [
        (0.0, 0.089 * step) for step in range(20)
    ]
    expected = []
    for location in locations:
        connected = [
            region
            for region in expected
            if any(great_circle_km(location, member) <= 10 for member in region)
        ]
        expected = [region for region in expected if region not in connected] + [
            frozenset([location]).union(*connected)
        ]
    actual = {}
    for latitude, longitude, region in collect_tuples(
        find_connected_regions(
            make_df(spark, LOCATION_SCHEMA, locations), 10.0, LEAF_SIZE
        )
    ):
        actual.setdefault(region, set()).add((latitude, longitude))
    assert set(map(frozenset, actual.values())) == set(expected)


@pytest.mark.parametrize(
    ("low", "high"), [(-1, 5), (0.5, 0.5 + 1e-9)], ids=["spread", "bunched"]
)
def test_peer_medians(spark, low, high):
    rng = Random(4)
    locations = (
        generate_clustered_points(4, 25)
        + [(45.0, 7.0)] * 20
        + [(0.0, 0.0), (10.0, 0.0), (10.0, 0.0)]
    )
    rows = [
        (site, *location, day, rng.choice([0.0, 1.0, rng.uniform(low, high)]))
        for site, location in enumerate(locations)
        for day in (1, 2)
        if day == 1 or rng.random() < 0.6
    ]
    df = make_df(spark, f"site int, {LOCATION_SCHEMA}, day int, level double", rows)
    actual = {
        row[:-2]: row[-2:]
        for row in collect_tuples(with_peer_median(df, "day", "level", 25.0, LEAF_SIZE))
    }
    assert len(actual) == len(rows)
    for row in rows:
        peer_values = [
            other[4]
            for other in rows
            if other[0] != row[0]
            and other[3] == row[3]
            and great_circle_km(row[1:3], other[1:3]) <= 25
        ]
        assert actual[row] == (
            len(peer_values),
            pytest.approx(median(peer_values)) if peer_values else None,
        )


def test_dense_cluster_avoids_quadratic_candidate_pairs(spark):
    rng = Random(5)
    dense_points = [
        (45 + rng.uniform(0, 0.01), 7 + rng.uniform(0, 0.01)) for _ in range(2000)
    ]
    tree = CellTree(make_df(spark, LOCATION_SCHEMA, dense_points), root_km=50.0)
    assert tree.candidates(tree.places(), 25.0).count() <= 8 * len(dense_points)
