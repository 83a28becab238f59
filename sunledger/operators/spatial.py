"""Exact neighbour searches over locations, given as rows of ``latitude`` and ``longitude``.

Sites are clustered, so a join on a fixed grid would be quadratic in dense cells. Instead, dense cells
are subdivided until each holds only a few locations, and a search accepts or prunes whole cells by
their bounding boxes. A cell is expanded only when its bounding box is inconclusive.
"""

import math
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sunledger.functions.geo import (
    EARTH_RADIUS_KM,
    LOCATION_COLUMNS,
    chord_to_arc_km,
    to_cartesian_km,
    distance_km,
)
from sunledger.operators.components import connected_components
from sunledger.operators.joins import hot_key_join, salted_join, union_all
from sunledger.session import checkpoint

ORIGIN_COLUMNS = ("from_latitude", "from_longitude")
LEAF_SIZE = 32

_AXES = "xyz"
_CANDIDATE_COLUMNS = (
    *ORIGIN_COLUMNS,
    *_AXES,
    *LOCATION_COLUMNS,
    "root",
    "node",
    "is_place",
    "n_places",
    "distance_km",
)
# After this many halvings, a cell is only millimetres wide.
_MAX_TREE_DEPTH = 22
# Pad bounding boxes by a millimetre, so that borderline cases are always resolved by exact distances.
_TOLERANCE_KM = 1e-6
# Minimum number of sub-bins when splitting an oversized histogram bin.
_BANDS = 16


class CellTree:
    """A spatial index of nested cubic cells, stored in DataFrames.

    A node is a cell or a single location. Root cells are ``root_km`` wide. A cell with more than ``leaf_size``
    locations is subdivided by halving its sides ``halvings`` times; otherwise its children are its locations.
    ``members`` has one row per location and containing node, and ``depth`` is the number of cell levels
    below the roots.

    Searches operate on *candidates*: (origin, node) pairs in which ``near_km`` and ``far_km`` bound the
    distance to all of the node's ``n_places`` locations, and ``distance_km`` is the exact distance to
    the representative location given by ``latitude`` and ``longitude``.
    """

    def __init__(
        self,
        locations: DataFrame,
        root_km: float,
        leaf_size: int = LEAF_SIZE,
        halvings: int = 2,
    ):
        self._root_km, self._splits = root_km, 2**halvings
        points = (
            locations.select(*LOCATION_COLUMNS)
            .distinct()
            .withColumns(to_cartesian_km(*LOCATION_COLUMNS))
        )
        point_cells = points.selectExpr(
            *LOCATION_COLUMNS,
            f"explode(transform(sequence(0, {_MAX_TREE_DEPTH // halvings}), n -> {self._cube('n')})) AS cube",
        )
        dense_cells = (
            point_cells.groupBy("cube").count().where(F.col("count") > leaf_size)
        )
        depths = (
            salted_join(point_cells, dense_cells, ["cube"], LOCATION_COLUMNS, "left")
            .groupBy(*LOCATION_COLUMNS)
            .agg(F.count("count").alias("depth"))
        )
        self.members = checkpoint(
            depths.withColumns(to_cartesian_km(*LOCATION_COLUMNS))
            .selectExpr("*", "explode(sequence(0, depth)) AS level")
            .selectExpr(
                *LOCATION_COLUMNS,
                *_AXES,
                "level",
                "level = depth AS is_place",
                f"{self._cube('0')} AS root",
                f"{self._cube('level')} AS parent",
                f"if(level = depth, concat_ws(',', latitude, longitude), {self._cube('level + 1')}) AS node",
            )
        )
        self.depth = self.members.agg(F.max("level")).first()[0] or 0
        self._nodes = (
            self.members.groupBy("root", "parent", "node", "is_place")
            .agg(
                F.count("*").alias("n_places"),
                F.min(F.struct(*LOCATION_COLUMNS)).alias("sample"),
                *(F.min(axis).alias(f"low_{axis}") for axis in _AXES),
                *(F.max(axis).alias(f"high_{axis}") for axis in _AXES),
            )
            .select("*", "sample.*")
        )

    def places(self) -> DataFrame:
        """Return each distinct location with its ``root`` cell."""
        return self.members.where("is_place").select(*LOCATION_COLUMNS, "root")

    def candidates(self, origins: DataFrame, radius_km: float) -> DataFrame:
        """Return the children of root cells that may contain a location within the radius of each distinct origin."""
        origin_points = (
            origins.select(*LOCATION_COLUMNS)
            .toDF(*ORIGIN_COLUMNS)
            .withColumns(to_cartesian_km(*ORIGIN_COLUMNS))
        )
        padded_radius_km = radius_km + _TOLERANCE_KM
        for axis in _AXES:
            bounds_sql = f"floor(({axis} - {padded_radius_km}D) / {self._root_km}D), floor(({axis} + {padded_radius_km}D) / {self._root_km}D)"
            origin_points = origin_points.selectExpr(
                "*", f"explode(sequence({bounds_sql})) AS root_{axis}"
            )
        roots = origin_points.selectExpr(
            "*", "concat_ws('/', 0, root_x, root_y, root_z) AS node"
        )
        return self.children(roots, radius_km)

    def children(self, cells: DataFrame, radius_km: float) -> DataFrame:
        """Expand candidate cells into their children, pruning those entirely outside the radius."""
        parents = cells.selectExpr(*ORIGIN_COLUMNS, *_AXES, "node AS parent")
        min_squared_distance = " + ".join(
            f"pow(greatest(low_{a} - {a}, {a} - high_{a}, 0D), 2)" for a in _AXES
        )
        max_squared_distance = " + ".join(
            f"pow(greatest({a} - low_{a}, high_{a} - {a}), 2)" for a in _AXES
        )
        exact_distance = F.when(F.col("is_place"), F.col("distance_km"))
        return (
            salted_join(parents, self._nodes, ["parent"], ORIGIN_COLUMNS)
            .withColumn(
                "distance_km",
                distance_km(*map(F.col, (*ORIGIN_COLUMNS, *LOCATION_COLUMNS))),
            )
            .select(
                *_CANDIDATE_COLUMNS,
                F.expr(self._cube("0")).alias("from_root"),
                exact_distance.otherwise(
                    chord_to_arc_km(F.sqrt(F.expr(min_squared_distance)))
                    - _TOLERANCE_KM
                ).alias("near_km"),
                exact_distance.otherwise(
                    chord_to_arc_km(F.sqrt(F.expr(max_squared_distance)))
                    + _TOLERANCE_KM
                ).alias("far_km"),
            )
            .where(F.col("near_km") <= radius_km)
        )

    def _cube(self, level: str) -> str:
        """Build the SQL expression for the id of the cell containing ``x``, ``y``, ``z`` at ``level``."""
        indices_sql = ", ".join(
            f"floor({axis} / {self._root_km}D * pow({self._splits}, {level}))"
            for axis in _AXES
        )
        return f"concat_ws('/', {level}, {indices_sql})"


def find_nearest_locations(
    origins: DataFrame,
    locations: DataFrame,
    k: int,
    radius_km: float,
    leaf_size: int = LEAF_SIZE,
) -> DataFrame:
    """Find the ``k`` nearest locations within the radius of each distinct origin.

    Each row has the origin (``from_latitude``, ``from_longitude``), a 1-based ``nearness`` rank, the location and
    ``distance_km``. Distances are compared to the micrometre, with ties broken by lower latitude, then longitude.
    """
    tree = CellTree(locations, 2 * radius_km, leaf_size)
    candidates = tree.candidates(
        origins.select(*LOCATION_COLUMNS).distinct(), radius_km
    )
    origin_window = Window.partitionBy(*ORIGIN_COLUMNS)
    for _ in range(tree.depth):
        # Once k locations are guaranteed to be within some distance, candidates beyond it can be pruned.
        remaining_candidates = checkpoint(
            candidates.withColumn(
                "n_certain", F.sum("n_places").over(origin_window.orderBy("far_km"))
            )
            .withColumn(
                "bound_km",
                F.min(F.when(F.col("n_certain") >= k, F.col("far_km"))).over(
                    origin_window
                ),
            )
            .where(f"bound_km IS NULL OR near_km <= bound_km + {_TOLERANCE_KM}")
            .drop("n_certain", "bound_km")
        )
        candidates = remaining_candidates.where("is_place").unionByName(
            tree.children(remaining_candidates.where("NOT is_place"), radius_km)
        )
    distance_rank = F.row_number().over(
        origin_window.orderBy(F.round("distance_km", 9), *LOCATION_COLUMNS)
    )
    return candidates.select(
        *ORIGIN_COLUMNS,
        distance_rank.alias("nearness"),
        *LOCATION_COLUMNS,
        "distance_km",
    ).where(F.col("nearness") <= k)


def find_connected_regions(
    locations: DataFrame, link_km: float, leaf_size: int = LEAF_SIZE
) -> DataFrame:
    """Label each distinct location with a ``region``, transitively connecting locations at most ``link_km`` apart.

    Root cells are small enough that all locations within one are connected. The graph therefore has one
    node per non-empty root, and a single pair of locations within range is enough to connect two roots.
    """
    chord_km = 2 * EARTH_RADIUS_KM * math.sin(link_km / (2 * EARTH_RADIUS_KM))
    tree = CellTree(locations, (chord_km - _TOLERANCE_KM) / math.sqrt(3), leaf_size)
    edge_cols = ["from_root", "root"]

    def get_confirmed_edges(df: DataFrame) -> DataFrame:
        return df.where(F.col("distance_km") <= link_km).select(*edge_cols).distinct()

    candidates = tree.candidates(tree.places(), link_km).where("from_root < root")
    edges = []
    for _ in range(tree.depth):
        candidates = checkpoint(candidates)
        edges.append(get_confirmed_edges(candidates))
        candidates = tree.children(
            candidates.where("NOT is_place").join(edges[-1], edge_cols, "left_anti"),
            link_km,
        )
    components = connected_components(
        union_all([*edges, get_confirmed_edges(candidates)]).toDF("a", "b")
    )
    labelled = tree.places().join(
        components.withColumnRenamed("node", "root"), "root", "left"
    )
    return labelled.selectExpr(*LOCATION_COLUMNS, "coalesce(component, root) AS region")


def with_peer_median(
    df: DataFrame,
    group_col: str,
    value_col: str,
    radius_km: float,
    max_bin_size: int = 64,
) -> DataFrame:
    """Add ``n_peers`` and the exact ``peer_median`` of ``value_col`` over each row's peers.

    Peers are the other rows within the radius that have the same ``group_col`` (e.g. day). Peer pairs are never
    materialised. Instead, the histograms of the nodes covering each neighbourhood (``disc``) are merged, and bins
    containing the median ranks are refined until they hold at most ``max_bin_size`` values. Rows whose
    neighbourhoods have the same nodes share this computation, then each excludes its own value.
    """
    df = checkpoint(df)
    # Low fan-out and small leaves make the tree deeper than a search needs, but cover a neighbourhood with the fewest nodes.
    tree = CellTree(df, 2 * radius_km, leaf_size=min(max_bin_size, 8), halvings=1)
    neighbourhoods = checkpoint(_find_nodes_within_radius(tree, radius_km))
    node_rows = salted_join(
        df,
        tree.members.select(*LOCATION_COLUMNS, "node"),
        LOCATION_COLUMNS,
        [group_col, value_col],
    )
    value_counts = node_rows.groupBy(
        "node", F.col(group_col).alias("within"), F.col(value_col).alias("value")
    ).count()
    covering_nodes = neighbourhoods.dropDuplicates(["disc"]).select(
        "disc", F.explode("nodes").alias("node")
    )
    median_candidates = _get_median_candidates(
        covering_nodes, checkpoint(value_counts), max_bin_size
    ).withColumnRenamed("within", group_col)

    def get_peer_value(offset: int) -> Column:
        """Return the value ``offset`` ranks above the lower median, excluding the row's own value."""
        return F.expr(
            f"if(middle_{offset} < {value_col}, middle_{offset}, middle_{offset + 1})"
        )

    n_peers = F.col("n_all") - 1
    median = F.when(n_peers % 2 == 1, get_peer_value(0)).when(
        n_peers > 0, (get_peer_value(0) + get_peer_value(1)) / 2
    )
    neighbourhood_rows = salted_join(
        df, neighbourhoods.drop("nodes"), LOCATION_COLUMNS, [group_col, value_col]
    )
    joined = hot_key_join(
        neighbourhood_rows, median_candidates, ["disc", group_col], None, df.columns
    )
    return joined.select(
        *df.columns, n_peers.alias("n_peers"), median.alias("peer_median")
    )


def _get_median_candidates(
    covering_nodes: DataFrame, value_counts: DataFrame, max_bin_size: int
) -> DataFrame:
    """Return ``n_all`` and the values at the three ranks starting at ``n_all DIV 2``, per ``disc`` and ``within``.

    These values determine every leave-one-out median. Each iteration joins a covering node to a single row, its
    histogram for the current bin, so join size does not grow with the number of values in a node.
    """

    def expand_to_nodes(selected_bins: DataFrame) -> DataFrame:
        # A neighbourhood has three median ranks, so at most three bins are collected.
        bin_list = F.collect_list(
            F.struct(*selected_bins.drop("disc", "within").columns)
        ).alias("bands")
        node_bins = (
            selected_bins.groupBy("disc", "within")
            .agg(bin_list)
            .join(covering_nodes, "disc")
        )
        return node_bins.select("disc", "within", "node", F.inline("bands"))

    bin_stats = [
        F.sum("n").alias("n"),
        F.min("low").alias("low"),
        F.max("high").alias("high"),
    ]
    node_key = ["node", "within", "band"]
    neighbourhood_key = ["disc", "within", "band", "n_below", "n_all"]
    value_counts = value_counts.selectExpr(
        "node", "within", "0D AS band", "count AS n", "value AS low", "value AS high"
    )
    totals = (
        covering_nodes.join(value_counts.groupBy(*node_key).agg(*bin_stats), "node")
        .groupBy("disc", "within", "band")
        .agg(*bin_stats)
    )
    bins = totals.withColumns({"n_below": F.lit(0).cast("long"), "n_all": F.col("n")})
    needs_split = (F.col("n") > max_bin_size) & (F.col("low") < F.col("high"))
    cumulative_count = F.col("n_below") + F.sum("n").over(
        Window.partitionBy(*neighbourhood_key).orderBy("low")
    )

    final_bins, binned_values = [], []
    for level in count():
        bins = checkpoint(bins)
        final_bins.append(
            bins.where(~needs_split).select(
                *neighbourhood_key, F.lit(level).alias("level")
            )
        )
        binned_values.append(value_counts.withColumn("level", F.lit(level)))
        target_width = (
            bins.where(needs_split)
            .agg(F.max(F.col("high") / _BANDS - F.col("low") / _BANDS))
            .first()[0]
        )
        if target_width is None:
            break
        # The width is a power of two, so the remainder is exact and a sub-bin never spans two bins.
        sub_bin = F.col("low") - F.col("low") % math.ldexp(
            1.0, math.frexp(max(target_width, math.ulp(0)))[1] - 1
        )
        histogram = F.collect_list(F.struct("part", "n", "low", "high")).alias("parts")
        histograms = (
            value_counts.groupBy(*node_key, sub_bin.alias("part"))
            .agg(*bin_stats)
            .groupBy(*node_key)
            .agg(histogram)
        )
        bins = (
            expand_to_nodes(bins.where(needs_split).select(*neighbourhood_key))
            .join(histograms, node_key)
            .select(*neighbourhood_key, F.inline("parts"))
            .groupBy(*neighbourhood_key, "part")
            .agg(*bin_stats)
            .withColumns(
                {"n_below": cumulative_count - F.col("n"), "band": F.col("part")}
            )
            .where("n_below < n_all DIV 2 + 2 AND n_below + n >= n_all DIV 2")
        )
        value_counts = value_counts.withColumn("band", sub_bin)

    candidate_values = expand_to_nodes(union_all(final_bins)).join(
        union_all(binned_values), [*node_key, "level"]
    )
    ranked_values = candidate_values.withColumn(
        "past", cumulative_count - F.expr("n_all DIV 2")
    )
    median_exprs = (
        F.min(F.when(F.col("past") >= offset, F.col("low"))).alias(f"middle_{offset}")
        for offset in range(3)
    )
    return ranked_values.groupBy("disc", "within", "n_all").agg(*median_exprs)


def _find_nodes_within_radius(tree: CellTree, radius_km: float) -> DataFrame:
    """For each location, find disjoint ``nodes`` covering exactly the locations within the radius, hashed as ``disc``.

    Only boundary cells are expanded, so the node count grows with the square root of the number of locations covered.
    """
    is_contained = F.col("far_km") <= radius_km
    candidates = tree.candidates(tree.places(), radius_km)
    covering_nodes = []
    for _ in range(tree.depth):
        candidates = checkpoint(candidates)
        covering_nodes.append(candidates.where(is_contained))
        candidates = tree.children(candidates.where(~is_contained), radius_km)
    return (
        union_all([*covering_nodes, candidates])
        .groupBy(*ORIGIN_COLUMNS)
        .agg(F.sort_array(F.collect_list("node")))
        .toDF(*LOCATION_COLUMNS, "nodes")
        .withColumn("disc", F.md5(F.array_join("nodes", " ")))
    )
