"""An exact k-nearest-neighbour join on the sphere that scales near-linearly in dense areas."""

from collections.abc import Sequence
from math import ceil, log2

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    floor,
    least,
    lit,
    pmod,
    sequence,
    sqrt,
    struct,
    when,
)

from hourlake.functions.geo import to_cartesian, haversine_distance
from hourlake.functions.reshape import alias_columns
from hourlake.operators.groups import join_grouped

POINT_COLUMNS = ["latitude", "longitude"]
AXES = ("x", "y", "z")
CELL_KEYS = ["edge", *[f"cell_{axis}" for axis in AXES]]

# Distances are compared in whole metres, so a target this much further away can still tie.
TIE_MARGIN = 1.5


def knn_join(
    points: DataFrame,
    targets: DataFrame,
    k: int,
    radius: float,
    tie_break: Sequence[str],
) -> DataFrame:
    """Find the ``k`` nearest targets within ``radius`` metres of each distinct point.

    Returns the point's coordinates, the target's row as struct ``target``, and ``distance_m``.
    Equidistant targets are ordered by their ``tie_break`` columns.

    A single grid with radius-sized cells would effectively cross join the points in a dense area.
    Instead, targets are indexed in a multi-resolution grid of cubic cells from one metre up, and
    each point selects the smallest enclosing cell with at least ``k`` targets. That cell's farthest
    corner bounds the distance to the k-th neighbour, so points in dense areas search a few metres
    and only isolated points search the full radius.
    """
    cell_sizes = [2**level for level in range(ceil(log2(radius + TIE_MARGIN)) + 1)]
    index = _assign_cells(
        _limit_targets_per_position(targets, k, tie_break), cell_sizes
    )
    dense_cells = index.groupBy(*CELL_KEYS).count().filter(col("count") >= k)
    search_cells = _cells_to_search(points, dense_cells, cell_sizes, radius)

    target = col("target")
    offsets = [col(axis) - col(f"target_{axis}") for axis in AXES]
    distance = haversine_distance(
        col("latitude"), col("longitude"), target["latitude"], target["longitude"]
    )
    tie_break_cols = [target[column] for column in tie_break]
    distance_window = Window.partitionBy(*POINT_COLUMNS).orderBy(
        "distance_m", *tie_break_cols
    )
    return (
        search_cells.join(
            index.withColumnsRenamed({axis: f"target_{axis}" for axis in AXES}),
            CELL_KEYS,
        )
        .filter(sqrt(sum(offset * offset for offset in offsets)) <= col("reach"))
        .select(*POINT_COLUMNS, "target", distance.alias("distance_m"))
        .withColumn("_place", F.row_number().over(distance_window))
        .filter((col("_place") <= k) & (col("distance_m") <= radius))
        .drop("_place")
    )


def _limit_targets_per_position(
    targets: DataFrame, k: int, tie_break: Sequence[str]
) -> DataFrame:
    """Keep the first ``k`` targets per position, as the rest can never rank in the top ``k``."""
    row_number = F.row_number().over(
        Window.partitionBy(*POINT_COLUMNS).orderBy(*tie_break)
    )
    top_k = _with_cartesian(
        targets.withColumn("_place", row_number).filter(col("_place") <= k)
    )
    return top_k.select(*AXES, struct(*targets.columns).alias("target"))


def _cells_to_search(
    points: DataFrame, dense_cells: DataFrame, cell_sizes: list[int], radius: float
) -> DataFrame:
    """Return one row per position and candidate cell, with the Euclidean search radius ``reach``."""
    cell_size = col("own_edge")
    half_size = cell_size / 2
    far_face_distances = [
        half_size + F.abs(pmod(axis, cell_size) - half_size) for axis in AXES
    ]
    far_corner_distance = sqrt(
        sum(distance * distance for distance in far_face_distances)
    )
    search_cells = (
        _assign_cells(
            _with_cartesian(points.select(*POINT_COLUMNS).distinct()), cell_sizes[:-1]
        )
        .transform(join_grouped, dense_cells, CELL_KEYS, "left")
        .groupBy(*POINT_COLUMNS, *AXES)
        .agg(F.min(when(col("count").isNotNull(), col("edge"))).alias("own_edge"))
        .withColumn("reach", least(far_corner_distance, lit(radius)) + TIE_MARGIN)
        .withColumn("edge", coalesce(cell_size * 2, lit(cell_sizes[-1])))
    )
    for axis in AXES:
        low = _cell_index(col(axis) - col("reach"))
        high = _cell_index(col(axis) + col("reach"))
        search_cells = search_cells.withColumn(
            f"cell_{axis}", explode(sequence(low, high))
        )
    return search_cells


def _with_cartesian(points: DataFrame) -> DataFrame:
    return points.withColumns(to_cartesian(col("latitude"), col("longitude")))


def _cell_index(coordinate: Column) -> Column:
    return floor(coordinate / col("edge"))


def _assign_cells(points: DataFrame, cell_sizes: list[int]) -> DataFrame:
    """Return one row per point and cell size, with the indices of the enclosing cell."""
    exploded = points.withColumn("edge", explode(lit(cell_sizes)))
    return exploded.select(
        "*", *alias_columns({f"cell_{axis}": _cell_index(col(axis)) for axis in AXES})
    )


def neighbouring_sites(sites: DataFrame, k: int, radius: float) -> DataFrame:
    """Pair each ``site_id`` with its ``k`` nearest sites (``neighbour_id``) within ``radius``."""
    site_points = sites.select("site_id", *POINT_COLUMNS)
    neighbour_id = col("target.site_id")
    distance_window = Window.partitionBy("site_id").orderBy(
        "distance_m", "neighbour_id"
    )
    return (
        join_grouped(
            site_points,
            knn_join(site_points, site_points, k + 1, radius, ["site_id"]),
            POINT_COLUMNS,
        )
        .filter(neighbour_id != col("site_id"))
        .withColumn("neighbour_id", neighbour_id)
        .withColumn("_place", F.row_number().over(distance_window))
        .filter(col("_place") <= k)
        .select("site_id", "neighbour_id")
    )
