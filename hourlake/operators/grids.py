"""Operators for the feeds' grid points and for interpolation onto a regular grid for maps."""

from math import degrees, sin

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    avg,
    ceil,
    coalesce,
    col,
    cos,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    radians,
    sequence,
    to_date,
    when,
)

from hourlake.functions.geo import EARTH_RADIUS, haversine_distance
from hourlake.operators.components import find_component_roots
from hourlake.operators.groups import with_group_summary
from hourlake.operators.neighbours import POINT_COLUMNS, knn_join
from hourlake.sources.workspace import ScratchDir


def match_grid_points(
    weather: DataFrame, aq: DataFrame, radius: float = 25_000
) -> DataFrame:
    """Match each weather grid point to the nearest air-quality one within ``radius`` metres."""
    points = (
        weather.dropna(subset=POINT_COLUMNS)
        .groupBy(*POINT_COLUMNS)
        .agg(count("*").alias("files"))
    )
    targets = aq.select(*POINT_COLUMNS).dropna().distinct()
    matches = knn_join(points, targets, 1, radius, tie_break=POINT_COLUMNS)
    return points.join(matches, POINT_COLUMNS, "left").select(
        *POINT_COLUMNS,
        "files",
        col("target.latitude").alias("aq_latitude"),
        col("target.longitude").alias("aq_longitude"),
        "distance_m",
    )


def group_sites_by_grid_point(metadata: DataFrame, scratch: ScratchDir) -> DataFrame:
    """Group the sites that share a feed's grid point, directly or transitively.

    ``metadata`` holds all feeds, identified by the ``feed`` column. Each grid point is represented
    by its minimum site ID, and a site's ``home`` is its minimum representative. Connected
    components are computed only over the representatives, which are far fewer than the sites.
    Each site is then assigned to the component of its ``home``.
    """
    point_keys = ["feed", *POINT_COLUMNS]
    site_points = scratch.save(metadata.select(*point_keys, "site_id").distinct())
    summarized = with_group_summary(site_points.dropna(), point_keys, "site_id")
    representatives = summarized.select("site_id", col("smallest").alias("node"))
    min_representatives = scratch.save(
        representatives.unionByName(
            site_points.select("site_id", col("site_id").alias("node"))
        )
        .groupBy("site_id")
        .agg(F.min("node").alias("home"))
    )
    edges = (
        representatives.join(min_representatives, "site_id")
        .filter("node > home")
        .withColumnRenamed("home", "parent")
    )
    roots = find_component_roots(edges, scratch).toDF("home", "root")

    members = min_representatives.join(roots, "home", "left").withColumn(
        "group_id", coalesce("root", "home")
    )
    grouped = with_group_summary(members, ["group_id"], "site_id")
    return grouped.select("site_id", "group_id", col("size").alias("group_sites"))


def grid_nodes_within_radius(sites: DataFrame, step: float, radius: float) -> DataFrame:
    """Pair each site with the nodes of a ``step``-degree grid within ``radius`` metres.

    Candidate nodes come from the site's bounding box. Longitudes wrap to [-180, 180), so
    ``step`` must divide 180.
    """
    latitude = col("latitude")
    longitude = col("longitude")
    angular_radius = (radius + 1) / EARTH_RADIUS
    max_row = int(90 / step)
    num_columns = round(360 / step)
    south = greatest(floor((latitude - degrees(angular_radius)) / step), lit(-max_row))
    north = least(ceil((latitude + degrees(angular_radius)) / step), lit(max_row))
    half_width = when(F.abs(latitude) + degrees(angular_radius) >= 90, 180.0).otherwise(
        F.degrees(asin(sin(angular_radius) / cos(radians(latitude))))
    )
    west = floor((longitude - half_width) / step)
    east = least(ceil((longitude + half_width) / step), west + num_columns - 1)
    node_coords = {
        "node_latitude": col("row") * step,
        "node_longitude": (
            pmod(col("column") + num_columns // 2, num_columns) - num_columns // 2
        )
        * step,
    }
    return (
        sites.withColumn("row", explode(sequence(south, north)))
        .withColumn("column", explode(sequence(west, east)))
        .withColumns(
            node_coords
            | {
                "distance_m": haversine_distance(
                    latitude, longitude, *node_coords.values()
                )
            }
        )
        .filter(col("distance_m") <= radius)
        .select("site_id", *node_coords, "distance_m")
    )


def interpolate_daily_grid(
    hours: DataFrame,
    sites: DataFrame,
    measure: str,
    step: float = 0.25,
    radius: float = 30_000,
    min_distance: float = 1_000,
) -> DataFrame:
    """Interpolate daily site means onto a regular grid, weighted by inverse squared distance."""
    daily_means = (
        hours.filter(col(measure).isNotNull())
        .groupBy("site_id", to_date("time").alias("day"))
        .agg(avg(measure).alias("value"))
    )
    weight = F.pow(greatest("distance_m", lit(min_distance)), -2)
    weights = grid_nodes_within_radius(sites, step, radius).withColumn("weight", weight)
    return (
        daily_means.join(weights, "site_id")
        .groupBy("day", "node_latitude", "node_longitude")
        .agg(
            count("*").alias("sites"),
            (F.sum(col("weight") * col("value")) / F.sum("weight")).alias(measure),
        )
    )
