"""Geospatial queries over sites and grid points."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from hourlake.feeds import AQ, WEATHER
from hourlake.operators import fetches, grids
from hourlake.operators.quality import find_neighbour_outliers
from hourlake.queries.sql_parts import (
    ALL_METADATA,
    DEDUPLICATED_HOURS,
    haversine_metres,
)
from hourlake.sources.data_folder import DataFolder
from hourlake.sources.workspace import materialize_with_scratch


def grid_point_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each site's grid point history, to trace series discontinuities to a moved point."""
    return fetches.grid_point_periods(DataFolder(spark, data_dir).stacked_metadata())


GRID_POINT_PERIODS_SQL = f"""
WITH marked AS (
    SELECT *, [latitude, longitude] IS DISTINCT FROM lag([latitude, longitude]) OVER (
                  PARTITION BY feed, site_id ORDER BY source_file_timestamp, _source_file) AS moved
    FROM {ALL_METADATA}
    WHERE source_file_timestamp IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL),
numbered AS (
    SELECT *, (sum(moved::INTEGER) OVER (
        PARTITION BY feed, site_id ORDER BY source_file_timestamp, _source_file))::INTEGER AS period
    FROM marked)
SELECT feed, site_id, period, latitude, longitude, max(elevation) AS elevation,
       min(source_file_timestamp) AS valid_from,
       lead(valid_from) OVER (PARTITION BY feed, site_id ORDER BY period) AS valid_to,
       count(*) AS files
FROM numbered GROUP BY feed, site_id, period, latitude, longitude"""


def nearest_aq_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each weather grid point to the nearest air-quality grid point within 25 km."""
    data = DataFolder(spark, data_dir)
    return grids.match_grid_points(
        data.stored(WEATHER).metadata, data.stored(AQ).metadata
    )


NEAREST_AQ_POINTS_SQL = f"""
WITH points AS (
    SELECT feed, latitude, longitude, count(*) AS files FROM {ALL_METADATA}
    WHERE latitude IS NOT NULL AND longitude IS NOT NULL GROUP BY ALL)
SELECT w.latitude, w.longitude, w.files, a.latitude AS aq_latitude, a.longitude AS aq_longitude,
       CASE WHEN a.feed IS NOT NULL THEN {haversine_metres("w", "a")} END AS distance_m
FROM points w LEFT JOIN points a ON a.feed = 'aq' AND {haversine_metres("w", "a")} <= 25000
WHERE w.feed = 'weather'
QUALIFY row_number() OVER (
    PARTITION BY w.latitude, w.longitude ORDER BY distance_m, a.latitude, a.longitude) = 1"""


def site_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group sites that share grid points and are therefore not independent sources."""
    metadata_df = DataFolder(spark, data_dir).stacked_metadata()
    return materialize_with_scratch(
        spark, partial(grids.group_sites_by_grid_point, metadata_df)
    )


SITE_GROUPS_SQL = f"""
WITH RECURSIVE uses AS (SELECT DISTINCT feed, site_id, latitude, longitude FROM {ALL_METADATA}),
reached(site_id, other) AS (
    SELECT site_id, site_id FROM uses
    UNION
    SELECT r.site_id, b.site_id
    FROM reached r JOIN uses a ON a.site_id = r.other JOIN uses b USING (feed, latitude, longitude))
SELECT site_id, min(other) AS group_id, count(*) AS group_sites FROM reached GROUP BY site_id"""


def temperature_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find temperatures more than 8 degrees from the same-hour median of the five nearest sites."""
    data = DataFolder(spark, data_dir)
    return find_neighbour_outliers(
        data.hours(), data.sites(), "temperature_2m", tolerance=8
    )


TEMPERATURE_OUTLIERS_SQL = f"""
WITH known AS (FROM {DEDUPLICATED_HOURS} WHERE temperature_2m IS NOT NULL),
near AS (
    SELECT a.site_id, b.site_id AS other FROM sites a JOIN sites b
        ON a.site_id <> b.site_id AND {haversine_metres("a", "b")} <= 25000
    QUALIFY row_number() OVER (PARTITION BY a.site_id ORDER BY {haversine_metres("a", "b")}, b.site_id) <= 5)
SELECT h.site_id, h.time, h.temperature_2m, count(*) AS neighbours,
       median(o.temperature_2m) AS neighbour_median,
       round(h.temperature_2m - neighbour_median, 2) AS deviation
FROM known h JOIN near USING (site_id) JOIN known o ON o.site_id = other AND o.time = h.time
GROUP BY 1, 2, 3 HAVING neighbours >= 2 AND abs(deviation) > 8"""


def daily_temperature_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate the sites' daily mean apparent temperature onto a quarter-degree grid."""
    data = DataFolder(spark, data_dir)
    return grids.interpolate_daily_grid(
        data.hours(), data.sites(), "apparent_temperature"
    )


DAILY_TEMPERATURE_MAP_SQL = f"""
WITH parallels AS MATERIALIZED (
    SELECT site_id, i / 4 AS latitude FROM sites JOIN range(-360, 361) r(i)
        ON abs(i / 4 - latitude) < 1),
nodes AS (SELECT site_id, latitude, unnest(range(-720, 720)) / 4 AS longitude FROM parallels),
reach AS (
    SELECT n.*, 1 / pow(greatest({haversine_metres("s", "n")}, 1000), 2) AS weight
    FROM sites s JOIN nodes n USING (site_id) WHERE {haversine_metres("s", "n")} <= 30000),
means AS (SELECT site_id, time::DATE AS day, avg(apparent_temperature) AS value
          FROM {DEDUPLICATED_HOURS} GROUP BY ALL HAVING value IS NOT NULL)
SELECT day, latitude AS node_latitude, longitude AS node_longitude, count(*) AS sites,
       sum(weight * value) / sum(weight) AS apparent_temperature
FROM means JOIN reach USING (site_id) GROUP BY ALL"""
