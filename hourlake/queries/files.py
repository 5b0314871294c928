"""Queries for file-level units and UTC offsets, and audits of source files and fetches."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from hourlake.feeds import AQ, SOURCE_FILE_COLUMN, WEATHER
from hourlake.functions.reshape import union_feeds
from hourlake.operators import fetches, lineage, readings
from hourlake.queries.sql_parts import (
    ALL_MEASURES,
    ALL_METADATA,
    ALL_READINGS,
    CONVERTED_COLUMNS,
)
from hourlake.sources.data_folder import DataFolder
from hourlake.sources.workspace import materialize_with_scratch


def readings_with_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the readings of both feeds to the units declared in their source files."""
    data = DataFolder(spark, data_dir)
    readings_df = union_feeds(data.all_readings()).drop("source_file_timestamp")
    return readings.with_units(readings_df, data.units())


READINGS_WITH_UNITS_SQL = f"""
SELECT * EXCLUDE (source_file_timestamp)
FROM {ALL_READINGS} LEFT JOIN file_units USING (_source_file)"""


def readings_in_utc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the reading times of both feeds to UTC using each source file's offset."""
    return readings.utc_readings(DataFolder(spark, data_dir).all_stored())


READINGS_IN_UTC_SQL = f"""
SELECT feed, _source_file, r.site_id, time, utc_offset_seconds,
       time - to_seconds(utc_offset_seconds) AS time_utc, {ALL_MEASURES}
FROM {ALL_READINGS} r LEFT JOIN {ALL_METADATA} m USING (feed, _source_file)"""


def readings_in_standard_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert temperatures to °C and wind speed to km/h, as the comfort curves expect."""
    data = DataFolder(spark, data_dir)
    converted_df = readings.to_standard_units(
        data.stored(WEATHER).readings, data.units()
    )
    return converted_df.select(
        SOURCE_FILE_COLUMN, "site_id", "time", *readings.CONVERSIONS, "units_known"
    )


READINGS_IN_STANDARD_UNITS_SQL = f"""
SELECT _source_file, site_id, time,
       {CONVERTED_COLUMNS},
       coalesce(upper(trim(temperature_2m_unit)) IN ('°C', '°F')
           AND upper(trim(apparent_temperature_unit)) IN ('°C', '°F')
           AND lower(trim(wind_speed_10m_unit)) IN ('km/h', 'mp/h', 'm/s', 'kn'),
           false) AS units_known
FROM weather_hourly LEFT JOIN file_units USING (_source_file)"""


def files_with_wrong_offset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files whose single UTC offset is wrong for some readings, e.g. across a DST change."""
    return readings.find_utc_offset_mismatches(DataFolder(spark, data_dir).all_stored())


FILES_WITH_WRONG_OFFSET_SQL = f"""
WITH zoned AS MATERIALIZED (
    SELECT feed, _source_file, timezone, utc_offset_seconds, time
    FROM {ALL_READINGS} r JOIN {ALL_METADATA} m USING (feed, _source_file)
    WHERE time IS NOT NULL AND timezone IN (SELECT name FROM pg_timezone_names()))
SELECT feed, _source_file, timezone, utc_offset_seconds, count(*) AS readings,
       count(*) FILTER (shifted) AS shifted_readings,
       min(time) FILTER (shifted) AS first_shifted, max(time) FILTER (shifted) AS last_shifted
FROM (SELECT *, time <> timezone(timezone, timezone('UTC', time - to_seconds(utc_offset_seconds)))
                AS shifted
      FROM zoned)
GROUP BY ALL HAVING shifted_readings > 0"""


def incomplete_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files missing from the readings, metadata or units table, with their reading counts."""
    data = DataFolder(spark, data_dir)
    return lineage.incomplete_files(data.all_stored(), data.units())


INCOMPLETE_FILES_SQL = f"""
SELECT _source_file, least(r.site_id, m.site_id) AS site_id, coalesce(n, 0) AS readings,
       m.site_id IS NOT NULL AS has_metadata, u._source_file IS NOT NULL AS has_units
FROM (SELECT _source_file, min(site_id) AS site_id, count(*) AS n FROM {ALL_READINGS} GROUP BY 1) r
FULL JOIN (SELECT _source_file, min(site_id) AS site_id FROM {ALL_METADATA} GROUP BY 1) m
    USING (_source_file)
FULL JOIN file_units u USING (_source_file)
WHERE NOT (readings > 0 AND has_metadata AND has_units)"""


def repeated_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate files, which contain the same readings as another file for the site."""
    readings_by_feed = DataFolder(spark, data_dir).all_readings()
    return materialize_with_scratch(
        spark, partial(lineage.repeated_files, readings_by_feed)
    )


REPEATED_FILES_SQL = f"""
SELECT feed, site_id, _source_file, min(_source_file) OVER equals AS first_file,
       count(*) OVER equals AS copies, len(content) AS readings
FROM (SELECT feed, site_id, _source_file,
             list_sort(list(row(time, {ALL_MEASURES})::VARCHAR)) AS content
      FROM {ALL_READINGS} GROUP BY ALL)
WINDOW equals AS (PARTITION BY feed, site_id, content) QUALIFY copies > 1"""


def feed_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the latest fetch, longest gap and whether a daily run is overdue per site and feed."""
    data = DataFolder(spark, data_dir)
    return fetches.compute_freshness(data.sites(), data.stacked_metadata())


FEED_FRESHNESS_SQL = f"""
WITH fetched AS (
    SELECT feed, site_id, _source_file, source_file_timestamp AS version,
           nullif(epoch(version - lag(version) OVER (
               PARTITION BY feed, site_id ORDER BY version)), 0) AS gap
    FROM {ALL_METADATA})
SELECT site_id, feed, count(_source_file) AS files, files - count(version) AS undated_files,
       max(version) AS newest_version,
       floor(epoch((SELECT max(version) FROM fetched) - max(version)))::BIGINT AS age_seconds,
       floor(max(gap))::BIGINT AS longest_gap_seconds,
       coalesce(floor(epoch((SELECT max(version) FROM fetched) - max(version))) > 86400, true)
           AS is_stale
FROM (SELECT site_id, unnest(['weather', 'aq']) AS feed FROM sites)
LEFT JOIN fetched USING (feed, site_id) GROUP BY site_id, feed"""


def paired_fetches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each weather file to the same run's air-quality file, or null if that fetch failed."""
    data = DataFolder(spark, data_dir)
    return fetches.match_nearest_fetches(
        data.stored(WEATHER).metadata, data.stored(AQ).metadata
    )


PAIRED_FETCHES_SQL = """
SELECT w._source_file AS weather_file, w.site_id, w.source_file_timestamp AS weather_version,
       a._source_file AS aq_file,
       trunc(epoch(a.source_file_timestamp - w.source_file_timestamp))::BIGINT AS gap_seconds
FROM weather_metadata w LEFT JOIN aq_metadata a ON a.site_id = w.site_id
    AND abs(epoch(a.source_file_timestamp - w.source_file_timestamp)) <= 600
WHERE w.source_file_timestamp IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY w._source_file
    ORDER BY abs(epoch(a.source_file_timestamp - w.source_file_timestamp)),
             a.source_file_timestamp, a._source_file) = 1"""
