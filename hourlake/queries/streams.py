"""Streaming queries that replay a stored table and return the final state of their output."""

from pyspark.sql import DataFrame, SparkSession

from hourlake.feeds import FEEDS, WEATHER
from hourlake.queries.sql_parts import (
    DEDUPLICATED_HOURS,
    ROUTED_FILES,
    with_optimal_flag,
    facts,
    flattened,
    newest,
)
from hourlake.sources.data_folder import DataFolder
from hourlake.sources.lake import create_temp_lake
from hourlake.streaming.alerts import maintain_pressure_alerts
from hourlake.streaming.monitors import monitor_file_arrivals, track_readiness
from hourlake.streaming.revisions import maintain_current_readings, maintain_facts
from hourlake.streaming.tiles import maintain_district_tiles


def revised_weather(
    spark: SparkSession, data_dir: str, num_batches: int = 3
) -> DataFrame:
    """Upsert the weather documents in micro-batches and return the current readings."""
    documents = DataFolder(spark, data_dir).documents(WEATHER).replay(num_batches)
    return maintain_current_readings(documents, WEATHER, create_temp_lake(spark)).read()


REVISED_WEATHER_SQL = f"""
SELECT * RENAME (version AS source_file_timestamp) FROM {newest(flattened(WEATHER))}"""


def streamed_facts(
    spark: SparkSession, data_dir: str, num_batches: int = 3
) -> DataFrame:
    """Apply both feeds' documents in micro-batches and return the hourly facts."""
    data = DataFolder(spark, data_dir)
    documents = {feed: data.documents(feed).replay(num_batches) for feed in FEEDS}
    return maintain_facts(documents, create_temp_lake(spark)).read()


STREAMED_FACTS_SQL = f"SELECT * FROM {facts(flattened)}"


def feed_readiness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report when both feeds had landed, or which is still pending, per site and fetch date."""
    return track_readiness(
        DataFolder(spark, data_dir).landing.stream(), create_temp_lake(spark)
    ).read()


FEED_READINESS_SQL = f"""
SELECT *,
       CASE WHEN weather_landed_at IS NOT NULL AND aq_landed_at IS NOT NULL
            THEN greatest(weather_landed_at, aq_landed_at) END AS ready_at,
       CASE WHEN weather_landed_at IS NULL THEN 'weather'
            WHEN aq_landed_at IS NULL THEN 'aq' END AS waiting_for
FROM (SELECT site_id, version::DATE AS fetch_date,
             min(landed_at) FILTER (feed = 'weather') AS weather_landed_at,
             min(landed_at) FILTER (feed = 'aq') AS aq_landed_at
      FROM {ROUTED_FILES} WHERE version IS NOT NULL GROUP BY ALL)"""


def hourly_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count files, bytes, files without a timestamp and late files per feed and arrival hour."""
    return monitor_file_arrivals(
        DataFolder(spark, data_dir).landing.stream(), create_temp_lake(spark)
    )


HOURLY_ARRIVALS_SQL = f"""
SELECT coalesce(feed, 'other') AS feed, date_trunc('hour', landed_at) AS hour_start,
       count(*) AS files, sum(strlen(body))::BIGINT AS body_bytes,
       count(*) FILTER (version IS NULL) AS undated_files,
       count(*) FILTER (epoch(landed_at - version) > 3600) AS late_files,
       trunc(max(epoch(landed_at - version)))::BIGINT AS max_delay_seconds
FROM {ROUTED_FILES} GROUP BY ALL"""


def pressure_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the site-days on which pressure fell by 5 hPa or more over 24 hours."""
    history_stream = DataFolder(spark, data_dir).history.stream()
    return maintain_pressure_alerts(history_stream, create_temp_lake(spark)).read()


PRESSURE_ALERTS_SQL = f"""
WITH sound AS (FROM {DEDUPLICATED_HOURS} WHERE surface_pressure BETWEEN 954.4 AND 1060.8)
SELECT site_id, time::DATE AS day, min(time) AS first_time, count(*) AS alert_hours,
       min(change) AS steepest_change
FROM (SELECT h.site_id, h.time, round(h.surface_pressure - d.surface_pressure, 2) AS change
      FROM sound h JOIN sound d ON d.site_id = h.site_id AND d.time = h.time - INTERVAL 24 HOUR)
WHERE change <= -5 GROUP BY ALL"""


def district_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each district's KPI tiles over a 24-hour window that slides every six hours."""
    data = DataFolder(spark, data_dir)
    return maintain_district_tiles(
        data.history.stream(), data.sites(), create_temp_lake(spark)
    ).read()


DISTRICT_TILES_SQL = f"""
SELECT district, time_bucket(INTERVAL 6 HOUR, time) - to_hours(back) AS window_start, metric,
       count(*) AS readings, count(*) FILTER (is_optimal) AS optimum_readings,
       avg(value) AS mean_value
FROM (SELECT *, unnest([0, 6, 12, 18]) AS back
      FROM {with_optimal_flag("(SELECT DISTINCT * FROM hourly_history)")})
LEFT JOIN sites USING (site_id) GROUP BY ALL"""
