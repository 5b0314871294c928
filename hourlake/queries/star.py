"""Current readings, the hourly facts and their dimensions."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from hourlake.feeds import AQ, WEATHER, Feed
from hourlake.operators.coverage import fact_times
from hourlake.operators.dimensions import build_wide_view
from hourlake.operators.facts import hourly_facts, build_deduplicated_facts
from hourlake.operators.versions import current_by_row_version, get_current_readings
from hourlake.plans.star import publish_facts, publish_thresholds, publish_times
from hourlake.queries.sql_parts import (
    ALL_MEASURES,
    CALENDAR_COLUMNS,
    CONVERTED_COLUMNS,
    expand_template,
    facts,
    newest,
    versioned,
)
from hourlake.sources.data_folder import DataFolder
from hourlake.sources.lake import create_temp_lake
from hourlake.sources.workspace import materialize_with_scratch


def newest_by_row_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each site-day's latest weather readings by row version, as in the legacy schema."""
    return current_by_row_version(DataFolder(spark, data_dir).stored(WEATHER).readings)


NEWEST_BY_ROW_VERSION_SQL = """
SELECT * FROM weather_hourly
QUALIFY source_file_timestamp = max(source_file_timestamp) OVER (
    PARTITION BY site_id, time::DATE)"""


def current_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weather readings from each site-day's latest file."""
    return get_current_readings(DataFolder(spark, data_dir).stored(WEATHER))


CURRENT_WEATHER_SQL = f"""
SELECT * RENAME (version AS source_file_timestamp) FROM {newest(versioned(WEATHER), "true")}"""


def current_aq(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the air-quality readings from each site-day's latest file."""
    return get_current_readings(DataFolder(spark, data_dir).stored(AQ))


CURRENT_AQ_SQL = f"""
SELECT * RENAME (version AS source_file_timestamp) FROM {newest(versioned(AQ), "true")}"""


def published_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the hourly facts from the stored readings."""
    return publish_facts(
        DataFolder(spark, data_dir).all_stored(), create_temp_lake(spark)
    )


PUBLISHED_FACTS_SQL = f"SELECT * FROM {facts(versioned)}"


def past_facts(
    spark: SparkSession, data_dir: str, as_of: datetime = datetime(2026, 12, 1, 12)
) -> DataFrame:
    """Return a point-in-time snapshot of the hourly facts at ``as_of`` (UTC)."""
    stored_feeds = DataFolder(spark, data_dir).all_stored()
    return materialize_with_scratch(
        spark, lambda scratch: hourly_facts(stored_feeds, as_of=as_of, scratch=scratch)
    )


PAST_FACTS_SQL = (
    f"""SELECT * FROM {facts(versioned, "version <= '2026-12-01 12:00:00'")}"""
)


def converted_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly facts in Celsius and km/h, so sites fetched in other units score correctly."""
    data = DataFolder(spark, data_dir)
    stored_feeds = data.all_stored()
    units = data.units()
    return materialize_with_scratch(
        spark, lambda scratch: hourly_facts(stored_feeds, units=units, scratch=scratch)
    )


def _converted_sql(feed: Feed) -> str:
    if feed != WEATHER:
        return versioned(feed)
    return f"""(SELECT * REPLACE ({CONVERTED_COLUMNS})
        FROM {versioned(feed)} LEFT JOIN file_units USING (_source_file))"""


CONVERTED_FACTS_SQL = f"SELECT * FROM {facts(_converted_sql)}"


def keyed_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the facts to one row per site and hour, for consumers that need a unique key."""
    return build_deduplicated_facts(DataFolder(spark, data_dir).all_stored())


def _single_file_per_day_sql(feed: Feed) -> str:
    return f"""(
    SELECT site_id, time, _source_file AS {feed.name}_file, {expand_template("max(@) AS @", feed.measures)}
    FROM (FROM {newest(versioned(feed))}
          QUALIFY _source_file = min(_source_file) OVER (PARTITION BY site_id, time::DATE))
    GROUP BY ALL)"""


KEYED_FACTS_SQL = f"""
SELECT site_id, time, {ALL_MEASURES},
       surface_pressure - lag(surface_pressure) OVER (PARTITION BY site_id ORDER BY time)
           AS surface_pressure_delta,
       weather_file, aq_file
FROM {_single_file_per_day_sql(WEATHER)} w JOIN {_single_file_per_day_sql(AQ)} a USING (site_id, time)"""


def published_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the time dimension: the calendar attributes of every hour that has a fact."""
    return publish_times(
        fact_times(DataFolder(spark, data_dir).all_stored()), create_temp_lake(spark)
    )


PUBLISHED_TIMES_SQL = (
    f"SELECT DISTINCT time, {CALENDAR_COLUMNS} FROM {facts(versioned)}"
)


def published_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the thresholds dimension: the built-in profile and the user-defined ones."""
    return publish_thresholds(
        DataFolder(spark, data_dir).profiles(), create_temp_lake(spark)
    )


PUBLISHED_THRESHOLDS_SQL = """
SELECT * FROM threshold_profiles WHERE thresholds_id <> 'trapezoid'
UNION ALL
-- The bounds of the built-in profile, in the order of the table's columns.
SELECT 'trapezoid', 10, 15, 22, 26, 15, 22, 1010, 1020, 1020, 1030, -5, 3, 3, 5, 25, 100, 0, 25,
       50, 90, 0, 50, 30, 40, 60, 80, 40, 60, 0, 12, 19, 39, 12, 19"""


def wide_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich every history row with its calendar attributes and its site's threshold profile."""
    data = DataFolder(spark, data_dir)
    return build_wide_view(data.history.read(), data.sites(), data.profiles())


WIDE_HISTORY_SQL = f"""
SELECT site_id, time, {ALL_MEASURES}, {CALENDAR_COLUMNS},
       s.thresholds_id, p.* EXCLUDE (thresholds_id)
FROM hourly_history LEFT JOIN sites s USING (site_id)
LEFT JOIN threshold_profiles p ON p.thresholds_id = s.thresholds_id"""
