"""Queries for revision history, backfill outcomes and remaining coverage gaps per site and day."""

from pyspark.sql import DataFrame, SparkSession

from hourlake.feeds import AQ, WEATHER
from hourlake.operators import coverage
from hourlake.operators.requests import request_outcomes
from hourlake.operators.revisions import (
    preview_merge_outcomes,
    revision_errors,
    fit_temperature_corrections,
)
from hourlake.queries.sql_parts import (
    CURRENT_READINGS,
    USABLE_READINGS,
    VALID_REQUESTS,
    both_feeds,
    flattened,
    unpivot,
    versioned,
)
from hourlake.sources.data_folder import DataFolder


def feed_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count matched and unmatched hours between the feeds' current readings per site and day."""
    return coverage.daily_coverage(DataFolder(spark, data_dir).all_stored())


FEED_COVERAGE_SQL = f"""
SELECT site_id, time::DATE AS day,
       count(*) FILTER (weather IS NOT NULL AND aq IS NOT NULL) AS matched_hours,
       count(*) FILTER (aq IS NULL) AS weather_only_hours,
       count(*) FILTER (weather IS NULL) AS aq_only_hours,
       max(weather) AS weather_version, max(aq) AS aq_version
FROM (SELECT site_id, time, max(version) FILTER (feed = 'weather') AS weather,
             max(version) FILTER (feed = 'aq') AS aq
      FROM {CURRENT_READINGS} GROUP BY ALL)
GROUP BY ALL"""


def ranges_to_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each site's date ranges with missing or incomplete facts."""
    return coverage.find_incomplete_ranges(feed_coverage(spark, data_dir))


RANGES_TO_BACKFILL_SQL = f"""
WITH covered AS ({FEED_COVERAGE_SQL}),
calendar AS (
    SELECT site_id, unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day
    FROM covered GROUP BY site_id),
incomplete AS (
    SELECT site_id, day, 24 - coalesce(matched_hours, 0) AS missing,
           day - (row_number() OVER (PARTITION BY site_id ORDER BY day))::INTEGER AS run
    FROM calendar LEFT JOIN covered USING (site_id, day) WHERE coalesce(matched_hours, 0) < 24)
SELECT site_id, min(day) AS start_date, max(day) AS end_date, count(*) AS days,
       sum(missing)::BIGINT AS missing_hours
FROM incomplete GROUP BY site_id, run"""


def backfill_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each backfill request and count the requested days fetched since it was made."""
    data = DataFolder(spark, data_dir)
    return request_outcomes(data.requests(), data.all_stored())


BACKFILL_OUTCOMES_SQL = f"""
WITH judged AS (
    SELECT request_id, last_day - first_day + 1 AS requested_days,
           (SELECT count(*) FROM (
                SELECT day FROM {USABLE_READINGS} u
                WHERE u.site_id = r.site_id AND day BETWEEN first_day AND last_day
                  AND version >= requested_at
                GROUP BY day HAVING count(DISTINCT feed) = 2)) AS served_days
    FROM {VALID_REQUESTS} r)
SELECT request_id, site_id,
       CASE WHEN requested_days IS NULL THEN 'invalid' WHEN served_days = requested_days THEN 'done'
            WHEN served_days = 0 THEN 'open' ELSE 'incomplete' END AS status,
       requested_days, served_days
FROM backfill_requests LEFT JOIN judged USING (request_id)"""


def pending_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the days a refresh would insert, replace, duplicate or skip per pending document."""
    data = DataFolder(spark, data_dir)
    return preview_merge_outcomes(data.all_stored(), data.all_documents())


PENDING_DOCUMENTS_SQL = f"""
WITH offered AS (
    SELECT DISTINCT feed, _source_file, site_id, time::DATE AS day, version
    FROM {both_feeds(flattened)} WHERE time IS NOT NULL AND version IS NOT NULL),
held AS (SELECT feed, site_id, day, max(version) AS held FROM {USABLE_READINGS} GROUP BY ALL),
best AS (SELECT feed, site_id, day, max(version) AS best FROM offered GROUP BY ALL)
SELECT feed, _source_file, site_id,
       count(*) FILTER (version = best AND held IS NULL) AS new_days,
       count(*) FILTER (version = best AND version > held) AS replacing_days,
       count(*) FILTER (version = best AND version = held) AS tied_days,
       count(*) FILTER (version < best OR version < held) AS outdated_days
FROM offered JOIN best USING (feed, site_id, day) LEFT JOIN held USING (feed, site_id, day)
GROUP BY ALL"""


def day_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the version history of each site-day, with each version's validity period."""
    return coverage.version_history(DataFolder(spark, data_dir).all_stored())


DAY_VERSIONS_SQL = f"""
SELECT feed, site_id, day, version AS valid_from, lead(version) OVER by_age AS valid_to,
       (row_number() OVER by_age)::INTEGER AS revision,
       count(DISTINCT _source_file) AS files, count(*) AS readings, count(DISTINCT time) AS hours
FROM {USABLE_READINGS} GROUP BY feed, site_id, day, version
WINDOW by_age AS (PARTITION BY feed, site_id, day ORDER BY version)"""


def lost_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hours dropped when a newer file with fewer hours replaced their day."""
    return coverage.find_dropped_hours(DataFolder(spark, data_dir).all_stored())


LOST_HOURS_SQL = f"""
SELECT feed, site_id, time, max(version) OVER (PARTITION BY feed, site_id, day) AS winning_version,
       version AS last_version, _source_file AS last_file
FROM {USABLE_READINGS}
QUALIFY last_version < winning_version
    AND row_number() OVER (
        PARTITION BY feed, site_id, time ORDER BY version DESC, _source_file) = 1"""


def first_forecast_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the error of first forecasts against their latest revisions per site and measure."""
    return revision_errors(DataFolder(spark, data_dir).all_stored())


FIRST_FORECAST_ERRORS_SQL = f"""
WITH stated AS (
    SELECT site_id, time, measure, version, max(value) AS value
    FROM {unpivot(
        USABLE_READINGS,
        "measure",
        ["relative_humidity_2m", "surface_pressure", "cloud_cover", "uv_index", *AQ.measures],
    )}
    WHERE value IS NOT NULL GROUP BY ALL),
errors AS (
    SELECT site_id, measure, arg_min(value, version) - arg_max(value, version) AS error
    FROM stated GROUP BY site_id, time, measure HAVING count(*) > 1)
SELECT site_id, measure, count(*) AS hours, avg(error) AS bias, avg(abs(error)) AS mae,
       sqrt(avg(error * error)) AS rmse
FROM errors GROUP BY ALL"""


def bias_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear regression per site to predict the final temperature from the first forecast."""
    data = DataFolder(spark, data_dir)
    return fit_temperature_corrections(data.stored(WEATHER), data.units())


BIAS_CORRECTIONS_SQL = f"""
WITH stated AS (
    SELECT site_id, time, version, max(temperature_2m) AS value
    FROM {versioned(WEATHER)} JOIN file_units USING (_source_file)
    WHERE temperature_2m_unit = '°C' AND time IS NOT NULL AND temperature_2m IS NOT NULL
    GROUP BY ALL),
points AS (
    SELECT site_id, arg_min(value, version) AS x, arg_max(value, version) AS y
    FROM stated GROUP BY site_id, time HAVING count(*) > 1),
lines AS (
    SELECT site_id, count(*) AS pairs, regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept
    FROM points GROUP BY site_id HAVING pairs >= 24 AND count(DISTINCT x) > 1)
SELECT site_id, pairs, slope, intercept, sqrt(avg(pow(y - x, 2))) AS rmse_before,
       sqrt(avg(pow(y - slope * x - intercept, 2))) AS rmse_after
FROM points JOIN lines USING (site_id) GROUP BY ALL"""
