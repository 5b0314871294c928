"""Data quality checks and derived metrics for each site's hourly time series."""

from pyspark.sql import DataFrame, SparkSession

from hourlake.feeds import MEASURES
from hourlake.operators import quality, series
from hourlake.operators.scoring import metric_hours, pressure_slopes
from hourlake.operators.smoothing import smooth_pressure
from hourlake.queries.sql_parts import (
    DEDUPLICATED_HOURS,
    METRIC_HOURS,
    expand_template,
    unpivot,
    score_expr,
)
from hourlake.sources.data_folder import DataFolder

# Measures that do not naturally stay constant for long, unlike cloud cover or UV index at night.
RESTLESS_MEASURES = ("temperature_2m", "wind_speed_10m", "surface_pressure")


def pressure_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the pressure change from the previous row and over exactly 24 hours."""
    return pressure_slopes(metric_hours(DataFolder(spark, data_dir).history.read()))


PRESSURE_CHANGES_SQL = f"""
SELECT h.site_id, h.time, h.surface_pressure, h.surface_pressure_delta,
       h.surface_pressure - d.surface_pressure AS surface_pressure_delta_24h,
       {score_expr("surface_pressure_delta", "surface_pressure_delta_24h")} AS slope_score
FROM {METRIC_HOURS} h
LEFT JOIN {DEDUPLICATED_HOURS} d ON d.site_id = h.site_id AND d.time = h.time - INTERVAL 24 HOUR"""


def range_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every hour with flags for out-of-range values and pressure changes."""
    return quality.flag_out_of_range(DataFolder(spark, data_dir).hours())


RANGE_FLAGS_SQL = f"""
SELECT h.site_id, h.time,
       h.apparent_temperature NOT BETWEEN -20 AND 45 AS apparent_temperature_flag,
       h.surface_pressure NOT BETWEEN 954.4 AND 1060.8 AS surface_pressure_flag,
       h.wind_speed_10m NOT BETWEEN 0 AND 118 AS wind_speed_10m_flag,
       h.surface_pressure - p.surface_pressure NOT BETWEEN -5 AND 5 AS pressure_1h_flag,
       h.surface_pressure - d.surface_pressure NOT BETWEEN -40 AND 40 AS pressure_24h_flag,
       coalesce(apparent_temperature_flag OR surface_pressure_flag OR wind_speed_10m_flag
                OR pressure_1h_flag OR pressure_24h_flag, false) AS any_flag
FROM {DEDUPLICATED_HOURS} h
LEFT JOIN {DEDUPLICATED_HOURS} p ON p.site_id = h.site_id AND p.time = h.time - INTERVAL 1 HOUR
LEFT JOIN {DEDUPLICATED_HOURS} d ON d.site_id = h.site_id AND d.time = h.time - INTERVAL 24 HOUR"""


def stuck_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of 12 or more hours where a measure is constant, which suggests a stuck feed."""
    return quality.find_stuck_values(
        DataFolder(spark, data_dir).hours(), RESTLESS_MEASURES
    )


STUCK_VALUES_SQL = f"""
SELECT site_id, measure, min(time) AS start_time, max(time) AS end_time, count(*) AS hours, value
FROM (SELECT *, time - to_hours(row_number() OVER (
                    PARTITION BY site_id, measure, value ORDER BY time)) AS run
      FROM {unpivot(DEDUPLICATED_HOURS, "measure", RESTLESS_MEASURES)} WHERE value IS NOT NULL)
GROUP BY site_id, measure, value, run HAVING count(*) >= 12"""


def unbroken_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add rows for missing hours in each site's series and interpolate across short gaps."""
    return series.fill_gaps(DataFolder(spark, data_dir).hours())


UNBROKEN_HOURS_SQL = f"""
WITH known AS (FROM {unpivot(DEDUPLICATED_HOURS, "measure", MEASURES)} WHERE value IS NOT NULL),
grid AS (
    SELECT *, unnest([{expand_template("'@'", MEASURES)}]) AS measure
    FROM (SELECT site_id, unnest(generate_series(min(time), max(time), INTERVAL 1 HOUR)) AS time
          FROM hourly_history GROUP BY site_id)),
cells AS (
    SELECT g.*, a.time < g.time AND b.time - a.time <= INTERVAL 6 HOUR AS bridged,
           CASE WHEN a.time = g.time THEN a.value WHEN bridged THEN
               a.value + (b.value - a.value) * epoch(g.time - a.time) / epoch(b.time - a.time)
           END AS value
    FROM grid g
    ASOF LEFT JOIN known a ON a.site_id = g.site_id AND a.measure = g.measure AND a.time <= g.time
    ASOF LEFT JOIN known b ON b.site_id = g.site_id AND b.measure = g.measure AND b.time > g.time)
SELECT site_id, time, {expand_template("max(value) FILTER (measure = '@') AS @", MEASURES)},
       EXISTS (FROM hourly_history h WHERE h.site_id = c.site_id AND h.time = c.time)
           AS was_present,
       (count(*) FILTER (bridged))::INTEGER AS filled_measures
FROM cells c GROUP BY site_id, time"""


def rolling_air(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rolling 24-hour mean of PM2.5 and 8-hour mean of ozone."""
    return series.compute_rolling_means(
        DataFolder(spark, data_dir).hours(), {"pm2_5": 24, "ozone": 8}
    )


ROLLING_AIR_SQL = f"""
SELECT site_id, time,
       avg(pm2_5) OVER one_day AS pm2_5_24h, count(pm2_5) OVER one_day AS pm2_5_hours,
       avg(ozone) OVER eight_hours AS ozone_8h, count(ozone) OVER eight_hours AS ozone_hours
FROM {DEDUPLICATED_HOURS}
WINDOW one_day AS (PARTITION BY site_id ORDER BY time RANGE INTERVAL 23 HOUR PRECEDING),
       eight_hours AS (PARTITION BY site_id ORDER BY time RANGE INTERVAL 7 HOUR PRECEDING)"""


def temperature_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute temperature anomalies against each site's same-hour mean over the prior two weeks."""
    return series.compute_anomalies(
        DataFolder(spark, data_dir).hours(), "temperature_2m"
    )


TEMPERATURE_ANOMALIES_SQL = f"""
WITH known AS (FROM {DEDUPLICATED_HOURS} WHERE temperature_2m IS NOT NULL)
SELECT h.site_id, h.time, h.temperature_2m, count(*) AS baseline_days,
       avg(b.temperature_2m) AS baseline_mean, h.temperature_2m - baseline_mean AS anomaly,
       CASE WHEN count(DISTINCT b.temperature_2m) > 1
            THEN anomaly / stddev_samp(b.temperature_2m) END AS z_score
FROM (SELECT *, time - to_days(unnest(range(1, 15))::INTEGER) AS earlier FROM known) h
JOIN known b ON b.site_id = h.site_id AND b.time = h.earlier
GROUP BY 1, 2, 3 HAVING baseline_days >= 7"""


def smoothed_pressure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smooth each site's pressure series, damping spikes to reduce noise in the slope."""
    return smooth_pressure(DataFolder(spark, data_dir).hours())
