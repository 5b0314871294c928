"""District-level reports over the hourly history."""

from pyspark.sql import DataFrame, SparkSession

from hourlake.feeds import AQ, MEASURES, WEATHER
from hourlake.operators import district_reports
from hourlake.operators.scoring import metric_hours, with_scores
from hourlake.queries.sql_parts import (
    DEDUPLICATED_HOURS,
    METRIC_SCORES,
    with_optimal_flag,
    unpivot,
)
from hourlake.sources.data_folder import DataFolder


def weekly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each district's weekly mean KPI scores and their week-over-week change."""
    data = DataFolder(spark, data_dir)
    scored = with_scores(metric_hours(data.history.read()))
    return district_reports.weekly_trend(scored, data.sites())


WEEKLY_SCORES_SQL = f"""
WITH weeks AS (
    SELECT district, date_trunc('week', time)::DATE AS week_start, metric,
           count(*) AS site_hours, avg(score) AS mean_score
    FROM {METRIC_SCORES} LEFT JOIN sites USING (site_id) WHERE score IS NOT NULL GROUP BY ALL)
SELECT w.*, w.mean_score - p.mean_score AS score_change
FROM weeks w LEFT JOIN weeks p ON p.district IS NOT DISTINCT FROM w.district
    AND p.metric = w.metric AND p.week_start = w.week_start - 7"""


def best_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three sites per district, month and KPI by share of optimal hours."""
    data = DataFolder(spark, data_dir)
    return district_reports.rank_top_sites(data.hours(), data.sites())


BEST_SITES_SQL = f"""
SELECT district, month_start, metric,
       (row_number() OVER (PARTITION BY district, month_start, metric
                           ORDER BY optimum_share DESC, hours DESC, site_id))::INTEGER AS place,
       site_id, site_name, hours, optimum_share
FROM (SELECT site_id, date_trunc('month', time)::DATE AS month_start, metric, count(*) AS hours,
             count(*) FILTER (is_optimal) / count(*) AS optimum_share
      FROM {with_optimal_flag(DEDUPLICATED_HOURS)} GROUP BY ALL)
LEFT JOIN sites USING (site_id) WHERE hours >= 24 QUALIFY place <= 3"""


def typical_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each measure's mean and percentiles by district, month and hour of day."""
    data = DataFolder(spark, data_dir)
    return district_reports.hour_of_day_stats(data.hours(), data.sites())


TYPICAL_DAYS_SQL = f"""
SELECT district, date_trunc('month', time)::DATE AS month_start, hour(time)::INTEGER AS hour_of_day,
       measure, count(*) AS site_hours, avg(value) AS mean_value, quantile_cont(value, 0.1) AS p10,
       quantile_cont(value, 0.5) AS p50, quantile_cont(value, 0.9) AS p90
FROM {unpivot(DEDUPLICATED_HOURS, "measure", MEASURES)} LEFT JOIN sites USING (site_id)
WHERE value IS NOT NULL GROUP BY ALL"""


def air_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each district's episodes of AQI above the optimal range, with site counts and peaks."""
    data = DataFolder(spark, data_dir)
    return district_reports.find_poor_air_episodes(data.hours(), data.sites())


AIR_EPISODES_SQL = f"""
WITH poor AS (
    SELECT district, site_id, time, european_aqi,
           time - lag(time) OVER (PARTITION BY district ORDER BY time) > INTERVAL 3 HOUR AS opens
    FROM {DEDUPLICATED_HOURS} LEFT JOIN sites USING (site_id) WHERE european_aqi > 25)
SELECT district, min(time) AS start_time, max(time) AS end_time, count(*) AS site_hours,
       count(DISTINCT site_id) AS sites, max(european_aqi) AS peak_aqi,
       first(time ORDER BY european_aqi DESC, time, site_id) AS peak_time,
       first(site_id ORDER BY european_aqi DESC, time, site_id) AS peak_site_id
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY district ORDER BY time) AS episode
      FROM poor)
GROUP BY district, episode"""


def weather_air_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate weather measures with air quality measures 0, 6 and 24 hours later, by district."""
    data = DataFolder(spark, data_dir)
    return district_reports.lagged_correlations(data.hours(), data.sites())


WEATHER_AIR_CORRELATIONS_SQL = f"""
SELECT district, weather_measure, aq_measure, lag_hours, count(*) AS pairs,
       CASE WHEN min(w.value) < max(w.value) AND min(a.value) < max(a.value)
            THEN corr(w.value, a.value) END AS correlation
FROM (SELECT *, unnest([0, 6, 24]) AS lag_hours
      FROM {unpivot(DEDUPLICATED_HOURS, "weather_measure", WEATHER.measures)}) w
JOIN {unpivot(DEDUPLICATED_HOURS, "aq_measure", AQ.measures)} a
    ON a.site_id = w.site_id AND a.time = w.time + to_hours(lag_hours)
LEFT JOIN sites s ON s.site_id = w.site_id
WHERE w.value IS NOT NULL AND a.value IS NOT NULL GROUP BY ALL"""
