"""Comfort scores and site-level reports over the hourly history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourlake.comfort import PRESSURE_DELTA, SCORE_COLUMNS
from hourlake.feeds import MEASURES
from hourlake.operators import scoring, site_reports
from hourlake.operators.dimensions import validate_profiles
from hourlake.queries import sql_parts as sql
from hourlake.sources.data_folder import DataFolder

PROFILE_SCORE_EXPR = """CASE WHEN value IS NOT NULL THEN least(
    CASE WHEN pos_slope_start IS NULL OR pos_slope_end IS NULL OR value >= pos_slope_end THEN 1
         WHEN value <= pos_slope_start THEN 0
         ELSE (value - pos_slope_start) / (pos_slope_end - pos_slope_start) END,
    CASE WHEN neg_slope_start IS NULL OR neg_slope_end IS NULL OR value <= neg_slope_start THEN 1
         WHEN value >= neg_slope_end THEN 0
         ELSE (neg_slope_end - value) / (neg_slope_end - neg_slope_start) END) END"""


def _scored_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring.with_scores(
        scoring.metric_hours(DataFolder(spark, data_dir).history.read())
    )


def hourly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each hour on the seven KPIs using the built-in profile."""
    return _scored_hours(spark, data_dir).select(
        "site_id", "time", PRESSURE_DELTA, *SCORE_COLUMNS
    )


HOURLY_SCORES_SQL = f"""
SELECT site_id, time, surface_pressure_delta,
       {", ".join(f"{sql.score_expr(m, m)} AS {m}_score" for m in sql.BUILT_IN_SLOPES)}
FROM {sql.METRIC_HOURS}"""


def scores_by_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each hour and KPI using the site's assigned profile."""
    data = DataFolder(spark, data_dir)
    hourly_df = scoring.metric_hours(data.history.read())
    return scoring.scores_by_site_profile(hourly_df, data.sites(), data.profiles())


SCORES_BY_PROFILE_SQL = f"""
SELECT site_id, time, metric, thresholds_id, value, {PROFILE_SCORE_EXPR} AS score
FROM {sql.METRIC_VALUES} JOIN sites USING (site_id)
JOIN {sql.PROFILE_CURVES} USING (thresholds_id, metric)"""


def profile_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare user-defined profiles by rescoring each site's history with every profile."""
    data = DataFolder(spark, data_dir)
    return scoring.compare_profiles(
        scoring.metric_hours(data.history.read()), data.profiles()
    )


PROFILE_COMPARISON_SQL = f"""
SELECT site_id, thresholds_id, metric, count(*) AS hours, avg(score) AS mean_score,
       count(*) FILTER (score = 0) AS zero_hours
FROM (SELECT *, {PROFILE_SCORE_EXPR} AS score
      FROM {sql.METRIC_VALUES} JOIN {sql.PROFILE_CURVES} USING (metric) WHERE value IS NOT NULL)
GROUP BY ALL"""


def profile_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each curve of each user-defined profile and count the sites that use it."""
    data = DataFolder(spark, data_dir)
    return validate_profiles(data.profiles(), data.sites())


PROFILE_VERDICTS_SQL = f"""
SELECT thresholds_id, metric, CASE
           WHEN missing_bounds > 0 THEN 'missing_bound'
           WHEN pos_slope_start > pos_slope_end OR pos_slope_end > peak_start
             OR peak_start > peak_end OR peak_end > neg_slope_start
             OR neg_slope_start > neg_slope_end THEN 'out_of_order'
           WHEN pos_slope_end <> peak_start OR neg_slope_start <> peak_end THEN 'detached_peak'
           WHEN pos_slope_start = pos_slope_end OR neg_slope_start = neg_slope_end THEN 'step'
           ELSE 'ok' END AS verdict,
       (SELECT count(*) FROM sites s WHERE s.thresholds_id = c.thresholds_id) AS sites
FROM {sql.PROFILE_CURVES} c"""


def calendar_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate all measures and scores per site by day, ISO week, month and year."""
    return site_reports.summarize_by_calendar(_scored_hours(spark, data_dir))


CALENDAR_SUMMARY_SQL = f"""
WITH points AS (
    SELECT site_id, time, series, value FROM {sql.unpivot(sql.DEDUPLICATED_HOURS, "series", MEASURES)}
    UNION ALL SELECT site_id, time, metric || '_score', score FROM {sql.METRIC_SCORES})
SELECT site_id, grain, date_trunc(grain, time)::DATE AS period_start, series, count(value) AS hours,
       min(value) AS min_value, avg(value) AS mean_value, max(value) AS max_value
FROM (SELECT *, unnest(['day', 'week', 'month', 'year']) AS grain FROM points) GROUP BY ALL"""


def latest_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest non-null value and score per site and KPI for current-conditions tiles."""
    history = DataFolder(spark, data_dir).history.read()
    latest_time = history.select(F.max("time")).scalar()
    return site_reports.get_latest_values(scoring.metric_hours(history), latest_time)


LATEST_CONDITIONS_SQL = f"""
SELECT site_id, metric, time, value, score,
       date_sub('hour', time, (SELECT max(time) FROM hourly_history)) AS hours_behind
FROM {sql.METRIC_SCORES} WHERE value IS NOT NULL
QUALIFY time = max(time) OVER (PARTITION BY site_id, metric)"""


def limiting_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the hours per site and month in which each KPI was suboptimal and scored lowest."""
    return site_reports.limiting_metrics(_scored_hours(spark, data_dir))


LIMITING_METRICS_SQL = f"""
SELECT site_id, date_trunc('month', time)::DATE AS month_start, metric,
       count(*) FILTER (level = lowest AND level < 1) AS limiting_hours,
       limiting_hours / count(*) AS share
FROM (SELECT *, round(score, 6) AS level, min(level) OVER (PARTITION BY site_id, time) AS lowest
      FROM {sql.METRIC_SCORES})
GROUP BY 1, 2, 3 HAVING limiting_hours > 0"""


def comfort_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods of consecutive hours in which a KPI stays within its optimal range."""
    return site_reports.find_optimal_periods(DataFolder(spark, data_dir).hours())


COMFORT_SPELLS_SQL = f"""
SELECT site_id, metric, min(time) AS start_time, max(time) AS end_time, count(*) AS hours,
       row_number() OVER (PARTITION BY site_id, metric ORDER BY hours DESC, start_time) = 1
           AS is_longest
FROM (SELECT *, time - to_hours(row_number() OVER (
                    PARTITION BY site_id, metric ORDER BY time)) AS run
      FROM {sql.with_optimal_flag(sql.DEDUPLICATED_HOURS)} WHERE is_optimal)
GROUP BY site_id, metric, run"""
