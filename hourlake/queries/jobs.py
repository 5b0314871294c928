"""End-to-end jobs, each run against a new temporary lake."""

from pyspark.sql import DataFrame, SparkSession

from hourlake.comfort import CURVES
from hourlake.feeds import (
    AQ,
    FEEDS,
    SOURCE_FILE_COLUMN,
    MEASURES,
    VERSION_COLUMN,
    WEATHER,
    Feed,
)
from hourlake.operators.star_reports import (
    compute_daily_means,
    get_days_sourced_from,
    compute_hourly_totals,
)
from hourlake.plans.backfill import accept_requests, run_backfill
from hourlake.plans.daily import count_rows_per_site, run_daily
from hourlake.plans.drills import (
    merge_newest_first,
    simulate_next_day,
    simulate_restart,
)
from hourlake.plans.export import export_documents
from hourlake.plans.maintenance import compact_readings, migrate_versions
from hourlake.plans.refresh import merge_documents, bootstrap_star
from hourlake.plans.star import refresh_dashboard
from hourlake.queries import sql_parts as sql
from hourlake.sources.data_folder import DataFolder
from hourlake.sources.lake import create_temp_lake


def daily_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily job over the landed files and return the facts it published."""
    return run_daily(DataFolder(spark, data_dir).landing, create_temp_lake(spark).root)


DAILY_FACTS_SQL = (
    f"SELECT * FROM {sql.facts(lambda feed: sql.flattened(feed, sql.parsed(feed)))}"
)


def facts_after_next_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily job on two consecutive days; the second run overwrites only affected days."""
    lake = create_temp_lake(spark)
    simulate_next_day(DataFolder(spark, data_dir).landing.read(), lake)
    return lake.facts.read()


FACTS_AFTER_NEXT_DAY_SQL = DAILY_FACTS_SQL


def counts_after_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop and resume the daily job, then count each site's files, readings and facts."""
    lake = create_temp_lake(spark)
    simulate_restart(DataFolder(spark, data_dir).landing.read(), lake)
    return count_rows_per_site(lake)


COUNTS_AFTER_RESTART_SQL = f"""
WITH weather AS {sql.parsed(WEATHER)}, aq AS {sql.parsed(AQ)},
marks AS (
    SELECT site_id, 'weather_files' AS mark FROM weather
    UNION ALL SELECT site_id, 'aq_files' FROM aq
    UNION ALL SELECT site_id, 'weather_readings' FROM {sql.flattened(WEATHER, "weather")}
    UNION ALL SELECT site_id, 'aq_readings' FROM {sql.flattened(AQ, "aq")}
    UNION ALL SELECT site_id, 'fact_rows' FROM {sql.facts(lambda f: sql.flattened(f, f.name))}
)
SELECT site_id, {sql.expand_template(
    "count(*) FILTER (mark = '@') AS @",
    ["weather_files", "aq_files", "weather_readings", "aq_readings", "fact_rows"],
)}
FROM marks GROUP BY site_id"""


def backfilled_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process all backfill requests using the new documents and return the republished days."""
    data = DataFolder(spark, data_dir)
    return run_backfill(
        data.requests(),
        data.all_documents(),
        data.all_stored(),
        create_temp_lake(spark),
    )


BACKFILLED_FACTS_SQL = f"""
SELECT site_id, time, {sql.ALL_MEASURES}, w.version AS weather_version, a.version AS aq_version
FROM {sql.newest(sql.pooled(WEATHER))} w JOIN {sql.newest(sql.pooled(AQ))} a USING (site_id, time)
WHERE EXISTS (FROM {sql.VALID_REQUESTS} r
              WHERE r.site_id = w.site_id AND w.time::DATE BETWEEN first_day AND last_day)"""


def means_after_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the star schema, apply all backfill requests and return each site's daily means."""
    data = DataFolder(spark, data_dir)
    lake = create_temp_lake(spark)
    bootstrap_star(data.all_stored(), lake)
    documents = data.all_documents()
    merge_documents(documents, lake, accept_requests(data.requests(), lake))
    readings_by_feed = {feed: lake.readings(feed).read() for feed in FEEDS}
    return compute_daily_means(
        lake.facts.read(),
        lake.times.read(),
        get_days_sourced_from(documents, readings_by_feed),
    )


def _with_backfill_sql(feed: Feed) -> str:
    return f"""(
        SELECT *, false AS is_new FROM {sql.versioned(feed)} UNION ALL
        SELECT *, true FROM {sql.flattened(feed)} d WHERE EXISTS (
            FROM {sql.VALID_REQUESTS} r
            WHERE r.site_id = d.site_id AND d.time::DATE BETWEEN first_day AND last_day))"""


MEANS_AFTER_BACKFILL_SQL = f"""
SELECT site_id, day, count(*) AS fact_rows, is_backfilled, {sql.expand_template("avg(@) AS @_mean", CURVES)}
FROM (SELECT *, time::DATE AS day FROM {sql.facts(_with_backfill_sql)})
JOIN (SELECT site_id, time::DATE AS day, bool_or(is_new) AS is_backfilled
      FROM {sql.both_feeds(lambda feed: sql.newest(_with_backfill_sql(feed)))} GROUP BY ALL)
    USING (site_id, day)
GROUP BY ALL"""


def refreshed_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish facts from the stored readings, then merge in the new documents by day."""
    data = DataFolder(spark, data_dir)
    lake = create_temp_lake(spark)
    bootstrap_star(data.all_stored(), lake)
    merge_documents(data.all_documents(), lake)
    return lake.facts.read()


REFRESHED_FACTS_SQL = f"SELECT * FROM {sql.facts(sql.pooled)}"


def refresh_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the new documents and return the fact deletes and inserts, for syncing a replica."""
    data = DataFolder(spark, data_dir)
    lake = create_temp_lake(spark)
    bootstrap_star(data.all_stored(), lake)
    lake.changes.switch_on()
    merge_documents(data.all_documents(), lake)
    return lake.changes.read().drop("update")


REFRESH_CHANGES_SQL = f"""
SELECT * EXCLUDE (sign), sum(sign)::BIGINT AS change
FROM (SELECT *, 1 AS sign FROM {sql.facts(sql.pooled)}
      UNION ALL SELECT *, -1 FROM {sql.facts(sql.versioned)})
GROUP BY ALL HAVING sum(sign) != 0"""


def hours_after_upkeep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run two refreshes and the daily job on one star schema, then aggregate facts by hour."""
    data = DataFolder(spark, data_dir)
    lake = create_temp_lake(spark)
    bootstrap_star(data.all_stored(), lake, data.profiles())
    merge_newest_first(data.all_documents(), lake)
    return compute_hourly_totals(
        run_daily(data.landing, lake, incremental=True), lake.times.read()
    )


def _with_landed_sql(feed: Feed) -> str:
    return f"(FROM {sql.pooled(feed)} UNION ALL FROM {sql.flattened(feed, sql.parsed(feed))})"


HOURS_AFTER_UPKEEP_SQL = f"""
SELECT time, {sql.CALENDAR_COLUMNS}, count(DISTINCT site_id) AS sites, count(*) AS fact_rows,
       {sql.expand_template("avg(@) AS @_mean", ["surface_pressure", "european_aqi"])}
FROM {sql.facts(_with_landed_sql)} GROUP BY ALL"""


def dashboard_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the star schema and each site's daily mean score for the seven KPIs."""
    return refresh_dashboard(
        DataFolder(spark, data_dir).all_stored(), create_temp_lake(spark)
    )


DASHBOARD_SCORECARD_SQL = f"""
SELECT site_id, time::DATE AS day, count(*) AS fact_rows,
       {", ".join(f"avg({sql.score_expr(m, m)}) AS {m}_score" for m in sql.BUILT_IN_SLOPES)}
FROM {sql.facts(sql.versioned)} GROUP BY ALL"""


def migrated_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate versions from legacy weather readings to metadata and report each one's origin."""
    stored_weather = DataFolder(spark, data_dir).stored(WEATHER)
    migrated_df = migrate_versions(stored_weather, WEATHER, create_temp_lake(spark))
    return migrated_df.select(
        SOURCE_FILE_COLUMN, "site_id", VERSION_COLUMN, "origin", "readings"
    )


MIGRATED_VERSIONS_SQL = """
SELECT _source_file, m.site_id,
       coalesce(m.source_file_timestamp, max(r.source_file_timestamp)) AS source_file_timestamp,
       CASE WHEN m.source_file_timestamp IS NOT NULL THEN 'metadata'
            WHEN count(r.source_file_timestamp) > 0 THEN 'legacy' ELSE 'none' END AS origin,
       count(r.site_id) AS readings
FROM weather_metadata m LEFT JOIN weather_hourly r USING (_source_file)
GROUP BY _source_file, m.site_id, m.source_file_timestamp"""


def compacted_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact readings to their current versions and report how many are retained per file."""
    return compact_readings(
        DataFolder(spark, data_dir).all_stored(), create_temp_lake(spark)
    )


COMPACTED_FILES_SQL = f"""
SELECT feed, _source_file, a.n AS readings,
       coalesce(u.n, 0) AS usable_readings, coalesce(k.n, 0) AS kept_readings,
       CASE WHEN u.n IS NULL THEN 'unusable' WHEN k.n IS NULL THEN 'superseded'
            WHEN k.n = u.n THEN 'current' ELSE 'mixed' END AS status
FROM (SELECT feed, _source_file, count(*) AS n FROM {sql.ALL_READINGS} GROUP BY ALL) a
LEFT JOIN (SELECT feed, _source_file, count(*) AS n FROM {sql.USABLE_READINGS} GROUP BY ALL) u
    USING (feed, _source_file)
LEFT JOIN (SELECT feed, _source_file, count(*) AS n FROM {sql.CURRENT_READINGS} GROUP BY ALL) k
    USING (feed, _source_file)"""


def exported_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the history as one JSON document per site and day, and read the arrays back."""
    exported_df = export_documents(
        DataFolder(spark, data_dir).hours(), create_temp_lake(spark)
    )
    return exported_df.select("site_id", "day", "hourly.*")


EXPORTED_DOCUMENTS_SQL = f"""
SELECT site_id, h.time::DATE AS day,
       list(strftime(h.time, '%Y-%m-%dT%H:%M') ORDER BY h.time) AS time,
       {sql.expand_template("list(@ ORDER BY h.time) AS @", MEASURES)}
FROM {sql.DEDUPLICATED_HOURS} h GROUP BY 1, 2"""
