"""Queries that inspect and validate files in the landing zone."""

from pyspark.sql import DataFrame, SparkSession

from hourlake.feeds import Feed
from hourlake.operators.inference import field_inventory
from hourlake.operators.intake import route_files, recover_readings
from hourlake.plans.quarantine import quarantine_files
from hourlake.queries.sql_parts import (
    ALL_MEASURES,
    ROUTED_FILES,
    both_feeds,
    expand_template,
    parse_local_time,
    parsed,
    parse_file_timestamp,
)
from hourlake.sources.data_folder import DataFolder
from hourlake.sources.lake import create_temp_lake


def file_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each landed file's feed, version and delay between fetch and landing."""
    return route_files(DataFolder(spark, data_dir).landing.read()).drop(
        "landed_at", "body"
    )


FILE_ROUTES_SQL = f"""
SELECT path, site_id, file_name, feed, version AS source_file_timestamp,
       trunc(epoch(landed_at - version))::BIGINT AS delay_seconds
FROM {ROUTED_FILES}"""


def landed_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the fields and inferred types in each feed's files to detect schema drift."""
    return field_inventory(DataFolder(spark, data_dir).landing.read())


LANDED_FIELDS_SQL = f"""
WITH RECURSIVE nodes(feed, path, field, node) AS (
    SELECT feed, path, NULL::VARCHAR, object::JSON FROM {ROUTED_FILES} WHERE feed IS NOT NULL
    UNION ALL
    SELECT n.feed, n.path,
           CASE json_type(node) WHEN 'ARRAY' THEN field || '[]'
                                ELSE concat_ws('.', field, child.key) END,
           child.value
    FROM nodes n, json_each(n.node) child WHERE json_type(node) IN ('ARRAY', 'OBJECT')
)
SELECT feed, field,
       CASE WHEN bool_and(regexp_full_match(node, '-?[0-9]+')) THEN 'bigint'
            WHEN bool_and(kind IN ('BIGINT', 'UBIGINT', 'DOUBLE')) THEN 'double'
            WHEN bool_and(kind = 'BOOLEAN') THEN 'boolean' ELSE 'string' END AS inferred_type,
       count(DISTINCT path) AS files,
       count(DISTINCT path) FILTER (kind = 'VARCHAR') AS string_files
FROM (SELECT *, json_type(node) AS kind FROM nodes)
WHERE kind NOT IN ('ARRAY', 'OBJECT', 'NULL') GROUP BY feed, field"""


def file_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accept or quarantine each landed file and return its validation result."""
    return quarantine_files(
        DataFolder(spark, data_dir).landing.read(), create_temp_lake(spark)
    )


def _verdicts_sql(feed: Feed) -> str:
    return f"""(
    SELECT _source_file AS path, CASE
        WHEN is_corrupt THEN 'corrupt'
        WHEN {parse_file_timestamp("_source_file", feed)} IS NULL THEN 'no_version'
        WHEN hourly IS NULL THEN 'no_hourly'
        WHEN {expand_template("hourly.@ IS NULL", feed.fields, " OR ")} THEN 'missing_array'
        WHEN {expand_template("len(hourly.@) <> len(hourly.time)", feed.measures, " OR ")} THEN 'ragged'
        WHEN len(hourly.time) = 0 THEN 'no_hours'
        WHEN list_count([{parse_local_time("t")} FOR t IN hourly.time]) < len(hourly.time) THEN 'bad_time'
        WHEN list_unique(hourly.time) < len(hourly.time) THEN 'repeated_hour'
        ELSE 'ok' END AS verdict
    FROM {parsed(feed)})"""


FILE_VERDICTS_SQL = f"""
SELECT path, site_id, coalesce(verdict, 'stray_name') AS verdict
FROM landing_files LEFT JOIN {both_feeds(_verdicts_sql)} USING (path)"""


def salvaged_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover readings from files with a missing array or numbers encoded as strings."""
    return recover_readings(DataFolder(spark, data_dir).landing.read())


def _salvaged_sql(feed: Feed) -> str:
    is_malformed_template = """json_type(object, '$.hourly.@') IS DISTINCT FROM 'ARRAY'
        OR list_contains(json_type(object, '$.hourly.@[*]'), 'VARCHAR')"""
    numeric_cast_template = """CASE WHEN json_type(@) IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        OR regexp_full_match(@ ->> '$', '[-+]?[0-9]+([.][0-9]+)?')
        THEN (@ ->> '$')::DOUBLE END AS @"""
    return f"""(
    SELECT path, position::INTEGER AS position, site_id, {parse_local_time("(time ->> '$')")} AS time,
           {expand_template(numeric_cast_template, feed.measures)}
    FROM (SELECT path, site_id,
                 unnest(range(json_array_length(object, '$.hourly.time')::BIGINT)) AS position,
                 {expand_template("unnest(json_extract(object, '$.hourly.@[*]')) AS @", feed.fields)}
          FROM {ROUTED_FILES} WHERE feed = '{feed.name}' AND ({expand_template(is_malformed_template, feed.measures, " OR ")}))
    WHERE position IS NOT NULL)"""


SALVAGED_READINGS_SQL = f"""
SELECT path, position, site_id, feed, time, {ALL_MEASURES} FROM {both_feeds(_salvaged_sql)}"""
