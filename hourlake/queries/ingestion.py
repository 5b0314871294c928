"""Streaming ingestion of landed files into raw tables, and raw documents into normalized tables."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import to_json

from hourlake.feeds import AQ, FEEDS, SOURCE_FILE_COLUMN, VERSION_COLUMN, WEATHER, Feed
from hourlake.functions.reshape import union_feeds
from hourlake.operators.documents import to_metadata, to_stamped_readings, to_units
from hourlake.operators.sizing import join_lookup
from hourlake.queries.sql_parts import (
    ROUTED_FILES,
    both_feeds,
    expand_template,
    flattened,
    parse_local_time,
    parsed,
    parse_file_timestamp,
)
from hourlake.sources.data_folder import DataFolder
from hourlake.sources.day_table import ReadingsTable
from hourlake.sources.lake import Lake, create_temp_lake
from hourlake.sources.table import FileTable
from hourlake.streaming.inferred import InferredTables
from hourlake.streaming.ingest import raw_writer
from hourlake.streaming.run import run_until_caught_up, run_foreach_batch


def _load_raw(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    lake = create_temp_lake(spark)
    run_until_caught_up(raw_writer(DataFolder(spark, data_dir).landing, lake, feed))
    return lake.raw(feed).read().drop("corrupt_text")


def _normalized(
    spark: SparkSession,
    data_dir: str,
    feed: Feed,
    get_table: Callable,
    flatten: Callable,
) -> ReadingsTable | FileTable:
    """Stream the feed's documents into a normalized table in a new lake and return the table."""
    lake = create_temp_lake(spark)
    table = get_table(lake, feed)
    stream_df = flatten(DataFolder(spark, data_dir).documents(feed).stream(), feed)
    run_foreach_batch(
        stream_df,
        lake.checkpoint(table.path),
        lambda batch_df, _: table.append_new(batch_df),
    )
    return table


def _readings(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    table = _normalized(spark, data_dir, feed, Lake.readings, to_stamped_readings)
    return table.read().drop(VERSION_COLUMN)


def _load_units(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    return _normalized(spark, data_dir, feed, Lake.units, to_units).read_if_written()


def _metadata(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    return _normalized(
        spark, data_dir, feed, Lake.metadata, to_metadata
    ).read_if_written()


def raw_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each landed weather file into one typed row, flagging corrupt files."""
    return _load_raw(spark, data_dir, WEATHER)


RAW_WEATHER_SQL = f"SELECT * FROM {parsed(WEATHER)}"


def raw_aq(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each landed air-quality file into one typed row, flagging corrupt files."""
    return _load_raw(spark, data_dir, AQ)


RAW_AQ_SQL = f"SELECT * FROM {parsed(AQ)}"


def raw_inferred(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each landed file of either feed into one row using schema inference."""
    tables = InferredTables(create_temp_lake(spark))
    tables.ingest(DataFolder(spark, data_dir).landing.stream())
    raw_by_feed = {
        feed: tables.typed(feed).withColumnRenamed("document", feed.name)
        for feed in FEEDS
    }
    return union_feeds(raw_by_feed).withColumn("content", to_json("content"))


def all_measures(spark: SparkSession, data_dir: str, num_batches: int = 3) -> DataFrame:
    """Return every landed hourly value with its unit, including undeclared measures."""
    tables = InferredTables(create_temp_lake(spark))
    tables.ingest(DataFolder(spark, data_dir).landing.table.replay(num_batches))
    tables.normalize()
    readings_df = tables.readings.read()
    units_df = tables.units.read()
    joined_df = join_lookup(
        readings_df, units_df, ["feed", SOURCE_FILE_COLUMN, "measure"], "left"
    )
    return joined_df.select(*tables.readings.schema.names, "unit")


def _all_measures_sql(feed: Feed) -> str:
    has_arrays = expand_template(
        "json_type(object, '$.hourly.@') = 'ARRAY'", feed.fields, " AND "
    )
    return f"""(
    SELECT path, site_id, object, unnest(json_keys(object, '$.hourly')) AS measure,
           unnest(json_extract(object, '$.hourly.*')) AS items
    FROM {ROUTED_FILES} WHERE feed = '{feed.name}' AND {has_arrays})"""


ALL_MEASURES_SQL = f"""
WITH arrays AS (
    SELECT feed, path, site_id, measure, json_extract(items, '$[*]') AS items,
           json_extract_string(object, '$.hourly.time[*]') AS times,
           json_extract(object, '$.hourly_units.*')[
               list_position(json_keys(object, '$.hourly_units'), measure)] AS unit,
           max(json_array_length(items)) OVER (PARTITION BY path)::BIGINT AS longest
    FROM {both_feeds(_all_measures_sql)} WHERE json_type(items) = 'ARRAY'
), cells AS (
    SELECT * EXCLUDE (items, times), unnest(range(longest)) AS position,
           unnest(items) AS item, unnest(times) AS text
    FROM arrays WHERE measure != 'time'
)
SELECT feed, path AS _source_file, site_id, measure, position::INTEGER AS position,
       {parse_local_time("text")} AS time,
       CASE WHEN json_type(item) IN ('BIGINT', 'UBIGINT', 'DOUBLE')
              OR regexp_full_match(item ->> '$', '[-+]?[0-9]+([.][0-9]+)?')
            THEN (item ->> '$')::DOUBLE END AS value,
       CASE WHEN json_type(unit) = 'VARCHAR' THEN unit ->> '$' END AS unit
FROM cells"""


def weather_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten weather documents into one reading per document and hour."""
    return _readings(spark, data_dir, WEATHER)


WEATHER_READINGS_SQL = f"SELECT * EXCLUDE (version) FROM {flattened(WEATHER)}"


def aq_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten air-quality documents into one reading per document and hour."""
    return _readings(spark, data_dir, AQ)


AQ_READINGS_SQL = f"SELECT * EXCLUDE (version) FROM {flattened(AQ)}"


def weather_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the units declared in each weather document."""
    return _load_units(spark, data_dir, WEATHER)


WEATHER_UNITS_SQL = f"""
SELECT _source_file, {expand_template("hourly_units.@ AS @_unit", WEATHER.fields)} FROM weather_docs"""


def aq_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the units declared in each air-quality document."""
    return _load_units(spark, data_dir, AQ)


AQ_UNITS_SQL = f"SELECT _source_file, {expand_template('hourly_units.@ AS @_unit', AQ.fields)} FROM aq_docs"


def weather_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each weather document's metadata and the version parsed from its file name."""
    return _metadata(spark, data_dir, WEATHER)


WEATHER_METADATA_SQL = f"""
SELECT * EXCLUDE (hourly, hourly_units), {parse_file_timestamp("_source_file", WEATHER)} AS source_file_timestamp
FROM weather_docs"""


def aq_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each air-quality document's metadata and the version parsed from its file name."""
    return _metadata(spark, data_dir, AQ)


AQ_METADATA_SQL = f"""
SELECT * EXCLUDE (hourly, hourly_units), {parse_file_timestamp("_source_file", AQ)} AS source_file_timestamp
FROM aq_docs"""
