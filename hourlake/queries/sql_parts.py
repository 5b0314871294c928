"""DuckDB SQL fragments shared by the queries' SQL statements. Each relation is a subquery."""

from collections.abc import Callable, Iterable

from hourlake.feeds import AQ, FEEDS, MEASURES, WEATHER, Feed


def expand_template(template: str, names: Iterable[str], separator: str = ", ") -> str:
    """Render ``template`` once per name, substituting it for every ``@``, and join the results."""
    return separator.join(template.replace("@", name) for name in names)


def both_feeds(relation_fn: Callable[[Feed], str]) -> str:
    selects = (
        f"SELECT '{feed.name}' AS feed, * FROM {relation_fn(feed)}" for feed in FEEDS
    )
    return f"({' UNION ALL BY NAME '.join(selects)})"


def parse_file_timestamp(path: str, feed: Feed) -> str:
    pattern = feed.name + r"_(\d{4}-\d\d-\d\d_\d\d-\d\d-\d\d)\.json$"
    return f"try_strptime(regexp_extract({path}, '{pattern}', 1), '%Y-%m-%d_%H-%M-%S')"


def parse_local_time(text: str) -> str:
    return (
        f"CASE WHEN length({text}) = 16 THEN try_strptime({text}, '%Y-%m-%dT%H:%M') END"
    )


def haversine_metres(a: str, b: str) -> str:
    return f"""round(2 * 6371000 * asin(least(1, sqrt(
        pow(sin(radians({b}.latitude - {a}.latitude) / 2), 2)
        + cos(radians({a}.latitude)) * cos(radians({b}.latitude))
        * pow(sin(radians({b}.longitude - {a}.longitude) / 2), 2)))))::BIGINT"""


ALL_MEASURES = expand_template("@", MEASURES)
CALENDAR_COLUMNS = """time::DATE AS day, week(time)::INTEGER AS week,
       month(time)::INTEGER AS month, year(time)::INTEGER AS year"""
ALL_READINGS = both_feeds(lambda feed: f"{feed.name}_hourly")
ALL_METADATA = both_feeds(lambda feed: f"{feed.name}_metadata")

ROUTED_FILES = f"""(
    SELECT *, CASE feed WHEN 'weather' THEN {parse_file_timestamp("path", WEATHER)}
                        WHEN 'aq' THEN {parse_file_timestamp("path", AQ)} END AS version
    FROM (SELECT *, split_part(path, '/', -1) AS file_name,
                 CASE WHEN file_name GLOB 'weather_*.json' THEN 'weather'
                      WHEN file_name GLOB 'aq_*.json' THEN 'aq' END AS feed,
                 CASE WHEN json_valid(body) AND regexp_matches(body, '^\\s*[{{]')
                      THEN body END AS object
          FROM landing_files))"""


def parsed(feed: Feed) -> str:
    """Return a subquery that parses the feed's landed files into raw documents."""
    numeric_types = "'NULL', 'BIGINT', 'UBIGINT', 'DOUBLE'"
    string_types = "'NULL', 'VARCHAR'"
    allowed_types = dict.fromkeys(
        ["latitude", "longitude", "generationtime_ms", "elevation"], numeric_types
    )
    allowed_types |= dict.fromkeys(["timezone", "timezone_abbreviation"], string_types)
    allowed_types |= dict.fromkeys(["hourly", "hourly_units"], "'NULL', 'OBJECT'")
    allowed_types["utc_offset_seconds"] = "'NULL', 'BIGINT', 'UBIGINT'"
    checks = []
    for field in feed.fields:
        allowed_types |= {
            f"hourly_units.{field}": string_types,
            f"hourly.{field}": "'NULL', 'ARRAY'",
        }
        element_types = string_types if field == "time" else numeric_types
        checks.append(
            f"list_has_all([{element_types}], json_type(object, '$.hourly.{field}[*]'))"
        )
    checks += [
        f"coalesce(json_type(object, '$.{path}'), 'NULL') IN ({types})"
        for path, types in allowed_types.items()
    ]
    json_schema = f"""{{"latitude": "DOUBLE", "longitude": "DOUBLE", "generationtime_ms": "DOUBLE",
        "utc_offset_seconds": "INTEGER", "timezone": "VARCHAR", "timezone_abbreviation": "VARCHAR",
        "elevation": "DOUBLE", "hourly_units": {{{expand_template('"@": "VARCHAR"', feed.fields)}}},
        "hourly": {{"time": ["VARCHAR"], {expand_template('"@": ["DOUBLE"]', feed.measures)}}}}}"""
    return f"""(
        SELECT path AS _source_file, site_id,
               unnest(json_transform(CASE WHEN fits THEN object END, '{json_schema}')),
               NOT fits AS is_corrupt
        FROM (SELECT *, object IS NOT NULL AND {" AND ".join(checks)} AS fits
              FROM {ROUTED_FILES} WHERE feed = '{feed.name}'))"""


def flattened(feed: Feed, documents: str | None = None) -> str:
    """Flatten ``documents`` (default: the feed's table) into readings with a ``version``."""
    return f"""(
        SELECT * REPLACE ({parse_local_time("time")} AS time), {parse_file_timestamp("_source_file", feed)} AS version
        FROM (SELECT _source_file, site_id, {expand_template("unnest(hourly.@) AS @", feed.fields)}
              FROM {documents or f"{feed.name}_docs"}
              WHERE {expand_template("hourly.@ IS NOT NULL", feed.fields, " AND ")}))"""


def versioned(feed: Feed) -> str:
    """Return a subquery of the stored readings that have a non-null ``version``."""
    legacy_fallback = ", r.source_file_timestamp" if feed == WEATHER else ""
    return f"""(
        SELECT _source_file, r.site_id, {expand_template("@", feed.fields)},
               coalesce(m.source_file_timestamp{legacy_fallback}) AS version
        FROM {feed.name}_hourly r JOIN {feed.name}_metadata m USING (_source_file)
        WHERE version IS NOT NULL)"""


def pooled(feed: Feed) -> str:
    return f"(FROM {versioned(feed)} UNION ALL FROM {flattened(feed)})"


def newest(readings: str, condition: str = "time IS NOT NULL") -> str:
    return f"""(FROM {readings} WHERE {condition}
        QUALIFY version = max(version) OVER (PARTITION BY site_id, time::DATE))"""


def facts(readings_fn: Callable[[Feed], str], condition: str = "true") -> str:
    return f"""(
        SELECT site_id, time, {ALL_MEASURES},
               surface_pressure - lag(surface_pressure) OVER (
                   PARTITION BY site_id ORDER BY time, {expand_template("@ NULLS FIRST", MEASURES)}
               ) AS surface_pressure_delta,
               'trapezoid' AS thresholds_id
        FROM {newest(readings_fn(WEATHER), condition)} w
        JOIN {newest(readings_fn(AQ), condition)} a USING (site_id, time))"""


USABLE_READINGS = (
    f"(SELECT *, time::DATE AS day FROM {both_feeds(versioned)} WHERE time IS NOT NULL)"
)
CURRENT_READINGS = both_feeds(lambda feed: newest(versioned(feed)))

TO_CELSIUS_TEMPLATE = (
    "CASE upper(trim(@_unit)) WHEN '°C' THEN @ WHEN '°F' THEN (@ - 32) / 1.8 END AS @"
)
CONVERTED_COLUMNS = f"""{expand_template(TO_CELSIUS_TEMPLATE, ["temperature_2m", "apparent_temperature"])},
    wind_speed_10m * CASE lower(trim(wind_speed_10m_unit)) WHEN 'km/h' THEN 1
        WHEN 'mp/h' THEN 1.609344 WHEN 'm/s' THEN 3.6 WHEN 'kn' THEN 1.852 END AS wind_speed_10m"""

VALID_REQUESTS = """(
    SELECT *, try_strptime(start_date, '%Y-%m-%d')::DATE AS first_day,
              try_strptime(end_date, '%Y-%m-%d')::DATE AS last_day
    FROM backfill_requests
    WHERE length(start_date) = 10 AND length(end_date) = 10 AND first_day <= last_day)"""

DEDUPLICATED_HOURS = f"(SELECT site_id, time, {expand_template('max(@) AS @', MEASURES)} FROM hourly_history GROUP BY ALL)"
METRIC_HOURS = f"""(
    SELECT *, surface_pressure - lag(surface_pressure) OVER (PARTITION BY site_id ORDER BY time)
              AS surface_pressure_delta
    FROM {DEDUPLICATED_HOURS})"""

# The built-in curves are duplicated here to keep the SQL independent of the library's own table.
BUILT_IN_SLOPES = {
    "apparent_temperature": "least((@ - 10) / 5, (26 - @) / 4)",
    "surface_pressure": "(@ - 1010) / 10",
    "surface_pressure_delta": "(@ + 5) / 8",
    "european_aqi": "(100 - @) / 75",
    "cloud_cover": "(90 - @) / 40",
    "relative_humidity_2m": "least((@ - 30) / 10, (80 - @) / 20)",
    "wind_speed_10m": "least(@ / 12, (39 - @) / 20)",
}
OPTIMUM_BOUNDS = """(
    FROM (VALUES ('apparent_temperature', 15, 22), ('surface_pressure', 1020, 1030),
                 ('european_aqi', 0, 25), ('cloud_cover', 0, 50),
                 ('relative_humidity_2m', 40, 60), ('wind_speed_10m', 12, 19))
        o(metric, low, high))"""


def score_expr(metric: str, value: str) -> str:
    """Return an expression that scores ``value`` on the metric's built-in curve."""
    slope = BUILT_IN_SLOPES[metric].replace("@", value)
    return f"CASE WHEN {value} IS NOT NULL THEN greatest(0, least(1, {slope})) END"


def unpivot(relation: str, name_column: str, columns: Iterable[str]) -> str:
    """Unpivot ``columns`` into rows of ``name_column`` and ``value``, keeping nulls."""
    return f"(FROM {relation} UNPIVOT INCLUDE NULLS (value FOR {name_column} IN ({expand_template('@', columns)})))"


def with_optimal_flag(relation: str) -> str:
    """Unpivot the directly measured metrics, drop null values and add ``is_optimal``."""
    return f"""(
        SELECT site_id, time, metric, value, value BETWEEN low AND high AS is_optimal
        FROM {unpivot(relation, "metric", MEASURES)} JOIN {OPTIMUM_BOUNDS} USING (metric)
        WHERE value IS NOT NULL)"""


METRIC_VALUES = unpivot(METRIC_HOURS, "metric", BUILT_IN_SLOPES)
METRIC_SCORES = f"""(
    SELECT site_id, time, metric, value, CASE metric
        {" ".join(f"WHEN '{m}' THEN {score_expr(m, 'value')}" for m in BUILT_IN_SLOPES)} END AS score
    FROM {METRIC_VALUES})"""

PROFILE_CURVES = f"""(
    SELECT thresholds_id, regexp_replace(name, '_(pos_slope|neg_slope|peak)_.*', '') AS metric,
           count(*) - count(bound) AS missing_bounds,
           {expand_template(
               "max(bound) FILTER (name LIKE '%@_start') AS @_start, "
               "max(bound) FILTER (name LIKE '%@_end') AS @_end",
               ["pos_slope", "peak", "neg_slope"],
           )}
    FROM threshold_profiles
    UNPIVOT INCLUDE NULLS (bound FOR name IN (COLUMNS(* EXCLUDE (thresholds_id))))
    GROUP BY ALL)"""
