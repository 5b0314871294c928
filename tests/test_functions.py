"""Test column expressions for timestamps, file paths, scoring curves and distances."""

from datetime import date
from math import nan

import pytest
from pyspark.sql.functions import col, lit

from hourlake.feeds import AQ, WEATHER
from hourlake.functions import clock, paths
from hourlake.functions.curves import built_in_score, score
from hourlake.functions.geo import haversine_distance
from hourlake.functions.zones import resolve_timezone
from tests.builders import at, frame

pytestmark = pytest.mark.usefixtures("any_ansi_mode")


@pytest.fixture
def check(spark):
    """Assert that an expression of column ``x`` maps each key of ``cases`` to its value."""

    def assert_cases(expression, cases: dict, data_type: str = "string"):
        inputs = frame(spark, f"x {data_type}", [(value,) for value in cases])
        results = [row[0] for row in inputs.select(expression(col("x"))).collect()]
        assert dict(zip(cases, results)) == cases

    return assert_cases


def test_parse_time_requires_exact_format_and_valid_timestamp(check):
    invalid = [
        "2026-02-29T01:00",
        "2026-05-01T24:00",
        "2026-05-01T01:60",
        "2026-05-01 01:00",
    ]
    invalid += [
        "2026-05-01T01:00:00",
        "2026-05-01T01:00\n",
        "2026-5-1T1:00",
        "2026",
        "",
        None,
    ]
    valid = {"2028-02-29T23:00": at("2028-02-29 23:00")}
    check(clock.parse_time, valid | dict.fromkeys(invalid))


def test_timestamps_in_session_timezone_dst_gap_are_preserved(check):
    dst_gap_hour = at("2026-03-29 02:00")
    check(clock.parse_time, {"2026-03-29T02:00": dst_gap_hour})
    check(clock.format_time, {dst_gap_hour: "2026-03-29T02:00"}, "timestamp_ntz")
    check(
        clock.floor_to_hours, {at("2026-03-29 02:59:59"): dst_gap_hour}, "timestamp_ntz"
    )
    check(
        clock.at_hour_zero,
        {at("2026-03-29 05:30"): at("2026-03-29 00:30")},
        "timestamp_ntz",
    )


def test_parse_date_requires_exact_format_and_valid_date(check):
    invalid = [
        "2026-11-31",
        "2026-1-05",
        " 2026-01-05",
        "05.01.2026",
        "today",
        "",
        None,
    ]
    check(clock.parse_date, {"2026-01-05": date(2026, 1, 5)} | dict.fromkeys(invalid))


def test_seconds_between_truncates_toward_zero(check):
    noon = lit("2026-05-01 12:00:00").cast("timestamp_ntz")
    cases = {
        at("2026-05-01 12:00:01.9"): 1,
        at("2026-05-01 11:59:58.1"): -1,
        None: None,
    }
    check(lambda end: clock.seconds_between(noon, end), cases, "timestamp_ntz")


@pytest.mark.parametrize(
    "feed, other", [(WEATHER, AQ), (AQ, WEATHER)], ids=["weather", "aq"]
)
def test_file_version_requires_feed_name_and_valid_timestamp_suffix(check, feed, other):
    fetched_at = at("2026-03-29 02:05:07")
    cases = {
        f"a/{feed.name}_2026-03-29_02-05-07.json": fetched_at,
        f"a/copy of {feed.name}_2026-03-29_02-05-07.json": fetched_at,
        f"a/{other.name}_2026-03-29_02-05-07.json": None,
        f"a/{feed.name}_2026-03-29_02-05-07 (1).json": None,
        f"a/{feed.name}_2026-03-29_02-05-07.json.tmp": None,
        f"a/{feed.name}_2026-02-30_02-05-07.json": None,
        f"a/{feed.name}_2026-03-29_24-00-00.json": None,
        f"a/{feed.name}_2026-03-29_02-05-60.json": None,
    }
    check(lambda path: paths.file_version(path, feed), cases)


def test_files_are_routed_by_basename_only(check):
    unmatched = [
        "Weather_1.json",
        "weather_1/notes.json",
        "old_aq_1.json",
        "aq_1.json ",
        "aq.json",
    ]
    routed = {"weather_.json": "weather", "weather_x/aq_1.json": "aq"}
    check(paths.feed_name, routed | dict.fromkeys(unmatched))


@pytest.mark.parametrize(
    "metric, cases",
    [
        (
            "apparent_temperature",
            {-5: 0, 10: 0, 12.5: 0.5, 15: 1, 22: 1, 24: 0.5, 26: 0, 50: 0},
        ),
        ("relative_humidity_2m", {30: 0, 35: 0.5, 50: 1, 75: 0.25, 80: 0}),
        ("wind_speed_10m", {-3: 0, 3: 0.25, 12: 1, 19: 1, 29: 0.5, 39: 0}),
        ("surface_pressure", {990: 0, 1015: 0.5, 1020: 1, 1040: 1}),
        ("surface_pressure_delta", {-5: 0, 0: 0.625, 3: 1, 20: 1}),
        ("european_aqi", {-1: 1, 25: 1, 62.5: 0.5, 100: 0}),
        ("cloud_cover", {0: 1, 50: 1, 70: 0.5, 90: 0}),
    ],
)
def test_built_in_curves(check, metric, cases):
    check(
        lambda value: built_in_score(metric, value),
        cases | {None: None, nan: None},
        "double",
    )


def test_score_handles_zero_width_reversed_and_incomplete_slopes(check):
    check(
        lambda value: score(value, (5, 5), (9, 9)),
        {4.9: 0, 5: 1, 9: 1, 9.1: 0},
        "double",
    )
    check(lambda value: score(value, (8, 2), None), {1: 0, 2: 1, 5: 1}, "double")
    check(
        lambda value: score(value, (None, 2), (4, None)),
        {-9: 1, 9: 1, None: None},
        "double",
    )


def test_haversine_distance_wraps_across_antimeridian(check):
    zero, start = lit(0.0), lit(179.5)
    cases = {179.5: 0, -179.5: 111_195, -0.5: 20_015_087}
    check(
        lambda longitude: haversine_distance(zero, start, zero, longitude),
        cases,
        "double",
    )


def test_resolve_timezone_requires_exact_name(spark, check):
    unknown = [
        "europe/berlin",
        "Europe/Berlin ",
        "+01:00",
        "GMT+1",
        "Mars/Olympus",
        "",
        None,
    ]
    known = {"Europe/Berlin": "Europe/Berlin", "EST": "Etc/GMT+5"}
    check(lambda _: resolve_timezone(spark, "x"), known | dict.fromkeys(unknown))
