"""Generate a small synthetic data folder covering edge cases and data quality issues.

The dates fall around both DST transitions and a year boundary. The sites include duplicate
coordinates, pairs across the antimeridian and a pole, and one ID missing from the sites table.
"""

import json
from datetime import datetime, timedelta
from itertools import product
from pathlib import Path
from random import Random

import pyarrow.parquet as pq

from hourlake import schemas
from hourlake.feeds import (
    AQ,
    FEEDS,
    SOURCE_FILE_COLUMN,
    MEASURES,
    VERSION_COLUMN,
    WEATHER,
    Feed,
)
from tests.builders import make_arrow_table, at, to_json_body, hourly_range

SCHEMAS = {
    "landing_files": schemas.LANDED_FILES,
    "weather_docs": schemas.documents(WEATHER),
    "aq_docs": schemas.documents(AQ),
    "weather_hourly": schemas.versioned_readings(WEATHER),
    "aq_hourly": schemas.readings(AQ),
    "weather_metadata": schemas.METADATA,
    "aq_metadata": schemas.METADATA,
    "file_units": schemas.units(("time", *MEASURES)),
    "hourly_history": schemas.HOURS,
    "sites": schemas.SITES,
    "threshold_profiles": schemas.PROFILES,
    "backfill_requests": schemas.REQUESTS,
}

COORDINATES = [
    (48.1, 11.6),
    (48.1, 11.6),
    (48.15, 11.5),
    (48.2, 11.7),
    (-16.5, 179.95),
    (-16.5, -179.95),
    (-16.6, 180.0),
    (89.95, 10.0),
    (89.95, -170.0),
]
SITE_IDS = range(-1, len(COORDINATES))
DAYS = [
    "2026-03-28",
    "2026-03-29",
    "2026-10-25",
    "2026-11-30",
    "2026-12-31",
    "2027-01-01",
]
TIME_ZONES = [
    "Europe/Berlin",
    "Europe/Berlin",
    "Asia/Kolkata",
    "GMT",
    "europe/berlin",
    "+01:00",
    None,
]
UNITS = ["°C", "°C", "°C", "°f ", "km/h", "M/S", " kn", "mp/h", "K", "", None]
INVALID_TIMESTAMPS = [
    "",
    "n/a",
    "2026-02-30T01:00",
    "2026-03-28T24:00",
    "2026-03-28 01:00",
    None,
]

# Use few values per measure so ties are common. They lie on and around the scoring curve bounds.
MEASURE_VALUES = dict.fromkeys(
    MEASURES, (-25.0, 0.0, 10.0, 12.5, 15.0, 19.0, 22.0, 25.0, 40.3, 130.0)
)
MEASURE_VALUES["surface_pressure"] = (
    900.0,
    954.4,
    1005.1,
    1010.0,
    1015.0,
    1020.0,
    1030.0,
    1070.0,
)


def write_tables(folder: Path, tables: dict[str, list]) -> str:
    """Write the tables to a data folder as Parquet. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def generate_edge_case_tables(seed: int) -> dict[str, list]:
    rng = Random(seed)
    tables = {
        "sites": _generate_sites(rng),
        "threshold_profiles": _generate_threshold_profiles(rng),
        "backfill_requests": _generate_requests(rng),
        "hourly_history": _generate_history(rng),
        "landing_files": [],
        "file_units": [],
    }
    for feed in FEEDS:
        readings, metadata, units = _generate_stored_feed(rng, feed)
        tables |= {f"{feed.name}_hourly": readings, f"{feed.name}_metadata": metadata}
        tables["file_units"] += units
        tables[f"{feed.name}_docs"] = _generate_documents(rng, feed, "parsed")
        tables["landing_files"] += [
            _generate_landed_file(rng, doc)
            for doc in _generate_documents(rng, feed, "landed")
        ]
    return tables


def _random_measure_values(rng: Random, measures: tuple[str, ...]) -> dict:
    return {
        measure: rng.choice([*MEASURE_VALUES[measure], None]) for measure in measures
    }


def _files(rng: Random, feed: Feed, stage: str):
    """Yield each file's header (lineage and envelope fields), version and hourly timestamps."""
    for site_id, file_index in product(SITE_IDS, range(14)):
        version = at(rng.choice(DAYS)) + timedelta(
            seconds=rng.choice([7500, 8100, 8101])
        )
        version_str = f"{version:%Y-%m-%d_%H-%M-%S}"
        suffixes = [version_str] * 9 + [
            f"{version_str} (1)",
            "export",
            "2026-02-30_00-05-00",
        ]
        suffix = rng.choice(suffixes)
        latitude, longitude = rng.choice(
            [
                COORDINATES[site_id],
                COORDINATES[site_id],
                COORDINATES[site_id - site_id % 2],
            ]
        )
        header = {
            SOURCE_FILE_COLUMN: f"{stage}/a b+ü%20{site_id}/{file_index}/{feed.name}_{suffix}.json",
            "site_id": site_id,
            "latitude": rng.choice([latitude] * 9 + [None]),
            "longitude": longitude if feed == WEATHER else longitude * 0.9999,
            "utc_offset_seconds": rng.choice([3600, 3600, 7200, 19800, None]),
            "timezone": rng.choice(TIME_ZONES),
            "elevation": rng.choice([5.0, 7.5, None]),
        }
        times = hourly_range(rng.choice(DAYS), rng.choice([0, 5, 24, 24, 24, 50]))
        times += times[: rng.choice([0, 0, 0, 2])]
        yield header, version if suffix == version_str else None, times


def _generate_stored_feed(rng: Random, feed: Feed) -> tuple[list, list, list]:
    readings, metadata, units = [], [], []
    for header, version, times in _files(rng, feed, "stored"):
        loaded_at = rng.choice([None, *map(at, DAYS)])
        for time in times:
            base_row = {
                "time": time,
                VERSION_COLUMN: loaded_at,
                **_random_measure_values(rng, feed.measures),
            }
            anomalies = [
                {"time": None},
                {"time": time.replace(minute=30)},
                {"site_id": 0},
            ]
            anomalies.append({VERSION_COLUMN: at(DAYS[-1])})
            readings.append(header | base_row | rng.choice([{}] * 60 + anomalies))
        readings += readings[-1:] * rng.choice([0, 0, 0, 2])
        if rng.random() < 0.9:
            metadata.append(header | {VERSION_COLUMN: version})
        if rng.random() < 0.9:
            declared_units = {
                f"{field}_unit": rng.choice(UNITS) for field in feed.fields
            }
            celsius = {"temperature_2m_unit": "°C"} if feed == WEATHER else {}
            units.append(header | declared_units | rng.choice([celsius, celsius, {}]))
    for i, original in enumerate(rng.choices(metadata[:12], k=12)):
        duplicates = [
            row | {SOURCE_FILE_COLUMN: f"again/{i}"}
            for row in readings
            if row[SOURCE_FILE_COLUMN] == original[SOURCE_FILE_COLUMN]
        ]
        readings += rng.choice(
            [duplicates[::-1], duplicates[::-1], duplicates + duplicates[:1]]
        )
    return readings, metadata, units


def _generate_documents(rng: Random, feed: Feed, stage: str) -> list[dict]:
    documents = []
    for header, _, times in _files(rng, feed, stage):
        rows = [_random_measure_values(rng, feed.measures) for _ in times]
        hourly = {measure: [row[measure] for row in rows] for measure in feed.measures}
        hourly["time"] = [f"{time:%Y-%m-%dT%H:%M}" for time in times]
        field = rng.choice(feed.fields)
        bad_time = {"time": [rng.choice(INVALID_TIMESTAMPS), *hourly["time"][1:]]}
        hourly |= rng.choice(
            [{}] * 8 + [{field: None}, {field: hourly[field][:3]}, bad_time]
        )
        units = {field: rng.choice(UNITS) for field in feed.fields}
        null_overrides = rng.choice(
            [{}] * 12 + [{"hourly": None}, {"hourly_units": None}]
        )
        documents.append(
            header | {"hourly": hourly, "hourly_units": units} | null_overrides
        )
    return documents


def _generate_landed_file(
    rng: Random, document: dict
) -> tuple[str, int, datetime, str]:
    body = to_json_body(document)
    # Payloads that are deliberately malformed or deviate from the schema.
    bad_bodies = [
        "",
        body[:-9],
        body + body,
        f"[{body}]",
        "<html>Bad gateway</html>",
        body.replace("12.5", '"12.5"'),
        body.replace("40.3", '"n/a"'),
        to_json_body(document | {"timezone": 1}),
        to_json_body(document | {"utc_offset_seconds": 0.5}),
        to_json_body(
            document
            | {"model": {"runs": [[1, 2.5], []], "Beta": True, "tags": [{"a": "b"}]}}
        ),
        json.dumps({"error": True, "reason": "Too many requests"}),
    ]
    path = document[SOURCE_FILE_COLUMN]
    invalid_paths = [
        f"{path}.tmp",
        path.replace("/weather_", "/Weather_").replace("/aq_", "/old_aq_"),
    ]
    landed_at = at(rng.choice(DAYS)) + timedelta(
        seconds=rng.choice([7510.5, 11700, 11701])
    )
    return (
        rng.choice([path] * 20 + invalid_paths),
        document["site_id"],
        landed_at,
        rng.choice([body] * 25 + bad_bodies),
    )


def _generate_history(rng: Random) -> list[dict]:
    rows = []
    for site_id in SITE_IDS:
        start = "2026-03-17" if site_id < 4 else "2026-12-22"
        values = _random_measure_values(rng, MEASURES)
        gap_hours_left = 0
        for time in hourly_range(start, 1 if site_id == 8 else 14 * 24):
            gap_hours_left = max(
                gap_hours_left - 1, rng.choice([0] * 90 + [1, 2, 5, 6, 30])
            )
            values |= _random_measure_values(rng, tuple(rng.sample(MEASURES, 2)))
            if site_id == 8 or not gap_hours_left:
                row = {"site_id": site_id, "time": time, **values}
                rows += rng.choice(
                    [[row]] * 20 + [[row, row], [row, row | {"ozone": 7.0}]]
                )
    rng.shuffle(rows)
    return rows


def _generate_sites(rng: Random) -> list[tuple]:
    profiles = ["profile 0", "profile 1", "profile 2", "Profile 0", "trapezoid", None]
    return [
        (
            site_id,
            rng.choice(["Harbour", "", None]),
            rng.choice(["North", "north ", None]),
        )
        + (*coordinates, "Europe/Berlin", profiles[site_id % len(profiles)])
        for site_id, coordinates in enumerate(COORDINATES)
    ]


def _generate_threshold_profiles(rng: Random) -> list[dict]:
    return [
        {"thresholds_id": name}
        | {
            bound: rng.choice([value] * 8 + [None, value - 5, value + 10])
            for bound, value in schemas.BUILT_IN_BOUNDS.items()
        }
        for name in ("trapezoid", "Trapezoid", *[f"profile {i}" for i in range(8)])
    ]


def _generate_requests(rng: Random) -> list[tuple]:
    dates = [
        *DAYS,
        *DAYS,
        "0026-03-28",
        "9999-12-31",
        "2026-11-31",
        "2026-3-28",
        "",
        None,
    ]
    return [
        (
            request_id,
            rng.choice(SITE_IDS),
            *rng.choices(dates, k=2),
            at(rng.choice(DAYS)),
        )
        for request_id in range(80)
    ]
