"""Test file parsing, validation, recovery and flattening on synthetic, often malformed payloads."""

import json

import pytest
from pyspark.sql.functions import lit

from hourlake import schemas
from hourlake.feeds import (
    AQ,
    ENVELOPE_SCHEMA,
    SOURCE_FILE_COLUMN,
    MEASURES,
    VERSION_COLUMN,
    WEATHER,
    Feed,
)
from hourlake.operators.documents import (
    parse_documents,
    to_metadata,
    to_readings,
    to_units,
)
from hourlake.operators.intake import recover_readings
from hourlake.operators.series import CLOCK_COLUMN
from hourlake.operators.variants import parse_variants
from hourlake.plans.export import export_documents
from hourlake.plans.quarantine import quarantine_files
from hourlake.sources.data_folder import DataFolder
from tests.builders import at, document, frame, hourly_range, landed
from tests.compare import assert_tables_equal, collect_sorted_rows

NAME = "aq_2026-05-01_00-05-00.json"
TIMES = ["2026-05-01T00:00", "2026-05-01T01:00"]
HOURLY_ARRAYS = {
    "time": TIMES,
    "pm2_5": [1.5, 2],
    "ozone": [3, None],
    "european_aqi": [5, 6],
}


def aq_body(**arrays) -> str:
    return json.dumps({"hourly": HOURLY_ARRAYS | arrays})


# A valid document followed by text that tries to close an enclosing JSON array.
JSON_INJECTION_BODIES = [
    aq_body() + suffix
    for suffix in ('],"x":[1', '],"closed":true} <html>', "]}", ",{}]}", "]", ',"x"]')
]


def aq_documents(spark, **arrays):
    return frame(
        spark,
        schemas.documents(AQ),
        [{SOURCE_FILE_COLUMN: NAME, "hourly": HOURLY_ARRAYS | arrays}],
    )


@pytest.mark.usefixtures("any_ansi_mode")
def test_body_must_be_single_json_object_matching_schema(spark):
    valid_bodies = [
        "{}",
        ' \n{"latitude": 48, "hourly": null}\r\n',
        '{"error": true, "reason": "Too many requests"}',
        '{"Latitude": "north", "hourly": {"time": [null], "pollen": ["high"]}}',
    ]
    corrupt_bodies = [
        *["", " ", "null", "7", "[]", "[{}]", "{} {}", "{},{}", "{}x", "<html></html>"],
        aq_body()[:-3],
        *JSON_INJECTION_BODIES,
        "{'latitude': 48}",
        '{"latitude": 48,}',
        '{"latitude": NaN}',
        '{"latitude": "NaN"}',
        '{"latitude": "48"}',
        '{"latitude": ""}',
        '{"utc_offset_seconds": 1.5}',
        '{"utc_offset_seconds": 3000000000}',
        '{"timezone": 1}',
        '{"hourly_units": {"ozone": {}}}',
        '{"hourly": []}',
        aq_body(time=[TIMES[0], 5]),
        aq_body(ozone=[1, True]),
        aq_body(ozone=3),
    ]
    bodies = {str(i): body for i, body in enumerate(valid_bodies + corrupt_bodies)}
    parsed_rows = parse_documents(landed(spark, bodies), AQ).collect()
    assert [
        bodies[row[SOURCE_FILE_COLUMN]] for row in parsed_rows if not row.is_corrupt
    ] == valid_bodies
    assert [row.corrupt_text for row in parsed_rows if row.is_corrupt] == corrupt_bodies
    assert not any(
        row[name]
        for row in parsed_rows
        if row.is_corrupt
        for name in AQ.document_schema.names
    )


def test_decodes_escapes_and_preserves_nulls_in_arrays(spark):
    body = json.dumps(
        {"hourly": HOURLY_ARRAYS, "hourly_units": {"ozone": "µg/m³"}}, indent=2
    )
    row = parse_documents(landed(spark, {NAME: body}), AQ).first()
    assert row.hourly.asDict() == HOURLY_ARRAYS
    assert row.hourly_units == (None, None, "µg/m³", None)


def test_pads_short_arrays_and_keeps_rows_with_invalid_timestamps(spark):
    readings_df = to_readings(
        aq_documents(spark, time=[TIMES[0], "n/a"], pm2_5=[1, 2, 3]), AQ
    )
    assert collect_sorted_rows(readings_df, *AQ.fields) == [
        (at(TIMES[0]), 1, 3, 5),
        (None, 2, None, 6),
        (None, 3, None, None),
    ]


def test_drops_document_with_missing_array_unless_allowed(spark):
    docs_df = aq_documents(spark, ozone=None)
    assert to_readings(docs_df, AQ).isEmpty()
    lenient_df = to_readings(docs_df, AQ, allow_missing_arrays=True)
    assert collect_sorted_rows(lenient_df, "pm2_5", "ozone") == [(1.5, None), (2, None)]


def test_readings_preserve_measure_types_and_do_not_require_site_id(spark):
    schema = f"{SOURCE_FILE_COLUMN} string, hourly struct<time: array<string>, birch: array<string>>"
    docs_df = frame(spark, schema, [(NAME, {"time": TIMES[:1], "birch": ["07"]})])
    readings_df = to_readings(docs_df, Feed("pollen", ("birch",)), keys=())
    assert collect_sorted_rows(readings_df) == [(NAME, at(TIMES[0]), "07")]


def test_units_and_metadata_are_preserved_verbatim(spark):
    doc = document(WEATHER, 7, "2026-05-01 00:05", hourly_range("2026-05-01", 0))
    doc["hourly_units"] = {"temperature_2m": "°f ", "uv_index": ""}
    docs_df = frame(spark, schemas.documents(WEATHER), [doc])

    units = to_units(docs_df, WEATHER).first()
    assert (units.temperature_2m_unit, units.uv_index_unit, units.time_unit) == (
        "°f ",
        "",
        None,
    )
    source_fields = {
        name: doc.get(name)
        for name in (SOURCE_FILE_COLUMN, "site_id", *ENVELOPE_SCHEMA.names)
    }
    metadata = to_metadata(docs_df, WEATHER).first()
    assert metadata.asDict() == source_fields | {VERSION_COLUMN: at("2026-05-01 00:05")}


def test_reports_first_failed_check_and_routes_each_file_to_one_table(spark, lake):
    bodies = {
        f"stray_name/{NAME}.tmp": "",
        "corrupt/aq_export.json": aq_body(ozone=["3", "4"]),
        "no_version/aq_export.json": "{}",
        f"no_hourly/{NAME}": "{}",
        f"missing_array/{NAME}": aq_body(ozone=None, pm2_5=[]),
        f"ragged/{NAME}": aq_body(time=["n/a"]),
        f"no_hours/{NAME}": aq_body(**dict.fromkeys(HOURLY_ARRAYS, [])),
        f"bad_time/{NAME}": aq_body(time=[None, None]),
        f"repeated_hour/{NAME}": aq_body(time=TIMES[:1] * 2),
        f"ok/{NAME}": aq_body(),
    }
    verdicts_df = quarantine_files(landed(spark, bodies), lake)
    assert collect_sorted_rows(verdicts_df, "path", "verdict") == [
        (p, p.split("/")[0]) for p in sorted(bodies)
    ]

    def read_bodies(table):
        df = spark.read.parquet(lake.bronze(f"intake/table={table}"))
        return dict(collect_sorted_rows(df, "path", "body"))

    assert read_bodies("accepted") == {f"ok/{NAME}": bodies.pop(f"ok/{NAME}")}
    assert read_bodies("quarantine") == bodies


def test_recovery_aligns_to_time_array_and_parses_plain_decimals(spark):
    bodies = {
        "aq_sound.json": aq_body(),
        "aq_cut_off.json": aq_body(ozone=None)[:-1],
        "aq_timeless.json": aq_body(ozone=None, time=None),
        "aq_missing.json": aq_body(ozone=None, pm2_5=[1, 2, 3], european_aqi=[5]),
        "aq_quoted.json": aq_body(
            pm2_5=["-3.5", "1e3"], ozone=[" 4", 4], european_aqi=[True, "6"]
        ),
    }
    assert collect_sorted_rows(
        recover_readings(landed(spark, bodies)), "path", "position", *AQ.measures
    ) == [
        ("aq_missing.json", 0, 1, None, 5),
        ("aq_missing.json", 1, 2, None, None),
        ("aq_quoted.json", 0, -3.5, None, None),
        ("aq_quoted.json", 1, None, 4, 6),
    ]


def test_exported_documents_round_trip_to_same_hourly_rows(spark, odd_dir, lake):
    hourly_df = DataFolder(spark, odd_dir).hours()
    exported_df = export_documents(hourly_df, lake).withColumn(
        SOURCE_FILE_COLUMN, lit("export")
    )
    assert_tables_equal(
        to_readings(exported_df, Feed("all", MEASURES)).drop(SOURCE_FILE_COLUMN),
        hourly_df.drop(CLOCK_COLUMN),
    )


def test_trailing_json_injection_is_rejected_as_corrupt(spark, lake):
    bodies = {f"{i}/{NAME}": body for i, body in enumerate(JSON_INJECTION_BODIES)}
    quoted_number_bodies = {
        path: body.replace("1.5", '"1.5"') for path, body in bodies.items()
    }
    verdicts_df = quarantine_files(landed(spark, bodies), lake)
    assert {row.verdict for row in verdicts_df.collect()} == {"corrupt"}
    assert parse_variants(landed(spark, bodies)).filter("NOT is_corrupt").isEmpty()
    assert recover_readings(landed(spark, quoted_number_bodies)).isEmpty()
