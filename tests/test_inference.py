"""Test schema inference and evolution using synthetic landed files, some of them malformed."""

import json

import pytest

from hourlake import schemas
from hourlake.feeds import AQ, SOURCE_FILE_COLUMN, WEATHER
from hourlake.operators.inference import field_inventory
from hourlake.queries.ingestion import raw_inferred, raw_weather
from hourlake.sources.landing import LandingTable
from hourlake.streaming.inferred import InferredTables
from tests.builders import add_parquet_file, at, landed
from tests.compare import assert_tables_equal, collect_sorted_rows


@pytest.fixture
def deliver(spark, lake, tmp_path):
    """Append files to the landing table, run ingestion and return the inferred tables."""
    landing = LandingTable(spark, str(tmp_path / "landing"))
    tables = InferredTables(lake)

    def ingest_files(payloads: dict[str, str | dict]) -> InferredTables:
        texts = {
            path: p if isinstance(p, str) else json.dumps(p)
            for path, p in payloads.items()
        }
        files = [(path, 1, at("2026-05-01"), text) for path, text in texts.items()]
        add_parquet_file(landing.path, schemas.LANDED_FILES, files)
        tables.ingest(landing.stream())
        return tables

    return ingest_files


def collect_rows_by_path(tables: InferredTables) -> dict[str, dict]:
    rows = tables.typed(AQ).collect()
    assert len(rows) == len({row[SOURCE_FILE_COLUMN] for row in rows})
    return {row[SOURCE_FILE_COLUMN]: row.asDict(recursive=True) for row in rows}


def test_infers_narrowest_common_type_for_each_leaf_field(spark):
    payloads = {
        "aq_1.json": '{"a": 1, "b": 1, "c": true, "d": [[1], [], [null]], "e": [], "A": 1e0}',
        "aq_2.json": '{"a": 123456789012345678901234, "b": 1.0, "c": 1, "f": [{"g": "x"}, {}]}',
        "aq_3.json": '{"a": "cut off',
        "aq_4.json": '[{"a": "in a list"}]',
        "notes.json": '{"a": "of no feed"}',
        "weather_1.json": '{"c": false}',
    }
    assert collect_sorted_rows(field_inventory(landed(spark, payloads))) == [
        ("aq", "A", "double", 1, 0),
        ("aq", "a", "bigint", 2, 0),
        ("aq", "b", "double", 2, 0),
        ("aq", "c", "string", 2, 0),
        ("aq", "d[][]", "bigint", 1, 0),
        ("aq", "f[].g", "string", 1, 1),
        ("weather", "c", "boolean", 1, 0),
    ]


def test_schema_evolves_across_restarts_without_locking_in_early_types(deliver):
    assert collect_rows_by_path(deliver({"aq_0.json": "<html>"}))["aq_0.json"][
        "is_corrupt"
    ]
    deliver({"aq_early.json": {"hourly": "n/a"}})
    deliver({"aq_1.json": {"hourly": {"ozone": [1, 2]}}})
    mismatched = {"model": "b", "hourly": {"ozone": "none"}}
    widened = {"model": "a", "hourly": {"ozone": [0.5], "dust": [3]}}
    rows = collect_rows_by_path(
        deliver({"aq_2.json": widened, "aq_3.json": mismatched})
    )
    assert rows["aq_0.json"]["corrupt_text"] == "<html>"
    assert rows["aq_1.json"]["document"]["hourly"] == {"ozone": [1, 2], "dust": None}
    assert rows["aq_2.json"]["document"] == widened
    assert rows["aq_3.json"]["document"] == {
        "model": "b",
        "hourly": {"ozone": None, "dust": None},
    }
    assert rows["aq_3.json"]["content"].toPython() == mismatched
    assert rows["aq_early.json"]["content"].toPython() == {"hourly": "n/a"}


def test_excessive_or_unusual_keys_cause_no_data_loss(deliver):
    valid = {"hourly": {"ozone": [1]}}
    many_keys = {f"hour {hour}": hour for hour in range(10_001)}
    unusual_keys = {
        "a.b": True,
        "`": "tick",
        "OBJECT<x>": [[1]],
        "": 1,
        "Hourly": 2,
        "select": {"1": 1},
    }
    payloads = {
        "aq_1.json": valid,
        "aq_2.json": valid,
        "aq_3.json": many_keys,
        "aq_4.json": unusual_keys,
    }
    rows = collect_rows_by_path(deliver(payloads))
    for path, payload in payloads.items():
        typed = {
            key: value
            for key, value in rows[path]["document"].items()
            if value is not None
        }
        assert typed == {
            key: value for key, value in payload.items() if key != "Hourly"
        }
        assert rows[path]["content"].toPython() == payload


def test_measure_added_after_restart_is_normalized_with_timestamps_and_unit(deliver):
    base_hourly = dict.fromkeys(AQ.measures, []) | {"time": ["2026-05-01T00:00"]}
    deliver({"aq_1.json": {"hourly": base_hourly | {"dust": "soon"}}}).normalize()
    evolved = {"hourly": base_hourly | {"dust": ["-3.5", True, 2]}, "latitude": "north"}
    evolved["hourly_units"] = {"dust": "µg", "ozone": 1}
    tables = deliver({"aq_2.json": evolved, "aq_3.json": {"hourly": {"dust": [1]}}})
    for _ in range(2):
        tables.normalize()
        dust = tables.readings.read().filter("measure = 'dust'")
        assert collect_sorted_rows(dust, "position", "time", "value") == [
            (0, at("2026-05-01"), -3.5),
            (1, None, None),
            (2, None, 2),
        ]
        assert tables.readings.read().count() == 3 + 4 * 3
        assert collect_sorted_rows(tables.units.read()) == [
            ("aq", "aq_2.json", "dust", "µg")
        ]
        latitudes = collect_sorted_rows(tables.metadata.read(), "envelope.latitude")
        assert latitudes == [("north",), (None,), (None,)]


def test_inferred_and_declared_schemas_agree_on_valid_files(spark, odd_dir):
    declared = raw_weather(spark, odd_dir).filter("NOT is_corrupt")
    inferred = (
        raw_inferred(spark, odd_dir)
        .join(declared, SOURCE_FILE_COLUMN, "left_semi")
        .select(SOURCE_FILE_COLUMN, "weather.*")
    )
    fields = [
        SOURCE_FILE_COLUMN,
        "latitude",
        "timezone",
        *[f"hourly.{field}" for field in WEATHER.fields],
    ]
    assert_tables_equal(inferred.select(*fields), declared.select(*fields))
