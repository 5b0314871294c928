"""Builders for small test inputs. All documents and readings are synthetic."""

import json
from collections.abc import Iterable, Mapping
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hourlake import schemas
from hourlake.feeds import FEEDS, SOURCE_FILE_COLUMN, Feed
from hourlake.operators.documents import to_metadata, to_readings
from hourlake.operators.versions import StoredFeed

at = datetime.fromisoformat


def make_arrow_table(schema: StructType, rows: Iterable[Mapping | tuple]) -> pa.Table:
    """Build an Arrow table from mappings or tuples. Missing fields are null."""
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def frame(spark: SparkSession, schema: StructType | str, rows: Iterable) -> DataFrame:
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(struct_type, rows), struct_type)


def add_parquet_file(table_dir: Path | str, schema: StructType, rows: Iterable) -> None:
    """Add one Parquet file to a table's directory."""
    Path(table_dir).mkdir(parents=True, exist_ok=True)
    part_number = len(list(Path(table_dir).iterdir()))
    pq.write_table(
        make_arrow_table(schema, rows), f"{table_dir}/part-{part_number:03}.parquet"
    )


def hourly_range(start: str, count: int) -> list[datetime]:
    return [at(start) + timedelta(hours=offset) for offset in range(count)]


def document(
    feed: Feed, site_id: int, fetched_at: str, times: list[datetime], **values: float
) -> dict:
    """Build a parsed document with a constant value per measure, 1.0 unless set in ``values``."""
    hourly = {
        measure: [values.get(measure, 1.0)] * len(times) for measure in feed.measures
    }
    return {
        SOURCE_FILE_COLUMN: f"site-{site_id}/{feed.name}_{at(fetched_at):%Y-%m-%d_%H-%M-%S}.json",
        "site_id": site_id,
        "latitude": 48.0,
        "longitude": 11.0,
        "utc_offset_seconds": 3600,
        "timezone": "Europe/Berlin",
        "hourly_units": {"time": "iso8601"},
        "hourly": {"time": [f"{time:%Y-%m-%dT%H:%M}" for time in times], **hourly},
    }


def make_feed_documents(
    site_id: int, fetched_at: str, start: str, num_hours: int, pressure: float = 1000.0
) -> list[dict]:
    """Build one document per feed, covering the same hours."""
    times = hourly_range(start, num_hours)
    return [
        document(feed, site_id, fetched_at, times, surface_pressure=pressure)
        for feed in FEEDS
    ]


def filter_by_feed(documents: Iterable[dict], feed: Feed) -> list[dict]:
    return [
        doc for doc in documents if Path(doc[SOURCE_FILE_COLUMN]).match(feed.file_glob)
    ]


def to_json_body(doc: dict) -> str:
    return json.dumps(
        {key: doc[key] for key in doc.keys() - {SOURCE_FILE_COLUMN, "site_id"}},
        indent=1,
    )


def write_landing_files(landing_dir: Path, documents: Iterable[dict]) -> None:
    """Write documents as JSON files under a landing directory."""
    for doc in documents:
        path = landing_dir / doc[SOURCE_FILE_COLUMN]
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(to_json_body(doc))


def landed(spark: SparkSession, bodies_by_path: Mapping[str, str]) -> DataFrame:
    """Build a DataFrame of landed files for one site from their paths and contents."""
    rows = [
        (path, 1, at("2026-05-01 00:06"), body) for path, body in bodies_by_path.items()
    ]
    return frame(spark, schemas.LANDED_FILES, rows)


def to_document_dfs(
    spark: SparkSession, documents: list[dict]
) -> dict[Feed, DataFrame]:
    return {
        feed: frame(spark, schemas.documents(feed), filter_by_feed(documents, feed))
        for feed in FEEDS
    }


def to_stored_feeds(
    spark: SparkSession, documents: list[dict]
) -> dict[Feed, StoredFeed]:
    return {
        feed: StoredFeed(to_readings(df, feed), to_metadata(df, feed))
        for feed, df in to_document_dfs(spark, documents).items()
    }
