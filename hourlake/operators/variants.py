"""Schema inference and extraction of arbitrarily named measures for documents stored as VARIANT."""

import re
from collections import Counter, defaultdict
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_except,
    array_max,
    array_repeat,
    array_size,
    arrays_zip,
    col,
    concat,
    explode,
    lit,
    map_filter,
    map_keys,
    map_values,
    posexplode,
    regexp_replace,
    schema_of_variant,
    size,
    transform,
    transform_values,
    try_variant_get,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    NullType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from hourlake.feeds import SOURCE_FILE_COLUMN, VERSION_COLUMN, Feed
from hourlake.functions.clock import parse_time
from hourlake.functions.paths import file_version
from hourlake.functions.reshape import evaluate_once
from hourlake.functions.strict_json import json_type, lenient_number, parse_object

_NUMERIC_TYPE_PATTERN = r"(?<=: |<)(?:BIGINT|DECIMAL\(\d+,\d+\))(?=[,>])"


def parse_variants(files: DataFrame) -> DataFrame:
    """Parse each landed file into ``content`` and its schema (``shape``), keeping corrupt text.

    Numeric types in the schema are widened to double, since a field holding integers may later hold
    fractions. Files with the same structure therefore have the same schema.
    """
    is_corrupt = col("content").isNull()
    return files.withColumn("content", evaluate_once(parse_object(col("body")))).select(
        col("path").alias(SOURCE_FILE_COLUMN),
        "site_id",
        is_corrupt.alias("is_corrupt"),
        when(is_corrupt, col("body")).alias("corrupt_text"),
        "content",
        regexp_replace(
            schema_of_variant("content"), _NUMERIC_TYPE_PATTERN, "DOUBLE"
        ).alias("shape"),
    )


def infer_merged_schema(rows: DataFrame) -> StructType:
    """Merge the schemas in ``shape`` into one struct. Only distinct schemas reach the driver.

    On type conflicts, objects take precedence over arrays and arrays over scalars; among scalars,
    the type used by the most files is chosen. Keys that differ only in case would collide as column
    names, so the most common spelling is used.
    """
    type_votes = _Votes()
    for variant_schema, file_count in (
        rows.groupBy("shape").count().dropna().toLocalIterator()
    ):
        ddl = re.sub(
            r"(`[^`]*`)|OBJECT<", lambda match: match[1] or "STRUCT<", variant_schema
        )
        type_votes.add(DataType.fromDDL(ddl), file_count)
    return type_votes.winner() if type_votes.members else StructType()


@dataclass
class _Votes:
    """The types observed at one JSON path, weighted by file count."""

    files: int = 0
    members: dict[str, "_Votes"] = field(default_factory=lambda: defaultdict(_Votes))
    elements: "_Votes | None" = None
    leaves: Counter = field(default_factory=Counter)

    def add(self, data_type: DataType, file_count: int) -> None:
        self.files += file_count
        if isinstance(data_type, StructType):
            for struct_field in data_type:
                self.members[struct_field.name].add(struct_field.dataType, file_count)
        elif isinstance(data_type, ArrayType):
            self.elements = self.elements or _Votes()
            self.elements.add(data_type.elementType, file_count)
        elif not isinstance(data_type, NullType | VariantType):
            self.leaves[data_type] += file_count

    def winner(self) -> DataType:
        if self.members:
            keys_by_frequency = sorted(
                self.members, key=lambda key: (self.members[key].files, key)
            )
            keys = sorted({key.lower(): key for key in keys_by_frequency}.values())
            return StructType(
                [StructField(key, self.members[key].winner()) for key in keys]
            )
        if self.elements:
            return ArrayType(self.elements.winner())
        return max(
            [StringType(), DoubleType(), *self.leaves], key=self.leaves.__getitem__
        )


def _extract_variant_map(path: str) -> Column:
    return try_variant_get("content", path, "map<string, variant>")


def to_measure_readings(rows: DataFrame, feed: Feed) -> DataFrame:
    """Return one row per document, ``measure`` and ``position`` in its longest hourly array.

    Every array in ``hourly`` except ``time`` is a measure. Documents missing any of the feed's
    required arrays are dropped. Quoted plain decimals are parsed as numbers, and any other
    non-numeric ``value`` becomes null.
    """
    hourly_arrays = transform_values(
        _extract_variant_map("$.hourly"), lambda _, v: v.try_cast("array<variant>")
    )
    arrays = col("arrays")
    max_length = array_max(transform(map_values(arrays), array_size))
    times = transform(
        arrays["time"], lambda raw_time: parse_time(raw_time.try_cast("string"))
    )
    padding = array_repeat(lit(None), max_length - array_size(arrays["time"]))
    return (
        rows.withColumn(
            "arrays",
            evaluate_once(map_filter(hourly_arrays, lambda _, v: v.isNotNull())),
        )
        .filter(size(array_except(lit(list(feed.fields)), map_keys(arrays))) == 0)
        .withColumn("times", evaluate_once(concat(times, padding)))
        .select(
            SOURCE_FILE_COLUMN,
            "site_id",
            "times",
            explode(arrays).alias("measure", "values"),
        )
        .filter(col("measure") != "time")
        .select(
            "*", posexplode(arrays_zip("times", "values")).alias("position", "reading")
        )
        .select(
            SOURCE_FILE_COLUMN,
            "site_id",
            "measure",
            "position",
            col("reading.times").alias("time"),
            lenient_number(col("reading.values")).alias("value"),
        )
    )


def to_measure_units(rows: DataFrame, feed: Feed) -> DataFrame:
    """Return one row per document and ``measure`` whose ``unit`` is a JSON string."""
    units = rows.select(
        SOURCE_FILE_COLUMN,
        explode(_extract_variant_map("$.hourly_units")).alias("measure", "unit"),
    )
    string_units = units.filter(json_type(col("unit")) == "STRING")
    return string_units.withColumn("unit", col("unit").try_cast("string"))


def to_loose_metadata(rows: DataFrame, feed: Feed) -> DataFrame:
    """Return one row per file, with its version and an ``envelope`` map of its non-hourly fields."""
    envelope = map_filter(
        _extract_variant_map("$"), lambda key, _: ~key.isin("hourly", "hourly_units")
    )
    return rows.select(
        SOURCE_FILE_COLUMN,
        "site_id",
        transform_values(envelope, lambda _, value: value.try_cast("string")).alias(
            "envelope"
        ),
        file_version(col(SOURCE_FILE_COLUMN), feed).alias(VERSION_COLUMN),
    )
