"""Strict JSON parsing that rejects malformed input accepted by ``from_json``.

``from_json`` ignores trailing content after the first value, returns partial results when a field
has the wrong type, and coerces any value to a string where a string is expected.
"""

from functools import reduce
from operator import and_
from uuid import uuid4

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    from_json,
    get,
    lit,
    schema_of_variant,
    transform,
    try_parse_json,
    try_variant_get,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

# Sentinel key, randomized so that input data cannot spoof it.
_END_MARKER = f"end_{uuid4().hex}"

STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# JSON types allowed in string fields, as reported by ``schema_of_variant``. VOID is null.
TEXT_TYPES = {
    StringType(): ("VOID", "STRING"),
    ArrayType(StringType()): ("VOID", "ARRAY<VOID>", "ARRAY<STRING>"),
}


def parse_with_end_marker(text: Column, schema: StructType) -> Column:
    """Parse ``text`` wrapped in an array with an end marker; see :func:`extract_single_object`."""
    element_schema = StructType([*schema, StructField(_END_MARKER, BooleanType())])
    wrapper_schema = (
        StructType()
        .add("values", ArrayType(element_schema))
        .add("rejected", StringType())
    )
    wrapped = concat(lit('{"values":['), text, lit(f',{{"{_END_MARKER}":true}}]}}'))
    return from_json(
        wrapped,
        wrapper_schema,
        STRICT_JSON_OPTIONS | {"columnNameOfCorruptRecord": "rejected"},
    )


def extract_single_object(parsed: Column) -> Column:
    """Return the parsed struct if the input was exactly one object matching the schema, else null.

    The end marker is the second array element only in that case.
    """
    is_valid = parsed["rejected"].isNull() & get(parsed["values"], 1)[_END_MARKER]
    return when(is_valid, get(parsed["values"], 0).dropFields(_END_MARKER))


def parse_object(text: Column) -> Column:
    """Parse ``text`` as a variant; null unless it is one JSON object with no duplicate keys."""
    parsed = try_parse_json(concat(lit("["), text, lit(f',"{_END_MARKER}"]')))

    def extract_single_value(values: Column) -> Column:
        is_single_value = try_variant_get(values, "$[1]", "string") == _END_MARKER
        return when(is_single_value, try_variant_get(values, "$[0]", "variant"))

    return when(
        text.rlike(r"\A\s*+\{"), transform(array(parsed), extract_single_value)[0]
    )


def lenient_number(value: Column) -> Column:
    """Cast a variant holding a number or a plain decimal string to double; null otherwise."""
    type_name = json_type(value)
    is_decimal = value.try_cast("string").rlike(r"\A[-+]?[0-9]+(\.[0-9]+)?\z")
    should_cast = when(type_name == "STRING", is_decimal).otherwise(
        type_name != "BOOLEAN"
    )
    return when(should_cast, value.try_cast("double"))


def json_type(value: Column) -> Column:
    """Return the type name of a variant, or VOID if it is missing or null."""
    return coalesce(schema_of_variant(value), lit("VOID"))


def strings_to_variants(data_type: DataType) -> DataType:
    """Replace string and string-array types with variants to preserve the original JSON types."""
    if isinstance(data_type, StructType):
        return StructType(
            [StructField(f.name, strings_to_variants(f.dataType)) for f in data_type]
        )
    return VariantType() if data_type in TEXT_TYPES else data_type


def has_valid_string_fields(value: Column, data_type: DataType) -> Column:
    """Check that the string fields of ``value`` hold only strings or nulls.

    ``value`` must have been parsed with ``strings_to_variants(data_type)``.
    """
    if isinstance(data_type, StructType):
        return reduce(
            and_,
            (has_valid_string_fields(value[f.name], f.dataType) for f in data_type),
        )
    return (
        json_type(value).isin(*TEXT_TYPES[data_type])
        if data_type in TEXT_TYPES
        else lit(True)
    )
