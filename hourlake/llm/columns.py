"""Column expressions shared by the text operators."""

import json
from collections.abc import Callable, Iterable, Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    from_json,
    lit,
    regexp_extract_all,
    transform,
    translate,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def null_to_empty(text: Column | str) -> Column:
    return coalesce(text, lit(""))


def extract_words(text: Column | str) -> Column:
    """Split text into words on ASCII whitespace. Null text yields an empty array."""
    return regexp_extract_all(null_to_empty(text), lit(WORD_PATTERN), 0)


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, ascii_uppercase, ascii_lowercase)


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once per row.

    A named column does not guarantee this. When Spark pushes down a filter or collapses
    projections, it may inline the expression into a lambda, where it runs once per array element.
    """
    return transform(array(value), lambda x: func(x))[0]


def unique_column_name(df: DataFrame, name: str) -> str:
    """Prefix ``name`` with underscores until it does not collide with an existing column."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def literal_table(
    spark: SparkSession, rows: Iterable[Sequence[str]], *names: str
) -> DataFrame:
    """Embed rows of strings in the query plan, so reading them needs no Python worker."""
    records = explode(from_json(lit(json.dumps(list(rows))), "array<array<string>>"))
    records_df = spark.range(1, numPartitions=1).select(records.alias("record"))
    return records_df.select(
        *(col("record")[i].alias(name) for i, name in enumerate(names))
    )
