"""Schema inference: discover the actual fields and types of landed files."""

import json

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_contains, bool_and, col, forall, when

from hourlake.functions.paths import feed_name


def count_leaves(files: DataFrame) -> DataFrame:
    """Count ``files`` by feed, ``field`` and set of leaf types (``kinds``).

    A leaf is a string, number or boolean at any depth. ``field`` is its dotted path, with ``[]``
    for each array. Bodies that are not a single JSON object are skipped. Counts are partial
    aggregates per Arrow batch. Parsing runs in Python because Spark does not preserve the
    original notation of numeric literals.
    """

    # Nested and self-contained, so that executors need not have the package installed.
    def count_field_types(batches):
        from collections import Counter

        import pyarrow as pa

        spark_types = {str: "string", int: "bigint", float: "double", bool: "boolean"}
        # Decode objects as tuples of pairs to keep duplicate keys. int() rejects NaN and Infinity.
        decode = json.JSONDecoder(object_pairs_hook=tuple, parse_constant=int).decode

        def collect_leaf_types(values, field, types_by_field):
            types = set(map(type, values))
            for leaf_type in types & spark_types.keys():
                types_by_field.setdefault(field[1:], set()).add(spark_types[leaf_type])
            for value in values if types & {tuple, list} else ():
                if isinstance(value, list):
                    collect_leaf_types(value, f"{field}[]", types_by_field)
                elif isinstance(value, tuple):
                    for key, member in value:
                        collect_leaf_types([member], f"{field}.{key}", types_by_field)

        for batch in batches:
            file_counts = Counter()
            for feed, body in zip(batch["feed"].to_pylist(), batch["body"].to_pylist()):
                types_by_field = {}
                try:
                    if isinstance(document := decode(body), tuple):
                        collect_leaf_types([document], "", types_by_field)
                except (ValueError, RecursionError):
                    continue
                for field, type_names in types_by_field.items():
                    file_counts[feed, field, frozenset(type_names)] += 1
            rows = [
                {
                    "feed": feed,
                    "field": field.encode(errors="replace").decode(),
                    "kinds": list(type_names),
                    "files": file_count,
                }
                for (feed, field, type_names), file_count in file_counts.items()
            ]
            if rows:
                yield pa.RecordBatch.from_pylist(rows)

    bodies = files.select(feed_name(col("path")).alias("feed"), "body").dropna()
    return bodies.mapInArrow(
        count_field_types, "feed string, field string, kinds array<string>, files long"
    )


def field_inventory(files: DataFrame) -> DataFrame:
    """List each feed's fields with the narrowest type that fits all observed values."""

    def all_types_in(*type_names: str):
        return bool_and(forall("kinds", lambda type_name: type_name.isin(*type_names)))

    inferred_type = (
        when(all_types_in("bigint"), "bigint")
        .when(all_types_in("bigint", "double"), "double")
        .when(all_types_in("boolean"), "boolean")
        .otherwise("string")
    )
    string_file_count = when(array_contains("kinds", "string"), col("files")).otherwise(
        0
    )
    return (
        count_leaves(files)
        .groupBy("feed", "field")
        .agg(
            inferred_type.alias("inferred_type"),
            F.sum("files").alias("files"),
            F.sum(string_file_count).alias("string_files"),
        )
    )
