"""Validate landed files and route them to the accepted or quarantine table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from hourlake.functions.reshape import union_all
from hourlake.operators.intake import with_validation_verdict
from hourlake.sources.files import exists
from hourlake.sources.lake import Lake
from hourlake.sources.table import Table, create_empty_df


def quarantine_files(files: DataFrame, lake: Lake) -> DataFrame:
    """Write each file's content and validation result to one of two tables; return all results.

    The tables are the ``table=accepted`` and ``table=quarantine`` partitions of ``bronze/intake``.
    A single write populates both, so each file is read and parsed once, without a shuffle.
    """
    spark = lake.spark
    base_path = lake.bronze("intake")
    validated = with_validation_verdict(files)
    destination = when(col("verdict") == "ok", "accepted").otherwise("quarantine")
    writer = validated.withColumn("table", destination).write.partitionBy("table")
    writer.option("partitionOverwriteMode", "static").parquet(base_path, "overwrite")

    names = ("accepted", "quarantine")
    tables = [
        Table(spark, f"{base_path}/table={name}", validated.schema) for name in names
    ]
    for table in tables:
        if not exists(spark, table.path):
            table.append(create_empty_df(spark, table.schema))
    return union_all(table.read() for table in tables).select(
        "path", "site_id", "verdict"
    )
