"""Export hourly records as JSON documents in the source feed format."""

from pyspark.sql import DataFrame

from hourlake.feeds import MEASURES
from hourlake.operators.documents import to_daily_documents
from hourlake.sources.lake import Lake


def export_documents(hourly_df: DataFrame, lake: Lake) -> DataFrame:
    """Write one JSON line per site-day of merged readings, partitioned by day, and read it back."""
    documents = to_daily_documents(hourly_df, MEASURES)
    path = lake.gold("daily_documents")
    writer = documents.hint("rebalance", "day").write.partitionBy("day")
    writer.option("partitionOverwriteMode", "static").json(path, "overwrite")
    return (
        lake.spark.read.schema(documents.schema).json(path).select(*documents.columns)
    )
