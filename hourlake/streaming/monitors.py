"""Monitor file arrivals in the landing zone."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, isnull, to_date, when

from hourlake.feeds import FEEDS, VERSION_COLUMN
from hourlake.operators.intake import arrivals_per_hour, route_files
from hourlake.sources.day_table import DayTable
from hourlake.sources.lake import Lake
from hourlake.sources.table import Table, publish
from hourlake.streaming.run import run_streaming_aggregation
from hourlake.streaming.views import DailyView

LANDED_AT = {feed.name: f"{feed.name}_landed_at" for feed in FEEDS}


def monitor_file_arrivals(files_df: DataFrame, lake: Lake) -> DataFrame:
    """Update and return arrival counts per feed and hour from a stream of landed files.

    State grows by three rows per hour regardless of volume, so no watermark is needed and
    late-arriving files are always counted.
    """
    counts_df = arrivals_per_hour(files_df)
    table = Table(lake.spark, lake.gold("arrivals_per_hour"), counts_df.schema)
    run_streaming_aggregation(
        counts_df, lake.checkpoint(table.path), lambda df: publish(df, table.path)
    )
    return table.read_if_written()


def track_readiness(files_df: DataFrame, lake: Lake) -> DayTable:
    """Record when both feeds had arrived per site and fetch date, from a stream of landed files."""
    landed_at_cols = [
        when(col("feed") == feed, col("landed_at")).alias(column)
        for feed, column in LANDED_AT.items()
    ]
    arrivals_df = (
        route_files(files_df)
        .filter(col(VERSION_COLUMN).isNotNull())
        .select("site_id", to_date(VERSION_COLUMN).alias("fetch_date"), *landed_at_cols)
    )
    view = DailyView(
        "feed_readiness",
        fold=_get_first_arrivals,
        derive=_with_readiness,
        input_time="fetch_date",
        output_time="fetch_date",
    )
    return view.maintain(arrivals_df, lake)


def _get_first_arrivals(sightings: DataFrame) -> DataFrame:
    min_exprs = [F.min(column).alias(column) for column in LANDED_AT.values()]
    return sightings.groupBy("site_id", "fetch_date").agg(*min_exprs)


def _with_readiness(landings: DataFrame) -> DataFrame:
    missing_feed = coalesce(
        *[when(isnull(column), feed) for feed, column in LANDED_AT.items()]
    )
    ready_at = when(missing_feed.isNull(), greatest(*LANDED_AT.values()))
    return landings.withColumns({"ready_at": ready_at, "waiting_for": missing_feed})
