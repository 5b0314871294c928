"""Daily job: ingest landed files and publish the star schema."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit

from hourlake.feeds import FEEDS
from hourlake.functions.reshape import union_all
from hourlake.plans.refresh import publish_loaded
from hourlake.sources.lake import Lake
from hourlake.sources.landing import Landing
from hourlake.streaming.ingest import ingest


def run_daily(
    landing: Landing,
    output: str | Lake,
    profiles: DataFrame | None = None,
    incremental: bool = False,
) -> DataFrame:
    """Load both feeds' new files into the lake at ``output``, publish, and return the facts.

    By default, the fact table and time dimension are fully rebuilt from the readings loaded by all
    jobs. With ``incremental``, only changed site-days are rebuilt, with the same result. If
    ``profiles`` is omitted, the previously published profiles are retained.

    The job is idempotent: it can be rerun after a failure at any point, and is a no-op when there
    are no new files.
    """
    lake = Lake(landing.spark, output) if isinstance(output, str) else output
    ingest(landing, lake)
    publish_loaded(lake, profiles, incremental)
    return lake.facts.read()


def count_rows_per_site(lake: Lake) -> DataFrame:
    """Count rows per site in the raw, readings and fact tables for load reconciliation."""
    tables = {f"{feed.name}_files": lake.raw(feed).read() for feed in FEEDS}
    tables |= {f"{feed.name}_readings": lake.readings(feed).read() for feed in FEEDS}
    tables["fact_rows"] = lake.facts.read()
    tagged = union_all(
        df.select("site_id", lit(1).alias(name)) for name, df in tables.items()
    )
    return tagged.groupBy("site_id").agg(*[count(name).alias(name) for name in tables])
