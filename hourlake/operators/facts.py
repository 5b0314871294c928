"""Build the hourly facts by joining both feeds' current readings and adding the pressure delta."""

from collections.abc import Mapping, Sequence
from datetime import datetime
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    lag,
    last,
    lit,
    max_by,
    row_number,
    struct,
    to_date,
    trunc,
    when,
)

from hourlake.comfort import BUILT_IN_PROFILE, PRESSURE_DELTA
from hourlake.feeds import (
    AQ,
    FEEDS,
    SOURCE_FILE_COLUMN,
    MEASURES,
    SITE_KEYS,
    WEATHER,
    Feed,
)
from hourlake.functions.reshape import split_feeds, union_feeds, union_all
from hourlake.operators.groups import (
    collapse_duplicates,
    get_shuffle_partitions,
    expand_duplicates,
)
from hourlake.operators.readings import to_standard_units
from hourlake.operators.runs import shuffle_packed_runs
from hourlake.operators.sizing import fits_broadcast, estimate_num_partitions
from hourlake.operators.versions import (
    StoredFeed,
    get_readings_for_claims,
    get_current_readings,
    get_stored_claims,
    get_latest_claims_per_feed,
    get_readings_for_latest_claims,
)
from hourlake.sources.workspace import ScratchDir

# Rows with the same hour are ordered by their values, so deltas are deterministic across rebuilds.
FACT_ORDER = ("time", *MEASURES)


def join_feeds(
    readings: Mapping[Feed, DataFrame],
    keys: Sequence[str] = SITE_KEYS,
    lineage: Mapping[str, str] | None = None,
) -> DataFrame:
    """Inner join the weather and air-quality readings on ``keys`` and time.

    ``lineage`` maps columns to keep from both sides to suffixes, giving ``<feed>_<suffix>``.
    """
    join_keys = [*keys, "time"]
    aliases = {
        feed: {
            column: f"{feed.name}_{suffix}"
            for column, suffix in (lineage or {}).items()
        }
        for feed in FEEDS
    }
    weather, aq = (
        readings[feed]
        .select(*join_keys, *feed.measures, *aliases[feed])
        .withColumnsRenamed(aliases[feed])
        for feed in (WEATHER, AQ)
    )
    lineage_columns = [name for feed in FEEDS for name in aliases[feed].values()]
    return weather.join(aq, join_keys).select(*join_keys, *MEASURES, *lineage_columns)


def with_pressure_delta(
    df: DataFrame,
    keys: Sequence[str] = SITE_KEYS,
    order: Sequence[str] = FACT_ORDER,
    previous: str = "surface_pressure",
) -> DataFrame:
    """Add pressure minus the prior row's ``previous``, across any time gap; null if either is null.

    Resolve versions or merge hours first, so each site has about one row per hour regardless of
    fetch count and its window stays small. Without keys, the window is partitioned by day instead.
    """
    pressure, baseline = (
        col(name).try_cast("double") for name in ("surface_pressure", previous)
    )
    if keys:
        series_window = Window.partitionBy(*keys).orderBy(*order)
        return df.withColumn(
            PRESSURE_DELTA, pressure - lag(baseline).over(series_window)
        )

    with_day = df.withColumn("_day", to_date("time"))
    daily_closing = with_day.groupBy("_day").agg(
        max_by(baseline, struct(*order)).alias("_closing")
    )
    previous_closing = lag("_closing").over(Window.orderBy("_day"))
    daily_opening = daily_closing.select("_day", previous_closing.alias("_opening"))
    day_window = Window.partitionBy("_day").orderBy(*order)
    carried_forward = when(row_number().over(day_window) == 1, col("_opening"))
    delta = pressure - carried_forward.otherwise(lag(baseline).over(day_window))
    return with_day.join(daily_opening, "_day", "left").select(
        *df.columns, delta.alias(PRESSURE_DELTA)
    )


def to_facts(
    readings: Mapping[Feed, DataFrame],
    latest_claims: DataFrame,
    keys: Sequence[str] = SITE_KEYS,
    units: DataFrame | None = None,
    is_saved: bool = False,
    buckets: int | None = None,
) -> DataFrame:
    """Build one fact per same-hour pair of weather and AQ readings, with its pressure delta.

    Only readings matching ``latest_claims``, from :func:`get_latest_claims_per_feed`, are used.

    Tied readings fan out in the join, so no window may run on its output. Each hour depends only
    on the previous hour's last pressure, so only each feed's first reading per hour is shuffled by
    site. On a day without ties that is every reading, and each is shuffled just once.

    If ``is_saved`` is set, ``latest_claims`` is counted to size the plan. With ``buckets``, each
    partition holds one site bucket or a few weeks, and can be written without another shuffle.
    """
    hour_keys = [*keys, "time"]
    num_partitions = get_shuffle_partitions(latest_claims)
    exceeds_broadcast = False
    rows_to_pack = 0
    if is_saved:
        num_claims, num_readings = latest_claims.agg(
            count("*"), F.sum("readings")
        ).first()
        num_partitions = estimate_num_partitions(latest_claims, num_readings or 0)
        exceeds_broadcast = not fits_broadcast(latest_claims, num_claims)
        rows_to_pack = num_readings if num_readings and exceeds_broadcast else 0
    untied, tied = {}, {}
    for feed, feed_claims in split_feeds(latest_claims).items():
        valid_readings = readings[feed].filter("time IS NOT NULL")
        if exceeds_broadcast:
            current = get_readings_for_latest_claims(valid_readings, feed_claims, keys)
        else:
            current = get_readings_for_claims(
                valid_readings, feed_claims, keys, "has_ties"
            )
        if feed == WEATHER and units is not None:
            current = to_standard_units(current, units)
        untied[feed] = current.filter("NOT has_ties").selectExpr(
            *hour_keys, *feed.measures
        )
        tied_readings = current.filter("has_ties").selectExpr(
            *hour_keys, *feed.measures
        )
        tied[feed] = _order_within_hours(tied_readings, feed, hour_keys)
    # Referencing the same columns as the join lets both branches reuse every upstream shuffle.
    first_tied = union_all(tied.values()).filter("is_first AND copies > 0")
    remaining_facts = _remaining_facts_per_hour(tied[WEATHER], tied[AQ], hour_keys)
    if buckets:
        # Partitions and buckets use the same hash of the site.
        num_partitions = ceil(num_partitions / buckets) * buckets
        remaining_facts = remaining_facts.withColumn(
            "_week", trunc(to_date("time"), "week")
        )
        remaining_facts = remaining_facts.hint("rebalance", "_week")
    first_facts = _first_facts_per_hour(
        [untied[WEATHER], untied[AQ], first_tied], keys, num_partitions, rows_to_pack
    )
    columns = [
        *hour_keys,
        *MEASURES,
        PRESSURE_DELTA,
        f"'{BUILT_IN_PROFILE}' AS thresholds_id",
    ]
    return first_facts.selectExpr(*columns).union(remaining_facts.selectExpr(*columns))


def _pressure() -> Column:
    return col("surface_pressure").try_cast("double")


def _order_within_hours(
    readings: DataFrame, feed: Feed, hour_keys: Sequence[str]
) -> DataFrame:
    """Deduplicate readings, adding a ``copies`` count and a per-hour ``is_first`` flag.

    Weather readings also get the previous (``before``) and last (``closing``) pressure in the hour.
    """
    hour_window = Window.partitionBy(*hour_keys).orderBy(*feed.measures)
    new_columns = {"is_first": row_number().over(hour_window) == 1}
    if feed == WEATHER:
        full_window = hour_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        new_columns["before"] = lag(_pressure()).over(hour_window)
        new_columns["closing"] = last(_pressure()).over(full_window)
    # Tied rows are few until the join fans out. An explicit partition count prevents coalescing.
    return (
        collapse_duplicates(readings)
        .repartition(get_shuffle_partitions(readings), *hour_keys)
        .withColumns(new_columns)
    )


def _first_facts_per_hour(
    inputs: Sequence[DataFrame],
    keys: Sequence[str],
    num_partitions: int,
    rows_to_pack: int,
) -> DataFrame:
    """Build each hour's first fact from ``inputs`` with at most one reading per feed and hour.

    Feeds are merged by aggregation, which unlike a join can share the site window's shuffle.
    The first input is the untied weather, where each reading is also the last of its hour. The
    last input holds the tied readings, already partitioned by hour. The untied inputs, about
    ``rows_to_pack`` rows, can be packed into runs for the shuffle.
    """

    def repartition_by_site(df: DataFrame) -> DataFrame:
        return df.repartition(num_partitions, *keys)

    if keys:
        # Separate shuffles don't block each other, and the union preserves their partitioning.
        *untied, tied = inputs
        inputs = [
            *(
                shuffle_packed_runs(df, rows_to_pack, keys, repartition_by_site)
                for df in untied
            ),
            repartition_by_site(tied),
        ]
    weather = inputs[0].withColumn("closing", _pressure())
    by_hour = union_all([weather, *inputs[1:]]).groupBy(*keys, "time")
    aggregations = [F.max(name).alias(name) for name in (*MEASURES, "closing")]
    merged = by_hour.agg(count("*").alias("feeds"), *aggregations).filter(
        col("feeds") == len(FEEDS)
    )
    return with_pressure_delta(merged, keys, ["time"], previous="closing")


def _remaining_facts_per_hour(
    weather: DataFrame, aq: DataFrame, hour_keys: Sequence[str]
) -> DataFrame:
    """Build all facts except the first of each hour, from readings ordered within their hours.

    Facts sort by the weather measures first, so the delta is known before the join: only a
    weather reading's first pair can follow a row with a different pressure.
    """
    aq_renamed = aq.withColumnsRenamed(
        {"is_first": "is_first_partner", "copies": "partner_copies"}
    )
    pairs = weather.join(aq_renamed, hour_keys).withColumn(
        "copies", expr("copies * partner_copies")
    )
    is_first_in_hour = col("is_first") & col("is_first_partner")
    is_first_pair = col("is_first_partner") & (col("copy") == 1)
    previous_pressure = when(is_first_pair, col("before")).otherwise(_pressure())
    return (
        expand_duplicates(pairs.filter(~is_first_in_hour | (col("copies") > 1)))
        .filter(~(col("is_first") & is_first_pair))
        .withColumn(PRESSURE_DELTA, _pressure() - previous_pressure)
    )


def hourly_facts(
    stored_feeds: Mapping[Feed, StoredFeed],
    keys: Sequence[str] = SITE_KEYS,
    as_of: datetime | None = None,
    units: DataFrame | None = None,
    scratch: ScratchDir | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Build facts from stored readings, either current or at the point in time ``as_of`` (UTC).

    The latest file for a day is selected independently per feed. Values keep their source units
    unless the files' ``units`` are given to convert them to Celsius and km/h. If given, ``scratch``
    materializes the latest claims so Spark can plan with their size, and must outlive the result.
    ``buckets`` is the number of site buckets in the target table.
    """
    claims_by_feed = {
        feed: get_stored_claims(stored_feeds[feed].timed(), keys, as_of)
        for feed in FEEDS
    }
    latest_claims = get_latest_claims_per_feed(union_feeds(claims_by_feed), keys)
    readings = {feed: stored_feeds[feed].readings for feed in FEEDS}
    latest_claims = scratch.save(latest_claims) if scratch else latest_claims
    return to_facts(
        readings, latest_claims, keys, units, is_saved=bool(scratch), buckets=buckets
    )


def build_deduplicated_facts(stored_feeds: Mapping[Feed, StoredFeed]) -> DataFrame:
    """Build facts with exactly one row per site and hour, including both source files.

    File ties are broken by smallest path. Duplicate hours within a file take each measure's maximum.
    One shuffle by site and hour serves both the deduplication and the join of the feeds.
    """
    deduplicated = {
        feed: get_current_readings(stored_feeds[feed].timed(), break_ties=True)
        .groupBy("site_id", "time")
        .agg(
            *[
                F.max(column).alias(column)
                for column in (SOURCE_FILE_COLUMN, *feed.measures)
            ]
        )
        for feed in FEEDS
    }
    facts = with_pressure_delta(
        join_feeds(deduplicated, lineage={SOURCE_FILE_COLUMN: "file"}), order=["time"]
    )
    return facts.select(
        "site_id", "time", *MEASURES, PRESSURE_DELTA, "weather_file", "aq_file"
    )


def fact_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return each distinct row whose count differs, with new minus old count as ``change``."""
    signed = old.withColumn("change", lit(-1)).unionByName(
        new.withColumn("change", lit(1))
    )
    return (
        signed.groupBy(*old.columns)
        .agg(F.sum("change").alias("change"))
        .filter("change != 0")
    )
