"""Version resolution: the current readings are those from the latest file for each site and day.

A newer file replaces the whole day, including hours it lacks. Files tied on version are all kept.

Versions are ranked on *claims*: one summary row per file and day, aggregated map-side from the key
columns only. The metadata join and ranking therefore process 1/24 of the rows and no measures. The
readings are shuffled once, to join the latest claims. Because the source file is part of the join
key, the versions of a frequently polled site are spread across partitions, which avoids skew.
"""

from collections.abc import Iterable, Sequence
from datetime import UTC, date, datetime
from typing import NamedTuple, Self

import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    bit_count,
    bit_or,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    expr,
    inline_outer,
    lit,
    pmod,
    rank,
    shiftleft,
    struct,
    to_date,
    when,
    xxhash64,
)

from hourlake.feeds import SOURCE_FILE_COLUMN, SITE_KEYS, VERSION_COLUMN, WEATHER
from hourlake.functions.reshape import union_all
from hourlake.operators.days import filter_by_dates
from hourlake.operators.runs import shuffle_packed_runs
from hourlake.operators.screens import (
    HASH_KEY_COLUMN,
    typed_hash,
    split_by_membership,
    with_membership_flags,
)
from hourlake.operators.sizing import (
    HELD_ROW_BYTES,
    fits_broadcast,
    join_lookup,
    estimate_num_partitions,
)

ROW_VERSION = "row_version"


class StoredFeed(NamedTuple):
    """A feed's readings across all versions, and one metadata row per file."""

    readings: DataFrame
    metadata: DataFrame

    def timed(self) -> Self:
        """Return a copy without the readings whose time is null."""
        return self._replace(readings=self.readings.filter(col("time").isNotNull()))

    def on(self, dates: Iterable[date]) -> Self:
        """Return a copy with the readings filtered to ``dates``."""
        return self._replace(readings=filter_by_dates(self.readings, dates))


def attach_version(df: DataFrame, metadata: DataFrame, how: str = "inner") -> DataFrame:
    """Set each row's version to that of its source file.

    Legacy rows, written before versions moved to the metadata, have a row-level version. It is used
    only when the file's metadata version is null. Rows whose file has no metadata row are dropped,
    or kept with a null version if ``how="left"``.
    """
    return _resolve_version(
        df.join(_select_file_versions(metadata), SOURCE_FILE_COLUMN, how)
    )


def group_with_version(
    df: DataFrame, metadata: DataFrame, group_keys: Sequence[str]
) -> DataFrame:
    """Cluster by ``group_keys`` and add versions like a left :func:`attach_version`, in one shuffle.

    Each file's version is replicated to the groups containing its rows and shuffled with them.
    Large groups are split on file boundaries to bound partition size. There must be few groups:
    their sizes are collected to the driver, which avoids the scan of all columns that sampling for
    range partitioning would need.
    """
    group_files = (
        df.select(*group_keys, SOURCE_FILE_COLUMN)
        .distinct()
        .join(_select_file_versions(metadata).hint("merge"), SOURCE_FILE_COLUMN)
    )
    file_versions = group_files.select(
        *group_keys, SOURCE_FILE_COLUMN, struct("_stamp", "_listed").alias("_file")
    )
    group_hash = xxhash64(*group_keys).alias("_group")
    group_sizes = (
        df.groupBy(group_hash)
        .agg(count("*").alias("_size"))
        .toArrow()
        .sort_by("_group")
    )
    group_ranges = group_sizes.append_column(
        "_end", pc.cumulative_sum(group_sizes["_size"])
    )
    row_count = sum(group_sizes["_size"].to_pylist())
    num_partitions = estimate_num_partitions(df, row_count, HELD_ROW_BYTES)
    position = col("_end") - 1 - pmod(xxhash64(SOURCE_FILE_COLUMN), "_size")
    file_window = Window.partitionBy(*group_keys, SOURCE_FILE_COLUMN, "_task")

    def repartition_with_versions(runs: DataFrame) -> DataFrame:
        return (
            union_all([runs, file_versions])
            .select("*", group_hash)
            .join(
                broadcast(df.sparkSession.createDataFrame(group_ranges)),
                "_group",
                "left",
            )
            .withColumn(
                "_task", (position * num_partitions / max(row_count, 1)).cast("int")
            )
            .repartitionById(num_partitions, "_task")
            .withColumn("_files", collect_list("_file").over(file_window))
            .filter(col("_file").isNull())
            .select(*df.columns, inline_outer("_files"))
        )

    return _resolve_version(
        shuffle_packed_runs(
            df, row_count, [*group_keys, SOURCE_FILE_COLUMN], repartition_with_versions
        )
    )


def _select_file_versions(metadata: DataFrame) -> DataFrame:
    return metadata.select(
        SOURCE_FILE_COLUMN,
        col(VERSION_COLUMN).alias("_stamp"),
        lit(True).alias("_listed"),
    )


def _resolve_version(df: DataFrame) -> DataFrame:
    version_columns = (
        ["_stamp", VERSION_COLUMN] if VERSION_COLUMN in df.columns else ["_stamp"]
    )
    version = when(col("_listed"), coalesce(*version_columns))
    return df.withColumn(VERSION_COLUMN, version).drop("_stamp", "_listed")


def get_latest_per_day(
    df: DataFrame,
    keys: Sequence[str] = SITE_KEYS,
    time: str = "time",
    break_ties: bool = False,
) -> DataFrame:
    """Return the rows with the latest version per ``keys`` and date of ``time``.

    Rows with a null version are dropped, and null times are grouped as a separate day. With
    ``break_ties``, only the file with the smallest path is kept among those tied for latest.

    Spark also applies the ``rank`` filter before the shuffle, so each input task emits only its
    latest version of a day, however many versions a frequently polled site has.
    """
    sort_order = (
        [desc(VERSION_COLUMN), asc(SOURCE_FILE_COLUMN)]
        if break_ties
        else [desc(VERSION_COLUMN)]
    )
    day_window = Window.partitionBy(*keys, to_date(time)).orderBy(*sort_order)
    ranked = df.filter(col(VERSION_COLUMN).isNotNull()).withColumn(
        "_rank", rank().over(day_window)
    )
    return ranked.filter(col("_rank") == 1).drop("_rank")


def claims(readings: DataFrame, keys: Sequence[str] = SITE_KEYS) -> DataFrame:
    """Count ``readings`` per ``keys``, ``day``, source file and row-level version, if present.

    ``hour_bits`` is a bitmask of the hours of the day that have readings.
    """
    version_columns = [VERSION_COLUMN] if VERSION_COLUMN in readings.columns else []
    grouped = readings.groupBy(
        *keys, to_date("time").alias("day"), SOURCE_FILE_COLUMN, *version_columns
    )
    hour_bits = expr("bit_or(shiftleft(1L, hour(time)))").alias("hour_bits")
    counts = grouped.agg(count("*").alias("readings"), hour_bits)
    return (
        counts.withColumn(ROW_VERSION, col(VERSION_COLUMN))
        if version_columns
        else counts
    )


def get_stored_claims(
    stored_feed: StoredFeed,
    keys: Sequence[str] = SITE_KEYS,
    as_of: datetime | None = None,
) -> DataFrame:
    """Return a stored feed's :func:`claims` with a non-null version no later than ``as_of``.

    A naive ``as_of`` is interpreted as UTC, like the versions.
    """
    versioned = attach_version(claims(stored_feed.readings, keys), stored_feed.metadata)
    if as_of is None:
        return versioned.filter(col(VERSION_COLUMN).isNotNull())
    cutoff = as_of.astimezone(UTC).replace(tzinfo=None) if as_of.tzinfo else as_of
    return versioned.filter(
        col(VERSION_COLUMN) <= lit(cutoff.isoformat()).cast("timestamp_ntz")
    )


def get_readings_for_claims(
    readings: DataFrame,
    selected_claims: DataFrame,
    keys: Sequence[str] = SITE_KEYS,
    *extra_columns: str,
) -> DataFrame:
    """Return readings matching ``selected_claims``, with each claim's version and ``extra_columns``."""
    join_conditions = [
        f"`{name}` = `_claim_{name}`" for name in (*keys, SOURCE_FILE_COLUMN)
    ]
    join_conditions.append("date(time) <=> _claim_day")
    if VERSION_COLUMN in readings.columns:
        join_conditions.append(f"{VERSION_COLUMN} <=> _claim_{ROW_VERSION}")
    prefixed_names = [f"_claim_{name}" for name in selected_claims.columns]
    joined = readings.join(
        selected_claims.toDF(*prefixed_names), expr(" AND ".join(join_conditions))
    )
    claim_columns = {
        name: col(f"_claim_{name}") for name in (VERSION_COLUMN, *extra_columns)
    }
    return joined.withColumns(claim_columns).drop(*prefixed_names)


def get_readings_for_latest_claims(
    readings: DataFrame, latest_claims: DataFrame, keys: Sequence[str] = SITE_KEYS
) -> DataFrame:
    """Return the readings matching a large set of latest claims, with ``has_ties``.

    ``latest_claims`` holds one feed's rows from :func:`get_latest_claims_per_feed`.

    Every reading belongs to a claim, so Bloom filters resolve two cases without shuffling the
    reading: it is current if it cannot match a superseded or tied claim, and superseded if it
    cannot match a latest claim. Only the remaining readings go through the exact join.
    """
    reading_keys, claim_keys = _claim_join_keys(readings, keys)
    latest_hashes = latest_claims.select(
        typed_hash(claim_keys, readings.select(*reading_keys)), "readings", "has_ties"
    )
    reading_counts = readings.select(
        xxhash64(*reading_keys).alias(HASH_KEY_COLUMN), lit(1).alias("readings")
    )
    negated_untied_counts = latest_hashes.filter("NOT has_ties").select(
        HASH_KEY_COLUMN, -col("readings")
    )
    unresolved_counts = (
        reading_counts.union(negated_untied_counts)
        .groupBy(HASH_KEY_COLUMN)
        .agg(F.sum("readings").alias("unsettled"))
    )
    flagged = with_membership_flags(
        readings,
        reading_keys,
        _may_win=latest_hashes,
        _in_doubt=unresolved_counts.filter("unsettled != 0"),
    )
    confirmed = flagged.filter("_may_win AND NOT _in_doubt").withColumn(
        "has_ties", lit(False)
    )
    candidates = flagged.filter("_may_win AND _in_doubt")
    joined = get_readings_for_claims(
        candidates, latest_claims.hint("merge"), keys, "has_ties"
    )
    columns = [*readings.drop(VERSION_COLUMN).columns, "has_ties"]
    return confirmed.select(columns).union(joined.select(columns))


def kept_readings(
    readings: DataFrame, selected_claims: DataFrame, keys: Sequence[str] = SITE_KEYS
) -> DataFrame:
    """Return the same rows as :func:`get_readings_for_claims`, optimized for materialized claims.

    Avoids sorting the readings and filters out most non-matching ones before any shuffle.
    """
    if fits_broadcast(selected_claims, selected_claims.count()):
        return get_readings_for_claims(readings, selected_claims, keys)
    reading_keys, claim_keys = _claim_join_keys(readings, keys)
    candidates, _ = split_by_membership(
        readings, reading_keys, selected_claims.select(claim_keys)
    )
    file_keys = [*keys, SOURCE_FILE_COLUMN]
    # Wrap the day and version in a struct to make the join on them null-safe.
    nullable_keys = [
        column.alias(name)
        for column, name in zip(reading_keys, claim_keys)
        if name not in file_keys
    ]
    lookup = selected_claims.select(
        *file_keys, struct(*claim_keys[len(file_keys) :]).alias("_slot"), VERSION_COLUMN
    )
    keyed_readings = candidates.withColumn("_slot", struct(*nullable_keys)).drop(
        VERSION_COLUMN
    )
    joined = join_lookup(keyed_readings, lookup, [*file_keys, "_slot"], "inner")
    return joined.select(*dict.fromkeys([*readings.columns, VERSION_COLUMN]))


def _claim_join_keys(
    readings: DataFrame, keys: Sequence[str]
) -> tuple[list[Column], list[str]]:
    """Return the join keys as expressions on the readings and as column names in the claims."""
    join_keys = {name: col(name) for name in (*keys, SOURCE_FILE_COLUMN)} | {
        "day": to_date("time")
    }
    if VERSION_COLUMN in readings.columns:
        join_keys[ROW_VERSION] = col(VERSION_COLUMN)
    return list(join_keys.values()), list(join_keys)


def get_current_readings(
    stored_feed: StoredFeed, keys: Sequence[str] = SITE_KEYS, break_ties: bool = False
) -> DataFrame:
    """Return a feed's current readings with their version."""
    latest_claims = get_latest_per_day(
        get_stored_claims(stored_feed, keys), keys, "day", break_ties
    )
    return get_readings_for_claims(stored_feed.readings, latest_claims, keys)


def get_latest_claims_per_feed(
    all_claims: DataFrame, keys: Sequence[str] = SITE_KEYS
) -> DataFrame:
    """Return the latest claims per ``feed`` from the union of both feeds' claims.

    ``has_ties`` flags days on which either feed has multiple current readings in the same hour.
    """
    latest_claims = get_latest_per_day(all_claims, ("feed", *keys), "day")
    day_window = Window.partitionBy(*keys, "day")
    hour_bits = col("hour_bits")
    feed_hour_bits = when(col("feed") == WEATHER.name, hour_bits).otherwise(
        shiftleft(hour_bits, 24)
    )
    distinct_feed_hours = bit_count(bit_or(feed_hour_bits).over(day_window))
    return latest_claims.withColumn(
        "has_ties", F.sum("readings").over(day_window) > distinct_feed_hours
    )


def get_latest_claims(
    readings: DataFrame, keys: Sequence[str] = SITE_KEYS
) -> DataFrame:
    """Return each day's latest claims for readings that have a row-level version."""
    return get_latest_per_day(claims(readings, keys), keys, "day")


def current_by_row_version(
    readings: DataFrame, keys: Sequence[str] = SITE_KEYS
) -> DataFrame:
    """Return the current readings based on their row-level version.

    Unlike :func:`get_latest_per_day`, this does not shuffle tied files' readings to one partition.
    """
    versioned = readings.filter(col(VERSION_COLUMN).isNotNull())
    return get_readings_for_claims(versioned, get_latest_claims(versioned, keys), keys)
