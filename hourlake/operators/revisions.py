"""Revision analysis: the days that revisions affect and the error of the first forecast."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    covar_pop,
    greatest,
    lit,
    sqrt,
    struct,
    try_divide,
    var_pop,
    when,
)

from hourlake.feeds import SOURCE_FILE_COLUMN, VERSION_COLUMN, Feed
from hourlake.functions.reshape import (
    aggregate_as_rows,
    alias_columns,
    union_feeds,
    union_all,
)
from hourlake.operators.documents import to_versioned_readings
from hourlake.operators.groups import join_grouped
from hourlake.operators.readings import CONVERSIONS
from hourlake.operators.versions import (
    StoredFeed,
    get_readings_for_claims,
    claims,
    get_stored_claims,
)


def preview_merge_outcomes(
    stored: Mapping[Feed, StoredFeed], documents: Mapping[Feed, DataFrame]
) -> DataFrame:
    """Dry-run a merge of documents not yet stored, counting each document's days by outcome.

    A day is outdated if a stored file or another document is newer. Otherwise it is new, replaces
    the stored version, or ties with it, which would duplicate hours in the fact table.
    Documents without a version or a valid timestamp cover no days and are omitted.
    """
    feed_day_keys = ["site_id", "day", "feed"]
    stored_claims = union_feeds(
        {feed: get_stored_claims(tables.timed()) for feed, tables in stored.items()}
    )
    incoming_claims = union_feeds(
        {
            feed: claims(to_versioned_readings(df, feed))
            for feed, df in documents.items()
        }
    )
    latest_versions = (
        union_all(
            [incoming_claims, stored_claims.withColumn("stored", col(VERSION_COLUMN))]
        )
        .groupBy(*feed_day_keys)
        .agg(F.max(VERSION_COLUMN).alias("newest"), F.max("stored").alias("stored"))
    )
    version = col(VERSION_COLUMN)
    outcome = (
        when(version < col("newest"), "outdated")
        .when(version > col("stored"), "replacing")
        .when(version == col("stored"), "tied")
        .otherwise("new")
    )
    outcome_counts = {
        f"{name}_days": count_if(col("outcome") == name)
        for name in ("new", "replacing", "tied", "outdated")
    }
    return (
        join_grouped(incoming_claims, latest_versions, feed_day_keys)
        .withColumn("outcome", outcome)
        .groupBy("feed", SOURCE_FILE_COLUMN, "site_id")
        .agg(*alias_columns(outcome_counts))
    )


def revised_readings(stored: StoredFeed) -> DataFrame:
    """Return the versioned readings of site-days that have more than one version."""
    timed = stored.timed()
    site_day_keys = ["site_id", "day"]
    # The last join implies this filter. Applying it to both branches lets them reuse one scan.
    stored_claims = get_stored_claims(timed).filter(col("site_id").isNotNull())
    site_days = stored_claims.groupBy(*site_day_keys).agg(
        (F.min(VERSION_COLUMN) < F.max(VERSION_COLUMN)).alias("is_revised")
    )
    revised_claims = join_grouped(
        stored_claims, site_days.filter("is_revised"), site_day_keys
    )
    return get_readings_for_claims(timed.readings, revised_claims)


def first_and_last_values(stored: StoredFeed, measures: Sequence[str]) -> DataFrame:
    """Return each measure's ``first_`` and ``last_`` non-null value per site and revised hour.

    Ties within a version resolve to the maximum value. Both columns are null unless at least two
    versions have a value. Versions are partially aggregated before the shuffle, so frequently
    fetched hours do not cause skew.
    """
    aggregations, values = {}, {}
    for measure in measures:
        value, first_col, last_col = col(measure), f"first_{measure}", f"last_{measure}"
        aggregations[first_col] = F.min(
            when(value.isNotNull(), struct(VERSION_COLUMN, -value, value))
        )
        aggregations[last_col] = F.max(
            when(value.isNotNull(), struct(VERSION_COLUMN, value))
        )
        is_revised = col(first_col)[VERSION_COLUMN] < col(last_col)[VERSION_COLUMN]
        values |= {
            name: when(is_revised, col(name)[measure]) for name in (first_col, last_col)
        }
    hours = (
        revised_readings(stored)
        .groupBy("site_id", "time")
        .agg(*alias_columns(aggregations))
    )
    return hours.withColumns(values).dropna(how="all", subset=list(values))


def revision_errors(stored: Mapping[Feed, StoredFeed]) -> DataFrame:
    """Compute first-forecast error metrics per site for each measure with a fixed unit."""
    reports = []
    for feed, tables in stored.items():
        measures = [measure for measure in feed.measures if measure not in CONVERSIONS]
        metrics = {}
        for measure in measures:
            error = col(f"first_{measure}") - col(f"last_{measure}")
            metrics[measure] = {
                "hours": count(error),
                "bias": avg(error),
                "mae": avg(F.abs(error)),
                "rmse": sqrt(avg(error * error)),
            }
        hours = first_and_last_values(tables, measures)
        reports.append(aggregate_as_rows(hours, ["site_id"], "measure", metrics))
    return union_all(reports).filter(col("hours") > 0)


def fit_temperature_corrections(
    weather: StoredFeed, units: DataFrame, min_pairs: int = 24
) -> DataFrame:
    """Fit a per-site linear regression of the final value on the first forecast, in °C."""
    celsius_files = units.filter(col("temperature_2m_unit") == "°C")
    celsius_weather = weather._replace(
        metadata=weather.metadata.join(celsius_files, SOURCE_FILE_COLUMN, "left_semi")
    )
    x = col("first_temperature_2m")
    y = col("last_temperature_2m")
    # Fit the small revision y - x instead of y to keep residuals accurate for near-perfect fits.
    revision = y - x
    moments = (
        first_and_last_values(celsius_weather, ["temperature_2m"])
        .groupBy("site_id")
        .agg(
            count("*").alias("pairs"),
            (F.min(x) < F.max(x)).alias("varies"),
            avg(x).alias("mean_x"),
            var_pop(x).alias("variance_x"),
            avg(revision).alias("mean_revision"),
            var_pop(revision).alias("variance_revision"),
            covar_pop(x, revision).alias("covariance"),
        )
    )
    revision_slope = try_divide("covariance", "variance_x")
    bias = col("mean_revision")
    variance = col("variance_revision")
    return moments.filter((col("pairs") >= min_pairs) & col("varies")).select(
        "site_id",
        "pairs",
        (1 + revision_slope).alias("slope"),
        (bias - revision_slope * col("mean_x")).alias("intercept"),
        sqrt(variance + bias * bias).alias("rmse_before"),
        sqrt(greatest(variance - revision_slope * col("covariance"), lit(0.0))).alias(
            "rmse_after"
        ),
    )
