"""Sketch- and model-based queries, validated against error tolerances rather than exact results."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from hourlake.models.day_types import label_day_types
from hourlake.models.forecasts import (
    forecast_poor_air,
    forecast_temperature,
    start_of_last_days,
)
from hourlake.models.repair import repair_apparent_temperature
from hourlake.operators import sketches
from hourlake.sources.data_folder import DataFolder
from hourlake.sources.workspace import materialize_with_scratch

HELD_OUT_DAYS = 21


def measure_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each measure's quantiles per district, as a basis for thresholds and ranges."""
    data = DataFolder(spark, data_dir)
    return sketches.estimate_quantiles(data.history.read(), data.sites())


def distinct_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct site, file and site-hour counts in the readings, per month and overall."""
    return sketches.estimate_distinct_counts(DataFolder(spark, data_dir).all_readings())


def heavy_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: frequently fetched sites that account for a large share of readings."""
    return sketches.find_heavy_hitter_sites(DataFolder(spark, data_dir).all_readings())


def day_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each site-day with one of six learned day types."""
    return materialize_with_scratch(
        spark, partial(label_day_types, DataFolder(spark, data_dir).hours())
    )


def repaired_apparent_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing and implausible apparent temperatures using a fitted model."""
    return repair_apparent_temperature(DataFolder(spark, data_dir).hours())


def poor_air_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the day-ahead probability of poor air quality for the last three weeks of data."""
    data = DataFolder(spark, data_dir)
    holdout_start = start_of_last_days(data.history.read(), HELD_OUT_DAYS)
    return materialize_with_scratch(
        spark, partial(forecast_poor_air, data.hours(), holdout_start)
    )


def temperature_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast day-ahead hourly temperatures for the last three weeks of data."""
    data = DataFolder(spark, data_dir)
    holdout_start = start_of_last_days(data.history.read(), HELD_OUT_DAYS)
    return materialize_with_scratch(
        spark, partial(forecast_temperature, data.hours(), holdout_start)
    )
