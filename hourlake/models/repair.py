"""Imputation of apparent temperature from the other weather metrics."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from hourlake.comfort import REALISTIC_RANGES
from hourlake.models.linear import fit_linear

TARGET_COLUMN = "apparent_temperature"
INPUTS = ["temperature_2m", "relative_humidity_2m", "wind_speed_10m", "uv_index"]


def repair_apparent_temperature(hourly_df: DataFrame) -> DataFrame:
    """Impute null or out-of-range apparent temperatures in merged hourly data by linear regression.

    The model is trained on rows with an in-range value. Rows with a missing feature or out-of-range
    wind speed are dropped. Predictions are null if the regression has no unique solution.
    """
    is_in_range = col(TARGET_COLUMN).between(*REALISTIC_RANGES[TARGET_COLUMN])
    eligible_df = (
        hourly_df.dropna(subset=INPUTS)
        .filter(col("wind_speed_10m").between(*REALISTIC_RANGES["wind_speed_10m"]))
        .withColumn("is_training", coalesce(is_in_range, lit(False)))
    )
    model = fit_linear(eligible_df.filter("is_training"), INPUTS, TARGET_COLUMN)
    predicted = model.predict() if model.is_unique else lit(None).cast("double")
    return eligible_df.select(
        "site_id",
        "time",
        TARGET_COLUMN,
        "is_training",
        predicted.alias("predicted"),
        when(col("is_training"), col(TARGET_COLUMN))
        .otherwise(predicted)
        .alias("repaired"),
    )
