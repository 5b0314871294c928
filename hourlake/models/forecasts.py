"""Day-ahead forecasts, trained on earlier dates and evaluated on a holdout of the latest dates.

Both models take merged hourly data. Features use only the site's data from before the target date.
"""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    date_sub,
    floor,
    greatest,
    hour,
    lit,
    log1p,
    max_by,
    pmod,
    to_date,
    unix_date,
    when,
)

from hourlake.comfort import OPTIMAL_RANGES
from hourlake.functions.clock import SECONDS_PER_DAY
from hourlake.functions.reshape import alias_columns
from hourlake.models.linear import fit_linear
from hourlake.operators.series import CLOCK_COLUMN
from hourlake.operators.sizing import HELD_ROW_BYTES, estimate_num_partitions
from hourlake.sources.workspace import ScratchDir


def start_of_last_days(df: DataFrame, days: int) -> Column:
    """Return the start date of the last ``days`` calendar days of ``df`` as a scalar subquery."""
    return df.select(date_sub(to_date(F.max("time")), days - 1)).scalar()


def _trailing_days_window(days: int, *partition_cols: str) -> WindowSpec:
    return (
        Window.partitionBy("site_id", *partition_cols)
        .orderBy("day_number")
        .rangeBetween(-days, -1)
    )


def forecast_temperature(
    hours: DataFrame, held_out_from: Column, scratch: ScratchDir
) -> DataFrame:
    """Forecast temperature from date ``held_out_from`` on, for hours with a reading 24 hours earlier.

    A linear model adjusts the previous day's value using three anomalies from the 14-day baseline:
    that of the value itself, of the previous day's mean and of its last hour. Each is interacted
    with the hour of day, so its weight varies through the day.
    """
    temperature = col("temperature_2m")
    baseline = col("usual")
    prev_day_temp = col("day_before")
    anomaly = coalesce(temperature - baseline, lit(0.0))
    features = {
        "to_usual": baseline - prev_day_temp,
        "day_anomaly": avg(anomaly).over(_trailing_days_window(1)),
        "last_anomaly": max_by(anomaly, CLOCK_COLUMN).over(_trailing_days_window(1)),
    }
    observed_df = scratch.save(
        hours.filter(temperature.isNotNull()).select(
            "site_id", "time", CLOCK_COLUMN, temperature
        )
    )
    # Each task sorts its rows once per window, so the partition count must scale with row count.
    features_df = (
        observed_df.repartition(
            estimate_num_partitions(observed_df, observed_df.count(), HELD_ROW_BYTES),
            "site_id",
        )
        .withColumns(
            {
                "day_number": floor(col(CLOCK_COLUMN) / SECONDS_PER_DAY),
                "second": pmod(CLOCK_COLUMN, SECONDS_PER_DAY),
            }
        )
        .withColumns(
            {
                "usual": avg(temperature).over(_trailing_days_window(14, "second")),
                "day_before": F.max(temperature).over(
                    _trailing_days_window(1, "second")
                ),
            }
        )
        .select("site_id", "time", temperature, prev_day_temp, *alias_columns(features))
    )
    interactions = {f"{name}_by_hour": col(name) * hour("time") for name in features}
    examples = scratch.save(features_df.filter(prev_day_temp.isNotNull())).withColumns(
        interactions
    )

    is_holdout = to_date("time") >= held_out_from
    train_df = examples.filter(~is_holdout).withColumn(
        "change", temperature - prev_day_temp
    )
    model = fit_linear(train_df, [*features, *interactions], "change")
    return examples.filter(is_holdout).select(
        "site_id",
        "time",
        temperature,
        prev_day_temp,
        (prev_day_temp + model.predict()).alias("predicted"),
    )


def forecast_poor_air(
    hours: DataFrame, held_out_from: Column, scratch: ScratchDir, min_hours: int = 18
) -> DataFrame:
    """Forecast the probability of a poor air quality day, from date ``held_out_from`` on.

    A day is poor if most of its AQI readings exceed the optimal range. It is included only if both
    it and the previous day have at least ``min_hours`` readings. The model is a logistic regression
    on the previous day's AQI and wind and the site's trailing 28-day averages.
    """
    aqi = col("european_aqi")
    log_aqi = when(aqi.isNotNull(), log1p(greatest(aqi, lit(0.0))))
    daily_df = (
        hours.groupBy("site_id", to_date("time").alias("day"))
        .agg(
            count(aqi).alias("hours"),
            avg((aqi > OPTIMAL_RANGES["european_aqi"][1]).cast("int")).alias(
                "poor_share"
            ),
            avg(log_aqi).alias("mean_level"),
            max_by(log_aqi, when(aqi.isNotNull(), col("time"))).alias("last_level"),
            coalesce(avg(log1p(F.abs("wind_speed_10m"))), lit(0.0)).alias("wind"),
        )
        .filter(col("hours") >= min_hours)
        .withColumns(
            {"day_number": unix_date("day"), "is_poor": col("poor_share") > 0.5}
        )
    )
    cols_by_lookback = {
        1: ["poor_share", "mean_level", "last_level", "wind"],
        28: ["poor_share", "mean_level"],
    }
    features = {
        f"{name}_{lookback_days}d": avg(name).over(_trailing_days_window(lookback_days))
        for lookback_days, names in cols_by_lookback.items()
        for name in names
    }
    examples = scratch.save(
        daily_df.select("site_id", "day", "is_poor", *alias_columns(features)).dropna()
    )
    assembled_df = VectorAssembler(
        inputCols=list(features), outputCol="features"
    ).transform(examples)

    is_holdout = col("day") >= held_out_from
    train_df = assembled_df.filter(~is_holdout).withColumn(
        "label", col("is_poor").cast("double")
    )
    holdout_df = assembled_df.filter(is_holdout)
    positive_rate = train_df.agg(avg("label")).first()[0]
    if positive_rate in (None, 0.0, 1.0):
        # Predict a constant when the training set is empty or has only one class.
        probability = lit(0.5 if positive_rate is None else positive_rate)
    else:
        holdout_df = (
            LogisticRegression(regParam=1e-3, tol=1e-4)
            .fit(train_df)
            .transform(holdout_df)
        )
        probability = vector_to_array("probability")[1]
    return holdout_df.select(
        "site_id", "day", "is_poor", probability.alias("probability")
    )
