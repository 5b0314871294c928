"""Daily alerts for rapid pressure drops from a stream of hourly readings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, to_date

from hourlake.comfort import CURVES, PRESSURE_DELTA, REALISTIC_RANGES
from hourlake.operators.series import change_over, merge_hours
from hourlake.sources.day_table import DayTable
from hourlake.sources.lake import Lake
from hourlake.streaming.views import DailyView

PRESSURE = "surface_pressure"


def pressure_alerts(hours: DataFrame) -> DataFrame:
    """Return site-days with a 24-hour pressure drop that scores 0, ignoring out-of-range values."""
    alert_threshold = CURVES[PRESSURE_DELTA].pos_slope[0]
    return (
        hours.filter(col(PRESSURE).between(*REALISTIC_RANGES[PRESSURE]))
        .withColumn("change", F.round(change_over(PRESSURE, 24), 2))
        .filter(col("change") <= alert_threshold)
        .groupBy("site_id", to_date("time").alias("day"))
        .agg(
            F.min("time").alias("first_time"),
            count("*").alias("alert_hours"),
            F.min("change").alias("steepest_change"),
        )
    )


def maintain_pressure_alerts(hours: DataFrame, lake: Lake) -> DayTable:
    """Update the alerts table from an hourly stream. Late rows may add, change or retract alerts.

    A new value affects the alerts for its own day and the next, so only those are recomputed.
    """
    view = DailyView(
        "pressure_alerts",
        fold=lambda df: merge_hours(df, [PRESSURE]),
        derive=pressure_alerts,
        output_time="day",
        looks_back=1,
    )
    return view.maintain(hours.select("site_id", "time", PRESSURE).dropna(), lake)
