"""Recursive exponential smoothing of pressure.

Each update is clamped relative to the previous result, which window functions cannot express.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lag, lit
from pyspark.sql.types import DoubleType

from hourlake.comfort import REALISTIC_PRESSURE_CHANGE
from hourlake.functions.clock import SECONDS_PER_HOUR
from hourlake.operators.series import CLOCK_COLUMN, site_window
from hourlake.schemas import SITE_ID, TIME, columns, schema

SMOOTHED_SCHEMA = schema(
    SITE_ID, TIME, columns(DoubleType(), "surface_pressure", "smoothed", "trend")
)


def smooth_pressure(
    hourly_df: DataFrame,
    half_life_hours: float = 3.0,
    max_change_per_hour: float = REALISTIC_PRESSURE_CHANGE[1],
) -> DataFrame:
    """Exponentially smooth deduplicated hourly pressure and compute its ``trend`` in hPa per hour.

    To damp spikes, a reading's difference from the smoothed level is clamped to the largest
    plausible change for the elapsed time. Sorted rows are streamed in Arrow batches, and the level
    is the only state kept between them.
    """

    # Nested and self-contained so that executors do not need the package installed.
    def smooth_batches(batches):
        import pyarrow as pa

        level = None
        for batch in batches:
            levels, trends = [], []
            inputs = batch.select(["surface_pressure", "gap", "gain"]).columns
            for pressure, gap_hours, gain in zip(
                *(column.to_numpy().tolist() for column in inputs)
            ):
                if gap_hours:
                    max_change = max_change_per_hour * gap_hours
                    delta = gain * max(-max_change, min(max_change, pressure - level))
                    level += delta
                    trends.append(delta / gap_hours)
                else:
                    level = pressure
                    trends.append(None)
                levels.append(level)
            yield (
                batch.drop_columns(["gap", "gain"])
                .append_column("smoothed", pa.array(levels, pa.float64()))
                .append_column("trend", pa.array(trends, pa.float64()))
            )

    # A gap of zero marks a site's first hour.
    gap_hours = coalesce(
        (col(CLOCK_COLUMN) - lag(CLOCK_COLUMN).over(site_window())) / SECONDS_PER_HOUR,
        lit(0.0),
    )
    gain = 1 - F.pow(0.5, col("gap") / half_life_hours)
    return (
        hourly_df.filter(col("surface_pressure").isNotNull())
        .withColumn("gap", gap_hours)
        .sortWithinPartitions("site_id", CLOCK_COLUMN)
        .select("site_id", "time", "surface_pressure", "gap", gain.alias("gain"))
        .mapInArrow(smooth_batches, SMOOTHED_SCHEMA)
    )
