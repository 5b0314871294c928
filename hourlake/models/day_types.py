"""K-means clustering of site-days into day types based on comfort metrics."""

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, least, lit, to_date

from hourlake.sources.workspace import ScratchDir

FEATURE_COLUMNS = [
    "apparent_temperature",
    "relative_humidity_2m",
    "wind_speed_10m",
    "cloud_cover",
    "european_aqi",
]


def label_day_types(
    hours: DataFrame,
    scratch: ScratchDir,
    types: int = 6,
    min_hours: int = 18,
    seed: int = 1,
) -> DataFrame:
    """Return the feature means and ``day_type`` cluster of each site-day.

    Only days with at least ``min_hours`` non-null values of every feature are included. Features
    are standardized to unit variance so that none dominates because of its scale.
    """
    daily_df = scratch.save(
        hours.groupBy("site_id", to_date("time").alias("day"))
        .agg(
            *[avg(feature).alias(feature) for feature in FEATURE_COLUMNS],
            least(*[count(feature) for feature in FEATURE_COLUMNS]).alias("hours"),
        )
        .filter(col("hours") >= min_hours)
        .drop("hours")
    )
    if not any(
        daily_df.agg(
            *[F.min(feature) < F.max(feature) for feature in FEATURE_COLUMNS]
        ).first()
    ):
        # K-means fails without at least two distinct feature vectors.
        return daily_df.withColumn("day_type", lit(0))
    stages = [
        VectorAssembler(inputCols=FEATURE_COLUMNS, outputCol="means"),
        StandardScaler(inputCol="means", outputCol="features", withMean=True),
        KMeans(k=types, seed=seed, tol=0.01, predictionCol="day_type"),
    ]
    return (
        Pipeline(stages=stages)
        .fit(daily_df)
        .transform(daily_df)
        .select(*daily_df.columns, "day_type")
    )
