"""Validate time zone names from the data, since Spark raises an error on unknown zones."""

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import col, expr, when

# IANA zone names that Java does not list, mapped to equivalent supported zones.
ZONE_ALIASES = {
    "EST": "Etc/GMT+5",
    "GMT+0": "GMT",
    "GMT-0": "GMT",
    "HST": "Etc/GMT+10",
    "MST": "Etc/GMT+7",
    "ROC": "Asia/Taipei",
}


def resolve_timezone(spark: SparkSession, column: str) -> Column:
    """Resolve ``column`` to a zone for ``convert_timezone``; null unless an exact IANA name."""
    java = spark._jvm.java
    zone_ids = java.lang.String.join(",", java.time.ZoneId.getAvailableZoneIds()).split(
        ","
    )
    zones_sql = ", ".join(
        f"'{name}'" for name in sorted(zone_ids) if not name.startswith("SystemV/")
    )
    zone = when(expr(f"{column} IN ({zones_sql})"), col(column))
    for name, supported_zone in ZONE_ALIASES.items():
        zone = zone.when(col(column) == name, supported_zone)
    return zone
