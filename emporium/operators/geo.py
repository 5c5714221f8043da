"""Geolocation: the raw point table, deduplicated and summarised per zip."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

GEO_COLUMNS = (
    "geolocation_zip_code_prefix",
    "geolocation_lat",
    "geolocation_lng",
    "geolocation_city",
    "geolocation_state",
)


def dedupe_geolocation(geo: DataFrame) -> DataFrame:
    """Each distinct row once, with the number of times it occurs. Text
    compares by bytes, doubles by value, and two nulls are equal."""
    return geo.groupBy(*GEO_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))


def zip_centroids(geo: DataFrame) -> DataFrame:
    """One point per zip prefix: mean latitude and longitude over all its
    rows (repeats included, nulls skipped), with the row count and the number
    of distinct (lat, lng) pairs. Outliers are kept."""
    return (
        geo.groupBy(F.col("geolocation_zip_code_prefix").alias("zip_code_prefix"))
        .agg(
            F.count(F.lit(1)).alias("points"),
            F.count_distinct(F.struct("geolocation_lat", "geolocation_lng")).alias("distinct_points"),
            F.avg("geolocation_lat").alias("lat"),
            F.avg("geolocation_lng").alias("lng"),
        )
    )
