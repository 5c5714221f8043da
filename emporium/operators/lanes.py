"""How far goods travel from seller states to customer states."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emporium.functions.casts import safe_ratio
from emporium.operators.enrich import order_lines
from emporium.operators.geo import zip_centroids
from emporium.operators.staging import Staged

EARTH_RADIUS_KM = 6371.0


def full_zip(prefix: Column) -> Column:
    """A zip prefix with the leading zeros that exports may have lost."""
    return F.when(F.length(prefix) < 5, F.lpad(prefix, 5, "0")).otherwise(prefix)


def distance_km(lat: Column, lng: Column, other_lat: Column, other_lng: Column) -> Column:
    """Great-circle distance of two points in degrees (haversine); null if a
    coordinate is."""
    half_lat = F.sin(F.radians(other_lat - lat) / 2)
    half_lng = F.sin(F.radians(other_lng - lng) / 2)
    chord = half_lat * half_lat + F.cos(F.radians(lat)) * F.cos(F.radians(other_lat)) * half_lng * half_lng
    # Rounding can lift the chord of opposite points above 1; least() would skip a null.
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.when(chord > 1, 1.0).otherwise(chord)))


def _located(parties: DataFrame, points: DataFrame, party: str) -> DataFrame:
    """(id, state, latitude, longitude) of customers or sellers. Only parties, not
    order lines, meet the points, so that no busy zip gathers lines."""
    zips = parties.select(f"{party}_id", f"{party}_state", full_zip(F.col(f"{party}_zip_code_prefix")).alias("zip_code_prefix"))
    located = zips.join(points, "zip_code_prefix", "left")
    return located.select(f"{party}_id", f"{party}_state", F.col("lat").alias(f"{party}_lat"), F.col("lng").alias(f"{party}_lng"))


def shipping_lanes(staged: Staged, geolocation: DataFrame) -> DataFrame:
    """Per seller state and customer state, as stored and nulls included: orders,
    item lines, and the mean distance, freight and delivery days of the lines that
    have them. A line's distance is that between the mean points of both zips."""
    zips = geolocation.withColumn("geolocation_zip_code_prefix", full_zip(F.col("geolocation_zip_code_prefix")))
    points = zip_centroids(zips).where("zip_code_prefix is not null").select("zip_code_prefix", "lat", "lng")
    columns = ("order_id", "customer_id", "seller_id", "freight_value", "delivery_days")
    lines = order_lines(staged, keep_orders_without_items=False, columns=columns)
    lines = lines.join(_located(staged.customers, points, "customer"), "customer_id", "left")
    lines = lines.join(_located(staged.sellers, points, "seller"), "seller_id", "left")
    distance = distance_km(*[F.col(c) for c in ("seller_lat", "seller_lng", "customer_lat", "customer_lng")])
    return lines.groupBy("seller_state", "customer_state").agg(
        F.count_distinct("order_id").alias("total_orders"),
        F.count(F.lit(1)).alias("total_items"),
        F.avg(distance).alias("avg_distance_km"),
        safe_ratio(F.sum("freight_value"), F.count("freight_value")).alias("avg_freight"),
        F.avg("delivery_days").alias("avg_delivery_days"),
    )
