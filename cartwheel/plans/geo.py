"""Zip-prefix centroids from the repeated geolocation points."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


ZIP_LENGTH = 5


def geo_zip_centroids(geolocation: DataFrame) -> DataFrame:
    """One point per zip prefix (as text, no padding).

    lat / lng = mean of the distinct (lat, lng) points; points = their count;
    state = most frequent state among distinct rows, ties to the smallest.  Exact
    repeated rows count once.  Both parts aggregate per prefix with map-side
    combining, so a prefix with many repeated rows does not load one task.
    """
    prefix = F.col("geolocation_zip_code_prefix").alias("zip_code_prefix")
    points = (
        geolocation.select(prefix, "geolocation_lat", "geolocation_lng")
        .distinct()
        .groupBy("zip_code_prefix")
        .agg(
            F.avg("geolocation_lat").alias("lat"),
            F.avg("geolocation_lng").alias("lng"),
            F.count(F.lit(1)).alias("points"),
        )
    )
    state_rows = (
        geolocation.distinct()
        .groupBy(prefix, F.col("geolocation_state"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    # Most rows first, then the smallest state: the minimum of (-n, state).
    states = state_rows.groupBy("zip_code_prefix").agg(
        F.min(F.struct((-F.col("n")).alias("neg_n"), F.col("geolocation_state").alias("state"))).alias("best")
    )
    return points.join(states, "zip_code_prefix", "left").select(
        "zip_code_prefix", "lat", "lng", "points", F.col("best.state").alias("state")
    )


def customer_geo_points(segments: DataFrame, customers: DataFrame, centroids: DataFrame) -> DataFrame:
    """A map point for each segmented person: the centroid of the greatest zip prefix of their accounts.

    Prefixes that lost leading zeros get them back.  Persons without a known prefix stay, without a point.
    """
    prefix = F.col("customer_zip_code_prefix")
    full = F.when(F.length(prefix) < ZIP_LENGTH, F.lpad(prefix, ZIP_LENGTH, "0")).otherwise(prefix)
    home = customers.groupBy("customer_unique_id").agg(F.max(full).alias("zip_code_prefix"))
    points = centroids.select("zip_code_prefix", "lat", "lng")
    placed = segments.select("customer_unique_id", "segment_name").join(home, "customer_unique_id", "left")
    return placed.join(points, "zip_code_prefix", "left").select("customer_unique_id", "segment_name", "zip_code_prefix", "lat", "lng")
