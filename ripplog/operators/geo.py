"""GPS fixes: parsing tab-separated lines, the parked filter, geohash keys and counts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.geo import with_geohash
from .ordered import time_bucket, with_previous, with_running_sum
from .ranking import top_k
from ..functions.parse import decimal_number, iso_instant


def gps_parse(records: DataFrame) -> DataFrame:
    """Split ``value`` at tabs into vehicle_id, ts, speed, heading, lon, lat (longitude first).

    Each field is parsed once; a missing or unreadable field is null. Other
    columns of ``records`` are kept.
    """
    f = F.split(F.col("value"), "\t")
    extra = [c for c in records.columns if c not in ("value",)]
    return records.select(
        *extra,
        F.get(f, 0).alias("vehicle_id"),
        iso_instant(F.get(f, 1)).alias("ts"),
        decimal_number(F.get(f, 2)).alias("speed"),
        decimal_number(F.get(f, 3)).alias("heading"),
        decimal_number(F.get(f, 4)).alias("lon"),
        decimal_number(F.get(f, 5)).alias("lat"),
    )


def _finite_within(c: Column, bound: float) -> Column:
    return c.isNotNull() & ~F.isnan(c) & (c >= -bound) & (c <= bound)


def usable(fixes: DataFrame) -> Column:
    """True when speed is a finite number and lon, lat are finite and within range."""
    s = F.col("speed")
    return (s.isNotNull() & ~F.isnan(s) & (F.abs(s) != F.lit(float("inf")))
            & _finite_within(F.col("lon"), 180.0) & _finite_within(F.col("lat"), 90.0))


def is_parked(max_speed: float = 1.0) -> Column:
    """Speed strictly below ``max_speed`` (negative passes, NaN fails) and finite, in-range coordinates."""
    s = F.col("speed")
    keep = (s < F.lit(max_speed)) & ~F.isnan(s) & _finite_within(F.col("lon"), 180.0) & _finite_within(F.col("lat"), 90.0)
    return F.coalesce(keep, F.lit(False))


def parked_filter(fixes: DataFrame, max_speed: float = 1.0) -> DataFrame:
    """Fixes of parked vehicles. Rows failing any test of ``is_parked`` are dropped."""
    return fixes.where(is_parked(max_speed))


def geohash_key(fixes: DataFrame, precision: int = 7) -> DataFrame:
    """Add ``geohash`` of (lat, lon) and ``location_key`` = vehicle_id@geohash."""
    return (with_geohash(fixes, "lat", "lon", "geohash", precision)
            .withColumn("location_key", F.concat_ws("@", F.col("vehicle_id"), F.col("geohash"))))


def parking_count(keyed: DataFrame) -> DataFrame:
    """Parked observations per location_key (observations, not visits)."""
    return keyed.groupBy("location_key").agg(F.count(F.lit(1)).alias("count"))


def parking_hotspots_topk(keyed: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` cells with the most parked observations, with their distinct parked vehicles."""
    cells = keyed.groupBy("geohash").agg(F.count(F.lit(1)).alias("observations"),
                                         F.count_distinct("vehicle_id").alias("vehicles"))
    return top_k(cells, [F.desc("observations"), F.asc("geohash")], k).select(
        "rank", "geohash", "observations", "vehicles")


def gps_quality_report(fixes: DataFrame, max_speed: float = 1.0) -> DataFrame:
    """Per vehicle: lines, and how many are parked, moving or unusable."""
    ok = usable(fixes)
    parked = ok & (F.col("speed") < F.lit(max_speed))
    return fixes.groupBy("vehicle_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(parked).alias("parked"),
        F.count_if(ok & ~parked).alias("moving"),
        F.count_if(~ok).alias("unusable"),
    )


def parking_visits(fixes: DataFrame, max_speed: float = 1.0, bucket_seconds: int = 3600) -> DataFrame:
    """Where each vehicle stood, from when to when: runs of successive parked fixes in one geohash cell.

    A moving fix (a speed of at least ``max_speed``, whatever its coordinates) or one parked in another
    cell ends a visit; a pause doesn't. Fixes without a time, and those neither parked nor moving, are ignored.
    Each visit carries the position of its first fix.
    """
    order = ["ts", "partition", "offset"]
    moving = (F.col("speed") >= F.lit(max_speed)) & ~F.isnan("speed")
    seen = fixes.where(F.col("ts").isNotNull()).withColumn("_parked", is_parked(max_speed)).where(F.col("_parked") | moving)
    # Moving fixes may have any coordinates, so they are left out of the cells' arithmetic.
    placed = seen.select("vehicle_id", *order, "_parked", *[F.when(F.col("_parked"), F.col(c)).alias(c) for c in ("lat", "lon")])
    cells = with_geohash(placed, "lat", "lon", "geohash", 7).select(
        "vehicle_id", *order, F.when(F.col("_parked"), F.col("geohash")).alias("geohash"))
    bucket = time_bucket(F.col("ts"), bucket_seconds)
    before = with_previous(cells, ["vehicle_id"], order, ["geohash"], bucket)
    starts = (~F.col("geohash").eqNullSafe(F.col("prev_geohash"))).cast("bigint")
    runs = with_running_sum(before, ["vehicle_id"], order, starts, bucket, "_visit")
    visits = runs.where(F.col("geohash").isNotNull()).groupBy("vehicle_id", "_visit").agg(
        F.min(F.struct(*order, "geohash")).alias("_first"), F.max("ts").alias("left_at"), F.count(F.lit(1)).alias("fixes"))
    seconds = F.floor((F.unix_micros("left_at") - F.unix_micros("_first.ts")) / F.lit(1_000_000)).cast("bigint")
    return visits.select("_first.partition", "_first.offset", "vehicle_id", "_first.geohash", F.col("_first.ts").alias("arrived_at"),
                         "left_at", seconds.alias("seconds"), "fixes")
