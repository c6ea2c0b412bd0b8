"""Reports on how the fleet is used: trips under way at once, idle supply in a zone, rides that could be shared.

Events are counted per moment and cut into days or hours before any window
runs, so a zone or route with a third of all trips never fills one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripstar.functions.timeparts import epoch_micros, whole_seconds_between
from tripstar.operators.sessions import activity_sessions

DWELL_PERCENTS = (25, 50, 75, 90)


def peak_trips_under_way(trips: DataFrame) -> DataFrame:
    """Per date: the most trips under way at one moment, the first such moment, and the hours driven.

    A trip counts from its pickup up to, but not at, its drop-off, on every date that it touches.
    """
    last = F.to_date(F.col("dropoff_time") - F.expr("INTERVAL '0.000001' SECOND"))
    parts = trips.select("pickup_time", "dropoff_time", F.explode(
        F.sequence(F.to_date("pickup_time"), last)).alias("service_date"))
    midnight = F.col("service_date").cast("timestamp_ntz")
    parts = parts.select("service_date", F.greatest("pickup_time", midnight).alias("begin"), F.least(
        "dropoff_time", F.date_add("service_date", 1).cast("timestamp_ntz")).alias("end"))
    micros = epoch_micros("end") - epoch_micros("begin")
    moments = (parts.select("service_date", F.inline(F.array(
        F.struct(F.col("begin").alias("moment"), F.lit(1).alias("change"), micros.alias("micros")),
        F.struct(F.col("end").alias("moment"), F.lit(-1).alias("change"), F.lit(0).cast("long").alias("micros")))))
        .groupBy("service_date", "moment").agg(F.sum("change").alias("change"), F.sum("micros").alias("micros")))
    running = F.sum("change").over(Window.partitionBy("service_date").orderBy("moment"))
    return (moments.withColumn("under_way", running).groupBy("service_date")
            .agg(F.min(F.struct((-F.col("under_way")).alias("n"), "moment")).alias("peak"),
                 (F.sum("micros") / 3_600_000_000).alias("trip_hours"))
            .select("service_date", (-F.col("peak.n")).alias("peak_trips"),
                    F.col("peak.moment").alias("peak_start"), "trip_hours"))


def zone_dwell_gaps(trips: DataFrame) -> DataFrame:
    """Per zone: its drop-offs, those followed by a pickup there, and percentiles of the time between.

    The next pickup is looked for within the drop-off's day first, then taken from the first later day with one.
    """
    events = trips.select(F.inline(F.array(
        F.struct(F.col("pu_location_id").alias("location_id"), F.col("pickup_time").alias("moment"),
                 F.col("pickup_time").alias("pickup"), F.lit(0).alias("dropoffs")),
        F.struct(F.col("do_location_id").alias("location_id"), F.col("dropoff_time").alias("moment"),
                 F.lit(None).cast("timestamp_ntz").alias("pickup"), F.lit(1).alias("dropoffs")))))
    moments = (events.groupBy("location_id", "moment")
               .agg(F.min("pickup").alias("pickup"), F.sum("dropoffs").alias("dropoffs"))
               .withColumn("day", F.to_date("moment")))
    # Windows run from the latest moment back: a frame that only grows takes one step a row.
    onwards = Window.partitionBy("location_id", "day").orderBy(F.desc("moment")).rowsBetween(Window.unboundedPreceding, 0)
    later = Window.partitionBy("location_id").orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, -1)
    days = (moments.groupBy("location_id", "day").agg(F.min("pickup").alias("first"))
            .select("location_id", "day", F.min("first").over(later).alias("later")))
    gaps = (moments.withColumn("next", F.min("pickup").over(onwards)).where("dropoffs > 0")
            .join(days, ["location_id", "day"])
            .withColumn("gap", whole_seconds_between("moment", F.coalesce("next", "later")))
            .groupBy("location_id", "gap").agg(F.sum("dropoffs").alias("n")))
    known = F.when(F.col("gap").isNotNull(), F.col("n")).otherwise(0)
    zone = Window.partitionBy("location_id")
    gaps = (gaps.withColumn("upto", F.sum(known).over(zone.orderBy(F.col("gap").asc_nulls_first())))
            .withColumn("all", F.sum(known).over(zone)))
    return gaps.groupBy("location_id").agg(
        F.sum("n").alias("dropoffs"), F.max("all").alias("gaps"),
        *(F.min(F.when(100 * F.col("upto") >= p * F.col("all"), F.col("gap"))).alias(f"p{p}_sec")
          for p in DWELL_PERCENTS))


def shared_ride_pairs(trips: DataFrame, wait_minutes: int = 5) -> DataFrame:
    """Per route: its trips, and how many pairs of them could have shared a vehicle.

    Two trips of a route can share if they leave at most ``wait_minutes`` apart.
    In a run of trips without a longer gap, neighbours can always pair, so a
    run of n trips gives n / 2 pairs, rounded down, and no choice gives more.
    """
    route = F.struct("pu_location_id", "do_location_id").alias("route")
    runs = activity_sessions(trips.select(route, "pickup_time"), "route", "pickup_time", wait_minutes, joins_at_gap=True)
    return runs.groupBy("route.pu_location_id", "route.do_location_id").agg(
        F.sum("trips").alias("trips"), F.sum(F.floor(F.col("trips") / 2)).alias("pairs"))
