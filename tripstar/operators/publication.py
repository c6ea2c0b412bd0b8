"""Coarsen trips for publication so that no published group is smaller than a set number of trips."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripstar.functions.timeparts import truncate
from tripstar.operators.zones import attach_boroughs

_AREAS = ["pickup_area", "dropoff_area"]
_TOTALS = ["trips", "miles", "total"]


def publish_trips(trips: DataFrame, lookup: DataFrame, least: int = 5) -> DataFrame:
    """Groups of at least ``least`` trips: level, areas, start of the period, trips and mean distance and amount.

    Level 1 groups by both zones and clock hour, level 2 by both zones and
    date, level 3 by both boroughs and date. Only trips in too small a group go
    on to the next level. Those left at the end are counted in one row of level
    0. Trips are summed up once, per zones and hour; the levels regroup these
    sums, so no trip is shuffled and a busy route costs no more than a quiet one.
    """
    hours = trips.groupBy("pu_location_id", "do_location_id", truncate("pickup_time", "hour").alias("period_start")).agg(
        F.count(F.lit(1)).alias("trips"), F.sum("trip_distance").alias("miles"), F.sum("total_amount").alias("total"))
    date = F.to_date("period_start").cast("timestamp_ntz").alias("period_start")
    small = F.col("trips") < least

    days = hours.where(small).groupBy("pu_location_id", "do_location_id", date).agg(*(F.sum(c).alias(c) for c in _TOTALS))
    wide = attach_boroughs(days.where(small), lookup).groupBy(
        F.col("start_borough").alias("pickup_area"), F.col("end_borough").alias("dropoff_area"), "period_start").agg(
        *(F.sum(c).alias(c) for c in _TOTALS))
    zones = [F.col(c).cast("string").alias(a) for c, a in zip(("pu_location_id", "do_location_id"), _AREAS)]
    published = (hours.where(~small).select(F.lit(1).alias("level"), *zones, "period_start", *_TOTALS)
                 .unionByName(days.where(~small).select(F.lit(2).alias("level"), *zones, "period_start", *_TOTALS))
                 .unionByName(wide.where(~small).select(F.lit(3).alias("level"), *_AREAS, "period_start", *_TOTALS)))
    withheld = wide.where(small).agg(F.sum("trips").alias("trips")).where("trips > 0")
    return published.select("level", *_AREAS, "period_start", "trips", (F.col("miles") / F.col("trips")).alias("mean_miles"),
                            (F.col("total") / F.col("trips")).alias("mean_total")).unionByName(
        withheld.select(F.lit(0).alias("level"), "trips"), allowMissingColumns=True)


# DuckDB reference for publish_trips with groups of at least five trips, over clean trips {clean} and boroughs {borough}.
PUBLISH_TRIPS_SQL = """
WITH t AS (SELECT c.*, s.borough AS sb, e.borough AS eb, date_trunc('hour', pickup_time)::TIMESTAMP AS h,
                  date_trunc('day', pickup_time)::TIMESTAMP AS d
           FROM {clean} c LEFT JOIN {borough} s ON s.location_id = c.pu_location_id
                LEFT JOIN {borough} e ON e.location_id = c.do_location_id),
a AS (SELECT *, count(*) OVER (PARTITION BY pu_location_id, do_location_id, h) AS n FROM t),
b AS (SELECT * EXCLUDE (n), count(*) OVER (PARTITION BY pu_location_id, do_location_id, d) AS n FROM a WHERE n < 5),
c AS (SELECT * EXCLUDE (n), count(*) OVER (PARTITION BY sb, eb, d) AS n FROM b WHERE n < 5)
SELECT 1 AS level, pu_location_id::VARCHAR AS pickup_area, do_location_id::VARCHAR AS dropoff_area, h AS period_start,
       count(*) AS trips, avg(trip_distance) AS mean_miles, avg(total_amount) AS mean_total FROM a WHERE n >= 5 GROUP BY 2, 3, 4
UNION ALL SELECT 2, pu_location_id::VARCHAR, do_location_id::VARCHAR, d, count(*), avg(trip_distance), avg(total_amount)
FROM b WHERE n >= 5 GROUP BY 2, 3, 4
UNION ALL SELECT 3, sb, eb, d, count(*), avg(trip_distance), avg(total_amount) FROM c WHERE n >= 5 GROUP BY 2, 3, 4
UNION ALL SELECT 0, NULL, NULL, NULL, count(*), NULL, NULL FROM c WHERE n < 5 HAVING count(*) > 0
"""
