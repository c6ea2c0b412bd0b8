"""How slowly trips move in a zone, compared with the weeks before."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripstar.operators.features import add_duration

STEPS_PER_E = 50  # classes of pace are about 2 % wide


def daily_zone_slowdown(trips: DataFrame, past_days: int = 28) -> DataFrame:
    """Per date and pickup zone: trips, median seconds a mile, and the same over the ``past_days`` dates before.

    slowdown is the ratio of both medians, NULL without trips before. A median
    is the lowest value that at least half of the values don't exceed.

    Medians over sliding weeks are exact without copying each trip to every date
    that looks back at it: class counts per date say in which class of pace a
    median lies and at which place, and only trips of that class are looked at.
    """
    pace = F.col("trip_duration_sec") / F.col("trip_distance")
    paced = add_duration(trips).select("pu_location_id", F.to_date("pickup_time").alias("day"), pace.alias("pace"),
                                       F.floor(F.log1p(pace) * STEPS_PER_E).alias("class")).groupBy(
        "pu_location_id", "day", "class", "pace").agg(F.count(F.lit(1)).alias("n"))
    classes = paced.groupBy("pu_location_id", "day", "class").agg(F.sum("n").alias("n"))

    # Look back by 0 days for the date itself, by 1 to past_days for the usual pace.
    back = F.explode(F.sequence(F.lit(0), F.lit(past_days))).alias("back")
    seen = classes.select("*", back).withColumn("service_date", F.date_add("day", F.col("back")))
    dates = classes.select("pu_location_id", F.col("day").alias("service_date")).distinct()
    key = ["pu_location_id", "service_date", "past"]
    sums = seen.join(dates, ["pu_location_id", "service_date"], "left_semi").groupBy(
        "pu_location_id", "service_date", (F.col("back") > 0).alias("past"), "class").agg(F.sum("n").alias("n"))
    run = sums.withColumn("up_to", F.sum("n").over(Window.partitionBy(*key).orderBy("class"))).withColumn(
        "trips", F.sum("n").over(Window.partitionBy(*key)))
    half = F.ceil(F.col("trips") / 2)
    middle = run.where((F.col("up_to") >= half) & (F.col("up_to") - F.col("n") < half)).select(
        *key, "class", "trips", (half - F.col("up_to") + F.col("n")).alias("place"))

    days = F.when(F.col("past"), F.sequence(F.date_sub("service_date", past_days), F.date_sub("service_date", 1))).otherwise(
        F.array("service_date"))
    inside = middle.select("*", F.explode(days).alias("day")).join(paced, ["pu_location_id", "day", "class"])
    ranked = inside.withColumn("up_to", F.sum("n").over(Window.partitionBy(*key).orderBy("pace")))
    medians = ranked.where("up_to >= place").groupBy(*key).agg(F.min("pace").alias("pace"), F.first("trips").alias("trips"))

    def of(past: bool, value: str):
        return F.max(F.when(F.col("past") == past, F.col(value)))

    found = medians.groupBy("service_date", "pu_location_id").agg(
        of(False, "trips").alias("trips"), of(False, "pace").alias("pace"),
        F.coalesce(of(True, "trips"), F.lit(0).cast("long")).alias("past_trips"), of(True, "pace").alias("usual_pace"))
    return found.withColumn("slowdown", F.when(F.col("usual_pace") != 0, F.col("pace") / F.col("usual_pace")))


# DuckDB reference for daily_zone_slowdown over clean trips with durations {measured}.
DAILY_ZONE_SLOWDOWN_SQL = """
WITH t AS (SELECT pu_location_id, CAST(pickup_time AS DATE) AS day, trip_duration_sec / trip_distance AS pace FROM {measured}),
d AS (SELECT day AS service_date, pu_location_id, count(*) AS trips, quantile_disc(pace, 0.5) AS pace FROM t GROUP BY 1, 2),
u AS (SELECT d.service_date, d.pu_location_id, count(t.day) AS past_trips, quantile_disc(t.pace, 0.5) AS usual_pace
      FROM d LEFT JOIN t ON t.pu_location_id = d.pu_location_id AND t.day BETWEEN d.service_date - 28 AND d.service_date - 1
      GROUP BY 1, 2)
SELECT service_date, pu_location_id, trips, pace, past_trips, usual_pace,
       CASE WHEN usual_pace <> 0 THEN pace / usual_pace END AS slowdown
FROM d JOIN u USING (service_date, pu_location_id)
"""
