"""Reports over clean trips: demand, revenue, flows and ranks.

Each report aggregates trips first (with map-side partial aggregation) and
joins reference data only to the aggregated rows, whose number is bounded by
zones, hours or boroughs rather than by trips.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripstar.operators.zones import attach_boroughs, lookup_ids, zone_boroughs

# Payment code names, codes 0 to 6.
PAYMENT_NAMES = [
    (0, "Flex_Fare_trip"),
    (1, "Credit_card"),
    (2, "Cash"),
    (3, "No_charge"),
    (4, "Dispute"),
    (5, "Unknown"),
    (6, "Voided_trip"),
]


def trip_summary_by_month(trips: DataFrame) -> DataFrame:
    """Per month: trips, mean kilometres, mean minutes and total revenue."""
    return (trips.groupBy("year_month")
            .agg(F.count(F.lit(1)).alias("trip_count"),
                 F.avg("trip_distance_km").alias("avg_distance_km"),
                 (F.avg("trip_duration_sec") / 60.0).alias("avg_duration_min"),
                 F.sum("total_amount").alias("total_revenue")))


def daily_trip_counts(trips: DataFrame) -> DataFrame:
    """Trips and revenue per calendar day of pickup, whatever file carried them."""
    return (trips.groupBy(F.to_date("pickup_time").alias("pickup_date"))
            .agg(F.count(F.lit(1)).alias("trips"),
                 F.sum("total_amount").alias("revenue"),
                 F.count_distinct("year_month").alias("file_months")))


def zone_flow_balance(trips: DataFrame) -> DataFrame:
    """Per month and zone: trips starting, ending, net outflow and internal trips.

    Both ends of a trip are emitted from one scan as two rows and summed in a
    single aggregation.
    """
    ends = trips.select(
        "year_month",
        F.inline(F.array(
            F.struct(F.col("pu_location_id").alias("location_id"), F.lit(1).alias("p"),
                     F.lit(0).alias("d"),
                     (F.col("pu_location_id") == F.col("do_location_id")).cast("int").alias("i")),
            F.struct(F.col("do_location_id").alias("location_id"), F.lit(0).alias("p"),
                     F.lit(1).alias("d"), F.lit(0).alias("i")))))
    return (ends.groupBy("year_month", "location_id")
            .agg(F.sum("p").cast("long").alias("pickups"), F.sum("d").cast("long").alias("dropoffs"),
                 F.sum("i").cast("long").alias("internal"))
            .withColumn("net_outflow", F.col("pickups") - F.col("dropoffs"))
            .select("year_month", "location_id", "pickups", "dropoffs", "net_outflow", "internal"))


def payment_mix_by_month(trips: DataFrame) -> DataFrame:
    """Share of each payment code among a month's trips, with trips and revenue."""
    per_code = (trips.groupBy("year_month", "payment_id")
                .agg(F.count(F.lit(1)).alias("trips"), F.sum("total_amount").alias("revenue")))
    month = Window.partitionBy("year_month")
    return (per_code.withColumn("share", F.col("trips") / F.sum("trips").over(month))
            .select("year_month", "payment_id", "trips", "share", "revenue"))


def hourly_demand_profile(trips: DataFrame) -> DataFrame:
    """Trips, mean duration and mean kilometres per month, weekday and hour."""
    return (trips.groupBy("year_month", F.dayofweek("pickup_time").alias("weekday"),
                          F.hour("pickup_time").alias("hour"))
            .agg(F.count(F.lit(1)).alias("trips"),
                 F.avg("trip_duration_sec").alias("avg_duration_sec"),
                 F.avg("trip_distance_km").alias("avg_distance_km")))


def average_speed_by_hour(trips: DataFrame) -> DataFrame:
    """Mean speed (total miles / total hours) by hour of pickup."""
    return (trips.where(F.col("trip_duration_sec") > 0)
            .groupBy(F.hour("pickup_time").alias("hour"))
            .agg(F.count(F.lit(1)).alias("trips"),
                 F.sum("trip_distance").alias("total_miles"),
                 F.sum(F.col("trip_duration_sec") / 3600.0).alias("total_hours"))
            .withColumn("avg_speed_mph", F.try_divide(F.col("total_miles"), F.col("total_hours"))))


def busiest_hours_per_zone(trips: DataFrame, k: int = 3) -> DataFrame:
    """For each pickup zone, the k hours of the day with the most pickups."""
    counts = (trips.groupBy(F.col("pu_location_id").alias("location_id"),
                            F.hour("pickup_time").alias("hour"))
              .agg(F.count(F.lit(1)).alias("trips")))
    w = Window.partitionBy("location_id").orderBy(F.col("trips").desc(), F.col("hour").asc())
    return (counts.withColumn("rank", F.row_number().over(w).cast("int"))
            .where(F.col("rank") <= k))


def zone_pickup_rank(trips: DataFrame, lookup: DataFrame) -> DataFrame:
    """Rank pickup zones within their borough by pickups, per month.

    Equal counts share a rank and the next rank is skipped.
    """
    counts = (trips.groupBy("year_month", F.col("pu_location_id").alias("location_id"))
              .agg(F.count(F.lit(1)).alias("pickups")))
    b = zone_boroughs(lookup)
    counts = counts.join(b, "location_id", "left")
    w = Window.partitionBy("year_month", "borough").orderBy(F.col("pickups").desc())
    return (counts.withColumn("rank", F.rank().over(w).cast("int"))
            .select("year_month", "location_id", "borough", "pickups", "rank"))


def route_counts_by_month(trips: DataFrame, lookup: DataFrame) -> DataFrame:
    pairs = (trips.groupBy("year_month", "pu_location_id", "do_location_id")
             .agg(F.count(F.lit(1)).alias("_n")))
    return (attach_boroughs(pairs, lookup)
            .groupBy("start_borough", "end_borough", "year_month")
            .agg(F.sum("_n").cast("long").alias("trip_count")))


def route_month_over_month(trips: DataFrame, lookup: DataFrame, months: DataFrame) -> DataFrame:
    """Route trips per file month against the previous calendar month.

    ``months`` lists the file months (column ``year_month``). The previous
    count is 0 when that month is a file month without the route, and NULL
    when it is not a file month at all.
    """
    current = route_counts_by_month(trips, lookup)
    prev_label = F.date_format(F.add_months(F.to_date(F.concat(F.col("year_month"), F.lit("-01"))), -1),
                               "yyyy-MM")
    with_prev = current.withColumn("_prev", prev_label)
    known = months.select(F.col("year_month").alias("_known")).distinct()
    prev = current.select(F.col("start_borough").alias("_sb"), F.col("end_borough").alias("_eb"),
                          F.col("year_month").alias("_pm"), F.col("trip_count").alias("_pc"))
    joined = (with_prev.join(known, F.col("_prev") == F.col("_known"), "left")
              .join(prev, F.col("start_borough").eqNullSafe(F.col("_sb"))
                    & F.col("end_borough").eqNullSafe(F.col("_eb"))
                    & (F.col("_prev") == F.col("_pm")), "left"))
    prev_count = F.when(F.col("_known").isNotNull(), F.coalesce(F.col("_pc"), F.lit(0)))
    return (joined.withColumn("prev_count", prev_count.cast("long"))
            .withColumn("change", F.col("trip_count") - F.col("prev_count"))
            .select("start_borough", "end_borough", "year_month", "trip_count", "prev_count", "change"))


def unmatched_zone_report(trips: DataFrame, lookup: DataFrame) -> DataFrame:
    """Zone ids used by trips that have no lookup row, with pickups and drop-offs."""
    ends = trips.select(
        "year_month",
        F.inline(F.array(
            F.struct(F.col("pu_location_id").alias("location_id"), F.lit(1).alias("p"), F.lit(0).alias("d")),
            F.struct(F.col("do_location_id").alias("location_id"), F.lit(0).alias("p"), F.lit(1).alias("d")))))
    per_zone = (ends.groupBy("year_month", "location_id")
                .agg(F.sum("p").cast("long").alias("pickups"), F.sum("d").cast("long").alias("dropoffs")))
    known = lookup_ids(lookup).where(F.col("location_id").isNotNull()).select("location_id").distinct()
    return per_zone.join(known, "location_id", "left_anti") \
        .select("year_month", "location_id", "pickups", "dropoffs")


def payment_names(spark) -> DataFrame:
    """The payment dimension: codes 0 to 6 and their names."""
    return spark.createDataFrame(PAYMENT_NAMES, "payment_id int not null, payment_type string")


def revenue_by_borough_payment(trips: DataFrame, lookup: DataFrame, payments: DataFrame) -> DataFrame:
    """Monthly trips, revenue and mean kilometres by pickup borough and payment code."""
    per_zone = (trips.groupBy("year_month", "pu_location_id", "payment_id")
                .agg(F.count(F.lit(1)).alias("_n"), F.sum("total_amount").alias("_rev"),
                     F.sum("trip_distance_km").alias("_km")))
    b = zone_boroughs(lookup).select(F.col("location_id").alias("pu_location_id"),
                                     F.col("borough").alias("start_borough"))
    return (per_zone.join(b, "pu_location_id", "left")
            .groupBy("year_month", "start_borough", "payment_id")
            .agg(F.sum("_n").cast("long").alias("trips"), F.sum("_rev").alias("revenue"),
                 (F.sum("_km") / F.sum("_n")).alias("avg_distance_km"))
            .join(payments, "payment_id", "left")
            .select("year_month", "start_borough", "payment_id", "payment_type", "trips", "revenue",
                    "avg_distance_km"))


def approx_distinct_routes(trips: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Distinct zone pairs per month from a HyperLogLog++ sketch."""
    return (trips.groupBy("year_month")
            .agg(F.approx_count_distinct(F.struct("pu_location_id", "do_location_id"), rsd)
                 .cast("long").alias("distinct_routes")))


def approx_duration_quantiles(trips: DataFrame, lookup: DataFrame, accuracy: int = 10000) -> DataFrame:
    """p50, p90 and p99 trip duration per month and pickup borough.

    ``percentile_approx`` merges per-task sketches, so a borough holding a
    third of all trips still aggregates in parallel; the rank error is at most
    1 / accuracy.
    """
    b = zone_boroughs(lookup).select(F.col("location_id").alias("_z"), F.col("borough").alias("start_borough"))
    q = F.percentile_approx("trip_duration_sec", [0.5, 0.9, 0.99], accuracy)
    return (trips.join(b, F.col("pu_location_id") == F.col("_z"), "left")
            .groupBy("year_month", "start_borough").agg(q.alias("_q"))
            .select("year_month", "start_borough",
                    F.col("_q")[0].cast("long").alias("p50"), F.col("_q")[1].cast("long").alias("p90"),
                    F.col("_q")[2].cast("long").alias("p99")))


def heavy_routes(trips: DataFrame, share: float = 0.01) -> DataFrame:
    """Zone pairs carrying at least ``share`` of a month's trips, with counts.

    The key space is bounded by zones squared per month, so exact counts from
    a partially aggregated group-by cost no more than a sketch and carry no
    error.
    """
    counts = (trips.groupBy("year_month", "pu_location_id", "do_location_id")
              .agg(F.count(F.lit(1)).alias("estimated_trips")))
    month = Window.partitionBy("year_month")
    return (counts.withColumn("_n", F.sum("estimated_trips").over(month))
            .where(F.col("estimated_trips") >= F.col("_n") * share)
            .drop("_n"))


def zone_center_distance(trips: DataFrame, centers: DataFrame) -> DataFrame:
    """Great-circle miles between zone-box centres per observed zone pair.

    Trips (copies included) are reduced to one row per zone pair before the
    centres are joined, so the join runs on at most zones squared rows.
    """
    from tripstar.functions.geo import haversine_miles
    d = F.col("trip_distance")
    valid = d.isNotNull() & ~F.isnan(d) & (d > 0)
    pairs = (trips.groupBy(F.expr("try_cast(PULocationID as int)").alias("pu_location_id"),
                           F.expr("try_cast(DOLocationID as int)").alias("do_location_id"))
             .agg(F.count(F.lit(1)).alias("trips"), F.avg(F.when(valid, d)).alias("avg_reported_miles")))
    s = centers.select(F.col("location_id").alias("pu_location_id"), F.col("center_lat").alias("_slat"),
                       F.col("center_lon").alias("_slon"))
    e = centers.select(F.col("location_id").alias("do_location_id"), F.col("center_lat").alias("_elat"),
                       F.col("center_lon").alias("_elon"))
    return (pairs.join(s, "pu_location_id").join(e, "do_location_id")
            .select("pu_location_id", "do_location_id",
                    haversine_miles("_slat", "_slon", "_elat", "_elon").alias("center_miles"),
                    "trips", "avg_reported_miles"))


def borough_flow_matrix(trips: DataFrame, lookup: DataFrame) -> DataFrame:
    """Monthly trips between every pair of boroughs and each pair's share of its origin.

    A NULL borough (zone without a single lookup row) is a value like any other.
    """
    routes = route_counts_by_month(trips, lookup)
    origin = Window.partitionBy("year_month", "start_borough")
    return (routes.withColumn("origin_share", F.col("trip_count") / F.sum("trip_count").over(origin))
            .select("year_month", "start_borough", "end_borough", "trip_count", "origin_share"))


def payment_method_shift(trips: DataFrame, card_code: int = 1) -> DataFrame:
    """Per pickup zone and month: the card share of trips and its change from the month before.

    ``prev_card_share`` is the zone's share in the previous calendar month, NULL when the zone had
    no trips then; ``share_change`` is the difference.
    """
    per = (trips.groupBy("year_month", F.col("pu_location_id").alias("location_id"))
           .agg(F.count(F.lit(1)).alias("trips"),
                F.count_if(F.col("payment_id") == card_code).alias("card_trips"))
           .withColumn("card_share", F.col("card_trips") / F.col("trips")))
    prev_label = F.date_format(F.add_months(F.to_date(F.concat(F.col("year_month"), F.lit("-01"))), -1),
                               "yyyy-MM")
    prev = per.select(F.col("year_month").alias("_pm"), F.col("location_id").alias("_pl"),
                      F.col("card_share").alias("prev_card_share"))
    return (per.withColumn("_prev", prev_label)
            .join(prev, (F.col("_prev") == F.col("_pm")) & (F.col("location_id") == F.col("_pl")), "left")
            .select("year_month", "location_id", "trips", "card_trips", "card_share", "prev_card_share",
                    (F.col("card_share") - F.col("prev_card_share")).alias("share_change")))
