"""Star schema: time, location and payment dimensions and the trip fact.

The fact's keys are computed from the staged row itself (the pickup second's
key, the zone ids and location codes), which is exactly what a lookup of this
batch's members would return; no fact-sized join is needed. Membership is
checked afterwards by the reconciliation report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripstar.functions.geo import add_cell_center
from tripstar.functions.timeparts import calendar_parts, time_key, to_second
from tripstar.operators.analytics import payment_names
from tripstar.operators.zones import zone_boroughs

STAGING_COLUMNS = [
    "trip_id", "start_time", "pu_location_id", "do_location_id", "payment_id", "start_geo_hash",
    "end_geo_hash", "trip_duration_sec", "trip_distance_km", "total_amount", "year_month",
]
DIM_TIME_COLUMNS = ["time_id", "full_date", "year", "month", "day", "hour", "minute", "second",
                    "weekday", "quarter"]
DIM_LOCATION_COLUMNS = ["location_id", "center_lat", "center_lon", "geo_hash", "borough"]
FACT_COLUMNS = [
    "trip_id", "start_time_id", "start_location_id", "end_location_id", "payment_id",
    "trip_duration_sec", "trip_distance_km", "total_amount", "start_geo_hash", "end_geo_hash",
    "year_month",
]

WIDE_COLUMNS = ["year_month", "trip_id", "start_time", "weekday", "hour", "start_borough", "start_lat", "start_lon",
                "end_borough", "end_lat", "end_lon", "payment_type", "trip_duration_sec", "trip_distance_km", "total_amount"]


def project_staging(df: DataFrame, year_month: str | None = None) -> DataFrame:
    """Shape clean trips with features as staging rows."""
    month = F.lit(year_month) if year_month else F.col("year_month")
    return df.select(
        "trip_id", F.col("pickup_time").alias("start_time"), "pu_location_id", "do_location_id",
        "payment_id", "start_geo_hash", "end_geo_hash", F.col("trip_duration_sec").cast("long"),
        "trip_distance_km", "total_amount", month.alias("year_month"))


def build_dim_time(staged: DataFrame, time_col: str = "start_time") -> DataFrame:
    """One member per distinct pickup second, with its key and calendar parts."""
    seconds = staged.select(to_second(time_col).alias("full_date")).distinct()
    parts = calendar_parts("full_date")
    return seconds.select(time_key("full_date").alias("time_id"), "full_date",
                          *[parts[c].cast("int").alias(c) for c in DIM_TIME_COLUMNS[2:]])


def pickup_months(staged: DataFrame, time_col: str = "start_time") -> DataFrame:
    """The calendar months of the pickups, as the time dimension is partitioned."""
    return staged.select(F.year(time_col).alias("year"), F.month(time_col).alias("month")).distinct()


def endpoints(staged: DataFrame) -> DataFrame:
    """Distinct (zone id, location code) at either end of the staged trips.

    Both ends come from one scan, and partial aggregation collapses repeats
    before the shuffle.
    """
    return staged.select(F.inline(F.array(
        F.struct(F.col("pu_location_id").alias("location_id"), F.col("start_geo_hash").alias("geo_hash")),
        F.struct(F.col("do_location_id").alias("location_id"), F.col("end_geo_hash").alias("geo_hash")),
    ))).distinct()


def build_dim_location(staged: DataFrame, lookup: DataFrame, precision: int = 8) -> DataFrame:
    """Location members with the borough and the centre of their cell.

    A zone token has no cell, so its centre is NULL.
    """
    members = endpoints(staged).join(zone_boroughs(lookup), "location_id", "left")
    members = add_cell_center(members, "geo_hash", "center_lat", "center_lon", precision)
    return members.select(*DIM_LOCATION_COLUMNS)


def build_dim_payment(spark) -> DataFrame:
    return payment_names(spark)


def build_fact_trip(staged: DataFrame, year_month: str | None = None) -> DataFrame:
    """One fact row per staged trip with its time and location keys."""
    month = F.lit(year_month) if year_month else F.col("year_month")
    return staged.select(
        "trip_id", time_key(to_second("start_time")).alias("start_time_id"),
        F.col("pu_location_id").alias("start_location_id"),
        F.col("do_location_id").alias("end_location_id"), "payment_id", "trip_duration_sec",
        "trip_distance_km", "total_amount", "start_geo_hash", "end_geo_hash", month.alias("year_month"))


def null_safe_keys(left: DataFrame, right: DataFrame, keys: list[str]):
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    return cond


def new_members(batch: DataFrame, stored: DataFrame, keys: list[str]) -> DataFrame:
    """Members of ``batch`` whose key is not stored yet (NULL equals NULL)."""
    return batch.join(stored.select(*keys), null_safe_keys(batch, stored, keys), "left_anti")


def first_appearance(members_by_month: DataFrame, keys: list[str]) -> DataFrame:
    """For months loaded in ascending order, the month that appends each member.

    That is the earliest month whose batch holds the member. The aggregate is
    keyed by the member, so it is one shuffle with partial aggregation.
    """
    key_cols = [F.col(k) for k in keys]
    return members_by_month.groupBy(*key_cols).agg(F.min("year_month").alias("year_month"))


def join_time(trips: DataFrame, dim_time: DataFrame, columns: dict[str, str], key: str = "start_time_id",
              member_key: str = "time_id") -> DataFrame:
    """Add columns of each trip's time member (new name: its column); NULL where there is none."""
    members = dim_time.select(F.col(member_key).alias("_key"), *(F.col(c).alias(new) for new, c in columns.items()))
    return trips.join(members, trips[key] == F.col("_key"), "left").drop("_key")


def join_location(trips: DataFrame, dim_location: DataFrame, columns: dict[str, str], zone: str, cell: str) -> DataFrame:
    """Add columns of the location member with the trip's zone and location code; NULL where there is none.

    A zone has many members, one for each cell, so only both keys together find one.
    """
    members = dim_location.select(F.col("location_id").alias("_zone"), F.col("geo_hash").alias("_cell"),
                                  *(F.col(c).alias(new) for new, c in columns.items()))
    same = trips[zone].eqNullSafe(F.col("_zone")) & trips[cell].eqNullSafe(F.col("_cell"))
    return trips.join(members, same, "left").drop("_zone", "_cell")


def flatten(fact: DataFrame, dim_time: DataFrame, dim_location: DataFrame, dim_payment: DataFrame) -> DataFrame:
    """One wide row per fact row, with the attributes of its time, both locations and payment."""
    wide = join_time(fact, dim_time, {"start_time": "full_date", "weekday": "weekday", "hour": "hour"})
    for end in ("start", "end"):
        wide = join_location(wide, dim_location, {f"{end}_borough": "borough", f"{end}_lat": "center_lat",
                                                  f"{end}_lon": "center_lon"}, f"{end}_location_id", f"{end}_geo_hash")
    return wide.join(dim_payment, "payment_id", "left").select(*WIDE_COLUMNS)


def reconcile(staging: DataFrame, fact: DataFrame, dim_time: DataFrame, dim_location: DataFrame) -> DataFrame:
    """Per month: staged rows, fact rows and fact keys without a member."""
    locations = dim_location.withColumn("known", F.lit(True))
    checked = join_time(fact, dim_time, {"_tid": "time_id"})
    checked = join_location(checked, locations, {"_sm": "known"}, "start_location_id", "start_geo_hash")
    checked = join_location(checked, locations, {"_em": "known"}, "end_location_id", "end_geo_hash")
    fact_counts = (checked.groupBy("year_month")
                   .agg(F.count(F.lit(1)).alias("fact_rows"),
                        F.count_if(F.col("_tid").isNull()).alias("fact_without_time_member"),
                        F.count_if(F.col("_sm").isNull() | F.col("_em").isNull())
                        .alias("fact_without_location_member")))
    staged_counts = staging.groupBy("year_month").agg(F.count(F.lit(1)).alias("staging_rows"))
    out = staged_counts.join(fact_counts, "year_month", "full")
    z = F.lit(0).cast("long")
    out = out.select(
        "year_month",
        F.coalesce("staging_rows", z).alias("staging_rows"), F.coalesce("fact_rows", z).alias("fact_rows"),
        F.coalesce("fact_without_time_member", z).alias("fact_without_time_member"),
        F.coalesce("fact_without_location_member", z).alias("fact_without_location_member"))
    return out.withColumn("equal", (F.col("staging_rows") == F.col("fact_rows"))
                          & (F.col("fact_without_time_member") == 0)
                          & (F.col("fact_without_location_member") == 0))
