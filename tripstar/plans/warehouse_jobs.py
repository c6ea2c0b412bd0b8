"""Entry points for the load jobs and the star-schema queries.

Jobs that write get a fresh lake under the session's shared folder unless a
``Lake`` is passed. Star-schema queries of one month describe the oldest
monthly file by default, the first batch a warehouse loads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstar.functions.geo import add_cell_center
from tripstar.functions.timeparts import time_key, to_second
from tripstar.operators import cleaning, features, routes, star, storage, zones
from tripstar.operators.imputation import dropoff_branch_mix as branch_mix
from tripstar.operators.imputation import impute_coordinates as impute
from tripstar.plans import loads
from tripstar.plans.reports import _BOROUGH, _CLEAN, _FIRST_MONTH, _MEASURED, clean_with_measures
from tripstar.session import on_all_cores, saved
from tripstar.sources import tables


def _first_month(spark: SparkSession, data_dir: str) -> str:
    return tables.earliest_file_month(tables.read_trips(spark, data_dir))


def _lake(spark: SparkSession, lake: loads.Lake | None) -> loads.Lake:
    return lake or loads.new_lake(spark)


def ingest_zone_lookup(spark: SparkSession, data_dir: str, lake: loads.Lake | None = None) -> DataFrame:
    """Check and land the zone lookup; count its zones and boroughs."""
    return loads.ingest_zone_lookup(spark, data_dir, _lake(spark, lake))


def ingest_trip_month(spark: SparkSession, data_dir: str, run_date=None,
                      lake: loads.Lake | None = None) -> DataFrame:
    """Land the month a run date selects, raw and enriched; return the enriched rows."""
    run_date = run_date or loads.first_day_after(_first_month(spark, data_dir))
    return loads.ingest_trip_month(spark, data_dir, run_date, _lake(spark, lake))


def validate_trip_month(spark: SparkSession, data_dir: str, year_month: str | None = None,
                        lake: loads.Lake | None = None) -> DataFrame:
    """Ingest a month and report its checks and profile."""
    lake = _lake(spark, lake)
    month = year_month or _first_month(spark, data_dir)
    loads.ingest_trip_month(spark, data_dir, loads.first_day_after(month), lake)
    return loads.validate_trip_month(spark, lake, month)


def clean_enriched_month(spark: SparkSession, data_dir: str, year_month: str | None = None,
                         required: list[str] | None = None, lake: loads.Lake | None = None) -> DataFrame:
    """Rows of an enriched month with coordinates in range, ordered times, a distance and no gaps.

    ``required`` names the delivered columns that must be filled, by default
    all but ``ehail_fee``, which the feed leaves empty.
    """
    month = year_month or _first_month(spark, data_dir)
    delivered = tables.read_trips(spark, data_dir).columns
    enriched = loads.ingest_trip_month(spark, data_dir, loads.first_day_after(month), _lake(spark, lake))
    kept = cleaning.filter_valid_coordinates(enriched).where(cleaning.ordered_times() & cleaning.positive_distance())
    kept = cleaning.drop_incomplete(kept, [c for c in delivered if c != "ehail_fee"] if required is None else required)
    return (cleaning.deduplicate(kept).withColumn("payment_type", F.expr("try_cast(payment_type as int)"))
            .select(*delivered, "year_month", "PULatitude", "PULongitude", "DOLatitude", "DOLongitude"))


def stage_trip_month(spark: SparkSession, data_dir: str, year_month: str | None = None,
                     lake: loads.Lake | None = None) -> DataFrame:
    """Ingest and stage one month; return its staging rows."""
    lake = _lake(spark, lake)
    month = year_month or _first_month(spark, data_dir)
    loads.ingest_trip_month(spark, data_dir, loads.first_day_after(month), lake)
    loads.prepare_warehouse(spark, lake)
    return loads.stage_trip_month(spark, data_dir, lake, month)


def model_trip_month(spark: SparkSession, data_dir: str, year_month: str | None = None,
                     lake: loads.Lake | None = None) -> DataFrame:
    """Ingest, stage and model one month into an empty warehouse; return its fact rows."""
    lake = _lake(spark, lake)
    month = year_month or _first_month(spark, data_dir)
    stage_trip_month(spark, data_dir, month, lake)
    return loads.model_trip_month(spark, data_dir, lake, month)


def run_month(spark: SparkSession, data_dir: str, run_date=None, lake: loads.Lake | None = None) -> DataFrame:
    """One whole monthly load; return the month's fact rows."""
    run_date = run_date or loads.first_day_after(_first_month(spark, data_dir))
    return loads.run_month(spark, data_dir, run_date, _lake(spark, lake))


def backfill_months(spark: SparkSession, data_dir: str, lake: loads.Lake | None = None) -> DataFrame:
    """Load every monthly file in order; return all fact rows."""
    return loads.backfill_months(spark, data_dir, _lake(spark, lake))


def restart_month_load(spark: SparkSession, data_dir: str, lake: loads.Lake | None = None) -> DataFrame:
    """Backfill, stop a reload of the newest month part-way, rerun it; all fact rows."""
    return loads.restart_month_load(spark, data_dir, _lake(spark, lake))


def reconcile_staging_fact(spark: SparkSession, data_dir: str, lake: loads.Lake | None = None) -> DataFrame:
    """Backfill, then check staging against fact and fact keys against dimensions."""
    lake = _lake(spark, lake)
    loads.backfill_months(spark, data_dir, lake)
    return star.reconcile(spark.table(lake.table("staging_trips")), spark.table(lake.table("fact_trip")),
                          spark.table(lake.table("dim_time")), spark.table(lake.table("dim_location")))


def storage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files, bytes and last write per lake layer and month from the listing table."""
    return storage.storage_report(tables.read_lake_listing(spark, data_dir))


def refresh_stale_months(spark: SparkSession, data_dir: str, lake: loads.Lake | None = None) -> DataFrame:
    """Reload the months whose warehouse data is older than their files, oldest first.

    Other months are left alone. Returns every month's state before the reloads.
    """
    lake = _lake(spark, lake)
    found = saved(storage.month_status(tables.read_lake_listing(spark, data_dir)), "month-status")
    for row in found.where("status = 'stale'").orderBy("year_month").collect():
        loads.run_month(spark, data_dir, loads.first_day_after(row["year_month"]), lake)
    return found


def impute_coordinates(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Imputed pickup and drop-off points of every delivered row."""
    trips = on_all_cores(tables.read_trips(spark, data_dir))
    out = impute(trips, tables.read_zone_boxes(spark, data_dir), seed=seed)
    return out.select("record_id", "file_month",
                      F.col("PULatitude").isNotNull().alias("geocodable"),
                      "PULatitude", "PULongitude", "DOLatitude", "DOLongitude")


def dropoff_branch_mix(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Per monthly file: how each drop-off point was found."""
    imputed = impute(on_all_cores(tables.read_trips(spark, data_dir)), tables.read_zone_boxes(spark, data_dir),
                     seed=seed, keep_branch=True)
    return branch_mix(imputed)


def _zone_staged(spark: SparkSession, data_dir: str, year_month: str | None) -> DataFrame:
    """Clean trips of every month (or one) with features and zone tokens, as staged rows."""
    clean = clean_with_measures(spark, data_dir, year_month)
    return star.project_staging(features.add_zone_tokens(
        clean.withColumn("trip_id", F.lit(None).cast("string"))))


def build_dim_time(spark: SparkSession, data_dir: str, year_month: str | None = None) -> DataFrame:
    """Time members of one month's clean pickups."""
    month = year_month or _first_month(spark, data_dir)
    return star.build_dim_time(_zone_staged(spark, data_dir, month))


def build_dim_location(spark: SparkSession, data_dir: str, year_month: str | None = None) -> DataFrame:
    """Location members (zone tokens) of one month's clean trips."""
    month = year_month or _first_month(spark, data_dir)
    return star.build_dim_location(_zone_staged(spark, data_dir, month), tables.read_zone_lookup(spark, data_dir))


def build_fact_trip(spark: SparkSession, data_dir: str, year_month: str | None = None) -> DataFrame:
    """Fact rows of one month in zone-token mode."""
    month = year_month or _first_month(spark, data_dir)
    clean = clean_with_measures(spark, data_dir, month)
    staged = star.project_staging(features.add_zone_tokens(features.assign_trip_ids(clean)), month)
    return star.build_fact_trip(staged, month)


def new_time_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """For months loaded in order, the month that appends each pickup second."""
    staged = _zone_staged(spark, data_dir, None)
    seconds = staged.select(time_key(to_second("start_time")).alias("time_id"), "year_month")
    return star.first_appearance(seconds, ["time_id"]).select("time_id", "year_month")


def new_location_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """For months loaded in order, the month that appends each location member."""
    staged = _zone_staged(spark, data_dir, None)
    ends = staged.select("year_month", F.inline(F.array(
        F.struct(F.col("pu_location_id").alias("location_id"), F.col("start_geo_hash").alias("geo_hash")),
        F.struct(F.col("do_location_id").alias("location_id"), F.col("end_geo_hash").alias("geo_hash")))))
    return star.first_appearance(ends, ["location_id", "geo_hash"]).select("location_id", "geo_hash",
                                                                             "year_month")


def summarize_model(spark: SparkSession, data_dir: str, year_month: str | None = None) -> DataFrame:
    """Counts after loading month M on top of all earlier months (zone-token mode).

    The newest month by default, so the dimensions have accumulated.
    """
    month = year_month or tables.latest_file_month(tables.read_trips(spark, data_dir))
    staged = _zone_staged(spark, data_dir, None).where(F.col("year_month") <= F.lit(month))
    times = new_time_members(spark, data_dir).where(F.col("year_month") <= F.lit(month))
    locs = new_location_members(spark, data_dir).where(F.col("year_month") <= F.lit(month))
    is_m = F.col("year_month") == F.lit(month)
    fact = staged.where(is_m).agg(F.count(F.lit(1)).alias("n")).select(
        F.lit("fact_trip").alias("table_name"), F.col("n").alias("row_count"), F.col("n").alias("added_rows"))
    t = times.agg(F.lit("dim_time").alias("table_name"), F.count(F.lit(1)).alias("row_count"),
                  F.count_if(is_m).alias("added_rows"))
    lo = locs.agg(F.lit("dim_location").alias("table_name"), F.count(F.lit(1)).alias("row_count"),
                  F.count_if(is_m).alias("added_rows"))
    pay = spark.createDataFrame([("dim_payment", 7, 7)], "table_name string, row_count bigint, added_rows bigint")
    return fact.unionByName(t).unionByName(lo).unionByName(pay)


def build_dim_location_geohash(spark: SparkSession, data_dir: str, year_month: str | None = None) -> DataFrame:
    """Location members with geohash cells, each trip end placed at its zone's box centre."""
    month = year_month or _first_month(spark, data_dir)
    centers = zones.geohash_zone_centers(tables.read_zone_boxes(spark, data_dir)).select(
        "location_id", F.col("geo_hash").alias("_code"))
    clean = clean_with_measures(spark, data_dir, month)
    s = centers.select(F.col("location_id").alias("pu_location_id"), F.col("_code").alias("start_geo_hash"))
    e = centers.select(F.col("location_id").alias("do_location_id"), F.col("_code").alias("end_geo_hash"))
    staged = clean.join(s, "pu_location_id", "left").join(e, "do_location_id", "left")
    return star.build_dim_location(staged, tables.read_zone_lookup(spark, data_dir))


def decode_geohash_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cell centres of every zone-centre geohash and of every zone token."""
    codes = zones.geohash_zone_centers(tables.read_zone_boxes(spark, data_dir))
    boxes = tables.read_zone_boxes(spark, data_dir)
    tokens = boxes.select(F.concat(F.lit("loc_"), F.col("location_id").cast("string")).alias("geo_hash"))
    all_codes = codes.select("geo_hash").unionByName(tokens).where(F.col("geo_hash").isNotNull()).distinct()
    return add_cell_center(all_codes, "geo_hash", "center_lat", "center_lon")


def route_stats_cell_grain(spark: SparkSession, data_dir: str, year_month: str | None = None,
                           lake: loads.Lake | None = None) -> DataFrame:
    """Route figures over the geohash location dimension joined by zone id.

    The month is loaded through staging and modelling so its dimension holds
    the cells of the imputed points; each trip then counts once per pair of
    its zones' cells.
    """
    lake = _lake(spark, lake)
    month = year_month or _first_month(spark, data_dir)
    fact = model_trip_month(spark, data_dir, month, lake)
    trips = fact.select(F.col("start_location_id").alias("pu_location_id"),
                        F.col("end_location_id").alias("do_location_id"), "trip_distance_km", "total_amount")
    return routes.route_stats_by_cells(trips, spark.table(lake.table("dim_location")),
                                       tables.read_zone_lookup(spark, data_dir))


# ---------------------------------------------------------------- reference SQL
_CLEAN_FIRST = f"(SELECT * FROM {_CLEAN} c WHERE year_month = {_FIRST_MONTH})"
_TIME_ID = "strftime(date_trunc('second', pickup_time), '%Y%m%d%H%M%S')"
_ENDS = f"""(SELECT year_month, pu_location_id AS location_id, 'loc_' || pu_location_id AS geo_hash
             FROM {_CLEAN}
             UNION ALL SELECT year_month, do_location_id, 'loc_' || do_location_id FROM {_CLEAN})"""

# DuckDB reference for build_dim_time of the oldest monthly file.
BUILD_DIM_TIME_SQL = f"""
WITH s AS (SELECT DISTINCT date_trunc('second', pickup_time) AS full_date FROM {_CLEAN_FIRST})
SELECT strftime(full_date, '%Y%m%d%H%M%S') AS time_id, full_date,
       year(full_date)::INT AS year, month(full_date)::INT AS month, day(full_date)::INT AS day,
       hour(full_date)::INT AS hour, minute(full_date)::INT AS minute, second(full_date)::INT AS second,
       (dayofweek(full_date) + 1)::INT AS weekday, quarter(full_date)::INT AS quarter
FROM s
"""

# DuckDB reference for build_dim_location of the oldest monthly file.
BUILD_DIM_LOCATION_SQL = f"""
WITH e AS (SELECT DISTINCT location_id, geo_hash FROM {_ENDS} WHERE year_month = {_FIRST_MONTH})
SELECT e.location_id, NULL::DOUBLE AS center_lat, NULL::DOUBLE AS center_lon, e.geo_hash, b.borough
FROM e LEFT JOIN {_BOROUGH} b ON b.location_id = e.location_id
"""

# DuckDB reference for build_fact_trip of the oldest monthly file.
BUILD_FACT_TRIP_SQL = f"""
WITH n AS (SELECT *, row_number() OVER (PARTITION BY year_month
                     ORDER BY pickup_time, ((record_id % 64) + 64) % 64, record_id) AS trip_number
           FROM {_MEASURED} m WHERE year_month = {_FIRST_MONTH})
SELECT 'trip_' || strftime(pickup_time, '%Y%m%d') || '_' || trip_number AS trip_id,
       {_TIME_ID} AS start_time_id, pu_location_id AS start_location_id, do_location_id AS end_location_id,
       payment_id, trip_duration_sec, trip_distance_km, total_amount,
       'loc_' || pu_location_id AS start_geo_hash, 'loc_' || do_location_id AS end_geo_hash, year_month
FROM n
"""

# DuckDB reference for the fact rows of all months, known by their record instead of a trip id.
FACT_ROWS_SQL = f"""
SELECT record_id, {_TIME_ID} AS start_time_id, pu_location_id AS start_location_id, do_location_id AS end_location_id,
       payment_id, trip_duration_sec, trip_distance_km, total_amount,
       'loc_' || pu_location_id AS start_geo_hash, 'loc_' || do_location_id AS end_geo_hash, year_month
FROM {_MEASURED} m
"""

# DuckDB reference for new_time_members.
NEW_TIME_MEMBERS_SQL = f"""
SELECT {_TIME_ID} AS time_id, min(year_month) AS year_month FROM {_CLEAN} GROUP BY 1
"""

# DuckDB reference for new_location_members.
NEW_LOCATION_MEMBERS_SQL = f"""
SELECT location_id, geo_hash, min(year_month) AS year_month FROM {_ENDS} GROUP BY 1, 2
"""

# DuckDB reference for summarize_model after loading the newest month.
SUMMARIZE_MODEL_SQL = f"""
WITH m AS (SELECT max(file_month) AS ym FROM trip_records),
t AS ({NEW_TIME_MEMBERS_SQL}), l AS ({NEW_LOCATION_MEMBERS_SQL})
SELECT 'fact_trip' AS table_name, count(*) AS row_count, count(*) AS added_rows
FROM {_CLEAN} c WHERE year_month = (SELECT ym FROM m)
UNION ALL
SELECT 'dim_time', count(*), count(*) FILTER (WHERE year_month = (SELECT ym FROM m))
FROM t WHERE year_month <= (SELECT ym FROM m)
UNION ALL
SELECT 'dim_location', count(*), count(*) FILTER (WHERE year_month = (SELECT ym FROM m))
FROM l WHERE year_month <= (SELECT ym FROM m)
UNION ALL SELECT 'dim_payment', 7, 7
"""


def pickup_hotspot_clusters(spark: SparkSession, data_dir: str, k: int = 8) -> DataFrame:
    """Hotspots of the imputed pickup points of clean trips (k-means)."""
    from tripstar.operators.cleaning import deduplicate, keep_clean_rows, normalize_types
    from tripstar.operators.learning import pickup_hotspots
    trips = tables.read_trips(spark, data_dir)
    boxes = tables.read_zone_boxes(spark, data_dir)
    clean = deduplicate(keep_clean_rows(normalize_types(trips), boxes))
    return pickup_hotspots(impute(clean, boxes), k)

# DuckDB reference for ingest_zone_lookup.
INGEST_ZONE_LOOKUP_SQL = """
SELECT count(*) AS total_zones,
       count(DISTINCT CASE WHEN Borough IS NOT NULL AND Borough <> '' AND Borough <> 'N/A'
                           THEN Borough END) AS boroughs
FROM taxi_zones
"""

# DuckDB reference for validate_trip_month of the oldest monthly file: a row
# gets coordinates exactly when it is geocodable.
VALIDATE_TRIP_MONTH_SQL = """
WITH m AS (SELECT min(file_month) AS ym FROM trip_records),
b AS (SELECT location_id FROM zone_bounds WHERE lat_min IS NOT NULL AND lat_max IS NOT NULL
      AND lon_min IS NOT NULL AND lon_max IS NOT NULL),
t AS (SELECT *, coalesce(trip_distance > 0 AND NOT lower(CAST(trip_distance AS VARCHAR)) LIKE '%nan'
                         AND PULocationID IN (SELECT location_id FROM b)
                         AND DOLocationID IN (SELECT location_id FROM b), false) AS geo
      FROM trip_records WHERE file_month = (SELECT ym FROM m)),
a AS (SELECT count(*) AS n, count(*) FILTER (WHERE geo) AS g, min(lpep_pickup_datetime) AS lo,
             max(lpep_pickup_datetime) AS hi,
             coalesce(bool_and(coalesce(total_amount >= fare_amount, false)), true) AS amounts FROM t)
SELECT (SELECT ym FROM m) AS year_month, n AS record_count, n > 0 AS has_records, g > 0 AS has_coordinates,
       coalesce(hi > lo, false) AS valid_dates, amounts AS valid_amounts,
       list_filter([CASE WHEN NOT n > 0 THEN 'has_records' END,
                    CASE WHEN NOT g > 0 THEN 'has_coordinates' END,
                    CASE WHEN NOT coalesce(hi > lo, false) THEN 'valid_dates' END,
                    CASE WHEN NOT amounts THEN 'valid_amounts' END], lambda x: x IS NOT NULL) AS failed_checks,
       lo AS min_pickup, hi AS max_pickup, g AS rows_with_pickup_coordinates, false AS has_zone_info
FROM a
"""

# DuckDB reference for capped_trial_batch: the first 1,000 rows by record id.
CAPPED_TRIAL_BATCH_SQL = """
SELECT * FROM trip_records WHERE file_month = (SELECT min(file_month) FROM trip_records)
ORDER BY record_id LIMIT 1000
"""

# DuckDB reference for reconcile_staging_fact after a correct backfill.
RECONCILE_STAGING_FACT_SQL = f"""
SELECT year_month, count(*) AS staging_rows, count(*) AS fact_rows, 0::BIGINT AS fact_without_time_member,
       0::BIGINT AS fact_without_location_member, true AS equal
FROM {_CLEAN} GROUP BY 1
"""
