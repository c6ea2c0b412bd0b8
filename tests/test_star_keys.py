"""Fact keys computed from the row equal those found by joining the dimensions."""

import datetime as dt

from pyspark.sql import functions as F

from tripstar.functions.timeparts import to_second
from tripstar.operators import cleaning, features, star
from tripstar.plans.reports import clean_with_measures
from tripstar.sources import tables


def test_direct_keys_equal_dimension_lookups(spark, sf0001):
    clean = clean_with_measures(spark, sf0001, "2024-01")
    staged = star.project_staging(features.add_zone_tokens(features.assign_trip_ids(clean)), "2024-01")
    lookup = tables.read_zone_lookup(spark, sf0001)
    dim_time = star.build_dim_time(staged)
    dim_loc = star.build_dim_location(staged, lookup)
    seconds = staged.withColumn("second", to_second("start_time"))
    joined = star.join_time(seconds, dim_time, {"time_id": "time_id"}, "second", "full_date")
    for end, zone in (("start", "pu"), ("end", "do")):
        joined = star.join_location(joined, dim_loc, {f"{end}_location_id": "location_id"}, f"{zone}_location_id", f"{end}_geo_hash")
    fact = star.build_fact_trip(staged, "2024-01")
    a = joined.select("trip_id", "time_id", "start_location_id", "end_location_id")
    b = fact.select("trip_id", F.col("start_time_id").alias("time_id"), "start_location_id", "end_location_id")
    assert a.count() == staged.count() == b.count()
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    assert a.where(F.col("time_id").isNull() | F.col("start_location_id").isNull()).count() == 0


def test_coordinate_range_and_completeness(spark):
    # Made-up points at and beyond the edges of the globe.
    rows = [(90.0, 0.0, 0.0, 0.0), (90.0001, 0.0, 0.0, 0.0), (None, 0.0, 0.0, 0.0),
            (float("nan"), 0.0, 0.0, 0.0), (0.0, -180.0, 0.0, 180.0)]
    df = spark.createDataFrame(rows, "PULatitude double, PULongitude double, DOLatitude double, DOLongitude double")
    kept = [tuple(r) for r in cleaning.filter_valid_coordinates(df).collect()]
    assert kept == [(90.0, 0.0, 0.0, 0.0), (0.0, -180.0, 0.0, 180.0)]
    trips = spark.createDataFrame([(1, None), (2, None)], "record_id long, unused_fee double")
    assert cleaning.drop_incomplete(trips, "all").count() == 0
    assert cleaning.drop_incomplete(trips, ["record_id"]).count() == 2


def test_stamp_batch_label_is_the_files(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 3, 1, 0, 5),)], "lpep_pickup_datetime timestamp_ntz")
    row = cleaning.stamp_batch(df, "2024-02", dt.datetime(2024, 3, 2)).first()
    assert row.year_month == "2024-02" and row.ingestion_timestamp == dt.datetime(2024, 3, 2)
