"""Streaming jobs end in the same state as the batch operators, across restarts."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tripstar.operators import cleaning
from tripstar.plans import loads
from tripstar.session import fresh_folder
from tripstar.sources import tables
from tripstar.streaming import star as streamed_star
from tripstar.streaming import trips as streams


def _land(spark, sf_dir, landing, months):
    rows = tables.read_trips(spark, sf_dir)
    for m in months:
        rows.where(F.col("file_month") == m).coalesce(1).write.mode("overwrite").parquet(f"{landing}/{m}")


@pytest.fixture()
def paths(spark):
    root = fresh_folder(spark, "test-stream")
    return streams.StreamPaths(f"{root}/landing", f"{root}/sink", f"{root}/checkpoint")


def _same(a, b):
    def rows(df):
        return sorted((tuple(r) for r in df.collect()), key=repr)
    assert rows(a) == rows(b.select(*a.columns))


def test_clean_stream_over_restarts_equals_batch(spark, sf0001, paths):
    boxes = tables.read_zone_boxes(spark, sf0001)
    months = tables.file_months(tables.read_trips(spark, sf0001))
    _land(spark, sf0001, paths.landing, months[:2])
    streams.clean_trips_stream(spark, paths, boxes)
    _land(spark, sf0001, paths.landing, months[2:])
    out = streams.clean_trips_stream(spark, paths, boxes, files_per_batch=2)
    _same(out, cleaning.clean_trips(tables.read_trips(spark, sf0001), boxes))


def test_redelivered_file_adds_nothing(spark, sf0001, paths):
    months = tables.file_months(tables.read_trips(spark, sf0001))
    _land(spark, sf0001, paths.landing, months)
    first = streams.dedup_trips(spark, paths).count()
    # A made-up re-delivery: the first month's file lands again under another name.
    rows = tables.read_trips(spark, sf0001).where(F.col("file_month") == months[0])
    rows.coalesce(1).write.parquet(f"{paths.landing}/{months[0]}-again")
    assert streams.dedup_trips(spark, paths).count() == first


def test_hourly_windows_equal_batch(spark, sf0001, paths):
    boxes = tables.read_zone_boxes(spark, sf0001)
    _land(spark, sf0001, paths.landing, tables.file_months(tables.read_trips(spark, sf0001)))
    out = streams.zone_hourly_pickups(spark, paths, boxes, files_per_batch=3)
    clean = cleaning.clean_trips(tables.read_trips(spark, sf0001), boxes)
    want = (clean.groupBy(F.date_trunc("hour", "pickup_time").cast("timestamp_ntz").alias("window_start"),
                          "pu_location_id")
            .agg(F.count(F.lit(1)).alias("trips"), F.sum("total_amount").alias("revenue")))
    got = out.select("window_start", "pu_location_id", "trips", F.round("revenue", 6).alias("revenue"))
    _same(got, want.withColumn("revenue", F.round("revenue", 6)))


STREAMS = {
    "late_row_quarantine": lambda spark, p, boxes, lookup: streams.late_row_quarantine(spark, p, f"{p.sink}-main"),
    "daily_top_routes": lambda spark, p, boxes, lookup: streams.daily_top_routes(spark, p, boxes, lookup),
    "sliding_borough_revenue": lambda spark, p, boxes, lookup: streams.sliding_borough_revenue(spark, p, boxes, lookup),
    "load_star_schema": lambda spark, p, boxes, lookup: streamed_star.load_star_schema(
        spark, p, boxes, lookup, loads.new_lake(spark, "test-stream")),
    "upsert_zone_month_totals": lambda spark, p, boxes, lookup: streams.upsert_zone_month_totals(spark, p, boxes),
    "zone_hourly_pickups": lambda spark, p, boxes, lookup: streams.zone_hourly_pickups(spark, p, boxes),
    "clean_trips": lambda spark, p, boxes, lookup: streams.clean_trips_stream(spark, p, boxes),
    "zone_activity_sessions": lambda spark, p, boxes, lookup: streams.zone_activity_sessions(spark, p, boxes),
    "dedup_trips": lambda spark, p, boxes, lookup: streams.dedup_trips(spark, p),
    "land_trip_files": lambda spark, p, boxes, lookup: streams.land_trip_files(spark, p),
}


@pytest.mark.parametrize("name", STREAMS)
def test_a_delivery_in_many_part_files_is_one_batch(spark, sf0001, paths, name):
    trips = tables.read_trips(spark, sf0001)
    month = tables.earliest_file_month(trips)
    trips.where(F.col("file_month") == month).repartition(5).write.parquet(f"{paths.landing}/{month}")
    STREAMS[name](spark, paths, tables.read_zone_boxes(spark, sf0001), tables.read_zone_lookup(spark, sf0001))
    assert spark.read.text(f"{paths.checkpoint}/commits").select(F.input_file_name()).distinct().count() == 1


@pytest.mark.parametrize("name", [n for n in STREAMS if n != "land_trip_files"])
def test_records_seen_before_are_looked_up_in_the_sink(spark, sf0001, paths, name):
    trips = tables.read_trips(spark, sf0001)
    first, second = tables.file_months(trips)[:2]
    boxes, lookup = tables.read_zone_boxes(spark, sf0001), tables.read_zone_lookup(spark, sf0001)
    _land(spark, sf0001, paths.landing, [first, second])
    once = STREAMS[name](spark, paths, boxes, lookup).collect()
    # A made-up re-delivery: the first month's file lands again under another name.
    trips.where(F.col("file_month") == first).coalesce(1).write.parquet(f"{paths.landing}/{first}-again")
    again = STREAMS[name](spark, paths, boxes, lookup).collect()
    assert sorted(again, key=repr) == sorted(once, key=repr)
    assert not Path(paths.checkpoint.removeprefix("file:"), "state").exists()
