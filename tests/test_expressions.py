"""Hand-computed cases for the column expressions and small operators."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tripstar.functions.geo import add_cell_center, add_geohash, haversine_miles
from tripstar.functions.timeparts import calendar_parts, time_key, to_second, whole_seconds_between
from tripstar.operators import features


def test_geohash_examples(spark):
    pts = [(57.64911, 10.40744, "u4pruydq"), (40.758, -73.9855, "dr5ru7v2"), (0.0, 0.0, "s0000000"),
           (90.0, 180.0, "zzzzzzzz"), (-90.0, -180.0, "00000000"), (None, 1.0, None),
           (float("nan"), 1.0, None)]
    df = spark.createDataFrame(pts, "lat double, lon double, want string")
    got = add_geohash(df, "lat", "lon", "gh").collect()
    assert [r.gh for r in got] == [r.want for r in got]


def test_geohash_decode_and_reencode(spark):
    df = spark.createDataFrame([("dr5ru7v2",), ("loc_7",), ("",), (None,), ("dr5ru7v",)], "g string")
    rows = add_cell_center(df, "g", "lat", "lon").collect()
    assert round(rows[0].lat, 6) == 40.757990 and round(rows[0].lon, 6) == -73.985538
    assert all(r.lat is None and r.lon is None for r in rows[1:])
    again = add_geohash(spark.createDataFrame([(rows[0].lat, rows[0].lon)], "lat double, lon double"),
                        "lat", "lon", "gh").first().gh
    assert again == "dr5ru7v2"


def test_haversine_examples(spark):
    row = spark.range(1).select(
        haversine_miles(F.lit(1.0), F.lit(2.0), F.lit(1.0), F.lit(2.0)).alias("same"),
        haversine_miles(F.lit(0.0), F.lit(0.0), F.lit(1.0), F.lit(0.0)).alias("deg"),
        haversine_miles(F.lit(90.0), F.lit(0.0), F.lit(-90.0), F.lit(0.0)).alias("anti")).first()
    assert row.same == 0.0
    assert round(row.deg, 6) == 69.097585
    assert round(row.anti, 6) == 12437.565316


def test_whole_seconds_and_time_parts(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2024, 1, 1, 0, 0, 0, 900000), dt.datetime(2024, 1, 1, 0, 0, 1, 100000)),
         (dt.datetime(2024, 1, 7, 13, 5, 9), dt.datetime(2024, 1, 7, 13, 6, 9))],
        "a timestamp_ntz, b timestamp_ntz")
    parts = calendar_parts(to_second("a"))
    rows = df.select(whole_seconds_between("a", "b").alias("d"), time_key(to_second("a")).alias("k"),
                     parts["weekday"].alias("wd"), parts["quarter"].alias("q")).collect()
    assert rows[0].d == 1
    assert rows[1].d == 60
    assert rows[1].k == "20240107130509" and rows[1].wd == 1 and rows[1].q == 1


def test_kilometres_round_half_up(spark):
    df = spark.createDataFrame([(1.0,), (25.0,)], "trip_distance double")
    assert [r.km for r in df.select(features.km_expr().alias("km")).collect()] == [1.609, 40.234]


def test_trip_ids_run_through_the_month(spark):
    # Made-up trips: two on 1 January, one on 2 January, plus a tie.
    rows = [(3, "2024-01", dt.datetime(2024, 1, 2, 8, 0)), (1, "2024-01", dt.datetime(2024, 1, 1, 9, 0)),
            (2, "2024-01", dt.datetime(2024, 1, 1, 10, 0)), (7, "2024-02", dt.datetime(2024, 2, 3, 1, 0)),
            (9, "2024-02", dt.datetime(2024, 2, 3, 1, 0)), (8, "2024-02", dt.datetime(2024, 1, 31, 23, 0))]
    df = spark.createDataFrame(rows, "record_id bigint, year_month string, pickup_time timestamp_ntz")
    got = {r.record_id: r.trip_id for r in features.assign_trip_ids(df).collect()}
    assert got[1] == "trip_20240101_1" and got[2] == "trip_20240101_2" and got[3] == "trip_20240102_3"
    assert got[8] == "trip_20240131_1"
    assert {got[7], got[9]} == {"trip_20240203_2", "trip_20240203_3"}


def test_trip_numbers_gap_free_under_heavy_ties(spark):
    # Made-up month in which most rows share one pickup time.
    base = dt.datetime(2024, 3, 5, 12, 0)
    rows = [(i, "2024-03", base if i % 4 else base + dt.timedelta(seconds=i)) for i in range(1, 2001)]
    df = spark.createDataFrame(rows, "record_id bigint, year_month string, pickup_time timestamp_ntz")
    out = features.assign_trip_ids(df).select("trip_number", "pickup_time").collect()
    nums = sorted(r.trip_number for r in out)
    assert nums == list(range(1, 2001))
    ordered = sorted(out, key=lambda r: r.trip_number)
    assert all(a.pickup_time <= b.pickup_time for a, b in zip(ordered, ordered[1:]))


@pytest.mark.parametrize("precision", [5, 7, 8, 11])
def test_geohash_round_trip_any_precision(spark, precision):
    pts = [(59.3 + i * 0.001, 18.0 + i * 0.002) for i in range(50)]
    df = add_geohash(spark.createDataFrame(pts, "lat double, lon double"), "lat", "lon", "gh", precision)
    centers = add_cell_center(df, "gh", "clat", "clon", precision).select("gh", "clat", "clon").collect()
    again = add_geohash(spark.createDataFrame(centers, "gh string, clat double, clon double"),
                        "clat", "clon", "gh2", precision).collect()
    assert all(r.gh == r.gh2 for r in again)
