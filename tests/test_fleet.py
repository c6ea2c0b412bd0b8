"""Fleet reports, the charge statement and the choice of required columns."""

import datetime as dt
import re
from bisect import bisect_left
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from tripstar.operators import fleet
from tripstar.plans import quality, reports, warehouse_jobs


def _trips(spark, *trips):
    """Trips made up for the test: zones and times of 1 May, a day more for each 24 hours."""
    def at(clock):
        hours, minutes = map(int, clock.split(":"))
        return dt.datetime(2024, 5, 1) + dt.timedelta(hours=hours, minutes=minutes)
    return spark.createDataFrame([(a, b, at(s), at(e)) for a, b, s, e in trips],
                                 "pu_location_id int, do_location_id int, pickup_time timestamp_ntz, dropoff_time timestamp_ntz")


def test_peak_counts_trips_up_to_their_end(spark):
    trips = _trips(spark, (1, 2, "10:00", "10:10"), (1, 2, "10:10", "10:20"), (1, 2, "23:00", "25:00"), (1, 2, "47:00", "48:00"))
    rows = {r[0].day: tuple(r)[1:] for r in fleet.peak_trips_under_way(trips).collect()}
    assert rows == {1: (1, dt.datetime(2024, 5, 1, 10), 1 + 1 / 3), 2: (1, dt.datetime(2024, 5, 2), 2.0)}


def test_runs_of_trips_pair_neighbours(spark):
    leaving = [(1, 2, t, "12:00") for t in ("10:00", "10:04", "10:08")]
    for more, pairs in (([], 1), ([(1, 2, "10:13", "12:00")], 2), ([(1, 2, "10:14", "12:00")], 1), ([(2, 1, "10:12", "12:00")], 1)):
        rows = fleet.shared_ride_pairs(_trips(spark, *leaving, *more)).where("pu_location_id = 1").collect()
        assert [r["pairs"] for r in rows] == [pairs]


def test_dwell_gaps_match_a_search_of_sorted_pickups(spark, sf0001):
    pickups, dropoffs = defaultdict(list), defaultdict(list)
    for r in quality.clean_trips(spark, sf0001).collect():
        pickups[r["pu_location_id"]].append(r["pickup_time"])
        dropoffs[r["do_location_id"]].append(r["dropoff_time"])
    want = {}
    for zone, ends in dropoffs.items():
        starts = sorted(pickups[zone])
        gaps = sorted(int((starts[i].replace(microsecond=0) - e.replace(microsecond=0)).total_seconds())
                      for e in ends if (i := bisect_left(starts, e)) < len(starts))
        want[zone] = (len(ends), len(gaps), *((gaps[-(-p * len(gaps) // 100) - 1] if gaps else None) for p in (25, 50, 75, 90)))
    got = {r[0]: tuple(r)[1:] for r in fleet.zone_dwell_gaps(quality.clean_trips(spark, sf0001)).collect()}
    assert got == want


def test_dwell_gaps_go_through_a_busy_zone_once(spark):
    # 60,000 trips made up for the test, all in one zone on one day: a pickup each second, a drop-off half a minute later.
    start = F.lit("2024-05-01 00:00:00").cast("timestamp_ntz")
    trips = spark.range(60_000).select(
        F.lit(1).alias("pu_location_id"), F.lit(1).alias("do_location_id"),
        *((start + F.make_dt_interval(secs=F.col("id") + after)).alias(c) for c, after in (("pickup_time", 0), ("dropoff_time", 30))))
    gaps = fleet.zone_dwell_gaps(trips)
    assert tuple(gaps.first()) == (1, 60_000, 59_970, 0, 0, 0, 0)
    # A frame up to the end of its partition is built anew for each row.
    frames = re.findall(r"specifiedwindowframe\(rowframe, ([^,]*), unboundedfollowing", gaps._jdf.queryExecution().toString().lower())
    assert all(begin.startswith("unboundedpreceding") for begin in frames)


def test_charge_statement_adds_up(spark, odd):
    distinct = Counter(r[0] for r in spark.read.parquet(f"{odd}/trip_records.parquet").select("file_month", "record_id").distinct().collect())
    revenue = {r[0]: r[1] for r in reports.trip_summary_by_month(spark, odd).select("year_month", "total_revenue").collect()}
    rows = reports.monthly_charge_statement(spark, odd).collect()
    assert {r["year_month"]: r["records"] for r in rows} == distinct
    for r in rows:
        assert abs(r["warehouse_revenue"] - revenue.get(r["year_month"], 0)) < 1e-6
        assert abs(r["charged"] - r["warehouse_revenue"] - r["left_out"]) < 0.006


def test_required_columns_decide_what_is_kept(spark, sf0001):
    clean = {r[0] for r in quality.clean_trips(spark, sf0001).select("record_id").collect()}
    few = warehouse_jobs.clean_enriched_month(spark, sf0001, required=["payment_type", "total_amount"])
    assert {r[0] for r in few.select("record_id").collect()} == clean
    default = warehouse_jobs.clean_enriched_month(spark, sf0001)
    assert 0 < default.count() <= len(clean) and default.where(F.col("passenger_count").isNull()).isEmpty()
    assert warehouse_jobs.clean_enriched_month(spark, sf0001, required=["ehail_fee"]).isEmpty()
