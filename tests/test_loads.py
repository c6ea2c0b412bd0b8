"""Warehouse loads: reloads, partial loads and months that do not touch each other."""

import datetime as dt
import shutil

import pytest
from pyspark.sql import functions as F

from tripstar.plans import loads
from tripstar.operators import cleaning, star
from tripstar.sources import landing, tables, warehouse


def _counts(spark, lake, table):
    return {r[0]: r[1] for r in spark.table(lake.table(table)).groupBy("year_month").count().collect()}


def _no_repeats(spark, lake):
    loc = spark.table(lake.table("dim_location"))
    assert loc.count() == loc.select("location_id", "geo_hash").distinct().count()
    tm = spark.table(lake.table("dim_time"))
    assert tm.count() == tm.select("time_id").distinct().count()
    assert spark.table(lake.table("dim_payment")).count() == 7


@pytest.fixture(scope="module")
def clean_counts(spark, sf0001):
    clean = cleaning.clean_trips(tables.read_trips(spark, sf0001), tables.read_zone_boxes(spark, sf0001))
    return {r[0]: r[1] for r in clean.groupBy("year_month").count().collect()}


def test_reload_changes_nothing(spark, sf0001, clean_counts):
    lake = loads.new_lake(spark, "test-lake")
    loads.run_month(spark, sf0001, "2024-02-01", lake)
    loads.run_month(spark, sf0001, "2024-03-01", lake)
    before = spark.table(lake.table("fact_trip")).collect()
    dims = (spark.table(lake.table("dim_time")).count(), spark.table(lake.table("dim_location")).count())
    loads.run_month(spark, sf0001, "2024-02-01", lake)
    after = spark.table(lake.table("fact_trip")).collect()
    assert sorted(map(tuple, before)) == sorted(map(tuple, after))
    assert dims == (spark.table(lake.table("dim_time")).count(), spark.table(lake.table("dim_location")).count())
    fact = _counts(spark, lake, "fact_trip")
    assert fact == {m: clean_counts[m] for m in ("2024-01", "2024-02")}
    assert _counts(spark, lake, "staging_trips") == fact
    _no_repeats(spark, lake)
    ids = spark.table(lake.table("fact_trip")).groupBy("year_month", "trip_id").count()
    assert ids.where("count > 1").count() == 0


def test_stopped_load_repaired_by_rerun(spark, sf0001, clean_counts):
    lake = loads.new_lake(spark, "test-lake")
    loads.run_month(spark, sf0001, "2024-02-01", lake)
    month = "2024-02"
    loads.ingest_trip_month(spark, sf0001, "2024-03-01", lake)
    loads.prepare_warehouse(spark, lake)
    loads.stage_trip_month(spark, sf0001, lake, month)
    loads.run_month(spark, sf0001, "2024-03-01", lake)
    assert _counts(spark, lake, "fact_trip") == {m: clean_counts[m] for m in ("2024-01", "2024-02")}
    _no_repeats(spark, lake)


def test_all_rejected_reload_empties_only_that_month(spark, sf0001, clean_counts, tmp_path):
    lake = loads.new_lake(spark, "test-lake")
    loads.run_month(spark, sf0001, "2024-02-01", lake)
    loads.run_month(spark, sf0001, "2024-03-01", lake)
    # Made-up redelivery of January in which every trip has a zero distance.
    folder = tmp_path / "rejected"
    folder.mkdir()
    for name in ("taxi_zones", "zone_bounds", "lake_files"):
        shutil.copy(tables.table_path(sf0001, name), folder / f"{name}.parquet")
    trips = tables.read_trips(spark, sf0001)
    bad = trips.withColumn("trip_distance", F.when(F.col("file_month") == "2024-01", F.lit(0.0))
                           .otherwise(F.col("trip_distance")))
    bad.coalesce(1).write.parquet(str(folder / "trip_records.parquet"))
    loads.run_month(spark, str(folder), "2024-02-01", lake)
    assert _counts(spark, lake, "fact_trip") == {"2024-02": clean_counts["2024-02"]}
    assert _counts(spark, lake, "staging_trips") == {"2024-02": clean_counts["2024-02"]}


def test_rebuilt_catalog_finds_every_month(spark, sf0001, clean_counts):
    lake = loads.new_lake(spark, "test-lake")
    loads.run_month(spark, sf0001, "2024-02-01", lake)
    loads.run_month(spark, sf0001, "2024-03-01", lake)
    again = loads.Lake(root=lake.root, db=lake.db + "_again")
    loads.prepare_warehouse(spark, again)
    want = {m: clean_counts[m] for m in ("2024-01", "2024-02")}
    assert _counts(spark, again, "staging_trips") == want
    assert _counts(spark, again, "fact_trip") == want
    _no_repeats(spark, again)


def test_stopped_write_leaves_the_old_month_readable(spark, sf0001, clean_counts):
    lake = loads.new_lake(spark, "test-lake")
    loads.run_month(spark, sf0001, "2024-02-01", lake)
    fact, want = lake.table("fact_trip"), clean_counts["2024-01"]
    # Made-up failure in the middle of the month's rows.
    torn = spark.table(fact).withColumn("total_amount", F.when(
        F.col("trip_id").endswith("_7"), F.raise_error("stopped").cast("double")).otherwise(F.col("total_amount")))
    with pytest.raises(Exception, match="stopped"):
        warehouse.overwrite_month(torn, fact, "2024-01", lake.folder("fact_trip"))
    with pytest.raises(Exception, match="stopped"):
        landing.write_layer(torn, lake.root, "staging", "2024-01")
    assert spark.table(fact).count() == want
    assert landing.read_layer(spark, lake.root, "staging", "2024-01").count() == want
    again = loads.Lake(root=lake.root, db=lake.db + "_again")
    loads.prepare_warehouse(spark, again)
    assert _counts(spark, again, "fact_trip") == _counts(spark, again, "staging_trips") == {"2024-01": want}


def test_readers_keep_the_month_they_started_with(spark, sf0001, clean_counts):
    lake = loads.new_lake(spark, "test-lake")
    loads.run_month(spark, sf0001, "2024-02-01", lake)
    reader = landing.read_layer(spark, lake.root, "staging", "2024-01")
    landing.write_layer(reader.limit(3), lake.root, "staging", "2024-01")
    assert reader.count() == clean_counts["2024-01"]
    assert landing.read_layer(spark, lake.root, "staging", "2024-01").count() == 3


def test_new_members_are_sought_in_the_months_of_the_batch_only(spark, sf0001):
    lake = loads.new_lake(spark, "test-lake")
    loads.prepare_warehouse(spark, lake)
    times = "start_time timestamp_ntz, pu_location_id int, do_location_id int, start_geo_hash string, end_geo_hash string"

    def trips(*days):
        """Made-up trips that start at noon of these days."""
        return spark.createDataFrame([(dt.datetime.fromisoformat(d + "T12:00:00"), 1, 2, "loc_1", "loc_2") for d in days], times)

    lookup = tables.read_zone_lookup(spark, sf0001)
    assert loads.append_members(spark, lake, trips("2024-01-05", "2024-01-06", "2023-12-31", "2009-01-01"), lookup) == (4, 2)
    # The next file repeats a late row of December and brings another one.
    late = trips("2024-02-01", "2023-12-31", "2023-12-30")
    assert loads.append_members(spark, lake, late, lookup) == (2, 0)
    assert loads.append_members(spark, lake, late, lookup) == (0, 0)
    members = spark.table(lake.table("dim_time"))
    assert members.count() == members.select("time_id").distinct().count() == 6
    missing = warehouse.missing_members(star.build_dim_time(late), lake.table("dim_time"), ["time_id"], star.pickup_months(late))
    scan = next(x for x in missing._jdf.queryExecution().executedPlan().toString().splitlines() if "PartitionFilters" in x)
    assert "year#" in scan.split("PartitionFilters: [")[1].split("]")[0]
