"""Retention, corrected boroughs and the wide table over one loaded warehouse."""

import pytest

from tripstar.operators import star
from tripstar.plans import loads


def rows(spark, lake, table, *columns):
    return sorted(map(tuple, spark.table(lake.table(table)).select(*columns or ["*"]).collect()), key=str)


@pytest.fixture()
def lake(spark, sf0001):
    made = loads.new_lake(spark, "test-upkeep")
    made.geo_key = "zone"
    loads.load_history(spark, sf0001, made)
    return made


def test_history_load_equals_monthly_loads(spark, sf0001, lake):
    monthly = loads.new_lake(spark, "test-upkeep")
    monthly.geo_key = "zone"
    for month in ("2024-01", "2024-02"):
        loads.run_month(spark, sf0001, loads.first_day_after(month), monthly)
    both = spark.table(lake.table("fact_trip")).where("year_month <= '2024-02'")
    columns = ("year_month", "trip_id", "start_time_id", "start_location_id", "end_geo_hash", "trip_distance_km")
    assert rows(spark, monthly, "fact_trip", *columns) == sorted(map(tuple, both.select(*columns).collect()), key=str)
    found = star.reconcile(*(spark.table(lake.table(t)) for t in ("staging_trips", "fact_trip", "dim_time", "dim_location")))
    assert found.count() == 6 and found.where("NOT equal").count() == 0
