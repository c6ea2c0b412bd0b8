"""Which months are stale, and that only those are loaded again."""

import datetime as dt
from tripstar.plans import loads, warehouse_jobs


def test_only_stale_months_are_loaded(spark, sf0001):
    lake = loads.new_lake(spark)
    found = warehouse_jobs.refresh_stale_months(spark, sf0001, lake).collect()
    stale = {r["year_month"] for r in found if r["status"] == "stale"}
    loaded = ({r[0] for r in spark.table(lake.table("fact_trip")).select("year_month").distinct().collect()}
              if stale else set())
    assert found and loaded == stale
