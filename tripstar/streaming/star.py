"""Keep the star schema up to date while trips stream in, so that reports needn't wait for the monthly load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstar.operators import features, star
from tripstar.plans import loads
from tripstar.session import saved
from tripstar.sources import warehouse
from tripstar.streaming.sinks import new_records, read_batches, write_batch
from tripstar.streaming.trips import StreamPaths, clean_stream, run_batches, trip_stream

# A trip's place in its month isn't known before the month is complete, so rows go by their record.
STREAMED_FACT = ("record_id bigint, start_time_id string, start_location_id int, end_location_id int, payment_id int, "
                 "trip_duration_sec bigint, trip_distance_km double, total_amount double, start_geo_hash string, "
                 "end_geo_hash string, year_month string")


def load_star_schema(spark: SparkSession, paths: StreamPaths, boxes: DataFrame, lookup: DataFrame, lake: loads.Lake,
                     files_per_batch: int | None = None) -> DataFrame:
    """Load the trips that landed since the last run; return all fact rows so far.

    Each batch first stores the time and location members that the warehouse
    lacks, then its fact rows under their month, so no fact row is visible
    before its members. A batch that stops half-way is replayed whole: members
    that it stored are found and not repeated, and its fact rows replace those
    of the first try. Locations are zones.
    """
    loads.prepare_warehouse(spark, lake)
    warehouse.replace_table(star.build_dim_payment(spark), lake.table("dim_payment"), lake.folder("dim_payment"))

    def load(batch: DataFrame, batch_id: int) -> None:
        new = new_records(batch, paths.sink, batch_id)
        measured = features.add_distance_km(features.add_duration(new)).withColumn("trip_id", F.col("record_id"))
        staged = saved(star.project_staging(features.add_zone_tokens(measured)), "staged-trips")
        loads.append_members(batch.sparkSession, lake, staged, lookup)
        fact = star.build_fact_trip(staged).withColumnRenamed("trip_id", "record_id")
        write_batch(fact, paths.sink, batch_id, ("year_month",))

    run_batches(clean_stream(trip_stream(spark, paths.landing, files_per_batch), boxes), paths, load)
    return read_batches(spark, paths.sink, STREAMED_FACT)
