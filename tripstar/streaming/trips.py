"""Streaming jobs over monthly trip files as they land.

Every job reads the landing folder as a file stream, so each new file is
picked up once; progress and state live in the job's checkpoint folder, so a
restart continues from the last committed batch. Re-deliveries (a record id
seen before) are dropped however late they come: each batch stores its new
records under their month, and a later one looks its own up among them. So no
stream keeps state besides its sinks, which hold any number of records.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tripstar.operators import cleaning
from tripstar.operators.cleaning import PICKUP
from tripstar.operators.sessions import activity_sessions
from tripstar.operators.zones import zone_boroughs
from tripstar.streaming.sinks import KeyedTotals, read_batches, store_records, write_batch

# A batch takes files up to this many bytes, at least one. A batch has fixed costs of seconds, whatever it holds.
BATCH_BYTES = 1 << 30

# What the keyed totals are made of.
TOTALLED_COLUMNS = ["record_id", "year_month", "pickup_time", "pu_location_id", "do_location_id", "total_amount"]


@dataclass
class StreamPaths:
    """Folders of one streaming job: where files land, its sink and its checkpoint."""

    landing: str
    sink: str
    checkpoint: str


def trip_stream(spark: SparkSession, landing: str, files_per_batch: int | None = None) -> DataFrame:
    """The landing folder as a stream of trip rows, with the schema the files carry.

    Each monthly delivery lands as its own folder, ``<landing>/<yyyy-MM>/``.
    The schema joins those of all files already landed, so columns that only
    some months have pass through. ``_source_file`` names the file each row came from.

    A delivery may come as any number of part files, so batches are cut by
    their bytes; ``files_per_batch`` cuts them by a number of files instead.
    """
    pattern = f"{landing.rstrip('/')}/*"
    schema = spark.read.option("mergeSchema", "true").parquet(pattern).schema
    limit = ("maxFilesPerTrigger", files_per_batch) if files_per_batch else ("maxBytesPerTrigger", BATCH_BYTES)
    return (spark.readStream.schema(schema).option(*limit)
            .parquet(pattern).withColumn("_source_file", F.col("_metadata.file_path")))


def _run(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception():
        raise query.exception()


def run_batches(stream: DataFrame, paths: StreamPaths, load: Callable[[DataFrame, int], None]) -> None:
    """Pass all that landed since the last run to ``load``, batch by batch."""
    _run(stream.writeStream.foreachBatch(load).option("checkpointLocation", paths.checkpoint)
         .trigger(availableNow=True).start())


def land_trip_files(spark: SparkSession, paths: StreamPaths, files_per_batch: int | None = None) -> DataFrame:
    """Append each landed monthly file once to the raw layer, stamped with its month.

    The month label is the file's own and the load time is the batch's; Spark's file sink commits each batch exactly once.
    """
    stream = trip_stream(spark, paths.landing, files_per_batch)
    stamped = (stream
               .withColumn("year_month", F.col("file_month"))
               .withColumn("ingestion_timestamp", F.current_timestamp().cast("timestamp_ntz"))
               .drop("_source_file"))
    query = (stamped.writeStream.format("parquet").option("checkpointLocation", paths.checkpoint)
             .partitionBy("year_month").trigger(availableNow=True).start(paths.sink))
    _run(query)
    return spark.read.option("mergeSchema", "true").parquet(paths.sink)


def dedup_trips(spark: SparkSession, paths: StreamPaths, files_per_batch: int | None = None) -> DataFrame:
    """Stream each delivered record downstream once; return the sink's rows."""
    stream = trip_stream(spark, paths.landing, files_per_batch).drop("_source_file")

    def store(batch: DataFrame, batch_id: int) -> None:
        store_records(batch, paths.sink, batch_id, "file_month")

    run_batches(stream, paths, store)
    return read_batches(spark, paths.sink, stream.schema)


def clean_stream(stream: DataFrame, boxes: DataFrame) -> DataFrame:
    """Cleaning rules applied, rows shaped as clean trips; re-deliveries are still among them.

    The zone-box check is a stream-static semi join against a table bounded
    by the number of zones.
    """
    return cleaning.project_clean(cleaning.keep_clean_rows(cleaning.normalize_types(stream), boxes))


def clean_trips_stream(spark: SparkSession, paths: StreamPaths, boxes: DataFrame,
                       files_per_batch: int | None = None) -> DataFrame:
    """Append clean trips to a staging sink as files land; return the sink's rows."""
    clean = clean_stream(trip_stream(spark, paths.landing, files_per_batch), boxes)

    def store(batch: DataFrame, batch_id: int) -> None:
        store_records(batch, paths.sink, batch_id)

    run_batches(clean, paths, store)
    return read_batches(spark, paths.sink, clean.schema)


def _keyed_stream(spark: SparkSession, paths: StreamPaths, boxes: DataFrame, totals: KeyedTotals,
                  partials, files_per_batch: int | None) -> None:
    clean = clean_stream(trip_stream(spark, paths.landing, files_per_batch), boxes).select(*TOTALLED_COLUMNS)

    def merge(batch: DataFrame, batch_id: int) -> None:
        totals.merge(partials(store_records(batch, f"{paths.sink}-records", batch_id)), batch_id)

    run_batches(clean, paths, merge)


def zone_hourly_pickups(spark: SparkSession, paths: StreamPaths, boxes: DataFrame,
                        files_per_batch: int | None = None) -> DataFrame:
    """Clean pickups and revenue per zone in one-hour windows, late rows included."""
    totals = KeyedTotals(paths.sink, ["window_start", "pu_location_id"], ["trips", "revenue"], ["window_end"],
                         "window_month")

    def partials(batch: DataFrame) -> DataFrame:
        w = F.window("pickup_time", "1 hour")
        return (batch.groupBy(w.alias("w"), "pu_location_id")
                .agg(F.count(F.lit(1)).alias("trips"), F.sum("total_amount").alias("revenue"))
                .select(F.col("w.start").cast("timestamp_ntz").alias("window_start"),
                        F.col("w.end").cast("timestamp_ntz").alias("window_end"), "pu_location_id", "trips",
                        "revenue", F.date_format(F.col("w.start"), "yyyy-MM").alias("window_month")))

    _keyed_stream(spark, paths, boxes, totals, partials, files_per_batch)
    return totals.read(spark).select("window_start", "window_end", "pu_location_id", "trips", "revenue")


def sliding_borough_revenue(spark: SparkSession, paths: StreamPaths, boxes: DataFrame, lookup: DataFrame,
                            files_per_batch: int | None = None) -> DataFrame:
    """Trips and revenue per pickup borough in 15-minute windows every 5 minutes."""
    totals = KeyedTotals(paths.sink, ["window_start", "start_borough"], ["trips", "revenue"], ["window_end"],
                         "window_month")
    boroughs = zone_boroughs(lookup).select(F.col("location_id").alias("pu_location_id"),
                                            F.col("borough").alias("start_borough"))

    def partials(batch: DataFrame) -> DataFrame:
        w = F.window("pickup_time", "15 minutes", "5 minutes")
        return (batch.join(boroughs, "pu_location_id", "left")
                .groupBy(w.alias("w"), "start_borough")
                .agg(F.count(F.lit(1)).alias("trips"), F.sum("total_amount").alias("revenue"))
                .select(F.col("w.start").cast("timestamp_ntz").alias("window_start"),
                        F.col("w.end").cast("timestamp_ntz").alias("window_end"), "start_borough", "trips",
                        "revenue", F.date_format(F.col("w.start"), "yyyy-MM").alias("window_month")))

    _keyed_stream(spark, paths, boxes, totals, partials, files_per_batch)
    return totals.read(spark).select("window_start", "window_end", "start_borough", "trips", "revenue")


def upsert_zone_month_totals(spark: SparkSession, paths: StreamPaths, boxes: DataFrame,
                             files_per_batch: int | None = None) -> DataFrame:
    """Keyed trips, revenue and latest pickup per (month, pickup zone), upserted per batch."""
    totals = KeyedTotals(paths.sink, ["year_month", "pu_location_id"], ["trips", "revenue"], ["last_pickup"],
                         "year_month")

    def partials(batch: DataFrame) -> DataFrame:
        return (batch.groupBy("year_month", "pu_location_id")
                .agg(F.count(F.lit(1)).alias("trips"), F.sum("total_amount").alias("revenue"),
                     F.max("pickup_time").alias("last_pickup")))

    _keyed_stream(spark, paths, boxes, totals, partials, files_per_batch)
    return totals.read(spark).select("year_month", "pu_location_id", "trips", "revenue", "last_pickup")


def daily_top_routes(spark: SparkSession, paths: StreamPaths, boxes: DataFrame, lookup: DataFrame,
                     k: int = 3, files_per_batch: int | None = None) -> DataFrame:
    """Route counts per pickup day kept as keyed totals; the top k per day on read."""
    totals = KeyedTotals(paths.sink, ["pickup_date", "start_borough", "end_borough"], ["trips"], [],
                         "pickup_month")
    b = zone_boroughs(lookup)
    s = b.select(F.col("location_id").alias("pu_location_id"), F.col("borough").alias("start_borough"))
    e = b.select(F.col("location_id").alias("do_location_id"), F.col("borough").alias("end_borough"))

    def partials(batch: DataFrame) -> DataFrame:
        return (batch.join(s, "pu_location_id", "left").join(e, "do_location_id", "left")
                .groupBy(F.to_date("pickup_time").alias("pickup_date"), "start_borough", "end_borough")
                .agg(F.count(F.lit(1)).alias("trips"))
                .withColumn("pickup_month", F.date_format("pickup_date", "yyyy-MM")))

    _keyed_stream(spark, paths, boxes, totals, partials, files_per_batch)
    w = Window.partitionBy("pickup_date").orderBy(F.col("trips").desc(), F.col("start_borough").asc_nulls_last(),
                                                  F.col("end_borough").asc_nulls_last())
    return (totals.read(spark).withColumn("rank", F.row_number().over(w).cast("int"))
            .where(F.col("rank") <= k)
            .select("pickup_date", "start_borough", "end_borough", "trips", "rank"))


def late_row_quarantine(spark: SparkSession, paths: StreamPaths, main_sink: str,
                        files_per_batch: int | None = None) -> DataFrame:
    """Copy out-of-month records to a side sink while every record goes on downstream."""
    stream = trip_stream(spark, paths.landing, files_per_batch).drop("_source_file")
    side_schema = "record_id bigint, file_month string, pickup_time timestamp_ntz, reason string"

    def route(batch: DataFrame, batch_id: int) -> None:
        records = store_records(batch, main_sink, batch_id, "file_month")
        start = F.to_timestamp_ntz(F.concat(F.col("file_month"), F.lit("-01 00:00:00")))
        nxt = F.add_months(start, 1).cast("timestamp_ntz")
        reason = (F.when(F.col(PICKUP) < start, F.lit("before_month"))
                   .when(F.col(PICKUP) >= nxt, F.lit("after_month")))
        late = (records.where(F.col(PICKUP).isNotNull())
                .select("record_id", "file_month", F.col(PICKUP).alias("pickup_time"), reason.alias("reason"))
                .where(F.col("reason").isNotNull()))
        write_batch(late, paths.sink, batch_id)

    run_batches(stream, paths, route)
    return read_batches(spark, paths.sink, side_schema)


def zone_activity_sessions(spark: SparkSession, paths: StreamPaths, boxes: DataFrame, gap_minutes: int = 30,
                           files_per_batch: int | None = None) -> DataFrame:
    """Bursts of clean pickups per zone separated by quiet gaps, late rows included.

    Each batch appends its clean pickups (idempotently, by batch id); sessions
    are derived from all pickups stored so far, so a late row joins or bridges
    sessions exactly as if it had arrived in time order.
    """
    clean = clean_stream(trip_stream(spark, paths.landing, files_per_batch), boxes)
    pickups = clean.select("record_id", "year_month", "pu_location_id", "pickup_time")

    def store(batch: DataFrame, batch_id: int) -> None:
        store_records(batch, paths.sink, batch_id)

    run_batches(pickups, paths, store)
    stored = read_batches(spark, paths.sink, "pu_location_id int, pickup_time timestamp_ntz")
    return activity_sessions(stored, "pu_location_id", "pickup_time", gap_minutes)
