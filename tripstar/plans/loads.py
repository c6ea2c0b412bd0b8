"""The monthly load: lookup and raw file through staging to the star schema.

``run_month`` is one monthly load from a run date: land and check the zone
lookup, land the raw month and its enriched copy with imputed coordinates,
validate it, create the warehouse if needed, stage the clean trips, append
new dimension members, replace payments and the month's fact rows, and
write the reports. Each step replaces only what belongs to its month, so a
load stopped part-way is repaired by running the month again.
"""

from __future__ import annotations

import datetime as dt
import logging
import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstar.operators import analytics, cleaning, features, routes, star, storage, validation, zones
from tripstar.operators.imputation import impute_coordinates
from tripstar.session import fresh_folder, on_all_cores, saved
from tripstar.sources import landing, tables, versions, warehouse

log = logging.getLogger(__name__)


@dataclass
class Lake:
    """Where one warehouse lives: a lake root and the catalog database name.

    ``geo_key`` says what places a trip end: the ``geohash`` cell of its imputed
    point, or the ``zone`` alone.
    """

    root: str
    db: str = "trip_dw"
    seed: int = 42
    geo_key: str = "geohash"
    reports: dict = field(default_factory=dict)

    def table(self, name: str) -> str:
        return f"{self.db}.{name}"

    def folder(self, name: str) -> str:
        """Where a warehouse table keeps its files."""
        return f"{landing.warehouse_path(self.root)}/{name}"


def new_lake(spark: SparkSession, label: str = "lake") -> Lake:
    """A fresh lake under the session's shared folder, with its own database."""
    return Lake(root=fresh_folder(spark, label), db=f"trip_dw_{uuid.uuid4().hex[:10]}")


def month_of_run(run_date) -> str:
    """The month a run loads: the calendar month of ``run_date`` minus one day."""
    if isinstance(run_date, str):
        run_date = dt.date.fromisoformat(run_date)
    return (run_date - dt.timedelta(days=1)).strftime("%Y-%m")


def first_day_after(year_month: str) -> dt.date:
    """The run date that loads ``year_month``: the first day of the next month."""
    y, m = map(int, warehouse.check_month(year_month).split("-"))
    return dt.date(y + (m // 12), m % 12 + 1, 1)


def _report(spark: SparkSession, lake: Lake, name: str, df: DataFrame, year_month: str | None) -> DataFrame:
    """Keep a small report as Parquet under the lake and return it as read back."""
    path = f"{lake.root}/reports/{name}" + (f"/year_month={year_month}" if year_month else "")
    out = spark.read.parquet(versions.write(df, path))
    lake.reports[(name, year_month)] = out
    return out


def ingest_zone_lookup(spark: SparkSession, data_dir: str, lake: Lake) -> DataFrame:
    """Land the zone lookup as a headered CSV and count zones and boroughs.

    Stops, naming the columns found, when a lookup column is missing. Empty
    text, NULL and the text ``N/A`` are not boroughs; other values count as
    written.
    """
    lookup = tables.read_zone_lookup(spark, data_dir)
    landed = landing.land_lookup(lookup, lake.root)
    borough = F.col("Borough")
    counted = F.when(borough.isNotNull() & (borough != "") & (borough != "N/A"), borough)
    return landed.agg(F.count(F.lit(1)).alias("total_zones"),
                      F.count_distinct(counted).alias("boroughs"))


def ingest_trip_month(spark: SparkSession, data_dir: str, run_date, lake: Lake,
                      ingested_at: dt.datetime | None = None) -> DataFrame:
    """Land month M's raw rows and their enriched copy; return the enriched rows.

    M comes from the run date. The enriched copy adds the month label, one load
    time for the whole run and the four imputed coordinates; no row is dropped.
    """
    month = month_of_run(run_date)
    raw = tables.read_trips(spark, data_dir, month)
    landing.write_layer(raw, lake.root, "raw", month)
    raw = landing.read_layer(spark, lake.root, "raw", month)
    stamp = ingested_at or dt.datetime.now().replace(microsecond=0)
    # Points are drawn from the delivered columns only, so a rerun repeats them.
    imputed = impute_coordinates(on_all_cores(raw), tables.read_zone_boxes(spark, data_dir), seed=lake.seed)
    enriched = cleaning.stamp_batch(imputed, month, stamp).select(
        *raw.columns, "ingestion_timestamp", "year_month",
        "PULatitude", "PULongitude", "DOLatitude", "DOLongitude")
    landing.write_layer(enriched, lake.root, "transformed", month)
    return landing.read_layer(spark, lake.root, "transformed", month)


def validate_trip_month(spark: SparkSession, lake: Lake, year_month: str) -> DataFrame:
    """Check the enriched month; failures are logged and reported, never raised."""
    enriched = landing.read_layer(spark, lake.root, "transformed", year_month)
    report = _report(spark, lake, "validation", validation.validate_batch(enriched, year_month), year_month)
    failed = report.select("failed_checks").first()
    if failed and failed[0]:
        log.warning("month %s failed checks %s; the load goes on", year_month, list(failed[0]))
    return report


def _clean_enriched(enriched: DataFrame, boxes: DataFrame) -> DataFrame:
    """Clean rows of an enriched month, keeping the imputed points."""
    kept = cleaning.deduplicate(cleaning.keep_clean_rows(cleaning.normalize_types(enriched), boxes))
    return kept.select(*_clean_columns(), "PULatitude", "PULongitude", "DOLatitude", "DOLongitude")


def _clean_columns():
    return [
        F.col("record_id"), F.col("file_month").alias("year_month"),
        F.col(cleaning.PICKUP).alias("pickup_time"), F.col(cleaning.DROPOFF).alias("dropoff_time"),
        F.expr("try_cast(PULocationID as int)").alias("pu_location_id"),
        F.expr("try_cast(DOLocationID as int)").alias("do_location_id"),
        F.expr("try_cast(payment_type as int)").alias("payment_id"),
        F.col("trip_distance"), F.col("fare_amount"), F.col("total_amount"),
    ]


def replace_staging(spark: SparkSession, lake: Lake, staged: DataFrame, year_month: str) -> None:
    """Replace a month's staging files, which the staging table reads as its partition for the month."""
    path = landing.write_layer(staged.drop("year_month"), lake.root, "staging", year_month)
    warehouse.attach(spark, lake.table("staging_trips"), {"year_month": year_month}, path)


def stage_trip_month(spark: SparkSession, data_dir: str, lake: Lake, year_month: str) -> DataFrame:
    """Clean the enriched month, derive features and replace its staging data.

    The month's staging files are replaced and serve as the staging table's
    partition for the month; the cleaning audit and the month summary are reported.
    """
    enriched = landing.read_layer(spark, lake.root, "transformed", year_month)
    boxes = tables.read_zone_boxes(spark, data_dir)
    clean = _clean_enriched(enriched, boxes)
    derived = features.derive_features(clean, geo_key=lake.geo_key)
    staged = star.project_staging(derived, year_month)
    replace_staging(spark, lake, staged, year_month)
    staged = warehouse.read_month(spark, lake.table("staging_trips"), year_month)
    _report(spark, lake, "audit_cleaning",
            cleaning.audit_cleaning(enriched.drop("ingestion_timestamp", "year_month", "PULatitude",
                                                  "PULongitude", "DOLatitude", "DOLongitude"), boxes),
            year_month)
    summary = analytics.trip_summary_by_month(staged.withColumnRenamed("start_time", "pickup_time"))
    _report(spark, lake, "trip_summary", summary, year_month)
    return staged


def append_members(spark: SparkSession, lake: Lake, staged: DataFrame, lookup: DataFrame) -> tuple[int, int]:
    """Store the time and location members of staged trips that are not stored yet; return how many of each."""
    times = warehouse.append_new(star.build_dim_time(staged), lake.table("dim_time"), ["time_id"],
                                 parts=star.pickup_months(staged))
    locations = warehouse.append_new(star.build_dim_location(staged, lookup), lake.table("dim_location"),
                                     ["location_id", "geo_hash"])
    return times, locations


def model_trip_month(spark: SparkSession, data_dir: str, lake: Lake, year_month: str) -> DataFrame:
    """Load the staged month into the star schema and report on it.

    New time and location members are appended (never changed or repeated),
    the payment dimension is replaced and the month's fact partition is
    replaced. Dimensions are written before the fact, so a stop in between is
    repaired by a rerun.
    """
    staged = warehouse.read_month(spark, lake.table("staging_trips"), year_month)
    lookup = tables.read_zone_lookup(spark, data_dir)
    added_times, added_locations = append_members(spark, lake, staged, lookup)
    warehouse.replace_table(star.build_dim_payment(spark), lake.table("dim_payment"), lake.folder("dim_payment"))
    fact = star.build_fact_trip(staged, year_month)
    warehouse.overwrite_month(fact, lake.table("fact_trip"), year_month, lake.folder("fact_trip"))
    stored_fact = warehouse.read_month(spark, lake.table("fact_trip"), year_month)
    counts = [
        ("fact_trip", stored_fact.count(), None),
        ("dim_time", spark.table(lake.table("dim_time")).count(), added_times),
        ("dim_location", spark.table(lake.table("dim_location")).count(), added_locations),
        ("dim_payment", spark.table(lake.table("dim_payment")).count(), None),
    ]
    rows = [(name, n, n if added is None else added) for name, n, added in counts]
    _report(spark, lake, "summarize_model",
            spark.createDataFrame(rows, "table_name string, row_count bigint, added_rows bigint"), year_month)
    _report(spark, lake, "top_routes", routes.top_routes(routes.route_stats(stored_fact.select(
        F.col("start_location_id").alias("pu_location_id"), F.col("end_location_id").alias("do_location_id"),
        "trip_distance_km", "total_amount"), lookup)), year_month)
    return stored_fact


def prepare_warehouse(spark: SparkSession, lake: Lake) -> None:
    """Create the warehouse tables if absent and attach staged months found on storage."""
    warehouse.create_warehouse(spark, lake.db, landing.warehouse_path(lake.root), f"{lake.root}/trips/staging")


def storage_of_lake(spark: SparkSession, lake: Lake, year_month: str | None = None) -> DataFrame:
    """Storage report of the files this lake holds."""
    listing = storage.list_lake_files(spark, lake.root)
    return _report(spark, lake, "storage", storage.storage_report(listing), year_month)


def run_month(spark: SparkSession, data_dir: str, run_date, lake: Lake,
              ingested_at: dt.datetime | None = None) -> DataFrame:
    """One monthly load from a run date; returns the month's fact rows."""
    month = month_of_run(run_date)
    reference = zones.validate_zone_reference(tables.read_zone_lookup(spark, data_dir),
                                              tables.read_zone_boxes(spark, data_dir))
    zones.assert_unique_zone_ids(reference)
    _report(spark, lake, "zone_lookup", ingest_zone_lookup(spark, data_dir, lake), None)
    ingest_trip_month(spark, data_dir, run_date, lake, ingested_at)
    validate_trip_month(spark, lake, month)
    prepare_warehouse(spark, lake)
    stage_trip_month(spark, data_dir, lake, month)
    fact = model_trip_month(spark, data_dir, lake, month)
    storage_of_lake(spark, lake, month)
    return fact


def backfill_months(spark: SparkSession, data_dir: str, lake: Lake) -> DataFrame:
    """Load every monthly file, oldest first; return all fact rows."""
    for month in tables.file_months(tables.read_trips(spark, data_dir)):
        run_month(spark, data_dir, first_day_after(month), lake)
    return spark.table(lake.table("fact_trip"))


def load_history(spark: SparkSession, data_dir: str, lake: Lake) -> list[str]:
    """Load all monthly files at once into the warehouse; return their months.

    For the first load of a long history: trips are cleaned and numbered in one
    pass and members appended once, where monthly loads do so month by month.
    Staging, dimensions and facts end as those leave them; there are no reports.
    """
    prepare_warehouse(spark, lake)
    trips, boxes = tables.read_trips(spark, data_dir), tables.read_zone_boxes(spark, data_dir)
    if lake.geo_key == "geohash":
        clean = _clean_enriched(impute_coordinates(on_all_cores(trips), boxes, seed=lake.seed), boxes)
    else:
        clean = cleaning.clean_trips(trips, boxes)
    staged = saved(star.project_staging(features.derive_features(clean, geo_key=lake.geo_key)), "history")
    append_members(spark, lake, staged, tables.read_zone_lookup(spark, data_dir))
    warehouse.replace_table(star.build_dim_payment(spark), lake.table("dim_payment"), lake.folder("dim_payment"))
    months = tables.file_months(trips)
    for month in months:
        rows = staged.where(F.col("year_month") == month)
        replace_staging(spark, lake, rows, month)
        warehouse.overwrite_month(star.build_fact_trip(rows, month), lake.table("fact_trip"), month, lake.folder("fact_trip"))
    return months


STOP_POINTS = ("after_staging", "after_dimensions", "before_fact")


def restart_month_load(spark: SparkSession, data_dir: str, lake: Lake, year_month: str | None = None,
                       stop_at: str = "after_dimensions") -> DataFrame:
    """Backfill, start one month again, stop it part-way, then rerun it whole.

    The warehouse ends as one uninterrupted load leaves it; returns all fact rows.
    """
    if stop_at not in STOP_POINTS:
        raise ValueError(f"stop point must be one of {STOP_POINTS}")
    backfill_months(spark, data_dir, lake)
    month = year_month or tables.latest_file_month(tables.read_trips(spark, data_dir))
    run_date = first_day_after(month)
    ingest_trip_month(spark, data_dir, run_date, lake)
    stage_trip_month(spark, data_dir, lake, month)
    if stop_at != "after_staging":
        staged = warehouse.read_month(spark, lake.table("staging_trips"), month)
        append_members(spark, lake, staged, tables.read_zone_lookup(spark, data_dir))
    run_month(spark, data_dir, run_date, lake)
    return spark.table(lake.table("fact_trip"))
