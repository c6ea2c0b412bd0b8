"""Readers for the input tables.

Trip files are read with the schema they carry, so columns the jobs do not
use pass through. Lookup tables are small and bounded by the number of zones;
Spark's own size estimate decides whether to broadcast them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TRIPS = "trip_records"
ZONE_LOOKUP = "taxi_zones"
ZONE_BOXES = "zone_bounds"
LAKE_LISTING = "lake_files"

# Columns every zone lookup must carry; extra or reordered columns are fine.
LOOKUP_COLUMNS = ("LocationID", "Borough", "Zone", "service_zone")


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_trips(spark: SparkSession, data_dir: str, file_month: str | None = None) -> DataFrame:
    """Raw trips as delivered; ``file_month`` keeps one monthly file.

    The month predicate reaches the Parquet scan as a pushed filter.
    """
    df = spark.read.parquet(table_path(data_dir, TRIPS))
    if file_month is not None:
        df = df.where(F.col("file_month") == F.lit(file_month))
    return df


def read_zone_boxes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latitude and longitude range per zone id."""
    return spark.read.parquet(table_path(data_dir, ZONE_BOXES))


def read_zone_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The zone lookup with every column as text, header checked."""
    df = spark.read.parquet(table_path(data_dir, ZONE_LOOKUP))
    df = df.select([F.col(c).cast("string").alias(c) for c in df.columns])
    check_lookup_header(df.columns)
    return df


def read_lake_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listing of the files under the lake and warehouse roots."""
    return spark.read.parquet(table_path(data_dir, LAKE_LISTING))


def read_lookup_csv(spark: SparkSession, path: str) -> DataFrame:
    """A zone lookup CSV read with its header and every column as text."""
    df = (spark.read.option("header", "true").option("inferSchema", "false")
          .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false").csv(path))
    check_lookup_header(df.columns)
    return df


def check_lookup_header(columns: list[str]) -> None:
    """Fail, naming the columns found, unless the four lookup columns exist."""
    missing = [c for c in LOOKUP_COLUMNS if c not in columns]
    if missing:
        raise ValueError(
            f"zone lookup lacks columns {missing}; columns found: {list(columns)}")


def latest_file_month(trips: DataFrame) -> str | None:
    """The newest monthly file label (one scalar aggregate)."""
    return trips.agg(F.max("file_month")).first()[0]


def earliest_file_month(trips: DataFrame) -> str | None:
    """The oldest monthly file label (one scalar aggregate)."""
    return trips.agg(F.min("file_month")).first()[0]


def file_months(trips: DataFrame) -> list[str]:
    """All monthly file labels, oldest first; bounded by the number of files."""
    return [r[0] for r in trips.select("file_month").distinct().orderBy("file_month").collect()
            if r[0] is not None]
