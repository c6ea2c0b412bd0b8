"""Cleaning and data-quality plans over every delivered monthly file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripstar.operators import cleaning
from tripstar.session import fresh_folder
from tripstar.sources import tables


def clean_trips(spark: SparkSession, data_dir: str, file_month: str | None = None) -> DataFrame:
    """Clean trips of one monthly file, the oldest when none is named."""
    month = file_month or tables.earliest_file_month(tables.read_trips(spark, data_dir))
    trips = tables.read_trips(spark, data_dir, month)
    return cleaning.clean_trips(trips, tables.read_zone_boxes(spark, data_dir))


def deduplicate_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct delivered rows, each with the number of copies delivered."""
    return cleaning.deduplicate_with_copies(tables.read_trips(spark, data_dir))


def audit_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows read, distinct and clean per monthly file."""
    return cleaning.audit_cleaning(tables.read_trips(spark, data_dir),
                                   tables.read_zone_boxes(spark, data_dir))


def rejected_trip_reasons(spark: SparkSession, data_dir: str, quarantine: str | None = None) -> DataFrame:
    """Write every dropped row with its first failing rule to a quarantine table.

    The quarantine is partitioned by month and returned as read back.
    """
    target = quarantine or fresh_folder(spark, "quarantine")
    rejected = cleaning.reject_reasons(tables.read_trips(spark, data_dir),
                                       tables.read_zone_boxes(spark, data_dir))
    rejected.write.mode("overwrite").partitionBy("year_month").parquet(target)
    return (spark.read.parquet(target)
            .select("record_id", "year_month", "reason", "rows"))


def monthly_quality_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Defect counts per monthly file."""
    return cleaning.quality_trend(tables.read_trips(spark, data_dir),
                                  tables.read_zone_boxes(spark, data_dir))


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips carried by a monthly file but picked up in another month."""
    return cleaning.late_arrivals(tables.read_trips(spark, data_dir))


def vendor_quality_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected share of distinct rows per monthly file and meter vendor."""
    return cleaning.vendor_quality(tables.read_trips(spark, data_dir),
                                   tables.read_zone_boxes(spark, data_dir))


def sampled_quality_estimate(spark: SparkSession, data_dir: str, fraction: float = 0.01,
                             seed: int = 42) -> DataFrame:
    """Failing share per monthly file estimated from a Bernoulli sample."""
    return cleaning.sampled_fail_share(tables.read_trips(spark, data_dir),
                                       tables.read_zone_boxes(spark, data_dir), fraction, seed)


def capped_trial_batch(spark: SparkSession, data_dir: str, file_month: str | None = None,
                       n: int = 1000) -> DataFrame:
    """A capped batch of one monthly file (the oldest by default) for a trial load."""
    trips = tables.read_trips(spark, data_dir)
    month = file_month or tables.earliest_file_month(trips)
    return cleaning.capped_batch(trips, month, n)
