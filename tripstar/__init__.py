"""Trip warehouse on Spark.

Monthly files of taxi-style trip records become a queryable star schema:
reproducible coordinates are imputed from zone boxes, trips are validated and
cleaned, durations, distances, ids and geohashes are derived, time, location
and payment dimensions and a month-partitioned fact table are loaded, and
reports cover data quality, revenue and the busiest routes.

Every operator is a DataFrame-in, DataFrame-out function built from Spark's own
expressions, so Catalyst can push filters to the Parquet scans, prune columns
and keep the work inside whole-stage code generation.
"""

__all__ = ["session"]
