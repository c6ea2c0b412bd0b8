"""Compare the values of monthly files, column by column, to notice silent changes in the feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripstar.operators.cleaning import DROPOFF, PICKUP, deduplicate

MEASURES = ("trip_distance", "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "ehail_fee",
            "improvement_surcharge", "total_amount", "congestion_surcharge")
NOT_COMPARED = ("record_id", "file_month", PICKUP, DROPOFF)


def _value_counts(trips: DataFrame) -> DataFrame:
    """Rows per month, column and value: a number for measures, text for the rest, both null if missing."""
    cells = []
    for field in trips.schema:
        if field.name in NOT_COMPARED:
            continue
        value = F.col(field.name)
        if field.dataType.typeName() in ("double", "float"):
            value = F.when(~F.isnan(value), value + F.lit(0.0))  # also makes -0.0 the same as 0.0
        number = value.cast("double") if field.name in MEASURES else F.lit(None).cast("double")
        text = F.lit(None).cast("string") if field.name in MEASURES else value.cast("string")
        cells.append(F.struct(F.lit(field.name).alias("column_name"), number.alias("number"), text.alias("text")))
    return trips.select("file_month", F.inline(F.array(*cells))).groupBy("file_month", "column_name", "number", "text").agg(
        F.count(F.lit(1)).alias("n"))


def feed_drift(trips: DataFrame) -> DataFrame:
    """Per monthly file and column: rows, missing values, different values and drift since the month before.

    Drift says how far the present values moved: for distances and amounts the
    greatest difference between the shares of values up to any limit, for codes
    and text half the sum of all differences between the shares of values. It
    is NULL if either month has no present value or there is no file for the
    month before. Rows are counted per value first, so what is compared grows
    with the different values of a column, not with the trips.
    """
    counts = _value_counts(deduplicate(trips))
    present = F.coalesce(F.col("number").isNotNull(), F.lit(False)) | F.col("text").isNotNull()
    sizes = counts.groupBy("file_month", "column_name").agg(
        F.sum("n").alias("rows"), F.coalesce(F.sum(F.when(~present, F.col("n"))), F.lit(0).cast("long")).alias("missing"),
        F.count_if(present).alias("distinct_values"))

    # Every count stands for its own month and, as the earlier one, for the month after.
    following = F.date_format(F.add_months(F.to_date(F.concat("file_month", F.lit("-01"))), 1), "yyyy-MM")
    none = F.lit(0).cast("long")
    pairs = counts.where(present).select("column_name", "number", "text", F.inline(F.array(
        F.struct(F.col("file_month").alias("year_month"), F.col("n").alias("now"), none.alias("before")),
        F.struct(following.alias("year_month"), none.alias("now"), F.col("n").alias("before")))))
    values = pairs.groupBy("year_month", "column_name", "number", "text").agg(F.sum("now").alias("now"), F.sum("before").alias("before"))
    totals = values.groupBy("year_month", "column_name").agg(F.sum("now").alias("all_now"), F.sum("before").alias("all_before")).where(
        "all_now > 0 AND all_before > 0")
    compared = values.join(totals, ["year_month", "column_name"])
    up_to = Window.partitionBy("year_month", "column_name").orderBy("number", "text")
    moved = F.abs(F.sum("now").over(up_to) / F.col("all_now") - F.sum("before").over(up_to) / F.col("all_before"))
    apart = F.abs(F.col("now") / F.col("all_now") - F.col("before") / F.col("all_before"))
    drift = compared.select("year_month", "column_name", moved.alias("moved"), apart.alias("apart")).groupBy(
        "year_month", "column_name").agg(F.when(F.col("column_name").isin(*MEASURES), F.max("moved"))
                                         .otherwise(F.sum("apart") / 2).alias("drift"))
    return sizes.withColumnRenamed("file_month", "year_month").join(drift, ["year_month", "column_name"], "left").select(
        "year_month", "column_name", "rows", "missing", "distinct_values", "drift")


# DuckDB reference for feed_drift. NaN is found by its text.
FEED_DRIFT_SQL = """
WITH t AS (SELECT DISTINCT * FROM trip_records),
v AS (UNPIVOT (SELECT file_month, COLUMNS(* EXCLUDE (record_id, file_month, lpep_pickup_datetime, lpep_dropoff_datetime))::VARCHAR
               FROM t) ON COLUMNS(* EXCLUDE file_month) INTO NAME column_name VALUE value),
p AS (SELECT file_month, column_name, CASE WHEN value = '-0.0' THEN '0.0' ELSE value END AS value, count(*) AS n
      FROM v WHERE lower(value) NOT LIKE '%nan' GROUP BY 1, 2, 3),
m AS (SELECT DISTINCT file_month, strftime(CAST(file_month || '-01' AS DATE) - INTERVAL 1 MONTH, '%Y-%m') AS earlier,
             count(*) OVER (PARTITION BY file_month) AS rows FROM t),
c AS (SELECT column_name FROM (DESCRIBE trip_records)
      WHERE column_name NOT IN ('record_id', 'file_month', 'lpep_pickup_datetime', 'lpep_dropoff_datetime')),
s AS (SELECT file_month, column_name, sum(n) AS present, count(*) AS different FROM p GROUP BY 1, 2),
u AS (SELECT year_month, column_name, value, sum(now) AS now, sum(old) AS old FROM (
        SELECT file_month AS year_month, column_name, value, n AS now, 0 AS old FROM p
        UNION ALL SELECT m.file_month, column_name, value, 0, n FROM p JOIN m ON m.earlier = p.file_month) GROUP BY 1, 2, 3),
w AS (SELECT u.*, a.present AS all_now, b.present AS all_old FROM u JOIN m ON m.file_month = u.year_month
      JOIN s a ON a.file_month = m.file_month AND a.column_name = u.column_name
      JOIN s b ON b.file_month = m.earlier AND b.column_name = u.column_name),
d AS (SELECT year_month, column_name, sum(abs(now / all_now - old / all_old)) / 2 AS codes FROM w GROUP BY 1, 2),
k AS (SELECT year_month, column_name, max(gap) AS measures FROM (
        SELECT year_month, column_name, abs(sum(now) OVER o / all_now - sum(old) OVER o / all_old) AS gap FROM w
        WHERE column_name LIKE '%amount' OR column_name LIKE '%surcharge' OR column_name IN ('trip_distance', 'extra', 'mta_tax', 'ehail_fee')
        WINDOW o AS (PARTITION BY year_month, column_name ORDER BY value::DOUBLE)) GROUP BY 1, 2)
SELECT m.file_month AS year_month, c.column_name, m.rows, (m.rows - coalesce(s.present, 0))::BIGINT AS missing,
       coalesce(s.different, 0) AS distinct_values, coalesce(k.measures, d.codes) AS drift
FROM m CROSS JOIN c LEFT JOIN s ON s.file_month = m.file_month AND s.column_name = c.column_name
LEFT JOIN d ON d.year_month = m.file_month AND d.column_name = c.column_name
LEFT JOIN k ON k.year_month = m.file_month AND k.column_name = c.column_name
"""
