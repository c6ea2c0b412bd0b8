"""Validation and cleaning of delivered trip rows.

A delivered row is clean when its times are ordered, its metered distance is
positive, both of its zones have a complete box, and it carries a payment code
and a total. Rows repeated in a file count once. Every rule looks at one row
only, so the filters run before the de-duplication shuffle and reach the
Parquet scan as pushed predicates; the shuffle then carries only rows that can
survive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripstar.functions.timeparts import ntz_literal

PICKUP = "lpep_pickup_datetime"
DROPOFF = "lpep_dropoff_datetime"

# Output columns of a clean trip, in order.
CLEAN_COLUMNS = [
    "record_id", "year_month", "pickup_time", "dropoff_time", "pu_location_id",
    "do_location_id", "payment_id", "trip_distance", "fare_amount", "total_amount",
]

# Reasons a row is set aside, in the order the rules are tried.
REJECT_REASONS = ("not_geocodable", "time_order", "incomplete")
DUPLICATE_REASON = "duplicate"


def normalize_types(df: DataFrame) -> DataFrame:
    """Bring text-typed trip times and codes to their types.

    Values that do not parse become NULL rather than failing the batch, and a
    NaN payment code becomes NULL.
    """
    types = dict(df.dtypes)
    out = df
    for c in (PICKUP, DROPOFF):
        if c in types and types[c] != "timestamp_ntz":
            out = out.withColumn(c, F.expr(f"try_cast(`{c}` as timestamp_ntz)"))
    for c in ("trip_distance", "fare_amount", "total_amount", "payment_type"):
        if c in types and types[c] not in ("double", "float"):
            out = out.withColumn(c, F.expr(f"try_cast(`{c}` as double)"))
    return out


def complete_box_ids(boxes: DataFrame) -> DataFrame:
    """Ids of zones whose box has all four bounds, one row each."""
    return (boxes
            .where(F.col("lat_min").isNotNull() & F.col("lat_max").isNotNull()
                   & F.col("lon_min").isNotNull() & F.col("lon_max").isNotNull())
            .select(F.col("location_id").cast("long").alias("location_id"))
            .distinct())


def _present(c: str):
    return F.col(c).isNotNull() & ~F.isnan(F.col(c))


def positive_distance():
    return _present("trip_distance") & (F.col("trip_distance") > 0)


def ordered_times():
    return F.col(PICKUP).isNotNull() & F.col(DROPOFF).isNotNull() & (F.col(PICKUP) < F.col(DROPOFF))


def complete_amounts():
    return _present("payment_type") & F.col("total_amount").isNotNull()


def flag_box_zones(df: DataFrame, boxes: DataFrame) -> DataFrame:
    """Add ``pu_boxed`` and ``do_boxed``: the zone has a complete box.

    The box table is bounded by the number of zones, so Spark broadcasts it
    and the zone skew of the trips never reaches a shuffle.
    """
    ids = complete_box_ids(boxes)
    pu = ids.select(F.col("location_id").alias("_pu_box"))
    do = ids.select(F.col("location_id").alias("_do_box"))
    return (df.join(pu, F.col("PULocationID") == F.col("_pu_box"), "left")
              .join(do, F.col("DOLocationID") == F.col("_do_box"), "left")
              .withColumn("pu_boxed", F.col("_pu_box").isNotNull())
              .withColumn("do_boxed", F.col("_do_box").isNotNull())
              .drop("_pu_box", "_do_box"))


def flag_rules(df: DataFrame, boxes: DataFrame) -> DataFrame:
    """Add one boolean per cleaning rule and ``is_clean``."""
    df = flag_box_zones(df, boxes)
    return (df
            .withColumn("geocodable", positive_distance() & F.col("pu_boxed") & F.col("do_boxed"))
            .withColumn("time_ordered", ordered_times())
            .withColumn("amounts_complete", complete_amounts())
            .withColumn("is_clean", F.col("geocodable") & F.col("time_ordered") & F.col("amounts_complete")))


def first_failed_rule():
    """Name of the first rule a flagged row fails, NULL for a clean row."""
    return (F.when(~F.col("geocodable"), F.lit(REJECT_REASONS[0]))
             .when(~F.col("time_ordered"), F.lit(REJECT_REASONS[1]))
             .when(~F.col("amounts_complete"), F.lit(REJECT_REASONS[2])))


# The feed's record key: rows equal in it are copies of one record, which a file repeats within itself.
# With the text column in the key, the rest is numbers and times, and Spark can aggregate by hash.
RECORD_KEY = ("record_id", "file_month")


def deduplicate(df: DataFrame, key: tuple[str, ...] | None = RECORD_KEY) -> DataFrame:
    """Collapse copies of a delivered row into one.

    Rows equal in the record key are copies with identical content, so the
    distinct rows are the distinct keys. Grouping by the key (rather than by
    every column) lets Spark read and shuffle only the columns the caller
    goes on to use. ``key=None`` compares whole rows (NULL = NULL,
    NaN = NaN) for feeds without such a key. Either way the aggregate
    combines copies on the map side first, so even a group of copies holding
    a third of all rows sends one row per task to the shuffle.
    """
    if key is None:
        return df.distinct()
    return df.dropDuplicates(list(key))


def deduplicate_with_copies(df: DataFrame, key: tuple[str, ...] | None = RECORD_KEY) -> DataFrame:
    """One row per distinct row plus ``copies``, the rows equal to it."""
    if key is None:
        return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies"))
    key = [*key, *(c for c, kind in df.dtypes if kind == "string" and c not in key)]
    others = [c for c in df.columns if c not in key]
    return (df.groupBy(*key)
            .agg(*[F.first(c).alias(c) for c in others], F.count(F.lit(1)).alias("copies"))
            .select(*df.columns, "copies"))


def keep_clean_rows(df: DataFrame, boxes: DataFrame) -> DataFrame:
    """Rows passing every rule; the box check is a broadcast semi join."""
    ids = complete_box_ids(boxes)
    pu = ids.select(F.col("location_id").alias("_pu_box"))
    do = ids.select(F.col("location_id").alias("_do_box"))
    return (df.where(positive_distance() & ordered_times() & complete_amounts())
              .join(pu, F.col("PULocationID") == F.col("_pu_box"), "left_semi")
              .join(do, F.col("DOLocationID") == F.col("_do_box"), "left_semi"))


def project_clean(df: DataFrame) -> DataFrame:
    """Shape clean rows: month label from the file, integer codes."""
    return df.select(
        F.col("record_id"),
        F.col("file_month").alias("year_month"),
        F.col(PICKUP).alias("pickup_time"),
        F.col(DROPOFF).alias("dropoff_time"),
        F.expr("try_cast(PULocationID as int)").alias("pu_location_id"),
        F.expr("try_cast(DOLocationID as int)").alias("do_location_id"),
        F.expr("try_cast(payment_type as int)").alias("payment_id"),
        F.col("trip_distance"), F.col("fare_amount"), F.col("total_amount"),
    )


def clean_trips(trips: DataFrame, boxes: DataFrame) -> DataFrame:
    """Distinct delivered rows that pass every rule, shaped as clean trips.

    Each row keeps the month of the file it came in, so several monthly files
    may be cleaned in one pass. The rules read one row each, so filtering
    before ``distinct`` keeps the same rows and shuffles fewer.
    """
    rows = normalize_types(trips)
    return project_clean(deduplicate(keep_clean_rows(rows, boxes)))


def reject_reasons(trips: DataFrame, boxes: DataFrame) -> DataFrame:
    """Every row the cleaning drops, with the first rule it fails.

    One row per (record, reason): a distinct rejected row gets ``rows`` = 1
    with its first failing rule; a row delivered k > 1 times also gets
    ``duplicate`` with ``rows`` = k - 1. Rows that pass and occur once are
    absent, so ``rows`` plus the clean count equals the delivered count.
    """
    distinct = flag_rules(deduplicate_with_copies(normalize_types(trips)), boxes)
    failed = F.when(~F.col("is_clean"), F.struct(first_failed_rule().alias("reason"),
                                                 F.lit(1).cast("long").alias("rows")))
    copies = F.when(F.col("copies") > 1, F.struct(F.lit(DUPLICATE_REASON).alias("reason"),
                                                  (F.col("copies") - 1).cast("long").alias("rows")))
    return distinct.select("record_id", F.col("file_month").alias("year_month"),
                           F.inline(F.array_compact(F.array(failed, copies))))


def audit_cleaning(trips: DataFrame, boxes: DataFrame) -> DataFrame:
    """Per monthly file: rows read, distinct rows, clean rows and the share removed."""
    distinct = flag_rules(deduplicate_with_copies(normalize_types(trips)), boxes)
    return (distinct.groupBy(F.col("file_month").alias("year_month"))
            .agg(F.sum("copies").cast("long").alias("input_rows"),
                 F.count(F.lit(1)).alias("distinct_rows"),
                 F.count_if(F.col("is_clean")).alias("clean_rows"))
            .withColumn("duplicates_removed", F.col("input_rows") - F.col("distinct_rows"))
            .withColumn("rule_removed", F.col("distinct_rows") - F.col("clean_rows"))
            .withColumn("removed_pct", F.try_divide(
                (F.col("input_rows") - F.col("clean_rows")) * 100.0, F.col("input_rows").cast("double")))
            .select("year_month", "input_rows", "distinct_rows", "clean_rows",
                    "duplicates_removed", "rule_removed", "removed_pct"))


def quality_trend(trips: DataFrame, boxes: DataFrame) -> DataFrame:
    """Per monthly file, how many distinct rows show each kind of defect."""
    distinct = flag_rules(deduplicate_with_copies(normalize_types(trips)), boxes)
    start = F.to_timestamp_ntz(F.concat(F.col("file_month"), F.lit("-01 00:00:00")))
    next_start = F.add_months(start, 1).cast("timestamp_ntz")
    pickup = F.col(PICKUP)
    return (distinct
            .withColumn("_start", start).withColumn("_next", next_start)
            .groupBy(F.col("file_month").alias("year_month"))
            .agg((F.sum("copies") - F.count(F.lit(1))).cast("long").alias("extra_copies"),
                 F.count_if(~_present("payment_type")).alias("missing_payment"),
                 F.count_if(~F.col("time_ordered")).alias("bad_time_order"),
                 F.count_if(~positive_distance()).alias("nonpositive_distance"),
                 F.count_if(~(F.col("pu_boxed") & F.col("do_boxed"))).alias("zone_without_box"),
                 F.count_if(F.col("total_amount") < F.col("fare_amount")).alias("total_below_fare"),
                 F.count_if(pickup < F.col("_start")).alias("late_pickups"),
                 F.count_if(pickup >= F.col("_next")).alias("future_pickups"),
                 F.count_if(F.col("is_clean")).alias("clean_rows")))


def vendor_quality(trips: DataFrame, boxes: DataFrame) -> DataFrame:
    """Per (monthly file, vendor): distinct rows, clean rows, rejected share."""
    distinct = flag_rules(deduplicate(normalize_types(trips)), boxes)
    return (distinct.groupBy("file_month", "VendorID")
            .agg(F.count(F.lit(1)).alias("distinct_rows"),
                 F.count_if(F.col("is_clean")).alias("clean_rows"))
            .withColumn("rejected_share", F.try_divide(
                (F.col("distinct_rows") - F.col("clean_rows")).cast("double"),
                F.col("distinct_rows").cast("double"))))


def sampled_fail_share(trips: DataFrame, boxes: DataFrame, fraction: float = 0.01,
                       seed: int = 42) -> DataFrame:
    """Share of delivered rows failing a rule, estimated from a Bernoulli sample.

    Each row, copies judged one by one, enters the sample independently with
    probability ``fraction``; the estimate comes with its sample size.
    """
    months = trips.select("file_month").distinct()
    sample = flag_rules(normalize_types(trips).sample(withReplacement=False, fraction=fraction,
                                                      seed=seed), boxes)
    est = (sample.groupBy("file_month")
           .agg(F.count(F.lit(1)).alias("sampled_rows"),
                F.avg(F.when(F.col("is_clean"), 0.0).otherwise(1.0)).alias("estimated_fail_share")))
    return (months.join(est, "file_month", "left")
            .select(F.col("file_month").alias("year_month"),
                    F.coalesce(F.col("sampled_rows"), F.lit(0)).cast("long").alias("sampled_rows"),
                    "estimated_fail_share"))


def late_arrivals(trips: DataFrame) -> DataFrame:
    """Per (file month, pickup month) that differ: rows and pickup range."""
    pickup_month = F.date_format(F.col(PICKUP), "yyyy-MM")
    return (deduplicate(trips)
            .where(F.col(PICKUP).isNotNull())
            .withColumn("pickup_month", pickup_month)
            .where(F.col("pickup_month") != F.col("file_month"))
            .groupBy("file_month", "pickup_month")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.min(PICKUP).alias("earliest_pickup"),
                 F.max(PICKUP).alias("latest_pickup")))


def capped_batch(trips: DataFrame, file_month: str, n: int = 1000) -> DataFrame:
    """At most ``n`` delivered rows of one monthly file, before cleaning.

    A trial-run helper, off by default in the monthly load; the cap is its
    whole purpose. Rows are taken in record order so a rerun takes the same.
    """
    if n <= 0:
        raise ValueError("the row cap must be positive")
    return trips.where(F.col("file_month") == F.lit(file_month)).orderBy("record_id").limit(n)


# DuckDB reference for clean_trips over every monthly file.
CLEAN_TRIPS_SQL = """
SELECT record_id, file_month AS year_month,
       lpep_pickup_datetime AS pickup_time, lpep_dropoff_datetime AS dropoff_time,
       TRY_CAST(PULocationID AS INTEGER) AS pu_location_id,
       TRY_CAST(DOLocationID AS INTEGER) AS do_location_id,
       TRY_CAST(trunc(payment_type) AS INTEGER) AS payment_id,
       trip_distance, fare_amount, total_amount
FROM (SELECT DISTINCT * FROM trip_records) d
WHERE lpep_pickup_datetime < lpep_dropoff_datetime
  AND trip_distance > 0 AND NOT lower(CAST(trip_distance AS VARCHAR)) LIKE '%nan'
  AND payment_type IS NOT NULL AND NOT lower(CAST(payment_type AS VARCHAR)) LIKE '%nan'
  AND total_amount IS NOT NULL
  AND PULocationID IN (SELECT location_id FROM zone_bounds WHERE lat_min IS NOT NULL
                       AND lat_max IS NOT NULL AND lon_min IS NOT NULL AND lon_max IS NOT NULL)
  AND DOLocationID IN (SELECT location_id FROM zone_bounds WHERE lat_min IS NOT NULL
                       AND lat_max IS NOT NULL AND lon_min IS NOT NULL AND lon_max IS NOT NULL)
"""

# DuckDB reference for the clean trips of the oldest monthly file.
CLEAN_MONTH_SQL = f"""
SELECT * FROM ({CLEAN_TRIPS_SQL}) c WHERE year_month = (SELECT min(file_month) FROM trip_records)
"""

# DuckDB reference: distinct rows with the number of copies of each.
DEDUPLICATE_TRIPS_SQL = """
SELECT *, count(*) AS copies FROM trip_records GROUP BY ALL
"""

_FLAGGED_SQL = """
WITH b AS (SELECT DISTINCT location_id FROM zone_bounds WHERE lat_min IS NOT NULL
           AND lat_max IS NOT NULL AND lon_min IS NOT NULL AND lon_max IS NOT NULL),
d AS (SELECT *, count(*) AS copies FROM trip_records GROUP BY ALL),
f AS (
  SELECT d.*,
    coalesce(trip_distance > 0 AND NOT lower(CAST(trip_distance AS VARCHAR)) LIKE '%nan'
      AND PULocationID IN (SELECT location_id FROM b)
      AND DOLocationID IN (SELECT location_id FROM b), false) AS geocodable,
    coalesce(lpep_pickup_datetime < lpep_dropoff_datetime, false) AS time_ordered,
    coalesce(payment_type IS NOT NULL AND NOT lower(CAST(payment_type AS VARCHAR)) LIKE '%nan' AND total_amount IS NOT NULL,
             false) AS amounts_complete
  FROM d)
"""

# DuckDB reference for audit_cleaning.
AUDIT_CLEANING_SQL = _FLAGGED_SQL + """
SELECT file_month AS year_month, sum(copies)::BIGINT AS input_rows, count(*) AS distinct_rows,
       count(*) FILTER (WHERE geocodable AND time_ordered AND amounts_complete) AS clean_rows,
       sum(copies)::BIGINT - count(*) AS duplicates_removed,
       count(*) - count(*) FILTER (WHERE geocodable AND time_ordered AND amounts_complete) AS rule_removed,
       100.0 * (sum(copies) - count(*) FILTER (WHERE geocodable AND time_ordered AND amounts_complete))
         / sum(copies) AS removed_pct
FROM f GROUP BY file_month
"""

# DuckDB reference for rejected_trip_reasons.
REJECTED_TRIP_REASONS_SQL = _FLAGGED_SQL + """
SELECT record_id, file_month AS year_month,
       CASE WHEN NOT geocodable THEN 'not_geocodable' WHEN NOT time_ordered THEN 'time_order'
            ELSE 'incomplete' END AS reason, 1::BIGINT AS rows
FROM f WHERE NOT (geocodable AND time_ordered AND amounts_complete)
UNION ALL
SELECT record_id, file_month, 'duplicate', (copies - 1)::BIGINT FROM f WHERE copies > 1
"""

# DuckDB reference for monthly_quality_trend.
MONTHLY_QUALITY_TREND_SQL = _FLAGGED_SQL + """
SELECT file_month AS year_month,
  (sum(copies) - count(*))::BIGINT AS extra_copies,
  count(*) FILTER (WHERE payment_type IS NULL OR lower(CAST(payment_type AS VARCHAR)) LIKE '%nan') AS missing_payment,
  count(*) FILTER (WHERE NOT time_ordered) AS bad_time_order,
  count(*) FILTER (WHERE NOT coalesce(trip_distance > 0 AND NOT lower(CAST(trip_distance AS VARCHAR)) LIKE '%nan', false))
    AS nonpositive_distance,
  count(*) FILTER (WHERE NOT coalesce(PULocationID IN (SELECT location_id FROM b)
                              AND DOLocationID IN (SELECT location_id FROM b), false))
    AS zone_without_box,
  count(*) FILTER (WHERE total_amount < fare_amount) AS total_below_fare,
  count(*) FILTER (WHERE lpep_pickup_datetime < CAST(file_month || '-01' AS TIMESTAMP)) AS late_pickups,
  count(*) FILTER (WHERE lpep_pickup_datetime >= CAST(file_month || '-01' AS TIMESTAMP)
                   + INTERVAL 1 MONTH) AS future_pickups,
  count(*) FILTER (WHERE geocodable AND time_ordered AND amounts_complete) AS clean_rows
FROM f GROUP BY file_month
"""

# DuckDB reference for vendor_quality_breakdown.
VENDOR_QUALITY_BREAKDOWN_SQL = _FLAGGED_SQL + """
SELECT file_month, VendorID, count(*) AS distinct_rows,
  count(*) FILTER (WHERE geocodable AND time_ordered AND amounts_complete) AS clean_rows,
  (count(*) - count(*) FILTER (WHERE geocodable AND time_ordered AND amounts_complete))::DOUBLE
    / count(*) AS rejected_share
FROM f GROUP BY file_month, VendorID
"""

# DuckDB reference for late_arrival_report.
LATE_ARRIVAL_REPORT_SQL = """
SELECT file_month, strftime(lpep_pickup_datetime, '%Y-%m') AS pickup_month, count(*) AS rows,
       min(lpep_pickup_datetime) AS earliest_pickup, max(lpep_pickup_datetime) AS latest_pickup
FROM (SELECT DISTINCT * FROM trip_records)
WHERE lpep_pickup_datetime IS NOT NULL
  AND strftime(lpep_pickup_datetime, '%Y-%m') <> file_month
GROUP BY ALL
"""


def stamp_batch(df: DataFrame, year_month: str, ingested_at) -> DataFrame:
    """Add the batch's month label and one load time for the whole batch.

    The label is the monthly file's, never derived from pickup times.
    """
    return (df.withColumn("ingestion_timestamp", ntz_literal(ingested_at))
              .withColumn("year_month", F.lit(year_month)))


def filter_valid_coordinates(df: DataFrame) -> DataFrame:
    """Rows whose two latitudes lie in [-90, 90] and two longitudes in [-180, 180].

    A missing or NaN coordinate fails.
    """
    cond = F.lit(True)
    for c, bound in (("PULatitude", 90), ("DOLatitude", 90), ("PULongitude", 180), ("DOLongitude", 180)):
        cond = cond & _present(c) & F.col(c).between(-bound, bound)
    return df.where(cond)


def drop_incomplete(df: DataFrame, required="pipeline") -> DataFrame:
    """Drop rows with NULL or NaN in the required columns.

    ``"pipeline"`` requires the columns the load uses (both times, both zones,
    distance, payment, total, and the coordinates when present); ``"all"``
    requires every column; a list names them.
    """
    if required == "all":
        cols = df.columns
    elif required == "pipeline":
        cols = [PICKUP, DROPOFF, "PULocationID", "DOLocationID", "trip_distance", "payment_type",
                "total_amount"] + [c for c in ("PULatitude", "PULongitude", "DOLatitude", "DOLongitude")
                                   if c in df.columns]
    else:
        cols = list(required)
    types = dict(df.dtypes)
    cond = F.lit(True)
    for c in cols:
        ok = F.col(c).isNotNull()
        if types.get(c) in ("double", "float"):
            ok = ok & ~F.isnan(F.col(c))
        cond = cond & ok
    return df.where(cond)
