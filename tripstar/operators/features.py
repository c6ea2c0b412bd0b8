"""Derived trip features: duration, kilometres, trip ids and location keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripstar.functions.geo import add_geohash
from tripstar.functions.timeparts import truncate, whole_seconds_between

# Statute miles to kilometres.
KM_PER_MILE = 1.60934

# Tie groups of equal pickup times are spread over this many numbering cells.
TIE_SPREAD = 64


def add_duration(df: DataFrame, start: str = "pickup_time", end: str = "dropoff_time",
                 out: str = "trip_duration_sec") -> DataFrame:
    """Whole seconds from pickup to drop-off, fractions dropped from each time."""
    return df.withColumn(out, whole_seconds_between(start, end))


def km_expr(miles: str = "trip_distance"):
    """Miles in kilometres, rounded half up to 3 places from the shortest decimal."""
    return F.round(F.col(miles) * F.lit(KM_PER_MILE), 3)


def add_distance_km(df: DataFrame, miles: str = "trip_distance",
                    out: str = "trip_distance_km") -> DataFrame:
    return df.withColumn(out, km_expr(miles))


def number_by_time(df: DataFrame, batch: str = "year_month", time_col: str = "pickup_time",
                   tiebreak: tuple[str, ...] = ("record_id",), out: str = "trip_number",
                   spread: int = TIE_SPREAD) -> DataFrame:
    """Number the rows of each batch 1..n by time, without a global sort.

    A single window over a whole month would run in one task. Instead rows are
    counted per (batch, minute, time, tie cell), where the tie cell comes from
    the tie-break columns; a running total over the per-minute counts gives
    each minute its offset, a running total inside the minute gives each cell
    its offset, and a row number inside the cell finishes the count. Equal
    times may take their numbers in any order, so splitting a tie group over
    cells keeps the numbering gap-free while no task holds more than a share
    of even a huge tie group. The per-minute table is bounded by the minutes
    in a batch's time span, whatever the row count.
    """
    keys = [batch, "_sec", time_col, "_cell"]
    # One shuffle on the numbering keys feeds both the cell counts and the
    # final row numbers, so Spark reuses it and the input is computed once.
    keyed = (df.withColumn("_sec", truncate(time_col, "minute"))
               .withColumn("_cell", _tie_cell(df, tiebreak, spread))
               .repartition(*keys))
    cells = keyed.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    in_second = Window.partitionBy(batch, "_sec").orderBy(time_col, "_cell") \
        .rowsBetween(Window.unboundedPreceding, -1)
    cells = cells.withColumn("_before_in_sec", F.coalesce(F.sum("_n").over(in_second), F.lit(0)))
    seconds = cells.groupBy(batch, "_sec").agg(F.sum("_n").alias("_sec_n"))
    earlier = Window.partitionBy(batch).orderBy("_sec").rowsBetween(Window.unboundedPreceding, -1)
    seconds = seconds.withColumn("_before_sec", F.coalesce(F.sum("_sec_n").over(earlier), F.lit(0)))
    offsets = (cells.join(seconds, [batch, "_sec"])
               .select(*keys, (F.col("_before_sec") + F.col("_before_in_sec")).alias("_base")))
    in_cell = Window.partitionBy(*keys).orderBy(*tiebreak)
    return (keyed.join(offsets, keys)
            .withColumn(out, (F.col("_base") + F.row_number().over(in_cell)).cast("long"))
            .drop("_sec", "_cell", "_base"))


def _tie_cell(df: DataFrame, tiebreak: tuple[str, ...], spread: int):
    """Cell of a row inside its tie group: an integer key's residue, else a hash."""
    types = dict(df.dtypes)
    if len(tiebreak) == 1 and types.get(tiebreak[0]) in ("bigint", "int", "smallint", "tinyint"):
        return F.pmod(F.col(tiebreak[0]), F.lit(spread)).cast("long")
    return F.pmod(F.xxhash64(*[F.col(c) for c in tiebreak]), F.lit(spread))


def assign_trip_ids(df: DataFrame, batch: str = "year_month", time_col: str = "pickup_time",
                    tiebreak: tuple[str, ...] = ("record_id",)) -> DataFrame:
    """Add ``trip_number`` and ``trip_id`` = trip_<pickup yyyyMMdd>_<n>.

    n counts the whole batch in pickup order and never restarts per day, so a
    late row dated in an earlier month takes its place by time.
    """
    numbered = number_by_time(df, batch, time_col, tiebreak)
    return numbered.withColumn(
        "trip_id", F.concat(F.lit("trip_"), F.date_format(time_col, "yyyyMMdd"), F.lit("_"),
                            F.col("trip_number").cast("string")))


def add_zone_tokens(df: DataFrame) -> DataFrame:
    """Location keys without cells: ``loc_<zone id>`` at each end."""
    return (df.withColumn("start_geo_hash", F.concat(F.lit("loc_"), F.col("pu_location_id").cast("string")))
              .withColumn("end_geo_hash", F.concat(F.lit("loc_"), F.col("do_location_id").cast("string"))))


def add_point_geohashes(df: DataFrame, precision: int = 8) -> DataFrame:
    """Location keys from imputed points: the geohash cell at each end."""
    df = add_geohash(df, "PULatitude", "PULongitude", "start_geo_hash", precision)
    return add_geohash(df, "DOLatitude", "DOLongitude", "end_geo_hash", precision)


def derive_features(clean: DataFrame, geo_key: str = "zone", precision: int = 8) -> DataFrame:
    """Duration, kilometres, month-wide trip ids and location keys of clean trips.

    ``geo_key`` = ``"zone"`` gives ``loc_`` tokens; ``"geohash"`` encodes the
    imputed points, which the input must then carry.
    """
    df = add_distance_km(add_duration(clean))
    df = assign_trip_ids(df)
    if geo_key == "zone":
        return add_zone_tokens(df)
    if geo_key == "geohash":
        return add_point_geohashes(df, precision)
    raise ValueError(f"unknown location key mode {geo_key!r}")


# DuckDB reference: kilometres rounded half up from the shortest decimal form.
KM_SQL_EXPR = "round(CAST(CAST(trip_distance * 1.60934 AS VARCHAR) AS DECIMAL(38,12)), 3)::DOUBLE"
