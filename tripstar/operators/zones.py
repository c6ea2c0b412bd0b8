"""Zone reference data: boroughs by id, box centres and reference checks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripstar.functions.geo import add_geohash, box_center

BOX_BOUNDS = ("lat_min", "lat_max", "lon_min", "lon_max")


def lookup_ids(lookup: DataFrame) -> DataFrame:
    """Lookup rows with ``location_id`` = the LocationID text read as an integer."""
    return lookup.withColumn("location_id", F.expr("try_cast(LocationID as int)"))


def zone_boroughs(lookup: DataFrame) -> DataFrame:
    """(location_id, borough), one row per id, borough kept exactly as written.

    An id with more than one lookup row has no single borough and gets NULL,
    so a repeated id can never multiply trips in a join.
    """
    return (lookup_ids(lookup).where(F.col("location_id").isNotNull())
            .groupBy("location_id")
            .agg(F.count(F.lit(1)).alias("_rows"), F.min("Borough").alias("_borough"))
            .select("location_id", F.when(F.col("_rows") == 1, F.col("_borough")).alias("borough")))


def attach_boroughs(df: DataFrame, lookup: DataFrame, pu: str = "pu_location_id",
                    do: str = "do_location_id") -> DataFrame:
    """Add ``start_borough`` and ``end_borough``; an unknown zone gets NULL."""
    b = zone_boroughs(lookup)
    start = b.select(F.col("location_id").alias("_s_id"), F.col("borough").alias("start_borough"))
    end = b.select(F.col("location_id").alias("_e_id"), F.col("borough").alias("end_borough"))
    return (df.join(start, F.col(pu) == F.col("_s_id"), "left")
              .join(end, F.col(do) == F.col("_e_id"), "left")
              .drop("_s_id", "_e_id"))


def complete_boxes(boxes: DataFrame) -> DataFrame:
    """Boxes with all four bounds present."""
    cond = F.lit(True)
    for c in BOX_BOUNDS:
        cond = cond & F.col(c).isNotNull()
    return boxes.where(cond)


def zone_centers(boxes: DataFrame) -> DataFrame:
    """(location_id, center_lat, center_lon) for zones with a complete box."""
    return complete_boxes(boxes).select(
        F.col("location_id").cast("int").alias("location_id"),
        box_center("lat_min", "lat_max").alias("center_lat"),
        box_center("lon_min", "lon_max").alias("center_lon"))


def geohash_zone_centers(boxes: DataFrame, precision: int = 8) -> DataFrame:
    """Every zone's box centre and its geohash; NULL without a complete box."""
    complete = F.lit(True)
    for c in BOX_BOUNDS:
        complete = complete & F.col(c).isNotNull()
    df = boxes.select(
        F.col("location_id").cast("int").alias("location_id"),
        F.when(complete, box_center("lat_min", "lat_max")).alias("center_lat"),
        F.when(complete, box_center("lon_min", "lon_max")).alias("center_lon"))
    return add_geohash(df, "center_lat", "center_lon", "geo_hash", precision)


def validate_zone_reference(lookup: DataFrame, boxes: DataFrame) -> DataFrame:
    """Cross-check the lookup and the boxes, one row per id found in either.

    ``lookup_rows`` and ``box_rows`` count rows per id; ``has_box`` needs a
    complete, ordered box on the globe; ``same_box_as`` is the smallest other
    id with the identical box; ``borough`` is set when exactly one lookup row
    exists.
    """
    lk = (lookup_ids(lookup).where(F.col("location_id").isNotNull())
          .groupBy("location_id")
          .agg(F.count(F.lit(1)).alias("lookup_rows"), F.min("Borough").alias("_borough")))
    valid_box = F.lit(True)
    for c in BOX_BOUNDS:
        valid_box = valid_box & F.col(c).isNotNull() & ~F.isnan(F.col(c))
    valid_box = (valid_box & (F.col("lat_min") <= F.col("lat_max")) & (F.col("lon_min") <= F.col("lon_max"))
                 & F.col("lat_min").between(-90, 90) & F.col("lat_max").between(-90, 90)
                 & F.col("lon_min").between(-180, 180) & F.col("lon_max").between(-180, 180))
    bx = boxes.select(F.col("location_id").cast("int").alias("location_id"), *BOX_BOUNDS) \
        .withColumn("_valid", valid_box)
    per_id = bx.groupBy("location_id").agg(F.count(F.lit(1)).alias("box_rows"),
                                           F.bool_or("_valid").alias("has_box"))
    complete = complete_boxes(bx)
    # Identical boxes: group by the four bounds and take the smallest id of the
    # group other than the row's own id.
    groups = complete.groupBy(*BOX_BOUNDS).agg(F.sort_array(F.collect_set("location_id")).alias("_ids"))
    same = (complete.join(groups, list(BOX_BOUNDS))
            .select("location_id",
                    F.get(F.filter("_ids", lambda i: i != F.col("location_id")), 0).alias("_same"))
            .groupBy("location_id").agg(F.min("_same").alias("same_box_as")))
    ids = lk.select("location_id").unionByName(per_id.select("location_id")).distinct()
    return (ids.join(lk, "location_id", "left").join(per_id, "location_id", "left")
            .join(same, "location_id", "left")
            .select("location_id",
                    F.coalesce("lookup_rows", F.lit(0)).cast("long").alias("lookup_rows"),
                    F.coalesce("box_rows", F.lit(0)).cast("long").alias("box_rows"),
                    F.coalesce("has_box", F.lit(False)).alias("has_box"),
                    F.col("same_box_as").cast("int").alias("same_box_as"),
                    F.when(F.col("lookup_rows") == 1, F.col("_borough")).alias("borough")))


def assert_unique_zone_ids(report: DataFrame) -> None:
    """Stop a load when a zone id repeats in the lookup or the boxes."""
    bad = report.where((F.col("lookup_rows") > 1) | (F.col("box_rows") > 1)) \
        .select("location_id").limit(20).collect()
    if bad:
        raise ValueError(f"zone ids repeat in the lookup or the boxes, the first of them: {[r[0] for r in bad]}")


# DuckDB reference: borough per zone id as the reports use it.
ZONE_BOROUGH_SQL = """
SELECT TRY_CAST(LocationID AS INTEGER) AS location_id,
       CASE WHEN count(*) = 1 THEN min(Borough) END AS borough
FROM taxi_zones WHERE TRY_CAST(LocationID AS INTEGER) IS NOT NULL GROUP BY 1
"""
