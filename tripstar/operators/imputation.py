"""Reproducible pickup and drop-off points from zone boxes.

The pickup is uniform in its zone's box. The drop-off tries up to 50 random
bearings at the metered distance and keeps the first point inside the
drop-off box whose great-circle distance is within 30% of the metered one;
otherwise a trip over half a mile takes the box corner farthest from the
pickup with a small jitter, and any other trip a uniform point in the box.

Every draw is a hash of (seed, draw name, whole row), so equal rows get equal
points in every run and on any partitioning. The search is one higher-order
``aggregate`` whose step is skipped once a point is found, and a geometric
guard skips it entirely when the circle of candidates cannot meet the box.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripstar.functions.draws import row_key, uniform
from tripstar.functions.geo import haversine_miles

# Search settings of the drop-off match.
ATTEMPTS = 50
TOLERANCE = 0.3
MILES_PER_LAT_DEGREE = 69.0
MILES_PER_LON_DEGREE = 55.0
CORNER_MIN_MILES = 0.5
CORNER_JITTER = 0.001
ROUND_PLACES = 6

COORDINATES = ("PULatitude", "PULongitude", "DOLatitude", "DOLongitude")
BRANCHES = ("distance_match", "farthest_corner", "uniform")

_POINT = T.StructType([T.StructField("lat", T.DoubleType()), T.StructField("lon", T.DoubleType())])


def _box_columns(boxes: DataFrame, prefix: str) -> DataFrame:
    complete = (F.col("lat_min").isNotNull() & F.col("lat_max").isNotNull()
                & F.col("lon_min").isNotNull() & F.col("lon_max").isNotNull())
    return boxes.where(complete).select(
        F.col("location_id").cast("long").alias(f"{prefix}_id"),
        F.col("lat_min").alias(f"{prefix}_lat_min"), F.col("lat_max").alias(f"{prefix}_lat_max"),
        F.col("lon_min").alias(f"{prefix}_lon_min"), F.col("lon_max").alias(f"{prefix}_lon_max"))


def _scaled_reach(px, py, x0, x1, y0, y1):
    """Nearest and farthest distance from a point to a box in a plane."""
    dx_near = F.greatest(x0 - px, F.lit(0.0), px - x1)
    dy_near = F.greatest(y0 - py, F.lit(0.0), py - y1)
    dx_far = F.greatest(F.abs(px - x0), F.abs(px - x1))
    dy_far = F.greatest(F.abs(py - y0), F.abs(py - y1))
    return F.sqrt(dx_near * dx_near + dy_near * dy_near), F.sqrt(dx_far * dx_far + dy_far * dy_far)


def impute_coordinates(trips: DataFrame, boxes: DataFrame, seed: int = 42,
                       keep_branch: bool = False) -> DataFrame:
    """Add PULatitude, PULongitude, DOLatitude, DOLongitude to every row.

    Rows without a positive distance or without complete boxes at both ends
    keep all four coordinates NULL; no row is dropped or added. With
    ``keep_branch`` the drop-off branch taken is kept as ``dropoff_branch``.
    """
    cols = trips.columns
    d = F.col("trip_distance")
    df = (trips.withColumn("_key", row_key(*cols))
          .join(_box_columns(boxes, "_pu"), F.col("PULocationID") == F.col("_pu_id"), "left")
          .join(_box_columns(boxes, "_do"), F.col("DOLocationID") == F.col("_do_id"), "left"))
    geocodable = (d.isNotNull() & ~F.isnan(d) & (d > 0)
                  & F.col("_pu_id").isNotNull() & F.col("_do_id").isNotNull())
    df = df.withColumn("_ok", geocodable)
    key = F.col("_key")
    df = (df.withColumn("_plat", F.when(F.col("_ok"), F.col("_pu_lat_min") + uniform(seed, "pu_lat", key)
                                        * (F.col("_pu_lat_max") - F.col("_pu_lat_min"))))
            .withColumn("_plon", F.when(F.col("_ok"), F.col("_pu_lon_min") + uniform(seed, "pu_lon", key)
                                        * (F.col("_pu_lon_max") - F.col("_pu_lon_min")))))
    near, far = _scaled_reach(F.col("_plon") * MILES_PER_LON_DEGREE, F.col("_plat") * MILES_PER_LAT_DEGREE,
                              F.col("_do_lon_min") * MILES_PER_LON_DEGREE,
                              F.col("_do_lon_max") * MILES_PER_LON_DEGREE,
                              F.col("_do_lat_min") * MILES_PER_LAT_DEGREE,
                              F.col("_do_lat_max") * MILES_PER_LAT_DEGREE)
    slack = F.lit(1e-6) + d * 1e-9
    df = df.withColumn("_reach", F.col("_ok") & (d >= near - slack) & (d <= far + slack))

    def attempt(found, i):
        theta = uniform(seed, F.concat(F.lit("angle"), i.cast("string")), key) * (2.0 * math.pi)
        lat = F.col("_plat") + d * F.sin(theta) / MILES_PER_LAT_DEGREE
        lon = F.col("_plon") + d * F.cos(theta) / MILES_PER_LON_DEGREE
        inside = (lat.between(F.col("_do_lat_min"), F.col("_do_lat_max"))
                  & lon.between(F.col("_do_lon_min"), F.col("_do_lon_max")))
        close = F.abs(haversine_miles(F.col("_plat"), F.col("_plon"), lat, lon) - d) < d * TOLERANCE
        hit = F.when(inside & close, F.struct(F.round(lat, ROUND_PLACES).alias("lat"),
                                              F.round(lon, ROUND_PLACES).alias("lon")))
        return F.when(found.isNull(), hit).otherwise(found)

    search = F.aggregate(F.sequence(F.lit(0), F.lit(ATTEMPTS - 1)), F.lit(None).cast(_POINT), attempt)
    df = df.withColumn("_match", F.when(F.col("_reach"), search))

    corners = F.array(*[
        F.struct(haversine_miles(F.col("_plat"), F.col("_plon"), F.col(f"_do_lat_{a}"), F.col(f"_do_lon_{b}"))
                 .alias("dist"), F.lit(-idx).alias("order"),
                 F.col(f"_do_lat_{a}").alias("lat"), F.col(f"_do_lon_{b}").alias("lon"))
        for idx, (a, b) in enumerate([("min", "min"), ("min", "max"), ("max", "min"), ("max", "max")])
    ])
    df = df.withColumn("_corner", F.when(F.col("_ok") & F.col("_match").isNull() & (d > CORNER_MIN_MILES),
                                         F.array_max(corners)))
    use_corner = F.col("_corner").isNotNull() & (F.col("_corner.dist") > 0)
    jitter_lat = uniform(seed, "jitter_lat", key) * (2 * CORNER_JITTER) - CORNER_JITTER
    jitter_lon = uniform(seed, "jitter_lon", key) * (2 * CORNER_JITTER) - CORNER_JITTER
    uni_lat = F.col("_do_lat_min") + uniform(seed, "do_lat", key) * (F.col("_do_lat_max") - F.col("_do_lat_min"))
    uni_lon = F.col("_do_lon_min") + uniform(seed, "do_lon", key) * (F.col("_do_lon_max") - F.col("_do_lon_min"))
    branch = (F.when(~F.col("_ok"), F.lit(None))
              .when(F.col("_match").isNotNull(), F.lit(BRANCHES[0]))
              .when(use_corner, F.lit(BRANCHES[1]))
              .otherwise(F.lit(BRANCHES[2])))
    df = df.withColumn("dropoff_branch", branch)
    dolat = (F.when(F.col("dropoff_branch") == BRANCHES[0], F.col("_match.lat"))
              .when(F.col("dropoff_branch") == BRANCHES[1],
                    F.round(F.col("_corner.lat") + jitter_lat, ROUND_PLACES))
              .when(F.col("dropoff_branch") == BRANCHES[2], F.round(uni_lat, ROUND_PLACES)))
    dolon = (F.when(F.col("dropoff_branch") == BRANCHES[0], F.col("_match.lon"))
              .when(F.col("dropoff_branch") == BRANCHES[1],
                    F.round(F.col("_corner.lon") + jitter_lon, ROUND_PLACES))
              .when(F.col("dropoff_branch") == BRANCHES[2], F.round(uni_lon, ROUND_PLACES)))
    out = [*cols, F.col("_plat").alias("PULatitude"), F.col("_plon").alias("PULongitude"),
           dolat.alias("DOLatitude"), dolon.alias("DOLongitude")]
    if keep_branch:
        out.append("dropoff_branch")
    return df.select(*out)


def dropoff_branch_mix(imputed: DataFrame) -> DataFrame:
    """Per monthly file: drop-offs by branch, and rows left without points."""
    b = F.col("dropoff_branch")
    return (imputed.groupBy(F.col("file_month").alias("year_month"))
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_if(b == BRANCHES[0]).alias("distance_match"),
                 F.count_if(b == BRANCHES[1]).alias("farthest_corner"),
                 F.count_if(b == BRANCHES[2]).alias("uniform_fallback"),
                 F.count_if(b.isNull()).alias("not_geocodable"))
            .withColumn("match_share", F.col("distance_match") / F.col("rows")))
