"""Imputed coordinates: each point checked against the rules that must hold for it."""

import math

from pyspark.sql import functions as F

from tripstar.functions.draws import row_key, uniform
from tripstar.operators.imputation import ATTEMPTS, impute_coordinates
from tripstar.sources import tables


def _hav(lat1, lon1, lat2, lon2):
    p1, p2 = math.radians(lat1), math.radians(lat2)
    a = math.sin(math.radians(lat2 - lat1) / 2) ** 2 + \
        math.cos(p1) * math.cos(p2) * math.sin(math.radians(lon2 - lon1) / 2) ** 2
    a = min(a, 1.0)
    return 3959.0 * (2 * math.atan2(math.sqrt(a), math.sqrt(1 - a)))


def _assert_point(point, miles, pickup_box, dropoff_box, draws):
    """Check one imputed trip: which kind of drop-off its draws allow, and that its points are of that kind."""
    lat, lon, to_lat, to_lon = point
    south, north, west, east = dropoff_box
    assert math.isclose(lat, pickup_box[0] + draws["pu_lat"] * (pickup_box[1] - pickup_box[0]), abs_tol=1e-9)
    assert math.isclose(lon, pickup_box[2] + draws["pu_lon"] * (pickup_box[3] - pickup_box[2]), abs_tol=1e-9)

    turns = [2 * math.pi * draws[f"angle{i}"] for i in range(ATTEMPTS)]
    tried = [(lat + miles * math.sin(t) / 69.0, lon + miles * math.cos(t) / 55.0) for t in turns]
    matches = [p for p in tried if south <= p[0] <= north and west <= p[1] <= east
               and abs(_hav(lat, lon, *p) - miles) < 0.3 * miles]
    if matches:
        assert math.dist(matches[0], (to_lat, to_lon)) < 2e-6
    elif miles > 0.5:
        farthest = max(_hav(lat, lon, a, b) for a in (south, north) for b in (west, east))
        near = [_hav(lat, lon, a, b) for a in (south, north) for b in (west, east)
                if abs(a - to_lat) <= 0.001001 and abs(b - to_lon) <= 0.001001]
        assert near and math.isclose(max(near), farthest, rel_tol=1e-9)
    else:
        assert south - 1e-6 <= to_lat <= north + 1e-6 and west - 1e-6 <= to_lon <= east + 1e-6


def test_every_point_is_of_the_kind_its_draws_allow(spark, sf0001):
    trips = tables.read_trips(spark, sf0001)
    boxes = tables.read_zone_boxes(spark, sf0001)
    tags = ["pu_lat", "pu_lon", "jitter_lat", "jitter_lon", "do_lat", "do_lon"] + \
        [f"angle{i}" for i in range(ATTEMPTS)]
    keyed = trips.withColumn("_k", row_key(*trips.columns))
    draws = keyed.select("record_id", "trip_distance", "PULocationID", "DOLocationID",
                         *[uniform(42, t, F.col("_k")).alias(t) for t in tags]).collect()
    box = {r.location_id: (r.lat_min, r.lat_max, r.lon_min, r.lon_max) for r in boxes.collect()
           if None not in (r.lat_min, r.lat_max, r.lon_min, r.lon_max)}
    got = {r.record_id: r for r in impute_coordinates(trips, boxes).collect()}
    for r in draws:
        point, miles = tuple(got[r.record_id][c] for c in ("PULatitude", "PULongitude", "DOLatitude", "DOLongitude")), r.trip_distance
        ends = box.get(r.PULocationID), box.get(r.DOLocationID)
        if None in ends or miles is None or math.isnan(miles) or miles <= 0:
            assert point == (None,) * 4
        else:
            _assert_point(point, miles, *ends, r.asDict())


def test_same_rows_same_points_on_any_partitioning(spark, sf0001):
    trips = tables.read_trips(spark, sf0001)
    boxes = tables.read_zone_boxes(spark, sf0001)
    a = impute_coordinates(trips.repartition(3), boxes)
    b = impute_coordinates(trips.repartition(7, "record_id"), boxes)
    assert a.count() == trips.count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_pickups_inside_their_box(spark, sf0001):
    trips = tables.read_trips(spark, sf0001)
    boxes = tables.read_zone_boxes(spark, sf0001)
    out = impute_coordinates(trips, boxes).join(
        boxes.select(F.col("location_id").alias("PULocationID"), "lat_min", "lat_max", "lon_min", "lon_max"),
        "PULocationID")
    outside = out.where(F.col("PULatitude").isNotNull() & ~(
        F.col("PULatitude").between(F.col("lat_min"), F.col("lat_max"))
        & F.col("PULongitude").between(F.col("lon_min"), F.col("lon_max"))))
    assert outside.count() == 0
