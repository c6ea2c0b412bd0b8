"""Read-only reports over the tables in a folder.

Monthly reports that describe one batch take ``year_month``; by default they
describe the oldest monthly file, the first batch a warehouse loads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstar.operators import analytics, charges, cleaning, congestion, drift, features, fleet, publication, routes, zones
from tripstar.session import saved
from tripstar.sources import tables


def _clean(spark: SparkSession, data_dir: str, file_month: str | None = None) -> DataFrame:
    trips = tables.read_trips(spark, data_dir, file_month)
    return cleaning.clean_trips(trips, tables.read_zone_boxes(spark, data_dir))


def clean_with_measures(spark: SparkSession, data_dir: str, file_month: str | None = None) -> DataFrame:
    """Clean trips with duration and kilometres (no trip ids)."""
    return features.add_distance_km(features.add_duration(_clean(spark, data_dir, file_month)))


def _month(spark: SparkSession, data_dir: str, year_month: str | None) -> str:
    return year_month or tables.earliest_file_month(tables.read_trips(spark, data_dir))


def derive_trip_features(spark: SparkSession, data_dir: str, file_month: str | None = None) -> DataFrame:
    """Duration, kilometres, month-wide trip ids and zone tokens of one month's clean trips, by default the oldest's."""
    month = _month(spark, data_dir, file_month)
    df = features.derive_features(_clean(spark, data_dir, month), geo_key="zone")
    return df.select("record_id", "trip_duration_sec", "trip_distance_km", "trip_id",
                     "start_geo_hash", "end_geo_hash")


def assign_trip_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trip ids of every clean trip, numbered through each whole monthly batch."""
    df = features.assign_trip_ids(_clean(spark, data_dir))
    return df.select("year_month", "trip_id", "trip_number", "pickup_time", "record_id")


def route_stats(spark: SparkSession, data_dir: str, year_month: str | None = None) -> DataFrame:
    """Borough-to-borough trips, mean kilometres and mean amount of one month."""
    month = _month(spark, data_dir, year_month)
    return routes.route_stats(clean_with_measures(spark, data_dir, month),
                              tables.read_zone_lookup(spark, data_dir))


def top_routes(spark: SparkSession, data_dir: str, year_month: str | None = None, k: int = 5) -> DataFrame:
    """The five busiest borough-to-borough routes of one month."""
    return routes.top_routes(route_stats(spark, data_dir, year_month), k)


def trip_summary_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.trip_summary_by_month(clean_with_measures(spark, data_dir))


def daily_trip_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.daily_trip_counts(_clean(spark, data_dir))


def zone_flow_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.zone_flow_balance(_clean(spark, data_dir))


def payment_mix_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.payment_mix_by_month(_clean(spark, data_dir))


def hourly_demand_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.hourly_demand_profile(clean_with_measures(spark, data_dir))


def average_speed_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.average_speed_by_hour(clean_with_measures(spark, data_dir))


def busiest_hours_per_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.busiest_hours_per_zone(_clean(spark, data_dir))


def zone_pickup_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.zone_pickup_rank(_clean(spark, data_dir), tables.read_zone_lookup(spark, data_dir))


def route_month_over_month(spark: SparkSession, data_dir: str) -> DataFrame:
    trips = tables.read_trips(spark, data_dir)
    months = trips.select(F.col("file_month").alias("year_month")).distinct()
    return analytics.route_month_over_month(_clean(spark, data_dir),
                                            tables.read_zone_lookup(spark, data_dir), months)


def unmatched_zone_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.unmatched_zone_report(_clean(spark, data_dir), tables.read_zone_lookup(spark, data_dir))


def revenue_by_borough_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.revenue_by_borough_payment(
        clean_with_measures(spark, data_dir), tables.read_zone_lookup(spark, data_dir),
        analytics.payment_names(spark))


def peak_trips_under_way(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most trips under way at once and hours driven per date, to size the fleet."""
    return fleet.peak_trips_under_way(_clean(spark, data_dir))


def zone_dwell_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time between a drop-off in a zone and the next pickup there, to show idle supply."""
    return fleet.zone_dwell_gaps(_clean(spark, data_dir))


def shared_ride_pairs(spark: SparkSession, data_dir: str, wait_minutes: int = 5) -> DataFrame:
    """Trips per zone-to-zone route that could have shared a vehicle."""
    return fleet.shared_ride_pairs(_clean(spark, data_dir), wait_minutes)


def monthly_charge_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Charges per month by component, refunds included."""
    return charges.monthly_charge_statement(tables.read_trips(spark, data_dir), tables.read_zone_boxes(spark, data_dir))


def publish_trip_extract(spark: SparkSession, data_dir: str, least: int = 5) -> DataFrame:
    """All clean trips in groups of at least ``least`` trips, fit for publication."""
    return publication.publish_trips(_clean(spark, data_dir), tables.read_zone_lookup(spark, data_dir), least)


def monthly_feed_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each column's values moved since the previous monthly file."""
    return drift.feed_drift(tables.read_trips(spark, data_dir))


def daily_zone_slowdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pace of trips per zone and date against the four weeks before."""
    return congestion.daily_zone_slowdown(_clean(spark, data_dir))


def approx_distinct_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.approx_distinct_routes(_clean(spark, data_dir))


def approx_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.approx_duration_quantiles(clean_with_measures(spark, data_dir),
                                               tables.read_zone_lookup(spark, data_dir))


def approx_heavy_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.heavy_routes(_clean(spark, data_dir))


def zone_center_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.zone_center_distance(tables.read_trips(spark, data_dir),
                                          zones.zone_centers(tables.read_zone_boxes(spark, data_dir)))


def geohash_zone_centers(spark: SparkSession, data_dir: str) -> DataFrame:
    return zones.geohash_zone_centers(tables.read_zone_boxes(spark, data_dir))


def validate_zone_reference(spark: SparkSession, data_dir: str) -> DataFrame:
    return zones.validate_zone_reference(tables.read_zone_lookup(spark, data_dir),
                                         tables.read_zone_boxes(spark, data_dir))


# ---------------------------------------------------------------- reference SQL
_CLEAN = f"({cleaning.CLEAN_TRIPS_SQL})"
_KM = features.KM_SQL_EXPR
_DUR = ("(epoch(date_trunc('second', dropoff_time))::BIGINT"
        " - epoch(date_trunc('second', pickup_time))::BIGINT)")
_MEASURED = f"(SELECT *, {_KM} AS trip_distance_km, {_DUR} AS trip_duration_sec FROM {_CLEAN})"
_FIRST_MONTH = "(SELECT min(file_month) FROM trip_records)"
_BOROUGH = f"({zones.ZONE_BOROUGH_SQL})"

PUBLISH_TRIP_EXTRACT_SQL = publication.PUBLISH_TRIPS_SQL.format(clean=_CLEAN, borough=_BOROUGH)
DAILY_ZONE_SLOWDOWN_SQL = congestion.DAILY_ZONE_SLOWDOWN_SQL.format(measured=_MEASURED)

# DuckDB reference for trip_summary_by_month.
TRIP_SUMMARY_BY_MONTH_SQL = f"""
SELECT year_month, count(*) AS trip_count, avg(trip_distance_km) AS avg_distance_km,
       avg(trip_duration_sec) / 60.0 AS avg_duration_min, sum(total_amount) AS total_revenue
FROM {_MEASURED} GROUP BY year_month
"""

# DuckDB reference for route_stats of the oldest monthly file.
ROUTE_STATS_SQL = f"""
SELECT s.borough AS start_borough, e.borough AS end_borough, count(*) AS trip_count,
       avg(trip_distance_km) AS avg_distance_km, avg(total_amount) AS avg_fare
FROM {_MEASURED} t
LEFT JOIN {_BOROUGH} s ON s.location_id = t.pu_location_id
LEFT JOIN {_BOROUGH} e ON e.location_id = t.do_location_id
WHERE t.year_month = {_FIRST_MONTH}
GROUP BY ALL
"""

# DuckDB reference for top_routes of the oldest monthly file.
TOP_ROUTES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY trip_count DESC, start_borough ASC NULLS LAST,
                               end_borough ASC NULLS LAST) AS INTEGER) AS rank, *
FROM ({ROUTE_STATS_SQL}) r
ORDER BY rank LIMIT 5
"""

# DuckDB reference for daily_trip_counts.
DAILY_TRIP_COUNTS_SQL = f"""
SELECT CAST(pickup_time AS DATE) AS pickup_date, count(*) AS trips, sum(total_amount) AS revenue,
       count(DISTINCT year_month) AS file_months
FROM {_CLEAN} GROUP BY 1
"""

# DuckDB reference for zone_flow_balance.
ZONE_FLOW_BALANCE_SQL = f"""
WITH c AS {_CLEAN},
e AS (SELECT year_month, pu_location_id AS location_id, 1 AS p, 0 AS d,
             CASE WHEN pu_location_id = do_location_id THEN 1 ELSE 0 END AS i FROM c
      UNION ALL SELECT year_month, do_location_id, 0, 1, 0 FROM c)
SELECT year_month, location_id, sum(p)::BIGINT AS pickups, sum(d)::BIGINT AS dropoffs,
       (sum(p) - sum(d))::BIGINT AS net_outflow, sum(i)::BIGINT AS internal
FROM e GROUP BY 1, 2
"""

# DuckDB reference for payment_mix_by_month.
PAYMENT_MIX_BY_MONTH_SQL = f"""
SELECT year_month, payment_id, count(*) AS trips,
       count(*) / sum(count(*)) OVER (PARTITION BY year_month) AS share, sum(total_amount) AS revenue
FROM {_CLEAN} GROUP BY 1, 2
"""

# DuckDB reference for hourly_demand_profile.
HOURLY_DEMAND_PROFILE_SQL = f"""
SELECT year_month, CAST(dayofweek(pickup_time) + 1 AS INTEGER) AS weekday,
       CAST(hour(pickup_time) AS INTEGER) AS hour, count(*) AS trips,
       avg(trip_duration_sec) AS avg_duration_sec, avg(trip_distance_km) AS avg_distance_km
FROM {_MEASURED} GROUP BY 1, 2, 3
"""

# DuckDB reference for average_speed_by_hour.
AVERAGE_SPEED_BY_HOUR_SQL = f"""
SELECT CAST(hour(pickup_time) AS INTEGER) AS hour, count(*) AS trips,
       sum(trip_distance) AS total_miles, sum(trip_duration_sec / 3600.0) AS total_hours,
       sum(trip_distance) / sum(trip_duration_sec / 3600.0) AS avg_speed_mph
FROM {_MEASURED} WHERE trip_duration_sec > 0 GROUP BY 1
"""

# DuckDB reference for zone_pickup_rank.
ZONE_PICKUP_RANK_SQL = f"""
WITH p AS (SELECT year_month, pu_location_id AS location_id, count(*) AS pickups
           FROM {_CLEAN} GROUP BY 1, 2)
SELECT p.year_month, p.location_id, b.borough, p.pickups,
       CAST(rank() OVER (PARTITION BY p.year_month, b.borough ORDER BY p.pickups DESC) AS INTEGER) AS rank
FROM p LEFT JOIN {_BOROUGH} b ON b.location_id = p.location_id
"""

# DuckDB reference for route_month_over_month.
ROUTE_MONTH_OVER_MONTH_SQL = f"""
WITH r AS (
  SELECT s.borough AS start_borough, e.borough AS end_borough, t.year_month, count(*) AS trip_count
  FROM {_CLEAN} t
  LEFT JOIN {_BOROUGH} s ON s.location_id = t.pu_location_id
  LEFT JOIN {_BOROUGH} e ON e.location_id = t.do_location_id
  GROUP BY ALL),
m AS (SELECT DISTINCT file_month FROM trip_records),
x AS (SELECT r.*, strftime(CAST(year_month || '-01' AS DATE) - INTERVAL 1 MONTH, '%Y-%m') AS prev FROM r)
SELECT x.start_borough, x.end_borough, x.year_month, x.trip_count,
       CASE WHEN m.file_month IS NOT NULL THEN coalesce(p.trip_count, 0) END::BIGINT AS prev_count,
       (x.trip_count - CASE WHEN m.file_month IS NOT NULL THEN coalesce(p.trip_count, 0) END)::BIGINT
         AS change
FROM x LEFT JOIN m ON m.file_month = x.prev
LEFT JOIN r p ON p.start_borough IS NOT DISTINCT FROM x.start_borough
             AND p.end_borough IS NOT DISTINCT FROM x.end_borough AND p.year_month = x.prev
"""

# DuckDB reference for unmatched_zone_report.
UNMATCHED_ZONE_REPORT_SQL = f"""
WITH c AS {_CLEAN},
e AS (SELECT year_month, pu_location_id AS location_id, 1 AS p, 0 AS d FROM c
      UNION ALL SELECT year_month, do_location_id, 0, 1 FROM c)
SELECT year_month, location_id, sum(p)::BIGINT AS pickups, sum(d)::BIGINT AS dropoffs
FROM e WHERE location_id NOT IN (SELECT TRY_CAST(LocationID AS INTEGER) FROM taxi_zones
                                 WHERE TRY_CAST(LocationID AS INTEGER) IS NOT NULL)
GROUP BY 1, 2
"""

# DuckDB reference for revenue_by_borough_payment.
REVENUE_BY_BOROUGH_PAYMENT_SQL = f"""
WITH pay(payment_id, payment_type) AS (VALUES (0, 'Flex_Fare_trip'), (1, 'Credit_card'), (2, 'Cash'),
     (3, 'No_charge'), (4, 'Dispute'), (5, 'Unknown'), (6, 'Voided_trip'))
SELECT t.year_month, s.borough AS start_borough, t.payment_id, any_value(pay.payment_type) AS payment_type,
       count(*) AS trips, sum(total_amount) AS revenue, avg(trip_distance_km) AS avg_distance_km
FROM {_MEASURED} t
LEFT JOIN {_BOROUGH} s ON s.location_id = t.pu_location_id
LEFT JOIN pay ON pay.payment_id = t.payment_id
GROUP BY 1, 2, 3
"""

# DuckDB reference for approx_heavy_routes (the exact counts).
APPROX_HEAVY_ROUTES_SQL = f"""
WITH c AS (SELECT year_month, pu_location_id, do_location_id, count(*) AS estimated_trips
           FROM {_CLEAN} GROUP BY 1, 2, 3)
SELECT year_month, pu_location_id, do_location_id, estimated_trips
FROM (SELECT *, sum(estimated_trips) OVER (PARTITION BY year_month) AS n FROM c)
WHERE estimated_trips >= 0.01 * n
"""

# DuckDB reference for zone_center_distance.
ZONE_CENTER_DISTANCE_SQL = """
WITH z AS (SELECT CAST(location_id AS INTEGER) AS id, (lat_min + lat_max) / 2 AS lat,
                  (lon_min + lon_max) / 2 AS lon
           FROM zone_bounds WHERE lat_min IS NOT NULL AND lat_max IS NOT NULL
             AND lon_min IS NOT NULL AND lon_max IS NOT NULL),
p AS (SELECT TRY_CAST(PULocationID AS INTEGER) AS pu, TRY_CAST(DOLocationID AS INTEGER) AS du,
             count(*) AS trips,
             avg(trip_distance) FILTER (WHERE trip_distance > 0 AND NOT lower(CAST(trip_distance AS VARCHAR)) LIKE '%nan')
               AS avg_reported_miles
      FROM trip_records GROUP BY 1, 2),
j AS (SELECT p.*, s.lat AS slat, s.lon AS slon, e.lat AS elat, e.lon AS elon
      FROM p JOIN z s ON s.id = p.pu JOIN z e ON e.id = p.du),
a AS (SELECT *, least(pow(sin(radians(elat - slat) / 2), 2)
                      + cos(radians(slat)) * cos(radians(elat)) * pow(sin(radians(elon - slon) / 2), 2),
                      1.0) AS h FROM j)
SELECT pu AS pu_location_id, du AS do_location_id, 3959.0 * 2 * atan2(sqrt(h), sqrt(1 - h)) AS center_miles,
       trips, avg_reported_miles
FROM a
"""

# DuckDB reference for validate_zone_reference.
VALIDATE_ZONE_REFERENCE_SQL = """
WITH l AS (SELECT TRY_CAST(LocationID AS INTEGER) AS id, count(*) AS n, min(Borough) AS borough
           FROM taxi_zones WHERE TRY_CAST(LocationID AS INTEGER) IS NOT NULL GROUP BY 1),
b AS (SELECT CAST(location_id AS INTEGER) AS id, lat_min, lat_max, lon_min, lon_max,
             coalesce(lat_min <= lat_max AND lon_min <= lon_max AND lat_min BETWEEN -90 AND 90
                      AND lat_max BETWEEN -90 AND 90 AND lon_min BETWEEN -180 AND 180
                      AND lon_max BETWEEN -180 AND 180 AND NOT lower(CAST(lat_min AS VARCHAR)) LIKE '%nan' AND NOT lower(CAST(lat_max AS VARCHAR)) LIKE '%nan'
                      AND NOT lower(CAST(lon_min AS VARCHAR)) LIKE '%nan' AND NOT lower(CAST(lon_max AS VARCHAR)) LIKE '%nan', false) AS ok
      FROM zone_bounds),
bc AS (SELECT id, count(*) AS n, bool_or(ok) AS has_box FROM b GROUP BY 1),
same AS (SELECT x.id, min(y.id) AS same_id FROM b x JOIN b y
           ON x.lat_min = y.lat_min AND x.lat_max = y.lat_max AND x.lon_min = y.lon_min
          AND x.lon_max = y.lon_max AND x.id <> y.id GROUP BY 1),
ids AS (SELECT id FROM l UNION SELECT id FROM bc)
SELECT ids.id AS location_id, coalesce(l.n, 0)::BIGINT AS lookup_rows, coalesce(bc.n, 0)::BIGINT AS box_rows,
       coalesce(bc.has_box, false) AS has_box, CAST(same.same_id AS INTEGER) AS same_box_as,
       CASE WHEN l.n = 1 THEN l.borough END AS borough
FROM ids LEFT JOIN l ON l.id = ids.id LEFT JOIN bc ON bc.id = ids.id LEFT JOIN same ON same.id = ids.id
"""

# DuckDB reference for assign_trip_ids: month-wide numbering by pickup time.
ASSIGN_TRIP_IDS_SQL = f"""
WITH n AS (
  SELECT year_month, pickup_time, record_id,
         row_number() OVER (PARTITION BY year_month
                            ORDER BY pickup_time, ((record_id % 64) + 64) % 64, record_id) AS trip_number
  FROM {_CLEAN})
SELECT year_month, 'trip_' || strftime(pickup_time, '%Y%m%d') || '_' || trip_number AS trip_id,
       trip_number, pickup_time, record_id
FROM n
"""

# DuckDB reference for derive_trip_features over the oldest monthly file.
DERIVE_TRIP_FEATURES_SQL = f"""
WITH n AS (
  SELECT *, row_number() OVER (PARTITION BY year_month
                               ORDER BY pickup_time, ((record_id % 64) + 64) % 64, record_id) AS trip_number
  FROM {_MEASURED})
SELECT record_id, trip_duration_sec, trip_distance_km,
       'trip_' || strftime(pickup_time, '%Y%m%d') || '_' || trip_number AS trip_id,
       'loc_' || pu_location_id AS start_geo_hash, 'loc_' || do_location_id AS end_geo_hash
FROM n WHERE year_month = (SELECT min(file_month) FROM trip_records)
"""


def zone_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stationary rank of zones over the graph of clean trips."""
    from tripstar.operators.graph import flow_rank
    return flow_rank(_clean(spark, data_dir))


def zone_hop_distance(spark: SparkSession, data_dir: str, start: int | None = None) -> DataFrame:
    """Fewest trip legs from a zone (by default the busiest pickup zone) to every zone."""
    from tripstar.operators.graph import hop_distance
    clean = _clean(spark, data_dir)
    if start is None:
        top = clean.groupBy("pu_location_id").count().orderBy(F.desc("count"), "pu_location_id").first()
        start = top[0] if top else 1
    return hop_distance(clean, start)


def _measured_all(spark: SparkSession, data_dir: str) -> tuple[DataFrame, str]:
    trips = tables.read_trips(spark, data_dir)
    return saved(clean_with_measures(spark, data_dir), "measured-trips"), tables.latest_file_month(trips)


def trip_duration_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted duration of the newest month's clean trips, learned on earlier months."""
    from tripstar.operators.learning import duration_model
    trips, latest = _measured_all(spark, data_dir)
    return duration_model(trips, latest)


def fare_amount_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted amount of the newest month's clean trips, learned on earlier months."""
    from tripstar.operators.learning import amount_model
    trips, latest = _measured_all(spark, data_dir)
    return amount_model(trips, latest)


def zone_hour_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly clean pickups per zone for the newest month, forecast from earlier weeks."""
    from tripstar.operators.learning import demand_forecast
    trips, latest = _measured_all(spark, data_dir)
    return demand_forecast(trips, latest)


def fare_anomaly_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean trips scored by how unusual their amount is; the top 1% flagged."""
    from tripstar.operators.learning import fare_anomalies
    return fare_anomalies(saved(clean_with_measures(spark, data_dir), "measured-trips"))

# DuckDB reference for busiest_hours_per_zone (ties at the cut go to the earlier hour).
BUSIEST_HOURS_PER_ZONE_SQL = f"""
WITH c AS (SELECT pu_location_id AS location_id, CAST(hour(pickup_time) AS INTEGER) AS hour, count(*) AS trips
           FROM {_CLEAN} GROUP BY 1, 2),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY location_id ORDER BY trips DESC, hour) AS INTEGER) AS rank
      FROM c)
SELECT location_id, hour, trips, rank FROM r WHERE rank <= 3
"""

# DuckDB reference for zone_hop_distance from the busiest pickup zone.
ZONE_HOP_DISTANCE_SQL = f"""
WITH RECURSIVE c AS {_CLEAN},
s AS (SELECT pu_location_id AS node FROM c GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1),
e AS (SELECT DISTINCT pu_location_id AS src, do_location_id AS dst FROM c WHERE pu_location_id <> do_location_id),
r(node, hops) AS (SELECT node, 0 FROM s
                  UNION SELECT e.dst, r.hops + 1 FROM r JOIN e ON e.src = r.node WHERE r.hops < 64)
SELECT CAST(node AS INTEGER) AS location_id, CAST(min(hops) AS INTEGER) AS hops FROM r GROUP BY 1
"""


def borough_flow_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly trips between borough pairs with each pair's share of its origin's trips."""
    return analytics.borough_flow_matrix(_clean(spark, data_dir), tables.read_zone_lookup(spark, data_dir))


# DuckDB reference for borough_flow_matrix.
BOROUGH_FLOW_MATRIX_SQL = f"""
WITH r AS (
  SELECT t.year_month, s.borough AS start_borough, e.borough AS end_borough, count(*) AS trip_count
  FROM {_CLEAN} t
  LEFT JOIN {_BOROUGH} s ON s.location_id = t.pu_location_id
  LEFT JOIN {_BOROUGH} e ON e.location_id = t.do_location_id
  GROUP BY ALL)
SELECT year_month, start_borough, end_borough, trip_count,
       trip_count / sum(trip_count) OVER (PARTITION BY year_month, start_borough) AS origin_share
FROM r
"""


def payment_method_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Card share of clean trips per pickup zone and month, against the month before."""
    return analytics.payment_method_shift(_clean(spark, data_dir))


# DuckDB reference for payment_method_shift.
PAYMENT_METHOD_SHIFT_SQL = f"""
WITH p AS (SELECT year_month, pu_location_id AS location_id, count(*) AS trips,
                  count(*) FILTER (WHERE payment_id = 1) AS card_trips,
                  count(*) FILTER (WHERE payment_id = 1) / count(*) AS card_share
           FROM {_CLEAN} GROUP BY 1, 2)
SELECT p.*, q.card_share AS prev_card_share, p.card_share - q.card_share AS share_change
FROM p LEFT JOIN p q
  ON q.location_id = p.location_id
 AND q.year_month = strftime(CAST(p.year_month || '-01' AS DATE) - INTERVAL 1 MONTH, '%Y-%m')
"""
