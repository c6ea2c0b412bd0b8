"""Each report against DuckDB SQL over the same Parquet tables."""

import pytest

from tripstar.operators import cleaning, drift
from tripstar.plans import quality, reports

from .oracle import assert_same, duck

CASES = [
    (quality.clean_trips, cleaning.CLEAN_MONTH_SQL),
    (quality.deduplicate_trips, cleaning.DEDUPLICATE_TRIPS_SQL),
    (quality.audit_cleaning, cleaning.AUDIT_CLEANING_SQL),
    (quality.rejected_trip_reasons, cleaning.REJECTED_TRIP_REASONS_SQL),
    (quality.monthly_quality_trend, cleaning.MONTHLY_QUALITY_TREND_SQL),
    (quality.late_arrival_report, cleaning.LATE_ARRIVAL_REPORT_SQL),
    (quality.vendor_quality_breakdown, cleaning.VENDOR_QUALITY_BREAKDOWN_SQL),
    (reports.derive_trip_features, reports.DERIVE_TRIP_FEATURES_SQL),
    (reports.assign_trip_ids, reports.ASSIGN_TRIP_IDS_SQL),
    (reports.route_stats, reports.ROUTE_STATS_SQL),
    (reports.top_routes, reports.TOP_ROUTES_SQL),
    (reports.trip_summary_by_month, reports.TRIP_SUMMARY_BY_MONTH_SQL),
    (reports.daily_trip_counts, reports.DAILY_TRIP_COUNTS_SQL),
    (reports.zone_flow_balance, reports.ZONE_FLOW_BALANCE_SQL),
    (reports.payment_mix_by_month, reports.PAYMENT_MIX_BY_MONTH_SQL),
    (reports.hourly_demand_profile, reports.HOURLY_DEMAND_PROFILE_SQL),
    (reports.average_speed_by_hour, reports.AVERAGE_SPEED_BY_HOUR_SQL),
    (reports.zone_pickup_rank, reports.ZONE_PICKUP_RANK_SQL),
    (reports.route_month_over_month, reports.ROUTE_MONTH_OVER_MONTH_SQL),
    (reports.unmatched_zone_report, reports.UNMATCHED_ZONE_REPORT_SQL),
    (reports.revenue_by_borough_payment, reports.REVENUE_BY_BOROUGH_PAYMENT_SQL),
    (reports.approx_heavy_routes, reports.APPROX_HEAVY_ROUTES_SQL),
    (reports.zone_center_distance, reports.ZONE_CENTER_DISTANCE_SQL),
    (reports.validate_zone_reference, reports.VALIDATE_ZONE_REFERENCE_SQL),
    (reports.borough_flow_matrix, reports.BOROUGH_FLOW_MATRIX_SQL),
    (reports.payment_method_shift, reports.PAYMENT_METHOD_SHIFT_SQL),
    (reports.busiest_hours_per_zone, reports.BUSIEST_HOURS_PER_ZONE_SQL),
    (reports.zone_hop_distance, reports.ZONE_HOP_DISTANCE_SQL),
    (reports.publish_trip_extract, reports.PUBLISH_TRIP_EXTRACT_SQL),
    (reports.daily_zone_slowdown, reports.DAILY_ZONE_SLOWDOWN_SQL),
    (reports.monthly_feed_drift, drift.FEED_DRIFT_SQL),
]


@pytest.mark.parametrize("plan,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_matches_reference_sql(spark, data_root, folder, plan, sql):
    data_dir = str(data_root / folder)
    assert_same(plan(spark, data_dir), duck(data_dir), sql, rel=1e-6)
