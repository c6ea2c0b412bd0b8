"""Physical plans: pushed filters, pruned scans, broadcasts, no Python and no single-task windows."""

from tripstar.plans import quality, reports


def _formatted(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


def test_monthly_report_scans_one_month_with_pruned_columns(spark, sf0001, capsys):
    text = _formatted(reports.top_routes(spark, sf0001, "2024-01"), capsys)
    assert "EqualTo(file_month,2024-01)" in text
    assert "GreaterThan(trip_distance,0.0)" in text
    trips_schema = [line for line in text.splitlines() if "ReadSchema" in line and "record_id" in line][0]
    for unused in ("VendorID", "store_and_fwd_flag", "tip_amount", "ehail_fee", "congestion_surcharge"):
        assert unused not in trips_schema
    assert "BroadcastHashJoin" in text


def test_no_python_in_hot_queries(spark, sf0001, capsys):
    for plan in (reports.top_routes, reports.derive_trip_features, quality.audit_cleaning):
        text = _formatted(plan(spark, sf0001), capsys)
        assert "EvalPython" not in text and "PythonUDF" not in text


def test_trip_numbering_never_funnels_rows_into_one_task(spark, sf0001, capsys):
    text = _formatted(reports.derive_trip_features(spark, sf0001), capsys)
    assert "SinglePartition" not in text
