"""Physical plans: dimensions are broadcast, facts are pruned, and batch reports
stay on the JVM."""

import pytest

from punctuality import jobs

BATCH_REPORTS = [
    "report_operator_otp", "report_route_otp", "report_system_otp", "route_report_with_total",
    "ninety_percent_club_export", "route_otp_by_month", "club_history", "exact_variance_quantiles_by_route",
    "otp_route_service_type_cube", "duplicate_departure_audit", "latest_version_route_report",
    "delay_change_along_trip", "star_integrity_report",
]


def executed(df):
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", BATCH_REPORTS)
def test_no_python_and_no_geometry_read(spark, sf001, name):
    plan = executed(getattr(jobs, name)(spark, sf001))
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert python_node not in plan
    assert "CoordinateList" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


@pytest.mark.parametrize("name", ["report_operator_otp", "report_route_otp", "route_report_with_total", "classified_departures"])
def test_month_reports_push_the_day_keys_into_the_scan_and_broadcast_dimensions(spark, sf001, name):
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    try:
        plan = executed(getattr(jobs, name)(spark, sf001))
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert "PushedFilters: [In(DateKey" in plan
    assert "IsNotNull(DepartTimeVarianceSecs)" in plan
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
