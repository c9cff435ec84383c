"""Every report with a SQL statement gives the statement's rows, at sf0.01 and on odd tables."""

import pytest

from punctuality import jobs
from punctuality.plans import reference_sql, reports_with_sql
from tests.compare import assert_same_rows, duck_rows, duckdb_over, spark_rows

ORDERED = {
    "ninety_percent_club_export",
    "ninety_percent_club_strict_drop",
    "route_otp_export",
    "earlier_month_route_report",
    "report_daily_volume",
    "distinct_service_dates",
    "report_date_coverage",
    "system_otp_by_month",
    "otp_by_hour",
    "rolling_7day_system_otp",
    "timepoint_hotspots",
    "sort_operators",
    "sort_routes",
}
# A distance in metres magnifies the last digit of the mean positions in degrees.
TOLERANCE = {"timepoint_location_check": 1e-7}


@pytest.fixture(scope="module", params=["sf001", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize("report", reports_with_sql())
def test_report_matches_sql(spark, folder, report):
    job = getattr(jobs, report)
    df = job(spark, folder)
    names, want = duck_rows(duckdb_over(folder), reference_sql(report))
    assert df.columns == names
    assert_same_rows(spark_rows(df), want, ordered=report in ORDERED, tol=TOLERANCE.get(report, 1e-9))
