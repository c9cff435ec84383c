"""What the plans read and shuffle once tables outgrow a broadcast."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from punctuality import jobs
from punctuality.operators.month_counts import month_counts
from punctuality.plans import coverage, exports, monthly, trips
from punctuality.sources.star import Star
from tests.compare import assert_same_rows, spark_rows


def plan_of(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


@pytest.fixture()
def settings(spark):
    """Sets Spark options for one test."""
    before = {}

    def put(**options):
        for name, value in options.items():
            name = f"spark.sql.{name.replace('__', '.')}"
            before[name] = spark.conf.get(name, None)
            spark.conf.set(name, value)

    yield put
    for name, value in before.items():
        spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def test_latest_versions_filter_the_scan_by_the_months_keys(spark, sf001, settings):
    star = Star.load(spark, sf001)
    reports = [trips.latest_version_route_report, trips.delay_change_along_trip]
    expected = [spark_rows(report(star, "2023-11")) for report in reports]
    settings(autoBroadcastJoinThreshold="-1", optimizer__runtime__bloomFilter__applicationSideScanSizeThreshold="0")
    for report, rows in zip(reports, expected, strict=True):
        found = report(star, "2023-11")
        assert "might_contain" in plan_of(found)
        assert_same_rows(spark_rows(found), rows)


def test_reports_from_shared_counts_do_not_read_the_fact(spark, sf001, scratch):
    star = Star.load(spark, sf001)
    month_counts(star, "2023-11").write.parquet(f"{scratch}/counts")
    counts = spark.read.parquet(f"{scratch}/counts")
    for report in (monthly.operator_otp, monthly.route_otp, monthly.system_otp, monthly.club, monthly.route_export):
        shared = report(star, "2023-11", counts=counts)
        assert "ScheduledDepartTime" not in plan_of(shared)
        assert_same_rows(spark_rows(shared), spark_rows(report(star, "2023-11")))
    shared = coverage.date_coverage(star, "2023-11", "2023-11", counts)
    assert_same_rows(spark_rows(shared), spark_rows(coverage.date_coverage(star, "2023-11", "2023-11")))


def test_a_monthly_run_reads_the_fact_once(spark, sf001, scratch):
    star = Star.load(spark, sf001)
    read = spark.sparkContext.accumulator(0)

    def seen(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    november = star.fact.where(F.col("DateKey").isin([r.DateKey for r in star.dates.where("CalendarDate BETWEEN '2023-11-01' AND '2023-11-30'").collect()]))
    counted = star.with_fact(november.mapInArrow(seen, november.schema))
    exports.monthly_run(counted, "2023-12-05", scratch)
    assert read.value == november.count()


def test_a_drill_down_pushes_the_operators_keys(spark, sf001):
    star = Star.load(spark, sf001)
    detail = monthly.operator_detail(star, "2023-11")
    plan = detail._jdf.queryExecution().executedPlan().toString()
    assert "UserKey" in plan.split("PushedFilters: [")[1].split("ReadSchema")[0]
    assert detail.select("UserReportLabel").distinct().count() == 1


def test_a_projection_goes_on_to_later_days(spark, sf001, scratch):
    for through in ("2023-11-10", "2023-11-15", "2023-11-12"):
        found = jobs.club_month_to_date_projection(spark, sf001, through, into=f"{scratch}/kept")
        fresh = jobs.club_month_to_date_projection(spark, sf001, through)
        assert found.agg(F.max("month")).first()[0] == dt.date(2023, 11, 1)
        assert_same_rows(spark_rows(found), spark_rows(fresh))
