"""Properties that hold for any input: classes partition measured departures,
route rows add up to the total, unknown-key handling only matters when keys
are unknown, and results do not depend on how the fact is partitioned."""

import datetime as dt

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from punctuality.config import Rules
from punctuality.functions.formatting import percent_text
from punctuality.plans import history, monthly
from punctuality.sources.star import Star
from tests.compare import assert_same_rows, spark_rows
from tests.star_builder import fact, make_star

DROP = Rules(unmatched="drop")


def test_classes_partition_every_report_row(spark, odd):
    star = Star.load(spark, odd)
    for df in (monthly.operator_otp(star), monthly.route_otp(star), history.route_otp_by_month(star)):
        bad = df.where(F.col("on_time") + F.col("early") + F.col("late") != F.col("departures"))
        assert bad.count() == 0


def test_route_rows_add_up_to_the_total(spark, odd):
    star = Star.load(spark, odd)
    table = history.route_otp_by_month(star)
    sums = table.groupBy("period", "is_total").agg(F.sum("departures").alias("n"), F.sum("late").alias("late"))
    by_period = {}
    for r in sums.collect():
        by_period.setdefault(r.period, {})[r.is_total] = (r.n, r.late)
    assert by_period and all(v[True] == v[False] for v in by_period.values())


def test_keep_equals_drop_when_every_key_matches(spark, sf001):
    star = Star.load(spark, sf001)
    known = star.fact.join(star.users.select("UserKey"), "UserKey", "left_semi").join(
        star.routes.select("RouteKey"), "RouteKey", "left_semi"
    )
    clean = star.with_fact(known.select(*star.fact.columns))
    for report in (monthly.operator_otp, monthly.route_otp, monthly.system_otp):
        assert_same_rows(spark_rows(report(clean, "2023-11")), spark_rows(report(clean, "2023-11", DROP)))


def test_results_do_not_depend_on_partitioning(spark, sf001):
    star = Star.load(spark, sf001)
    one = star.with_fact(star.fact.coalesce(1))
    many = star.with_fact(star.fact.repartition(17, "DepartureId"))
    for report in (monthly.route_export, monthly.operator_otp, history.club_history):
        assert_same_rows(spark_rows(report(one)), spark_rows(report(many)))


@settings(max_examples=25, deadline=None)
@given(st.lists(st.one_of(st.none(), st.integers(-4000, 4000)), min_size=0, max_size=40))
def test_system_counts_match_a_plain_count(spark, variances):
    star = make_star(spark, [fact(v) for v in variances])
    row = monthly.system_otp(star, "2023-11").collect()[0]
    measured = [v for v in variances if v is not None]
    assert row.departures == len(measured)
    assert row.early == sum(v <= -60 for v in measured)
    assert row.late == sum(v >= 300 for v in measured)
    assert row.on_time == sum(-60 < v < 300 for v in measured)


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 400), st.integers(1, 400)), min_size=1, max_size=30))
def test_percent_text_is_half_even_rounding_of_the_ratio_over_a_hundredth(spark, pairs):
    pairs = [(min(a, b), b) for a, b in pairs]
    df = spark.createDataFrame(pairs, "a long, b long")
    got = [r.p for r in df.select(percent_text(F.col("a").cast("double") / F.col("b").cast("double")).alias("p")).collect()]
    want = [f"{int(np.rint((a / b) / 0.01))}%" for a, b in pairs]
    assert got == want


def test_month_bounds_hold_at_year_end(spark):
    star = make_star(spark, [fact(day=dt.date(2023, 12, 31)), fact(day=dt.date(2023, 12, 1))])
    assert monthly.system_otp(star, "2023-12").collect()[0].departures == 2
