"""Hand-checked cases: class boundaries, filters, thresholds, rounding, ordering, empty input."""

# Operator names and badges in these cases are made up for the tests.

import datetime as dt

from pyspark.sql import functions as F

from punctuality.config import Rules
from punctuality.functions.formatting import percent_text
from punctuality.plans import audits, coverage, monthly
from tests.star_builder import fact, make_star

STRICT_DROP = Rules(rate_inclusive=False, unmatched="drop")


def system(star, rules=Rules()):
    return monthly.system_otp(star, "2023-11", rules).collect()[0]


def test_class_boundaries(spark):
    star = make_star(spark, [fact(v) for v in (-61, -60, -59, 0, 299, 300, 301, None)])
    row = system(star)
    assert (row.departures, row.early, row.on_time, row.late) == (7, 2, 3, 2)


def test_only_in_service_patterns_count(spark):
    star = make_star(spark, [fact(pattern=p) for p in (1, 2, 3, 99, None)])
    assert system(star).departures == 1


def test_month_is_half_open(spark):
    days = [dt.date(2023, 10, 31), dt.date(2023, 11, 1), dt.date(2023, 11, 30), dt.date(2023, 12, 1)]
    star = make_star(spark, [fact(day=d) for d in days])
    assert system(star).departures == 2


def test_unknown_day_key_is_not_in_any_month(spark):
    star = make_star(spark, [fact(date_key=-1), fact(date_key=None), fact()])
    assert system(star).departures == 1


def test_volume_boundary_of_the_club(spark):
    users = [(1, "A", "1", "N", 1), (2, "B", "2", "N", 1)]
    rows = [fact(user=1) for _ in range(674)] + [fact(user=2) for _ in range(675)]
    star = make_star(spark, rows, users=users)
    assert [r.Operator for r in monthly.club(star).collect()] == ["B"]


def test_rate_boundary_inclusive_and_strict(spark):
    users = [(1, "A", "1", "N", 1), (2, "B", "2", "N", 1), (3, "C", "3", "N", 1)]
    rows = []
    for user, on_time in ((1, 715), (2, 716), (3, 717)):
        rows += [fact(user=user, v=0) for _ in range(on_time)]
        rows += [fact(user=user, v=400) for _ in range(800 - on_time)]
    star = make_star(spark, rows, users=users)
    assert [r.Operator for r in monthly.club(star).collect()] == ["B", "C"]
    assert [r.Operator for r in monthly.club(star, "2023-11", STRICT_DROP).collect()] == ["C"]
    assert monthly.club(star).where("Operator = 'B'").collect()[0].OTP == "90%"


def test_groups_are_label_and_badge(spark):
    users = [(1, "Doe, J", "1", "N", 1), (2, "Doe, J", "2", "N", 1), (3, "Roe, K", "3", "N", 1),
             (4, "Roe, K", "3", "S", 1)]
    star = make_star(spark, [fact(user=u) for u in (1, 2, 3, 4)], users=users)
    rows = monthly.operator_otp(star).orderBy("UserReportLabel", "LogonID").collect()
    assert [(r.UserReportLabel, r.LogonID, r.departures) for r in rows] == [
        ("Doe, J", "1", 1), ("Doe, J", "2", 1), ("Roe, K", "3", 2)]


def test_total_is_pooled_not_averaged(spark):
    routes = [(1, 1, "One", "Local", dt.date(2020, 1, 1), None), (2, 2, "Two", "Local", dt.date(2020, 1, 1), None)]
    rows = [fact(route=1, v=0)] + [fact(route=2, v=400) for _ in range(3)]
    star = make_star(spark, rows, routes=routes)
    table = {r.Route: r.On_Time_Pct for r in monthly.route_export(star).collect()}
    assert table == {"1": "100%", "2": "0%", "TOTAL": "25%"}


def test_unknown_route_kept_or_dropped(spark):
    star = make_star(spark, [fact(route=1), fact(route=77), fact(route=None)])
    keep = {r.RouteFareboxID: r.departures for r in monthly.route_otp(star).collect()}
    assert keep == {10: 1, None: 2}
    assert system(star).departures == 3
    assert system(star, STRICT_DROP).departures == 1
    drop = monthly.route_otp(star, "2023-11", STRICT_DROP).collect()
    assert [(r.RouteFareboxID, r.departures) for r in drop] == [(10, 1)]


def test_unknown_operator_forms_a_null_group_that_can_join_the_club(spark):
    rows = [fact(user=None) for _ in range(700)]
    star = make_star(spark, rows)
    club = monthly.club(star).collect()
    assert [(r.Operator, r.LogonID, r.Actual_Departures) for r in club] == [(None, None, 700)]
    assert monthly.club(star, "2023-11", STRICT_DROP).count() == 0


def test_percent_rounds_half_to_even_on_the_ratio(spark):
    # x / 0.01 in doubles: 47/200 gives 23.499..., 109/200 gives exactly 54.5; x * 100 would
    # give 23.5 and 54.500...1 instead and round the other way.
    pairs = [(1, 8), (3, 8), (716, 800), (47, 200), (59, 200), (109, 200), (119, 200), (1, 0)]
    df = spark.createDataFrame(pairs, "a long, b long")
    ratio = F.try_divide(F.col("a").cast("double"), F.col("b").cast("double"))
    got = [r.p for r in df.select(percent_text(ratio).alias("p")).collect()]
    assert got == ["12%", "38%", "90%", "23%", "29%", "54%", "59%", None]


def test_route_order_numbers_then_null_then_total(spark):
    routes = [(1, 10, "Ten", "Local", dt.date(2020, 1, 1), None), (2, 2, "Two", "Local", dt.date(2020, 1, 1), None)]
    star = make_star(spark, [fact(route=1), fact(route=2), fact(route=None)], routes=routes)
    assert [r.Route for r in monthly.route_export(star).collect()] == ["2", "10", None, "TOTAL"]


def test_empty_month_gives_zero_counts_and_a_total(spark):
    star = make_star(spark, [fact(day=dt.date(2023, 10, 5))])
    row = system(star)
    assert (row.departures, row.on_time, row.on_time_rate) == (0, 0, None)
    assert [tuple(r) for r in monthly.route_export(star).collect()] == [("TOTAL", None, None, None)]
    assert monthly.club(star).count() == 0


def test_coverage_and_daily_volume(spark):
    days = [dt.date(2023, 11, d) for d in range(1, 31) if d != 17]
    star = make_star(spark, [fact(day=d) for d in days])
    cov = coverage.date_coverage(star, "2023-10", "2023-11").collect()
    assert [(r.month, r.days, r.days_with_data, r.complete) for r in cov] == [
        (dt.date(2023, 10, 1), 31, 0, False), (dt.date(2023, 11, 1), 30, 29, False)]
    assert cov[1].missing_days == [dt.date(2023, 11, 17)]
    vol = {r.CalendarDate: r.n for r in coverage.daily_volume(star, "2023-11-16", "2023-11-19").collect()}
    assert vol == {dt.date(2023, 11, 16): 1, dt.date(2023, 11, 17): 0, dt.date(2023, 11, 18): 1}


def test_report_periods_by_calendar_and_offsets(spark):
    star = make_star(spark, [fact()], dates=[(1, dt.date(2023, 3, 1), "Wednesday", "Weekday"),
                                             (2, dt.date(2024, 1, 5), "Friday", "Weekday")])
    rows = {r.as_of: r for r in audits.report_periods(star).collect()}
    march = rows[dt.date(2023, 3, 1)]
    assert (march.report_start, march.report_end) == (dt.date(2023, 2, 1), dt.date(2023, 3, 1))
    assert (march.a_earlier, march.a_start, march.a_end) == (dt.date(2022, 12, 1), dt.date(2023, 1, 1), dt.date(2023, 3, 1))
    january = rows[dt.date(2024, 1, 5)]
    assert (january.b_earlier, january.b_start, january.b_end) == (dt.date(2023, 11, 1), dt.date(2023, 11, 1), dt.date(2023, 12, 1))


def test_drilldown_flags_and_label_match(spark):
    users = [(1, "Doe, J", "1", "N", 1), (2, "doe, j", "2", "N", 1), (3, "Doe, J", "3", "N", 1)]
    star = make_star(spark, [fact(user=1, v=400), fact(user=2), fact(user=3, v=-100)], users=users)
    rows = monthly.operator_detail(star, "2023-11", "Doe, J").orderBy("LogonID").collect()
    assert [(r.LogonID, r.Late, r.Early, r.On_Time) for r in rows] == [("1", 1, 0, 0), ("3", 0, 1, 0)]


def test_repeated_rows_count_each_time(spark):
    row = fact(dep_id=5)
    star = make_star(spark, [row, row, row])
    assert system(star).departures == 3


def test_club_near_misses_by_rate_and_by_volume(spark):
    from punctuality.plans import service

    users = [(1, "A", "1", "N", 1), (2, "B", "2", "N", 1), (3, "C", "3", "N", 1), (4, "D", "4", "N", 1)]
    plan = {1: (700, 616), 2: (640, 608), 3: (500, 475), 4: (700, 660)}
    rows = []
    for user, (n, on_time) in plan.items():
        rows += [fact(user=user, v=0) for _ in range(on_time)]
        rows += [fact(user=user, v=400) for _ in range(n - on_time)]
    star = make_star(spark, rows, users=users)
    got = {r.UserReportLabel: (r.kind, r.departures_short) for r in service.club_near_misses(star).collect()}
    assert got == {"A": ("rate_short", 0), "B": ("volume_short", 35)}
