"""Hand-checked cases of the planning reports and of club changes, on rows made up for the tests."""

import datetime as dt

from pyspark.sql import functions as F

from punctuality.config import Rules
from punctuality.plans import audits, history, planning
from tests.star_builder import fact, make_star

OCT, NOV = dt.date(2023, 10, 10), dt.date(2023, 11, 10)


def route(key, number, start=dt.date(2020, 1, 1)):
    return key, number, f"Route {number}", "Local", start, None


def at(hour, minute=0, day=NOV):
    return dt.datetime.combine(day, dt.time(hour, minute))


def test_effects_add_up_to_the_change(spark):
    plan = {(1, OCT): (3, 1), (1, NOV): (1, 1), (2, OCT): (2, 0), (None, NOV): (1, 3)}
    rows = [fact(v, day=day, route=key) for (key, day), (good, bad) in plan.items() for v in [0] * good + [400] * bad]
    star = make_star(spark, rows, routes=[route(1, 10), route(2, 20)])
    got = {r.RouteFareboxID: r for r in planning.otp_change_decomposition(star).collect()}
    assert {k: (r.departures_prev, r.departures, r.otp_prev, r.otp) for k, r in got.items()} == {
        10: (4, 2, 0.75, 0.5), 20: (2, 0, 1.0, None), None: (0, 4, None, 0.25)}
    assert abs(sum(r.rate_effect + r.mix_effect for r in got.values()) - (2 / 6 - 5 / 6)) < 1e-12
    assert got[20].rate_effect == got[None].rate_effect == 0
    assert planning.otp_change_decomposition(star, "2023-12").count() == 0


def test_change_of_a_route_is_net_of_the_others(spark):
    change = dt.date(2023, 11, 1)
    routes = [route(1, 10), route(2, 10, change), route(3, 20), route(4, 30), route(5, 30, change)]
    rows = [fact(0, day=OCT, route=1), fact(400, day=OCT, route=1), fact(0, day=NOV, route=2)]
    rows += [fact(0, day=OCT, route=3), fact(0, day=NOV, route=3), fact(400, day=NOV, route=3), fact(0, day=NOV, route=None)]
    got = {r.RouteFareboxID: tuple(r)[1:] for r in planning.service_change_impact(make_star(spark, rows, routes=routes)).collect()}
    assert got == {10: (change, 2, 1, 0.5, 1.0, -0.5, 1.0), 30: (change, 0, 0, None, None, -0.5, None)}
    assert planning.service_change_impact(make_star(spark, rows)).count() == 0


def test_retiming_takes_the_smallest_and_earlier_shift(spark):
    cases = {1: [0, 299], 2: [300, 359], 3: [-60], 4: [-120, -61, 540], 5: [-60, 300]}
    rows = [fact(v, order=order) for order, values in cases.items() for v in values]
    got = {r.TimepointOrder: tuple(r)[3:] for r in planning.schedule_retiming_advice(make_star(spark, rows)).collect()}
    for order, values in cases.items():
        hits = {s: sum(-60 < v - 60 * s < 300 for v in values) for s in range(-20, 21)}
        best = min(hits, key=lambda s: (-hits[s], abs(s), s))
        assert got[order] == (len(values), hits[0], best, hits[best])
    assert got[5][2] == -1


def test_late_trip_carries_its_delay_into_the_next(spark):
    def trip(key, begin, end, v_begin, v_end, user=1):
        return [fact(v_begin, trip=key, order=1, day=NOV, scheduled=begin, user=user), fact(v_end, trip=key, order=2, day=NOV, scheduled=end, user=user)]

    users = [(1, "Doe, J", "1001", "North", 1), (2, "Doe, J", " 1001", "North", 1), (3, "Roe, K", None, "North", 1)]
    rows = trip(1, at(8), at(9), 0, 600) + trip(2, at(9, 5), at(10), 240, 0, user=2) + trip(3, at(9, 30), at(11), 0, 0)
    rows += trip(4, at(12), at(13), 0, 300, user=3) + trip(5, at(13), at(14), 0, 0, user=3)
    got = planning.delay_carryover_between_trips(make_star(spark, rows, users=users)).collect()
    # Trip 3 starts before trip 2 ends, so only trips 1 and 2 form a pair; trips without a badge form none.
    assert [tuple(r) for r in got] == [(10, 1, 1, 300.0, 240.0)]


def test_overlapping_trips_of_one_badge(spark):
    spans = {1: (at(8), at(10)), 2: (at(9, 30), at(11, 30)), 3: (at(11, 30), at(12)), 4: (at(7), at(13))}
    rows = [fact(None, trip=key, scheduled=when, pattern=2) for key, span in spans.items() for when in span]
    got = {(r.trip_1, r.trip_2): (r.overlap_start, r.overlap_end) for r in audits.operator_double_logon(make_star(spark, rows)).collect()}
    assert got == {(1, 2): (at(9, 30), at(10)), (1, 4): spans[1], (2, 4): spans[2], (3, 4): spans[3]}


def test_positions_that_are_no_numbers_are_ignored(spark):
    star = make_star(spark, [fact(geom="POINT (10 50)"), fact(geom="POINT (10 50)"), fact(geom="nowhere")])
    positions = F.lit(" 10  50.001 ,10 50.003, x 1,,10,1 2 3")
    got = audits.timepoint_location_check(star.with_fact(star.fact.withColumn("CoordinateList", positions))).collect()
    assert [(r.TimepointGeom, r.departures, r.positions) for r in got] == [("POINT (10 50)", 2, 4)]
    assert abs(got[0].offset_m - 222.39) < 0.01
    assert audits.timepoint_location_check(star).count() == 0


def test_club_changes_and_trend_across_a_month_without_data(spark):
    users = [(1, "A", "1", "N", 1), (2, "B", "2", "N", 1)]
    september, december = dt.date(2023, 9, 5), dt.date(2023, 12, 5)
    # October has no departures at all; B leaves in December.
    rows = [fact(day=september, user=1), fact(day=NOV, user=1), fact(day=NOV, user=2), fact(day=december, user=1)]
    star, rules = make_star(spark, rows, users=users), Rules(min_departures=1)
    got = {(r.period.month, r.UserReportLabel, r.change) for r in history.club_changes(star, rules).collect()}
    assert got == {(9, "A", "joined"), (11, "A", "joined"), (11, "B", "joined"), (12, "B", "left")}
    trend = {(r.period.month, r.UserReportLabel): r.prev_otp for r in history.operator_monthly_trend(star).collect()}
    assert trend == {(9, "A"): None, (11, "A"): None, (11, "B"): None, (12, "A"): 1.0}
