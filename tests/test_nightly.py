"""Figures taken in load by load equal those of all loads at once, and only touched months are written."""

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from punctuality.plans.nightly import NightlyFigures, loaded_on_other_days
from tests.compare import assert_same_rows, spark_rows
from tests.star_builder import fact, make_star

OCTOBER, NOVEMBER, DECEMBER = (dt.date(2023, month, 1) for month in (10, 11, 12))


def at(month: int, day: int) -> dt.datetime:
    return dt.datetime(2023, month, day, 3)


@pytest.fixture(scope="module")
def star(spark):
    """Made-up loads: repeats, late rows, a load of October and November, and one without base departures."""
    rows = [fact(v=v, day=dt.date(2023, 11, day), loaded=at(11, day + 1)) for day in (1, 2, 3) for v in (0, 0, 400)]
    rows += [fact(v=-90, day=dt.date(2023, 10, 31), loaded=at(11, 2)), fact(day=dt.date(2023, 10, 2), loaded=at(11, 4))]
    rows += [rows[0], rows[0], fact(pattern=2, loaded=at(11, 9)), fact(v=None, loaded=at(11, 9)), fact(date_key=-1, loaded=at(11, 9))]
    return make_star(spark, rows)


def loads(star):
    days = sorted(r[0] for r in star.fact.select(F.to_date("LoadedAt")).distinct().collect())
    return {day: star.with_fact(star.fact.where(F.to_date("LoadedAt") == F.lit(day))) for day in days}


def files(figures):
    return {month: sorted(os.listdir(folder)) for month, folder in figures.month_folders().items()}


def test_loads_in_any_order_with_repeats_equal_one_run(spark, star, scratch):
    whole = NightlyFigures(spark, f"{scratch}/whole")
    assert whole.figures().count() == 0
    assert whole.take_in(star) == [OCTOBER, NOVEMBER]
    expected = spark_rows(whole.figures())
    assert (dt.date(2023, 11, 2), NOVEMBER, 5, 5, 4, 0.8) in expected
    assert whole.take_in(star) == [] and len(whole.load_days()) == 4
    parts = list(loads(star).values())
    for seed in (1, 2):
        order = random.Random(seed).sample(parts, len(parts))
        nightly = f"{scratch}/order-{seed}"
        for part in [*order, order[0], star]:
            # A new object for each run: all that it knows comes from storage.
            NightlyFigures(spark, nightly).take_in(part)
        assert_same_rows(spark_rows(NightlyFigures(spark, nightly).figures()), expected)


def test_untouched_months_keep_their_files(spark, star, scratch):
    figures = NightlyFigures(spark, scratch)
    figures.take_in(star)
    before = files(figures)
    late = star.with_fact(make_star(spark, [fact(day=dt.date(2023, 12, 1), loaded=at(12, 2)), fact(loaded=at(12, 2))]).fact)
    assert figures.take_in(late) == [NOVEMBER, DECEMBER]
    after = files(figures)
    assert after[OCTOBER] == before[OCTOBER] and after[NOVEMBER] != before[NOVEMBER]


def test_a_load_delivered_again_can_replace_itself(spark, star, scratch):
    figures = NightlyFigures(spark, scratch)
    figures.take_in(star)
    fourth = dt.date(2023, 11, 4)
    # The corrected load has one November departure more and none of October.
    corrected = make_star(spark, [fact(day=dt.date(2023, 11, 3), loaded=at(11, 4)) for _ in range(4)])
    assert figures.take_in(corrected) == []
    assert figures.take_in(corrected, again=[fourth]) == [OCTOBER, NOVEMBER]
    rows = {(r.load_day, r.month): (r.added, r.departures) for r in figures.figures().collect()}
    assert rows[fourth, NOVEMBER] == (4, 12) and (fourth, OCTOBER) not in rows


def test_a_month_can_lose_all_its_departures(spark, scratch):
    figures = NightlyFigures(spark, scratch)
    figures.take_in(make_star(spark, [fact(day=dt.date(2023, 10, 2), loaded=at(11, 4))]))
    assert figures.take_in(make_star(spark, [fact(loaded=at(11, 4))]), again=[dt.date(2023, 11, 4)]) == [OCTOBER, NOVEMBER]
    assert [r.month for r in figures.figures().collect()] == [NOVEMBER]


def test_a_run_that_ends_before_its_record_is_not_seen(spark, star, scratch, monkeypatch):
    figures, parts = NightlyFigures(spark, scratch), loads(star)
    first, second, *_ = parts.values()
    figures.take_in(first)
    before, write = spark_rows(figures.figures()), NightlyFigures._write

    def fail_after_writing(*args):
        write(*args)
        raise OSError("made up: the run ends before its record is written")

    monkeypatch.setattr(NightlyFigures, "_write", fail_after_writing)
    with pytest.raises(OSError):
        figures.take_in(second)
    assert_same_rows(spark_rows(figures.figures()), before)
    monkeypatch.setattr(NightlyFigures, "_write", write)
    assert figures.take_in(second) == [NOVEMBER]


def test_recorded_loads_are_left_out_by_ranges(spark, star):
    days = [dt.date(2023, 11, day) for day in (2, 3, 9)]
    kept = star.fact.where(loaded_on_other_days(days))
    assert {r[0].day for r in kept.select("LoadedAt").collect()} == {4}
    assert str(loaded_on_other_days(days)).count("2023-11-0") == 3
