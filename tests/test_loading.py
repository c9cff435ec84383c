"""Loads, merges and report files are idempotent and replace only what they own."""

import datetime as dt
import os
import re
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from punctuality.config import Rules
from punctuality.plans import exports, history, reference_sql
from punctuality.sources import loading
from punctuality.sources.csv import read_csv, write_csv
from punctuality.sources.star import Star
from tests.compare import assert_same_rows, duck_rows, duckdb_over, spark_rows
from tests.star_builder import fact, make_star


def test_batch_load_quarantines_and_is_idempotent(spark, scratch):
    rows = [fact(), fact(dep_id=None), fact(date_key=-1), fact(date_key=None), fact(loaded=None)]
    rows[4] = rows[4][:12] + (None,)
    star = make_star(spark, rows)
    star.fact.write.parquet(f"{scratch}/raw")
    table = f"{scratch}/table"
    assert loading.read_loaded(spark, table).count() == loading.read_quarantine(spark, table).count() == 0
    first = loading.batch_load(spark, f"{scratch}/raw", star.dates, table).count()
    again = loading.batch_load(spark, f"{scratch}/raw", star.dates, table)
    assert first == again.count() == 1
    assert again.collect()[0].ServiceMonth == dt.date(2023, 11, 1)
    reasons = sorted(r.reason for r in loading.read_quarantine(spark, table).collect())
    assert reasons == ["missing_required", "missing_required", "unknown_day", "unknown_day"]


def test_batch_load_of_files_matches_sql_twice(spark, sf001, scratch):
    star = Star.load(spark, sf001)
    for _ in range(2):
        got = loading.batch_load(spark, f"{sf001}/timepoint_adherence.parquet", star.dates, f"{scratch}/t")
    names, want = duck_rows(duckdb_over(sf001), reference_sql("adherence_batch_load"))
    assert got.columns == names
    assert_same_rows(spark_rows(got), want)


def test_a_growing_folder_is_loaded_file_by_file(spark, scratch, monkeypatch):
    star, table, raw = make_star(spark, [fact()]), f"{scratch}/table", f"{scratch}/raw"
    os.makedirs(raw)

    def deliver(name, ids):
        """Put a file of departures with these ids in the folder, in place of one of the same name."""
        rows = spark.createDataFrame([fact(dep_id=i) for i in ids], star.fact.schema)
        written = tempfile.mkdtemp(dir=scratch)
        rows.coalesce(1).write.mode("append").parquet(written)
        part = next(f for f in os.listdir(written) if f.endswith(".parquet"))
        shutil.copy(f"{written}/{part}", f"{raw}/{name}")

    def load():
        return sorted(r.DepartureId for r in loading.batch_load(spark, raw, star.dates, table).collect())

    deliver("a b.parquet", [1, 2])
    assert load() == load() == [1, 2]
    deliver("c.parquet", [3])
    assert load() == [1, 2, 3]
    deliver("a b.parquet", [1, 4, 5])
    assert load() == load() == [1, 3, 4, 5]

    deliver("d.parquet", [6])
    written = loading._write_checked

    def fail_after_writing(*args):
        written(*args)
        raise OSError("made up: the run ends before its record is written")

    monkeypatch.setattr(loading, "_write_checked", fail_after_writing)
    with pytest.raises(OSError):
        load()
    assert loading.read_loaded(spark, table).count() == 4
    monkeypatch.setattr(loading, "_write_checked", written)
    assert load() == [1, 3, 4, 5, 6]


def test_merge_in_any_order_with_repeats_equals_one_merge(spark, sf001, scratch):
    fact_rows = loading.read_fact_files(spark, f"{sf001}/timepoint_adherence.parquet")
    batches = [fact_rows.where(F.pmod(F.col("DepartureId") + F.hour("LoadedAt"), F.lit(3)) == i) for i in range(3)]
    table = loading.LatestTable(spark, f"{scratch}/latest")
    for i in (2, 0, 2, 1, 0):
        merged = table.merge(batches[i])
    assert table.versions() == [1, 2, 3, 4, 5]
    assert table.snapshot(1).count() == batches[2].select("DepartureId").distinct().count()
    assert table.snapshot(3).count() == table.snapshot(2).count()
    _, want = duck_rows(duckdb_over(sf001), reference_sql("adherence_latest_merge"))
    assert_same_rows(spark_rows(merged), want)


def test_a_merge_rewrites_only_the_ranges_it_touches(spark, scratch):
    first = make_star(spark, [fact(dep_id=i) for i in range(1000)]).fact
    table = loading.LatestTable(spark, scratch)
    table.merge(first, rows_per_range=100)
    before = table.folders()
    assert len(before) == 10
    # A later version of one departure, a new one beside it and one with a greater id than all.
    later = dt.datetime(2023, 12, 1)
    rows = [fact(dep_id=205, v=77, loaded=later), fact(dep_id=207, v=1, loaded=dt.datetime(2000, 1, 1)), fact(dep_id=5000, v=78, loaded=later)]
    merged = table.merge(make_star(spark, rows).fact)
    after = table.folders()
    assert {key for key in after if after[key] != before.get(key)} == {2, 50}
    assert {r.DepartureId: r.DepartTimeVarianceSecs for r in merged.where("DepartTimeVarianceSecs != 0").collect()} == {205: 77, 5000: 78}
    assert (merged.count(), table.snapshot(1).count()) == (1001, 1000)
    plan = loading.merge_latest(first, make_star(spark, rows).fact)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange ") == 1, plan


def test_loaded_files_are_sorted_by_operator(spark, scratch):
    rows = [fact(user=i % 7, day=dt.date(2023, 10 + i % 2, 5)) for i in range(200)]
    star = make_star(spark, rows)
    star.fact.coalesce(1).write.parquet(f"{scratch}/raw")
    loaded = loading.batch_load(spark, f"{scratch}/raw", star.dates, f"{scratch}/table")
    for path in {r[0] for r in loaded.select(F.input_file_name()).collect()}:
        users = [r.UserKey for r in spark.read.parquet(path).collect()]
        assert users == sorted(users)


def test_later_version_with_null_variance_wins(spark):
    early = fact(dep_id=9, v=10, loaded=dt.datetime(2023, 11, 16))
    late = fact(dep_id=9, v=None, loaded=dt.datetime(2023, 11, 20))
    star = make_star(spark, [late, early, early])
    rows = loading.merge_latest(None, star.fact).collect()
    assert [(r.DepartureId, r.DepartTimeVarianceSecs) for r in rows] == [(9, None)]


def test_backfill_rerun_replaces_only_its_months(spark, sf001, scratch):
    star = Star.load(spark, sf001)
    out = f"{scratch}/backfill"
    before = {(r.period, r.UserReportLabel, r.LogonID): r.departures for r in history.write_backfill(star, out).collect()}
    halved = star.with_fact(star.fact.where(F.col("DepartureId") % 2 == 0))
    after = {(r.period, r.UserReportLabel, r.LogonID): r.departures
             for r in history.write_backfill(halved, out, months=["2023-11"]).collect()}
    nov = dt.date(2023, 11, 1)
    assert {k: v for k, v in after.items() if k[0] != nov} == {k: v for k, v in before.items() if k[0] != nov}
    assert sum(v for k, v in after.items() if k[0] == nov) < sum(v for k, v in before.items() if k[0] == nov)


def test_emptied_months_are_replaced_too(spark, scratch):
    october, november = fact(day=dt.date(2023, 10, 3)), fact()
    both, only_october, nothing = (make_star(spark, rows) for rows in ([october, november], [october], []))
    out = f"{scratch}/backfill"

    def months(star, chosen=None):
        return sorted((r.period.month, r.departures) for r in history.write_backfill(star, out, chosen).collect())

    assert months(both) == [(10, 1), (11, 1)]
    assert months(only_october, ["2023-11", "2023-11"]) == [(10, 1)]
    assert months(both, ["2023-11", "2023-11"]) == [(10, 1), (11, 1)]
    assert months(only_october) == [(10, 1)]
    assert months(nothing) == []

    stamped = f"{scratch}/stamped"
    assert exports.export_route_reports_by_month(both, stamped).count() == 2
    assert [r.file_name for r in exports.export_route_reports_by_month(only_october, stamped).collect()] == [
        "202310_Route_OTP.csv"]
    assert exports.export_route_reports_by_month(nothing, stamped).count() == 0


def test_club_tells_the_label_na_from_no_operator(spark, scratch):
    # Made-up operator whose label and badge are the text NA, beside departures of no known operator.
    star = make_star(spark, [fact(user=1), fact(user=None), fact(user=None)], users=[(1, "NA", "NA", "North", 1)])
    rows, path = exports.export_club(star, "2023-11", scratch, Rules(min_departures=1))
    assert [tuple(r)[:3] for r in rows.collect()] == [("NA", "NA", 1), (None, None, 2)]
    assert _text_of(path).splitlines()[1:] == ['"NA","NA",1,1,0,0,"100%"', 'NA,NA,2,2,0,0,"100%"']


def test_monthly_run_writes_two_stamped_files_and_reruns_in_place(spark, sf001, scratch):
    star = Star.load(spark, sf001)
    out = f"{scratch}/reports"
    files, cov = exports.monthly_run(star, "2023-12-05", out)
    exports.monthly_run(star, "2023-11-05", out)
    files_again, _ = exports.monthly_run(star, "2023-12-05", out)
    assert sorted(os.listdir(out)) == sorted(
        ["202310_Ninety_Percent_Club.csv", "202310_Route_OTP.csv", "202311_Ninety_Percent_Club.csv", "202311_Route_OTP.csv"]
    )
    assert sorted(map(tuple, files.collect())) == sorted(map(tuple, files_again.collect()))
    route_file = read_csv(spark, f"{out}/202311_Route_OTP.csv")
    assert route_file.columns == ["Route", "On-Time %", "Early %", "Late %"]
    assert route_file.collect()[-1]["Route"] == "TOTAL"
    assert cov.collect()[0].complete


def _text_of(folder):
    part = next(f for f in sorted(os.listdir(folder)) if f.startswith("part-"))
    return open(os.path.join(folder, part)).read()


def test_csv_styles_round_trip_quotes_and_nulls(spark, scratch):
    # Invented labels with a comma, quotes, blanks and a null, made up for this test.
    rows = [('Doe, "J"', "1001", 5), (None, None, 6), ("", " 7", 7)]
    df = spark.createDataFrame(rows, "Operator string, LogonID string, n long")
    schema = "Operator string, LogonID string, n long"
    write_csv(df, f"{scratch}/quoted.csv", style="quoted", single_file=True)
    write_csv(df, f"{scratch}/minimal.csv", style="minimal", single_file=True)
    quoted = [tuple(r) for r in read_csv(spark, f"{scratch}/quoted.csv", "quoted", schema).collect()]
    assert quoted == rows
    minimal = [tuple(r) for r in read_csv(spark, f"{scratch}/minimal.csv", "minimal", schema).collect()]
    assert minimal == [rows[0], rows[1], (None, " 7", 7)]
    assert _text_of(f"{scratch}/quoted.csv").splitlines() == [
        '"Operator","LogonID","n"', '"Doe, ""J""","1001",5', 'NA,NA,6', '""," 7",7']
    assert _text_of(f"{scratch}/minimal.csv").splitlines() == [
        "Operator,LogonID,n", '"Doe, ""J""",1001,5', ",,6", '"", 7,7']


def test_reports_over_a_loaded_table_prune_months(spark, sf001, scratch):
    from punctuality.plans import monthly

    star = Star.load(spark, sf001)
    loaded = star.with_fact(
        loading.batch_load(spark, f"{sf001}/timepoint_adherence.parquet", star.dates, f"{scratch}/t")
    )
    report = monthly.route_otp(loaded, "2023-11")
    plan = report._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PartitionFilters: \[[^\]]*isnotnull\(ServiceMonth", plan), plan
    assert_same_rows(spark_rows(report), spark_rows(monthly.route_otp(star, "2023-11")))


def test_monthly_run_by_day_offsets_can_span_two_months_or_none(spark, scratch):
    from punctuality.plans import monthly
    from tests.star_builder import calendar

    days = calendar(dt.date(2022, 12, 1), dt.date(2023, 5, 1))
    rows = [fact(day=dt.date(2023, 1, 15)), fact(day=dt.date(2023, 2, 15)), fact(day=dt.date(2023, 3, 2))]
    star = make_star(spark, rows, dates=days)
    both = monthly.system_otp(star, (dt.date(2023, 1, 1), dt.date(2023, 3, 1))).collect()[0]
    assert both.departures == 2
    out = f"{scratch}/runs"
    files, _ = exports.monthly_run(star, "2023-03-01", out, offsets=(30, 0))
    assert {r.file_name: r.data_rows for r in files.collect()} == {
        "202301_Ninety_Percent_Club.csv": 0, "202301_Route_OTP.csv": 2}
    files, _ = exports.monthly_run(star, "2023-03-31", out, offsets=(30, 0))
    assert {r.file_name: r.data_rows for r in files.collect()} == {
        "202303_Ninety_Percent_Club.csv": 0, "202303_Route_OTP.csv": 1}
    assert [tuple(r) for r in read_csv(spark, f"{out}/202303_Route_OTP.csv").collect()] == [("TOTAL", None, None, None)]
    files, _ = exports.monthly_run(star, "2023-03-05", out)
    assert {r.file_name: r.data_rows for r in files.collect()}["202302_Route_OTP.csv"] == 2
