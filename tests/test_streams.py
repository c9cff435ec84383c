"""Streams stopped and restarted part-way give the same final tables as one run."""

import os
import shutil

import duckdb
import pytest

from punctuality.plans import reference_sql
from punctuality.sources.star import Star
from punctuality.streaming import counters, ingest, sinks
from punctuality.streaming.sources import fact_stream
from tests.compare import assert_same_rows, duck_rows, duckdb_over, spark_rows

PARTS = 4


@pytest.fixture(scope="module", params=["load order", "any order"])
def arrivals(request, sf001, tmp_path_factory):
    """The fact split into files, in load order or so that each file spans all load times."""
    folder = tmp_path_factory.mktemp("arrivals")
    con = duckdb.connect()
    src = f"read_parquet('{sf001}/timepoint_adherence.parquet')"
    part = "ntile(4) OVER (ORDER BY LoadedAt) - 1" if request.param == "load order" else "coalesce(DepartureId, 0) % 4"
    files = []
    for i in range(PARTS):
        path = folder / f"part-{i}.parquet"
        con.execute(f"COPY (SELECT * EXCLUDE part FROM (SELECT *, {part} AS part FROM {src}) WHERE part = {i}) TO '{path}' (FORMAT parquet)")
        files.append(str(path))
    return files


def deliver(files, inbox, upto):
    """Copy the first ``upto`` files in, with increasing modification times so the
    stream sees them in load order."""
    for i, f in enumerate(files[:upto]):
        target = os.path.join(inbox, os.path.basename(f))
        if not os.path.exists(target):
            shutil.copy(f, target)
            os.utime(target, (1_700_000_000 + i, 1_700_000_000 + i))


def run_in_two_starts(spark, arrivals, scratch, build, start_stream, between=None):
    inbox = os.path.join(scratch, "inbox")
    os.makedirs(inbox)
    for upto in (2, PARTS, PARTS):
        deliver(arrivals, inbox, upto)
        stream = fact_stream(spark, inbox, max_files_per_trigger=1)
        sinks.run_to_end(start_stream(build(stream)))
        if between:
            between()


def expected(folder, name):
    return duck_rows(duckdb_over(folder), reference_sql(name))


def test_ingest_survives_restarts(spark, sf001, arrivals, scratch):
    star = Star.load(spark, sf001)
    table, ckpt = f"{scratch}/table", f"{scratch}/ckpt"
    run_in_two_starts(
        spark, arrivals, scratch, lambda s: ingest.with_service_month(star, s),
        lambda rows: sinks.append_to_files(rows, table, ckpt, ["ServiceMonth"]),
    )
    names, want = expected(sf001, "adherence_stream_ingest")
    got = ingest.read_ingested(spark, table)
    assert got.columns == names
    assert_same_rows(spark_rows(got), want)


def test_dedup_survives_restarts(spark, sf001, arrivals, scratch):
    table, ckpt = f"{scratch}/table", f"{scratch}/ckpt"
    run_in_two_starts(
        spark, arrivals, scratch, lambda s: s,
        lambda rows: ingest.store_versions(rows, table, ckpt),
    )
    _, want = expected(sf001, "stream_dedup_departures")
    assert_same_rows(spark_rows(ingest.read_versions(spark, table)), want)


def test_daily_route_counts_survive_restarts(spark, sf001, arrivals, scratch):
    star = Star.load(spark, sf001)
    table, ckpt = f"{scratch}/table", f"{scratch}/ckpt"
    keys = ["CalendarDate", "RouteFareboxID"]
    run_in_two_starts(
        spark, arrivals, scratch, lambda s: counters.daily_route_counts(star, s),
        lambda rows: sinks.update_rows(rows, table, ckpt, keys=keys, compact_every=2),
    )
    assert os.path.isdir(f"{table}/_compactions")
    _, want = expected(sf001, "stream_daily_route_counts")
    assert_same_rows(spark_rows(counters.read_daily_route_counts(spark, table)), want)


def test_operator_month_counts_survive_restarts(spark, sf001, arrivals, scratch):
    star = Star.load(spark, sf001)
    table, ckpt = f"{scratch}/table", f"{scratch}/ckpt"
    run_in_two_starts(
        spark, arrivals, scratch, lambda s: counters.operator_month_counts(star, s),
        lambda rows: sinks.update_rows(rows, table, ckpt),
        between=lambda: sinks.compact_update_log(spark, table, counters.MONTH_GROUP_KEYS),
    )
    _, want = expected(sf001, "stream_operator_month_counts")
    assert_same_rows(spark_rows(counters.read_month_counts(spark, table)), want)


def test_late_alerts_survive_restarts(spark, sf001, arrivals, scratch):
    star = Star.load(spark, sf001)
    run_in_two_starts(
        spark, arrivals, scratch, lambda s: s,
        lambda rows: counters.start_late_alerts(star, rows, f"{scratch}/alerts", min_departures=3, compact_every=2),
    )
    sql = reference_sql("stream_late_alerts").replace("departures >= 20", "departures >= 3")
    _, want = duck_rows(duckdb_over(sf001), sql)
    assert len(want) > 0
    assert_same_rows(spark_rows(counters.read_late_alerts(spark, f"{scratch}/alerts", min_departures=3)), want)
    emitted = [(r.RouteFareboxID, r.window_start) for r in counters.read_emitted_alerts(spark, f"{scratch}/alerts").collect()]
    assert len(emitted) == len(set(emitted)) > 0


def test_start_all_runs_every_stream_to_its_table(spark, sf001, arrivals, scratch):
    from punctuality.streaming import runner

    star = Star.load(spark, sf001)
    inbox = os.path.join(scratch, "inbox")
    os.makedirs(inbox)
    deliver(arrivals, inbox, PARTS)
    started = runner.start_all(star, inbox, f"{scratch}/streams", available_now=True)
    for query in started.values():
        sinks.run_to_end(query)
    _, want = expected(sf001, "stream_daily_route_counts")
    got = counters.read_daily_route_counts(spark, f"{scratch}/streams/daily_route_counts/table")
    assert_same_rows(spark_rows(got), want)
    assert spark.read.parquet(f"{scratch}/streams/ingest/table").count() == len(expected(sf001, "adherence_stream_ingest")[1])
