"""The command-line runner lists jobs and runs one."""

import os
import shutil

import pytest
from pyspark.sql import functions as F

from punctuality import __main__ as cli


def test_list_names_every_job(capsys):
    cli.main(["list"])
    names = capsys.readouterr().out.split()
    assert "route_otp_export" in names and "monthly_otp_report_run" in names
    assert "star_at" not in names and "fact_files" not in names


def test_run_writes_the_result(spark, sf0001, scratch):
    out = os.path.join(scratch, "system")
    cli.main(["run", "report_system_otp", "--star", sf0001, "--out", out])
    rows = spark.read.parquet(out).collect()
    assert len(rows) == 1 and rows[0].departures > 0


def test_another_month_and_run_date(spark, sf0001, scratch):
    for month in ("2023-11", "2023-10"):
        cli.main(["run", "report_system_otp", "--star", sf0001, "--month", month, "--out", f"{scratch}/{month}"])
    found = {m: spark.read.parquet(f"{scratch}/{m}").first() for m in ("2023-11", "2023-10")}
    assert found["2023-10"].departures > 0 and found["2023-10"] != found["2023-11"]
    cli.main(["run", "monthly_otp_report_run", "--star", sf0001, "--as-of", "2023-10-05", "--into", f"{scratch}/files"])
    assert sorted(os.listdir(f"{scratch}/files")) == ["202309_Ninety_Percent_Club.csv", "202309_Route_OTP.csv"]


def test_an_option_that_the_job_lacks_is_refused(capsys):
    with pytest.raises(SystemExit):
        cli.main(["run", "report_system_otp", "--star", "/nowhere", "--into", "/nowhere"])
    assert "takes no --into" in capsys.readouterr().err


def test_a_stream_goes_on_where_it_stopped(spark, sf0001, scratch):
    star, fact = f"{scratch}/star", "timepoint_adherence.parquet"
    os.mkdir(star)
    for name in os.listdir(sf0001):
        if name.startswith("dim_"):
            shutil.copyfile(f"{sf0001}/{name}", f"{star}/{name}")
    whole = spark.read.parquet(f"{sf0001}/{fact}")
    whole.where(F.col("DepartureId") % 2 == 0).coalesce(1).write.parquet(f"{scratch}/half")
    first = next(f for f in os.listdir(f"{scratch}/half") if f.endswith(".parquet"))
    shutil.copyfile(f"{scratch}/half/{first}", f"{star}/{fact}")
    run = ["run", "adherence_stream_ingest", "--star", star, "--into", f"{scratch}/stream"]
    cli.main([*run, "--out", f"{scratch}/one"])
    shutil.copyfile(f"{sf0001}/{fact}", f"{star}/timepoint_adherence_2.parquet")
    cli.main([*run, "--out", f"{scratch}/two"])
    half = spark.read.parquet(f"{scratch}/one").count()
    assert 0 < half < whole.count()
    assert spark.read.parquet(f"{scratch}/two").count() == half + whole.count()
