"""What changes between runs of one application shows in the next report."""

import os
import shutil

from pyspark.sql import functions as F

from punctuality.plans import history, monthly
from punctuality.sources.schemas import TABLES
from punctuality.sources.star import Star


def test_a_replaced_calendar_is_read_anew(spark, sf0001, scratch):
    folder = os.path.join(scratch, "star")
    os.mkdir(folder)
    for table in TABLES:
        shutil.copyfile(f"{sf0001}/{table}.parquet", f"{folder}/{table}.parquet")
    whole = monthly.system_otp(Star.load(spark, sf0001), "2023-11").collect()
    dates = spark.read.parquet(f"{sf0001}/dim_date.parquet")
    path = f"{folder}/dim_date.parquet"

    def put(days):
        days.toPandas().astype({"CalendarDate": "object"}).to_parquet(path, index=False)

    put(dates.where(F.dayofmonth("CalendarDate") <= 9))
    part = monthly.system_otp(Star.load(spark, folder), "2023-11").collect()
    put(dates)
    spark.catalog.refreshByPath(path)
    assert part != whole
    assert monthly.system_otp(Star.load(spark, folder), "2023-11").collect() == whole


def test_a_repeated_month_counts_once(spark, sf0001):
    star = Star.load(spark, sf0001)
    once = history.backfill_months(star, ["2023-11"]).collect()
    assert sorted(map(str, history.backfill_months(star, ["2023-11", "2023-11"]).collect())) == sorted(map(str, once))
