"""Calendar helpers: months, run dates and day spines."""

import datetime as dt

from pyspark.sql import functions as F

from punctuality.functions import periods


def test_month_helpers():
    assert periods.month_start("2023-11") == dt.date(2023, 11, 1)
    assert periods.month_start("2023-11-17") == dt.date(2023, 11, 1)
    assert periods.month_bounds("2023-12") == (dt.date(2023, 12, 1), dt.date(2024, 1, 1))
    assert periods.add_months(dt.date(2023, 1, 31), -1) == dt.date(2022, 12, 1)
    assert periods.report_month("2023-12-05") == dt.date(2023, 11, 1)
    assert periods.earlier_month("2023-01-05") == dt.date(2022, 11, 1)
    assert periods.period_label(dt.date(2023, 7, 1)) == "202307"


def test_day_spine_is_empty_for_reversed_or_equal_bounds(spark):
    df = spark.createDataFrame(
        [(dt.date(2023, 2, 1), dt.date(2023, 3, 1)), (dt.date(2023, 3, 1), dt.date(2023, 3, 1)),
         (dt.date(2023, 3, 5), dt.date(2023, 3, 1))],
        "start date, end date",
    )
    sizes = [r.n for r in df.select(F.size(periods.day_spine(F.col("start"), F.col("end"))).alias("n")).collect()]
    assert sizes == [28, 0, 0]


def test_offsets_and_labels_as_columns(spark):
    df = spark.createDataFrame([(dt.date(2023, 3, 1),)], "as_of date")
    row = df.select(
        periods.month_floor_after_offset(F.col("as_of"), 30).alias("a_start"),
        periods.calendar_months_back(F.col("as_of"), 1).alias("report_start"),
        periods.period_label_col(F.col("as_of"), "_Route_OTP.csv").alias("name"),
    ).collect()[0]
    assert (row.a_start, row.report_start, row.name) == (dt.date(2023, 1, 1), dt.date(2023, 2, 1), "202303_Route_OTP.csv")
