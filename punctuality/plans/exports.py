"""Report files: the club, the route report, drill-downs and the monthly run.

A report file is named after its month, ``<yyyyMM>_Ninety_Percent_Club.csv``
and ``<yyyyMM>_Route_OTP.csv``; Spark writes each as a folder of that name
holding one part file. Writing a month again replaces that month's files
and leaves every other month alone.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from punctuality.config import DEFAULT_RULES, Rules
from punctuality.functions.periods import (
    add_months,
    earlier_month,
    month_start,
    offset_range,
    period_label,
    report_month,
)
from punctuality.functions.formatting import percent_text
from punctuality.operators.month_counts import month_counts
from punctuality.plans import monthly
from punctuality.plans.history import route_otp_by_month
from punctuality.plans.coverage import date_coverage
from punctuality.sources.csv import MINIMAL, read_csv, write_csv
from punctuality.sources.star import Star
from punctuality.sources.stored import written_once

log = logging.getLogger(__name__)

CLUB_SUFFIX = "_Ninety_Percent_Club.csv"
ROUTE_SUFFIX = "_Route_OTP.csv"

RUN_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("period", T.DateType()),
        T.StructField("data_rows", T.LongType()),
    ]
)


def club_file_name(month: dt.date) -> str:
    return period_label(month) + CLUB_SUFFIX


def route_file_name(month: dt.date) -> str:
    return period_label(month) + ROUTE_SUFFIX


def _first_month(month: monthly.Month) -> dt.date:
    return month_start(month[0] if isinstance(month, tuple) else month)


def write_club(rows: DataFrame, month: monthly.Month, out_dir: str) -> tuple[str, int]:
    """Write a club report as the month's quoted CSV; returns the path and the number of rows."""
    path = f"{out_dir.rstrip('/')}/{club_file_name(_first_month(month))}"
    return path, write_csv(rows, path, style="quoted", labels=monthly.CLUB_LABELS, single_file=True)


def write_routes(rows: DataFrame, month: monthly.Month, out_dir: str, upper_case_header: bool = False) -> tuple[str, int]:
    """Write a route report as the month's minimal CSV; returns the path and the number of rows."""
    labels = monthly.ROUTE_LABELS_UPPER if upper_case_header else monthly.ROUTE_LABELS
    path = f"{out_dir.rstrip('/')}/{route_file_name(_first_month(month))}"
    return path, write_csv(rows, path, style="minimal", labels=labels, single_file=True)


def export_club(
    star: Star, month: monthly.Month, out_dir: str, rules: Rules = DEFAULT_RULES
) -> tuple[DataFrame, str]:
    """Write the club of ``month`` as a quoted CSV; returns the report's rows and the file path.

    The rows, one per member, stay cached: the fact is not read again for them.
    """
    rows = monthly.club(star, month, rules).persist()
    path, _ = write_club(rows, month, out_dir)
    return rows, path


def export_routes(
    star: Star,
    month: monthly.Month,
    out_dir: str,
    rules: Rules = DEFAULT_RULES,
    upper_case_header: bool = False,
) -> tuple[DataFrame, str]:
    """Write the route report of ``month`` with its TOTAL row; returns the rows as read
    back from the file and the path."""
    rows = monthly.route_export(star, month, rules)
    path, _ = write_routes(rows, month, out_dir, upper_case_header)
    return read_csv(star.spark, path, "minimal", schema=rows.schema.toDDL()), path


def export_earlier_month_routes(
    star: Star, as_of: str | dt.date, out_dir: str, rules: Rules = DEFAULT_RULES
) -> tuple[DataFrame, str]:
    """The route report for the month before the report month of a run on ``as_of``."""
    return export_routes(star, earlier_month(as_of), out_dir, rules)


def export_operator_detail(
    star: Star,
    month: str | dt.date,
    path: str,
    label: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Write one operator label's classified departures as CSV, in parallel."""
    rows = monthly.operator_detail(star, month, label, rules)
    write_csv(rows, path, style="minimal")
    return rows


def export_all_operator_details(
    star: Star, month: str | dt.date, out_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Write every operator's classified departures, one folder per LogonID.

    Rows are gathered by badge before the write, and adaptive execution splits
    a busy badge by its size, so no task writes all rows of a large one.
    """
    rows = monthly.operator_detail_all(star, month, rules)
    write_csv(rows.hint("rebalance", "LogonID"), out_dir, style="minimal", partition_by=["LogonID"])
    return rows


def monthly_run(
    star: Star,
    as_of: str | dt.date,
    out_dir: str,
    rules: Rules = DEFAULT_RULES,
    offsets: tuple[int, int] | None = None,
) -> tuple[DataFrame, DataFrame]:
    """The whole monthly run for a run date, with a single pass over the fact.

    Picks the calendar month before ``as_of``'s month, checks that every day
    of it has data (a gap is logged, never raised), writes the club and
    route files, and returns one row per written file together with the
    coverage rows.

    ``offsets=(s, e)`` picks the period by day offsets instead: from the
    month containing ``as_of - s`` days up to the month containing
    ``as_of - e`` days, which can be empty or longer than a month. Files are
    stamped with the period's first month.
    """
    as_of = as_of if isinstance(as_of, dt.date) else dt.date.fromisoformat(str(as_of))
    if offsets is None:
        m = report_month(as_of)
        start, end = m, add_months(m, 1)
    else:
        start, end = offset_range(as_of, offsets[0], offsets[1])
        m = start
    period, last = (start, end), max(start, add_months(end, -1))
    # An empty period is checked for coverage all the same, by its first month.
    counts = written_once(month_counts(star, (start, add_months(last, 1)), rules), "month-counts")
    coverage = date_coverage(star, start, last, counts)
    for row in coverage.collect():
        if not row.complete:
            log.warning("%s: %d of %d days have data; missing %s", row.month,
                        row.days_with_data, row.days, row.missing_days)
    counts = counts if start < end else counts.limit(0)
    _, members = write_club(monthly.club(star, period, rules, counts), m, out_dir)
    _, routes = write_routes(monthly.route_export(star, period, rules, counts), m, out_dir)
    files = [(club_file_name(m), m, members), (route_file_name(m), m, routes)]
    return star.spark.createDataFrame(files, RUN_SCHEMA), coverage


def csv_round_trip(df: DataFrame, path: str, style: str) -> DataFrame:
    """Write ``df`` as CSV; returns the file read back with the same column types.

    A quoted file does not come back whole (see :func:`read_csv`), so for that
    style the rows themselves are returned.
    """
    write_csv(df, path, style=style)
    return df if style == "quoted" else read_csv(df.sparkSession, path, style, schema=df.schema.toDDL())


def export_route_reports_by_month(
    star: Star, out_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Write the route report of every month with base departures, one stamped file per month,
    in a single job, and return one row per file: file_name, period and data_rows.

    A rerun replaces all files in ``out_dir``, so a month that has lost its
    departures loses its file.
    """
    table = route_otp_by_month(star, rules)
    shown = table.select(
        F.concat(F.date_format("period", "yyyyMM"), F.lit(ROUTE_SUFFIX)).alias("file_name"),
        "is_total",
        "RouteFareboxID",
        F.when(F.col("is_total"), F.lit("TOTAL")).otherwise(F.col("RouteFareboxID").cast("string")).alias("Route"),
        percent_text(F.col("on_time_rate")).alias("On-Time %"),
        percent_text(F.col("early_rate")).alias("Early %"),
        percent_text(F.col("late_rate")).alias("Late %"),
    )
    ordered = shown.repartition("file_name").sortWithinPartitions(
        "file_name", "is_total", F.asc_nulls_last("RouteFareboxID")
    )
    (
        ordered.drop("is_total", "RouteFareboxID")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .options(**MINIMAL)
        .partitionBy("file_name")
        .csv(out_dir)
    )
    written = read_csv(star.spark, out_dir, "minimal", schema=ordered.drop("is_total", "RouteFareboxID").schema.toDDL())
    return written.groupBy("file_name").agg(F.count(F.lit(1)).alias("data_rows")).select(
        "file_name",
        F.to_date(F.concat(F.substring("file_name", 1, 6), F.lit("01")), "yyyyMMdd").alias("period"),
        "data_rows",
    )
