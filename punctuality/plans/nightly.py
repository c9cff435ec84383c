"""On-time figures per month, kept up to date load by load.

A load is all fact rows that reached the warehouse on one day. Taking one in reads
only its own rows. They are counted per service month, and only the months
that the load has rows of are written anew, from their earlier figures and the
new counts. The figures also log how each load changed a month's rate.

Every run writes a folder of its own and is recorded last, in one small file.
Readers follow the record, so a run that ended half-way is not seen, and the
next one takes its loads in again.
"""

from __future__ import annotations

import datetime as dt
import time
import uuid
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from punctuality.config import DEFAULT_RULES, Rules
from punctuality.functions.classify import VARIANCE, class_flags
from punctuality.operators.base import in_service
from punctuality.operators.counts import with_otp
from punctuality.operators.joins import join_dimension
from punctuality.sources.star import Star
from punctuality.sources.stored import read_stored

COUNT_SCHEMA = "load_day date, DateKey long, PatternKey long, departures long, on_time long"
FIGURE_SCHEMA = "load_day date, month date, added long, added_on_time long, departures long, on_time long"
RUN_SCHEMA = "run string, taken_at long, load_days array<date>, months array<date>, emptied array<date>"


def loaded_on_other_days(days: Iterable[dt.date]) -> Column:
    """Rows loaded on none of ``days``, as ranges of LoadedAt that file statistics can be tested against."""
    ranges: list[list[dt.date]] = []
    for day in sorted(days):
        if ranges and ranges[-1][1] == day:
            ranges[-1][1] += dt.timedelta(days=1)
        else:
            ranges.append([day, day + dt.timedelta(days=1)])
    other = F.col("LoadedAt").isNotNull()
    for first, after in ranges:
        begin, end = (F.lit(day.isoformat()).cast("timestamp_ntz") for day in (first, after))
        other &= (F.col("LoadedAt") < begin) | (F.col("LoadedAt") >= end)
    return other


class NightlyFigures:
    """The figures stored at ``path``; one run at a time may take in loads."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _runs(self) -> list[Row]:
        """One short row for each run so far, oldest first."""
        return sorted(read_stored(self.spark, f"{self.path}/runs", RUN_SCHEMA).collect(), key=lambda run: run.taken_at)

    def load_days(self) -> set[dt.date]:
        """The loads taken in so far."""
        return {day for run in self._runs() for day in run.load_days}

    def month_folders(self) -> dict[dt.date, str]:
        """Where each month's newest figures are."""
        newest = {}
        for run in self._runs():
            newest |= {month: f"{self.path}/figures/{run.run}/folder={month}" for month in run.months}
            for month in run.emptied:
                newest.pop(month, None)
        return newest

    def _stored(self, folders: Iterable[str]) -> DataFrame:
        folders = list(folders)
        return self.spark.read.schema(FIGURE_SCHEMA).parquet(*folders) if folders else self.spark.createDataFrame([], FIGURE_SCHEMA)

    def figures(self) -> DataFrame:
        """Per load and month: the base departures it added, and the month's counts and rate after it."""
        rows = self._stored(self.month_folders().values())
        return with_otp(rows).select("load_day", "month", "added", "departures", "on_time", "otp")

    def take_in(self, star: Star, again: Iterable[dt.date] = (), rules: Rules = DEFAULT_RULES) -> list[dt.date]:
        """Take in the loads of ``star`` that are not recorded yet; returns the months that changed.

        A load delivered once more is left out, unless ``again`` names its day:
        then it takes the place of what that day had before. Loads may come in any order.
        """
        run, again = uuid.uuid4().hex, set(again)
        rows = star.fact.where(loaded_on_other_days(self.load_days() - again)).withColumns(class_flags(rules))
        counted = rows.groupBy(F.to_date("LoadedAt").alias("load_day"), "DateKey", "PatternKey").agg(
            F.count(VARIANCE).alias("departures"), F.count_if("is_on_time").alias("on_time")
        )
        counted.write.parquet(f"{self.path}/counts/{run}")
        counted = self.spark.read.schema(COUNT_SCHEMA).parquet(f"{self.path}/counts/{run}")
        days = {row.load_day for row in counted.select("load_day").distinct().collect()}
        if not days:
            return []
        months = star.dates.select("DateKey", F.trunc("CalendarDate", "month").alias("month"))
        added = (
            join_dimension(in_service(star, counted.where("departures > 0")), months, "DateKey", "inner")
            .groupBy("load_day", "month")
            .agg(F.sum("departures").alias("added"), F.sum("on_time").alias("added_on_time"))
        )
        touched = {row.month for row in added.select("month").distinct().collect()}
        folders = self.month_folders()
        replaced = F.col("load_day").isin(sorted(days & again))
        if days & again:
            touched |= {row.month for row in self._stored(folders.values()).where(replaced).select("month").distinct().collect()}
        written = self._write(added, [folders[month] for month in touched if month in folders], ~replaced, run)
        record = (run, time.time_ns(), sorted(days), sorted(written), sorted(touched - written))
        self.spark.createDataFrame([record], RUN_SCHEMA).coalesce(1).write.mode("append").parquet(f"{self.path}/runs")
        return sorted(touched)

    def _write(self, added: DataFrame, earlier: list[str], kept: Column, run: str) -> set[dt.date]:
        """Write the touched months' figures; returns the months that have any."""
        before = self._stored(earlier).where(kept).select("load_day", "month", "added", "added_on_time")
        # A month has one row per load, so its window stays small.
        so_far = Window.partitionBy("month").orderBy("load_day")
        rows = before.unionByName(added).withColumns(
            {"departures": F.sum("added").over(so_far), "on_time": F.sum("added_on_time").over(so_far), "folder": F.col("month")}
        )
        target = f"{self.path}/figures/{run}"
        rows.write.partitionBy("folder").parquet(target)
        return {row.month for row in read_stored(self.spark, target, FIGURE_SCHEMA).select("month").distinct().collect()}
