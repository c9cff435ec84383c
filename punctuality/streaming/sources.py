"""Fact files read as a stream, and the stream's base departures.

``LoadedAt``, the moment a row reached the warehouse, is a wall-clock time
without zone and is compared as such. Dimensions are static DataFrames joined
to every micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from punctuality.config import DEFAULT_RULES, Rules
from punctuality.functions.classify import VARIANCE, class_flags
from punctuality.operators.joins import join_dimension
from punctuality.sources.schemas import FACT_SCHEMA
from punctuality.sources.star import Star


def fact_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of fact rows from Parquet files under ``path`` (a folder or a glob)."""
    reader = spark.readStream.schema(FACT_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def stream_base_departures(star: Star, stream: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Streamed rows on a ``dim_date`` day, of an in-service pattern, with a measured variance."""
    days = star.dates.select(
        "DateKey", "CalendarDate", F.trunc("CalendarDate", "month").alias("period")
    )
    rows = join_dimension(stream.where(F.col(VARIANCE).isNotNull()), days, "DateKey", "inner")
    patterns = star.patterns.where(F.col("DeadheadInd") == 0).select("PatternKey")
    rows = join_dimension(rows, patterns, "PatternKey", "left_semi")
    return rows.withColumns(class_flags(rules))


def with_route(star: Star, rows: DataFrame) -> DataFrame:
    return join_dimension(rows, star.routes.select("RouteKey", "RouteFareboxID"), "RouteKey", "left")


def with_operator(star: Star, rows: DataFrame) -> DataFrame:
    users = star.users.select("UserKey", "UserReportLabel", "LogonID")
    return join_dimension(rows, users, "UserKey", "left")
