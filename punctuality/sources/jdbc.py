"""Extracting facts from a relational database over JDBC.

The day keys of the wanted months are read first, through a filtered query
on the date dimension. The fact is then read with one partition per day:
each partition's ``WHERE DateKey = k`` runs in the database, and only the
requested columns travel, so the geometry columns never leave it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from punctuality.functions.periods import add_months, month_start
from punctuality.sources.schemas import FACT_SCHEMA, GEOMETRY_COLUMNS


def jdbc_reader(spark: SparkSession, url: str, properties: dict | None = None):
    reader = spark.read.format("jdbc").option("url", url).option("preferTimestampNTZ", "true")
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    return reader


def day_keys_over_jdbc(
    spark: SparkSession, url: str, start: dt.date, end: dt.date, date_table: str = "dim_date",
    properties: dict | None = None,
) -> list[int]:
    """DateKeys of the days in ``[start, end)``, filtered by the database."""
    days = jdbc_reader(spark, url, properties).option("dbtable", date_table).load()
    days = days.where((F.col("CalendarDate") >= F.lit(start)) & (F.col("CalendarDate") < F.lit(end)))
    return sorted(int(r[0]) for r in days.select("DateKey").collect())


def extract_months(
    spark: SparkSession,
    url: str,
    month: str | dt.date,
    months_back: int = 1,
    fact_table: str = "timepoint_adherence",
    date_table: str = "dim_date",
    properties: dict | None = None,
    quote: str = '"',
) -> DataFrame:
    """Fact rows of ``month`` and the ``months_back`` months before it, without geometry.

    Rows with a null DateKey never match a day and are not read. ``quote``
    wraps the key column in the per-day predicates (ANSI double quotes by
    default, a backtick for MySQL).
    """
    end = add_months(month_start(month), 1)
    start = add_months(month_start(month), -months_back)
    keys = day_keys_over_jdbc(spark, url, start, end, date_table, properties)
    columns = [c for c in FACT_SCHEMA.fieldNames() if c not in GEOMETRY_COLUMNS]
    if not keys:
        return spark.createDataFrame([], FACT_SCHEMA).select(*columns)
    props = {**(properties or {}), "preferTimestampNTZ": "true"}
    fact = spark.read.jdbc(
        url, fact_table, predicates=[f"{quote}DateKey{quote} = {int(k)}" for k in keys], properties=props
    )
    return fact.select(
        *[F.col(c).cast(FACT_SCHEMA[c].dataType).alias(c) for c in columns]
    )
