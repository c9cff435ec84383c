"""Streaming ingestion of fact files.

``with_service_month`` prepares every arriving fact row, unchanged, for a
table partitioned by service month. ``store_versions`` keeps each version
(DepartureId, LoadedAt) once, in whatever order files arrive. Copies of a
version share its ``LoadedAt``, so the versions are stored by load day and a
micro-batch is compared only with the stored days that it touches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from punctuality.operators.joins import join_dimension
from punctuality.sources.schemas import FACT_SCHEMA
from punctuality.sources.star import Star
from punctuality.sources.stored import read_stored
from punctuality.streaming.sinks import start_batches

VERSION = ("DepartureId", "LoadedAt")
STORED_SCHEMA = T.StructType(
    [*FACT_SCHEMA.fields, T.StructField("batch_id", T.LongType()), T.StructField("load_day", T.DateType())]
)


def with_service_month(star: Star, stream: DataFrame) -> DataFrame:
    """Fact columns plus ServiceMonth, null when the day key names no day."""
    days = star.dates.select("DateKey", F.trunc("CalendarDate", "month").alias("ServiceMonth"))
    return join_dimension(stream, days, "DateKey", "left").select(*FACT_SCHEMA.fieldNames(), "ServiceMonth")


def new_versions(batch: DataFrame, stored: DataFrame) -> DataFrame:
    """Each version of ``batch`` once, with its ``load_day``, unless ``stored`` has it already."""
    rows = batch.dropDuplicates(list(VERSION)).withColumn("load_day", F.to_date("LoadedAt"))
    # One value per calendar day; it lets the scan of the stored table skip all other days.
    days = [r.load_day for r in rows.select("load_day").distinct().collect()]
    known = stored.where(F.col("load_day").isin(days) | F.col("load_day").isNull()).select(*VERSION)
    same = [rows[c].eqNullSafe(known[c]) for c in VERSION]
    return rows.join(known, same, "left_anti")


def store_versions(stream: DataFrame, table_dir: str, checkpoint_dir: str, **trigger) -> StreamingQuery:
    """Start storing each version of a fact stream once.

    Micro-batch ``n`` owns the folder ``batch_id=n``: replayed after a failure,
    it is compared with earlier batches only and replaces its own folder.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        stored = read_stored(batch.sparkSession, table_dir, STORED_SCHEMA).where(F.col("batch_id") < batch_id)
        rows = new_versions(batch, stored)
        rows.write.mode("overwrite").partitionBy("load_day").parquet(f"{table_dir}/batch_id={batch_id}")

    return start_batches(stream, write, checkpoint_dir, "append", **trigger)


def read_versions(spark: SparkSession, table_dir: str) -> DataFrame:
    """The fact columns of every stored version."""
    return read_stored(spark, table_dir, STORED_SCHEMA).select(*FACT_SCHEMA.fieldNames())


def read_ingested(spark: SparkSession, table_dir: str) -> DataFrame:
    """The ingested table with ServiceMonth typed as a date."""
    stored = spark.read.parquet(table_dir)
    return stored.select(*FACT_SCHEMA.fieldNames(), F.col("ServiceMonth").cast("date").alias("ServiceMonth"))
