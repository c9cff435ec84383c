"""Loading raw fact files and keeping a latest-version table.

``batch_load`` reads the fact files that a folder has gained since the last
load under the declared schema, quarantines rows that cannot be reported on
and writes the rest partitioned by service month.

``LatestTable`` keeps one row per departure, its latest loaded version, in files
of neighbouring DepartureIds. A merge writes anew only the ranges of ids that the
incoming rows fall into; all others keep their files. Earlier versions of the
table stay readable, as no file is ever changed.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from punctuality.operators.joins import join_dimension
from punctuality.operators.versions import latest_versions
from punctuality.sources.schemas import FACT_SCHEMA
from punctuality.sources.stored import read_stored

REQUIRED = ("DepartureId", "ScheduledDepartTime", "LoadedAt")
LOADED = "loaded"
QUARANTINED = "quarantined"
FILE_KEY = ("file_path", "file_size", "file_modification_time")
RECORD_SCHEMA = (
    "file_path string, file_size long, file_modification_time timestamp, load_id string, loaded_at long"
)
TABLE_SCHEMA = T.StructType(
    [
        *FACT_SCHEMA.fields,
        T.StructField("source_file", T.StringType()),
        T.StructField("reason", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("ServiceMonth", T.DateType()),
        T.StructField("load_id", T.StringType()),
    ]
)


def read_fact_files(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Fact files read with the declared schema, not an inferred one."""
    return spark.read.schema(FACT_SCHEMA).format(fmt).load(path)


def rejection_reason() -> Column:
    """Why a fact row (joined to its day) cannot be loaded; null when it can.

    Expects ``_known_day`` to be true for rows whose DateKey names a day.
    """
    missing = F.lit(False)
    for c in REQUIRED:
        missing = missing | F.col(c).isNull()
    return (
        F.when(missing, F.lit("missing_required"))
        .when(F.col("_known_day").isNull(), F.lit("unknown_day"))
    )


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """The files at ``path``: where to read each one, and the three values that tell its content apart."""
    return spark.read.format("binaryFile").load(path).select("path", *(f"_metadata.{c}" for c in FILE_KEY))


def _recorded(spark: SparkSession, table_dir: str) -> DataFrame:
    return read_stored(spark, f"{table_dir}/_loads", RECORD_SCHEMA)


def batch_load(spark: SparkSession, path: str, dates: DataFrame, table_dir: str, fmt: str = "parquet") -> DataFrame:
    """Load the fact files at ``path`` that the table does not hold yet.

    A file is known by its path, size and modification time. One that changed
    under the same name is loaded again and takes the place of its earlier
    rows; one that has left the folder keeps its rows. Returns the table's
    loaded rows: every fact column unchanged plus ``ServiceMonth``, the first
    day of the month of the row's calendar day.

    Layout: ``<table_dir>/status=.../ServiceMonth=.../load_id=...``, written in
    one pass. Rows are not shuffled by month: each task writes the months it
    holds, so a month with most of the rows is still written in parallel. Within
    a file rows are sorted by operator, so a drill-down skips most row groups. The
    load's files are recorded last, and readers skip loads without a record,
    so a load that failed half-way leaves nothing to see and can be repeated.
    """
    files = list_files(spark, path).join(_recorded(spark, table_dir), list(FILE_KEY), "left_anti")
    # One short row per file, as many as a scan of the folder lists anyway.
    new = files.collect()
    if new:
        load_id = uuid.uuid4().hex
        raw = spark.read.schema(FACT_SCHEMA).format(fmt).load([f.path for f in new])
        _write_checked(raw.select("*", F.col("_metadata.file_path").alias("source_file")), dates, table_dir, load_id)
        at = time.time_ns()
        record = spark.createDataFrame([(*(f[c] for c in FILE_KEY), load_id, at) for f in new], RECORD_SCHEMA)
        record.coalesce(1).write.mode("append").parquet(f"{table_dir}/_loads")
    return read_loaded(spark, table_dir)


def _write_checked(raw: DataFrame, dates: DataFrame, table_dir: str, load_id: str) -> None:
    """Write rows that pass the checks by service month, the others with their reason."""
    days = dates.select(
        "DateKey",
        F.trunc("CalendarDate", "month").alias("ServiceMonth"),
        F.lit(True).alias("_known_day"),
    )
    checked = join_dimension(raw, days, "DateKey", "left").withColumn("reason", rejection_reason())
    status = F.when(F.col("reason").isNull(), F.lit(LOADED)).otherwise(F.lit(QUARANTINED))
    (
        checked.select(
            *raw.columns,
            "reason",
            status.alias("status"),
            F.when(F.col("reason").isNull(), F.col("ServiceMonth")).alias("ServiceMonth"),
            F.lit(load_id).alias("load_id"),
        )
        .sortWithinPartitions("status", "ServiceMonth", "load_id", "UserKey")
        .write.mode("append")
        .partitionBy("status", "ServiceMonth", "load_id")
        .parquet(table_dir)
    )


def _visible(spark: SparkSession, table_dir: str, status: str) -> DataFrame:
    """Rows of recorded loads, without those of files that a later load replaced."""
    record = _recorded(spark, table_dir)
    loads = [r.load_id for r in record.select("load_id").distinct().collect()]
    rows = read_stored(spark, table_dir, TABLE_SCHEMA)
    rows = rows.where((F.col("status") == status) & F.col("load_id").isin(loads))
    newest = Window.partitionBy("file_path").orderBy(F.desc("loaded_at"))
    replaced = record.withColumn("n", F.row_number().over(newest)).where("n > 1")
    replaced = replaced.select(F.col("file_path").alias("source_file"), "load_id")
    return rows if replaced.isEmpty() else rows.join(replaced, ["source_file", "load_id"], "left_anti")


def read_loaded(spark: SparkSession, table_dir: str) -> DataFrame:
    """The loaded fact table: fact columns and ``ServiceMonth``."""
    return _visible(spark, table_dir, LOADED).select(*FACT_SCHEMA.fieldNames(), "ServiceMonth")


def read_quarantine(spark: SparkSession, table_dir: str) -> DataFrame:
    """Rows that were not loaded, with their reason, file and load."""
    return _visible(spark, table_dir, QUARANTINED).select(*FACT_SCHEMA.fieldNames(), "reason", "source_file", "load_id")


def merge_latest(stored: DataFrame | None, incoming: DataFrame) -> DataFrame:
    """The latest version per DepartureId over stored and incoming rows, neighbouring ids together.

    An incoming row wins only with a greater LoadedAt; equal LoadedAt means
    an identical copy. Merging is associative, commutative and idempotent,
    so batches may come in any order and more than once.
    """
    rows = incoming if stored is None else stored.unionByName(incoming.select(*stored.columns))
    # Ranges also bring a departure's versions together, so there is no second shuffle.
    return latest_versions(rows.repartitionByRange("DepartureId"), ["DepartureId"])


class LatestTable:
    """A table keyed by DepartureId holding each departure's latest version.

    The ids are cut into ranges of equal width, fixed by the first merge. Each merge
    writes the ranges it touches to a folder of its own below ``<path>``. The log at
    ``<path>/_versions`` then gains one row for each of them, in a single file.
    Readers take every range from the newest folder in the log, so they never
    see half a merge, and a merge that failed can be repeated.
    """

    #: ``width`` is the number of ids in a range.
    LOG_SCHEMA = "version int, key_range long, folder string, width long"

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _log(self) -> list[Row]:
        return read_stored(self.spark, f"{self.path}/_versions", self.LOG_SCHEMA).orderBy("version").collect()

    def versions(self) -> list[int]:
        """Numbers of the complete merges, oldest first."""
        return sorted({entry.version for entry in self._log()})

    def folders(self, version: int | None = None) -> dict[int, str]:
        """Where each range of ids is, now or after merge number ``version``."""
        return {entry.key_range: entry.folder for entry in self._log() if version is None or entry.version <= version}

    def _read(self, folders: Iterable[str]) -> DataFrame:
        return self.spark.read.schema(FACT_SCHEMA).parquet(*folders)

    def current(self) -> DataFrame | None:
        folders = self.folders()
        return self._read(folders.values()) if folders else None

    def snapshot(self, version: int) -> DataFrame:
        """The table as it stood after merge number ``version``."""
        if version not in self.versions():
            raise KeyError(f"no complete merge {version}; have {self.versions()}")
        return self._read(self.folders(version).values())

    def merge(self, incoming: DataFrame, rows_per_range: int = 5_000_000) -> DataFrame:
        """Merge ``incoming`` and return the table; ``rows_per_range`` counts only for the first merge."""
        incoming, log = incoming.select(*FACT_SCHEMA.fieldNames()), self._log()
        width = log[0].width if log else self._width(incoming, rows_per_range)
        # Rows without an id share a range with the smallest ones.
        key_range = F.coalesce(F.expr(f"DepartureId div {width}L"), F.lit(0)).alias("key_range")
        # One number for each range, of which there are as many as files.
        touched = {row.key_range for row in incoming.select(key_range).distinct().collect()}
        folders = self.folders()
        stored = [folders[key] for key in touched if key in folders]
        merged = merge_latest(self._read(stored) if stored else None, incoming)
        version = (log[-1].version if log else 0) + 1
        folder = f"{self.path}/version={version:08d}-{uuid.uuid4().hex[:8]}"
        ordered = merged.select("*", key_range).sortWithinPartitions("key_range", "DepartureId")
        ordered.write.partitionBy("key_range").parquet(folder)
        entries = [(version, key, f"{folder}/key_range={key}", width) for key in sorted(touched)]
        self.spark.createDataFrame(entries, self.LOG_SCHEMA).coalesce(1).write.mode("append").parquet(f"{self.path}/_versions")
        table = self.current()
        return self.spark.createDataFrame([], FACT_SCHEMA) if table is None else table

    @staticmethod
    def _width(rows: DataFrame, rows_per_range: int) -> int:
        found = rows.agg(F.min("DepartureId").alias("least"), F.max("DepartureId").alias("greatest"), F.count(F.lit(1)).alias("n")).first()
        ids = (found.greatest or 0) - (found.least or 0) + 1
        return max(1, -(-ids * rows_per_range // max(found.n, rows_per_range)))
