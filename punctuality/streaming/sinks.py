"""Where streams write, and reading their tables back.

Appended rows go to Spark's Parquet file sink, whose commit log makes each
micro-batch visible exactly once, also across restarts. Tables of current
values (update mode) are kept as a log of per-batch updates: micro-batch
``n`` writes the rows it changed to ``batch_id=n``, a replay of the batch
after a failure rewrites the same folder, and a reader takes the newest
value of every key. A long-running stream's log is compacted from time to
time: the current values are written once, and readers then take the
newest compaction plus only the batches after it.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def run_to_end(query: StreamingQuery) -> StreamingQuery:
    """Wait for an ``availableNow`` query to finish and surface its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


def append_to_files(
    rows: DataFrame,
    table_dir: str,
    checkpoint_dir: str,
    partition_by: Sequence[str] = (),
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start appending a stream to a Parquet table, exactly once per row."""
    writer = (
        rows.writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint_dir)
    )
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=processing_time or "1 minute"
    )
    return writer.start(table_dir)


def update_log_writer(
    table_dir: str, keys: Sequence[str] = (), compact_every: int | None = None
) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that files each batch's updated rows under its id,
    and compacts the log after every ``compact_every``-th batch when keys are given."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{table_dir}/batch_id={batch_id}")
        if compact_every and keys and batch_id > 0 and batch_id % compact_every == 0:
            compact_update_log(batch.sparkSession, table_dir, keys)

    return write


def start_batches(
    rows: DataFrame,
    write: Callable[[DataFrame, int], None],
    checkpoint_dir: str,
    output_mode: str,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start handing each micro-batch and its id to ``write``, which must be safe to repeat."""
    writer = rows.writeStream.outputMode(output_mode).foreachBatch(write).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=processing_time or "1 minute"
    )
    return writer.start()


def update_rows(
    rows: DataFrame,
    table_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
    processing_time: str | None = None,
    keys: Sequence[str] = (),
    compact_every: int | None = None,
) -> StreamingQuery:
    """Start writing an update-mode aggregate as a log of per-batch updates,
    compacted every ``compact_every`` batches when the key columns are given."""
    write = update_log_writer(table_dir, keys, compact_every)
    return start_batches(rows, write, checkpoint_dir, "update", available_now, processing_time)


def _latest_compaction(spark: SparkSession, table_dir: str) -> tuple[int, str] | None:
    try:
        rows = spark.read.parquet(f"{table_dir}/_compactions").collect()
    except AnalysisException:
        return None
    if not rows:
        return None
    best = max(rows, key=lambda r: r.upto)
    return best.upto, best.folder


def _batches_after(spark: SparkSession, table_dir: str, upto: int) -> DataFrame | None:
    try:
        log = spark.read.parquet(table_dir)
    except AnalysisException:
        return None
    return log.where(F.col("batch_id") > upto)


def read_current(spark: SparkSession, table_dir: str, keys: Sequence[str]) -> DataFrame:
    """The newest value of every key in an update log.

    Reads the newest compaction, if any, and only the batches after it.
    """
    compaction = _latest_compaction(spark, table_dir)
    upto = compaction[0] if compaction else -1
    parts = []
    if compaction:
        parts.append(spark.read.parquet(compaction[1]).withColumn("batch_id", F.lit(upto)))
    later = _batches_after(spark, table_dir, upto)
    if later is not None:
        parts.append(later)
    if not parts:
        raise FileNotFoundError(f"no update log at {table_dir}")
    log = parts[0]
    for part in parts[1:]:
        log = log.unionByName(part.select(*log.columns))
    values = [c for c in log.columns if c not in keys and c != "batch_id"]
    latest = log.groupBy(*keys).agg(
        F.max_by(F.struct(*values), "batch_id").alias("_v")
    )
    return latest.select(*keys, "_v.*")


def compact_update_log(spark: SparkSession, table_dir: str, keys: Sequence[str]) -> int:
    """Write the current value of every key once, so later reads skip older batches.

    The compaction goes to a folder of its own below ``_compacted`` and is
    recorded in ``_compactions`` only after it is complete; batch folders are
    left in place. Returns the last batch id the compaction covers.
    """
    upto = spark.read.parquet(table_dir).agg(F.max("batch_id")).collect()[0][0]
    current = read_current(spark, table_dir, keys)
    folder = f"{table_dir}/_compacted/upto={upto}-{uuid.uuid4().hex[:8]}"
    current.write.mode("errorifexists").parquet(folder)
    entry = spark.createDataFrame([(int(upto), folder)], "upto long, folder string")
    entry.write.mode("append").parquet(f"{table_dir}/_compactions")
    return int(upto)
