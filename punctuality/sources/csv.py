"""CSV report files.

Two styles exist. The quoted style puts text in double quotes, leaves numbers
plain and writes null as a bare ``NA``; the minimal style quotes only where a value needs
it and writes null as an empty field. Both double embedded quotes. Spark
writes a folder per file; aggregated reports are written as one part file
inside it, row-level exports in parallel.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField

# Values are written exactly: Spark's writer would otherwise trim surrounding blanks.
EXACT = {"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
QUOTED = {"header": "true", "escape": '"', "nullValue": "NA", **EXACT}
MINIMAL = {"header": "true", "escape": '"', "nullValue": "", **EXACT}


def _labelled(df: DataFrame, labels: Sequence[str] | None) -> DataFrame:
    return df.toDF(*labels) if labels else df


def _in_one_task(df: DataFrame) -> DataFrame:
    """``df`` in one partition and in its present order, which ``coalesce`` alone would not promise."""
    ordered = df.withColumn("_position", F.monotonically_increasing_id())
    return ordered.repartition(1).sortWithinPartitions("_position").drop("_position")


def _quoted_lines(df: DataFrame) -> DataFrame:
    """The header and each row as one line of text: text quoted, numbers plain, null a bare NA."""

    def shown(field: StructField) -> Column:
        value = F.col(f"`{field.name}`").cast("string")
        if isinstance(field.dataType, StringType):
            value = F.concat(F.lit('"'), F.replace(value, F.lit('"'), F.lit('""')), F.lit('"'))
        return F.coalesce(value, F.lit("NA"))

    header = ",".join('"' + name.replace('"', '""') + '"' for name in df.columns)
    lines = df.select(F.concat_ws(",", *map(shown, df.schema)).alias("value"))
    return df.sparkSession.range(1).select(F.lit(header).alias("value")).unionAll(lines)


def write_csv(
    df: DataFrame,
    path: str,
    style: str = "minimal",
    labels: Sequence[str] | None = None,
    single_file: bool = False,
    partition_by: Sequence[str] = (),
) -> int:
    """Write ``df`` as CSV at ``path``, replacing what an earlier run wrote there; returns the number of its rows.

    ``labels`` renames the columns for the header. ``single_file`` writes one
    part file and keeps the row order; use it only for aggregated reports. The
    quoted style is made for those and always writes one file.
    """
    out = _labelled(df, labels)
    if style == "quoted":
        out = _quoted_lines(out)
    if single_file or style == "quoted":
        out = _in_one_task(out)
    # Counted while they are written, above any shuffle, which may read its input twice.
    written = Observation()
    writer = out.observe(written, F.count(F.lit(1)).alias("n")).write.mode("overwrite")
    if style == "quoted":
        writer.text(path)
        return written.get["n"] - 1  # without the header
    writer = writer.options(**MINIMAL)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(path)
    return written.get["n"]


def read_csv(
    spark: SparkSession, path: str, style: str = "minimal", schema: str | None = None
) -> DataFrame:
    """Read a file written by :func:`write_csv` back, as text unless a schema is given.

    Spark's reader does not see whether a value was quoted. In the minimal style
    empty text comes back as null, and in the quoted style so does the text NA.
    """
    options = QUOTED if style == "quoted" else MINIMAL
    reader = spark.read.options(multiLine="true", **options)
    if schema:
        reader = reader.schema(schema)
    return reader.csv(path)
