"""Reading text tables and keeping intermediate results."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from punctuality.config import run_dir

#: White space that separates words, as the inside of a regular expression's class.
BLANKS = r"\x20\x09-\x0D"
#: Folders that the innermost block of :func:`passing` has written.
_written: ContextVar[list[str] | None] = ContextVar("written", default=None)


def load(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")


def kept(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once below ``spark.checkpoint.dir``, read back from there.

    It cuts the lineage, is computed only once however often it is used, and
    outlives the executors that wrote it. Inside :func:`passing` it lasts as long as the block.
    """
    path = run_dir(df.sparkSession, f"llm/{name}")
    if (written := _written.get()) is not None:
        written.append(path)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def passing(spark: SparkSession) -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """Remove at the block's end what :func:`kept` wrote inside, so that steps don't fill the disk once they are done.

    Gives a function like ``kept``, for the result that outlasts the block.
    """
    written: list[str] = []
    outer = _written.get()
    token = _written.set(written)

    def lasting(df: DataFrame, name: str) -> DataFrame:
        inner = _written.set(outer)
        try:
            return kept(df, name)
        finally:
            _written.reset(inner)

    try:
        yield lasting
    finally:
        _written.reset(token)
        for folder in map(spark._jvm.org.apache.hadoop.fs.Path, written):
            folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def widened(df: DataFrame, columns: str) -> T.StructType:
    """The schema of ``df`` with further columns, given as DDL."""
    return T.StructType([*df.schema.fields, *T.StructType.fromDDL(columns).fields])


def count_runs(text: Column, inside: str, outside: str) -> Column:
    """How many runs of characters of class ``inside`` a text has; null counts as empty.

    Each run and the blanks around it are replaced by one character, so no
    array of words is built.
    """
    runs = F.length(F.regexp_replace(text, f"{outside}*{inside}+{outside}*", "x"))
    return F.when(text.rlike(inside), runs).otherwise(F.lit(0)).cast("long")


def count_words(text: Column) -> Column:
    return count_runs(text, f"[^{BLANKS}]", f"[{BLANKS}]")
