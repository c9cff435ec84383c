"""Presentation of report values as text."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def percent_text(ratio: Column) -> Column:
    """A ratio as a whole percentage such as '90%'.

    The ratio is divided by 0.01 and rounded half to even, on doubles; a null
    ratio gives null. Dividing, rather than multiplying by 100, keeps ties such
    as 47/200 on the side they fall in exact arithmetic.
    """
    return F.concat(F.rint(ratio / F.lit(0.01)).cast("long").cast("string"), F.lit("%"))


def map_columns(df: DataFrame, columns: Iterable[str], fn: Callable[[Column], Column]) -> DataFrame:
    """Apply one expression to several columns, keeping their names."""
    return df.withColumns({c: fn(F.col(c)) for c in columns})
