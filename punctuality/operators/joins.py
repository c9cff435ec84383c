"""Joins of fact-side rows to dimensions.

No side is forced to be broadcast. Spark does so where a dimension's size in
bytes is below ``spark.sql.autoBroadcastJoinThreshold``, by the size of its
files or, with adaptive execution, by what was measured at run time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def join_dimension(left: DataFrame, dim: DataFrame, on: str | list[str], how: str = "left") -> DataFrame:
    """Equi-join ``left`` to a dimension."""
    return left.join(dim, on, how)


def unmatched_how(unmatched: str) -> str:
    """Join type for the 'keep' and 'drop' treatments of unknown keys."""
    return "left" if unmatched == "keep" else "inner"
