"""Exact rank quantiles from value counts.

The q-quantile of ``n`` sorted values is the value at 1-based position
``ceil(q * n)``. Rows are first counted per group and value, so a group's
window holds one row per distinct value rather than one per departure:
variance in seconds has a bounded range, and a hot group costs no more
than a quiet one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def rank_quantiles(
    counts: DataFrame,
    keys: Sequence[str],
    value: str,
    count: str,
    percents: dict[str, int],
) -> DataFrame:
    """Per group of ``keys``: ``n`` and, for each name, the value at rank ``ceil(p * n / 100)``.

    ``counts`` holds one row per group and distinct value with its count.
    Percent points are integers so the rank is computed exactly.
    """
    upto = Window.partitionBy(*keys).orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    whole = Window.partitionBy(*keys)
    ranked = counts.withColumns(
        {"_cum": F.sum(count).over(upto), "_n": F.sum(count).over(whole)}
    )
    picks = [
        F.min(
            F.when(F.col("_cum") * 100 >= F.col("_n") * p, F.col(value))
        ).alias(name)
        for name, p in percents.items()
    ]
    return ranked.groupBy(*keys).agg(F.max("_n").cast("long").alias("n"), *picks)
